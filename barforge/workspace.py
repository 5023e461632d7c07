"""Where a run stores the tables it builds.

Models are stored, not recomputed: staging is written once and read back so
every later model sees the same ids, and stored tables cut the lineage so a
lost executor only recomputes from the last stored table.  A run's tables live
under the cluster's shared checkpoint folder (``spark.checkpoint.dir``), in a
folder of their own, unless the caller names another shared root.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints."""
    root = None
    try:
        sc = spark.sparkContext
        root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) expose only the conf.
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can "
            "reach (object store or distributed file system)")
    return root.rstrip("/")


def read_if_stored(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The parquet table at ``path``, or None if nothing was ever written there."""
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


# Most of a model's bytes are ids in hexadecimal, which this codec halves.
COMPRESSION = "zstd"


def default_buckets(spark: SparkSession) -> int:
    """Bucket count for stored models: the session's shuffle partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def sorted_buckets(spark: SparkSession, *, whole: bool = False) -> Iterator[None]:
    """Let joins on the bucket column merge stored tables in the order of their
    files instead of sorting them again, which spills once buckets are large.

    With ``whole``, a task reads one bucket even where no join asks for it.
    The session's own settings hold again afterwards.
    """
    settings = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}
    if whole:
        settings["spark.sql.sources.bucketing.autoBucketedScan.enabled"] = "false"
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


class Workspace:
    """A run's folder of stored tables.

    ``store`` writes a DataFrame once and returns a DataFrame reading it back.
    With ``bucket_by`` the table is hash-bucketed on that column, so later
    joins and aggregations on it need no shuffle; such tables are registered
    under a run-unique name in the session catalog.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        base = (root or shared_root(spark)).rstrip("/")
        self.run_id = uuid.uuid4().hex[:16]
        self.root = f"{base}/barforge-run-{self.run_id}"
        self.buckets = default_buckets(spark)
        self._names: dict[str, int] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def store(self, df: DataFrame, name: str, *, bucket_by: str | None = None,
              clustered: bool = False,
              partition_by: Sequence[str] | None = None) -> DataFrame:
        """Write ``df`` as table ``name`` of this run and return it read back.

        ``clustered=True`` says ``df`` is already hash-partitioned on
        ``bucket_by`` into this workspace's bucket count (for example, a
        projection of another bucketed table), so no shuffle is added.
        """
        name = self._fresh(name)
        path = self.path(name)
        if bucket_by is None:
            writer = df.write.mode("error").option("compression", COMPRESSION)
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            with sorted_buckets(self.spark):
                writer.parquet(path)
            return self.spark.read.parquet(path)
        table = f"barforge_{self.run_id}_{name}"
        # Hash-partition on the bucket column into the shuffle partition count (the
        # bucket count), so each bucket is written by one task.  Without an
        # explicit count, AQE may merge small partitions into fewer tasks; a
        # task then writes one file for each of its buckets.
        if not clustered:
            df = df.repartition(bucket_by)
        # A clustered table is written bucket by bucket: tasks that read pieces of
        # many buckets would sort more rows than they can hold, into many files.
        with sorted_buckets(self.spark, whole=clustered):
            (df.write.mode("error").format("parquet")
               .bucketBy(self.buckets, bucket_by).sortBy(bucket_by)
               .option("path", path).option("compression", COMPRESSION)
               .saveAsTable(table))
        return self.spark.table(table)

    def _fresh(self, name: str) -> str:
        """``name``, or ``name_2``, ``name_3`` ... when the run already stored it."""
        n = self._names.get(name, 0) + 1
        self._names[name] = n
        return name if n == 1 else f"{name}_{n}"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))
