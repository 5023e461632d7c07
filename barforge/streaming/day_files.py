"""Stream newly arrived NDJSON day files into the markets' raw histories.

Files are picked up by Spark's file source, which records every file it has
taken in the query checkpoint: after a stop, a restart takes exactly the files
not yet taken.  Each micro-batch is appended to the date-partitioned histories
once: a log beside the checkpoint tells finished batches from one that was
stopped halfway, and of the latter only the lines that the histories lack are
added.  A re-exported day is a new file and loads again.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barforge.markets import MARKET_NAMES
from barforge.schemas import RAW_COLUMNS
from barforge.sources import raw_history
from barforge.sources.day_files import (bad_lines, file_lines, files_glob, good_records, number_lines,
                                        parse_lines, path_market)
from barforge.workspace import read_if_stored

FILE_PLACE = tuple(raw_history.FILE_PLACE.fieldNames())
LOAD_COLUMNS = ("market",) + FILE_PLACE + RAW_COLUMNS


@dataclass(frozen=True)
class DayFileIngest:
    """Locations of one day-file ingest: the folder files arrive in, the raw
    histories' root, the quarantine of bad lines, and the checkpoint folder."""

    source_root: str
    raw_root: str
    quarantine_path: str
    checkpoint: str

    def history(self, market: str) -> str:
        return raw_history.raw_history_path(self.raw_root, market)

    @property
    def batch_log(self) -> str:
        return f"{self.checkpoint.rstrip('/')}/appended_batches"


# Files that arrive late are taken however old they are.
MAX_FILE_AGE = "36500d"

# Day files are small and many: a batch is bounded by what it holds, so that the
# number of batches, which cost the same each, does not grow with the number of files.
BATCH_BYTES = 256 << 20


def day_file_line_stream(spark: SparkSession, root: str, *,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of day files as they arrive under ``root``, oldest files first.  A
    batch takes ``BATCH_BYTES`` of files, or ``max_files_per_trigger`` files."""
    # Without a long age limit, the source passes over files older than a week.
    reader = spark.readStream.format("text").option("lineSep", "\n").option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return file_lines(reader.load(files_glob(root)))


def _log_batch(spark: SparkSession, job: DayFileIngest, batch_id: int, state: str) -> None:
    (spark.range(0, 1, 1, 1).select(F.lit(batch_id).cast("long").alias("batch"), F.lit(state).alias("state"))
          .write.mode("append").parquet(job.batch_log))


def append_batch(lines: DataFrame, batch_id: int, job: DayFileIngest) -> None:
    """Append a batch's good lines to the histories and quarantine the others;
    doing it again adds nothing."""
    spark = lines.sparkSession
    log = read_if_stored(spark, job.batch_log)
    states = set() if log is None else {r.state for r in log.filter(F.col("batch") == batch_id).collect()}
    if "done" in states:
        return
    if not states:
        _log_batch(spark, job, batch_id, "begun")
    lines = lines.persist()         # numbering reads the lines twice
    parsed = parse_lines(number_lines(lines)).withColumn("market", path_market(F.col("path"))).persist()
    known = F.coalesce(F.col("market").isin(*MARKET_NAMES), F.lit(False))
    for market in MARKET_NAMES:
        records = good_records(parsed.filter(F.col("market") == market))
        if states:
            # An earlier attempt may have written some markets' lines.
            have = raw_history.read_file_loads(spark, job.history(market)).select(*FILE_PLACE)
            records = records.join(have, list(FILE_PLACE), "left_anti")
        if not records.isEmpty():
            raw_history.append_day(records, job.history(market), keep=FILE_PLACE)
    unread = bad_lines(parsed.withColumn("line_status", F.when(known, F.col("line_status")).otherwise("bad")))
    unread.write.mode("overwrite").parquet(f"{job.quarantine_path.rstrip('/')}/batch={batch_id}")
    _log_batch(spark, job, batch_id, "done")
    parsed.unpersist()
    lines.unpersist()


def start_day_file_ingest(spark: SparkSession, job: DayFileIngest, *,
                          max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Start the query that loads files as they arrive."""
    for market in MARKET_NAMES:
        raw_history.create_history(spark, job.history(market))
    stream = day_file_line_stream(spark, job.source_root, max_files_per_trigger=max_files_per_trigger)
    writer = (stream.writeStream.foreachBatch(lambda lines, batch_id: append_batch(lines, batch_id, job))
                    .option("checkpointLocation", f"{job.checkpoint.rstrip('/')}/files"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_day_file_ingest(spark: SparkSession, job: DayFileIngest, *,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Take every file that has arrived and not been taken yet, then stop.
    Returns the loaded lines so far: market, path, line number and raw columns."""
    start_day_file_ingest(spark, job, max_files_per_trigger=max_files_per_trigger).awaitTermination()
    return read_loads(spark, job)


def read_loads(spark: SparkSession, job: DayFileIngest) -> DataFrame:
    """The histories' bars that came from day files, by market, path and line number."""
    return reduce(DataFrame.unionByName, [
        raw_history.read_file_loads(spark, job.history(m)).withColumn("market", F.lit(m)).select(*LOAD_COLUMNS)
        for m in MARKET_NAMES])
