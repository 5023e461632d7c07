"""Approximate nearest neighbours by largest inner product, over posting lists.

Centroids of balanced clusters are fitted on a bounded sample.  Every vector is
written to the posting list of its nearest centroid, and near a boundary to
further lists as well.  Centroids are found by best-first search in a graph of
near centroids that each task holds in memory.  A query reads the lists whose
centroids are not much farther than its nearest one; the nearest list is read
first, and its worst answer is what vectors of the other lists have to reach.  How much farther is
measured on the table itself: some queries are answered from all vectors first,
and the lists that hold their true neighbours set the reach of all others.

An extra coordinate gives all vectors the same length, so that the nearest
vector is the one with the largest inner product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from barforge.sources.tables import read_table
from barforge.workspace import Workspace

SAMPLE_VALUES = 1 << 23         # numbers (rows times dimensions) that centroids are fitted on
LIST_SAMPLE = 32                # vectors of the sample that each centroid is fitted on, at least
LIST_VECTORS = 1000             # aimed at, before replicas
MAX_LISTS = 4096
NEIGHBOURS = 16                 # of each centroid in the graph
REPLICAS, REPLICA_RATIO = 4, 1.04
PROBES, PROBE_RATIO = 256, 1.12     # to begin with; the reach is measured until RECALL is met
MEASURED_QUERIES, RECALL = 256, 0.98
BLOCK_VECTORS, BLOCK_QUERIES = 4000, 1000


@dataclass
class CentroidGraph:
    centroids: np.ndarray
    links: np.ndarray

    @staticmethod
    def fit(sample: np.ndarray, lists: int) -> "CentroidGraph":
        """Halve the sample along its widest split until there are enough equal clusters."""
        parts = [np.arange(len(sample))]
        while len(parts) < lists and len(parts[0]) > 1:
            halves = []
            for own in parts:
                x = sample[own]
                ends = np.stack([x[0], x[((x - x[0]) ** 2).sum(axis=1).argmax()]])
                for _ in range(6):
                    near = ((x - ends[0]) ** 2).sum(axis=1) <= ((x - ends[1]) ** 2).sum(axis=1)
                    if near.all() or not near.any():
                        break
                    ends = np.stack([x[near].mean(axis=0), x[~near].mean(axis=0)])
                order = np.argsort(x @ (ends[1] - ends[0]), kind="stable")
                halves += [own[order[:len(own) // 2]], own[order[len(own) // 2:]]]
            parts = [h for h in halves if len(h)]
        centroids = np.stack([sample[own].mean(axis=0) for own in parts])
        square = (centroids ** 2).sum(axis=1)
        apart = square[:, None] + square - 2 * centroids @ centroids.T
        np.fill_diagonal(apart, np.inf)
        near = np.argsort(apart, axis=1)[:, :min(NEIGHBOURS, len(parts) - 1)]
        # A ring and a long jump keep every centroid in reach.
        far = (np.arange(len(parts))[:, None] + np.array([1, len(parts) // 2 + 1])) % len(parts)
        return CentroidGraph(centroids, np.concatenate((near, far), axis=1))

    def nearest(self, vectors: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's nearest centroids found and their squared distances, nearest first."""
        beam = min(beam, len(self.centroids))
        rows = np.arange(len(vectors))[:, None]
        square = (self.centroids ** 2).sum(axis=1)

        def distance(at: np.ndarray) -> np.ndarray:
            inner = np.einsum("nd,nkd->nk", vectors, self.centroids[at])
            return np.maximum((vectors ** 2).sum(axis=1)[:, None] + square[at] - 2 * inner, 0)

        start = np.linspace(0, len(self.centroids) - 1, min(beam, 8)).astype(int)
        found = np.full((len(vectors), beam), -1)
        apart = np.full(found.shape, np.inf)
        found[:, :len(start)] = start
        apart[:, :len(start)] = distance(np.broadcast_to(start, (len(vectors), len(start))))
        seen = np.zeros((len(vectors), len(self.centroids)), bool)
        seen[:, start] = True
        opened = np.zeros_like(seen)
        while True:
            waiting = np.where((found >= 0) & ~opened[rows, found], apart, np.inf)
            best = np.argsort(waiting, axis=1)[:, :4]       # a few at a time
            usable = np.isfinite(np.take_along_axis(waiting, best, axis=1))
            if not usable.any():
                break
            at = np.take_along_axis(found, best, axis=1)
            row, column = np.nonzero(usable)
            opened[row, at[row, column]] = True
            near = np.where(usable[:, :, None], self.links[at], -1).reshape(len(vectors), -1)
            near.sort(axis=1)
            fresh = (near >= 0) & ~seen[rows, near]
            fresh[:, 1:] &= near[:, 1:] != near[:, :-1]
            seen[rows, np.where(fresh, near, start[0])] = True
            every = np.concatenate((found, near), axis=1)
            cost = np.concatenate((apart, np.where(fresh, distance(near), np.inf)), axis=1)
            order = np.argsort(cost, axis=1, kind="stable")[:, :beam]
            found, apart = np.take_along_axis(every, order, axis=1), np.take_along_axis(cost, order, axis=1)
            found[~np.isfinite(apart)] = -1
        return found, apart


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _placed(vectors: DataFrame, graph, length: float | None, most: int, ratio: float,
            keep: tuple[str, ...] = ()) -> DataFrame:
    """A row (list, id, vector) for each list within ``ratio`` of the nearest
    one; ``keep`` names further columns of numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 512):
                part = batch.slice(k, 512)
                x = _matrix(part.column("vector"))
                extra = np.zeros(len(x)) if length is None else \
                    np.sqrt(np.maximum(length ** 2 - (x ** 2).sum(axis=1), 0))
                found, apart = graph.value.nearest(np.column_stack((x, extra)), most)
                row, rank = np.nonzero((found >= 0) & (apart <= ratio ** 2 * apart[:, :1] + 1e-12))
                own = ["id", "vector", *keep]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found[row, rank], pa.int64()), *(part.column(c).take(pa.array(row)) for c in own)], ["list", *own])

    schema = ", ".join(["list bigint, id bigint, vector array<double>", *(f"{c} double" for c in keep)])
    return vectors.select("id", "vector", *keep).mapInArrow(run, schema)


def _true_neighbours(lists: DataFrame, asked: pa.Table, wanted: int) -> DataFrame:
    """(query, id, lists): each query's best vectors of the whole table, and the lists that hold them."""
    q, ids = _matrix(asked.column("vector").combine_chunks()), asked.column("id").to_numpy()
    shared = lists.sparkSession.sparkContext.broadcast((q, ids))
    held = wanted * REPLICAS        # a vector counts once for each of its lists

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q, ids = shared.value
        best = np.full((len(q), held), -np.inf)
        own = np.zeros((2, len(q), held), np.int64)
        for batch in batches:
            for k in range(0, batch.num_rows, 4096):
                part = batch.slice(k, 4096)
                score = np.concatenate((best, q @ _matrix(part.column("vector")).T), axis=1)
                place = np.stack([part.column(c).to_numpy() for c in ("id", "list")])
                place = np.concatenate((own, np.broadcast_to(place[:, None], (2, len(q), part.num_rows))), axis=2)
                top = np.argpartition(-score, held - 1, axis=1)[:, :held]
                best, own = np.take_along_axis(score, top, axis=1), np.take_along_axis(place, top[None], axis=2)
        row, column = np.nonzero(np.isfinite(best))
        yield pa.RecordBatch.from_arrays([pa.array(ids[row]), *(pa.array(x[row, column]) for x in own),
                                          pa.array(best[row, column])], ["query", "id", "list", "score"])

    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return (lists.mapInArrow(run, "query bigint, id bigint, list bigint, score double").where("query <> id")
                 .groupBy("query", "id").agg(F.max("score").alias("score"), F.collect_set("list").alias("lists"))
                 .withColumn("place", F.row_number().over(by_score)).where(F.col("place") < wanted)
                 .select("query", "id", "lists"))


def _reach(graph: CentroidGraph, lists: DataFrame, askers: DataFrame, wanted: int) -> tuple[int, float]:
    """How many lists to read at most, and up to which distance ratio, for RECALL of the true neighbours."""
    asked = askers.orderBy(F.xxhash64("id")).limit(MEASURED_QUERIES).select("id", "vector").toArrow()
    if len(graph.centroids) == 1 or not asked.num_rows:
        return PROBES, PROBE_RATIO
    true = _true_neighbours(lists, asked, wanted).collect()     # at most MEASURED_QUERIES * wanted rows
    x, row = _matrix(asked.column("vector").combine_chunks()), {k: n for n, k in enumerate(asked.column("id").to_pylist())}
    probes = PROBES
    while True:
        found, apart = graph.nearest(np.column_stack((x, np.zeros(len(x)))), probes)
        ratio = np.full((len(x), len(graph.centroids)), np.inf)
        n, rank = np.nonzero(found >= 0)
        ratio[n, found[n, rank]] = np.sqrt(apart[n, rank] / np.maximum(apart[n, 0], 1e-12))
        needed = np.sort([ratio[row[r.query], r.lists].min() for r in true])
        reach = needed[int(np.ceil(RECALL * len(needed))) - 1] if len(needed) else PROBE_RATIO
        if np.isfinite(reach) or probes >= len(graph.centroids):
            return probes, float(reach) * (1 + 1e-9)
        probes *= 2


def _search_block(wanted: int):
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        ids, bound = vectors.column("id").to_numpy(), queries.column("least").to_numpy()
        x, q = _matrix(vectors.column("vector").combine_chunks()), _matrix(queries.column("vector").combine_chunks())
        out = []
        if len(x) and len(q):
            order = np.argsort(ids, kind="stable")
            ids, x = ids[order], x[order]
            rough = q @ x.T
            least = np.partition(rough, -wanted, axis=1)[:, -wanted] if len(ids) > wanted else rough.min(axis=1)
            least = np.maximum(least, bound)
            slack = 1e-9 * (1 + np.abs(least))
            for k, query in enumerate(queries.column("id").to_pylist()):
                near = np.flatnonzero(rough[k] >= least[k] - slack[k])
                score = (x[near] * q[k]).sum(axis=1)    # equal for equal vectors
                near, score = near[score >= bound[k]], score[score >= bound[k]]
                best = np.argsort(-score, kind="stable")[:wanted]
                out.append((np.full(len(best), query), ids[near[best]], score[best]))
        query, found, score = (np.concatenate(c) for c in zip(*out)) if out else ([], [], [])
        return pa.table({"query": pa.array(query, pa.int64()), "vec_id": pa.array(found, pa.int64()),
                         "score": pa.array(score, pa.float64())})
    return run


def _search(ws: Workspace, lists: DataFrame, reads: DataFrame, wanted: int) -> DataFrame:
    """(query, vec_id, score): the best vectors of each list that a query reads,
    if they score ``least`` or more."""
    reads = ws.store(reads, "probes")
    # Long lists are read in blocks, each by a part of the queries at a time.
    blocks = (lists.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias("n_v"))
                   .join(reads.groupBy("list").agg(F.ceil(F.count("*") / BLOCK_QUERIES).alias("n_q")), "list"))
    blocks = F.broadcast(ws.store(blocks, "blocks"))    # at most MAX_LISTS rows
    upto = lambda c: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(c) - 1))
    one = (lists.join(blocks, "list").withColumn("v", F.pmod(F.xxhash64("id"), "n_v"))
                .select("list", "v", upto("n_q").alias("q"), "id", "vector"))
    two = (reads.join(blocks, "list").withColumn("q", F.pmod(F.xxhash64("id"), "n_q"))
                .select("list", upto("n_v").alias("v"), "q", "id", "vector", "least"))
    return (one.groupBy("list", "v", "q").cogroup(two.groupBy("list", "v", "q"))
               .applyInArrow(_search_block(wanted), "query bigint, vec_id bigint, score double"))


def nearest_vectors(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int = 20,
                    id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` nearest other vectors found.

    The score is the inner product in double precision; ties go to the smaller
    id.  Vectors take no part if they are null, empty or all zero, hold a null
    or non-finite number, have a null id, or another dimension than most (of
    equally frequent ones, the larger counts).  Rows that repeat an id and
    vector count once.  With no valid vector or query the result is empty.
    """
    ws = Workspace(spark)
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))

    def valid(rows: DataFrame) -> DataFrame:
        return (rows.select(F.col(id_column).cast("bigint").alias("id"),
                            F.col(vector_column).cast("array<double>").alias("vector"))
                    .where("id is not null and vector is not null").where(finite)
                    .where(F.exists("vector", lambda x: x != 0)))

    every, asked = valid(vectors), valid(queries)
    size = F.size("vector").alias("size")
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    usual = (every.groupBy(size).agg(F.count("*").alias("n"), F.max(square).alias("square"))
                  .orderBy(F.desc("n"), F.desc("size")).first())
    if usual is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    every, asked = every.where(F.size("vector") == usual["size"]), asked.where(F.size("vector") == usual["size"])
    # Of equal vectors, only the k + 1 smallest ids can be among a query's k nearest.
    copies = Window.partitionBy("vector").orderBy("id")
    every = ws.store(every.distinct().withColumn("copy", F.row_number().over(copies))
                          .where(F.col("copy") <= k + 1).drop("copy"), "vectors")
    # Equal queries are searched for once.
    askers = ws.store(asked.distinct().withColumn("asked", F.min("id").over(Window.partitionBy("vector"))), "queries")

    n, length = every.count(), usual["square"] ** 0.5
    # Picked by hash where they lie, so that no task gathers them.
    share = min(max(SAMPLE_VALUES // usual["size"], LIST_SAMPLE) / n, 1.0)
    sample = every.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30))).toArrow().sort_by("id")
    if not sample.num_rows:
        sample = every.limit(1).toArrow()
    x = _matrix(sample.column("vector").combine_chunks())
    x = np.column_stack((x, np.sqrt(np.maximum(length ** 2 - (x ** 2).sum(axis=1), 0))))
    graph = spark.sparkContext.broadcast(CentroidGraph.fit(
        x, min(MAX_LISTS, -(-n // LIST_VECTORS), max(len(x) // LIST_SAMPLE, 1))))

    lists = ws.store(_placed(every, graph, length, REPLICAS, REPLICA_RATIO), "posting_lists")
    probes, ratio = _reach(graph.value, lists, askers.where("id = asked"), k + 1)
    askers_once = askers.where("id = asked").select("id", "vector")
    by_query = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    anything = askers_once.withColumn("least", F.lit(float("-inf")))
    first = _search(ws, lists, _placed(anything, graph, None, NEIGHBOURS, 1.0, ("least",)), k + 1)
    first = (first.dropDuplicates(["query", "vec_id"]).withColumn("place", F.row_number().over(by_query)).where(F.col("place") == k + 1)
                  .select(F.col("query").alias("id"), F.col("score").alias("least")))
    bounded = ws.store(askers_once.join(first, "id", "left").fillna({"least": float("-inf")}), "bounded_queries")
    near = _search(ws, lists, _placed(bounded, graph, None, probes, ratio, ("least",)), k + 1)
    best = (near.groupBy("query", "vec_id").agg(F.max("score").alias("score"))
                .withColumn("place", F.row_number().over(by_query)).where(F.col("place") <= k + 1).drop("place"))
    by_asker = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (askers.select(F.col("id").alias("query_id"), F.col("asked").alias("query")).join(best, "query")
                  .where("query_id <> vec_id")
                  .select("query_id", F.row_number().over(by_asker).alias("rank"), "vec_id", "score")
                  .where(F.col("rank") <= k))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every embedding whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(spark, vectors, vectors.where("vec_id % 20 = 0"))
