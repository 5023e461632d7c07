"""Near-duplicate documents by one-permutation MinHash.

Each text's set of five-word shingles is hashed once.  The hash range is cut
into bins and the smallest hash of each bin forms the signature; an empty bin
borrows from a bin that a fixed random sequence of tries finds, so equal bins
stay as likely as the sets' similarity.  Runs of bins form bands, and texts
sharing a band meet in a bucket.

A bucket's smallest id is its hub, and each text is paired with the few hubs that
share most bands with it: stars, never all pairs.  Pairs are confirmed on the
full sets.  Members of a bucket that this leaves outside its main component are
then compared with all others there by their signatures, block by block, and
likely pairs are confirmed as well, so no link is lost by the stars.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from barforge.llm.components import connected_components
from barforge.llm.hashing import mix, shingle_sets, slices
from barforge.sources.tables import read_table
from barforge.workspace import Workspace

SHINGLE_WORDS = 5
BANDS, BAND_BINS = 64, 6
BINS = BANDS * BAND_BINS
SIMILARITY_PERCENT = 75
SHARED_BINS = 246       # pairs at the threshold share 288 on average, and this many but for 1 in a million
SMALL_SET = 1024        # sets up to this size are compared as a whole before a pair is emitted
BLOCK_MEMBERS = 1000
HUBS = 3                # pairs that a text proposes at first

_EDGES = (np.arange(BINS, dtype=np.uint64) * np.uint64((1 << 64) // BINS))
_TRIES = np.random.default_rng(7).integers(0, BINS, (8192, BINS), dtype=np.int16)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The bins' smallest hashes of a non-empty sorted set, with no bin empty."""
    first = np.searchsorted(hashes, _EDGES)
    full = first < np.append(first[1:], len(hashes))
    out = hashes[np.minimum(first, len(hashes) - 1)]
    empty, tried, step = np.flatnonzero(~full), 0, 4
    while len(empty) and tried < len(_TRIES):
        hit = full[_TRIES[tried:tried + step, empty]]
        found = hit.any(axis=0)
        out[empty[found]] = out[_TRIES[tried + hit.argmax(axis=0)[found], empty[found]]]
        empty, tried, step = empty[~found], tried + step, step * 2
    out[empty] = hashes[0]
    return out


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key for each signature (row) and band (column)."""
    key = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(BAND_BINS):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + signatures[:, k::BAND_BINS])
    return key


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sizes, one, two, signatures = [], [], [], []
        for own in shingle_sets(batch.column("text"), SHINGLE_WORDS):
            sizes.append(len(own))
            one.append(mix(own).sum(dtype=np.uint64))
            two.append(np.bitwise_xor.reduce(mix(own + np.uint64(99))) if len(own) else np.uint64(0))
            if len(own):
                signatures.append(signature(own))
        flat = band_keys(np.stack(signatures)).ravel() if signatures else np.zeros(0, np.uint64)
        offsets = np.concatenate(([0], np.cumsum(np.array(sizes, int) > 0) * BANDS)).astype(np.int32)
        yield pa.RecordBatch.from_arrays([
            batch.column("id"), pa.array(sizes, pa.int64()),
            pa.array(np.array(one, np.uint64).view(np.int64)),
            pa.array(np.array(two, np.uint64).view(np.int64)),
            pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64))),
        ], ["id", "n_shingles", "set_1", "set_2", "bands"])


def _looks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What blocks of texts are compared by: a byte of each bin, and 32 bits of each hash of a small set."""
    for batch in slices(batches):
        own = list(shingle_sets(batch.column("text"), SHINGLE_WORDS))
        ids = batch.column("id").filter(pa.array([len(x) > 0 for x in own], pa.bool_()))
        own = [x for x in own if len(x)]
        yield pa.RecordBatch.from_arrays([
            ids, pa.array([len(x) for x in own], pa.int64()),
            pa.array([signature(x).astype(np.uint8).tobytes() for x in own], pa.binary()),
            pa.array([np.sort(x.astype(np.uint32)).tobytes() if len(x) <= SMALL_SET else None for x in own],
                     pa.binary()),
        ], ["id", "n_shingles", "bins", "hashes"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches):
        own = list(shingle_sets(part.column("text"), SHINGLE_WORDS))
        offsets = np.concatenate(([0], np.cumsum([len(x) for x in own]))).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [part.column("id"), pa.ListArray.from_arrays(
                pa.array(offsets), pa.array(np.concatenate(own).view(np.int64)))],
            ["id", "shingles"])


def _chosen(ws: Workspace, texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts with these ids.

    The ids are stored first: Spark then knows their size, and shuffles whole
    texts only if there are too many ids to broadcast.
    """
    return texts.join(ws.store(ids.distinct(), "chosen_ids"), "id", "left_semi")


def _confirmed(ws: Workspace, texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    sets = (_chosen(ws, texts, pairs.select(F.explode(F.array("a", "b")).alias("id")))
                 .mapInArrow(_sets, "id bigint, shingles array<bigint>"))
    one = sets.select(F.col("id").alias("a"), F.col("shingles").alias("sa"))
    two = sets.select(F.col("id").alias("b"), F.col("shingles").alias("sb"))
    common = F.size(F.array_intersect("sa", "sb"))
    return (pairs.join(one, "a").join(two, "b")
                 .where(100 * common >= SIMILARITY_PERCENT * (F.size("sa") + F.size("sb") - common))
                 .select("a", "b"))


def _similar(one: np.ndarray, two: np.ndarray) -> bool:
    """Whether two sorted sets are similar enough; equal cut hashes can only add to that."""
    at = np.minimum(np.searchsorted(two, one), len(two) - 1)
    common = np.count_nonzero(two[at] == one)
    return 100 * common >= SIMILARITY_PERCENT * (len(one) + len(two) - common)


def _likely_pairs(members: pa.Table, best_only: bool) -> pa.Table:
    """Pairs of an asking member and one of another component whose signatures agree enough.

    With ``best_only``, each asking member gives its most similar partner of each component.
    """
    asks = members.column("asks").to_numpy(zero_copy_only=False)
    ids, n = members.column("id").to_numpy(), members.column("n_shingles").to_numpy()
    component = members.column("component_id").to_numpy()
    bins = np.frombuffer(b"".join(members.column("bins").to_pylist()), np.uint8).reshape(len(ids), -1)
    hashes = [np.frombuffer(x, np.uint32) if x else None for x in members.column("hashes").to_pylist()]
    told = np.flatnonzero(~asks)
    out = [np.zeros((0, 2), np.int64)]
    for k in np.flatnonzero(asks):
        other = told[(component[told] != component[k]) & (
            100 * np.minimum(n[told], n[k]) >= SIMILARITY_PERCENT * np.maximum(n[told], n[k]))]
        shared = (bins[other] == bins[k]).sum(axis=1)
        other, shared = other[shared >= SHARED_BINS], shared[shared >= SHARED_BINS]
        if hashes[k] is not None and len(other):
            whole = [hashes[x] is None or _similar(hashes[x], hashes[k]) for x in other]
            other, shared = other[whole], shared[whole]
        if best_only and len(other):
            order = np.lexsort((-shared, component[other]))
            own = component[other][order]
            other = other[order[np.concatenate(([True], own[1:] != own[:-1]))]]
        out.append(np.column_stack((np.maximum(ids[other], ids[k]), np.minimum(ids[other], ids[k]))))
    a, b = np.unique(np.concatenate(out), axis=0).T
    return pa.table({"a": pa.array(a), "b": pa.array(b)})


def _split_buckets(buckets: DataFrame, components: DataFrame, askers: DataFrame | None = None) -> DataFrame:
    """Members of the buckets that span components, which of them ask, and how many blocks these take.

    Those outside a bucket's most frequent component ask, or else the ``askers`` (id) given.
    """
    if askers is not None:
        asking = buckets.join(askers, "id", "left_semi").groupBy("key").agg(F.count("*").alias("asking"))
        buckets = buckets.join(asking, "key", "left_semi")
    placed = (buckets.select("key", "id").join(components, "id", "left")
                     .withColumn("component_id", F.coalesce("component_id", "id")))
    split = (placed.groupBy("key", "component_id").agg(F.count("*").alias("n"))
                   .groupBy("key").agg(F.max_by("component_id", "n").alias("main"), F.count("*").alias("parts"),
                                       F.sum("n").alias("members"), (F.sum("n") - F.max("n")).alias("asking"))
                   .where("parts > 1"))
    if askers is None:
        placed = placed.join(split, "key").withColumn("asks", F.col("component_id") != F.col("main"))
    else:
        placed = (placed.join(split.drop("asking").join(asking, "key"), "key")
                        .join(askers.withColumn("asks", F.lit(True)), "id", "left").fillna(False, ["asks"]))
    return placed.select("key", "id", "component_id", "asks", F.ceil(F.col("members") / BLOCK_MEMBERS).alias("rows"),
                         F.ceil(F.col("asking") / BLOCK_MEMBERS).alias("columns"))


def _pairs_across(split: DataFrame, looks: DataFrame, best_only: bool) -> DataFrame:
    """Likely pairs (a, b) that share a bucket but no component.

    In each bucket, the asking members are compared with all others, in blocks
    of about BLOCK_MEMBERS on either side.
    """
    members = split.join(looks, "id")
    columns = ["key", "id", "n_shingles", "component_id", "bins", "hashes"]

    def dealt(own: str, others: str) -> list[F.Column]:
        return [F.pmod(F.xxhash64("id"), own).alias(own[:-1]),
                F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(others) - 1)).alias(others[:-1])]

    told = members.select(*columns, F.lit(False).alias("asks"), *dealt("rows", "columns"))
    asking = members.where("asks").select(*columns, F.lit(True).alias("asks"), *dealt("columns", "rows"))
    return (told.unionByName(asking).groupBy("key", "row", "column")
                .applyInArrow(lambda table: _likely_pairs(table, best_only), "a bigint, b bigint").distinct())


def near_duplicates(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """One row per input row: id, n_shingles, component_id and kept.

    Two texts are linked when their sets of five-word shingles (letters A-Z
    count as a-z) have a similarity of at least 0.75; a component is what links
    reach.  ``kept`` marks the row whose id is its component's smallest.  A null
    or empty text has no shingles and is linked with nothing.  A null id gives
    a null component and is never kept.  Rows that repeat an id count as one
    document with every text given for it.  An empty table gives no rows; other
    columns are ignored.
    """
    ws = Workspace(spark)
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"),
                        F.col(text_column).alias("text"))
    sketches = ws.store(texts.mapInArrow(
        _sketches, "id bigint, n_shingles bigint, set_1 bigint, set_2 bigint, bands array<bigint>"),
        "sketches")
    # Texts with equal sets are one: the smallest id stands for all of them.
    stand_ins = ws.store(
        sketches.where("n_shingles > 0 and id is not null")
                .groupBy("set_1", "set_2", "n_shingles").agg(F.min("id").alias("stand_in")), "sets")
    members = (sketches.join(stand_ins.select(F.col("stand_in").alias("id"), "set_1", "set_2"),
                             ["id", "set_1", "set_2"], "left_semi")
                       .select("id", F.explode("bands").alias("key")))
    hubs = members.groupBy("key").agg(F.min("id").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    buckets = ws.store(members.join(hubs, "key"), "buckets")
    # The hubs that share most bands with a text are likely the most similar.
    by_bands = Window.partitionBy("id").orderBy(F.desc("bands"), "hub")     # at most BANDS rows each
    pairs = ws.store(
        buckets.where("id <> hub").groupBy("id", "hub").agg(F.count("*").alias("bands"))
               .withColumn("place", F.row_number().over(by_bands)).where(F.col("place") <= HUBS)
               .select(F.col("id").alias("a"), F.col("hub").alias("b")), "pairs")
    links = ws.store(_confirmed(ws, texts, pairs), "confirmed")
    components = connected_components(ws, links)

    # Buckets that still span components: first each member's best partners there, then all that are left.
    split = ws.store(_split_buckets(buckets, components), "split_buckets")
    looks = ws.store(_chosen(ws, texts, split.select("id"))
                          .mapInArrow(_looks, "id bigint, n_shingles bigint, bins binary, hashes binary"), "looks")
    for best_only in (True, False):
        likely = ws.store(_pairs_across(split, looks, best_only), "likely_pairs")
        across = ws.store(likely.join(pairs, ["a", "b"], "left_anti"), "pairs_across")
        more = ws.store(_confirmed(ws, texts, across).distinct(), "confirmed_across")
        if not more.isEmpty():
            links = links.unionByName(more)
            components = connected_components(ws, links)
        # Pairs refused before this pass count too: such a text named no other partner in it.
        refused = likely.join(more, ["a", "b"], "left_anti")
        if not best_only or refused.isEmpty():
            break       # every proposed pair joined its components, so none is left
        # Only texts whose best partner was refused can have another one there.
        pairs = pairs.unionByName(across)
        split = ws.store(_split_buckets(buckets, components, refused.select(
            F.explode(F.array("a", "b")).alias("id")).distinct()), "split_buckets")

    stood_for = (stand_ins.join(components.withColumnRenamed("id", "stand_in"), "stand_in", "left")
                          .select("set_1", "set_2", "n_shingles",
                                  F.coalesce("component_id", "stand_in").alias("component_id")))
    return (sketches.drop("bands").join(stood_for, ["set_1", "set_2", "n_shingles"], "left")
            .select(F.col("id").alias(id_column), "n_shingles",
                    F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(False))))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_duplicates(spark, read_table(spark, data_dir, "documents"))
