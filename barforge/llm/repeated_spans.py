"""Remove bytes that are part of a long string found more than once, exactly.

Every string of 400 bytes is assigned to one fingerprint inside it, the first
smallest hash of its 16-byte grams, which cuts texts into regions: runs of
strings with one fingerprint.  Equal strings sit in the same place around equal
fingerprints.  So regions that are equal as a whole repeat all their strings,
and other regions can share a string only if they share most of it around the
fingerprint; one of each kind of those goes into a shard.

A fingerprint of a common passage amid different texts can have any number of
different regions.  Theirs are cut into pieces by how far the strings start
before the fingerprint, and compared only where the pieces share the bytes that
all their strings have in common.  Crowded pieces are cut again, in the end into
single strings, so no shard grows with a passage's copies.

A shard's suffixes are sorted by induction from its leftmost smaller suffixes,
the common prefixes of neighbours are computed in text order, and strings whose
common prefix has 400 bytes are repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from barforge.llm.hashing import mix, prefix_hash, span_hash, text_chunks
from barforge.sources.tables import read_table
from barforge.workspace import Workspace

LENGTH, GRAM = 400, 16
TIER = 77                               # 5 tiers of starts hold all 385 places of a fingerprint
TIERS = -(-(LENGTH - GRAM + 1) // TIER)
CORE = LENGTH - TIER + 1
SHARD_REGIONS = 1000                    # on average
GROUP_REGIONS = 250                     # that must meet in one shard; more are cut into pieces
PIECES = (TIER, 11, 1)                  # string starts in a piece, each a part of the one before
_KIND = ["hash_1", "hash_2"]


def _smallest(key: np.ndarray, width: int) -> np.ndarray:
    """Place of the first smallest key in every window of ``width`` keys."""
    # The smallest of 1, 2, 4 ... keys on, then of two such runs that cover a window.
    best, size = np.arange(len(key)), 1
    while 2 * size <= width:
        left, right = best[:len(best) - size], best[size:]
        best, size = np.where(key[right] < key[left], right, left), 2 * size
    left, right = best[:len(key) - width + 1], best[width - size:]
    return np.where(key[right] < key[left], right, left)


def regions(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text, first string, number of strings, hash, other hash, fingerprint, its place, keys) of every region.

    A region's bytes go from its first string's start to its last one's end.
    Two regions share a string only if they are equal or share a key.  A key
    stands for the CORE bytes that all strings have in common whose start is
    about as far before the fingerprint; 0 where a region has no such string.
    """
    if len(data) < LENGTH:
        none = np.zeros(0, np.int64)
        return none, none, none, none, none, none, none, np.zeros((0, TIERS), np.int64)
    prefix = prefix_hash(data, fold_case=False)
    at = np.arange(len(data) - GRAM + 1)
    grams = span_hash(prefix, at, at + GRAM)
    owner = _smallest(grams, LENGTH - GRAM + 1)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(owner)]
    new = np.concatenate(([True], (owner[1:] != owner[:-1]) | (text[1:] != text[:-1])))
    low = np.flatnonzero(new)
    high = np.minimum(np.append(low[1:], len(owner)) - 1, offsets[text[low] + 1] - LENGTH)
    low, high = low[high >= low], high[high >= low]
    one = span_hash(prefix, low, high + LENGTH)
    # With a second hash of other values, equal hashes mean equal regions.
    two = span_hash(prefix_hash(data ^ np.uint8(0x5A), fold_case=False), low, high + LENGTH)
    anchor, keys = owner[low], np.zeros((len(low), TIERS), np.uint64)
    for k in range(TIERS):
        near, far = k * TIER, (k + 1) * TIER - 1       # string starts, counted back from the fingerprint
        held = (anchor - high <= far) & (anchor - low >= near)
        start = (anchor - near)[held]
        keys[held, k] = mix(span_hash(prefix, start, start + CORE) + np.uint64(k + 1))
    return text[low], low, high - low + 1, one.view(np.int64), two.view(np.int64), grams[anchor].view(np.int64), \
        anchor - low, keys.view(np.int64)


def _find_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, _, data, offsets in text_chunks(batch.column("text")):
            text, low, strings, one, two, fingerprint, back, keys = regions(data, offsets)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(low) + 1, dtype=np.int32) * TIERS), pa.array(keys.ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").take(pa.array(text + first)), pa.array((low - offsets[text]).astype(np.int32)),
                 pa.array(strings.astype(np.int32)), pa.array(one), pa.array(two), pa.array(fingerprint),
                 pa.array(back.astype(np.int32)), lists],
                ["row", "low", "strings", "hash_1", "hash_2", "fingerprint", "back", "keys"])


def _pieces(width: int):
    """Cut regions or pieces into pieces of up to ``width`` string starts.

    ``back`` is how far the first string starts before the fingerprint.  The key
    stands for the bytes that all strings of such a piece have in common.
    """
    core = LENGTH - width + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 2000):
                part = batch.slice(k, 2000)
                raw = part.column("bytes").to_pylist()
                size, back = np.array([len(x) for x in raw]), part.column("back").to_numpy().astype(np.int64)
                offset = np.cumsum(size) - size
                prefix = prefix_hash(np.frombuffer(b"".join(raw), np.uint8), fold_case=False)
                out = []
                for near in range(0, LENGTH - GRAM + 1, width):
                    first = np.maximum(back - near - width + 1, 0)
                    last = np.minimum(back - near, size - LENGTH)
                    own = np.flatnonzero(first <= last)
                    start = (offset + back)[own] - near
                    key = mix(span_hash(prefix, start, start + core) + np.uint64(near + 1))
                    out.append((own, first[own], last[own], key.view(np.int64)))
                own, first, last, key = (np.concatenate(x) for x in zip(*out))
                held = [raw[r][a:b] for r, a, b in zip(own.tolist(), first.tolist(), (last + LENGTH).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c).take(pa.array(own)) for c in _KIND),
                     pa.array((part.column("from").to_numpy()[own] + first).astype(np.int32)),
                     pa.array((last - first + 1).astype(np.int32)), pa.array((back[own] - first).astype(np.int32)),
                     pa.array(key), pa.array(held, pa.binary())], [*_KIND, "from", "n", "back", "key", "bytes"])
    return run


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Sorted suffixes of an integer text, by induced sorting."""
    n = len(text)
    if n < 2:
        return np.arange(n)
    after = np.append(text[1:], -1)
    # A suffix is smaller than the next one if its first differing neighbour says so.
    differs = np.flatnonzero(text != after)
    smaller = (text < after)[differs[np.searchsorted(differs, np.arange(n))]]
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    counts = np.bincount(text)
    ends = np.cumsum(counts)
    heads = ends - counts

    def induce(start: np.ndarray) -> np.ndarray:
        """Sort all suffixes, given the order of the leftmost smaller ones."""
        out = np.full(n, -1)
        by_letter = np.argsort(text[start], kind="stable")
        own = np.bincount(text[start], minlength=len(counts))
        sorted_start = start[by_letter]
        cut = np.concatenate(([0], np.cumsum(own)))
        free = heads.copy()

        def place(found: np.ndarray, step: int) -> None:
            """Put suffixes, in this order, at the free ends of their letters' buckets."""
            letter = text[found]
            order = np.argsort(letter, kind="stable")
            found, letter = found[order], letter[order]
            first = np.searchsorted(letter, letter)
            rank = np.arange(len(found)) - first
            out[free[letter] + step * rank] = found
            np.add.at(free, letter, step)

        def larger(found: np.ndarray) -> np.ndarray:
            before = found[found > 0] - 1
            return before[~smaller[before]]

        place(np.array([n - 1]), 1)     # the last suffix is larger than the empty one after it
        for c in np.flatnonzero(counts):
            done = heads[c]
            while done < free[c]:       # a letter's bucket may feed itself
                wave, done = out[done:free[c]], free[c]
                place(larger(wave), 1)
            place(larger(sorted_start[cut[c]:cut[c + 1]]), 1)
        free[:] = ends - 1
        for c in np.flatnonzero(counts)[::-1]:
            done = ends[c] - 1
            while done > free[c]:
                wave, done = out[free[c] + 1:done + 1][::-1], free[c]
                before = wave[wave > 0] - 1
                place(before[smaller[before]], -1)
            rest = out[heads[c]:free[c] + 1][::-1]      # the larger ones of this letter
            before = rest[rest > 0] - 1
            place(before[smaller[before]], -1)
        return out

    if len(leftmost) > 1:
        # Equal substrings between leftmost smaller suffixes get equal names.
        rough = induce(leftmost)
        is_start = np.zeros(n, bool)
        is_start[leftmost] = True
        ordered = rough[is_start[rough]]
        following = np.full(n, n)
        following[leftmost[:-1]] = leftmost[1:]
        length = np.minimum(following[ordered] + 1, n) - ordered
        prefix = np.zeros(n + 1, np.uint64)
        np.cumsum((text.astype(np.uint64) + np.uint64(1)) * _powers(n), out=prefix[1:])
        value = (prefix[ordered + length] - prefix[ordered]) * _powers(n)[n - 1 - ordered]
        new = np.concatenate(([True], (value[1:] != value[:-1]) | (length[1:] != length[:-1])))
        name = np.empty(n, np.int64)
        name[ordered] = np.cumsum(new) - 1
        names = name[leftmost]
        if new.all():
            leftmost = ordered
        else:
            leftmost = leftmost[_sort_names(names)]
    return induce(leftmost)


_kept = np.ones(1, np.uint64)


def _powers(n: int) -> np.ndarray:
    global _kept
    if len(_kept) < n:
        steps = np.full(2 * n, 0x9E3779B97F4A7C15, np.uint64)
        steps[0] = 1
        _kept = np.cumprod(steps, dtype=np.uint64)
    return _kept[:n]


def _sort_names(names: np.ndarray) -> np.ndarray:
    """Order of the suffixes of a text of names, by doubling the compared length.

    Names are as many as the text is long, so bucket by bucket induction would
    take a step for each; here each step sorts all names at once.
    """
    rank, size = names, 1
    while True:
        after = np.zeros(len(rank), np.int64)
        after[:-size] = rank[size:] + 1
        key = rank * (len(rank) + 2) + after
        order = np.argsort(key, kind="stable")
        new = np.concatenate(([0], np.cumsum(key[order][1:] != key[order][:-1])))
        rank = np.empty(len(rank), np.int64)
        rank[order] = new
        if new[-1] == len(rank) - 1:
            return order
        size *= 2


def repeated_starts(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Which suffixes share ``length`` symbols with another, from common prefixes in text order.

    A common prefix shrinks by one from a suffix to the next unless a new
    neighbour begins it, so symbols are compared only there.
    """
    n = len(text)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    at = np.arange(n)
    begins = (before <= 0) | (np.append(-2, before[:-1]) + 1 != before) | (at == 0)
    begins[1:] |= text[:-1] != text[np.maximum(before[1:] - 1, 0)]
    start = np.flatnonzero(begins & (before >= 0))
    shared, alive = np.zeros(n, np.int64), np.arange(len(start))
    # Compare on from each beginning; runs are cut at the text's end.
    while len(alive):
        a, b = start[alive] + shared[start[alive]], before[start[alive]] + shared[start[alive]]
        good = (a < n) & (b < n)
        good[good] = text[a[good]] == text[b[good]]
        alive = alive[good]
        shared[start[alive]] += 1
    last = np.maximum.accumulate(np.where(begins, at, 0))
    common = np.where(before >= 0, shared[last] - (at - last), 0)
    found = np.zeros(n, bool)
    hit = np.flatnonzero(common >= length)
    found[hit] = True
    found[before[hit]] = True
    return found


def _compare(key: tuple, table: pa.Table) -> pa.Table:
    """Strings of a shard's regions that occur in it more than once, as runs of starts."""
    raw = [np.frombuffer(x, np.uint8).astype(np.int64) for x in table.column("bytes").to_pylist()]
    # A separate symbol after each region keeps matches inside regions.
    text = np.concatenate([np.append(x + len(raw), k) for k, x in enumerate(raw)])
    found = repeated_starts(text, suffix_array(text), LENGTH)
    first = np.concatenate(([0], np.cumsum([len(x) + 1 for x in raw])))
    rows, low, count = [], [], []
    for k in range(len(raw)):
        own = np.flatnonzero(np.diff(np.concatenate(([0], found[first[k]:first[k + 1]].view(np.int8), [0]))))
        rows += [k] * (len(own) // 2)
        low += own[::2].tolist()
        count += (own[1::2] - own[::2]).tolist()
    picked = table.select([*_KIND, "from"]).take(pa.array(rows, pa.int64()))
    start = picked.column("from").to_numpy() + np.array(low, np.int32)
    return picked.select(_KIND).append_column("from", pa.array(start, pa.int32())).append_column("n", pa.array(count, pa.int32()))


def shards(ws: Workspace, variants: DataFrame, sources: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """What to compare by sorting, and runs of strings already known to be repeated.

    The first has (shard, hash_1, hash_2, from, bytes), the second (hash_1,
    hash_2, from, n); ``from`` counts from a region's first string.
    """
    crowded = ws.store(variants.groupBy("fingerprint").agg(F.count("*").alias("n"))
                               .where(F.col("n") > GROUP_REGIONS).select("fingerprint"), "crowded")
    columns = [*_KIND, "from", "back", "key", "bytes"]

    def with_bytes(own: DataFrame) -> DataFrame:
        held = F.substring(F.col("text").cast("binary"), F.col("low") + 1, F.col("strings") + LENGTH - 1)
        return own.join(sources, "row").select(*_KIND, F.lit(0).alias("from"), "back", F.col("fingerprint").alias("key"),
                                               held.alias("bytes"))

    n, known = variants.count(), None
    compared = with_bytes(variants.join(crowded, "fingerprint", "left_anti"))
    if not crowded.isEmpty():
        left = with_bytes(variants.join(crowded, "fingerprint", "left_semi"))
        same = ["key", "same_1", "same_2"]
        for width in PIECES:
            cut = (left.mapInArrow(_pieces(width), "hash_1 bigint, hash_2 bigint, from int, n int, back int, "
                                                   "key bigint, bytes binary")
                       .withColumn("same_1", F.xxhash64("bytes")).withColumn("same_2", F.xxhash64(F.lit(1), "bytes")))
            cut = ws.store(cut if width > 1 else cut.drop("bytes"), "pieces")
            kinds = ws.store(cut.groupBy(same).agg(F.count("*").alias("copies")), "piece_kinds")
            # Pieces that are equal as a whole repeat all their strings.
            equal = cut.join(kinds.where("copies > 1").select(same), same, "left_semi").select(*_KIND, "from", "n")
            known = equal if known is None else known.unionByName(equal)
            if width == 1:
                break
            mixed = kinds.groupBy("key").agg(F.count("*").alias("kinds")).where("kinds > 1")
            one = ws.store(cut.dropDuplicates(same).join(mixed, "key").select(*columns, "kinds"), "piece_variants")
            few, left = one.where(F.col("kinds") <= GROUP_REGIONS), one.where(F.col("kinds") > GROUP_REGIONS)
            compared, n = compared.unionByName(few.select(columns)), n + few.count()
            if left.isEmpty():
                break
    shard = F.pmod(F.xxhash64("key"), F.lit(n // SHARD_REGIONS + 1))
    return compared.select(shard.alias("shard"), *_KIND, "from", "bytes"), known


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the repeated strings out of each text and sum up."""
    for batch in batches:
        rows = []
        texts = batch.column("text").cast(pa.binary())
        for text, runs in zip(texts, batch.column("runs")):
            data = text.as_py() or b""
            cut = np.zeros(len(data) + 1, np.int32)
            if runs.is_valid:
                low = runs.values.field("low").to_numpy()
                np.add.at(cut, low, 1)
                np.add.at(cut, low + runs.values.field("n").to_numpy() + LENGTH - 1, -1)
            cut = np.cumsum(cut)[:-1] > 0
            kept = np.frombuffer(data, np.uint8)[~cut].tobytes()
            rows.append((len(data), int(cut.sum()), int((np.diff(np.append(0, cut.view(np.int8))) == 1).sum()), kept))
        size, removed, spans, kept = zip(*rows) if rows else ([], [], [], [])
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(size, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
             pa.array(kept, pa.binary())], ["id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept): each text's UTF-8 bytes without repeats.

    A byte goes if a string of 400 bytes over it also starts anywhere else, in
    the same text or another; all strings are judged on the input.  Null texts
    count as empty.  Each row counts as a text of its own, also if its id is
    null or repeated.  An empty table gives no rows.
    """
    ws = Workspace(spark)
    text = F.coalesce(F.col(text_column), F.lit(""))
    # Equal rows share a key: they hold the same repeats.
    texts = docs.select(F.xxhash64(F.col(id_column), text).alias("row"), F.col(id_column).cast("bigint").alias("id"),
                        text.alias("text"))
    found = ws.store(texts.select("row", "text").mapInArrow(
        _find_regions, "row bigint, low int, strings int, hash_1 bigint, hash_2 bigint, "
                      "fingerprint bigint, back int, keys array<bigint>"), "regions")
    copied = ws.store(found.groupBy(_KIND).agg(F.count("*").alias("copies")).where("copies > 1").select(_KIND), "copied")
    whole = found.join(copied, _KIND, "left_semi").select(
        "row", F.array(F.struct("low", F.col("strings").alias("n"))).alias("runs"))

    keyed = found.select("row", "low", "strings", "fingerprint", "back", *_KIND, F.explode("keys").alias("key")).where("key <> 0")
    mixed = keyed.groupBy("key").agg(F.min("hash_1").alias("a"), F.max("hash_1").alias("b")).where("a < b").select("key")
    variants = ws.store(keyed.join(mixed, "key", "left_semi").dropDuplicates(_KIND), "variants")
    sources = texts.select("row", "text").dropDuplicates(["row"]) if _repeated_rows(texts) else texts.select("row", "text")
    compared, known = shards(ws, variants, sources)
    parts = compared.groupBy("shard").applyInArrow(_compare, "hash_1 bigint, hash_2 bigint, from int, n int")
    if known is not None:
        parts = parts.unionByName(known)
    # One row for each region; copied ones are repeated as a whole already.
    shared = (parts.groupBy(_KIND).agg(F.collect_set(F.struct("from", "n")).alias("shared"))
                   .join(copied, _KIND, "left_anti"))
    part = found.select("row", "low", *_KIND).join(ws.store(shared, "shared_strings"), _KIND).select(
        "row", F.transform("shared", lambda s: F.struct((F.col("low") + s["from"]).alias("low"), s["n"].alias("n"))).alias("runs"))
    runs = whole.unionByName(part).groupBy("row").agg(F.flatten(F.collect_list("runs")).alias("runs"))
    return (texts.join(runs, "row", "left").select("id", "text", "runs")
                 .mapInArrow(_cut, "id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
                 .withColumnRenamed("id", id_column))


def _repeated_rows(texts: DataFrame) -> bool:
    return not texts.groupBy("row").count().where("count > 1").isEmpty()


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without repeated strings of 400 bytes."""
    out = remove_repeats(spark, read_table(spark, data_dir, "documents"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
