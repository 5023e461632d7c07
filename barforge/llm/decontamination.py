"""Find benchmark passages in documents, verbatim or slightly edited.

Texts are compared as lower-case letters and digits with single spaces.  Each
benchmark item is cut into overlapping segments.  By the q-gram lemma, a region
within ``edits`` edits of a segment shares at least ``length - q + 1 - q *
edits`` of its q-grams, on neighbouring diagonals.  So shared q-grams are
counted in overlapping bands of diagonals, bands under that bound are dropped,
and the rest is verified by banded alignment.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from barforge.llm.hashing import text_chunks
from barforge.sources.tables import read_table

Q = 10
SEGMENT, STRIDE = 100, 50
EDIT_SHARE = 0.08
MIN_ITEM = 20           # letters; shorter items occur by chance
BLOCK_BYTES = 4 << 20   # benchmark text held by a task at a time

_CHARS = np.full(256, 32, np.uint8)
_CHARS[48:58] = np.arange(48, 58)
_CHARS[65:91] = np.arange(97, 123)
_CHARS[97:123] = np.arange(97, 123)
_CHARS[128:] = np.arange(128, 256)


def plain_text(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Comparable bytes, the texts' offsets in them, and each byte's place in ``data``."""
    plain = _CHARS[data]
    # The second byte of a capital letter from À to Þ becomes that of the small letter.
    capital = np.flatnonzero((data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
                             & (data[:-1] == 0xC3)) + 1
    plain[capital] += 0x20
    keep = plain != 32
    keep[1:] |= keep[:-1].copy()
    place = np.flatnonzero(keep)
    return plain[place], np.searchsorted(place, offsets), place


def gram_keys(plain: np.ndarray) -> np.ndarray:
    """A 64-bit key for the Q bytes from each position; the last Q - 1 have none."""
    n = len(plain) - Q + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    two = plain[:-1].astype(np.uint64) | plain[1:].astype(np.uint64) << np.uint64(8)
    four = two[:-2] | two[2:] << np.uint64(16)
    eight = four[:-4] | four[4:] << np.uint64(32)
    key = (eight[:n] ^ two[8:8 + n] * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xD6E8FEB86659FD93)
    return key ^ key >> np.uint64(32)


@dataclass
class BenchmarkIndex:
    """The segments of some benchmark items and the places of their q-grams."""

    items: np.ndarray       # each segment's item number
    letters: np.ndarray     # segments, one a row, zero-padded
    lengths: np.ndarray
    edits: np.ndarray
    needed: np.ndarray      # q-grams that a region must share
    grams: np.ndarray       # sorted distinct keys
    first: np.ndarray       # each gram's first place; one more at the end
    segments: np.ndarray    # places: segment and position in it
    positions: np.ndarray
    seen: np.ndarray        # which values of a key's top 22 bits occur

    @staticmethod
    def build(texts: list[str]) -> "BenchmarkIndex":
        items, parts = [], []
        for k, text in enumerate(texts):
            data = np.frombuffer(text.encode(), np.uint8)
            plain = plain_text(data, np.array([0, len(data)]))[0] if len(data) else data
            plain = plain[:-1] if len(plain) and plain[-1] == 32 else plain
            if len(plain) < MIN_ITEM:
                continue
            starts = {*range(0, max(len(plain) - SEGMENT, 0) + 1, STRIDE), max(len(plain) - SEGMENT, 0)}
            parts += [plain[s:s + SEGMENT] for s in sorted(starts)]
            items += [k] * len(starts)
        letters = np.zeros((len(parts), SEGMENT), np.uint8)
        for row, part in zip(letters, parts):
            row[:len(part)] = part
        lengths = np.array([len(p) for p in parts], np.int64)
        edits = (lengths * EDIT_SHARE).astype(np.int64)
        keys = [gram_keys(p) for p in parts]
        key = np.concatenate([np.zeros(0, np.uint64), *keys])
        order = np.argsort(key, kind="stable")
        grams, first = np.unique(key[order], return_index=True)
        seen = np.zeros(1 << 22, bool)
        seen[grams >> np.uint64(42)] = True
        return BenchmarkIndex(
            np.array(items, np.int64), letters, lengths, edits, lengths - Q + 1 - Q * edits,
            grams, np.append(first, len(key)),
            np.repeat(np.arange(len(parts)), [len(k) for k in keys])[order],
            np.concatenate([np.zeros(0, np.int64), *[np.arange(len(k)) for k in keys]])[order], seen)


def align(index: BenchmarkIndex, segment: np.ndarray, plain: np.ndarray, start: np.ndarray,
          low: np.ndarray, high: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Fewest edits from each segment to a stretch of text, and where that ends.

    The stretch begins at ``start`` or up to ``width`` bytes on, may drift as
    far, and lies between ``low`` and ``high``.
    """
    steps = np.arange(width)
    cost = np.zeros((len(segment), width), np.int32)
    best, end = np.full(len(segment), 1 << 20), np.zeros(len(segment), np.int64)
    for i in range(int(index.lengths[segment].max(initial=0)) + 1):
        done = index.lengths[segment] == i
        if done.any():
            best[done] = cost[done].min(axis=1)
            end[done] = start[done] + i + cost[done].argmin(axis=1)
        if i == SEGMENT:
            break
        at = start[:, None] + i + steps
        inside = (at >= low[:, None]) & (at < high[:, None])
        same = inside & (plain[np.clip(at, 0, len(plain) - 1)] == index.letters[segment, i][:, None])
        skip = np.concatenate((cost[:, 1:], np.full((len(cost), 1), 1 << 20, np.int32)), axis=1) + 1
        cost = np.minimum(cost + ~same, skip)
        cost = np.minimum.accumulate(cost - steps, axis=1) + steps
    return best, end


def find_items(index: BenchmarkIndex, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Rows of (text, item, edits, start byte, end byte) for the segments found; bytes count from the text's start."""
    begin = offsets
    plain, offsets, place = plain_text(data, offsets)
    keys = gram_keys(plain)
    hit = np.flatnonzero(index.seen[keys >> np.uint64(42)]) if len(index.grams) else np.zeros(0, int)
    found = np.searchsorted(index.grams, keys[hit])
    known = index.grams[np.minimum(found, len(index.grams) - 1)] == keys[hit] if len(hit) else hit > 0
    hit, found = hit[known], found[known]
    text = np.searchsorted(offsets, hit, side="right") - 1
    whole = hit + Q <= offsets[text + 1]
    hit, found, text = hit[whole], found[whole], text[whole]
    # One row for each place of each gram in a segment.
    times = index.first[found + 1] - index.first[found]
    row = np.repeat(np.arange(len(hit)), times)
    at = np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times) + index.first[found][row]
    segment, diagonal = index.segments[at], hit[row] - index.positions[at]
    width = index.edits[segment] + 1
    band = diagonal // width
    segment, text, band = np.tile(segment, 2), np.tile(text[row], 2), np.concatenate((band, band - 1))
    key = (segment * (len(offsets) + 1) + text) * (len(plain) + 2 * SEGMENT) + band + SEGMENT
    _, one, shared = np.unique(key, return_index=True, return_counts=True)
    one = one[shared >= index.needed[segment[one]]]
    out = []
    for k in range(0, len(one), 4096):
        s, t, b = segment[one[k:k + 4096]], text[one[k:k + 4096]], band[one[k:k + 4096]]
        edits = index.edits[s]
        best, end = align(index, s, plain, b * (edits + 1) - edits, offsets[t], offsets[t + 1],
                          int(4 * index.edits.max()) + 3)
        good = best <= edits
        start = np.maximum(end - index.lengths[s], offsets[t])[good]
        out.append(np.stack([t[good], index.items[s[good]], best[good], place[start] - begin[t[good]],
                             place[np.maximum(end[good] - 1, start)] + 1 - begin[t[good]]], axis=1))
    return np.concatenate([np.zeros((0, 5), np.int64), *out])


def _search(spark: SparkSession, texts: DataFrame, block: list) -> DataFrame:
    shared = spark.sparkContext.broadcast(BenchmarkIndex.build([r.text or "" for r in block]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in text_chunks(batch.column("text")):
                found = find_items(shared.value, data, offsets)
                if len(found):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id").take(pa.array(found[:, 0] + first)),
                         *[pa.array(found[:, c]) for c in range(1, 5)]],
                        ["id", "item", "edits", "start_byte", "end_byte"])

    found = texts.mapInArrow(run, "id bigint, item bigint, edits bigint, start_byte bigint, end_byte bigint")
    names = spark.createDataFrame([(k, r.item_id) for k, r in enumerate(block)],
                                  "item bigint, item_id bigint")
    return found.join(F.broadcast(names), "item")


def benchmark_passages(spark: SparkSession, docs: DataFrame, benchmark: DataFrame,
                       id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document and benchmark item found in it.

    Columns: the document's id, item_id, n_segments (matched segments of the
    item), edits (fewest in a segment) and the byte range of the text that they
    cover.  A segment of up to 100 letters is found where 8 % of edits or fewer
    lead to it.  Items under 20 letters are not searched for.  Null and empty
    texts hold nothing; rows with a null id are reported under a null id;
    repeated rows and items give one row for each id pair.  The benchmark is
    searched in blocks of a bounded size, each against all documents.
    """
    texts = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    items = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    found = None
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).collect()
        part = _search(spark, texts, block)
        found = part if found is None else found.unionByName(part)
    return (found.groupBy(F.col("id").alias(id_column), "item_id")
                 .agg(F.count("*").alias("n_segments"), F.min("edits").alias("edits"),
                      F.min("start_byte").alias("start_byte"), F.max("end_byte").alias("end_byte")))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return benchmark_passages(spark, read_table(spark, data_dir, "documents"),
                              read_table(spark, data_dir, "benchmark"))
