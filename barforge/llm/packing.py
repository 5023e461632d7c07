"""Pack tokenised documents into training sequences of a fixed length.

Texts are tokenised word by word: white space always ends a token, so each
distinct word is encoded once.  Documents longer than a sequence are cut; the
pieces are then dealt at random into groups of a bounded size, and each group
is packed by itself: best fit first, then a local search that moves and swaps
documents between underfull sequences so that full ones get fuller until some
are empty.  A group wastes less than one sequence more than packing all at once.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from barforge.llm.hashing import prefix_hash, span_hash, text_chunks, word_spans
from barforge.sources.tables import read_table
from barforge.workspace import Workspace

SEQUENCE_TOKENS = 4096
END_ID = 1
GROUP_PIECES = 40_000
CACHED_WORDS = 1_000_000
_WORD_BYTES = np.zeros(256, bool)      # a full stop or comma after one of these starts a token
_WORD_BYTES[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
_STOPS = np.zeros(256, bool)
_STOPS[[44, 46]] = True
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


class WordTokens:
    """The token ids of every word seen, each encoded once."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.clear()

    def clear(self, folded: bool = True) -> None:
        self.folded = folded
        self.known: dict[int, int] = {}
        self.ids = np.full(1, END_ID, np.uint32)    # word 0 is the end of a document
        self.first = np.array([0, 1])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, each followed by the end id, and the texts' offsets in them."""
        start, end, _ = word_spans(data, offsets)
        cut = np.flatnonzero(_WORD_BYTES[data[:-1]] & _STOPS[data[1:]]) + 1
        cut = np.setdiff1d(cut, offsets, assume_unique=False)
        start, end = np.sort(np.concatenate((start, cut))), np.sort(np.concatenate((end, cut)))
        texts = np.searchsorted(start, offsets)
        # Case never matters but in the special tokens' own strings.
        raw = data.tobytes()
        fold_case = b"<|" not in raw
        if fold_case != self.folded:
            self.clear(fold_case)
        words, one, each = np.unique(span_hash(prefix_hash(data, fold_case), start, end),
                                     return_index=True, return_inverse=True)
        if len(self.known) > CACHED_WORDS:
            self.clear(fold_case)
        words = words.tolist()
        new = [k for k, h in enumerate(words) if h not in self.known]
        if new:
            found = self.tokenizer.encode_batch_fast(
                [raw[start[one[k]]:end[one[k]]].decode() for k in new], add_special_tokens=False)
            ids = [x.ids for x in found]
            self.known.update(zip((words[k] for k in new),
                                  range(len(self.first) - 1, len(self.first) - 1 + len(new))))
            self.first = np.concatenate(
                (self.first, self.first[-1] + np.cumsum([len(x) for x in ids])))
            self.ids = np.concatenate(
                (self.ids, np.fromiter((i for x in ids for i in x), np.uint32)))
        word = np.array([self.known[h] for h in words], np.int64)[each]
        word = np.insert(word, texts[1:], 0)
        length = self.first[word + 1] - self.first[word]
        ends = np.concatenate(([0], np.cumsum(length)))
        place = np.arange(ends[-1]) + np.repeat(self.first[word] - ends[:-1], length)
        return self.ids[place], ends[texts + np.arange(len(texts))]


_word_tokens: dict[str, WordTokens] = {}


def _tokens(tokenizer_json: str) -> WordTokens:
    """The words that this worker process has met, in this task or an earlier one."""
    if tokenizer_json not in _word_tokens:
        _word_tokens.clear()
        _word_tokens[tokenizer_json] = WordTokens(tokenizer_json)
    return _word_tokens[tokenizer_json]


def tokenized_pieces(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Each document's pieces of at most SEQUENCE_TOKENS ids (PIECES)."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens(shared.value)
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column("text")):
                ids, bounds = tokens.encode(data, offsets)
                rows = [(row, at - a, min(b - at, SEQUENCE_TOKENS))
                        for row, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist()))
                        for at in range(a, b, SEQUENCE_TOKENS)]
                row, start, length = np.array(rows, np.int64).T
                raw = memoryview(ids.astype("<u4").tobytes())
                at = (bounds[row] + start) * 4
                sums = [zlib.crc32(raw[a:b]) for a, b in zip(at.tolist(), (at + length * 4).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row + first)),
                     pa.array((start // SEQUENCE_TOKENS).astype(np.int32)), pa.array(start),
                     pa.array(length), pa.array(sums, pa.int64())],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.mapInArrow(run, PIECES)


def best_fit(sizes: list[int], room: int) -> list[list[int]]:
    """Place items, largest first, each in the fullest bin that has room for it."""
    bins: list[list[int]] = []
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set if a bin has room r
    for item in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        size = sizes[item]
        fits = rooms >> size
        if fits:
            left = size + (fits & -fits).bit_length() - 1
            at = by_room[left].pop()
            if not by_room[left]:
                rooms ^= 1 << left
        else:
            left, at = room, len(bins)
            bins.append([])
        bins[at].append(item)
        left -= size
        by_room.setdefault(left, []).append(at)
        rooms |= 1 << left
    return bins


def empty_bins(bins: list[list[int]], sizes: list[int], room: int) -> list[list[int]]:
    """Empty underfull bins by moving and swapping their items into fuller ones.

    Each step moves an item out, swaps one for a smaller one, or swaps two for
    a larger one that is smaller than both together.  It makes a fuller bin
    fuller, so the sum of squared fills grows with every step and the search
    ends.  It stops when no fewer bins could hold the items.
    """
    size = np.array(sizes, np.int64)
    least = -(-int(size.sum()) // room)
    where = np.zeros(len(size), np.int64)
    for b, own in enumerate(bins):
        where[own] = b
    fill = np.bincount(where, size, len(bins)).astype(np.int64)
    members = [set(own) for own in bins]

    def put(item: int, to: int) -> None:
        members[where[item]].discard(item)
        members[to].add(item)
        fill[where[item]] -= size[item]
        fill[to] += size[item]
        where[item] = to

    def step(source: int) -> bool:
        """One improving step out of a bin; False if there is none."""
        free = room - fill
        usable = (fill >= fill[source]) & (free > 0)
        usable[source] = False
        own = sorted(members[source], key=lambda k: -size[k])
        for item in own:
            fits = np.flatnonzero(usable & (free >= size[item]))
            if len(fits):
                put(item, int(fits[free[fits].argmin()]))
                return True
        others = np.flatnonzero(usable[where])
        if not len(others):
            return False
        most = size[others] + free[where[others]]
        pairs = [(a,) for a in own] + [(a, b) for k, a in enumerate(own[:8]) for b in own[k + 1:8]]
        for out in pairs:
            total = int(size[list(out)].sum())
            good = np.flatnonzero((size[others] < total) & (most >= total))
            if len(good):
                back = int(others[good[size[others[good]].argmin()]])
                to = int(where[back])
                put(back, source)
                for item in out:
                    put(item, to)
                return True
        return False

    count, improved = len(bins), True
    while improved and count > least:
        improved = False
        for source in np.argsort(fill, kind="stable").tolist():
            if not members[source] or fill[source] == room:
                continue
            while members[source] and step(source):
                improved = True
            if not members[source]:
                count -= 1
                if count <= least:
                    break
    return [sorted(own) for own in members if own]


def _pack(key: tuple, pieces: pa.Table) -> pa.Table:
    sizes = pieces.column("length").to_pylist()
    bins = empty_bins(best_fit(sizes, SEQUENCE_TOKENS), sizes, SEQUENCE_TOKENS)
    sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for number, own in enumerate(bins):
        at = 0
        for item in own:
            sequence[item], offset[item] = (key[0].as_py() << 32) + number, at
            at += sizes[item]
    return (pieces.drop_columns(["part"]).append_column("sequence_id", pa.array(sequence))
                  .append_column("offset", pa.array(offset)))


def pack_documents(spark: SparkSession, docs: DataFrame, tokenizer_path: str | None = None,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per piece of a document, with its place in a sequence.

    Columns: doc_id, piece, start, length, ids_crc32 (of the ids as little-endian
    unsigned 32-bit numbers), sequence_id and offset.  A null or empty text is
    the end id alone.  Rows with a null or repeated id are packed as documents
    of their own.  An empty table gives no rows; other columns are ignored.
    ``tokenizer_path`` defaults to word_bpe_49k.json in $TOKENIZER_DIR; the file
    is read by the driver only.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    pieces = Workspace(spark).store(
        tokenized_pieces(docs.select(F.col(id_column).cast("bigint").alias("doc_id"),
                                     F.col(text_column).alias("text")), tokenizer_json), "pieces")
    groups = pieces.count() // GROUP_PIECES + 1
    part = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups))
    return (pieces.withColumn("part", part).groupBy("part")
                  .applyInArrow(_pack, f"{PIECES}, sequence_id bigint, offset bigint"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences."""
    return pack_documents(spark, read_table(spark, data_dir, "documents"))
