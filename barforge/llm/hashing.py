"""Vectorised hashing of the words and byte windows of whole texts.

The functions here run inside Spark tasks on one Arrow batch at a time.  They
look at texts as UTF-8 bytes, a few megabytes at a time, so memory stays
bounded by that size and by the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 21
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
# A fixed random 64-bit value for each byte; where case is folded, A-Z have those of a-z.
_EXACT = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _EXACT[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** n modulo 2**64; kept for sizes up to the chunk size."""
    have = _powers.get(base)
    if have is None or len(have) <= n:
        steps = np.full(max(n, CHUNK_BYTES) + 1, base, np.uint64)
        steps[0] = 1
        have = np.cumprod(steps, dtype=np.uint64)
        if n <= CHUNK_BYTES:
            _powers[base] = have
    return have


def prefix_hash(data: np.ndarray, fold_case: bool = True) -> np.ndarray:
    """Running polynomial hash, from which ``span_hash`` takes any span's hash."""
    values = _FOLDED if fold_case else _EXACT
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _power(_BASE, len(data))[:len(data)], out=out[1:])
    return out


def span_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each span's bytes, the same wherever the span stands."""
    return mix((prefix[end] - prefix[start]) * _power(_INVERSE, len(prefix))[start]
               + (end - start).astype(np.uint64))


def slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of a few rows, so that what a task derives from them stays small."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def text_chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of runs of rows of about ``size`` bytes.

    A null text counts as empty.  A single longer text forms its own chunk.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        end = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        end = min(max(end, first + 1), len(texts))
        own = offsets[first:end + 1]
        yield first, end, data[own[0]:own[-1]], own - own[0]
        first = end


def word_spans(data: np.ndarray, offsets: np.ndarray,
               between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and each text's first word number.

    A word is a longest run of bytes, within one text, that ``between`` doesn't
    mark; it marks space, tab, line feed, vertical tab, form feed and carriage
    return unless given.
    """
    inside = ~between[data]
    breaks = np.zeros(len(data) + 1, bool)
    breaks[offsets] = True
    before = np.concatenate(([False], inside[:-1])) & ~breaks[:-1] if len(data) else inside
    after = np.concatenate((inside[1:], [False])) & ~breaks[1:] if len(data) else inside
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    return start, end, np.searchsorted(start, offsets)


def shingle_sets(texts: pa.Array, words: int = 5) -> Iterator[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's word shingles, in row order.

    A text with fewer words has one shingle, its whole word sequence; one
    without words has none.  Letters A-Z count as a-z.
    """
    for _, _, data, offsets in text_chunks(texts):
        start, end, first = word_spans(data, offsets)
        word = span_hash(prefix_hash(data), start, end)
        rolled = np.zeros(max(len(word) - words + 1, 0), np.uint64)
        for k in range(words):
            rolled = rolled * np.uint64(_BASE) + word[k:k + len(rolled)]
        rolled = mix(rolled)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= words:
                own = np.sort(rolled[a:b - words + 1])
                yield own[np.concatenate(([True], own[1:] != own[:-1]))]
            elif b > a:
                short = np.uint64(b - a)
                for h in word[a:b]:
                    short = mix(np.array([short]) * np.uint64(_BASE) + h)[0]
                yield np.array([short])
            else:
                yield np.zeros(0, np.uint64)
