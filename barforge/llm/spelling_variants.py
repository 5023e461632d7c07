"""Group the spellings of a corpus's words: which words are one edit apart, and which is the usual form.

Letters are hashed to a few symbols.  Every word's whole one-edit neighbourhood
is generated over these symbols, which keeps it small, and joined to the
reduced vocabulary.  Whatever lies one edit apart in letters lies at most one
edit apart in symbols, so no pair is missed; pairs found are verified on the
letters.  An edit leaves either the first or the last ANCHOR letters as they
are, so these take part in the join and keep chance meetings rare.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from barforge.llm.hashing import mix
from barforge.workspace import Workspace

MIN_LETTERS = 6             # of a word; at least 2 * ANCHOR
MIN_COUNT = 5               # occurrences of a word
FORM_RATIO = 5              # how much more frequent a word's usual form is
SYMBOLS = 3
ANCHOR = 3
LETTERS = "A-Za-zÀ-ÿ"

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_CELLS = 1 << 20            # symbols handled at a time


def letter_runs(text: Column) -> Column:
    """The text's longest runs of letters of MIN_LETTERS or more, with A-Z in lower case."""
    runs = F.regexp_extract_all(text, F.lit(f"[{LETTERS}]{{{MIN_LETTERS},}}"), F.lit(0))
    return F.transform(runs, lambda run: F.translate(
        run, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def count_words(runs: DataFrame) -> DataFrame:
    """(word, n) of all words that are long and frequent enough, from one row per occurrence."""
    return (runs.where(F.length("word") >= MIN_LETTERS).groupBy("word").agg(F.count("*").alias("n"))
                .where(F.col("n") >= MIN_COUNT))


def _scaled(anchor: np.ndarray, reduced: np.ndarray) -> np.ndarray:
    return mix(anchor[:, None] + mix(reduced)).view(np.int64)


def reduced_keys(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of equally long words: two that each stands under, and those of its one-edit neighbourhood.

    ``letters`` holds a word's code points in each row.  A reduced word is a
    polynomial hash of its symbols, so that an edit is a sum of its prefix, the
    new symbol and its shifted suffix.
    """
    n, length = letters.shape
    symbols = mix(letters.astype(np.uint64)) % np.uint64(SYMBOLS) + np.uint64(1)
    power = np.cumprod(np.concatenate(([np.uint64(1)], np.full(length + 1, _BASE))), dtype=np.uint64)
    before = np.zeros((n, length + 1), np.uint64)
    np.cumsum(symbols * power[:length], axis=1, out=before[:, 1:])
    whole = before[:, -1:]
    own = letters.astype(np.uint64)
    head, tail = np.full(n, 1, np.uint64), np.full(n, 2, np.uint64)
    for k in range(ANCHOR):
        head, tail = mix(head * _BASE + own[:, k]), mix(tail * _BASE + own[:, length - ANCHOR + k])

    # Edits before place ANCHOR leave the last letters alone, later ones the first.
    near = [_scaled(head, whole), _scaled(tail, whole)]
    for anchor, places in ((tail, np.arange(ANCHOR)), (head, np.arange(ANCHOR, length + 1))):
        at = places[places < length]
        without = whole - symbols[:, at] * power[at]
        near.append(_scaled(anchor, before[:, at] + (whole - before[:, at + 1]) * _INVERSE))
        for symbol in range(1, SYMBOLS + 1):
            new = np.uint64(symbol)
            near.append(_scaled(anchor, without + new * power[at]))
            near.append(_scaled(anchor, before[:, places] + new * power[places]
                                + (whole - before[:, places]) * _BASE))
    return np.hstack(near[:2]), np.hstack(near)


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, n, own, near) for words of equal length at a time."""
    for batch in batches:
        words, counts = batch.column("word"), batch.column("n")
        lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False)
        for length in np.unique(lengths).tolist():
            rows = np.flatnonzero(lengths == length)
            step = max(_CELLS // (length * (2 * SYMBOLS + 2)), 1)
            for first in range(0, len(rows), step):
                part = pa.array(rows[first:first + step])
                chosen = words.take(part)
                letters = np.frombuffer("".join(chosen.to_pylist()).encode("utf-32-le"), np.uint32)
                own, near = reduced_keys(letters.reshape(len(chosen), length))
                near = [np.unique(row) for row in near]
                offsets = np.concatenate(([0], np.cumsum([len(row) for row in near]))).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    chosen, counts.take(part), pa.FixedSizeListArray.from_arrays(pa.array(own.ravel()), 2)
                                                 .cast(pa.list_(pa.int64())),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(near)))],
                    ["word", "n", "own", "near"])


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, other, other_n): every ordered pair of words exactly one edit apart."""
    keys = words.mapInArrow(_keys, "word string, n bigint, own array<bigint>, near array<bigint>")
    asking = keys.select("word", "n", F.explode("near").alias("key"))
    standing = keys.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.explode("own").alias("key"))
    return (asking.join(standing, "key")
                  .where((F.col("word") != F.col("other")) & (F.levenshtein("word", "other", 1) == 1))
                  .select("word", "n", "other", "other_n").distinct())


def _roots(ws: Workspace, forms: DataFrame) -> DataFrame:
    """(word, root): where following forms ends, for the words that have one.

    Every form is several times as frequent as its word, so there are no
    circles; each pass doubles the steps taken.
    """
    roots = ws.store(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        roots = ws.store(roots.join(onward, "root", "left")
                              .select("word", F.coalesce("next", "root").alias("root")), "roots")


def group_spellings(spark: SparkSession, words: DataFrame) -> DataFrame:
    """One row per word with its usual form, from the vocabulary (word, n).

    Two words are near if one inserted, deleted or replaced letter separates
    them.  A word's ``form`` is its most frequent near word (ties: the first by
    code points) if that is FORM_RATIO times as frequent, else null; ``root``
    is what following the forms leads to, the word itself if it has none.
    ``n_near`` counts near words and ``form_n`` is the form's frequency.  Words
    must be distinct and have at least MIN_LETTERS letters; rows with a null
    are left out, other columns are ignored.  No words give no rows.
    """
    ws = Workspace(spark)
    words = ws.store(words.select("word", F.col("n").cast("bigint").alias("n")).dropna(), "words")
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), F.col("other").alias("form")))
    near = (near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
                             .select("word", "n_near", "best.form", (-F.col("best.rank")).alias("form_n")))
    found = ws.store(words.join(near, "word", "left"), "near_words")
    usual = F.col("form_n") >= FORM_RATIO * F.col("n")
    found = found.select("word", F.when(usual, F.col("form")).alias("form"), "n",
                         F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
                         F.when(usual, F.col("form_n")).alias("form_n"))
    roots = _roots(ws, found.where("form is not null"))
    return (found.join(roots, "word", "left")
                 .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def corpus_spellings(spark: SparkSession, docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``group_spellings`` over the words of all texts; a null text has none."""
    return group_spellings(spark, count_words(docs.select(F.explode(letter_runs(F.col(text_column))).alias("word"))))
