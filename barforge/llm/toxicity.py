"""Toxicity scores that see through leetspeak, spacing and repeated letters.

Word beginnings that labelled toxic documents hold far more often than others
form the lexicon.  A word written oddly is read as the output of a noisy
channel: its characters span a lattice of letters they may stand for, and the
most likely path under a character model of ordinary words (Viterbi decoding)
restores it before it is looked up.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from barforge.sources.tables import read_table

STEM_LETTERS = range(4, 9)
MIN_EVIDENCE = 14.0         # log-likelihood ratio against chance, over all stems
LABELLED_ROWS = 200_000     # about as many labels, picked by a hash of their id, are learned from
THRESHOLD = 0.7
KNOWN_WORDS = 500_000       # judged words that a task remembers

# What a character may stand for besides itself.
LEET = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b",
        "9": "g", "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "€": "e"}
SWAP, DROP, REPEAT = -1.0, -1.5, -2.5   # log-probabilities of the channel
_EDGES = re.compile(r"^[^\w@$!|+€(]+|\W+$")
_ODD = re.compile(r"[^\W\d_].*[\W\d_]|[\W\d_].*[^\W\d_]|(.)\1\1", re.S)
_SPACED = re.compile(r"(?<!\w)(?:[\w@$!][ ._*-]){3,}[\w@$!](?!\w)")


class CharacterModel:
    """Interpolated probabilities of a letter after the two before it."""

    def __init__(self, grams: dict[str, int]):
        self.three = grams
        self.two, self.one = Counter(), Counter()
        for gram, n in grams.items():
            self.two[gram[:2]] += n
            self.one[gram[2]] += n
        self.total = sum(self.one.values()) + 1

    def log(self, before: str, letter: str) -> float:
        close = self.three.get(before + letter, 0) / (self.two.get(before, 0) + 1)
        return math.log(0.95 * close + 0.05 * (self.one.get(letter, 0) + 0.5) / (self.total + 50))


def restore(word: str, model: CharacterModel) -> str:
    """The likeliest plain letters behind a word; characters that fit nothing are dropped."""
    paths = {"^^": (0.0, "")}   # by the last two letters
    last = ""
    for char in word:
        steps = [(char, 0.0)] if char.isalpha() else [(x, SWAP) for x in LEET.get(char, "")]
        skip = REPEAT if char == last else None if steps else DROP
        after: dict[str, tuple[float, str]] = {}
        for state, (score, text) in paths.items():
            options = [(state[1] + x, score + cost + model.log(state, x), text + x) for x, cost in steps]
            if skip is not None:
                options.append((state, score + skip, text))
            for key, total, letters in options:
                if key not in after or total > after[key][0]:
                    after[key] = (total, letters)
        paths, last = after, char
    return max((score + model.log(state, "$"), text) for state, (score, text) in paths.items())[1]


def _words(text: str | None) -> set[str]:
    """Distinct lower-case words, and runs of single characters as one word each."""
    text = (text or "").lower()
    words = set(text.split())
    words.update(re.sub(r"[ ._*-]", "", run) for run in _SPACED.findall(text))
    return words


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents and toxic documents with each stem, and letter triples of words."""
    docs, toxic, grams = Counter(), Counter(), Counter()

    def flush() -> pa.RecordBatch:
        rows = [("stem", k, n, toxic[k]) for k, n in docs.items()] + [("gram", k, n, 0) for k, n in grams.items()]
        for counts in (docs, toxic, grams):
            counts.clear()
        kind, key, n, bad = zip(*rows) if rows else ([], [], [], [])
        return pa.RecordBatch.from_arrays([pa.array(kind, pa.string()), pa.array(key, pa.string()),
                                           pa.array(n, pa.int64()), pa.array(bad, pa.int64())],
                                          ["kind", "key", "docs", "toxic"])

    for batch in batches:
        for text, label in zip(batch.column("text"), batch.column("toxic").to_pylist()):
            words = {w for w in (_EDGES.sub("", w) for w in _words(text.as_py())) if w.isalpha()}
            stems = {w[:n] for w in words for n in STEM_LETTERS if len(w) >= n} | {""}
            docs.update(stems)
            if label:
                toxic.update(stems)
            for w in words:
                w = f"^^{w}$"
                grams.update([w[i:i + 3] for i in range(len(w) - 2)])
            if len(docs) > KNOWN_WORDS:
                yield flush()
    yield flush()


def label_sample(labels: DataFrame, id_column: str = "doc_id", rows: int = LABELLED_ROWS) -> DataFrame:
    """About ``rows`` of the labels that are not null, or all if there are fewer.

    The bound keeps them small enough to send to every task that reads texts,
    and the lexicon learned from these texts small enough for a task's memory.
    """
    labels = labels.where("toxic is not null")
    share = rows / max(labels.count(), rows)
    return labels.where(F.pmod(F.xxhash64(id_column), F.lit(1 << 30)) < int(share * (1 << 30)))


def train(labelled: DataFrame) -> tuple[dict[str, float], float, dict[str, int]]:
    """Stems with their weights, the bias, and letter-triple counts, from (text, toxic)."""
    counts = (labelled.where("toxic is not null").select("text", "toxic")
              .mapInArrow(_count, "kind string, key string, docs bigint, toxic bigint")
              .groupBy("kind", "key").agg(F.sum("docs").alias("docs"), F.sum("toxic").alias("toxic")))
    counts = counts.persist()
    whole = counts.where("kind = 'stem' and key = ''").first()
    if whole is None or not 0 < whole.toxic < whole.docs:
        counts.unpersist()
        return {}, 0.0 if whole is None or not whole.toxic else 3.0, {}
    base = whole.toxic / whole.docs
    share = F.col("toxic") / F.col("docs")
    evidence = (F.col("toxic") * F.log(share / base)
                + F.when(share < 1, (F.col("docs") - F.col("toxic")) * F.log((1 - share) / (1 - base))).otherwise(0.0))
    stems = (counts.where("kind = 'stem' and key <> '' and 2 * toxic > docs").withColumn("evidence", evidence)
                   .where(F.col("evidence") >= MIN_EVIDENCE).collect())
    bias = math.log(base / (1 - base))
    known = {r.key: r for r in stems}
    # A longer stem that explains a shorter one's toxic documents better replaces it.
    vague = {r.key[:n] for r in stems for n in range(1, len(r.key)) if r.key[:n] in known
             and r.toxic >= 0.95 * known[r.key[:n]].toxic
             and r.docs - r.toxic < known[r.key[:n]].docs - known[r.key[:n]].toxic}
    weights = {r.key: math.log((r.toxic + 0.5) / (r.docs - r.toxic + 0.5)) - bias
               for r in stems if r.key not in vague}
    grams = {r.key: r.docs for r in counts.where("kind = 'gram' and docs > 1").collect()}
    counts.unpersist()
    return weights, bias, grams


def score_toxicity(spark: SparkSession, docs: DataFrame, labelled: DataFrame, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """(id, score, words): each row's probability of being toxic and what raised it.

    ``labelled`` (text, toxic) trains the lexicon, on whole texts; bound its
    rows with ``label_sample``.  Null and
    empty texts get the base rate, as do texts without a lexicon word.  Null
    labels are ignored; without both labels there is no lexicon and all scores
    are equal.  Each input row gives one row, repeated or not.
    """
    shared = spark.sparkContext.broadcast(train(labelled))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias, grams = shared.value
        model, judged, bad = CharacterModel(grams), set(), {}

        def judge(word: str) -> None:
            plain = _EDGES.sub("", word)
            found = [plain]
            if _ODD.search(plain):
                found.append(restore(plain, model))
            best = max((weights.get(w[:n], 0.0) for w in found for n in STEM_LETTERS if len(w) >= n), default=0.0)
            if best > 0:
                bad[word] = (best, found[-1])

        for batch in batches:
            scores, reasons = [], []
            for text in batch.column("text"):
                words = _words(text.as_py())
                for word in words - judged:
                    judge(word)
                judged |= words
                hits = sorted(bad[w] for w in words & bad.keys())
                scores.append(1 / (1 + math.exp(-min(bias + sum(h[0] for h in hits), 30))))
                reasons.append(sorted({h[1] for h in hits}))
                if len(judged) > KNOWN_WORDS:
                    judged, bad = set(), {}
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(scores, pa.float64()), pa.array(reasons, pa.list_(pa.string()))],
                ["id", "score", "words"])

    return (docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
                .mapInArrow(run, "id bigint, score double, words array<string>")
                .withColumnRenamed("id", id_column))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; labels of a third of the ids are held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic").where(~held_out)
    scored = score_toxicity(spark, docs, docs.join(F.broadcast(label_sample(labels)), "doc_id"))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "words")
