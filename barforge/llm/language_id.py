"""Language identification by fusing independent evidence with Bayes' rule.

The text gives a likelihood for each language under models of four-byte runs.
The declared markup language counts as often as it was right elsewhere.  The
prior comes from the host: grouped sums of how likely each language is on a
host are smoothed toward those of its address suffix, and these toward all
texts.  Evidence that a text lacks is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from barforge.llm.hashing import slices, text_chunks
from barforge.sources.tables import read_table
from barforge.workspace import Workspace

SLOTS, BLOCKS = 1 << 16, 16
OVERLAP = 4             # runs that cover each byte: they are not independent
PRIOR_WEIGHT = 20.0     # texts that the wider group's shares count for
MIN_PROBABILITY = 0.8


def _slots(data: np.ndarray) -> np.ndarray:
    """A slot for the four-byte run that starts at each byte, letters folded."""
    letter = data.astype(np.uint32)
    letter[(data >= 65) & (data <= 90)] += 32
    letter[data < 65] = 32
    run = letter[:-3] | letter[1:-2] << 8 | letter[2:-1] << 16 | letter[3:] << 24
    return (run * np.uint32(2654435761)) >> np.uint32(16)


def run_counts(docs: DataFrame) -> DataFrame:
    """How often each slot occurs in each language's texts: lang, block, counts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: dict[str, np.ndarray] = {}
        for batch in slices(batches, 1024):
            languages = np.array(batch.column("lang").to_pylist(), object)
            for first, end, data, offsets in text_chunks(batch.column("text")):
                for lang in set(languages[first:end].tolist()):
                    own = np.repeat(languages[first:end] == lang, np.diff(offsets))
                    if own.sum() > 3:
                        tables[lang] = tables.get(lang, 0) + np.bincount(_slots(data[own]), minlength=SLOTS)
        for lang, table in tables.items():
            yield pa.RecordBatch.from_pylist(
                [{"lang": lang, "block": b, "counts": part.tolist()}
                 for b, part in enumerate(np.split(table, BLOCKS))],
                pa.schema([("lang", pa.string()), ("block", pa.int32()), ("counts", pa.list_(pa.int64()))]))

    def add(table: pa.Table) -> pa.Table:
        total = np.sum(np.array(table.column("counts").to_pylist()), axis=0)
        return table.slice(0, 1).set_column(2, "counts", pa.array([total], pa.list_(pa.int64())))

    schema = "lang string, block int, counts array<bigint>"
    return (docs.where("lang is not null").select("lang", "text").mapInArrow(count, schema)
                .groupBy("lang", "block").applyInArrow(add, schema))


def _text_evidence(texts: DataFrame, weights: np.ndarray) -> DataFrame:
    """Adds each text's probability for every language, if all were equally frequent."""
    shared = texts.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        for batch in slices(batches, 1024):
            parts = []
            for _, _, data, offsets in text_chunks(batch.column("text")):
                total = np.zeros((len(offsets) - 1, weights.shape[1]))
                if len(data) > 3:
                    slot = _slots(data)
                    for k in range(weights.shape[1]):
                        sums = np.concatenate(([0], np.cumsum(weights[slot, k], dtype=np.float64)))
                        at = np.minimum(offsets, len(slot))
                        total[:, k] = sums[np.maximum(np.minimum(offsets[1:] - 3, len(slot)), at[:-1])] - sums[at[:-1]]
                share = np.exp(total - total.max(axis=1, keepdims=True))
                parts.append(share / share.sum(axis=1, keepdims=True))
            rest = batch.drop_columns(["text"])
            likely = np.concatenate(parts) if parts else np.zeros((0, weights.shape[1]))
            yield pa.RecordBatch.from_arrays(
                [*rest.columns, pa.array(list(likely), pa.list_(pa.float64()))], [*rest.schema.names, "likely"])

    return texts.mapInArrow(
        score, "id bigint, kind string, host string, suffix string, declared string, has_text boolean, "
               "likely array<double>")


def _shares(rows: DataFrame, keys: list[str], size: int, wider: DataFrame | None) -> DataFrame:
    """Each group's smoothed language shares and its sums, as array columns."""
    sums = rows.groupBy(*keys).agg(F.array(*[F.sum(F.col("sums")[k]) for k in range(size)]).alias("sums"))
    if wider is None:
        base = F.array(*[F.lit(1.0 / size)] * size)
    else:
        on = [c for c in wider.columns if c in keys]
        wider = wider.select(*on, F.col("share").alias("base"))
        sums = sums.join(wider, on) if on else sums.crossJoin(F.broadcast(wider))
        base = F.col("base")
    total = F.aggregate("sums", F.lit(0.0), lambda a, x: a + x)
    return sums.select(*keys, "sums", F.zip_with(
        "sums", base, lambda n, p: (n + PRIOR_WEIGHT * p) / (total + PRIOR_WEIGHT)).alias("share"))


def identify_languages(spark: SparkSession, texts: DataFrame, labelled: DataFrame,
                       min_probability: float = MIN_PROBABILITY) -> DataFrame:
    """Adds language, probability and accepted to texts (id, kind, text, host, suffix, declared).

    ``labelled`` (lang, text) trains the text models, on whole texts.  Rows are
    rejected, with a null language, if they have no letter or no language
    reaches ``min_probability``.  Any column may be null: that evidence is then
    missing.  Repeated rows each get their result; an empty table gives none.
    """
    ws = Workspace(spark)
    counts = run_counts(labelled).collect()     # SLOTS numbers for each language
    languages = sorted({r.lang for r in counts}) or ["und"]
    table = np.zeros((SLOTS, len(languages)))
    for r in counts:
        size = SLOTS // BLOCKS
        table[r.block * size:(r.block + 1) * size, languages.index(r.lang)] = r.counts
    weights = np.log((table + 0.5) / (table.sum(axis=0) + 0.5 * SLOTS)) / OVERLAP
    size = len(languages)

    rows = texts.select(F.col("id").cast("bigint").alias("id"), "kind",
                        F.lower("host").alias("host"), F.lower("suffix").alias("suffix"),
                        F.lower("declared").alias("declared"),
                        F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_text"), "text")
    rows = ws.store(_text_evidence(rows, weights.astype(np.float32)), "text_evidence")
    rows = rows.fillna("", ["host", "suffix", "declared"])
    known = rows.where("has_text").withColumnRenamed("likely", "sums")
    by_host = ws.store(known.groupBy("suffix", "host").agg(
        F.array(*[F.sum(F.col("sums")[k]) for k in range(size)]).alias("sums")), "hosts")
    overall = _shares(by_host, [], size, None)
    by_suffix = _shares(by_host, ["suffix"], size, overall)
    hosts = _shares(by_host, ["suffix", "host"], size, by_suffix)
    # How often each declaration goes with each language.
    by_declared = known.where("declared <> ''").groupBy("declared").agg(
        F.array(*[F.sum(F.col("sums")[k]) for k in range(size)]).alias("sums"))
    declared = _shares(by_declared, ["declared"], size, overall)

    flat = F.array(*[F.lit(1.0 / size)] * size)
    base = overall.select(F.col("share").alias("overall"))
    joined = (rows.join(hosts.select("suffix", "host", F.col("share").alias("prior")), ["suffix", "host"], "left")
                  .join(declared.select("declared", F.col("share").alias("says")), "declared", "left")
                  .crossJoin(F.broadcast(base)))    # one row
    # P(language | declaration) / P(language) is the declaration's weight.
    says = F.when(F.col("says").isNotNull(), F.zip_with("says", "overall", lambda p, q: p / q)).otherwise(flat)
    fused = F.zip_with(F.zip_with("likely", F.coalesce("prior", flat), lambda a, b: a * b), says,
                       lambda a, b: a * b)
    total = F.aggregate("fused", F.lit(0.0), lambda a, x: a + x)
    best = F.array_max("fused")
    names = F.array(*[F.lit(x) for x in languages])
    out = (joined.withColumn("fused", fused)
                 .withColumn("probability", F.when(F.col("has_text") & (total > 0), best / total).otherwise(0.0))
                 .withColumn("accepted", F.col("probability") >= min_probability)
                 .withColumn("language", F.when(F.col("accepted"), F.element_at(
                     names, F.array_position("fused", best).cast("int")))))
    return out.select("id", "kind", "host", "language", "probability", "accepted")


def document_texts(docs: DataFrame) -> DataFrame:
    """Documents as texts to identify; a document's source serves as its host."""
    return docs.select(F.col("doc_id").alias("id"), F.lit("document").alias("kind"), "text",
                       F.col("source").alias("host"), F.lit(None).cast("string").alias("suffix"),
                       F.lit(None).cast("string").alias("declared"))


def page_texts(pages: DataFrame) -> DataFrame:
    """Web pages as texts to identify, with their declared language, suffix and host."""
    host = F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\.)?([^/:?#]+)", 1)
    text = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>", " ")
    return pages.select(
        F.col("page_id").alias("id"), F.lit("page").alias("kind"), text.alias("text"),
        F.nullif(host, F.lit("")).alias("host"),
        F.nullif(F.regexp_extract(host, r"\.([^.]+)$", 1), F.lit("")).alias("suffix"),
        F.nullif(F.regexp_extract("html", r"""(?i)<html\b[^>]*\slang\s*=\s*["']?([a-z]+)""", 1),
                 F.lit("")).alias("declared"))


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document and every web page."""
    docs = read_table(spark, data_dir, "documents")
    found = identify_languages(
        spark, document_texts(docs).unionByName(page_texts(read_table(spark, data_dir, "pages"))), docs)
    return found.select(F.when(F.col("kind") == "document", F.col("id")).alias("doc_id"),
                        F.when(F.col("kind") == "page", F.col("id")).alias("page_id"),
                        "host", "language", "probability", "accepted")
