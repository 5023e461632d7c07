"""Remove later copies of runs of lines, with DataFrame operations only.

A gram is the shortest run of lines from some line on that holds GRAM_WORDS
words.  Of the grams that start within WINDOW_WORDS words of a line, the one
with the smallest hash is a fingerprint, so every repeated run of lines with
GRAM_WORDS + WINDOW_WORDS words has one, wherever it stands.  Fingerprints are
joined with their first and their previous occurrence, never with each other.
A match is followed line by line both ways, up to the next match of the same
two texts in step with it, or else as far as a run without one can reach.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from barforge.sources.tables import read_table
from barforge.workspace import Workspace

GRAM_WORDS = 20
WINDOW_WORDS = 20
SLICE_IDS = 1 << 14     # a line that very many texts hold looks for its previous one among so many ids


def _lines(docs: DataFrame) -> DataFrame:
    """Non-blank lines: id, line, its hash, its words, and words before it."""
    lines = docs.select("id", F.posexplode(F.split("text", "\n")).alias("line", "text"))
    text = F.trim("text")
    words = F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit(""))) + 1
    order = Window.partitionBy("id").orderBy("line")
    return (lines.where(text != "")
                 .select("id", "line", F.xxhash64(text).alias("hash"), words.cast("bigint").alias("words"))
                 .select("*", F.row_number().over(order).alias("k"),
                         (F.sum("words").over(order) - F.col("words")).alias("before")))


def _fingerprints(lines: DataFrame) -> DataFrame:
    """The selected grams: id, k (first line), key, and the lines that a run
    whose only or outermost fingerprint this is can reach (low, high)."""
    by_words = Window.partitionBy("id").orderBy("before")
    gram = by_words.rangeBetween(0, GRAM_WORDS - 1)
    near = by_words.rangeBetween(0, WINDOW_WORDS - 1)
    # A run that began earlier, or went on longer, would hold another whole window and so another fingerprint.
    low = F.min("k").over(by_words.rangeBetween(1 - WINDOW_WORDS, 0))
    reach = F.max("k").over(by_words.rangeBetween(0, GRAM_WORDS + WINDOW_WORDS - 1))
    grams = lines.select("id", "k", "before", F.sum("words").over(gram).alias("held"), low.alias("low"),
                         reach.alias("reach"), F.xxhash64(F.collect_list("hash").over(gram)).alias("key"))
    grams = grams.withColumn("high", F.coalesce(F.lead("reach").over(by_words), "k"))
    whole = F.when(F.col("held") >= GRAM_WORDS, F.struct("key", "k", "low", "high"))
    return (grams.select("id", F.min(whole).over(near).alias("one")).where("one is not null")
                 .select("id", "one.*").distinct())


def repeated_lines(ws: Workspace, docs: DataFrame) -> DataFrame:
    """(id, line) of every line in a later copy of a run of lines."""
    lines = ws.store(_lines(docs), "lines")
    grams = ws.store(_fingerprints(lines), "fingerprints")
    first = (grams.groupBy("key").agg(F.min(F.struct("id", "k")).alias("source"), F.count("*").alias("n"))
                  .where("n > 1").drop("n"))
    previous = Window.partitionBy("key", F.xxhash64(F.floor(F.col("id") / SLICE_IDS))).orderBy("id", "k")
    later = (grams.join(first, "key").where("struct(id, k) > source")
                  .unionByName(grams.withColumn("source", F.lag(F.struct("id", "k")).over(previous))
                                    .where("source is not null"))
                  .distinct())
    later = later.withColumn("source_id", F.col("source.id")).withColumn("shift", F.col("k") - F.col("source.k"))
    in_step = Window.partitionBy("id", "source_id", "shift").orderBy("k")
    reach = F.sequence(F.greatest("low", F.coalesce(F.lag("k").over(in_step) + 1, "low")),
                       F.least("high", F.coalesce(F.lead("k").over(in_step) - 1, "high")))
    tested = later.withColumn("reach", reach).select("id", "source_id", "shift", F.explode("reach").alias("k"))
    source = lines.select(F.col("id").alias("source_id"), F.col("k").alias("source_k"), F.col("hash").alias("source_hash"))
    same = (tested.join(lines.select("id", "k", "line", "hash", "words"), ["id", "k"])
                  .withColumn("source_k", F.col("k") - F.col("shift"))
                  .join(source, ["source_id", "source_k"]).where("hash = source_hash")
                  .select("id", "source_id", "shift", "k", "line", "words").distinct())
    # Neighbouring equal lines form a run; chance matches of a few words stay.
    diagonal = Window.partitionBy("id", "source_id", "shift").orderBy("k")
    run = Window.partitionBy("id", "source_id", "shift", "run")
    return (same.withColumn("run", F.col("k") - F.row_number().over(diagonal))
                .withColumn("held", F.sum("words").over(run)).where(F.col("held") >= GRAM_WORDS)
                .select("id", "line").distinct())


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id",
                          text_column: str = "text") -> DataFrame:
    """``docs`` with later copies of runs of lines cut out of their texts.

    Adds n_lines_removed.  Lines count as equal without outer spaces.  The
    first copy, by id and place, stays; repeats within a text are cut too.
    Shared runs of 40 words or more are always found, shorter ones from 20
    words on where a fingerprint falls on them.  Null and empty texts stay as
    they are, as do rows with a null id; rows that repeat an id are taken for
    one text only if they are equal, and else are left alone.  Every row and
    column is kept.
    """
    ws = Workspace(spark)
    own = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("id is not null")
    single = own.groupBy("id").agg(F.count("*").alias("n"), F.min(F.xxhash64("text")).alias("low"),
                                   F.max(F.xxhash64("text")).alias("high")).where("n > 1")
    repeated = ws.store(single, "repeated_ids")
    if not repeated.isEmpty():
        alike = own.join(repeated.where("low = high").select("id"), "id", "left_semi").dropDuplicates(["id"])
        own = own.join(repeated.select("id"), "id", "left_anti").unionByName(alike)
    cut = repeated_lines(ws, own)
    # Neighbouring lines to cut become one range each.
    order = Window.partitionBy("id").orderBy("line")
    ranges = (cut.withColumn("run", F.col("line") - F.row_number().over(order))
                 .groupBy("id", "run").agg(F.min("line").alias("low"), F.max("line").alias("high"),
                                           F.count("*").alias("lines"))
                 .groupBy(F.col("id").alias("_cut_id"))
                 .agg(F.collect_list(F.struct("low", "high")).alias("_cut"), F.sum("lines").alias("_lines")))
    kept = F.array_join(F.filter(
        F.split(F.col(text_column), "\n"),
        lambda line, k: ~F.exists("_cut", lambda r: (r["low"] <= k) & (k <= r["high"]))), "\n")
    # The cuts grow with the texts: the join is the same at every size, instead of a broadcast as long as they are few.
    marked = docs.join(ws.store(ranges, "cuts").hint("merge"), F.col(id_column) == F.col("_cut_id"), "left")
    return marked.select(
        *[F.when(F.col("_cut").isNull(), F.col(c)).otherwise(kept).alias(c) if c == text_column else F.col(c)
          for c in docs.columns if c != "n_lines_removed"],
        F.coalesce("_lines", F.lit(0)).alias("n_lines_removed"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with later copies of line runs removed."""
    return remove_repeated_lines(spark, read_table(spark, data_dir, "documents"))
