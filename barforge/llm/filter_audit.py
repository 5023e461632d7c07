"""How document filters interact: what each removes, alone, in any order and on fair average.

Every document is reduced to the set of filters that it fails.  Counting these
sets answers every question about every order of the filters: what a coalition
of filters removes is the sum over the sets that meet it.  Each coalition's
Hart-Mas-Colell potential follows from those of the coalitions with one filter
less, and a filter's Shapley value is the potential of all filters less the
potential without it.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from barforge.sources.tables import read_table
from barforge.workspace import Workspace

FILTERS = "ABCDE"
SHORT_WORDS = 200           # A: fewer words than this
DISTINCT_PERCENT = 50       # B: fewer distinct words than this share
CAPITAL_PERCENT = 3         # C: more capitals A-Z than this share of all characters
SYMBOLS = r"[#$%&*|]"       # D: holds one of these
_COPY = 1 << FILTERS.index("E")     # E: a copy of an earlier document's text
_COUNTS = ("n", "good", "toxic")


def failed_by_text(text: Column) -> Column:
    """The filters A to D that a text fails, as a bit set (A is bit 0)."""
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    fails = [F.size(words) < SHORT_WORDS,
             100 * F.size(F.array_distinct(words)) < DISTINCT_PERCENT * F.size(words),
             100 * capitals.cast("bigint") > CAPITAL_PERCENT * F.length(text).cast("bigint"),
             F.rlike(text, F.lit(SYMBOLS))]
    return sum((F.when(fail, 1 << k).otherwise(0) for k, fail in enumerate(fails)), F.lit(0))


def failure_counts(ws: Workspace, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, failed, n, good, toxic): documents of each part by the set of filters they fail.

    ``docs`` has doc_id, text and lang; ``labels`` has doc_id, quality and toxic.
    """
    marked = labels.groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"),
        F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"))
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), failed_by_text(text).alias("failed"),
                       F.xxhash64(text).alias("key"), F.xxhash64(F.lit("second"), text).alias("key_2"))
    rows = ws.store(rows.join(marked, F.col("doc_id") == F.col("labelled"), "left").drop("labelled")
                        .fillna(0, ["good", "toxic"]), "failures")
    # A text's first document is the one with its smallest id: joined by text and id, no group of
    # copies meets in one task.  All others are copies, but for those without an id.
    first = rows.where("doc_id is not null").groupBy("key", "key_2").agg(F.min("doc_id").alias("doc_id"))
    originals = (rows.join(first, ["key", "key_2", "doc_id"], "left_semi")
                     .unionByName(rows.where("doc_id is null")))

    def counted(own: DataFrame) -> DataFrame:
        return own.groupBy("part", "failed").agg(F.count("*").alias("n"), F.sum("good").alias("good"),
                                                 F.sum("toxic").alias("toxic"))

    everything, kept = counted(rows), counted(originals)
    copies = everything.unionByName(kept.select("part", "failed", *[(-F.col(c)).alias(c) for c in _COUNTS]))
    return (kept.unionByName(copies.withColumn("failed", F.col("failed").bitwiseOR(F.lit(_COPY))))
                .groupBy("part", "failed").agg(*[F.sum(c).alias(c) for c in _COUNTS]))


def _removed_by(coalition: Column, count: str) -> Column:
    """What the coalition's filters remove together: documents failing at least one of them."""
    return F.aggregate("cells", F.lit(0).cast("bigint"), lambda done, cell: done + F.when(
        cell["failed"].bitwiseAND(coalition) != 0, cell[count]).otherwise(0))


def _potentials(removed: Column) -> Column:
    """Every coalition's potential times the factorial of its size, which is a whole number."""
    weight = F.array(*[F.lit(factorial(k)).cast("bigint") for k in range(len(FILTERS))])
    members = F.array(*[F.lit(1 << k) for k in range(len(FILTERS))])

    def add(done: Column, coalition: Column) -> Column:
        smaller = F.aggregate(members, F.lit(0).cast("bigint"), lambda total, one: total + F.when(
            coalition.bitwiseAND(one) != 0, F.get(done, coalition - one)).otherwise(0))
        own = F.get(weight, F.bit_count(coalition) - 1) * F.get(removed, coalition)
        return F.concat(done, F.array(own + smaller))

    return F.aggregate(F.sequence(F.lit(1), F.lit(2 ** len(FILTERS) - 1)),
                       F.array(F.lit(0).cast("bigint")), add)


def audit_filters(counts: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, from ``failure_counts``.

    ``shapley`` is the step's filter's removals summed over all orders, so its
    Shapley value times their number.  A part without documents has no rows.
    """
    everyone = 2 ** len(FILTERS) - 1
    coalitions = F.sequence(F.lit(0), F.lit(everyone))
    removed = lambda c: F.transform(coalitions, lambda s: _removed_by(s, c)).alias(c)
    parts = (counts.groupBy("part").agg(F.collect_list(F.struct("failed", *_COUNTS)).alias("cells"),    # 32 at most
                                        F.sum("n").alias("documents"))
                   .select("part", "documents", *[removed(c) for c in _COUNTS])
                   .withColumn("potential", _potentials(F.col("n"))))
    orders = F.array(*[F.lit("".join(order)) for order in permutations(FILTERS)])
    steps = (parts.withColumn("filter_order", F.explode(orders))
                  .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS))))))
    # The filters applied before and after a step, as bit sets.
    applied = lambda up_to: sum((F.when(F.contains(F.substring("filter_order", F.lit(1), up_to), F.lit(letter)),
                                        1 << k).otherwise(0) for k, letter in enumerate(FILTERS)), F.lit(0))
    steps = (steps.withColumn("before", applied(F.col("step") - 1)).withColumn("after", applied(F.col("step")))
                  .withColumn("own", F.col("after") - F.col("before")))
    here = lambda c: F.get(c, "after") - F.get(c, "before")
    without = F.lit(everyone) - F.col("own")
    return steps.select(
        "part", "filter_order", "step", (F.col("documents") - F.get("n", "after")).alias("kept"),
        here("n").alias("removed"), (F.get("n", "own") - here("n")).alias("redundant"),
        (F.get("n", F.lit(everyone)) - F.get("n", without)).alias("unique_fails"),
        here("good").alias("good_lost"), here("toxic").alias("toxic_lost"),
        (F.get("potential", F.lit(everyone)) - len(FILTERS) * F.get("potential", without)).alias("shapley"))


def filter_interactions(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What five quality filters remove in each of their 120 orders, by the documents' ``lang``.

    A null text counts as empty and a null lang as an empty string.  Documents
    with equal texts fail filter E but for those with the smallest id; a
    document without an id never fails it.  Repeated rows count each; of
    repeated labels, any that says 1 counts.  Other columns are ignored, and
    an empty table gives no rows.
    """
    return audit_filters(failure_counts(Workspace(spark), docs, labels))


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filters' interactions over all documents."""
    return filter_interactions(spark, read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
