"""Find personal data, and words that give it away, with DataFrame operations only.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
their form.  Each distinct one is a protected entity, and so is each kind of
them.  Words near it are counted over the corpus: a word that occurs in several
different passages, most of them beside the same entity, reveals that entity
almost as well as its number does; one that mostly stands beside e-mail
addresses gives away that there was one.  Where the information such a word gives passes the disclosure
thresholds, the word itself is marked in every text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from barforge.operators.joins import sized_side
from barforge.sources.tables import read_table
from barforge.workspace import Workspace

NEAR = 60               # characters on each side that count as an entity's surroundings
MIN_PASSAGES = 3        # different passages that show a word beside the entity
MIN_SHARE = 0.5         # of the word's documents that hold it beside the entity
MIN_BITS = 6.0          # information that the word gives about the entity

# A match starts where a run of its characters starts, or where the last match ended.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
_SPANS = "array<struct<start:int,kind:int,end:int,found:string>>"


def _digits(x: Column) -> Column:
    return F.regexp_replace(x, "[^0-9]", "")


def _valid(kind: str, found: Column) -> Column:
    if kind == "ip":
        part = lambda p: F.regexp_replace(p, "^0+", "")
        return F.forall(F.split(found, r"\."), lambda p: (F.length(part(p)) <= 3)
                        & (F.coalesce(part(p).try_cast("int"), F.lit(0)) <= 255))
    if kind == "card":
        return F.length(_digits(found)).between(12, 19) & F.call_function("luhn_check", _digits(found))
    if kind == "phone":
        return F.length(_digits(found)).between(9, 15)
    return F.lit(True)


def _matches(text: Column, pattern: Column, kind: str) -> Column:
    """Valid matches of a pattern with their code-point positions."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def step(done: Column, part: Column) -> Column:
        begin = done["at"] + F.length(part["between"])
        end = begin + F.coalesce(F.length(part["found"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"),
                        part["found"].alias("found"))
        return F.struct(end.alias("at"), F.when(
            part["found"].isNotNull() & _valid(kind, part["found"]),
            F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).cast(_SPANS).alias("spans"))

    parts = F.arrays_zip(F.split(text, pattern).alias("between"),
                         F.regexp_extract_all(text, pattern, F.lit(0)).alias("found"))
    return F.aggregate(parts, start, step, lambda done: done["spans"])


def _base_spans(text: Column) -> Column:
    """Spans of all four forms; each form's scan runs only on texts that can hold it."""
    none = F.array().cast(_SPANS)
    hints = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+")),
             "ip": F.rlike(text, F.lit(PATTERNS["ip"])), "card": F.rlike(text, F.lit(PATTERNS["card"]))}
    return F.array_sort(F.concat(*[F.when(hints[k], _matches(text, F.lit(p), k)).otherwise(none)
                                   for k, p in PATTERNS.items()]))


def _terms(text: Column) -> Column:
    """Distinct words of three letters or more, in lower case."""
    return F.array_distinct(F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda w: F.length(w) >= 3))


def _entities(span: Column) -> Column:
    """What a span gives away: its own value and its kind."""
    return F.array(F.lower(span["found"]), F.get(F.array(*[F.lit(k) for k in KINDS]), span["kind"]))


def revealing_terms(ws: Workspace, found: DataFrame) -> DataFrame:
    """(id, terms): the words to hide in each text, from (id, text, base)."""
    span = F.col("span")

    def passage(span: Column) -> Column:
        return F.concat_ws(" ", F.substring("text", F.greatest(span["start"] - NEAR, F.lit(0)) + 1,
                                            F.least(span["start"], F.lit(NEAR))),
                           F.substring("text", span["end"] + 1, F.lit(NEAR)))

    holders = found.where(F.size("base") > 0)
    # Copies of a passage are one piece of evidence.
    beside = (holders.select("text", F.explode("base").alias("span"))
                     .select(F.explode(_entities(span)).alias("entity"), passage(span).alias("passage")).distinct())
    entities = (beside.groupBy("entity").agg(F.count("*").alias("passages"))
                      .where(F.col("passages") >= MIN_PASSAGES).select("entity"))
    evident = ws.store(
        beside.join(entities, "entity", "left_semi")
              .select("entity", F.explode(_terms(F.col("passage"))).alias("term"))
              .groupBy("entity", "term").agg(F.count("*").alias("passages"))
              .where(F.col("passages") >= MIN_PASSAGES).select("entity", "term"), "evident_terms")
    # Shares are of documents, each counted once.  A term has letters only, so it ends at the first space.
    pairs = F.flatten(F.transform("base", lambda s: F.flatten(F.transform(_entities(s), lambda entity: F.transform(
        _terms(passage(s)), lambda term: F.concat_ws(" ", term, entity))))))
    together = (holders.select(F.explode(F.array_distinct(pairs)).alias("pair"))
                       .groupBy("pair").agg(F.count("*").alias("together"))
                       .join(evident.withColumn("pair", F.concat_ws(" ", "term", "entity")), "pair").drop("pair"))
    together = ws.store(together, "together")
    mentions = (holders.select(F.explode(F.array_distinct(F.flatten(F.transform("base", _entities)))).alias("entity"))
                       .groupBy("entity").agg(F.count("*").alias("mentions")))
    # Documents are counted for every word before anything is joined; texts are listed only for revealing words.
    words = found.select("id", F.explode(_terms(F.col("text"))).alias("term"))
    docs = words.groupBy("term").agg(F.count("*").alias("docs"))
    n = found.agg(F.count("*").alias("n"))
    share = F.col("together") / F.col("docs")
    revealing = ws.store(
        together.join(docs, "term").join(mentions, "entity").crossJoin(F.broadcast(n))      # one row
                .where((share >= MIN_SHARE) & (F.log2(share * F.col("n") / F.col("mentions")) >= MIN_BITS))
                .select("term").distinct(), "revealing_terms")
    return (words.join(sized_side(revealing), "term", "left_semi")
                 .groupBy("id").agg(F.collect_set("term").alias("terms")))


def find_private_data(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """(id, text, spans): every text with its spans of personal data, by start.

    A span has start, end (code points, end exclusive), kind (its place in
    KINDS) and found.  Null texts count as empty.  Each input row gives one row;
    revealing words are not looked for in rows with a null id.
    """
    ws = Workspace(spark)
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), text.alias("text"))
    found = ws.store(rows.select("id", "text", _base_spans(F.col("text")).alias("base")), "base_spans")
    terms = revealing_terms(ws, found).withColumnRenamed("id", "term_id")
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("terms", "|"), F.lit(r")(?!\p{L})"))
    spans = F.when(F.col("terms").isNull(), F.col("base")).otherwise(
        F.array_sort(F.concat("base", _matches(F.col("text"), pattern, "term"))))
    return (found.join(terms, F.col("id") == F.col("term_id"), "left")
                 .select(F.col("id").alias(id_column), "text", "base", spans.alias("spans")))


def sanitised(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; revealing words are removed."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    label = F.array(*[F.lit(f"[{k}]" if k != "term" else "") for k in KINDS])

    def step(done: Column, s: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        return F.when(s["start"] < done["at"], F.struct(F.greatest(done["at"], s["end"]).alias("at"), done["out"].alias("out"))
                      ).otherwise(F.struct(s["end"].alias("at"), F.concat(done["out"], gap, F.get(label, s["kind"])).alias("out")))

    return F.aggregate(spans, start, step, lambda done: F.concat(
        done["out"], F.substring(text, done["at"] + 1, F.length(text))))


def _listed(spans: Column) -> Column:
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and spans of personal data in every document."""
    found = find_private_data(spark, read_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("bigint")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in PATTERNS],
                        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
