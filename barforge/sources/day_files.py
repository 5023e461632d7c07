"""Newline-delimited JSON day files: one file set per market and trade day.

Exported files are named ``<root>/<market>/<YYYY-MM-DD>/...`` and hold one
JSON record per line with the twelve raw keys; missing values are written as
explicit ``null`` and the date stays inside each record.  A day may be
exported again later, into a new file.

Reading parses each line with the fixed raw schema.  A line that is not a
well-typed JSON object is quarantined (path, line number and text) instead of
failing the load; empty lines are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barforge.operators.joins import sized_side
from barforge.schemas import RAW_BAR, RAW_COLUMNS
from barforge.sources.json_objects import is_finite, is_text, read_objects, with_variants

# The record as written on a line; fields that must hold text are checked before they are used.
LINE_RECORD = with_variants(RAW_BAR, "symbol", "request_id", "date")

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

LINE_COLUMNS = ("path", "line_number", "line", "modified_at")


def day_dir(root: str, market: str, day: str) -> str:
    return f"{root.rstrip('/')}/{market}/{day}"


def path_market(path: Column) -> Column:
    """Market of an export path ``exports/<market>/<YYYY-MM-DD>/<file>``."""
    return F.split(path, "/").getItem(1)


def path_date(path: Column) -> Column:
    return F.try_to_date(F.split(path, "/").getItem(2), "yyyy-MM-dd")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``record`` (the parsed raw bar, date as a date) and ``line_status``
    (``good``, ``bad`` or ``empty``) to a DataFrame with a ``line`` column."""
    rec = F.col("_rec")
    date_text = rec["date"].cast("string")
    date_value = F.try_to_date(date_text, "yyyy-MM-dd")
    bad_date = date_text.isNotNull() & (~date_text.rlike(DATE_PATTERN) | date_value.isNull())
    well_typed = (is_text(rec["symbol"]) & is_text(rec["request_id"]) & is_text(rec["date"])
                  & is_finite(rec, LINE_RECORD))
    status = (F.when(F.col("line") == "", F.lit("empty"))
              .when(rec.isNull() | ~well_typed | bad_date, F.lit("bad"))
              .otherwise(F.lit("good")))
    record = F.struct(*[(date_value if c == "date" else rec[c].cast(RAW_BAR[c].dataType)).alias(c)
                        for c in RAW_COLUMNS])
    return (read_objects(lines, "line", LINE_RECORD, "_rec")
            .withColumn("line_status", status)
            .withColumn("record", record).drop("_rec"))


def good_records(parsed: DataFrame, *, keep: tuple[str, ...] = ("path", "line_number")) -> DataFrame:
    return (parsed.filter(F.col("line_status") == "good")
            .select(*keep, *[F.col(f"record.{c}").alias(c) for c in RAW_COLUMNS]))


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Quarantine rows: path, line number and the line's text."""
    return (parsed.filter(F.col("line_status") == "bad")
            .select("path", "line_number", F.col("line").alias("text")))


def read_day_lines(lines: DataFrame, market: str, day: str) -> DataFrame:
    """The lines of every file of one market-day, re-exports included."""
    prefix = f"exports/{market}/{day}/"
    return lines.filter(F.col("path").startswith(prefix))


def read_day_records(lines: DataFrame, market: str, day: str,
                     quarantine: str | None = None) -> DataFrame:
    """Parsed records of one market-day: path, line number and the twelve raw
    columns.  With ``quarantine``, unparseable lines are appended there first."""
    parsed = parse_lines(read_day_lines(lines, market, day))
    if quarantine is not None:
        bad_lines(parsed).write.mode("append").parquet(quarantine)
    return good_records(parsed)


def file_lines(text: DataFrame) -> DataFrame:
    """What :func:`number_lines` needs of files read as text: each line, its
    file's path from ``exports/`` on and time, and the split it was read in."""
    rel = F.regexp_replace(F.col("_metadata.file_path"), r"^.*?/(exports/)", "$1")
    return text.select(rel.alias("path"), F.col("value").alias("line"),
                       F.col("_metadata.file_modification_time").alias("modified_at"),
                       F.col("_metadata.file_block_start").alias("split"))


def number_lines(lines: DataFrame) -> DataFrame:
    """Number the lines of every file from 1, however many splits it was read in.

    A task reads a split's lines in order, so a line's place in its split is
    the distance to the first one.  What comes before a split is the running
    sum of the earlier splits' lines: one row per split, joined to the lines.
    """
    placed = lines.withColumn("_place", F.monotonically_increasing_id())
    earlier = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (placed.groupBy("path", "split").agg(F.min("_place").alias("_first"), F.count("*").alias("_lines"))
                    .select("path", "split", "_first", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before")))
    return (placed.join(sized_side(splits), ["path", "split"])
                  .select("path", (F.col("_before") + F.col("_place") - F.col("_first") + 1).alias("line_number"),
                          "line", "modified_at"))


def files_glob(root: str) -> str:
    """Every day file under ``root``: ``<root>/exports/<market>/<day>/<file>``."""
    return f"{root.rstrip('/')}/exports/*/*/*"


def lines_from_files(spark: SparkSession, root: str) -> DataFrame:
    """Numbered lines of the NDJSON day files under ``root``; large files are
    read in several splits."""
    return number_lines(file_lines(spark.read.text(files_glob(root), lineSep="\n")))


def export_day(bars: DataFrame, root: str, market: str, day: str) -> str:
    """Write one market-day of raw bars as uncompressed NDJSON under
    ``<root>/<market>/<day>``, replacing an earlier export of that day.
    Returns the day's folder."""
    out = day_dir(root, market, day)
    (bars.filter(F.col("date") == F.lit(day).cast("date"))
     .select(*RAW_COLUMNS)
     .write.mode("overwrite")
     .option("ignoreNullFields", "false")
     .option("compression", "none")
     .option("dateFormat", "yyyy-MM-dd")
     .json(out))
    return out


def read_exported_day(spark: SparkSession, folder: str) -> DataFrame:
    """Read an exported day folder back with the raw schema."""
    return spark.read.schema(RAW_BAR).option("dateFormat", "yyyy-MM-dd").json(folder)


def day_file_inventory(lines: DataFrame) -> DataFrame:
    """One row per file: market, trade date, arrival time, and how many lines
    load, fail or are empty; ``exports`` counts the files of the same
    market-day.  Lines are aggregated per file first, so the window that counts
    exports runs over one row per file."""
    parsed = parse_lines(lines)
    per_file = (parsed.groupBy("path")
                .agg(F.max("modified_at").alias("modified_at"),
                     F.count(F.lit(1)).alias("lines"),
                     F.count_if(F.col("line_status") == "good").alias("good_lines"),
                     F.count_if(F.col("line_status") == "bad").alias("bad_lines"),
                     F.count_if(F.col("line_status") == "empty").alias("empty_lines")))
    per_day = (per_file.select(path_market(F.col("path")).alias("market"),
                               path_date(F.col("path")).alias("date"))
               .groupBy("market", "date").agg(F.count(F.lit(1)).alias("exports")))
    files = per_file.select("*", path_market(F.col("path")).alias("market"),
                            path_date(F.col("path")).alias("date"))
    return (files.join(per_day, files["market"].eqNullSafe(per_day["market"])
                       & files["date"].eqNullSafe(per_day["date"]), "left")
            .select("path", files["market"], files["date"], "modified_at", "lines",
                    "good_lines", "bad_lines", "empty_lines", "exports"))
