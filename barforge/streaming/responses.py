"""Stream saved API responses into raw bar rows as they arrive.

Each micro-batch classifies its responses, explodes the usable ones into bar
rows and writes the rejects with their reason.  Both outputs are file sinks
with a shared checkpoint folder, so a restart neither repeats nor skips a
response, and the final rows equal one batch load of all responses.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from barforge.schemas import RAW_COLUMNS
from barforge.sources.responses import classify_responses, explode_bars
from barforge.streaming.day_files import MAX_FILE_AGE

RESPONSE_SCHEMA = T.StructType([
    T.StructField("response_id", T.LongType()), T.StructField("market", T.StringType()),
    T.StructField("date", T.DateType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()), T.StructField("body", T.StringType()),
])

BAR_COLUMNS = ("response_id", "market") + RAW_COLUMNS


@dataclass(frozen=True)
class ResponseStream:
    """Folder responses arrive in (parquet files), the bars and rejects
    tables, and the checkpoint folder."""

    source: str
    bars_path: str
    rejects_path: str
    checkpoint: str


def response_stream(spark: SparkSession, source: str, *,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Saved responses as they arrive, oldest files first."""
    reader = spark.readStream.schema(RESPONSE_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def start_response_stream(spark: SparkSession, job: ResponseStream, *,
                          max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    classified = classify_responses(response_stream(
        spark, job.source, max_files_per_trigger=max_files_per_trigger))
    bars = explode_bars(classified.filter(F.col("reason").isNull())).select(*BAR_COLUMNS)
    rejects = (classified.filter(F.col("reason").isNotNull())
               .select("response_id", "market", "date", "status", "reason"))

    def sink(df: DataFrame, path: str, name: str) -> StreamingQuery:
        return (df.writeStream.format("parquet").option("path", path)
                .option("checkpointLocation", f"{job.checkpoint.rstrip('/')}/{name}")
                .trigger(availableNow=True).start())

    return [sink(bars, job.bars_path, "bars"), sink(rejects, job.rejects_path, "rejects")]


def run_response_stream(spark: SparkSession, job: ResponseStream, *,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every response that has arrived and not been taken, then stop.
    Returns the bar rows so far."""
    for q in start_response_stream(spark, job, max_files_per_trigger=max_files_per_trigger):
        q.awaitTermination()
    return spark.read.parquet(job.bars_path).select(*BAR_COLUMNS)
