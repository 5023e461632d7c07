"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; ``run``
writes it as Parquet and reads it back for the next stage.  All stages but the
last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from barforge.llm.decontamination import benchmark_passages
from barforge.llm.language_id import document_texts, identify_languages
from barforge.llm.line_dedup import remove_repeated_lines
from barforge.llm.near_duplicates import near_duplicates
from barforge.llm.packing import pack_documents
from barforge.sources.tables import read_table
from barforge.workspace import Workspace


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language is clear; texts without a word or a clear language go."""
    found = identify_languages(spark, document_texts(docs), docs)
    return docs.join(found.where("accepted").select(F.col("id").alias("doc_id")).distinct(),
                     "doc_id", "left_semi").select(docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without later copies of line runs; a text made of these alone goes."""
    cut = remove_repeated_lines(spark, docs)
    left = cut.where("n_lines_removed = 0 or trim(text) <> ''")
    return left.withColumn("n_chars", F.when(F.col("n_lines_removed") > 0, F.length("text"))
                                       .otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
                           ).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    kept = near_duplicates(spark, docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def keep_without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    found = benchmark_passages(spark, docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every piece of the documents in the training sequences."""
    return pack_documents(spark, docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", cut_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_without_benchmarks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents."""
    ws = Workspace(spark)
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = ws.store(stage(spark, docs, data_dir), name)
    return docs
