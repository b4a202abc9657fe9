"""From raw documents to token files: quality rules, near copies, benchmark passages, source mixing, tokens.

Each stage is written as Parquet and read again by the next one, so a lost
executor repeats one stage at most.  All stages but the last return the columns
of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scrubkit.llm import decontamination, mixing, near_copies, quality, token_files
from scrubkit.llm.staging import documents, stage


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules or come from a host that nearly always does."""
    return quality.keep_good(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return near_copies.keep_one_copy(docs, shingle=3, radius=2)


def remove_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the documents in an order that holds the sources in their target proportions throughout."""
    return mixing.in_mixed_order(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write token files in the mixed order and describe every document in them."""
    return token_files.tokenize_in_file_order(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near copies", keep_one_copy),
    ("benchmark passages", remove_benchmark),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; returns what the token files hold."""
    docs = documents(spark, folder)
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, folder), name.replace(" ", "-"))
    return docs
