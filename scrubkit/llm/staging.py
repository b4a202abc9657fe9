"""Intermediate tables and lookups that outlive the executor which made them."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubkit.sources.tables import shared_dir


def scratch_folder(spark: SparkSession, job: str) -> str:
    """A new folder of this run for ``job``, in the storage that driver and executors share."""
    return f"{shared_dir(spark)}/scrubkit/llm/{job}-{uuid.uuid4().hex}"


def stage(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to shared storage and read back: computed once, and safe when executors are lost."""
    path = scratch_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def fold(doc_id: Column, folds: int = 5) -> Column:
    """The fold of a document: CRC-32 of its id written as text, modulo ``folds`` (a null id counts as empty text)."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
