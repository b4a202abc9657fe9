"""Exact distribution of encoded document lengths, and what any context limit would keep of a corpus."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubkit.llm.staging import documents, stage
from scrubkit.llm.tokens import Encoder, tokenizer_file
from scrubkit.llm.word_arrays import slices

BLOCK = 4096


def encoded_lengths(df: DataFrame, text: str, tokenizer: str) -> DataFrame:
    """``n_tokens`` of every row's whole text; 0 for null and empty texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder.of(tokenizer)
        for batch in batches:
            for i, j in slices(batch.column(0)):
                sizes = [len(ids) // encoder.dtype.itemsize for ids in encoder.encode(batch.column(0)[i:j].to_pylist())]
                yield pa.RecordBatch.from_arrays([pa.array(sizes, pa.int64())], ["n_tokens"])

    return df.select(F.col(text)).mapInArrow(count, "n_tokens long")


def length_table(lengths: DataFrame) -> DataFrame:
    """One row per distinct ``n_tokens``, with suffix sums over all lengths from it upwards.

    ``documents`` have this length; ``documents_from`` and ``tokens_from`` count
    those of at least this length; ``truncated_total`` is the corpus size when
    every document is cut to this length.  Suffix sums are taken within blocks
    of lengths and carried over from the blocks above, so no task sorts them all.
    """
    counts = stage(lengths.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("documents"))
                   .withColumn("block", F.floor(F.col("n_tokens") / BLOCK)), "lengths")
    tokens = F.col("n_tokens") * F.col("documents")
    blocks = counts.groupBy("block").agg(F.sum("documents").alias("d"), F.sum(tokens).alias("t"))
    above = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)  # one row per block
    carried = blocks.select("block", *[F.coalesce(F.sum(c).over(above), F.lit(0)).alias(f"{c}_above") for c in "dt"])
    upwards = Window.partitionBy("block").orderBy(F.desc("n_tokens"))
    total = counts.agg(F.coalesce(F.sum(tokens), F.lit(0))).first()[0]
    return (counts.join(carried, "block")
            .withColumn("documents_from", F.sum("documents").over(upwards) + F.col("d_above"))
            .withColumn("tokens_from", F.sum(tokens).over(upwards) + F.col("t_above"))
            .withColumn("truncated_total", total - F.col("tokens_from") + F.col("n_tokens") * F.col("documents_from"))
            .select("n_tokens", "documents", "documents_from", "tokens_from", "truncated_total"))


def truncated_totals(table: DataFrame, limits: Sequence[int]) -> dict[int, int]:
    """Corpus tokens when documents are cut at each of ``limits``, answered from the suffix sums of ``length_table``."""
    longer = [F.struct(F.min(F.when(F.col("n_tokens") > n, F.struct("n_tokens", "documents_from", "tokens_from"))).alias("next"))
              .alias(f"at_{i}") for i, n in enumerate(limits)]
    row = table.agg(F.max("tokens_from").alias("total"), *longer).first()
    cut = lambda n, up: up["tokens_from"] - n * up["documents_from"] if up else 0
    return {n: (row["total"] or 0) - cut(n, row[f"at_{i}"]["next"]) for i, n in enumerate(limits)}


def quantiles(table: DataFrame, shares: Sequence[float]) -> dict[float, int | None]:
    """The least length that covers each share of the documents; null for an empty table."""
    total = table.agg(F.max("documents_from")).first()[0] or 0
    covered = total - F.col("documents_from") + F.col("documents")
    row = table.agg(F.lit(0), *[F.min(F.when(covered >= q * total, F.col("n_tokens"))) for q in shares]).first()
    return dict(zip(shares, row[1:]))


def document_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """The length table of all documents under the 50,257-id byte-level vocabulary."""
    return length_table(encoded_lengths(documents(spark, folder), "text", tokenizer_file()))
