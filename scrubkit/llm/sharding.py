"""Reproducible shuffle of a table into shards, by a Feistel permutation of global row numbers.

Every row gets a number from 0 to N-1.  A keyed Feistel network permutes these
numbers, so the shuffled position, the shard and the slot of any row can be
computed from its number alone, without sorting by random keys.  The network
works on a grid of ``rows x columns`` cells that is only slightly larger than
N; a position outside 0..N-1 is permuted again until it falls inside (cycle
walking), which keeps the mapping one to one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubkit.llm.staging import documents, stage

ROW_OVERHEAD = 16
BUCKETS = 4096


def number_rows(df: DataFrame, order: list[str], buckets: int = BUCKETS) -> DataFrame:
    """``df`` with ``row_number`` from 0 without gaps, the same for the same rows on any cluster.

    Rows are numbered bucket by bucket (a hash of the ``order`` columns) and by
    those columns within a bucket, so no task sorts more than one bucket.  Rows
    that agree in all ``order`` columns share the numbers of their group in any
    order.
    """
    b = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    sizes = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)  # one row per bucket
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_bucket").orderBy(*order)
    return (b.withColumn("_at", F.row_number().over(inside) - 1)
            .join(F.broadcast(offsets), "_bucket")  # at most `buckets` rows
            .withColumn("row_number", F.col("_offset") + F.col("_at")).drop("_bucket", "_at", "_offset"))


def permuted(number: Column, total: int, seed: int, rounds: int = 4) -> Column:
    """Position of row ``number`` (0..total-1) after a keyed permutation of 0..total-1."""
    rows = max(1, math.isqrt(max(total - 1, 0)) + 1)
    cols = max(1, -(-total // rows))
    outside = rows * cols - total

    def shift(half: Column, by: Column, k: Column, size: int) -> Column:
        return F.pmod(half + F.xxhash64(by, k, F.lit(seed)) % size, F.lit(size))

    def one_round(p: Column, k: Column) -> Column:
        left, right = p["l"], p["r"]
        return F.when(k % 2 == 0, F.struct(shift(left, right, k, rows).alias("l"), right.alias("r"))).otherwise(
            F.struct(left.alias("l"), shift(right, left, k, cols).alias("r")))

    def once(x: Column) -> Column:
        halves = F.struct(F.floor(x / cols).cast("long").alias("l"), (x % cols).cast("long").alias("r"))
        return F.aggregate(F.sequence(F.lit(0), F.lit(rounds - 1)), halves, one_round, lambda p: p["l"] * cols + p["r"])

    first = once(number.cast("long"))
    if not outside:
        return first
    # Fewer than one row in sqrt(total) starts a walk.  A walk visits each outside cell at most once, which bounds it
    # for small tables; for large ones 64 steps outside have a chance below total * total**-32.
    steps = F.sequence(F.lit(1), F.lit(min(outside, 64)))
    walk = lambda x: F.aggregate(steps, x, lambda y, _: F.when(y < total, y).otherwise(once(y)))
    landed = F.transform(F.array(first), lambda x: F.when(x < total, x).otherwise(walk(x)))[0]
    return F.transform(F.array(landed), lambda x: F.when(x < total, x).otherwise(
        F.raise_error(F.lit("a row number did not return from its walk; use another seed")).cast("long")))[0]


def shuffle_into_shards(df: DataFrame, order: list[str], shards: int, seed: int = 1) -> DataFrame:
    """``df`` with ``shard`` and ``slot`` (gapless from 0 in each shard); shard sizes differ by one row at most.

    ``df`` is read twice and should hold only slim columns.  An empty table gives an empty result.
    """
    total = df.count()
    at = number_rows(df, order).withColumn("_position", permuted(F.col("row_number"), total, seed))
    return (at.withColumn("shard", (F.col("_position") % shards).cast("int"))
            .withColumn("slot", F.floor(F.col("_position") / shards).cast("long")).drop("_position", "row_number"))


def shard_documents(spark: SparkSession, folder: str, shards: int = 40, seed: int = 1) -> DataFrame:
    """Every document's shard and slot under the law of equal row counts, with its stored size and text checksum.

    A null text counts as empty; a null id is numbered like any other value.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    slim = documents(spark, folder).select("doc_id", (F.octet_length(text).cast("long") + ROW_OVERHEAD).alias("size"),
                                           F.crc32(text).alias("text_crc32"))
    placed = shuffle_into_shards(stage(slim, "sharding"), ["doc_id", "text_crc32", "size"], shards, seed)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
