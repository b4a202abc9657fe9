"""Detection quality against labels: confusion counts, precision, recall and F1."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def with_metrics(counts: DataFrame) -> DataFrame:
    """Add precision, recall and f1 (each 0 when its denominator is 0) to tp/fp/fn counts."""
    p = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    r = _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    out = counts.withColumn("precision", p).withColumn("recall", r)
    return out.withColumn(
        "f1",
        F.when(F.col("precision") + F.col("recall") == 0, F.lit(0.0)).otherwise(
            2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))
        ),
    )


def compare_sets(detected: DataFrame, truth: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join of two key sets with ``_d`` and ``_t`` membership flags."""
    d = detected.select(*keys).distinct().withColumn("_d", F.lit(True))
    t = truth.select(*keys).distinct().withColumn("_t", F.lit(True))
    j = d.join(t, list(keys), "full_outer")
    return j.select(*keys, F.coalesce("_d", F.lit(False)).alias("_d"), F.coalesce("_t", F.lit(False)).alias("_t"))


def confusion(detected: DataFrame, truth: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: tp, fp, fn, precision, recall, f1."""
    j = compare_sets(detected, truth, keys)
    counts = j.agg(
        F.count_if(F.col("_d") & F.col("_t")).cast("long").alias("tp"),
        F.count_if(F.col("_d") & ~F.col("_t")).cast("long").alias("fp"),
        F.count_if(~F.col("_d") & F.col("_t")).cast("long").alias("fn"),
    )
    return with_metrics(counts)


def unordered(pairs: DataFrame, a: str = "id1", b: str = "id2") -> DataFrame:
    return pairs.select(F.least(a, b).alias("id1"), F.greatest(a, b).alias("id2")).distinct()
