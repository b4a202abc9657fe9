"""Typo-level checks on the shared product table and on the misspelling dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubkit.functions.similarity import lcs_ratios, normalized_field, pass_expr, score_expr
from scrubkit.operators import fuzzy
from scrubkit.sources.tables import read_table


def part_fuzzy_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Typo-level duplicate parts on name, brand, type and size."""
    part = read_table(spark, folder, "part")
    return fuzzy.fuzzy_pairs(part, "p_partkey", ["p_name", "p_brand", "p_type", "p_size"], 0.8)


def typo_similarity(spark: SparkSession, folder: str, threshold: float = 0.8) -> DataFrame:
    """Every listed misspelling scored against its correct value by the typo rule."""
    tv = read_table(spark, folder, "typo_variants")
    pairs = tv.select("column_name", "value", F.explode(F.array_distinct("variants")).alias("variant")).distinct()
    a, b = normalized_field(F.col("value")), normalized_field(F.col("variant"))
    need = a.isNotNull() & b.isNotNull() & (a != b)
    scored = pairs.select("column_name", "value", "variant", a.alias("_a"), b.alias("_b"),
                          lcs_ratios(F.array(F.when(need, a)), F.array(F.when(need, b)))[0].alias("_r"))
    s = score_expr(F.col("_a"), F.col("_b"), F.col("_r"))
    return scored.select("column_name", "value", "variant", s.alias("similarity"),
                         pass_expr(F.col("_a"), F.col("_b"), s, threshold).alias("passed"))
