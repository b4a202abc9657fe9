"""Labelled test sets: a seeded base sample plus exact and misspelt copies, with ground truth.

The base keeps one row per group of equal rows, orders the rest by seeded
hash and numbers the first ``n_base`` as ``row_id`` 0..n_base-1.  Exact copies of
rows 0..n_exact-1 and misspelt copies of the next ``n_fuzzy`` rows are appended
with ``row_id = n_base + base row_id``.  Misspellings come from a dictionary
``(column_name, value, variants)``; the variant choice is a seeded hash.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scrubkit.functions.columns import qcol
from scrubkit.functions.text import strip_ws
from scrubkit.operators.duplicates import remove_duplicates
from scrubkit.operators.sampling import seeded_order

TRUTH_SCHEMA = "kind string, id1 bigint, id2 bigint"


def base_sample(df: DataFrame, id_col: str, keys: Sequence[str], n_base: int = 500, seed: int = 42,
                order_key: Column | None = None) -> DataFrame:
    """Distinct rows (lowest id per group), the first ``n_base`` by seeded order, with ``row_id``."""
    distinct = remove_duplicates(df, id_col, keys, keep="first")
    key = order_key if order_key is not None else qcol(id_col)
    top = distinct.withColumn("_h", seeded_order(key, seed)).orderBy("_h", qcol(id_col)).limit(n_base)
    w = Window.orderBy("_h", qcol(id_col))  # at most n_base rows
    return top.withColumn("row_id", (F.row_number().over(w) - 1).cast("long")).drop("_h")


def dictionary(typos: DataFrame) -> DataFrame:
    """One entry per (column_name, lower-cased value)."""
    return typos.select(
        F.col("column_name"), F.lower(strip_ws(F.col("value"))).alias("_key"), F.array_distinct("variants").alias("variants")
    ).dropDuplicates(["column_name", "_key"])


def inject(base: DataFrame, typos: DataFrame | None, typo_cols: Sequence[str], n_base: int = 500,
           n_exact: int = 5, n_fuzzy: int = 100, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Append exact and misspelt copies; returns ``(rows with row_id and kind, truth)``."""
    cols = [c for c in base.columns if c != "row_id"]
    base_rows = base.withColumn("kind", F.lit("base")).withColumn("source_row", F.col("row_id"))
    exact = (base.where(F.col("row_id") < n_exact)
             .withColumn("source_row", F.col("row_id"))
             .withColumn("row_id", F.col("row_id") + n_base)
             .withColumn("kind", F.lit("exact")))
    picked = base.where((F.col("row_id") >= n_exact) & (F.col("row_id") < n_exact + n_fuzzy))
    fuzzy = picked.withColumn("source_row", F.col("row_id")).withColumn("row_id", F.col("row_id") + n_base)
    changed = F.lit(False)
    if typos is not None and typo_cols:
        d = dictionary(typos)
        for c in typo_cols:
            dc = d.where(F.col("column_name") == c).select(F.col("_key").alias(f"_k_{c}"), F.col("variants").alias(f"_v_{c}"))
            fuzzy = fuzzy.join(dc, F.lower(strip_ws(qcol(c))) == F.col(f"_k_{c}"), "left")
            h = F.xxhash64(F.lit(seed), F.col("row_id"), F.lit(c))
            pick = F.element_at(F.col(f"_v_{c}"), (F.pmod(h, F.size(F.col(f"_v_{c}"))) + 1).cast("int"))
            new = F.when(F.col(f"_v_{c}").isNotNull() & (F.size(F.col(f"_v_{c}")) > 0), pick).otherwise(qcol(c))
            fuzzy = fuzzy.withColumn(f"_o_{c}", qcol(c)).withColumn(c, new)
            changed = changed | ~qcol(c).eqNullSafe(F.col(f"_o_{c}"))
        fuzzy = fuzzy.withColumn("kind", F.when(changed, F.lit("fuzzy")).otherwise(F.lit("exact")))
        fuzzy = fuzzy.select(*cols, "row_id", "source_row", "kind")
    else:
        fuzzy = fuzzy.withColumn("kind", F.lit("exact"))
    select = [*cols, "row_id", "source_row", "kind"]
    rows = base_rows.select(*select).unionByName(exact.select(*select)).unionByName(fuzzy.select(*select))
    truth = rows.where(F.col("kind") != "base").select(
        F.col("kind"), F.col("source_row").cast("long").alias("id1"), F.col("row_id").cast("long").alias("id2")
    )
    return rows, truth
