"""Seeded, partitioning-independent samples.

Rows are ordered by ``md5('<seed>:' || id)``: the order depends only on the
seed and the id, so the sample is the same whatever the partitioning.  Taking
the first n is a top-k (per-task bounded heaps, no full sort).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scrubkit.functions.columns import qcol
from scrubkit.operators.duplicates import group_firsts, _key_join


def seeded_order(key: Column, seed: int = 42) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def sample_rows(df: DataFrame, id_col: str, n: int, seed: int = 42, order_key: Column | None = None) -> DataFrame:
    """The first ``n`` rows by seeded hash order, unchanged, with ``sample_rank`` from 1."""
    key = order_key if order_key is not None else qcol(id_col)
    top = df.withColumn("_h", seeded_order(key, seed)).orderBy("_h", qcol(id_col)).limit(n)
    w = Window.orderBy("_h", qcol(id_col))  # at most n rows
    return top.withColumn("sample_rank", F.row_number().over(w).cast("int")).drop("_h")


def sample_keep_duplicates(df: DataFrame, id_col: str, keys: Sequence[str], n: int, seed: int = 42) -> DataFrame:
    """Every row of a repeated group, then non-members by seeded order up to ``n`` rows in all."""
    repeated = group_firsts(df, id_col, keys).where("group_size > 1").select(*map(qcol, keys))
    members = _key_join(df, repeated, keys).withColumn("is_member", F.lit(True))
    m = members.count()
    # At most m of the first n rows are members, so the n - m others wanted are among them.
    first = df.withColumn("_h", seeded_order(qcol(id_col), seed)).orderBy("_h", qcol(id_col)).limit(n if m < n else 0)
    others = (first.join(members.select(qcol(id_col)), id_col, "left_anti").orderBy("_h", qcol(id_col)).limit(max(n - m, 0))
              .drop("_h").withColumn("is_member", F.lit(False)))
    return members.unionByName(others)
