"""Exact duplicates: rows equal on a subset of columns, nulls equal, text raw.

"First" and "last" follow an explicit, unique id column; Spark has no row
order.  Groups are formed with ``groupBy`` (partial aggregation shrinks a hot
group to one row per map task before the shuffle); where every member row is
needed, the per-group result is joined back on the key and adaptive execution
splits skewed join partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scrubkit.functions.columns import FRACTIONAL_TYPES, qcol

KEEP_CHOICES = ("first", "last", "none")


def _subset(df: DataFrame, id_col: str, subset: Sequence[str] | None, exclude: Sequence[str] = ()) -> list[str]:
    if subset is None:
        skip = {id_col, *exclude}
        return [c for c in df.columns if c not in skip]
    missing = [c for c in subset if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns in subset: {missing}")
    return list(subset)


def _key_join(rows: DataFrame, groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join per-group results back to rows on null-safe equality of the key columns."""
    g = groups.select(*[qcol(k).alias(f"_g{i}") for i, k in enumerate(keys)], *[c for c in groups.columns if c not in keys])
    cond = None
    for i, k in enumerate(keys):
        e = rows[k].eqNullSafe(g[f"_g{i}"])
        cond = e if cond is None else cond & e
    joined = rows.join(g, cond, "inner")
    return joined.drop(*[f"_g{i}" for i in range(len(keys))])


def _compared(df: DataFrame, keys: Sequence[str]) -> list[Column]:
    """Columns that are equal for rows equal on ``keys``, nulls included, and for no others.

    That is one SHA-256 of all keys, so that long texts aren't shuffled and sorted; keys of nested types are taken as they are.
    """
    types = [df.schema[k].dataType for k in keys]
    if not keys or any(isinstance(t, (T.ArrayType, T.MapType, T.StructType)) for t in types):
        return [qcol(k) for k in keys]
    # Adding zero turns -0.0 into 0.0, which it equals; lengths keep neighbouring texts apart.
    texts = [(qcol(k) + F.lit(0.0) if isinstance(t, (T.FloatType, T.DoubleType)) else qcol(k)).cast("string") for k, t in zip(keys, types)]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return [F.sha2(F.concat(*parts).cast("binary"), 256)]


def group_firsts(df: DataFrame, id_col: str, keys: Sequence[str]) -> DataFrame:
    """One row per group: the key columns, ``first_id`` (lowest id) and ``group_size``."""
    return df.groupBy(*[qcol(k) for k in keys]).agg(
        F.min(qcol(id_col)).alias("first_id"), F.count(F.lit(1)).alias("group_size")
    )


def detect_duplicates(df: DataFrame, id_col: str, subset: Sequence[str] | None = None,
                      exclude: Sequence[str] = ()) -> DataFrame:
    """Every row that repeats an earlier row (by id) on the subset: ``id``, ``first_id``."""
    keys = _subset(df, id_col, subset, exclude)
    firsts = group_firsts(df, id_col, keys).where(F.col("group_size") > 1)
    rows = df.select(qcol(id_col).alias("_rid"), *[qcol(k) for k in keys])
    joined = _key_join(rows, firsts, keys)
    return joined.where(F.col("_rid") != F.col("first_id")).select(
        F.col("_rid").alias(id_col), F.col("first_id")
    )


def removed_repeats(df: DataFrame, id_col: str, subset: Sequence[str] | None = None, keep: str = "first",
                    exclude: Sequence[str] = ()) -> DataFrame:
    """Rows that ``remove_duplicates`` drops when it keeps the first or last: their id and ``matched_id``, the row that stays."""
    keys = _subset(df, id_col, subset, exclude)
    stays = (F.max if keep == "last" else F.min)("_rid")
    compared = _compared(df, keys)
    names = [f"_k{i}" for i in range(len(compared))]
    rows = df.select(qcol(id_col).alias("_rid"), *[c.alias(n) for c, n in zip(compared, names)])
    groups = rows.groupBy(*names).agg(stays.alias("matched_id"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    rows = _key_join(rows, groups, names)
    return rows.where(F.col("_rid") != F.col("matched_id")).select(F.col("_rid").alias(id_col), "matched_id")


def remove_duplicates(df: DataFrame, id_col: str, subset: Sequence[str] | None = None, keep: str = "first",
                      exclude: Sequence[str] = ()) -> DataFrame:
    """Keep the first (lowest id), the last (highest id) or none of each group of equal rows.

    Rows come back unchanged with all columns.  First and last are a single
    aggregation: ``min``/``max`` of a struct led by the id picks the columns that
    are not compared; the compared ones are the same in the whole group.
    """
    if keep not in KEEP_CHOICES:
        raise ValueError(f"keep must be one of {KEEP_CHOICES}, got {keep!r}")
    keys = _subset(df, id_col, subset, exclude)
    # A floating-point key may be stored as 0.0 where the row holds -0.0, so such columns travel with the row.
    shared = {c for c in keys if c != id_col and not isinstance(df.schema[c].dataType, FRACTIONAL_TYPES)}
    payload = F.struct(qcol(id_col).alias("_id"), *[qcol(c).alias(c) for c in df.columns if c != id_col and c not in shared])
    picked = F.max(payload) if keep == "last" else F.min(payload)
    # Rows are sorted to be grouped; led by a hash, that sort seldom compares the columns themselves.
    agg = df.groupBy(F.xxhash64(*[qcol(k) for k in keys]).alias("_hash"), *[qcol(k) for k in keys]).agg(picked.alias("_row"), F.count(F.lit(1)).alias("_n"))
    if keep == "none":
        agg = agg.where(F.col("_n") == 1)
    return agg.select(*[(F.col("_row._id") if c == id_col else qcol(c) if c in shared else F.col("_row")[c]).alias(c) for c in df.columns])


def duplicate_groups(df: DataFrame, id_col: str, subset: Sequence[str] | None = None,
                     exclude: Sequence[str] = ()) -> DataFrame:
    """All members of groups with two or more rows, plus ``group_size``, equal rows adjacent."""
    keys = _subset(df, id_col, subset, exclude)
    sizes = group_firsts(df, id_col, keys).where(F.col("group_size") > 1).drop("first_id")
    joined = _key_join(df, sizes, keys)
    order = [qcol(k).asc_nulls_last() for k in keys] + [qcol(id_col).asc()]
    return joined.select(*[qcol(c) for c in df.columns], "group_size").orderBy(*order)


def duplicate_group_sizes(df: DataFrame, id_col: str, subset: Sequence[str] | None = None,
                          k: int | None = None, exclude: Sequence[str] = ()) -> DataFrame:
    """One row per repeated group: ``first_id``, ``group_size``, ``member_ids``; largest first.

    The member list is the output itself, so a group's ids are gathered in the
    task that owns the group; partial aggregation merges per-task lists.
    """
    keys = _subset(df, id_col, subset, exclude)
    g = df.groupBy(*[qcol(c) for c in keys]).agg(
        F.min(qcol(id_col)).alias("first_id"),
        F.count(F.lit(1)).alias("group_size"),
        F.sort_array(F.collect_list(qcol(id_col))).alias("member_ids"),
    ).where(F.col("group_size") > 1)
    out = g.select("first_id", "group_size", "member_ids").orderBy(F.desc("group_size"), F.asc("first_id"))
    return out.limit(k) if k is not None else out


def duplicate_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: ``rows`` and ``duplicate_rows`` (each group of n equal rows adds n - 1)."""
    g = df.groupBy(*[qcol(c) for c in keys]).count()
    return g.agg(
        F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("duplicate_rows"),
    )


def duplicates_by_source(df: DataFrame, id_col: str, source_col: str, keys: Sequence[str]) -> DataFrame:
    """Repeats per (source of the group's first row, source of the repeat).

    Counts are pre-aggregated per (group, source), so a group contributes at
    most one row per source to the shuffle; no full-row join is needed.
    """
    per_src = df.groupBy(*[qcol(c) for c in keys], qcol(source_col).alias("_src")).agg(
        F.count(F.lit(1)).alias("_n"), F.min(qcol(id_col)).alias("_min")
    )
    key_struct = F.struct(*[qcol(c) for c in keys]).alias("_key")
    per_src = per_src.select(key_struct, "_src", "_n", "_min")
    firsts = per_src.groupBy("_key").agg(F.min(F.struct("_min", "_src")).alias("_first"))
    joined = per_src.join(firsts, per_src["_key"].eqNullSafe(firsts["_key"])).select(
        F.col("_first._src").alias("first_source"),
        F.col("_src").alias("repeat_source"),
        (F.col("_n") - F.when(F.col("_src").eqNullSafe(F.col("_first._src")), 1).otherwise(0)).alias("_r"),
    )
    return joined.groupBy("first_source", "repeat_source").agg(F.sum("_r").cast("long").alias("repeats")).where(
        F.col("repeats") > 0
    )


def exact_repeat_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows that occur two or more times, with ``copies``."""
    keys = list(cols) if cols is not None else df.columns
    return df.groupBy(*[qcol(c) for c in keys]).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
