"""Report tables: the nested profile, corrections log and duplicate log as one-row DataFrames.

Each report is assembled in Spark from the per-column profile tables
(``map_from_entries`` over a handful of rows per column), so the only thing
written is a small JSON document.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrubkit.functions.columns import is_numeric, is_string
from scrubkit.operators import profile


def one_row(*frames: DataFrame) -> DataFrame:
    """Combine one-row frames with distinct columns into one row (a union and a ``first``)."""
    u = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    cols = [c for f in frames for c in f.columns]
    return u.agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols])


def _as_maps(df: DataFrame, key: str, values: dict[str, Column]) -> DataFrame:
    """One row of maps from ``key``; all in one aggregation, so that ``df`` is worked out once."""
    return df.agg(*[F.map_from_entries(F.collect_list(F.struct(F.col(key), value))).alias(name) for name, value in values.items()])


def profile_struct(df: DataFrame, compare_cols: Sequence[str] | None = None) -> DataFrame:
    """One row, column ``report``: the profile as a struct with dataset, numeric and categorical sections."""
    spark = df.sparkSession
    pm = profile.profile_missing(df)
    ds = profile.profile_dataset(df, compare_cols)
    numeric_cols = [f.name for f in df.schema.fields if is_numeric(f.dataType)]
    text_cols = [f.name for f in df.schema.fields if is_string(f.dataType)]
    dtypes = F.create_map(*[x for f in df.schema.fields for x in (F.lit(f.name), F.lit(f.dataType.simpleString()))])
    parts = [
        ds.select(
            F.col("rows").alias("n_rows"), F.col("columns").alias("n_columns"),
            F.col("duplicate_rows").alias("n_duplicates"), F.col("duplicate_pct").alias("duplicate_percentage"),
        ),
        _as_maps(pm, "column", {"non_null_counts": F.col("present_count"), "missing_counts": F.col("missing_count"),
                                "missing_percentages": F.col("missing_pct")}),
    ]
    if numeric_cols:
        num = profile.profile_numeric(df, numeric_cols)
        parts.append(_as_maps(num, "column", {"numeric": F.struct(*[c for c in num.columns if c != "column"])}))
    if text_cols:
        cat = profile.profile_categorical(df, text_cols)
        parts.append(_as_maps(cat, "column", {"categorical": F.struct("count", "cardinality", "mode")}))
    row = one_row(*parts)
    empty_num = F.create_map().cast("map<string,struct<count:bigint,mean:double,std:double,min:double,q25:double,median:double,q75:double,max:double,skewness:double>>")
    empty_cat = F.create_map().cast("map<string,struct<count:bigint,cardinality:bigint,mode:string>>")
    del spark
    return row.select(F.struct(
        F.struct(
            "n_rows", "n_columns", dtypes.alias("dtypes"), "non_null_counts", "missing_counts",
            "missing_percentages", "n_duplicates", "duplicate_percentage",
        ).alias("dataset_level"),
        F.struct((F.col("numeric") if numeric_cols else empty_num).alias("columns")).alias("numeric_columns"),
        F.struct((F.col("categorical") if text_cols else empty_cat).alias("columns")).alias("categorical_columns"),
    ).alias("report"))


def profile_json(df: DataFrame, compare_cols: Sequence[str] | None = None) -> DataFrame:
    """One row, column ``report``: the profile as a JSON string."""
    return profile_struct(df, compare_cols).select(F.to_json("report", {"ignoreNullFields": "false"}).alias("report"))


def corrections_report(log: DataFrame) -> DataFrame:
    """One row: number of entries, total cells changed and the entries in order."""
    return log.agg(
        F.count(F.lit(1)).cast("long").alias("total_corrections"),
        F.coalesce(F.sum("cells_affected"), F.lit(0)).cast("long").alias("total_cells_affected"),
        F.transform(
            F.sort_array(F.collect_list(F.struct("seq", "column", "operation", "cells_affected"))),
            lambda e: F.struct(e["column"].alias("column"), e["operation"].alias("operation"),
                               e["cells_affected"].alias("cells_affected")),
        ).alias("corrections"),
    )


def duplicates_report(summary: DataFrame, pairs: DataFrame, first_n: int = 10) -> DataFrame:
    """One row: totals, the ordered operations with their counts as text, and the first pairs."""
    first = pairs.orderBy("id1", "id2").limit(first_n).agg(
        F.sort_array(F.collect_list(F.struct("id1", "id2", "similarity"))).alias("first_pairs"))
    s = summary.select(
        F.col("rows_in").alias("total_rows_analyzed"),
        F.col("exact_duplicates").alias("exact_duplicates_found"),
        F.col("exact_duplicates").alias("exact_duplicates_removed"),
        F.col("fuzzy_pairs").alias("fuzzy_duplicate_pairs_found"),
        F.col("fuzzy_removed").alias("fuzzy_duplicates_removed"),
        (F.col("rows_in") - F.col("rows_out")).alias("total_duplicates_removed"),
    )
    def op(name: str, **counts: Column) -> Column:
        kv = [F.lit("operation"), F.lit(name)]
        for k, v in counts.items():
            kv += [F.lit(k), v.cast("string")]
        return F.create_map(*kv)
    row = one_row(s, first)
    return row.select(
        *[F.col(c).cast("long").alias(c) for c in s.columns],
        F.array(
            op("exact_detection", duplicates_found=F.col("exact_duplicates_found")),
            op("removal", rows_removed=F.col("exact_duplicates_removed")),
            op("fuzzy_detection", pairs_found=F.col("fuzzy_duplicate_pairs_found")),
            op("fuzzy_removal", rows_removed=F.col("fuzzy_duplicates_removed")),
        ).alias("operations"),
        F.col("first_pairs"),
    )
