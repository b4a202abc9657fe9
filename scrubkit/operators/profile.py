"""Table profiles: missing values, dataset summary, types, numeric, correlation, categorical.

Each profile is one aggregation over the table (all columns in one pass),
reshaped into a tidy long table with ``inline``.  Nothing but per-column
results is ever small enough to matter, and nothing goes through the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scrubkit.functions.columns import is_numeric, is_string, qcol
from scrubkit.functions.text import PROFILER_MARKERS, is_profiler_missing
from scrubkit.operators.duplicates import duplicate_count
from scrubkit.operators.quantiles import exact_quantiles, fences

QUARTILES = (0.25, 0.5, 0.75)


def markers_with(extra: Iterable[str] | None) -> tuple[str, ...]:
    """Profiler markers plus caller extras, each counted once."""
    seen: dict[str, None] = dict.fromkeys(PROFILER_MARKERS)
    for m in extra or ():
        seen.setdefault(m, None)
    return tuple(seen)


def _inline(one_row: DataFrame, entries: Column) -> DataFrame:
    return one_row.select(F.inline(entries))


def missing_cells_expr(df: DataFrame, cols: Sequence[str] | None = None, markers=PROFILER_MARKERS) -> Column:
    cols = list(cols) if cols is not None else df.columns
    terms = [
        F.when(is_profiler_missing(qcol(c), is_string(df.schema[c].dataType), markers), 1).otherwise(0) for c in cols
    ]
    total = F.lit(0)
    for t in terms:
        total = total + t
    return total


def profile_missing(df: DataFrame, extra_markers: Iterable[str] | None = None) -> DataFrame:
    """Per column: ``missing_count``, ``missing_pct`` (2 decimals), ``present_count``, ``position``."""
    markers = markers_with(extra_markers)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        aggs.append(F.count_if(is_profiler_missing(qcol(f.name), is_string(f.dataType), markers)).alias(f"_m{i}"))
    one = df.agg(*aggs)
    entries = F.array(*[
        F.struct(
            F.lit(f.name).alias("column"),
            F.lit(i + 1).alias("position"),
            F.col(f"_m{i}").cast("long").alias("missing_count"),
            F.col("_rows").cast("long").alias("_rows"),
        )
        for i, f in enumerate(df.schema.fields)
    ])
    out = _inline(one, entries)
    return out.select(
        "column",
        "missing_count",
        F.when(F.col("_rows") == 0, F.lit(0.0))
        .otherwise(F.round(F.col("missing_count") * 100.0 / F.col("_rows"), 2))
        .alias("missing_pct"),
        (F.col("_rows") - F.col("missing_count")).alias("present_count"),
        "position",
    )


def profile_dataset(df: DataFrame, compare_cols: Sequence[str] | None = None) -> DataFrame:
    """One row: ``rows``, ``columns``, ``duplicate_rows``, ``duplicate_pct``."""
    keys = list(compare_cols) if compare_cols is not None else df.columns
    d = duplicate_count(df, keys)
    return d.select(
        "rows",
        F.lit(len(df.columns)).cast("int").alias("columns"),
        "duplicate_rows",
        F.when(F.col("rows") == 0, F.lit(0.0))
        .otherwise(F.round(F.col("duplicate_rows") * 100.0 / F.col("rows"), 2))
        .alias("duplicate_pct"),
    )


def profile_types(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per column: name, position, SQL type name and how many columns share it."""
    rows = [(f.name, i + 1, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    counts: dict[str, int] = {}
    for _, _, t in rows:
        counts[t] = counts.get(t, 0) + 1
    data = [(n, p, t, counts[t]) for n, p, t in rows]
    return spark.createDataFrame(data, "column string, position int, data_type string, type_count int")


def _clean_numeric(df: DataFrame, c: str) -> Column:
    col = qcol(c)
    if isinstance(df.schema[c].dataType, (T.FloatType, T.DoubleType)):
        return F.when(~F.isnan(col), col.cast("double"))
    return col.cast("double")


def profile_numeric(df: DataFrame, cols: Sequence[str] | None = None, exclude: Sequence[str] = (),
                    approximate: bool = False, accuracy: int = 10000, rounded: bool = True) -> DataFrame:
    """Per numeric column: count, mean, std, min, q25, median, q75, max, skewness.

    Mean, std and skewness are rounded to 4 decimals.  Quartiles interpolate
    linearly between order statistics, found in a second pass; with ``approximate``
    they are ``percentile_approx`` values whose rank error is at most
    ``n / accuracy``.  Skewness is the adjusted sample form
    ``g1 * sqrt(n(n-1)) / (n-2)``: null below three values, 0 for a constant column.
    """
    skip = set(exclude)
    names = list(cols) if cols is not None else [
        f.name for f in df.schema.fields if is_numeric(f.dataType) and f.name not in skip
    ]
    if not names:
        return df.sparkSession.createDataFrame([], _NUMERIC_SCHEMA)
    aggs = []
    for i, c in enumerate(names):
        x = _clean_numeric(df, c)
        q = F.percentile_approx(x, list(QUARTILES), accuracy) if approximate else fences(x, QUARTILES)
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"mean{i}"),
            F.stddev_samp(x).alias(f"std{i}"),
            F.min(x).alias(f"min{i}"),
            F.max(x).alias(f"max{i}"),
            q.alias(f"q{i}"),
            F.skewness(x).alias(f"g{i}"),
        ]
    one = df.agg(*aggs)
    if not approximate:
        row = one.first().asDict()
        exact = exact_quantiles(df, {c: _clean_numeric(df, c) for c in names}, {c: row[f"n{i}"] for i, c in enumerate(names)},
                                {c: row[f"q{i}"] for i, c in enumerate(names)}, QUARTILES)
        row |= {f"q{i}": exact.get(names[i], [None] * len(QUARTILES)) for i in range(len(names))}
        one = df.sparkSession.createDataFrame([tuple(row[c] for c in one.columns)], one.schema)
    entries = []
    for i, c in enumerate(names):
        n = F.col(f"n{i}")
        const = F.col(f"min{i}") == F.col(f"max{i}")
        adj = F.col(f"g{i}") * F.sqrt(n * (n - 1)) / (n - 2)
        rnd = (lambda e: F.round(e, 4)) if rounded else (lambda e: e)
        skew = F.when(n < 3, F.lit(None)).when(const, F.lit(0.0)).otherwise(rnd(adj))
        std = F.when(n < 2, F.lit(None)).otherwise(rnd(F.col(f"std{i}")))
        entries.append(F.struct(
            F.lit(c).alias("column"),
            n.cast("long").alias("count"),
            rnd(F.col(f"mean{i}")).alias("mean"),
            std.cast("double").alias("std"),
            F.col(f"min{i}").alias("min"),
            F.col(f"q{i}")[0].cast("double").alias("q25"),
            F.col(f"q{i}")[1].cast("double").alias("median"),
            F.col(f"q{i}")[2].cast("double").alias("q75"),
            F.col(f"max{i}").alias("max"),
            skew.cast("double").alias("skewness"),
        ))
    return _inline(one, F.array(*entries))


_NUMERIC_SCHEMA = (
    "column string, count bigint, mean double, std double, min double, q25 double, "
    "median double, q75 double, max double, skewness double"
)


def profile_correlation(df: DataFrame, cols: Sequence[str] | None = None, exclude: Sequence[str] = ()) -> DataFrame:
    """Pearson correlation of every ordered pair of numeric columns, pairwise complete, 4 decimals.

    ``regr_sxy / sqrt(regr_sxx * regr_syy)`` skips rows where either side is
    null and yields null, not an error, for a constant side.
    """
    skip = set(exclude)
    names = list(cols) if cols is not None else [
        f.name for f in df.schema.fields if is_numeric(f.dataType) and f.name not in skip
    ]
    xs = {c: _clean_numeric(df, c) for c in names}
    aggs = []
    pairs = []
    for i, a in enumerate(names):
        for j in range(i, len(names)):
            b = names[j]
            sxy = F.regr_sxy(xs[a], xs[b])
            sxx = F.regr_sxx(xs[a], xs[b])
            syy = F.regr_syy(xs[a], xs[b])
            r = F.try_divide(sxy, F.sqrt(sxx * syy))
            both = xs[a].isNotNull() & xs[b].isNotNull()
            # constancy decided exactly, not from a sum of squares that rounding can leave non-zero
            const = (F.min(F.when(both, xs[a])) == F.max(F.when(both, xs[a]))) | (
                F.min(F.when(both, xs[b])) == F.max(F.when(both, xs[b])))
            r = F.when((F.regr_count(xs[a], xs[b]) < 2) | const, F.lit(None)).otherwise(r)
            # greatest/least skip nulls, so clamp only real coefficients
            clamped = F.when(r.isNotNull(), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))
            aggs.append(F.round(clamped, 4).alias(f"r{i}_{j}"))
            pairs.append((a, b, f"r{i}_{j}"))
    if not aggs:
        return df.sparkSession.createDataFrame([], "col_a string, col_b string, corr double")
    one = df.agg(*aggs)
    entries = []
    for a, b, name in pairs:
        entries.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(name).alias("corr")))
        if a != b:
            entries.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"), F.col(name).alias("corr")))
    return _inline(one, F.array(*entries))


def profile_categorical(df: DataFrame, cols: Sequence[str] | None = None,
                        extra_markers: Iterable[str] | None = None) -> DataFrame:
    """Per text column: non-marker ``count``, non-marker ``cardinality`` and ``mode``.

    The mode counts markers (ties go to the smallest value).  Values are first
    counted per (column, value) with map-side combining, so even a column of
    mostly distinct long texts stays distributed.
    """
    markers = markers_with(extra_markers)
    names = list(cols) if cols is not None else [f.name for f in df.schema.fields if is_string(f.dataType)]
    if not names:
        return df.sparkSession.createDataFrame([], "column string, count bigint, cardinality bigint, mode string")
    pos = {c: i for i, c in enumerate(names)}
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(pos[c]).alias("_p"), qcol(c).cast("string").alias("_v")) for c in names
    ])).alias("_e")).select("_e._p", "_e._v").where(F.col("_v").isNotNull())
    counts = long.groupBy("_p", "_v").count()
    is_marker = F.col("_v").isin(list(markers))
    per_col = counts.groupBy("_p").agg(
        F.sum(F.when(~is_marker, F.col("count")).otherwise(0)).cast("long").alias("count"),
        F.count_if(~is_marker).cast("long").alias("cardinality"),
        F.min(F.struct((-F.col("count")).alias("_neg"), F.col("_v").alias("_v"))).alias("_mode"),
    )
    name_map = F.create_map(*[x for c in names for x in (F.lit(pos[c]), F.lit(c))])
    present = per_col.select(
        name_map[F.col("_p")].alias("column"), "_p", "count", "cardinality", F.col("_mode._v").alias("mode")
    )
    # Columns with no non-null values still get a row.
    spark = df.sparkSession
    all_cols = spark.createDataFrame([(c, pos[c]) for c in names], "column string, _p int")
    out = all_cols.join(present.drop("column"), "_p", "left").select(
        "column",
        F.coalesce("count", F.lit(0)).cast("long").alias("count"),
        F.coalesce("cardinality", F.lit(0)).cast("long").alias("cardinality"),
        "mode",
        "_p",
    )
    return out.orderBy("_p").drop("_p")


def missing_ranking(df: DataFrame, extra_markers: Iterable[str] | None = None) -> DataFrame:
    """Columns with missing cells, worst first, with table totals on every row."""
    pm = profile_missing(df, extra_markers)
    n_cols = len(df.columns)
    totals = pm.agg(
        F.sum("missing_count").cast("long").alias("total_missing"),
        (F.max(F.col("missing_count") + F.col("present_count")) * F.lit(n_cols)).cast("long").alias("total_cells"),
    )
    ranked = pm.where(F.col("missing_count") > 0).crossJoin(totals)
    from pyspark.sql import Window

    w = Window.orderBy(F.desc("missing_count"), F.asc("position"))
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "column", "missing_count", "missing_pct", "total_missing", "total_cells",
    )
