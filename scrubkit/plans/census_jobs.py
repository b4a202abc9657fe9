"""Whole census cleaning runs and the reports and comparisons built on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubkit.functions.columns import is_string, plain_number, qcol
from scrubkit.functions.text import PROFILER_MARKERS, is_profiler_missing
from scrubkit.operators import duplicates as dup
from scrubkit.operators import formats as fmt
from scrubkit.operators import fuzzy, profile
from scrubkit.plans import reports
from scrubkit.plans.census import FIELDS, ID, META, THRESHOLD, attributes, drop_pair_members, load, summary_row
from scrubkit.plans.pipeline import PipelineConfig, run_cleaning
from scrubkit.sources.reports import write_json_report
from scrubkit.sources.tables import output_dir, read_table


def census_run(spark: SparkSession, folder: str, out_dir: str | None = None, fuzzy_step: bool = False):
    df = load(spark, folder)
    out = output_dir(spark, out_dir, "census_fuzzy_clean" if fuzzy_step else "census_clean")
    cfg = PipelineConfig(fuzzy=fuzzy_step, fuzzy_threshold=THRESHOLD, fuzzy_subset=FIELDS if fuzzy_step else None,
                         profiling=not fuzzy_step)
    return df, run_cleaning(df, ID, "census", out, cfg, protect=META, compare_exclude=META)


def clean_census_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Profile, correct, drop exact repeats (keep first), profile again; write table and reports."""
    return census_run(spark, folder, out_dir)[1].cleaned


def fuzzy_clean_census_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Correct, drop exact repeats, then drop the later record of every fuzzy pair; write outputs."""
    return census_run(spark, folder, out_dir, fuzzy_step=True)[1].cleaned


def cleaning_step_log(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Metrics of each step of the census cleaning run."""
    return census_run(spark, folder, out_dir)[1].step_log


def _missing_cells(df: DataFrame) -> Column:
    total = F.lit(0)
    for f in df.schema.fields:
        total = total + F.when(is_profiler_missing(qcol(f.name), is_string(f.dataType), PROFILER_MARKERS), 1).otherwise(0)
    return total


def _quality(df: DataFrame, keys: list[str]) -> DataFrame:
    m = df.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(_missing_cells(df)), F.lit(0)).alias("missing_cells"))
    d = dup.duplicate_count(df, keys).select("duplicate_rows")
    return reports.one_row(m, d)


def compare_quality(before: DataFrame, after: DataFrame, keys_before: list[str], keys_after: list[str]) -> DataFrame:
    """Rows, missing cells and duplicate rows before and after, with the change."""
    b = _quality(before, keys_before).select(*[F.col(c).alias("b_" + c) for c in ("rows", "missing_cells", "duplicate_rows")])
    a = _quality(after, keys_after).select(*[F.col(c).alias("a_" + c) for c in ("rows", "missing_cells", "duplicate_rows")])
    j = reports.one_row(b, a)
    out = j.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col("b_" + m).cast("double").alias("before"),
                 F.col("a_" + m).cast("double").alias("after"))
        for m in ("rows", "missing_cells", "duplicate_rows")
    ])))
    return out.withColumn("change", F.col("after") - F.col("before"))


def quality_comparison(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Rows, missing cells and duplicates of census_records before and after cleaning."""
    df, run = census_run(spark, folder, out_dir)
    return compare_quality(df, run.cleaned, attributes(df), attributes(run.cleaned))


def null_comparison(before: DataFrame, after: DataFrame) -> DataFrame:
    """True-null counts per column before and after, for columns with nulls before."""
    b = before.agg(*[F.count_if(qcol(c).isNull()).alias(f"b{i}") for i, c in enumerate(before.columns)])
    acols = set(after.columns)
    a = after.agg(*[F.count_if(qcol(c).isNull()).alias(f"a{i}") for i, c in enumerate(before.columns) if c in acols])
    j = reports.one_row(b, a)
    entries = [
        F.struct(F.lit(c).alias("column"), F.col(f"b{i}").cast("long").alias("before"),
                 (F.col(f"a{i}") if c in acols else F.lit(None)).cast("long").alias("after"))
        for i, c in enumerate(before.columns)
    ]
    return j.select(F.inline(F.array(*entries))).where(F.col("before") > 0)


def missing_comparison(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    df, run = census_run(spark, folder, out_dir)
    return null_comparison(df, run.cleaned)


def profile_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The nested census profile as one JSON document (also written as a file)."""
    df = load(spark, folder)
    rep = reports.profile_json(df, attributes(df))
    out = output_dir(spark, out_dir, "census_profile")
    rep.coalesce(1).write.mode("overwrite").text(f"{out}/census_profile.json")
    return spark.read.text(f"{out}/census_profile.json").select(F.col("value").alias("report"))


def corrections_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Entry count, total cells changed and the corrections log entries (also written as JSON)."""
    res = fmt.correct_formats(load(spark, folder), ID, protect=META)
    rep = reports.corrections_report(res.log)
    out = output_dir(spark, out_dir, "census_corrections")
    write_json_report(rep, f"{out}/census_format_corrections.json")
    return spark.read.schema(rep.schema).json(f"{out}/census_format_corrections.json")


def duplicates_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Duplicate totals, operations and the first ten fuzzy pairs (also written as JSON)."""
    df = load(spark, folder)
    kept = dup.remove_duplicates(df, ID, attributes(df), "first")
    out = output_dir(spark, out_dir, "census_duplicates")
    kept.write.mode("overwrite").parquet(f"{out}/kept")
    kept = spark.read.parquet(f"{out}/kept")
    pairs = fuzzy.fuzzy_pairs(kept, ID, FIELDS, THRESHOLD)
    pairs.write.mode("overwrite").parquet(f"{out}/pairs")
    pairs = spark.read.parquet(f"{out}/pairs")
    summary = summary_row(df, kept, pairs, drop_pair_members(kept, pairs, "first"))
    rep = reports.duplicates_report(summary, pairs)
    write_json_report(rep, f"{out}/census_duplicates.json")
    return spark.read.schema(rep.schema).json(f"{out}/census_duplicates.json")


def corrections_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Cells changed per (column, stage) by the default correction chain, in stage order."""
    return fmt.correct_formats(load(spark, folder), ID, protect=META).log


def profile_table(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The whole profile as (section, column, metric, value-as-text) rows, also written as JSON."""
    df = load(spark, folder)
    txt = lambda c: plain_number(F.col(c).cast("string"))
    ds = profile.profile_dataset(df, attributes(df))
    parts = [ds.select(F.inline(F.array(*[
        F.struct(F.lit("dataset").alias("section"), F.lit(None).cast("string").alias("column"),
                 F.lit(m).alias("metric"), txt(m).alias("value")) for m in ("rows", "columns", "duplicate_rows", "duplicate_pct")
    ])))]
    pm = profile.profile_missing(df)
    parts.append(pm.select(F.inline(F.array(*[
        F.struct(F.lit("missing").alias("section"), F.col("column"), F.lit(m).alias("metric"), txt(m).alias("value"))
        for m in ("missing_count", "missing_pct", "present_count")]))))
    num = profile.profile_numeric(df)
    parts.append(num.select(F.inline(F.array(*[
        F.struct(F.lit("numeric").alias("section"), F.col("column"), F.lit(m).alias("metric"), txt(m).alias("value"))
        for m in ("count", "mean", "std", "min", "q25", "median", "q75", "max", "skewness")]))))
    cat = profile.profile_categorical(df)
    parts.append(cat.select(F.inline(F.array(*[
        F.struct(F.lit("categorical").alias("section"), F.col("column"), F.lit(m).alias("metric"), txt(m).alias("value"))
        for m in ("count", "cardinality", "mode")]))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    path = output_dir(spark, out_dir, "census_profile_table")
    out.coalesce(1).write.mode("overwrite").json(path)
    return spark.read.schema("section string, column string, metric string, value string").json(path)


def profile_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, missing cells and within-source duplicates per delivering upload."""
    df = load(spark, folder)
    files = read_table(spark, folder, "upload_files").select(F.col("file_id").alias("source_id"), "file_name", "layout")
    attrs = attributes(df)
    sub = df.select(*[qcol(c) for c in ["source_id"] + attrs])
    miss = sub.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(_missing_cells(sub.select(*[qcol(c) for c in attrs]))).alias("missing_cells"))
    dups = sub.groupBy("source_id", *[qcol(c) for c in attrs]).count().groupBy("source_id").agg(
        F.sum(F.col("count") - 1).alias("duplicate_rows"))
    j = miss.join(dups, "source_id").join(files, "source_id", "left")
    n = len(attrs)
    return j.select(
        "source_id", "file_name", "layout", F.col("rows").cast("long"), F.col("missing_cells").cast("long"),
        F.round(F.col("missing_cells") * 100.0 / (F.col("rows") * n), 2).alias("missing_pct"),
        F.col("duplicate_rows").cast("long"),
    )


def missing_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily missing rates of workclass, occupation and native_country by arrival day."""
    df = load(spark, folder)
    cols = ["workclass", "occupation", "native_country"]
    g = df.groupBy(F.to_date("loaded_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(is_profiler_missing(qcol(c), True)).alias(f"m{i}") for i, c in enumerate(cols)])
    out = g.select("day", "rows", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"m{i}").cast("long").alias("missing")) for i, c in enumerate(cols)])))
    return out.select("day", "column", F.col("rows").cast("long"), "missing",
                      F.round(F.col("missing") * 100.0 / F.col("rows"), 2).alias("missing_pct"))


# Daily missing counts of three key columns (independent DuckDB SQL, used by the tests).
DAILY_MISSING_SQL = " UNION ALL ".join(
    f"SELECT CAST(loaded_at AS DATE) AS day, '{c}' AS column, count(*) AS rows, "
    f"count_if({c} IS NULL OR {c} IN (' ?','?','NA','N/A','na','n/a','NULL','null','None','none','',' ','unknown',"
    f"'Unknown','UNKNOWN','missing','Missing','-')) AS missing, "
    f"round(100.0 * count_if({c} IS NULL OR {c} IN (' ?','?','NA','N/A','na','n/a','NULL','null','None','none','',' ',"
    f"'unknown','Unknown','UNKNOWN','missing','Missing','-')) / count(*), 2) AS missing_pct "
    f"FROM census_records GROUP BY 1"
    for c in ("workclass", "occupation", "native_country")
)
