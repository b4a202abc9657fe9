"""Cleaning jobs for ``census_records``: survey records as loaded from uploads.

``record_id`` orders rows; ``record_id``, ``source_id`` and ``loaded_at`` are
load metadata, never compared, profiled as data or cleaned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubkit.functions.columns import qcol, render_text
from scrubkit.functions.dates import parse_date
from scrubkit.functions.text import apply_case, is_corrector_marker, numeric_text
from scrubkit.operators import duplicates as dup
from scrubkit.operators import formats as fmt
from scrubkit.operators import fuzzy, profile, sampling
from scrubkit.sources.tables import cut_lineage, output_dir, read_table

TABLE = "census_records"
ID = "record_id"
META = ("record_id", "source_id", "loaded_at")
# Fields compared by the typo rule, in order.
FIELDS = (
    "age", "workclass", "fnlwgt", "education", "education_num", "marital_status", "occupation",
    "relationship", "race", "sex", "capital_gain", "capital_loss", "hours_per_week", "native_country", "income",
)
CATEGORIES = ("workclass", "education", "marital_status", "occupation", "relationship", "race", "sex", "native_country")
TYPO_COLUMNS = ("workclass", "education", "marital_status", "occupation")
NUMBERS = ("age", "fnlwgt", "education_num", "capital_loss", "hours_per_week")
THRESHOLD = 0.8


def load(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE)


def attributes(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in META]


# --- exact duplicates -------------------------------------------------------

def detect_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Repeats of an earlier record on the attribute columns, with the group's first id."""
    df = load(spark, folder)
    return dup.detect_duplicates(df, ID, attributes(df))


def remove_duplicates(spark: SparkSession, folder: str, keep: str = "first", out_dir: str | None = None) -> DataFrame:
    """Records left after dropping exact repeats, keeping the first, last or none per group; the step is logged."""
    df = load(spark, folder)
    return with_removal_log(df, dup.remove_duplicates(df, ID, attributes(df), keep), "remove_exact_duplicates", keep, out_dir)


def removal_log(before: DataFrame, after: DataFrame, step: str, keep: str) -> DataFrame:
    """One-row log of a removal step: rows removed and the keep rule."""
    rows = before.select(F.lit(1).alias("n")).unionAll(after.select(F.lit(-1).alias("n")))
    return rows.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows_removed")).select(F.lit(step).alias("step"), "rows_removed",
                                                                                   F.lit(keep).alias("keep"))


def with_removal_log(before: DataFrame, after: DataFrame, step: str, keep: str, out_dir: str | None = None) -> DataFrame:
    """``after``, written to ``rows`` in the output folder, with the log of its removal step beside it in ``log``."""
    out = output_dir(before.sparkSession, out_dir, step)
    kept = cut_lineage(after, f"{out}/rows")
    removal_log(before, kept, step, keep).write.mode("overwrite").parquet(f"{out}/log")
    return kept


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """All members of repeated groups, equal rows adjacent, with group size."""
    df = load(spark, folder)
    return dup.duplicate_groups(df, ID, attributes(df))


def duplicate_group_sizes(spark: SparkSession, folder: str, k: int | None = None) -> DataFrame:
    """One row per repeated group with size and member ids, largest first."""
    df = load(spark, folder)
    return dup.duplicate_group_sizes(df, ID, attributes(df), k)


def exact_duplicates_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Exact repeats per (upload of the first record, upload of the repeat)."""
    df = load(spark, folder)
    return dup.duplicates_by_source(df, ID, "source_id", attributes(df))


# --- samples ----------------------------------------------------------------

def sample_rows(spark: SparkSession, folder: str, n: int = 2000, seed: int = 42) -> DataFrame:
    """Seeded sample of n records with their rank."""
    return sampling.sample_rows(load(spark, folder), ID, n, seed).select(ID, "sample_rank")


def sample_keep_duplicates(spark: SparkSession, folder: str, n: int = 2000, seed: int = 42) -> DataFrame:
    """Every exactly repeated record plus seeded others up to n."""
    df = load(spark, folder)
    return sampling.sample_keep_duplicates(df, ID, attributes(df), n, seed).select(ID, "is_member")


# --- corrections ------------------------------------------------------------

def with_corrections_log(result: fmt.CorrectionResult, step: str, out_dir: str | None = None) -> DataFrame:
    """The corrected table; the cells changed per column are written to ``log`` in the output folder of the step."""
    result.log.write.mode("overwrite").parquet(f"{output_dir(result.df.sparkSession, out_dir, step)}/log")
    return result.df


def standardize_missing(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Corrector markers in text columns become nulls; the step is logged."""
    return with_corrections_log(fmt.standardize_missing(load(spark, folder), ID, META), "standardize_missing", out_dir)


def detect_notation_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Text columns written in currency, percent, comparison or K/M/B notation."""
    return fmt.classify_columns(load(spark, folder), ID).select("column", "is_notation")


def normalize_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    """Every text column stripped and whitespace-collapsed."""
    return fmt.normalize_whitespace(load(spark, folder))


def normalize_case(spark: SparkSession, folder: str, case: str = "title") -> DataFrame:
    """Category columns put into title (or lower, upper) case."""
    return fmt.normalize_case(load(spark, folder), CATEGORIES, case)


def normalize_strings(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Whitespace, delimiters and lower case, guarded by range and notation tests; the step is logged."""
    return with_corrections_log(fmt.normalize_strings(load(spark, folder), ID, "lower", True, META), "normalize_strings", out_dir)


def standardize_dates(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """interview_date read in any of eight layouts and rendered dd/MM/yyyy; the step is logged."""
    r = fmt.standardize_dates(load(spark, folder), ID, ["interview_date"], META)
    return with_corrections_log(r, "standardize_dates", out_dir).select(ID, "interview_date")


def date_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose non-missing interview_date no layout reads, for quarantine."""
    df = load(spark, folder)
    v = qcol("interview_date")
    bad = v.isNotNull() & ~is_corrector_marker(v) & parse_date(v).isNull()
    return df.where(bad).select(ID, "source_id", v.alias("raw_value"))


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Column-level numeric decision and capital_gain parsed as double."""
    df = load(spark, folder)
    dec = fmt.type_decisions(df, ["capital_gain"])["capital_gain"]
    conv = bool(dec["numeric"])
    value = numeric_text(qcol("capital_gain")).try_cast("double") if conv else F.lit(None).cast("double")
    return df.select(ID, value.alias("value"), F.lit(conv).alias("converted"))


def correct_formats(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The default correction chain: markers, strings, dates, types; every stage is logged."""
    return with_corrections_log(fmt.correct_formats(load(spark, folder), ID, protect=META), "correct_formats", out_dir)


def explain_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Every cell that the default correction chain changed: old and new text, and the stages that did it."""
    return fmt.correct_formats(load(spark, folder), ID, protect=META).changed_cells()


def corrections_log(spark: SparkSession, folder: str) -> DataFrame:
    """Cells changed per stage and column by the default correction chain."""
    return fmt.correct_formats(load(spark, folder), ID, protect=META).log


def before_after_sample(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Old and new text of every changed column for the first n records."""
    df = load(spark, folder)
    res = fmt.correct_formats(df, ID, protect=META)
    logged = {r["column"] for r in res.log.collect()}
    # Missing-value markers are logged for all columns together; a column that held some has fewer values afterwards.
    before, after = (d.agg(*[F.count(qcol(c)).alias(f"n{i}") for i, c in enumerate(df.columns)]).first() for d in (df, res.df))
    changed = [c for c, x, y in zip(df.columns, before, after) if c in logged or x != y]
    if not changed:
        return spark.createDataFrame([], f"{ID} bigint, column string, before string, after string")
    first = df.orderBy(ID).limit(n)
    after = res.df.join(first.select(ID), ID, "left_semi")
    def txt(d: DataFrame, c: str):
        return render_text(qcol(c), d.schema[c].dataType)
    b = first.select(ID, F.array(*[F.struct(F.lit(c).alias("column"), txt(first, c).alias("before")) for c in changed]).alias("_b"))
    a = after.select(ID, F.array(*[F.struct(F.lit(c).alias("column"), txt(after, c).alias("after")) for c in changed]).alias("_a"))
    j = b.join(a, ID)
    z = j.select(ID, F.explode(F.arrays_zip("_b", "_a")).alias("_z"))
    return z.select(ID, F.col("_z._b.column").alias("column"), F.col("_z._b.before").alias("before"),
                    F.col("_z._a.after").alias("after"))


# --- fuzzy duplicates -------------------------------------------------------

def detect_fuzzy_duplicates(spark: SparkSession, folder: str, threshold: float = THRESHOLD) -> DataFrame:
    """Every pair of records matching on all fields within typo distance but not identical."""
    return fuzzy.fuzzy_pairs(load(spark, folder), ID, FIELDS, threshold)


def fuzzy_pairs_with_revisions(spark: SparkSession, folder: str, threshold: float = THRESHOLD) -> DataFrame:
    """Fuzzy pairs over the census and its revisions together, where sex and income have to be equal.

    The pinned fields join the blocking key, so blocks are smaller than without them.
    """
    rows = load(spark, folder).unionByName(read_table(spark, folder, "census_revisions"))
    return fuzzy.fuzzy_pairs(rows, ID, FIELDS, threshold, exact_cols=("sex", "income"))


def remove_fuzzy_duplicates(spark: SparkSession, folder: str, keep: str = "first",
                            pairs: DataFrame | None = None, out_dir: str | None = None) -> DataFrame:
    """Records left after dropping the later (keep first) or earlier (keep last) record of each pair; the step is logged."""
    df = load(spark, folder)
    p = pairs if pairs is not None else fuzzy.fuzzy_pairs(df, ID, FIELDS, THRESHOLD)
    return with_removal_log(df, drop_pair_members(df, p, keep), "remove_fuzzy_duplicates", keep, out_dir)


def drop_pair_members(df: DataFrame, pairs: DataFrame, keep: str = "first") -> DataFrame:
    if keep not in ("first", "last"):
        raise ValueError(f"keep must be 'first' or 'last', got {keep!r}")
    loser = "id2" if keep == "first" else "id1"
    losers = pairs.select(F.col(loser).alias(ID)).distinct()
    return df.join(losers, ID, "left_anti")


def review_fuzzy_pairs(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k best pairs, one row per field, with both records' values as text."""
    df = load(spark, folder)
    pairs = fuzzy.fuzzy_pairs(df, ID, FIELDS, THRESHOLD)
    top = pairs.orderBy(F.desc("similarity"), "id1", "id2").limit(k)
    top = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("similarity"), "id1", "id2")).cast("int"))
    vals = df.select(ID, F.array(*[render_text(qcol(c), df.schema[c].dataType) for c in FIELDS]).alias("_v"))
    l = vals.select(F.col(ID).alias("id1"), F.col("_v").alias("_l"))
    r = vals.select(F.col(ID).alias("id2"), F.col("_v").alias("_r"))
    # the few pairs go to the records, not the records to the pairs
    j = F.broadcast(F.broadcast(top).join(l, "id1")).join(r, "id2")
    names = F.array(*[F.lit(c) for c in FIELDS])
    z = j.select("rank", "id1", "id2", "similarity", F.posexplode(names).alias("_i", "column"), "_l", "_r")
    return z.select("rank", "id1", "id2", "similarity", "column",
                    F.col("_l")[F.col("_i")].alias("left_value"), F.col("_r")[F.col("_i")].alias("right_value"))


def duplicates_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Exact step (keep first) then fuzzy step (drop every id2): found, removed and totals."""
    df, work = load(spark, folder), output_dir(spark, None, "duplicates_summary")
    kept = cut_lineage(dup.remove_duplicates(df, ID, attributes(df), "first"), f"{work}/kept")
    pairs = cut_lineage(fuzzy.fuzzy_pairs(kept, ID, FIELDS, THRESHOLD, work_dir=work), f"{work}/pairs")
    return summary_row(df, kept, pairs, drop_pair_members(kept, pairs, "first"))


def summary_row(df: DataFrame, kept: DataFrame, pairs: DataFrame, out: DataFrame) -> DataFrame:
    rows_in = df.agg(F.count(F.lit(1)).alias("rows_in"))
    rows_kept = kept.agg(F.count(F.lit(1)).alias("_kept"))
    p = pairs.agg(F.count(F.lit(1)).alias("fuzzy_pairs"))
    touched = pairs.select(F.explode(F.array("id1", "id2")).alias("_i")).agg(F.count_distinct("_i").alias("rows_in_pairs"))
    rows_out = out.agg(F.count(F.lit(1)).alias("rows_out"))
    j = rows_in.join(rows_kept).join(p).join(touched).join(rows_out)
    return j.select(
        F.col("rows_in").cast("long"),
        (F.col("rows_in") - F.col("_kept")).cast("long").alias("exact_duplicates"),
        F.col("fuzzy_pairs").cast("long"),
        F.col("rows_in_pairs").cast("long"),
        (F.col("_kept") - F.col("rows_out")).cast("long").alias("fuzzy_removed"),
        F.col("rows_out").cast("long"),
        F.when(F.col("rows_in") == 0, F.lit(0.0)).otherwise(
            F.round((F.col("rows_in") - F.col("rows_out")) * 100.0 / F.col("rows_in"), 2)).alias("removed_pct"),
    )


def fuzzy_pairs_by_source(spark: SparkSession, folder: str) -> DataFrame:
    """Fuzzy pairs counted per (upload of id1, upload of id2)."""
    df = load(spark, folder)
    pairs = fuzzy.fuzzy_pairs(df, ID, FIELDS, THRESHOLD)
    src = df.select(ID, "source_id")
    j = pairs.join(src.select(F.col(ID).alias("id1"), F.col("source_id").alias("source_a")), "id1").join(
        src.select(F.col(ID).alias("id2"), F.col("source_id").alias("source_b")), "id2")
    return j.groupBy("source_a", "source_b").agg(F.count(F.lit(1)).alias("pairs"), F.avg("similarity").alias("mean_similarity"))


# --- profiles ---------------------------------------------------------------

def profile_missing(spark: SparkSession, folder: str) -> DataFrame:
    return profile.profile_missing(load(spark, folder)).drop("position")


def profile_dataset(spark: SparkSession, folder: str) -> DataFrame:
    df = load(spark, folder)
    return profile.profile_dataset(df, attributes(df))


def profile_types(spark: SparkSession, folder: str) -> DataFrame:
    return profile.profile_types(spark, load(spark, folder))


def profile_categorical(spark: SparkSession, folder: str) -> DataFrame:
    return profile.profile_categorical(load(spark, folder))


def missing_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return profile.missing_ranking(load(spark, folder))


def profile_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Exact profile of the number columns; quartiles included."""
    return profile.profile_numeric(load(spark, folder), NUMBERS)


def approx_profile_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Exact count, mean and extremes with approximate quartiles (rank error at most n/10000)."""
    return profile.profile_numeric(load(spark, folder), NUMBERS, approximate=True, rounded=False).select(
        "column", "count", F.col("mean"), "min", "max", "q25", "median", "q75")


def approx_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ distinct counts per text column (relative standard error 1%).

    Values are reshaped to (column, value) rows so each column's sketch is one
    group of a narrow aggregation rather than one of many wide sketch buffers.
    """
    df = load(spark, folder)
    from scrubkit.functions.columns import string_columns
    cols = string_columns(df)
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("_p"), qcol(c).alias("_v")) for i, c in enumerate(cols)])).alias("_e"))
    per = long.groupBy(F.col("_e._p").alias("_p")).agg(F.approx_count_distinct("_e._v", 0.01).alias("approx_distinct"))
    names = spark.createDataFrame([(i, c) for i, c in enumerate(cols)], "_p int, column string")
    return names.join(per, "_p").orderBy("_p").select("column", F.col("approx_distinct").cast("long"))


def approx_fuzzy_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate near-copy pairs of long free-text notes, by MinHash locality-sensitive hashing."""
    from scrubkit.operators.sketches import minhash_candidates

    df = load(spark, folder)
    return minhash_candidates(df, ID, "notes")


# --- independent DuckDB SQL used by the tests (tables as views by name) ---

_ATTRS_SQL = ("interview_date, age, workclass, fnlwgt, education, education_num, marital_status, occupation, "
              "relationship, race, sex, capital_gain, capital_loss, hours_per_week, native_country, income, notes")
_MARKERS_SQL = "(' ?','?','NA','N/A','na','n/a','NULL','null','None','none','',' ','unknown','Unknown','UNKNOWN','missing','Missing','-')"

# Every repeat of an earlier record with its group's first id.
REPEATED_RECORDS_SQL = f"""
SELECT record_id, first_id FROM (
  SELECT record_id, min(record_id) OVER (PARTITION BY {_ATTRS_SQL}) AS first_id FROM census_records)
WHERE record_id <> first_id
"""

# First record of every group of equal records, all columns.
FIRST_RECORDS_SQL = f"""
SELECT * EXCLUDE (first_id) FROM (
  SELECT *, min(record_id) OVER (PARTITION BY {_ATTRS_SQL}) AS first_id FROM census_records)
WHERE record_id = first_id
"""

# Size and member ids of every repeated group, largest first.
GROUP_SIZES_SQL = f"""
SELECT min(record_id) AS first_id, count(*) AS group_size, list_sort(list(record_id)) AS member_ids
FROM census_records GROUP BY {_ATTRS_SQL} HAVING count(*) > 1
ORDER BY group_size DESC, first_id
"""

# Repeats per (source of the group's first record, source of the repeat).
REPEATS_BY_SOURCE_SQL = f"""
WITH g AS (
  SELECT record_id, source_id,
         first_value(source_id) OVER (PARTITION BY {_ATTRS_SQL} ORDER BY record_id) AS first_source,
         min(record_id) OVER (PARTITION BY {_ATTRS_SQL}) AS first_id
  FROM census_records)
SELECT first_source, source_id AS repeat_source, count(*) AS repeats
FROM g WHERE record_id <> first_id GROUP BY ALL
"""

# Seeded sample of 2000 records.
SEEDED_SAMPLE_SQL = """
SELECT record_id, sample_rank FROM (
  SELECT record_id, CAST(row_number() OVER (ORDER BY md5('42:' || CAST(record_id AS VARCHAR)), record_id) AS INTEGER) AS sample_rank
  FROM census_records)
WHERE sample_rank <= 2000
"""

# Rows, columns and duplicate rows of the table.
DATASET_SUMMARY_SQL = f"""
WITH g AS (SELECT count(*) AS n FROM census_records GROUP BY {_ATTRS_SQL})
SELECT CAST(sum(n) AS BIGINT) AS rows, 20 AS columns, CAST(sum(n - 1) AS BIGINT) AS duplicate_rows,
       round(100.0 * sum(n - 1) / sum(n), 2) AS duplicate_pct FROM g
"""

# Missing cells (null or exact profiler marker) per text column, from the profile.
TEXT_MISSING_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, CAST(count_if({c} IS NULL OR {c} IN {_MARKERS_SQL}) AS BIGINT) AS missing_count, "
    f"round(100.0 * count_if({c} IS NULL OR {c} IN {_MARKERS_SQL}) / count(*), 2) AS missing_pct, "
    f"CAST(count(*) - count_if({c} IS NULL OR {c} IN {_MARKERS_SQL}) AS BIGINT) AS present_count FROM census_records"
    for c in ("interview_date", "workclass", "education", "marital_status", "occupation", "relationship", "race",
              "sex", "capital_gain", "native_country", "income", "notes")
)

# Numeric profile of the number columns.
NUMERIC_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, count({c}) AS count, round(avg({c}), 4) AS mean, round(stddev_samp({c}), 4) AS std, "
    f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS median, "
    f"quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max, "
    f"CASE WHEN count({c}) < 3 THEN NULL WHEN min({c}) = max({c}) THEN 0.0 ELSE round(skewness({c}), 4) END AS skewness "
    f"FROM census_records"
    for c in NUMBERS
)
