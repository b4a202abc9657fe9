"""Jobs over uploaded text files: parsing by layout, quarantine, audit, ingestion and cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubkit.operators import formats as fmt
from scrubkit.plans.pipeline import PipelineConfig, run_cleaning
from scrubkit.sources import uploads as up
from scrubkit.sources.tables import cut_lineage, output_dir, read_table, state_dir, table_exists


# Columns of the campaign staging table and their types.
CAMPAIGN_COLUMNS = {
    "age": "bigint", "job": "string", "marital": "string", "education": "string", "default": "string", "housing": "string", "loan": "string",
    "contact": "string", "month": "string", "day_of_week": "string", "duration": "bigint", "campaign": "bigint", "pdays": "bigint",
    "previous": "bigint", "poutcome": "string", "emp_var_rate": "double", "cons_price_idx": "double", "cons_conf_idx": "double",
    "euribor3m": "double", "nr_employed": "double", "y": "string",
}


def _classified(spark: SparkSession, folder: str) -> DataFrame:
    return up.classified_lines(read_table(spark, folder, "upload_files"), read_table(spark, folder, "upload_lines"))


def csv_read(spark: SparkSession, folder: str) -> DataFrame:
    """Header-first comma files as (file_id, line_no, column, value) with inferred column types."""
    acc = up.accepted_lines(_classified(spark, folder).where(F.col("layout") == "header"))
    vals = up.long_values(acc)
    # Written first: Spark then knows the size of this small table and need not shuffle the values to join it.
    types = cut_lineage(up.inferred_types(vals), f"{output_dir(spark, None, 'upload_types')}/types")
    return vals.join(types, ["file_id", "column"]).select("file_id", "line_no", "column", "value", "inferred_type")


def csv_read_headerless(spark: SparkSession, folder: str) -> DataFrame:
    """Headerless comma-plus-space census files with the fixed census names; ? is null."""
    acc = up.accepted_lines(_classified(spark, folder).where(F.col("layout") == "headerless"))
    return up.long_values(acc).select("file_id", "line_no", "column", "value")


def csv_read_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """Semicolon files, header first; empty and NA are null."""
    acc = up.accepted_lines(_classified(spark, folder).where(F.col("layout") == "semicolon"))
    return up.long_values(acc).select("file_id", "line_no", "column", "value")


def quarantine_bad_lines(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Lines that do not parse into their file's columns, with the reason, set aside in a quarantine table."""
    return cut_lineage(up.rejected_lines(_classified(spark, folder)), f"{output_dir(spark, out_dir, 'upload_quarantine')}/quarantine")


def load_campaign_uploads(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """All accepted lines of the uploaded campaign files as one typed staging table, by the column names in each file's header."""
    files = read_table(spark, folder, "upload_files").where((F.col("dataset") == "campaign") & (F.col("layout") == "semicolon"))
    lines = up.accepted_lines(up.classified_lines(files, read_table(spark, folder, "upload_lines")))
    table = lines.select("file_id", "line_no", *[up.typed_field(name, kind).alias(name) for name, kind in CAMPAIGN_COLUMNS.items()])
    return cut_lineage(table, f"{output_dir(spark, out_dir, 'campaign_uploads')}/campaign_contacts")


def upload_line_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per file: stored, distinct and redelivered lines, header, rejected and data lines."""
    files = read_table(spark, folder, "upload_files")
    lines = read_table(spark, folder, "upload_lines")
    stored = lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("stored_lines"),
                                          F.count_distinct("line_no").alias("distinct_lines"),
                                          F.max(F.col("line_no") == 1).alias("_has1"))
    rej = up.rejected_lines(up.classified_lines(files, lines)).groupBy("file_id").agg(F.count(F.lit(1)).alias("rejected"))
    j = files.select("file_id", "layout").join(stored, "file_id", "left").join(rej, "file_id", "left")
    z = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    header = F.when(F.col("layout").isin("header", "semicolon") & F.coalesce(F.col("_has1"), F.lit(False)), 1).otherwise(0)
    j = j.select("file_id", "layout", z("stored_lines").alias("stored_lines"), z("distinct_lines").alias("distinct_lines"),
                 header.cast("long").alias("header_lines"), z("rejected").alias("rejected"))
    return j.select("file_id", "layout", "stored_lines", "distinct_lines",
                    (F.col("stored_lines") - F.col("distinct_lines")).alias("redelivered"), "header_lines", "rejected",
                    (F.col("distinct_lines") - F.col("header_lines") - F.col("rejected")).alias("data_lines"))


def ingest_uploads_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Parse every new file by its layout into per-dataset staging tables, quarantining bad lines.

    ``tables/<dataset>`` has the columns that its files' headers name; a file
    without one of them has nulls there (read it with ``mergeSchema``).
    Files already recorded as loaded are skipped.  The new files of a call are
    one numbered batch, whose parts are replaced whole, and are recorded as loaded
    only after all writes, so a rerun after a stop rewrites the same batch
    instead of appending twice.
    """
    out = out_dir.rstrip("/") if out_dir else state_dir(spark, folder, "upload_batches")
    todo, batch, loaded_path = read_table(spark, folder, "upload_files"), 0, f"{out}/loaded_files"
    if table_exists(spark, loaded_path):
        loaded = spark.read.parquet(loaded_path)
        todo = todo.join(loaded.select("file_id"), "file_id", "left_anti")
        batch = loaded.agg(F.coalesce(F.max("batch") + 1, F.lit(0))).first()[0]
    new = todo.select("file_id").distinct()
    if not new.isEmpty():
        lines = read_table(spark, folder, "upload_lines").join(new, "file_id", "left_semi")
        # parsed once for all tables
        cl = cut_lineage(up.classified_lines(todo, lines), f"{output_dir(spark, None, 'upload_batches')}/classified")
        acc = up.accepted_lines(cl).select("dataset", "file_id", "line_no", F.col("names").alias("columns"), F.col("values").alias("fields"))
        acc = cut_lineage(acc, f"{out}/staging/_batch={batch}")
        for r in acc.groupBy("dataset").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("columns")))).alias("names")).collect():
            # one row per dataset, with the header names of its files
            own = acc.where(F.col("dataset") == r["dataset"])
            table = own.select("file_id", "line_no", *[up.field_named(n, "columns", "fields").alias(n) for n in r["names"]])
            table.write.mode("overwrite").parquet(f"{out}/tables/{r['dataset']}/_batch={batch}")
        up.rejected_lines(cl).write.mode("overwrite").parquet(f"{out}/quarantine/_batch={batch}")
        new.select("file_id", F.lit(batch).alias("batch"), F.current_timestamp().alias("loaded_at")).write.mode("append").parquet(loaded_path)
    return spark.read.parquet(f"{out}/staging").select(F.col("file_id").cast("long"), "line_no", "dataset", "fields")


def clean_uploaded_census_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Raw census files to a cleaned table: parse, correct formats, keep the first of equal rows, write."""
    files = read_table(spark, folder, "upload_files").where(F.col("dataset") == "census")
    lines = read_table(spark, folder, "upload_lines")
    cl = up.classified_lines(files, lines)
    out = output_dir(spark, out_dir, "census_uploads_clean")
    up.rejected_lines(cl).write.mode("overwrite").parquet(f"{out}/quarantine")
    census = F.array(*[F.lit(n) for n in up.CENSUS_NAMES])
    acc = up.accepted_lines(cl.where(F.col("layout").isin("header", "headerless")))
    acc = acc.where(F.array_sort("names") == F.array_sort(census))
    by_name = F.map_from_arrays("names", "values")  # all fifteen names, each once
    wide = acc.join(files.select("file_id", "uploaded_at"), "file_id").select(
        "uploaded_at", "file_id", "line_no", *[by_name[n].alias(n) for n in up.CENSUS_NAMES])
    wide = cut_lineage(wide, f"{out}/parsed")  # read by every profile, fit and count of the run
    order = ("uploaded_at", "file_id", "line_no")
    run = run_cleaning(wide, None, "census_uploads", out, PipelineConfig(), protect=order, compare_exclude=order,
                       order_by=order)
    return run.cleaned.drop("uploaded_at")


def normalize_delimiters(spark: SparkSession, folder: str) -> DataFrame:
    """upload_files with dots and underscores as spaces in columns that use both."""
    return fmt.normalize_delimiters(read_table(spark, folder, "upload_files"), "file_id")
