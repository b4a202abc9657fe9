"""Census cleaning runs that mend values or say exactly what they removed."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubkit.functions.columns import qcol
from scrubkit.functions.text import strip_ws
from scrubkit.operators import duplicates as dup
from scrubkit.operators import formats as fmt
from scrubkit.operators.fuzzy import fuzzy_pairs
from scrubkit.operators.imputation import fill_missing, fill_values
from scrubkit.operators.spelling import learn_misspellings
from scrubkit.plans.census import CATEGORIES, FIELDS, ID, META, THRESHOLD, TYPO_COLUMNS, load
from scrubkit.plans.census_jobs import clean_census_job
from scrubkit.plans.pipeline import PipelineConfig, run_cleaning
from scrubkit.plans.streams import table_stream
from scrubkit.sources.reports import write_csv
from scrubkit.sources.tables import cut_lineage, output_dir, read_table, state_dir, table_exists


# --- known misspellings -------------------------------------------------------

def spelling_lookup(dictionary: DataFrame) -> DataFrame:
    """``column_name, variant, value``: misspellings with one correct value, none of which is a correct value itself."""
    norm = lambda c: F.lower(strip_ws(F.col(c)))
    correct = dictionary.select("column_name", norm("value").alias("variant")).distinct()
    variants = dictionary.select("column_name", "value", F.explode("variants").alias("_v")).select("column_name", "value", norm("_v").alias("variant"))
    return (variants.where("variant is not null").groupBy("column_name", "variant")
            .agg(F.min("value").alias("value"), F.count_distinct(norm("value")).alias("n")).where("n = 1").drop("n")
            .join(correct, ["column_name", "variant"], "left_anti"))


def repair_spellings(df: DataFrame, dictionary: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    """``df`` with known misspellings in ``cols`` replaced by their correct value; letter case and outer spaces don't matter.

    A misspelling that the dictionary lists under several correct values of its column is left as it is.
    """
    lookup = spelling_lookup(dictionary)
    for c in cols:
        own = lookup.where(F.col("column_name") == c).select(F.col("variant").alias("_variant"), F.col("value").alias("_value"))
        df = df.join(own, F.lower(strip_ws(qcol(c))) == F.col("_variant"), "left").withColumn(c, F.coalesce("_value", qcol(c))).drop("_variant", "_value")
    return df


def repair_typos_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Put known misspellings right, so that misspelt copies become exact repeats, then clean the census; repairs are logged by column."""
    out = output_dir(spark, out_dir, "census_typo_repair")
    before = load(spark, folder)
    after = cut_lineage(repair_spellings(before, read_table(spark, folder, "typo_variants"), TYPO_COLUMNS).select(before.columns), f"{out}/repaired")
    pairs = before.select(ID, *TYPO_COLUMNS).join(after.select(ID, *[F.col(c).alias(f"_{c}") for c in TYPO_COLUMNS]), ID)
    counts = pairs.agg(*[F.count_if(~F.col(c).eqNullSafe(F.col(f"_{c}"))).alias(c) for c in TYPO_COLUMNS])
    entries = F.array(*[F.struct(F.lit(c).alias("column"), F.lit("typo_repair").alias("operation"), F.col(c).alias("cells_affected")) for c in TYPO_COLUMNS])
    counts.select(F.inline(entries)).where("cells_affected > 0").coalesce(1).write.mode("overwrite").json(f"{out}/typo_repairs.json")
    return run_cleaning(after, ID, "census", out, PipelineConfig(), protect=META, compare_exclude=META).cleaned


def learn_typo_dictionary_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Learn from the census and its revisions which category spellings are misspellings, and of what.

    The dictionary is also written in the form that ``repair_spellings`` takes.
    """
    out = output_dir(spark, out_dir, "census_typo_dictionary")
    rows = load(spark, folder).select(*CATEGORIES).unionByName(read_table(spark, folder, "census_revisions").select(*CATEGORIES))
    found = cut_lineage(learn_misspellings(rows, CATEGORIES, THRESHOLD), f"{out}/misspellings")
    known = found.where("value is not null").groupBy("column_name", "value").agg(F.sort_array(F.collect_list("variant")).alias("variants"))
    known.write.mode("overwrite").parquet(f"{out}/typo_variants.parquet")
    return found


# --- missing values -----------------------------------------------------------

def impute_census_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Clean the census and fill the gaps in its survey fields: numbers with the median, text with the most frequent value."""
    out = output_dir(spark, out_dir, "census_imputed")
    cleaned = clean_census_job(spark, folder, f"{out}/clean")
    values = fill_values(cleaned, FIELDS)
    filled = cut_lineage(fill_missing(cleaned, values), f"{out}/filled")
    counts = {r["column"]: r["n"] for r in filled.select(F.explode("filled").alias("column")).groupBy("column").agg(F.count(F.lit(1)).alias("n")).collect()}
    log = [(c, None if v is None else str(v), counts.get(c, 0)) for c, v in values.items()]
    spark.createDataFrame(log, "column string, fill_value string, cells_filled long").coalesce(1).write.mode("overwrite").json(f"{out}/fill_log.json")
    write_csv(filled.withColumn("filled", F.array_join("filled", " ")), f"{out}/census_imputed.csv")
    return filled


# --- removed records ----------------------------------------------------------

def removed_records_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Clean the census keeping the last record of every duplicate; every removed record is listed with its reason.

    Surviving rows are written as CSV, and each of the two removal steps is logged.
    """
    out = output_dir(spark, out_dir, "census_removals")
    rows = cut_lineage(fmt.correct_formats(load(spark, folder), ID, protect=META).df, f"{out}/corrected")
    exact = cut_lineage(dup.removed_repeats(rows, ID, keep="last", exclude=META), f"{out}/exact")
    rest = rows.join(exact.select(ID), ID, "left_anti")
    best = fuzzy_pairs(rest, ID, FIELDS, THRESHOLD, work_dir=f"{out}/pairs").groupBy(F.col("id1").alias(ID)).agg(F.max(F.struct("id2", "similarity")).alias("m"))
    fuzzy = cut_lineage(best.select(ID, F.col("m.id2").alias("matched_id"), F.col("m.similarity").alias("similarity")), f"{out}/fuzzy")
    write_csv(rest.join(fuzzy.select(ID), ID, "left_anti"), f"{out}/census_remaining.csv")
    total, log = rows.count(), []
    for operation, removed in (("removal", exact.count()), ("fuzzy_removal", fuzzy.count())):
        log.append((operation, "last", total, removed, total - removed, round(100.0 * removed / total, 2) if total else 0.0))
        total -= removed
    (spark.createDataFrame(log, "operation string, keep_strategy string, original_rows long, duplicates_removed long, remaining_rows long, "
                                "reduction_percentage double").coalesce(1).write.mode("overwrite").json(f"{out}/removal_log.json"))
    return exact.select(ID, F.lit("exact").alias("reason"), "matched_id", F.lit(1.0).alias("similarity")).unionByName(
        fuzzy.withColumn("reason", F.lit("fuzzy")))


# --- revisions as a stream ------------------------------------------------------

def stored_decisions(spark: SparkSession, df: DataFrame, path: str) -> dict:
    """The column decisions stored at ``path``; fitted on ``df`` and stored when there are none yet."""
    if not table_exists(spark, f"{path}/_SUCCESS"):
        decisions = fmt.correct_formats(df, ID, protect=META).decisions
        spark.createDataFrame([(json.dumps(decisions),)], "value string").coalesce(1).write.mode("overwrite").text(path)
    return json.loads(spark.read.text(path).first()["value"])


def stream_correct_revisions(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Correct arriving revisions by the column rules of the loaded census, which no arrival changes.

    The rules are fitted once and stored.  Each revision is corrected by itself,
    so the cut into batches doesn't matter, and the stream's checkpoint lets a
    restart go on after the last finished batch.
    """
    out = out_dir.rstrip("/") if out_dir else state_dir(spark, folder, "revisions_corrected")
    decisions = stored_decisions(spark, load(spark, folder), f"{out}/decisions")
    corrected = fmt.correct_formats(table_stream(spark, folder, "census_revisions"), ID, protect=META, decisions=decisions).df
    (corrected.writeStream.format("parquet").option("path", f"{out}/rows").option("checkpointLocation", f"{out}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    return spark.read.schema(corrected.schema).parquet(f"{out}/rows")
