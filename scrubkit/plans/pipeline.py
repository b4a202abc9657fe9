"""The whole cleaning run: profile, correct, remove duplicates, profile again, write outputs.

Column decisions are fitted by small jobs; the cleaned table is one lazy plan
(scan, projections, one aggregation for duplicates) written once as parquet,
read back, and only then profiled and exported, so nothing is computed twice.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubkit.operators import duplicates as dup
from scrubkit.operators import fuzzy
from scrubkit.operators.formats import LOG_SCHEMA, CorrectionConfig, correct_formats
from scrubkit.plans import reports
from scrubkit.sources.reports import write_csv, write_json_report

STEP_LOG_SCHEMA = "seq int, step string, metric string, value double"


@dataclass(frozen=True)
class PipelineConfig:
    """What a cleaning run does; ``None`` fields mean the usual default."""

    profiling: bool = True
    correction: CorrectionConfig | None = field(default_factory=CorrectionConfig)
    duplicate_detection: bool = True
    subset: tuple[str, ...] | None = None
    keep: str = "first"
    fuzzy: bool = False
    fuzzy_threshold: float = 0.8
    fuzzy_subset: tuple[str, ...] | None = None
    remove_fuzzy: bool = True
    # Whether fuzzy duplicates are written as pairs of rows.  If not, linked classes of equal rows and their members are:
    # few fields of few values each have far more pairs of rows than the table has rows.
    pair_table: bool = True


@dataclass
class CleanRun:
    cleaned: DataFrame
    corrections: DataFrame
    pairs: DataFrame | None
    step_log: DataFrame
    out_dir: str
    pair_count: int = 0


def _count(df: DataFrame) -> int:
    return df.count()


def run_cleaning(df: DataFrame, id_col: str | None, name: str, out_dir: str, config: PipelineConfig | None = None,
                 protect: Sequence[str] = (), compare_exclude: Sequence[str] = (),
                 fuzzy_fields: Sequence[str] | None = None, order_by: Sequence[str] | None = None) -> CleanRun:
    """Clean ``df`` and write ``<name>_cleaned`` (CSV), profiles, corrections and duplicates reports, and row counts by step.

    Of every fuzzy pair the later row goes, or the earlier one if ``config.keep`` is last.

    ``protect`` columns are never corrected; ``compare_exclude`` columns (with
    the id) are left out of duplicate comparison and fuzzy fields.  Without a
    unique ``id_col``, ``order_by`` columns define row order (first values,
    first of a group); they stay compared like any other column.
    """
    cfg = config or PipelineConfig()
    spark = df.sparkSession
    if id_col is None:
        if not order_by:
            raise ValueError("give id_col or order_by")
        df = df.withColumn("__order", F.struct(*[F.col(c) for c in order_by]))
        run = run_cleaning(df, "__order", name, out_dir, config, protect, compare_exclude, fuzzy_fields)
        run.cleaned = run.cleaned.drop("__order")
        return run
    if cfg.keep not in dup.KEEP_CHOICES:
        raise ValueError(f"keep must be one of {dup.KEEP_CHOICES}, got {cfg.keep!r}")
    excluded = {id_col, *compare_exclude}
    visible = lambda frame: frame.drop("__order") if "__order" in frame.columns else frame
    base_cols = [c for c in df.columns if c not in excluded]
    steps: list[tuple[str, str, float]] = []

    def profile_step(frame: DataFrame, step: str, suffix: str) -> None:
        rep = reports.profile_struct(visible(frame), [c for c in base_cols if c != "__order"])
        write_json_report(rep.select("report.*"), f"{out_dir}/{name}_{suffix}.json")
        r = spark.read.json(f"{out_dir}/{name}_{suffix}.json").select("dataset_level.*").first()
        missing = sum(v for v in (r["missing_counts"].asDict().values() if r["missing_counts"] else []) if v)
        steps.extend([(step, "rows", r["n_rows"]), (step, "columns", r["n_columns"]),
                      (step, "missing_cells", missing), (step, "duplicate_rows", r["n_duplicates"])])

    if cfg.profiling:
        profile_step(df, "profiling_before", "profile_before")

    if cfg.correction is not None:
        res = correct_formats(df, id_col, cfg.correction, protect=protect)
        corrected, log = res.df, res.log
        rep = reports.corrections_report(log)
        write_json_report(rep, f"{out_dir}/{name}_format_corrections.json")
        agg = log.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("cells_affected"), F.lit(0)).alias("c")).first()
        steps.extend([("format_correction", "corrections", agg["n"]), ("format_correction", "cells_affected", agg["c"])])
    else:
        corrected, log = df, spark.createDataFrame([], LOG_SCHEMA)

    keys = list(cfg.subset) if cfg.subset else [c for c in corrected.columns if c not in excluded]
    rows_in = _count(corrected)
    if cfg.duplicate_detection:
        kept = dup.remove_duplicates(corrected, id_col, keys, cfg.keep)
    else:
        kept = corrected
    kept = _materialize(kept, f"{out_dir}/{name}_after_exact")
    rows_kept = _count(kept)

    pairs = None
    pair_count = 0
    first_pairs = spark.createDataFrame([], "id1 bigint, id2 bigint, similarity double")
    out = kept
    if cfg.fuzzy:
        fields = list(cfg.fuzzy_subset) if cfg.fuzzy_subset else list(fuzzy_fields or [c for c in kept.columns if c not in excluded])
        if cfg.pair_table:
            first_pairs = pairs = _materialize(fuzzy.fuzzy_pairs(kept, id_col, fields, cfg.fuzzy_threshold), f"{out_dir}/{name}_fuzzy_pairs")
            pair_count = _count(pairs)
            losers = pairs.select(F.col("id1" if cfg.keep == "last" else "id2").alias(id_col)).distinct()
        else:
            classes, members = fuzzy.linked_classes(kept, id_col, fields, cfg.fuzzy_threshold, f"{out_dir}/{name}_fuzzy_classes")
            first_pairs = fuzzy.first_row_pairs(classes, members, 10)
            pair_count = fuzzy.count_row_pairs(classes, members)
            losers = fuzzy.rows_with_partner(classes, members, earlier=cfg.keep != "last").withColumnRenamed("_id", id_col)
        if cfg.remove_fuzzy:
            out = _materialize(kept.join(losers, id_col, "left_anti"), f"{out_dir}/{name}_cleaned_table")
    rows_out = _count(out)
    dups_found = rows_in - rows_kept
    steps.extend([("duplicate_detection", "duplicates_found", dups_found),
                  ("duplicate_detection", "rows_removed", rows_in - rows_out),
                  ("duplicate_detection", "rows_after", rows_out)])

    summary = spark.createDataFrame(
        [(rows_in, dups_found, pair_count, rows_kept - rows_out, rows_out)],
        "rows_in long, exact_duplicates long, fuzzy_pairs long, fuzzy_removed long, rows_out long")
    write_json_report(reports.duplicates_report(summary, first_pairs), f"{out_dir}/{name}_duplicates.json")
    write_csv(visible(out), f"{out_dir}/{name}_cleaned.csv")

    if cfg.profiling:
        profile_step(out, "profiling_after", "profile_after")

    counts = [("format_correction", rows_in, rows_in), ("exact_duplicates", rows_in, rows_kept), ("fuzzy_duplicates", rows_kept, rows_out)]
    (spark.createDataFrame(counts, "step string, rows_before long, rows_after long").coalesce(1)
     .write.mode("overwrite").json(f"{out_dir}/{name}_step_rows.json"))
    log_rows = [(i + 1, s, m, float(v) if v is not None else None) for i, (s, m, v) in enumerate(steps)]
    step_log = spark.createDataFrame(log_rows, STEP_LOG_SCHEMA)
    step_log.coalesce(1).write.mode("overwrite").json(f"{out_dir}/{name}_step_log.json")
    return CleanRun(out, log, pairs, step_log, out_dir, pair_count)


def _materialize(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
