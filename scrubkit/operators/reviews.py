"""Reviewer verdicts on candidate pairs: current verdicts, labels and threshold evaluation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrubkit.functions.text import strip_ws
from scrubkit.operators.evaluation import with_metrics


def current_verdicts(reviews: DataFrame) -> DataFrame:
    """One row per unordered pair: the latest review's normalised decision, review count, changed flag."""
    norm = F.lower(strip_ws(F.col("decision")))
    r = reviews.select(
        F.least("left_id", "right_id").alias("id1"),
        F.greatest("left_id", "right_id").alias("id2"),
        norm.alias("decision"),
        "review_id",
        "reviewed_at",
    )
    g = r.groupBy("id1", "id2").agg(
        F.max(F.struct("reviewed_at", "review_id", "decision")).alias("_last"),
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("decision").alias("_kinds"),
    )
    return g.select(
        "id1", "id2",
        F.col("_last.decision").alias("decision"),
        F.col("_last.review_id").alias("review_id"),
        F.col("_last.reviewed_at").alias("reviewed_at"),
        F.col("reviews").cast("long").alias("reviews"),
        (F.col("_kinds") > 1).alias("changed"),
    )


def labelled_pairs(verdicts: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """Pairs labelled duplicate (positive) or distinct (negative) whose two records exist."""
    known = ids.select(F.col(id_col).alias("_id")).hint("merge")  # grows with the table, so it is never broadcast
    v = verdicts.where(F.col("decision").isin("duplicate", "distinct") & (F.col("id1") != F.col("id2")))
    v = v.join(known.withColumnRenamed("_id", "id1"), "id1", "left_semi")
    v = v.join(known.withColumnRenamed("_id", "id2"), "id2", "left_semi")
    return v.select("id1", "id2", (F.col("decision") == "duplicate").alias("positive"))


def sweep(scored_labels: DataFrame, thresholds: Sequence[float]) -> DataFrame:
    """Confusion counts and metrics, one row per threshold even without labels.

    ``scored_labels`` has ``positive``, ``min_score`` (lowest field score, -1 on
    a veto) and ``identical``; a pair is detected at t when its lowest score
    reaches t and not every field is equal.
    """
    def at(t: float) -> Column:
        found = (F.col("min_score") >= t) & ~F.col("identical")
        cells = {"tp": found & F.col("positive"), "fp": found & ~F.col("positive"),
                 "fn": ~found & F.col("positive"), "tn": ~found & ~F.col("positive")}
        return F.struct(F.lit(t).alias("threshold"), *[F.count_if(c).cast("long").alias(n) for n, c in cells.items()])

    counts = scored_labels.agg(F.array(*[at(t) for t in dict.fromkeys(map(float, thresholds))]).alias("_rows")).select(F.inline("_rows"))
    return with_metrics(counts).select("threshold", "tp", "fp", "fn", "tn", "precision", "recall", "f1")
