"""Census duplicate detection measured against labels: injected test sets and reviewer verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubkit.operators import duplicates as dup
from scrubkit.operators import fuzzy, injection
from scrubkit.operators.evaluation import compare_sets, confusion, unordered
from scrubkit.operators.match_model import judge, learn, pair_features
from scrubkit.operators.reviews import current_verdicts, labelled_pairs, sweep
from scrubkit.plans.census import FIELDS, ID, THRESHOLD, TYPO_COLUMNS, attributes, load
from scrubkit.sources.tables import cut_lineage, output_dir, read_table


def injected_set(spark: SparkSession, folder: str, typos: bool = True) -> tuple[DataFrame, DataFrame]:
    """The 605-row labelled set (500 base, 5 exact, 100 misspelt copies) and its truth."""
    df = load(spark, folder)
    base = injection.base_sample(df, ID, attributes(df), 500, 42)
    tv = read_table(spark, folder, "typo_variants") if typos else None
    rows, truth = injection.inject(base, tv, TYPO_COLUMNS if typos else (), 500, 5, 100 if typos else 0, 42)
    # the labelled set feeds several detections; write it once instead of recomputing it per use
    out = output_dir(spark, None, "census_labelled_set")
    return cut_lineage(rows, f"{out}/rows"), cut_lineage(truth, f"{out}/truth")


def inject_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    rows, _ = injected_set(spark, folder, typos=False)
    return rows.select("row_id", ID, "kind")


def inject_typo_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    rows, _ = injected_set(spark, folder)
    return rows.select("row_id", ID, "kind", *TYPO_COLUMNS)


def injected_truth(spark: SparkSession, folder: str) -> DataFrame:
    """Ground truth pairs (kind, id1, id2) of the injected set."""
    return injected_set(spark, folder)[1]


def _compare_cols(rows: DataFrame) -> list[str]:
    return [c for c in rows.columns if c not in ("row_id", "source_row", "kind", "record_id", "source_id", "loaded_at")]


def evaluate_exact(spark: SparkSession, folder: str) -> DataFrame:
    rows, truth = injected_set(spark, folder)
    flagged = dup.detect_duplicates(rows, "row_id", _compare_cols(rows)).select("row_id")
    true_rows = truth.where(F.col("kind") == "exact").select(F.col("id2").alias("row_id"))
    return confusion(flagged, true_rows, ["row_id"])


def _fuzzy_detected(rows: DataFrame) -> DataFrame:
    return fuzzy.fuzzy_pairs(rows, "row_id", FIELDS, THRESHOLD)


def evaluate_fuzzy(spark: SparkSession, folder: str) -> DataFrame:
    rows, truth = injected_set(spark, folder)
    det = unordered(_fuzzy_detected(rows))
    t = unordered(truth.where(F.col("kind") == "fuzzy"))
    return confusion(det, t, ["id1", "id2"])


def evaluation_errors(spark: SparkSession, folder: str) -> DataFrame:
    rows, truth = injected_set(spark, folder)
    det = _fuzzy_detected(rows)
    t = unordered(truth.where(F.col("kind") == "fuzzy"))
    j = compare_sets(det, t, ["id1", "id2"])
    j = j.join(det.select("id1", "id2", "similarity"), ["id1", "id2"], "left")
    rec = rows.select("row_id", ID)
    j = j.join(rec.select(F.col("row_id").alias("id1"), F.col(ID).alias("record1")), "id1", "left")
    j = j.join(rec.select(F.col("row_id").alias("id2"), F.col(ID).alias("record2")), "id2", "left")
    outcome = F.when(F.col("_d") & F.col("_t"), "hit").when(F.col("_d"), "false_alarm").otherwise("miss")
    return j.select("id1", "id2", outcome.alias("outcome"), "similarity", "record1", "record2")


# --- reviewer verdicts --------------------------------------------------------

def score_row_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Each reviewed pair scored field by field (stopping at the first failure)."""
    df = load(spark, folder)
    pairs = read_table(spark, folder, "pair_reviews").select("left_id", "right_id").distinct()
    s = fuzzy.score_pairs(pairs, df, ID, FIELDS, THRESHOLD)
    return s.select("left_id", "right_id", "mean_score", "all_pass", "field_scores")


def merge_pair_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """One current verdict per unordered pair: the latest review wins."""
    return current_verdicts(read_table(spark, folder, "pair_reviews"))


def _scored_labels(spark: SparkSession, folder: str) -> DataFrame:
    df = load(spark, folder)
    labels = labelled_pairs(current_verdicts(read_table(spark, folder, "pair_reviews")), df, ID)
    s = fuzzy.score_pairs(labels.select(F.col("id1").alias("left_id"), F.col("id2").alias("right_id")), df, ID, FIELDS)
    return labels.join(s.select(F.col("left_id").alias("id1"), F.col("right_id").alias("id2"), "min_score", "identical"),
                       ["id1", "id2"])


def evaluate_against_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Detection at 0.8 over the labelled pairs: tp, fp, fn, tn, precision, recall, f1."""
    return sweep(_scored_labels(spark, folder), [THRESHOLD]).drop("threshold")


THRESHOLD_GRID = (0.70, 0.75, 0.80, 0.85, 0.90, 0.95)


def threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return sweep(_scored_labels(spark, folder), THRESHOLD_GRID).orderBy("threshold")


def tune_fuzzy_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """The candidate threshold (0.50..1.00 by 0.01) with the best F1; ties go to the higher one."""
    grid = [round(0.5 + 0.01 * i, 2) for i in range(51)]
    s = sweep(_scored_labels(spark, folder), grid)
    return s.orderBy(F.desc("f1"), F.desc("threshold")).limit(1).select("threshold", "precision", "recall", "f1")


def learn_match_model(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Learn from reviewers' verdicts which pairs are duplicates, save the model, and judge the pairs held out from learning.

    Each fifth pair, by the sum of its ids, is held out.  Without verdicts of
    both kinds there is nothing to learn, and no pair is judged.
    """
    df, out = load(spark, folder), output_dir(spark, out_dir, "census_match_model")
    pairs = labelled_pairs(current_verdicts(read_table(spark, folder, "pair_reviews")), df, ID).withColumnRenamed("positive", "label")
    pairs = cut_lineage(pairs, f"{out}/pairs")
    examples = cut_lineage(pair_features(pairs, df, ID, FIELDS).join(pairs.hint("merge"), ["id1", "id2"]), f"{out}/examples")
    held_out = (F.col("id1") + F.col("id2")) % 5 == 0
    known = examples.where(~held_out)
    if known.select("label").distinct().count() < 2:
        return spark.createDataFrame([], "id1 long, id2 long, label boolean, probability double, predicted boolean")
    model = learn(known)
    model.write().overwrite().save(f"{out}/model")
    return judge(model, examples.where(held_out)).select("id1", "id2", "label", "probability", "predicted")


def review_queue(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """Best unreviewed fuzzy pairs first, ranked from 1."""
    df = load(spark, folder)
    pairs = fuzzy.fuzzy_pairs(df, ID, FIELDS, THRESHOLD)
    seen = unordered(read_table(spark, folder, "pair_reviews"), "left_id", "right_id")
    rest = pairs.join(seen, ["id1", "id2"], "left_anti")
    order = [F.desc("similarity"), F.asc("id1"), F.asc("id2")]
    top = rest.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "id1", "id2", "similarity")


def apply_review_verdicts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Drop the later record of every pair currently judged duplicate; write the removed ids."""
    df = load(spark, folder)
    v = current_verdicts(read_table(spark, folder, "pair_reviews"))
    ids = df.select(F.col(ID).alias("_i"))
    dups = (v.where((F.col("decision") == "duplicate") & (F.col("id1") != F.col("id2")))
            .join(ids.withColumnRenamed("_i", "id1"), "id1", "left_semi")
            .join(ids.withColumnRenamed("_i", "id2"), "id2", "left_semi"))
    removed = dups.groupBy(F.col("id2").alias(ID)).agg(F.min("review_id").alias("review_id"))
    out = output_dir(spark, out_dir, "census_review_removals")
    removed.write.mode("overwrite").parquet(f"{out}/removed")
    removed = spark.read.parquet(f"{out}/removed")
    return df.join(removed.select(ID), ID, "left_anti")


def fuzzy_duplicate_clusters(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Connected components of the fuzzy-pair graph: record, lowest record id, component size."""
    from scrubkit.operators.clusters import connected_components

    df = load(spark, folder)
    out = output_dir(spark, out_dir, "census_clusters")
    pairs = fuzzy.fuzzy_pairs(df, ID, FIELDS, THRESHOLD)
    pairs.write.mode("overwrite").parquet(f"{out}/pairs")
    comp = connected_components(spark.read.parquet(f"{out}/pairs"), f"{out}/rounds")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias(ID), F.col("component").alias("cluster_id"), F.col("cluster_size").cast("long"))


# Current verdict per unordered reviewed pair (independent DuckDB SQL, used by the tests).
CURRENT_VERDICTS_SQL = """
WITH r AS (
  SELECT least(left_id, right_id) AS id1, greatest(left_id, right_id) AS id2,
         lower(trim(decision)) AS decision, review_id, reviewed_at FROM pair_reviews)
SELECT id1, id2,
       arg_max(decision, (reviewed_at, review_id)) AS decision,
       arg_max(review_id, (reviewed_at, review_id)) AS review_id,
       max(reviewed_at) AS reviewed_at,
       count(*) AS reviews,
       count(DISTINCT decision) > 1 AS changed
FROM r GROUP BY id1, id2
"""
