from pyspark.sql import functions as F

from scrubkit.functions.columns import qcol
from scrubkit.operators.reviews import sweep
from scrubkit.plans import census
from tests.conftest import data_dir


def test_removal_is_logged(spark, scratch_dir):
    folder = data_dir("sf0.001")
    before = census.load(spark, folder).count()
    after = census.remove_duplicates(spark, folder, "none", f"{scratch_dir}/out").count()
    log = spark.read.parquet(f"{scratch_dir}/out/log").collect()
    assert after < before
    assert [tuple(r) for r in log] == [("remove_exact_duplicates", before - after, "none")]


def test_sample_lists_columns_that_only_held_markers(spark):
    folder = data_dir("sf0.001")
    old, new = census.load(spark, folder), census.standardize_missing(spark, folder)
    filled = lambda d: d.agg(*[F.count(qcol(c)) for c in old.columns]).first()
    emptied = {c for c, x, y in zip(old.columns, filled(old), filled(new)) if x != y}
    assert emptied
    assert emptied <= {r["column"] for r in census.before_after_sample(spark, folder).collect()}


def test_sweep_without_labels(spark):
    none = spark.createDataFrame([], "positive boolean, min_score double, identical boolean")
    assert [(r["threshold"], r["tp"], r["tn"]) for r in sweep(none, [0.8, 0.9]).collect()] == [(0.8, 0, 0), (0.9, 0, 0)]


def test_sweep_counts(spark):
    rows = [(True, 0.85, False), (True, 0.95, False), (False, 0.9, False), (False, -1.0, False), (True, 1.0, True)]
    got = sweep(spark.createDataFrame(rows, "positive boolean, min_score double, identical boolean"), [0.8, 0.9]).collect()
    assert [(r["tp"], r["fp"], r["fn"], r["tn"]) for r in got] == [(2, 1, 1, 1), (1, 1, 2, 1)]
