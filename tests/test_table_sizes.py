"""Jobs on tables of any size: stored in several files, and with records too many to send whole to every worker."""

import datetime as dt
import re

import pytest

from scrubkit.operators.match_model import pair_features
from scrubkit.operators.reviews import labelled_pairs
from scrubkit.plans import census
from tests.test_small_tables import CENSUS, PEOPLE


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture()
def census_in_parts(spark, scratch_dir):
    """Seven people, stored as a folder of several files."""
    spark.createDataFrame(PEOPLE, CENSUS).repartition(4).write.parquet(f"{scratch_dir}/census_records.parquet")
    return scratch_dir


def test_reviewed_records_are_not_broadcast(spark):
    records = spark.createDataFrame([(i, f"name {i}") for i in range(9)], "id long, name string")
    verdicts = spark.createDataFrame([(1, 2, "duplicate"), (3, 4, "distinct"), (5, 99, "distinct")], "id1 long, id2 long, decision string")
    pairs = labelled_pairs(verdicts, records, "id")
    features = pair_features(pairs, records, "id", ["name"])
    assert "BroadcastHashJoin" not in plan_of(features)
    assert {(r["id1"], r["id2"]) for r in features.collect()} == {(1, 2), (3, 4)}


def test_records_are_not_broadcast_to_show_pairs(spark, census_in_parts):
    shown = plan_of(census.review_fuzzy_pairs(spark, census_in_parts, 3))
    sides = re.findall(r"BroadcastHashJoin \[id[12]#\d+L\], .*?(Build\w+)", shown)
    assert sides == ["BuildLeft", "BuildLeft"]
