"""The blocked fuzzy self-join returns exactly the pairs of an all-pairs scan."""

import re

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from scrubkit.functions.similarity import lcs_ratio
from scrubkit.operators import fuzzy
from scrubkit.plans.census import FIELDS
from tests.conftest import data_dir


def render(v):
    if v is None:
        return None
    if isinstance(v, float) and v == int(v):
        v = int(v)
    return str(v).strip().lower()


def scores_of(a, b, t=0.8):
    """Field scores of two rendered rows, or nothing when a field fails."""
    digits = lambda s: re.findall(r"[0-9]+", s)
    scores = []
    for x, y in zip(a, b):
        if x is None and y is None:
            scores.append(1.0)
        elif x is None or y is None or digits(x) != digits(y) or (s := lcs_ratio(x, y)) < t:
            return []
        else:
            scores.append(s)
    return scores


def all_pairs(rows, ids, t=0.8):
    out = {}
    for i in range(len(rows)):
        for j in range(i + 1, len(rows)):
            scores = scores_of(rows[i], rows[j], t)
            if scores and sum(scores) / len(scores) < 1:
                out[(min(ids[i], ids[j]), max(ids[i], ids[j]))] = sum(scores) / len(scores)
    return out


def compare(spark, path, id_col, fields, t=0.8):
    tb = pq.read_table(path).to_pylist()
    exp = all_pairs([[render(r[f]) for f in fields] for r in tb], [r[id_col] for r in tb], t)
    got = {(r.id1, r.id2): r.similarity for r in fuzzy.fuzzy_pairs(spark.read.parquet(path), id_col, fields, t).collect()}
    assert set(got) == set(exp)
    for k, v in exp.items():
        assert got[k] == pytest.approx(v, abs=1e-12)


def test_census_pairs_exact(spark):
    compare(spark, data_dir("sf0.001") + "/census_records.parquet", "record_id", FIELDS)


def test_tumor_pairs_exact_on_odd_rows(spark):
    fields = ["class", "age", "menopause", "tumor_size", "inv_nodes", "node_caps", "deg_malig", "breast", "breast_quad", "irradiat"]
    compare(spark, data_dir("odd") + "/tumor_cases.parquet", "case_id", fields)


def test_part_pairs_exact(spark):
    compare(spark, data_dir("sf0.001") + "/part.parquet", "p_partkey", ["p_name", "p_brand", "p_type", "p_size"])


words = st.sampled_from(["sales", "seles", "male", "female", "a7", "a07", "Sales ", None, "priv", "private", "pirvate", "11th", "11rh", ""])


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(words, words), min_size=2, max_size=25), st.sampled_from([0.5, 0.75, 0.8, 0.9]))
def test_random_tables_match_all_pairs(spark, rows, t):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(rows)], "id bigint, a string, b string").repartition(3)
    exp = all_pairs([[render(a), render(b)] for a, b in rows], list(range(len(rows))), t)
    got = {(r.id1, r.id2) for r in fuzzy.fuzzy_pairs(df, "id", ["a", "b"], t).collect()}
    assert got == set(exp)


def test_plan_has_no_cartesian_product(spark):
    df = spark.read.parquet(data_dir("sf0.001") + "/census_records.parquet")
    plan = fuzzy.scored_tuple_pairs(df, "record_id", FIELDS)[0]._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_rows_are_not_read_again_for_pairs(spark, scratch_dir):
    spark.createDataFrame([(1, "market street"), (2, "market stret"), (3, "harbour"), (4, "market street")], "id long, v string").write.parquet(f"{scratch_dir}/rows")
    pairs = fuzzy.fuzzy_pairs(spark.read.parquet(f"{scratch_dir}/rows"), "id", ["v"], work_dir=f"{scratch_dir}/work")
    assert all("/work/" in f for f in pairs.inputFiles())
    assert {(r["id1"], r["id2"]) for r in pairs.collect()} == {(1, 2), (2, 4)}
