import numpy as np
import pytest
from pyspark.sql import functions as F

from scrubkit.operators.profile import profile_numeric
from scrubkit.operators.fuzzy import fuzzy_pairs


def test_quartiles_match_numpy(spark):
    """Sizes around every rounding of a rank, and distributions with ties, gaps and a long tail."""
    draw = np.random.default_rng(3)
    for n in [1, 2, 3, 4, 5, 7, 50, 30_000]:
        data = {"a": draw.lognormal(0, 3, n), "b": draw.integers(0, 3, n).astype(float), "c": np.where(draw.random(n) < 0.3, 1e9, np.arange(n))}
        df = spark.createDataFrame([tuple(map(float, r)) for r in zip(*data.values())], "a double, b double, c double")
        got = {r["column"]: (r["q25"], r["median"], r["q75"]) for r in profile_numeric(df).collect()}
        for c, x in data.items():
            assert got[c] == pytest.approx(tuple(np.quantile(x, [0.25, 0.5, 0.75])), rel=1e-12), (n, c)


def test_profile_of_no_values(spark):
    df = spark.createDataFrame([(None, float("nan")), (None, 2.0)], "a double, b double")
    got = {r["column"]: (r["count"], r["median"]) for r in profile_numeric(df).collect()}
    assert got == {"a": (0, None), "b": (1, 2.0)}
    assert {r["count"] for r in profile_numeric(df.where(F.lit(False))).collect()} == {0}


def test_pinned_fields_must_be_equal(spark):
    rows = [(1, "craft repair", "Male"), (2, "craft repeir", "male "), (3, "craft repairs", "female"), (4, "craft repaire", None)]
    df = spark.createDataFrame(rows, "id long, job string, sex string")
    pairs = fuzzy_pairs(df, "id", ["job", "sex"], 0.6, exact_cols=("sex",))
    assert [(r["id1"], r["id2"]) for r in pairs.collect()] == [(1, 2)]
