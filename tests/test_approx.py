"""Approximate profiles stay within their stated error bounds."""

import duckdb

from scrubkit.plans import census
from tests.conftest import data_dir


def test_approx_cardinality_within_five_percent(spark):
    folder = data_dir("sf0.01")
    got = {r["column"]: r["approx_distinct"] for r in census.approx_cardinality(spark, folder).collect()}
    con = duckdb.connect()
    for c, est in got.items():
        exact = con.execute(f"SELECT count(DISTINCT {c}) FROM '{folder}/census_records.parquet'").fetchone()[0]
        assert abs(est - exact) <= 0.05 * exact, (c, est, exact)


def test_approx_quartiles_rank_bound(spark):
    folder = data_dir("sf0.01")
    con = duckdb.connect()
    for r in census.approx_profile_numeric(spark, folder).collect():
        vals = sorted(v for (v,) in con.execute(f"SELECT {r['column']} FROM '{folder}/census_records.parquet' WHERE {r['column']} IS NOT NULL").fetchall())
        n = len(vals)
        assert r["count"] == n and r["min"] == vals[0] and r["max"] == vals[-1]
        for p, q in ((0.25, r["q25"]), (0.5, r["median"]), (0.75, r["q75"])):
            ranks = [i for i, v in enumerate(vals) if v == q]
            assert ranks, (r["column"], q)
            target = p * (n - 1)
            assert min(abs(i - target) for i in ranks) <= 0.01 * n
