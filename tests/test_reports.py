"""Report files and CSV lines."""

import json
import re
from scrubkit.plans.reports import profile_json, profile_struct
from scrubkit.sources.reports import csv_lines, write_csv


def test_csv_lines_are_what_is_written(spark, scratch_dir):
    df = spark.createDataFrame([(1, 'a "b", c', True), (2, None, None), (3, "", False), (4, " x ", True)], "id long, t string, b boolean")
    write_csv(df, f"{scratch_dir}/t")
    written = [r[0] for r in spark.read.text(f"{scratch_dir}/t").collect() if r[0] != "id,t,b"]
    assert sorted(written) == sorted(r[0] for r in csv_lines(df).collect())
    assert csv_lines(spark.createDataFrame([(1, "two\nlines")], "id long, t string")).count() == 1


def test_profile_lists_every_metric_of_a_null_column(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "id long, n double")
    columns = json.loads(profile_json(df).first()[0])["numeric_columns"]["columns"]
    assert set(columns["n"]) == set(columns["id"])


def test_missing_cells_are_counted_in_one_pass(spark, scratch_dir):
    spark.createDataFrame([("a", "?"), ("b", None)], "x string, y string").write.parquet(f"{scratch_dir}/rows")
    report = profile_struct(spark.read.parquet(f"{scratch_dir}/rows"))
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Relation \[.*\] parquet", plan)) == 3  # repeated rows, missing cells, text columns
    level = report.select("report.dataset_level.*").first()
    assert (level["missing_counts"], level["non_null_counts"]) == ({"x": 0, "y": 2}, {"x": 2, "y": 0})
