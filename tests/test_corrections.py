"""Logs and explanations of corrections, worked out by hand, and corrections by decisions made on another table."""

from pyspark.sql import functions as F

from scrubkit.operators import formats as fmt
from scrubkit.plans import census
from tests.conftest import data_dir

SCHEMA = "id long, kind string, seen string, gain string, flag string"
LOWER = "string_normalization (case=lower, punctuation=normalized)"
ROWS = [(1, " Private", "2025-3-4", "10", "yes"), (2, "?", "3/4/2025", "4,000", "no"), (3, "private", "04/03/2025", "7.0", None), (4, None, "pending", "12", "No "),
        (5, "Self  Emp", "2025.03.04", "n/a", "yes"), (6, "private", None, "3", "yes")]


def test_explained_cells_by_hand(spark):
    result = fmt.correct_formats(spark.createDataFrame(ROWS, SCHEMA), "id")
    got = {(r["id"], r["column"]): (r["before"], r["after"], r["operations"]) for r in result.changed_cells().collect()}
    assert got == {
        (1, "kind"): (" Private", "private", [LOWER]), (2, "kind"): ("?", None, [fmt.OP_MISSING]), (5, "kind"): ("Self  Emp", "self emp", [LOWER]),
        (1, "seen"): ("2025-3-4", "04/03/2025", [fmt.OP_DATES]), (2, "seen"): ("3/4/2025", "04/03/2025", [fmt.OP_DATES]),
        (3, "seen"): ("04/03/2025", "03/04/2025", [fmt.OP_DATES]), (4, "seen"): ("pending", None, [fmt.OP_DATES]),
        (5, "seen"): ("2025.03.04", "04/03/2025", [fmt.OP_DATES]),
        (2, "gain"): ("4,000", "4000", [fmt.OP_NUMERIC]), (3, "gain"): ("7.0", "7", [fmt.OP_NUMERIC]), (5, "gain"): ("n/a", None, [fmt.OP_NUMERIC]),
        (4, "flag"): ("No ", "false", [LOWER, fmt.OP_BOOL]),
        **{(i, "flag"): (v, b, [fmt.OP_BOOL]) for i, v, b in ((1, "yes", "true"), (2, "no", "false"), (5, "yes", "true"), (6, "yes", "true"))},
    }
    assert [tuple(r)[1:] for r in result.log.orderBy("seq").collect()] == [
        ("all_columns", fmt.OP_MISSING, 1), ("kind", LOWER, 2), ("flag", LOWER, 1), ("seen", fmt.OP_DATES, 5), ("gain", fmt.OP_NUMERIC, 3), ("flag", fmt.OP_BOOL, 5)]


def test_decisions_of_another_table_hold(spark):
    fitted = fmt.correct_formats(spark.createDataFrame(ROWS, SCHEMA), "id")
    later = [(7, "A.b_C", "soon", "text", "maybe"), (8, "?", "5.4.2025", "1.5", "n")]
    got = fmt.correct_formats(spark.createDataFrame(later, SCHEMA), "id", decisions=fitted.decisions).df
    assert got.dtypes == fitted.df.dtypes
    assert [tuple(r) for r in got.orderBy("id").collect()] == [(7, "a.b_c", None, None, None), (8, None, "05/04/2025", None, False)]


def test_fractions_are_not_whole(spark):
    df = spark.createDataFrame([(1, "1.5", "2.0", "9223372036854775807"), (2, "2", "3", "-5")], "id long, a string, b string, c string")
    got = fmt.correct_types(df, "id").df
    assert dict(got.dtypes) == {"id": "bigint", "a": "double", "b": "bigint", "c": "bigint"}
    assert [tuple(r) for r in got.orderBy("id").collect()] == [(1, 1.5, 2, 9223372036854775807), (2, 2.0, 3, -5)]


def test_further_date_layouts(spark):
    df = spark.createDataFrame([(1, "20250304"), (2, "2025-03-05")], "id long, seen string")
    config = fmt.CorrectionConfig(date_layouts=(("yyyyMMdd", r"^[0-9]{8}$"),))
    assert [r["seen"] for r in fmt.correct_formats(df, "id", config).df.orderBy("id").collect()] == ["04/03/2025", "05/03/2025"]


def test_explanations_add_up_to_the_log(spark):
    result = fmt.correct_formats(census.load(spark, data_dir("odd")), census.ID, protect=census.META)
    cells = result.changed_cells().select("column", F.explode("operations").alias("operation"))
    column = F.when(F.col("operation") == fmt.OP_MISSING, fmt.ALL_COLUMNS).otherwise(F.col("column"))
    counted = cells.groupBy(column.alias("column"), "operation").count().collect()
    assert {tuple(r) for r in counted} == {tuple(r)[1:] for r in result.log.collect()}


def test_texts_are_corrected_once_for_all_results(spark, scratch_dir):
    # made-up values with every kind of whitespace that the rules treat differently
    rows = [(1, "\tNA ", " a  b "), (2, " Yes\x1c", "x y"), (3, "no", "\n"), (4, None, "A\tB")]
    result = fmt.correct_formats(spark.createDataFrame(rows, "id long, flag string, words string"), "id", work_dir=f"{scratch_dir}/texts")
    assert [tuple(r) for r in result.df.orderBy("id").collect()] == [(1, None, "a b"), (2, True, "x y"), (3, False, None), (4, None, "a b")]
    assert all(f"{scratch_dir}/texts" in f for f in result.df.inputFiles())
    assert "regexp_replace" not in result.df._jdf.queryExecution().optimizedPlan().toString()
