"""Stateful jobs called again with more data give what one call over all data gives."""

import datetime as dt

from pyspark.sql import functions as F

from scrubkit.operators import formats
from scrubkit.sources.uploads import parse_fields
from scrubkit.streaming import jobs


def test_upsert_keeps_rows_when_a_column_is_new(spark, scratch_dir):
    target = f"{scratch_dir}/current"
    jobs.upsert_latest(spark, target, spark.range(100).select("id", F.lit(1).alias("at")), "id", "at")
    more = spark.createDataFrame([(1, 2, "x"), (200, 1, "y")], "id long, at int, note string")
    got = {r["id"]: (r["at"], r["note"]) for r in jobs.upsert_latest(spark, target, more, "id", "at").collect()}
    assert len(got) == 101 and got[1] == (2, "x") and got[2] == (1, None) and got[200] == (1, "y")


def test_incremental_firsts_do_not_depend_on_the_calls(spark, scratch_dir):
    rows = [(1, 10, 1, "a"), (2, 10, 1, "b"), (3, 20, 2, "a"), (4, 20, 2, "c"), (5, 15, 3, "c"), (6, 10, 1, "d"), (7, 5, None, "d")]
    frame = lambda r: spark.createDataFrame(r, "id long, at int, unit int, value string")
    run = lambda r, out: {(x["value"], x["id"]) for x in jobs.incremental_firsts(
        spark, frame(r), "unit", ["at", "id"], ["value"], ["value"], f"{scratch_dir}/{out}").collect()}
    at_once = run(rows, "once")
    run([rows[0], rows[3]], "parts")
    run(rows[:4], "parts")  # both deliveries have grown
    assert run(rows, "parts") == at_once == {("a", 1), ("b", 2), ("c", 5), ("d", 7)}  # unit 3 lies between the others
    assert run(rows, "parts") == at_once


def test_late_rows_count_in_their_hour(spark, scratch_dir):
    day = dt.datetime(2025, 1, 20, 10, 30)
    for i, at in enumerate([day, day, day - dt.timedelta(days=15), day + dt.timedelta(minutes=5)]):
        spark.createDataFrame([(at,)], "at timestamp_ntz").coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
        stream = spark.readStream.schema("at timestamp_ntz").parquet(f"{scratch_dir}/in")
        got = jobs.stream_hourly_counts(stream, "at", {}, f"{scratch_dir}/out").collect()
    assert {(r["window_start"], r["rows"]) for r in got} == {
        (dt.datetime(2025, 1, 20, 10), 3), (dt.datetime(2025, 1, 5, 10), 1)}


def test_long_integers_stay_exact(spark):
    df = spark.createDataFrame([(1, "12345678901234567"), (2, "9223372036854775807"), (3, "7.0")], "id long, n string")
    got = formats.correct_types(df, "id").df
    assert [r["n"] for r in got.orderBy("id").collect()] == [12345678901234567, 9223372036854775807, 7]


def test_resent_rows_count_in_first_values(spark):
    df = spark.createDataFrame([(i // 2, "x" if i % 4 else None, f"v{i}") for i in range(2000)], "id long, a string, b string")
    sample = formats.first_rows_sample(df, "id", ["a", "b"], 10)
    assert sample.where("id = 0 and b is not null").count() == 2


def test_fields_outside_quotes(spark):
    lines = ['1,2,3,"4,5', ',a,,"b ""c"", d",', ",".join(['"x,y"'] * 10_000), ""]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = [r[0] for r in df.orderBy("i").select(parse_fields(F.col("line"), F.lit("header"))).collect()]
    assert got[0] == ["1", "2", "3", '"4,5'] and got[1] == ["", "a", "", 'b "c", d', ""]
    assert got[2] == ["x,y"] * 10_000 and got[3] == [""]
