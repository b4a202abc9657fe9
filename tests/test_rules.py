"""Edge cases of the cleaning rules on small tables built here."""

import pytest
from pyspark.sql import functions as F

from scrubkit.functions.similarity import lcs_length, lcs_ratio
from scrubkit.functions.text import is_corrector_marker, is_marker_text, numeric_text
from scrubkit.operators import duplicates as dup
from scrubkit.operators import formats as fmt
from scrubkit.operators import fuzzy, profile


def col_values(df, c):
    return [r[c] for r in df.orderBy("id").collect()]


def table(spark, values, name="v", dtype="string"):
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], f"id bigint, `{name}` {dtype}")


def test_profiler_markers_are_exact(spark):
    df = table(spark, ["?", "unknown", " N/A ", "nan", None, "x"])
    r = profile.profile_missing(df).where("column = 'v'").first()
    assert r["missing_count"] == 3 and r["present_count"] == 3 and r["missing_pct"] == 50.0


def test_extra_markers_counted_once(spark):
    df = table(spark, ["x", "y", "z"])
    r = profile.profile_missing(df, ["x", "x"]).where("column = 'v'").first()
    assert r["missing_count"] == 1


def test_corrector_markers_after_strip(spark):
    df = table(spark, ["?", "unknown", " N/A ", "nan", None, "x"])
    res = fmt.standardize_missing(df, "id")
    assert col_values(res.df, "v") == [None, "unknown", None, None, None, "x"]
    assert [tuple(r)[1:] for r in res.log.collect()] == [("all_columns", "missing_value_standardization", 3)]


def test_quartiles_and_skewness(spark):
    df = table(spark, [1, 2, 4, 10], dtype="bigint")
    r = profile.profile_numeric(df, ["v"]).first()
    assert (r["q25"], r["median"], r["q75"]) == (1.75, 3.0, 5.5)
    assert r["skewness"] == pytest.approx(1.4693, abs=1e-4)


def test_constant_column_profiles(spark):
    df = spark.createDataFrame([(1, 1, 2.0), (2, 1, 3.0), (3, 1, 5.0)], "id bigint, a bigint, b double")
    r = profile.profile_numeric(df, ["a"]).first()
    assert r["std"] == 0.0 and r["skewness"] == 0.0
    c = {(x["col_a"], x["col_b"]): x["corr"] for x in profile.profile_correlation(df, ["a", "b"]).collect()}
    assert c[("a", "b")] is None and c[("a", "a")] is None and c[("b", "b")] == 1.0


def test_mode_counts_markers_cardinality_does_not(spark):
    df = table(spark, ["?", "?", "a"])
    r = profile.profile_categorical(df, ["v"]).first()
    assert (r["count"], r["cardinality"], r["mode"]) == (1, 1, "?")


def test_all_null_and_empty_tables(spark):
    df = table(spark, [None, None])
    assert profile.profile_categorical(df, ["v"]).first()["mode"] is None
    empty = spark.createDataFrame([], "id bigint, `a.b` string, n bigint")
    assert profile.profile_dataset(empty).first()["duplicate_pct"] == 0.0
    assert profile.profile_missing(empty).where("column = 'a.b'").first()["missing_pct"] == 0.0
    assert profile.profile_numeric(empty, ["n"]).first()["count"] == 0


@pytest.mark.parametrize("n,expected", [(25, False), (26, True)])
def test_range_threshold_is_strict(spark, n, expected):
    vals = ["30-39"] * n + ["x"] * (50 - n) + ["30-39"] * 10
    r = fmt.classify_columns(table(spark, vals), "id").first()
    assert r["is_range"] is expected


@pytest.mark.parametrize("n,expected", [(15, False), (16, True)])
def test_notation_threshold_is_strict(spark, n, expected):
    vals = ["$5"] * n + ["x"] * (50 - n)
    assert fmt.classify_columns(table(spark, vals), "id").first()["is_notation"] is expected


def test_string_normalization_rules(spark):
    df = spark.createDataFrame(
        [(1, "A.b", "basic.4y", " <=50K", "self-emp"), (2, "c_D", "high.school", ">50K", "11th"), (3, None, None, None, "o'neil")],
        "id bigint, d string, e string, inc string, t string")
    res = fmt.normalize_strings(df, "id")
    rows = res.df.orderBy("id").collect()
    assert [r["d"] for r in rows] == ["a b", "c d", None]
    assert [r["e"] for r in rows] == ["basic.4y", "high.school", None]
    assert [r["inc"] for r in rows] == ["<=50K", ">50K", None]
    titled = fmt.normalize_case(df, ["t"], "title")
    assert col_values(titled, "t") == ["Self-Emp", "11Th", "O'Neil"]


def test_whitespace_covers_unicode_and_separators(spark):
    df = table(spark, ["  a \t\n b\x1c", "   ", None])
    assert col_values(fmt.normalize_whitespace(df), "v") == ["a b", "", None]


def test_date_layouts(spark):
    df = table(spark, ["2021-3-4", "04-03-2021", "03/04/2021", "4-mar-2021", "4.3.2021", "25/03/2021", "31/02/2021", "2021", "pending"])
    res = fmt.standardize_dates(df, "id", ["v"])
    assert col_values(res.df, "v") == ["04/03/2021"] * 5 + ["25/03/2021", None, None, None]


@pytest.mark.parametrize("extra,numeric", [([], False), (["6"], True)])
def test_numeric_needs_more_than_80_percent(spark, extra, numeric):
    df = table(spark, ["$1,200", "3", "4", "5", "x"] + extra)
    res = fmt.correct_types(df, "id")
    assert (dict(res.df.dtypes)["v"] == "bigint") is numeric


def test_zero_one_is_numeric_not_boolean(spark):
    res = fmt.correct_types(table(spark, ["0", "1", "1"]), "id")
    assert dict(res.df.dtypes)["v"] == "bigint"


def test_boolean_conversion_and_raw_distinctness(spark):
    res = fmt.correct_types(table(spark, ["yes", "no", "?"]), "id")
    assert col_values(res.df, "v") == [True, False, None]
    res2 = fmt.correct_types(table(spark, ["Yes", "yes", "no"]), "id")
    assert dict(res2.df.dtypes)["v"] == "string"


def test_keep_rules(spark):
    df = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b")], "id bigint, k string")
    ids = lambda keep: sorted(r["id"] for r in dup.remove_duplicates(df, "id", ["k"], keep).collect())
    assert ids("first") == [1, 3] and ids("last") == [2, 3] and ids("none") == [3]
    with pytest.raises(ValueError):
        dup.remove_duplicates(df, "id", ["k"], "middle")


def test_nulls_are_equal_in_exact_duplicates(spark):
    df = spark.createDataFrame([(1, None, "x"), (2, None, "x"), (3, None, "y")], "id bigint, a string, b string")
    assert [tuple(r) for r in dup.detect_duplicates(df, "id").collect()] == [(2, 1)]


@pytest.mark.parametrize("a,b,score", [
    ("sales", "seles", 0.8), ("male", "female", 0.8), ("single", "singel", 0.8333), ("hs-grad", "hs-gard", 0.8571),
    ("john", "jonh", 0.75), ("11th", "11rh", 0.75),
])
def test_lcs_ratio(a, b, score):
    assert lcs_ratio(a, b) == pytest.approx(score, abs=1e-4)


def test_lcs_length_matches_dynamic_programming():
    import random

    rng = random.Random(7)
    for _ in range(300):
        a = "".join(rng.choice("abc") for _ in range(rng.randint(0, 12)))
        b = "".join(rng.choice("abc") for _ in range(rng.randint(0, 12)))
        dp = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i in range(len(a)):
            for j in range(len(b)):
                dp[i + 1][j + 1] = dp[i][j] + 1 if a[i] == b[j] else max(dp[i][j + 1], dp[i + 1][j])
        assert lcs_length(a, b) == dp[len(a)][len(b)]


def test_digit_runs_veto_and_case_only_differences(spark):
    df = spark.createDataFrame(
        [(1, "basic.9y"), (2, "basic.4y"), (3, "a07"), (4, "a7"), (5, "Sales "), (6, "sales"), (7, None)],
        "id bigint, f string")
    assert fuzzy.fuzzy_pairs(df, "id", ["f"], 0.8).count() == 0


def test_score_pairs_stops_at_first_failure(spark):
    rows = spark.createDataFrame([(1, "sales", "abc", "x"), (2, "seles", "xyz", "x")], "id bigint, a string, b string, c string")
    pairs = spark.createDataFrame([(1, 2)], "left_id bigint, right_id bigint")
    r = fuzzy.score_pairs(pairs, rows, "id", ["a", "b", "c"]).first()
    assert not r["all_pass"] and len(r["field_scores"]) == 2
    assert r["mean_score"] == pytest.approx((0.8 + 0.0) / 2)


def test_remove_fuzzy_is_not_clustering(spark):
    from scrubkit.plans.census import drop_pair_members

    df = spark.createDataFrame([(1,), (2,), (3,)], "record_id bigint")
    chain = spark.createDataFrame([(1, 2, 0.9), (2, 3, 0.9)], "id1 bigint, id2 bigint, similarity double")
    star = spark.createDataFrame([(1, 3, 0.9), (2, 3, 0.9)], "id1 bigint, id2 bigint, similarity double")
    assert [r[0] for r in drop_pair_members(df, chain).collect()] == [1]
    assert sorted(r[0] for r in drop_pair_members(df, star).collect()) == [1, 2]
    with pytest.raises(ValueError):
        drop_pair_members(df, chain, "middle")


def test_dotted_column_names(spark):
    df = spark.createDataFrame([(1, "A_b", "x.y"), (2, "c.d", "z")], "id bigint, `plan.name` string, `a-b` string")
    out = fmt.correct_formats(df, "id").df
    assert out.columns == ["id", "plan.name", "a-b"]
    assert col_values(out, "plan.name") == ["a b", "c d"]
    assert profile.profile_missing(df).count() == 3


def test_types_are_decided_on_distinct_values(spark):
    df = spark.createDataFrame([(i, "$1,000" if i % 10 else "n/a", ("Yes ", "no")[i % 2], None, ("y", "n", "no")[i % 3]) for i in range(100)],
                               "id bigint, amount string, flag string, empty string, mixed string").coalesce(1)
    d = fmt.type_decisions(df, ["amount", "flag", "empty", "mixed"])
    assert d["amount"] == {"numeric": True, "integral": True, "boolean": False, "non_null": 100, "parsed": 90}
    assert (d["flag"]["boolean"], d["mixed"]["boolean"]) == (True, False)
    assert d["empty"] == {"numeric": False, "integral": True, "boolean": False, "non_null": 0, "parsed": 0}


@pytest.mark.parametrize("text, expected", [
    ("$ 1,000 ", "1000"), ("\u00a0+5.", "+5."), (",.5$", ".5"), ("+ 5", None), ("5 5", None), ("$", None), ("1.2.3", None), ("5\n", "5"), ("", None), (None, None),
])
def test_numbers_with_commas_dollars_and_outer_whitespace(spark, text, expected):
    assert table(spark, [text]).select(numeric_text(F.col("v"))).first()[0] == expected


def test_odd_whitespace_is_found_next_to_tidy_texts(spark):
    df = table(spark, ["tidy text", "a  b", "a\tb\n", " NA\u3000", "NAN", "x\n", "\u00e9\u2003t"])
    assert col_values(fmt.correct_formats(df, "id").df, "v") == ["tidy text", "a b", "a b", None, "nan", "x", "\u00e9 t"]


def test_markers_are_found_whatever_they_start_with(spark):
    values = ["?", "NA", " n/a", "nan", "NaN\u3000", "", " ", "\u00a0null\t", "None", "none", "Never", "new", "~", "-", "a", "\u00e9", "\x7f", "\x01", "?x", "0", None]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    found = {r["v"] for r in df.where(is_marker_text(F.col("v"))).collect()}
    assert found == {"?", "NA", "nan", "NaN\u3000", "", " ", "\u00a0null\t", "None"}
    assert found == {r["v"] for r in df.where(is_corrector_marker(F.col("v"))).collect()}
