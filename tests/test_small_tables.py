"""Census, campaign and tumor queries on a few rows, with results worked out by hand."""

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from scrubkit.functions.columns import plain_number
from scrubkit.plans import census, census_jobs, census_labels, products
from tests.conftest import data_dir
from tests.test_fuzzy_exact import scores_of

LOWER = "string_normalization (case=lower, punctuation=normalized)"
DATES, NUMERIC, MISSING = "date_standardization (dd/mm/yyyy)", "type_correction (object -> numeric)", "missing_value_standardization"
CENSUS = ("record_id long, source_id long, loaded_at timestamp_ntz, interview_date string, age long, workclass string, fnlwgt long, education string, "
          "education_num long, marital_status string, occupation string, relationship string, race string, sex string, capital_gain string, capital_loss long, "
          "hours_per_week long, native_country string, income string, notes string")


def person(record_id, date="04/03/2025", age=30, workclass="private", fnlwgt=1000, gain="0", country="italy", notes=None):
    return (record_id, 1, dt.datetime(2025, 3, 4), date, age, workclass, fnlwgt, "bachelor", 13, "married", "sales", "spouse", "other", "male", gain, 0, 40, country, "<=50k", notes)


# 2 repeats 1; 3 is 1 with a misspelling; 5 and 6 differ in padding and case alone; 6 and 7 lack a country.
PEOPLE = [person(1), person(2), person(3, workclass="priavte"), person(4, "2025-3-5", None, "-", 2000, "$1,200"), person(5, "pending", 50, "Never-worked", 3000),
          person(6, "pending", 50, " never-worked", 3000, country="?"), person(7, None, 60, "gov", 4000, country=None, notes="ok")]


@pytest.fixture()
def folder(spark, scratch_dir):
    spark.createDataFrame(PEOPLE, CENSUS).write.parquet(f"{scratch_dir}/census_records.parquet")
    return scratch_dir


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_types_and_missing_ranking(spark, folder):
    types = rows(census.profile_types(spark, folder))
    assert len(types) == 20 and types[0] == ("record_id", 1, "bigint", 7) and types[2] == ("loaded_at", 3, "timestamp_ntz", 1) and types[19] == ("notes", 20, "string", 12)
    # true nulls: a date, an age, a country and six notes; markers: workclass "-" and country "?"
    assert rows(census.missing_ranking(spark, folder).orderBy("rank")) == [
        (1, "notes", 6, 85.71, 11, 140), (2, "native_country", 2, 28.57, 11, 140), (3, "interview_date", 1, 14.29, 11, 140), (4, "age", 1, 14.29, 11, 140),
        (5, "workclass", 1, 14.29, 11, 140)]


def test_corrections_and_their_report(spark, folder):
    log = [("all_columns", MISSING, 1), ("workclass", LOWER, 2), ("interview_date", DATES, 6), ("capital_gain", NUMERIC, 1)]
    # a slashed date reads month first, so 04/03 turns into 03/04 in three rows; one other layout and two unreadable values change as well
    assert [r[1:] for r in rows(census_jobs.corrections_summary(spark, folder).orderBy("seq"))] == log
    report = census_jobs.corrections_report(spark, folder).first()
    assert (report["total_corrections"], report["total_cells_affected"]) == (4, 10) and [tuple(c) for c in report["corrections"]] == log


def test_sample_of_changes(spark, folder):
    got = {(r["record_id"], r["column"]): (r["before"], r["after"]) for r in census.before_after_sample(spark, folder, 4).collect()}
    assert {c for _, c in got} == {"interview_date", "workclass", "capital_gain", "native_country"} and len(got) == 16
    assert got[4, "capital_gain"] == ("$1,200", "1200") and got[4, "interview_date"] == ("2025-3-5", "05/03/2025") and got[1, "workclass"] == ("private", "private")


def test_numbers_in_text(spark, folder):
    assert rows(census.coerce_numeric(spark, folder).orderBy("record_id"))[2:4] == [(3, 0.0, True), (4, 1200.0, True)]


def test_repeated_groups(spark, folder):
    assert [(r["record_id"], r["group_size"]) for r in census.duplicate_groups(spark, folder).collect()] == [(1, 2), (2, 2)]


def test_fuzzy_pairs_for_review_and_summary(spark, folder):
    score = (14 + 2 * 6 / 14) / 15
    review = census.review_fuzzy_pairs(spark, folder).collect()
    assert {(r["rank"], r["id1"], r["id2"]) for r in review} == {(1, 1, 3), (2, 2, 3)} and all(r["similarity"] == pytest.approx(score) for r in review)
    best = {r["column"]: (r["left_value"], r["right_value"]) for r in review if r["rank"] == 1}
    assert len(best) == 15 and len(review) == 30 and best["age"] == ("30", "30") and best["workclass"] == ("private", "priavte")
    # one repeat goes first, then the later record of the one pair left
    assert rows(census.duplicates_summary(spark, folder)) == [(7, 1, 1, 2, 1, 5, 28.57)]
    report = census_jobs.duplicates_report(spark, folder).first()
    assert tuple(report)[:6] == (7, 1, 1, 1, 1, 2) and [(p["id1"], p["id2"]) for p in report["first_pairs"]] == [(1, 3)]


def test_whole_cleaning_runs(spark, folder):
    # after correction 5 still has a country where 6 has none
    assert sorted(r["record_id"] for r in census_jobs.clean_census_job(spark, folder).collect()) == [1, 3, 4, 5, 6, 7]
    assert sorted(r["record_id"] for r in census_jobs.fuzzy_clean_census_job(spark, folder).collect()) == [1, 4, 5, 6, 7]
    steps = {(r["step"], r["metric"]): r["value"] for r in census_jobs.cleaning_step_log(spark, folder).collect()}
    assert steps["profiling_before", "rows"] == 7 and steps["profiling_before", "missing_cells"] == 11 and steps["profiling_before", "duplicate_rows"] == 1
    assert steps["format_correction", "cells_affected"] == 10 and steps["duplicate_detection", "rows_after"] == steps["profiling_after", "rows"] == 6
    # of the true nulls, one note goes with the repeat; a marker and two unreadable dates become null
    assert set(rows(census_jobs.missing_comparison(spark, folder))) == {("interview_date", 1, 3), ("age", 1, 1), ("native_country", 1, 2), ("notes", 6, 5)}


def test_numbers_are_written_plainly(spark):
    values = [12345678.5, 1e7, 0.00012, 5.0, -1.5e8, None, 2.25]
    got = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double").orderBy("i").select(plain_number(F.col("v").cast("string")))
    assert [r[0] for r in got.collect()] == ["12345678.5", "10000000.0", "0.00012", "5.0", "-150000000.0", None, "2.25"]


def test_known_misspellings_are_scored(spark, scratch_dir):
    # made-up misspellings
    spark.createDataFrame([("job", "Private", ["priavte", "Priavte", "zzz", None]), ("job", "11th", ["12th", " 11TH "])],
                          "column_name string, value string, variants array<string>").write.parquet(f"{scratch_dir}/typo_variants.parquet")
    got = {r["variant"]: (r["similarity"], r["passed"]) for r in products.typo_similarity(spark, scratch_dir).collect()}
    assert got == {"priavte": (pytest.approx(12 / 14), True), "Priavte": (pytest.approx(12 / 14), True), "zzz": (0.0, False), None: (0.0, False),
                   "12th": (0.0, False), " 11TH ": (1.0, True)}


def test_injected_sets_and_their_evaluation(spark):
    folder = data_dir("sf0.001")
    table = [r.asDict() for r in census.load(spark, folder).orderBy("record_id").collect()]
    firsts = {}
    for r in table:
        firsts.setdefault(tuple(v for k, v in r.items() if k not in census.META), r)
    base = sorted(firsts.values(), key=lambda r: hashlib.md5(f"42:{r['record_id']}".encode()).hexdigest())[:500]
    expected = [(i, r["record_id"], "base") for i, r in enumerate(base)] + [(500 + i, r["record_id"], "exact") for i, r in enumerate(base[:5])]
    assert rows(census_labels.inject_exact_duplicates(spark, folder).orderBy("row_id")) == expected

    known = {(r["column_name"], r["value"].strip().lower()): r["variants"] for r in spark.read.parquet(f"{folder}/typo_variants.parquet").collect()}
    found, truth, exact = {}, set(), 5
    for r in census_labels.inject_typo_duplicates(spark, folder).orderBy("row_id").collect()[505:]:
        old, passes = base[r["row_id"] - 500], True
        changed = [c for c in census.TYPO_COLUMNS if r[c] != old[c]]
        for c in census.TYPO_COLUMNS:
            options = known.get((c, (old[c] or "").strip().lower()))
            assert r[c] in options if options else r[c] == old[c]
        for c in changed:
            passes &= bool(scores_of([r[c].strip().lower()], [old[c].strip().lower()]))
        assert r["record_id"] == old["record_id"] and r["kind"] == ("fuzzy" if changed else "exact")
        exact += not changed
        if changed:
            truth.add((r["row_id"] - 500, r["row_id"]))
            found[r["row_id"] - 500, r["row_id"]] = passes
    assert rows(census_labels.evaluate_exact(spark, folder)) == [(exact, 0, 0, 1.0, 1.0, 1.0)]
    errors = {(r["id1"], r["id2"]): r for r in census_labels.evaluation_errors(spark, folder).collect()}
    assert {p for p, r in errors.items() if r["outcome"] != "false_alarm"} == truth
    assert all((errors[p]["outcome"] == "hit") == ok and errors[p]["record1"] == errors[p]["record2"] for p, ok in found.items())
    hits, alarms = sum(found.values()), sum(r["outcome"] == "false_alarm" for r in errors.values())
    assert rows(census_labels.evaluate_fuzzy(spark, folder))[0][:3] == (hits, alarms, len(truth) - hits)
