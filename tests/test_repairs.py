"""Repairs, imputation, removals, staging tables and the match model, against results worked out by hand or with plain Python."""

import hashlib
import os
from collections import Counter

from pyspark.ml import PipelineModel

from scrubkit.operators import duplicates as dup
from scrubkit.operators.imputation import fill_missing, fill_values
from scrubkit.operators.match_model import judge, pair_features
from scrubkit.operators.sampling import sample_keep_duplicates
from scrubkit.operators.spelling import learn_misspellings
from scrubkit.plans import census, census_labels, census_repairs, uploads
from tests.conftest import data_dir


def test_known_misspellings_are_repaired(spark):
    # made-up misspellings
    dictionary = spark.createDataFrame([("job", "Private", ["Priavte", None, "privat"]), ("job", "Sales", ["seles", "both", "PRIVATE"]), ("job", "Crafts", ["both"]),
                                        ("job", " sales", ["Seles "]), ("other", "Clerk", ["clrk"])], "column_name string, value string, variants array<string>")
    values = [" priavte ", "Private", "seles", "both", "clrk", None, "private", "PRIVAT"]
    df = spark.createDataFrame(list(enumerate(values)), "id long, job string")
    got = [r["job"] for r in census_repairs.repair_spellings(df, dictionary, ("job",)).orderBy("id").collect()]
    assert [v.strip().lower() if v else v for v in got] == ["private", "private", "sales", "both", "clrk", None, "private", "private"]
    assert got[0] == "Private" and got[6] == "private"


def test_misspellings_are_learnt_from_counts(spark):
    # made-up spellings and how often they occur
    counts = {"private": 200, " Privae": 4, "privae": 6, "prvate": 15, "prvae": 1, "female": 90, "male": 100, "?": 50, None: 9, "11th": 300, "12th": 2, "11ht": 3}
    df = spark.createDataFrame([(v, "private") for v, n in counts.items() for _ in range(n)], "kind string, other string")
    got = {(r["column_name"], r["variant"]): (r["value"], r["occurrences"]) for r in learn_misspellings(df, ["kind", "other"]).collect()}
    assert got == {("kind", "privae"): ("private", 10), ("kind", "prvate"): ("private", 15), ("kind", "prvae"): ("private", 1)}


def test_samples_keep_all_repeated_rows(spark):
    rows = [(i, "copy" if i % 10 == 0 else f"own {i}") for i in range(200)]
    df = spark.createDataFrame(rows, "id long, v string").repartition(5)
    by_seed = sorted((i for i, v in rows if v != "copy"), key=lambda i: (hashlib.md5(f"42:{i}".encode()).hexdigest(), i))
    for n in (5, 20, 50, 500):
        got = {r["id"]: r["is_member"] for r in sample_keep_duplicates(df, "id", ["v"], n).collect()}
        assert got == {**{i: True for i in range(0, 200, 10)}, **{i: False for i in by_seed[:max(0, n - 20)]}}


def test_missing_cells_get_the_usual_value(spark):
    rows = [(1, 5, "b", None, None), (2, None, "a", 1.5, None), (3, 9, "-", 2.5, None), (4, 7, "b", None, None), (5, 1, "a", None, None), (6, None, None, None, None)]
    df = spark.createDataFrame(rows, "id long, n long, t string, d double, gone string")
    values = fill_values(df, ["n", "t", "d", "gone"])
    assert values == {"n": 5, "t": "a", "d": 1.5, "gone": None}  # the lower of two middle values; of two equally frequent texts the first
    got = {r["id"]: tuple(r)[1:] for r in fill_missing(df, values).collect()}
    assert got[1] == (5, "b", 1.5, None, ["d"]) and got[3] == (9, "a", 2.5, None, ["t"]) and got[6] == (5, "a", 1.5, None, ["n", "t", "d"])


def test_removed_repeats_name_the_row_that_stays(spark):
    df = spark.createDataFrame([(1, "a", None), (2, "a", None), (3, "b", 1), (4, "a", None), (5, "b", 2)], "id long, x string, y long")
    assert {tuple(r) for r in dup.removed_repeats(df, "id").collect()} == {(2, 1), (4, 1)}
    assert {tuple(r) for r in dup.removed_repeats(df, "id", keep="last").collect()} == {(1, 4), (2, 4)}


def test_removed_repeats_are_equal_in_every_column(spark):
    # rows that look alike when their columns are strung together
    rows = [(1, "ab", "c", 0.0), (2, "a", "bc", 0.0), (3, None, "abc", 0.0), (4, "abc", None, 0.0), (5, "1:a", "", None), (6, "1:a", None, None), (7, "ab", "c", -0.0),
            (8, "-", "-", float("nan")), (9, None, None, float("nan")), (10, None, None, float("nan"))]
    df = spark.createDataFrame(rows, "id long, x string, y string, z double")
    assert {tuple(r) for r in dup.removed_repeats(df, "id").collect()} == {(7, 1), (10, 9)}
    nested = df.selectExpr("id", "array(x, y) AS xy", "z")
    assert {tuple(r) for r in dup.removed_repeats(nested, "id").collect()} == {(7, 1), (10, 9)}


def test_long_texts_are_not_joined_to_find_repeats(spark):
    df = spark.createDataFrame([(1, "a long text", 1), (2, "a long text", 1)], "id long, notes string, n long")
    plan = dup.removed_repeats(df, "id")._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line]
    assert joins and not any("notes" in line for line in joins) and "sha2" in plan


def test_removed_and_remaining_records_are_all_records(spark, scratch_dir):
    folder = data_dir("odd")
    removed = census_repairs.removed_records_job(spark, folder, scratch_dir).collect()
    remaining = spark.read.option("header", True).option("quote", '"').option("escape", '"').option("multiLine", True).csv(f"{scratch_dir}/census_remaining.csv")
    ids = [r[0] for r in removed] + [int(r[0]) for r in remaining.select("record_id").collect()]
    assert Counter(ids) == Counter(r[0] for r in census.load(spark, folder).select("record_id").collect())
    assert all(r["matched_id"] > r["record_id"] and (r["similarity"] == 1) == (r["reason"] == "exact") for r in removed)
    log = {r["operation"]: r for r in spark.read.json(f"{scratch_dir}/removal_log.json").collect()}
    assert log["removal"]["duplicates_removed"] == sum(r["reason"] == "exact" for r in removed) > 0
    assert log["fuzzy_removal"]["remaining_rows"] == remaining.count() and log["fuzzy_removal"]["original_rows"] == log["removal"]["remaining_rows"]


def test_revisions_are_corrected_once_by_stored_rules(spark, scratch_dir):
    folder = data_dir("sf0.001")
    run = lambda: sorted(map(tuple, census_repairs.stream_correct_revisions(spark, folder, scratch_dir).collect()))
    first = run()
    assert len(first) == spark.read.parquet(f"{folder}/census_revisions.parquet").count() and run() == first  # a restart adds nothing
    rules = census_repairs.stored_decisions(spark, spark.range(0), f"{scratch_dir}/decisions")  # stored ones are not fitted again
    assert rules["date_columns"] == ["interview_date"] and rules["types"]["capital_gain"]["numeric"]


def test_campaign_fields_follow_their_own_header(spark, scratch_dir):
    # made-up upload lines; the second file has other columns in another order
    spark.createDataFrame([(1, "semicolon", "campaign"), (2, "semicolon", "campaign"), (3, "header", "campaign"), (4, "header", "tumor")],
                          "file_id long, layout string, dataset string").write.parquet(f"{scratch_dir}/upload_files.parquet")
    spark.createDataFrame([
        (1, 1, "age;job;euribor3m"), (1, 2, '41;"admin.";1.5'), (1, 3, "4x;unknown;NA"), (1, 4, "1;2"), (1, 3, "4x;unknown;NA"),
        (2, 1, '"y";"age";"extra"'), (2, 2, '"no";3.5;"x"'), (2, 3, '"no";7;"x"'), (3, 1, "age"), (3, 2, "5"), (4, 1, "size,age"), (4, 2, "3,5"),
    ], "file_id long, line_no long, line string").write.parquet(f"{scratch_dir}/upload_lines.parquet")
    got = uploads.load_campaign_uploads(spark, scratch_dir, f"{scratch_dir}/out").select("file_id", "line_no", "age", "job", "euribor3m", "y").collect()
    assert {tuple(r) for r in got} == {(1, 2, 41, "admin.", 1.5, None), (1, 3, None, "unknown", None, None), (2, 2, None, None, None, "no"), (2, 3, 7, None, None, "no")}

    assert uploads.quarantine_bad_lines(spark, scratch_dir, f"{scratch_dir}/bad").count() == spark.read.parquet(f"{scratch_dir}/bad/quarantine").count() == 1
    for _ in range(2):
        assert uploads.ingest_uploads_job(spark, scratch_dir, f"{scratch_dir}/stage").count() == 6
    table = spark.read.parquet(f"{scratch_dir}/stage/tables/campaign")
    assert {tuple(r) for r in table.select("file_id", "line_no", "age", "extra").collect()} == {(1, 2, "41", None), (1, 3, "4x", None), (2, 2, "3.5", "x"), (2, 3, "7", "x"), (3, 2, "5", None)}
    assert [tuple(r) for r in spark.read.parquet(f"{scratch_dir}/stage/tables/tumor").select("size", "age").collect()] == [("3", "5")]


def test_uploads_are_stored_by_load_not_by_file(spark, scratch_dir):
    # made-up upload lines
    def deliver(files):
        spark.createDataFrame([(i, "census", "header") for i in files], "file_id long, dataset string, layout string").write.mode("overwrite").parquet(f"{scratch_dir}/upload_files.parquet")
        lines = [(i, n, text) for i in files for n, text in enumerate(["age,sex", f"{i},m", "1"], 1)]
        spark.createDataFrame(lines, "file_id long, line_no long, line string").write.mode("overwrite").parquet(f"{scratch_dir}/upload_lines.parquet")
        return sorted(r["fields"][0] for r in uploads.ingest_uploads_job(spark, scratch_dir, f"{scratch_dir}/stage").collect())

    assert deliver(range(10, 40)) == [str(i) for i in range(10, 40)]
    assert deliver(range(10, 42)) == [str(i) for i in range(10, 42)]
    for table in ("tables/census", "quarantine", "staging"):
        assert len([d for d in os.listdir(f"{scratch_dir}/stage/{table}") if "=" in d]) == 2
    assert spark.read.parquet(f"{scratch_dir}/stage/quarantine").count() == 32


def test_match_model_judges_held_out_pairs(spark, scratch_dir):
    folder = data_dir("sf0.01")
    got = census_labels.learn_match_model(spark, folder, scratch_dir).collect()
    count = Counter((r["label"], r["predicted"]) for r in got)
    assert len(got) >= 50 and all((r["id1"] + r["id2"]) % 5 == 0 and 0 <= r["probability"] <= 1 for r in got)
    assert 2 * count[True, True] / (2 * count[True, True] + count[True, False] + count[False, True]) >= 0.85
    features = pair_features(spark.createDataFrame([(r["id2"], r["id1"]) for r in got[:20]], "id1 long, id2 long"), census.load(spark, folder), census.ID, census.FIELDS)
    again = {r["id2"] + r["id1"]: r["probability"] for r in judge(PipelineModel.load(f"{scratch_dir}/model"), features).collect()}
    assert all(abs(again[r["id1"] + r["id2"]] - r["probability"]) < 1e-9 for r in got[:20])


def test_step_rows_are_logged(spark, scratch_dir):
    out = f"{scratch_dir}/clean"
    census_repairs.repair_typos_job(spark, data_dir("sf0.001"), out)
    steps = {r["step"]: (r["rows_before"], r["rows_after"]) for r in spark.read.json(f"{out}/census_step_rows.json").collect()}
    assert steps["format_correction"][0] == steps["format_correction"][1] == steps["exact_duplicates"][0] > steps["exact_duplicates"][1]
    assert {r["column"] for r in spark.read.json(f"{out}/typo_repairs.json").collect()} <= set(census.TYPO_COLUMNS)
