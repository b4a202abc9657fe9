"""Incremental fuzzy deduplication, revisions and merged duplicates against plain loops over all pairs."""

import random
from collections import Counter

import pytest

from scrubkit.operators import arrivals, fuzzy
from scrubkit.operators.merging import duplicate_clusters, merge_clusters
from scrubkit.plans.pipeline import PipelineConfig, run_cleaning
from scrubkit.streaming.fuzzy_arrivals import incremental_fuzzy
from tests.test_fuzzy_exact import render, scores_of

FIELDS = ["name", "city", "age"]


def made_up_people(n, seed, first_id=0):
    """Names with typos, padding and nulls, few enough to match often."""
    draw = random.Random(seed)
    names = ["katherine", "catherine", "Katharine ", "jonathan", "jonathon", "johnathan", "margaret", "margret", None, "bo"]
    cities = ["springfield", "springfeild", "sprngfield", " Riverside", "riverside", "riversyde", None]
    return [(first_id + i, draw.choice(names), draw.choice(cities), draw.choice([30, 30, 31, None])) for i in range(n)]


def matches(a, b, t=0.8):
    return scores_of([render(v) for v in a], [render(v) for v in b], t)


def greedy(rows):
    kept = []
    for r in rows:
        if not any(matches(r[1:4], k[1:4]) for k in kept):
            kept.append(r)
    return {r[0] for r in kept}


def test_incremental_deduplication_equals_a_plain_loop(spark, scratch_dir):
    rows = [(*r, r[0] % 7 if r[0] % 7 != 6 else None, (r[0] % 7 * 5) % 7) for r in made_up_people(150, 1)]
    frame = lambda part: spark.createDataFrame(part, "id long, name string, city string, age long, unit long, at long")
    run = lambda part, out, **kw: {r["id"] for r in incremental_fuzzy(spark, frame(part), "unit", ["at"], "id", FIELDS, f"{scratch_dir}/{out}", **kw).collect()}
    order = lambda part: sorted(part, key=lambda r: (r[5], r[0]))
    expected = greedy(order(rows))
    assert 3 < len(expected) < 100
    assert run(rows, "once") == run(rows, "steps", at_once=2) == expected
    early = [r for r in rows if r[5] in (0, 1, 2, 5)]
    assert run(early, "parts") == greedy(order(early))
    assert run(rows, "parts") == expected  # deliveries arrive between recorded ones
    grown = [*rows, (999, "zoe", "springfield", 30, 3, 1)]
    assert run(grown, "parts") == greedy(order(grown))
    assert run([], "none") == set()


def test_long_chains_are_decided_in_order(spark, scratch_dir):
    links = spark.createDataFrame([(i, i + 1) for i in range(9)] + [(20, 21), (20, 22), (21, 22)], "id1 long, id2 long")
    assert {r["id"] for r in arrivals.dropped_by_earlier(links, f"{scratch_dir}/chain").collect()} == {1, 3, 5, 7, 9, 21, 22}


def plain_best(people, other):
    found = [(sum(s) / len(s), p[0]) for p in people if (s := matches(p[1:], other[1:]))]
    return min((i for s, i in found if s > max(found)[0] - 1e-9), default=None)


def test_best_matches_equal_a_scan_of_all_pairs(spark):
    people, others = made_up_people(120, 2), made_up_people(80, 3, 1000)
    schema = "id long, name string, city string, age long"
    got = fuzzy.best_matches(spark.createDataFrame(people, schema), "id", spark.createDataFrame(others, schema).withColumnRenamed("id", "other"), "other", FIELDS)
    assert {r["other"]: r["match_id"] for r in got.collect()} == {o[0]: b for o in others if (b := plain_best(people, o)) is not None}


@pytest.mark.parametrize("seed", [6, 7])
def test_merged_clusters_equal_a_plain_merge(spark, scratch_dir, seed):
    people = made_up_people(60, seed)
    df = spark.createDataFrame(people, "id long, name string, city string, age long")
    group = {p[0]: p[0] for p in people}
    for _ in people:
        for a in people:
            group[a[0]] = min(group[b[0]] for b in people if matches(a[1:], b[1:]))
    usual = [Counter(p[k] for p in people) for k in range(4)]
    expected = []
    for first in sorted(set(group.values())):
        members = [p for p in people if group[p[0]] == first]
        pick = lambda k: min(((-usual[k][p[k]], p[0], p[k]) for p in members if p[k] is not None), default=(None,))[-1]
        expected.append((first, [p[0] for p in members], pick(1), pick(2), pick(3)))
    clusters = duplicate_clusters(df, "id", FIELDS, 0.8, scratch_dir)
    got = merge_clusters(df, clusters, "id", FIELDS).orderBy("id").collect()
    assert [tuple(r) for r in got] == expected and len(expected) < 40


@pytest.mark.parametrize("keep", ["first", "last"])
def test_fuzzy_duplicates_are_counted_and_removed_without_a_table_of_row_pairs(spark, scratch_dir, keep):
    people = spark.createDataFrame(made_up_people(300, 7), "id bigint, name string, city string, age int")
    outcome = {}
    for pair_table in (True, False):
        cfg = PipelineConfig(profiling=False, correction=None, duplicate_detection=False, keep=keep, fuzzy=True, fuzzy_subset=("name", "city"), pair_table=pair_table)
        run = run_cleaning(people, "id", "people", f"{scratch_dir}/{pair_table}", cfg)
        report = spark.read.json(f"{run.out_dir}/people_duplicates.json").first().asDict(recursive=True)
        outcome[pair_table] = (run.pair_count, sorted(r["id"] for r in run.cleaned.collect()), report)
    assert outcome[True] == outcome[False]
    written = spark.read.parquet(f"{scratch_dir}/False/people_fuzzy_classes/members").count()
    assert written <= 300 < outcome[True][0]
