"""Connected components against a union-find, and MinHash candidates against exact Jaccard."""

import random

from scrubkit.operators.clusters import connected_components
from scrubkit.operators.sketches import minhash_candidates


def test_components_of_long_chains_and_stars(spark, scratch_dir):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, 105), (101, 105), (102, 105), (200, 201)]
    df = spark.createDataFrame(edges, "id1 bigint, id2 bigint")
    got = {r["node"]: r["component"] for r in connected_components(df, scratch_dir).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    assert got == {n: find(n) for n in parent}


def test_minhash_finds_near_copies(spark):
    rng = random.Random(3)
    vocab = [f"w{i}" for i in range(500)]
    texts = []
    # made-up documents: 20 originals, each with an edited copy (two words changed)
    for i in range(20):
        words = [rng.choice(vocab) for _ in range(300)]
        texts.append((2 * i, " ".join(words)))
        edited = list(words)
        edited[10] = "changed"
        edited[200] = "edited"
        texts.append((2 * i + 1, " ".join(edited)))
    df = spark.createDataFrame(texts, "id bigint, notes string")
    got = {(r.id1, r.id2) for r in minhash_candidates(df, "id", "notes").collect()}
    expected = {(2 * i, 2 * i + 1) for i in range(20)}
    assert len(got & expected) >= 19
    assert len(got - expected) == 0
