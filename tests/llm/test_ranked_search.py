"""Ranked search against a plain scan of all documents."""

import math
import random
import re
from collections import Counter

from scrubkit.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, n long, query string"


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain_search(docs, queries, k):
    bags = [(i, Counter(terms(t))) for i, t in docs]
    bags = [(i, b) for i, b in bags if b]
    n, total = len(bags), sum(b.total() for _, b in bags)
    holders = Counter(w for _, b in bags for w in b)
    found = []
    for item, text in set(queries):
        scored = []
        for i, bag in bags:
            m = 100 - 50 + (50 * bag.total() * n) // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[w] + 1))) * ((10**9 * bag[w]) // (1000 * bag[w] + 20 * m))
                        for w in set(terms(text)) if w in bag)
            if score > 0:
                scored.append((-score, i is None, i or 0))
        found += [(item, rank, None if null else i, -score) for rank, (score, null, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(found, key=str)


def made_up_docs(n, seed=3):
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 4))) for _ in range(300)]
    prose = lambda size: " ".join(draw.choices(words, weights=[1 / (i + 1) for i in range(300)], k=size))
    texts = [prose(draw.randint(1, 150)) for _ in range(n)]
    texts += [texts[0]] * 70 + [None, "", " .,;", "THE A1 a1\x00É", prose(30_000)]
    rows = [(i * 3 % 1009, t) for i, t in enumerate(texts)] + [(None, texts[1]), (5, texts[2]), (5, texts[2])]
    queries = [(1, texts[0]), (2, prose(20)), (3, "never seen"), (4, None), (5, ""), (6, "A1, the é É"), (7, texts[1]), (7, texts[1]), (8, prose(200))]
    return rows, queries


def compare(spark, rows, queries, k):
    docs = spark.createDataFrame([(i, t, 1, "own") for i, t in rows], SCHEMA)
    asked = spark.createDataFrame([(i, t, None, 0) for i, t in queries], "item_id long, text string, score string, rank int")
    got = ranked_search.search(docs.repartition(5), asked, k=k)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == plain_search(rows, queries, k)


def test_search_equals_a_plain_scan(spark):
    compare(spark, *made_up_docs(900), k=50)


def test_search_in_many_buckets_and_portions(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "BUCKET", 16)
    monkeypatch.setattr(ranked_search, "PORTION_BYTES", 600)
    compare(spark, *made_up_docs(300, seed=4), k=7)


def test_search_in_empty_tables(spark):
    docs, queries = made_up_docs(5)
    compare(spark, [], queries, k=3)
    compare(spark, docs, [], k=3)
