"""License scan against plain loops over all phrases, and over all blocks of words and notices."""

import math
import random
import re

from scrubkit.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, labels int, row string, hits string"


def words(text):
    return WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain_phrases(text):
    w = words(text)
    return [(i, name) for i in range(len(w)) for name, p in licenses.PHRASES.items() if w[i:i + len(p.split())] == p.split()]


def plain_notices(text, notices, share):
    """Best containment per label over all blocks that start at a multiple of the notice's length, rounded up to a power of two."""
    w, best = words(text), {}
    for label, notice in notices:
        own = set(words(notice))
        step = 1
        while step < len(words(notice)):
            step *= 2
        for start in range(0, len(w), step):
            held = len(own & set(w[start:start + 2 * step]))
            if held >= math.ceil(share * len(own) - 1e-9):
                best[label] = max(best.get(label, 0), held / len(own))
    return best


def made_up_texts():
    draw = random.Random(6)
    common = ["the", "of", "license", "under", "a", "é", "to", "is", "software"]
    prose = lambda n: [draw.choice([*common, *(f"w{k}" for k in range(30))]) for _ in range(n)]
    texts = [" ".join(prose(draw.randint(0, 60))) for _ in range(30)]
    for _, notice in licenses.NOTICES * 4:
        edited = words(notice)
        for _ in range(draw.randint(0, 3)):
            edited[draw.randrange(len(edited))] = draw.choice(common)
        texts.append(" ".join(prose(draw.randint(0, 40)) + edited + prose(draw.randint(0, 40))))
    texts += [None, "", "\n.,", "CC-BY; cc\nby All rights\treserved. GNU General Public License cc", "x" * 50_000, " ".join(prose(20_000)), "Mit der Lizenz",
              "under the mit license " * 3000]
    return texts


def test_scan_equals_plain_loops(spark):
    texts = made_up_texts()
    rows = [(i if i % 9 else None, t, 1, "own", None) for i, t in enumerate(texts)] + [(3, texts[3], 1, "own", None)]
    got = licenses.scan(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    expected = []
    for i, text, *_ in rows:
        phrases, notices = plain_phrases(text), plain_notices(text, licenses.NOTICES, 0.9)
        labels = sorted({n for _, n in phrases} | notices.keys())
        expected.append((i, len(words(text)), phrases, labels, 1.0 if phrases else max(notices.values(), default=0.0)))
    assert sorted(((r.doc_id, r.n_words, [tuple(p) for p in r.places], r.labels, r.score) for r in got), key=str) == sorted(expected, key=str)
    assert sum(bool(e[3]) for e in expected) > 30


def test_scan_with_other_notices(spark):
    notices = [("own", "a b c d e f g h i j"), ("own", "a a a a b"), ("none", " .")]
    draw = random.Random(7)
    texts = [" ".join(draw.choices("abcdefghijklmnop", k=draw.randint(1, 40))) for _ in range(300)]
    got = licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), notices=notices, share=0.7).collect()
    assert {r.doc_id: r.score for r in got} == {i: plain_notices(t, notices[:2], 0.7).get("own", 0.0) for i, t in enumerate(texts)}


def test_scan_of_an_empty_table(spark):
    assert licenses.scan(spark.createDataFrame([], SCHEMA)).count() == 0
    assert licenses.scan(spark.createDataFrame([(1, "cc by")], "doc_id long, text string"), notices=[]).first().labels == ["cc-by"]
