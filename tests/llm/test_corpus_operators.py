"""Corpus operators against plain versions, on small tables that hold null, empty, repeated and very long texts."""

import math
import os
import random
import re
import zlib
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from scrubkit.llm import (decontamination, language_model, lengths, mixing, near_copies, personal_data, quality, sharding,
                          token_files, toxicity)
from scrubkit.llm.tokens import Encoder, tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, slot string"


def make_rows():
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(400)]
    prose = lambda n: " ".join(draw.choices(vocabulary, k=n))
    texts = [prose(draw.randint(60, 120)) for _ in range(40)]
    texts += [None, None, "", " \n\t", "one", "Two words", texts[0], texts[0], texts[1].upper(), prose(20_000), "x" * 50_000, "a b c d " * 30]
    ids = [*range(len(texts) - 2), 3, None]
    return [(i, t, None if k % 7 == 0 else "en", None if k % 5 == 0 else f"s{k % 3}", None, "own", "own") for k, (i, t) in enumerate(zip(ids, texts))]


ROWS = make_rows()
ITEM = " ".join(ROWS[5][1].split()[10:40])


@pytest.fixture()
def folder(spark, scratch_dir):
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None), (3, ""), (4, "never seen words in this order at all")], "item_id long, text string").write.parquet(
        f"{scratch_dir}/benchmark.parquet")
    spark.createDataFrame([(i, i % 2, None) for i in range(40)], "doc_id long, toxic int, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    return scratch_dir


@pytest.fixture()
def empty_folder(spark, scratch_dir):
    for name, schema in (("documents", SCHEMA), ("benchmark", "item_id long, text string"), ("labels", "doc_id long, toxic int")):
        spark.createDataFrame([], schema).write.parquet(f"{scratch_dir}/{name}.parquet")
    return scratch_dir


def test_empty_tables(spark, empty_folder):
    for query in (toxicity.score_documents, language_model.score_documents, token_files.tokenize_documents, lengths.document_lengths,
                  personal_data.find_in_documents, quality.judge_documents, sharding.shard_documents, near_copies.group_documents,
                  mixing.interleave_documents, decontamination.find_in_documents, corpus_pipeline.run):
        assert query(spark, empty_folder).count() == 0, query


def test_quality_measures(spark, folder):
    def plain(text):
        w = WORD.findall(text or "")
        runs = Counter(zip(w, w[1:], w[2:]))
        repeated = {i + k for i in range(len(w) - 2) if runs[tuple(w[i:i + 3])] > 1 for k in range(3)}
        return len(w), sum(map(len, w)), len(repeated)

    got = quality.judge_documents(spark, folder).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_repeat_words) for r in got) == Counter((r[0], *plain(r[1])) for r in ROWS)
    assert all(r.kept != r.base_failed for r in got)


def test_bad_hosts_go_and_small_ones_stay(spark):
    good, junk = " ".join(f"word{i}" for i in range(60)), "# $ " * 20 + " ".join(f"w{i}" for i in range(60))
    failing = {"fine": (3, 200), "bad": (85, 100), "small": (2, 2), "even": (50, 100), None: (90, 100)}
    rows = [(i, h, junk if i < bad else good) for h, (bad, n) in failing.items() for i in range(n)]
    docs = spark.createDataFrame(rows + [(i, f"host {i % 40}", good) for i in range(800)], "doc_id long, source string, text string")
    kept = Counter(r.source for r in quality.keep_good(docs).collect())
    assert {h: kept[h] for h in failing} == {"fine": 200, "bad": 0, "small": 2, "even": 100, None: 0}


def test_shards_are_even_and_gapless(spark, folder):
    got = sharding.shard_documents(spark, folder, shards=7).collect()
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(7)}
    assert all(v == list(range(len(v))) for v in slots.values()) and {len(v) for v in slots.values()} <= {len(ROWS) // 7, len(ROWS) // 7 + 1}
    for n in (1, 2, 3, 10, 257):
        assert sorted(r[0] for r in spark.range(n).select(sharding.permuted(F.col("id"), n, 3)).collect()) == list(range(n))


def test_near_copies_match_all_pairs(spark, folder):
    prints = {i: near_copies.fingerprint(r[1], 3) for i, r in enumerate(ROWS)}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2)
    ids = lambda g: [ROWS[i][0] for i in group if group[i] == g and ROWS[i][0] is not None]
    expected = Counter((ROWS[i][0], f"{prints[i]:016x}", min(ids(group[i]), default=None)) for i in prints)
    assert Counter(map(tuple, near_copies.group_documents(spark, folder).collect())) == expected
    assert near_copies.keep_one_copy(spark.createDataFrame(ROWS, SCHEMA)).count() == len(set(group.values()))


def test_near_copies_count_the_sign_bit():
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    for value in (0, 0x0123456789ABCDEF, 0xFEDCBA9876543210):
        for change in {1 << a | 1 << b for a in range(64) for b in range(64)}:
            pair = [signed(value), signed(value ^ change)]
            assert near_copies.links_in_file(pair, 2) == [(min(pair), x) for x in pair if x != min(pair)]
    draw = random.Random(3)
    values = [signed(draw.getrandbits(64)) for _ in range(300)]
    tree = near_copies.BkTree()
    for value in values:
        tree.add(value)
    for value in values[:30]:
        near = {x for x in values if sum((x >> k ^ value >> k) & 1 for k in range(64)) <= 26}
        assert set(tree.within(value, 26)) == near


def test_token_files_round_trip(spark, folder):
    plain = Tokenizer.from_file(tokenizer_file())
    ids = {i: [*plain.encode(r[1] or "", add_special_tokens=False).ids, 0] for i, r in enumerate(ROWS)}
    got = token_files.tokenize_documents(spark, folder).collect()
    assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == Counter(
        (ROWS[i][0], len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for i, x in ids.items())
    at = 0
    for r in sorted(got, key=lambda r: r.start):
        assert r.start == at
        at += r.n_tokens
    files = token_files.write_token_files(spark.createDataFrame(ROWS, SCHEMA), f"{folder}/tokens", [F.col("doc_id")], tokenizer_file())
    found = {k: v.tolist() for f in files.collect() for k, v in token_files.read_tokens(f["path"], {7, 20}).items()}
    assert found == {7: ids[7], 20: ids[20]}
    path = files.first()["path"]
    with open(path.removeprefix("file:"), "r+b") as f:  # damage the first frame on purpose
        f.seek(12)
        f.write(b"\xff\xff\xff")
    with pytest.raises(Exception):
        token_files.read_tokens(path, {r[0] for r in ROWS})


def test_added_tokens_are_encoded_as_such():
    plain = Tokenizer.from_file(tokenizer_file())
    texts = ["one  <|endoftext|> two", "<|endoftext|><|endoftext|>", "a\n\n<|endoftext|>\n b", "<|endoftext", None, " and  so on "]
    encoded = Encoder.of(tokenizer_file()).encode(texts)
    assert [np.frombuffer(e, Encoder.of(tokenizer_file()).dtype).tolist() for e in encoded] == [plain.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_short_items_remove_nothing(spark):
    docs = spark.createDataFrame([(1, "yes we can do it now and here"), (2, None)], "doc_id long, text string")
    items = lambda *texts: spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    assert decontamination.remove_contaminated(docs, items("Yes", "we can")).count() == 2
    assert decontamination.remove_contaminated(docs, items("we can do it now")).count() == 1


def test_length_table(spark, folder):
    table = lengths.document_lengths(spark, folder)
    plain = Tokenizer.from_file(tokenizer_file())
    n = np.array([len(plain.encode(r[1] or "", add_special_tokens=False).ids) for r in ROWS])
    assert {(r.n_tokens, r.documents_from, r.truncated_total) for r in table.collect()} == {
        (int(x), int((n >= x).sum()), int(np.minimum(n, x).sum())) for x in n}
    assert lengths.truncated_totals(table, [0, 100, 10**6]) == {x: int(np.minimum(n, x).sum()) for x in (0, 100, 10**6)}
    assert lengths.quantiles(table, [0.5])[0.5] == sorted(n)[(len(n) + 1) // 2 - 1]


def test_language_model_base_and_gain(spark, folder):
    learnt = Counter()
    tokens = lambda t: [*WORD.findall((t or "").lower()), None]
    held = lambda i: zlib.crc32(str(i if i is not None else "").encode()) % 5 == 1
    for r in ROWS:
        if not held(r[0]):
            learnt.update(tokens(r[1]))
    n, v = sum(learnt.values()), len(learnt)
    base = Counter((r[0], len(tokens(r[1])), round(sum(math.log10((learnt[w] + 0.5) / (n + 0.5 * (v + 1))) for w in tokens(r[1])), 5)) for r in ROWS)
    got = language_model.score_documents(spark, folder).collect()
    assert Counter((r.doc_id, r.n_tokens, round(r.base_score, 5)) for r in got) == base
    assert all(r.score < 0 and math.isfinite(r.score) for r in got)


def test_counts_of_all_words_enter_the_score(spark):
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdefghijklmnop", k=12)) for _ in range(300)]
    docs = spark.createDataFrame([(i, " ".join(draw.choices(words, weights=range(1, 301), k=200))) for i in range(60)], "doc_id long, text string")
    scores = lambda **sizes: {r.doc_id: (r.score, r.base_score) for r in language_model.score(docs, F.col("doc_id") >= 10, **sizes).collect()}
    looked_up, joined = scores(codes=20), scores(codes=20, lookups=60)  # most words have no short path
    for i in range(60):
        assert joined[i] == pytest.approx(looked_up[i], rel=1e-6)
        assert joined[i][0] > 1.03 * joined[i][1]


def test_long_texts_are_spelled_in_blocks():
    """Blocks that cut through words give the same decisions, and hashes, as one block for all."""
    w = language_model.split_words(pa.array(["ab c " * 9 + "x" * 50 + " end", "\u00e9t\u00e9", None]))
    assert (w.hashes(7) == w.hashes()).all() and len(set(w.hashes().tolist())) == 5
    mixer = language_model.Mixer(4, 10)
    decisions = lambda block: Counter((o, tuple(s), b) for part in language_model.spelling(mixer, w.data, w.start, w.length, block)
                                      for o, s, b in zip(part[0].tolist(), part[1].tolist(), part[2].tolist()))
    assert decisions(7) == decisions(1 << 17) and decisions(7).total() == 8 * int((w.length + 1).sum())


def test_speller_learns_from_every_word(spark):
    """The words that tell are spread over many tasks, behind many copies of one word."""
    words = [(b"zzzzzzzz", 1)] * 600 + [(f"ab{i:03d}ba".encode(), 5) for i in range(300)]
    speller = language_model.train_speller(spark.createDataFrame(words, "word binary, times long").repartition(7), 12)

    def log2(word):
        w = language_model.split_words(pa.array([word]))
        return sum(speller.log2(s, b).sum() for _, s, b in language_model.spelling(speller, w.data, w.start, w.length))

    assert log2("ab517ba") > log2("qw517wq") + 15 and log2("zzzzzzzz") > log2("yyyyyyyy") + 15


def test_adaptation_to_a_text_matches_a_token_by_token_sum():
    """Texts with repeats, without any, without words, and null; one word so unlikely that its probability is no float."""
    texts = ["a b a a c b", "x y z", "", None, "rare rare " + "b " * 40]
    t = language_model.Tokens.of(pa.array(texts))
    log2 = np.where(t.hashes == language_model.Tokens.of(pa.array(["rare"])).hashes[0], -3000.0, -4.0 - np.arange(len(t.hashes)) % 3)
    trusts = (64, 4)
    got = language_model.text_log2(log2, t, trusts)
    for i, (first, last) in enumerate(zip(t.first, t.first[1:])):
        runs = [(Fraction(1, 2), math.prod(Fraction(2) ** int(x) for x in log2[first:last]))]
        for k in trusts:
            p = Fraction(1)
            for j in range(first, last):
                p *= (k * Fraction(2) ** int(log2[j]) + int((t.hashes[first:j] == t.hashes[j]).sum())) / (k + int(j - first))
            runs.append((Fraction(1, 4), p))
        total = sum(w * p for w, p in runs)
        shift = total.denominator.bit_length() - total.numerator.bit_length()
        assert got[i] == pytest.approx(math.log2(total * 2 ** shift) - shift, abs=1e-6)


def test_toxicity_learns_a_marked_word():
    # made-up texts; the word "blorp" alone marks label 1
    draw = np.random.default_rng(0)
    words = [f"w{i}" for i in range(300)]
    y = (draw.random(900) < 0.2).astype(np.float32)
    texts = [" ".join([*draw.choice(words, 40), *(["blorp"] if label else []), *draw.choice(words, 10)]) for label in y]
    model = toxicity.TextCnn(buckets=1 << 14)
    ids, first = toxicity.word_ids(pa.array(texts), model.buckets)
    parts = [ids[a:b] for a, b in zip(first, first[1:])]
    model.train(parts[:500], y[:500])
    model.calibrate(parts[500:700], y[500:700])
    tail, bounds = toxicity.word_ids(pa.array([*texts[700:], None, ""]), model.buckets)
    scores = model.scores(tail, bounds)
    assert ((scores[:-2] >= 0.5) == (y[700:] == 1)).mean() > 0.97 and (scores[-2:] < 0.5).all()


def test_exact_personal_data():
    # made-up contact data
    text = "é write a.b@mail.example.com or +1 (546) 555-9275, 10.0.0.255 not 1.2.3.256; 4111 1111 1111 1111"
    assert [(k, text[a:b]) for a, k, b in personal_data.exact_spans(text)] == [
        ("email", "a.b@mail.example.com"), ("phone", "+1 (546) 555-9275"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111")]


def test_personal_data_is_told_from_what_looks_like_it(spark):
    """Labelers, estimation and classifier together, on made-up contacts, keys and numbers planted among plain words."""
    draw = random.Random(9)
    digits = lambda n: "".join(draw.choices("0123456789", k=n))
    hexes = lambda n: "".join(draw.choices("0123456789abcdef", k=n))
    prose = lambda: " ".join(draw.choices(["river", "stone", "walks", "over", "the", "high-performance", "old"], k=12))
    real = [lambda: f"write to anna{digits(3)}@mail.example.com", lambda: f"call +1 212 555 {digits(4)}", lambda: f"contact bob{digits(2)} at mail dot example dot com",
            lambda: f'token = "{hexes(40)}"', lambda: f"secret key: ghp_{hexes(36)}", lambda: f"host 10.0.{draw.randint(0, 255)}.7", lambda: f"phone (212) 555-{digits(4)}"]
    fake = [lambda: f"number 7{digits(15)}9", lambda: "built with release-candidate-build-2 today", lambda: f"item {digits(3)}", lambda: "photosynthesis-and-respiration-chapter-4"]
    luhn = lambda n: personal_data._luhn(n)
    rows = []
    for i in range(1400):
        planted = (real if i % 2 else fake)[i // 2 % (7 if i % 2 else 4)]()
        number = planted.split()[1] if planted.startswith("number") else ""
        rows.append((i, f"{prose()} {planted} {prose()}", bool(i % 2) or bool(number) and luhn(number)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, real boolean")
    found = {r.doc_id: len(r.spans) for r in personal_data.find(docs).collect()}
    hits = Counter((real, found[i] > 0) for i, _, real in rows)
    assert hits[True, True] >= 0.9 * (hits[True, True] + hits[True, False]) and hits[False, True] <= 0.05 * (hits[False, True] + hits[False, False])


def flow(blocks, weights):
    """After each slot, the blocks that every source should have had: exact sharing by weight among the sources not used up."""
    had, goal = [Fraction(0)] * len(blocks), []
    for _ in range(sum(blocks)):
        left = Fraction(1)
        while left:
            active = [i for i, b in enumerate(blocks) if had[i] < b]
            total = sum(weights[i] for i in active)
            step = min(left, min((blocks[i] - had[i]) * total / weights[i] for i in active))
            for i in active:
                had[i] += step * weights[i] / total
            left -= step
        goal.append(list(had))
    return goal


@pytest.mark.parametrize("blocks,weights", [([300, 20, 100], [5, 3, 1]), ([400] + [7] * 19, [50] + [1] * 19), ([1, 1, 1], [1, 9, 2]), ([50], [3])])
def test_no_source_is_ever_a_block_off(blocks, weights):
    slots = mixing.schedule(blocks, weights)
    assert sorted(np.concatenate(slots)) == list(range(sum(blocks)))
    for t, goal in enumerate(flow(blocks, list(map(Fraction, weights))), 1):
        assert all(abs((at < t).sum() - g) < 1 for at, g in zip(slots, goal))


def test_thousands_of_sources_keep_their_weights():
    draw = np.random.default_rng(2)
    weights = np.concatenate([[1000.0], draw.integers(1, 5, 4999)])
    blocks = (3 * weights).astype(int)  # all are used up at the same time
    share, n = weights / weights.sum(), blocks.sum()
    for at, p in zip(mixing.schedule(blocks, weights), share):
        had = np.arange(1, len(at) + 1)
        assert (had - p * (at + 1) < 1).all() and (p * at - (had - 1) < 1).all() and at[-1] < n


def test_mix_keeps_every_row(spark, folder):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    assert Counter(map(tuple, mixing.in_mixed_order(docs).collect())) == Counter(ROWS)
    clashing = docs.withColumns({c: F.lit("own") for c in ("name", "number", "blocks", "slots", "bytes", "weight", "_source", "_own_0", "source_block")})
    for size in (1, 1000, 1 << 18):
        got = mixing.interleave(clashing, block_bytes=size, most_blocks=50)
        assert got.count() == len(ROWS) and got.where("slot is null or source_block is null or number <> 'own'").count() == 0
    assert mixing.in_mixed_order(clashing).columns == clashing.columns


def test_mix_follows_the_weights_of_all_sources(spark):
    docs = spark.range(8000).select(F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.col("id") % 4).alias("source"), F.lit("x" * 99).alias("text"))
    weights = {"s0": 10, "s1": 8, "s2": 3, "s3": 1}
    rows = mixing.interleave(docs, weights=weights, block_bytes=1000).collect()
    assert len(rows) == 8000
    end = max(r.slot for r in rows if r.source == "s0")  # until then no source is used up
    for source, weight in weights.items():
        assert sum(r.source == source and r.slot <= end for r in rows) == pytest.approx(200 * weight, rel=0.15)


def test_benchmark_passages(spark, folder):
    got = decontamination.find_in_documents(spark, folder).collect()
    holds = {r[0] for r in ROWS if f" {ITEM} " in f" {' '.join((r[1] or '').lower().split())} "}
    assert {r.doc_id for r in got} == holds == {5} and got[0].item_id == 1 and got[0].similarity == 1.0


def test_benchmark_passages_at_the_edges_of_a_document(spark):
    item = [f"w{i}" for i in range(50)]
    junk = [f"j{i}" for i in range(70)]
    texts = {"opens inside": item[2:] + junk, "ends inside": junk + item[:-2], "shorter": item[1:-1], "halves swapped": junk + item[25:] + item[:25] + junk,
             "twice": item + item, "unlike": junk + item[:40] + junk}
    got = decontamination.find_passages(spark.createDataFrame(list(texts.items()), "doc_id string, words array<string>").select(
        "doc_id", F.array_join("words", " ").alias("text")), spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()
    starts = {(r.doc_id, r.start, r.n_words, round(r.similarity, 3)) for r in got}
    assert starts >= {("opens inside", 0, 50, 0.917), ("ends inside", 68, 50, 0.917), ("shorter", 0, 48, 0.957), ("halves swapped", 70, 50, 0.84),
                      ("twice", 0, 50, 1.0), ("twice", 50, 50, 1.0)}
    assert {r.doc_id for r in got} == texts.keys() - {"unlike"}


def test_benchmark_passages_match_all_windows(spark):
    """Edited items, found exactly when some window of the item's length is similar enough."""
    draw = random.Random(8)
    word = lambda: "".join(draw.choices("abcdefghij", k=6))
    runs = lambda w: Counter(zip(*[w[k:] for k in range(5)]))
    items = [[word() for _ in range(draw.randint(15, 60))] for _ in range(40)]
    docs, expected = [], {}
    for i, item in enumerate(items):
        for kind in range(12):
            edited, n = list(item), draw.randint(1, 6)
            if kind < 6:
                edited[-n:] = [word() for _ in range(n)]
            elif kind < 8:
                del edited[(at := draw.randrange(len(edited))):at + n]
            elif kind < 10:
                edited.insert(draw.randrange(len(edited)), word())
            else:
                edited[draw.randrange(len(edited))] = word()
            text = [word() for _ in range(draw.randint(0, 9))] + edited + [word() for _ in range(draw.randint(0, 9))]
            best = 0
            for start in range(max(1, len(text) - len(item) + 1)):
                a, b = runs(text[start:start + len(item)]), runs(item)
                best = max(best, (a & b).total() / (a | b).total())
            if best >= 0.8:
                expected[len(docs), i] = best
            docs.append((len(docs), " ".join(text)))
    got = decontamination.find_passages(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(
        [(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")).collect()
    found = {}
    for r in got:
        found[r.doc_id, r.item_id] = max(r.similarity, found.get((r.doc_id, r.item_id), 0))
    assert len(expected) > 100 and found == pytest.approx(expected)


def test_pipeline(spark, folder):
    tokens = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert tokens == {i for i in range(40)} - {5} | {r[0] for r in ROWS if r[1] and len(r[1].split()) == 20_000}
