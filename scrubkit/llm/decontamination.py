"""Benchmark passages inside documents.

An item is compared with every document window of its own length in words; a
shorter document is one window.  Only shared runs of words count for the
similarity, so the documents are searched for the items' runs first, and a
window is looked at only where it holds as many runs of an item as the wanted
similarity takes.  No other window can reach it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubkit.llm.staging import documents, stage
from scrubkit.llm.words import let, shingle_hashes, words

SHINGLE = 5
RUNS_AT_ONCE = 50_000


def simhash(hashes: Column) -> Column:
    """64-bit fingerprint: a bit is set if it is set in over half of ``hashes``."""
    bits = lambda h: F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda done, b: done.bitwiseOR(
        F.when(2 * F.size(F.filter(h, lambda x: F.getbit(x, b) == 1)) > F.size(h), F.call_function("shiftleft", F.lit(1).cast("long"), b))
        .otherwise(F.lit(0).cast("long"))))
    return let(hashes, bits)


def shared_weight(a: Column, b: Column) -> Column:
    """Elements that two lists share, where each counts as often as it occurs in both."""
    times = lambda x, in_: F.size(F.filter(in_, lambda y: y == x))
    distinct = (F.size(F.array_distinct(a)) == F.size(a)) & (F.size(F.array_distinct(b)) == F.size(b))
    common = F.array_intersect(a, b)
    counted = F.aggregate(common, F.lit(0), lambda n, x: n + F.least(times(x, a), times(x, b)))
    return F.when(distinct, F.size(common)).otherwise(counted)


def _shingles(tokens: Column) -> Column:
    """Hashes of all runs of five words; a shorter text is one run."""
    return F.when(F.size(tokens) >= SHINGLE, shingle_hashes(tokens, SHINGLE)).otherwise(F.array(F.xxhash64(tokens)))


def _similar_windows(docs: DataFrame, items: DataFrame, size: int, similarity: float) -> DataFrame:
    """``doc_id, text_key, item, start, n_words, similarity`` of all windows of ``docs`` that resemble one of ``items``.

    The runs are of ``size`` words.  Shared runs are gathered by stretches of a
    document as long as the item, each with the stretch after it, so that the
    work on a document grows with its length only.
    """
    owners = items.select("item", "n", F.explode(F.array_distinct("runs")).alias("run")).groupBy("run").agg(
        F.collect_list(F.struct("item", "n")).alias("owners"))
    runs = [str(r["run"]) for r in owners.select("run").collect()] or ["null"]  # of the items searched at once
    hits = (docs.withColumn("runs", shingle_hashes(F.col("tokens"), size))
            .select("doc_id", "text_key", "n_tokens", F.explode(F.expr(
                f"filter(transform(runs, (h, i) -> struct(i as at, h as run)), x -> x.run in ({','.join(runs)}))")).alias("hit")))
    stretch = F.floor(F.col("hit.at") / F.col("n"))
    wanted = F.ceil(similarity * (F.col("n") + F.col("n_words") - 2 * size + 2) / (1 + similarity) - 1e-9).cast("int")
    gathered = (hits.join(F.broadcast(owners), hits["hit.run"] == owners["run"])  # as many rows as `runs`
                .select("doc_id", "text_key", "n_tokens", "hit", F.inline("owners"))
                .withColumn("stretch", F.explode(F.when(stretch > 0, F.array(stretch - 1, stretch)).otherwise(F.array(stretch))))
                .groupBy("doc_id", "text_key", "n_tokens", "item", "n", "stretch").agg(F.sort_array(F.collect_set("hit")).alias("hits"))
                .withColumn("n_words", F.least("n", "n_tokens")).withColumn("wanted", F.greatest(wanted, F.lit(1)))
                .where(F.size("hits") >= F.col("wanted")))

    n_runs = F.col("n_words") - size + 1

    def starts(hit: Column, i: Column) -> Column:
        """Starts of the windows that have ``hit`` as their first shared run and hold enough of them."""
        before = F.coalesce(F.get("hits", i - 1)["at"] + 1, F.lit(0))
        low = F.greatest(before, F.get("hits", i + F.col("wanted") - 1)["at"] - n_runs + 1, F.col("stretch") * F.col("n"))
        high = F.least(hit["at"], F.col("n_tokens") - F.col("n_words"), (F.col("stretch") + 1) * F.col("n") - 1)
        enough = i + F.col("wanted") <= F.size("hits")
        return F.when(enough & (low <= high), F.transform(F.sequence(low, high), lambda s: F.struct(s.cast("int").alias("start"), i.alias("first"))))

    inside = F.filter(F.slice("hits", F.col("first") + 1, n_runs), lambda x: x["at"] < F.col("start") + n_runs)
    return (gathered.withColumn("places", F.flatten(F.filter(F.transform("hits", starts), lambda x: x.isNotNull())))
            .select("*", F.inline("places")).withColumn("inside", F.transform(inside, lambda x: x["run"]))
            .join(F.broadcast(items.select("item", "runs")), "item")  # the items searched at once
            .withColumn("shared", shared_weight(F.col("inside"), F.col("runs")))
            .withColumn("similarity", F.col("shared") / (n_runs + F.size("runs") - F.col("shared")))
            .where(F.col("similarity") >= similarity)
            .select("doc_id", "text_key", "item", "start", "n_words", "similarity"))


def _best_placed(windows: DataFrame) -> DataFrame:
    """``windows`` without those that get more similar, or stay as similar, when moved by a word."""
    along = Window.partitionBy("doc_id", "text_key", "item").orderBy("start")
    beside = lambda row, step: F.when(row(F.col("start")).over(along) == F.col("start") + step, row(F.col("similarity")).over(along))
    return (windows.withColumn("_before", F.coalesce(beside(F.lag, -1), F.lit(0.0))).withColumn("_after", F.coalesce(beside(F.lead, 1), F.lit(0.0)))
            .where((F.col("similarity") > F.col("_before")) & (F.col("similarity") >= F.col("_after"))).drop("_before", "_after"))


def _prints(tokens: str) -> Column:
    return simhash(F.transform(tokens, lambda w: F.xxhash64(w)))


def _lower_words(text: str) -> Column:
    return words(F.lower(F.col(text)))


def _keyed(docs: DataFrame, id_col: str, text: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(id_col, text).alias("text_key"), _lower_words(text).alias("tokens"))


def similar_windows(docs: DataFrame, benchmark: DataFrame, id_col: str, text: str, similarity: float = 0.8) -> DataFrame:
    """All windows of ``docs`` that resemble a benchmark item, with the item's id and fingerprint.

    The benchmark is searched in portions of bounded size, each against all
    documents.
    """
    items = (benchmark.select("item_id", _lower_words("text").alias("tokens")).where(F.size("tokens") > 0).groupBy("tokens")
             .agg(F.min("item_id").alias("item_id")).withColumn("n", F.size("tokens")).withColumn("item", F.xxhash64("tokens")))
    items = stage(items.withColumn("runs", _shingles(F.col("tokens"))).withColumn("item_print", _prints("tokens")), "benchmark")
    runs = items.agg(F.sum(F.size("runs"))).first()[0] or 0
    items = items.withColumn("part", F.pmod("item", F.lit(max(1, -(-runs // RUNS_AT_ONCE)))))
    portions = items.select("part", F.least("n", F.lit(SHINGLE)).alias("size")).distinct().collect() or [(0, SHINGLE)]
    tokens = _keyed(docs, id_col, text).withColumn("n_tokens", F.size("tokens"))
    found = None
    for part, size in portions:
        own = items.where((F.col("part") == part) & (F.least("n", F.lit(SHINGLE)) == size))
        windows = _similar_windows(tokens, own, size, similarity)
        found = windows if found is None else found.union(windows)
    return found.join(items.select("item", "item_id", "item_print"), "item")


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text: str = "text", similarity: float = 0.8) -> DataFrame:
    """``doc_id, item_id, start, n_words, distance, similarity`` of every passage that resembles a benchmark item.

    Of windows that differ by a word in their start, the most similar is
    returned, or the first of equals.  ``distance`` counts the bits in which the
    SimHash fingerprints of window and item differ; it describes a passage and
    decides nothing.  Letter case is ignored.  Items without words match
    nothing; equal items count as the one with the lowest id.  An item of under
    five words is one run and matches only as a whole.
    """
    found = stage(_best_placed(similar_windows(docs, benchmark, id_col, text, similarity)), "passages")
    texts = _keyed(docs, id_col, text).drop("doc_id").join(found.select("text_key").distinct(), "text_key", "left_semi").dropDuplicates(["text_key"])
    return (found.join(texts, "text_key").withColumn("window", F.slice("tokens", F.col("start") + 1, F.col("n_words"))).drop("tokens")
            .withColumn("distance", F.bit_count(_prints("window").bitwiseXOR(F.col("item_print"))))
            .select("doc_id", "item_id", "start", "n_words", "distance", "similarity"))


def find_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All benchmark passages in the documents."""
    return find_passages(documents(spark, folder), spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark passage.

    Items of fewer than five words are no passages: they occur in texts that have
    nothing to do with the benchmark.  Null texts hold none.
    """
    benchmark = benchmark.where(F.size(_lower_words("text")) >= SHINGLE)
    key = F.struct(F.xxhash64("text").alias("h"), F.octet_length("text").alias("n"))
    leaks = similar_windows(docs.select(key.alias("key"), "text"), benchmark, "key", "text").select("doc_id").distinct()
    return docs.join(leaks, key == leaks["doc_id"], "left_anti")
