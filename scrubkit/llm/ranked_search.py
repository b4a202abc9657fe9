"""Ranked word search: the documents that answer each of many queries best.

Every document is a vector of impacts, one for each query word it holds, and its
score is the sum of the impacts of the query's words.  Few documents can reach
the best scores, so most are never scored:

* Vectors are cut into buckets by length.  By the Cauchy-Schwarz inequality no
  score exceeds the query's length times the longest vector of the bucket, so a
  bucket that cannot reach the score wanted is skipped.
* Inside a bucket, the query's rarest words are looked up first.  What a document
  may still gain from the other words is bounded by what is left of the two
  lengths; documents whose bound is too low are dropped.
* The others are scored exactly, in whole numbers.

The score wanted is that of the last place so far.  A first pass over one
document in 64 sets it for all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubkit.llm.staging import documents, stage
from scrubkit.llm.word_arrays import PUNCTUATION, slices, split_words

BUCKET = 1024
PORTION_BYTES = 16 << 20
COUNTS = "doc_id long, n long, terms array<int>, times array<int>"


@dataclass
class Queries:
    """Distinct words of some queries; ``first[q]:first[q + 1]`` are the places in ``terms`` of query ``q``."""

    vocabulary: np.ndarray
    terms: np.ndarray
    first: np.ndarray
    weights: np.ndarray | None = None

    @classmethod
    def of(cls, texts: list[str | None]) -> Queries:
        words = split_words(pa.array(texts, pa.string()), PUNCTUATION)
        vocabulary, place = np.unique(words.hashes(), return_inverse=True)
        own = [np.unique(place[a:b]) for a, b in zip(words.first, words.first[1:])]
        return cls(vocabulary, np.concatenate([*own, np.zeros(0, np.int64)]).astype(np.int64), np.cumsum([0, *map(len, own)]))

    def of_query(self, q: int) -> np.ndarray:
        return self.terms[self.first[q]:self.first[q + 1]]


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, pa.int32()))


def count_terms(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Words of every text, and which of the ``vocabulary`` it holds how many times."""
    words = split_words(texts, PUNCTUATION)
    hashes, docs = words.hashes(), np.repeat(np.arange(len(texts)), np.diff(words.first))
    place = np.minimum(np.searchsorted(vocabulary, hashes), max(len(vocabulary) - 1, 0))
    known = vocabulary[place] == hashes if len(vocabulary) else np.zeros(len(hashes), bool)
    keys, times = np.unique(docs[known] * max(len(vocabulary), 1) + place[known], return_counts=True)
    bounds = np.searchsorted(keys, np.arange(len(texts) + 1) * max(len(vocabulary), 1))
    return np.diff(words.first), _lists(keys % max(len(vocabulary), 1), bounds), _lists(times, bounds)


def _counted(docs: DataFrame, id_col: str, text: str, queries: Queries) -> DataFrame:
    """Word counts of every document that has words."""
    vocabulary = queries.vocabulary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in slices(batch.column(1)):
                n, terms, times = count_terms(batch.column(1)[i:j], vocabulary)
                out = pa.RecordBatch.from_arrays([batch.column(0)[i:j], pa.array(n, pa.int64()), terms, times], ["doc_id", "n", "terms", "times"])
                yield out.filter(pa.array(n > 0))

    return docs.select(F.col(id_col).cast("long"), text).mapInArrow(run, COUNTS)


def _totals(counted: DataFrame, n_terms: int) -> np.ndarray:
    """Documents that hold each term, then the number of all documents and of all their words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms + 2, np.int64)
        for batch in batches:
            total[:n_terms] += np.bincount(batch.column(1).flatten().to_numpy(), minlength=n_terms)
            total[n_terms:] += [batch.num_rows, batch.column(0).to_numpy().sum()]
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["term", "n"])

    total = np.zeros(n_terms + 2, np.int64)
    for r in counted.select("n", "terms").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n")).collect():  # one row per query word
        total[r[0]] = r[1]
    return total


@dataclass
class Bucket:
    """Documents with vectors of similar length, with a list of places per term."""

    ids: np.ndarray
    length: np.ndarray
    starts: np.ndarray
    doc: np.ndarray
    impact: np.ndarray

    def places(self, terms: np.ndarray) -> np.ndarray:
        return np.concatenate([np.arange(self.starts[t], self.starts[t + 1]) for t in terms] or [np.zeros(0, np.int64)])

    def scores(self, terms: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that score ``wanted`` or more (and above 0), and their scores. The first half of ``terms`` filters the documents."""
        if not len(terms) or not len(self.length) or math.sqrt(len(terms)) * self.length[0] * (1 + 1e-9) < wanted:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        n, half = len(self.length), (len(terms) + 1) // 2
        at = self.places(terms[:half])
        score = np.zeros(n, np.int64)
        np.add.at(score, self.doc[at], self.impact[at])
        used = np.bincount(self.doc[at], self.impact[at].astype(float) ** 2, n)
        rest = np.sqrt(np.maximum(self.length ** 2 * (1 + 1e-9) - used, 0) * (len(terms) - half))
        alive = score + rest * (1 + 1e-9) >= wanted
        at = self.places(terms[half:])
        at = at[alive[self.doc[at]]]
        np.add.at(score, self.doc[at], self.impact[at])
        found = np.flatnonzero(alive & (score >= max(wanted, 1)))
        return found, score[found]


def buckets(table: pa.Table, weights: np.ndarray, documents: int, words: int) -> Iterator[Bucket]:
    """The rows of ``table`` as buckets, longest vectors first."""
    n, first = table["n"].to_numpy(), np.concatenate([[0], np.cumsum(pc.list_value_length(table["terms"]).to_numpy(), dtype=np.int64)])
    terms, times = (pa.chunked_array(table[c]).combine_chunks().flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
    size = np.diff(first)
    mean = 100 - 50 + 50 * n * documents // words
    impact = weights[terms] * (1_000_000_000 * times // (1000 * times + 20 * np.repeat(mean, size)))
    owner = np.repeat(np.arange(len(n)), size)
    length = np.sqrt(np.bincount(owner, impact.astype(float) ** 2, len(n)))
    order = np.argsort(-length, kind="stable")
    place = np.empty(len(n), np.int64)
    place[order] = np.arange(len(n))
    ids = np.column_stack([~table["doc_id"].is_valid().to_numpy(), table["doc_id"].fill_null(0).to_numpy()]).astype(np.int64)[order]
    by_term = np.lexsort((terms, place[owner] // BUCKET))
    owner, terms, impact = place[owner][by_term], terms[by_term], impact[by_term]
    for low in range(0, len(n), BUCKET):
        a, b = np.searchsorted(owner // BUCKET, [low // BUCKET, low // BUCKET + 1])
        yield Bucket(ids[low:low + BUCKET], length[order[low:low + BUCKET]], np.searchsorted(terms[a:b], np.arange(len(weights) + 1)),
                     owner[a:b] - low, impact[a:b])


def _parts(batch: pa.RecordBatch, most: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """``batch`` cut into runs of rows with about ``most`` terms, for a bounded working set."""
    filled = np.cumsum(pc.list_value_length(batch["terms"]).to_numpy(zero_copy_only=False), dtype=np.int64) // most
    cuts = [0, *(np.flatnonzero(np.diff(filled)) + 1).tolist(), batch.num_rows]
    return (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]))


def _best(counted: DataFrame, queries: Queries, documents: int, words: int, k: int, wanted: np.ndarray) -> DataFrame:
    """``query, score, doc_id``: in each task the ``k`` best documents that reach the score ``wanted``."""
    shared = counted.sparkSession.sparkContext.broadcast((queries, wanted))  # bounded by PORTION_BYTES of query text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, least = shared.value
        least = least.copy()
        best = [np.zeros((0, 3), np.int64) for _ in least]  # minus score, whether the id is null, id: ascending order is best first
        rarest = [t[np.argsort(-queries.weights[t], kind="stable")] for t in map(queries.of_query, range(len(least)))]
        for batch in batches:
            for bucket in (b for part in _parts(batch) for b in buckets(pa.Table.from_batches([part]), queries.weights, documents, words)):
                for q, terms in enumerate(rarest):
                    found, score = bucket.scores(terms, int(least[q]))
                    if len(found):
                        rows = np.vstack([best[q], np.column_stack([-score, bucket.ids[found]])])
                        best[q] = rows[np.lexsort(rows.T[::-1])[:k]]
                        if len(best[q]) == k:
                            least[q] = max(least[q], -best[q][-1, 0])
        rows = np.vstack([np.zeros((0, 3), np.int64), *best])
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(len(best)), [len(b) for b in best])), pa.array(-rows[:, 0]),
                                          pa.array(rows[:, 2], mask=rows[:, 1] == 1)], ["query", "score", "doc_id"])

    return counted.mapInArrow(run, "query long, score long, doc_id long")


def _ranked(best: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(docs: DataFrame, queries: DataFrame, k: int = 50, id_col: str = "doc_id", text: str = "text", query_id: str = "item_id",
           query_text: str = "text") -> DataFrame:
    """``query_id, rank, doc_id, score``: the ``k`` highest-scoring documents of each query row, equal scores by ascending id.

    Words are runs of letters and digits; only A-Z are lower-cased.  A query or
    document that is null or has no words finds nothing and is not found, and a
    null document id comes last among equal scores.  Repeated query rows are
    answered once.  Queries are searched in portions of bounded size, each
    against all documents.
    """
    spark = docs.sparkSession
    asked = queries.select(F.col(query_id), F.col(query_text).alias("_text")).distinct()
    size = asked.agg(F.sum(F.octet_length("_text"))).first()[0] or 0
    parts, found = max(1, -(-size // PORTION_BYTES)), []
    for part in range(parts):
        rows = asked.where(F.pmod(F.xxhash64(query_id, "_text"), F.lit(parts)) == part).collect()  # about PORTION_BYTES
        own = Queries.of([r["_text"] for r in rows])
        counted = stage(_counted(docs, id_col, text, own), "word-counts")
        *holders, n, words = _totals(counted, len(own.vocabulary)).tolist()
        own.weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * h + 1))) for h in holders], np.int64)
        few = counted.where(F.pmod(F.xxhash64("doc_id", "n"), F.lit(64)) == 0)
        wanted = np.zeros(len(rows), np.int64)
        for r in _ranked(_best(few, own, n, words, k, wanted), k).where(F.col("rank") == k).collect():  # one row per query
            wanted[r["query"]] = r["score"]
        names = spark.createDataFrame([(i, r[query_id]) for i, r in enumerate(rows)], f"query long, {query_id} {queries.schema[query_id].dataType.simpleString()}")
        found.append(_ranked(_best(counted, own, n, words, k, wanted), k).join(F.broadcast(names), "query").select(query_id, "rank", "doc_id", "score"))
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def search_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents closest to each benchmark item, to see which texts may have leaked or resemble it."""
    return search(documents(spark, folder), spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))
