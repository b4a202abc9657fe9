"""Similarity sketches for long text: MinHash signatures and LSH banding.

Each text becomes a set of word 3-gram shingles; its signature holds, for each
of ``n_hashes`` seeds, the smallest 64-bit hash of any shingle.  Two texts
agree on a signature position with probability equal to their Jaccard
similarity.  Signatures are cut into bands; texts sharing any whole band
become candidates (an equi-join on band hashes), and each candidate carries
the estimated similarity (share of equal positions).  Identical texts are
collapsed first and expanded at the end, so repeated texts never form a hot
bucket of their own: a candidate is a pair of distinct texts, each
represented by its lowest id and its number of copies.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scrubkit.functions.columns import qcol



def _seeds(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Fixed odd multipliers and offsets of the multiply-shift hash family."""
    rng = np.random.default_rng(20240101)
    a = rng.integers(1, 2**63 - 1, size=n, dtype=np.uint64) | np.uint64(1)
    b = rng.integers(0, 2**63 - 1, size=n, dtype=np.uint64)
    return a, b


def signature(text: str, n_hashes: int, size: int = 3) -> list[int]:
    """MinHash signature of the word ``size``-gram shingles of a text (lower-cased, whitespace-split)."""
    import xxhash

    words = text.lower().split()
    grams = {" ".join(words[i:i + size]) for i in range(max(len(words) - size + 1, 1))}
    h = np.fromiter((xxhash.xxh64_intdigest(g) for g in grams), dtype=np.uint64, count=len(grams))
    a, b = _seeds(n_hashes)
    with np.errstate(over="ignore"):
        mixed = (np.outer(a, h) + b[:, None]) >> np.uint64(1)
    return [int(x) for x in mixed.min(axis=1).astype(np.int64)]


def _signatures(texts: pd.Series, n: pd.Series) -> pd.Series:
    return pd.Series([signature(t, int(k)) for t, k in zip(texts, n)])


cloudpickle.register_pickle_by_value(sys.modules[__name__])
minhash = F.pandas_udf(_signatures, T.ArrayType(T.LongType()))


def minhash_candidates(df: DataFrame, id_col: str, text_col: str, n_hashes: int = 32, bands: int = 8,
                       min_similarity: float = 0.5) -> DataFrame:
    """Pairs of distinct texts sharing an LSH band, with estimated Jaccard similarity.

    ``id1 < id2`` are the lowest ids holding each text; ``copies1``/``copies2``
    count the records holding exactly that text.
    """
    rows = bands_rows = n_hashes // bands
    texts = df.select(qcol(id_col).alias("_id"), qcol(text_col).alias("_t")).where(F.col("_t").isNotNull())
    texts = texts.withColumn("_k", F.sha2(F.col("_t"), 256))
    members = texts.select("_id", "_k")
    distinct = texts.groupBy("_k").agg(F.first("_t").alias("_t"))
    sig = distinct.select("_k", minhash(F.col("_t"), F.lit(n_hashes)).alias("_sig"))
    banded = sig.select("_k", "_sig", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda b: F.xxhash64(F.slice("_sig", b * bands_rows + 1, rows)))).alias("_band", "_bh"))
    l = banded.select(F.col("_k").alias("_ka"), F.col("_sig").alias("_sa"), "_band", "_bh")
    r = banded.select(F.col("_k").alias("_kb"), F.col("_sig").alias("_sb"), "_band", "_bh")
    cand = l.join(r, ["_band", "_bh"]).where(F.col("_ka") < F.col("_kb")).select("_ka", "_kb", "_sa", "_sb").dropDuplicates(["_ka", "_kb"])
    est = F.aggregate(F.zip_with("_sa", "_sb", lambda a, b: F.when(a == b, 1).otherwise(0)), F.lit(0), lambda acc, x: acc + x) / n_hashes
    cand = cand.select("_ka", "_kb", est.alias("est_similarity")).where(F.col("est_similarity") >= min_similarity)
    reps = members.groupBy("_k").agg(F.min("_id").alias("_rep"), F.count(F.lit(1)).alias("_copies"))
    a = reps.select(F.col("_k").alias("_ka"), F.col("_rep").alias("_a"), F.col("_copies").alias("_ca"))
    b = reps.select(F.col("_k").alias("_kb"), F.col("_rep").alias("_b"), F.col("_copies").alias("_cb"))
    j = cand.join(a, "_ka").join(b, "_kb")
    first = F.col("_a") < F.col("_b")
    return j.select(
        F.least("_a", "_b").alias("id1"), F.greatest("_a", "_b").alias("id2"), "est_similarity",
        F.when(first, F.col("_ca")).otherwise(F.col("_cb")).cast("long").alias("copies1"),
        F.when(first, F.col("_cb")).otherwise(F.col("_ca")).cast("long").alias("copies2"),
    )
