"""Groups of near copies by SimHash: texts whose 64-bit fingerprints differ in a few bits, linked through chains.

Comparing every fingerprint with every other would be quadratic.  Fingerprints
are cut into ``radius + 4`` blocks of bits; two that differ in ``radius`` bits
at most agree in four whole blocks, so each fingerprint is filed once per
choice of four blocks, under the bits of these blocks.  A file holds few
fingerprints (2**22 at most, as only two blocks vary in it) and is searched by
a BK-tree: each child hangs on its distance to the parent, and the triangle
inequality leaves only the edges within the radius to follow.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubkit.llm.staging import documents, scratch_folder, stage
from scrubkit.operators.clusters import connected_components

SEED = 42
SHARED_BLOCKS = 4
ALL_BITS = (1 << 64) - 1


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash over all runs of ``shingle`` words, repeats included; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: only A-Z and ASCII white space count
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(shingle, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts.tolist(), ends[k:].tolist())], dtype="<u8")
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def distance(a: int, b: int) -> int:
    """Differing bits of two 64-bit numbers, signed or not."""
    return ((a ^ b) & ALL_BITS).bit_count()  # without the mask, a negative number counts the bits of its absolute value


class BkTree:
    """64-bit numbers by Hamming distance; a child's key is its distance to the parent."""

    def __init__(self) -> None:
        self.root: tuple[int, dict] | None = None

    def add(self, value: int) -> None:
        node = self.root
        if node is None:
            self.root = (value, {})
            return
        while True:
            d = distance(value, node[0])
            if d == 0:
                return
            if d not in node[1]:
                node[1][d] = (value, {})
                return
            node = node[1][d]

    def within(self, value: int, radius: int) -> Iterator[int]:
        stack = [self.root] if self.root else []
        while stack:
            other, children = stack.pop()
            d = distance(value, other)
            if d <= radius:
                yield other
            stack += [child for key, child in children.items() if d - radius <= key <= d + radius]


def links_in_file(values: list[int], radius: int) -> list[tuple[int, int]]:
    """For each chain of ``values`` within ``radius``, links from its least member to all others."""
    tree, parent = BkTree(), {}

    def top(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for value in values:
        parent[value] = value
        for other in tree.within(value, radius):
            a, b = top(value), top(other)
            parent[max(a, b)] = min(a, b)
        tree.add(value)
    return [(top(value), value) for value in values if top(value) != value]


def _masks(radius: int) -> list[int]:
    """Bit masks of every choice of four blocks, as signed 64-bit numbers."""
    n = radius + SHARED_BLOCKS
    cuts = [64 * i // n for i in range(n + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    masks = [sum(c) for c in combinations(blocks, SHARED_BLOCKS)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """``id1, id2``: links that join all distinct values of ``prints.fingerprint`` chained within ``radius`` bits."""
    keys = F.array(*[F.struct(F.lit(i).alias("k"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(_masks(radius))])
    files = (prints.select("fingerprint", F.explode(keys).alias("key")).groupBy("key")
             .agg(F.collect_list("fingerprint").alias("members")).where(F.size("members") > 1).select("members"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [link for members in batch.column(0) for link in links_in_file(members.values.to_pylist(), radius)]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["id1", "id2"])

    return files.mapInArrow(search, "id1 long, id2 long").distinct()


def _with_fingerprint(df: DataFrame, text: str, shingle: int) -> DataFrame:
    @F.pandas_udf("long")
    def simhash(texts):
        return texts.map(lambda t: np.uint64(fingerprint(t, shingle)).astype(np.int64)).astype("int64")

    return df.withColumn("fingerprint", simhash(F.coalesce(F.col(text), F.lit(""))))


def first_of_group(prints: DataFrame, first: Column, radius: int) -> DataFrame:
    """Per distinct ``fingerprint``: the least value of ``first`` over all rows of its group of near copies, as ``first``."""
    spark = prints.sparkSession
    distinct = prints.groupBy("fingerprint").agg(F.min(first).alias("own"))
    chains = connected_components(near_links(distinct, radius), scratch_folder(spark, "near-copies"))
    members = chains.join(distinct, chains["node"] == distinct["fingerprint"]).select("node", "component", "own")
    leaders = members.groupBy("component").agg(F.min("own").alias("of_chain"))
    chained = members.join(leaders, "component").select(F.col("node").alias("fingerprint"), "of_chain")
    return distinct.join(chained, "fingerprint", "left").select("fingerprint", F.coalesce("of_chain", "own").alias("first"))


def group_documents(spark: SparkSession, folder: str, shingle: int = 3, radius: int = 2) -> DataFrame:
    """Every document's fingerprint (hex) and the smallest id of its group of near copies.

    Null and empty texts have fingerprint zero and are grouped like any other.
    """
    prints = stage(_with_fingerprint(documents(spark, folder).select("doc_id", "text"), "text", shingle).drop("text"), "simhash")
    groups = first_of_group(prints, F.col("doc_id"), radius)
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("first").alias("component_id"))


def keep_one_copy(docs: DataFrame, shingle: int = 3, radius: int = 2, order: str = "doc_id") -> DataFrame:
    """``docs`` without near copies: of each group the row with the lowest ``order`` stays (a null comes last)."""
    names = [f"_own_{i}" for i in range(len(docs.columns))]
    text, by = (names[docs.columns.index(c)] for c in ("text", order))
    rows = stage(_with_fingerprint(docs.toDF(*names), text, shingle).withColumn("_row", F.monotonically_increasing_id()), "dedup")
    rank = F.struct(F.col(by).isNull(), F.col(by), F.col("_row"))
    leaders = first_of_group(rows.select("fingerprint", by, "_row"), rank, radius).select(F.col("first._row").alias("_row")).distinct()
    return rows.join(leaders, "_row", "left_semi").select(*[F.col(n).alias(c) for n, c in zip(names, docs.columns)])
