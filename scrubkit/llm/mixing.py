"""Interleaving of sources so that every stretch of the corpus holds them in their target proportions.

The texts of a source are dealt into blocks of about equal size.  Think of all
sources as flowing at once, each at the pace of its weight, and faster once
others are used up.  A block is released when its first byte would flow and due
when its last one would.  Of the released blocks, the one that is due first comes
next.  As the flow itself meets all these times, so does this order, and no
source is ever a whole block ahead of or behind its share.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubkit.llm.staging import documents

NEW = ("source_block", "slot")


def block_times(blocks: Sequence[int], weights: Sequence[float]) -> tuple[np.ndarray, np.ndarray]:
    """First slot and end (exclusive) of the time in which each block has its turn, source by source."""
    n, w = np.asarray(blocks, np.int64), np.asarray(weights, float)
    used_up = np.sort(n / w)
    order = np.argsort(n / w, kind="stable")
    gone = np.concatenate([[0], np.cumsum(n[order])])
    pace = np.concatenate([np.cumsum(w[order][::-1])[::-1], [0]])
    place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)

    def flown(turns: np.ndarray) -> np.ndarray:
        """Blocks of all sources that have flown when every source has had ``turns`` times its weight, or all it has."""
        k = np.searchsorted(used_up, turns)
        return gone[k] + turns * pace[k]

    each, slack = np.repeat(w, n), 1e-9 * (1 + n.sum())
    return np.floor(flown(place / each) + slack).astype(np.int64), np.ceil(flown((place + 1) / each) - slack).astype(np.int64)


def schedule(blocks: Sequence[int], weights: Sequence[float]) -> list[np.ndarray]:
    """Slots of the blocks of every source; all slots from 0 on are taken once."""
    release, due = block_times(blocks, weights)
    coming = np.argsort(release, kind="stable")
    slots, ready, k = np.zeros(len(release), np.int64), [], 0
    starts, deadlines, coming = release[coming].tolist(), due[coming].tolist(), coming.tolist()
    for t in range(len(coming)):
        while k < len(coming) and (starts[k] <= t or not ready):
            heapq.heappush(ready, (deadlines[k], coming[k]))
            k += 1
        slots[heapq.heappop(ready)[1]] = t
    return np.split(slots, np.cumsum(blocks)[:-1]) if len(blocks) else []


def interleave(df: DataFrame, source: str = "source", text: str = "text", id_col: str = "doc_id", weights: Mapping[str | None, float] | None = None,
               flatten: float = 0.7, block_bytes: int = 1 << 18, most_blocks: int = 1 << 18) -> DataFrame:
    """``df`` with ``source_block`` and ``slot``; sorted by slot, the rows follow the target weights.

    Without ``weights`` a source weighs its share of bytes to the power
    ``flatten``.  Blocks hold ``block_bytes``, or more where the corpus would
    have over ``most_blocks`` of them.  Sources smaller than a block can't be a
    block off; they share the blocks of their common weight.  Every row is kept,
    and the others go on in their proportions once a source is used up.  Null
    sources form one source, a null text has no bytes, a given weight must be
    positive and missing ones count 1.  Columns of ``df`` with the names of the new
    ones give way to them.
    """
    spark, kind = df.sparkSession, df.schema[source].dataType.simpleString()
    rows = df.toDF(*[f"_own_{i}" for i in range(len(df.columns))])
    own = dict(zip(df.columns, rows.columns))
    size = F.octet_length(F.coalesce(F.col(own[text]), F.lit(""))) + 1
    sizes = rows.groupBy(F.col(own[source]).alias("name")).agg(F.sum(size).alias("bytes"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("bytes", F.lit(flatten)))
    else:
        given = spark.createDataFrame([(s, float(w)) for s, w in weights.items()], f"given {kind}, weight double")
        sizes = sizes.join(given, sizes["name"].eqNullSafe(given["given"]), "left").select("name", "bytes", F.coalesce("weight", F.lit(1.0)).alias("weight"))
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    block = max(block_bytes, -(-total // most_blocks))
    large = sizes.where(F.col("bytes") >= block).orderBy(F.desc("bytes"), "name").collect()  # at most `most_blocks`
    small = sizes.where(F.col("bytes") < block).agg(F.sum("bytes").alias("bytes"), F.sum("weight").alias("weight")).first()
    sources = [*large, *([small] if small["bytes"] else [])]
    blocks = [-(-r["bytes"] // block) for r in sources]
    slots = schedule(blocks, [r["weight"] for r in sources])
    numbers = spark.createDataFrame([(r["name"], i) for i, r in enumerate(large)], f"name {kind}, number int")
    plan = spark.createDataFrame([(i, n, at.tolist()) for i, (n, at) in enumerate(zip(blocks, slots))], "number int, blocks long, slots array<long>")
    # Both tables hold one row per large source, and the slots of `most_blocks` blocks together.
    found = (rows.join(F.broadcast(numbers), rows[own[source]].eqNullSafe(numbers["name"]), "left").withColumn("number", F.coalesce("number", F.lit(len(large))))
             .join(F.broadcast(plan), "number").withColumn("source_block", F.pmod(F.xxhash64(own[id_col], own[text]), F.col("blocks"))))
    return found.select(*[F.col(o).alias(c) for c, o in own.items() if c not in NEW], "source_block", F.get("slots", F.col("source_block").cast("int")).alias("slot"))


def interleave_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Block and slot of every document, for sources flattened towards equal weights."""
    return interleave(documents(spark, folder).select("doc_id", "source", "text")).select("doc_id", "source", "source_block", "slot")


def in_mixed_order(docs: DataFrame) -> DataFrame:
    """All rows of ``docs``, sorted so that files written from it follow the schedule."""
    names = [f"_column_{i}" for i in range(len(docs.columns))]
    source, text, id_col = (names[docs.columns.index(c)] for c in ("source", "text", "doc_id"))
    mixed = interleave(docs.toDF(*names), source, text, id_col).withColumn("_tie", F.xxhash64(id_col, text))
    ordered = mixed.repartitionByRange("slot", "_tie").sortWithinPartitions("slot", "_tie")
    return ordered.select(*[F.col(n).alias(c) for n, c in zip(names, docs.columns)])
