"""Prefix tree of conversations: which opening turns are shared, and what sharing their computation would save.

A node is a distinct sequence of first turns.  Equal conversations are merged
first, each with a weight and the list of ids that end there, so that a
conversation repeated a million times is followed once.  Sequences that are a
proper prefix of another one are no leaves.  The prefixes of the remaining
weighted sequences are then added up to nodes.

A sequence of turns is known by a key of 128 bits, the exclusive or of one hash
per turn and place, so keys come from running sums over slim rows and no task
holds a whole conversation.  A node's ``conv_id`` is the smallest of its
members.  Together with the depth it names the node, which lets sums over
subtrees run along single conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scrubkit.llm.staging import stage

KEY = ["depth", "x", "y"]
IDS_AT_ONCE = 1 << 16


def turn_keys(turns: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """``conv_id, depth`` (from 1), the keys ``x, y`` of the turns so far, those before the last one, and ``bytes`` of its text."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role, text))
    slim = turns.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).cast("long").alias("conv_id"), F.col(turn).alias("turn"), role.alias("role"), F.xxhash64(role, text).alias("h"),
        F.xxhash64(F.lit(1), text, role).alias("g"), F.octet_length(text).cast("long").alias("bytes"))
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "h", "g")
    so_far = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (slim.withColumn("depth", F.row_number().over(in_order))
            .select("conv_id", "depth", "bytes", F.xxhash64("depth", "h", "g").alias("own_x"), F.xxhash64("g", "depth", "h").alias("own_y"))
            .withColumns({"x": F.bit_xor("own_x").over(so_far), "y": F.bit_xor("own_y").over(so_far)})
            .select("conv_id", *KEY, F.col("x").bitwiseXOR(F.col("own_x")).alias("before_x"), F.col("y").bitwiseXOR(F.col("own_y")).alias("before_y"), "bytes"))


def ends_checksums(ends: DataFrame) -> DataFrame:
    """Per key the SHA-256 of its ascending, comma-joined ``conv_id`` values.

    Ids are joined in blocks of neighbouring ids first.  The digest then reads
    one block after the other, so a list of any length needs little memory.
    """
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")), ",")
    blocks = ends.groupBy(*KEY, F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("block")).agg(ids.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("depth", pa.int32()), ("x", pa.int64()), ("y", pa.int64()), ("ends", pa.string())])
        last, sha = None, None
        for batch in batches:
            done = []
            for *key, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if key != last:
                    if last:
                        done.append([*last, sha.hexdigest()])
                    last, sha = key, hashlib.sha256()
                else:
                    sha.update(b",")
                sha.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), schema.types)] or [pa.array([], t) for t in schema.types], schema=schema)
        if last:
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip([*last, sha.hexdigest()], schema.types)], schema=schema)

    return (blocks.repartition(*KEY).sortWithinPartitions(*KEY, "block").select(*KEY, "ids")
            .mapInArrow(digest, "depth int, x long, y long, ends string"))


def weighted_sequences(keys: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per distinct whole conversation: ``KEY``, its smallest id ``first``, its number ``n_convs`` and the checksum ``ends`` of all ids."""
    zero = lambda c: F.coalesce(F.col(f"last.{c}"), F.lit(0)).alias(c)
    longest = keys.groupBy("conv_id").agg(F.max(F.struct(*KEY)).alias("last"))
    whole = stage(conversations.join(longest, "conv_id", "left").select("conv_id", *map(zero, KEY)), "conversations")
    return stage(whole.groupBy(*KEY).agg(F.min("conv_id").alias("first"), F.count(F.lit(1)).alias("n_convs")).join(ends_checksums(whole), KEY), "sequences")


def prefixes(keys: DataFrame, sequences: DataFrame) -> DataFrame:
    """One row per sequence and depth, the root included, with the sequence's weight and whether it is a leaf."""
    own = sequences.select(F.col("first").alias("conv_id"), F.col("depth").alias("length"), "n_convs", "ends")
    root = own.select("conv_id", F.lit(0).alias("depth"), *[F.lit(0).cast("long").alias(c) for c in ("x", "y", "before_x", "before_y", "bytes")])
    paths = stage(keys.join(own.select("conv_id"), "conv_id", "left_semi").unionByName(root).join(own, "conv_id"), "paths")
    inner = paths.where(F.col("depth") < F.col("length")).select(*KEY).distinct()
    leaves = sequences.join(inner, KEY, "left_anti").select(F.col("first").alias("conv_id"), F.lit(1).alias("leaf"))
    return paths.join(leaves, "conv_id", "left").withColumn("ends", F.when(F.col("depth") == F.col("length"), F.col("ends")))


def _saved(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per node the bytes saved in its subtree.

    Every node counts on the path of its smallest member, where such nodes are
    the last ones.  Sums from each depth to the end of the path, added up over
    all paths through a node, cover its subtree once.
    """
    own = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    to_the_end = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    along = paths.select("conv_id", *KEY).join(own, ["conv_id", "depth"], "left").withColumn("saved", F.sum(F.coalesce("saved", F.lit(0))).over(to_the_end))
    return along.groupBy(*KEY).agg(F.sum("saved").alias("saved_tokens"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                text: str = "text") -> DataFrame:
    """One row per distinct sequence of first turns of any conversation in ``turns``.

    ``conv_id`` (smallest member) and ``depth`` name a node, ``parent_conv_id``
    its parent.  ``n_convs`` counts the conversations that start with it,
    ``n_children`` and ``n_leaves`` the nodes below it.  ``saved_tokens`` adds up
    over its subtree what each node's last text would cost again in all but one
    of its conversations, in UTF-8 bytes.  ``ends_sha256`` is the checksum of the
    ids that end here.

    Turns are ordered by number, null first, and equal numbers by role and then
    in a fixed order.  A null role or text is empty.  Turns without a
    ``conv_id`` belong to no conversation.  ``conversations`` (a column
    ``conv_id``) adds ids that have no turns; they end at the root.  Without any
    conversation there are no nodes.
    """
    keys = stage(turn_keys(turns, conv_id, turn, role, text), "turn-keys")
    ids = keys.select("conv_id") if conversations is None else keys.select("conv_id").union(
        conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long")))
    sequences = weighted_sequences(keys, ids.distinct())
    paths = stage(prefixes(keys, sequences), "prefixes")
    nodes = stage(paths.groupBy(*KEY).agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.coalesce(F.sum("leaf"), F.lit(0)).alias("n_leaves"),
                                          *[F.max(c).alias(c) for c in ("before_x", "before_y", "bytes", "ends")]), "nodes")
    parent: list[Column] = [(F.col("depth") - 1).alias("depth"), F.col("before_x").alias("x"), F.col("before_y").alias("y")]
    children = nodes.where("depth > 0").groupBy(*parent).agg(F.count(F.lit(1)).alias("n_children"))
    known = nodes.join(_saved(paths, nodes), KEY).join(children, KEY, "left")
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("x").alias("before_x"), F.col("y").alias("before_y"), F.col("conv_id").alias("parent_conv_id"))
    return known.join(above, ["depth", "before_x", "before_y"], "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        "n_leaves", "saved_tokens", F.coalesce("ends", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
