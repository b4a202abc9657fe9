"""Clusters of duplicates merged into one record each, instead of dropping rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubkit.functions.columns import qcol
from scrubkit.operators.clusters import connected_components
from scrubkit.operators.fuzzy import scored_tuple_pairs
from scrubkit.sources.tables import cut_lineage


def duplicate_clusters(df: DataFrame, id_col: str, fields: Sequence[str], threshold: float, work_dir: str) -> DataFrame:
    """``id_col, cluster`` (its lowest id) for every row; rows that match on all fields are linked, equal ones included."""
    pairs, members = scored_tuple_pairs(df, id_col, fields, threshold)
    links = cut_lineage(pairs.select(F.col("_ka").alias("id1"), F.col("_kb").alias("id2")), f"{work_dir}/links")
    chains = connected_components(links, f"{work_dir}/rounds")
    return members.join(chains, members["_k"] == chains["node"], "left").select(F.col("_id").alias(id_col), F.coalesce("component", "_k").alias("cluster"))


def merge_clusters(df: DataFrame, clusters: DataFrame, id_col: str, fields: Sequence[str]) -> DataFrame:
    """One row per cluster: the lowest id, ``member_ids`` and for every field its members' most usual value.

    A value counts as often as the field holds it in the whole of ``df``; of
    equally frequent values the one with the lowest id wins, and nulls count only
    where no member has a value.  Only rows of clusters with several members are
    taken apart into values.
    """
    groups = clusters.groupBy("cluster").agg(F.sort_array(F.collect_list(id_col)).alias("member_ids"))  # the lists are the result
    cells = F.array(*[F.struct(F.lit(i).alias("i"), qcol(c).cast("string").alias("value")) for i, c in enumerate(fields)])
    values = df.select(id_col, F.inline(cells)).where(F.col("value").isNotNull())
    usual = values.groupBy("i", "value").agg(F.count(F.lit(1)).alias("n"))
    several = clusters.join(groups.where(F.size("member_ids") > 1).select("cluster"), "cluster", "left_semi")
    held = values.join(several, id_col).groupBy("cluster", "i", "value").agg(F.min(id_col).alias("first"))
    best = held.join(usual, ["i", "value"]).groupBy("cluster", "i").agg(F.min_by("value", F.struct(-F.col("n"), "first")).alias("value"))
    merged = best.groupBy("cluster").agg(F.map_from_entries(F.collect_list(F.struct("i", "value"))).alias("values"))  # one entry per field
    rows = df.select(F.col(id_col).alias("cluster"), *map(qcol, fields)).join(groups, "cluster").join(merged, "cluster", "left")
    alone = F.size("member_ids") == 1
    return rows.select(F.col("cluster").alias(id_col), "member_ids", *[
        F.when(alone, qcol(c)).otherwise(F.try_element_at("values", F.lit(i)).cast(df.schema[c].dataType)).alias(c) for i, c in enumerate(fields)])
