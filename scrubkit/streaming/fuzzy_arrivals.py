"""Typo-level deduplication of deliveries as they come, against all records kept so far.

The kept records are stored with their normalised fields and blocking keys.  A
call compares only new deliveries, with each other and with that index.  Kept
records are written before their deliveries are recorded, so a stopped call
leaves nothing that counts and the next one does its work again.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubkit.operators.arrivals import dropped_by_earlier
from scrubkit.operators.fuzzy import distinct_tuples, link_tuples
from scrubkit.sources.tables import table_exists


def _pending(now: list, recorded: dict) -> int:
    """Index of the first delivery in ``now`` that has to be decided: a new or grown one, or one decided before an earlier one was."""
    newest = 0
    for i, r in enumerate(now):
        rows, step = recorded.get(r["unit"], (None, -1))
        if rows != r["n"] or step < newest:
            return i
        newest = step
    return len(now)


def incremental_fuzzy(spark: SparkSession, rows: DataFrame, unit: str, order: Sequence[str], id_col: str, fields: Sequence[str], out_dir: str,
                      threshold: float = 0.8, at_once: int | None = None) -> DataFrame:
    """``id_col`` and ``unit`` of the records that match no record kept before them.

    Records arrive by the ``order`` columns, which must have one value per
    ``unit`` (a delivery), then by ``unit`` and ``id_col``.  Two records match
    when all ``fields`` pass at ``threshold``, equal ones included.  The state in
    ``out_dir`` is carried from call to call, ``at_once`` deliveries are decided
    and recorded together (all by default), and neither changes the result.  When
    a delivery turns up that belongs before recorded ones, these are decided anew.
    """
    recorded, kept = f"{out_dir}/recorded", f"{out_dir}/kept"
    place = F.struct(*order, F.col(unit).alias("unit"))
    now = rows.groupBy(place.alias("place")).agg(F.count(F.lit(1)).alias("n")).orderBy("place").select("place.unit", "n").collect()  # one row per delivery
    done = {}
    if table_exists(spark, recorded):
        latest = spark.read.parquet(recorded).groupBy("unit").agg(F.max(F.struct("step", "n", "batch")).alias("r"))
        done = {r["unit"]: (r["r"]["n"], r["r"]["step"], r["r"]["batch"]) for r in latest.collect()}
    start = _pending(now, {u: r[:2] for u, r in done.items()})
    step = max((r[1] for r in done.values()), default=0)
    settled = [(r["unit"], done[r["unit"]][2]) for r in now[:start]]
    unit_type = rows.schema[unit].dataType.simpleString()
    arrivals = rows.withColumn("_at", F.struct(*order, F.col(unit).alias("unit"), F.col(id_col).alias("id")))

    def kept_of(units: list[tuple]) -> DataFrame:
        known = spark.createDataFrame(units, f"unit {unit_type}, batch string")
        stored = spark.read.parquet(kept)
        return stored.join(known, stored["_tid.unit"].eqNullSafe(known["unit"]) & (stored["batch"] == known["batch"]), "left_semi").drop("batch")

    size = at_once or max(1, len(now))
    for low in range(start, len(now), size):
        due, batch, step = now[low:low + size], f"b{uuid.uuid4().hex}", step + 1
        units = spark.createDataFrame([(r["unit"], r["n"], step, batch) for r in due], f"unit {unit_type}, n long, step int, batch string")
        part = arrivals.join(units, arrivals[unit].eqNullSafe(units["unit"]), "left_semi")
        new = distinct_tuples(part, "_at", fields)
        before = new.unionByName(kept_of(settled)) if settled else new
        links = link_tuples(before, new, len(fields), threshold, F.col("l_tid") < F.col("r_tid"))
        gone = dropped_by_earlier(links.select(F.col("_ka").alias("id1"), F.col("_kb").alias("id2")), f"{out_dir}/rounds-{batch}")
        new.join(gone, new["_tid"] == gone["id"], "left_anti").write.parquet(f"{kept}/batch={batch}")
        units.write.mode("append").parquet(recorded)
        settled += [(r["unit"], batch) for r in due]
    if not settled:
        return rows.select(id_col, unit).limit(0)
    return kept_of(settled).select(F.col("_tid.id").alias(id_col), F.col("_tid.unit").alias(unit))
