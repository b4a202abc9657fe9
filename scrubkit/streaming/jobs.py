"""Streaming deduplication, streaming quality monitoring, incremental loads and upserts.

Restart safety comes from two mechanisms only: Structured Streaming
checkpoints (progress plus state-store state), and idempotent writes keyed by
a batch or step number (dynamic partition overwrite) followed by a commit
record, so a replayed step rewrites the same partition instead of appending.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubkit.functions.columns import qcol
from scrubkit.functions.text import is_corrector_marker
from scrubkit.sources.tables import table_exists


def group_key(cols: Sequence[str]) -> Column:
    """SHA-256 of the JSON of the columns: equal rows (nulls equal, raw text) share a key."""
    return F.sha2(F.to_json(F.array(*[qcol(c).cast("string") for c in cols])), 256)


def _batch_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path))
    return write


def stream_first_arrivals(stream: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str],
                          carry: Sequence[str], out_dir: str) -> DataFrame:
    """Earliest row (by ``order_cols``) of every group of equal ``key_cols`` over a whole stream.

    A streaming aggregation keeps one state row per group in the checkpointed
    state store; each micro-batch emits the groups it updated, written by batch
    id.  The final answer per group is the minimum over its emissions, so late
    rows are placed by their order columns, not dropped.
    """
    best = F.min(F.struct(*[qcol(c) for c in order_cols], *[qcol(c) for c in carry if c not in order_cols]))
    agg = stream.groupBy(group_key(key_cols).alias("_key")).agg(best.alias("_best"))
    q = (agg.writeStream.outputMode("update").option("checkpointLocation", f"{out_dir}/checkpoint")
         .foreachBatch(_batch_writer(f"{out_dir}/updates")).trigger(availableNow=True).start())
    q.awaitTermination()
    spark = stream.sparkSession
    upd = spark.read.parquet(f"{out_dir}/updates")
    final = upd.groupBy("_key").agg(F.min("_best").alias("_best"))
    return final.select("_best.*")


def stream_hourly_counts(stream: DataFrame, time_col: str, counts: dict[str, Column], out_dir: str) -> DataFrame:
    """Per hour of ``time_col``: row count and the given conditional counts, over a whole stream.

    Hours stay open for good, so a row counts in its own hour however late it
    arrives; the state holds one row per hour.
    """
    t = f"`{time_col}`"
    start = F.expr(f"{t} - make_dt_interval(0, 0, extract(MINUTE FROM {t}), extract(SECOND FROM {t}))")
    agg = (stream.groupBy(start.alias("window_start"))
           .agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(c).alias(k) for k, c in counts.items()]))
    q = (agg.writeStream.outputMode("update").option("checkpointLocation", f"{out_dir}/checkpoint")
         .foreachBatch(_batch_writer(f"{out_dir}/updates")).trigger(availableNow=True).start())
    q.awaitTermination()
    upd = stream.sparkSession.read.parquet(f"{out_dir}/updates")
    # running counts only grow, so the largest emission of an hour is its final value
    final = upd.groupBy("window_start").agg(F.max(F.struct("rows", *counts.keys())).alias("_v"))
    return final.select("window_start", F.expr("window_start + INTERVAL 1 HOUR").alias("window_end"), "_v.*")


def missing_marker(c: str) -> Column:
    v = qcol(c)
    return v.isNull() | is_corrector_marker(v)


def incremental_firsts(spark: SparkSession, rows: DataFrame, unit_col: str, order_cols: Sequence[str],
                       key_cols: Sequence[str], carry: Sequence[str], out_dir: str) -> DataFrame:
    """The earliest row (by ``order_cols``) of every group of equal ``key_cols``, over all deliveries so far.

    Deliveries are told apart by ``unit_col``.  A call reads only those that are
    new or have grown since they were recorded, reduces them to their first row
    per group in one batch, and then records them with the batch.  The result is
    the least row over all recorded batches.  It therefore does not depend on
    how the deliveries were spread over calls, and a stopped call leaves nothing
    that counts.
    """
    recorded, firsts = f"{out_dir}/recorded", f"{out_dir}/firsts"
    now = rows.groupBy(qcol(unit_col).alias("_unit")).agg(F.count(F.lit(1)).alias("_n"))
    if table_exists(spark, recorded):
        before = spark.read.parquet(recorded).groupBy("_unit").agg(F.max("_n").alias("_seen"))
        same = F.col("n._unit").eqNullSafe(F.col("b._unit")) & (F.col("_seen") >= F.col("_n"))
        now = now.alias("n").join(before.alias("b"), same, "left_anti")
    batch = uuid.uuid4().hex
    new = now.withColumn("_batch", F.lit(batch)).collect()  # one row per delivery
    if new:
        due = spark.createDataFrame(new, now.withColumn("_batch", F.lit(batch)).schema)
        part = rows.join(due.select("_unit"), qcol(unit_col).eqNullSafe(F.col("_unit")), "left_semi")
        best = F.min(F.struct(*[qcol(c) for c in order_cols], *[qcol(c) for c in carry if c not in order_cols]))
        part.groupBy(group_key(key_cols).alias("_key")).agg(best.alias("_r")).write.parquet(f"{firsts}/_batch={batch}")
        due.write.mode("append").parquet(recorded)
    done = spark.read.parquet(recorded).select("_batch").distinct()
    kept = spark.read.parquet(firsts).join(done, "_batch", "left_semi")
    return kept.groupBy("_key").agg(F.min("_r").alias("_r")).select("_r.*")


def upsert_latest(spark: SparkSession, target: str, updates: DataFrame, key: str, order_col: str,
                  buckets: int = 64) -> DataFrame:
    """Merge ``updates`` into the table at ``target``: per key the row with the greatest ``order_col``.

    The table is stored in hash buckets of the key; a merge rewrites only the
    buckets the updates touch (read, merge, stage, dynamic overwrite), so it
    updates in place and applying the same input again changes nothing.  Columns
    that only one side has are null in the other's rows.
    """
    base = updates.withColumn("_bucket", F.pmod(F.xxhash64(qcol(key)), F.lit(buckets)))
    if table_exists(spark, target):
        current = spark.read.option("mergeSchema", True).parquet(target)
        touched = base.select("_bucket").distinct()
        base = current.join(touched, "_bucket", "left_semi").unionByName(base, allowMissingColumns=True)
    cols = [c for c in base.columns if c != "_bucket"]
    merged = base.groupBy(qcol(key), "_bucket").agg(F.max_by(F.struct(*[qcol(c) for c in cols]), qcol(order_col)).alias("_r"))
    staged = f"{target}__staging"
    merged.select("_r.*", "_bucket").write.mode("overwrite").parquet(staged)
    (spark.read.parquet(staged).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("_bucket").parquet(target))
    return spark.read.option("mergeSchema", True).parquet(target).drop("_bucket")
