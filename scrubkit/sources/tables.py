"""Named parquet tables in a folder, and where jobs write their outputs."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``.

    A table stored in fewer splits than the session has cores (one large row
    group, say) cannot be read in parallel, so all per-row work before the
    first shuffle would run in one task; such a table is spread round-robin
    over the cores.  Tables with enough splits are returned as scanned.
    """
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        df = df.repartition(cores)
    return df


def shared_dir(spark: SparkSession) -> str:
    """The folder that every executor and the driver can read: ``spark.checkpoint.dir``.

    A session with a local master is one machine, so there the SQL warehouse
    folder serves when the setting is absent.  On a cluster its absence is an
    error, because a local folder would be lost with its executor.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/")


def output_dir(spark: SparkSession, out_dir: str | None, job: str) -> str:
    """``out_dir`` if given, else a fresh run folder for ``job`` under the shared scratch folder."""
    if out_dir:
        return out_dir.rstrip("/")
    return f"{shared_dir(spark)}/scrubkit/{job}/{uuid.uuid4().hex}"


def state_dir(spark: SparkSession, folder: str, job: str) -> str:
    """The folder where a restartable ``job`` over the tables in ``folder`` keeps its state from run to run."""
    return f"{shared_dir(spark)}/scrubkit/{job}/{hashlib.sha1(folder.rstrip('/').encode()).hexdigest()[:16]}"


def cut_lineage(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as parquet under ``folder`` and read it back, ending its lineage."""
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def remove_scratch(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the calling job made itself in this run, in whatever storage it lies."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def table_exists(spark: SparkSession, folder: str) -> bool:
    """Whether ``folder`` exists; any trouble in reaching the storage is raised."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)
