"""Which records stay when each arrival is compared with those kept before it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubkit.sources.tables import cut_lineage, remove_scratch


def dropped_by_earlier(links: DataFrame, work_dir: str) -> DataFrame:
    """``id`` of every record that matches an earlier record that stays.

    ``links`` has one row per matching pair, ``id1`` before ``id2`` in order of
    arrival.  A dropped record drops nothing.  Records are decided in rounds:
    one without an undecided earlier match stays and drops its later matches.
    The first record that is undecided always settles in a round, and long
    chains of records that each hang on the one before need many rounds; links
    between settled records are gone by then.  ``work_dir`` must be a new folder
    of this run.
    """
    spark = links.sparkSession
    open_links = cut_lineage(links.select("id1", "id2").distinct(), f"{work_dir}/links0")
    dropped, i = [], 0
    while not open_links.isEmpty():
        stay = open_links.select("id1").distinct().join(open_links.select(F.col("id2").alias("id1")), "id1", "left_anti")
        gone = cut_lineage(open_links.join(stay, "id1", "left_semi").select(F.col("id2").alias("id")).distinct(), f"{work_dir}/dropped{i}")
        dropped.append(f"{work_dir}/dropped{i}")
        rest = open_links.join(gone.withColumnRenamed("id", "id1"), "id1", "left_anti").join(gone.withColumnRenamed("id", "id2"), "id2", "left_anti")
        i += 1
        open_links = cut_lineage(rest, f"{work_dir}/links{i}")
        remove_scratch(spark, f"{work_dir}/links{i - 1}")
    return spark.read.parquet(*dropped) if dropped else open_links.select(F.col("id2").alias("id"))
