"""Misspellings learnt from how often each spelling occurs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubkit.functions.columns import qcol
from scrubkit.functions.text import is_corrector_marker, strip_ws
from scrubkit.operators.fuzzy import distinct_tuples, link_tuples


def learn_misspellings(df: DataFrame, cols: Sequence[str], threshold: float = 0.8, times: int = 10) -> DataFrame:
    """``column_name, variant, value, occurrences`` for every spelling in ``cols`` that looks like a far more frequent one.

    Spellings are compared within their column, lower-cased and stripped; nulls
    and missing-value markers are left out.  A spelling is wrong when one that
    passes the typo rule at ``threshold`` is at least ``times`` as frequent.  Its
    ``value`` is the most similar such spelling that isn't wrong itself (of equals
    the more frequent, then the first in code-point order), null when there is none.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.when(~is_corrector_marker(qcol(c)), F.lower(strip_ws(qcol(c)))).alias("value")) for c in cols])
    counts = df.select(F.inline(cells)).where("value is not null").groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    spellings = distinct_tuples(counts.withColumn("id", F.struct("column", "value", "n")), "id", ["value"], exact_cols=["column"])
    links = link_tuples(spellings, spellings, 1, threshold, F.col("r_tid")["n"] >= times * F.col("l_tid")["n"]).select(
        F.col("_ka").alias("wrong"), F.col("_kb").alias("usual"), "similarity")
    wrong = links.select("wrong").distinct()
    right = links.join(wrong.withColumnRenamed("wrong", "usual"), "usual", "left_anti")
    best = right.groupBy("wrong").agg(F.min_by("usual.value", F.struct(-F.col("similarity"), -F.col("usual.n"), F.col("usual.value"))).alias("value"))
    return wrong.join(best, "wrong", "left").select(F.col("wrong.column").alias("column_name"), F.col("wrong.value").alias("variant"), "value",
                                                    F.col("wrong.n").alias("occurrences"))
