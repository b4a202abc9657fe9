"""Missing cells filled with the usual value of their column."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubkit.functions.columns import is_string, qcol
from scrubkit.functions.text import is_profiler_missing
from scrubkit.operators.quantiles import exact_quantiles, fences


def fill_values(df: DataFrame, cols: Sequence[str]) -> dict[str, object]:
    """Per column the lower median of its numbers, or its most frequent text (of equals the first in code-point order).

    Missing cells don't count; in text columns these include the markers of the
    profiler.  A column without values has none to fill with.
    """
    numbers = [c for c in cols if not is_string(df.schema[c].dataType)]
    texts = [c for c in cols if is_string(df.schema[c].dataType)]
    found: dict[str, object] = dict.fromkeys(cols)
    if numbers:
        row = df.agg(*[x for i, c in enumerate(numbers) for x in (F.count(qcol(c)).alias(f"n{i}"), fences(qcol(c), [0.5]).alias(f"f{i}"))]).first()
        counts, marks = ({c: row[f"{k}{i}"] for i, c in enumerate(numbers)} for k in "nf")
        found |= {c: v[0] for c, v in exact_quantiles(df, {c: qcol(c) for c in numbers}, counts, marks, [0.5], interpolate=False).items()}
    if texts:
        cells = F.array(*[F.struct(F.lit(c).alias("column"), F.when(~is_profiler_missing(qcol(c), True), qcol(c)).alias("value")) for c in texts])
        counts = df.select(F.inline(cells)).where("value is not null").groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
        best = counts.groupBy("column").agg(F.min(F.struct(-F.col("n"), "value")).alias("best"))
        found |= {r["column"]: r["value"] for r in best.select("column", "best.value").collect()}  # one row per column
    return found


def fill_missing(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """``df`` with missing cells replaced by ``values``, and ``filled``: the names of the columns filled in each row, in table order."""
    cols = [c for c in df.columns if values.get(c) is not None]
    missing = {c: is_profiler_missing(qcol(c), is_string(df.schema[c].dataType)) for c in cols}
    names = F.filter(F.array(*[F.when(missing[c], F.lit(c)) for c in cols]).cast("array<string>"), lambda c: c.isNotNull())
    return df.select(*[F.when(missing[c], F.lit(values[c]).cast(df.schema[c].dataType)).otherwise(qcol(c)).alias(c) if c in missing else qcol(c)
                       for c in df.columns], names.alias("filled"))
