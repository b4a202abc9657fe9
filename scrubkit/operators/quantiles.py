"""Exact quantiles of many columns without a whole column in one task.

A sketch first places fences around every wanted quantile, ever closer to it.
A second pass keeps only the values between the fences next to the wanted
ranks; any other value is counted under the fence below it.  Equal values are
counted together before the shuffle, so each column's running total covers a
small share of its values, whatever their distribution.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 10000  # the sketch's rank error is at most one part in this many
_STEPS = tuple(2.0 ** -j for j in range(2, 13))


def fence_fractions(quantiles: Sequence[float]) -> list[float]:
    """Fractions at which a sketch has to be read: both ends, and halving distances around every quantile."""
    around = {min(1.0, max(0.0, q + side * step)) for q in quantiles for step in _STEPS for side in (-1, 1)}
    return sorted(around | {0.0, 1.0})


def fences(value: Column, quantiles: Sequence[float]) -> Column:
    """Aggregate: approximate values at ``fence_fractions``; the first and last are the true extremes."""
    inner = F.percentile_approx(value, fence_fractions(quantiles)[1:-1], ACCURACY)
    return F.concat(F.array(F.min(value)), inner, F.array(F.max(value)))


def _ranges(count: int, found: Sequence[float], quantiles: Sequence[float]) -> list[tuple[float, float]]:
    """Disjoint ascending value ranges that surely hold the order statistics next to every quantile."""
    fractions, out = fence_fractions(quantiles), []
    slack = 2 / count + 2 / ACCURACY
    for q in sorted(quantiles):
        low = max((i for i, f in enumerate(fractions) if f <= q - slack), default=0)
        high = min((i for i, f in enumerate(fractions) if f >= q + slack), default=len(fractions) - 1)
        if out and found[low] <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], found[high]))
        else:
            out.append((found[low], found[high]))
    return out


def exact_quantiles(df: DataFrame, values: Mapping[str, Column], counts: Mapping[str, int],
                    found: Mapping[str, Sequence[float]], quantiles: Sequence[float], interpolate: bool = True) -> dict[str, list[float]]:
    """Quantiles of every expression in ``values``, interpolated linearly at rank ``q * (count - 1)``.

    Without ``interpolate`` the value at the rank below is returned as it stands.

    ``counts`` and ``found`` hold each expression's number of non-null values
    and its ``fences``.  Expressions without values are left out.
    """
    names = [c for c in values if counts[c]]
    if not names:
        return {}
    cells, wanted = [], []
    for i, c in enumerate(names):
        ranges, x = _ranges(counts[c], found[c], quantiles), values[c]
        kept = F.when(x < F.lit(ranges[0][0]), F.lit(ranges[0][0]))
        for (low, high), following in zip(ranges, ranges[1:] + [None]):
            kept = kept.when(x <= F.lit(high), x)
            if following:
                kept = kept.when(x < F.lit(following[0]), F.lit(high))
        cells.append(F.struct(F.lit(i).alias("i"), F.when(x.isNotNull(), kept.otherwise(F.lit(ranges[-1][1]))).alias("v")))
        ranks = [q * (counts[c] - 1) for q in quantiles]
        wanted.append(F.array(*[F.lit(int(r)).cast("long") for q in ranks for r in (math.floor(q), math.ceil(q))]))
    tally = df.select(F.inline(F.array(*cells))).where(F.col("v").isNotNull()).groupBy("i", "v").agg(F.count(F.lit(1)).alias("n"))
    upto = F.sum("n").over(Window.partitionBy("i").orderBy("v").rowsBetween(Window.unboundedPreceding, 0))
    ranked = tally.select("i", "v", upto.alias("upto"), F.array(*wanted)[F.col("i")].alias("ranks"))
    at = [F.min(F.when(F.col("upto") > F.col("ranks")[k], F.col("v"))) for k in range(2 * len(quantiles))]
    out = {}
    for r in ranked.groupBy("i").agg(F.array(*at).alias("at")).collect():  # one row per column
        name, result = names[r["i"]], []
        for k, q in enumerate(quantiles):
            rank, (low, high) = q * (counts[name] - 1), r["at"][2 * k:2 * k + 2]
            part = rank - math.floor(rank)
            result.append(low if low == high or not interpolate else (1 - part) * low + part * high)
        out[name] = result
    return out
