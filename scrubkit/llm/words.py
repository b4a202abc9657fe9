"""Column expressions over the words of a text: runs of anything but ASCII white space."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """The words of ``text`` in order; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"{SPACE}+"), "")


def shingle_hashes(tokens: Column, size: int) -> Column:
    """A 64-bit hash of every run of ``size`` words; empty when there are fewer words."""
    def hashes(w: Column) -> Column:
        last = F.size(w) - size
        run = lambda i: F.xxhash64(*[w[i + k] for k in range(size)])
        return F.when(last >= 0, F.transform(F.sequence(F.lit(0), last), run)).otherwise(F.array().cast("array<bigint>"))

    return let(tokens, hashes)
