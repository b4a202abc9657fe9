"""The typo rule: a field-by-field similarity between two values.

Score of two values a, b:
  both null -> 1 (pass); one null -> 0 (fail);
  otherwise both are rendered as text, lower-cased and stripped; equal -> 1;
  different ordered lists of digit runs -> 0 (fail at any threshold);
  otherwise 2 * LCS(a, b) / (|a| + |b|), passing at >= threshold.

Everything but the LCS length runs as Spark expressions.  The LCS length is a
bit-parallel computation (one machine-word pass per character of the second
string) in an Arrow-batched pandas UDF, applied only to pairs that survive the
cheaper JVM-side filters.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scrubkit.functions.text import digit_runs, strip_ws


def lcs_length(a: str, b: str) -> int:
    """Length of the longest common subsequence, bit-parallel over the characters of a."""
    if not a or not b:
        return 0
    masks: dict[str, int] = {}
    for i, ch in enumerate(a):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << len(a)) - 1
    v = full
    for ch in b:
        u = v & masks.get(ch, 0)
        v = (v + u) | (v - u)
    return len(a) - bin(v & full).count("1")


def lcs_ratio(a: str, b: str) -> float:
    if a == b:
        return 1.0
    total = len(a) + len(b)
    return 2.0 * lcs_length(a, b) / total if total else 1.0


def _lcs_ratios(left: pd.Series, right: pd.Series) -> pd.Series:
    """Element-wise LCS ratio of two equally long arrays of normalised strings.

    Elements where either side is null get a null ratio; the caller decides
    those cases by the null rule.
    """
    out = []
    for la, ra in zip(left, right):
        if la is None or ra is None:
            out.append(None)
            continue
        out.append([
            None if (x is None or y is None) else lcs_ratio(x, y)
            for x, y in zip(la, ra)
        ])
    return pd.Series(out)


# Ship this module's code with the UDF so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Marked nondeterministic so the optimizer evaluates it once per row instead of
# copying it into every filter and projection that reads its result.
lcs_ratios = F.pandas_udf(_lcs_ratios, T.ArrayType(T.DoubleType())).asNondeterministic()


def normalized_field(c: Column) -> Column:
    """Lower-cased, stripped text form of an already rendered field."""
    return F.lower(strip_ws(c))


def field_veto(a: Column, b: Column) -> Column:
    """True when the pair fails whatever the threshold: one null, or digit runs differ."""
    one_null = a.isNull() != b.isNull()
    return one_null | (a.isNotNull() & b.isNotNull() & (digit_runs(a) != digit_runs(b)))


def score_expr(a: Column, b: Column, ratio: Column) -> Column:
    """Score of one field from normalised values and their precomputed LCS ratio."""
    return (
        F.when(a.isNull() & b.isNull(), F.lit(1.0))
        .when(a.isNull() | b.isNull(), F.lit(0.0))
        .when(a == b, F.lit(1.0))
        .when(digit_runs(a) != digit_runs(b), F.lit(0.0))
        .otherwise(ratio)
    )


def pass_expr(a: Column, b: Column, score: Column, threshold: Column | float) -> Column:
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return (
        F.when(a.isNull() & b.isNull(), F.lit(True))
        .when(field_veto(a, b), F.lit(False))
        .otherwise(score >= t)
    )
