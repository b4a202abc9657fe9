"""Column naming, type dispatch and small DataFrame helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGRAL_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FRACTIONAL_TYPES = (T.FloatType, T.DoubleType, T.DecimalType)


def qcol(name: str) -> Column:
    """Reference a column by its exact name, dots and hyphens included."""
    return F.col("`" + name.replace("`", "``") + "`")


def dtype_of(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def is_string(dt: T.DataType) -> bool:
    return isinstance(dt, (T.StringType, T.VarcharType, T.CharType))


def is_integral(dt: T.DataType) -> bool:
    return isinstance(dt, INTEGRAL_TYPES)


def is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, INTEGRAL_TYPES + FRACTIONAL_TYPES)


def string_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields if is_string(f.dataType) and f.name not in skip]


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields if is_numeric(f.dataType) and f.name not in skip]


def other_columns(df: DataFrame, exclude: Iterable[str]) -> list[str]:
    skip = set(exclude)
    return [c for c in df.columns if c not in skip]


def null_safe_equal(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def long_form(values: dict[str, Column], name_col: str = "column", value_col: str = "value") -> Column:
    """An array of (name, value) structs, for turning one wide row into rows via inline."""
    return F.array(*[
        F.struct(F.lit(k).alias(name_col), v.alias(value_col)) for k, v in values.items()
    ])


def plain_number(text: Column) -> Column:
    """Numbers that Spark writes with an exponent (``1.23E8``) in plain digits; any other text as it is."""
    plain = F.regexp_replace(text.try_cast("decimal(38,16)").cast("string"), r"(\.[0-9]+?)0+$", "$1")
    return F.when(text.rlike(r"^-?[0-9]\.[0-9]+E-?[0-9]+$"), F.coalesce(plain, text)).otherwise(text)


def render_text(c: Column, dt: T.DataType) -> Column:
    """Render a value as text the way a plain print would show it.

    Whole-valued floating numbers drop their fraction (``5191.0`` becomes
    ``5191``), booleans become ``true``/``false``, text is unchanged.
    """
    if is_string(dt):
        return c
    if isinstance(dt, T.BooleanType):
        return F.when(c, F.lit("true")).when(~c, F.lit("false"))
    if is_integral(dt):
        return c.cast("string")
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        d = c.cast("double")
        whole = (d == F.floor(d)) & (F.abs(d) < F.lit(1e15))
        return F.when(F.isnan(d), F.lit("nan")).when(whole, d.cast("long").cast("string")).otherwise(d.cast("string"))
    if isinstance(dt, T.DecimalType):
        d = c
        whole = d == F.floor(d)
        return F.when(whole, F.floor(d).cast("string")).otherwise(
            F.regexp_replace(d.cast("string"), r"0+$", ""))
    return c.cast("string")
