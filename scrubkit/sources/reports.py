"""Cleaned-table CSV output and JSON reports written by Spark."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scrubkit.functions.columns import qcol


def csv_ready(df: DataFrame) -> DataFrame:
    """Booleans as True/False text, everything else as is."""
    return df.select(*[
        (F.when(qcol(f.name), F.lit("True")).when(~qcol(f.name), F.lit("False")).alias(f.name)
         if isinstance(f.dataType, T.BooleanType) else qcol(f.name))
        for f in df.schema.fields
    ])


CSV_OPTIONS = {"quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_csv(df: DataFrame, path: str) -> None:
    """A folder of CSV files, each starting with the header; fields quoted only when needed."""
    csv_ready(df).write.mode("overwrite").option("header", True).options(**CSV_OPTIONS).csv(path)


def csv_lines(df: DataFrame) -> DataFrame:
    """``line``: every row as ``write_csv`` writes it, one row each even where a field holds a line feed."""
    ready = csv_ready(df)
    return ready.select(F.to_csv(F.struct(*[qcol(c) for c in ready.columns]), CSV_OPTIONS).alias("line"))


def write_json_report(report: DataFrame, path: str) -> None:
    """Write a one-row report DataFrame as a single JSON document."""
    report.coalesce(1).write.mode("overwrite").option("ignoreNullFields", False).json(path)


def write_json_text(doc: Column, one_row: DataFrame, path: str) -> None:
    one_row.select(doc.alias("value")).coalesce(1).write.mode("overwrite").text(path)
