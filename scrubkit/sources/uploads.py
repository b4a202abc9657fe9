"""Parse uploaded text files stored line by line (``upload_lines``) with Spark expressions.

Three layouts: ``header`` (comma-separated, header first, double quotes with
doubled inner quotes), ``headerless`` (comma plus space, fixed census names)
and ``semicolon`` (semicolon-separated, quoted text, header first).  A line
delivered twice counts once, a final carriage return is dropped, blank lines
are skipped, and lines with the wrong field count or an unclosed quote are
set aside with a reason.  Splitting is a JVM expression that reads a line once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Field names of the headerless census layout, in file order.
CENSUS_NAMES = (
    "age", "workclass", "fnlwgt", "education", "education_num", "marital_status", "occupation",
    "relationship", "race", "sex", "capital_gain", "capital_loss", "hours_per_week", "native_country", "income",
)

# Tokens read as null in header-first comma files (the usual CSV reader defaults).
CSV_NULL_TOKENS = (
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan", "<NA>",
    "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)
SEMICOLON_NULL_TOKENS = ("", "NA")
HEADERLESS_NULL_TOKENS = ("?",)

SEPARATORS = {"header": ",", "headerless": ",", "semicolon": ";"}


def _split(line: Column, sep: str) -> Column:
    """Fields from left to right: a quote hides separators until the next quote or the end of the line."""
    field = sep + r'((?:[^"' + sep + r']++|"[^"]*+(?:"|$))*+)'
    return F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(field), F.lit(1))


def unquote(field: Column) -> Column:
    inner = F.regexp_extract(field, r'(?s)^"(.*)"$', 1)
    return F.when(field.rlike(r'(?s)^".*"$'), F.regexp_replace(inner, '""', '"')).otherwise(field)


def parse_fields(line: Column, layout: Column) -> Column:
    """The line's fields, unquoted; headerless fields first lose their leading spaces."""
    comma = _split(line, ",")
    semi = _split(line, ";")
    raw = F.when(layout == "semicolon", semi).otherwise(comma)
    return F.transform(raw, lambda f: unquote(F.when(layout == "headerless", F.regexp_replace(f, "^ +", "")).otherwise(f)))


def null_tokens(values: Column, layout: Column) -> Column:
    def tok(v: Column) -> Column:
        return (F.when((layout == "header") & v.isin(list(CSV_NULL_TOKENS)), F.lit(None))
                .when((layout == "semicolon") & v.isin(list(SEMICOLON_NULL_TOKENS)), F.lit(None))
                .when((layout == "headerless") & v.isin(list(HEADERLESS_NULL_TOKENS)), F.lit(None))
                .otherwise(v))
    return F.transform(values, tok)


def classified_lines(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Every distinct line with its file's layout and dataset, fields, expected count and verdict.

    Columns: file_id, line_no, dataset, layout, raw, is_header, names, fields,
    n_fields, expected, reason (null for an accepted data line).
    """
    distinct = lines.dropDuplicates(["file_id", "line_no"])
    f = files.select("file_id", "layout", "dataset")
    x = distinct.join(f, "file_id").select(
        "file_id", "line_no", "dataset", "layout", F.col("line").alias("raw"),
        F.regexp_replace("line", "\r$", "").alias("_l"),
    )
    x = x.withColumn("fields", parse_fields(F.col("_l"), F.col("layout")))
    has_header = F.col("layout").isin("header", "semicolon")
    headers = x.where(has_header & (F.col("line_no") == 1)).select("file_id", F.col("fields").alias("names"))
    x = x.join(headers, "file_id", "left")
    census_names = F.array(*[F.lit(n) for n in CENSUS_NAMES])
    x = x.withColumn("names", F.when(F.col("layout") == "headerless", census_names).otherwise(F.col("names")))
    x = x.withColumn("is_header", has_header & (F.col("line_no") == 1))
    blank = F.col("_l").rlike("^ *$")
    quotes = F.length("_l") - F.length(F.regexp_replace("_l", '"', ""))
    n = F.when(blank, F.lit(0)).otherwise(F.size("fields"))
    expected = F.size("names")
    reason = (F.when(F.col("is_header"), F.lit(None))
              .when(blank, F.lit("blank"))
              .when(quotes % 2 == 1, F.lit("bad_quote"))
              .when(n < expected, F.lit("too_few"))
              .when(n > expected, F.lit("too_many")))
    return x.select("file_id", "line_no", "dataset", "layout", "raw", "is_header", "names", "fields",
                    n.cast("int").alias("n_fields"), expected.cast("int").alias("expected"), reason.alias("reason"))


def accepted_lines(classified: DataFrame) -> DataFrame:
    """Data lines that parsed into their file's columns, with null tokens applied."""
    ok = classified.where(~F.col("is_header") & F.col("reason").isNull())
    return ok.withColumn("values", null_tokens(F.col("fields"), F.col("layout")))


def rejected_lines(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(
        "file_id", "line_no", "reason", F.col("n_fields").alias("fields"), "expected", "raw")


def long_values(accepted: DataFrame) -> DataFrame:
    """One row per (file_id, line_no, column) with the field value."""
    z = accepted.select("file_id", "line_no", "layout", F.arrays_zip(F.col("names").alias("c"), F.col("values").alias("v")).alias("z"))
    e = z.select("file_id", "line_no", "layout", F.explode("z").alias("e"))
    return e.select("file_id", "line_no", "layout", F.col("e.c").alias("column"), F.col("e.v").alias("value"))


def field_named(name: str, names: str = "names", values: str = "values") -> Column:
    """The field that a line's own header calls ``name``; null when it has no such column, the first when it has several."""
    at = F.array_position(names, F.lit(name)).cast("int")
    return F.when(at > 0, F.get(values, at - 1))


def typed_field(name: str, kind: str) -> Column:
    """As ``field_named``, in a type; a field that isn't a number of that type is null, text stays as written."""
    field = field_named(name)
    pattern = {"bigint": INTEGER_PATTERN, "double": NUMBER_PATTERN}.get(kind)
    return F.when(field.rlike(pattern), field.try_cast(kind)) if pattern else field


INTEGER_PATTERN = r"^[+-]?[0-9]+$"
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def inferred_types(values: DataFrame) -> DataFrame:
    """Per (file_id, column): bigint if all non-null values are integers, double if numbers, else string."""
    g = values.groupBy("file_id", "column").agg(
        F.count_if(F.col("value").isNotNull() & ~F.col("value").rlike(INTEGER_PATTERN)).alias("_ni"),
        F.count_if(F.col("value").isNotNull() & ~F.col("value").rlike(NUMBER_PATTERN)).alias("_nn"),
        F.count("value").alias("_c"),
    )
    t = (F.when(F.col("_c") == 0, F.lit("double")).when(F.col("_ni") == 0, F.lit("bigint"))
         .when(F.col("_nn") == 0, F.lit("double")).otherwise(F.lit("string")))
    return g.select("file_id", "column", t.alias("inferred_type"))
