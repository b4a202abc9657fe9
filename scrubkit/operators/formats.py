"""Format correction: fit column-level decisions, then apply them as one projection per stage.

Stages run in order, each fitted on the previous stage's output:

1. missing markers -> null (always on);
2. string normalisation (strip, delimiters, collapse whitespace, case),
   guarded by range and notation tests on each column's first values;
3. date standardisation to dd/MM/yyyy text;
4. type correction: text to numbers, else to booleans.

Fitting needs only small things on the driver: flags of each column's first
n non-null values (one ordered prefix for all columns, plus one rescan for
sparse columns) and one aggregate of per-column counts.  Every changed-cell
count of every stage is a flag column summed in one final aggregate.

A fitted chain writes the table once, after stage 3: deciding types, the log and
the corrected table all read that copy, so the text stages run once per value.
Those stages treat all columns as one array, which keeps the generated code
small enough for the JVM to compile it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scrubkit.functions.columns import is_string, qcol, render_text
from scrubkit.functions.dates import date_like_name, parse_date, standardize_date_text
from scrubkit.functions.text import (
    TOKEN_PATTERN, apply_case, bool_token, collapse_each, collapse_ws, is_corrector_marker, is_marker_text, is_notation_value, is_range_value, is_tidy,
    normalize_ws, numeric_text, strip_each, strip_ws,
)
from scrubkit.sources.tables import cut_lineage, output_dir

OP_MISSING = "missing_value_standardization"
OP_DATES = "date_standardization (dd/mm/yyyy)"
OP_NUMERIC = "type_correction (object -> numeric)"
OP_BOOL = "type_correction (object -> bool)"
ALL_COLUMNS = "all_columns"
LOG_SCHEMA = "seq int, column string, operation string, cells_affected bigint"


def string_label(case: str | None, punctuation: bool) -> str | None:
    parts = []
    if case and case != "none":
        parts.append(f"case={case}")
    if punctuation:
        parts.append("punctuation=normalized")
    return f"string_normalization ({', '.join(parts)})" if parts else None


@dataclass(frozen=True)
class CorrectionConfig:
    """Options of the correction chain; every field has the usual default."""

    normalize_strings: bool = True
    string_case: str | None = "lower"
    normalize_punctuation: bool = True
    standardize_dates: bool = True
    date_columns: tuple[str, ...] | None = None
    correct_types: bool = True
    trust_date_names: bool = False
    classify_sample: int = 50
    delimiter_sample: int = 100
    date_sample: int = 100
    # Further date layouts: pairs of a Spark datetime pattern and the shape (a regular expression) of its values.
    date_layouts: tuple[tuple[str, str], ...] = ()


@dataclass
class _Flag:
    column: str
    operation: str
    flag: str


class CorrectionResult:
    """Corrected table (lazy), the column decisions behind it, and what changed."""

    def __init__(self, chain: _Chain, explained: Callable[[], _Chain] | None = None) -> None:
        self._chain = chain
        self._explained = explained or (lambda: chain)
        self.df = chain.output()
        self.decisions = chain.decisions

    @cached_property
    def log(self) -> DataFrame:
        """Cells changed per stage and column; counted over the whole table when first asked for."""
        return self._chain.log(self.df.sparkSession)

    def changed_cells(self) -> DataFrame:
        """One row per changed cell: the id, ``column``, its text ``before`` and ``after``, and the ``operations`` that changed it, in order."""
        return self._explained().changed_cells()


# ---------------------------------------------------------------------------
# first non-null values per column


def first_rows_sample(df: DataFrame, id_col: str, cols: Sequence[str], n: int,
                      present=lambda v: v.isNotNull()) -> DataFrame:
    """A small local frame holding, for every column, its first ``n`` present values in id order.

    One ordered prefix (a top-k, no full sort) serves all columns; each column
    with fewer than ``n`` present values in it adds its own first ``n`` present
    rows from a filtered rescan.  The result is bounded by the prefix size plus
    ``n`` rows per sparse column, whatever the table size.
    """
    spark = df.sparkSession
    cols = list(cols)
    prefix_rows = max(4 * n, 256)
    sel = [qcol(id_col).alias("_id"), *[qcol(c) for c in cols]]
    got = df.select(*sel).orderBy("_id").limit(prefix_rows).collect()
    schema = df.select(*sel).schema
    rows, sparse = [tuple(r) for r in got], []
    if len(got) == prefix_rows:
        counts = spark.createDataFrame(got, schema).agg(
            *[F.count_if(present(qcol(c))).alias(f"_n{i}") for i, c in enumerate(cols)]).first()
        sparse = [i for i, c in enumerate(cols) if counts[f"_n{i}"] < n]
    if sparse:
        # each value comes from one place only: sparse columns from their own rescans, all others from the prefix
        rows = [tuple(None if i - 1 in sparse else v for i, v in enumerate(r)) for r in rows]
        parts = [df.where(present(qcol(cols[k]))).select(qcol(id_col).alias("_id"), *[
            (qcol(c) if i == k else F.lit(None).cast(schema[i + 1].dataType)).alias(c) for i, c in enumerate(cols)])
            .orderBy("_id").limit(n) for k in sparse]
        rows += [tuple(r) for r in reduce(DataFrame.unionAll, parts).collect()]
    rows.sort(key=lambda r: (r[0] is not None, r[0]) if r[0] is not None else (False, 0))
    return spark.createDataFrame(rows, schema).withColumnRenamed("_id", id_col)


def first_values_flags(df: DataFrame, id_col: str, cols: Sequence[str], flags: dict[str, callable],
                       n: int, sampled: bool = False) -> dict[str, list[dict]]:
    """For each column, flags of its first ``n`` non-null values in id order.

    The flags are computed on a bounded sample (see ``first_rows_sample``), so
    the flag expressions never run over the whole table.  With ``sampled`` the
    given frame already is such a sample.  Only booleans reach the driver.
    """
    if not cols:
        return {}
    small = df if sampled else first_rows_sample(df, id_col, cols, n)
    # One lambda over the array of columns: the flag expression is built once, not once per
    # column, which keeps the generated code small for a frame of a few hundred rows.
    per_value = lambda v: F.struct(v.isNotNull().alias("_nn"), *[fn(v).alias(k) for k, fn in flags.items()])
    values = F.array(*[qcol(c).cast("string") for c in cols])
    got = small.select(qcol(id_col).alias("_id"), F.transform(values, per_value).alias("_f")).collect()
    got.sort(key=lambda r: r["_id"])
    return {c: [r["_f"][i].asDict() for r in got if r["_f"][i]["_nn"]][:n] for i, c in enumerate(cols)}


def _share(vals: list[dict], key: str) -> float | None:
    if not vals:
        return None
    return sum(1 for v in vals if v[key]) / len(vals)


# ---------------------------------------------------------------------------
# stages; each returns the new frame (with flag columns) and its flags


class _Chain:
    def __init__(self, df: DataFrame, id_col: str, protect: Sequence[str], sample_n: int = 0, decisions: dict | None = None):
        self.columns = list(df.columns)
        self.id_col = id_col
        self.protect = set(protect) | {id_col}
        self.df = df
        self.flags: list[_Flag] = []
        self.decisions: dict = {}
        self.given = decisions  # fitted on another table; nothing is fitted then
        self.texts = self.text_columns()
        self.df = df.select("*", F.array(*[qcol(c) for c in self.texts]).cast("array<string>").alias("__before"))
        self.carried = ["__before"]
        self._n = 0
        # A bounded sample of the text columns that every first-values fit runs on.  Present
        # values are those the missing-value stage keeps; later fitted stages never null a value.
        self.fit = None
        if sample_n:
            text = self.text_columns()
            self.fit = first_rows_sample(df, id_col, text, sample_n,
                                         present=lambda v: v.isNotNull() & ~is_corrector_marker(v))
            self.fit_columns = [id_col] + text

    def text_columns(self) -> list[str]:
        return [c for c in self.columns if c not in self.protect and is_string(self.df.schema[c].dataType)]

    def first_values(self, cols: Sequence[str], flags: dict, n: int) -> dict[str, list[dict]]:
        if self.fit is not None:
            return first_values_flags(self.fit, self.id_col, cols, flags, n, sampled=True)
        return first_values_flags(self.df, self.id_col, cols, flags, n)

    def _flag_name(self) -> str:
        self._n += 1
        return f"__flag{self._n}"

    def apply(self, new: dict[str, Column], changed: dict[str, tuple[str, Column]]):
        """Replace columns by ``new`` and add one flag column per entry of ``changed``."""
        keep_flags = [f.flag for f in self.flags]
        sel = [(new[c].alias(c) if c in new else qcol(c)) for c in self.columns]
        extra = []
        for c, (op, cond) in changed.items():
            name = self._flag_name()
            extra.append(cond.alias(name))
            self.flags.append(_Flag(c, op, name))
        self.df = self.df.select(*sel, *self.carried, *[F.col(f) for f in keep_flags], *extra)
        if self.fit is not None:
            self.fit = self.fit.select(*[(new[c].alias(c) if c in new else qcol(c)) for c in self.fit_columns])

    def apply_array(self, cols: Sequence[str], new: Column, changed: Callable[[Column, Column], Column], operation: str | None) -> None:
        """Replace ``cols`` by the elements of the array ``new``; ``changed`` compares a value with its new one."""
        if not cols:
            return self.apply({}, {})
        self.df = self.df.withColumn("__new", new)
        if self.fit is not None:
            self.fit = self.fit.withColumn("__new", new)
        values = {c: F.col("__new")[i] for i, c in enumerate(cols)}
        self.apply(values, {c: (operation, changed(qcol(c), v)) for c, v in values.items()} if operation else {})

    def write(self, folder: str) -> None:
        """Write what the stages have made so far and go on from there; texts from before the first stage are left out."""
        self.carried = []
        self.df = cut_lineage(self.df.drop("__before"), folder)

    def output(self) -> DataFrame:
        return self.df.select(*[qcol(c) for c in self.columns])

    def changed_cells(self) -> DataFrame:
        def cell(i: int, c: str) -> Column:
            done = F.array(*[F.when(F.col(f.flag), F.lit(f.operation)) for f in self.flags if f.column == c]).cast("array<string>")
            return F.struct(F.lit(c).alias("column"), F.col("__before")[i].alias("before"), render_text(qcol(c), self.df.schema[c].dataType).alias("after"),
                            F.filter(done, lambda o: o.isNotNull()).alias("operations"))

        kind = "array<struct<column:string,before:string,after:string,operations:array<string>>>"
        cells = F.array(*[cell(i, c) for i, c in enumerate(self.texts)]).cast(kind)
        return self.df.select(qcol(self.id_col), F.inline(F.filter(cells, lambda x: F.size(x["operations"]) > 0)))

    def log(self, spark: SparkSession) -> DataFrame:
        if not self.flags:
            return spark.createDataFrame([], LOG_SCHEMA)
        sums = self.df.agg(*[F.count_if(F.col(f.flag)).alias(f.flag) for f in self.flags]).collect()[0]
        # the missing-value stage is one total over all columns
        entries: list[tuple[str, str, int]] = []
        missing_total = sum(sums[f.flag] for f in self.flags if f.operation == OP_MISSING)
        if missing_total > 0:
            entries.append((ALL_COLUMNS, OP_MISSING, int(missing_total)))
        for f in self.flags:
            if f.operation != OP_MISSING and sums[f.flag] > 0:
                entries.append((f.column, f.operation, int(sums[f.flag])))
        return spark.createDataFrame(
            [(i + 1, c, op, n) for i, (c, op, n) in enumerate(entries)], LOG_SCHEMA
        )


def _missing_stage(ch: _Chain) -> None:
    cols = ch.text_columns()
    new = F.transform(F.array(*[qcol(c) for c in cols]), lambda v: F.when(~is_marker_text(v), v))
    ch.apply_array(cols, new, lambda v, nv: v.isNotNull() & nv.isNull(), OP_MISSING)


def _string_decisions(ch: _Chain, cols: Sequence[str], punctuation: bool, cfg: CorrectionConfig) -> dict[str, dict]:
    """Per column, from its first values: whether it holds ranges or a notation, and whether its delimiters become spaces."""
    flags = {
        "rng": is_range_value,
        "nota": is_notation_value,
        "dot": lambda v: v.contains("."),
        "und": lambda v: v.contains("_"),
    }
    firsts, decisions = ch.first_values(cols, flags, max(cfg.classify_sample, cfg.delimiter_sample)), {}
    for c in cols:
        head = firsts[c][: cfg.classify_sample]
        wide = firsts[c][: cfg.delimiter_sample]
        rng = (_share(head, "rng") or 0.0) > 0.5
        nota = (_share(head, "nota") or 0.0) > 0.3
        delim = punctuation and not rng and not nota and any(v["dot"] for v in wide) and any(v["und"] for v in wide)
        decisions[c] = {"range": rng, "notation": nota, "delimiters": delim}
    return decisions


def _string_stage(ch: _Chain, case: str | None, punctuation: bool, cfg: CorrectionConfig) -> None:
    cols = ch.text_columns()
    decisions = ch.given["strings"] if ch.given else _string_decisions(ch, cols, punctuation, cfg)
    texts = F.array(*[qcol(c) for c in cols])
    if spaced := [i for i, c in enumerate(cols) if decisions[c]["delimiters"]]:
        texts = F.transform(strip_each(texts), lambda t, i: F.when(i.isin(spaced), F.translate(t, "._", "  ")).otherwise(t))
        new = collapse_each(texts)
    else:
        new = F.transform(texts, lambda t: F.when(is_tidy(t), t).otherwise(normalize_ws(t)))
    if as_is := [i for i, c in enumerate(cols) if decisions[c]["notation"]]:
        new = F.transform(new, lambda t, i: F.when(i.isin(as_is), t).otherwise(apply_case(t, case)))
    else:
        new = F.transform(new, lambda t: apply_case(t, case))
    ch.decisions["strings"] = decisions
    ch.apply_array(cols, new, lambda v, t: ~v.eqNullSafe(t), string_label(case, punctuation))


def date_decisions(df: DataFrame, id_col: str, cols: Sequence[str], n: int = 100) -> dict[str, float | None]:
    """Share of each text column's first ``n`` non-null values that parse as dates."""
    firsts = first_values_flags(df, id_col, cols, {"ok": lambda v: parse_date(v).isNotNull()}, n)
    return {c: _share(firsts[c], "ok") for c in cols}


def _date_stage(ch: _Chain, cfg: CorrectionConfig) -> None:
    text = ch.text_columns()
    if ch.given:
        targets = ch.given["date_columns"]
    elif cfg.date_columns is not None:
        targets = [c for c in cfg.date_columns if c in text]
    else:
        firsts = ch.first_values(text, {"ok": lambda v: parse_date(v, cfg.date_layouts).isNotNull()}, cfg.date_sample)
        shares = {c: _share(firsts[c], "ok") for c in text}
        targets = [c for c in text if (shares[c] or 0.0) > 0.5 or (cfg.trust_date_names and date_like_name(c))]
        ch.decisions["date_shares"] = shares
    ch.decisions["date_columns"] = targets
    new, changed = {}, {}
    for c in targets:
        v = qcol(c)
        nv = standardize_date_text(v, cfg.date_layouts)
        new[c] = nv
        changed[c] = (OP_DATES, ~v.eqNullSafe(nv))
    ch.apply(new, changed)


def whole_number(v):
    """The text as BIGINT without passing through floating point; null unless it is whole and in range."""
    exact = numeric_text(v).try_cast("decimal(30,10)")
    whole = exact.cast("decimal(20,0)")  # both fit one common type; a wider one would round fractions away before comparing
    return F.when(exact == whole, whole.try_cast("long"))


def type_decisions(df: DataFrame, cols: Sequence[str]) -> dict[str, dict]:
    """Counted over all rows: numeric parse share, wholeness and boolean candidacy per column."""
    if not cols:
        return {}
    # Equal values are counted together first, so that each is parsed once however often it occurs.
    cells = F.array(*[F.struct(F.lit(i).alias("i"), qcol(c).cast("string").alias("v")) for i, c in enumerate(cols)])
    counts = df.select(F.inline(cells)).where(F.col("v").isNotNull()).groupBy("i", "v").agg(F.count(F.lit(1)).alias("n"))
    number, token = numeric_text(F.col("v")), F.col("v").rlike(TOKEN_PATTERN)
    total = lambda cond: F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0))
    found = counts.groupBy("i").agg(
        F.sum("n").alias("nn"), total(number.isNotNull()).alias("np"),
        F.coalesce(F.bool_and(F.when(number.isNotNull(), whole_number(number).isNotNull())), F.lit(True)).alias("wh"),
        total(~token).alias("nb"), F.count_if(token).alias("bv")).collect()  # one row per column
    empty = {"nn": 0, "np": 0, "wh": True, "nb": 0, "bv": 0}
    rows = {r["i"]: r for r in found}
    out = {}
    for i, c in enumerate(cols):
        row = rows.get(i, empty)
        nn, npar = row["nn"], row["np"]
        numeric = nn > 0 and npar / nn > 0.8
        boolean = (not numeric) and nn > 0 and row["nb"] == 0 and 1 <= row["bv"] <= 2
        out[c] = {"numeric": numeric, "integral": bool(row["wh"]), "boolean": boolean,
                  "non_null": nn, "parsed": npar}
    return out


def _type_stage(ch: _Chain) -> None:
    cols = ch.text_columns()
    dec = ch.given["types"] if ch.given else type_decisions(ch.df, cols)
    ch.decisions["types"] = dec
    new, changed = {}, {}
    for c in cols:
        v = qcol(c)
        d = dec[c]
        if d["numeric"]:
            num = numeric_text(v).try_cast("double")
            nv = whole_number(v) if d["integral"] else num
            shown = nv.cast("string")
            new[c] = nv
            changed[c] = (OP_NUMERIC, ~v.eqNullSafe(shown))
        elif d["boolean"]:
            nv = bool_token(v)
            new[c] = nv
            changed[c] = (OP_BOOL, v.isNotNull())
    ch.apply(new, changed)


# ---------------------------------------------------------------------------
# public entry points


def _run_stages(df: DataFrame, id_col: str, cfg: CorrectionConfig, protect: Sequence[str], decisions: dict | None, work_dir: str | None = None) -> _Chain:
    n = max(cfg.classify_sample, cfg.delimiter_sample, cfg.date_sample)
    fitted = decisions is None and (cfg.normalize_strings or cfg.standardize_dates)
    ch = _Chain(df, id_col, protect, sample_n=n if fitted else 0, decisions=decisions)
    _missing_stage(ch)
    if cfg.normalize_strings:
        _string_stage(ch, cfg.string_case, cfg.normalize_punctuation, cfg)
    if cfg.standardize_dates:
        _date_stage(ch, cfg)
    if decisions is None:
        ch.write(output_dir(df.sparkSession, work_dir, "corrected_texts"))
    if cfg.correct_types:
        _type_stage(ch)
    return ch


def correct_formats(df: DataFrame, id_col: str, config: CorrectionConfig | None = None,
                    protect: Sequence[str] = (), decisions: dict | None = None, work_dir: str | None = None) -> CorrectionResult:
    """Run the correction chain; ``protect`` columns (and the id) are never touched.

    With the ``decisions`` of an earlier run over a table with the same text
    columns, nothing is fitted: columns keep the formats and types decided there
    and values that don't fit become null.  Otherwise the table is written once
    under ``work_dir`` (a new folder in the shared scratch folder by default).
    """
    cfg = config or CorrectionConfig()
    ch = _run_stages(df, id_col, cfg, protect, decisions, work_dir)
    return CorrectionResult(ch, lambda: _run_stages(df, id_col, cfg, protect, ch.decisions))


def standardize_missing(df: DataFrame, id_col: str, protect: Sequence[str] = ()) -> CorrectionResult:
    ch = _Chain(df, id_col, protect)
    _missing_stage(ch)
    return CorrectionResult(ch)


def normalize_strings(df: DataFrame, id_col: str, case: str | None = "lower", punctuation: bool = True,
                      protect: Sequence[str] = (), config: CorrectionConfig | None = None) -> CorrectionResult:
    ch = _Chain(df, id_col, protect)
    _string_stage(ch, case, punctuation, config or CorrectionConfig())
    return CorrectionResult(ch)


def standardize_dates(df: DataFrame, id_col: str, date_columns: Sequence[str] | None = None,
                      protect: Sequence[str] = ()) -> CorrectionResult:
    cfg = CorrectionConfig(date_columns=tuple(date_columns) if date_columns is not None else None)
    ch = _Chain(df, id_col, protect)
    _date_stage(ch, cfg)
    return CorrectionResult(ch)


def correct_types(df: DataFrame, id_col: str, protect: Sequence[str] = ()) -> CorrectionResult:
    """Markers to null, then numbers or booleans where the data supports it."""
    ch = _Chain(df, id_col, protect)
    _missing_stage(ch)
    _type_stage(ch)
    return CorrectionResult(ch)


def normalize_whitespace(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Strip and collapse whitespace in text columns; nulls stay null."""
    targets = set(cols) if cols is not None else {f.name for f in df.schema.fields if is_string(f.dataType)}
    return df.select(*[(collapse_ws(strip_ws(qcol(c))).alias(c) if c in targets else qcol(c)) for c in df.columns])


def normalize_case(df: DataFrame, cols: Sequence[str], case: str = "title") -> DataFrame:
    targets = set(cols)
    return df.select(*[(apply_case(qcol(c), case).alias(c) if c in targets else qcol(c)) for c in df.columns])


def classify_columns(df: DataFrame, id_col: str, cols: Sequence[str] | None = None, n: int = 50,
                     delimiter_n: int = 100) -> DataFrame:
    """Per text column: ``is_range``, ``is_notation`` and ``has_delimiters`` from its first values."""
    cols = list(cols) if cols is not None else [f.name for f in df.schema.fields if is_string(f.dataType) and f.name != id_col]
    flags = {"rng": is_range_value, "nota": is_notation_value,
             "dot": lambda v: v.contains("."), "und": lambda v: v.contains("_")}
    firsts = first_values_flags(df, id_col, cols, flags, max(n, delimiter_n))
    rows = []
    for c in cols:
        head, wide = firsts[c][:n], firsts[c][:delimiter_n]
        rows.append((c, (_share(head, "rng") or 0.0) > 0.5, (_share(head, "nota") or 0.0) > 0.3,
                     any(v["dot"] for v in wide) and any(v["und"] for v in wide)))
    return df.sparkSession.createDataFrame(rows, "column string, is_range boolean, is_notation boolean, has_delimiters boolean")


def normalize_delimiters(df: DataFrame, id_col: str, n: int = 50, delimiter_n: int = 100) -> DataFrame:
    """Rewrite dots and underscores as spaces in text columns that use both (and are not range or notation)."""
    cls = {r["column"]: r for r in classify_columns(df, id_col, None, n, delimiter_n).collect()}
    def fix(c: str) -> Column:
        r = cls.get(c)
        if r is not None and r["has_delimiters"] and not r["is_range"] and not r["is_notation"]:
            return F.translate(qcol(c), "._", "  ").alias(c)
        return qcol(c)
    return df.select(*[fix(c) for c in df.columns])


def detect_date_columns(df: DataFrame, id_cols: Sequence[str], n: int = 100) -> DataFrame:
    """Per column: type, date-like name, parse share of the first ``n`` non-null values, verdict."""
    spark = df.sparkSession
    text = [f.name for f in df.schema.fields if is_string(f.dataType)]
    # first values in the order of the id columns, as one sortable key
    keyed = df.withColumn("__order", F.struct(*[qcol(c) for c in id_cols]))
    shares = date_decisions(keyed, "__order", text, n)
    rows = []
    for f in df.schema.fields:
        share = shares.get(f.name) if is_string(f.dataType) else None
        name_match = date_like_name(f.name)
        typed = isinstance(f.dataType, (T.DateType, T.TimestampType, T.TimestampNTZType))
        rows.append((f.name, f.dataType.simpleString(), name_match, share,
                     bool((share is not None and share > 0.5) or (name_match and typed))))
    return spark.createDataFrame(rows, "column string, data_type string, name_match boolean, parse_share double, is_date boolean")
