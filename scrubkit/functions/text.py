"""Text rules: whitespace, missing-value markers, case and column classifiers."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python treats as whitespace: tab, line feed, vertical tab, form
# feed, carriage return, the separators U+001C..U+001F, space, next line, no-break
# space, ogham space mark, the spaces U+2000..U+200A, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
WS_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# The same set as a regex character class (explicit, so no Unicode-class matching is needed).
WS_CLASS = "[\\t\\n\\x{0b}\\f\\r\\x{1c}-\\x{1f} \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"
_RUN_RE = WS_CLASS + "+"
TIDY_PATTERN = r"^[!-~]++(?: [!-~]++)*+\z"

# Values the profiler reports as missing, compared exactly (no trimming, case-sensitive).
PROFILER_MARKERS = (
    " ?", "?", "NA", "N/A", "na", "n/a", "NULL", "null", "None", "none",
    "", " ", "unknown", "Unknown", "UNKNOWN", "missing", "Missing", "-",
)

# Values the corrector turns into null, compared after stripping (case-sensitive).
CORRECTOR_MARKERS = ("?", "NA", "N/A", "null", "NULL", "None", "nan", "NaN", "")

# A numeric range such as 30-39, tested on the stripped value.
RANGE_PATTERN = r"^[0-9]+-[0-9]+$"
# Currency or percent signs, comparison runs, or a K/M/B magnitude suffix.
NOTATION_PATTERN = r"[$€£¥%]|[<>=]+|[0-9]+[KMBkmb]\b"

# Text forms accepted as booleans, once lower-cased and stripped.
TRUE_TOKENS = ("true", "yes", "1", "t", "y")
FALSE_TOKENS = ("false", "no", "0", "f", "n")


def _alone(words: Iterable[str]) -> str:
    """Pattern of a text that is one of ``words`` once stripped; other texts fail it at their first letters."""
    return f"^{WS_CLASS}*+(?:{'|'.join(map(re.escape, words))}){WS_CLASS}*+\\z"


MARKER_PATTERN = _alone(CORRECTOR_MARKERS)
TOKEN_PATTERN = "(?i)" + _alone(TRUE_TOKENS + FALSE_TOKENS)


def strip_ws(c: Column) -> Column:
    return F.btrim(c, F.lit(WS_CHARS))


def collapse_ws(c: Column) -> Column:
    return F.regexp_replace(c, _RUN_RE, " ")


def normalize_ws(c: Column) -> Column:
    """Strip both ends and collapse every inner whitespace run to one space."""
    return collapse_ws(strip_ws(c))


def is_tidy(c: Column) -> Column:
    """True only for texts of printable ASCII whose sole whitespace is single inner spaces; most texts are, and need no mending."""
    return c.rlike(TIDY_PATTERN)


def strip_each(texts: Column) -> Column:
    """As ``strip_ws``, for every text of an array."""
    return F.transform(texts, lambda t: F.when(is_tidy(t), t).otherwise(strip_ws(t)))


def collapse_each(texts: Column) -> Column:
    """As ``collapse_ws``, for every text of an array."""
    return F.transform(texts, lambda t: F.when(is_tidy(t), t).otherwise(collapse_ws(t)))


def title_case(c: Column) -> Column:
    """Upper-case the first letter of every run of letters, lower-case the rest."""
    pieces = F.split(c, r"(?<=\P{L})(?=\p{L})")
    return F.array_join(
        F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))),
        "",
    )


def apply_case(c: Column, case: str | None) -> Column:
    if case is None or case == "none":
        return c
    if case == "lower":
        return F.lower(c)
    if case == "upper":
        return F.upper(c)
    if case == "title":
        return title_case(c)
    raise ValueError(f"unknown case {case!r}; expected lower, upper, title or none")


def is_marker_text(c: Column) -> Column:
    """As ``is_corrector_marker``, but texts that start with a visible character no marker starts with never reach the pattern."""
    starts = {m[0] for m in CORRECTOR_MARKERS if m}
    other = (c >= "!") & (c < "\x7f")
    for s in sorted(starts):
        other = other & ~c.startswith(s)
    return ~other & c.rlike(MARKER_PATTERN)


def is_corrector_marker(c: Column, markers=CORRECTOR_MARKERS) -> Column:
    return strip_ws(c).isin(list(markers))


def is_profiler_missing(c: Column, text: bool, markers=PROFILER_MARKERS) -> Column:
    """Null, or for a text column one of the profiler markers compared exactly."""
    if text:
        return c.isNull() | c.isin(list(markers))
    return c.isNull()


def digit_runs(c: Column) -> Column:
    return F.regexp_extract_all(c, F.lit(r"([0-9]+)"), 1)


def is_range_value(c: Column) -> Column:
    return strip_ws(c).rlike(RANGE_PATTERN)


def is_notation_value(c: Column) -> Column:
    return c.rlike(NOTATION_PATTERN)


def bool_token(c: Column) -> Column:
    """True, False or null for a yes/no style token, after lower-casing and stripping."""
    t = F.lower(strip_ws(c))
    return F.when(t.isin(list(TRUE_TOKENS)), F.lit(True)).when(t.isin(list(FALSE_TOKENS)), F.lit(False))


# A plain decimal, with commas and dollar signs anywhere and whitespace outside.
_OUTER = WS_CLASS[:-1] + ",$]*+"
NUMBER_PATTERN = rf"^{_OUTER}[+-]?[,$]*+(?:[0-9][0-9,$]*+(?:\.[0-9,$]*+)?|\.[,$]*+[0-9][0-9,$]*+){_OUTER}\z"


def numeric_text(c: Column) -> Column:
    """Delete commas and dollar signs, strip, and keep the text only if it is a plain decimal."""
    return F.when(c.rlike(NUMBER_PATTERN), strip_ws(F.translate(c, ",$", "")))


def parse_number(c: Column) -> Column:
    return numeric_text(c).try_cast("double")
