"""Mixed-layout date parsing.

A value is read by the first layout that accepts the whole stripped text as a
real calendar date.  Each layout is guarded by a shape pattern so that four-digit
years and one-or-two-digit day and month fields are enforced exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scrubkit.functions.text import strip_ws

# The eight accepted layouts, tried in this order, as Spark datetime patterns with
# the shape each must have.  Slashes read month first before day first.
DATE_LAYOUTS = (
    ("yyyy-M-d", r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"),
    ("d-M-yyyy", r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"),
    ("M/d/yyyy", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"),
    ("d/M/yyyy", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"),
    ("d-MMM-yyyy", r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}$"),
    ("d-MMMM-yyyy", r"^[0-9]{1,2}-[A-Za-z]{3,9}-[0-9]{4}$"),
    ("yyyy.M.d", r"^[0-9]{4}\.[0-9]{1,2}\.[0-9]{1,2}$"),
    ("d.M.yyyy", r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$"),
)

OUTPUT_FORMAT = "dd/MM/yyyy"


def _try_layout(t: Column, fmt: str, shape: str) -> Column:
    return F.when(t.rlike(shape), F.call_function("try_to_date", t, F.lit(fmt)))


def parse_date(c: Column, extra_layouts: tuple[tuple[str, str], ...] = ()) -> Column:
    """DATE of the first layout that reads the stripped value, else null."""
    layouts = DATE_LAYOUTS + tuple(extra_layouts)
    # a lambda, so that the value is stripped once and not for every layout
    return F.transform(F.array(strip_ws(c)), lambda t: F.coalesce(*[_try_layout(t, fmt, shape) for fmt, shape in layouts]))[0]


def standardize_date_text(c: Column, extra_layouts: tuple[tuple[str, str], ...] = ()) -> Column:
    """Render a mixed-layout date as dd/MM/yyyy text; unreadable values become null.

    ``extra_layouts`` are further pairs of a Spark datetime pattern and the
    shape (a regular expression) that a value must have; they are tried last.
    """
    return F.date_format(parse_date(c, extra_layouts), OUTPUT_FORMAT)


# Parts of a column name that suggest it holds dates.
DATE_NAME_PARTS = ("date", "time", "year", "month", "day", "dob", "birth", "created", "updated")


def date_like_name(name: str) -> bool:
    low = name.lower()
    return any(part in low for part in DATE_NAME_PARTS)
