"""Column expressions shared by every operator.

All helpers return Catalyst expressions (no Python UDFs), so they stay inside
whole-stage code generation and push down where Spark can push them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-cell values that a CSV reader treats as "missing" (case-sensitive).
# 'NONE', 'Unknown' and '-' are real values and are deliberately absent.
MISSING_TOKENS = ["", "n/a", "N/A", "NA", "None", "null"]

# A decimal number, optionally signed, with an optional exponent.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Trim every kind of leading/trailing white space (spaces, tabs, newlines)."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def norm_id(c: str | Column) -> Column:
    """Canonical advisory identifier: white space trimmed, upper-cased."""
    return F.upper(strip_ws(c))


def is_blank(c: str | Column) -> Column:
    """True when the value is null or only white space."""
    return F.coalesce(strip_ws(c) == F.lit(""), F.lit(True))


def missing_to_null(c: str | Column) -> Column:
    """Missing-value tokens become null; every other value passes unchanged."""
    c = col(c)
    return F.when(c.isin(MISSING_TOKENS), F.lit(None).cast("string")).otherwise(c)


def fill_missing(c: str | Column, fill: str = "Unknown") -> Column:
    """Null or missing-value tokens become ``fill``."""
    return F.coalesce(missing_to_null(c), F.lit(fill))


def to_number(c: str | Column) -> Column:
    """Text read as a number after trimming; anything else (n/a, abc, '') is null."""
    s = strip_ws(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"))
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def parse_utc(c: str | Column) -> Column:
    """ISO text to a UTC timestamp, whatever the session time zone.

    Accepts '...Z', '...+00:00' (any offset), no zone (read as UTC) and a date
    alone (midnight UTC). Unreadable text gives null.
    """
    s = strip_ws(c)
    with_zone = (
        F.when(s.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.concat(s, F.lit("T00:00:00Z")))
        .when(s.rlike(r"(Z|[+-]\d{2}:?\d{2})$"), s)
        .otherwise(F.concat(s, F.lit("Z")))
    )
    return F.try_to_timestamp(with_zone)


def parse_date(c: str | Column) -> Column:
    """yyyy-mm-dd text to a date; unreadable text gives null."""
    return F.to_date(F.try_to_timestamp(strip_ws(c), F.lit("yyyy-MM-dd")))


def contains_any(c: str | Column, words: Iterable[str]) -> Column:
    """Case-insensitive substring test against a word list; null text is False."""
    low = F.lower(col(c))
    hit = None
    for w in words:
        t = low.contains(w.lower())
        hit = t if hit is None else (hit | t)
    return F.coalesce(hit, F.lit(False))


def safe_div(num: Column, den: Column, zero: float = 0.0) -> Column:
    """num / den, or ``zero`` when the divisor is 0 or null."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(zero))


def split_packed(c: str | Column, sep: str = "|") -> Column:
    """Split a packed list on ``sep``; empty parts dropped; null when nothing remains."""
    parts = F.filter(F.split(col(c), "\\" + sep), lambda x: x != "")
    return F.when(F.size(parts) > 0, parts)


def split_trimmed(c: str | Column, sep: str = "|") -> Column:
    """Split a packed list on ``sep``, trim every part, drop empty parts (never null)."""
    parts = F.transform(F.split(F.coalesce(col(c), F.lit("")), "\\" + sep), lambda x: strip_ws(x))
    return F.filter(parts, lambda x: x != "")
