"""Text cleaning and parsing expressions, evaluated inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (tabs, newlines, no-break spaces included).
_EDGE_SPACE = r"(?U)^\s+|\s+\z"
# Exactly ten ASCII digits.
_MOBILE = r"^[0-9]{10}\z"
# A plain decimal number, optionally signed, with an optional exponent.
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

UNKNOWN_COURSE = "Unknown"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    return F.regexp_replace(_c(col), _EDGE_SPACE, "")


def is_blank(col: Column | str) -> Column:
    """True for NULL, empty or white-space-only text."""
    return F.coalesce(strip(col) == F.lit(""), F.lit(True))


def is_empty(col: Column | str) -> Column:
    """True for NULL or the empty string (white space is not empty)."""
    c = _c(col)
    return c.isNull() | (c == F.lit(""))


def blank_to_null(col: Column | str) -> Column:
    """NULL for blank text, else the value unchanged."""
    return F.when(~is_blank(col), _c(col))


def is_mobile(col: Column | str) -> Column:
    """True when the stripped text is exactly ten ASCII digits (NULL gives false)."""
    return F.coalesce(strip(col).rlike(_MOBILE), F.lit(False))


def is_number(col: Column | str) -> Column:
    """True when the stripped text is a finite decimal number (no grouping commas)."""
    return F.coalesce(strip(col).rlike(_NUMBER), F.lit(False))


def parse_decimal(col: Column | str, scale: int = 2) -> Column:
    """The stripped text as a decimal rounded half-up to ``scale`` places, NULL if not a number."""
    raw = F.when(is_number(col), strip(col).try_cast("decimal(38,10)"))
    return F.round(raw, scale).try_cast(f"decimal({38 - 10 + scale},{scale})")


def parse_money_or_zero(col: Column | str) -> tuple[Column, Column]:
    """(valid, amount) for a money form field where blank means 0.00.

    The amount has the money type ``decimal(10,2)``; a number too large for it is
    NULL, and callers treat it as not a valid amount.
    """
    blank = is_blank(col)
    valid = blank | is_number(col)
    amount = F.when(blank, F.lit(0).cast("decimal(10,2)")).otherwise(
        parse_decimal(col).try_cast("decimal(10,2)")
    )
    return valid, amount


def key(col: Column | str) -> Column:
    """Case-insensitive matching key of a text identifier (white space kept)."""
    return F.upper(_c(col))


def course_label(col: Column | str) -> Column:
    """Report label of a course: 'Unknown' for NULL or empty, else upper-cased."""
    return F.when(is_empty(col), F.lit(UNKNOWN_COURSE)).otherwise(F.upper(_c(col)))


def text_or(col: Column | str, default: str) -> Column:
    """``default`` when the text is NULL or empty, else the value."""
    return F.when(is_empty(col), F.lit(default)).otherwise(_c(col))


def parse_int(col: Column | str) -> Column:
    """The stripped text as a long, NULL when it is not an integer."""
    return F.when(strip(col).rlike(r"^[+-]?[0-9]{1,18}\z"), strip(col).try_cast("long"))


def parse_iso_date(col: Column | str) -> tuple[Column, Column]:
    """(valid, date) for an optional ``yyyy-MM-dd`` field; blank is valid and NULL."""
    s = strip(col)
    parsed = F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(s, "yyyy-MM-dd"))
    blank = is_blank(col)
    return blank | parsed.isNotNull(), F.when(~blank, parsed)
