"""Number expressions for sheet cells and Russian-locale exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from subsight.functions.text import col


def _clean(c: Column) -> Column:
    """Drop spaces and no-break spaces, take a comma as the decimal mark."""
    return F.translate(F.regexp_replace(c, r"[ \u00A0\u202F]", ""), ",", ".")


def sheet_number(text: str | Column, to: str = "double") -> Column:
    """A sheet value read as a number; blank or non-numeric (``n/a``, formulas) is null."""
    cleaned = _clean(col(text))
    ok = cleaned.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)$")
    return F.when(ok, cleaned.try_cast(to))


def percent(text: str | Column) -> Column:
    """``12,5 %`` (optional U+00A0 and ``%``) to decimal(9,2); ``-`` and junk are null."""
    cleaned = F.regexp_replace(_clean(col(text)), "%$", "")
    ok = cleaned.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)$")
    return F.when(ok, cleaned.try_cast("decimal(9,2)"))


def spaced_integer(text: str | Column) -> Column:
    """``1 200`` with U+00A0 or space separators to a long."""
    cleaned = F.regexp_replace(col(text), r"[ \u00A0\u202F]", "")
    return F.when(cleaned.rlike(r"^\d+$"), cleaned.try_cast("long"))


def comma_decimal_2(value: str | Column) -> Column:
    """A decimal printed with two places and a comma, e.g. ``12,50``."""
    return F.translate(col(value).cast("decimal(38,2)").cast("string"), ".", ",")


def comma_decimal_short(value: str | Column) -> Column:
    """Shortest decimal form with at least one fractional digit and a comma: ``8,5``, ``3,0``."""
    return F.translate(col(value).cast("double").cast("string"), ".", ",")


def half_even(value: str | Column, scale: int = 0) -> Column:
    """Round halves to even (banker's rounding)."""
    return F.bround(col(value), scale)
