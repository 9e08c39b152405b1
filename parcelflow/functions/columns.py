"""Column expressions shared by the jobs: date validity, calendar parts, null-safe keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delivered dates are text in this form; anything else is treated as missing.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DATE_FORMAT = "yyyy-MM-dd"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: str | Column) -> Column:
    """The text date as a date, or null when it is not a valid ``yyyy-MM-dd`` date.

    Never fails: the shape is checked first and ``try_to_date`` turns
    impossible days such as ``2015-02-30`` into null.
    """
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, DATE_FORMAT))


def year_of(c: str | Column) -> Column:
    """Calendar year of a valid text date, else null."""
    return F.year(parse_date(c))


def month_of(c: str | Column) -> Column:
    """``yyyy-MM`` of a valid text date, else null."""
    return F.date_format(parse_date(c), "yyyy-MM")


def prefix(c: str | Column, n: int) -> Column:
    """First ``n`` characters, or null when the value is null or shorter."""
    c = _col(c)
    return F.when(F.length(c) >= n, F.substring(c, 1, n))


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as double, null on a zero denominator."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
