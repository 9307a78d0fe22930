"""Order-date parsing and calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Order-date layouts, tried in this order; the first that yields a real calendar date
# wins. The first five are day-first before month-first, so '03/04/2024' is 3 April
# while '04/13/2024' is 13 April. Single pattern letters accept one or two digits.
DATE_PATTERNS = (
    "yyyy-M-d",
    "d/M/yyyy",
    "M/d/yyyy",
    "yyyy/M/d",
    "d-M-yyyy",
    "yyyy-M-d[ ]['T']H:mm[:ss]",
    "M/d/yyyy H:mm[:ss]",
    "M-d-yyyy",
    "yyyyMMdd",
    "MMM d, yyyy",
    "MMMM d, yyyy",
    "d MMM yyyy",
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# For each layout, a regular expression every text it can parse matches. A failed
# parse costs a Java exception, so a layout is only tried on texts of its shape.
# The shapes are deliberately loose (any number of digits, optional sign); the
# layout itself still decides.
LAYOUT_SHAPES = {
    "yyyy-M-d": r"^[+-]?\d+-\d+-\d+$",
    "d/M/yyyy": r"^\d+/\d+/[+-]?\d+$",
    "M/d/yyyy": r"^\d+/\d+/[+-]?\d+$",
    "yyyy/M/d": r"^[+-]?\d+/\d+/\d+$",
    "d-M-yyyy": r"^\d+-\d+-[+-]?\d+$",
    "yyyy-M-d[ ]['T']H:mm[:ss]": r"^[+-]?\d+-\d+-\d+ ?T?\d+:\d+(:\d+)?$",
    "M/d/yyyy H:mm[:ss]": r"^\d+/\d+/[+-]?\d+ \d+:\d+(:\d+)?$",
    "M-d-yyyy": r"^\d+-\d+-[+-]?\d+$",
    "yyyyMMdd": r"^[+-]?\d+$",
    "MMM d, yyyy": r"^\p{L}+ \d+, [+-]?\d+$",
    "MMMM d, yyyy": r"^\p{L}+ \d+, [+-]?\d+$",
    "d MMM yyyy": r"^\d+ \p{L}+ [+-]?\d+$",
}


def parse_date(c: str | Column, patterns: tuple[str, ...] = DATE_PATTERNS) -> Column:
    """Date text to a date using the first matching layout; NULL when none yields a real date."""
    text = _col(c)
    tries = []
    for p in patterns:
        attempt = F.try_to_date(text, p)
        shape = LAYOUT_SHAPES.get(p)
        tries.append(F.when(text.rlike(shape), attempt) if shape else attempt)
    return F.coalesce(*tries)


def date_key(d: str | Column) -> Column:
    """yyyymmdd as an int, the date dimension's key."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_name(d: str | Column) -> Column:
    """Full English month name ('January')."""
    return F.date_format(_col(d), "MMMM")


def iso_week(d: str | Column) -> Column:
    """ISO-8601 week number: weeks start on Monday, week 1 holds the first Thursday."""
    return F.weekofyear(_col(d))
