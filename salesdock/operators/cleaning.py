"""Whole-table cleaning steps, applied in the order a load needs them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import DATE_PATTERNS, parse_date
from ..functions.numbers import parse_money
from ..functions.text import clean_text_named


def clean_text_columns(df: DataFrame) -> DataFrame:
    """Apply the text rule (missing tokens, trimming, blanks) to every text column."""
    cols = [clean_text_named(c).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes]
    return df.select(cols)


def drop_missing(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Drop rows where any required column is NULL; no required column drops nothing."""
    return df.dropna(how="any", subset=list(required)) if required else df


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Keep one of each set of rows equal in every column, NULLs counting as equal.

    Runs as a hash aggregate with a map-side partial step, so a row repeated millions
    of times collapses inside each task before any shuffle.
    """
    return df.dropDuplicates()


def clean_table(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Text rule, then required columns, then repeated rows."""
    return drop_duplicate_rows(drop_missing(clean_text_columns(df), required))


def normalize_money(df: DataFrame, column: str) -> DataFrame:
    """Parse `column` as money (decimal(18,2), half-up) and drop the rows that fail."""
    return df.withColumn(column, parse_money(column)).where(F.col(column).isNotNull())


def normalize_dates(df: DataFrame, column: str, patterns: tuple[str, ...] = DATE_PATTERNS) -> DataFrame:
    """Parse `column` with the first matching date layout and drop the rows that fail."""
    return df.withColumn(column, parse_date(column, patterns)).where(F.col(column).isNotNull())


def apply_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Add each defaulted column the frame lacks, with its constant value."""
    for column, value in defaults.items():
        if column not in df.columns:
            df = df.withColumn(column, F.lit(value))
    return df
