"""Forecasting the units that product categories will sell.

A category's level is what it sold in the last twelve months. It moves on with the growth of
all categories together and is spread over the year by the season they share, so that the
chance of single months and small categories does not carry over into the forecast.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.joins import sized_broadcast
from .reports import FACT, Tables

DEFAULT_CUTOFF = datetime.date(2024, 12, 31)
SEASON_YEARS = 3
# Yearly growth beyond these bounds is taken for a gap in the data, not a trend.
GROWTH_BOUNDS = (0.5, 2.0)


def _monthly_units(w: Tables) -> DataFrame:
    """Units per category and month, the month as a running number. Sales are summed per product first."""
    dates = sized_broadcast(w.table("DW_DimDate").select("DateKey", "Year", "Month"), w.rows("DW_DimDate"))
    month = (F.col("Year") * 12 + F.col("Month") - 1).alias("at")
    sold = w.table(FACT).join(dates, "DateKey").groupBy("ProductKey", month).agg(F.sum("Quantity").alias("units"))
    products = sized_broadcast(w.table("DW_DimProduct").select("ProductKey", "Category"), w.rows("DW_DimProduct"))
    return sold.join(products, "ProductKey").groupBy("Category", "at").agg(F.sum("units").alias("units"))


def category_demand_forecast(w: Tables, cutoff: datetime.date = DEFAULT_CUTOFF) -> DataFrame:
    """Forecast and actual units per category for each of the twelve months after `cutoff`.

    `cutoff` is the last day of a month; only sales up to it are learned from. A NULL category
    is a group of its own, and a category without recent sales is forecast to sell nothing.
    """
    first = cutoff.year * 12 + cutoff.month
    units = _monthly_units(w)
    past = units.where(F.col("at") < first)
    recent, before = F.col("at") >= first - 12, F.col("at").between(first - 24, first - 13)

    def total(when: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(when, F.col("units"))), F.lit(0))

    low, high = GROWTH_BOUNDS
    growth = past.agg(total(recent).alias("recent"), total(before).alias("before")).select(
        F.when(F.col("before") > 0, F.greatest(F.least(F.col("recent") / F.col("before"), F.lit(high)), F.lit(low)))
        .otherwise(1.0)
        .alias("growth")
    )
    # A calendar month's share of all units over whole years.
    season = past.where(F.col("at") >= first - 12 * SEASON_YEARS).groupBy((F.col("at") % 12).alias("month")).agg(F.sum("units").alias("in_month"))
    year = season.agg(F.sum("in_month").alias("in_year"))
    levels = past.groupBy("Category").agg(total(recent).alias("level"))
    months = levels.withColumn("at", F.explode(F.sequence(F.lit(first), F.lit(first + 11))))
    actual = units.where(F.col("at").between(first, first + 11)).select(F.col("Category").alias("sold"), F.col("at").alias("sold_at"), "units")
    # `growth` and `year` are single rows.
    learned = months.join(F.broadcast(growth)).join(F.broadcast(year)).join(season, F.col("at") % 12 == F.col("month"), "left")
    share = F.coalesce(F.col("in_month") / F.col("in_year"), F.lit(0.0))
    return (
        learned.join(actual, F.col("Category").eqNullSafe(F.col("sold")) & (F.col("at") == F.col("sold_at")), "left")
        .select(
            "Category",
            F.floor(F.col("at") / 12).cast("int").alias("Year"),
            (F.col("at") % 12 + 1).cast("int").alias("Month"),
            (F.col("level") * F.col("growth") * share).cast("double").alias("ForecastUnits"),
            F.coalesce("units", F.lit(0)).cast("bigint").alias("ActualUnits"),
        )
        .orderBy("Category", "Year", "Month")
    )
