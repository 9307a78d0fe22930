"""How long the stock of each product lasts at its recent sales, and what to order."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import div_half_up
from ..operators.joins import sized_broadcast
from .load import FACT_PARTITION
from .reports import FACT, Tables

AS_OF = datetime.date(2025, 12, 31)
WINDOW_DAYS = 90
COVER_DAYS = 30


def stock_replenishment_plan(
    w: Tables, as_of: datetime.date = AS_OF, window: int = WINDOW_DAYS, cover: int = COVER_DAYS
) -> DataFrame:
    """One row per product: the days its stock lasts at the sales of the `window` days up to `as_of`,
    and the units to order so that it lasts `cover` days.

    Products without sales in the window are never used up: no days, and an order only to make
    up for a stock below zero. Both are NULL where the stock is unknown. Only the years of the
    window are read from the fact.
    """
    first = as_of - datetime.timedelta(days=window - 1)
    days = F.col("DateKey").between(int(f"{first:%Y%m%d}"), int(f"{as_of:%Y%m%d}"))
    recent = w.table(FACT).where(F.col(FACT_PARTITION).between(first.year, as_of.year) & days)
    sold = recent.groupBy("ProductKey").agg(F.sum("Quantity").alias("_sold"))
    keys = sized_broadcast(w.table("DW_DimProduct").select("ProductKey", "ProductID_Source"), w.rows("DW_DimProduct"))
    by_product = sold.join(keys, "ProductKey").select(F.col("ProductID_Source").alias("ProductID"), "_sold")
    stock = F.col("Stock").cast("bigint")
    plan = w.table("Products").join(by_product, "ProductID", "left").select(
        "ProductID", "ProductName", "Stock", F.coalesce("_sold", F.lit(0)).cast("bigint").alias("UnitsSold")
    )
    missing = F.col("UnitsSold") * cover - stock * window
    return plan.select(
        "*",
        div_half_up(stock * window, F.col("UnitsSold"), scale=2).cast("decimal(18,2)").alias("DaysOfCover"),
        # The whole number of units that is not below missing / window.
        F.when(missing <= 0, 0).otherwise((missing + window - 1 - (missing + window - 1) % window) / window).cast("bigint").alias("OrderUnits"),
    ).orderBy("ProductID")
