"""Monthly totals kept beside the sales fact, so that reports needn't read it.

A load writes the totals of its whole fact. A later delivery of lines adds those of its own fact
rows as a further part, published together with the rows. A month's total is the sum over all parts:
no total is ever rewritten for a late line, however old its order. Parts are merged by maintenance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.store import Run

TOTALS = "SalesTotals"
# What a total is kept for, and the fact's key of it.
GRAINS = {"day": "DateKey", "product": "ProductKey", "customer": "CustomerKey", "location": "LocationKey"}
# A folder per grain, so that a report reads its own grain only. Rows are written where they were summed.
LAYOUT = {"partition_by": ["Grain"], "sort_within": ["Grain", "Period", "MemberKey"]}


def _summed(rows: DataFrame, lines: F.Column, units: str, revenue: str) -> DataFrame:
    return rows.groupBy("Grain", "Period", "MemberKey").agg(
        lines.cast("bigint").alias("Lines"),
        F.sum(units).cast("bigint").alias("Units"),
        F.sum(revenue).cast("decimal(28,2)").alias("Revenue"),
    )


def totals_of(fact: DataFrame) -> DataFrame:
    """Lines, units and revenue per grain, month (year * 100 + month) and key, from one scan of `fact`."""
    members = [F.struct(F.lit(g).alias("Grain"), F.col(k).cast("bigint").alias("MemberKey")) for g, k in GRAINS.items()]
    period = F.floor(F.col("DateKey") / 100).cast("int").alias("Period")
    rows = fact.select(period, F.inline(F.array(*members)), "Quantity", "SalesAmount")
    return _summed(rows, F.count(F.lit(1)), "Quantity", "SalesAmount")


def write_totals(run: Run) -> None:
    """Write the totals of the whole fact that `run` has written."""
    run.write(TOTALS, totals_of(run.table("DW_FactSales")), **LAYOUT)


def extend_totals(run: Run) -> None:
    """Add the totals of the fact rows that `run` appends; a warehouse without totals stays without."""
    if run.store.has(TOTALS):
        run.append(TOTALS, totals_of(run.appended("DW_FactSales")), **LAYOUT)


def sales_totals(parts: DataFrame) -> DataFrame:
    """One row per grain, month and key over all `parts` of the stored totals."""
    return _summed(parts, F.sum("Lines"), "Units", "Revenue")
