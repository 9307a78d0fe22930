"""The star schema: five dimensions upserted from the operational tables, one fact rebuilt.

Dimensions are type 1: an update overwrites attributes and keeps the surrogate
key; nothing is deleted. The fact holds one row per valid order line and is
rebuilt whole on every load.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import date_key, iso_week, month_name
from ..functions.numbers import unit_price_half_up
from ..operators.cleaning import apply_defaults
from ..operators.integrity import duplicate_keys
from ..operators.joins import hot_keys, lookup_join, sized_broadcast
from ..operators.keys import assign_surrogate_keys
from ..operators.merge import (
    blank_equal_key,
    first_per_key,
    insert_new_only,
    reject_repeated_keys,
    upsert_natural,
    upsert_with_surrogate,
)
from ..schemas import TABLE_SCHEMAS, WAREHOUSE_SCHEMAS

# The origin stamped on every fact row: the lowest SourceID of this type.
FACT_SOURCE_TYPE = "CSV"
# The fixed attributes of every customer row.
CUSTOMER_TYPE = "General"


def empty_dimension(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], TABLE_SCHEMAS[name])


def _existing(spark: SparkSession, name: str, existing: DataFrame | None) -> DataFrame:
    return empty_dimension(spark, name) if existing is None else existing


def dim_source(sources: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """One row per SourceID (the first in SourceType order when repeated), upserted."""
    spark = sources.sparkSession
    one_each = first_per_key(sources.select("SourceID", "SourceType", "Description"), ["SourceID"], ["SourceType"])
    return upsert_natural(_existing(spark, "DW_DimSource", existing), one_each, ["SourceID"])


def customer_rows(customers: DataFrame, *others: str) -> DataFrame:
    """Customers in the shape of the customer dimension, without the surrogate key, and `others` as they are.

    FullName is FirstName, one space, LastName (a missing part counts as empty);
    Region is unknown, CustomerType fixed and every customer active.
    """
    full_name = F.concat(F.coalesce("FirstName", F.lit("")), F.lit(" "), F.coalesce("LastName", F.lit("")))
    rows = customers.select(
        F.col("CustomerID").alias("CustomerID_Source"),
        full_name.alias("FullName"),
        "Email",
        "Phone",
        "City",
        F.lit(None).cast("string").alias("Region"),
        "Country",
        F.lit(CUSTOMER_TYPE).alias("CustomerType"),
        *others,
    )
    return apply_defaults(rows, {"IsActive": True})


def dim_customer(customers: DataFrame, existing: DataFrame | None = None, keys_checked: bool = False) -> DataFrame:
    """Upsert customers on CustomerID_Source; new customers numbered in CustomerID order.

    Fails when the delivery repeats a CustomerID, unless `keys_checked` says the
    caller has already validated that.
    """
    spark = customers.sparkSession
    rows = customer_rows(customers)
    if not keys_checked:
        reject_repeated_keys(rows, ["CustomerID_Source"], "the customer delivery")
    target = _existing(spark, "DW_DimCustomer", existing)
    return upsert_with_surrogate(target, rows, "CustomerID_Source", "CustomerKey")


def product_rows(products: DataFrame, *others: str) -> DataFrame:
    """Products in the shape of the product dimension: Price becomes CurrentPrice; Stock is dropped.

    `others` are kept as they are.
    """
    rows = products.select(
        F.col("ProductID").alias("ProductID_Source"),
        "ProductName",
        "Category",
        F.col("Price").cast("decimal(18,2)").alias("CurrentPrice"),
        *others,
    )
    return apply_defaults(rows, {"IsActive": True})


def dim_product(products: DataFrame, existing: DataFrame | None = None, keys_checked: bool = False) -> DataFrame:
    """Upsert products on ProductID_Source; new products numbered in ProductID order.

    Fails when the delivery repeats a ProductID, unless `keys_checked` says the
    caller has already validated that.
    """
    spark = products.sparkSession
    rows = product_rows(products)
    if not keys_checked:
        reject_repeated_keys(rows, ["ProductID_Source"], "the product delivery")
    target = _existing(spark, "DW_DimProduct", existing)
    return upsert_with_surrogate(target, rows, "ProductID_Source", "ProductKey")


def place_rows(customers: DataFrame) -> DataFrame:
    """Distinct (City, Region, Country) of all customers, buyers or not; Region unknown."""
    return customers.select("City", F.lit(None).cast("string").alias("Region"), "Country").distinct()


def dim_location(customers: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Insert places not yet present, NULL matching ''; existing rows never change."""
    spark = customers.sparkSession
    target = _existing(spark, "DW_DimLocation", existing)
    merged = insert_new_only(target, place_rows(customers), ["City", "Region", "Country"], "LocationKey")
    return merged


def location_rule(locations: DataFrame) -> tuple[str, DataFrame]:
    """Places held by more than one location row."""
    return ("DW_DimLocation repeats a (City, Region, Country)", duplicate_keys(locations, ["City", "Region", "Country"]))


def date_rows(orders: DataFrame) -> DataFrame:
    """One row per distinct non-NULL order date with its calendar parts.

    Year is the calendar year while WeekOfYear is the ISO week, so 2024-12-30 is
    Year 2024, week 1.
    """
    dates = orders.select(F.col("OrderDate").alias("FullDate")).where(F.col("FullDate").isNotNull()).distinct()
    return dates.select(
        date_key("FullDate").alias("DateKey"),
        "FullDate",
        F.dayofmonth("FullDate").alias("Day"),
        F.month("FullDate").alias("Month"),
        month_name("FullDate").alias("MonthName"),
        F.quarter("FullDate").alias("Quarter"),
        F.year("FullDate").alias("Year"),
        iso_week("FullDate").alias("WeekOfYear"),
    )


def dim_date(orders: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Upsert the dates of all orders, with or without lines; gaps are not filled."""
    spark = orders.sparkSession
    return upsert_natural(_existing(spark, "DW_DimDate", existing), date_rows(orders), ["DateKey"])


def filter_valid_sales(lines: DataFrame) -> DataFrame:
    """Order lines that count as sales: a positive quantity and a non-negative amount.

    Returns (negative amounts) and zero quantities stay in the operational tables
    and the invoices but never reach the fact.
    """
    return lines.where((F.col("Quantity") > 0) & (F.col("TotalPrice") >= 0))


@dataclass
class StarInputs:
    """The operational tables and current dimensions a fact build reads, with row counts.

    Row counts come from the load audit; they bound the size of each lookup side.
    """

    orders: DataFrame
    lines: DataFrame
    customers: DataFrame
    products: DataFrame
    invoices: DataFrame
    dates: DataFrame
    dim_customers: DataFrame
    dim_products: DataFrame
    locations: DataFrame
    sources: DataFrame
    rows: dict[str, int]


def customer_places(customers: DataFrame, dim_customers: DataFrame, locations: DataFrame, places: int | None) -> DataFrame:
    """The CustomerKey and LocationKey of each of `customers`; `places` is the number of locations."""
    located = (
        locations.where(blank_equal_key("Region") == "")
        .select(
            "LocationKey",
            blank_equal_key("City").alias("_city"),
            blank_equal_key("Country").alias("_country"),
        )
    )
    return (
        customers.select(
            "CustomerID",
            blank_equal_key("City").alias("_city"),
            blank_equal_key("Country").alias("_country"),
        )
        .join(dim_customers.select(F.col("CustomerID_Source").alias("CustomerID"), "CustomerKey"), "CustomerID")
        .join(sized_broadcast(located, places), ["_city", "_country"])
        .select("CustomerID", "CustomerKey", "LocationKey")
    )


def fact_sales(inp: StarInputs, first_key: int = 1) -> DataFrame:
    """One fact row per order line with Quantity > 0 and TotalPrice >= 0 whose order,
    customer and product exist, keyed into every dimension.

    UnitPrice = TotalPrice / Quantity rounded half-up to cents; SalesAmount =
    TotalPrice; SourceID = the lowest SourceID of type CSV (no such source, no rows);
    FactSalesKey numbers rows from `first_key` in OrderDetailID order. Order status
    is ignored.

    Plan: customers are resolved to (CustomerKey, LocationKey) once, then attached to
    the orders, so the walk-in customer's skew touches the order table only; lines
    then meet orders on OrderID (no hot key) and products on ProductID, with the
    best sellers split over salt buckets when the product side cannot be broadcast.
    """
    rows = inp.rows
    customer_keys = customer_places(inp.customers, inp.dim_customers, inp.locations, rows.get("DW_DimLocation"))
    product_keys = inp.products.select("ProductID").join(
        inp.dim_products.select(F.col("ProductID_Source").alias("ProductID"), "ProductKey"), "ProductID"
    )
    source_id = (
        inp.sources.where(F.col("SourceType") == FACT_SOURCE_TYPE).agg(F.min("SourceID").alias("m")).first()["m"]
    )
    date_keys = inp.dates.select("DateKey")

    orders = (
        inp.orders.where(F.col("OrderDate").isNotNull())
        .select("OrderID", "CustomerID", date_key("OrderDate").alias("DateKey"))
        .join(sized_broadcast(date_keys, rows.get("DW_DimDate")), "DateKey")
    )
    orders = lookup_join(
        orders,
        customer_keys,
        "CustomerID",
        small_rows=rows.get("Customers"),
        hot=hot_keys(inp.orders, "CustomerID", rows.get("Orders", 0)),
        spread_by=["OrderID"],
    )
    invoice_ids = inp.invoices.select("OrderID", F.col("InvoiceID").alias("InvoiceID_Source"))
    orders = orders.join(invoice_ids, "OrderID", "left")

    lines = filter_valid_sales(inp.lines).select(
        "OrderDetailID", "OrderID", "ProductID", "Quantity", "TotalPrice"
    )
    joined = lines.join(orders, "OrderID")
    joined = lookup_join(
        joined,
        product_keys,
        "ProductID",
        small_rows=rows.get("Products"),
        hot=hot_keys(inp.lines, "ProductID", rows.get("OrderDetails", 0)),
        spread_by=["OrderDetailID"],
    )
    # One origin is stamped on every line; with no such origin the fact is empty.
    if source_id is None:
        stamped = joined.where(F.lit(False)).withColumn("SourceID", F.lit(None).cast("bigint"))
    else:
        stamped = joined.withColumn("SourceID", F.lit(int(source_id)).cast("bigint"))
    unit_price = F.when(F.col("Quantity") == 0, F.lit(0)).otherwise(unit_price_half_up("TotalPrice", "Quantity"))
    fact = stamped.select(
        "OrderDetailID",
        "DateKey",
        "CustomerKey",
        "ProductKey",
        "LocationKey",
        "SourceID",
        F.col("OrderID").alias("OrderID_Source"),
        "InvoiceID_Source",
        "Quantity",
        unit_price.cast("decimal(18,2)").alias("UnitPrice"),
        F.col("TotalPrice").cast("decimal(18,2)").alias("SalesAmount"),
    )
    fact = apply_defaults(fact, {"TransactionCount": 1})
    # Lines are numbered without gaps, so the range of their numbers deals the sales evenly.
    ids = inp.lines.agg(F.min("OrderDetailID").alias("low"), F.max("OrderDetailID").alias("high")).first()
    between = None if ids.low is None else (ids.low, ids.high)
    numbered = assign_surrogate_keys(fact, "FactSalesKey", ["OrderDetailID"], start=first_key, between=between)
    return numbered.select([f.name for f in WAREHOUSE_SCHEMAS["DW_FactSales"].fields])


def fact_year() -> F.Column:
    """The calendar year of a fact row, from its yyyymmdd DateKey: the storage partition."""
    return F.floor(F.col("DateKey") / F.lit(10000)).cast("int")
