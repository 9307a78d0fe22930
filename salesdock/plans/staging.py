"""Staging: raw extracts to the six typed operational tables.

Each entity goes through the same steps: the text rule on every text column, drop
rows missing a required value, drop repeated rows (compared as cleaned text), then
parse money and dates and drop the rows that fail. That is the *staged* table. The
operational table is the staged table after validation (keys unique, references
present, whole numbers, text lengths), with integer columns typed; any violation
stops the load before anything is published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import parse_whole_int
from ..operators.cleaning import clean_table, normalize_dates, normalize_money
from ..operators.integrity import duplicate_keys, null_keys, orphans, require_rules, too_long
from ..operators.keys import assign_surrogate_keys
from ..schemas import RAW_ENTITIES, RAW_SCHEMAS, TEXT_LIMITS

CUSTOMER_COLUMNS = [f.name for f in RAW_SCHEMAS["customers"].fields]
PRODUCT_COLUMNS = [f.name for f in RAW_SCHEMAS["products"].fields]
ORDER_COLUMNS = [f.name for f in RAW_SCHEMAS["orders"].fields]
LINE_COLUMNS = [f.name for f in RAW_SCHEMAS["order_details"].fields]

# The data origins registered when no registry extract is delivered.
DEFAULT_SOURCES = [(1, "CSV", None), (2, "API", None), (3, "SQL", None)]


# ---------------------------------------------------------------- staged tables


def stage_customers(raw: DataFrame) -> DataFrame:
    """Customers after the text, missing-value and repeated-row rules."""
    return clean_table(raw.select(CUSTOMER_COLUMNS), RAW_ENTITIES["customers"].required)


def stage_products(raw: DataFrame) -> DataFrame:
    """Products after cleaning; Price parsed as money (failures dropped), Stock still text."""
    return normalize_money(clean_table(raw.select(PRODUCT_COLUMNS), RAW_ENTITIES["products"].required), "Price")


def stage_orders(raw: DataFrame) -> DataFrame:
    """Orders after cleaning; OrderDate parsed from its many layouts (failures dropped)."""
    return normalize_dates(clean_table(raw.select(ORDER_COLUMNS), RAW_ENTITIES["orders"].required), "OrderDate")


def stage_order_lines(raw: DataFrame) -> DataFrame:
    """Order lines after cleaning; TotalPrice parsed as money (failures dropped), Quantity text."""
    return normalize_money(clean_table(raw.select(LINE_COLUMNS), RAW_ENTITIES["order_details"].required), "TotalPrice")


# ---------------------------------------------------------- operational tables


def type_products(staged: DataFrame) -> DataFrame:
    """Staged products with Stock as an integer ('12.0' is 12); a fractional Stock is NULL."""
    return staged.withColumn("Stock", parse_whole_int("Stock"))


def type_order_lines(staged: DataFrame) -> DataFrame:
    """Staged lines with Quantity as an integer ('2.0' is 2); a fractional Quantity is NULL."""
    return staged.withColumn("Quantity", parse_whole_int("Quantity"))


def number_order_lines(lines: DataFrame) -> DataFrame:
    """OrderDetailID numbers lines 1, 2, ... in (OrderID, ProductID, Quantity, TotalPrice) order."""
    return assign_surrogate_keys(lines, "OrderDetailID", ["OrderID", "ProductID", "Quantity", "TotalPrice"])


def _unique_rules(df: DataFrame, key: str, table: str, nulls_dropped: bool = True) -> list[tuple[str, DataFrame]]:
    """The key is unique, and not NULL unless staging already dropped NULL keys."""
    keys = df.select(key)
    rules = [(f"{table}.{key} is not unique", duplicate_keys(keys, [key]))]
    if not nulls_dropped:
        rules.append((f"{table}.{key} is NULL", null_keys(keys, [key])))
    return rules


def customer_rules(customers: DataFrame) -> list[tuple[str, DataFrame]]:
    """A NULL or repeated CustomerID, or an over-long text value."""
    return _unique_rules(customers, "CustomerID", "Customers") + [
        ("Customers has text over its length", too_long(customers, TEXT_LIMITS["Customers"]))
    ]


def product_stock_rules(staged: DataFrame) -> list[tuple[str, DataFrame]]:
    """A staged product whose Stock text is not a whole number within the int range."""
    bad = staged.where(F.col("Stock").isNotNull() & parse_whole_int("Stock").isNull())
    return [("Products.Stock is not a whole number", bad.select("ProductID", "Stock"))]


def product_rules(products: DataFrame) -> list[tuple[str, DataFrame]]:
    """A NULL or repeated ProductID, or an over-long text value."""
    return _unique_rules(products, "ProductID", "Products") + [
        ("Products has text over its length", too_long(products, TEXT_LIMITS["Products"]))
    ]


def order_rules(orders: DataFrame, customers: DataFrame) -> list[tuple[str, DataFrame]]:
    """A NULL or repeated OrderID, or an order whose customer is missing."""
    return _unique_rules(orders, "OrderID", "Orders") + [
        ("Orders.CustomerID has no customer", orphans(orders.select("OrderID", "CustomerID"), customers, "CustomerID"))
    ]


def order_detail_rules(lines: DataFrame, orders: DataFrame, products: DataFrame) -> list[tuple[str, DataFrame]]:
    """A quantity that is not a whole number above 0, or a line whose order or product is missing."""
    quantities = lines.select("OrderID", "ProductID", "Quantity")
    return [
        ("OrderDetails.Quantity is not a whole number", quantities.where(F.col("Quantity").isNull())),
        ("OrderDetails.Quantity is not above 0", quantities.where(F.col("Quantity") <= 0)),
        ("OrderDetails.OrderID has no order", orphans(quantities, orders, "OrderID")),
        ("OrderDetails.ProductID has no product", orphans(quantities, products, "ProductID")),
    ]


def validate_customers(customers: DataFrame) -> None:
    require_rules(customer_rules(customers))


def validate_products(staged: DataFrame, products: DataFrame) -> None:
    require_rules(product_stock_rules(staged) + product_rules(products))


def clean_customers(raw: DataFrame) -> DataFrame:
    """The Customers table from the raw customer extract, validated."""
    customers = stage_customers(raw)
    validate_customers(customers)
    return customers


def clean_products(raw: DataFrame) -> DataFrame:
    """The Products table from the raw catalog extract, validated."""
    staged = stage_products(raw)
    products = type_products(staged)
    validate_products(staged, products)
    return products


def clean_orders(raw: DataFrame, raw_customers: DataFrame) -> DataFrame:
    """The Orders table from the raw order extract, with unique keys and a known customer for each order."""
    orders = stage_orders(raw)
    require_rules(order_rules(orders, stage_customers(raw_customers)))
    return orders


def derive_invoices(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One invoice per order that has lines: the exact total of all its lines, negative
    ones included, dated on the order date; InvoiceID in ascending OrderID.

    Order status is ignored, so cancelled orders are invoiced too.
    """
    totals = lines.groupBy("OrderID").agg(F.sum("TotalPrice").alias("TotalAmount"))
    dated = totals.join(orders.select("OrderID", F.col("OrderDate").alias("InvoiceDate")), "OrderID")
    invoices = dated.select("OrderID", "InvoiceDate", F.col("TotalAmount").cast("decimal(18,2)"))
    return assign_surrogate_keys(invoices, "InvoiceID", ["OrderID"])


def register_sources(spark: SparkSession, registry: DataFrame | None) -> DataFrame:
    """The DataSources table: the registry unchanged, or CSV, API and SQL when absent.

    Fails when a SourceID is NULL or repeated, or a SourceType is NULL.
    """
    if registry is None:
        return spark.createDataFrame(DEFAULT_SOURCES, RAW_SCHEMAS["sources"])
    sources = registry.select([f.name for f in RAW_SCHEMAS["sources"].fields])
    require_rules(
        _unique_rules(sources, "SourceID", "DataSources", nulls_dropped=False)
        + [("DataSources.SourceType is NULL", sources.where(F.col("SourceType").isNull()))]
    )
    return sources
