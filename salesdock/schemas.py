"""Schemas of the raw extracts, the six operational tables and the star schema.

Keys are 64-bit integers; money is decimal(18,2); text lengths are checked by the
validations rather than by the storage format.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# Raw extracts: keys as 64-bit integers, every other value as text.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "customers": _schema(
        ("CustomerID", T.LongType()),
        ("FirstName", T.StringType()),
        ("LastName", T.StringType()),
        ("Email", T.StringType()),
        ("Phone", T.StringType()),
        ("City", T.StringType()),
        ("Country", T.StringType()),
    ),
    "products": _schema(
        ("ProductID", T.LongType()),
        ("ProductName", T.StringType()),
        ("Category", T.StringType()),
        ("Price", T.StringType()),
        ("Stock", T.StringType()),
    ),
    "orders": _schema(
        ("OrderID", T.LongType()),
        ("CustomerID", T.LongType()),
        ("OrderDate", T.StringType()),
        ("Status", T.StringType()),
    ),
    "order_details": _schema(
        ("OrderID", T.LongType()),
        ("ProductID", T.LongType()),
        ("Quantity", T.StringType()),
        ("TotalPrice", T.StringType()),
    ),
    "sources": _schema(
        ("SourceID", T.LongType()),
        ("SourceType", T.StringType()),
        ("Description", T.StringType()),
    ),
}

# Dated deliveries: the same columns with the day of the delivery.
for _name in ("customers", "products"):
    RAW_SCHEMAS[f"dated_{_name}"] = T.StructType([*RAW_SCHEMAS[_name], T.StructField("DeliveryDate", T.StringType())])

OPERATIONAL_SCHEMAS: dict[str, T.StructType] = {
    "Customers": RAW_SCHEMAS["customers"],
    "Products": _schema(
        ("ProductID", T.LongType()),
        ("ProductName", T.StringType()),
        ("Category", T.StringType()),
        ("Price", MONEY),
        ("Stock", T.IntegerType()),
    ),
    "Orders": _schema(
        ("OrderID", T.LongType()),
        ("CustomerID", T.LongType()),
        ("OrderDate", T.DateType()),
        ("Status", T.StringType()),
    ),
    "OrderDetails": _schema(
        ("OrderDetailID", T.LongType()),
        ("OrderID", T.LongType()),
        ("ProductID", T.LongType()),
        ("Quantity", T.IntegerType()),
        ("TotalPrice", MONEY),
    ),
    "Invoices": _schema(
        ("InvoiceID", T.LongType()),
        ("OrderID", T.LongType()),
        ("InvoiceDate", T.DateType()),
        ("TotalAmount", MONEY),
    ),
    "DataSources": RAW_SCHEMAS["sources"],
}

WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "DW_DimDate": _schema(
        ("DateKey", T.IntegerType()),
        ("FullDate", T.DateType()),
        ("Day", T.IntegerType()),
        ("Month", T.IntegerType()),
        ("MonthName", T.StringType()),
        ("Quarter", T.IntegerType()),
        ("Year", T.IntegerType()),
        ("WeekOfYear", T.IntegerType()),
    ),
    "DW_DimCustomer": _schema(
        ("CustomerKey", T.LongType()),
        ("CustomerID_Source", T.LongType()),
        ("FullName", T.StringType()),
        ("Email", T.StringType()),
        ("Phone", T.StringType()),
        ("City", T.StringType()),
        ("Region", T.StringType()),
        ("Country", T.StringType()),
        ("CustomerType", T.StringType()),
        ("IsActive", T.BooleanType()),
    ),
    "DW_DimProduct": _schema(
        ("ProductKey", T.LongType()),
        ("ProductID_Source", T.LongType()),
        ("ProductName", T.StringType()),
        ("Category", T.StringType()),
        ("CurrentPrice", MONEY),
        ("IsActive", T.BooleanType()),
    ),
    "DW_DimLocation": _schema(
        ("LocationKey", T.LongType()),
        ("City", T.StringType()),
        ("Region", T.StringType()),
        ("Country", T.StringType()),
    ),
    "DW_DimSource": RAW_SCHEMAS["sources"],
    "DW_FactSales": _schema(
        ("FactSalesKey", T.LongType()),
        ("DateKey", T.IntegerType()),
        ("CustomerKey", T.LongType()),
        ("ProductKey", T.LongType()),
        ("LocationKey", T.LongType()),
        ("SourceID", T.LongType()),
        ("OrderID_Source", T.LongType()),
        ("InvoiceID_Source", T.LongType()),
        ("Quantity", T.IntegerType()),
        ("UnitPrice", MONEY),
        ("SalesAmount", MONEY),
        ("TransactionCount", T.IntegerType()),
    ),
}

OPERATIONAL_TABLES = ("Customers", "Products", "Orders", "OrderDetails", "Invoices", "DataSources")
WAREHOUSE_TABLES = (
    "DW_DimDate",
    "DW_DimCustomer",
    "DW_DimProduct",
    "DW_DimLocation",
    "DW_DimSource",
    "DW_FactSales",
)

TABLE_SCHEMAS = OPERATIONAL_SCHEMAS | WAREHOUSE_SCHEMAS

# Columns that may be NULL in any table; all others are required.
OPTIONAL_COLUMNS = frozenset(
    "Email Phone City Region Country CustomerType Category Stock Status Description WeekOfYear "
    "OrderID_Source InvoiceID_Source".split()
)

# Longest text allowed per column, in characters.
LONGEST_TEXT = {
    "FullName": 220,
    "ProductName": 200,
    "Email": 150,
    "Description": 150,
    "Phone": 50,
    "Status": 50,
    "SourceType": 50,
    "CustomerType": 50,
    "MonthName": 20,
}
LONGEST_OTHER_TEXT = 100

TEXT_LIMITS: dict[str, dict[str, int]] = {
    table: {f.name: LONGEST_TEXT.get(f.name, LONGEST_OTHER_TEXT) for f in schema if f.dataType == T.StringType()}
    for table, schema in TABLE_SCHEMAS.items()
}


@dataclass(frozen=True)
class RawEntity:
    """A raw input: its schema, the columns a kept row must have, and its key."""

    schema_name: str
    required: tuple[str, ...]
    key: tuple[str, ...] = field(default_factory=tuple)


RAW_ENTITIES: dict[str, RawEntity] = {
    "customers": RawEntity("customers", ("CustomerID", "FirstName", "LastName"), ("CustomerID",)),
    "products": RawEntity("products", ("ProductID", "ProductName", "Price"), ("ProductID",)),
    "orders": RawEntity("orders", ("OrderID", "CustomerID", "OrderDate"), ("OrderID",)),
    "order_details": RawEntity("order_details", ("OrderID", "ProductID", "Quantity", "TotalPrice")),
}
