"""Data-quality reports: what a load would reject, and what a published star breaks.

The dq_* reports run on *staged* tables (cleaning applied, validations not) so a
data team can see every violation at once instead of the first one a load stops on.
Each report is one distributed aggregate; only counts and offending values come out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.dates import parse_date
from ..functions.numbers import parse_money, parse_whole_int
from ..functions.text import trim_space
from ..operators.cleaning import clean_table, clean_text_columns
from ..operators.integrity import orphan_counts
from ..schemas import OPTIONAL_COLUMNS, RAW_ENTITIES, TABLE_SCHEMAS, TEXT_LIMITS
from . import staging
from .reports import FACT, SUM, Tables


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# -------------------------------------------------------------- staged tables


def duplicate_key_report(staged: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Key values held by two or more staged rows: TableName, KeyValue, Occurrences.

    `staged` maps a table name to (staged table, key column).
    """
    parts = [
        df.groupBy(F.col(key).alias("KeyValue"))
        .agg(F.count(F.lit(1)).alias("Occurrences"))
        .where(F.col("Occurrences") > 1)
        .select(F.lit(name).alias("TableName"), "KeyValue", "Occurrences")
        for name, (df, key) in staged.items()
    ]
    return _union(parts).orderBy("TableName", "KeyValue")


def foreign_key_report(relations: list[tuple[str, str, DataFrame, DataFrame, str]]) -> DataFrame:
    """Missing parent keys: TableName, ColumnName, KeyValue, Occurrences (child rows holding it).

    `relations` lists (table, column, staged child, staged parent, parent column).
    NULL child keys are not reported.
    """
    parts = [
        orphan_counts(child.select(column), parent, column, parent_column).select(
            F.lit(table).alias("TableName"),
            F.lit(column).alias("ColumnName"),
            F.col(column).cast("bigint").alias("KeyValue"),
            "Occurrences",
        )
        for table, column, child, parent, parent_column in relations
    ]
    return _union(parts).orderBy("TableName", "ColumnName", "KeyValue")


def quantity_range_report(lines: dict[str, DataFrame]) -> DataFrame:
    """Staged lines whose Quantity is a whole number of 0 or less, counted per
    (TableName, OrderID, ProductID, Quantity). NULL or fractional quantities are type
    problems, not range violations."""
    parts = []
    for table, df in lines.items():
        q = parse_whole_int("Quantity")
        bad = df.select("OrderID", "ProductID", q.alias("Quantity")).where(F.col("Quantity") <= 0)
        parts.append(
            bad.groupBy("OrderID", "ProductID", "Quantity")
            .agg(F.count(F.lit(1)).alias("Occurrences"))
            .select(F.lit(table).alias("TableName"), "OrderID", "ProductID", "Quantity", "Occurrences")
        )
    return _union(parts).orderBy("TableName", "OrderID", "ProductID", "Quantity")


def _violations(df: DataFrame, table: str, checks: dict[str, Column]) -> DataFrame:
    """One row per (column, offending value) of `df`, in one pass over the table."""
    hits = F.array(
        *[
            F.when(bad, F.struct(F.lit(col).alias("ColumnName"), F.col(col).cast("string").alias("Value")))
            for col, bad in checks.items()
        ]
    )
    found = df.select(F.explode(F.filter(hits, lambda h: h.isNotNull())).alias("h"))
    return found.select(F.lit(table).alias("TableName"), "h.ColumnName", "h.Value")


def type_bounds_report(
    customers: DataFrame,
    products: DataFrame,
    orders: DataFrame,
    lines: dict[str, DataFrame],
) -> DataFrame:
    """Staged values that do not fit their column: TableName, ColumnName, Value, Occurrences.

    Quantity and Stock must be whole numbers within the int range ('2.0' fits);
    text must fit its length in characters. NULLs never violate.
    """

    def not_whole(c: str) -> Column:
        return F.col(c).isNotNull() & parse_whole_int(c).isNull()

    def over(table: str) -> dict[str, Column]:
        return {c: F.length(c) > n for c, n in TEXT_LIMITS[table].items()}

    parts = [
        _violations(customers, "Customers", over("Customers")),
        _violations(products, "Products", {"Stock": not_whole("Stock"), **over("Products")}),
        _violations(orders, "Orders", over("Orders")),
    ]
    parts += [_violations(df, table, {"Quantity": not_whole("Quantity")}) for table, df in lines.items()]
    return (
        _union(parts)
        .groupBy("TableName", "ColumnName", "Value")
        .agg(F.count(F.lit(1)).alias("Occurrences"))
        .orderBy("TableName", "ColumnName", "Value")
    )


# ------------------------------------------------------------- cleaning rejects

def classify_rejects(raw: DataFrame, table: str, entity: str) -> DataFrame:
    """Rows cleaning drops, with one reason each, in the order cleaning applies them.

    'missing_required': a required value is NULL after the text rule;
    'duplicate': an extra copy of a row kept earlier (`Copies` extra copies per row);
    'bad_money' / 'bad_date': Price, TotalPrice or OrderDate does not parse.
    `Row` is the cleaned row as JSON. Copies of a row collapse in a map-side
    aggregate, so a row repeated in a third of the file costs no single task more
    than its share.
    """
    spec = RAW_ENTITIES[entity]
    cleaned = clean_text_columns(raw)
    as_json = F.to_json(F.struct(*[F.col(c) for c in cleaned.columns]))
    missing = None
    for c in spec.required:
        missing = F.col(c).isNull() if missing is None else missing | F.col(c).isNull()
    dropped = cleaned.where(missing).select(
        F.lit(table).alias("TableName"), F.lit("missing_required").alias("Reason"), as_json.alias("Row"), F.lit(1).cast("bigint").alias("Copies")
    )
    groups = cleaned.where(~missing).groupBy(*cleaned.columns).agg(F.count(F.lit(1)).alias("_n"))
    repeats = groups.where(F.col("_n") > 1).select(
        F.lit(table).alias("TableName"), F.lit("duplicate").alias("Reason"), as_json.alias("Row"), (F.col("_n") - 1).alias("Copies")
    )
    parts = [dropped, repeats]
    if entity in ("products", "order_details"):
        money = "Price" if entity == "products" else "TotalPrice"
        parts.append(
            groups.where(parse_money(money).isNull()).select(
                F.lit(table).alias("TableName"), F.lit("bad_money").alias("Reason"), as_json.alias("Row"), F.lit(1).cast("bigint").alias("Copies")
            )
        )
    if entity == "orders":
        parts.append(
            groups.where(parse_date("OrderDate").isNull()).select(
                F.lit(table).alias("TableName"), F.lit("bad_date").alias("Reason"), as_json.alias("Row"), F.lit(1).cast("bigint").alias("Copies")
            )
        )
    return _union(parts)


def reject_counts(rejects: DataFrame) -> DataFrame:
    """Rejected raw rows per table and reason."""
    return (
        rejects.groupBy("TableName", "Reason")
        .agg(F.sum("Copies").cast("bigint").alias("RejectedRows"))
        .orderBy("TableName", "Reason")
    )


# ----------------------------------------------------------- published tables


def warehouse_integrity(w: Tables) -> DataFrame:
    """Violations per integrity rule of a published star: RuleName, Violations (11 rows)."""
    fact = w.table(FACT)

    def orphan_rows(col: str, dim: str) -> DataFrame:
        # Fact keys are counted first, so a hot key meets the anti-join as one row.
        keys = w.table(dim).select(F.col(col).alias("_k")).where(F.col("_k").isNotNull()).distinct()
        counted = fact.groupBy(F.col(col).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
        missing = counted.join(keys, "_k", "left_anti")
        return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("Violations"))

    def count_where(df: DataFrame, cond: Column) -> DataFrame:
        return df.agg(F.count(F.when(cond, 1)).alias("Violations"))

    def beyond_first(df: DataFrame, cols: list[str]) -> DataFrame:
        return df.groupBy(*cols).agg((F.count(F.lit(1)) - 1).alias("_extra")).agg(
            F.coalesce(F.sum("_extra"), F.lit(0)).alias("Violations")
        )

    rules: list[tuple[str, DataFrame]] = [
        ("fact_date_key", orphan_rows("DateKey", "DW_DimDate")),
        ("fact_customer_key", orphan_rows("CustomerKey", "DW_DimCustomer")),
        ("fact_product_key", orphan_rows("ProductKey", "DW_DimProduct")),
        ("fact_location_key", orphan_rows("LocationKey", "DW_DimLocation")),
        ("fact_source_key", orphan_rows("SourceID", "DW_DimSource")),
        ("fact_quantity", count_where(fact, F.col("Quantity").isNull() | (F.col("Quantity") <= 0))),
        ("fact_unit_price", count_where(fact, F.col("UnitPrice").isNull() | (F.col("UnitPrice") < 0))),
        ("fact_sales_amount", count_where(fact, F.col("SalesAmount").isNull() | (F.col("SalesAmount") < 0))),
        ("date_full_date_unique", beyond_first(w.table("DW_DimDate"), ["FullDate"])),
        ("location_unique", beyond_first(w.table("DW_DimLocation"), ["City", "Region", "Country"])),
    ]
    key_parts = [
        beyond_first(w.table(t), [k])
        for t, k in [
            ("DW_DimDate", "DateKey"),
            ("DW_DimCustomer", "CustomerKey"),
            ("DW_DimProduct", "ProductKey"),
            ("DW_DimLocation", "LocationKey"),
            ("DW_DimSource", "SourceID"),
            (FACT, "FactSalesKey"),
        ]
    ]
    rules.append(("surrogate_keys_unique", _union(key_parts).agg(F.sum("Violations").alias("Violations"))))
    frames = [
        df.select(F.lit(name).alias("RuleName"), F.col("Violations").cast("bigint").alias("Violations"))
        for name, df in rules
    ]
    return _union(frames)


def invoice_reconciliation(w: Tables) -> DataFrame:
    """Invoices whose total differs from the fact's sales for the same order.

    FactAmount is 0.00 for an order with no fact rows; Difference = TotalAmount -
    FactAmount, negative where negative lines were invoiced but left out of sales.
    """
    fact = w.table(FACT).groupBy(F.col("OrderID_Source").alias("OrderID")).agg(
        F.sum("SalesAmount").alias("_fact")
    )
    invoices = w.table("Invoices").select("InvoiceID", "OrderID", "TotalAmount")
    joined = invoices.join(fact, "OrderID", "left")
    fact_amount = F.coalesce(F.col("_fact"), F.lit(0)).cast(SUM)
    out = joined.select(
        "InvoiceID",
        "OrderID",
        "TotalAmount",
        fact_amount.alias("FactAmount"),
        (F.col("TotalAmount") - fact_amount).cast("decimal(29,2)").alias("Difference"),
    )
    return out.where(F.col("Difference") != 0).orderBy("InvoiceID")


def returns_by_product(w: Tables) -> DataFrame:
    """Returned (negative) lines per product name: lines, units and amount, most returned first."""
    returns = w.table("OrderDetails").where(F.col("TotalPrice") < 0)
    partial = returns.groupBy("ProductID").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("Quantity").alias("_q"), F.sum("TotalPrice").alias("_a")
    )
    names = w.table("Products").select("ProductID", "ProductName")
    out = partial.join(names, "ProductID").groupBy("ProductName").agg(
        F.sum("_n").cast("bigint").alias("ReturnLines"),
        F.sum("_q").cast("bigint").alias("ReturnedUnits"),
        F.sum("_a").cast(SUM).alias("ReturnedAmount"),
    )
    return out.orderBy("ReturnedAmount", "ProductName")


def order_status_summary(w: Tables) -> DataFrame:
    """Orders, lines and line amounts per order status as staged (case-sensitive; NULL a group).

    Orders without lines count as orders; Amount is NULL for a status with no lines.
    """
    per_order = w.table("OrderDetails").groupBy("OrderID").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("TotalPrice").alias("_a")
    )
    orders = w.table("Orders").select("OrderID", "Status")
    out = orders.join(per_order, "OrderID", "left").groupBy("Status").agg(
        F.count(F.lit(1)).alias("Orders"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("Lines"),
        F.sum("_a").cast(SUM).alias("Amount"),
    )
    return out.orderBy(F.asc_nulls_first("Status"))


def staged_inputs(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The staged form of each raw extract given, by role."""
    stage = {
        "customers": staging.stage_customers,
        "customer_updates": staging.stage_customers,
        "products": staging.stage_products,
        "product_updates": staging.stage_products,
        "orders": staging.stage_orders,
        "order_details": staging.stage_order_lines,
        "late_order_details": staging.stage_order_lines,
    }
    return {role: stage[role](df) for role, df in raw.items()}


# -------------------------------------------------------------- misread amounts

# Digits with separators between them that end in a comma and one or two digits.
DECIMAL_COMMA = r"^[+-]?\d(?:[.,]*\d)*,\d{1,2}$"


def misread_amounts(raw: DataFrame, table: str, entity: str, amount: str) -> DataFrame:
    """Rows of an extract whose `amount` ends in a decimal comma, which the money rule drops.

    LoadedAmount is what a load makes of the text, LikelyAmount what was probably meant: the
    last comma is the decimal point, and other separators group digits.
    """
    cleaned = clean_table(raw, RAW_ENTITIES[entity].required)
    plain = trim_space(F.regexp_replace(amount, "[$]", ""))
    meant = F.replace(F.regexp_replace(plain, "[.,](?=.*,)", ""), F.lit(","), F.lit("."))
    return cleaned.where(plain.rlike(DECIMAL_COMMA)).select(
        F.lit(table).alias("TableName"),
        (F.col("OrderID") if "OrderID" in raw.columns else F.lit(None).cast("bigint")).alias("OrderID"),
        "ProductID",
        F.col(amount).alias("AmountText"),
        parse_money(amount).alias("LoadedAmount"),
        meant.try_cast("decimal(18,2)").alias("LikelyAmount"),
    )


# --------------------------------------------------------------- column profile


def _value_counts(df: DataFrame, columns: dict[int, str], kind: str) -> DataFrame:
    """Rows, NULLs, different values and longest text of `columns` of type `kind`, by their place in the table."""
    pairs = [F.struct(F.lit(i).alias("place"), F.col(name).cast(kind).alias("value")) for i, name in columns.items()]
    values = df.select(F.explode(F.array(*pairs)).alias("pair")).select("pair.*")
    counted = values.groupBy("place", "value").agg(F.count(F.lit(1)).alias("n"))
    return counted.groupBy("place").agg(
        F.sum("n").alias("RowCount"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("Nulls"),
        F.count("value").alias("DistinctValues"),
        (F.max(F.length("value")) if kind == "string" else F.lit(None).cast("int")).alias("longest"),
    )


def _column_profile(df: DataFrame, table: str) -> DataFrame:
    """One row per declared column. Equal values collapse inside each task before the shuffle.

    Columns of one type are counted together, in that type: numbers take much less room than their text.
    """
    fields = TABLE_SCHEMAS[table].fields
    by_type: dict[str, dict[int, str]] = {}
    for i, f in enumerate(fields):
        kind = "bigint" if isinstance(f.dataType, T.IntegerType) else f.dataType.simpleString()
        by_type.setdefault(kind, {})[i] = f.name
    profile = _union([_value_counts(df, columns, kind) for kind, columns in by_type.items()])
    declared = [(i, f.name, f.name not in OPTIONAL_COLUMNS, TEXT_LIMITS[table].get(f.name)) for i, f in enumerate(fields)]
    columns = df.sparkSession.createDataFrame(declared, "place int, ColumnName string, Required boolean, MaxLength int")
    # An empty table has declared columns too.
    return columns.join(profile, "place", "left").select(
        F.lit(table).alias("TableName"),
        "ColumnName",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("RowCount", "Nulls", "DistinctValues")],
        F.when(F.col("MaxLength").isNotNull(), F.col("longest")).cast("int").alias("LongestText"),
        "Required",
        "MaxLength",
    )


def table_column_profile(w: Tables) -> DataFrame:
    """Every column of the published tables against its declaration: NULLs, values, lengths."""
    return _union([_column_profile(w.table(name), name) for name in TABLE_SCHEMAS])
