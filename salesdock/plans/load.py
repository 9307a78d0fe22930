"""The load jobs: raw extracts to operational tables, operational tables to the star.

Every job writes into a new run of a `TableStore`, validates what it wrote by
reading the files back (column-pruned), and publishes all its tables together only
when every check passes. A failed or stopped job leaves the previous tables
readable; a rerun writes a fresh run, so nothing is ever appended twice.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.integrity import orphans, require_rules, too_long
from ..schemas import (
    OPERATIONAL_TABLES,
    OPTIONAL_COLUMNS,
    TABLE_SCHEMAS,
    TEXT_LIMITS,
    WAREHOUSE_SCHEMAS,
    WAREHOUSE_TABLES,
)
from ..session import scratch_path
from ..sources.raw import EXTRACTS, delivery_id, read_extract, try_read_extract
from ..sources.store import MissingTableError, Run, TableStore, Upcoming
from . import staging, star, totals

log = logging.getLogger(__name__)

AUDIT_SCHEMA = T.StructType(
    [T.StructField("TableName", T.StringType(), False), T.StructField("RowCount", T.LongType(), False)]
)

# Fact storage: one folder per calendar year, rows clustered by date, then product,
# then customer, so lookups on any of those skip most files and row groups. The
# unique FactSalesKey closes the ordering, so even a (date, product, customer)
# holding a third of all rows can be split across files.
FACT_PARTITION = "DateYear"
FACT_CLUSTER = ["DateKey", "ProductKey", "CustomerKey", "FactSalesKey"]

# Fact foreign keys and the dimension column each must find.
FACT_REFERENCES = [
    ("DateKey", "DW_DimDate", "DateKey"),
    ("CustomerKey", "DW_DimCustomer", "CustomerKey"),
    ("ProductKey", "DW_DimProduct", "ProductKey"),
    ("LocationKey", "DW_DimLocation", "LocationKey"),
    ("SourceID", "DW_DimSource", "SourceID"),
]


def audit_frame(spark: SparkSession, counts: dict[str, int], order: Iterable[str]) -> DataFrame:
    """One row per table with the number of rows it holds, in the given order."""
    return spark.createDataFrame([(n, int(counts[n])) for n in order], AUDIT_SCHEMA)


def declaration_rules(tables: Run, names: Iterable[str]) -> list[tuple[str, DataFrame]]:
    """A required column that is NULL, or a text over its length, in the tables of a run."""
    rules = []
    for name in names:
        table = tables.table(name)
        required = [F.col(f.name).isNull() for f in TABLE_SCHEMAS[name] if f.name not in OPTIONAL_COLUMNS]
        rules.append((f"{name} lacks a required value", table.where(reduce(or_, required))))
        if TEXT_LIMITS[name]:
            rules.append((f"{name} has text over its length", too_long(table, TEXT_LIMITS[name])))
    return rules


def write_operational(spark: SparkSession, source_dir: str, run: Run, then: dict | None = None) -> None:
    """Stage, write and validate the six operational tables into `run` (not published).

    The five staged tables are written first; then the validation (one Spark job
    over the written files), the invoices and any further independent tables in
    `then` (name to builder) run concurrently. A violation raises before anything
    is published.
    """
    def staged_lines() -> DataFrame:
        raw = read_extract(spark, source_dir, "order_details")
        return staging.number_order_lines(staging.type_order_lines(staging.stage_order_lines(raw)))

    run.write_all(
        {
            "OrderDetails": staged_lines,
            "Orders": lambda: staging.stage_orders(read_extract(spark, source_dir, "orders")),
            "Customers": lambda: staging.stage_customers(read_extract(spark, source_dir, "customers")),
            "Products": lambda: staging.type_products(staging.stage_products(read_extract(spark, source_dir, "products"))),
            "DataSources": lambda: staging.register_sources(spark, try_read_extract(spark, source_dir, "sources")),
        }
    )

    customers, products, orders = run.table("Customers"), run.table("Products"), run.table("Orders")
    details = run.table("OrderDetails")
    staged_products = staging.stage_products(read_extract(spark, source_dir, "products"))
    rules = (
        staging.customer_rules(customers)
        + staging.product_stock_rules(staged_products)
        + staging.product_rules(products)
        + staging.order_rules(orders, customers)
        + staging.order_detail_rules(details, orders, products)
        + declaration_rules(run, ("Orders", "OrderDetails", "DataSources"))
    )
    with ThreadPoolExecutor(max_workers=1) as pool:
        validation = pool.submit(require_rules, rules)
        run.write_all({"Invoices": lambda: staging.derive_invoices(orders, details), **(then or {})})
        validation.result()
    require_rules(declaration_rules(run, ["Invoices"]))


def operational_load(spark: SparkSession, source_dir: str, store: TableStore) -> DataFrame:
    """Raw extracts to the six operational tables, published together; row count per table."""
    run = store.new_run()
    write_operational(spark, source_dir, run)
    counts = run.publish(OPERATIONAL_TABLES)
    return audit_frame(spark, counts, OPERATIONAL_TABLES)


def create_absent_tables(store: TableStore, names: Iterable[str] = WAREHOUSE_TABLES) -> list[str]:
    """First-time setup: publish an empty table for every named table, of either half, not yet present."""
    absent = store.missing(list(names))
    if absent:
        run = store.new_run()
        for name in absent:
            run.write(name, star.empty_dimension(store.spark, name))
        run.publish(absent)
    return absent


def require_tables(store: TableStore, names: Iterable[str]) -> None:
    """Fail, naming them, when any of the tables has not been published."""
    missing = store.missing(list(names))
    if missing:
        raise MissingTableError(f"missing warehouse table(s): {', '.join(missing)}; create them first")


def check_star(fact: DataFrame, dims: dict[str, DataFrame]) -> None:
    """Fail when a fact row's key has no row in its dimension (NULL keys included) or a
    place repeats in the location dimension; one Spark job."""
    rules = [star.location_rule(dims["DW_DimLocation"])]
    for column, dim, dim_column in FACT_REFERENCES:
        keys = fact.select(column)
        rules.append((f"DW_FactSales.{column} is NULL", keys.where(F.col(column).isNull())))
        rules.append((f"DW_FactSales.{column} has no {dim} row", orphans(keys, dims[dim], column, dim_column)))
    require_rules(rules)


def dimension_builders(operational: Run | TableStore | Upcoming, existing: dict[str, DataFrame]) -> dict:
    """Builders of the five dimensions from the (validated) operational tables.

    The operational keys are unique, so the merges need not check source keys again.
    """
    ops = {name: (lambda n=name: operational.table(n)) for name in ("DataSources", "Customers", "Products", "Orders")}
    return {
        "DW_DimSource": lambda: star.dim_source(ops["DataSources"](), existing.get("DW_DimSource")),
        "DW_DimCustomer": lambda: star.dim_customer(ops["Customers"](), existing.get("DW_DimCustomer"), keys_checked=True),
        "DW_DimProduct": lambda: star.dim_product(ops["Products"](), existing.get("DW_DimProduct"), keys_checked=True),
        "DW_DimLocation": lambda: star.dim_location(ops["Customers"](), existing.get("DW_DimLocation")),
        "DW_DimDate": lambda: star.dim_date(ops["Orders"](), existing.get("DW_DimDate")),
    }


def write_warehouse(
    run: Run,
    operational: Run | TableStore | Upcoming,
    existing: dict[str, DataFrame] | None,
) -> None:
    """Upsert the five dimensions and rebuild the fact and its totals into `run` (not published).

    `operational` supplies the six operational tables; `existing` the current
    dimensions (None for an emptied warehouse).
    """
    existing = existing or {}
    ops = {name: operational.table(name) for name in OPERATIONAL_TABLES}
    if not all(name in run.written for name in WAREHOUSE_TABLES if name != "DW_FactSales"):
        run.write_all(dimension_builders(operational, existing))

    dims = {name: run.table(name) for name in WAREHOUSE_TABLES if name != "DW_FactSales"}
    rows = {name: operational.rows(name) for name in OPERATIONAL_TABLES}
    rows.update({name: run.rows(name) for name in dims})
    fact = star.fact_sales(
        star.StarInputs(
            orders=ops["Orders"],
            lines=ops["OrderDetails"],
            customers=ops["Customers"],
            products=ops["Products"],
            invoices=ops["Invoices"],
            dates=dims["DW_DimDate"],
            dim_customers=dims["DW_DimCustomer"],
            dim_products=dims["DW_DimProduct"],
            locations=dims["DW_DimLocation"],
            sources=dims["DW_DimSource"],
            rows=rows,
        )
    )
    run.write(
        "DW_FactSales",
        fact.withColumn(FACT_PARTITION, star.fact_year()),
        partition_by=[FACT_PARTITION],
        range_by=FACT_CLUSTER,
        sort_within=[FACT_PARTITION, *FACT_CLUSTER],
    )
    complete_warehouse(run)


def complete_warehouse(run: Run) -> None:
    """Write the totals of the fact that `run` has written, and check the star before it is published."""
    totals.write_totals(run)
    check_star(run.table("DW_FactSales"), {name: run.table(name) for name in WAREHOUSE_TABLES if name != "DW_FactSales"})
    require_rules(declaration_rules(run, WAREHOUSE_TABLES))


def warehouse_load(spark: SparkSession, store: TableStore) -> DataFrame:
    """Published operational tables to the star: dimensions upserted, fact rebuilt.

    Absent warehouse tables are first created empty; the load then fails, naming
    them, if any is still missing. Row count per warehouse table.
    """
    create_absent_tables(store)
    require_tables(store, WAREHOUSE_TABLES)
    require_tables(store, OPERATIONAL_TABLES)
    existing = {name: store.table(name) for name in WAREHOUSE_TABLES if name != "DW_FactSales"}
    run = store.new_run()
    write_warehouse(run, store, existing)
    counts = run.publish((*WAREHOUSE_TABLES, totals.TOTALS))
    return audit_frame(spark, counts, WAREHOUSE_TABLES)


def full_reload_run(spark: SparkSession, source_dir: str, store: TableStore) -> DataFrame:
    """The whole job: all twelve tables rebuilt from the raw extracts and published together.

    The warehouse is rebuilt as if emptied first, so a rerun on the same input gives
    the same tables and keys. Row count per table, operational tables first.
    """
    run = store.new_run()
    # An emptied warehouse: the dimensions depend only on the staged tables, so they
    # are built while the staged tables are validated and the invoices derived.
    write_operational(spark, source_dir, run, then=dimension_builders(run, {}))
    write_warehouse(run, run, None)
    counts = run.publish((*OPERATIONAL_TABLES, *WAREHOUSE_TABLES, totals.TOTALS))
    return audit_frame(spark, counts, OPERATIONAL_TABLES + WAREHOUSE_TABLES)


def fact_columns(fact: DataFrame) -> DataFrame:
    """The fact in its published column order, without the storage partition column."""
    return fact.select([f.name for f in WAREHOUSE_SCHEMAS["DW_FactSales"].fields])


_BUILT: dict[tuple[str, ...], TableStore] = {}


def built_warehouse(spark: SparkSession, source_dir: str) -> TableStore:
    """The twelve tables built from `source_dir`, once per Spark application and delivery.

    Reports over the same extracts share one build; its cost is the load time. When a file
    of the main delivery is replaced, the next report builds the tables anew.
    """
    base = source_dir.rstrip("/")
    roles = ("customers", "products", "orders", "order_details", "sources")
    state = [delivery_id(spark, f"{base}/{EXTRACTS[role].stem}.*") for role in roles]
    key = (spark.sparkContext.applicationId, base, *state)
    store = _BUILT.get(key)
    if store is None:
        store = TableStore(spark, scratch_path(spark, "warehouse"))
        full_reload_run(spark, source_dir, store)
        _BUILT[key] = store
    return store


def fresh_store(spark: SparkSession, purpose: str) -> TableStore:
    """An empty store in the shared scratch folder, for one job's output."""
    return TableStore(spark, scratch_path(spark, purpose))
