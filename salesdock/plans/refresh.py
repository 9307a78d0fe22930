"""A later delivery of customers, products and order lines, applied to all tables together.

Customers and products are merged on their keys, late lines are judged against the merged
products, and the star follows. Everything is published at once. A ledger, published with it,
lists the deliveries applied since the last load: one that is found there is not applied again, so
a refresh that was stopped can simply be run anew.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import fits_broadcast, hot_keys, lookup_join
from ..operators.merge import blank_equal_key, changes, upsert_natural
from ..schemas import OPERATIONAL_TABLES, TABLE_SCHEMAS, WAREHOUSE_TABLES
from ..session import discard, materialize
from ..sources.raw import EXTRACTS, delivery_id, read_extract
from ..sources.store import Run, TableStore
from ..streaming import late_lines
from . import staging, star
from .load import (
    FACT_CLUSTER,
    FACT_PARTITION,
    complete_warehouse,
    declaration_rules,
    dimension_builders,
    fact_columns,
    require_rules,
    require_tables,
)

ROLES = ("customer_updates", "product_updates", "late_order_details")
LEDGER, LEDGER_SCHEMA = "AppliedDeliveries", "LoadID string, Role string, DeliveryID string"
REPORT_SCHEMA = "TableName string, RowsBefore bigint, Inserted bigint, Updated bigint, RowsAfter bigint"
TABLES = OPERATIONAL_TABLES + WAREHOUSE_TABLES


def pending_deliveries(store: TableStore, source_dir: str) -> dict[str, str]:
    """The id of each delivery in `source_dir` that the current load has not taken yet, by role."""
    base = source_dir.rstrip("/")
    found = {role: delivery_id(store.spark, f"{base}/{EXTRACTS[role].stem}.*") for role in ROLES}
    applied = set()
    if store.has(LEDGER):
        ledger = store.table(LEDGER).where(F.col("LoadID") == store.current()["Orders"].run_id)
        applied = {(r.Role, r.DeliveryID) for r in ledger.where(F.col("DeliveryID").isin(*found.values())).collect()}
    return {role: name for role, name in found.items() if name and (role, name) not in applied}


def write_refresh(spark: SparkSession, source_dir: str, store: TableStore, run: Run, pending: dict[str, str]) -> None:
    """The next version of every table that the `pending` deliveries can change, written into `run`."""
    merged = {
        "customer_updates": ("Customers", "CustomerID", staging.clean_customers),
        "product_updates": ("Products", "ProductID", staging.clean_products),
    }
    for role, (name, key, clean) in merged.items():
        if role in pending:
            delivery = clean(read_extract(spark, source_dir, role))
            run.write(name, upsert_natural(store.table(name), delivery, [key]))
    require_rules(declaration_rules(run, list(run.written)))
    if late_lines.ROLE in pending:
        late_lines.keep_line_texts(store, source_dir)
        name = late_lines.outcomes_name(store, pending[late_lines.ROLE])
        batch = read_extract(spark, source_dir, late_lines.ROLE)
        late_lines.judge_lines(store, run, name, batch, run.upcoming().table("Products"))
        late_lines.add_lines(store, run, run.table(name))
    dimensions = {name: store.table(name) for name in WAREHOUSE_TABLES if name != "DW_FactSales"}
    run.write_all(dimension_builders(run.upcoming(), dimensions))
    write_sales(store, run)
    complete_warehouse(run)
    load_id = store.current()["Orders"].run_id
    run.append(LEDGER, spark.createDataFrame([(load_id, *delivery) for delivery in pending.items()], LEDGER_SCHEMA))


def new_places(store: TableStore, run: Run) -> DataFrame:
    """CustomerKey and new LocationKey (`_place`) of the customers that `run` gives another city or country."""
    tables, place = run.upcoming(), F.struct(blank_equal_key("City"), blank_equal_key("Country"))
    before = store.table("Customers").select("CustomerID", place.alias("_before"))
    moved = tables.table("Customers").join(before, "CustomerID").where(place != F.col("_before"))
    places = star.customer_places(moved, tables.table("DW_DimCustomer"), tables.table("DW_DimLocation"), tables.rows("DW_DimLocation"))
    return places.select("CustomerKey", F.col("LocationKey").alias("_place"))


def write_sales(store: TableStore, run: Run) -> None:
    """The next version of the fact: earlier sales at their customer's new place, and those of new lines.

    Nothing else of an earlier sale can change: its keys stay, and so do its order, line and invoice. So
    sales are not built from their lines again, and lie as before unless very many customers moved.
    """
    made: list[str] = []
    places = materialize(new_places(store, run), "moves", made)
    moves, fact = places.count(), fact_columns(store.table("DW_FactSales"))
    hot = hot_keys(fact, "CustomerKey", store.rows("DW_FactSales"))
    sales = lookup_join(fact, places, "CustomerKey", small_rows=moves, how="left", hot=hot, spread_by=["FactSalesKey"])
    sales = fact_columns(sales.withColumn("LocationKey", F.coalesce("_place", "LocationKey")))
    if "OrderDetails" in run.written:
        sales = sales.unionByName(late_lines.added_sales(store, run))
    run.write(
        "DW_FactSales",
        sales.withColumn(FACT_PARTITION, star.fact_year()),
        partition_by=[FACT_PARTITION],
        range_by=None if fits_broadcast(places, moves) else FACT_CLUSTER,
        sort_within=[FACT_PARTITION, *FACT_CLUSTER],
    )
    discard(store.spark, made)


# What a refresh can change of the earlier rows of a table, where that is not every column.
CHANGING = {"DW_FactSales": ["FactSalesKey", "LocationKey"]}


def change_report(store: TableStore, run: Run) -> DataFrame:
    """One row per table: its rows now, the keys that `run` adds and changes, and its rows after it."""
    counts = []
    for name in TABLES:
        before, after = store.rows(name), run.upcoming().rows(name)
        row = store.spark.range(1).select(F.lit(name).alias("TableName"), F.lit(before).cast("bigint").alias("RowsBefore"))
        # Lines are only ever added, and a table that was not written is as before.
        if name in run.written and name != "OrderDetails":
            key = TABLE_SCHEMAS[name].fieldNames()[0]
            columns = CHANGING.get(name, ["*"])
            found = changes(store.table(name).select(columns), run.table(name).select(columns), key)
        else:
            found = store.spark.range(1).select(F.lit(after - before).alias("Inserted"), F.lit(0).alias("Updated"))
        counts.append(row.crossJoin(found).withColumn("RowsAfter", F.lit(after)))
    rows = {r.TableName: tuple(r) for r in reduce(DataFrame.unionByName, counts).collect()}
    return store.spark.createDataFrame([rows[name] for name in TABLES], REPORT_SCHEMA)


def delivery_refresh(spark: SparkSession, source_dir: str, store: TableStore) -> DataFrame:
    """Apply the customer, catalog and line deliveries in `source_dir` that are new; what changed per table.

    A known key takes all delivered values, NULL included, and no key is removed. Keys given
    earlier stay. A delivery that repeats a customer or product key stops the refresh, and nothing
    is published. Late lines that are not accepted go to the quarantine table.
    """
    require_tables(store, TABLES)
    run = store.new_run()
    pending = pending_deliveries(store, source_dir)
    if pending:
        write_refresh(spark, source_dir, store, run, pending)
    report = change_report(store, run)
    run.publish()
    return report
