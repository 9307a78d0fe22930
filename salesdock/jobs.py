"""Runnable jobs: each takes a Spark session and the folder of raw extracts.

Every function here reads the order desk's raw extracts from `source_dir` (or the
tables Spark derives from them) and returns a DataFrame. Reports and the sales fact
share one warehouse build per Spark application and delivery (see
`plans.load.built_warehouse`), the way a data team runs one nightly load and many
reports on its output; the load jobs themselves write into fresh stores.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .operators.merge import insert_new_only
from .plans import analytics, forecast, history, load, persons, quality, quarantine, refresh, replenishment, reports, staging, star, totals
from .schemas import OPERATIONAL_TABLES, WAREHOUSE_TABLES
from .session import materialize, scratch_path
from .sources import jdbc
from .sources.raw import read_extract, try_read_extract
from .sources.store import TableStore
from .streaming import daily_revenue, late_lines


def warehouse(spark: SparkSession, source_dir: str) -> TableStore:
    """The twelve published tables built from `source_dir` (built once per application)."""
    return load.built_warehouse(spark, source_dir)


def _ordered(df: DataFrame, *cols: str) -> DataFrame:
    return df.orderBy(*cols)


# Staging tables and dimensions need their own extract only, so they can be built while
# another one is late or bad. Orders also need the customers they refer to.


def _customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.clean_customers(read_extract(spark, source_dir, "customers"))


def _products(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.clean_products(read_extract(spark, source_dir, "products"))


def _orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.clean_orders(read_extract(spark, source_dir, "orders"), read_extract(spark, source_dir, "customers"))


def _sources(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.register_sources(spark, try_read_extract(spark, source_dir, "sources"))


def _dimension(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A dimension as the first load builds it from its own extract."""
    if name == "DW_DimProduct":
        return star.dim_product(_products(spark, source_dir), keys_checked=True)
    customers = _customers(spark, source_dir)
    if name == "DW_DimLocation":
        return star.dim_location(customers)
    return star.dim_customer(customers, keys_checked=True)


# ------------------------------------------------------------ operational tables


def clean_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The validated Customers table."""
    return _ordered(_customers(spark, source_dir), "CustomerID")


def clean_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The validated Products table with exact prices."""
    return _ordered(_products(spark, source_dir), "ProductID")


def clean_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The validated Orders table with parsed order dates."""
    return _ordered(_orders(spark, source_dir), "OrderID")


def clean_order_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """The validated OrderDetails table with repeatable line keys, in no order: sorting all lines would cost more than reading them."""
    return warehouse(spark, source_dir).table("OrderDetails")


def derive_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    """One invoice per order that has lines."""
    return _ordered(warehouse(spark, source_dir).table("Invoices"), "InvoiceID")


def register_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """The DataSources table."""
    return _ordered(_sources(spark, source_dir), "SourceID")


def operational_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the first half of the job into a fresh store; row count per operational table."""
    return load.operational_load(spark, source_dir, load.fresh_store(spark, "operational"))


def warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the operational tables, then the star on a first-time warehouse; counts per star table."""
    store = load.fresh_store(spark, "warehouse-load")
    load.operational_load(spark, source_dir, store)
    return load.warehouse_load(spark, store)


def full_reload_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole job into a fresh store; counts of all twelve tables."""
    return load.full_reload_run(spark, source_dir, load.fresh_store(spark, "full-reload"))


def quarantine_load_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load what is good of every extract, late lines included, and set the rest aside; rows per outcome."""
    return quarantine.quarantine_load(spark, source_dir, load.fresh_store(spark, "quarantine-load"))


# ------------------------------------------------------------------ star schema


def dim_source(spark: SparkSession, source_dir: str) -> DataFrame:
    return _ordered(star.dim_source(_sources(spark, source_dir)), "SourceID")


def dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return _ordered(_dimension(spark, source_dir, "DW_DimCustomer"), "CustomerKey")


def dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return _ordered(_dimension(spark, source_dir, "DW_DimProduct"), "ProductKey")


def dim_location(spark: SparkSession, source_dir: str) -> DataFrame:
    return _ordered(_dimension(spark, source_dir, "DW_DimLocation"), "LocationKey")


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return _ordered(star.dim_date(_orders(spark, source_dir)), "DateKey")


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact in its published columns, in no order."""
    return load.fact_columns(warehouse(spark, source_dir).table("DW_FactSales"))


# ------------------------------------------------------------------ merges


def _published(store: TableStore, name: str, version: DataFrame) -> DataFrame:
    """Publish the next version of table `name` and read it back."""
    run = store.new_run()
    run.write(name, version)
    run.publish()
    return store.table(name)


def dim_customer_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the later customer delivery into the customer dimension (update, insert, never delete)."""
    store = load.fresh_store(spark, "merge")
    target = _published(store, "DW_DimCustomer", _dimension(spark, source_dir, "DW_DimCustomer"))
    delivery = staging.stage_customers(read_extract(spark, source_dir, "customer_updates"))
    merged = star.dim_customer(delivery, existing=target)
    return _ordered(_published(store, "DW_DimCustomer", merged), "CustomerKey")


def dim_product_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge the later catalog delivery into the product dimension."""
    store = load.fresh_store(spark, "merge")
    target = _published(store, "DW_DimProduct", _dimension(spark, source_dir, "DW_DimProduct"))
    staged = staging.stage_products(read_extract(spark, source_dir, "product_updates"))
    merged = star.dim_product(staging.type_products(staged), existing=target)
    return _ordered(_published(store, "DW_DimProduct", merged), "ProductKey")


def dim_location_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add the places of the later customer delivery to the location dimension, insert-only."""
    store = load.fresh_store(spark, "merge")
    target = _published(store, "DW_DimLocation", _dimension(spark, source_dir, "DW_DimLocation"))
    delivery = staging.stage_customers(read_extract(spark, source_dir, "customer_updates"))
    merged = insert_new_only(target, star.place_rows(delivery), ["City", "Region", "Country"], "LocationKey")
    return _ordered(_published(store, "DW_DimLocation", merged), "LocationKey")


# ------------------------------------------------------------------ streaming


def _late_fork(spark: SparkSession, source_dir: str) -> tuple[TableStore, str]:
    fork = warehouse(spark, source_dir).fork(scratch_path(spark, "late-lines"))
    return fork, scratch_path(spark, "late-lines-state")


def late_lines_incremental_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the late line delivery into lines, invoices and fact; outcome per late row."""
    fork, state = _late_fork(spark, source_dir)
    return late_lines.late_lines_incremental_load(spark, source_dir, fork, state)


def late_line_outcome_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late lines per outcome of the incremental load: the quarantine report of a delivery."""
    fork, state = _late_fork(spark, source_dir)
    return late_lines.outcome_summary(late_lines.late_lines_incremental_load(spark, source_dir, fork, state))


def delivery_refresh_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the later customer, catalog and line deliveries to all tables; what changed per table."""
    store = warehouse(spark, source_dir).fork(scratch_path(spark, "refresh"))
    return refresh.delivery_refresh(spark, source_dir, store)


def stream_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per order date, kept current while main and late order lines arrive as a stream."""
    return daily_revenue.stream_line_revenue(spark, source_dir, warehouse(spark, source_dir), scratch_path(spark, "daily-revenue"))


def sales_totals_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored monthly totals after the late line delivery has extended fact and totals."""
    fork, state = _late_fork(spark, source_dir)
    late_lines.run_late_stream(spark, source_dir, fork, state)
    return _ordered(totals.sales_totals(fork.table(totals.TOTALS)), "Grain", "Period", "MemberKey")


# ---------------------------------------------------------------- histories


def _history(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Build and publish a history from its dated deliveries, and what they contradict beside it."""
    if name == "Product":
        subject, states = history.PRODUCT, history.product_states(read_extract(spark, source_dir, "product_deliveries"))
    else:
        subject, states = history.CUSTOMER, history.customer_states(read_extract(spark, source_dir, "customer_deliveries"))
    clear, contradictory = history.split_contradictions(materialize(states, "history"), subject)
    run = load.fresh_store(spark, "history").new_run()
    run.write(f"DW_Dim{name}History", history.build_history(clear, subject))
    run.write(f"Contradictory{name}Rows", contradictory)
    run.publish()
    return run.store.table(f"DW_Dim{name}History")


def dim_product_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per version of a product, with the dates it was in force."""
    return _history(spark, source_dir, "Product")


def dim_customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per version of a customer, with the dates it was in force."""
    return _history(spark, source_dir, "Customer")


def product_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every price change of every product."""
    return history.price_changes(dim_product_history(spark, source_dir))


def fact_sales_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sale with the product and customer version of its order date."""
    products, customers = dim_product_history(spark, source_dir), dim_customer_history(spark, source_dir)
    versions = history.sales_versions(warehouse(spark, source_dir), products, customers)
    return _published(load.fresh_store(spark, "history"), "DW_FactSalesVersions", versions)


# ------------------------------------------------------------------ quality


def _staged(spark: SparkSession, source_dir: str, *roles: str) -> dict[str, DataFrame]:
    return quality.staged_inputs({r: read_extract(spark, source_dir, r) for r in roles})


def dq_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _staged(spark, source_dir, "customers", "products", "orders", "customer_updates", "product_updates")
    return quality.duplicate_key_report(
        {
            "Customers": (s["customers"], "CustomerID"),
            "Products": (s["products"], "ProductID"),
            "Orders": (s["orders"], "OrderID"),
            "CustomerUpdates": (s["customer_updates"], "CustomerID"),
            "ProductUpdates": (s["product_updates"], "ProductID"),
        }
    )


def dq_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _staged(spark, source_dir, "customers", "products", "orders", "order_details", "late_order_details")
    return quality.foreign_key_report(
        [
            ("Orders", "CustomerID", s["orders"], s["customers"], "CustomerID"),
            ("OrderDetails", "OrderID", s["order_details"], s["orders"], "OrderID"),
            ("OrderDetails", "ProductID", s["order_details"], s["products"], "ProductID"),
            ("LateOrderDetails", "OrderID", s["late_order_details"], s["orders"], "OrderID"),
            ("LateOrderDetails", "ProductID", s["late_order_details"], s["products"], "ProductID"),
        ]
    )


def dq_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _staged(spark, source_dir, "order_details", "late_order_details")
    return quality.quantity_range_report({"OrderDetails": s["order_details"], "LateOrderDetails": s["late_order_details"]})


def dq_type_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _staged(spark, source_dir, "customers", "products", "orders", "order_details", "late_order_details")
    return quality.type_bounds_report(
        s["customers"],
        s["products"],
        s["orders"],
        {"OrderDetails": s["order_details"], "LateOrderDetails": s["late_order_details"]},
    )


# The raw extracts cleaning_rejects classifies: report name, extract role, entity.
REJECT_INPUTS = [
    ("shoppers", "customers", "customers"),
    ("products", "products", "products"),
    ("order_headers", "orders", "orders"),
    ("order_details", "order_details", "order_details"),
]


def cleaning_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows cleaning drops, per file and reason; the rows themselves go to a quarantine table."""
    frames = [
        quality.classify_rejects(read_extract(spark, source_dir, role), table, entity)
        for table, role, entity in REJECT_INPUTS
    ]
    rejects = frames[0]
    for more in frames[1:]:
        rejects = rejects.unionByName(more)
    store = load.fresh_store(spark, "quarantine")
    run = store.new_run()
    run.write("CleaningRejects", rejects)
    run.publish()
    return quality.reject_counts(store.table("CleaningRejects"))


def misread_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Amounts written with a decimal comma, as loaded and as probably meant."""
    found = quality.misread_amounts(read_extract(spark, source_dir, "products"), "products", "products", "Price")
    for role in ("order_details", "late_order_details"):
        lines = read_extract(spark, source_dir, role)
        found = found.unionByName(quality.misread_amounts(lines, role, "order_details", "TotalPrice"))
    return found


def table_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every column of the twelve published tables against its declaration."""
    return quality.table_column_profile(warehouse(spark, source_dir))


def invoice_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.invoice_reconciliation(warehouse(spark, source_dir))


def warehouse_integrity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.warehouse_integrity(warehouse(spark, source_dir))


def returns_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.returns_by_product(warehouse(spark, source_dir))


def order_status_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return quality.order_status_summary(warehouse(spark, source_dir))


# ------------------------------------------------------------------ reports


def sales_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_detail(warehouse(spark, source_dir))


def invoice_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.invoice_listing(warehouse(spark, source_dir))


def total_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.total_sales(warehouse(spark, source_dir))


def avg_sale_per_line(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.avg_sale_per_line(warehouse(spark, source_dir))


def total_invoiced(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.total_invoiced(warehouse(spark, source_dir))


def sales_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_by_day(warehouse(spark, source_dir))


def sales_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_by_month(warehouse(spark, source_dir))


def sales_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_by_year(warehouse(spark, source_dir))


def monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_trend(warehouse(spark, source_dir))


def peak_months(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.peak_months(warehouse(spark, source_dir))


def year_to_date_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.year_to_date_revenue(warehouse(spark, source_dir))


def year_over_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.year_over_year(warehouse(spark, source_dir))


def month_over_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.month_over_month(warehouse(spark, source_dir))


def quarter_over_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.quarter_over_quarter(warehouse(spark, source_dir))


def sales_by_location(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_by_location(warehouse(spark, source_dir))


def region_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.region_performance(warehouse(spark, source_dir))


def revenue_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_by_product(warehouse(spark, source_dir))


def slow_moving_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.slow_moving_products(warehouse(spark, source_dir))


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_products(warehouse(spark, source_dir))


def top_products_latest_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_products_latest_year(warehouse(spark, source_dir))


def product_demand_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.product_demand_by_month(warehouse(spark, source_dir))


def avg_unit_price_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.avg_unit_price_by_product(warehouse(spark, source_dir))


def product_seasonality(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.product_seasonality(warehouse(spark, source_dir))


def category_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.category_gap(warehouse(spark, source_dir))


def category_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.category_share(warehouse(spark, source_dir))


def top_customers_by_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_customers_by_purchases(warehouse(spark, source_dir))


def revenue_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.revenue_by_customer(warehouse(spark, source_dir))


def avg_units_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.avg_units_by_customer(warehouse(spark, source_dir))


def avg_sale_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.avg_sale_by_customer(warehouse(spark, source_dir))


def top_customers_share(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_customers_share(warehouse(spark, source_dir))


def sales_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_by_segment(warehouse(spark, source_dir))


def sales_by_product_customer_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_by_product_customer_month(warehouse(spark, source_dir))


def sales_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.sales_by_weekday(warehouse(spark, source_dir))


def category_monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.category_monthly_revenue(warehouse(spark, source_dir))


# ------------------------------------------------------------------ analytics


def approx_distinct_buyers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_distinct_buyers_by_month(warehouse(spark, source_dir))


def approx_sales_quantiles_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_sales_quantiles_by_month(warehouse(spark, source_dir))


def customer_purchase_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.customer_purchase_summary(warehouse(spark, source_dir))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.customer_cohort_retention(warehouse(spark, source_dir))


def product_pair_affinity(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.product_pair_affinity(warehouse(spark, source_dir))


def customer_rfm_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.customer_rfm_segments(warehouse(spark, source_dir))


def customer_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.customer_identity_clusters(_customers(spark, source_dir))


def customer_master_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """One master record per person with the sales of all their customer records."""
    run = load.fresh_store(spark, "persons").new_run()
    persons.write_persons(warehouse(spark, source_dir), run)
    run.publish()
    return run.store.table(persons.PERSONS)


def stock_replenishment_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """How long each product's stock will last, and how many units to order."""
    return replenishment.stock_replenishment_plan(warehouse(spark, source_dir))


# ------------------------------------------------------------------ export

EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("TableName", T.StringType(), False),
        T.StructField("RowsWritten", T.LongType(), False),
        T.StructField("RowsReadBack", T.LongType(), False),
    ]
)

# Integer key of each table, used to split reads into ranges.
EXPORT_KEYS = {
    "Customers": "CustomerID",
    "Products": "ProductID",
    "Orders": "OrderID",
    "OrderDetails": "OrderDetailID",
    "Invoices": "InvoiceID",
    "DataSources": "SourceID",
    "DW_DimDate": "DateKey",
    "DW_DimCustomer": "CustomerKey",
    "DW_DimProduct": "ProductKey",
    "DW_DimLocation": "LocationKey",
    "DW_DimSource": "SourceID",
    "DW_FactSales": "FactSalesKey",
}


def export_warehouse(store: TableStore, target: jdbc.JdbcTarget) -> DataFrame:
    """Copy all twelve tables to `target` in batches and read each back; rows each way."""
    spark = store.spark
    counts = []
    for name in OPERATIONAL_TABLES + WAREHOUSE_TABLES:
        table = store.table(name)
        if name == "DW_FactSales":
            table = load.fact_columns(table)
        jdbc.write_table(table, target, name)
        back = jdbc.read_table(table, target, name, EXPORT_KEYS[name])
        counts.append((name, store.rows(name), back.count()))
    return spark.createDataFrame(counts, EXPORT_SCHEMA)


def warehouse_export_jdbc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the warehouse to an in-process embedded database and read it back.

    The embedded database lives inside the Spark application's own JVM and opens
    no network port; point a `JdbcTarget` at a real server to export elsewhere.
    """
    url = f"jdbc:derby:memory:salesdock_{uuid.uuid4().hex[:8]};create=true"
    target = jdbc.JdbcTarget(url=url, driver="org.apache.derby.iapi.jdbc.AutoloadedDriver")
    return export_warehouse(warehouse(spark, source_dir), target).orderBy(F.col("TableName"))


def category_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units each category will sell in the next twelve months, beside what it sold."""
    return forecast.category_demand_forecast(warehouse(spark, source_dir))
