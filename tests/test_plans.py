"""Physical plans have the shape that holds at scale."""

import contextlib
import io
import os
import re

import pytest

from salesdock import jobs

REPORTS = [
    "total_sales", "avg_sale_per_line", "sales_by_day", "sales_by_month", "sales_by_year", "sales_by_location",
    "top_products_latest_year", "revenue_by_product", "slow_moving_products", "product_demand_by_month",
    "avg_unit_price_by_product", "top_customers_by_purchases", "revenue_by_customer", "avg_units_by_customer",
    "top_customers_share", "sales_by_segment", "monthly_trend", "peak_months", "product_seasonality",
    "year_to_date_revenue", "category_gap", "category_share", "region_performance", "year_over_year",
    "sales_by_product_customer_month", "top_products", "avg_sale_by_customer", "month_over_month",
    "quarter_over_quarter", "sales_detail", "invoice_listing", "invoice_reconciliation", "returns_by_product",
    "order_status_summary", "customer_purchase_summary", "customer_cohort_retention", "product_pair_affinity",
    "approx_distinct_buyers_by_month", "approx_sales_quantiles_by_month", "warehouse_integrity_check",
    "dq_primary_keys", "dq_foreign_keys", "dq_ranges", "dq_type_bounds",
]


@pytest.fixture(scope="module")
def extracts(data_dir):
    return os.path.join(data_dir, "sf0.001")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_udf_and_no_pairing_join(spark, extracts, name):
    text = plan(getattr(jobs, name)(spark, extracts))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} plans {bad}"


def _sections(text: str) -> list[str]:
    """The numbered operator sections of a formatted plan."""
    return [part for part in text.split("\n\n") if part.lstrip().startswith("(")]


def _number(section: str) -> int:
    return int(section.split(")")[0].strip("( \n"))


def test_fact_is_aggregated_per_key_before_the_shuffle_and_scan_is_pruned(spark, extracts):
    sections = _sections(plan(jobs.revenue_by_customer(spark, extracts)))
    fact_scan = next(s for s in sections if "Scan parquet" in s and "DW_FactSales" in s)
    assert "ReadSchema: struct<CustomerKey:bigint,Quantity:int,SalesAmount:decimal(18,2)>" in fact_scan
    partial = next(s for s in sections if "HashAggregate" in s and "partial_sum(SalesAmount" in s)
    assert "Keys [1]: [CustomerKey" in partial
    first_exchange = min(_number(s) for s in sections if ") Exchange" in s)
    assert _number(partial) < first_exchange


def test_total_sales_reads_one_column(spark, extracts):
    text = plan(jobs.total_sales(spark, extracts))
    read = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert read == ["ReadSchema: struct<Revenue:decimal(28,2)>"]


def test_latest_year_prunes_fact_partitions(spark, extracts):
    text = plan(jobs.top_products_latest_year(spark, extracts))
    assert "PartitionFilters: [isnotnull(DateYear" in text


def test_dimensions_are_broadcast_only_when_small(spark, extracts):
    text = plan(jobs.sales_by_location(spark, extracts))
    assert "BroadcastHashJoin" in text
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(jobs.sales_by_location(spark, extracts))
        assert "BroadcastHashJoin" not in text
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("name", ["clean_order_details", "fact_sales"])
def test_whole_tables_are_read_without_moving_their_rows(spark, extracts, name):
    assert "Exchange" not in plan(getattr(jobs, name)(spark, extracts))


def test_names_do_not_travel_with_the_lines(spark, extracts):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    jobs.warehouse(spark, extracts)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(jobs.sales_detail(spark, extracts))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", text)
    assert moved
    assert not [columns for columns in moved if "FirstName" in columns and "Quantity" in columns]
