"""Stored totals against the fact, the stream of order lines, and sales per person."""

import os
import shutil
from collections import defaultdict
from decimal import Decimal

import pytest

from salesdock import jobs
from salesdock.plans import persons, reports, totals
from salesdock.schemas import RAW_SCHEMAS
from salesdock.session import scratch_path
from salesdock.streaming import daily_revenue


@pytest.fixture(scope="module")
def extracts(data_dir):
    return os.path.join(data_dir, "sf0.001")


def found(df):
    return sorted(map(tuple, df.collect()))


def test_totals_are_written_where_they_were_summed(spark, extracts, monkeypatch):
    store = jobs.warehouse(spark, extracts).fork(scratch_path(spark, "test-totals"))
    run = store.new_run()
    run.written["DW_FactSales"] = tuple(getattr(store.current()["DW_FactSales"], part) for part in ("path", "rows", "schema"))

    def deal(*_):
        raise AssertionError("the totals were dealt anew")

    monkeypatch.setattr(type(store.table("DW_FactSales")), "repartitionByRange", deal)
    totals.write_totals(run)
    assert found(run.table(totals.TOTALS)) == found(store.table(totals.TOTALS))


def test_reports_from_totals_do_not_read_the_fact(spark, extracts):
    store = jobs.warehouse(spark, extracts)
    for report in (reports.total_sales, reports.sales_by_month, reports.revenue_by_product, reports.sales_by_location):
        files = report(store).inputFiles()
        assert any("/SalesTotals/" in f for f in files) and not any("/DW_FactSales/" in f for f in files)


def test_a_stopped_stream_of_lines_goes_on_with_the_late_ones(spark, extracts, tmp_path):
    w, state = jobs.warehouse(spark, extracts), scratch_path(spark, "test-days")
    shutil.copyfile(f"{extracts}/order_details.parquet", tmp_path / "order_details.parquet")

    def days():
        return found(daily_revenue.stream_line_revenue(spark, str(tmp_path), w, state))

    main = days()
    fact = w.table("DW_FactSales").join(w.table("DW_DimDate"), "DateKey").groupBy("FullDate").agg({"*": "count", "SalesAmount": "sum"})
    assert {r[0]: r[1:] for r in main} == {r.FullDate: (r["count(1)"], r["sum(SalesAmount)"]) for r in fact.collect()}
    assert days() == main
    shutil.copyfile(f"{extracts}/late_order_details.parquet", tmp_path / "late_order_details.parquet")
    whole = days()
    assert whole == found(jobs.stream_daily_revenue(spark, extracts)) != main


def test_each_person_has_the_first_known_values_and_all_sales(spark, extracts):
    w = jobs.warehouse(spark, extracts)
    person = {r.CustomerID: r.ClusterID for r in jobs.customer_identity_clusters(spark, extracts).collect()}
    records = defaultdict(list)
    for r in sorted(w.table("Customers").collect()):
        records[person[r.CustomerID]].append(r)
    sales = w.table("DW_FactSales").join(w.table("DW_DimCustomer"), "CustomerKey").collect()
    orders, revenue = defaultdict(set), defaultdict(Decimal)
    for r in sales:
        orders[person[r.CustomerID_Source]].add(r.OrderID_Source)
        revenue[person[r.CustomerID_Source]] += r.SalesAmount

    def first(values):
        return next((v for v in values if v), None)

    expected = {}
    for who, rows in records.items():
        city, country = first((r.City, r.Country) for r in rows if r.City or r.Country) or (None, None)
        name = f"{rows[0].FirstName} {rows[0].LastName}"
        expected[who] = (len(rows), name, first(r.Email for r in rows), first(r.Phone for r in rows), city, country, len(orders[who]), revenue[who])
    got = {r.PersonID: tuple(r)[1:] for r in jobs.customer_master_merge(spark, extracts).collect()}
    assert got == expected


def test_records_of_one_person_are_merged(spark):
    # Names and addresses are made up for the test.
    customers = spark.createDataFrame(
        [(3, "Ana", "Ruiz", None, None, None, "Peru"), (5, "Ana", "Ruiz", "ana@example.com", None, "Lima", None),
         (4, "ANA", "RUIZ", None, "555-0001", "Cusco", "Peru"), (9, "Eve", "Moss", None, None, None, None)],
        RAW_SCHEMAS["customers"],
    )
    same = spark.createDataFrame([(3, 3), (4, 3), (5, 3), (9, 9)], "CustomerID bigint, PersonID bigint")
    assert found(persons.master_records(customers, same)) == [
        (3, 3, "Ana Ruiz", "ana@example.com", "555-0001", None, "Peru"), (9, 1, "Eve Moss", None, None, None, None),
    ]
