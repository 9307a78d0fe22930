"""The whole job on a small dirty delivery, written as comma-separated files.

Names, emails and phone numbers below are made up for the test.
"""

import os
from datetime import date
from decimal import Decimal

import pytest

from salesdock import jobs
from salesdock.operators.integrity import DataQualityError
from salesdock.plans import load, reports
from salesdock.sources.store import TableStore

CUSTOMERS = """CustomerID,FirstName,LastName,Email,Phone,City,Country
1, Ana ,Ruiz,ana@example.com,555-0001,Lima,Peru
1,Ana,Ruiz,ana@example.com,555-0001,Lima,Peru
2,Ana,Ruiz,,555-0002,Quito,Ecuador
3,Bo,Chen,bo@example.com,,,
4,Cy,,cy@example.com,555-0004,Lima,Peru
5,Di,Okoro,di@example.com,555-0005,Windhoek,NA
"""

PRODUCTS = """ProductID,ProductName,Category,Price,Stock
10,Desk,Office,"$1,200.50",5
11,Lamp,Office,20,
12,Lamp,Home,25.00,7
13,Clip,,0.05,900
14,Ghost,Home,free,1
"""

ORDERS = """OrderID,CustomerID,OrderDate,Status
100,1,2024-12-30,Shipped
101,2,03/04/2025,Shipped
102,3,04/13/2025,Pending
103,1,2025/06/01,Cancelled
104,5,01-01-2027,Pending
105,2,not a date,Shipped
"""

LINES = """OrderID,ProductID,Quantity,TotalPrice
100,10,1,"$1,200.50"
100,11,3,10.00
100,11,3,10.00
101,12,2,50.00
101,13,2,0.05
102,11,1,20.00
102,12,1,-25.00
103,13,4,0.00
103,10,1,
"""

FILES = {"shoppers": CUSTOMERS, "products": PRODUCTS, "order_headers": ORDERS, "order_details": LINES}


def write_delivery(folder, files=FILES, **changes):
    os.makedirs(folder, exist_ok=True)
    for stem, text in {**files, **changes}.items():
        if text is None:
            continue
        with open(os.path.join(folder, f"{stem}.csv"), "w", encoding="utf-8") as out:
            out.write(text)
    return folder


@pytest.fixture(scope="module")
def delivery(tmp_path_factory):
    return write_delivery(str(tmp_path_factory.mktemp("delivery")))


@pytest.fixture(scope="module")
def built(spark, delivery):
    return jobs.warehouse(spark, delivery)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_row_counts(spark, built):
    counts = {name: built.rows(name) for name in built.current()}
    assert counts == {
        "Customers": 4, "Products": 4, "Orders": 5, "OrderDetails": 7, "Invoices": 4, "DataSources": 3,
        "DW_DimDate": 5, "DW_DimCustomer": 4, "DW_DimProduct": 4, "DW_DimLocation": 4, "DW_DimSource": 3,
        "DW_FactSales": 6, "SalesTotals": 18,
    }


def test_locations_and_dates(built):
    places = rows(built.table("DW_DimLocation").orderBy("LocationKey"))
    assert places == [(1, None, None, None), (2, "Lima", None, "Peru"), (3, "Quito", None, "Ecuador"), (4, "Windhoek", None, None)]
    weeks = rows(built.table("DW_DimDate").select("DateKey", "WeekOfYear").orderBy("DateKey"))
    assert weeks == [(20241230, 1), (20250403, 14), (20250413, 15), (20250601, 22), (20270101, 53)]


def test_invoices_and_unit_prices(built):
    invoices = rows(built.table("Invoices").select("OrderID", "TotalAmount", "InvoiceDate").orderBy("OrderID"))
    assert invoices == [
        (100, Decimal("1210.50"), date(2024, 12, 30)),
        (101, Decimal("50.05"), date(2025, 4, 3)),
        (102, Decimal("-5.00"), date(2025, 4, 13)),
        (103, Decimal("0.00"), date(2025, 6, 1)),
    ]
    prices = [r[0] for r in built.table("DW_FactSales").orderBy("FactSalesKey").select("UnitPrice").collect()]
    assert [str(p) for p in prices] == ["1200.50", "3.33", "25.00", "0.03", "20.00", "0.00"]


def test_reports(built):
    assert rows(reports.total_sales(built)) == [(Decimal("1280.55"),)]
    assert rows(reports.total_invoiced(built)) == [(Decimal("1255.55"),)]
    assert rows(reports.avg_sale_per_line(built)) == [(Decimal("213.425000"),)]
    assert rows(reports.top_products_latest_year(built)) == []
    assert rows(reports.revenue_by_product(built)) == [("Desk", Decimal("1200.50")), ("Lamp", Decimal("80.00")), ("Clip", Decimal("0.05"))]
    assert rows(reports.avg_unit_price_by_product(built)) == [
        ("Desk", Decimal("1200.500000")), ("Lamp", Decimal("16.110000")), ("Clip", Decimal("0.015000"))]
    assert rows(reports.top_customers_by_purchases(built)) == [("Ana Ruiz", 5), ("Bo Chen", 1)]
    ytd = rows(reports.year_to_date_revenue(built).select("Year", "Month", "IngresoAcumuladoAnual"))
    assert ytd == [(2024, 12, Decimal("1210.50")), (2025, 4, Decimal("70.05")), (2025, 6, Decimal("70.05"))]
    gap = rows(reports.category_gap(built).select("Category", "DiferenciaVsCategoriaAnterior"))
    assert gap == [("Office", None), ("Home", Decimal("-1180.50")), (None, Decimal("-49.95"))]
    share = rows(reports.category_share(built).select("Category", "PorcentajeDelTotal"))
    assert share == [("Office", Decimal("96.091523")), ("Home", Decimal("3.904572")), (None, Decimal("0.003905"))]
    yoy = rows(reports.year_over_year(built).select("Year", "CrecimientoPorcentual"))
    assert yoy == [(2024, None), (2025, Decimal("-94.213135"))]
    mom = rows(reports.month_over_month(built).select("Year", "Month", "CrecimientoPctMensual"))
    assert mom == [(2024, 12, None), (2025, 4, Decimal("-94.213135")), (2025, 6, Decimal("-100.000000"))]
    assert rows(reports.top_products(built, n=1)) == [("Clip", 6)]


def test_missing_line_file_loads_empty_fact(spark, tmp_path):
    folder = write_delivery(str(tmp_path / "d"), order_details=None)
    store = jobs.warehouse(spark, folder)
    assert store.rows("Invoices") == 0 and store.rows("DW_FactSales") == 0
    assert rows(reports.total_sales(store)) == [(None,)]
    assert rows(reports.top_customers_share(store)) == [(None,)]


def test_no_csv_source_gives_empty_fact(spark, tmp_path):
    registry = "SourceID,SourceType,Description\n2,API,\n3,SQL,\n"
    folder = write_delivery(str(tmp_path / "d"), source_registry=registry)
    store = jobs.warehouse(spark, folder)
    assert store.rows("DW_DimSource") == 2 and store.rows("DW_FactSales") == 0


@pytest.mark.parametrize(
    "change",
    [
        {"shoppers": CUSTOMERS + "2,Ana,Ruiz,,555-9999,Quito,Ecuador\n"},
        {"order_headers": ORDERS + "106,4,2025-01-01,Shipped\n"},
        {"order_details": LINES + "101,14,1,1.00\n"},
        {"order_details": LINES + "101,12,0,1.00\n"},
        {"shoppers": CUSTOMERS + "6," + "X" * 101 + ",Long,x@example.com,1,Lima,Peru\n"},
    ],
    ids=["repeated_key", "order_without_customer", "line_without_product", "zero_quantity", "long_name"],
)
def test_violations_stop_the_load_and_keep_the_last_good_tables(spark, delivery, tmp_path, change):
    store = TableStore(spark, str(tmp_path / "store"))
    load.full_reload_run(spark, delivery, store)
    before = {name: t.path for name, t in store.current().items()}
    bad = write_delivery(str(tmp_path / "bad"), **change)
    with pytest.raises(DataQualityError):
        load.full_reload_run(spark, bad, store)
    fresh = TableStore(spark, store.root)
    assert {name: t.path for name, t in fresh.current().items()} == before


def test_rerun_gives_identical_tables(spark, delivery, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    load.full_reload_run(spark, delivery, store)
    first = {n: sorted(rows(load.fact_columns(store.table(n)) if n == "DW_FactSales" else store.table(n)), key=str) for n in store.current()}
    load.full_reload_run(spark, delivery, store)
    second = {n: sorted(rows(load.fact_columns(store.table(n)) if n == "DW_FactSales" else store.table(n)), key=str) for n in store.current()}
    assert first == second


def test_warehouse_load_creates_absent_tables_then_upserts(spark, delivery, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    load.operational_load(spark, delivery, store)
    counts = dict(rows(load.warehouse_load(spark, store)))
    assert counts["DW_FactSales"] == 6 and counts["DW_DimCustomer"] == 4
    again = dict(rows(load.warehouse_load(spark, store)))
    assert again == counts
