"""A later delivery applied to all tables together. Names and addresses are made up for the test."""

import re
import shutil

import pytest
from test_load_fixture import write_delivery

from salesdock.operators.integrity import DataQualityError
from salesdock.plans import load, refresh, star
from salesdock.session import scratch_path
from salesdock.sources.raw import EXTRACTS, MissingColumnError, damaged_records, read_csv_records, read_extract, sound_records
from salesdock.schemas import RAW_SCHEMAS
from salesdock.sources.store import TableStore

HEADER = "CustomerID,FirstName,LastName,Email,Phone,City,Country\n"
LATER = {
    # Ana moves and loses the email; Eve is new.
    "shopper_updates": HEADER + "1,Ana,Ruiz,,555-0001,Cusco,Peru\n9,Eve,Moss,eve@example.com,,Lima,Peru\n",
    "product_updates": "ProductID,ProductName,Category,Price,Stock\n11,Lamp,Office,22.00,4\n20,Vase,Home,8.00,3\n",
    # Accepted for an invoiced order, with the new product, and for an order without lines; then one of each fault.
    "late_order_details": "OrderID,ProductID,Quantity,TotalPrice\n"
    "100,20,1,8.00\n104,13,2,0.10\n100,20,1,8.00\n100,11,3,10.00\n999,11,1,5\n100,77,1,5\n100,11,0,5\n",
}


@pytest.fixture(scope="module")
def delivery(tmp_path_factory):
    folder = write_delivery(str(tmp_path_factory.mktemp("refresh")))
    return write_delivery(folder, LATER)


@pytest.fixture(scope="module")
def loaded(spark, delivery):
    return load.built_warehouse(spark, delivery)


def fork(spark, store):
    return store.fork(scratch_path(spark, "test-refresh"))


def report(df):
    return {r.TableName: tuple(r)[1:] for r in df.collect()}


def content(store):
    return {name: sorted(map(str, store.table(name).collect())) for name in refresh.TABLES}


def test_a_delivery_changes_all_tables_together(spark, delivery, loaded, tmp_path):
    store = fork(spark, loaded)
    assert report(refresh.delivery_refresh(spark, delivery, store)) == {
        "Customers": (4, 1, 1, 5),
        "Products": (4, 1, 1, 5),
        "Orders": (5, 0, 0, 5),
        "OrderDetails": (7, 2, 0, 9),
        "Invoices": (4, 1, 1, 5),
        "DataSources": (3, 0, 0, 3),
        "DW_DimDate": (5, 0, 0, 5),
        "DW_DimCustomer": (4, 1, 1, 5),
        "DW_DimProduct": (4, 1, 1, 5),
        "DW_DimLocation": (store.rows("DW_DimLocation") - 1, 1, 0, store.rows("DW_DimLocation")),
        "DW_DimSource": (3, 0, 0, 3),
        # Ana's earlier sales move with them.
        "DW_FactSales": (6, 2, store.table("DW_FactSales").where("OrderID_Source in (100, 103) and FactSalesKey <= 6").count(), 8),
    }
    assert store.table("Customers").where("CustomerID = 1").first().Email is None
    cusco = store.table("DW_DimLocation").where("City = 'Cusco'").first().LocationKey
    sales = store.table("DW_FactSales").where("OrderID_Source = 100").collect()
    assert len(sales) == 3 and {r.LocationKey for r in sales} == {cusco}
    faults = sorted(r.Outcome for r in store.table("LateLineQuarantine").collect())
    assert faults == ["bad_quantity", "duplicate", "duplicate", "orphan_order", "orphan_product"]

    after = content(store)
    again = report(refresh.delivery_refresh(spark, delivery, store))
    assert all(inserted == updated == 0 for _, inserted, updated, _ in again.values())
    # The same rows in other files are judged anew, and change nothing.
    copy = shutil.copytree(delivery, tmp_path / "copy")
    again = report(refresh.delivery_refresh(spark, str(copy), store))
    assert all(inserted == updated == 0 for _, inserted, updated, _ in again.values())
    assert content(store) == after


@pytest.mark.parametrize("broadcast", ["10MB", "-1"])
def test_earlier_sales_are_not_built_from_their_lines_again(spark, delivery, loaded, monkeypatch, broadcast):
    store, built, build = fork(spark, loaded), [], star.fact_sales

    def watch(inputs, **options):
        built.append(inputs.lines.count())
        return build(inputs, **options)

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        with monkeypatch.context() as patch:
            patch.setattr(star, "fact_sales", watch)
            refresh.delivery_refresh(spark, delivery, store)
        assert built == [2]
        found = sorted(map(tuple, load.fact_columns(store.table("DW_FactSales")).collect()))
        # A whole rebuild of the star from the same tables gives the same sales.
        load.warehouse_load(spark, store)
        assert found == sorted(map(tuple, load.fact_columns(store.table("DW_FactSales")).collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_a_repeated_key_publishes_nothing(spark, delivery, loaded, tmp_path):
    folder = str(shutil.copytree(delivery, tmp_path / "bad"))
    write_delivery(folder, {"shopper_updates": HEADER + "1,Ana,Ruiz,,,,\n1,Ana,Roz,,,,\n"})
    store = fork(spark, loaded)
    before = store.current()
    with pytest.raises(DataQualityError, match="CustomerID"):
        refresh.delivery_refresh(spark, folder, store)
    assert TableStore(spark, store.root).current() == before


def test_a_stopped_refresh_can_be_run_anew(spark, delivery, loaded, monkeypatch):
    store = fork(spark, loaded)
    before = content(store)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(refresh, "change_report", stop)
        with pytest.raises(RuntimeError):
            refresh.delivery_refresh(spark, delivery, store)
    assert content(TableStore(spark, store.root)) == before
    assert report(refresh.delivery_refresh(spark, delivery, store))["OrderDetails"] == (7, 2, 0, 9)


LINES = "OrderID,ProductID,Quantity,TotalPrice\n"


@pytest.mark.parametrize("record", ["1,1,2,1,234.50", "1,1,2"])
def test_a_record_that_does_not_fit_its_header_stops_the_load(spark, tmp_path, record):
    write_delivery(str(tmp_path), {"order_details": LINES + f"1,1,1,5\n{record}\n", "late_order_details": LINES + f"{record}\n"})
    for role in ("order_details", "late_order_details"):
        with pytest.raises(Exception, match="does not have the fields of the header: " + record):
            read_extract(spark, str(tmp_path), role).select("OrderID").collect()


def test_damaged_records_are_set_aside_whole(spark, tmp_path):
    files = {"a": LINES + '1,1,2,"1,234.50"\n1,1,2,1,234.50\n7,8,9\n2,2,"a ""b"",\nc",\n', "b": "TotalPrice,Note,OrderID,Quantity,ProductID\n5.00,z,9,1,10\n5,z,9,1\n"}
    folder = write_delivery(str(tmp_path / "order_details.csv"), files)
    schema = RAW_SCHEMAS[EXTRACTS["order_details"].schema_name]
    records = read_csv_records(spark, folder, schema)
    assert sorted(map(tuple, sound_records(records, stop=False).collect()), key=str) == [
        ("1", "1", "2", "1,234.50"), ("2", "2", 'a "b",\nc', None), ("9", "10", "1", "5.00"),
    ]
    damaged = {(r.File.split("/")[-1], r.Record, r.Outcome) for r in damaged_records(records).collect()}
    assert damaged == {("a.csv", "1,1,2,1,234.50", "too_many_fields"), ("a.csv", "7,8,9", "too_few_fields"), ("b.csv", "5,z,9,1", "too_few_fields")}
    write_delivery(folder, {"c": "OrderID,Quantity,TotalPrice\n"})
    with pytest.raises(MissingColumnError, match="c.csv lacks column.*ProductID"):
        read_csv_records(spark, folder, schema)
