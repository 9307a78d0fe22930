"""Deliveries that are replaced, repeated, late, badly keyed, or bad in one file only."""

import os
import re
import shutil
import tempfile

import pytest

from salesdock import jobs
from salesdock.plans import load
from salesdock.session import scratch_path
from salesdock.sources.raw import read_extract
from salesdock.sources.store import TableStore
from salesdock.streaming.daily_revenue import ADDED, stream_daily_revenue, stream_line_revenue

EXTRACTS = ("shoppers", "products", "order_headers", "order_details", "source_registry", "late_order_details", "shopper_updates", "product_updates")


@pytest.fixture()
def delivery(data_dir):
    """A copy of the small extracts that a test may change."""
    folder = tempfile.mkdtemp(prefix="salesdock-delivery-")
    for name in EXTRACTS:
        shutil.copyfile(f"{data_dir}/sf0.001/{name}.parquet", f"{folder}/{name}.parquet")
    return folder


def write_csv(folder, name, text):
    with open(os.path.join(folder, name + ".csv"), "w") as file:
        file.write(text)


def test_a_replaced_extract_is_read_anew(spark, workdir):
    header = "CustomerID,FirstName,LastName,Email,Phone,City,Country\n"
    write_csv(workdir, "shoppers", header + "1.0,Ann,Lee,,,,\n")
    assert [r.CustomerID for r in read_extract(spark, workdir, "customers").collect()] == [1]
    write_csv(workdir, "shoppers", header + "1,Ann,Lee,,,,\n2,Bo,Ray,,,,\n3,Cy,Fox,,,,\n")
    assert sorted(r.CustomerID for r in read_extract(spark, workdir, "customers").collect()) == [1, 2, 3]


def test_a_key_that_is_no_number_stops_the_load(spark, workdir):
    write_csv(workdir, "shoppers", "CustomerID,FirstName,LastName,Email,Phone,City,Country\nx7,Ann,Lee,,,,\n")
    with pytest.raises(Exception, match="CustomerID is not a whole number: x7"):
        read_extract(spark, workdir, "customers").collect()


def test_staging_and_dimensions_need_their_own_extract_only(spark, delivery):
    write_csv(delivery, "order_details", "OrderID,ProductID,Quantity,TotalPrice\n1,1,two,5\n")
    os.rename(f"{delivery}/order_details.parquet", f"{delivery}/unused")
    for name in ("clean_customers", "clean_products", "clean_orders", "register_sources", "dim_source", "dim_customer",
                 "dim_product", "dim_location", "dim_date", "dim_customer_upsert", "dim_product_upsert",
                 "dim_location_merge", "customer_identity_clusters"):
        assert getattr(jobs, name)(spark, delivery).count() > 0, name


def test_orders_of_unknown_customers_stop_the_orders_table(spark, workdir):
    write_csv(workdir, "shoppers", "CustomerID,FirstName,LastName,Email,Phone,City,Country\n1,Ann,Lee,,,,\n")
    write_csv(workdir, "order_headers", "OrderID,CustomerID,OrderDate,Status\n1,1,2024-01-02,Shipped\n2,7,2024-01-02,Shipped\n")
    with pytest.raises(Exception, match="Orders.CustomerID has no customer"):
        jobs.clean_orders(spark, workdir).collect()


def in_files(spark, delivery, name, files=6):
    """The extract `name` of a delivery, dealt over several files."""
    rows = spark.read.parquet(f"{delivery}/{name}.parquet")
    rows.repartition(files).write.parquet(f"{delivery}/{name}_files")
    os.rename(f"{delivery}/{name}.parquet", f"{delivery}/{name}_whole")
    os.rename(f"{delivery}/{name}_files", f"{delivery}/{name}.parquet")


def test_lines_in_many_small_files_are_streamed_in_one_batch(spark, delivery):
    store, state = load.built_warehouse(spark, delivery), scratch_path(spark, "test-days")
    whole = stream_line_revenue(spark, delivery, store, scratch_path(spark, "test-days")).collect()
    in_files(spark, delivery, "order_details")
    assert stream_line_revenue(spark, delivery, store, state).collect() == whole
    # A late extract of the same delivery comes with the main one.
    assert TableStore(spark, f"{state}/results").table(ADDED).select("BatchID").distinct().count() == 1
