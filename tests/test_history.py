"""Histories that grow by delivery, declared columns, the demand forecast and misread amounts."""

import datetime
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesdock import jobs
from salesdock.operators.integrity import DataQualityError
from salesdock.plans import history, load, quality
from salesdock.plans.forecast import category_demand_forecast
from salesdock.plans.quality import misread_amounts
from salesdock.schemas import OPERATIONAL_TABLES, TABLE_SCHEMAS
from salesdock.sources.raw import read_extract


def day(text):
    return datetime.date.fromisoformat(text)


@pytest.fixture(scope="module")
def extracts(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def product_days(spark, extracts):
    states = history.product_states(read_extract(spark, extracts, "product_deliveries"))
    return history.split_contradictions(states, history.PRODUCT)[0].cache()


def test_a_history_extended_by_later_deliveries_equals_one_built_at_once(spark, product_days):
    cut = day("2023-06-15")
    first = history.build_history(product_days.where(F.col("ValidFrom") <= cut), history.PRODUCT)
    later = product_days.where(F.col("ValidFrom") > cut)
    grown = history.extend_history(first, later, history.PRODUCT)
    whole = history.build_history(product_days, history.PRODUCT)
    assert sorted(grown.collect()) == sorted(whole.collect())


def test_a_history_refuses_earlier_deliveries_but_takes_the_last_one_twice(spark):
    schema = "ProductID_Source long, ProductName string, Category string, Price int, ValidFrom date"
    made = spark.createDataFrame([(1, "Pen", None, 2, day("2024-01-01")), (1, "Pen", None, 3, day("2024-02-01"))], schema)
    known = history.build_history(made, history.PRODUCT)
    again = history.extend_history(known, made.where("Price = 3"), history.PRODUCT)
    assert sorted(again.collect()) == sorted(known.collect())
    with pytest.raises(DataQualityError):
        history.extend_history(known, made.where("Price = 2"), history.PRODUCT)


def test_contradictory_rows_are_set_aside(spark):
    schema = "ProductID_Source long, ProductName string, Category string, Price int, ValidFrom date"
    rows = [(1, "Pen", None, 2, day("2024-01-01")), (1, "Pen", None, 3, day("2024-01-01")), (2, "Ink", None, 1, day("2024-01-01"))]
    clear, contradictory = history.split_contradictions(spark.createDataFrame(rows, schema), history.PRODUCT)
    assert [r.ProductID_Source for r in clear.collect()] == [2]
    assert sorted(r.Price for r in contradictory.collect()) == [2, 3]


def test_the_profile_covers_every_column_and_finds_no_breach(spark, extracts):
    rows = jobs.table_column_profile(spark, extracts).collect()
    assert {(r.TableName, r.ColumnName) for r in rows} == {(t, f.name) for t, s in TABLE_SCHEMAS.items() for f in s}
    assert all(r.Nulls == 0 for r in rows if r.Required)
    assert all((r.LongestText or 0) <= r.MaxLength for r in rows if r.MaxLength)
    store = jobs.warehouse(spark, extracts)
    emails = store.table("Customers").agg(F.countDistinct("Email").alias("n"), F.max(F.length("Email")).alias("m")).first()
    profile = next(r for r in rows if (r.TableName, r.ColumnName) == ("Customers", "Email"))
    assert (profile.DistinctValues, profile.LongestText) == (emails.n, emails.m)


def test_a_load_stops_on_a_status_over_its_length(spark, workdir):
    made = {
        "shoppers": "CustomerID,FirstName,LastName,Email,Phone,City,Country\n1,Ann,Lee,,,,\n",
        "products": "ProductID,ProductName,Category,Price,Stock\n1,Pen,,2.50,1\n",
        "order_headers": f"OrderID,CustomerID,OrderDate,Status\n1,1,2024-01-05,{'x' * 51}\n",
        "order_details": "OrderID,ProductID,Quantity,TotalPrice\n1,1,1,2.50\n",
    }
    for name, text in made.items():
        with open(os.path.join(workdir, name + ".csv"), "w") as file:
            file.write(text)
    store = load.fresh_store(spark, "declared")
    with pytest.raises(DataQualityError, match="Orders has text over its length"):
        load.operational_load(spark, workdir, store)
    assert not store.current()
    assert load.create_absent_tables(store, OPERATIONAL_TABLES) == list(OPERATIONAL_TABLES)
    assert store.table("Orders").columns == ["OrderID", "CustomerID", "OrderDate", "Status"]


def test_the_forecast_beats_last_year_and_ignores_later_sales(spark, data_dir):
    store = jobs.warehouse(spark, os.path.join(data_dir, "sf0.01"))
    rows = category_demand_forecast(store).collect()
    earlier = {(r.Category, r.Month): r.ActualUnits for r in category_demand_forecast(store, day("2023-12-31")).collect()}
    error = sum(abs(r.ForecastUnits - r.ActualUnits) for r in rows)
    assert error < sum(abs(earlier.get((r.Category, r.Month), 0) - r.ActualUnits) for r in rows)

    class Past:
        """The same warehouse, as it was at the cutoff."""

        rows = staticmethod(store.rows)

        def table(self, name):
            return store.table(name).where("DateKey <= 20241231") if name == "DW_FactSales" else store.table(name)

    known = {(r.Category, r.Month): r.ForecastUnits for r in category_demand_forecast(Past()).collect()}
    assert known == {(r.Category, r.Month): r.ForecastUnits for r in rows}


def test_only_a_decimal_comma_is_misread(spark):
    amounts = ["12,50", "$7,5", "1.234,56", "-1,234,5", "1,200", "1,200.50", "12", ",50", "free"]
    raw = spark.createDataFrame([(i, 1, "1", a) for i, a in enumerate(amounts)], "OrderID long, ProductID long, Quantity string, TotalPrice string")
    found = {r.AmountText: str(r.LikelyAmount) for r in misread_amounts(raw, "lines", "order_details", "TotalPrice").collect()}
    assert found == {"12,50": "12.50", "$7,5": "7.50", "1.234,56": "1234.56", "-1,234,5": "-1234.50"}


def test_columns_are_profiled_in_their_own_type(spark):
    rows = [(1, 7, Decimal(3), "Té"), (2, 7, None, None), (2, 8, None, "tea")]
    table = spark.createDataFrame(rows, "ProductID bigint, Stock int, Price decimal(18,2), ProductName string").withColumn("Category", F.lit(None).cast("string"))
    profile = quality._column_profile(table, "Products")
    assert "as string" not in profile._jdf.queryExecution().optimizedPlan().toString()
    found = {r.ColumnName: (r.RowCount, r.Nulls, r.DistinctValues, r.LongestText) for r in profile.collect()}
    assert found == {
        "ProductID": (3, 0, 2, None), "Stock": (3, 0, 2, None), "Price": (3, 2, 1, None),
        "ProductName": (3, 1, 2, 3), "Category": (3, 3, 0, None),
    }
