"""Customer records that are probably one person, merged into one master record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.store import Run
from . import star
from .analytics import customer_identity_clusters
from .reports import FACT, SUM, Tables

PERSON_MAP, PERSONS = "CustomerPersons", "MasterCustomers"


def _lowest(value: Column | str, known: Column) -> Column:
    """`value` of the record with the lowest CustomerID among those where it is `known`; NULL if none."""
    return F.min_by(value, F.when(known, F.col("CustomerID")))


def master_records(customers: DataFrame, person_map: DataFrame) -> DataFrame:
    """One row per person: how many records it has, and the first known value of each attribute.

    City and Country come from one record, so that no place is made up from two.
    """
    names = star.customer_rows(customers).select(F.col("CustomerID_Source").alias("CustomerID"), "FullName")
    records = customers.join(names, "CustomerID").join(person_map, "CustomerID")
    place = F.struct("City", "Country")
    merged = records.groupBy("PersonID").agg(
        F.count(F.lit(1)).alias("Records"),
        F.min_by("FullName", "CustomerID").alias("FullName"),
        _lowest("Email", F.col("Email").isNotNull()).alias("Email"),
        _lowest("Phone", F.col("Phone").isNotNull()).alias("Phone"),
        _lowest(place, F.col("City").isNotNull() | F.col("Country").isNotNull()).alias("_place"),
    )
    return merged.select("PersonID", "Records", "FullName", "Email", "Phone", "_place.City", "_place.Country")


def sales_per_person(w: Tables, person_map: DataFrame) -> DataFrame:
    """Distinct orders and revenue of each person who bought something.

    An order has one customer, so orders are counted per customer and then added up.
    """
    sales = w.table(FACT).groupBy("CustomerKey").agg(
        F.count_distinct("OrderID_Source").alias("_orders"), F.sum("SalesAmount").alias("_revenue")
    )
    keys = w.table("DW_DimCustomer").select("CustomerKey", F.col("CustomerID_Source").alias("CustomerID"))
    per_record = sales.join(keys, "CustomerKey").join(person_map, "CustomerID")
    return per_record.groupBy("PersonID").agg(F.sum("_orders").alias("Orders"), F.sum("_revenue").alias("Revenue"))


def write_persons(w: Tables, run: Run) -> None:
    """Write the map from every CustomerID to its PersonID, and the master records with their sales, into `run`."""
    clusters = customer_identity_clusters(w.table("Customers"))
    run.write(PERSON_MAP, clusters.select("CustomerID", F.col("ClusterID").alias("PersonID")))
    person_map = run.table(PERSON_MAP)
    persons = master_records(w.table("Customers"), person_map).join(sales_per_person(w, person_map), "PersonID", "left")
    run.write(
        PERSONS,
        persons.withColumn("Orders", F.coalesce("Orders", F.lit(0)).cast("bigint")).withColumn(
            "Revenue", F.coalesce("Revenue", F.lit(0)).cast(SUM)
        ),
    )
