"""Type-2 histories of products and customers, from dated deliveries.

A delivery states what a product or customer looked like on its day. A *version* is a run of
days on which nothing changed; each version is one row with the dates it was in force, so a
sale can be tied to the price, category or place of its own day.

Entities with two different rows in one delivery contradict themselves; those rows are set
aside. What is left has one row per entity and day, so however often an entity is delivered,
the window that orders its days stays short.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import growth_percent
from ..operators.cleaning import clean_table, normalize_dates, normalize_money
from ..operators.integrity import require_none
from ..operators.keys import assign_surrogate_keys, next_key
from ..schemas import RAW_ENTITIES
from ..sources.store import TableStore
from .star import customer_rows, product_rows


@dataclass(frozen=True)
class Subject:
    """What a history is about: its source key and the attributes whose change opens a version."""

    key: str
    attributes: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [self.key, *self.attributes, "ValidFrom"]


PRODUCT = Subject("ProductID_Source", ("ProductName", "Category", "Price"))
CUSTOMER = Subject("CustomerID_Source", ("FullName", "Email", "Phone", "City", "Country"))


def product_states(raw: DataFrame) -> DataFrame:
    """What each catalog delivery says of each product, as of its day (`ValidFrom`), once."""
    required = RAW_ENTITIES["products"].required
    staged = normalize_money(clean_table(raw.drop("Stock"), [*required, "DeliveryDate"]), "Price")
    dated = normalize_dates(staged, "DeliveryDate")
    rows = product_rows(dated.withColumnRenamed("DeliveryDate", "ValidFrom"), "ValidFrom")
    return rows.withColumnRenamed("CurrentPrice", "Price").select(PRODUCT.columns).distinct()


def customer_states(raw: DataFrame) -> DataFrame:
    """What each customer delivery says of each customer, as of its day (`ValidFrom`), once."""
    required = RAW_ENTITIES["customers"].required
    dated = normalize_dates(clean_table(raw, [*required, "DeliveryDate"]), "DeliveryDate")
    rows = customer_rows(dated.withColumnRenamed("DeliveryDate", "ValidFrom"), "ValidFrom")
    return rows.select(CUSTOMER.columns).distinct()


def split_contradictions(states: DataFrame, subject: Subject) -> tuple[DataFrame, DataFrame]:
    """(states of days on which the entity has one row, all rows of the other days)."""
    day = [subject.key, "ValidFrom"]
    attributes = F.struct(*subject.attributes)
    days = states.groupBy(day).agg(F.count(F.lit(1)).alias("rows"), F.first(attributes).alias("state"))
    clear = days.where("rows = 1").select(*day, "state.*").select(subject.columns)
    return clear, states.join(days.where("rows > 1").select(day), day, "left_semi").select(subject.columns)


def _open_versions(states: DataFrame, subject: Subject) -> DataFrame:
    """The states that differ from the one before, with the dates they were in force."""
    in_order = Window.partitionBy(subject.key).orderBy("ValidFrom")
    state = F.struct(*subject.attributes)
    opened = states.withColumn("same", state.eqNullSafe(F.lag(state).over(in_order))).where(~F.col("same")).drop("same")
    ends = F.date_sub(F.lead("ValidFrom").over(in_order), 1)
    return opened.withColumn("ValidTo", ends).withColumn("IsCurrent", F.col("ValidTo").isNull())


def _numbered(versions: DataFrame, subject: Subject, start: int = 1) -> DataFrame:
    columns = [*subject.columns, "ValidTo", "IsCurrent"]
    return assign_surrogate_keys(versions.select(columns), "VersionKey", ["ValidFrom", subject.key], start)


def build_history(states: DataFrame, subject: Subject) -> DataFrame:
    """One row per version; VersionKey numbers them by first date, then source key."""
    return _numbered(_open_versions(states, subject), subject)


def extend_history(history: DataFrame, states: DataFrame, subject: Subject) -> DataFrame:
    """`history` after later deliveries: changed entities get new versions, their last ones end.

    Earlier keys stay and new ones follow the largest. Fails when a state is not later than the
    entity's last version, unless it repeats it.
    """
    current = history.where("IsCurrent")
    last = current.select(subject.key, F.col("ValidFrom").alias("since"), F.struct(*subject.attributes).alias("known"))
    repeats = (F.col("ValidFrom") == F.col("since")) & F.struct(*subject.attributes).eqNullSafe(F.col("known"))
    dated = states.join(last, subject.key, "left")
    too_early = dated.where((F.col("ValidFrom") <= F.col("since")) & ~repeats)
    require_none(too_early.select(subject.columns), "deliveries not later than the history")
    later = dated.where(F.col("since").isNull() | ~repeats).select(subject.columns)
    known = current.select("VersionKey", *subject.columns)
    merged = _open_versions(known.unionByName(later, allowMissingColumns=True), subject)
    new = _numbered(merged.where("VersionKey IS NULL"), subject, next_key(history, "VersionKey"))
    kept = history.where("NOT IsCurrent").unionByName(merged.where("VersionKey IS NOT NULL").select(history.columns))
    return kept.unionByName(new)


def price_changes(products: DataFrame) -> DataFrame:
    """Each change of a product's price, from the product history, with the change in percent."""
    in_order = Window.partitionBy("ProductID_Source").orderBy("ValidFrom")
    priced = products.withColumn("PreviousPrice", F.lag("Price").over(in_order)).where("PreviousPrice <> Price")
    return priced.select(
        F.col("ProductID_Source").alias("ProductID"),
        F.col("ValidFrom").alias("ChangedOn"),
        "ProductName",
        "PreviousPrice",
        F.col("Price").alias("NewPrice"),
        growth_percent(F.col("Price"), F.col("PreviousPrice")).alias("ChangePct"),
    ).orderBy("ProductID", "ChangedOn")


def _in_force(sales: DataFrame, dimension: DataFrame, dates: DataFrame, history: DataFrame, key: str, subject: Subject) -> DataFrame:
    """The version in force for each surrogate key and day that has sales.

    Matching days rather than sales keeps a best seller's many lines out of the interval join.
    """
    days = sales.select(key, "DateKey").distinct().join(dates.select("DateKey", "FullDate"), "DateKey")
    named = days.join(dimension.select(key, subject.key), key)
    valid = F.col("FullDate").between(F.col("ValidFrom"), F.coalesce("ValidTo", "FullDate"))
    versions = history.withColumnRenamed(subject.key, "version_of")
    return named.join(versions, (F.col(subject.key) == F.col("version_of")) & valid)


def sales_versions(w: TableStore, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Every sale with the product and customer version in force on its order date."""
    sales, dates = w.table("DW_FactSales"), w.table("DW_DimDate")
    product = _in_force(sales, w.table("DW_DimProduct").select("ProductKey", PRODUCT.key), dates, products, "ProductKey", PRODUCT)
    customer = _in_force(sales, w.table("DW_DimCustomer").select("CustomerKey", CUSTOMER.key), dates, customers, "CustomerKey", CUSTOMER)
    product = product.select("ProductKey", "DateKey", F.col("VersionKey").alias("ProductVersionKey"), "Category", F.col("Price").alias("ListPrice"))
    customer = customer.select("CustomerKey", "DateKey", F.col("VersionKey").alias("CustomerVersionKey"), "City", "Country")
    tied = sales.join(product, ["ProductKey", "DateKey"], "left").join(customer, ["CustomerKey", "DateKey"], "left")
    return tied.select(
        "FactSalesKey",
        "ProductVersionKey",
        "CustomerVersionKey",
        "Category",
        "City",
        "Country",
        "Quantity",
        "ListPrice",
        (F.col("ListPrice") * F.col("Quantity")).cast("decimal(29,2)").alias("ListAmount"),
        "SalesAmount",
    )
