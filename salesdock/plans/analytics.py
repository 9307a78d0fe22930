"""Customer and product analytics over the published star.

Approximate distinct counts and quantiles use Spark's sketches (HyperLogLog++ and
Greenwald-Khanna) with error bounds tighter than the business needs. Cohorts,
purchase summaries and product pairs are exact, built from grouped aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components, star_edges
from ..operators.joins import hot_keys, lookup_join, sized_broadcast
from ..session import materialize
from .reports import FACT, SUM, Tables

# Relative standard deviation of the distinct-buyer sketch: 1%, so a 5% error is
# five standard deviations away.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / accuracy, well within 1% of n.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)
# Minimum digits for two phone numbers to count as the same line.
MIN_PHONE_DIGITS = 7
# Orders with more distinct products than this have their pairs spread over salt
# buckets, so no single task enumerates one huge basket.
WIDE_BASKET = 64
# A product pair is reported when it occurs in at least this many orders.
MIN_PAIR_ORDERS = 2


def _dated_fact(w: Tables, *cols: str) -> DataFrame:
    dates = sized_broadcast(w.table("DW_DimDate").select("DateKey", "FullDate", "Year", "Month"), w.rows("DW_DimDate"))
    return w.table(FACT).select("DateKey", *cols).join(dates, "DateKey")


def approx_distinct_buyers_by_month(w: Tables) -> DataFrame:
    """Estimated distinct buying customers (by key) per month with sales."""
    fact = _dated_fact(w, "CustomerKey")
    out = fact.groupBy("Year", "Month").agg(
        F.approx_count_distinct("CustomerKey", rsd=DISTINCT_RSD).cast("double").alias("Buyers")
    )
    return out.orderBy("Year", "Month")


def approx_sales_quantiles_by_month(w: Tables) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line sales amounts per month."""
    fact = _dated_fact(w, "SalesAmount")
    q = F.percentile_approx(F.col("SalesAmount").cast("double"), list(QUANTILES), QUANTILE_ACCURACY)
    out = fact.groupBy("Year", "Month").agg(q.alias("q"))
    return out.select(
        "Year", "Month", *[F.col("q")[i].alias(n) for i, n in enumerate(("P50", "P90", "P99"))]
    ).orderBy("Year", "Month")


def customer_purchase_summary(w: Tables) -> DataFrame:
    """Per buying customer key: first and last purchase, orders, lines, units and revenue."""
    fact = _dated_fact(w, "CustomerKey", "OrderID_Source", "Quantity", "SalesAmount")
    per = fact.groupBy("CustomerKey").agg(
        F.min("FullDate").alias("FirstPurchase"),
        F.max("FullDate").alias("LastPurchase"),
        F.count_distinct("OrderID_Source").alias("Orders"),
        F.count(F.lit(1)).alias("Lines"),
        F.sum("Quantity").cast("bigint").alias("Units"),
        F.sum("SalesAmount").cast(SUM).alias("Revenue"),
    )
    names = sized_broadcast(w.table("DW_DimCustomer").select("CustomerKey", "FullName"), w.rows("DW_DimCustomer"))
    return per.join(names, "CustomerKey").select(
        "CustomerKey", "FullName", "FirstPurchase", "LastPurchase", "Orders", "Lines", "Units", "Revenue"
    ).orderBy("CustomerKey")


def customer_cohort_retention(w: Tables) -> DataFrame:
    """Monthly cohorts of first-time buyers and how many buy again in each later month."""
    fact = _dated_fact(w, "CustomerKey")
    active = fact.select("CustomerKey", (F.col("Year") * 12 + F.col("Month") - 1).alias("_m")).distinct()
    firsts = active.groupBy("CustomerKey").agg(F.min("_m").alias("_c"))
    spans = active.join(firsts, "CustomerKey").select("_c", (F.col("_m") - F.col("_c")).alias("MonthsSince"), "CustomerKey")
    counts = spans.groupBy("_c", "MonthsSince").agg(F.count(F.lit(1)).alias("ActiveCustomers"))
    sizes = firsts.groupBy("_c").agg(F.count(F.lit(1)).alias("CohortSize"))
    out = counts.join(sizes, "_c").select(
        F.floor(F.col("_c") / 12).cast("int").alias("CohortYear"),
        (F.col("_c") % 12 + 1).cast("int").alias("CohortMonth"),
        F.col("MonthsSince").cast("int").alias("MonthsSince"),
        F.col("CohortSize").cast("bigint").alias("CohortSize"),
        F.col("ActiveCustomers").cast("bigint").alias("ActiveCustomers"),
    )
    return out.orderBy("CohortYear", "CohortMonth", "MonthsSince")


def product_pair_affinity(w: Tables, min_orders: int = MIN_PAIR_ORDERS) -> DataFrame:
    """Unordered pairs of different product names bought in the same order, with the
    number of orders holding both; pairs in fewer than `min_orders` orders are left out.

    Each order contributes its distinct names once. Baskets wider than `WIDE_BASKET`
    names are split: one side of the self-join is spread over salt buckets by name
    hash and the other copied into each bucket, so every task enumerates a bounded
    slice of a wide basket's pairs.
    """
    names = sized_broadcast(w.table("DW_DimProduct").select("ProductKey", "ProductName"), w.rows("DW_DimProduct"))
    baskets = (
        w.table(FACT)
        .select(F.col("OrderID_Source").alias("o"), "ProductKey")
        .join(names, "ProductKey")
        .select("o", F.col("ProductName").alias("name"))
        .distinct()
    )
    # Written once: the basket sizes, the hot-basket scan and the pairing all read it.
    baskets = materialize(baskets, "baskets")
    widths = baskets.groupBy("o").agg(F.count(F.lit(1)).alias("_w"))
    sized = lookup_join(baskets, widths, "o", small_rows=None, hot=hot_keys(baskets, "o", baskets.count()), spread_by=["name"])
    buckets = F.greatest(F.lit(1), F.ceil(F.col("_w") / F.lit(WIDE_BASKET))).cast("int")
    left = sized.select("o", F.col("name").alias("ProductA"), F.pmod(F.xxhash64("name"), buckets).cast("int").alias("_s"))
    right = sized.select(
        "o", F.col("name").alias("ProductB"), F.explode(F.sequence(F.lit(0), buckets - 1)).alias("_s")
    )
    pairs = left.join(right, ["o", "_s"]).where(F.col("ProductA") < F.col("ProductB"))
    out = pairs.groupBy("ProductA", "ProductB").agg(F.count(F.lit(1)).alias("Orders"))
    return out.where(F.col("Orders") >= F.lit(min_orders)).select(
        "ProductA", "ProductB", F.col("Orders").cast("bigint")
    ).orderBy(F.desc("Orders"), "ProductA", "ProductB")


def customer_identity_clusters(customers: DataFrame) -> DataFrame:
    """Customers that are probably one person, grouped transitively.

    Two customers link when their Emails are equal ignoring case, or when their
    Phones hold the same digits (at least `MIN_PHONE_DIGITS`) and their first and
    last names are equal ignoring case; NULLs never link. ClusterID is the smallest
    CustomerID of the cluster; singletons are clusters of size 1.
    """
    people = customers.select(
        "CustomerID",
        F.lower("Email").alias("_email"),
        F.regexp_replace(F.coalesce("Phone", F.lit("")), r"\D", "").alias("_digits"),
        F.lower("FirstName").alias("_first"),
        F.lower("LastName").alias("_last"),
    )
    by_email = star_edges(people, "CustomerID", "_email")
    phone_key = F.when(
        (F.length("_digits") >= MIN_PHONE_DIGITS) & F.col("_first").isNotNull() & F.col("_last").isNotNull(),
        F.to_json(F.struct("_digits", "_first", "_last")),
    )
    by_phone = star_edges(people.withColumn("_phone", phone_key), "CustomerID", "_phone")
    labels = connected_components(people, "CustomerID", by_email.unionByName(by_phone))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("ClusterSize"))
    sized = lookup_join(
        labels,
        sizes,
        "component",
        small_rows=None,
        hot=hot_keys(labels, "component", labels.count()),
        spread_by=["CustomerID"],
    )
    return sized.select(
        "CustomerID", F.col("component").alias("ClusterID"), F.col("ClusterSize").cast("bigint")
    ).orderBy("CustomerID")


# Quintile bounds of the RFM scores.
RFM_QUANTILES = (0.2, 0.4, 0.6, 0.8)


def customer_rfm_segments(w: Tables) -> DataFrame:
    """Recency, frequency and monetary scores (1-5) per buying customer key.

    RecencyDays counts days from the customer's last purchase to the latest
    purchase in the fact; Frequency is distinct orders; Monetary is revenue. Each
    measure is scored against its quintile bounds over all buyers (approximate
    quantiles: four numbers per measure, so the only driver-side data is bounded);
    a more recent, more frequent or larger buyer scores higher. Segment is the
    three scores side by side.
    """
    fact = _dated_fact(w, "CustomerKey", "OrderID_Source", "SalesAmount")
    per = fact.groupBy("CustomerKey").agg(
        F.max("FullDate").alias("_last"),
        F.count_distinct("OrderID_Source").alias("Frequency"),
        F.sum("SalesAmount").cast(SUM).alias("Monetary"),
    )
    latest = fact.agg(F.max("FullDate").alias("d")).first()["d"]
    measured = per.select(
        "CustomerKey", F.datediff(F.lit(latest), F.col("_last")).alias("RecencyDays"), "Frequency", "Monetary"
    )
    qs = list(RFM_QUANTILES)
    bounds = measured.agg(
        F.percentile_approx("RecencyDays", qs, QUANTILE_ACCURACY).alias("r"),
        F.percentile_approx("Frequency", qs, QUANTILE_ACCURACY).alias("f"),
        F.percentile_approx(F.col("Monetary").cast("double"), qs, QUANTILE_ACCURACY).alias("m"),
    ).first()

    def above(column: str, limits) -> F.Column:
        hits = [F.when(F.col(column) > F.lit(b), 1).otherwise(0) for b in (limits or [])]
        total = F.lit(0)
        for h in hits:
            total = total + h
        return total

    scored = measured.select(
        "CustomerKey",
        "RecencyDays",
        F.col("Frequency").cast("bigint").alias("Frequency"),
        "Monetary",
        (F.lit(5) - above("RecencyDays", bounds["r"])).cast("int").alias("RScore"),
        (F.lit(1) + above("Frequency", bounds["f"])).cast("int").alias("FScore"),
        (F.lit(1) + above("Monetary", [float(x) for x in bounds["m"] or []])).cast("int").alias("MScore"),
    )
    names = sized_broadcast(w.table("DW_DimCustomer").select("CustomerKey", "FullName"), w.rows("DW_DimCustomer"))
    segment = F.concat(F.col("RScore").cast("string"), F.col("FScore").cast("string"), F.col("MScore").cast("string"))
    return scored.join(names, "CustomerKey").select(
        "CustomerKey", "FullName", "RecencyDays", "Frequency", "Monetary", "RScore", "FScore", "MScore",
        segment.alias("Segment"),
    ).orderBy("CustomerKey")
