"""Every query against its reference SQL (DuckDB over the same extracts), and the
queries without exact SQL against brute-force versions, on the smallest extracts."""

import datetime
import decimal
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from salesdock import jobs
from salesdock.operators.joins import hot_keys
from salesdock.plans import analytics


@pytest.fixture(scope="module")
def extracts(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def duck(extracts):
    con = duckdb.connect()
    for f in os.listdir(extracts):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{extracts}/{f}')")
    return con


def _value(v):
    if isinstance(v, decimal.Decimal):
        return ("n", v.normalize())
    if isinstance(v, int) and not isinstance(v, bool):
        return ("n", decimal.Decimal(v).normalize())
    if isinstance(v, datetime.datetime):
        return ("d", v.date())
    return (type(v).__name__, v)


def _canon(rows):
    return sorted((tuple(_value(v) for v in r) for r in rows), key=repr)


def test_ordered_reports_come_sorted(spark, extracts):
    rows = jobs.revenue_by_product(spark, extracts).collect()
    assert [r.IngresoTotal for r in rows] == sorted((r.IngresoTotal for r in rows), reverse=True)
    months = [(r.Year, r.Month) for r in jobs.month_over_month(spark, extracts).collect()]
    assert months == sorted(months)


def test_approx_distinct_buyers_within_five_percent(spark, extracts):
    store = jobs.warehouse(spark, extracts)
    fact = store.table("DW_FactSales").join(store.table("DW_DimDate"), "DateKey")
    exact = {(r.Year, r.Month): r.n for r in fact.groupBy("Year", "Month").agg(F.countDistinct("CustomerKey").alias("n")).collect()}
    approx = {(r.Year, r.Month): r.Buyers for r in analytics.approx_distinct_buyers_by_month(store).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_approx_quantiles_within_one_percent_of_rank(spark, extracts):
    store = jobs.warehouse(spark, extracts)
    fact = store.table("DW_FactSales").join(store.table("DW_DimDate"), "DateKey")
    amounts = {}
    for r in fact.select("Year", "Month", "SalesAmount").collect():
        amounts.setdefault((r.Year, r.Month), []).append(float(r.SalesAmount))
    for r in analytics.approx_sales_quantiles_by_month(store).collect():
        values = sorted(amounts[(r.Year, r.Month)])
        n = len(values)
        for q, got in ((0.5, r.P50), (0.9, r.P90), (0.99, r.P99)):
            exact_rank = next(i for i, v in enumerate(values, 1) if i >= q * n)
            ranks = [i for i, v in enumerate(values, 1) if v == got]
            assert ranks and min(abs(i - exact_rank) for i in ranks) <= 0.01 * n + 1


def test_identity_clusters_match_brute_force(spark, extracts):
    customers = jobs.warehouse(spark, extracts).table("Customers").collect()
    ids = [c.CustomerID for c in customers]
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    def digits(p):
        return "".join(ch for ch in (p or "") if ch.isdigit())

    for a in customers:
        for b in customers:
            if a.CustomerID >= b.CustomerID:
                continue
            same_email = a.Email is not None and b.Email is not None and a.Email.lower() == b.Email.lower()
            same_phone = (
                len(digits(a.Phone)) >= 7
                and digits(a.Phone) == digits(b.Phone)
                and a.FirstName.lower() == b.FirstName.lower()
                and a.LastName.lower() == b.LastName.lower()
            )
            if same_email or same_phone:
                ra, rb = find(a.CustomerID), find(b.CustomerID)
                parent[max(ra, rb)] = min(ra, rb)
    expected = {i: find(i) for i in ids}
    sizes = {}
    for root in expected.values():
        sizes[root] = sizes.get(root, 0) + 1
    got = {r.CustomerID: (r.ClusterID, r.ClusterSize) for r in jobs.customer_identity_clusters(spark, extracts).collect()}
    assert got == {i: (expected[i], sizes[expected[i]]) for i in ids}


def _brute_force_outcomes(spark, extracts, store):
    from salesdock.functions.numbers import parse_money, parse_whole_int
    from salesdock.operators.cleaning import clean_text_columns
    from salesdock.sources.raw import read_extract

    def cleaned(role):
        df = clean_text_columns(read_extract(spark, extracts, role))
        return df.select(
            "OrderID", "ProductID", "Quantity", "TotalPrice",
            parse_whole_int("Quantity").alias("q"), parse_money("TotalPrice").alias("m"),
        ).collect()

    main = {(r.OrderID, r.ProductID, r.Quantity, r.TotalPrice) for r in cleaned("order_details")}
    orders = {r.OrderID for r in store.table("Orders").collect()}
    products = {r.ProductID for r in store.table("Products").collect()}
    accepted, out = set(), []
    for r in cleaned("late_order_details"):
        text = (r.OrderID, r.ProductID, r.Quantity, r.TotalPrice)
        if None in text:
            outcome = "missing_required"
        elif r.m is None:
            outcome = "bad_amount"
        elif r.q is None or r.q <= 0:
            outcome = "bad_quantity"
        elif r.OrderID not in orders:
            outcome = "orphan_order"
        elif r.ProductID not in products:
            outcome = "orphan_product"
        elif text in main or text in accepted:
            outcome = "duplicate"
        else:
            outcome = "accepted"
            accepted.add(text)
        out.append((r.OrderID, r.ProductID, r.q, r.m, outcome))
    return out


def test_stream_daily_revenue_counts_main_and_late_lines(spark, extracts):
    got = {r.FullDate: (r.TotalTransacciones, r.TotalVentas) for r in jobs.stream_daily_revenue(spark, extracts).collect()}
    base = jobs.warehouse(spark, extracts)
    expected = {}
    fact = base.table("DW_FactSales").join(base.table("DW_DimDate"), "DateKey").select("FullDate", "SalesAmount")
    rows = [(r.FullDate, r.SalesAmount) for r in fact.collect()]
    dates = {r.OrderID: r.OrderDate for r in base.table("Orders").collect()}
    for order_id, _, _, amount, outcome in _brute_force_outcomes(spark, extracts, base):
        if outcome == "accepted" and amount >= 0:
            rows.append((dates[order_id], amount))
    for day, amount in rows:
        n, total = expected.get(day, (0, decimal.Decimal("0.00")))
        expected[day] = (n + 1, total + amount)
    assert got == expected


def test_late_line_outcome_summary_matches_brute_force(spark, extracts):
    base = jobs.warehouse(spark, extracts)
    expected = {}
    for _, _, quantity, amount, outcome in _brute_force_outcomes(spark, extracts, base):
        lines, units, total = expected.get(outcome, (0, None, None))
        units = units if quantity is None else (units or 0) + quantity
        total = total if amount is None else (total or decimal.Decimal("0.00")) + amount
        expected[outcome] = (lines + 1, units, total)
    got = {r.Outcome: (r.Lines, r.Units, r.Amount) for r in jobs.late_line_outcome_summary(spark, extracts).collect()}
    assert got == expected


def test_rfm_scores_match_exact_quintiles(spark, extracts):
    store = jobs.warehouse(spark, extracts)
    got = {r.CustomerKey: r for r in analytics.customer_rfm_segments(store).collect()}
    fact = store.table("DW_FactSales").join(store.table("DW_DimDate"), "DateKey").collect()
    latest = max(r.FullDate for r in fact)
    per = {}
    for r in fact:
        last, orders, money = per.get(r.CustomerKey, (None, set(), decimal.Decimal("0")))
        per[r.CustomerKey] = (max(last, r.FullDate) if last else r.FullDate, orders | {r.OrderID_Source}, money + r.SalesAmount)
    rows = {k: ((latest - last).days, len(orders), money) for k, (last, orders, money) in per.items()}

    def bounds(values):
        values = sorted(values)
        n = len(values)
        return [next(v for i, v in enumerate(values, 1) if i >= q * n) for q in (0.2, 0.4, 0.6, 0.8)]

    rb, fb, mb = (bounds([v[i] for v in rows.values()]) for i in range(3))
    assert set(got) == set(rows)
    for key, (recency, frequency, money) in rows.items():
        r = got[key]
        assert (r.RecencyDays, r.Frequency, r.Monetary) == (recency, frequency, money)
        assert r.RScore == 5 - sum(recency > b for b in rb)
        assert r.FScore == 1 + sum(frequency > b for b in fb)
        assert r.MScore == 1 + sum(float(money) > float(b) for b in mb)


@pytest.mark.parametrize("name", ["sales_by_product_customer_month", "sales_detail", "product_pair_affinity", "customer_identity_clusters"])
def test_salted_joins_give_the_same_answer(spark, extracts, name):
    expected = _canon(getattr(jobs, name)(spark, extracts).collect())
    # No broadcasts, and a key counts as hot from a few rows on: the walk-in
    # customer and the best-selling product are split over salt buckets.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("salesdock.hotKeyRows", "5")
    spark.conf.set("spark.sql.shuffle.partitions", "400")
    try:
        store = jobs.warehouse(spark, extracts)
        fact_rows = store.rows("DW_FactSales")
        assert hot_keys(store.table("DW_FactSales"), "CustomerKey", fact_rows).count() > 0
        got = _canon(getattr(jobs, name)(spark, extracts).collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("salesdock.hotKeyRows")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert got == expected
