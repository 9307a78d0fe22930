"""Operators checked against brute-force versions on small rows built here."""

import random
from decimal import Decimal

from pyspark.sql import functions as F

from salesdock.operators.components import connected_components
from salesdock.operators.joins import hot_keys, lookup_join
from salesdock.operators.keys import assign_surrogate_keys
from salesdock.operators.merge import first_per_key, insert_new_only, upsert_with_surrogate
from salesdock.sources.raw import spread


def test_surrogate_keys_are_consecutive_in_order_whatever_the_partitioning(spark):
    rng = random.Random(7)
    rows = [(rng.randint(0, 50), rng.choice(["a", "b", None]), i) for i in range(2000)]
    df = spark.createDataFrame(rows, "k int, s string, v int").repartition(13)
    keyed = assign_surrogate_keys(df, "id", ["k", "s", "v"], start=5).collect()
    expected = sorted(rows, key=lambda r: (r[0], (r[1] is not None, r[1] or ""), r[2]))
    got = sorted(keyed, key=lambda r: r["id"])
    assert [r["id"] for r in got] == list(range(5, 5 + len(rows)))
    assert [(r["k"], r["s"], r["v"]) for r in got] == expected


def test_surrogate_keys_of_a_known_range_read_the_rows_once(spark):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    rows = spark.range(10, 1000).where("id % 3 > 0").repartition(5).mapInArrow(count, "id long")
    keyed = assign_surrogate_keys(rows, "key", ["id"], start=5, between=(10, 999)).collect()
    assert [r.key for r in sorted(keyed, key=lambda r: r.id)] == list(range(5, 5 + len(keyed)))
    assert read.value == len(keyed) == 660


def test_surrogate_keys_on_empty_input(spark):
    df = spark.createDataFrame([], "k int")
    assert assign_surrogate_keys(df, "id", ["k"]).collect() == []


def test_salted_lookup_join_equals_plain_join(spark):
    rng = random.Random(3)
    # One key holds a third of the rows; the lookup side has one row per key.
    big_rows = [(i, 1 if i % 3 == 0 else rng.randint(2, 40)) for i in range(3000)]
    big = spark.createDataFrame(big_rows, "row_id int, k int")
    small = spark.createDataFrame([(k, f"name{k}") for k in range(1, 35)], "k int, name string")
    hot = hot_keys(big, "k", total_rows=3000, min_hot_rows=100)
    assert [r.k for r in hot.collect()] == [1]
    salted = lookup_join(big, small, "k", small_rows=None, hot=hot, spread_by=["row_id"])
    plain = big.join(small, "k")
    assert sorted(map(tuple, salted.select("row_id", "k", "name").collect())) == sorted(
        map(tuple, plain.select("row_id", "k", "name").collect())
    )
    left = lookup_join(big, small, "k", small_rows=None, how="left", hot=hot, spread_by=["row_id"])
    assert left.count() == 3000


def test_first_per_key_takes_lowest_ordering(spark):
    df = spark.createDataFrame([(1, "SQL", "x"), (1, "API", "y"), (2, None, "z"), (2, "CSV", "w")], "id int, t string, d string")
    got = sorted(map(tuple, first_per_key(df, ["id"], ["t"]).collect()))
    assert got == [(1, "API", "y"), (2, None, "z")]


def test_upsert_keeps_keys_updates_with_nulls_and_numbers_new_rows(spark):
    target = spark.createDataFrame(
        [(1, 100, "a@example.com", "Lima"), (2, 200, "b@example.com", "Quito"), (3, 300, None, "Oslo")],
        "Key long, Id long, Email string, City string",
    )
    source = spark.createDataFrame(
        [(100, None, "Lima"), (400, "d@example.com", "Rome"), (350, "c@example.com", None)],
        "Id long, Email string, City string",
    )
    merged = sorted(map(tuple, upsert_with_surrogate(target, source, "Id", "Key").collect()))
    assert merged == [
        (1, 100, None, "Lima"),
        (2, 200, "b@example.com", "Quito"),
        (3, 300, None, "Oslo"),
        (4, 350, "c@example.com", None),
        (5, 400, "d@example.com", "Rome"),
    ]
    again = sorted(map(tuple, upsert_with_surrogate(spark.createDataFrame(merged, target.schema), source, "Id", "Key").collect()))
    assert again == merged


def test_insert_new_only_matches_null_and_blank(spark):
    target = spark.createDataFrame([(1, None, None, None), (2, "Lima", None, "Peru")], "LocationKey long, City string, Region string, Country string")
    source = spark.createDataFrame([("", "", ""), ("Lima", None, "Peru"), ("LIMA", None, "Peru"), (None, None, "Chile"), ("", None, "Chile")], "City string, Region string, Country string")
    merged = sorted(map(tuple, insert_new_only(target, source, ["City", "Region", "Country"], "LocationKey").collect()))
    assert merged == [(1, None, None, None), (2, "Lima", None, "Peru"), (3, None, None, "Chile"), (4, "LIMA", None, "Peru")]


def _union_find(n_nodes, edges):
    parent = list(range(n_nodes))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in range(n_nodes):
        groups.setdefault(find(v), []).append(v)
    return {v: min(g) for g in groups.values() for v in g}


def test_connected_components_match_union_find(spark):
    rng = random.Random(11)
    n = 300
    # A long chain (to need many rounds), a hub holding many nodes, and random links.
    edges = [(i, i + 1) for i in range(100, 160)] + [(0, j) for j in range(200, 260)]
    edges += [(rng.randrange(n), rng.randrange(n)) for _ in range(40)]
    nodes = spark.createDataFrame([(i,) for i in range(n)], "id long")
    edge_df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.id: r.component for r in connected_components(nodes, "id", edge_df).collect()}
    assert got == _union_find(n, edges)


def test_money_sum_stays_exact(spark):
    df = spark.createDataFrame([(Decimal("0.10"),)] * 1000, "m decimal(18,2)")
    assert df.agg(F.sum("m")).first()[0] == Decimal("100.00")


def test_connected_components_of_a_long_chain_take_few_rounds(spark, monkeypatch):
    from salesdock.operators import components

    rounds = []
    written = components._written
    monkeypatch.setattr(components, "_written", lambda e: rounds.append(1) or written(e))
    n = 300
    edges = spark.createDataFrame([(i, i + 1) for i in range(n)], "src long, dst long")
    got = connected_components(spark.range(n + 2), "id", edges).collect()
    assert {r.id: r.component for r in got} == {i: 0 for i in range(n + 1)} | {n + 1: n + 1}
    assert len(rounds) <= 12


def test_scan_that_keeps_half_of_the_cores_busy_is_not_copied(spark):
    cores = spark.sparkContext.defaultParallelism
    half = spark.range(0, 100, 1, cores // 2)
    assert spread(half) is half
    assert spread(spark.range(0, 100, 1, 1)).inputFiles()
