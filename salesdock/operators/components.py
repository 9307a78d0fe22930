"""Connected components of a large undirected graph, as iterated DataFrame joins.

Two steps alternate until the edges no longer change. The *large star* step links
every neighbour above a node to the smallest node in its neighbourhood; the *small
star* step does the same for the neighbours below it. Each round at least halves the
length of a chain, so the number of rounds grows with the logarithm of the graph's
diameter, and what remains is one star per component around its smallest node.

Every round is a grouped minimum (with a map-side partial step) and a join, both on
ordinary keys, so adaptive execution can split a hub that holds a third of all edges.
Each round ends by writing the edges to the shared scratch folder: lineage stays short
and a lost executor costs one round at most.

Edges of groups (all records sharing an email, say) come as a *star*: every member is
linked to the group's smallest member, never to every other member, so a group of n
records adds n edges, not n squared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ..session import materialize


def star_edges(members: DataFrame, node: str, group: str) -> DataFrame:
    """Edges (src, dst) linking each member of a group to the group's smallest member.

    Rows with a NULL group never link.
    """
    grouped = members.where(F.col(group).isNotNull()).select(F.col(node).alias("src"), F.col(group).alias("_g"))
    hubs = grouped.groupBy("_g").agg(F.min("src").alias("dst"))
    linked = grouped.join(hubs, "_g")
    return linked.where(F.col("src") != F.col("dst")).select("src", "dst")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    smallest = both.groupBy("src").agg(F.min(F.least("src", "dst")).alias("_m"))
    above = both.where(F.col("dst") > F.col("src")).join(smallest, "src")
    return above.select(F.col("dst").alias("src"), F.col("_m").alias("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """As `_large_star`, for edges that all run from the larger node (src) to the smaller."""
    smallest = edges.groupBy("src").agg(F.min("dst").alias("_m"))
    below = edges.join(smallest, "src").where(F.col("dst") > F.col("_m"))
    return (
        below.select(F.col("dst").alias("src"), F.col("_m").alias("dst"))
        .unionByName(smallest.select("src", F.col("_m").alias("dst")))
        .distinct()
    )


def _written(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """The edges as a written table, with their number and an order-free checksum."""
    seen = Observation()
    checksum = F.bit_xor(F.xxhash64("src", "dst"))
    table = materialize(edges.observe(seen, F.count(F.lit(1)).alias("n"), checksum.alias("x")), "components")
    return table, (seen.get["n"], seen.get["x"])


def component_stars(edges: DataFrame) -> DataFrame:
    """(src, dst) for every node that has a smaller node in its component, dst being the smallest.

    `edges` has columns src, dst in either direction; NULL ends and loops are ignored.
    """
    down = edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    )
    current, state = _written(down.distinct())
    while state[0]:
        current, after = _written(_small_star(_large_star(current)))
        if after == state:
            break
        state = after
    return current


def connected_components(nodes: DataFrame, node: str, edges: DataFrame) -> DataFrame:
    """(node, component) where component is the smallest node id reachable from node.

    `edges` has columns src, dst (either direction); isolated nodes are their own
    component. Runs until the edges no longer change, so the result is exact whatever
    the graph's diameter.
    """
    stars = component_stars(edges).select(F.col("src").alias(node), F.col("dst").alias("component"))
    labelled = nodes.select(node).distinct().join(stars, node, "left")
    return labelled.select(node, F.coalesce("component", node).alias("component"))
