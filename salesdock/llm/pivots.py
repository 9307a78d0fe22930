"""Near-duplicate embeddings, found through a pivot-permutation index.

A bounded sample of the vectors serves as reference points, the pivots. Each vector is
described by its nearest pivots in order. Vectors at a small angle see nearly the same
pivots first, so each vector is entered in the inverted lists of its nearest pivots, and two
vectors of a list become candidates when they share enough of these. The candidates are
then verified by their true cosine, in double precision.

Equal vectors are compared once for all: they count as one vector with a number of copies.
Long lists are cut into blocks (see `blocks`), so no task holds a whole list, and a task
returns a number of links and one edge per vector rather than its pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.components import component_stars
from ..session import materialize
from .arrow import append_columns
from .blocks import IN_SECOND, TASK, block_pairs, comparable, smallest_reachable
from .vectors import is_finite_vector, to_matrix

# Pivots per square root of the number of vectors, so that lists grow with that root too,
# and the most pivots there can be, which bounds what each task is sent.
PIVOTS_PER_ROOT = 2
MIN_PIVOTS, MAX_PIVOTS = 32, 4096
# Nearest pivots that describe a vector, and how many of them a candidate pair shares.
NEAREST = 8
SHARED = 2
BLOCK_ROWS = 2048


def _unit(matrix: np.ndarray) -> np.ndarray:
    # Scaled by the largest component first, so that the squares neither overflow nor vanish.
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True, initial=0)
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))


def choose_pivots(sample: np.ndarray, apart: float) -> np.ndarray:
    """The unit vectors of a bounded sample, without those within cosine `apart` of an earlier one.

    A large group of near copies would otherwise give many pivots that all its members see
    in a random order.
    """
    unit = _unit(sample)
    kept: list[int] = []
    for i in range(len(unit)):
        if not kept or (unit[kept] @ unit[i]).max() < apart:
            kept.append(i)
    return unit[kept] if kept else unit


def nearest_pivots(matrix: np.ndarray, pivots: np.ndarray, count: int) -> np.ndarray:
    """The numbers of the `count` pivots nearest to each row by angle, nearest first."""
    return np.argsort(-(_unit(matrix) @ pivots.T), axis=1, kind="stable")[:, :count]


def candidate_pairs(nearest: np.ndarray, pivot: int, allowed: np.ndarray, shared: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a pivot's list that share enough pivots and have no smaller one in common.

    The latter gives each pair to one list only.
    """
    seen, column = np.unique(nearest, return_inverse=True)
    member = np.zeros((len(nearest), len(seen)), np.float32)
    member[np.arange(len(nearest))[:, None], column.reshape(nearest.shape)] = 1
    earlier = member[:, seen < pivot]
    return np.nonzero(allowed & (member @ member.T >= shared) & (earlier @ earlier.T == 0))


def _links_of_task(width: int, shared: int, cosine: float):
    def compare(table: pa.Table) -> pa.Table:
        ids = table["first_id"].to_numpy()
        copies = table["copies"].to_numpy()
        unit = _unit(to_matrix(table["vector"], width))
        nearest = to_matrix(table["nearest"], table["nearest"].chunk(0).value_lengths()[0].as_py()).astype(np.int64)
        same_block = table["block_a"][0].as_py() == table["block_b"][0].as_py()
        allowed = comparable(table[IN_SECOND].to_numpy(), same_block)
        left, right = candidate_pairs(nearest, table["group"][0].as_py(), allowed, shared)
        links = np.zeros(len(ids), np.int64)
        near = np.concatenate(
            [
                np.einsum("ij,ij->i", unit[left[at : at + 65536]], unit[right[at : at + 65536]]) >= cosine
                for at in range(0, len(left), 65536)
            ]
            or [np.zeros(0, bool)]
        )
        left, right = left[near], right[near]
        np.add.at(links, left, copies[right])
        np.add.at(links, right, copies[left])
        reached = smallest_reachable(len(ids), left, right)
        some = links > 0
        return pa.table({"src": ids[some], "dst": ids[reached[some]], "links": links[some]})

    return compare


def near_duplicates(
    embeddings: DataFrame,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    cosine: float = 0.9,
    nearest: int = NEAREST,
    shared: int = SHARED,
) -> DataFrame:
    """One row per vector: its id, `n_links`, `component_id` and `kept`.

    Vectors link when their cosine is `cosine` or more. `n_links` counts the other vectors
    linked directly, `component_id` is the smallest id reachable over links, and `kept` marks
    the vector with that id. A vector that is NULL, zero or holds a NULL or a number that is
    not finite links with nothing. Shorter vectors count as ending in zeros.

    Links are never false; a pair is missed only when it shares fewer than `shared` of its
    `nearest` pivots.
    """
    rows = embeddings.select(F.col(vec_id).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    usable = is_finite_vector("vector") & F.exists("vector", lambda x: x != 0) & F.col("id").isNotNull()
    classes = materialize(
        rows.where(usable).groupBy("vector").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies")),
        "pivots",
    )
    size = classes.agg(F.count(F.lit(1)).alias("n"), F.max(F.size("vector")).alias("width")).first()
    width = size.width or 1
    count = min(MAX_PIVOTS, max(MIN_PIVOTS, math.ceil(PIVOTS_PER_ROOT * math.sqrt(size.n))))
    chosen = classes.orderBy(F.xxhash64("first_id"), "first_id").limit(count).select("vector").toArrow()["vector"]
    pivots = choose_pivots(to_matrix(chosen, width), cosine)

    def describe(batch: pa.RecordBatch) -> list[pa.Array]:
        found = nearest_pivots(to_matrix(batch.column("vector"), width), pivots, nearest)
        return [pa.array(list(found.astype(np.int32)), pa.list_(pa.int32()))]

    described = append_columns(classes, T.StructType([T.StructField("nearest", T.ArrayType(T.IntegerType()))]), describe)
    lists = described.withColumn("pivot", F.explode("nearest"))
    tasks = block_pairs(lists, "pivot", "first_id", BLOCK_ROWS)
    found = tasks.groupBy(TASK).applyInArrow(
        _links_of_task(width, min(shared, len(pivots)), cosine), "src long, dst long, links long"
    )
    found = materialize(found, "pivots")
    links = found.groupBy(F.col("src").alias("first_id")).agg(F.sum("links").alias("links"))
    stars = component_stars(found).select(F.col("src").alias("first_id"), F.col("dst").alias("component"))
    labelled = classes.join(links, "first_id", "left").join(stars, "first_id", "left").select(
        "vector",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("component", "first_id").alias("component"),
    )
    component = F.coalesce("component", "id")
    return (
        rows.withColumn("vector", F.when(usable, F.col("vector")))
        .join(labelled, "vector", "left")
        .select(
            F.col("id").alias(vec_id),
            F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
            component.cast("long").alias("component_id"),
            F.coalesce(component == F.col("id"), F.lit(False)).alias("kept"),
        )
    )
