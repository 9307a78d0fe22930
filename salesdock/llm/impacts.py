"""Exact top-k search by inner product over an impact-ordered, score-at-a-time index.

Vectors are quantised to whole numbers, their impacts. The index of a block of vectors holds,
per dimension, posting segments by impact class: first the postings of the highest
magnitudes, then half of these, and so on. A batch of queries is scored one class at a time,
so the sums that matter most come first. What is left of a vector can change its score by at
most the length of its remaining part times the length of the query. Scoring stops once this
proves that few vectors can still be among the best k; those are then scored exactly. Where no
proof comes, every segment is processed, and the scores are exact by themselves.

Queries are a stated set; they meet all rows block by block, and a task keeps only k rows for
each of its queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .vectors import is_finite_vector, to_matrix

INDEX_ROWS = 4096
QUERY_ROWS = 1024
# Scoring stops when no more than this many times k vectors are still possible per query.
POSSIBLE_PER_RESULT = 4


def impact_classes(vectors: np.ndarray) -> Iterator[tuple[np.ndarray, list[tuple[int, np.ndarray, np.ndarray]]]]:
    """The posting segments of each impact class, highest impacts first.

    Yields (postings of the class as a mask, [(dimension, rows, impacts), ...]).
    """
    classes = np.frexp(np.abs(vectors))[1]
    for impact in range(int(classes.max(initial=0)), 0, -1):
        postings = (classes == impact) & (vectors != 0)
        dimensions = np.flatnonzero(postings.any(axis=0))
        yield postings, [(d, rows := np.flatnonzero(postings[:, d]), vectors[rows, d]) for d in dimensions]


def search_block(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query number, row number, score) of each query's k best rows of a block, other than itself.

    Equal scores go to the smaller id.
    """
    scores = np.zeros((len(ids), len(queries)))
    scores[ids[:, None] == query_ids[None, :]] = -np.inf
    lengths = np.sqrt((queries * queries).sum(axis=1))
    left_over = (vectors * vectors).sum(axis=1)
    possible = scores > -np.inf
    best = max(len(ids) - k, 0)
    for postings, segments in impact_classes(vectors):
        for dimension, rows, impacts in segments:
            scores[rows] += impacts[:, None] * queries[:, dimension]
        left_over = left_over - np.where(postings, vectors * vectors, 0).sum(axis=1)
        # One more than the true bound allows for rounding in the square roots.
        slack = np.sqrt(np.maximum(left_over, 0))[:, None] * lengths + 1
        proven = np.partition(scores - slack, best, axis=0)[best] if len(ids) > k else -np.inf
        possible = (scores > -np.inf) & (scores + slack >= proven)
        if possible.sum() <= POSSIBLE_PER_RESULT * k * len(queries):
            break
    query, row = np.nonzero(possible.T)
    exact = np.concatenate(
        [
            np.einsum("ij,ij->i", queries[query[at : at + 65536]], vectors[row[at : at + 65536]])
            for at in range(0, len(query), 65536)
        ]
        or [np.zeros(0)]
    )
    order = np.lexsort((ids[row], -exact, query))
    query, row, exact = query[order], row[order], exact[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    return query[place < k], row[place < k], exact[place < k]


def top_k(
    vectors: DataFrame, is_query: Column, k: int, vec_id: str = "vec_id", vector: str = "embedding", scale: int = 64
) -> DataFrame:
    """The `k` rows with the highest integer inner product for each query row.

    Components x become floor(scale * x). Returns query_id, rank (from 1), vec_id, score; ties
    go to the smaller id, and a row is never a result of its own query. Rows without an id, and
    vectors that are NULL or hold a NULL or a number that is not finite, take no part. Shorter
    vectors count as ending in zeros. Scores are exact up to 2^53.
    """
    usable = is_finite_vector(vector) & F.col(vec_id).isNotNull()
    rows = materialize(
        vectors.where(usable).select(
            F.col(vec_id).cast("long").alias("id"),
            F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"),
            F.coalesce(is_query, F.lit(False)).alias("is_query"),
        ),
        "impacts",
    )
    size = rows.agg(
        F.count(F.lit(1)).alias("n"), F.count_if("is_query").alias("queries"), F.max(F.size("vector")).alias("width")
    ).first()
    width = size.width or 1
    index_blocks, query_blocks = max(1, math.ceil(size.n / INDEX_ROWS)), max(1, math.ceil(size.queries / QUERY_ROWS))

    def block(blocks: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")

    def all_blocks(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    index = rows.select("id", "vector", block(index_blocks).alias("i"), all_blocks(query_blocks).alias("q"))
    queries = rows.where("is_query").select("id", "vector", all_blocks(index_blocks).alias("i"), block(query_blocks).alias("q"))

    def search(asked: pa.Table, stored: pa.Table) -> pa.Table:
        query_ids, ids = asked["id"].to_numpy(), stored["id"].to_numpy()
        if not len(ids) or not len(query_ids):
            return pa.table({"query_id": pa.array([], "int64"), "vec_id": pa.array([], "int64"), "score": pa.array([], "int64")})
        query, row, score = search_block(
            ids, to_matrix(stored["vector"], width), query_ids, to_matrix(asked["vector"], width), k
        )
        return pa.table({"query_id": query_ids[query], "vec_id": ids[row], "score": score.astype(np.int64)})

    found = (
        queries.groupBy("i", "q")
        .cogroup(index.groupBy("i", "q"))
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )
