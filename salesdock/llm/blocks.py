"""Comparing the rows of a group with each other, however large the group is.

A group is cut into blocks of bounded size. One task compares one block with itself or with
one other block, so no task ever holds a whole group, and a group that holds a third of all
rows is spread over many tasks.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The columns that name a task: the group and its two blocks; and which block a row is in.
TASK = ["group", "block_a", "block_b"]
IN_SECOND = "in_second"


def block_pairs(rows: DataFrame, group: str, member: str, size: int) -> DataFrame:
    """`rows` copied to each task that compares them: `TASK` and `IN_SECOND` are added.

    A group of up to `size` rows is one task (block 0 with itself). `member` spreads the rows
    of a larger group over its blocks and must be the same when a task is retried.
    """
    sizes = rows.groupBy(F.col(group).alias("group")).agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias("blocks"))
    sized = rows.withColumn("group", F.col(group)).join(sizes, "group")
    sized = sized.withColumn("block", F.pmod(F.xxhash64(member), F.col("blocks")).cast("int"))
    sized = sized.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return (
        sized.withColumn("block_a", F.least("block", "other"))
        .withColumn("block_b", F.greatest("block", "other"))
        .withColumn(IN_SECOND, F.col("block") > F.col("other"))
        .drop("blocks", "block", "other")
    )


def comparable(in_second: np.ndarray, same_block: bool) -> np.ndarray:
    """Which pairs (row, column) of a task's rows it has to compare, each pair once."""
    if same_block:
        return np.triu(np.ones((len(in_second),) * 2, bool), 1)
    return ~in_second[:, None] & in_second[None, :]


def smallest_reachable(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of n rows, the smallest row reachable over the links left[i] - right[i]."""
    labels = np.arange(n)
    while True:
        offered = labels.copy()
        np.minimum.at(offered, left, labels[right])
        np.minimum.at(offered, right, labels[left])
        offered = offered[offered]
        if np.array_equal(offered, labels):
            return labels
        labels = offered
