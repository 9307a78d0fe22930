"""Consecutive, repeatable surrogate keys at any scale.

A global row number over one window would pull the whole table into one task, and
``monotonically_increasing_id`` is neither consecutive nor stable across retries.
Instead the rows are range-partitioned and sorted on the ordering columns, tagged
with their partition and position, written once as a Parquet table in the shared
checkpoint folder (which fixes the numbering and cuts the lineage), and numbered as
``start + rows in earlier partitions + position within the partition``. The table of
partition sizes has one row per partition, so broadcasting it is bounded by the
partition count, not by the data.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

# Rows per partition of a numbering whose range is known.
_RANGE_ROWS = 250_000

_PART, _POS, _SIZE, _FIRST, _BEFORE = "_sk_part", "_sk_pos", "_sk_size", "_sk_first", "_sk_before"


def assign_surrogate_keys(
    df: DataFrame,
    key: str,
    order_by: Sequence[str | Column],
    start: int = 1,
    between: tuple[int, int] | None = None,
) -> DataFrame:
    """Add `key` numbering the rows start, start+1, ... in ascending `order_by`.

    Finding ranges of equal size computes `df` once more. `between` saves that: the lowest and
    highest value of the only ordering column, a whole number spread evenly between them.

    Ascending order puts NULLs first. Rows equal in all ordering columns take
    consecutive numbers in an unspecified order. The key column comes first.
    """
    ordering = [F.col(c) if isinstance(c, str) else c for c in order_by]
    if between is None:
        ranged = df.repartitionByRange(*ordering)
    else:
        low, high = between
        parts = math.ceil((high - low + 1) / _RANGE_ROWS)
        ranged = df.repartitionById(parts, F.floor((ordering[0] - F.lit(low)) / F.lit(_RANGE_ROWS)).cast("int"))
    staged = (
        ranged.sortWithinPartitions(*ordering)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id())
    )
    staged = materialize(staged, "keys")
    sizes = staged.groupBy(_PART).agg(F.count(F.lit(1)).alias(_SIZE), F.min(_POS).alias(_FIRST))
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        _PART, _FIRST, F.coalesce(F.sum(_SIZE).over(earlier), F.lit(0)).alias(_BEFORE)
    )
    numbered = staged.join(F.broadcast(offsets), _PART)
    value = (F.lit(start) + F.col(_BEFORE) + F.col(_POS) - F.col(_FIRST)).cast("bigint")
    return numbered.select(value.alias(key), *[F.col(c) for c in df.columns if c != key])


def next_key(df: DataFrame, key: str) -> int:
    """One more than the largest `key` in `df`, or 1 when it is empty."""
    top = df.agg(F.max(key).alias("m")).first()["m"]
    return 1 if top is None else int(top) + 1
