"""Joins of a large table to a lookup table, safe for size and for skew.

A lookup side (a dimension, a key map) is broadcast only when its published row
count times its estimated row width is within the session's broadcast threshold:
the count is a proven bound, read from the load audit rather than guessed. Beyond
that the join shuffles, and keys that hold more rows than one task should take
("hot" keys, such as a walk-in customer or a best-selling product) are split: their
rows on the large side are spread over several salt buckets by a stable hash, and
their single lookup row is copied into each bucket.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BROADCAST_BYTES = 10 * 1024 * 1024
MIN_HOT_ROWS = 1_000_000
HOT_KEY_ROWS_CONF = "salesdock.hotKeyRows"
_SALT, _BUCKETS = "_salt", "_salt_buckets"

_WIDTHS = {
    T.LongType: 8,
    T.IntegerType: 4,
    T.ShortType: 2,
    T.ByteType: 1,
    T.BooleanType: 1,
    T.DateType: 4,
    T.TimestampType: 8,
    T.DoubleType: 8,
    T.FloatType: 4,
    T.DecimalType: 16,
}


def _parse_bytes(text: str | None) -> int:
    if not text:
        return DEFAULT_BROADCAST_BYTES
    m = re.fullmatch(r"\s*(-?\d+)\s*([kmgt]?)b?\s*", text.lower())
    if not m:
        return DEFAULT_BROADCAST_BYTES
    scale = {"": 1, "k": 1 << 10, "m": 1 << 20, "g": 1 << 30, "t": 1 << 40}[m.group(2)]
    return int(m.group(1)) * scale


def broadcast_limit(spark: SparkSession) -> int:
    """The session's broadcast threshold in bytes; 0 when broadcasting is switched off."""
    value = _parse_bytes(spark.conf.get("spark.sql.autoBroadcastJoinThreshold", None))
    return max(value, 0)


def estimated_row_bytes(df: DataFrame, text_bytes: int = 48) -> int:
    """A generous per-row size estimate of `df` in memory, from its schema."""
    total = 16
    for f in df.schema.fields:
        total += next((w for t, w in _WIDTHS.items() if isinstance(f.dataType, t)), text_bytes)
    return total


def fits_broadcast(df: DataFrame, rows: int | None) -> bool:
    """True when `rows` rows of `df` are known to fit the broadcast threshold."""
    if rows is None:
        return False
    limit = broadcast_limit(df.sparkSession)
    return limit > 0 and rows * estimated_row_bytes(df) <= limit


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def hot_key_rows(spark: SparkSession) -> int:
    """Rows from which a key counts as hot: the `salesdock.hotKeyRows` setting, else 1,000,000."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, str(MIN_HOT_ROWS)))


def hot_keys(
    source: DataFrame,
    key: str,
    total_rows: int,
    min_hot_rows: int | None = None,
) -> DataFrame:
    """Keys of `source` that hold more rows than one shuffle task should take.

    The threshold is at least total_rows / shuffle partitions, so there can be no
    more hot keys than shuffle partitions: the result is safe to broadcast. Each hot
    key comes with the number of salt buckets its rows need.
    """
    spark = source.sparkSession
    floor = hot_key_rows(spark) if min_hot_rows is None else min_hot_rows
    threshold = max(math.ceil(total_rows / max(shuffle_partitions(spark), 1)), floor, 1)
    counts = source.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") > threshold).select(
        key, F.ceil(F.col("_n") / F.lit(threshold)).cast("int").alias(_BUCKETS)
    )


def lookup_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    *,
    small_rows: int | None,
    how: str = "inner",
    hot: DataFrame | None = None,
    spread_by: Sequence[str | Column] = (),
) -> DataFrame:
    """Join `big` to `small`, which holds at most one row per `key`.

    Broadcasts `small` when its size is proven to fit; otherwise shuffles both
    sides, splitting the `hot` keys (from `hot_keys`) over salt buckets chosen by a
    hash of `spread_by` columns of `big`, which must be stable across task retries.
    """
    if fits_broadcast(small, small_rows):
        return big.join(F.broadcast(small), key, how)
    if hot is None or not spread_by:
        return big.join(small, key, how)
    marks = F.broadcast(hot.select(key, _BUCKETS))
    spread = F.xxhash64(*[F.col(c) if isinstance(c, str) else c for c in spread_by])
    big_salted = big.join(marks, key, "left").withColumn(
        _SALT,
        F.when(F.col(_BUCKETS).isNull(), F.lit(0)).otherwise(F.pmod(spread, F.col(_BUCKETS))).cast("int"),
    ).drop(_BUCKETS)
    small_salted = small.join(marks, key, "left").withColumn(
        _SALT,
        F.explode(
            F.when(F.col(_BUCKETS).isNull(), F.array(F.lit(0))).otherwise(
                F.sequence(F.lit(0), F.col(_BUCKETS) - 1)
            )
        ),
    ).drop(_BUCKETS)
    return big_salted.join(small_salted, [key, _SALT], how).drop(_SALT)


def sized_broadcast(df: DataFrame, rows: int | None) -> DataFrame:
    """`df` marked for broadcast when its size is proven to fit, else unchanged."""
    return F.broadcast(df) if fits_broadcast(df, rows) else df
