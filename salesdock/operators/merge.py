"""Dimension merges on immutable files: upsert and insert-only.

A merge never edits files in place. It computes the whole new version of the
dimension (existing rows, updated rows, new rows) as one DataFrame, which the
caller writes as a new table version. Existing surrogate keys are kept; new rows
are numbered after the current maximum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .integrity import duplicate_keys, require_none
from .keys import assign_surrogate_keys, next_key


def first_per_key(df: DataFrame, key: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep the first row of each key in `order_by` order (ascending, NULLs first).

    Expressed as a min over a struct of the ordering columns and the row, a hash
    aggregate with a map-side partial step, so a key repeated in a third of all rows
    still collapses inside each task.
    """
    others = [c for c in df.columns if c not in key]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)], F.struct(*others).alias("_row"))
    firsts = df.groupBy(*key).agg(F.min(packed).alias("_first"))
    return firsts.select(*key, *[F.col(f"_first._row.{c}").alias(c) for c in others]).select(df.columns)


def reject_repeated_keys(source: DataFrame, key: Sequence[str], what: str) -> None:
    require_none(duplicate_keys(source, key), f"{what} repeats key {', '.join(key)}")


def upsert_natural(target: DataFrame, source: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert on a natural key: source rows replace matching target rows, others stay."""
    kept = target.join(source.select(*key), list(key), "left_anti")
    return kept.unionByName(source.select(target.columns))


def upsert_with_surrogate(
    target: DataFrame,
    source: DataFrame,
    natural_key: str,
    surrogate_key: str,
) -> DataFrame:
    """Upsert a dimension that carries a surrogate key.

    A source row whose natural key is in the target keeps the target's surrogate key
    and takes every source attribute, a source NULL overwriting a value. New natural
    keys get max+1, max+2, ... in ascending natural-key order. Target rows absent
    from the source are unchanged. The source must hold each natural key once.
    """
    attrs = [c for c in target.columns if c not in (natural_key, surrogate_key)]
    if is_empty_literal(target):
        numbered = assign_surrogate_keys(source.select(natural_key, *attrs), surrogate_key, [natural_key])
        return numbered.select(surrogate_key, natural_key, *attrs)
    keys = target.select(surrogate_key, natural_key)
    updated = source.join(keys, natural_key, "inner")
    untouched = target.join(source.select(natural_key), natural_key, "left_anti")
    new = source.join(keys.select(natural_key), natural_key, "left_anti")
    numbered = assign_surrogate_keys(
        new.select(natural_key, *attrs), surrogate_key, [natural_key], start=next_key(target, surrogate_key)
    )
    cols = [surrogate_key, natural_key, *attrs]
    return untouched.select(cols).unionByName(updated.select(cols)).unionByName(numbered.select(cols))


def is_empty_literal(df: DataFrame) -> bool:
    """True for a DataFrame built from an empty local list (a first-time target)."""
    return bool(df.isLocal()) and df.isEmpty()


def blank_equal_key(col: str) -> F.Column:
    """A match key on which NULL and '' are the same value."""
    return F.coalesce(F.col(col), F.lit(""))


def insert_new_only(
    target: DataFrame,
    source: DataFrame,
    match_on: Sequence[str],
    surrogate_key: str,
) -> DataFrame:
    """Append source rows with no target row equal on `match_on`, NULL matching ''.

    Existing rows never change. Source rows equal under that rule are added once,
    a blank part stored as NULL. New rows are numbered after the target's maximum
    key in ascending `match_on` order, NULLs first.
    """
    match = [blank_equal_key(c).alias(f"_m_{c}") for c in match_on]
    names = [f"_m_{c}" for c in match_on]
    target_keys = target.select(match).distinct()
    candidates = source.select(match).distinct()
    new = candidates.join(target_keys, names, "left_anti").select(
        *[F.nullif(F.col(m), F.lit("")).alias(c) for m, c in zip(names, match_on)]
    )
    start = 1 if is_empty_literal(target) else next_key(target, surrogate_key)
    numbered = assign_surrogate_keys(new, surrogate_key, list(match_on), start=start)
    return target.select(surrogate_key, *match_on).unionByName(numbered.select(surrogate_key, *match_on))


def changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """One row: the keys of `after` that `before` lacks (`Inserted`), and those whose row differs in
    any other column of `before` (`Updated`); NULLs are equal."""
    others = [c for c in before.columns if c != key]
    old = before.select(F.col(key).alias("_key"), F.struct(*others).alias("_old"))
    both = after.select(key, *others).join(old, F.col(key) == F.col("_key"), "left")
    same = F.lit(True)
    for c in others:
        same = same & F.col(c).eqNullSafe(F.col(f"_old.{c}"))
    is_new = F.col("_key").isNull()
    return both.agg(F.count_if(is_new).alias("Inserted"), F.count_if(~is_new & ~same).alias("Updated"))
