"""Integrity checks that return the violating rows, and a guard that raises on them.

Parquet tables enforce no keys, references or ranges, so a load checks them itself
before it publishes. Each check is a distributed job whose output is the set of
violations; only a handful of example rows ever reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DataQualityError(ValueError):
    """A table breaks a rule; the load stops and publishes nothing."""


def duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, with their number of rows (`Occurrences`)."""
    return (
        df.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("Occurrences"))
        .where(F.col("Occurrences") > 1)
    )


def null_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows whose key has a NULL part."""
    cond = None
    for k in key:
        cond = F.col(k).isNull() if cond is None else cond | F.col(k).isNull()
    return df.where(cond)


def orphans(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str | None = None) -> DataFrame:
    """Missing parent keys of `child`, one row per key with the number of child rows
    holding it (`Occurrences`); empty when every non-NULL key has a parent.

    Child keys are counted before the anti-join, so a key held by a third of all
    child rows reaches the join as one row.
    """
    return orphan_counts(child, parent, child_key, parent_key)


def orphan_counts(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str | None = None) -> DataFrame:
    """Missing parent key values with the number of child rows holding each (`Occurrences`)."""
    parent_key = parent_key or child_key
    counts = (
        child.where(F.col(child_key).isNotNull())
        .groupBy(child_key)
        .agg(F.count(F.lit(1)).alias("Occurrences"))
    )
    parents = parent.select(F.col(parent_key).alias(child_key)).where(F.col(child_key).isNotNull())
    return counts.join(parents, child_key, "left_anti")


def rule_violations(df: DataFrame, rule: Column) -> DataFrame:
    """Rows where `rule` is false; a NULL outcome passes, as in a SQL check constraint."""
    return df.where(~rule)


def too_long(df: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """Rows with a text value longer than its column's limit in characters."""
    cond = None
    for c, n in limits.items():
        if c in df.columns:
            hit = F.length(c) > n
            cond = hit if cond is None else cond | hit
    return df.where(cond) if cond is not None else df.limit(0)


def require_none(violations: DataFrame, message: str, show: int = 5) -> None:
    """Raise DataQualityError, with a few example rows, when `violations` is not empty."""
    examples = violations.limit(show).collect()
    if examples:
        shown = "; ".join(str(r.asDict()) for r in examples)
        raise DataQualityError(f"{message}: e.g. {shown}")


def require_rules(rules: Sequence[tuple[str, DataFrame]], show: int = 5) -> None:
    """Raise DataQualityError for the first rule whose violations are not empty.

    All rules are counted in one Spark job (one branch per rule); examples are
    fetched only for a rule that fails.
    """
    if not rules:
        return
    counts = [
        v.agg(F.count(F.lit(1)).alias("n")).select(F.lit(i).alias("rule"), "n") for i, (_, v) in enumerate(rules)
    ]
    union = counts[0]
    for more in counts[1:]:
        union = union.unionByName(more)
    found = {r.rule: r.n for r in union.collect()}
    for i, (message, violations) in enumerate(rules):
        if found.get(i, 0):
            require_none(violations, f"{message} ({found[i]} rows)", show)
