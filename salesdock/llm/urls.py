"""Filtering captured pages by block lists as they stood when each page was fetched.

A list is a log of dated changes: a pattern is listed or taken off. The changes of a pattern
become validity intervals, and a capture is joined to the interval of each pattern that covers
its URL and its fetch time. So a page fetched before its site was listed stays, and a rerun over
old captures gives the same answer whatever has been listed since.

A pattern is a host, which covers its subdomains (`example.com`), or a host with a path prefix
(`example.com/forum`), which covers what lies below that path on this host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import sized_broadcast


def host(url: Column) -> Column:
    """The host of a URL in lower case, without user, port, `www.` and closing dot; '' if there is none."""
    authority = F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)
    return F.regexp_replace(F.lower(authority), r"^www\.|\.$", "")


def path_parts(url: Column) -> Column:
    """The parts of a URL's path, without empty ones."""
    path = F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*/([^?#]*)", 1)
    return F.filter(F.split(path, "/"), lambda part: part != "")


def validity_intervals(changes: DataFrame) -> DataFrame:
    """(pattern, listed_from, listed_to) for each time a pattern was on the list.

    `changes` has columns pattern, listed (boolean) and changed_at. `listed_to` is exclusive and
    NULL while the entry stands. Of changes at the same moment, listing wins. Changes with a NULL
    in any column are ignored. Hosts are compared in lower case, paths as they are written.
    """
    written = F.trim("pattern")
    listed_host = F.substring_index(written, "/", 1)
    path = F.substr(written, F.length(listed_host) + 1)
    pattern = F.regexp_replace(F.concat(F.lower(listed_host), path), r"^www\.|/+$", "")
    known = changes.select(pattern.alias("pattern"), "listed", "changed_at").dropna()
    moments = known.groupBy("pattern", "changed_at").agg(F.max("listed").alias("listed"))
    following = Window.partitionBy("pattern").orderBy("changed_at")
    return (
        moments.withColumn("listed_to", F.lead("changed_at").over(following))
        .where("listed")
        .select("pattern", F.col("changed_at").alias("listed_from"), "listed_to")
    )


def covering_patterns(url: Column, host_labels: int, path_depth: int) -> Column:
    """Every pattern that would cover `url`, with up to so many labels or path parts."""
    labels, parts = F.split(host(url), r"\."), path_parts(url)
    suffixes = F.transform(
        F.sequence(F.lit(1), F.least(F.size(labels), F.lit(host_labels))),
        lambda n: F.array_join(F.slice(labels, F.size(labels) - n + 1, n), "."),
    )
    depth = F.least(F.size(parts), F.lit(path_depth))
    prefixes = F.when(
        depth > 0,
        F.transform(F.sequence(F.lit(1), depth), lambda n: F.concat_ws("/", host(url), F.array_join(F.slice(parts, 1, n), "/"))),
    )
    return F.when(host(url) != "", F.concat(suffixes, F.coalesce(prefixes, F.array().cast("array<string>"))))


def filter_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Each capture with `blocked` and `blocked_by`, the longest pattern in force when it was fetched.

    `captures` has columns page_id, url and fetched_at; other columns are left out, and captures
    that agree in all three give one row. A capture without a readable URL or a fetch time is not
    blocked.
    """
    intervals = validity_intervals(changes)
    split_host, split_path = F.split(F.element_at(F.split("pattern", "/"), 1), r"\."), F.split("pattern", "/")
    size = intervals.agg(
        F.count(F.lit(1)).alias("n"), F.max(F.size(split_host)).alias("labels"), F.max(F.size(split_path) - 1).alias("depth")
    ).first()
    key = ["page_id", "url", "fetched_at"]
    looked_up = captures.select(
        *key, F.explode_outer(covering_patterns(F.col("url"), size.labels or 1, size.depth or 0)).alias("pattern")
    )
    in_force = (F.col("fetched_at") >= F.col("listed_from")) & (
        F.col("listed_to").isNull() | (F.col("fetched_at") < F.col("listed_to"))
    )
    joined = looked_up.alias("c").join(
        sized_broadcast(intervals, size.n).alias("i"), (F.col("c.pattern") == F.col("i.pattern")) & in_force, "left"
    )
    longest = F.max(F.when(F.col("i.pattern").isNotNull(), F.struct(F.length("i.pattern"), F.col("i.pattern").alias("pattern"))))
    return joined.groupBy(*key).agg(longest.alias("longest")).select(
        *key, F.col("longest").isNotNull().alias("blocked"), F.col("longest.pattern").alias("blocked_by")
    )
