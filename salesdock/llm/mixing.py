"""Mixing documents to target weights over a tree of domains, languages and sources.

A budget of tokens is handed down the tree. The children of a node share its budget by their
weights; a child that has fewer tokens than its share gives the rest to its siblings, and only
what all of them cannot use goes back to the level above. A document may be read several times,
which multiplies what a node has.

Within each source, documents stand in an order that a seed draws anew for each epoch. Whole
epochs are read in full; of the last one, a prefix is read that fills the budget. Where the prefix
ends is found from sums per slice of the order, so no task orders a whole source.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

LEVELS = ("domain", "lang", "source")
# Shares of children relative to their siblings; what is not named has weight 1.
WEIGHTS: Mapping[tuple[str, ...], float] = {
    ("note",): 1,
    ("article",): 6,
    ("book",): 3,
    **{(domain, "en"): 5 for domain in ("note", "article", "book")},
    **{(domain, lang): 2 for domain in ("note", "article", "book") for lang in ("de", "fr")},
}
MOST_EPOCHS = 2
SEED = 17
SLICES = 4096
# Words from which a text is an article or a book rather than a note.
ARTICLE_WORDS, BOOK_WORDS = 100, 2000


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """`docs` with `tokens`, the words of the text, in place of the text, and its `domain` by length."""
    words = F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    outputs = {"tokens", "domain", text.lower()}
    kept = docs.select(*[c for c in docs.columns if c.lower() not in outputs], words.alias("tokens"))
    domain = F.when(F.col("tokens") < ARTICLE_WORDS, "note").when(F.col("tokens") < BOOK_WORDS, "article").otherwise("book")
    return kept.withColumn("domain", domain)


def share_budget(leaves: DataFrame, budget: int, weights: Mapping[tuple[str, ...], float], levels: tuple[str, ...]) -> DataFrame:
    """`leaves` (the level columns and `capacity`) with the `budget` of tokens that each one gets.

    At each node, children fill up to a common level of budget per weight; it is where the
    children below it in capacity per weight, and the shares of the others, use up the budget.
    """
    nodes = leaves.withColumn("budget", F.least(F.lit(float(budget)), F.sum("capacity").over(Window.partitionBy())))
    for depth in range(1, len(levels) + 1):
        path, above = list(levels[:depth]), list(levels[: depth - 1])
        named = {k: float(w) for k, w in weights.items() if len(k) == depth}
        weight = F.lit(1.0)
        for values, w in named.items():
            here = F.lit(True)
            for column, value in zip(path, values, strict=True):
                here = here & F.col(column).eqNullSafe(F.lit(value))
            weight = F.when(here, F.lit(w)).otherwise(weight)
        children = nodes.groupBy(*path, "budget").agg(F.sum("capacity").cast("double").alias("has")).withColumn("weight", weight)
        siblings = Window.partitionBy(*above)
        fullest = siblings.orderBy(F.col("has") / F.col("weight"), *path)
        before = fullest.rowsBetween(Window.unboundedPreceding, -1)
        level = (F.col("budget") - F.coalesce(F.sum("has").over(before), F.lit(0.0))) / (
            F.sum("weight").over(siblings) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
        )
        filled = children.withColumn("level", level).withColumn("place", F.row_number().over(fullest))
        reached = F.when(F.col("level") * F.col("weight") <= F.col("has"), F.struct("place", "level"))
        filled = filled.withColumn("common", F.min(reached).over(siblings)["level"])
        given = F.coalesce(F.least(F.col("has"), F.col("common") * F.col("weight")), F.col("has"))
        filled = filled.select(*[F.col(c).alias(f"of_{c}") for c in path], given.alias("given"))
        same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in path]
        nodes = nodes.join(filled, same).withColumn("budget", F.col("given")).select(leaves.columns + ["budget"])
        # Each level reads the one above several times; written, it is worked out once.
        nodes = materialize(nodes, "mixing")
    return nodes


def mix(
    docs: DataFrame,
    weights: Mapping[tuple[str, ...], float] = WEIGHTS,
    share: float = 1.0,
    most_epochs: int = MOST_EPOCHS,
    levels: tuple[str, ...] = LEVELS,
    doc_id: str = "doc_id",
    seed: int = SEED,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """The documents of the mixture: their id, levels, `tokens` and `epochs`, how often each is read.

    The mixture has `share` times the tokens of `docs`, as far as no document is read more than
    `most_epochs` times. The document that crosses a source's budget is still read. Documents
    without tokens are read once, NULL levels are values of their own, and NULL tokens count as 0.
    The columns `carry` are returned too.
    """
    leaf = F.xxhash64(F.to_json(F.struct(*levels)))
    rows = docs.select(
        F.col(doc_id).alias("id"), *levels, *carry, F.coalesce("tokens", F.lit(0)).cast("long").alias("tokens"), leaf.alias("leaf")
    )
    rows = materialize(rows, "mixing")
    sums = materialize(rows.groupBy("leaf", *levels).agg((F.sum("tokens") * most_epochs).alias("capacity")), "mixing")
    total = rows.agg(F.sum("tokens")).first()[0] or 0
    budgets = share_budget(sums, int(total * share), weights, levels)
    has = F.col("capacity") / most_epochs
    whole = F.when(has > 0, F.floor(F.col("budget") / has)).otherwise(1).cast("int")
    leaves = budgets.withColumn("whole", whole).withColumn("rest", F.col("budget") - F.col("whole") * has)

    # The place of a document in the order of the last epoch.
    placed = rows.join(leaves.select("leaf", "whole"), "leaf").withColumn("order", F.xxhash64(F.lit(seed), "whole", "id"))
    placed = placed.withColumn("slice", F.pmod(F.shiftrightunsigned("order", 40), F.lit(SLICES)).cast("int"))
    slices = placed.groupBy("leaf", "slice").agg(F.sum("tokens").alias("held"))
    so_far = Window.partitionBy("leaf").orderBy("slice").rowsBetween(Window.unboundedPreceding, 0)
    slices = slices.withColumn("before", F.sum("held").over(so_far) - F.col("held")).join(leaves.select("leaf", "rest"), "leaf")
    located = placed.join(slices, ["leaf", "slice"])
    crossed = (F.col("before") < F.col("rest")) & (F.col("before") + F.col("held") > F.col("rest"))
    in_slice = Window.partitionBy("leaf", "slice").orderBy("order", "id", *carry).rowsBetween(Window.unboundedPreceding, 0)
    last = located.where(crossed).withColumn("ahead", F.col("before") + F.sum("tokens").over(in_slice) - F.col("tokens"))
    columns = ["id", *levels, *carry, "tokens", "whole"]
    read = located.where(~crossed).select(*columns, (F.col("before") < F.col("rest")).cast("int").alias("more"))
    read = read.unionByName(last.select(*columns, (F.col("ahead") < F.col("rest")).cast("int").alias("more")))
    return (
        read.withColumn("epochs", F.col("whole") + F.col("more"))
        .where(F.col("epochs") > 0)
        .select(F.col("id").alias(doc_id), *levels, *carry, "tokens", "epochs")
    )
