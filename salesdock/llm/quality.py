"""Document quality by hierarchical empirical Bayes.

A classifier reads the shape of a text: which signs it uses, how long its words are, how often
it repeats itself. What it finds is evidence about one document. The site that a document comes
from, and the part of the site, say what to expect there: a document of a site full of junk
needs better evidence than one of a good site.

Expectations are learned from the corpus by grouped sums. Each site's share of good documents is
drawn towards that of the whole corpus, and each part's share towards that of its site, the more
so the fewer documents there are. How strongly is estimated from how much groups differ beyond
chance. A document never counts towards its own expectation.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.joins import sized_broadcast
from ..session import materialize
from .arrow import append_columns

# Labelled documents that the classifier is fitted on, chosen by a hash of their id.
TRAINING_DOCUMENTS = 20_000
RIDGE = 1e-3
SIGNS = np.array([b for b in range(128) if re.match(r"[^A-Za-z0-9\s\x00-\x1f\x7f]", chr(b))])
# Evidence beyond this many units of log-odds is cut, so that no text outweighs all else.
MOST_EVIDENCE = 12.0
# Bounds of how many documents the expectation of the level above counts for.
STRENGTH = (1.0, 1e6)


def features(text: str | None) -> np.ndarray:
    """The shape of a text: its use of signs, letter cases and digits, its words, and its repetition."""
    data = (text or "").encode()
    words = data.split()
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    n, w = max(len(data), 1), max(len(words), 1)
    seen: dict[bytes, int] = {}
    for word in words:
        seen[word] = seen.get(word, 0) + 1
    repeated = sum(a == b for a, b in zip(words, words[1:], strict=False))
    return np.concatenate(
        [
            np.sqrt(counts[SIGNS] / n),
            np.sqrt([counts[65:91].sum() / n, counts[48:58].sum() / n, counts[10] / n, counts[128:].sum() / n]),
            # The number of different words grows with the root of a text's length, roughly.
            [np.log(w), np.log(n / w), np.log(len(seen) + 1) - np.log(w) / 2, max(seen.values(), default=0) / w, repeated / w],
        ]
    ).astype(np.float32)


def fit(shapes: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, float]:
    """(weights, constant) of a logistic regression with a small ridge penalty, by Newton's method.

    The constant leaves out the share of good documents among the labelled ones: what is left is
    the evidence of a text. Without both kinds of labels there is none.
    """
    if len(good) == 0 or good.min() == good.max():
        return np.zeros(shapes.shape[1] if shapes.ndim == 2 else 0), 0.0
    mean, spread = shapes.mean(axis=0), shapes.std(axis=0) + 1e-6
    x = np.column_stack([(shapes - mean) / spread, np.ones(len(shapes))])
    penalty = np.full(x.shape[1], RIDGE * len(x))
    penalty[-1] = 0
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curve, x.T @ (good - p) - penalty * weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    scaled = weights[:-1] / spread
    share = good.mean()
    return scaled, float(weights[-1] - scaled @ mean - np.log(share / (1 - share)))


def _log_odds(share: Column) -> Column:
    held = F.least(F.greatest(share, F.lit(1e-6)), F.lit(1 - 1e-6))
    return F.log(held / (1 - held))


def _strength(groups: DataFrame, expected: Column) -> float:
    """How many documents the expectation counts for, from how much groups differ beyond chance."""
    n, difference = F.col("n"), F.col("good") / F.col("n") - expected
    s = groups.agg(
        F.sum(n).alias("n"),
        F.sum(n * n).alias("squares"),
        F.count(F.lit(1)).alias("groups"),
        F.sum(n * difference * difference).alias("between"),
        F.sum(n * expected * (1 - expected)).alias("chance"),
    ).first()
    if not s.n or s.groups < 2:
        return STRENGTH[1]
    chance = s.chance / s.n
    differ = (s.between - (s.groups - 1) * chance) / max(s.n - s.squares / s.n, 1)
    return min(max(chance / differ, STRENGTH[0]), STRENGTH[1]) if differ > 0 else STRENGTH[1]


def classify(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", site: str = "source", part: str = "lang",
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """One row per document: its id, `evidence`, `expected`, `quality` and `accepted`.

    `labels` has columns doc_id and quality (1 good, 0 not); other values are ignored. `evidence`
    is in log-odds, `expected` the share of good documents expected of the part of the site, and
    `quality` the probability that the document is good. It is accepted from 0.5 on. NULL sites
    and parts are groups of their own, and a NULL text counts as empty. The columns `carry` are
    returned too.
    """

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([features(x.as_py()) for x in batch.column("text")], pa.list_(pa.float32()))]

    named = docs.select(
        F.col(doc_id).alias("id"), F.col(text).alias("text"), F.to_json(F.struct(F.col(site))).alias("site"),
        F.to_json(F.struct(F.col(site).alias("a"), F.col(part).alias("b"))).alias("part"), *carry,
    )
    shape = T.StructType([T.StructField("shape", T.ArrayType(T.FloatType()))])
    shapes = materialize(append_columns(named, shape, compute).drop("text"), "quality")
    known = labels.where(F.col("quality").isin(0, 1)).select(F.col("doc_id").alias("id"), F.col("quality").alias("good")).dropDuplicates(["id"])
    sample = shapes.join(known, "id").orderBy(F.xxhash64("id"), "id").limit(TRAINING_DOCUMENTS).select("shape", "good").toArrow()
    matrix = np.array(sample["shape"].to_pylist(), np.float64)
    weights, constant = fit(matrix, sample["good"].to_numpy().astype(np.float64))
    total = F.lit(constant)
    if len(weights):
        weighted = F.zip_with("shape", F.array(*map(F.lit, weights.tolist())), lambda x, w: x * w)
        total = F.aggregate(weighted, total, lambda a, b: a + b)
    evidence = F.least(F.greatest(total, F.lit(-MOST_EVIDENCE)), F.lit(MOST_EVIDENCE))
    share = shapes.join(known, "id").agg(F.avg("good")).first()[0]
    base = min(max(share if share is not None else 0.5, 1e-3), 1 - 1e-3)
    scored = shapes.select("id", "site", "part", *carry, evidence.alias("evidence"))
    scored = scored.withColumn("good", 1 / (1 + F.exp(-(F.col("evidence") + F.lit(float(np.log(base / (1 - base))))))))
    scored = materialize(scored, "quality")

    parts = materialize(scored.groupBy("site", "part").agg(F.count(F.lit(1)).alias("n"), F.sum("good").alias("good")), "quality")
    sites = parts.groupBy("site").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    whole = sites.agg(F.sum("n").alias("n"), F.sum("good").alias("good"), F.count(F.lit(1)).alias("sites")).first()
    overall = F.lit(whole.good / whole.n if whole.n else base)
    of_sites = _strength(sites, overall)
    drawn = sites.select("site", ((F.col("good") + of_sites * overall) / (F.col("n") + of_sites)).alias("site_share"))
    parts = parts.join(sized_broadcast(drawn, whole.sites), "site")
    of_parts = _strength(parts, F.col("site_share"))
    expectations = parts.select("part", "site_share", F.col("n").alias("part_n"), F.col("good").alias("part_good"))
    expected = (F.col("part_good") - F.col("good") + of_parts * F.col("site_share")) / (F.col("part_n") - 1 + of_parts)
    judged = scored.join(sized_broadcast(expectations, parts.count()), "part").withColumn("expected", expected)
    quality = 1 / (1 + F.exp(-(F.col("evidence") + _log_odds(F.col("expected")))))
    return judged.select(F.col("id").alias(doc_id), *carry, "evidence", "expected", quality.alias("quality")).withColumn(
        "accepted", F.col("quality") >= 0.5
    )
