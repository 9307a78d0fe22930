"""Secrets in text: known shapes, and strings that a battery of tests finds random.

Known shapes are assignments of a password or key, cloud access keys and long hexadecimal
numbers. Besides these, any unbroken run of letters, digits and encoding signs is a candidate.
Its encoding is inferred from the characters it uses, which gives the alphabet a random string
would draw from. Three tests then look at it:

* chi-squared uniformity: ordinary text uses few characters of its alphabet often. The test
  asks how likely text would be as uniform as this string;
* runs: a random string changes between the lower and upper half of its alphabet about every
  other character;
* serial correlation: neighbours in a random string are unrelated, unlike in `abcdefg`.

A string counts as random when the last two find nothing against it and the first stays
significant under false-discovery control (Benjamini-Hochberg), applied by length class, so
that the many short candidates do not drown the few long ones.

All of it is DataFrame expressions. Match positions come from the lengths of the matches and of
the text between them, summed in a window per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_VALUE = 12
# What each kind matches, in the order in which kinds are listed. The minimum lengths of access
# keys (18) and hexadecimal numbers (16) are part of the pattern.
PATTERNS = {
    "assign": ASSIGN,
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
    # An equals sign before the value ends a name; only those after it are padding.
    "random": r"[A-Za-z0-9+/_-]{20,}={0,6}",
}
BASE_KINDS = ("assign", "access", "hex")

# Encodings by the characters they use, narrowest first. Padding is left out before.
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ALPHABETS = (
    DIGITS,
    DIGITS + LOWER[:6],
    DIGITS + UPPER[:6],
    LOWER,
    UPPER,
    DIGITS[2:8] + UPPER,
    DIGITS + LOWER,
    DIGITS + UPPER,
    LOWER + UPPER,
    DIGITS + LOWER + UPPER,
    DIGITS + LOWER + UPPER + "+/",
    DIGITS + LOWER + UPPER + "-_",
    DIGITS + LOWER + UPPER + "+/-_",
)
# Two characters of ordinary text are equal about one time in 15, and, in a small alphabet, at
# least 1.7 times as often as random ones.
TEXT_REPEATS, LEAST_EXCESS = 1 / 15, 0.7
FALSE_DISCOVERIES = 0.01
# |z| up to which the runs and the serial-correlation test find nothing (two-sided 1%).
UNREMARKABLE = 2.576
# Significance is counted in steps of 1/10 of a power of ten, up to 10^-30.
STEPS, MOST_STEPS = 10, 300


def _matches(docs: DataFrame) -> DataFrame:
    """One row per match (kind, value, start, end), and one without a kind per text without any."""
    found = docs.select("row", "doc_id", "text", *[F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(k) for k, p in PATTERNS.items()])
    gaps = found.select(
        "*",
        *[
            F.when(F.size(k) > 0, F.transform(F.split("text", p, -1), F.length)).alias(f"{k}_gaps")
            for k, p in PATTERNS.items()
        ],
    )

    def items(kind: str) -> Column:
        gap = F.col(f"{kind}_gaps")
        return F.transform(
            kind,
            lambda value, i: F.struct(F.lit(kind).alias("kind"), i.alias("i"), value.alias("value"), F.get(gap, i).alias("gap")),
        )

    every = F.concat(*map(items, PATTERNS))
    rows = gaps.select("row", "doc_id", F.explode_outer(every).alias("m")).select("row", "doc_id", "m.*")
    so_far = Window.partitionBy("row", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    length = F.length("value")
    ends = rows.withColumn("end", F.sum(F.col("gap") + length).over(so_far))
    short = (F.col("kind") == "assign") & (F.length(F.regexp_extract("value", ASSIGN, 2)) < ASSIGN_VALUE)
    return ends.withColumn("start", F.col("end") - length).withColumn("kind", F.when(~short, F.col("kind")))


def _probability_below(z: Column) -> Column:
    """The standard normal distribution function, within 0.0002 (logistic approximation)."""
    return 1 / (1 + F.exp(-(1.5976 * z + 0.07056 * z * z * z)))


def _scan(places: str, symbols: str) -> Column:
    """Sums over a string's characters, as places in its alphabet, from one pass over them."""
    names = ("n", "first", "last", "sum", "squares", "products", "high", "changes")

    def number(condition: Column) -> Column:
        return condition.cast("double")

    def add(s: Column, place: Column) -> Column:
        middle = (F.col(symbols) + 1) / 2
        later = number(s.n > 0)
        values = (
            s.n + 1,
            F.when(s.n > 0, s["first"]).otherwise(place),
            place,
            s["sum"] + place,
            s.squares + place * place,
            s.products + later * s["last"] * place,
            s.high + number(place > middle),
            s.changes + later * number((place > middle) != (s["last"] > middle)),
        )
        return F.struct(*[v.alias(n) for v, n in zip(values, names, strict=True)])

    return F.aggregate(places, F.struct(*[F.lit(0.0).alias(n) for n in names]), add)


def randomness(values: DataFrame) -> DataFrame:
    """`values` with `text_like`, how likely ordinary text is as uniform as `value`, and `ordered`.

    `ordered` is true when the runs or the serial-correlation test speaks against randomness.
    """
    body = F.rtrim(F.col("value"), F.lit("="))
    alphabet = F.coalesce(*[F.when(F.col("body").rlike(f"^[{a.replace('-', chr(92) + '-')}]+$"), F.lit(a)) for a in ALPHABETS])
    known = values.withColumn("body", body).withColumn("alphabet", alphabet).withColumn("symbols", F.length("alphabet").cast("double"))
    counts = F.transform(F.split("alphabet", ""), lambda c: F.length("body") - F.length(F.replace("body", c)))
    places = F.transform(F.split("body", ""), lambda c: F.instr(F.col("alphabet"), c).cast("double"))
    squared = F.aggregate(counts, F.lit(0.0), lambda total, c: total + c.cast("double") * c)
    measured = known.withColumn("places", places).select(
        *values.columns, "symbols", squared.alias("squared_counts"), _scan("places", "symbols").alias("s")
    )
    # Written, so that each string is scanned once however often the formulas below use its sums.
    measured = materialize(measured, "secrets")
    n, symbols, s = F.col("s.n"), F.col("symbols"), F.col("s")
    uniform = F.col("squared_counts") * symbols / n - n
    excess = F.greatest(symbols * TEXT_REPEATS - 1, F.lit(LEAST_EXCESS))
    expected = symbols - 1 + n * excess
    spread = F.sqrt(2 * (symbols - 1) + 4 * n * excess)
    pairs = 2 * s.high * (n - s.high)
    mean = s["sum"] / n
    variance = s.squares - n * mean * mean
    together = s.products - mean * (2 * s["sum"] - s["first"] - s["last"]) + (n - 1) * mean * mean
    testable = (n > 2) & (pairs > n) & (variance > 0)
    scores = measured.select(
        *values.columns,
        F.when(n > 0, (uniform - expected) / spread).alias("uniform_z"),
        F.when(testable, (s.changes - pairs / n) / F.sqrt(pairs * (pairs - n) / (n * n * (n - 1)))).alias("runs_z"),
        F.when(testable, together / variance * F.sqrt(n)).alias("serial_z"),
    )
    unremarkable = (F.abs("runs_z") <= UNREMARKABLE) & (F.abs("serial_z") <= UNREMARKABLE)
    return scores.select(
        *values.columns,
        F.coalesce(_probability_below(F.col("uniform_z")), F.lit(1.0)).alias("text_like"),
        (~F.coalesce(unremarkable, F.lit(False))).alias("ordered"),
    )


def _significant(tested: DataFrame) -> DataFrame:
    """The candidates that stay significant under false-discovery control in their length class.

    Ranks come from counts per step of significance: a table of bounded size, whatever the
    number of candidates.
    """
    steps = F.least(F.floor(-F.log10(F.greatest("text_like", F.lit(1e-300))) * STEPS), F.lit(MOST_STEPS)).cast("int")
    classed = tested.withColumn("step", steps).withColumn("length_class", F.floor(F.log2(F.length("value"))).cast("int"))
    counts = classed.groupBy("length_class", "step").agg(F.count(F.lit(1)).alias("n"))
    of_class = Window.partitionBy("length_class")
    as_good = of_class.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.withColumn("rank", F.sum("n").over(as_good)).withColumn("tests", F.sum("n").over(of_class))
    passed = F.pow(F.lit(10.0), -F.col("step") / STEPS) <= FALSE_DISCOVERIES * F.col("rank") / F.col("tests")
    bounds = ranked.where(passed).groupBy("length_class").agg(F.min("step").alias("least_step"))
    kept = classed.join(F.broadcast(bounds), "length_class").where((F.col("step") >= F.col("least_step")) & ~F.col("ordered"))
    return kept.select(*[c for c in tested.columns if c not in ("text_like", "ordered")])


def find_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id and `spans`, an array of (kind, start, end, value).

    Positions count characters from 0, `end` is exclusive. Spans are ordered by start, then by
    kind as in `PATTERNS`; spans of different kinds may overlap. A NULL text counts as empty.
    """
    numbered = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text")
    )
    matches = materialize(_matches(numbered), "secrets")
    candidates = matches.where(F.col("kind") == "random").select("row", "doc_id", "kind", "value", "start", "end")
    columns = ["row", "doc_id", "kind", "value", "start", "end"]
    others = matches.withColumn("kind", F.when(F.col("kind") != "random", F.col("kind"))).select(columns)
    spans = others.unionByName(_significant(randomness(candidates)))
    place = F.array_position(F.array(*map(F.lit, PATTERNS)), F.col("kind"))
    span = F.struct("start", place.alias("place"), "kind", "end", "value")
    grouped = spans.groupBy("row", "doc_id").agg(F.array_sort(F.collect_list(F.when(F.col("kind").isNotNull(), span))).alias("s"))
    ordered = F.transform("s", lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end"), s.value.alias("value")))
    return grouped.select(F.col("doc_id").alias(doc_id), ordered.alias("spans"))


def summarize(found: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """Counts of each known shape, a digest of these spans, and all spans as text, per document."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s.kind.isin(*BASE_KINDS))
    counts = map(count, BASE_KINDS)
    return found.select(doc_id, *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
