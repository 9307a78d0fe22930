"""Token sequences of one size, packed full of documents by repeated patterns of lengths.

A pattern is a few lengths that together fill a sequence. How often each pattern is repeated is a
fit by non-negative least squares: all patterns together should use up the histogram of lengths.
Repeats are rounded, and what the patterns leave over is packed longest piece first, each time
with the pieces that fill the rest best.

Patterns know lengths only, of which there are no more than tokens in a sequence, so the fit costs
the same for any corpus. Pieces are numbered among those of their length, and each number has its
place in the repeats of a pattern: every task finds the places of its own pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import materialize
from .arrow import append_columns
from .bpe import vocabulary

SIZE = 1024
END = 2
# Rounds of the fit, the patterns looked at in each, and the power of its length that a piece weighs.
FIT_ROUNDS = 200
FIT_PATTERNS = 500
LONG_PIECES = 4
# Token ids handed on together, which bounds a task's memory.
PART_TOKENS = 4_000_000
NUMBERING = ("packing_row", "packing_task", "packing_length", "packing_nth")
PLACED = T.StructType([T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])


def full_patterns(lengths: np.ndarray, size: int) -> np.ndarray:
    """All sets of two or three of the `lengths` that fill a sequence; a zero stands for no third piece."""
    present = np.zeros(size + 1, bool)
    present[lengths] = True
    present[0] = True
    found = []
    for longest in lengths[lengths < size]:
        second = np.arange(1, min(longest, size - longest) + 1)
        third = size - longest - second
        fits = (third <= second) & present[second] & present[third]
        found.append(np.column_stack([np.full(fits.sum(), longest), second[fits], third[fits]]))
    return np.concatenate(found) if found else np.zeros((0, 3), np.int64)


def fit_repeats(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How often to repeat each pattern so that their lengths come close to `counts`, never below zero.

    Least squares by coordinate descent: in each round, the patterns that are furthest from their best
    value take it, as far as they have no length in common. Long pieces weigh more, as short ones
    that are left over still fill gaps.
    """
    left = counts.astype(np.float64)
    weights = (np.arange(len(counts)) / len(counts)) ** LONG_PIECES
    a, b, c = patterns.T
    # A pattern that holds a length twice uses it up twice as fast.
    curve = weights[patterns].sum(axis=1) + 2 * ((a == b) * weights[a] + (b == c) * weights[b])
    repeats = np.zeros(len(patterns))
    for _ in range(FIT_ROUNDS if len(patterns) else 0):
        pull = weights * left
        change = np.maximum((pull[a] + pull[b] + pull[c]) / curve, -repeats)
        gain = change * change * curve
        furthest = np.argpartition(-gain, min(FIT_PATTERNS, len(gain)) - 1)[:FIT_PATTERNS]
        taken: set[int] = {0}
        for at in furthest[np.argsort(-gain[furthest], kind="stable")].tolist():
            lengths = set(patterns[at].tolist()) - {0}
            if taken.isdisjoint(lengths) and gain[at] > 0:
                taken |= lengths
                repeats[at] += change[at]
                np.subtract.at(left, patterns[at], change[at])
    return repeats


def best_filling(counts: np.ndarray, space: int) -> list[int]:
    """Lengths of pieces that are left and fill `space` as far as possible, the longest of them first."""
    reachable = [1]
    lengths = [int(n) for n in np.flatnonzero(counts[: space + 1]) if n]
    mask = (1 << space + 1) - 1
    for n in lengths:
        sums, copies = reachable[-1], min(int(counts[n]), space // n)
        step = 1
        while copies:
            step = min(step, copies)
            sums |= sums << n * step & mask
            copies -= step
            step *= 2
        reachable.append(sums)
    total, chosen = reachable[-1].bit_length() - 1, []
    for at in range(len(lengths) - 1, -1, -1):
        # Without this length, or with no more copies of it than needed, the rest must stay reachable.
        while not reachable[at] >> total & 1:
            chosen.append(lengths[at])
            total -= lengths[at]
    return chosen


def plan(counts: np.ndarray, size: int = SIZE) -> list[tuple[list[int], int]]:
    """(lengths of the pieces in a sequence, number of such sequences) that use up all `counts`.

    `counts` holds the number of pieces of each length from 0 to `size`.
    """
    left = counts.astype(np.int64).copy()
    left[0] = 0
    patterns = full_patterns(np.flatnonzero(left), size)
    repeats = np.rint(fit_repeats(patterns, left)).astype(np.int64)
    made = []

    def use(lengths: list[int], times: int) -> None:
        made.append((lengths, times))
        np.subtract.at(left, lengths, times)

    def possible(lengths: list[int]) -> int:
        return min(int(left[n]) // lengths.count(n) for n in lengths)

    for at in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        lengths = [int(n) for n in patterns[at] if n]
        if times := min(int(repeats[at]), possible(lengths)):
            use(lengths, times)
    while len(longest := np.flatnonzero(left)):
        first = int(longest[-1])
        left[first] -= 1
        lengths = [first, *best_filling(left, size - first)]
        left[first] += 1
        use(lengths, possible(lengths))
    return made


class Places:
    """Where the n-th piece of each length goes under a plan."""

    def __init__(self, made: list[tuple[list[int], int]], size: int):
        used = np.zeros(size + 1, np.int64)
        rows, sequence = [], 0
        for lengths, times in made:
            offset = 0
            for n in lengths:
                rows.append((n, used[n], sequence, offset))
                used[n] += times
                offset += n
            sequence += times
        self.size = size
        self.length, self.first, self.sequence, self.offset = np.array(sorted(rows), np.int64).reshape(-1, 4).T
        self.starts = np.searchsorted(self.length, np.arange(size + 2))

    def find(self, lengths: np.ndarray, nth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(sequence, offset) of each piece."""
        at = np.zeros(len(lengths), np.int64)
        for n in np.unique(lengths):
            rows = lengths == n
            run = slice(self.starts[n], self.starts[n + 1])
            at[rows] = run.start + np.searchsorted(self.first[run], nth[rows], "right") - 1
        return self.sequence[at] + nth - self.first[at], self.offset[at]


def _usable(batch: pa.RecordBatch, length: str, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(the rows whose length is between 1 and `size`, these lengths)."""
    lengths = batch.column(length).fill_null(0).to_numpy(zero_copy_only=False)
    fits = (lengths > 0) & (lengths <= size)
    return fits, lengths[fits].astype(np.int64)


def pack(pieces: DataFrame, length: str = "length", size: int = SIZE) -> DataFrame:
    """`pieces` with the `sequence_id` and `offset` at which each goes into as few sequences as possible.

    Sequences have no gaps: offsets follow from 0 on. All pieces are placed; those with a length
    that is missing, below 1 or above `size` have no place, and NULL for it. Repeated rows are
    pieces of their own. Columns of `pieces` with the names of outputs are replaced.
    """
    replaced = {*NUMBERING, *PLACED.names}
    kept = [c for c in pieces.columns if c.lower() not in replaced]
    # Ids of rows count on within a task, and its pieces are sorted: those of one length have consecutive ids.
    ordered = pieces.select(*kept).sortWithinPartitions(length).withColumn("packing_row", F.monotonically_increasing_id())
    numbered = materialize(ordered.withColumn("packing_task", F.shiftright("packing_row", 33)), "packing")
    counts = numbered.where(F.col(length).between(1, size)).groupBy(F.col(length).alias("packing_length"), "packing_task")
    counts = materialize(counts.agg(F.count(F.lit(1)).alias("n"), F.min("packing_row").alias("first")), "packing")
    histogram = np.zeros(size + 1, np.int64)
    for row in counts.groupBy("packing_length").agg(F.sum("n").alias("n")).collect():
        histogram[row.packing_length] = row.n
    places = Places(plan(histogram, size), size)
    earlier = Window.partitionBy("packing_length").orderBy("packing_task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).drop("n", "first")
    same = (F.col(length) == F.col("packing_length")) & (numbered.packing_task == before.packing_task)
    nth = (F.col("packing_row") + F.col("before")).alias("packing_nth")
    placed = numbered.join(before, same, "left").select(*kept, nth)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        fits, lengths = _usable(batch, length, size)
        found = np.zeros((2, batch.num_rows), np.int64)
        if len(lengths):
            found[:, fits] = places.find(lengths, batch.column("packing_nth").fill_null(0).to_numpy(zero_copy_only=False)[fits])
        return [pa.array(column, mask=~fits) for column in found]

    return append_columns(placed, PLACED, compute).drop("packing_nth")


def cut(
    docs: DataFrame, definition: str, doc_id: str = "doc_id", text: str = "text", size: int = SIZE, end: int = END
) -> DataFrame:
    """The token ids of each whole text and its `end`, in pieces of at most `size` tokens.

    Returns the id, `piece` (from 0), `start` (the document's tokens before it), `length` and `ids`
    (packed as little-endian 32-bit numbers). Only documents longer than `size` are cut; all their
    pieces but the first are full. A NULL text is empty and has one token, its end.
    """

    def pieces_of(owners: list[int], texts: list[np.ndarray], batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = np.array([len(x) + 1 for x in texts])
        parts = -(-tokens // size)
        first = tokens - (parts - 1) * size
        piece = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        start = np.where(piece > 0, np.repeat(first, parts) + (piece - 1) * size, 0)
        length = np.where(piece > 0, size, np.repeat(first, parts))
        ids = np.concatenate([x for t in texts for x in (t, np.array([end], np.int32))]).astype("<u4")
        bounds = np.append(0, np.cumsum(length)).astype(np.int32) * 4
        packed = pa.BinaryArray.from_buffers(pa.binary(), len(length), [None, pa.py_buffer(bounds), pa.py_buffer(ids)])
        names = batch.column(doc_id).take(pa.array(np.repeat(owners, parts)))
        columns = [names, pa.array(piece, pa.int32()), pa.array(start), pa.array(length), packed]
        return pa.RecordBatch.from_arrays(columns, [doc_id, "piece", "start", "length", "ids"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, texts, held = [], [], 0
            for owner, ids in enumerate(vocabulary(definition).encode_in_parts(x.as_py() for x in batch.column(text))):
                owners.append(owner)
                texts.append(ids)
                held += len(ids) + 1
                if held >= PART_TOKENS:
                    yield pieces_of(owners, texts, batch)
                    owners, texts, held = [], [], 0
            if owners:
                yield pieces_of(owners, texts, batch)

    made = {"piece": T.IntegerType(), "start": T.LongType(), "length": T.LongType(), "ids": T.BinaryType()}
    schema = T.StructType([docs.schema[doc_id], *[T.StructField(name, kind) for name, kind in made.items()]])
    return docs.select(doc_id, text).mapInArrow(run, schema)
