"""Texts rearranged for fill-in-the-middle training, and put back in order.

A text is cut after two of its lines into prefix, middle and suffix. The middle moves to the end,
behind markers, so that a model learns to write it from what stands on both sides.

A batch of texts is one run of bytes, and all of it moves at once: each part of a text is
displaced by a fixed number of bytes. Displacements are noted where parts begin, as differences
to the part before; their running sum tells every byte how far it moves. Bytes are scattered to
their new places, and gathered from there to restore the texts.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .arrow import append_columns

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKER = len(PREFIX)
# Bytes moved at once, which bounds the memory for displacements.
PIECE = 4_000_000

REARRANGED = T.StructType(
    [
        T.StructField("n_lines", T.LongType()),
        T.StructField("form", T.StringType()),
        T.StructField("prefix_chars", T.LongType()),
        T.StructField("middle_chars", T.LongType()),
        T.StructField("rearranged", T.StringType()),
    ]
)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(the UTF-8 bytes of all texts in a row, where each text begins and the last one ends)."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[bounds[0] : bounds[-1]], bounds - bounds[0]


def _to_column(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    made = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data))
    return made.cast(pa.string())


def _markers(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(where markers begin, the text that holds each)."""
    opened = np.flatnonzero(data[: -MARKER + 1] == ord("<")) if len(data) >= MARKER else np.zeros(0, np.int64)
    letters = np.frombuffer((PREFIX + SUFFIX + MIDDLE).encode(), np.uint8)[1::MARKER]
    at = opened[np.isin(data[opened + 1], letters) & (data[opened + 2] == ord(">"))]
    owner = np.searchsorted(bounds, at, "right") - 1
    inside = at + MARKER <= bounds[owner + 1]
    return at[inside], owner[inside]


def _displacements(starts: np.ndarray, shifts: np.ndarray, size: int):
    """Pieces (first byte, displacement of each byte) of `size` bytes.

    `starts` are the beginnings of parts in ascending order; a part without bytes shares its
    beginning with the next one, whose shift then holds.
    """
    changes = np.diff(shifts, prepend=0)
    shift = 0
    for at in range(0, size, PIECE):
        piece = np.zeros(min(PIECE, size - at), np.int64)
        first, last = np.searchsorted(starts, [at, at + len(piece)])
        np.add.at(piece, starts[first:last] - at, changes[first:last])
        piece[0] += shift
        piece = np.cumsum(piece)
        shift = int(piece[-1])
        yield at, piece


def _characters(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The number of characters between bytes: those that continue no character."""
    stops = np.unique(np.concatenate([[0], starts, ends]))
    begins = (data & 0xC0) != 0x80
    within = np.add.reduceat(begins, stops[stops < len(data)], dtype=np.int64) if len(data) else np.zeros(0, np.int64)
    before = np.append(0, np.cumsum(within))
    return before[np.searchsorted(stops, ends)] - before[np.searchsorted(stops, starts)]


def draws(ids: list, seed: int) -> np.ndarray:
    """Four numbers below 2^32 per document, drawn from its id and the seed alone."""
    digests = b"".join(sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:16] for i in ids)
    return np.frombuffer(digests, ">u4").astype(np.int64).reshape(-1, 4)


def rearrange_batch(column: pa.Array, drawn: np.ndarray, rate: int, suffix_first: int) -> list[pa.Array]:
    """The `REARRANGED` columns of a batch of texts."""
    data, bounds = text_bytes(column)
    begins, ends = bounds[:-1], bounds[1:]
    breaks = np.flatnonzero(data == ord("\n")) + 1
    first_break = np.searchsorted(breaks, begins, "right")
    n_breaks = np.searchsorted(breaks, ends, "right") - first_break
    filled = ends > begins
    open_end = filled.copy()
    open_end[filled] = data[ends[filled] - 1] != ord("\n")
    units = n_breaks + open_end

    def cut(after: np.ndarray) -> np.ndarray:
        """Where the text goes on after so many lines."""
        at = breaks[np.minimum(first_break + after, len(breaks)) - 1] if len(breaks) else begins
        return np.where(after == 0, begins, np.where(after == units, ends, at))

    chosen = np.sort(drawn[:, :2] % (units + 1)[:, None], axis=1)
    left, right = cut(chosen[:, 0]), cut(chosen[:, 1])
    moved = filled & (drawn[:, 2] % 100 < rate)
    moved[_markers(data, bounds)[1]] = False
    spm = drawn[:, 3] % 100 < suffix_first

    sizes = ends - begins + np.where(moved, 3 * MARKER, 0)
    new_bounds = np.append(0, np.cumsum(sizes))
    at = new_bounds[:-1]
    prefix_size, suffix_size = left - begins, ends - right
    prefix_at = np.where(spm, at + 2 * MARKER + suffix_size, at + MARKER)
    suffix_at = np.where(spm, at + MARKER, at + 2 * MARKER + prefix_size)
    middle_at = at + 3 * MARKER + prefix_size + suffix_size
    starts = np.stack([begins, left, right], axis=1)
    shifts = np.where(moved[:, None], np.stack([prefix_at, middle_at, suffix_at], axis=1) - starts, (at - begins)[:, None])
    out = np.empty(new_bounds[-1], np.uint8)
    for first, shift in _displacements(starts.ravel(), shifts.ravel(), len(data)):
        out[np.arange(first, first + len(shift)) + shift] = data[first : first + len(shift)]
    for marker, part_at in ((PREFIX, prefix_at), (SUFFIX, suffix_at), (MIDDLE, middle_at)):
        for i, sign in enumerate(marker.encode()):
            out[part_at[moved] - MARKER + i] = sign
    form = np.where(moved, np.where(spm, "spm", "psm"), "plain")
    return [
        pa.array(units, pa.int64()),
        pa.array(form.tolist(), pa.string()),
        pa.array(_characters(data, begins, left), pa.int64(), mask=~moved),
        pa.array(_characters(data, left, right), pa.int64(), mask=~moved),
        _to_column(out, new_bounds),
    ]


def restore_batch(column: pa.Array, form: pa.Array) -> pa.Array:
    """The texts in their first order, from the rearranged ones and their forms."""
    data, bounds = text_bytes(column)
    form = np.array(form.to_pylist(), object)
    moved = (form == "psm") | (form == "spm")
    at, owner = _markers(data, bounds)
    # The three markers of each moved text, in the order in which they stand there.
    marks = at[moved[owner]].reshape(-1, 3)
    ends = bounds[1:]
    sizes = np.diff(bounds) - np.where(moved, 3 * MARKER, 0)
    old_bounds = np.append(0, np.cumsum(sizes))
    begins = old_bounds[:-1]
    part_at = np.repeat(bounds[:-1, None], 3, axis=1)
    part_size = np.zeros((len(form), 3), np.int64)
    part_at[moved] = marks + MARKER
    part_size[moved] = np.column_stack([marks[:, 1:], ends[moved]]) - part_at[moved]
    spm = form == "spm"
    part_at[spm], part_size[spm] = part_at[spm][:, [1, 0, 2]], part_size[spm][:, [1, 0, 2]]
    prefix_at, suffix_at, middle_at = part_at.T
    starts = np.stack([begins, begins + part_size[:, 0], begins + part_size[:, 0] + part_size[:, 2]], axis=1)
    shifts = np.where(moved[:, None], np.stack([prefix_at, middle_at, suffix_at], axis=1) - starts, (bounds[:-1] - begins)[:, None])
    out = np.empty(old_bounds[-1], np.uint8)
    for first, shift in _displacements(starts.ravel(), shifts.ravel(), len(out)):
        out[first : first + len(shift)] = data[np.arange(first, first + len(shift)) + shift]
    return _to_column(out, old_bounds)


def rearrange(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: int = 7, rate: int = 100, suffix_first: int = 50
) -> DataFrame:
    """`docs` with each text rearranged for infilling, plus `n_lines`, `form`, `prefix_chars`, `middle_chars`.

    `form` is "psm" (prefix, suffix, middle), "spm" (suffix, prefix, middle) or "plain" (as it was,
    with NULL sizes). `rate` percent of the texts are rearranged, `suffix_first` percent of these as
    "spm"; cuts and forms depend on the id and `seed` alone, so repeated rows get the same ones, and
    a missing id counts as an empty one. A NULL text is empty. Texts that are empty or hold a marker
    already stay plain. Columns of `docs` with the names of outputs are replaced.
    """

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        return rearrange_batch(batch.column(text), draws(batch.column(doc_id).to_pylist(), seed), rate, suffix_first)

    return append_columns(docs, REARRANGED, compute)


def restore(docs: DataFrame, text: str = "rearranged", form: str = "form", output: str = "restored") -> DataFrame:
    """`docs` with the text that each rearranged one was made of; a NULL text is empty."""

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        return [restore_batch(batch.column(text), batch.column(form))]

    return append_columns(docs, T.StructType([T.StructField(output, T.StringType())]), compute)
