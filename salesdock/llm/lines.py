"""Removing lines that other lines repeat, word for word or nearly so.

Each line is described by MinHash signatures of its character shingles. Signatures are cut into
short bands, and lines that agree in any band are compared by the exact Jaccard similarity of
their shingles; at a similarity of 0.8 a pair is missed three times in a thousand. Links join
lines into components, of which the first line stays.

Equal lines are compared once. Most bands are of one line alone: a first exchange of packed keys
finds those that two lines share, as a bitmap, and only these are grouped. Most lines that share a band
are not similar, as a few bits of their whole signatures tell; only the others have their text sent
around. Lines that agree in several bands are compared once, and a large group of alike lines is
compared block by block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import component_stars
from ..session import discard, materialize
from .blocks import IN_SECOND, TASK, block_pairs, comparable, smallest_reachable

# One changed letter touches so many shingles at most; with 5, lines of 49 characters stay similar.
SHINGLE = 5
BANDS, BAND_ROWS = 11, 4
BAND_COLUMNS = [f"band_{i}" for i in range(BANDS)]
SIMILARITY = 0.8
BLOCK_ROWS = 1024
# Characters hashed together, which bounds a task's memory.
PIECE = 2_000_000
# Shingles counted at once when lines are compared.
MATRIX_COLUMNS = 4096
# Stands for a missing id; beyond all ids.
NO_ID = Decimal(10**19)
# Numbers that keep documents of the same id apart.
TIES = 10**8
# Different lines whose hashes a task remembers, so as to describe a line once.
SEEN_LINES = 500_000
# Bits that tell which band keys several lines share. Their fixed number bounds what each task is sent;
# keys that share a bit by chance are grouped for nothing.
KEY_BITS = 26
# Bits of a line that stand beside its band key to tell lines apart.
LINE_BITS = 20
# Signatures in short: four bits of each value, sixteen in a number. Of similar lines, two in a hundred
# thousand agree in fewer values than `LIKELY`.
SHORT_COLUMNS = [f"short_{i}" for i in range(-(-BANDS * BAND_ROWS // 16))]
LIKELY = 24
SHORT_SCHEMA = ", ".join(f"{c} long" for c in SHORT_COLUMNS)
# Rows whose short signatures are compared in one task, beside its largest group.
SHORT_ROWS = 200_000
# Lines whose band keys are held against each other in one task.
BUCKET_LINES = 100_000
# Rows that a task compares, beside its largest group.
BUNDLE_ROWS = 20_000
# Remainders of line hashes that tell which lines have to be read again. Their fixed number bounds
# what each task is sent; lines that share one by chance are read for nothing, and left out later.
MARKS = 1 << 20
# Columns that join documents with what is known of their lines.
DOC, FLAGS = "lines_of_document", "flags_of_lines"
MULTIPLIERS = np.random.default_rng(7).integers(0, 1 << 31, BANDS * BAND_ROWS, np.uint32) * np.uint32(2) + np.uint32(1)


def normalize(line: str) -> str:
    """What is compared of a line: case and outer white space don't count."""
    return line.strip().lower()


def line_hash(line: str) -> int:
    return xxhash.xxh64_intdigest(line.encode("utf-8", "surrogatepass"))


def shingles(line: str) -> set[str]:
    """The runs of `SHINGLE` characters of a normalised line; all of it, if it is shorter."""
    return {line[i : i + SHINGLE] for i in range(max(1, len(line) - SHINGLE + 1))}


def _minima(pieces: list[str]) -> np.ndarray:
    """The least hash of each piece's shingles under each multiplier."""
    pieces = [p.ljust(SHINGLE, "\0") for p in pieces]
    signs = np.frombuffer("".join(pieces).encode("utf-32-le", "surrogatepass"), np.uint32)
    hashes = np.zeros(len(signs) - SHINGLE + 2, np.uint32)
    for i in range(SHINGLE):
        hashes[:-1] = hashes[:-1] * np.uint32(0x01000193) + signs[i : len(signs) - SHINGLE + 1 + i]
    hashes ^= hashes >> np.uint32(15)
    hashes *= np.uint32(0x85EBCA6B)
    hashes ^= hashes >> np.uint32(13)
    sizes = np.array([len(p) for p in pieces])
    starts = np.cumsum(sizes) - sizes
    bounds = np.stack([starts, starts + sizes - SHINGLE + 1], axis=1).ravel()
    return np.stack([np.minimum.reduceat(hashes * m, bounds)[::2] for m in MULTIPLIERS], axis=1)


def signatures(lines: list[str]) -> np.ndarray:
    """MinHash signatures of normalised lines, a row each."""
    out = np.full((len(lines), len(MULTIPLIERS)), np.iinfo(np.uint32).max, np.uint32)
    pieces: list[str] = []
    owners: list[int] = []
    held = 0
    for number, line in enumerate(lines):
        for at in range(0, max(1, len(line) - SHINGLE + 1), PIECE):
            pieces.append(line[at : at + PIECE + SHINGLE - 1])
            owners.append(number)
            held += len(pieces[-1])
            if held >= PIECE:
                np.minimum.at(out, owners, _minima(pieces))
                pieces, owners, held = [], [], 0
    if pieces:
        np.minimum.at(out, owners, _minima(pieces))
    return out


def band_keys(found: np.ndarray) -> np.ndarray:
    """One key per line and band."""
    keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[None, :], len(found), axis=0)
    for row in range(BAND_ROWS):
        keys = (keys + found[:, row::BAND_ROWS].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    return keys.view(np.int64)


def shorten(found: np.ndarray) -> np.ndarray:
    """Four bits of each value of each signature, packed."""
    bits = np.zeros((len(found), 16 * len(SHORT_COLUMNS)), np.uint64)
    # The lowest bits of a least hash are as good as random.
    bits[:, : found.shape[1]] = found & np.uint32(15)
    packed = bits.reshape(len(found), len(SHORT_COLUMNS), 16) << (np.arange(16, dtype=np.uint64) * np.uint64(4))
    return np.bitwise_or.reduce(packed, axis=2).view(np.int64)


def agreeing_values(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many values the shortened signatures of each row of `a` and `b` agree."""
    differ = (a ^ b).view(np.uint64)
    differ |= differ >> np.uint64(1)
    differ |= differ >> np.uint64(2)
    differ &= np.uint64(0x1111111111111111)
    return BANDS * BAND_ROWS - np.bitwise_count(differ).sum(axis=1, dtype=np.int64)


def _read_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per line of each document: its place, and the hash of its normalised text.

    Band keys are on the row where a task meets a line first, and missing on others.
    """
    seen: set[int] = set()
    for batch in batches:
        for at in range(0, batch.num_rows, 1024):
            part = batch.slice(at, 1024)
            split = [(t or "").split("\n") for t in part.column("text").to_pylist()]
            sizes = [len(x) for x in split]
            lines = [normalize(line) for text in split for line in text]
            full = np.array([bool(x) for x in lines])
            hashes = [line_hash(x) for x in lines]
            if len(seen) > SEEN_LINES:
                seen.clear()
            new = {h: i for i, h in enumerate(hashes) if lines[i] and h not in seen}
            seen |= new.keys()
            first = np.fromiter(new.values(), np.int64, len(new))
            found = signatures([lines[i] for i in first])
            bands = np.zeros((len(lines), BANDS + len(SHORT_COLUMNS)), np.int64)
            bands[first] = np.column_stack([band_keys(found), shorten(found)])
            described = np.zeros(len(lines), bool)
            described[first] = True
            owners = pa.array(np.repeat(np.arange(part.num_rows), sizes))
            places = np.concatenate([np.arange(n, dtype=np.int32) for n in sizes])
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id").take(owners),
                    part.column("doc").take(owners),
                    pa.array(places),
                    pa.array(np.array(hashes, np.uint64).view(np.int64), mask=~full),
                    *[pa.array(column, mask=~described) for column in bands.T],
                ],
                names=["id", "doc", "place", "line", *BAND_COLUMNS, *SHORT_COLUMNS],
            )


def _band_keys_of(batch: pa.RecordBatch) -> np.ndarray:
    """All band keys of a batch of lines, one band after another."""
    return np.concatenate([batch.column(c).to_numpy() for c in BAND_COLUMNS]).view(np.uint64)


def _ends_of_runs(packed: np.ndarray) -> np.ndarray:
    """Of each key, the entries of its least and its greatest line; one entry, if it has one line."""
    packed = np.unique(packed)
    changes = packed[1:] >> np.uint64(LINE_BITS) != packed[:-1] >> np.uint64(LINE_BITS)
    return packed[np.append(True, changes) | np.append(changes, True)] if len(packed) else packed


def _deal_keys(bits: int):
    """From lines: their band keys with a few bits of the line, packed by the first bits.

    A key of many lines comes with two of them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = np.tile(batch.column("line").to_numpy().view(np.uint64) & np.uint64((1 << LINE_BITS) - 1), BANDS)
            packed = _ends_of_runs(_band_keys_of(batch) >> np.uint64(LINE_BITS) << np.uint64(LINE_BITS) | lines)
            buckets, starts = np.unique(packed >> np.uint64(64 - bits), return_index=True)
            parts = [packed[a:b].tobytes() for a, b in zip(starts, [*starts[1:], len(packed)], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(buckets.astype(np.int32)), pa.array(parts, pa.binary())], ["bucket", "keys"])

    return run


def _mark_keys(bits: int):
    """Of one bucket: a bit for each key that different lines have."""

    def run(table: pa.Table) -> pa.Table:
        keys = _ends_of_runs(np.frombuffer(b"".join(table["keys"].to_pylist()), np.uint64)) >> np.uint64(LINE_BITS)
        shared = keys[1:][keys[1:] == keys[:-1]]
        marks = np.zeros(1 << KEY_BITS - bits, np.uint8)
        marks[(shared >> np.uint64(64 - LINE_BITS - KEY_BITS)) & np.uint64(len(marks) - 1)] = 1
        return pa.table({"bucket": table["bucket"][:1], "marks": pa.array([np.packbits(marks).tobytes()])})

    return run


def _marked_keys(marks: np.ndarray):
    """From lines: (band key, line, short signature) where the key is marked."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = _band_keys_of(batch)
            at = (keys >> np.uint64(64 - KEY_BITS)).astype(np.int64)
            found = np.flatnonzero(marks[at >> 3] >> (7 - (at & 7)) & 1)
            rows = pa.array(found % max(1, batch.num_rows))
            columns = [batch.column(c).take(rows) for c in ("line", *SHORT_COLUMNS)]
            yield pa.RecordBatch.from_arrays([pa.array(keys[found].view(np.int64)), *columns], ["band", "line", *SHORT_COLUMNS])

    return run


def shared_keys(described: DataFrame) -> DataFrame:
    """The (band, line) pairs of `described` lines whose band another line has too, and a few others."""
    count = described.count()
    bits = min(max(3, math.ceil(math.log2(max(1, count / BUCKET_LINES)))), KEY_BITS - 3)
    dealt = described.mapInArrow(_deal_keys(bits), "bucket int, keys binary")
    marks = np.zeros((1 << bits, 1 << KEY_BITS - bits - 3), np.uint8)
    for row in dealt.groupBy("bucket").applyInArrow(_mark_keys(bits), "bucket int, marks binary").toLocalIterator():
        marks[row.bucket] = np.frombuffer(row.marks, np.uint8)
    return described.mapInArrow(_marked_keys(marks.ravel()), f"band long, line long, {SHORT_SCHEMA}")


def _likely_members(table: pa.Table) -> pa.Table:
    """Of a bundle of tasks: the (group, line) rows whose short signature is close to that of another row."""
    _, task = np.unique(np.column_stack([table[c].to_numpy() for c in TASK]), axis=0, return_inverse=True)
    order = np.argsort(task.ravel(), kind="stable")
    task = task.ravel()[order]
    short = np.column_stack([table[c].to_numpy() for c in SHORT_COLUMNS])[order]
    second = table[IN_SECOND].to_numpy()[order]
    one_block = (table["block_a"].to_numpy() == table["block_b"].to_numpy())[order]
    likely = np.zeros(len(task), bool)
    # All tasks at once: each row against the next one, then the one after that, while tasks are that long.
    left, apart = np.arange(len(task)), 1
    while len(left := left[left + apart < len(task)]) and len(left := left[task[left] == task[left + apart]]):
        pairs = left[one_block[left] | (second[left] != second[left + apart])]
        pairs = pairs[agreeing_values(short[pairs], short[pairs + apart]) >= LIKELY]
        likely[pairs] = likely[pairs + apart] = True
        apart += 1
    rows = pa.array(order[likely])
    return pa.table({"alike": table["group"].take(rows), "line": table["line"].take(rows)})


def _in_bundles(tasks: DataFrame, bundles: int, compare, schema: str) -> DataFrame:
    """`compare` applied to all tasks, dealt into so many bundles that are compared together."""
    bundle = F.pmod(F.xxhash64(*TASK), F.lit(max(1, bundles))).alias("bundle")
    return tasks.groupBy(bundle).applyInArrow(compare, schema)


def linked_lines(ids: list[int], texts: list[str], in_second: list[bool], same_block: bool) -> list[tuple[int, int]]:
    """Links that join all lines of a task which are similar, directly or through others.

    Shingles that several lines hold are numbered, and lines become rows of a matrix over them;
    its products with itself, a few columns at a time, count what each two lines have in common.
    """
    numbers: dict[str, int] = {}
    held = [[numbers.setdefault(s, len(numbers)) for s in shingles(t)] for t in texts]
    sizes = np.array([len(x) for x in held])
    rows, columns = np.repeat(np.arange(len(ids)), sizes), np.concatenate(held)
    several = np.bincount(columns) > 1
    rows, columns = rows[several[columns]], (np.cumsum(several) - 1)[columns[several[columns]]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    common = np.zeros((len(ids), len(ids)), np.float32)
    for start in range(0, int(several.sum()), MATRIX_COLUMNS):
        first, last = np.searchsorted(columns, [start, start + MATRIX_COLUMNS])
        part = np.zeros((len(ids), min(MATRIX_COLUMNS, int(several.sum()) - start)), np.float32)
        part[rows[first:last], columns[first:last] - start] = 1
        common += part @ part.T
    similar = common.astype(np.float64) / (sizes[:, None] + sizes[None, :] - common) >= SIMILARITY
    left, right = np.nonzero(comparable(np.array(in_second, bool), same_block) & similar)
    reached = smallest_reachable(len(ids), left, right)
    return [(ids[i], ids[reached[i]]) for i in np.flatnonzero(reached != np.arange(len(ids)))]


def _compare(table: pa.Table) -> pa.Table:
    """The links of a bundle of tasks."""
    links: list[tuple[int, int]] = []
    tasks: dict[tuple, list[tuple]] = {}
    columns = [table[c].to_pylist() for c in (*TASK, "line", "text", IN_SECOND)]
    for group, a, b, *row in zip(*columns, strict=True):
        tasks.setdefault((group, a, b), []).append(row)
    for (_, a, b), rows in tasks.items():
        links += linked_lines(*map(list, zip(*rows, strict=True)), same_block=a == b)
    return pa.table({"src": pa.array([x for x, _ in links], pa.int64()), "dst": pa.array([y for _, y in links], pa.int64())})


def _texts_of(marked: np.ndarray):
    """From documents: the normalised text of each line whose hash falls on a mark."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {}
            for text in batch.column("text").to_pylist():
                for line in map(normalize, (text or "").split("\n")):
                    if line and marked[(number := line_hash(line)) % MARKS]:
                        found[number] = line
            ids = np.fromiter(found, np.uint64, len(found)).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(found.values(), pa.string())], names=["line", "text"])

    return run


def similar_lines(lines: DataFrame, docs: DataFrame, made: list[str]) -> DataFrame:
    """Links (src, dst) that join all similar lines, directly or through others.

    `lines` holds each different line with its band keys, at least once; `docs` holds the text.
    The tables that the links are worked out from are added to `made`.
    """
    keyed = shared_keys(lines.select("line", *BAND_COLUMNS, *SHORT_COLUMNS)).repartition("band")
    keyed = keyed.dropDuplicates(["band", "line"])
    sums = F.count(F.lit(1)).alias("n"), F.bit_xor("line").alias("members")
    groups = keyed.groupBy("band").agg(*sums).where(F.col("n") > 1)
    # Bands with the same members need one comparison.
    alike = F.xxhash64("n", "members").alias("alike")
    sharing = materialize(keyed.join(groups, "band").select(alike, "line", *SHORT_COLUMNS).distinct(), "lines", made)
    close = _in_bundles(
        block_pairs(sharing, "alike", "line", BLOCK_ROWS), math.ceil(sharing.count() / SHORT_ROWS), _likely_members, "alike long, line long"
    )
    members = materialize(close.distinct(), "lines", made)
    # Line hashes are unsigned; MARKS is a power of two, so the remainder is the same.
    marks = members.select(F.pmod("line", F.lit(MARKS)).alias("mark")).distinct().toArrow()["mark"].to_numpy()
    marked = np.zeros(MARKS, bool)
    marked[marks] = True
    texts = docs.select("text").mapInArrow(_texts_of(marked), "line long, text string").dropDuplicates(["line"])
    tasks = block_pairs(members.join(texts, "line"), "alike", "line", BLOCK_ROWS)
    return _in_bundles(tasks, math.ceil(members.count() / BUNDLE_ROWS), _compare, "src long, dst long")


def remove_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` without the lines that repeat an earlier one, plus `n_lines` and `n_removed`.

    Of equal and similar lines the first stays, by document id and place in the text. Blank
    lines always stay. A NULL text stays NULL; a text may end up empty. Repeated rows count as one
    document, and get the same text; different texts with the same id, or without one, are documents
    of their own. Those without an id come last. Columns named as an output are replaced.
    """
    doc = F.xxhash64(F.col(doc_id), F.col(text))
    read = docs.select(F.col(doc_id).alias("id"), doc.alias("doc"), F.col(text).alias("text"))
    schema = "id long, doc long, place int, line long, " + ", ".join(f"{c} long" for c in BAND_COLUMNS + SHORT_COLUMNS)
    made: list[str] = []
    described = materialize(read.mapInArrow(_read_lines, schema), "lines", made)
    every = materialize(described.select("id", "doc", "place", "line"), "lines")
    # The order of lines as one number, which Spark can aggregate without sorting.
    number = F.coalesce(F.col("id").cast("decimal(20,0)"), F.lit(NO_ID)) * F.lit(Decimal(10**10)) + F.col("place")
    rank = number.cast("decimal(30,0)") * F.lit(Decimal(TIES)) + F.pmod("doc", F.lit(TIES))
    placed = every.select("doc", "place", "line", rank.cast("decimal(38,0)").alias("rank"))
    lines = placed.where(F.col("line").isNotNull()).groupBy("line").agg(F.min("rank").alias("first"))
    lines = materialize(lines, "lines")
    described = described.where(F.col(BAND_COLUMNS[0]).isNotNull())
    # Components are written before they are returned; what they were found with can go.
    stars = component_stars(similar_lines(described, read, made)).select(F.col("src").alias("line"), F.col("dst").alias("component"))
    discard(docs.sparkSession, made)
    # Most lines are in no component; the others get the first line of theirs.
    linked = lines.join(stars, "line", "left").select("line", "first", F.coalesce("component", "line").alias("component"))
    heads = linked.groupBy("component").agg(F.min("first").alias("head"))
    stays = linked.join(heads, "component").select("line", F.col("head").alias("rank"), F.lit(True).alias("stays"))
    # A line without a match in `stays` is blank, or repeats a line of another place.
    kept = placed.join(stays, ["line", "rank"], "left")
    keep = F.col("line").isNull() | F.coalesce("stays", F.lit(False))
    flags = F.array_sort(F.collect_set(F.struct("place", keep.alias("keep")))).alias(FLAGS)
    flags = kept.groupBy(F.col("doc").alias(DOC)).agg(flags)
    whole = F.split(F.col(text), "\n", -1)
    left = F.array_join(F.zip_with(whole, F.col(FLAGS), lambda line, flag: F.when(flag.keep, line)), "\n")
    removed = F.size(F.filter(FLAGS, lambda flag: ~flag.keep))
    others = [c for c in docs.columns if c.lower() not in ("n_lines", "n_removed")]
    return (
        docs.select(*others, doc.alias(DOC))
        .join(flags, DOC)
        .select(
            *[F.when(F.col(text).isNotNull(), left).alias(c) if c == text else c for c in others],
            F.size(FLAGS).cast("long").alias("n_lines"),
            removed.cast("long").alias("n_removed"),
        )
    )
