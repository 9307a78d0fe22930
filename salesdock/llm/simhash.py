"""SimHash near-duplicates, found through Golay-code fuzzy hashing.

A document's fingerprint has 64 bits. Each bit is the majority vote of that bit over the
hashes of the document's word shingles, so documents that differ in a few words differ in
a few bits.

To find all fingerprints within two bits of each other without comparing all pairs, the 64
bits are cut into three segments of at most 23 bits. The binary Golay code is perfect: each
23-bit word lies within three bits of exactly one codeword, whose 12 data bits serve as
the word's index. Two differing bits leave some pair of segments with at most one differing
bit between them (leave out the segment with the most). So each fingerprint is stored, for
each of the three pairs of segments, under the codeword indices of that pair, and looked up
under the indices of the pair and of all its one-bit neighbours, which are only a few
different ones because neighbours mostly decode alike. Every link is found this way; the
candidates are then checked by their true bit distance.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.components import component_stars
from ..session import materialize
from .arrow import append_columns

HASH_SEED = 42
# Hashes whose bits are counted at once, which bounds the memory a long text takes.
COUNT_CHUNK = 1 << 16

# The generator polynomial of the binary Golay code: x^11+x^10+x^6+x^5+x^4+x^2+1.
GENERATOR = 0b110001110101
CODE_BITS, CHECK_BITS = 23, 11
# (lowest bit, bits) of each fingerprint segment, and the pairs of segments that make a key.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
PAIRS = ((0, 1), (0, 2), (1, 2))
MAX_DISTANCE = 2


def shingle_hashes(text: str | None, words: int) -> np.ndarray:
    """XXH64 of every run of `words` words; of all words together where there are fewer.

    Words are what ASCII white space separates, with A-Z in lower case.
    """
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return np.zeros(0, np.uint64)
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(words, len(tokens)) - 1
    digest = xxhash.xxh64_intdigest
    bounds = zip(starts[: len(tokens) - span].tolist(), ends[span:].tolist(), strict=True)
    return np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in bounds), np.uint64, len(tokens) - span)


def fingerprint(text: str | None, words: int) -> int:
    """The 64-bit SimHash of a text as an unsigned number; 0 for a text without words."""
    hashes = shingle_hashes(text, words)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), COUNT_CHUNK):
        octets = hashes[at : at + COUNT_CHUNK].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, text: str = "text", words: int = 3, output: str = "simhash") -> DataFrame:
    """`docs` with the SimHash of each whole text, as a signed 64-bit number."""

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        values = [fingerprint(x.as_py(), words) for x in batch.column(text)]
        return [pa.array(np.array(values, np.uint64).view(np.int64))]

    return append_columns(docs, T.StructType([T.StructField(output, T.LongType())]), compute)


def _syndrome(word: int) -> int:
    for bit in range(CODE_BITS - 1, CHECK_BITS - 1, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - CHECK_BITS)
    return word


@lru_cache(maxsize=1)
def _decoder() -> tuple[np.ndarray, np.ndarray]:
    """The syndrome of each single bit, and the error pattern (three bits at most) of each syndrome."""
    single = np.array([_syndrome(1 << i) for i in range(CODE_BITS)], np.int64)
    errors = np.zeros(1 << CHECK_BITS, np.int64)
    for i in range(CODE_BITS):
        for j in range(i, CODE_BITS):
            for k in range(j, CODE_BITS):
                bits = {i, j, k} if i < j < k or i == j == k else {i, k} if i == j else set()
                if bits:
                    errors[int(np.bitwise_xor.reduce(single[list(bits)]))] = sum(1 << b for b in bits)
    return single, errors


def codeword_indices(segment: np.ndarray, bits: int) -> np.ndarray:
    """For each word of `bits` bits: the index of its codeword, then those of its one-bit neighbours."""
    single, errors = _decoder()
    syndrome = np.zeros_like(segment)
    for i in range(bits):
        syndrome ^= np.where(segment >> i & 1, single[i], 0)
    found = [(segment ^ errors[syndrome]) >> CHECK_BITS]
    for i in range(bits):
        found.append((segment ^ (1 << i) ^ errors[syndrome ^ single[i]]) >> CHECK_BITS)
    return np.stack(found, axis=1)


def lookup_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """(the key each fingerprint is stored under per pair of segments, the keys it is looked up under)."""
    words = fingerprints.view(np.uint64)
    indices = [
        codeword_indices((words >> np.uint64(low) & np.uint64((1 << bits) - 1)).astype(np.int64), bits)
        for low, bits in SEGMENTS
    ]
    stored, probes = [], []
    for number, (a, b) in enumerate(PAIRS):
        left, right = indices[a], indices[b]
        base = number << 24
        stored.append(base | left[:, 0] << 12 | right[:, 0])
        probes += [base | left << 12 | right[:, :1], base | left[:, :1] << 12 | right]
    return np.stack(stored, axis=1), [np.unique(row) for row in np.concatenate(probes, axis=1)]


def _add_keys(prints: DataFrame, column: str) -> DataFrame:
    keys = T.ArrayType(T.IntegerType())

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        stored, probes = lookup_keys(batch.column(column).to_numpy(zero_copy_only=False))
        return [
            pa.array([x.astype(np.int32) for x in stored], pa.list_(pa.int32())),
            pa.array([x.astype(np.int32) for x in probes], pa.list_(pa.int32())),
        ]

    return append_columns(prints, T.StructType([T.StructField("stored", keys), T.StructField("probes", keys)]), compute)


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Pairs (src, dst) of ids whose fingerprints differ in one or two bits.

    `prints` holds each different `simhash` once, with its `first_id`. A pair may be
    returned more than once.
    """
    keyed = materialize(_add_keys(prints, "simhash"), "simhash-keys")
    stored = keyed.select(F.col("first_id").alias("src"), F.col("simhash").alias("x"), F.explode("stored").alias("key"))
    probes = keyed.select(F.col("first_id").alias("dst"), F.col("simhash").alias("y"), F.explode("probes").alias("key"))
    distance = F.bit_count(F.col("x").bitwiseXOR(F.col("y")))
    linked = stored.join(probes, "key").where((F.col("x") < F.col("y")) & (distance <= MAX_DISTANCE))
    return linked.select("src", "dst")


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 3) -> DataFrame:
    """One row per document: its id, its `simhash` and the `component_id` of its near-duplicates.

    Fingerprints link when they differ in `MAX_DISTANCE` bits or fewer; a component is all
    documents reachable over links, named by its smallest id. A NULL or blank text has
    fingerprint 0 and links like any other; a document without an id gets the component of
    its fingerprint. Copies share one fingerprint, so only different ones are compared.
    """
    # A name of its own, so that no column of the input can clash with it.
    prints = add_fingerprints(docs.select(F.col(doc_id).alias("id"), text), text, words, "simhash").select("id", "simhash")
    prints = materialize(prints, "simhash")
    first = materialize(prints.groupBy("simhash").agg(F.min("id").alias("first_id")), "simhash")
    links = fingerprint_links(first.where(F.col("first_id").isNotNull()))
    stars = component_stars(links)
    reached = first.join(stars.select(F.col("src").alias("first_id"), F.col("dst").alias("component_id")), "first_id", "left")
    components = reached.select("simhash", F.coalesce("component_id", "first_id").alias("component_id"))
    return prints.join(components, "simhash").select(F.col("id").alias(doc_id), "simhash", "component_id")
