"""Scoring text with a back-off language model, as a weighted automaton.

The model's states are the n-grams seen in training, up to one word less than its order. From
a state, an arc leads to each word that followed it; the state's failure arc leads to the same
state without its first word, and carries the weight of words that never followed. A text is
read once from left to right: each token takes the arc of the current state, or failure arcs
down to a state that knows the token, and adds its log-probability.

The weights come from interpolated Witten-Bell smoothing. A state that was seen c times, with
s different words after it, fails with weight s / (s + c). The probabilities of all words after a
state sum to one, with one share for unknown words.

The automaton of a large corpus fits no single machine. Documents are cut into blocks, and each
block gets the part of the automaton that its own texts can visit. First the blocks exchange their
words for numbers, small ones for frequent words. Then they ask for their longer n-grams as numbers.
N-grams are dealt to buckets by the state that they continue, so one bucket knows all that followed
a state: it answers each block with the count of every n-gram and the different words after its
state. What is exchanged grows with the corpus, and every n-gram is sent once per block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize

ORDER = 3
# A block ends at either size, a bucket holds the n-grams of about so many tokens.
BLOCK_DOCUMENTS = 4096
BLOCK_CHARACTERS = 1 << 24
BUCKET_TOKENS = 1 << 20
SCORED_TOKENS = 1 << 18
# The added count of every word, and of the unknown one, in single-word probabilities.
ADDED = 0.5
END = np.uint64(xxhash.xxh64_intdigest(b"\n"))  # no word is a line break
MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(32))


def token_hashes(text: str | None) -> np.ndarray:
    """A hash per token: the words between ASCII white space, A-Z in lower case, and one end."""
    words = (text or "").encode().lower().split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    return np.append(hashes, END)


def extend(states: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The hashes of n-grams made of a state and a next word."""
    mixed = (states * MIX[0] + words) * MIX[1]
    return mixed ^ (mixed >> MIX[2])


def ngram_keys(texts: list[str | None], order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """(per length, the key of the n-gram that ends at each token; the number of tokens of each text).

    N-grams do not reach over the start of a text; there, a token repeats its shorter key.
    """
    parts = [token_hashes(t) for t in texts]
    sizes = np.array([len(p) for p in parts], np.int64)
    words = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    place = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    keys = [words]
    for length in range(2, order + 1):
        longer = keys[-1].copy()
        at = np.flatnonzero(place >= length - 1)
        longer[at] = extend(keys[-1][at - 1], words[at])
        keys.append(longer)
    return keys, sizes


def _pack(values: np.ndarray) -> bytes:
    """Non-negative integers, compressed: their lowest bytes, then the next, as many as the largest needs."""
    if not len(values):
        return b""
    width = max(1, (int(values.max()).bit_length() + 7) // 8)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
    return width.to_bytes(1, "little") + len(values).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpack(packed: bytes) -> np.ndarray:
    if not packed:
        return np.zeros(0, np.uint64)
    width, n = packed[0], int.from_bytes(packed[1:9], "little")
    values = np.zeros((n, 8), np.uint8)
    values[:, :width] = np.frombuffer(pa.decompress(packed[9:], width * n, "zstd"), np.uint8).reshape(width, n).T
    return values.view("<u8").ravel()


def _unpack_all(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *[_unpack(x) for x in column.to_pylist()]])


def _runs(values: np.ndarray) -> dict[int, slice]:
    """Where each value stands in a sorted array."""
    present, starts = np.unique(values, return_index=True)
    return {v: slice(*ends) for v, ends in zip(present.tolist(), zip(starts, [*starts, len(values)][1:], strict=True), strict=True)}


def _place(sizes: np.ndarray) -> np.ndarray:
    """The place of each token in its text."""
    return np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _read_blocks(documents: int, characters: int):
    """From documents (id, text, learned): blocks of them, with their different words and each token's word.

    Words are hashes in ascending order. Tokens count them from the most frequent one, and
    `places` says where each of these is among the hashes.
    """

    def block(number: int, rows: list[tuple]) -> pa.RecordBatch:
        ids, texts, learned = zip(*rows, strict=True)
        keys, sizes = ngram_keys(list(texts), 1)
        words, inverse, counts = np.unique(keys[0], return_inverse=True, return_counts=True)
        places = np.argsort(-counts, kind="stable")
        rank = np.empty(len(words), np.int64)
        rank[places] = np.arange(len(words))
        packed = [_pack(sizes), _pack(rank[inverse]), _pack(places), _pack(np.diff(words, prepend=np.uint64(0)))]
        columns = [pa.array([number]), pa.array([ids], pa.list_(pa.int64())), pa.array([learned], pa.list_(pa.bool_()))]
        columns += [pa.array([len(inverse)]), *[pa.array([x], pa.binary()) for x in packed]]
        return pa.RecordBatch.from_arrays(columns, ["block", "ids", "learned", "n_tokens", "sizes", "tokens", "places", "words"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size = TaskContext.get().partitionId() << 32, [], 0
        for batch in batches:
            for row in zip(*[batch.column(c).to_pylist() for c in ("id", "text", "learned")], strict=True):
                held.append(row)
                size += len(row[1] or "")
                if len(held) >= documents or size >= characters:
                    yield block(number, held)
                    number, held, size = number + 1, [], 0
        if held:
            yield block(number, held)

    return run


def _trained(learned: list[bool], sizes: np.ndarray) -> np.ndarray:
    return np.repeat(np.array(learned, bool), sizes)


def _ask_words(buckets: int):
    """From blocks: their words, with their training counts, to buckets that are ranges of hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words = np.cumsum(_unpack(row["words"]), dtype=np.uint64)
                places, tokens = _unpack(row["places"]).astype(np.int64), _unpack(row["tokens"]).astype(np.int64)
                trained = _trained(row["learned"], _unpack(row["sizes"]).astype(np.int64))
                counts = np.bincount(places[tokens], trained, len(words)).astype(np.uint64)
                parts = _runs((words >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32))
                columns = [
                    pa.array(list(parts), pa.int32()),
                    pa.array([row["block"]] * len(parts), pa.int64()),
                    pa.array([_pack(np.diff(words[p], prepend=np.uint64(0))) for p in parts.values()], pa.binary()),
                    pa.array([_pack(counts[p]) for p in parts.values()], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["bucket", "block", "keys", "counts"])

    return run


def _number_words(buckets: int):
    """Of one bucket: the number and the summed count of each word, returned to each block in the order of its words."""

    def run(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(_unpack(x), dtype=np.uint64) for x in table["keys"].to_pylist()]
        distinct, inverse = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(inverse, _unpack_all(table["counts"]), len(distinct)).astype(np.uint64)
        bucket = table["bucket"][0].as_py()
        numbers = np.empty(len(distinct), np.uint64)
        numbers[np.argsort(-totals.astype(np.int64), kind="stable")] = np.arange(len(distinct), dtype=np.uint64) * np.uint64(buckets) + np.uint64(bucket)
        alone = np.bincount(inverse, minlength=len(distinct)) == 1
        parts = np.split(inverse, np.cumsum([len(k) for k in keys])[:-1])
        first = np.arange(len(parts)) == 0
        return pa.table(
            {
                "bucket": table["bucket"],
                "block": table["block"],
                "numbers": pa.array([_pack(numbers[p]) for p in parts], pa.binary()),
                "counts": pa.array([_pack(totals[p]) for p in parts], pa.binary()),
                # Whether no other block has the word.
                "alone": pa.array([_pack(alone[p]) for p in parts], pa.binary()),
                # The bucket's share of the corpus, on one of its rows.
                "trained": pa.array(np.where(first, int(totals.sum()), 0), pa.int64()),
                "vocabulary": pa.array(np.where(first, int((totals > 0).sum()), 0), pa.int64()),
            }
        )

    return run


class Block:
    """A block's texts as n-grams: for each length, the place of the n-gram that ends at each token.

    Places run on from one length to the next. N-grams of a length stand in the order of
    their words' numbers, so that neighbours are alike. `counts` are those of the block's own
    training texts. An n-gram is `alone` if it holds a word that no other block has; what follows
    it is then known without asking.
    """

    def __init__(self, rows: pa.Table, order: int):
        docs = rows.filter(rows["ids"].is_valid()).to_pylist()[0]
        answers = rows.filter(rows["ids"].is_null()).sort_by("bucket")
        self.ids, self.learned = docs["ids"], docs["learned"]
        self.sizes = _unpack(docs["sizes"]).astype(np.int64)
        numbers = _unpack_all(answers["numbers"])
        by_number = np.argsort(numbers)
        rank = np.empty(len(numbers), np.int32)
        rank[by_number] = np.arange(len(numbers), dtype=np.int32)
        self.numbers = numbers[by_number]
        self.word_counts = _unpack_all(answers["counts"])[by_number]
        words = rank[_unpack(docs["places"]).astype(np.int64)][_unpack(docs["tokens"]).astype(np.int64)]
        trained, place = _trained(self.learned, self.sizes), _place(self.sizes)
        self.keys, self.states, self.nexts, self.starts = [words], [], [], [0, len(numbers)]
        self.counts = np.bincount(words, trained, len(numbers)).astype(np.uint32)
        self.alone = _unpack_all(answers["alone"])[by_number] > 0
        for length in range(2, order + 1):
            at = np.flatnonzero(place >= length - 1)
            pairs = self.keys[-1][at - 1].astype(np.int64) * len(numbers) + words[at]
            pairs, inverse = np.unique(pairs, return_inverse=True)
            longer = self.keys[-1].copy()
            longer[at] = self.starts[-1] + inverse
            self.keys.append(longer)
            self.states.append((pairs // len(numbers)).astype(np.int32))
            self.nexts.append((pairs % len(numbers)).astype(np.int32))
            self.starts.append(self.starts[-1] + len(pairs))
            self.counts = np.append(self.counts, np.bincount(inverse, trained[at], len(pairs)).astype(np.uint32))
            self.alone = np.append(self.alone, self.alone[self.states[-1]] | self.alone[self.nexts[-1]])

    def dealt(self, buckets: int) -> Iterator[tuple[int, int, np.ndarray]]:
        """(length, bucket, places among the n-grams of that length) of all longer n-grams to ask for."""
        hashes = self.numbers
        for length, (states, nexts) in enumerate(zip(self.states, self.nexts, strict=True), 2):
            hashes = hashes[states - self.starts[length - 2]]
            asked = np.flatnonzero(~self.alone[states])
            bucket = (extend(hashes[asked], np.uint64(length)) >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
            bucket = bucket.astype(np.uint16 if buckets <= 1 << 16 else np.uint32)
            order = np.argsort(bucket, kind="stable")
            for b, part in _runs(bucket[order]).items():
                yield length, b, asked[order[part]]
            hashes = extend(hashes, self.numbers[nexts])

    def words(self, length: int, places: np.ndarray) -> list[np.ndarray]:
        """The numbers of the words of some n-grams of a length, by position."""
        last = []
        for n in range(length, 1, -1):
            last.insert(0, self.numbers[self.nexts[n - 2][places]])
            places = self.states[n - 2][places] - self.starts[n - 2]
        return [self.numbers[places], *last]


def _ask_ngrams(order: int, buckets: int):
    """Of one block: its longer n-grams with their training counts, to the buckets of their states."""

    def run(rows: pa.Table) -> pa.Table:
        block = Block(rows, order)
        out = []
        for length, bucket, part in block.dealt(buckets):
            first, *others = block.words(length, part)
            counts = block.counts[block.starts[length - 1] + part]
            # The first words ascend.
            out.append((length * buckets + bucket, _pack(np.diff(first, prepend=np.uint64(0))), [_pack(w) for w in others], _pack(counts)))
        types = [pa.int64(), pa.binary(), pa.list_(pa.binary()), pa.binary()]
        columns = [pa.array([r[i] for r in out], t) for i, t in enumerate(types)]
        return pa.table([pa.array([rows["block"][0].as_py()] * len(out), pa.int64()), *columns], ["block", "bucket", "first", "others", "counts"])

    return run


def _answer(table: pa.Table) -> pa.Table:
    """Of one bucket: for each n-gram its summed count and how many different words followed its state, for each block in its order."""
    states = np.concatenate([np.cumsum(_unpack(x), dtype=np.uint64) for x in table["first"].to_pylist()])
    others = table["others"].to_pylist()
    for i in range(len(others[0])):
        words = np.concatenate([_unpack(x[i]) for x in others])
        states, before = extend(states, words), states
    distinct, first, inverse = np.unique(states, return_index=True, return_inverse=True)
    counts = [_unpack(x) for x in table["counts"].to_pylist()]
    totals = np.bincount(inverse, np.concatenate(counts), len(distinct)).astype(np.uint64)
    known, state = np.unique(before[first], return_inverse=True)
    followers = np.bincount(state, totals > 0, len(known)).astype(np.uint64)[state]
    parts = np.split(inverse, np.cumsum([len(c) for c in counts])[:-1])
    return pa.table(
        {
            "block": table["block"],
            "bucket": table["bucket"],
            "totals": pa.array([_pack(totals[p]) for p in parts], pa.binary()),
            "followers": pa.array([_pack(followers[p]) for p in parts], pa.binary()),
        }
    )


class Automaton:
    """The part of the model that a block of texts can visit: n-gram keys, their counts and numbers of different followers."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, followers: np.ndarray, tokens: int, vocabulary: int):
        self.keys, self.counts, self.followers = keys, counts, followers
        self.tokens, self.vocabulary = tokens, vocabulary

    def count(self, keys: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.keys, keys)].astype(np.float64)

    def count_followers(self, keys: np.ndarray) -> np.ndarray:
        return self.followers[np.searchsorted(self.keys, keys)].astype(np.float64)

    def word_probability(self, seen: np.ndarray) -> np.ndarray:
        return (seen + ADDED) / (self.tokens + ADDED * (self.vocabulary + 1))

    def traverse(self, keys: list[np.ndarray], sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(known, single-word log10 probability, log10 probability) of each token, for all texts at once.

        The state before a token is the n-gram that ends at the token before it. Its arc gives
        the share of the token among what followed the state, its failure arc the weight of the
        shorter state's answer. States grow by a word per round, so the texts advance together.
        """
        place = np.arange(len(keys[0])) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        counts = self.count(keys[0])
        known, word = counts > 0, self.word_probability(counts)
        probability = word.copy()
        for length in range(1, len(keys)):
            at = np.flatnonzero(place >= length)
            state = counts[at - 1]
            at, state = at[state > 0], state[state > 0]
            longer = self.count(keys[length])
            followers = self.count_followers(keys[length - 1][at - 1])
            failure = followers / (followers + state)
            probability[at] = (1 - failure) * longer[at] / state + failure * probability[at]
            counts = longer
        return known, np.log10(word), np.log10(probability)


def _score(order: int, buckets: int, tokens: int, vocabulary: int):
    def run(rows: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(rows, order)
        counts = block.counts.astype(np.uint64)
        counts[: len(block.word_counts)] = block.word_counts
        followers = np.zeros(len(counts), np.uint64)
        for states, start, end in zip(block.states, block.starts[1:-1], block.starts[2:], strict=True):
            followers += np.bincount(states, block.counts[start:end] > 0, len(counts)).astype(np.uint64)
        found = {b: (t, f) for b, t, f in zip(*[answers[c].to_pylist() for c in ("bucket", "totals", "followers")], strict=True)}
        for length, bucket, part in block.dealt(buckets):
            totals, after = found.pop(length * buckets + bucket)
            counts[block.starts[length - 1] + part] = _unpack(totals)
            followers[block.states[length - 2][part]] = _unpack(after)
        model = Automaton(np.arange(len(counts), dtype=np.int32), counts, followers, tokens, vocabulary)
        sums, ends = [], np.cumsum(block.sizes)
        # Some texts at a time, which keeps the numbers per token few.
        for part in np.split(np.arange(len(ends)), np.flatnonzero(np.diff(ends // SCORED_TOKENS)) + 1):
            sizes = block.sizes[part]
            tokens_of = slice(ends[part[0]] - sizes[0], ends[part[-1]])
            known, word, text = model.traverse([k[tokens_of] for k in block.keys], sizes)
            starts = np.cumsum(sizes) - sizes
            sums.append([np.add.reduceat(x, starts) for x in (known.astype(np.int64), word, text)])
        columns = [pa.array(block.ids, pa.int64()), pa.array(block.learned, pa.bool_()), pa.array(block.sizes)]
        columns += [pa.array(np.concatenate(x)) for x in zip(*sums, strict=True)]
        return pa.table(columns, names=["id", "learned", "n_tokens", "n_known", "base_score", "score"])

    return run


def score_texts(
    docs: DataFrame, learn_from: Column, doc_id: str = "doc_id", text: str = "text", order: int = ORDER
) -> DataFrame:
    """Each document's log10 probability under a model of the documents where `learn_from` is true.

    Returns the id, `learned`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`,
    `base_score` (by single words) and `score`. A NULL text is empty and has one token, its end.
    Documents without an id are scored too.
    """
    rows = docs.select(
        F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"), F.coalesce(learn_from, F.lit(False)).alias("learned")
    )
    blocks = rows.mapInArrow(
        _read_blocks(BLOCK_DOCUMENTS, BLOCK_CHARACTERS),
        "block long, ids array<long>, learned array<boolean>, n_tokens long, sizes binary, tokens binary, places binary, words binary",
    )
    # Written once, as a block's number depends on the task that reads it.
    blocks = materialize(blocks, "blocks")
    buckets = math.ceil((blocks.agg(F.sum("n_tokens")).first()[0] or 1) / BUCKET_TOKENS)
    asked = blocks.select("block", "learned", "sizes", "tokens", "places", "words").mapInArrow(
        _ask_words(buckets), "bucket int, block long, keys binary, counts binary"
    )
    numbered = asked.groupBy("bucket").applyInArrow(
        _number_words(buckets), "bucket int, block long, numbers binary, counts binary, alone binary, trained long, vocabulary long"
    )
    numbered = materialize(numbered, "words")
    corpus = numbered.agg(F.sum("trained").alias("tokens"), F.sum("vocabulary").alias("vocabulary")).first()
    tokens, vocabulary = corpus.tokens or 0, corpus.vocabulary or 0
    # Both steps below group the same rows by block, so Spark exchanges them once.
    known = blocks.drop("n_tokens", "words").unionByName(numbered.drop("trained", "vocabulary"), allowMissingColumns=True)
    answers = (
        known.groupBy("block")
        .applyInArrow(_ask_ngrams(order, buckets), "block long, bucket long, first binary, others array<binary>, counts binary")
        .groupBy("bucket")
        .applyInArrow(_answer, "block long, bucket long, totals binary, followers binary")
    )
    scored = (
        known.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInArrow(
            _score(order, buckets, tokens, vocabulary),
            "id long, learned boolean, n_tokens long, n_known long, base_score double, score double",
        )
    )
    return scored.select(
        F.col("id").alias(doc_id), "learned", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
