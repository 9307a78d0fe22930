"""Byte-pair encoding of whole texts by prefix-sharing trie traversal, and decoding.

In a byte-pair encoding, a prefix of a word has one possible last token: the token that ends
the prefix and would stay apart from the last token of what comes before it. So the last
tokens of all prefixes, taken from left to right, hold the encoding of a word.

The distinct words of a batch form a trie. Visiting them in sorted order is a depth-first
traversal of it: the path to the current word keeps a last token per byte, and the next word
takes over those of the prefix it shares, so a shared prefix is encoded once.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .arrow import append_columns

# Runs of other characters with at most one space before them, and white space: words never
# cross the bounds of these chunks. White space as Unicode defines it.
SPACE = r"\t-\r \x85\xa0  -     　"
CHUNK = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
# The words of a byte-level encoding: contractions, letters, digits, other signs, white space.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
NEVER = 1 << 60
# Characters of text encoded together, and encoded pieces of text kept for later texts: what
# bounds the memory of a task.
BATCH_CHARS = 2_000_000
KEPT_PIECES = 700_000


def _byte_of_sign() -> dict[str, int]:
    """The byte that each sign of the vocabulary file stands for.

    Printable Latin-1 bytes stand for themselves, the others are numbered from 256 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Tokens, merges and special tokens of a byte-level tokenizer definition (JSON text)."""

    def __init__(self, definition: str):
        read = json.loads(definition)
        signs = _byte_of_sign()
        ids = read["model"]["vocab"]
        special = {t["content"]: t["id"] for t in read["added_tokens"]}
        self.special = special
        spelled = {i: bytes(signs[c] for c in t) for t, i in ids.items() if t not in special}
        spelled |= {i: t.encode() for t, i in special.items()}
        self._spelled = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.rank: dict[tuple[int, int], int] = {}
        parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(read["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair = ids[left], ids[right]
            self.rank[pair] = rank
            parts.setdefault(ids[left + right], (*pair, rank))
        self._parts = parts
        # A trie of the tokens read backwards, as one table: state and byte give the next state.
        self._back: dict[int, int] = {}
        self._token = [-1]
        for token in ids.values():
            if token in special.values():
                continue
            state = 0
            for byte in reversed(spelled[token]):
                state = self._back.setdefault(state << 8 | byte, len(self._token))
                if state == len(self._token):
                    self._token.append(-1)
            self._token[state] = token
        self._apart: dict[int, bool] = {}
        # The ids of pieces met so far, packed; both are emptied when full, which changes no result.
        self._ids_of: dict[str, bytes] = {}
        self._decimal = [str(i).encode() for i in range(len(self._spelled))]

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens at one end of `token` while it is built up, each with the rank of its next merge."""
        edge = [(token, NEVER)]
        while token in self._parts:
            rank = self._parts[token][2]
            token = self._parts[token][side]
            edge.append((token, rank))
        return edge[::-1]

    def stay_apart(self, left: int, right: int) -> bool:
        """True when the bytes of two tokens, side by side, are encoded as these two tokens.

        Both sides are built up in order of their merges; a merge across the border that comes
        first (from the left, where ranks are equal) would join them.
        """
        known = self._apart.get(left << 32 | right)
        if known is None:
            lefts, rights = self._edge(left, 1), self._edge(right, 0)
            i = j = 0
            while True:
                (a, next_a), (b, next_b) = lefts[i], rights[j]
                across = self.rank.get((a, b), NEVER)
                if across < next_a and across <= next_b:
                    known = across == NEVER
                    break
                if next_a == next_b == NEVER:
                    known = True
                    break
                if next_a <= next_b:
                    i += 1
                else:
                    j += 1
            self._apart[left << 32 | right] = known
        return known

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """The token ids of each distinct word, packed as 32-bit numbers."""
        back, token_at, apart, stay_apart, spelled = self._back, self._token, self._apart, self.stay_apart, self._spelled
        last = [-1]
        before = b""
        out = {}
        for text in sorted(words):
            word = text.encode()
            shared = 0
            for a, b in zip(before, word, strict=False):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :]
            for end in range(shared, len(word)):
                state, at = 0, end
                while True:
                    state = back[state << 8 | word[at]]
                    token = token_at[state]
                    if token >= 0:
                        if at == 0:
                            break
                        known = apart.get(last[at] << 32 | token)
                        if known or known is None and stay_apart(last[at], token):
                            break
                    at -= 1
                last.append(token)
            at = len(word)
            ids = array("i")
            while at:
                token = last[at]
                ids.append(token)
                at -= len(spelled[token])
            ids.reverse()
            out[text] = ids.tobytes()
            before = word
        return out

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text; its special tokens count as such."""
        split = [self.special_pattern.split(t) if self.special_pattern else [t] for t in texts]
        chunks = [[c for p in parts for c in ([p] if p in self.special else CHUNK.findall(p))] for parts in split]
        if len(self._ids_of) > KEPT_PIECES:
            self._ids_of.clear()
        if len(self._apart) > KEPT_PIECES:
            self._apart.clear()
        ids_of = self._ids_of
        distinct = set().union(*chunks) - ids_of.keys() - self.special.keys()
        # Most chunks are one word: letters, perhaps after a space.
        several = {c: WORD.findall(c) for c in distinct if not (c.isalpha() or c[0] == " " and c[1:].isalpha())}
        distinct -= several.keys()
        ids_of |= self.encode_words(distinct.union(*several.values()) - ids_of.keys())
        ids_of |= {c: b"".join([ids_of[w] for w in words]) for c, words in several.items()}
        ids_of |= {t: array("i", [i]).tobytes() for t, i in self.special.items()}
        return [np.frombuffer(b"".join(map(ids_of.__getitem__, text)), np.int32) for text in chunks]

    def encode_in_parts(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """The token ids of each text, in order; texts are read a bounded number of characters at a time."""
        part: list[str] = []
        chars = 0
        for text in texts:
            part.append(text or "")
            chars += len(part[-1])
            if chars >= BATCH_CHARS:
                yield from self.encode(part)
                part, chars = [], 0
        yield from self.encode(part)

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self._spelled.__getitem__, ids)).decode(errors="replace")

    def digest(self, ids: np.ndarray) -> tuple[int, str, str]:
        """The number of ids, and the SHA-256 digests of their decimal list and of the text decoded from them."""
        numbers = ids.tolist()
        decimals = b",".join(map(self._decimal.__getitem__, numbers))
        return len(numbers), sha256(decimals).hexdigest(), sha256(self.decode(numbers).encode()).hexdigest()


@lru_cache(maxsize=2)
def vocabulary(definition: str) -> Vocabulary:
    """The parsed definition, kept for the next batches of a Python worker."""
    return Vocabulary(definition)


def read_definition(path: str) -> str:
    """The tokenizer definition file at `path`, read where the job starts and sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, definition: str, text: str = "text", output: str = "token_ids") -> DataFrame:
    """`docs` with the token ids of each whole text; a NULL text counts as empty and has none."""

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        ids = list(vocabulary(definition).encode_in_parts(x.as_py() for x in batch.column(text)))
        offsets = np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int32)
        return [pa.ListArray.from_arrays(offsets, np.concatenate(ids or [np.zeros(0, np.int32)]))]

    return append_columns(docs, T.StructType([T.StructField(output, T.ArrayType(T.IntegerType()))]), compute)


def decode(docs: DataFrame, definition: str, ids: str = "token_ids", output: str = "decoded") -> DataFrame:
    """`docs` with the text that each list of token ids stands for; NULL for a NULL list."""

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        known, lists = vocabulary(definition), batch.column(ids)
        # Numbers are taken from the column's buffers, one text at a time, as lists of Arrow values are slow.
        bounds, numbers = lists.offsets.to_numpy(), lists.values.to_numpy(zero_copy_only=False)
        texts = (known.decode(numbers[a:b].tolist()) for a, b in zip(bounds, bounds[1:], strict=False))
        return [pa.array([t if there else None for t, there in zip(texts, lists.is_valid().to_pylist(), strict=True)], pa.string())]

    return append_columns(docs, T.StructType([T.StructField(output, T.StringType())]), compute)


def digests(docs: DataFrame, definition: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: tokens, and SHA-256 digests of its ids (in decimal, comma-joined) and of its decoded text.

    Texts are encoded, decoded and digested in one step, so no list of ids leaves its task.
    """

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        known = vocabulary(definition)
        found = [known.digest(ids) for ids in known.encode_in_parts(x.as_py() for x in batch.column(text))]
        return [pa.array([row[i] for row in found], kind) for i, kind in enumerate((pa.int64(), pa.string(), pa.string()))]

    made = T.StructType([T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()), T.StructField("decoded_sha256", T.StringType())])
    return append_columns(docs.select(doc_id, text), made, compute).drop(text)
