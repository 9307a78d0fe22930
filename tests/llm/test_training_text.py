"""Text rearranged for infilling, packed into sequences, and conversations repaired, against brute force."""

import bisect
import hashlib
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salesdock.llm import infill, packing, queries, turns


def rearranged(doc_id, text, rate=100, suffix_first=50):
    text = text or ""
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return len(lines), "plain", None, None, text
    if h[3] % 100 < suffix_first:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def odd_rows():
    draw = random.Random(5)
    signs = ["a", "b ", "\n", "\n", "é", "漢", "😀", "<", "P>", "<M>", "\r"]
    texts = ["".join(draw.choices(signs, k=draw.randrange(15))) for _ in range(200)] + [None, "", "\n", "line\n" * 9000 + "end"]
    return [(None if i % 17 == 0 else i, t) for i, t in enumerate(texts)]


def test_rearranging_and_restoring(spark):
    rows = [(*row, "kept") for row in odd_rows()]
    docs = spark.createDataFrame(rows * 2, "doc_id long, text string, form string").repartition(3)
    found = infill.restore(infill.rearrange(docs)).collect()
    assert len(found) == 2 * len(rows)
    for r in found:
        assert (r.n_lines, r.form, r.prefix_chars, r.middle_chars, r.rearranged) == rearranged(r.doc_id, r.text)
        assert r.restored == (r.text or "")
    assert infill.restore(infill.rearrange(docs.limit(0))).count() == 0


@pytest.mark.parametrize("piece", [1, 7, 100])
def test_bytes_moved_in_several_pieces(monkeypatch, piece):
    monkeypatch.setattr(infill, "PIECE", piece)
    rows = odd_rows()[:203]
    ids, texts = zip(*rows)
    made = infill.rearrange_batch(pa.array(texts), infill.draws(ids, 7), 40, 30)
    assert list(zip(*[c.to_pylist() for c in made])) == [rearranged(*row, 40, 30) for row in rows]
    assert infill.restore_batch(made[4], made[1]).to_pylist() == [t or "" for t in texts]


def test_infilling_of_documents(spark, small):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    rows = queries.infill_digests(spark, small).collect()
    assert len(rows) == len(texts)
    for r in rows:
        *numbers, text = rearranged(r.doc_id, texts[r.doc_id])
        assert [r.n, r.form, r.prefix_chars, r.middle_chars] == numbers
        assert r.output_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()


def check_sequences(rows, size):
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = 0
        for offset, length in sorted(places):
            assert offset == ends
            ends += length
        assert ends <= size
    return len(sequences)


def longest_first(lengths, size):
    """The sequences that plain best-fit packing needs, longest piece first."""
    gaps, used = [], 0
    for length in sorted(lengths, reverse=True):
        at = bisect.bisect_left(gaps, length)
        used += at == len(gaps)
        bisect.insort(gaps, (gaps.pop(at) if at < len(gaps) else size) - length)
    return used


def test_packing_documents(spark, small):
    tokenizer = Tokenizer.from_str(queries.tokenizer_definition())
    tokenizer.no_truncation()
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    rows = queries.packed_documents(spark, small).collect()
    pieces = defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
    assert pieces.keys() == texts.keys()
    total = 0
    for doc_id, found in pieces.items():
        ids = [*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 2]
        total += len(ids)
        at = 0
        for number, r in enumerate(sorted(found, key=lambda r: r.piece)):
            assert (r.piece, r.start) == (number, at)
            assert r.length == 1024 or number == 0
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at : at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids)
        assert len(found) == -(-len(ids) // 1024)
    assert check_sequences(rows, 1024) <= 1.02 * total / 1024 + 1


def test_packing_odd_pieces(spark):
    draw = random.Random(2)
    # A third of all pieces has one length; some have none that fits.
    lengths = [draw.choice([13, draw.randrange(1, 65), draw.randrange(1, 65)]) for _ in range(3000)] + [None, 0, -1, 65]
    pieces = spark.createDataFrame([(n, "kept", 5) for n in lengths], "length int, name string, Offset int").repartition(7)
    rows = packing.pack(pieces, size=64).collect()
    placed = [r for r in rows if r.sequence_id is not None]
    assert sorted(r.length for r in placed) == sorted(n for n in lengths if n and 0 < n <= 64)
    assert len(rows) == len(lengths)
    assert check_sequences(placed, 64) <= longest_first([r.length for r in placed], 64) + 1
    assert packing.pack(pieces.limit(0), size=64).count() == 0


def test_packing_uses_as_few_sequences_as_an_exhaustive_search():
    def fewest(lengths, gaps=()):
        if not lengths:
            return len(gaps)
        first, *others = lengths
        options = [fewest(others, (*gaps, 10 - first))]
        options += [fewest(others, (*gaps[:i], g - first, *gaps[i + 1 :])) for i, g in enumerate(gaps) if g >= first]
        return min(options)

    draw = random.Random(4)
    more = 0
    for _ in range(60):
        lengths = sorted((draw.randrange(1, 11) for _ in range(7)), reverse=True)
        made = packing.plan(np.bincount(lengths, minlength=11), 10)
        assert sorted((n for row, times in made for n in row * times), reverse=True) == lengths
        more += sum(times for _, times in made) - fewest(lengths)
    assert more <= 2


def cheapest_edits(kinds):
    """(cost, letters) by keeping the best edits of every state, turn by turn."""
    follows, state_of = {0: "su", 1: "u", 2: "a", 3: "u"}, {"s": 1, "u": 2, "a": 3}
    best = {0: (0, "")}

    def insert():
        for _ in range(3):
            for state, (cost, letters) in list(best.items()):
                for role in set(follows[state]) - {"s"}:
                    new = cost + 5, letters + "I"
                    best[state_of[role]] = min(best.get(state_of[role], new), new)

    for initial, fault in kinds:
        insert()
        after = defaultdict(lambda: (10**9, ""))
        for state, (cost, letters) in best.items():
            options = [(state, cost + 2, "D")]
            if fault not in ("blank", "duplicate"):
                cost += 5 * (fault == "truncated")
                options += [(state_of[r], cost + 1, "R") for r in set(follows[state]) - {"s"}]
                options += [(state_of[initial], cost, "K")] if initial and initial in follows[state] else []
            for new, total, letter in options:
                after[new] = min(after[new], (total, letters + letter))
        best = dict(after)
    insert()
    return min(best[s] for s in (0, 3) if s in best)


def summary(rows):
    """The expected summary of one conversation's turns (number, role, text), in order."""
    seen, faults, number = set(), [], [t for t, _, _ in rows if t is not None]
    for _, role, text in rows:
        end = text.strip(" \t\n\v\f\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else None if end in ".!?" else "truncated")
        seen.add((role, text))
    cost, letters = cheapest_edits([(role[:1], f) for (_, role, _), f in zip(rows, faults)])
    repaired, state, at = [], "", iter(rows)
    for letter in letters:
        turn = ("assistant" if state == "u" else "user", "")
        if letter != "I":
            _, role, text = next(at)
            if letter == "D":
                continue
            turn = (role if letter == "K" else turn[0], text)
        repaired.append(":".join(turn))
        state = turn[0][0]
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    gaps = max(number) - min(number) + 1 - len(set(number)) if number else 0
    digest = hashlib.sha256("\n".join(repaired).encode()).hexdigest()
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, letters, digest


def test_repairing_conversations(spark):
    draw = random.Random(8)
    # Made-up turns, many of them deliberately damaged.
    roles = ["user", "assistant", "system", "user", "assistant", "tool", "", None]
    texts = ["Yes.", "No!", "Why", "Well?\n", " \t", "", None, "So ", "…", "Ok. 　"]
    rows = [
        (c, draw.choice([None, *range(6)]), draw.choice(roles), draw.choice(texts), "kept")
        for c in [None, *range(150)]
        for _ in range(draw.choice([1, 2, 4, 5, 9, 60]))
    ]
    expected = defaultdict(list)
    for c, turn, role, text, _ in rows:
        expected[c].append((turn, " " if role is None else role, " " if text is None else text))
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, edit string").repartition(5)
    found = {r.conv_id: tuple(r)[1:] for r in turns.summarize(turns.repair(table)).collect()}
    assert found == {c: summary(sorted(v, key=lambda r: (r[0] is not None, r))) for c, v in expected.items()}
    assert turns.summarize(turns.repair(table.limit(0))).count() == 0


def test_repaired_conversations_alternate(spark, small):
    conversations = spark.read.parquet(f"{small}/conversations.parquet").where("turn % 3 != 1")
    repaired = turns.repair(conversations).where(F.col("role").isNotNull()).collect()
    roles = defaultdict(str)
    for r in sorted(repaired, key=lambda r: (r.conv_id, r.place)):
        roles[r.conv_id] += r.role[0]
    assert roles and all(re.fullmatch("(s?(ua)+)?", order) for order in roles.values())


def test_a_conversation_needs_one_exchange(spark, small):
    plan = turns.summarize(turns.repair(spark.read.parquet(f"{small}/conversations.parquet")))._jdf.queryExecution().toString()
    assert plan.split("Physical Plan")[-1].count("Exchange") == 1
