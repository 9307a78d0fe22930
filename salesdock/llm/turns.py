"""Conversations put into the order that training expects, by the cheapest edits.

A conversation may open with a system turn; then user and assistant take turns, and the assistant
has the last word. Turns are kept, given another role, deleted or inserted, at a cost each.

The least cost of the rest of a conversation depends on whose turn comes next, so it is a vector
of four numbers. Less their minimum, only a few such vectors exist. Tables made once say how each block
of turns changes each of them, so a conversation is read from its end a block at a time, by look-up.
The blocks are then expanded from the start on: at every turn, the vector behind it tells which
edits are cheapest, and of these the first by letter is taken.

A conversation passes through its task as a stream, first the kinds of its turns (a byte each),
then their texts, so that one with very many turns needs little memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEEP, DELETE, REROLE, INSERT, KEEP_TRUNCATED = 0, 2, 1, 5, 5
COSTS = {b"D": DELETE, b"I": INSERT, b"K": KEEP, b"R": REROLE}
FAULTS = ("blank", "duplicate", "truncated")
BLOCK = 4
# States: at the start, and after a turn of the system, the user or the assistant.
LAST_WORD = (0, 3)
FOLLOWS = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
# The state after a turn that is made to fit: the assistant answers the user, else the user speaks.
FITTING = (2, 2, 3, 2)
FITTING_ROLE = ("user", "user", "assistant", "user")
# Kinds of turns: one that has to go, then each initial (others last), whole and truncated.
MUST_GO, INITIALS = 0, "sua"
KINDS = 1 + 2 * (len(INITIALS) + 1)
WHITE_SPACE = " \t\n\x0b\f\r"
ROWS = 20_000

Vector = tuple[int, ...]


def _with_inserts(costs: list[float]) -> list[float]:
    """Costs per state when turns may be inserted first; two bring every state to any other that matters."""
    for _ in range(2):
        costs = [min(c, INSERT + costs[FITTING[s]]) for s, c in enumerate(costs)]
    return costs


AT_END = tuple(_with_inserts([0 if s in LAST_WORD else float("inf") for s in range(4)]))


def _edits(behind: Vector, kind: int, state: int) -> Iterator[tuple[str, float, int]]:
    """(letter, cost of the rest of the conversation, next state) of each edit of one turn."""
    yield "D", DELETE + behind[state], state
    if kind != MUST_GO:
        initial, truncated = divmod(kind - 1, 2)
        extra = KEEP_TRUNCATED * truncated
        kept = FOLLOWS[state].get(INITIALS[initial]) if initial < len(INITIALS) else None
        if kept is not None:
            yield "K", KEEP + extra + behind[kept], kept
        yield "R", REROLE + extra + behind[FITTING[state]], FITTING[state]


def _before(behind: Vector, kind: int) -> list[float]:
    return _with_inserts([min(cost for _, cost, _ in _edits(behind, kind, s)) for s in range(4)])


class BlockTables:
    """What every block of turns does to every vector of costs."""

    def __init__(self):
        self.vectors = [tuple(c - min(AT_END) for c in AT_END)]
        number = {self.vectors[0]: 0}
        step, added = [], []
        for vector in self.vectors:
            costs = [_before(vector, kind) for kind in range(KINDS)]
            lows = [min(c) for c in costs]
            reduced = [tuple(x - low for x in c) for c, low in zip(costs, lows, strict=True)]
            for new in reduced:
                if new not in number:
                    number[new] = len(self.vectors)
                    self.vectors.append(new)
            step.append([number[new] for new in reduced])
            added.append(lows)
        self.step, self.added = np.array(step), np.array(added, np.int64)
        # Blocks grow at their front; their turns are the digits of a number, the first one the highest.
        block, cost = self.step, self.added
        for _ in range(BLOCK - 1):
            longer = self.step[block], cost[:, :, None] + self.added[block]
            block, cost = (x.transpose(0, 2, 1).reshape(len(self.vectors), -1) for x in longer)
        self.block, self.block_cost = block.tolist(), cost.tolist()
        self.expand = lru_cache(1 << 16)(self._expand)

    def _expand(self, behind: int, kinds: bytes, state: int) -> tuple[str, int]:
        """(letters of the edits, state after them) for a few turns, given what comes behind them."""
        numbers = []
        for kind in reversed(kinds):
            numbers.append(behind)
            behind = int(self.step[behind, kind])
        letters = ""
        for kind, number in zip(kinds, reversed(numbers), strict=True):
            vector = self.vectors[number]
            before = _before(vector, kind)
            while True:
                possible = [e for e in _edits(vector, kind, state) if e[1] == before[state]]
                if before[state] == INSERT + before[FITTING[state]]:
                    possible.append(("I", before[state], FITTING[state]))
                letter, _, state = min(possible)
                letters += letter
                if letter != "I":
                    break
        return letters, state

    def edits(self, kinds: bytes) -> tuple[int, str]:
        """(cost, letters) of the cheapest edits of a conversation."""
        odd = len(kinds) % BLOCK
        powers = KINDS ** np.arange(BLOCK)[::-1]
        blocks = (np.frombuffer(kinds, np.uint8)[odd:].reshape(-1, BLOCK) @ powers).tolist()
        number, cost, behind = 0, int(min(AT_END)), []
        for block in reversed(blocks):
            behind.append(number)
            cost += self.block_cost[number][block]
            number = self.block[number][block]
        letters, state = self.expand(number, kinds[:odd], 0)
        parts = [letters]
        for kind in kinds[:odd][::-1]:
            cost += int(self.added[number, kind])
            number = int(self.step[number, kind])
        cost += int(self.vectors[number][0])
        for at, after in zip(range(odd, len(kinds), BLOCK), reversed(behind), strict=True):
            letters, state = self.expand(after, kinds[at : at + BLOCK], state)
            parts.append(letters)
        while state not in LAST_WORD:
            parts.append("I")
            state = FITTING[state]
        return cost, "".join(parts)


@lru_cache(1)
def block_tables() -> BlockTables:
    """The tables, made once in each Python worker."""
    return BlockTables()


EDITED = "place long, turn long, fault string, edit string, old_role string, role string, text string"


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From kinds and then turns of each conversation: its turns with their edits, in order."""
    names = ["conv", *(column.split()[0] for column in EDITED.split(", "))]
    types = [pa.null(), pa.int64(), pa.int64(), *[pa.string()] * 5]
    out: list[tuple] = []
    # `place` counts the edits made; each one is a letter.
    kinds, letters, conv, state, place = bytearray(), "", None, 0, 0

    def insert() -> None:
        nonlocal state, place
        while letters[place : place + 1] == "I":
            out.append((conv, place, None, None, "I", None, FITTING_ROLE[state], ""))
            state, place = FITTING[state], place + 1

    def take() -> pa.RecordBatch:
        made = [pa.array([row[i] for row in out], kind) for i, kind in enumerate(types)]
        out.clear()
        return pa.RecordBatch.from_arrays(made, names)

    for batch in batches:
        types[0] = batch.schema.field("conv").type
        columns = (batch.column(c).to_pylist() for c in ("conv", "is_text", "kind", "turn", "fault", "role", "text"))
        for name, is_text, kind, turn, fault, role, text in zip(*columns, strict=True):
            if not is_text:
                if letters:
                    insert()
                    kinds, letters = bytearray(), ""
                kinds.append(kind)
                continue
            if not letters:
                conv, state, place = name, 0, 0
                letters = block_tables().edits(bytes(kinds))[1]
            insert()
            letter, new = letters[place], None
            if letter == "K":
                new, state = role, FOLLOWS[state][role[0]]
            elif letter == "R":
                new, state = FITTING_ROLE[state], FITTING[state]
            out.append((conv, place, turn, fault, letter, role, new, text))
            place += 1
            if len(out) >= ROWS:
                yield take()
    if letters:
        insert()
        yield take()


SUMMARY = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def _summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From the edited turns of each conversation, in order: one row for it."""
    names = ["conv", *(column.split()[0] for column in SUMMARY.split(", "))]
    types = [pa.null(), *[pa.int64()] * 6, pa.string(), pa.string()]
    out: list[tuple] = []
    conv, place = None, 0
    digest, letters, faults, turns, illegal, kept_truncated = sha256(), bytearray(), {}, [], 0, 0

    def finish() -> None:
        gaps = turns[1] - turns[0] + 1 - turns[2] if turns else 0
        cost = KEEP_TRUNCATED * kept_truncated + sum(letters.count(x) * c for x, c in COSTS.items())
        counts = [faults.get(f, 0) for f in FAULTS]
        out.append((conv, gaps, *counts, illegal, cost, letters.decode(), digest.hexdigest()))

    for batch in batches:
        types[0] = batch.schema.field(0).type
        columns = (batch.column(i).to_pylist() for i in range(8))
        for name, place, turn, fault, edit, old_role, role, text in zip(*columns, strict=True):
            if not place:
                if letters:
                    finish()
                conv, before = name, None
                digest, letters, faults, turns, illegal, kept_truncated = sha256(), bytearray(), {}, [], 0, 0
                said = False
            letters += edit.encode()
            if role is not None:
                digest.update(f"{chr(10) * said}{role}:{text}".encode())
                said = True
            if edit == "I":
                continue
            if fault:
                faults[fault] = faults.get(fault, 0) + 1
                kept_truncated += fault == "truncated" and edit != "D"
            if before is not None:
                illegal += before[:1] + old_role[:1] not in ("su", "ua", "au")
            before = old_role
            if turn is not None:
                # The first, the last and the number of different turns; they come in order.
                turns = [turns[0], turn, turns[2] + (turn != turns[1])] if turns else [turn, turn, 1]
        if out:
            yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in out], kind) for i, kind in enumerate(types)], names)
            out.clear()
    if letters:
        finish()
        yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in out], kind) for i, kind in enumerate(types)], names)


def fault_of(text: Column, is_repeated: Column) -> Column:
    """The first fault of a turn: blank, duplicate or truncated (no full stop, "!" or "?" at its end)."""
    end = F.substring(F.rtrim(text, F.lit(WHITE_SPACE)), -1, 1)
    return F.when(end == "", "blank").when(is_repeated, "duplicate").when(~end.isin(".", "!", "?"), "truncated")


def repair(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Every turn of every conversation with the edit that it gets, and the turns to insert, in order.

    Returns the conversation's id, `place` (from 0), `turn`, `fault`, `edit` (K keep, R new role, D
    delete, I insert), `old_role`, `role` (NULL if deleted) and `text`. Turns are read by number, those
    without one first; equal numbers by role and text. Repeated rows are duplicates. A NULL role or
    text counts as one space, and turns without a conversation's id form one conversation. The rows
    of a conversation come one after another in one partition.
    """
    rows = turns.select(
        F.col(conv_id).alias("conv"),
        F.col(turn).cast("long").alias("turn"),
        F.coalesce(role, F.lit(" ")).alias("role"),
        F.coalesce(text, F.lit(" ")).alias("text"),
    ).repartition("conv")
    # Both windows and the stream use the one exchange by conversation.
    copies = Window.partitionBy("conv", "role", "text").orderBy(F.asc_nulls_first("turn"))
    order = Window.partitionBy("conv").orderBy(F.asc_nulls_first("turn"), "role", "text", "copy")
    judged = rows.withColumn("copy", F.row_number().over(copies)).withColumn("nth", F.row_number().over(order))
    judged = judged.withColumn("fault", fault_of(F.col("text"), F.col("copy") > 1))
    first = F.substring("role", 1, 1)
    initial = F.coalesce(*[F.when(first == x, i) for i, x in enumerate(INITIALS, 1)], F.lit(len(INITIALS) + 1))
    fits = 2 * initial - 1 + F.col("fault").isNotNull().cast("int")
    kind = F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).otherwise(fits).cast("int")
    kinds = {"is_text": F.lit(False), "kind": kind} | {c: F.lit(None) for c in ("turn", "fault", "role", "text")}
    texts = {"is_text": F.lit(True), "kind": F.lit(None).cast("int")} | {c: F.col(c) for c in ("turn", "fault", "role", "text")}
    both = F.array(*[F.struct(*[v.alias(c) for c, v in record.items()]) for record in (kinds, texts)])
    stream = judged.select("conv", "nth", F.inline(both)).sortWithinPartitions("conv", "is_text", "nth")
    return stream.mapInArrow(_edit, f"conv {turns.schema[conv_id].dataType.simpleString()}, {EDITED}").withColumnRenamed("conv", conv_id)


def summarize(edited: DataFrame) -> DataFrame:
    """One row per conversation of `repair`, which has to be its direct result, in its order.

    Returns the conversation's id, `gaps` (missing turn numbers), the turns with each fault, `illegal` (turns
    that cannot follow the one before), the `cost` and letters (`audit`) of all edits, and the
    SHA-256 digest of the repaired `role:text` lines.
    """
    conv = edited.schema.fields[0]
    return edited.mapInArrow(_summarize, f"conv {conv.dataType.simpleString()}, {SUMMARY}").withColumnRenamed("conv", conv.name)
