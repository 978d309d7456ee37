"""Repairing the turn structure of conversations by the cheapest edits.

A well-formed conversation is an optional system turn and then pairs of a user and
an assistant turn.  Turns can be kept, given another role, deleted or inserted.
Of all cheapest edit sequences (audits) the alphabetically least is taken.

The search walks a conversation from its last turn to its first.  For each turn
and each state (nothing yet, after a system, a user or an assistant turn) it keeps
the best audit of all that follows.  Audits share their ends as linked nodes, so a
step adds one node.  Each node knows its 1st, 2nd, 4th, ... successor and a
rolling hash of the letters up to there.  Two audits of equal cost are compared by
searching for the end of their common beginning in such jumps; equal hashes are
checked letter by letter once.

A very long conversation is cut into blocks of turns, which tasks solve by
themselves for each state before and after the block.  An audit of a block ends with
the edit of its last turn, so none is the beginning of another, and its rank within
the block decides ties whatever follows.  One small table then joins the blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.storage import keep
from basketry.operators.ranking import global_row_number

BLOCK_TURNS = 2048

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3

START, SYSTEM, USER, ASSISTANT = range(4)
# The state that a user or assistant turn leads to, whichever may follow.
NEXT = (USER, USER, ASSISTANT, USER)
NAMES = {USER: "user", ASSISTANT: "assistant"}
# What is missing at the end of a conversation, by state.
ENDING = ("", INSERT * 2, INSERT, "")
IMPOSSIBLE = 1 << 40

# A turn as one letter: its role's initial (o for others) when sound, a capital when
# truncated, a digit when it must be deleted.
ROLES, TRUNCATED, UNWANTED = "suao", "SUAO", "1234"

_PRIME, _BASE = (1 << 61) - 1, 1_000_003


class Audits:
    """Audits as nodes of one letter and the audit after it; node 0 is the empty one."""

    def __init__(self) -> None:
        self.letter = [""]
        self.after: list[list[int]] = [[]]
        self.hashes: list[list[int]] = [[]]
        self.checked: set[tuple[int, int, int]] = set()

    def add(self, letter: str, rest: int) -> int:
        after, hashes, power, k = [rest], [ord(letter)], _BASE, 0
        while k < len(self.after[after[k]]):
            middle = after[k]
            hashes.append((hashes[k] * power + self.hashes[middle][k]) % _PRIME)
            after.append(self.after[middle][k])
            power = power * power % _PRIME
            k += 1
        self.letter.append(letter)
        self.after.append(after)
        self.hashes.append(hashes)
        return len(self.letter) - 1

    def _equal(self, a: int, b: int, k: int) -> bool:
        """Whether the first 2 ** k letters of both are the same."""
        if a == b or (a, b, k) in self.checked:
            return True
        if self.hashes[a][k] != self.hashes[b][k]:
            return False
        if k == 0:
            return self.letter[a] == self.letter[b]
        if self._equal(a, b, k - 1) and self._equal(self.after[a][k - 1], self.after[b][k - 1], k - 1):
            self.checked.add((a, b, k))
            return True
        return False

    def less(self, a: int, b: int) -> bool:
        """Whether audit ``a`` comes before ``b`` in the alphabet."""
        for k in range(min(len(self.after[a]), len(self.after[b])) - 1, -1, -1):
            if k < min(len(self.after[a]), len(self.after[b])) and self._equal(a, b, k):
                a, b = self.after[a][k], self.after[b][k]
        return a != b and self.letter[a] < self.letter[b]

    def text(self, a: int) -> str:
        letters = []
        while a:
            letters.append(self.letter[a])
            a = self.after[a][0]
        return "".join(letters)


def _best(audits: Audits, options: list[tuple[int, str, tuple[int, int]]]) -> tuple[int, int]:
    """The cheapest of some first edits, each with the best audit after it; ties go to the least."""
    least = min(cost + rest[0] for cost, _, rest in options)
    if least >= IMPOSSIBLE:
        return IMPOSSIBLE, 0
    best = None
    for cost, letter, rest in options:
        if cost + rest[0] == least:
            node = audits.add(letter, rest[1])
            best = node if best is None or audits.less(node, best) else best
    return least, best


@lru_cache(maxsize=1 << 14)
def block_audits(turns: str) -> list[tuple[int, int, str]]:
    """Cost, rank and letters of the best audit of a block for each state before it and each after it.

    Ranks order the audits that begin in one state; entry ``4 * before + after``.
    """
    audits, found = Audits(), []
    for after in range(4):
        best = [(0 if state == after else IMPOSSIBLE, 0) for state in range(4)]
        for turn in reversed(turns):
            role = (ROLES + TRUNCATED + UNWANTED).index(turn)
            kind, role = divmod(role, 4)
            options = []
            for state in range(4):
                edits = [(COST[DELETE], DELETE, best[state])]
                if kind < 2:
                    extra = TRUNCATED_COST * kind
                    edits.append((COST[REROLE] + extra, REROLE, best[NEXT[state]]))
                    if role + 1 == NEXT[state] or (role == 0 and state == START):
                        edits.append((COST[KEEP] + extra, KEEP, best[role + 1]))
                options.append(edits)
            taken = [_best(audits, edits) for edits in options]
            # Up to two turns inserted before this one; more would lead back to the same state.
            best = taken
            for _ in range(2):
                best = [
                    _best(audits, [*options[state], (COST[INSERT], INSERT, best[NEXT[state]])])
                    if COST[INSERT] + best[NEXT[state]][0] <= taken[state][0] else taken[state]
                    for state in range(4)
                ]
        found.append(best)
    out = []
    for before in range(4):
        texts = [audits.text(found[after][before][1]) for after in range(4)]
        order = sorted(texts)
        out += [(found[after][before][0], order.index(texts[after]), texts[after]) for after in range(4)]
    return out


def _chosen(costs: list[list[int]], ranks: list[list[int]]) -> tuple[int, list[int], int]:
    """Cost of a conversation, the entry to use in each of its blocks, and the state after the last."""
    ahead = [len(ending) * COST[INSERT] for ending in ENDING]
    picks = []
    for cost, rank in zip(reversed(costs), reversed(ranks)):
        pick = [min(range(4), key=lambda t: (cost[4 * s + t] + ahead[t], rank[4 * s + t])) for s in range(4)]
        ahead = [cost[4 * s + pick[s]] + ahead[pick[s]] for s in range(4)]
        picks.append(pick)
    state, entries = START, []
    for pick in reversed(picks):
        entries.append(4 * state + pick[state])
        state = pick[state]
    return ahead[START], entries, state


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        solved = [block_audits(turns) for turns in batch.column("turns").to_pylist()]
        for i, name in enumerate(("costs", "ranks", "audits")):
            kind = pa.list_(pa.string() if name == "audits" else pa.int64())
            batch = batch.append_column(name, pa.array([[entry[i] for entry in block] for block in solved], kind))
        yield batch


def _choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for conversation, blocks in zip(batch.column("conversation").to_pylist(), batch.column("blocks").to_pylist()):
            blocks.sort(key=lambda b: b["block"])
            cost, entries, last = _chosen([b["costs"] for b in blocks], [b["ranks"] for b in blocks])
            rows += [
                (conversation, b["block"], entry, cost if i == 0 else 0, ENDING[last] if i == len(blocks) - 1 else "")
                for i, (b, entry) in enumerate(zip(blocks, entries))
            ]
        names = ["conversation", "block", "entry", "cost", "ending"]
        kinds = [pa.int64()] * 4 + [pa.string()]
        columns = list(zip(*rows)) or [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names)


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per edit but deletions: the turn that it keeps or comes before, and a new role if it gives one."""
    for batch in batches:
        rows = []
        for block in batch.to_pylist():
            state, place = block["entry"] // 4, block["block"] * BLOCK_TURNS + 1
            for order, letter in enumerate(block["audit"] + block["ending"]):
                if letter == KEEP:
                    state = ROLES.index(block["turns"][(place - 1) % BLOCK_TURNS].lower()) + 1
                elif letter != DELETE:
                    state = NEXT[state]
                if letter != DELETE:
                    role = None if letter == KEEP else NAMES[state]
                    rows.append((block["conversation"], place, block["block"], order, letter, role))
                place += letter != INSERT
        columns = list(zip(*rows)) or [[]] * 6
        kinds = [pa.int64()] * 4 + [pa.string()] * 2
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, kind) for c, kind in zip(columns, kinds)],
            ["conversation", "position", "block", "order", "edit", "new_role"],
        )


def _as_letter(fault: Column) -> Column:
    initial = F.substring("role", 1, 1)
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return (
        F.when(fault.isin("blank", "duplicate"), F.translate(role, ROLES, UNWANTED))
        .when(fault == "truncated", F.upper(role)).otherwise(role)
    )


def turn_faults(turns: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Number the turns of each conversation and name the first fault of each.

    Returns ``conversation, turn, role, text, position, fault``.  A turn is
    blank if it has no character but ASCII white space, a duplicate if an
    earlier one has its role and text, and truncated if its last character other than
    white space is none of ``.!?``.  Turns without a number come first; turns of one
    number are ordered by role and text.  A null role or text is an empty
    one; rows without a conversation are left out.
    """
    rows = turns.filter(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("conversation"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    rows = keep(global_row_number(rows, ["turn", "role", "text"], ["conversation"], out="position"))
    first = rows.groupBy("conversation", "role", "text").agg(F.min("position").alias("position"))
    first = first.select("conversation", "position", F.lit(True).alias("first"))
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(F.col("first").isNull(), "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    return keep(rows.join(first, ["conversation", "position"], "left").withColumn("fault", fault).drop("first"))


def repair_turns(faults: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair the conversations that ``turn_faults`` returns.

    The first result has ``conversation, cost, audit`` (the edits' initials in
    order).  The second has the repaired turns: ``conversation, block, order``
    (which sort them), ``edit, role, text``.  Inserted turns have empty texts.
    """
    place = F.col("position") - 1
    blocks = (
        faults.groupBy("conversation", F.floor(place / BLOCK_TURNS).alias("block"))
        .agg(F.array_sort(F.collect_list(F.struct("position", _as_letter(F.coalesce("fault", F.lit(""))).alias("x")))).alias("x"))
        .select("conversation", "block", F.array_join("x.x", "").alias("turns"))
    )
    blocks = keep(blocks.mapInArrow(
        _solve, "conversation long, block long, turns string, costs array<long>, ranks array<long>, audits array<string>"
    ))
    chosen = (
        blocks.groupBy("conversation").agg(F.collect_list(F.struct("block", "costs", "ranks")).alias("blocks"))
        .mapInArrow(_choose, "conversation long, block long, entry long, cost long, ending string")
    )
    chosen = keep(
        blocks.join(chosen, ["conversation", "block"])
        .select("conversation", "block", "turns", "entry", "cost", F.get("audits", F.col("entry")).alias("audit"), "ending")
    )
    audits = chosen.groupBy("conversation").agg(
        F.sum("cost").alias("cost"),
        F.array_sort(F.collect_list(F.struct("block", F.concat("audit", "ending").alias("x")))).alias("x"),
    ).select("conversation", "cost", F.array_join("x.x", "").alias("audit"))
    edits = chosen.mapInArrow(
        _edits, "conversation long, position long, block long, order long, edit string, new_role string"
    )
    kept = F.col("edit") != INSERT
    repaired = edits.join(
        faults.select("conversation", "position", "role", "text"), ["conversation", "position"], "left"
    ).select(
        "conversation", "block", "order", "edit", F.coalesce("new_role", "role").alias("role"),
        F.when(kept, F.col("text")).otherwise("").alias("text"),
    )
    return audits, repaired


def repair_digests(turns: DataFrame) -> DataFrame:
    """Faults, cost, audit and a digest of the repaired turns of each conversation.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbors in an order of
    roles that no well-formed conversation has, and ``repaired_sha256`` is over
    the lines ``role:text``.
    """
    faults = turn_faults(turns)
    counts = faults.groupBy("conversation").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *(F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")),
    )
    initial = F.substring("role", 1, 1)
    here = faults.select("conversation", "position", initial.alias("a"))
    after = faults.select("conversation", (F.col("position") - 1).alias("position"), initial.alias("b"))
    illegal = here.join(after, ["conversation", "position"]).groupBy("conversation").agg(
        F.count_if(~F.concat("a", "b").isin("su", "ua", "au")).alias("illegal")
    )
    audits, repaired = repair_turns(faults)
    lines = repaired.groupBy("conversation").agg(
        F.array_sort(F.collect_list(F.struct("block", "order", F.concat_ws(":", "role", "text").alias("line")))).alias("x")
    ).select("conversation", F.array_join("x.line", "\n").alias("lines"))
    return (
        counts.join(illegal, "conversation", "left").join(audits, "conversation").join(lines, "conversation", "left")
        .select(
            F.col("conversation").alias("conv_id"), "gaps", "blank", "duplicate", "truncated",
            F.coalesce("illegal", F.lit(0)).alias("illegal"), "cost", "audit",
            F.sha2(F.coalesce("lines", F.lit("")), 256).alias("repaired_sha256"),
        )
    )
