"""Chat conversations as packed prefix trees.

Conversations that begin with the same turns share them: a pack holds each shared
turn once, in depth-first order, so that every turn follows its ancestors.  Each
segment of a pack has the position at which it continues its conversation, and
the intervals of the pack that it may attend to: its ancestors.  Offsets count
characters (code points) of the pack's text.

Sorting conversations by the hashes of their turns is a depth-first walk of the
tree, so each sorted partition builds its packs while reading, and a start that
very many conversations share is spread over partitions like any other.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A pack is closed at this size; a longer conversation has a pack of its own.
PACK_CHARACTERS = 200_000
PACK_CONVERSATIONS = 2_000
LEARNED_ROLE = "assistant"

TURN, BETWEEN, END = "### ", ": ", "</turn>\n"
_TURN = re.compile(r"### ((?:\\.|[^\\:])*): ((?:\\.|[^\\<]|<(?!/turn>))*)</turn>\n", re.DOTALL)

PACK_SCHEMA = (
    "text string, "
    "segments array<struct<start int, end int, position int, attends array<struct<start int, end int>>>>, "
    "loss array<struct<start int, end int>>, "
    "conversations array<struct<conv_id bigint, segment int>>"
)


def escape(text: str) -> str:
    """Put a backslash before backslashes and control strings."""
    return re.sub(r"\\|###|</turn>", r"\\\g<0>", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """A turn as it stands in a pack, and where its text begins and ends in it."""
    head = TURN + escape(role).replace(":", "\\:") + BETWEEN
    body = escape(text)
    return head + body + END, len(head), len(head) + len(body)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation."""
    turns, at = [], 0
    while at < len(formatted):
        found = _TURN.match(formatted, at)
        if not found:
            raise ValueError(f"no turn at character {at}")
        turns.append((unescape(found[1]), unescape(found[2])))
        at = found.end()
    return turns


class _Pack:
    """One pack while conversations are added in depth-first order."""

    def __init__(self) -> None:
        self.pieces: list[str] = []
        self.size = 0
        self.segments: list[dict] = []
        self.loss: list[dict] = []
        self.conversations: list[dict] = []
        self.path: list[tuple[tuple[str, str], int]] = []  # turns from the root, and their segments

    def add(self, conv_id: int | None, turns: list[tuple[str, str]]) -> None:
        shared = 0
        while shared < min(len(turns), len(self.path)) and self.path[shared][0] == turns[shared]:
            shared += 1
        del self.path[shared:]
        for role, text in turns[shared:]:
            piece, begin, end = format_turn(role, text)
            attends, position = [], 0
            if self.path:
                parent = self.segments[self.path[-1][1]]
                attends = list(parent["attends"])
                own = {"start": parent["start"], "end": parent["end"]}
                if attends and attends[-1]["end"] == own["start"]:
                    own["start"] = attends.pop()["start"]
                attends.append(own)
                position = parent["position"] + parent["end"] - parent["start"]
            if role == LEARNED_ROLE:
                self.loss.append({"start": self.size + begin, "end": self.size + end})
            self.path.append(((role, text), len(self.segments)))
            self.segments.append(
                {"start": self.size, "end": self.size + len(piece), "position": position, "attends": attends}
            )
            self.pieces.append(piece)
            self.size += len(piece)
        self.conversations.append({"conv_id": conv_id, "segment": self.path[-1][1]})

    def row(self) -> dict:
        return {"text": "".join(self.pieces), "segments": self.segments, "loss": self.loss,
                "conversations": self.conversations}


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    segment = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("position", pa.int32()), ("attends", pa.list_(span))])
    schema = pa.schema([
        ("text", pa.string()), ("segments", pa.list_(segment)), ("loss", pa.list_(span)),
        ("conversations", pa.list_(pa.struct([("conv_id", pa.int64()), ("segment", pa.int32())]))),
    ])
    pack = _Pack()
    for batch in batches:
        for conv_id, turns in zip(batch.column("conv_id"), batch.column("turns")):
            turns = [(t["role"], t["text"]) for t in turns.as_py()]
            size = sum(len(text) for _, text in turns)
            full = pack.size + size > PACK_CHARACTERS or len(pack.conversations) >= PACK_CONVERSATIONS
            if pack.conversations and full:
                yield pa.RecordBatch.from_pylist([pack.row()], schema)
                pack = _Pack()
            pack.add(conv_id.as_py(), turns)
    if pack.conversations:
        yield pa.RecordBatch.from_pylist([pack.row()], schema)


def pack_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations and pack them as prefix trees.

    ``turns`` has ``conv_id, turn, role, text``, one row per turn in any order.
    Turns with equal numbers go by role and text; repeated rows are repeated
    turns.  A null role or text is empty, and rows without a ``conv_id`` form
    one conversation.  One conversation must fit into memory, but no group of
    conversations must.  Other columns are ignored.

    Each row returned is one pack: ``text``, its ``segments`` (turns), the
    intervals under ``loss`` (texts of the assistant), and for each of the
    ``conversations`` its last segment.
    """
    conversations = (
        turns.select(
            F.col("conv_id").cast("long").alias("conv_id"),
            F.struct(
                "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
            ).alias("row"),
        )
        .groupBy("conv_id").agg(F.array_sort(F.collect_list("row")).alias("turns"))
        .withColumn("path", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])))
    )
    return (
        conversations.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
        .select("conv_id", "turns").mapInArrow(_pack, PACK_SCHEMA)
    )


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    for batch in batches:
        for pack in (row for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist()):
            text, loss = pack["text"], pack["loss"]
            loss_starts = [span["start"] for span in loss]
            known: dict[int, tuple] = {}
            for segment in {c["segment"] for c in pack["conversations"]}:
                own = pack["segments"][segment]
                spans = [(s["start"], s["end"]) for s in [*own["attends"], own]]
                formatted = "".join(text[a:b] for a, b in spans)
                learned = "".join(
                    unescape(text[s["start"]:s["end"]])
                    for a, b in spans for s in loss[bisect_left(loss_starts, a):bisect_left(loss_starts, b)]
                )
                turns = parse_turns(formatted)
                told = "".join(f"{role}\n{said}\n" for role, said in turns)
                known[segment] = (
                    len(turns), hashlib.sha256(told.encode()).hexdigest(),
                    len(learned), hashlib.sha256(learned.encode()).hexdigest(), len(formatted),
                )
            rows = [(c["conv_id"], *known[c["segment"]]) for c in pack["conversations"]]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def conversation_digests(packs: DataFrame) -> DataFrame:
    """Read each conversation back from its pack: its size, and digests of its turns and learned text.

    Learned text is all that stands under ``loss``, with escapes undone.
    """
    return packs.mapInArrow(
        _digests,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
