"""Repair of conversations whose turns are missing, doubled, cut off or given to the wrong speaker.

A sound conversation is empty, or an optional system turn followed by pairs of
a user's and an assistant's turn. Edits with integer costs lead there: keep a
turn, give it another role, delete it, or insert an empty one. The cheapest
edits are a shortest path over (turn, speaker so far), found by auction.

Two passes: ``plan_repairs`` needs one number for each turn, not its text;
``apply_repairs`` streams the texts through the edits. One conversation is
read in order by one task, but never held in memory as a whole: the first pass
keeps a byte for each of its turns, the second a batch of rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window
from pyspark.sql.pandas.types import to_arrow_schema

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
RELABEL_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3

# What a turn suffers from; only the first fault counts.
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
# Who spoke last in the repaired conversation.
NOBODY, SYSTEM, USER, ASSISTANT = range(4)
INITIALS = "sua"
LEGAL_PAIRS = {(0, 1), (1, 2), (2, 1)}
# Cheapest way to end after each speaker: a user's turn needs an answer.
ENDINGS = {NOBODY: "", SYSTEM: INSERT * 2, USER: INSERT, ASSISTANT: ""}

STRETCH = 32  # turns that one auction covers
OUTPUT_ROWS, OUTPUT_CHARS = 10_000, 4 << 20
_SPACE = r"[\x20\x09-\x0D]"


def _next_speaker(last: int) -> int:
    return ASSISTANT if last == USER else USER


def _arcs(code: int, last: int) -> list[tuple[str, int, int]]:
    """Edits before or of one turn in the order of their letters: (edit, cost, step).

    Nodes are numbered four to a turn, so a step of 4 or more uses up the turn.
    """
    initial, fault = divmod(code, 4)
    arcs = [(DELETE, DELETE_COST, 4), (INSERT, INSERT_COST, _next_speaker(last) - last)]
    if fault in (SOUND, TRUNCATED):
        extra = TRUNCATED_COST * (fault == TRUNCATED)
        speaker = initial + 1
        if speaker == _next_speaker(last) or (speaker == SYSTEM and last == NOBODY):
            arcs.append((KEEP, extra, 4 + speaker - last))
        arcs.append((REROLE, RELABEL_COST + extra, 4 + _next_speaker(last) - last))
    return arcs


_ARCS = [[_arcs(code, last) for last in range(4)] for code in range(16)]


@lru_cache(maxsize=1 << 14)
def _auction(turns: bytes, ends: tuple[int, ...]) -> list[tuple[int, str, int]]:
    """Cheapest edits of a stretch of turns for each speaker before it: (cost, edits, last speaker).

    ``ends`` are the costs that remain after the stretch. Every node has a
    price, never more than an arc's cost plus the price where it leads. The
    path grows along the first tight arc, in the order of the edits' letters;
    where none is tight, the node's price rises and the path draws back. An arc
    passed over is on no shortest path, so of equally cheap edits the path
    spells the least. Prices stay valid for the next start.
    """
    last = 4 * len(turns)
    price = [0] * last + list(ends)
    found = []
    for start in range(4):
        path, edits = [start], []
        while path[-1] < last:
            node = path[-1]
            arcs = _ARCS[turns[node >> 2]][node & 3]
            least = min(cost + price[node + step] for _, cost, step in arcs)
            if least > price[node]:
                price[node] = least
                if edits:
                    path.pop()
                    edits.pop()
                continue
            edit, step = next((e, s) for e, cost, s in arcs if cost + price[node + s] == least)
            path.append(node + step)
            edits.append(edit)
        found.append((price[start], "".join(edits), path[-1] & 3))
    return found


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """Cost and letters of the cheapest edits; of several, the first in ASCII order.

    Each turn is one number: 4 x role (system, user, assistant, other) + fault.
    Stretches are solved from the last to the first, so long conversations
    take time in proportion to their turns.
    """
    ends = [INSERT_COST * len(ENDINGS[x]) for x in range(4)]
    parts = []
    for start in range((len(turns) - 1) // STRETCH * STRETCH, -1, -STRETCH):
        least = min(ends)
        part = _auction(turns[start:start + STRETCH], tuple(x - least for x in ends))
        ends = [cost + least for cost, _, _ in part]
        parts.append(part)
    edits, last = [], NOBODY
    for part in reversed(parts):
        _, text, last = part[last]
        edits.append(text)
    return ends[NOBODY], "".join(edits) + ENDINGS[last]


def _groups(batch: pa.RecordBatch) -> Iterator[tuple[object, int, int]]:
    """Runs of rows of one conversation: its id (first column), first row and end."""
    runs, start = pc.run_end_encode(batch.column(0)), 0
    for key, stop in zip(runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True):
        yield key, start, stop
        start = stop


class _Turns:
    """What is remembered of a conversation while its turns pass in order."""

    def __init__(self, key: object):
        self.key, self.codes = key, bytearray()
        self.first = self.last = None
        self.distinct = 0

    def add(self, codes: bytes, numbers: list[int | None]) -> None:
        self.codes += codes
        known = [x for x in numbers if x is not None]
        if known:
            self.distinct += len(set(known)) - (known[0] == self.last)
            self.first = known[0] if self.first is None else self.first
            self.last = known[-1]

    def summary(self) -> tuple:
        codes = bytes(self.codes)
        faults = [x & 3 for x in codes]
        illegal = sum((a >> 2, b >> 2) not in LEGAL_PAIRS for a, b in zip(codes, codes[1:]))
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        return (self.key, gaps, faults.count(BLANK), faults.count(DUPLICATE), faults.count(TRUNCATED), illegal, *cheapest_edits(codes))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(columns, schema, strict=True)], schema=schema)


def _ordered(turns: DataFrame, *before: str) -> DataFrame:
    """Each conversation in one partition, its turns in order."""
    order = [F.col("key"), *before, F.col("turn").asc_nulls_first(), "role", "digest"]
    return turns.repartition("key").sortWithinPartitions(*order)


def _turns(rows: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    return rows.select(
        F.col(conversation).alias("key"), F.col(turn).cast("long").alias("turn"),
        F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"),
    ).withColumn("digest", F.md5(F.col("text").cast("binary")))


def _code() -> Column:
    """Role and first fault of a turn as one number."""
    initial = F.substring("role", 1, 1)
    speaker = F.lit(len(INITIALS))
    for i, letter in enumerate(INITIALS):
        speaker = F.when(initial == letter, i).otherwise(speaker)
    fault = F.when(F.col("blank"), BLANK).when(F.col("copy") > 1, DUPLICATE).when(F.col("cut"), TRUNCATED).otherwise(SOUND)
    return (speaker * 4 + fault).cast("int")


def plan_repairs(
    rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """One row for each conversation: its faults and the cheapest edits that repair it.

    Turns are ordered by number (missing ones first), then role, then a digest
    of the text. ``gaps`` counts numbers missing between the first and last
    turn; ``blank``, ``duplicate`` (role and text seen earlier) and
    ``truncated`` (no full stop, exclamation or question mark at the end) count
    turns by their first fault; ``illegal`` counts neighbouring turns whose
    roles can't follow each other. ``audit`` has a letter for each edit.

    A missing role is like an unknown one, a missing text like an empty one.
    Rows without a conversation id form one conversation. Other columns are
    neither used nor returned. Without rows there are no conversations.
    """
    turns = _turns(rows, conversation, turn, role, text)
    light = turns.select(
        "key", "turn", "role", "digest",
        (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
        (~F.col("text").rlike(rf"[.!?]{_SPACE}*\z")).alias("cut"),
    ).repartition("key")
    copies = Window.partitionBy("key", "role", "digest").orderBy(F.col("turn").asc_nulls_first())
    coded = light.withColumn("copy", F.row_number().over(copies)).withColumn("code", _code())
    order = ["key", F.col("turn").asc_nulls_first(), "role", "digest"]
    schema = T.StructType([T.StructField(conversation, rows.schema[conversation].dataType)])
    for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"):
        schema.add(name, T.LongType())
    schema.add("audit", T.StringType())
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, done = None, []
        for batch in batches:
            codes, numbers = bytes(batch["code"].to_pylist()), batch["turn"].to_pylist()
            for key, start, stop in _groups(batch):
                if current is None or current.key != key:
                    if current is not None:
                        done.append(current.summary())
                    current = _Turns(key)
                current.add(codes[start:stop], numbers[start:stop])
            yield _batch(done, arrow)
            done = []
        if current is not None:
            yield _batch([current.summary()], arrow)

    return coded.sortWithinPartitions(*order).select("key", "turn", "code").mapInArrow(run, schema)


def apply_repairs(
    rows: DataFrame, repairs: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The turns of the repaired conversations: id, position from 0, edit, role and text.

    Each partition has whole conversations with their turns in order.
    Conversations of which no turn is left have no rows.
    """
    plans = repairs.select(
        F.col(conversation).alias("key"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
        F.col("audit").alias("text"), F.lit("").alias("digest"), F.lit(0).alias("kind"),
    )
    turns = _turns(rows, conversation, turn, role, text).withColumn("kind", F.lit(1)).unionByName(plans)
    schema = T.StructType([T.StructField(conversation, rows.schema[conversation].dataType)])
    schema.add("position", T.LongType()).add("edit", T.StringType()).add("role", T.StringType()).add("text", T.StringType())
    arrow = to_arrow_schema(schema)
    names = {USER: "user", ASSISTANT: "assistant"}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size, key, edits, place, last, position = [], 0, None, "", 0, NOBODY, 0

        def insert() -> None:
            """Insertions that are due before the next turn, or at the end."""
            nonlocal place, last, position
            while edits[place:place + 1] == INSERT:
                last = _next_speaker(last)
                out.append((key, position, INSERT, names[last], ""))
                place, position = place + 1, position + 1

        for batch in batches:
            kinds, roles, texts = (batch[x].to_pylist() for x in ("kind", "role", "text"))
            for group, start, stop in _groups(batch):
                for i in range(start, stop):
                    if not kinds[i]:
                        insert()
                        key, edits, place, last, position = group, texts[i], 0, NOBODY, 0
                        continue
                    insert()
                    edit, place = edits[place], place + 1
                    if edit == DELETE:
                        continue
                    last = _next_speaker(last) if edit == REROLE else INITIALS.index(roles[i][0]) + 1
                    out.append((key, position, edit, names[last] if edit == REROLE else roles[i], texts[i]))
                    position, size = position + 1, size + len(texts[i])
                    if len(out) >= OUTPUT_ROWS or size >= OUTPUT_CHARS:
                        yield _batch(out, arrow)
                        out, size = [], 0
        insert()
        yield _batch(out, arrow)

    return _ordered(turns, "kind").select("key", "kind", "role", "text").mapInArrow(run, schema)


def transcript_digests(turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, joined by line feeds.

    Takes the turns as ``apply_repairs`` leaves them, without moving them again.
    """
    schema = T.StructType([turns.schema[conversation], T.StructField("sha256", T.StringType())])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, digest = None, None
        for batch in batches:
            done, roles, texts = [], batch["role"].to_pylist(), batch["text"].to_pylist()
            for group, start, stop in _groups(batch):
                lines = "\n".join(f"{r}:{t}" for r, t in zip(roles[start:stop], texts[start:stop])).encode()
                if digest is not None and group == key:
                    digest.update(b"\n" + lines)
                    continue
                if digest is not None:
                    done.append((key, digest.hexdigest()))
                key, digest = group, hashlib.sha256(lines)
            yield _batch(done, arrow)
        if digest is not None:
            yield _batch([(key, digest.hexdigest())], arrow)

    return turns.select(conversation, "role", "text").mapInArrow(run, schema)
