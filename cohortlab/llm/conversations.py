"""Repair of conversations with missing, repeated or cut-off turns and wrongly ascribed roles.

A good conversation may begin with one system turn and then alternates between user and
assistant, ending with the assistant. Each conversation gets the cheapest edits that make it
one: Keep a turn (K, free), give it the Role user or assistant (R), Delete it (D), or Insert an
empty turn of either (I). Blank turns and repeats of an earlier turn must go; a turn that stops
before its end may stay at a price. Of equally cheap edits the alphabetically first are taken.

Turns are dealt by conversation and sorted by turn, so a task reads each conversation as a
stream and carries a small state from batch to batch: the cheapest price and way to each place
in the pattern. One byte for each turn and place leads back along the ways. These bytes and the
turns themselves stay in memory for ordinary conversations and in an unnamed temporary file of
the task for giant ones, as a sort's spilled runs do.

A null role or text counts as one space, and turns without a number come first. Equal numbers are
ordered by role and text. Rows without a conversation form one. An empty table gives no rows.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from tempfile import SpooledTemporaryFile
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
#: Two inserted turns and a deletion lead from any place to where another one is, so a way that
#: costs more than this above the cheapest can't be part of the best one.
HOPELESS = 2 * INSERT + DELETE
SPILL_BYTES = 8 << 20

#: Places in the pattern, named for the turn before them, and the initials that may follow.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWERS = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
#: Where an inserted turn leads, and how many are needed to end the conversation well.
INSERTED = (USER, USER, ASSISTANT, USER)
TO_END = (0, 2, 1, 0)
ROLE_AT = {USER: "user", ASSISTANT: "assistant"}
EDITS = "DKR"
NO_WAY = 255
SYMBOLS = r"[^\x20\x09-\x0D]"


class Ways(NamedTuple):
    """For each place: the price above the cheapest (None: no way) and the alphabetical order of the edits."""

    prices: tuple[int | None, ...]
    order: tuple[int, ...]


BEGIN = Ways((0, None, None, None), (0, 0, 0, 0))


@lru_cache(maxsize=1 << 16)
def advance(ways: Ways, initial: str, fault: str) -> tuple[Ways, int, bytes]:
    """The ways after one more turn, what the cheapest price rose by, and the steps back.

    A step back says, for each place, where the way came from, how many turns were inserted
    before this one, and its edit.
    """
    best: dict[int, tuple[int, int, str, int]] = {}
    for origin, price in enumerate(ways.prices):
        if price is None:
            continue
        place = origin
        for inserts in range(3):
            options = [("D", place, DELETE)]
            if fault not in ("blank", "duplicate"):
                extra = CUT_OFF if fault == "truncated" else 0
                options.append(("R", INSERTED[place], REROLE + extra))
                if initial in FOLLOWERS[place]:
                    options.append(("K", FOLLOWERS[place][initial], extra))
            for edit, target, cost in options:
                way = (price + INSERT * inserts + cost, ways.order[origin], "I" * inserts + edit, origin)
                best[target] = min(way, best.get(target, way))
            place = INSERTED[place]
    least = min(best.values())[0]
    alive = {place: way for place, way in best.items() if way[0] <= least + HOPELESS}
    ranked = sorted(alive, key=lambda place: alive[place][1:3])
    steps = bytes(alive[p][3] * 16 + (len(alive[p][2]) - 1) * 4 + EDITS.index(alive[p][2][-1]) if p in alive else NO_WAY
                  for p in range(4))
    return (Ways(tuple(alive[p][0] - least if p in alive else None for p in range(4)),
                 tuple(ranked.index(p) if p in alive else 0 for p in range(4))), least, steps)


class Conversation:
    """Turns and steps back of the conversation being read."""

    def __init__(self) -> None:
        self.turns = SpooledTemporaryFile(SPILL_BYTES)
        self.steps = SpooledTemporaryFile(SPILL_BYTES)
        self.clear()

    def clear(self) -> None:
        for file in (self.turns, self.steps):
            file.seek(0)
            file.truncate()
        self.ways, self.length = BEGIN, 0

    def add(self, turn: str | None, role: str, text: str, fault: str) -> None:
        self.ways, _, steps = advance(self.ways, role[:1], fault)
        self.steps.write(steps)
        pickle.dump((turn, role, text, fault), self.turns)
        self.length += 1

    def best_edits(self) -> tuple[bytearray, int]:
        """One step for each turn along the best way, and the number of turns to insert at the end."""
        _, _, place = min((price + INSERT * TO_END[place], self.ways.order[place], place)
                          for place, price in enumerate(self.ways.prices) if price is not None)
        at_end, chosen, block = TO_END[place], bytearray(self.length), 1 << 16
        for first in range((self.length - 1) // block * block, -1, -block):
            self.steps.seek(4 * first)
            steps = self.steps.read(4 * block)
            for i in range(len(steps) // 4 - 1, -1, -1):
                chosen[first + i] = steps[4 * i + place]
                place = chosen[first + i] >> 4
        return chosen, at_end

    def edited(self) -> Iterator[tuple]:
        """Edit, fault, turn, role before, role after, text and price of every step of the repair."""
        chosen, at_end = self.best_edits()
        place = START
        self.turns.seek(0)
        for step in chosen:
            for _ in range(step >> 2 & 3):
                place = INSERTED[place]
                yield "I", None, None, None, ROLE_AT[place], "", INSERT
            turn, role, text, fault = pickle.load(self.turns)
            edit = EDITS[step & 3]
            price = {"K": 0, "R": REROLE, "D": DELETE}[edit] + (CUT_OFF if edit != "D" and fault == "truncated" else 0)
            if edit != "D":
                place = INSERTED[place] if edit == "R" else FOLLOWERS[place][role[:1]]
            yield edit, fault, turn, role, {"K": role, "R": ROLE_AT.get(place), "D": None}[edit], text, price
        for _ in range(at_end):
            place = INSERTED[place]
            yield "I", None, None, None, ROLE_AT[place], "", INSERT


_EDITED = ["conversation", "edit", "fault", "turn", "old_role", "role", "text", "cost"]
_EDITED_SCHEMA = ("conversation string, edit string, fault string, turn string, old_role string, role string, "
                  "text string, cost int")
#: Rows and characters of a batch handed back to Spark.
BATCH_ROWS, BATCH_CHARS = 10_000, 16 << 20


def _batches(rows: Iterable[tuple], columns: list[str], text: int | None = None) -> Iterator[pd.DataFrame]:
    batch, chars = [], 0
    for row in rows:
        batch.append(row)
        chars += len(row[text]) if text else 0
        if len(batch) >= BATCH_ROWS or chars >= BATCH_CHARS:
            yield pd.DataFrame(batch, columns=columns, dtype=object)
            batch, chars = [], 0
    if batch:
        yield pd.DataFrame(batch, columns=columns, dtype=object)


def _rows(frames: Iterable[pd.DataFrame]) -> Iterator[tuple]:
    for frame in frames:
        yield from zip(*[frame[c].tolist() for c in frame.columns], strict=True)


def _repair(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def edits() -> Iterator[tuple]:
        current, open_one = None, Conversation()
        for conversation, *turn in _rows(frames):
            if open_one.length and conversation != current:
                yield from ((current, *e) for e in open_one.edited())
                open_one.clear()
            current = conversation
            open_one.add(*turn)
        if open_one.length:
            yield from ((current, *e) for e in open_one.edited())

    return _batches(edits(), _EDITED, _EDITED.index("text"))


def _fault(role: Column, text: Column, copy: Column) -> Column:
    return (F.when(~text.rlike(SYMBOLS), "blank").when(copy > 1, "duplicate")
            .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated").otherwise("none"))


def repair_conversations(turns: DataFrame, *, conversation_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row for every edit, those of a conversation in order within one partition.

    ``conversation`` and ``turn`` are given as strings; ``role`` is null for deleted turns,
    ``turn``, ``old_role`` and ``fault`` are null for inserted ones. The turns are shuffled once:
    counting the copies of a turn and ordering the turns are sorts within the same partitions.
    """
    space = F.lit(" ")
    slim = turns.select(F.col(f"`{conversation_col}`").cast("string").alias("conversation"),
                        F.col(f"`{turn_col}`").alias("turn"), F.coalesce(F.col(f"`{role_col}`"), space).alias("role"),
                        F.coalesce(F.col(f"`{text_col}`"), space).alias("text"))
    copies = Window.partitionBy("conversation", "role", "text").orderBy("turn")
    ordered = (slim.repartition("conversation").withColumn("copy", F.row_number().over(copies))
               .sortWithinPartitions("conversation", "turn", "role", "text", "copy"))
    return ordered.select("conversation", F.col("turn").cast("string").alias("turn"), "role", "text",
                          _fault(F.col("role"), F.col("text"), F.col("copy")).alias("fault")
                          ).mapInPandas(_repair, _EDITED_SCHEMA)


_FAULTS = ("blank", "duplicate", "truncated")
_COUNTS = ["gaps", *_FAULTS, "illegal", "cost"]
_REPORT_SCHEMA = "conversation string, " + "".join(f"{c} long, " for c in _COUNTS) + "audit string, repaired_sha256 string"


class _Report:
    """Totals of one conversation's edits."""

    def __init__(self, conversation: str | None):
        self.conversation, self.counts, self.audit, self.digest = conversation, dict.fromkeys(_COUNTS, 0), [], sha256()
        self.turn, self.initial, self.separator = None, None, b""

    def add(self, edit: str, fault: str | None, turn: str | None, old_role: str | None, role: str | None,
            text: str, cost: int) -> None:
        self.audit.append(edit)
        self.counts["cost"] += cost
        if fault in _FAULTS:
            self.counts[fault] += 1
        if old_role is not None:
            if self.initial is not None and self.initial + old_role[:1] not in ("su", "ua", "au"):
                self.counts["illegal"] += 1
            self.initial = old_role[:1]
        if turn is not None:
            if self.turn is not None:
                self.counts["gaps"] += max(0, int(turn) - self.turn - 1)
            self.turn = int(turn)
        if role is not None:
            self.digest.update(self.separator + f"{role}:{text}".encode())
            self.separator = b"\n"

    def row(self) -> tuple:
        return self.conversation, *self.counts.values(), "".join(self.audit), self.digest.hexdigest()


def _report(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def reports() -> Iterator[tuple]:
        current = None
        for conversation, *edit in _rows(frames):
            if current is None or conversation != current.conversation:
                if current:
                    yield current.row()
                current = _Report(conversation)
            current.add(*edit)
        if current:
            yield current.row()

    return _batches(reports(), ["conversation", *_COUNTS, "audit", "repaired_sha256"])


def repair_reports(turns: DataFrame, conversations: DataFrame, *, conversation_col: str = "conv_id",
                   **columns: str) -> DataFrame:
    """Faults, price, edits and digest of the repaired text for each distinct id in ``conversations``.

    ``gaps`` counts the turn numbers missing between the first and the last, and ``illegal`` the
    neighbours that may not follow each other, both before the repair. A conversation without
    turns has zeros, no edits and the digest of an empty text.
    """
    edits = repair_conversations(turns, conversation_col=conversation_col, **columns)
    found = edits.mapInPandas(_report, _REPORT_SCHEMA)
    wanted = conversations.select(F.col(f"`{conversation_col}`").alias("id")).distinct()
    joined = wanted.join(found, F.col("id").cast("string").eqNullSafe(F.col("conversation")), "left")
    return joined.select(F.col("id").alias(conversation_col), *[F.coalesce(c, F.lit(0)).alias(c) for c in _COUNTS],
                         F.coalesce("audit", F.lit("")).alias("audit"),
                         F.coalesce("repaired_sha256", F.lit(sha256().hexdigest())).alias("repaired_sha256"))
