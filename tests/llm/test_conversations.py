"""Repairs against a plain search over all edits. All turns are made up for the test."""

import random
import re
from functools import lru_cache
from hashlib import sha256

import pytest

from cohortlab.llm import conversations
from cohortlab.llm.conversations import Conversation, repair_conversations, repair_reports

FAULTS = ("none", "truncated", "blank", "duplicate")
SCHEMA = "conv_id long, turn long, role string, text string, conversation string, copy int"


def cheapest(turns):
    """The cheapest edits by search from the end, ties to the first in the alphabet."""

    @lru_cache(maxsize=None)
    def search(i, last, inserted):
        found = [(0, "")] if i == len(turns) and last in ("", "a") else []
        follow = {"": "su", "s": "u", "u": "a", "a": "u"}[last]
        choices = []
        if inserted < 2:
            choices.append((2, "I", i, follow[-1], inserted + 1))
        if i < len(turns):
            initial, fault = turns[i]
            choices.append((3, "D", i + 1, last, 0))
            if fault in ("none", "truncated"):
                extra = fault == "truncated"
                choices.append((2 + extra, "R", i + 1, follow[-1], 0))
                if initial and initial in follow:
                    choices.append((extra, "K", i + 1, initial, 0))
        for price, edit, *then in choices:
            rest = search(*then)
            if rest:
                found.append((price + rest[0], edit + rest[1]))
        return min(found, default=None)

    return search(0, "", 0)


def repaired(turns):
    one = Conversation()
    for n, (initial, fault) in enumerate(turns):
        one.add(str(n), initial, "text", fault)
    edits = list(one.edited())
    return sum(e[-1] for e in edits), "".join(e[0] for e in edits), "".join(e[4][:1] for e in edits if e[4] is not None)


def test_random_conversations_get_the_cheapest_edits():
    random.seed(3)
    for _ in range(3000):
        roles = random.choice(["ua", "uas", "u", "uasx"])
        turns = tuple((random.choice(roles), random.choices(FAULTS, [6, 2, 1, 1])[0]) for _ in range(random.randint(1, 14)))
        cost, audit, initials = repaired(turns)
        assert (cost, audit) == cheapest(turns), turns
        assert re.fullmatch("(s?(ua)+)?", initials)


def test_giant_conversations_spill(monkeypatch):
    turns = tuple((random.Random(i).choice("uuas"), "none") for i in range(3 * (1 << 16) + 5))
    want = repaired(turns)
    monkeypatch.setattr(conversations, "SPILL_BYTES", 1000)
    assert repaired(turns) == want
    assert len(want[2]) % 2 == 0 or want[2][0] == "s"


def report(spark, rows, ids=None):
    turns = spark.createDataFrame([(*r, "x", 9) for r in rows], SCHEMA)
    ids = turns if ids is None else spark.createDataFrame([(i,) for i in ids], "conv_id long")
    return {r.conv_id: r for r in repair_reports(turns, ids).collect()}


def test_faults_and_repaired_text(spark):
    got = report(spark, [
        (1, 5, "assistant", "Fine."), (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 1, "user", "Hello?"),
        (1, 3, "assistant", "So it goes"), (1, 4, "user", " \t"), (1, None, "user", None),
        (None, 2, None, "No role. "), (None, 3, "assistant", "Well!  "),
    ], [1, 2, None])
    one = got[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (1, 2, 1, 1, 2)
    # Keeping the cut-off turn and inserting a user turn behind it would cost 12 as well.
    text = "system:Be kind.\nuser:Hello?\nassistant:Fine."
    assert (one.audit, one.cost) == ("DKKDDDK", 4 * 3) and one.repaired_sha256 == sha256(text.encode()).hexdigest()
    assert tuple(got[2])[1:] == (0, 0, 0, 0, 0, 0, "", sha256(b"").hexdigest())
    assert got[None].truncated == 1 and got[None].audit == "RK"


def test_repeats_count_from_the_first_turn_and_long_texts_pass(spark):
    long = "word " * 200_000 + "."
    got = report(spark, [(7, 3, "user", long), (7, 0, "user", long), (7, 1, "assistant", long), (7, 2, "user", "a.")])
    assert got[7].audit == "KKKDI" and got[7].duplicate == 1
    edits = repair_conversations(spark.createDataFrame([(7, 0, "user", long, "x", 9)], SCHEMA)).collect()
    assert [(e.edit, e.role, len(e.text)) for e in edits] == [("K", "user", len(long)), ("I", "assistant", 0)]


def test_an_empty_table(spark):
    assert report(spark, []) == {}


@pytest.mark.parametrize("column", ["turn", "role", "text"])
def test_columns_of_nulls(spark, column):
    rows = [{"conv_id": 1, "turn": t, "role": "user", "text": "Yes.", "conversation": "", "copy": 1} | {column: None} for t in (1, 2)]
    turns = spark.createDataFrame(rows, SCHEMA)
    assert repair_reports(turns, turns).count() == 1
