"""Conversation repair on made-up turns: every repair beats all others of its length, and the odd cases."""

from __future__ import annotations

import itertools
import random
import re

from ratingtide.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, digest string"
SOUND = re.compile(r"(s?(ua)+)?")


def outcome(turns: list[tuple[str, str | None]], audit: str) -> tuple[int, str] | None:
    """Cost and role initials of an edit script that ``cheapest_edits`` may choose; None if it is no repair."""
    at, cost, roles = 0, 0, ""
    for letter in audit:
        follows = {"": "u", "s": "u", "u": "a", "a": "u"}.get(roles[-1:], "")
        if letter == "I":
            roles, cost = roles + follows, cost + 5
            continue
        if at == len(turns):
            return None
        initial, fault = turns[at]
        at += 1
        if letter == "D":
            cost += 2
        elif fault in ("blank", "duplicate"):
            return None
        else:
            roles += initial if letter == "K" else follows
            cost += (letter == "R") + 5 * (fault == "truncated")
    return (cost, roles) if at == len(turns) and SOUND.fullmatch(roles) else None


def test_cheapest_edits_beat_every_other_script():
    rng = random.Random(3)
    for _ in range(60):
        turns = [(rng.choice("suax"), rng.choice([None, None, None, "truncated", "blank"])) for _ in range(rng.randrange(5))]
        scripts = ("".join(s) for n in range(len(turns) + 3) for s in itertools.product("DIKR", repeat=n))
        best = min((found[0], s) for s in scripts if (found := outcome(turns, s)))
        audit = "".join(letter for steps in conversations.cheapest_edits(turns) for letter, _ in steps)
        assert (outcome(turns, audit)[0], audit) == best


def test_repaired_turns_and_report(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "What is a fjord?"), (1, 2, "assistant", "A drowned valley."),
        (2, 5, "user", "And a kelp"), (2, 2, "assistant", "Seaweed."), (2, 2, "assistant", "Seaweed."), (2, None, "user", "Hello!"),
        (3, 0, None, None), (3, 1, "tool", " \t"),
        (None, 0, "user", "Who is there?"), (None, 1, "user", "Nobody. "),
        (4, 7, "assistant", "Yes."),
    ]
    frame = spark.createDataFrame([(*r, "extra") for r in rows], SCHEMA)
    fixed = conversations.repair(frame)
    lines = {}
    for r in fixed.orderBy("position").collect():
        if r.edit != "D":
            lines.setdefault(r.conv_id, []).append((r.role, r.text))
    assert lines == {
        1: [("system", "Be brief."), ("user", "What is a fjord?"), ("assistant", "A drowned valley.")],
        2: [("user", "Hello!"), ("assistant", "Seaweed.")],
        None: [("user", "Who is there?"), ("assistant", "Nobody. ")],
    }
    columns = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    report = {r.conv_id: tuple(r[c] for c in columns) for r in conversations.report(fixed).collect()}
    assert report == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 0, 1, 1, 1, 4, "KKDD"),
        3: (0, 2, 0, 0, 1, 4, "DD"),
        None: (0, 0, 0, 0, 1, 1, "KR"),
        4: (0, 0, 0, 0, 0, 2, "D"),
    }
    assert conversations.report(conversations.repair(frame.limit(0))).count() == 0


def test_a_long_conversation_is_repaired_in_one_walk():
    turns = [("u", None), ("a", None)] * 100_000 + [("u", "duplicate")] + [("u", None), ("a", None)] * 100_000
    letters = "".join(letter for steps in conversations.cheapest_edits(turns) for letter, _ in steps)
    assert letters == "K" * 200_000 + "D" + "K" * 200_000
