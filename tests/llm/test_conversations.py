"""Repair of chat transcripts against a search over all edits.  All turns are made up for the tests."""

from __future__ import annotations

import random
from functools import cache

import pytest

from erp_marts.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string"


def faults(turns):
    """First fault of each turn of one conversation."""
    seen, found = set(), []
    for role, text in turns:
        bare = text.rstrip(" \t\n\x0b\x0c\r")
        found.append("blank" if not bare else "duplicate" if (role, text) in seen
                     else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def cheapest(turns):
    """Least cost, the edits that come first in the alphabet, and the repaired lines."""
    found = faults(turns)

    @cache
    def rest(at, last, inserted):
        """The same from turn ``at`` on, after a role with the initial ``last`` and so many inserts in a row."""
        ways = [(0, "", ())] if at == len(turns) and last in ("", "a") else []
        fitting = "assistant" if last == "u" else "user"

        def way(cost, letter, line, to, role, inserts=0):
            more = rest(to, role, inserts)
            if more:
                ways.append((cost + more[0], letter + more[1], line + more[2]))

        if inserted < 2:
            way(3, "I", (f"{fitting}:",), at, fitting[0], inserted + 1)
        if at < len(turns):
            role, text = turns[at]
            way(4, "D", (), at + 1, last)
            if found[at] not in ("blank", "duplicate"):
                extra = 3 * (found[at] == "truncated")
                if role[:1] == fitting[0] or (role[:1] == "s" and not last):
                    way(extra, "K", (f"{role}:{text}",), at + 1, role[0])
                way(3 + extra, "R", (f"{fitting}:{text}",), at + 1, fitting[0])
        return min(ways, default=None)

    return rest(0, "", 0)


def expected(rows):
    """Per conversation: faults, illegal neighbours, cost, edits and repaired lines."""
    by_id = {}
    for conv, turn, role, text in rows:
        by_id.setdefault(conv, []).append((turn if turn is not None else -1, " " if role is None else role,
                                           " " if text is None else text))
    out = {}
    for conv, turns in by_id.items():
        turns = [(role, text) for _, role, text in sorted(turns, key=lambda t: t[0])]
        found = faults(turns)
        illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        out[conv] = (found.count("blank"), found.count("duplicate"), found.count("truncated"), illegal, *cheapest(turns))
    return out


def actual(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    repairs = conversations.plan_repairs(df)
    lines = {}
    for r in sorted(conversations.repaired_turns(df, repairs).collect(), key=lambda r: (r.place, r.part)):
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    return {r.conv_id: (r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, tuple(lines.get(r.conv_id, ())))
            for r in conversations.audits(repairs).collect()}


def random_rows(seed, conversations_, longest):
    rng = random.Random(seed)
    texts = ["Hi.", "Yes!", "and then", "", " \n", "Why?", "Fine. ", None]
    rows = []
    for conv in range(conversations_):
        for turn in range(rng.randint(1, longest)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None])
            text = rng.choice(texts) if rng.random() < 0.5 else f"Text {rng.random()}" + rng.choice([".", ""])
            rows += [(conv, None if turn == 0 and rng.random() < 0.2 else turn, role, text)] * rng.choice([1, 1, 1, 2])
    return rows


def test_equals_search_over_all_edits(spark):
    rows = random_rows(1, 400, 7)
    assert actual(spark, rows) == expected(rows)


def test_long_conversations_in_blocks(spark, monkeypatch):
    """Blocks of four places: most conversations lie in several, and the result stays the same."""
    monkeypatch.setattr(conversations, "BLOCK_BITS", 2)
    rows = random_rows(2, 60, 9)
    assert actual(spark, rows) == expected(rows)


@pytest.mark.parametrize(("turns", "audit", "cost"), [
    ([("user", "Hi."), ("assistant", "Yes.")], "KK", 0),
    ([("user", "Hi.")], "KI", 3),
    ([("assistant", "Hi.")], "IK", 3),
    ([("user", ""), ("assistant", " ")], "DD", 8),
    ([("system", "Be kind."), ("user", "Hi."), ("user", "Yes.")], "KKR", 3),
])
def test_known_repairs(spark, turns, audit, cost):
    found = actual(spark, [(1, i, *turn) for i, turn in enumerate(turns)])
    assert found[1][4:6] == (cost, audit)


def test_no_turns(spark):
    assert actual(spark, []) == {}


def test_missing_ids_and_extra_columns(spark):
    df = spark.createDataFrame([(None, 0, "user", "Hi.", 7, "x"), (None, 1, "assistant", "Yes.", 8, "y")],
                               SCHEMA + ", block long, place string")
    repairs = conversations.plan_repairs(df)
    assert [(r.conv_id, r.audit) for r in conversations.audits(repairs).collect()] == [(None, "KK")]
    assert conversations.repaired_turns(df, repairs).count() == 2
