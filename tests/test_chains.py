"""Roots of parent links against a walk along each chain."""

from __future__ import annotations

import random

from erp_marts.operators import chains


def walk(parent, key):
    seen, at = {key}, key
    while (up := parent.get(at)) is not None and up not in seen:
        seen.add(up)
        at = up
    return at, len(seen) - 1, up is not None


def check(spark, parent, keys):
    links = spark.createDataFrame([(k // 10, k % 10, p // 10, p % 10) for k, p in parent.items()],
                                  "a long, b long, p_a long, p_b long")
    nodes = spark.createDataFrame([(k // 10, k % 10) for k in keys], "a long, b long")
    known = {k: p for k, p in parent.items() if p in keys}
    got = {10 * r.a + r.b: (10 * r.root_a + r.root_b, r.depth, r.cycle)
           for r in chains.follow_to_root(nodes, links, ["a", "b"]).collect()}
    assert got == {k: walk(known, k) for k in keys}


def test_random_links_with_circles(spark):
    rng = random.Random(5)
    keys = range(400)
    check(spark, {k: rng.choice([k, rng.randrange(500), rng.randrange(500)]) for k in keys if rng.random() < 0.98}, keys)


def test_a_long_chain_and_a_long_circle_take_few_rounds(spark, monkeypatch):
    rounds = []
    whole = chains.stage_copy
    monkeypatch.setattr(chains, "stage_copy", lambda df, purpose: rounds.append(purpose) or whole(df, purpose))
    check(spark, {k: k + 1 for k in range(1000)}, range(1001))
    assert len(rounds) <= 13
    circle = {k: (k + 1) % 300 for k in range(300)} | {k: k - 1 for k in range(300, 420)}
    check(spark, circle, range(420))
    assert len(rounds) <= 60
