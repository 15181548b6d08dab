"""Role repair against an exhaustive search, and the rendered text."""

import itertools
import random

import numpy as np

from gavel.llm.chat_roles import _number, cheapest_path, repair_conversations, stretch_costs

LEGAL = {None: {"system", "user"}, "system": {"user"}, "user": {"assistant"}, "assistant": {"user"}}


def least_cost(roles):
    """Try every choice for every row."""
    best = {None: 0}
    for role in roles:
        after = {}
        for before, cost in best.items():
            for new in ("system", "user", "assistant"):
                change = 2 * (new != role)
                ways = [0] * (new in LEGAL[before]) + [1] * (new == before) \
                    + [3 for mid in LEGAL[before] if new in LEGAL[mid]]
                for way in ways:
                    after[new] = min(after.get(new, 10**9), cost + change + way)
        best = after
    return min(best.values())


def test_costs_are_least(spark):
    # Conversations made up for the test: all role orders up to five turns, and one long one.
    names = ["system", "user", "assistant", "tool"]
    talks = [t for n in range(1, 5) for t in itertools.product(names, repeat=n)]
    talks.append(tuple(random.Random(1).choices(names, k=3000)))
    rows = [(c, t, role, f"{c}.{t}") for c, talk in enumerate(talks) for t, role in enumerate(talk)]
    got = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert len(got) == len(rows)
    cost, text = {}, {}
    for r in sorted(got, key=lambda r: (r.conv_id, r.turn)):
        cost[r.conv_id] = cost.get(r.conv_id, 0) + r.cost
        text[r.conv_id] = text.get(r.conv_id, "") + r.rendered
    for c, talk in enumerate(talks):
        assert cost[c] == least_cost(talk)
        turns = [line[2:-2] for line in text[c].splitlines() if line.startswith("<|")]
        assert all(b in LEGAL[a] for a, b in zip([None, *turns], turns, strict=False))
        assert [line for line in text[c].splitlines() if line[:1].isdigit()] == [f"{c}.{t}" for t in range(len(talk))]


def test_stretches_combine():
    roles = [_number(r) for r in ("user", "user", None, "system", "assistant")]
    whole = stretch_costs(roles)
    halves = (stretch_costs(roles[:2])[:, :, None] + stretch_costs(roles[2:])[None]).min(1)
    assert (whole[0] == np.minimum(halves[0], whole.max())).all() and len(cheapest_path(roles)) == 5


def test_odd_rows(spark):
    # Turns made up for the test: repeated, unnumbered and without role or text.
    rows = [(1, 0, "USER ", "a"), (1, 0, "USER ", "a"), (1, 1, None, None), (None, None, "user", "x"), (None, None, None, "y")]
    turns = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn int, role string, text string, part string")
    got = repair_conversations(turns).collect()
    assert {(r.turn, r.role, r.cost) for r in got if r.conv_id == 1} == {(0, "user", 0), (1, "assistant", 2)}
    assert sum(r.conv_id is None for r in got) == 2
    assert repair_conversations(turns.limit(0)).count() == 0
