"""Baskets, paths, moves and label periods against direct computations on hand-made events."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from cartlens.operators import history, journeys
from tests.conftest import event, events


def test_baskets_match_a_direct_count(spark):
    rng = random.Random(1)
    baskets = {user: set(rng.sample(range(1, 9), rng.randint(1, 5))) for user in range(40)}
    rows = [event(t, "purchase", p, user=u, session=f"s{t}") for t, (u, b) in enumerate(baskets.items()) for p in b for _ in range(2)]
    rows += [event(0, "view", 1, user=99), event(0, "Purchase", 2, user=98)]
    sets = Counter(frozenset(c) for b in baskets.values() for n in range(1, 6) for c in combinations(sorted(b), n))
    want = {}
    for items, n in sets.items():
        if len(items) > 1 and n >= max(2, 0.1 * 40):
            for p in items:
                confidence = n / sets[items - {p}]
                want[tuple(sorted(items - {p})), p] = (n, n / 40, confidence, confidence / (sets[frozenset([p])] / 40))
    got = {(tuple(r[0]), r[1]): tuple(r)[2:] for r in journeys.baskets_bought_together(events(spark, rows, 3), share=0.1).collect()}
    assert any(len(rest) > 1 for rest, _ in want) and got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k]) for k in want)
    assert journeys.baskets_bought_together(events(spark, [])).count() == 0


def follows(steps, path):
    """Whether some rows lie in the path's categories, each strictly later than the one before."""
    last = -1
    for category in path:
        later = [t for t, c in steps if c == category and t > last]
        if not later:
            return False
        last = min(later)
    return True


def test_paths_match_a_direct_search(spark):
    rng = random.Random(2)
    rows, sessions = [], defaultdict(list)
    for s in range(30):
        end = rng.randint(2, 8)
        for t in range(end + 3):
            category = rng.choice([1, 1, 2, 3])
            kind = "purchase" if t == end else "view"
            rows += [event(t // 2 * 2 if t < end else t, kind, category=category, session=f"s{s}")] * rng.randint(1, 2)
            if t <= end:
                sessions[s].append((t // 2 * 2 if t < end else t, category))
    rows += [event(t, "view", category=t % 3, session="unsold") for t in range(9)] + [event(1, "purchase", session=None)]
    want, least, paths = {}, 3, [(c,) for c in (1, 2, 3)]
    while paths:
        paths = [(*p, c) for p in paths for c in (1, 2, 3) if c != p[-1]]
        counts = {p: sum(follows(steps, p) for steps in sessions.values()) for p in paths}
        paths = [p for p, n in counts.items() if n >= least]
        want |= {p: (counts[p], counts[p] / 30) for p in paths}
    got = {tuple(r[0]): tuple(r)[1:] for r in journeys.common_paths_to_purchase(events(spark, rows, 4), share=0.1).collect()}
    assert max(map(len, want)) > 2 and got.keys() == want.keys()
    assert all(got[p] == pytest.approx(want[p]) for p in want)


def test_ranks_solve_their_equations(spark):
    rng = random.Random(3)
    rows = [event(t, product=min(int(rng.expovariate(0.2)), 25), session=f"s{s}") for s in range(60) for t in range(rng.randint(1, 9))]
    rows += [event(9999, product=77, session="s1"), event(5, product=78, session=None), event(1, product=79, session="alone")]
    moves = Counter()
    for s in {r[8] for r in rows} - {None}:
        seen = [p for _, p in sorted((r[0], r[2]) for r in rows if r[8] == s)]
        moves.update((a, b) for a, b in zip(seen, seen[1:]) if a != b)
    names = sorted({p for pair in moves for p in pair})
    flow = np.zeros((len(names), len(names)))
    for (a, b), n in moves.items():
        flow[names.index(b), names.index(a)] = n
    out = flow.sum(0)
    flow = np.where(out > 0, flow / np.maximum(out, 1), 1 / len(names))
    want = np.linalg.solve(np.eye(len(names)) - 0.85 * flow, np.full(len(names), 0.15 / len(names)))
    got = {r["product_id"]: r for r in journeys.product_transition_rank(events(spark, rows, 3)).collect()}
    assert sorted(got) == names and got[77]["moves_out"] == 0
    assert [got[p]["rank"] for p in names] == pytest.approx(want.tolist(), rel=1e-3)
    assert math.isclose(sum(r["rank"] for r in got.values()), 1, rel_tol=1e-3)
    assert journeys.product_transition_rank(events(spark, rows[-2:])).count() == 0


def test_labels_hold_until_the_next_change(spark):
    day = 86400
    rows = [event(0, product=1, category=5, brand="a"), event(10, product=1, category=5, brand="a"), event(day, product=1, category=6, brand=None)]
    rows += [event(day, product=1, category=6, brand="b"), event(3 * day, product=1, category=5, brand="a"), event(4 * day, product=1, category=5, brand="a")]
    found = history.label_periods(events(spark, rows * 2, 3)).orderBy("since").collect()
    assert [(r["category_id"], r["brand"]) for r in found] == [(5, "a"), (6, "b"), (5, "a")]
    assert found[0]["since"] is None and found[0]["until"] == found[1]["since"] and found[2]["until"] is None
