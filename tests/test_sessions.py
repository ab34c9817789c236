"""Sessions and gap-based visits, checked against brute force on made-up logs."""

import datetime as dt
import random

from cartlens.operators import sessions, visits
from tests.conftest import T0, as_tuples, event, events


def test_one_funnel_session(spark):
    rows = [event(0, "view"), event(2, "cart"), event(5, "purchase")]
    (s,) = sessions.session_outcomes(events(spark, rows)).collect()
    assert (s.session_duration_seconds, s.session_type) == (5, "purchase")
    (h,) = sessions.session_duration_histogram(events(spark, rows)).collect()
    assert (h.range_start_seconds, h.ranges, h.purchase, h.cart_view_only, h.view_only) == (
        5, "0.0 - 0.0 minutes", 1, 0, 0,
    )


def test_each_session_gets_one_label_and_histogram_adds_up(spark, odd):
    ev = spark.read.parquet(f"{odd}/shop_events.parquet")
    out = sessions.session_outcomes(ev)
    n = ev.where("user_session is not null").select("user_session").distinct().count()
    assert out.count() == n
    hist = sessions.duration_histogram(out).collect()
    timed = out.where("session_duration_seconds is not null").count()
    assert sum(r.purchase + r.cart_view_only + r.view_only for r in hist) == timed


def test_null_sessions_form_one_duration_row(spark):
    rows = [event(0, session=None), event(30, session=None), event(10, session="a")]
    got = dict(as_tuples(sessions.session_durations(events(spark, rows))))
    assert got == {None: 30, "a": 0}


def test_session_user_conflicts(spark):
    rows = [event(0, user=1, session="a"), event(1, user=2, session="a"), event(2, user=1, session="a"),
            event(3, user=3, session="b"), event(4, user=None, session="c"), event(5, user=4, session="c")]
    assert as_tuples(sessions.session_user_conflicts(events(spark, rows))) == [("a", 2, 3)]


def brute_force_visits(rows, gap):
    by_user = {}
    for r in rows:
        if r[0] is not None:
            by_user.setdefault(r[7], []).append(r)
    out = []
    for user, evs in by_user.items():
        evs.sort(key=lambda r: r[0])
        current = []
        for r in evs:
            if current and (r[0] - current[-1][0]).total_seconds() > gap:
                out.append(current)
                current = []
            current.append(r)
        out.append(current)
    result = []
    for v in out:
        user = v[0][7]
        result.append((user, v[0][0], v[-1][0], len(v), len({r[8] for r in v if r[8] is not None})))
    numbered = []
    for user in sorted({r[0] for r in result}, key=lambda u: (u is None, u)):
        mine = sorted([r for r in result if r[0] == user], key=lambda r: r[1])
        numbered += [(user, i + 1, *r[1:]) for i, r in enumerate(mine)]
    return sorted(numbered, key=lambda r: (r[0] is None, r[0], r[1]))


def test_visits_match_brute_force(spark):
    rng = random.Random(4)
    rows = []
    for _ in range(1500):
        user = rng.choice([1, 2, 3, None, 509999999, 509999999, 509999999])
        t = T0 + dt.timedelta(seconds=rng.choice([rng.randrange(0, 400000), rng.randrange(0, 4000) * 900]))
        rows.append(event(t, user=user, session=rng.choice(["a", "b", None, "c"])))
    # Exactly the gap apart stays one visit; one second more splits.
    rows += [event(0, user=77), event(1800, user=77), event(3601, user=77), event(3601, user=77)]
    rows += [event(T0, user=78, session=None)]
    got = sorted(as_tuples(visits.sessionize_by_gap(events(spark, rows, partitions=5))),
                 key=lambda r: (r[0] is None, r[0], r[1]))
    assert got == brute_force_visits(rows, 1800)
    assert [r for r in got if r[0] == 77] == [(77, 1, T0, T0 + dt.timedelta(seconds=1800), 2, 1),
                                             (77, 2, T0 + dt.timedelta(seconds=3601), T0 + dt.timedelta(seconds=3601), 2, 1)]


def test_removed_products_are_not_left_in_the_cart(spark):
    rows = [
        event(0, "cart", 1, price="5.00", session="a"),
        event(1, "cart", 1, price="6.00", session="a"),
        event(2, "remove_from_cart", 1, price="6.00", session="a"),
        event(3, "cart", 2, price="3.00", session="a"),
        event(4, "cart", 1, session="b"),
        event(5, "remove_from_cart", 1, session="b"),
        event(6, "remove_from_cart", 1, session="b"),
    ]
    (row,) = sessions.abandoned_cart_sessions(events(spark, rows)).collect()
    assert (row.sessions, row.cart_events, str(row.cart_value)) == (1, 2, "9.00")
