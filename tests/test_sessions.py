"""Orders and their sessions, and products viewed together, against plain loops; all clicks and orders are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from itertools import combinations

from stylepulse.operators import sessions as operators
from stylepulse.operators.sessions import link_orders_to_sessions, products_viewed_together
from stylepulse.sources.tables import ddl

NOON = dt.datetime(2026, 3, 2, 12, 0)


def at(seconds: float) -> dt.datetime:
    return NOON + dt.timedelta(seconds=seconds)


def _tables(spark, clicks, orders, lines):
    events = spark.createDataFrame([(ts, ts.date(), user, session, "NA", kind, 1) for ts, user, session, kind in clicks], ddl("web_events"))
    headers = spark.createDataFrame([(i, ts, user, "NA", 0.0) for i, ts, user in orders], ddl("shop_orders"))
    return headers, spark.createDataFrame([(i, 1, q, p, 0.0, 0) for i, q, p in lines], ddl("order_items")), events


def test_orders_take_the_latest_click_within_five_minutes(spark):
    clicks = [
        (at(0), 1, "edge", "purchase"),
        (at(301), 2, "b", "purchase"),
        (at(301), 2, "a", "purchase"),
        (at(301), 2, "a", "purchase"),
        (at(302), 2, "view", "page_view"),
        (at(400), 2, "later", "purchase"),
        (at(10), None, "guest", "purchase"),
        (at(10), 3, None, "purchase"),
        (at(43_199), 4, "midnight", "purchase"),
    ]
    orders = [(10, at(300), 1), (11, at(300.000001), 1), (20, at(301), 2), (20, at(301), 2), (21, at(399), 2), (22, at(400), 2), (30, at(12), None), (31, at(12), 3), (40, at(43_205), 4)]
    lines = [(10, 2, 10.1), (10, 2, 10.1), (20, 1, 5.0)]
    got = {r["order_id"]: (r["session_id"], r["purchase_ts"], r["revenue_gross"]) for r in link_orders_to_sessions(*_tables(spark, clicks, orders, lines)).collect()}
    assert got == {
        10: ("edge", at(0), 40.4),
        11: (None, None, None),
        20: ("a", at(301), 5.0),
        21: ("a", at(301), None),
        22: ("later", at(400), None),
        30: (None, None, None),
        31: (None, None, None),
        40: ("midnight", at(43_199), None),
    }


def test_a_busy_shopper_equals_a_loop(spark):
    rng = random.Random(5)
    clicks = [(at(rng.randrange(4000)), rng.choice([7, 7, 7, 8]), f"s{rng.randrange(90)}", "purchase") for _ in range(1500)]
    orders = [(i, at(rng.randrange(4500)), rng.choice([7, 8])) for i in range(900)]
    got = {r["order_id"]: (r["purchase_ts"], r["session_id"]) for r in link_orders_to_sessions(*_tables(spark, clicks, orders, [(0, 1, 1.0)])).collect()}
    for i, ts, user in orders:
        fits = [(c, s) for c, u, s, _ in clicks if u == user and ts - dt.timedelta(minutes=5) <= c <= ts]
        last = max((c for c, _ in fits), default=None)
        assert got[i] == (last, min((s for c, s in fits if c == last), default=None))


def test_products_viewed_together_equal_a_count_of_all_pairs(spark):
    rng = random.Random(6)
    views = [(f"s{rng.randrange(200)}", int(rng.paretovariate(0.7)) % 150) for _ in range(2500)]
    views += [("everything", p) for p in range(150)] + [("once", 3), ("once", 3), (None, 4), (None, 5), ("x", None), ("x", 999), ("x", 1)]
    events = spark.createDataFrame([(NOON, NOON.date(), 1, s, "NA", "page_view", p) for s, p in views], ddl("web_events"))
    carts = spark.createDataFrame([(NOON, NOON.date(), 1, "c", "NA", "add_to_cart", p) for p in (1, 2)], ddl("web_events"))
    products = spark.createDataFrame([(p, *"abcdef", 1.0) for p in [*range(150), 3, 500]], ddl("products"))
    sessions: dict[str, set[int]] = {}
    for s, p in views:
        if s is not None and p is not None and p < 150:
            sessions.setdefault(s, set()).add(p)
    seen = Counter(p for found in sessions.values() for p in found)
    both = Counter(pair for found in sessions.values() for pair in combinations(sorted(found), 2))
    expected = set()
    for p in seen:
        partners = sorted((-n / (seen[a] + seen[b] - n), a + b - p, n) for (a, b), n in both.items() if p in (a, b))
        expected |= {(p, rank, other, n, -s) for rank, (s, other, n) in enumerate(partners[:10], 1)}
    assert {tuple(r) for r in products_viewed_together(events.union(carts), products).collect()} == expected


def test_pairs_are_counted_in_more_tasks_when_there_are_more(spark, monkeypatch):
    views = [(NOON, NOON.date(), 1, f"s{s}", "NA", "page_view", p) for s in range(3) for p in range(100)]
    baskets = operators.session_baskets(spark.createDataFrame(views * 2, ddl("web_events")))
    assert [len(r.products) for r in baskets.collect()] == [100] * 3
    monkeypatch.setattr(operators, "PAIRS_A_TASK", 100)
    shared = operators.shared_sessions(baskets)
    # 3 * 4950 pairs; sessions that are counted together need no further shuffle.
    assert shared.rdd.getNumPartitions() == 149
    assert [tuple(r) for r in shared.groupBy("shared").count().collect()] == [(3, 4950)]
