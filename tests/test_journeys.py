"""Traffic sources and visit paths on made-up rows: ties, gaps, other events, and accounts with very many of them."""

from __future__ import annotations

import datetime as dt
import random

from retailstar.config import DEFAULT_CONFIG as CFG
from retailstar.operators.journeys import event_paths, order_traffic_source

PATH = ("signup", "view", "click", "purchase")
START = dt.datetime(2024, 3, 1)
hours = lambda h: START + dt.timedelta(hours=h)


def steps(spark, rows):
    events = spark.createDataFrame(rows, "user_id long, ts timestamp_ntz, event_type string")
    found = sorted(event_paths(events, PATH).collect())
    assert [(r.step, r.event_type) for r in found] == list(enumerate(PATH, 1))
    return [r.visits for r in found], found[0].share


def test_visits_end_at_gaps_of_more_than_twelve_hours(spark):
    rows = [(1, hours(0), "signup"), (1, hours(12), "view"), (1, hours(24) + dt.timedelta(microseconds=1), "click"),
            (2, hours(5), "signup"), (2, hours(16), None), (2, hours(27), "view"), (2, hours(27), "click"), (2, hours(27), "purchase")]
    assert steps(spark, rows) == ([2, 2, 1, 1], 2 / 3)


def test_order_ties_case_and_repeats(spark):
    rows = [(1, hours(1), "view"), (1, hours(2), "signup"),  # the view comes too early
            (2, hours(1), "click"), (2, hours(1), "view"), (2, hours(1), "signup"),  # equal times count in any order
            (3, hours(1), "Signup"), (None, hours(1), "signup"), (3, None, "signup")]
    assert steps(spark, rows + rows) == ([2, 1, 1, 0], 2 / 3)
    assert steps(spark, []) == ([0, 0, 0, 0], None)


def test_paths_equal_a_plain_walk(spark):
    rng = random.Random(5)
    rows = [(rng.choice([1, 1, 1, 2, 3]), hours(rng.randint(0, 3000) / 2), rng.choice([*PATH, "error", None])) for _ in range(900)]
    reached = []
    for user in (1, 2, 3):
        last, at = None, 0
        for ts, n in sorted((t, PATH.index(e) if e in PATH else -1) for u, t, e in rows if u == user):
            if last is None or ts - last > dt.timedelta(hours=12):
                reached.append(0)
            reached[-1] += n == reached[-1]
            last = ts
    assert steps(spark, rows)[0] == [sum(r >= n for r in reached) for n in (1, 2, 3, 4)]


def test_each_order_gets_the_latest_session_before_it(spark):
    rng = random.Random(8)
    sessions = [(i, rng.choice([1, 1, 1, 1, 2, None]), hours(rng.randint(0, 400)), rng.choice(["ads", " Ads ", None])) for i in range(300)]
    orders = [(i, rng.choice([1, 1, 2, 3]), rng.choice([1, 1, 2]), hours(rng.randint(0, 500))) for i in range(200)]
    o = spark.createDataFrame(orders + orders[:20], "order_id long, customer_id long, channel_id long, order_date timestamp_ntz")
    s = spark.createDataFrame(sessions + sessions[:20], "session_id long, customer_id long, started_at timestamp_ntz, source string")
    expected = []
    for i, c, channel, at in orders:
        before = [(t, n, src) for n, who, t, src in sessions if who == c and t <= at]
        best = max(before, key=lambda b: b[:2], default=(None, None, None))
        expected += [(i, best[1], best[2], best[0])] if channel == 1 else []
    assert sorted(map(tuple, order_traffic_source(o, s, CFG).collect())) == expected
