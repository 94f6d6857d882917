"""Stored summaries and versions: ranges of days, the order backlog by the hour, and differences between extracts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from retailstar.operators import activity_ranges, versions
from retailstar.operators.sales_patterns import categories_below
from retailstar.plans import analyses, jobs
from retailstar.sources.raw import RawExtract

DAY = dt.date(2024, 3, 1)
day = lambda n: DAY + dt.timedelta(days=n)


def test_blocks_make_up_every_range_exactly(spark):
    ranges = [(a, a + n) for a in (8800, 8801, 8959, 8960) for n in (*range(0, 40), 255, 256, 700)]
    df = spark.createDataFrame(ranges, "a int, z int").select("a", "z", activity_ranges._blocks(F.col("a"), F.col("z")).alias("b"))
    for r in df.collect():
        days = [d for b in r.b for d in range(b.block << b.level, (b.block + 1) << b.level)]
        assert sorted(days) == list(range(r.a, r.z + 1))
        assert len(r.b) <= 2 * activity_ranges.LEVELS + 3


@pytest.mark.parametrize("size, allowed", [(14, 0), (10, 0.12)])
def test_ranges_of_days_match_exact_counts(spark, monkeypatch, size, allowed):
    monkeypatch.setattr(activity_ranges, "SKETCH_SIZE", size)
    sessions = spark.range(20_000).selectExpr(
        "id AS session_id", "CASE WHEN id % 5 > 0 THEN id * 7919 % (3000 + id % 40 * 50) END AS customer_id",
        "TIMESTAMP_NTZ'2024-03-01 10:00:00' + make_dt_interval(cast(id % 40 AS int)) AS started_at")
    sessions = sessions.union(sessions.where("session_id < 500"))
    customers = spark.range(4500).withColumnRenamed("id", "customer_id")
    rows = [(r.session_id, r.customer_id if r.customer_id is not None and r.customer_id < 4500 else None, r.started_at.date())
            for r in sessions.distinct().collect()]
    ranges = [(day(a), day(z)) for a, z in ((0, 0), (3, 9), (20, 39), (-5, 2), (50, 60))]
    found = activity_ranges.active_in_ranges(activity_ranges.daily_summaries(sessions, customers), spark.createDataFrame(ranges, "first_day date, last_day date"))
    found = {(r.first_day, r.last_day): r for r in found.collect()}
    for first, last in ranges:
        before = first - (last - first) - dt.timedelta(days=1)
        now = {c for _, c, d in rows if first <= d <= last and c is not None}
        earlier = {c for _, c, d in rows if before <= d < first and c is not None}
        r = found[first, last]
        assert abs(r.active_customers - len(now)) <= allowed * len(now)
        assert abs(r.returning_customers - len(now & earlier)) <= allowed * len(now | earlier)
        assert r.anonymous_sessions == sum(c is None and first <= d <= last for _, c, d in rows)


def test_stored_summaries_answer_without_sessions(spark, small_dir, tmp_path):
    root = str(tmp_path / "summaries")
    every = analyses.active_users_any_range(spark, small_dir, root=root)
    asked = spark.createDataFrame([(dt.date(2025, 9, 3), dt.date(2025, 9, 30))], "first_day date, last_day date")
    again = analyses.active_users_any_range(spark, str(tmp_path / "no such extract"), asked, root)
    assert again.collect() == every.join(asked, ["first_day", "last_day"]).collect()


def test_backlog_equals_the_statuses_at_that_hour(spark, small_dir):
    waiting = {r.moment: tuple(r)[1:] for r in analyses.order_backlog(spark, small_dir).collect()}
    assert len(waiting) == 15_336
    for at in (dt.datetime(2024, 1, 1), dt.datetime(2024, 7, 9, 15), dt.datetime(2024, 12, 2, 7), dt.datetime(2025, 9, 30, 23)):
        s = jobs.order_status_as_of(spark, small_dir, at)
        paid = F.col("order_status") == "PAID"
        expected = s.agg(F.count_if(F.col("order_status") == "CREATED"), F.count_if(paid & (F.col("shipment_status") == "READY")),
                         F.count_if(paid & (F.col("shipment_status") == "SHIPPED"))).first()
        assert waiting[at] == tuple(expected)


def test_only_ranges_that_differ_are_read(spark, tmp_path):
    rows = [(i, f"v{i}", None if i % 3 else i) for i in range(0, 1000, 2)]
    changed = [r for r in rows if r[0] != 500] + [(501, "new", None)]
    changed[3] = (6, "v6", None)
    changed[5] = (10, None, 10)
    schema = "id long, text string, n long"
    a, b = (spark.createDataFrame(r, schema) for r in (rows + rows[:9], changed[::-1]))
    width = versions.range_width(a, "id", 10)
    for name, df in (("a", a), ("b", b), ("empty", a.limit(0))):
        versions.store_version(df, f"{tmp_path}/{name}", "id", width)
    difference = lambda x, y: sorted(map(tuple, versions.version_difference(spark, f"{tmp_path}/{x}", f"{tmp_path}/{y}", "id").collect()))
    assert difference("a", "b") == [(6, "changed", ["n"]), (10, "changed", ["text", "n"]), (500, "removed", None), (501, "added", None)]
    assert [(i, c) for i, c, _ in difference("b", "a")] == [(6, "changed"), (10, "changed"), (500, "added"), (501, "removed")]
    assert difference("a", "a") == difference("empty", "empty") == [] and len(difference("empty", "a")) == 500
    assert versions.differing_ranges(spark, f"{tmp_path}/a", f"{tmp_path}/b") == [0, 5]
    plan = versions.version_difference(spark, f"{tmp_path}/a", f"{tmp_path}/b", "id")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [range" in plan


def test_categories_below_follow_deep_trees_and_cycles(spark):
    rows = [(1, None), (2, 1), (3, 2), (4, 3), (5, 4), (10, 12), (11, 10), (12, 11), (13, 10), (20, 99), (30, 30)]
    below = categories_below(spark.createDataFrame(rows, "category_id long, parent_id long"))
    found = {}
    for r in below.collect():
        found.setdefault(r.top, []).append(r.category_id)
    ring = [10, 11, 12, 13]
    assert {k: sorted(v) for k, v in found.items()} == {1: [1, 2, 3, 4, 5], 2: [2, 3, 4, 5], 3: [3, 4, 5], 4: [4, 5], 5: [5], 10: ring, 11: ring,
                                                        12: ring, 13: [13], 20: [20], 30: [30]}


def test_a_planted_drop_and_peak_are_found(spark, small_dir):
    from retailstar.config import DEFAULT_CONFIG as CFG
    from retailstar.operators.sales_patterns import sales_anomalies
    # Made-up sales: 100 or a little more every day but for Sundays, when the shop is closed, and two odd days.
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=n) for n in range(639)]
    amount = lambda d: 9000 if d == dt.date(2024, 8, 7) else 100 + d.day % 4
    orders = spark.createDataFrame([(n, dt.datetime.combine(d, dt.time(9)), 1, "PAID", amount(d)) for n, d in enumerate(days)
                                    if d.weekday() < 6 and d != dt.date(2025, 2, 5)],
                                   "order_id long, order_date timestamp_ntz, channel_id long, status string, total_amount int")
    orders = orders.withColumn("total_amount", F.col("total_amount").cast("decimal(12,2)"))
    found = {(r.calendar_date, r.direction) for r in sales_anomalies(orders, CFG, threshold=20).collect()}
    assert found == {(dt.date(2024, 8, 7), "peak"), (dt.date(2025, 2, 5), "drop")}
