"""Jobs whose results are not fixed exactly: the approximate monthly customers and the status roll-back."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from retailstar.plans import jobs
from retailstar.sources.raw import read_table


def _dirs():
    base = os.environ["TEST_DATA_DIR"]
    odd = os.path.join(os.path.dirname(base.rstrip("/")), "odd")
    return [os.path.join(base, "sf0.001"), os.path.join(base, "sf0.01")] + ([odd] if os.path.isdir(odd) else [])


def test_approx_monthly_customers_within_five_percent_of_exact(spark):
    for src in _dirs():
        approx = {r["period"]: (r["identified_customers_approx"], r["anonymous_sessions"])
                  for r in jobs.approx_monthly_active_customers(spark, src).collect()}
        exact = {r["period"]: (r["identified_customers"], r["anonymous_sessions"])
                 for r in jobs.build_mart_active_users(spark, src).where(F.col("period") != "All periods").collect()}
        assert set(approx) == set(exact)
        for period, (est, anon) in approx.items():
            true_ic, true_anon = exact[period]
            assert anon == true_anon
            assert (est == 0) if true_ic == 0 else abs(est - true_ic) <= 0.05 * true_ic


def test_status_as_of_cutoff_after_everything_matches_stored_statuses(spark, small_dir):
    # At a cutoff after every recorded milestone, the rolled-back statuses are the stored ones.
    late = dt.datetime(2030, 1, 1)
    got = jobs.order_status_as_of(spark, small_dir, cutoff=late)
    orders = read_table(spark, small_dir, "sales_order").select("order_id", "status").distinct()
    both = got.join(orders, "order_id")
    assert got.count() == orders.count()
    # Orders whose rows contradict each other (flagged by the lifecycle and payment rules) may differ.
    flagged = jobs.order_state_violations(spark, small_dir).unionByName(
        jobs.payment_count_violations(spark, small_dir)).where(F.col("table_name") == "sales_order") \
        .select(F.col("key").cast("bigint").alias("order_id"))
    differing = both.where(F.col("order_status") != F.col("status")).select("order_id")
    assert differing.join(flagged, "order_id", "left_anti").count() == 0


def test_status_as_of_before_everything_is_empty(spark, small_dir):
    assert jobs.order_status_as_of(spark, small_dir, cutoff=dt.datetime(2020, 1, 1)).count() == 0


def test_status_as_of_never_shows_a_later_milestone(spark, small_dir):
    cutoff = dt.datetime(2024, 12, 31, 23, 59, 59)
    got = jobs.order_status_as_of(spark, small_dir, cutoff=cutoff)
    pay = read_table(spark, small_dir, "payment").groupBy("order_id").agg(F.min("paid_at").alias("paid_at"))
    j = got.join(pay, "order_id", "left")
    paid_later = j.where((F.col("paid_at") > F.lit(cutoff)) | F.col("paid_at").isNull())
    assert paid_later.where(F.col("payment_status").isin("PAID", "REFUNDED")).count() == 0


def test_a_refund_shows_from_the_moment_it_was_reported(spark, medium_dir):
    refund = read_table(spark, medium_dir, "order_milestone").where("kind = 'REFUNDED'").groupBy("order_id") \
        .agg(F.min("happened_at").alias("at"))
    refunded = read_table(spark, medium_dir, "sales_order").where("status = 'REFUNDED'").select("order_id").distinct()
    paid = read_table(spark, medium_dir, "payment").groupBy("order_id").agg(F.min("paid_at").alias("paid_at"))
    case = refund.join(refunded, "order_id").join(paid, "order_id").where("paid_at < at - INTERVAL 1 SECOND") \
        .orderBy("order_id").first()
    before, after = (jobs.order_status_as_of(spark, medium_dir, cutoff=t).where(F.col("order_id") == case.order_id).first()
                     for t in (case["at"] - dt.timedelta(seconds=1), case["at"]))
    assert before.order_status in ("PAID", "FULFILLED") and after.order_status == "REFUNDED"
