"""Alerts for unpaid orders from made-up files that arrive one after the other."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from retailstar.sources.raw import RAW_SCHEMAS
from retailstar.streaming.payment_terms import UNPAID_ORDER_ALERTS_SQL, alerts, unpaid_order_alerts, watch_payments
from retailstar.streaming.activity import read_stream
from tests.compare import compare

START = dt.datetime(2024, 3, 1, 12)
after = lambda hours: START + dt.timedelta(hours=hours)


def test_alerts_are_withdrawn_when_a_timely_payment_arrives_late(spark, tmp_path):
    def arrive(table, rows):
        spark.createDataFrame(rows, RAW_SCHEMAS[table]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/raw/{table}")

    def unpaid(at=after(200)):
        watch_payments(spark, *(read_stream(spark, f"{tmp_path}/raw", t, max_files=1) for t in ("sales_order", "payment")), f"{tmp_path}/state")
        return sorted(r.order_id for r in alerts(spark, f"{tmp_path}/state", at).collect())

    order = lambda i, at=START: (i, 1, 1, None, at, None, 1, "CREATED", "ARS", *[Decimal("1.00")] * 4)
    paid = lambda i, order_id, at: (i, order_id, "CARD", "PAID", Decimal("1.00"), at, None)
    arrive("sales_order", [order(1), order(2), order(3), order(3)])
    arrive("payment", [paid(1, 1, after(72)), paid(2, 2, after(73)), paid(3, 9, after(1))])
    assert unpaid() == [2, 3] and unpaid() == [2, 3]
    assert unpaid(after(71)) == []  # no term has ended yet
    arrive("payment", [paid(4, 3, after(-5)), paid(5, 3, None)])
    arrive("sales_order", [order(9), order(10, after(150)), order(2)])
    assert unpaid() == [2] and unpaid(after(300)) == [2, 10]


def test_both_tables_as_one_batch_match_sql(spark, small_dir, tmp_path):
    ok, message = compare(unpaid_order_alerts(spark, small_dir, str(tmp_path)), UNPAID_ORDER_ALERTS_SQL, small_dir)
    assert ok, message
