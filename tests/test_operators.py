"""Operators on small hand-built rows: keys, facts, rules with planted defects, business rules.

All customers, orders, sessions and amounts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retailstar.config import DEFAULT_CONFIG as CFG
from retailstar.functions.measures import pct_2dp, ratio_2dp, to_cents
from retailstar.operators import business_rules as BR
from retailstar.operators import quality as DQ
from retailstar.operators.facts import checked_copies
from retailstar.operators.keys import frequent_keys, lookup, lookup_hot_first, surrogate_key
from retailstar.operators.marts import customer_months, mart_active_users, mart_ticket_cube
from retailstar.sources.raw import RAW_SCHEMAS, RawExtract


class FakeRaw(dict):
    """A raw extract made of in-memory frames (missing tables are empty)."""

    repeats_removed = False
    once = RawExtract.once

    def __init__(self, spark, **tables):
        super().__init__()
        for name, schema in RAW_SCHEMAS.items():
            rows = tables.get(name, [])
            self[name] = spark.createDataFrame(rows, schema)


def keys(df):
    return sorted((r["rule"], r["key"]) for r in df.collect())


def T(s):
    return dt.datetime.fromisoformat(s)


# Keys -------------------------------------------------------------------------------------

@pytest.mark.parametrize("buckets", [1, 4, 16])
def test_surrogate_key_equals_global_row_number(spark, buckets):
    ids = [5, 1_000_000_007, 42, 7, 999, 3, 10**12, 8, 64, 65]
    df = spark.createDataFrame([(i, f"n{i}") for i in ids], "id bigint, name string").repartition(3)
    got = {r["id"]: r["k"] for r in surrogate_key(df, "id", "k", buckets=buckets).collect()}
    assert got == {i: n for n, i in enumerate(sorted(ids), start=1)}


def test_surrogate_key_rejects_repeated_id(spark):
    df = spark.createDataFrame([(1,), (2,), (2,)], "id bigint")
    with pytest.raises(Exception, match="repeated natural key"):
        surrogate_key(df, "id", "k", buckets=2).collect()


def test_lookup_keeps_null_and_unknown_keys(spark):
    fact = spark.createDataFrame([(1, 10), (2, None), (3, 99), (4, 10)], "id bigint, fk bigint")
    dim = spark.createDataFrame([(10, 100)], "fid bigint, key int")
    got = {r["id"]: r["key"] for r in lookup(fact, "fk", dim, "fid", {"key": "key"}).collect()}
    assert got == {1: 100, 2: None, 3: None, 4: 100}


def test_lookup_with_hot_keys_matches_plain_join(spark):
    # One made-up key holds most rows, as a shared account would.
    rows = [(i, 7 if i % 3 else (i % 11) + 100) for i in range(600)] + [(1000, None), (1001, 55)]
    fact = spark.createDataFrame(rows, "id bigint, fk bigint")
    dim = spark.createDataFrame([(7, 70)] + [(k, k * 10) for k in range(100, 111)], "fid bigint, key int")
    hot = frequent_keys(fact, "fk", min_share=0.2, fraction=1.0)
    assert hot == [7]
    got = {r["id"]: r["key"] for r in lookup(fact, "fk", dim, "fid", {"key": "key"}, hot_keys=hot).collect()}
    assert len(got) == len(rows)
    assert all(got[i] == (70 if fk == 7 else (fk * 10 if fk is not None and fk >= 100 else None)) for i, fk in rows)


def test_lookup_hot_first_resolves_hot_and_cold_keys(spark):
    fact = spark.createDataFrame([(1, 10), (2, 10), (3, 20), (4, None), (5, 99)], "id bigint, fk bigint")
    dim = spark.createDataFrame([(10, "store"), (20, "home")], "fid bigint, label string")
    hot = dim.where("fid = 10")
    got = {r["id"]: r["label"] for r in lookup_hot_first(fact, "fk", dim, "fid", {"label": "label"}, hot).collect()}
    assert got == {1: "store", 2: "store", 3: "home", 4: None, 5: None}


def test_checked_copies_removes_exact_repeats_and_rejects_conflicts(spark):
    ok = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "id bigint, v string")
    assert sorted(r["id"] for r in checked_copies(ok, "id", "t").collect()) == [1, 2]
    bad = spark.createDataFrame([(1, "a"), (1, "b")], "id bigint, v string")
    with pytest.raises(Exception, match="different rows share"):
        checked_copies(bad, "id", "t").collect()


# Exact rounding ---------------------------------------------------------------------------

def test_ratio_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("0.05"), 2), (Decimal("100.00"), 3), (Decimal("0.00"), 0)],
                               "s decimal(22,2), n bigint")
    got = [r[0] for r in df.select(ratio_2dp(to_cents("s"), F.col("n"))).collect()]
    assert got == [0.03, 33.33, None]


def test_pct_rounds_on_exact_value(spark):
    df = spark.createDataFrame([(1, 8), (-1, 8), (2, 3)], "d bigint, r bigint")
    assert [r[0] for r in df.select(pct_2dp(F.col("d"), F.col("r"))).collect()] == [12.5, -12.5, 66.67]


# Marts ------------------------------------------------------------------------------------

def test_ticket_cube_keeps_null_province_apart_from_subtotal(spark):
    daily = spark.createDataFrame(
        [(20240105, 1, 1, 2, Decimal("300.00")), (20240106, 1, None, 1, Decimal("50.00"))],
        "date_key int, channel_key int, province_key int, orders bigint, sales_gross decimal(22,2)")
    prov = spark.createDataFrame([(1, 1, "North", "N")], "province_key int, province_id bigint, name string, code string")
    cube = {(r["period"], r["channel"], r["province"]): (r["orders"], r["avg_ticket"])
            for r in mart_ticket_cube(daily, prov, CFG).collect()}
    assert cube[("All periods", "All channels", "All provinces")] == (3, pytest.approx(350 / 3))
    assert cube[("2024-01", "Online store", None)] == (1, 50.0)
    assert cube[("2024-01", "Online store", "North")] == (2, 150.0)
    # Eight groupings over one period, one channel and two province values (one of them NULL).
    assert len(cube) == 12


def test_ticket_cube_on_no_sales_has_one_total_row(spark):
    daily = spark.createDataFrame([], "date_key int, channel_key int, province_key int, orders bigint, "
                                      "sales_gross decimal(22,2)")
    prov = spark.createDataFrame([], "province_key int, province_id bigint, name string, code string")
    rows = mart_ticket_cube(daily, prov, CFG).collect()
    assert [(r["period"], r["orders"], r["sales"], r["avg_ticket"]) for r in rows] == [("All periods", 0, None, None)]


def test_active_users_whole_period_is_not_a_sum_of_months(spark):
    s = spark.createDataFrame([(20240101, 7), (20240201, 7), (20240201, None), (20240202, None)],
                              "date_key int, customer_key int")
    got = {r["period"]: (r["identified_customers"], r["anonymous_sessions"], r["active_users"])
           for r in mart_active_users(customer_months(s, "customer_key"), CFG).collect()}
    assert got == {"2024-01": (1, 0, 1), "2024-02": (1, 2, 3), "All periods": (1, 2, 3)}


# Source rules with planted defects --------------------------------------------------------

def order(oid, cust=1, ch=1, store=None, when="2024-03-04 11:00:00", ship=2001, status="PAID", sub="100.00",
          tax="21.00", fee="0.00", total="121.00", billing=None):
    return (oid, cust, ch, store, T(when), billing, ship, status, "ARS", Decimal(sub), Decimal(tax), Decimal(fee),
            Decimal(total))


def test_order_amount_rules_flag_only_planted_errors(spark):
    raw = FakeRaw(spark, sales_order=[
        order(1), order(2, tax="21.02"), order(3, total="121.01"), order(4, total="121.02"),
        order(5, sub="100.00", tax="21.00", fee="0.00", total="121.00")])
    assert keys(DQ.order_amount_violations(raw, CFG)) == [("tax_matches_rate", "2"), ("total_formula", "2"),
                                                          ("total_formula", "4")]


def test_store_hours_boundaries(spark):
    raw = FakeRaw(spark, sales_order=[
        order(1, ch=2, store=1, when="2024-03-04 20:59:59"), order(2, ch=2, store=1, when="2024-03-04 21:00:00"),
        order(3, ch=2, store=1, when="2024-03-10 12:00:00"),  # a Sunday
        order(4, ch=2, store=1, when="2024-05-01 12:00:00"),  # a holiday
        order(5, ch=1, when="2024-03-10 03:00:00")])
    assert [k for _, k in keys(DQ.store_hours_violations(raw, CFG))] == ["2", "3", "4"]


def test_order_in_session_bounds_and_open_sessions(spark):
    raw = FakeRaw(spark, sales_order=[
        order(1, cust=1, when="2024-03-04 10:00:00"), order(2, cust=1, when="2024-03-04 10:30:00"),
        order(3, cust=1, when="2024-03-04 10:30:01"), order(4, cust=2, when="2024-06-01 00:00:00"),
        order(5, cust=3, when="2024-03-04 12:00:00"), order(6, cust=1, when="2024-03-04 13:59:00")],
        web_session=[
            (1, 1, T("2024-03-04 10:00:00"), T("2024-03-04 10:30:00"), "ads", "mobile"),
            (2, 1, T("2024-03-04 09:00:00"), T("2024-03-04 14:00:00"), "ads", "mobile"),
            (3, 2, T("2024-01-01 00:00:00"), None, "direct", "desktop"),
            (4, 3, T("2024-03-04 12:00:01"), T("2024-03-04 12:30:00"), "direct", "desktop")])
    # Session 2 spans hours 09..14 of customer 1: orders 1, 2, 3 and 6 fall inside it.
    assert [k for _, k in keys(DQ.online_orders_without_session(raw, CFG))] == ["5"]


def test_order_in_session_needs_an_earlier_bucket_carry(spark):
    raw = FakeRaw(spark, sales_order=[order(1, cust=1, when="2024-03-05 08:00:00"),
                                      order(2, cust=1, when="2024-03-06 08:00:00")],
                  web_session=[(1, 1, T("2024-03-04 22:00:00"), T("2024-03-05 09:00:00"), "ads", "mobile")])
    assert [k for _, k in keys(DQ.online_orders_without_session(raw, CFG))] == ["2"]


def test_channel_and_fee_rules(spark):
    raw = FakeRaw(
        spark,
        retail_store=[(1, "Shop", 10)],
        address=[(10, "l", None, "c", 1, "0100", "AR", T("2020-01-01 00:00:00")),
                 (2001, "l", None, "c", 2, "0200", "AR", T("2020-01-01 00:00:00"))],
        sales_order=[order(1, ch=2, store=1, ship=10), order(2, ch=2, store=1, ship=10, fee="1500.00"),
                     order(3, ch=1, ship=10), order(4, ch=1, store=1), order(5, ch=1, fee="1500.00"),
                     order(6, ch=1, fee="1200.00"), order(7, ch=1, fee="1500.00", sub="45000.00")],
        shipment=[(1, 1, "Carrier", None, "READY", None, None)])
    assert keys(DQ.channel_rule_violations(raw, CFG)) == [
        ("carry_out_not_shipped", "1"), ("carry_out_not_shipped", "2"), ("online_not_sent_to_store", "3"),
        ("store_null_iff_online", "4")]
    assert [k for _, k in keys(DQ.shipping_fee_violations(raw, CFG))] == ["6", "7"]


def test_payment_rules(spark):
    raw = FakeRaw(
        spark,
        sales_order=[order(1, ch=1), order(2, ch=2, store=1, when="2024-03-04 11:00:00")],
        payment=[(1, 1, "CARD", "PAID", Decimal("121.00"), T("2024-03-04 11:02:00"), "r1"),
                 (2, 1, "CASH", "PAID", Decimal("121.00"), T("2024-03-04 10:59:00"), None),
                 (3, 2, "CASH", "PAID", Decimal("121.00"), T("2024-03-04 11:05:00"), None),
                 (4, 2, "CARD", "PAID", Decimal("121.00"), T("2024-03-04 11:05:01"), ""),
                 (5, 2, "CARD", "PENDING", Decimal("121.00"), None, "x")])
    assert keys(DQ.payment_field_violations(raw, CFG)) == [
        ("method_allowed_for_channel", "2"), ("paid_after_order", "2"), ("payment_fields_match_status", "4"),
        ("payment_fields_match_status", "5"), ("store_payment_immediate", "4")]


def test_quality_report_lists_passing_rules_and_samples(spark):
    raw = FakeRaw(spark, sales_order=[order(1), order(2, tax="30.00"), order(3, tax="30.00")])
    report = {r["rule"]: r for r in DQ.quality_report(DQ.order_amount_violations(raw, CFG), CFG).collect()}
    assert report["tax_matches_rate"]["passed"] is False and report["tax_matches_rate"]["cases"] == 2
    assert report["tax_matches_rate"]["sample_keys"] == ["2", "3"]
    assert report["primary_key"]["passed"] is True and report["primary_key"]["sample_keys"] == []


# Business rules ---------------------------------------------------------------------------

def test_business_day_offsets_skip_weekends_and_holidays(spark):
    days = spark.createDataFrame([(dt.date(2024, 12, 24),), (dt.date(2024, 12, 28),)], "calendar_date date")
    got = {(r["calendar_date"], r["n"]): r["result_date"] for r in BR.business_day_offsets(days, 2, CFG).collect()}
    assert got[(dt.date(2024, 12, 24), 1)] == dt.date(2024, 12, 26)
    assert got[(dt.date(2024, 12, 28), 0)] == dt.date(2024, 12, 28)
    assert got[(dt.date(2024, 12, 28), 1)] == dt.date(2024, 12, 30)
    assert got[(dt.date(2024, 12, 28), 2)] == dt.date(2024, 12, 31)


def test_add_business_days_over_a_holiday_weekend(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 24),), (dt.date(2025, 4, 30),)], "d date")
    got = [tuple(r) for r in df.select(BR.add_business_days(F.col("d"), 0, CFG),
                                       BR.add_business_days(F.col("d"), 3, CFG)).collect()]
    # 2024-12-24 + 3: skip Christmas and the weekend. 2025-04-30 + 3: skip 1 May and the weekend.
    assert got == [(dt.date(2024, 12, 24), dt.date(2024, 12, 30)), (dt.date(2025, 4, 30), dt.date(2025, 5, 6))]


def test_dispatch_due_date_cutoff_hour(spark):
    orders = spark.createDataFrame([(1, 1), (2, 1), (3, 2)], "order_id bigint, channel_id bigint")
    pays = spark.createDataFrame(
        [(1, 1, T("2024-12-24 12:59:59")), (2, 2, T("2024-12-24 13:00:00")), (3, 3, T("2024-12-24 09:00:00"))],
        "payment_id bigint, order_id bigint, paid_at timestamp_ntz")
    got = {r["payment_id"]: r["due_date"] for r in BR.dispatch_due_dates(pays, orders, CFG).collect()}
    assert got == {1: dt.date(2024, 12, 24), 2: dt.date(2024, 12, 26)}


def test_commercial_calendar_tags(spark):
    days = BR.calendar_days(spark, dt.date(2024, 6, 1), dt.date(2024, 6, 30))
    cal = {r["calendar_date"]: r for r in BR.commercial_calendar(days, CFG).collect()}
    # Third Sunday of June 2024 is the 16th; the run-up starts ten days before.
    assert cal[dt.date(2024, 6, 16)]["runup"] == "june" and cal[dt.date(2024, 6, 6)]["runup"] == "june"
    assert cal[dt.date(2024, 6, 5)]["runup"] is None
    assert cal[dt.date(2024, 6, 11)]["newsletter_day"] and not cal[dt.date(2024, 6, 4)]["newsletter_day"]


def test_price_orders_applies_campaign_and_tariff(spark):
    lines = spark.createDataFrame([(1, 1, 1, 2), (2, 2, 1, 1)],
                                  "order_item_id bigint, order_id bigint, product_id bigint, quantity int")
    orders = spark.createDataFrame([(1, 1, T("2024-05-14 10:00:00"), 2001), (2, 1, T("2024-06-14 10:00:00"), 2001)],
                                   "order_id bigint, channel_id bigint, order_date timestamp_ntz, "
                                   "shipping_address_id bigint")
    product = spark.createDataFrame([(1, Decimal("10.05"))], "product_id bigint, list_price decimal(12,2)")
    address = spark.createDataFrame([(2001, 4)], "address_id bigint, province_id bigint")
    got = {r["order_id"]: r for r in BR.price_orders(lines, orders, product, address, CFG).collect()}
    assert got[1]["expected_subtotal"] == Decimal("16.08")   # 20.10 less 20% = 4.02
    assert got[1]["expected_shipping_fee"] == Decimal("0.00")  # free-shipping campaign day
    assert got[2]["expected_tax"] == Decimal("2.11") and got[2]["expected_shipping_fee"] == Decimal("1800.00")


def test_status_as_of_hides_later_milestones(spark):
    m = spark.createDataFrame(
        [(1, T("2024-01-01 10:00:00"), True, T("2024-01-01 10:02:00"), None, None, None,
          T("2024-01-03 00:00:00"), T("2024-01-05 00:00:00")),
         (2, T("2024-01-01 10:00:00"), False, None, None, None, None, None, None)],
        "order_id bigint, order_date timestamp_ntz, ships boolean, paid_at timestamp_ntz, failed_at timestamp_ntz, "
        "cancelled_at timestamp_ntz, refunded_at timestamp_ntz, shipped_at timestamp_ntz, "
        "delivered_at timestamp_ntz")
    got = {r["order_id"]: tuple(r)[1:] for r in BR.status_as_of(m, dt.datetime(2024, 1, 4)).collect()}
    assert got == {1: ("PAID", "PAID", "SHIPPED"), 2: ("CREATED", "PENDING", None)}
