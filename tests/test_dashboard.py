"""Dashboard queries over small hand-built marts: the filter matrix, labels, ties and bad selections.

All marts below are made up for the tests.
"""

from __future__ import annotations

from decimal import Decimal

import pytest

from retailstar.config import DEFAULT_CONFIG as CFG
from retailstar.operators import dashboard as SV

DAILY = "date_key int, channel_key int, province_key int, orders bigint, sales_gross decimal(22,2), " \
        "sales_ex_shipping decimal(22,2), sales_net decimal(22,2)"
PRODUCTS = "date_key int, product_key int, channel_key int, province_key int, units bigint, product_sales decimal(22,2)"


@pytest.fixture()
def marts(spark):
    daily = spark.createDataFrame([
        (20250503, 1, 1, 2, Decimal("200.00"), Decimal("190.00"), Decimal("150.00")),
        (20250504, 2, 1, 1, Decimal("50.00"), Decimal("50.00"), Decimal("40.00")),
        (20250504, 2, None, 1, Decimal("30.00"), Decimal("30.00"), Decimal("20.00")),
        (20250601, 2, 2, 3, Decimal("90.00"), Decimal("90.00"), Decimal("70.00"))], DAILY)
    provinces = spark.createDataFrame([(1, 10, "Norte", "N"), (2, 20, "Ávila", "A")],
                                      "province_key int, province_id bigint, name string, code string")
    products = spark.createDataFrame(
        [(1, 1, "s1", "ánfora", None, None, Decimal("1.00")), (2, 2, "s2", "Anzuelo", None, None, Decimal("1.00")),
         (3, 3, "s3", "balde", None, None, Decimal("1.00"))],
        "product_key int, product_id bigint, sku string, name string, category string, family string, "
        "list_price decimal(12,2)")
    product_sales = spark.createDataFrame([
        (20250503, 1, 1, 1, 1, Decimal("10.00")), (20250503, 2, 1, 1, 1, Decimal("10.00")),
        (20250503, 3, 1, 1, 1, Decimal("25.00")), (20250503, 4, 1, 1, 1, Decimal("10.00")),
        (20250503, 3, 2, 1, 1, Decimal("99.00"))], PRODUCTS)
    return daily, provinces, products, product_sales


def test_slice_by_month_channel_keeps_null_province(spark, marts):
    daily, provinces, _, _ = marts
    rows = SV.slice_mart(daily, SV.Selection("2025-05", 2), CFG, provinces).collect()
    assert {(r["date_key"], r["province_key"]) for r in rows} == {(20250504, None), (20250504, 1)}


def test_slice_rejects_unknown_province_and_bad_period(spark, marts):
    daily, provinces, _, _ = marts
    with pytest.raises(Exception, match="unknown province"):
        SV.slice_mart(daily, SV.Selection(province=9), CFG, provinces).collect()
    with pytest.raises(ValueError, match="malformed period"):
        SV.slice_mart(daily, SV.Selection(period="2025-13"), CFG, provinces)
    with pytest.raises(ValueError, match="unknown channel"):
        SV.slice_mart(daily, SV.Selection(channel=3), CFG, provinces)


def test_monthly_series_sums_the_chosen_amount(spark, marts):
    daily, provinces, _, _ = marts
    got = {r["month"]: r["amount"] for r in
           SV.monthly_sales(daily, SV.Selection(channel=2, amount="net"), CFG, provinces).collect()}
    assert got == {"2025-05": Decimal("60.00"), "2025-06": Decimal("70.00")}


def test_province_breakdown_labels_missing_province(spark, marts):
    daily, provinces, _, _ = marts
    got = [(r["province_key"], r["province"], r["amount"]) for r in
           SV.province_breakdown(daily, provinces, SV.Selection(), CFG).collect()]
    assert got == [(1, "Norte", Decimal("250.00")), (2, "Ávila", Decimal("90.00")), (None, "No province",
                                                                                       Decimal("30.00"))]


def test_product_ranking_breaks_ties_by_spanish_name_then_key(spark, marts):
    _, provinces, products, product_sales = marts
    got = [(r["position"], r["product_key"], r["product"]) for r in
           SV.product_ranking(product_sales, products, SV.Selection(channel=1), CFG, provinces).collect()]
    # Ties at 10.00: 'ánfora' sorts before 'Anzuelo' ignoring case and accents; key 4 has no name.
    assert sorted(got) == [(1, 3, "balde"), (2, 1, "ánfora"), (3, 2, "Anzuelo"), (4, 4, "Unknown product")]
    top = SV.product_ranking(product_sales, products, SV.Selection(channel=1), CFG, provinces, top=2)
    assert top.count() == 2


def test_kpi_cards_honour_only_the_filters_that_apply(spark, marts):
    daily, provinces, _, _ = marts
    ticket = spark.createDataFrame([("2025-05", "Physical stores", "All provinces", 2, Decimal("80.00"), 40.0),
                                    ("2025-05", "Physical stores", "Norte", 1, Decimal("50.00"), 50.0)],
                                   "period string, channel string, province string, orders bigint, "
                                   "sales decimal(22,2), avg_ticket double")
    users = spark.createDataFrame([("2025-05", 2025, 5, "May", 3, 4, 7)],
                                  "period string, year int, month int, month_name string, identified_customers bigint, "
                                  "anonymous_sessions bigint, active_users bigint")
    nps = spark.createDataFrame([("2025-05", "Physical stores", 12.5)], "period string, channel string, nps double")
    card = SV.kpi_cards(daily, ticket, users, nps, SV.Selection("2025-05", 2), CFG, provinces).first()
    assert (card["sales"], card["orders"], card["avg_ticket"], card["active_users"], card["nps"]) == \
        (Decimal("80.00"), 2, 40.0, 7, 12.5)
    card = SV.kpi_cards(daily, ticket, users, nps, SV.Selection("2025-05", 2, 1), CFG, provinces).first()
    assert (card["sales"], card["orders"], card["avg_ticket"], card["active_users"]) == (Decimal("50.00"), 1, 50.0, 7)
    empty = SV.kpi_cards(daily, ticket, users, nps, SV.Selection("2024-01", 1), CFG, provinces).first()
    assert (empty["sales"], empty["orders"], empty["avg_ticket"], empty["active_users"], empty["nps"]) == \
        (Decimal("0.00"), 0, None, None, None)


def test_nps_distribution_has_no_rows_without_answers(spark):
    cube = spark.createDataFrame(
        [("2025-01", "All channels", 4, 1, 2, 1, 25.0, 50.0, 25.0), ("2025-02", "All channels", 0, 0, 0, 0, None, None,
                                                                      None)],
        "period string, channel string, responses bigint, promoters bigint, passives bigint, detractors bigint, "
        "pct_promoters double, pct_passives double, pct_detractors double")
    got = {r["bucket"]: (r["answers"], r["pct"]) for r in
           SV.nps_distribution(cube, SV.Selection("2025-01"), CFG).collect()}
    assert got == {"detractors": (1, 25.0), "passives": (2, 50.0), "promoters": (1, 25.0)}
    assert SV.nps_distribution(cube, SV.Selection("2025-02"), CFG).count() == 0
