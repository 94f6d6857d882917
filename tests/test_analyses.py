"""Customer, product and delivery analyses against plain SQL, and the forecast against its own promises."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from retailstar.config import DEFAULT_CONFIG
from retailstar.operators.assortment import demand_forecast
from retailstar.plans import analyses
from retailstar.sources.publish import read_published
from retailstar.sources.raw import RawExtract
from tests.compare import compare
from tests.test_oracle import _dirs


@pytest.mark.parametrize("source_dir", _dirs())
@pytest.mark.parametrize("name", sorted(analyses.REFERENCE_SQL))
def test_analysis_matches_sql(spark, name, source_dir):
    ok, msg = compare(getattr(analyses, name)(spark, source_dir), analyses.REFERENCE_SQL[name], source_dir)
    assert ok, msg


def test_every_account_is_mapped_to_one_person(spark, small_dir, tmp_path):
    people = analyses.merge_duplicate_customers(spark, small_dir, str(tmp_path))
    mapping = read_published(spark, str(tmp_path), ["person_of_customer"])["person_of_customer"]
    accounts = RawExtract(spark, small_dir)["customer_account"].count()
    assert mapping.count() == mapping.select("customer_id").distinct().count() == accounts
    assert people.agg(F.sum("accounts")).first()[0] == accounts


def test_forecast_ignores_the_month_it_forecasts_and_beats_the_last_month(spark, medium_dir):
    r, month = RawExtract(spark, medium_dir), dt.date(2025, 9, 1)
    got = {x.product_id: x for x in analyses.product_demand_forecast(spark, medium_dir).collect()}
    before = r["sales_order"].where(F.col("order_date") < F.lit(month))
    blind = {x.product_id: x for x in demand_forecast(before, r["sales_order_item"], month, DEFAULT_CONFIG).collect()}
    assert {p: x.forecast_units for p, x in got.items()} == {p: x.forecast_units for p, x in blind.items()}
    august = {x.product_id: x.actual_units * 30 / 31 for x in analyses.product_demand_forecast(
        spark, medium_dir, dt.date(2025, 8, 1)).collect()}
    error = sum(abs(x.forecast_units - x.actual_units) for x in got.values())
    naive = sum(abs(august.get(p, 0) - x.actual_units) for p, x in got.items())
    assert min(x.forecast_units for x in got.values()) >= 0 and error <= 0.95 * naive
