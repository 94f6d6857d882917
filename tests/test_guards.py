"""Checks that stop a job run whichever columns its reader picks, on made-up rows that break them."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from retailstar.config import DEFAULT_CONFIG as CFG
from retailstar.operators import business_rules as BR
from retailstar.operators.dashboard import cube_cell
from retailstar.operators.facts import checked_copies
from retailstar.plans import jobs
from retailstar.sources import publish as PB


def test_an_ambiguous_cube_cell_stops_the_job(spark):
    cube = spark.createDataFrame([("all", 1), ("all", 2), ("one", 3)], "period string, nps int")
    assert cube_cell(cube, {"period": "one"}).select("nps").first()["nps"] == 3
    with pytest.raises(Exception, match="ambiguous cube cell"):
        cube_cell(cube, {"period": "all"}).select("nps").collect()


def test_different_rows_with_one_key_stop_the_job(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (2, "c")], "id int, v string")
    assert checked_copies(rows.where("id = 1"), "id", "rows").select("v").count() == 1
    with pytest.raises(Exception, match="different rows share id"):
        checked_copies(rows, "id", "rows").select("v").collect()


def test_a_missing_measure_stops_a_reader_of_that_column_alone(spark, tmp_path):
    PB.write_table(spark.createDataFrame([(1, 2.5), (2, None)], "k int, amount double"), str(tmp_path / "m"), "csv")
    schema = T.StructType.fromDDL("k int, amount double")
    with pytest.raises(Exception, match="missing or non-finite measure"):
        PB.read_csv_strict(spark, str(tmp_path / "m"), schema, ["amount"]).select("amount").collect()


def test_stray_orders_leave_fixed_tables_alone_but_stop_the_facts(spark, small_dir, tmp_path):
    for t in ("customer_account", "address", "province", "retail_store", "web_session"):
        spark.read.parquet(f"{small_dir}/{t}.parquet").write.parquet(str(tmp_path / t))
    orders = spark.read.parquet(f"{small_dir}/sales_order.parquet")
    late = orders.selectExpr("* EXCEPT (order_date, channel_id)", "order_date + INTERVAL 9 YEARS AS order_date", "9L AS channel_id")
    late.write.parquet(str(tmp_path / "sales_order.parquet"))
    for job in (jobs.build_dim_date, jobs.build_dim_channel, jobs.commercial_calendar, jobs.business_day_offsets):
        with pytest.warns(UserWarning, match="sales_order has"):
            strayed = job(spark, str(tmp_path)).collect()
        assert sorted(strayed) == sorted(job(spark, small_dir).collect())
    with pytest.raises(Exception, match="outside the calendar|unknown channel"):
        jobs.build_fact_order(spark, str(tmp_path)).collect()


def test_published_versions_are_found_under_any_spelling_of_a_path(spark, tmp_path):
    for root in (f"{tmp_path}/a", f"file:{tmp_path}/b", f"file://{tmp_path}/c"):
        assert PB.current_version(spark, root) is None
        PB.publish(spark, root, "v1", {"t": 1})
        PB.publish(spark, root, "v2", {"t": 1})
        assert PB.current_version(spark, root) == "v2"


def test_a_damaged_manifest_stops_the_job(spark, tmp_path):
    (tmp_path / PB.MANIFEST).mkdir()
    (tmp_path / PB.MANIFEST / "part-0.json").write_text("{not json")
    with pytest.raises(Exception):
        PB.current_version(spark, str(tmp_path))


def test_an_order_paid_at_the_second_attempt_counts_as_paid(spark):
    day = lambda d: dt.datetime(2024, 1, d)
    orders = spark.createDataFrame([(1, 1, "PAID", day(1))], "order_id long, channel_id int, status string, order_date timestamp_ntz")
    payments = spark.createDataFrame([(1, 1, "FAILED", None), (2, 1, "PAID", day(3))],
                                     "payment_id long, order_id long, status string, paid_at timestamp_ntz")
    shipments = spark.createDataFrame([], "shipment_id long, order_id long, status string, shipped_at timestamp_ntz, delivered_at timestamp_ntz")
    events = spark.createDataFrame([], "order_id long, kind string, happened_at timestamp_ntz")
    milestones = BR.milestones_from_extract(orders, payments, shipments, events, CFG)
    status = lambda d: BR.status_as_of(milestones, day(d)).first()["order_status"]
    assert (status(2), status(4)) == ("CREATED", "PAID")
