"""Loads, exports, publishing and streams: round trips, failures that publish nothing, restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailstar.plans import jobs
from retailstar.sources import publish as PB
from retailstar.sources.raw import RAW_SCHEMAS, read_table
from retailstar.streaming import activity


def fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"retailstar-{prefix}-")


def test_csv_export_round_trip_keeps_tricky_text(spark):
    # Made-up rows: quotes, commas, line breaks, surrounding spaces, a leading-zero code and NULLs.
    schema = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("txt", T.StringType()),
                           T.StructField("amt", T.DecimalType(22, 2)), T.StructField("ratio", T.DoubleType()),
                           T.StructField("at", T.TimestampNTZType())])
    rows = [(1, 'say "hi", then\nleave', Decimal("10.50"), 1 / 3, dt.datetime(2024, 2, 29, 23, 59, 59)),
            (2, "  spaced  ", Decimal("0.00"), 0.1, None), (3, None, Decimal("-1.25"), None, None),
            (4, "0123", Decimal("45000.00"), 2.5e-7, dt.datetime(2025, 1, 1))]
    df = spark.createDataFrame(rows, schema)
    root = fresh("csv")
    paths = PB.write_tables({"t": df}, root, "v1", fmt="csv")
    back = PB.read_csv_strict(spark, paths["t"], schema, ["k", "amt"])
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_strict_read_rejects_ragged_rows_and_missing_measures(spark):
    root = fresh("ragged")
    os.makedirs(os.path.join(root, "t"))
    with open(os.path.join(root, "t", "part-0.csv"), "w") as fh:
        fh.write("k,amt\n1,2.00\n2,3.00,extra\n")
    schema = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("amt", T.DecimalType(12, 2))])
    with pytest.raises(Exception):
        PB.read_csv_strict(spark, os.path.join(root, "t"), schema, ["amt"]).collect()
    root2 = fresh("missing")
    os.makedirs(os.path.join(root2, "t"))
    with open(os.path.join(root2, "t", "part-0.csv"), "w") as fh:
        fh.write("k,amt\n1,\n")
    with pytest.raises(Exception, match="missing or non-finite"):
        PB.read_csv_strict(spark, os.path.join(root2, "t"), schema, ["amt"]).collect()


def _copy_extract(spark, src: str, dst: str, alter: dict | None = None) -> None:
    for t in RAW_SCHEMAS:
        df = read_table(spark, src, t)
        if alter and t in alter:
            df = alter[t](df)
        df.write.mode("overwrite").parquet(os.path.join(dst, t))


def test_full_refresh_publishes_only_when_constraints_hold(spark, small_dir):
    target = fresh("publish")
    first = jobs.warehouse_full_refresh(spark, small_dir, target_root=target)
    counts = {r["table_name"]: r["row_count"] for r in first.collect()}
    assert len(counts) == 18 and counts["dim_date"] == 639
    good = PB.current_version(spark, target)
    # Made-up breakage: a store that points at an address that does not exist is fine (NULL city),
    # but a score of 11 breaks the answer fact's CHECK and must stop the job before publishing.
    broken = fresh("broken")
    _copy_extract(spark, small_dir, broken,
                  {"nps_response": lambda d: d.withColumn("score", F.when(F.col("nps_id") == F.lit(
                      d.agg(F.min("nps_id")).first()[0]), F.lit(11).cast("smallint")).otherwise(F.col("score")))})
    with pytest.raises(Exception):
        jobs.warehouse_full_refresh(spark, broken, target_root=target)
    assert PB.current_version(spark, target) == good
    again = jobs.warehouse_full_refresh(spark, small_dir, target_root=target)
    assert {r["table_name"]: r["row_count"] for r in again.collect()} == counts


def test_order_stream_resumes_without_double_counting(spark, small_dir):
    state = fresh("stream")
    first = {r["calendar_date"]: (r["orders"], r["sales"])
             for r in activity.order_stream_daily_sales(spark, small_dir, state_root=state).collect()}
    again = {r["calendar_date"]: (r["orders"], r["sales"])
             for r in activity.order_stream_daily_sales(spark, small_dir, state_root=state).collect()}
    assert first == again
    assert sum(v[0] for v in first.values()) == jobs.average_ticket(spark, small_dir).first()["orders"]


def test_session_stream_matches_batch_daily_active_users(spark, small_dir):
    state = fresh("sessions")
    streamed = sorted(tuple(r) for r in activity.session_activity_stream(spark, small_dir, state_root=state).collect())
    batch = sorted(tuple(r) for r in jobs.daily_active_users(spark, small_dir).collect())
    assert streamed == batch


def test_raw_tables_read_the_same_from_csv(spark, small_dir):
    csv_dir = fresh("rawcsv")
    # Some source timestamps carry microseconds, so this extract keeps them in its text.
    opts = dict(PB.CSV_WRITE_OPTIONS, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS")
    for t in ("sales_order", "nps_response", "address"):
        read_table(spark, small_dir, t).write.options(**opts).csv(os.path.join(csv_dir, t))
        from_csv = read_table(spark, csv_dir, t, fmt="csv")
        assert from_csv.schema == read_table(spark, small_dir, t).schema
        assert from_csv.exceptAll(read_table(spark, small_dir, t)).count() == 0
        assert read_table(spark, small_dir, t).exceptAll(from_csv).count() == 0


def test_landing_reports_repeats(spark, small_dir):
    rows = {r["table_name"]: r for r in jobs.raw_extract_landing(spark, small_dir, target_root=fresh("land")).collect()}
    assert set(rows) == set(RAW_SCHEMAS)
    so = rows["sales_order"]
    assert so["rows_read"] - so["rows_landed"] == so["repeated_rows"] and so["rows_landed"] == so["distinct_keys"]
