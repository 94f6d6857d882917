"""The incremental daily-sales merge on made-up order batches: replacement, repeats, restarts, removal."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from retailstar.config import DEFAULT_CONFIG as CFG
from retailstar.operators import incremental as INC
from retailstar.operators.marts import mart_daily_sales
from retailstar.operators.facts import order_base
from retailstar.operators.dimensions import dim_province
from retailstar.sources import publish as PB
from retailstar.sources.raw import RAW_SCHEMAS


def order(oid, status="PAID", day="2024-03-04", ch=1, ship=2001, total="121.00"):
    return (oid, 1, ch, None if ch == 1 else 1, dt.datetime.fromisoformat(f"{day} 11:00:00"), None, ship, status,
            "ARS", Decimal("100.00"), Decimal("21.00"), Decimal(total) - Decimal("121.00"), Decimal(total))


def frames(spark):
    address = spark.createDataFrame([(2001, "l", None, "c", 1, "0100", "AR", dt.datetime(2020, 1, 1))],
                                    RAW_SCHEMAS["address"])
    province = spark.createDataFrame([(1, "Norte", "N")], RAW_SCHEMAS["province"])
    return address, province


def mart_rows(df):
    return sorted((r["date_key"], r["channel_key"], r["province_key"], r["orders"], r["sales_gross"])
                  for r in df.collect())


def test_merge_replaces_rows_survives_repeats_and_drops_empty_groups(spark):
    address, province = frames(spark)
    root = tempfile.mkdtemp(prefix="retailstar-merge-")
    schema = RAW_SCHEMAS["sales_order"]
    b1 = spark.createDataFrame([order(1), order(2, status="CREATED"), order(3, day="2024-03-05")], schema)
    b2 = spark.createDataFrame([order(2), order(3, day="2024-03-05", status="CANCELLED"), order(1)], schema)
    INC.merge_daily_sales(spark, b1, root, address, province, CFG)
    assert mart_rows(INC.daily_sales_mart(spark, root)) == [(20240304, 1, 1, 1, Decimal("121.00")),
                                                             (20240305, 1, 1, 1, Decimal("121.00"))]
    INC.merge_daily_sales(spark, b2, root, address, province, CFG)
    after = mart_rows(INC.daily_sales_mart(spark, root))
    # Order 2 became a sale; order 3 stopped being one, so its day disappears.
    assert after == [(20240304, 1, 1, 2, Decimal("242.00"))]
    # A repeated batch and a stop before publishing change nothing.
    PB.write_tables({"state": b2.limit(0), "mart": b2.limit(0)}, root, PB.new_version())
    INC.merge_daily_sales(spark, b2, root, address, province, CFG)
    assert mart_rows(INC.daily_sales_mart(spark, root)) == after


def test_merge_of_all_rows_equals_batch_mart(spark):
    address, province = frames(spark)
    rows = [order(i, status=("PAID", "FULFILLED", "REFUNDED")[i % 3], day=f"2024-03-{1 + i % 5:02d}")
            for i in range(1, 40)]
    all_orders = spark.createDataFrame(rows, RAW_SCHEMAS["sales_order"])
    root = tempfile.mkdtemp(prefix="retailstar-merge-")
    for part in (all_orders.where(F.col("order_id") < 20), all_orders.where(F.col("order_id") >= 10)):
        INC.merge_daily_sales(spark, part, root, address, province, CFG)
    expected = mart_daily_sales(order_base(all_orders, address, dim_province(province), CFG), CFG)
    assert mart_rows(INC.daily_sales_mart(spark, root)) == mart_rows(expected)
