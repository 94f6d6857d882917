"""Keeping the daily sales mart current by merging order extracts into it.

Each merge takes a batch of raw ``sales_order`` rows. The persisted state
holds, per order id, a fingerprint of its current row and its contribution
to the mart (keys and amounts, or nothing when it is not a sale). A batch
row that matches its stored fingerprint changes nothing; a new or changed
row replaces the stored one, and the mart is adjusted by the difference of
the two contributions. Only mart groups touched by the batch change; a group
left with no orders disappears.

State and mart are written into a new version folder and published through
the version manifest, so a merge that stops part-way leaves the previous
version current and can simply be run again; running a batch twice changes
nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.config import WarehouseConfig
from retailstar.functions.measures import MONEY_SUM, checked_channel_key, checked_date_key, is_sale
from retailstar.operators.dimensions import dim_province
from retailstar.operators.facts import address_provinces, checked_copies
from retailstar.operators.keys import lookup
from retailstar.sources import publish as PB
from retailstar.sources.raw import RAW_SCHEMAS

MART_KEYS = ["date_key", "channel_key", "province_key"]
AMOUNTS = ["sales_gross", "sales_ex_shipping", "sales_net"]
STATE_SCHEMA = ("order_id bigint, fingerprint bigint, is_sale boolean, date_key int, channel_key int, "
                "province_key int, sales_gross decimal(22,2), sales_ex_shipping decimal(22,2), "
                "sales_net decimal(22,2)")
MART_SCHEMA = ("date_key int, channel_key int, province_key int, orders bigint, sales_gross decimal(22,2), "
               "sales_ex_shipping decimal(22,2), sales_net decimal(22,2)")


def _contributions(batch: DataFrame, address: DataFrame, province: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    cols = [f.name for f in RAW_SCHEMAS["sales_order"].fields]
    b = checked_copies(batch.select(*cols), "order_id", "sales_order batch")
    b = b.withColumn("fingerprint", F.xxhash64(*cols))
    b = lookup(b, "shipping_address_id", address_provinces(address, dim_province(province)), "address_id",
               {"province_key": "province_key"})
    return b.select(
        "order_id", "fingerprint", is_sale("status", cfg).alias("is_sale"),
        checked_date_key("order_date", cfg, "daily sales merge").alias("date_key"),
        checked_channel_key("channel_id", cfg, "daily sales merge").alias("channel_key"),
        F.col("province_key").cast("int").alias("province_key"),
        F.col("total_amount").cast(MONEY_SUM).alias("sales_gross"),
        (F.col("total_amount") - F.col("shipping_fee")).cast(MONEY_SUM).alias("sales_ex_shipping"),
        F.col("subtotal").cast(MONEY_SUM).alias("sales_net"))


def current_state(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, str | None]:
    """(order state, mart, version) of the current version; empty frames before the first merge."""
    v = PB.current_version(spark, root)
    if v is None:
        return spark.createDataFrame([], STATE_SCHEMA), spark.createDataFrame([], MART_SCHEMA), None
    return (spark.read.schema(STATE_SCHEMA).parquet(os.path.join(root, v, "state")),
            spark.read.schema(MART_SCHEMA).parquet(os.path.join(root, v, "mart")), v)


def merge_daily_sales(spark: SparkSession, batch: DataFrame, root: str, address: DataFrame, province: DataFrame,
                      cfg: WarehouseConfig) -> str:
    """Merge one batch of ``sales_order`` rows into the mart persisted under ``root``; returns the new version."""
    state, mart, _ = current_state(spark, root)
    incoming = _contributions(batch, address, province, cfg)
    changed = incoming.join(state.select("order_id", "fingerprint"), ["order_id", "fingerprint"], "left_anti")
    replaced = state.join(changed.select("order_id"), "order_id", "left_semi")
    new_state = state.join(changed.select("order_id"), "order_id", "left_anti").unionByName(changed)

    def signed(df: DataFrame, sign: int) -> DataFrame:
        return df.where(F.col("is_sale")).select(
            *MART_KEYS, F.lit(sign).cast("bigint").alias("orders"),
            *[(F.col(a) * sign).cast(MONEY_SUM).alias(a) for a in AMOUNTS])

    delta = signed(changed, 1).unionByName(signed(replaced, -1)).groupBy(*MART_KEYS).agg(
        F.sum("orders").alias("d_orders"), *[F.sum(a).cast(MONEY_SUM).alias("d_" + a) for a in AMOUNTS])
    cond = None
    for k in MART_KEYS:
        c = mart[k].eqNullSafe(delta[k])
        cond = c if cond is None else cond & c
    j = mart.join(delta, cond, "full")
    new_mart = j.select(
        *[F.coalesce(mart[k], delta[k]).alias(k) for k in MART_KEYS],
        (F.coalesce(mart["orders"], F.lit(0)) + F.coalesce(delta["d_orders"], F.lit(0))).alias("orders"),
        *[(F.coalesce(mart[a], F.lit(0)) + F.coalesce(delta["d_" + a], F.lit(0))).cast(MONEY_SUM).alias(a)
          for a in AMOUNTS]).where(F.col("orders") > 0)
    version = PB.new_version()
    PB.write_tables({"state": new_state, "mart": new_mart}, root, version)
    mart_rows = spark.read.parquet(os.path.join(root, version, "mart")).count()
    PB.publish(spark, root, version, {"mart": mart_rows})
    return version


def daily_sales_mart(spark: SparkSession, root: str) -> DataFrame:
    """The merged daily sales mart as of the current version."""
    return current_state(spark, root)[1]
