"""The history of a master table: every version of a row with the days it was valid."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.config import WarehouseConfig
from retailstar.operators.kpis import sold_orders
from retailstar.sources import publish as PB
from retailstar.sources.raw import one_per_key


def merge_delivery(spark: SparkSession, root: str, delivered: DataFrame, key: str, day: dt.date) -> None:
    """Merges the table as delivered on ``day`` into the history under ``root``; days must be merged in order.

    A row that is new, has come back or differs in any column (NULL equals
    NULL) gets a new version from ``day`` on; the version that it replaces, or
    that is no longer delivered, ends the day before. A delivery that is no
    newer than the last change is skipped, so repeating one changes nothing.
    The new history is published as a whole, so a stop leaves the one before.
    Meant for master tables: all of it is written again.
    """
    columns = delivered.columns
    if PB.current_version(spark, root) is None:
        rows = delivered.select("*", F.lit(day).alias("valid_from"), F.lit(None).cast("date").alias("valid_to"))
    else:
        stored = history(spark, root)
        changed = stored.agg(F.max(F.greatest("valid_from", F.date_add("valid_to", 1)))).first()[0]
        if changed is not None and day <= changed:
            return
        current = stored.where("valid_to IS NULL")
        same = current.select(*columns).intersect(delivered).select(key)
        ended = current.join(same, key, "left_anti").withColumn("valid_to", F.lit(day - dt.timedelta(days=1)))
        new = delivered.join(same, key, "left_anti").select("*", F.lit(day).alias("valid_from"), F.lit(None).cast("date").alias("valid_to"))
        rows = stored.where("valid_to IS NOT NULL").unionByName(current.join(same, key, "left_semi")).unionByName(ended).unionByName(new)
    version = PB.new_version()
    PB.write_tables({"history": rows}, root, version)
    PB.publish(spark, root, version, {"history": None})


def history(spark: SparkSession, root: str) -> DataFrame:
    """All versions merged so far: the table's columns, valid_from, and valid_to (NULL if still valid)."""
    return PB.read_published(spark, root, ["history"])["history"]


def units_by_version(versions: DataFrame, orders: DataFrame, lines: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """Each version of each product with the units sold while it was valid.

    Sales are summed up by product and day before they meet the versions.
    """
    sold = one_per_key(lines, "order_item_id", ["order_id", "product_id", "quantity"]).join(sold_orders(orders, cfg, ("order_date",)), "order_id")
    days = sold.groupBy(F.col("product_id").alias("sold_id"), F.to_date("order_date").alias("day")).agg(F.sum("quantity").alias("n"))
    during = (F.col("sold_id") == F.col("product_id")) & (F.col("day") >= F.col("valid_from")) & (F.col("day") <= F.coalesce("valid_to", "day"))
    keys = ["product_id", "valid_from", "valid_to", "list_price"]
    units = days.join(F.broadcast(versions.select(*keys)), during).groupBy("product_id", "valid_from").agg(F.sum("n").alias("units"))
    return versions.select(*keys).join(units, ["product_id", "valid_from"], "left") \
        .select(*keys, F.coalesce("units", F.lit(0)).cast("bigint").alias("units"))
