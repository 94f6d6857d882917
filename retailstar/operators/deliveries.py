"""How long parcels take and how many arrive late."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.functions.measures import period_key
from retailstar.operators.keys import lookup
from retailstar.sources.raw import one_per_key

LATE_AFTER_DAYS = 7


def _seconds(start: str, end: str) -> Column:
    """Wall-clock seconds between two local times, whatever the session's time zone."""
    return F.expr(f"CAST(CAST({end} - {start} AS INTERVAL SECOND) AS DECIMAL(18, 6))").cast("double")


def delivery_performance(shipments: DataFrame, sales_order: DataFrame, address: DataFrame,
                         province: DataFrame) -> DataFrame:
    """Parcels, deliveries, late deliveries and median times per carrier, destination province and shipping month.

    The medians are exact. Spark counts each group's distinct durations
    before the shuffle; those are bounded by the seconds of the longest
    delivery, not by the number of parcels.
    """
    sent = shipments.where("shipped_at IS NOT NULL").select("order_id", "carrier", "shipped_at", "delivered_at")
    orders = one_per_key(sales_order, "order_id", ["order_date", "shipping_address_id"])
    places = address.select("address_id", "province_id") \
        .join(F.broadcast(province.select("province_id", F.col("name").alias("province"))), "province_id")
    parcels = lookup(sent.join(orders, "order_id"), "shipping_address_id", places, "address_id", {"province": "province"})
    late = F.col("delivered_at") > F.col("order_date") + F.make_dt_interval(F.lit(LATE_AFTER_DAYS))
    return parcels.groupBy("carrier", "province", period_key("shipped_at").alias("month")).agg(
        F.count(F.lit(1)).alias("parcels"), F.count("delivered_at").alias("delivered"),
        F.count_if(late).alias("delivered_late"),
        (F.median(_seconds("order_date", "delivered_at")) / 86400).alias("median_days"),
        (F.median(_seconds("shipped_at", "delivered_at")) / 86400).alias("median_transit_days"))


DELIVERY_PERFORMANCE_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_date, shipping_address_id FROM sales_order)
SELECT carrier, p.name AS province, strftime(shipped_at, '%Y-%m') AS month, count(*) AS parcels,
       count(delivered_at) AS delivered, count(*) FILTER (delivered_at > order_date + INTERVAL 168 HOUR) AS delivered_late,
       median(epoch_us(delivered_at) - epoch_us(order_date)) / 86400e6 AS median_days,
       median(epoch_us(delivered_at) - epoch_us(shipped_at)) / 86400e6 AS median_transit_days
FROM shipment s JOIN o USING (order_id) LEFT JOIN address a ON a.address_id = o.shipping_address_id
LEFT JOIN province p ON p.province_id = a.province_id
WHERE shipped_at IS NOT NULL GROUP BY 1, 2, 3
"""
