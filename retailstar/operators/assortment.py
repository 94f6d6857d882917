"""What sells together and what will sell next month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.config import WarehouseConfig
from retailstar.functions.measures import is_sale, ratio
from retailstar.operators.kpis import sold_orders
from retailstar.sources.raw import one_per_key

LEVEL_MONTHS = 3


def bought_together(sales_order: DataFrame, lines: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """Pairs of products found in the same sold order, with confidence both ways and lift.

    A basket is the set of an order's products, so repeated lines count once
    and its size is bounded by the catalogue. Baskets are counted per pair on
    each task before the shuffle; the pair of a product with itself counts
    the baskets that hold it.
    """
    sold = sales_order.where(is_sale("status", cfg)).select("order_id")
    baskets = lines.select("order_id", "product_id").join(sold, "order_id", "left_semi") \
        .groupBy("order_id").agg(F.collect_set("product_id").alias("_items"))
    pairs = baskets.select("_items", F.explode("_items").alias("product_a")) \
        .select("product_a", F.explode(F.filter("_items", lambda b: b >= F.col("product_a"))).alias("product_b")) \
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets"))
    single = pairs.where("product_a = product_b")
    with_a = single.select("product_a", F.col("baskets").alias("_a"))
    with_b = single.select("product_b", F.col("baskets").alias("_b"))
    total = baskets.agg(F.count(F.lit(1)).alias("_all"))
    both = F.col("baskets")
    return pairs.where("product_a < product_b").join(with_a, "product_a").join(with_b, "product_b") \
        .crossJoin(F.broadcast(total)) \
        .select("product_a", "product_b", "baskets", ratio(both, F.col("_a")).alias("confidence_ab"),
                ratio(both, F.col("_b")).alias("confidence_ba"),
                (both.cast("double") * F.col("_all") / (F.col("_a").cast("double") * F.col("_b"))).alias("lift"))


def demand_forecast(sales_order: DataFrame, lines: DataFrame, month: dt.date, cfg: WarehouseConfig) -> DataFrame:
    """Units each product is expected to sell in ``month``, from earlier orders alone, beside those it sold.

    Most products sell a few units a month, so their own latest months say
    little. The forecast takes what changes from what lasts: the daily units
    of the whole shop over the last three months give the level, and the
    product's share of all earlier units divides it.
    """
    after = (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    recent = month
    for _ in range(LEVEL_MONTHS):
        recent = (recent - dt.timedelta(days=1)).replace(day=1)
    orders = sold_orders(sales_order, cfg, ("order_date",)).where(F.col("order_date") < F.lit(after))
    units = one_per_key(lines, "order_item_id", ["order_id", "product_id", "quantity"]).join(orders, "order_id")
    earlier, quantity = F.col("order_date") < F.lit(month), F.col("quantity")
    sold = units.groupBy("product_id").agg(
        F.coalesce(F.sum(F.when(~earlier, quantity)), F.lit(0)).cast("bigint").alias("actual_units"),
        F.sum(F.when(earlier, quantity)).alias("_earlier"),
        F.sum(F.when(earlier & (F.col("order_date") >= F.lit(recent)), quantity)).alias("_recent")) \
        .where("_earlier > 0")
    shop = sold.agg(F.sum("_earlier").alias("_all"), F.coalesce(F.sum("_recent"), F.lit(0)).alias("_level"))
    days = (after - month).days / (month - recent).days
    return sold.crossJoin(F.broadcast(shop)).select(
        "product_id", "actual_units", (F.col("_earlier") / F.col("_all") * F.col("_level") * days).alias("forecast_units"))


BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM sales_order_item
           WHERE order_id IN (SELECT order_id FROM sales_order WHERE status IN ('PAID', 'FULFILLED'))),
     n AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1)
SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS baskets, count(*) / any_value(a.n) AS confidence_ab,
       count(*) / any_value(c.n) AS confidence_ba,
       count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM b) / (any_value(a.n)::DOUBLE * any_value(c.n)) AS lift
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
JOIN n a ON a.product_id = x.product_id JOIN n c ON c.product_id = y.product_id GROUP BY 1, 2
"""
