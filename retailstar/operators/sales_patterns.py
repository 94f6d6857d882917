"""Sales by category tree, unusual days, and how soon customers buy again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar.config import WarehouseConfig
from retailstar.functions.measures import MONEY_SUM, is_sale
from retailstar.operators.kpis import sold_orders
from retailstar.sources.raw import one_per_key

CATEGORY_TREE_SQL = """
WITH RECURSIVE below AS (
    SELECT category_id AS top, category_id FROM product_category
    UNION SELECT b.top, c.category_id FROM below b JOIN product_category c ON c.parent_id = b.category_id),
line AS (
    SELECT p.category_id, i.line_total, i.quantity
    FROM (SELECT DISTINCT order_item_id, order_id, product_id, line_total, quantity FROM sales_order_item) i
    JOIN (SELECT DISTINCT order_id FROM sales_order WHERE status IN ('PAID', 'FULFILLED')) USING (order_id) JOIN product p USING (product_id)),
own AS (SELECT category_id, sum(line_total) AS sales, sum(quantity) AS units FROM line GROUP BY 1)
SELECT c.category_id, c.name, coalesce(any_value(o.sales), 0)::DECIMAL(22,2) AS own_sales,
       coalesce(sum(b.sales), 0)::DECIMAL(22,2) AS total_sales, coalesce(sum(b.units), 0)::BIGINT AS units
FROM product_category c JOIN below ON below.top = c.category_id LEFT JOIN own b ON b.category_id = below.category_id
LEFT JOIN own o ON o.category_id = c.category_id GROUP BY 1, 2
"""

SALES_ANOMALIES_SQL = """
WITH o AS (SELECT DISTINCT order_id, order_date, channel_id, total_amount FROM sales_order WHERE status IN ('PAID', 'FULFILLED')),
day AS (SELECT d::DATE AS calendar_date, c AS channel_id
        FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2025-09-30', INTERVAL 1 DAY) t(d), (VALUES (1::BIGINT), (2::BIGINT)) v(c)),
s AS (SELECT calendar_date, day.channel_id, coalesce(sum(total_amount), 0)::DECIMAL(22,2) AS sales
      FROM day LEFT JOIN o ON o.order_date::DATE = calendar_date AND o.channel_id = day.channel_id GROUP BY ALL),
past AS (SELECT s.*, p.sales::DOUBLE AS x FROM s JOIN s p ON p.channel_id = s.channel_id
         AND s.calendar_date - p.calendar_date BETWEEN 7 AND 56 AND (s.calendar_date - p.calendar_date) % 7 = 0
         WHERE s.calendar_date >= DATE '2024-02-26'),
usual AS (SELECT calendar_date, channel_id, sales, median(x) AS expected_sales, list(x) AS xs FROM past GROUP BY ALL),
judged AS (SELECT *, list_aggregate(list_transform(xs, lambda x: abs(x - expected_sales)), 'median') AS spread FROM usual)
SELECT calendar_date, channel_id, sales, expected_sales, CASE WHEN sales > expected_sales THEN 'peak' ELSE 'drop' END AS direction
FROM judged WHERE abs(sales - expected_sales) > 5 * spread
"""

REPEAT_PURCHASE_SQL = """
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date FROM sales_order
           WHERE status IN ('PAID', 'FULFILLED') AND order_date <= TIMESTAMP '2025-09-30 23:59:59'),
n AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) AS n FROM o),
c AS (SELECT customer_id, min(order_date)::DATE AS first, max(CASE WHEN n = 2 THEN order_date END)::DATE AS second FROM n WHERE n <= 2 GROUP BY 1),
f AS (SELECT coalesce(second, DATE '2025-09-30') - first AS days, second IS NOT NULL AS back FROM c),
r AS (SELECT days, count(*) FILTER (WHERE back) AS returned, sum(count(*)) OVER (ORDER BY days DESC) AS at_risk FROM f GROUP BY days)
SELECT days::INT AS days, at_risk::BIGINT AS at_risk, returned,
       1 - product(1 - returned / at_risk) OVER (ORDER BY days) AS probability FROM r WHERE returned > 0
"""


def categories_below(category: DataFrame) -> DataFrame:
    """``(top, category_id)``: every category with itself and all categories below it, at any depth.

    Paths double in length with every pass, so even a deep tree takes few.
    Pairs are kept once, which ends the search in a cycle. The table of
    categories is of fixed, small size.
    """
    known = category.select("category_id").withColumnRenamed("category_id", "id")
    up = category.join(known, F.col("parent_id") == F.col("id")).select(F.col("parent_id").alias("top"), "category_id")
    pairs = category.select(F.col("category_id").alias("top"), "category_id").union(up).distinct()
    n = -1
    while n != (n := pairs.persist().count()):
        longer = pairs.withColumnRenamed("category_id", "middle").join(pairs.withColumnRenamed("top", "middle"), "middle")
        pairs = longer.select("top", "category_id").distinct()
    return pairs


def category_tree_sales(category: DataFrame, product: DataFrame, orders: DataFrame, lines: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """Sales of every category by itself and with all categories below it; categories without sales show 0."""
    sold = one_per_key(lines, "order_item_id", ["order_id", "product_id", "line_total", "quantity"]) \
        .join(sold_orders(orders, cfg, ()), "order_id", "left_semi")
    by_product = sold.groupBy("product_id").agg(F.sum("line_total").alias("sales"), F.sum("quantity").alias("units"))
    own = by_product.join(F.broadcast(product.select("product_id", "category_id")), "product_id") \
        .groupBy("category_id").agg(F.sum("sales").alias("sales"), F.sum("units").alias("units"))
    money = lambda c: F.coalesce(c, F.lit(0)).cast(MONEY_SUM)
    totals = F.broadcast(categories_below(category)).join(own, "category_id", "left").groupBy(F.col("top").alias("category_id")).agg(
        money(F.sum(F.when(F.col("top") == F.col("category_id"), F.col("sales")))).alias("own_sales"), money(F.sum("sales")).alias("total_sales"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"))
    return category.select("category_id", "name").join(totals, "category_id").select("category_id", "name", "own_sales", "total_sales", "units")


def _middle(values: Column) -> Column:
    """Median of an array with an even number of values."""
    half, ordered = (F.size(values) / 2).cast("int"), F.array_sort(values)
    return (F.get(ordered, half - 1) + F.get(ordered, half)) / 2


def sales_anomalies(orders: DataFrame, cfg: WarehouseConfig, threshold: int = 5, weeks: int = 8) -> DataFrame:
    """Days on which a channel sold far more or less than on the same weekday of the ``weeks`` (an even number) before.

    The median stands for what is usual and the median distance from it for
    the usual spread, so that single odd days among the past ones do little.
    A day is reported if it lies more than ``threshold`` spreads off. Days
    without sales count as 0. Orders are summed up by day first; all else
    works on a table as long as the calendar.
    """
    day = F.to_date("order_date")
    sold = sold_orders(orders, cfg, ("order_date", "channel_id", "total_amount")).groupBy(day.alias("calendar_date"), "channel_id") \
        .agg(F.sum("total_amount").cast(MONEY_SUM).alias("sales"))
    days = orders.sparkSession.range(1).select(F.explode(F.sequence(F.lit(cfg.first_day), F.lit(cfg.last_day))).alias("calendar_date")) \
        .select("calendar_date", F.explode(F.array(*[F.lit(c[0]).cast("bigint") for c in cfg.channels])).alias("channel_id"))
    filled = days.join(F.broadcast(sold), ["calendar_date", "channel_id"], "left").withColumn("sales", F.coalesce("sales", F.lit(0)).cast(MONEY_SUM))
    before = Window.partitionBy("channel_id", F.dayofweek("calendar_date")).orderBy("calendar_date").rowsBetween(-weeks, -1)
    judged = filled.withColumn("past", F.collect_list("sales").over(before)) \
        .where(F.col("calendar_date") >= F.lit(cfg.first_day + dt.timedelta(weeks=weeks))) \
        .withColumn("expected", _middle(F.col("past"))) \
        .withColumn("spread", _middle(F.transform("past", lambda x: F.abs(x - F.col("expected")))))
    return judged.where(F.abs(F.col("sales") - F.col("expected")) > threshold * F.col("spread")).select(
        "calendar_date", "channel_id", "sales", F.col("expected").cast("double").alias("expected_sales"),
        F.when(F.col("sales") > F.col("expected"), "peak").otherwise("drop").alias("direction"))


def repeat_purchase_curve(orders: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """Chance that a customer has bought again so many days after the first purchase (Kaplan-Meier).

    Customers who have not come back by the end of the period count as
    followed until then, not as lost. Each customer's first two sales are
    picked before the shuffle, so that a shared account sends few rows.
    """
    sold = orders.where(is_sale("status", cfg) & (F.col("order_date") <= F.lit(cfg.cutoff).cast("timestamp_ntz")))
    in_order = Window.partitionBy("customer_id").orderBy("order_date", "order_id")
    # Copies of a row share its rank, so they are no second sale.
    two = sold.select("customer_id", "order_id", "order_date", F.dense_rank().over(in_order).alias("n")).where(F.col("n") <= 2)
    at = lambda n: F.max(F.when(F.col("n") == n, F.to_date("order_date")))
    followed = two.groupBy("customer_id").agg(at(1).alias("first"), at(2).alias("second"))
    length = F.date_diff(F.coalesce("second", F.lit(cfg.last_day)), F.col("first"))
    # From here on one row for each number of days, at most as many as the period has.
    by_days = followed.groupBy(length.alias("days")).agg(F.count("second").alias("returned"), F.count(F.lit(1)).alias("n"))
    staying = Window.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    so_far = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return by_days.withColumn("at_risk", F.sum("n").over(staying)).where(F.col("returned") > 0).select(
        "days", "at_risk", "returned", (1 - F.product(1 - F.col("returned") / F.col("at_risk")).over(so_far)).alias("probability"))
