"""Who the customers are and what they are worth: merged persons, purchase cohorts and value scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar.config import WarehouseConfig
from retailstar.functions.measures import MONEY_SUM, ratio
from retailstar.operators.kpis import sold_orders

SCORES = 5
# Distinct values are summed in ranges of this width. Money has 100 values per unit, so a range
# holds at most 100,000 of them however many customers there are.
_RANGE_WIDTH = 1000


def retention_cohorts(sales_order: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """Per first-purchase month and later month: how many customers of the cohort bought, and for how much.

    Orders shrink to one row per customer and month before anything else, so
    an account with a large share of all orders weighs like any other.
    """
    o = sold_orders(sales_order, cfg, ("customer_id", "order_date", "total_amount"))
    months = o.groupBy("customer_id", F.trunc("order_date", "month").alias("_month")) \
        .agg(F.sum("total_amount").alias("_sales"))
    first = months.withColumn("_first", F.min("_month").over(Window.partitionBy("customer_id")))
    offset = F.months_between("_month", "_first").cast("int")
    cells = first.groupBy("_first", offset.alias("month_offset")).agg(
        F.count(F.lit(1)).alias("buying_customers"), F.sum("_sales").cast(MONEY_SUM).alias("sales"))
    # Every customer buys in the first month of the cohort, so that month's buyers are the cohort.
    size = F.max(F.when(F.col("month_offset") == 0, F.col("buying_customers"))).over(Window.partitionBy("_first"))
    return cells.withColumn("cohort_customers", size).select(
        F.date_format("_first", "yyyy-MM").alias("cohort"), "month_offset", "cohort_customers", "buying_customers",
        ratio(F.col("buying_customers"), F.col("cohort_customers")).alias("retention"), "sales")


def _score_limits(values: DataFrame) -> DataFrame:
    """``(measure, limits)``: the values that a row must exceed to reach the scores 2 to 5.

    ``values`` holds ``measure, value`` rows, larger being better. A value has
    at least k fifths of all rows below it exactly when it exceeds the smallest
    value up to which k fifths of the rows lie. Those values come from running
    counts in two steps, within ranges of values and over the ranges, so no
    task sorts all rows.
    """
    counts = values.groupBy("measure", "value").agg(F.count(F.lit(1)).alias("_n")) \
        .withColumn("_range", F.floor(F.col("value") / _RANGE_WIDTH))
    ranges = counts.groupBy("measure", "_range").agg(F.sum("_n").alias("_in_range"))
    up_to = Window.partitionBy("measure").orderBy("_range")
    ranges = ranges.select("measure", "_range",
                           (F.sum("_in_range").over(up_to) - F.col("_in_range")).alias("_before"),
                           F.sum("_in_range").over(Window.partitionBy("measure")).alias("_all"))
    running = counts.join(ranges, ["measure", "_range"]).withColumn(
        "_up_to", F.col("_before") + F.sum("_n").over(Window.partitionBy("measure", "_range").orderBy("value")))
    return running.groupBy("measure").agg(F.array(*[
        F.min(F.when(F.col("_up_to") * SCORES >= F.col("_all") * k, F.col("value"))) for k in range(1, SCORES)
    ]).alias("limits"))


def value_scores(customers: DataFrame, sales_order: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """Every known buying customer, scored 1 (worst) to 5 (best) on recency, number and value of purchases.

    A score is one plus the whole fifths of customers with a strictly worse
    value, so equal values share a score.
    """
    o = sold_orders(sales_order, cfg, ("customer_id", "order_date", "total_amount"))
    buyers = o.groupBy("customer_id").agg(
        F.datediff(F.lit(cfg.last_day), F.max(F.to_date("order_date"))).alias("recency_days"),
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast(MONEY_SUM).alias("sales"))
    buyers = buyers.join(customers.select("customer_id"), "customer_id", "left_semi")
    measures = {"recency": -F.col("recency_days"), "frequency": F.col("orders"), "value": F.col("sales")}
    values = buyers.select(F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), v.cast(MONEY_SUM).alias("value")) for m, v in measures.items()])))
    limits = _score_limits(values).groupBy().pivot("measure", list(measures)).agg(F.first("limits"))

    def score(measure: str) -> Column:
        better = [(measures[measure] > F.col(f"_limits.{measure}")[k]).cast("int") for k in range(SCORES - 1)]
        return (F.lit(1) + sum(better[1:], better[0])).alias(f"{measure}_score")

    one_row = limits.select(F.struct(*measures).alias("_limits"))
    return buyers.crossJoin(F.broadcast(one_row)) \
        .select("customer_id", "recency_days", "orders", "sales", *[score(m) for m in measures])


def person_of_customer(customers: DataFrame) -> DataFrame:
    """``(customer_id, person_id)``: accounts with the same email, apart from case and outer white space, are one person.

    The smallest customer id stands for the person. Accounts without an email
    stay alone and take no part in the join.
    """
    c = customers.select("customer_id", normal_email("email").alias("_email"))
    smallest = c.where("_email IS NOT NULL").groupBy("_email").agg(F.min("customer_id").alias("person_id"))
    shared = c.where("_email IS NOT NULL").join(smallest, "_email").select("customer_id", "person_id")
    return shared.unionByName(c.where("_email IS NULL").select("customer_id", F.col("customer_id").alias("person_id")))


def outer_trim(c: str) -> Column:
    return F.regexp_replace(c, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def normal_email(c: str) -> Column:
    """Lower-case email without outer white space; NULL when nothing is left."""
    return F.nullif(F.lower(outer_trim(c)), F.lit(""))


def persons(customers: DataFrame, person_ids: DataFrame, sales_order: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """One master record per person of ``person_ids`` with the newest names and phone and all accounts' purchases."""
    bought = sold_orders(sales_order, cfg, ("customer_id", "total_amount")).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_orders"), F.sum("total_amount").alias("_sales"))
    newest = F.struct("created_at", "customer_id")
    return customers.join(person_ids, "customer_id").join(bought, "customer_id", "left").groupBy("person_id").agg(
        F.count(F.lit(1)).alias("accounts"), F.max(normal_email("email")).alias("email"),
        F.max_by(outer_trim("first_name"), newest).alias("first_name"),
        F.max_by(outer_trim("last_name"), newest).alias("last_name"),
        F.max_by("phone", F.when(F.col("phone").isNotNull(), newest)).alias("phone"),
        F.coalesce(F.sum("_orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.sum("_sales"), F.lit(0)).cast(MONEY_SUM).alias("sales"))


RETENTION_COHORTS_SQL = """
WITH s AS (SELECT DISTINCT order_id, customer_id, date_trunc('month', order_date) AS m, total_amount
           FROM sales_order WHERE status IN ('PAID', 'FULFILLED')),
     f AS (SELECT customer_id, min(m) AS c FROM s GROUP BY 1),
     n AS (SELECT c, count(*) AS size FROM f GROUP BY 1)
SELECT strftime(c, '%Y-%m') AS cohort, date_diff('month', c, m)::INT AS month_offset, size AS cohort_customers,
       count(DISTINCT customer_id) AS buying_customers, count(DISTINCT customer_id) / size AS retention,
       sum(total_amount)::DECIMAL(22,2) AS sales
FROM s JOIN f USING (customer_id) JOIN n USING (c) GROUP BY c, m, size
"""

VALUE_SCORES_SQL = """
WITH s AS (SELECT DISTINCT order_id, customer_id, order_date, total_amount
           FROM sales_order WHERE status IN ('PAID', 'FULFILLED')),
     b AS (SELECT customer_id, date_diff('day', max(order_date)::DATE, DATE '2025-09-30')::INT AS recency_days,
                  count(*) AS orders, sum(total_amount)::DECIMAL(22,2) AS sales
           FROM s WHERE customer_id IN (SELECT customer_id FROM customer_account) GROUP BY 1)
SELECT *, (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY sales) - 1) // count(*) OVER ())::INT AS value_score
FROM b
"""

PERSONS_SQL = r"""
WITH c AS (SELECT *, nullif(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '') AS e FROM customer_account),
     p AS (SELECT *, CASE WHEN e IS NULL THEN customer_id ELSE min(customer_id) OVER (PARTITION BY e) END AS person_id
           FROM c),
     s AS (SELECT customer_id, count(*) AS n, sum(total_amount) AS v
           FROM (SELECT DISTINCT order_id, customer_id, total_amount FROM sales_order
                 WHERE status IN ('PAID', 'FULFILLED')) GROUP BY 1)
SELECT person_id, count(*) AS accounts, max(e) AS email,
       last(trim(first_name) ORDER BY created_at, customer_id) AS first_name,
       last(trim(last_name) ORDER BY created_at, customer_id) AS last_name,
       last(phone ORDER BY created_at, customer_id) FILTER (phone IS NOT NULL) AS phone,
       coalesce(sum(n), 0)::BIGINT AS orders, coalesce(sum(v), 0)::DECIMAL(22,2) AS sales
FROM p LEFT JOIN s USING (customer_id) GROUP BY 1
"""
