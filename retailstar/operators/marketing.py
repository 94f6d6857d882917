"""What discount campaigns brought, and what unhappy customers write about."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.config import WarehouseConfig
from retailstar.functions.measures import MONEY_SUM
from retailstar.operators.kpis import sold_orders
from retailstar.sources.raw import one_per_key

CAMPAIGN_RESULTS_SQL = """
WITH c(first_day, last_day) AS (VALUES (DATE '2024-05-13', DATE '2024-05-15'), (DATE '2024-11-04', DATE '2024-11-06'),
                                       (DATE '2024-11-29', DATE '2024-12-01'), (DATE '2025-05-12', DATE '2025-05-14')),
ch(channel_id) AS (VALUES (1::BIGINT), (2::BIGINT)),
o AS (SELECT DISTINCT order_id, customer_id, channel_id, order_date, order_date::DATE AS day, total_amount FROM sales_order WHERE status IN ('PAID', 'FULFILLED')),
f AS (SELECT order_id FROM o QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY order_date, order_id) = 1),
d AS (SELECT order_id, sum(discount_amount) AS discount FROM (SELECT DISTINCT order_item_id, order_id, discount_amount FROM sales_order_item) GROUP BY 1),
during AS (SELECT first_day, o.channel_id, count(*) AS orders, sum(total_amount) AS sales, sum(discount) AS discounts, count(f.order_id) AS news
           FROM c JOIN o ON day BETWEEN first_day AND last_day LEFT JOIN d USING (order_id) LEFT JOIN f USING (order_id) GROUP BY ALL),
before AS (SELECT first_day, o.channel_id, sum(total_amount)::DOUBLE / 4 AS expected
           FROM c JOIN o ON day BETWEEN first_day - 28 AND first_day - 1 AND (day - first_day + 28) % 7 <= last_day - first_day GROUP BY ALL)
SELECT first_day, channel_id, last_day, coalesce(orders, 0) AS orders, coalesce(sales, 0)::DECIMAL(22,2) AS sales, coalesce(expected, 0) AS expected_sales,
       coalesce(discounts, 0)::DECIMAL(22,2) AS discounts, coalesce(news, 0) AS new_customers
FROM c CROSS JOIN ch LEFT JOIN during USING (first_day, channel_id) LEFT JOIN before USING (first_day, channel_id)
"""

COMMENT_WORDS_SQL = r"""
WITH a AS (SELECT DISTINCT nps_id, score, comment FROM nps_response WHERE comment IS NOT NULL),
w AS (SELECT nps_id, score, unnest(list_distinct(list_transform(regexp_extract_all(comment, '\p{L}+'), lambda x: lower(x)))) AS word FROM a)
SELECT word, count(*) AS answers, count(*) FILTER (WHERE score <= 6) AS detractor_answers, count(*) FILTER (WHERE score >= 9) AS promoter_answers,
       (count(*) FILTER (WHERE score <= 6) / nullif((SELECT count(*) FROM a WHERE score <= 6), 0)) / (count(*) / (SELECT count(*) FROM a)) AS detractor_lift
FROM w GROUP BY 1
"""


def campaign_results(orders: DataFrame, lines: DataFrame, cfg: WarehouseConfig, weeks: int = 4) -> DataFrame:
    """Orders, sales, discounts and new customers of every campaign and channel, beside what usual days would have sold.

    Usual are the same weekdays of the ``weeks`` before. Orders are summed up
    by day and channel, and customers reduced to their first sale, before they
    meet the few campaigns.
    """
    spark = orders.sparkSession
    campaigns = F.broadcast(spark.createDataFrame([(c.first_day, c.last_day, ch[0]) for c in cfg.campaigns for ch in cfg.channels],
                                                  "first_day date, last_day date, channel_id bigint"))
    sold = sold_orders(orders, cfg, ("customer_id", "channel_id", "order_date", "total_amount")).withColumn("day", F.to_date("order_date"))
    inside, key = F.col("day").between(F.col("first_day"), F.col("last_day")), ["first_day", "channel_id"]
    money = lambda c: F.coalesce(c, F.lit(0)).cast(MONEY_SUM)

    ahead = F.date_diff("first_day", "day")
    usual = ahead.between(1, 7 * weeks) & ((7 * weeks - ahead) % 7 <= F.date_diff("last_day", "first_day"))
    by_day = sold.groupBy("channel_id", "day").agg(F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("amount"))
    sales = by_day.join(campaigns, "channel_id").groupBy(*key).agg(
        F.sum(F.when(inside, F.col("n"))).alias("orders"), F.sum(F.when(inside, F.col("amount"))).alias("sales"),
        F.sum(F.when(usual, F.col("amount"))).alias("before"))
    during = sold.select("order_id", "channel_id", "day").join(campaigns, "channel_id").where(inside)
    discounts = one_per_key(lines, "order_item_id", ["order_id", "discount_amount"]).join(during, "order_id") \
        .groupBy(*key).agg(F.sum("discount_amount").alias("discounts"))
    first = sold.groupBy("customer_id").agg(F.min(F.struct("order_date", "order_id", "channel_id", "day")).alias("f")).select("f.channel_id", "f.day")
    new = first.join(campaigns, "channel_id").where(inside).groupBy(*key).agg(F.count(F.lit(1)).alias("new_customers"))
    found = campaigns.join(sales, key, "left").join(discounts, key, "left").join(new, key, "left")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return found.select("first_day", "channel_id", "last_day", count("orders"), money(F.col("sales")).alias("sales"),
                        (money(F.col("before")).cast("double") / weeks).alias("expected_sales"), money(F.col("discounts")).alias("discounts"),
                        count("new_customers"))


def comment_words(answers: DataFrame) -> DataFrame:
    """How many survey comments hold each word, and how much more often those of detractors do than all (above 1)."""
    told = one_per_key(answers.where("comment IS NOT NULL"), "nps_id", ["score", "comment"])
    words = F.array_distinct(F.transform(F.regexp_extract_all("comment", F.lit(r"(\p{L}+)"), 1), F.lower))
    unhappy, happy = F.count_if(F.col("score") <= 6), F.count_if(F.col("score") >= 9)
    every = one_per_key(answers.where("comment IS NOT NULL"), "nps_id", ["score"]).agg(F.count(F.lit(1)).alias("all"), unhappy.alias("all_unhappy"))
    counts = told.select("score", F.explode(words).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("answers"), unhappy.alias("detractor_answers"), happy.alias("promoter_answers"))
    lift = F.try_divide("detractor_answers", "all_unhappy") / (F.col("answers") / F.col("all"))
    return counts.crossJoin(F.broadcast(every)).select("word", "answers", "detractor_answers", "promoter_answers", lift.alias("detractor_lift"))
