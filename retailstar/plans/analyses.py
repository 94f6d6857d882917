"""Analyses for sales, marketing and logistics, straight from one raw extract.

Every function takes a Spark session and the folder of the raw tables and
returns a DataFrame. ``REFERENCE_SQL`` states the same results in plain SQL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.config import DEFAULT_CONFIG
from retailstar.operators import activity_ranges, assortment, backlog, customer_value, deliveries, journeys, marketing, privacy, \
    sales_patterns
from retailstar.operators.business_rules import milestones_from_extract
from retailstar.session import source_tag, work_dir
from retailstar.sources import publish
from retailstar.sources.raw import RawExtract, one_per_key

CFG = DEFAULT_CONFIG

REFERENCE_SQL = {
    "customer_retention_cohorts": customer_value.RETENTION_COHORTS_SQL,
    "customer_value_scores": customer_value.VALUE_SCORES_SQL,
    "merge_duplicate_customers": customer_value.PERSONS_SQL,
    "products_bought_together": assortment.BOUGHT_TOGETHER_SQL,
    "delivery_performance": deliveries.DELIVERY_PERFORMANCE_SQL,
    "order_traffic_source": journeys.TRAFFIC_SOURCE_SQL,
    "event_paths": journeys.EVENT_PATHS_SQL,
    "category_tree_sales": sales_patterns.CATEGORY_TREE_SQL,
    "sales_anomalies": sales_patterns.SALES_ANOMALIES_SQL,
    "repeat_purchase_curve": sales_patterns.REPEAT_PURCHASE_SQL,
    "personal_data_erasure": privacy.PERSONAL_DATA_ERASURE_SQL,
    "campaign_results": marketing.CAMPAIGN_RESULTS_SQL,
    "nps_comment_words": marketing.COMMENT_WORDS_SQL,
}


def customer_retention_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many customers of each first-purchase month come back in later months, and what they spend."""
    return customer_value.retention_cohorts(RawExtract(spark, source_dir)["sales_order"], CFG)


def customer_value_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and value scores of every buying customer, to choose whom a campaign addresses."""
    r = RawExtract(spark, source_dir)
    return customer_value.value_scores(r["customer_account"], r["sales_order"], CFG)


def merge_duplicate_customers(spark: SparkSession, source_dir: str, target_root: str | None = None) -> DataFrame:
    """One master record per person with the purchases of all that person's accounts.

    The table that maps every account to its person is published under
    ``target_root`` as ``person_of_customer``, for other jobs to use.
    """
    r = RawExtract(spark, source_dir)
    root = target_root or work_dir(spark, "persons", source_tag(source_dir))
    version = publish.new_version()
    mapping = customer_value.person_of_customer(r["customer_account"])
    path = publish.write_tables({"person_of_customer": mapping}, root, version)["person_of_customer"]
    stored = spark.read.parquet(path)
    publish.publish(spark, root, version, {"person_of_customer": stored.count()})
    return customer_value.persons(r["customer_account"], stored, r["sales_order"], CFG)


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products found in the same orders, and how much more often than by chance."""
    r = RawExtract(spark, source_dir)
    return assortment.bought_together(r["sales_order"], r["sales_order_item"], CFG)


def product_demand_forecast(spark: SparkSession, source_dir: str, month: dt.date | None = None) -> DataFrame:
    """Expected units per product in ``month`` (default: the last of the period) beside the units sold."""
    r = RawExtract(spark, source_dir)
    return assortment.demand_forecast(r["sales_order"], r["sales_order_item"], month or CFG.last_day.replace(day=1), CFG)


def delivery_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery times and late parcels per carrier, destination and month."""
    r = RawExtract(spark, source_dir)
    return deliveries.delivery_performance(r["shipment"], r["sales_order"], r["address"], r["province"])


def active_users_any_range(spark: SparkSession, source_dir: str, ranges: DataFrame | None = None, root: str | None = None) -> DataFrame:
    """Active and returning customers of any ranges of days, by default those of 7, 28 and 91 days up to each day.

    The daily summaries are published under ``root``. If it holds some
    already, they answer the question and no session is read.
    """
    where = root or work_dir(spark, "activity", source_tag(source_dir), publish.new_version())
    if publish.current_version(spark, where) is None:
        r, version = RawExtract(spark, source_dir), publish.new_version()
        inside = F.to_date("started_at").between(F.lit(CFG.first_day), F.lit(CFG.last_day))
        summaries = activity_ranges.daily_summaries(r["web_session"].where(inside), r["customer_account"])
        publish.write_tables({"summaries": summaries}, where, version)
        publish.publish(spark, where, version, {"summaries": None})
    if ranges is None:
        days = spark.range(1).select(F.explode(F.sequence(F.lit(CFG.first_day), F.lit(CFG.last_day))).alias("last_day"))
        length = F.explode(F.array(*map(F.lit, (7, 28, 91)))).alias("length")
        ranges = days.select("last_day", length).select(F.date_sub("last_day", F.col("length") - 1).alias("first_day"), "last_day")
    return activity_ranges.active_in_ranges(publish.read_published(spark, where, ["summaries"])["summaries"], ranges)


def order_traffic_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """The session, and so the traffic source, that last brought each web order's customer to the shop."""
    r = RawExtract(spark, source_dir)
    return journeys.order_traffic_source(r["sales_order"], r["web_session"], CFG)


def event_paths(spark: SparkSession, source_dir: str, path: tuple[str, ...] = ("signup", "view", "click", "purchase")) -> DataFrame:
    """Visits that reach each step from sign-up to purchase."""
    return journeys.event_paths(RawExtract(spark, source_dir)["events"], path)


def category_tree_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales of every product category with all categories below it."""
    r = RawExtract(spark, source_dir)
    return sales_patterns.category_tree_sales(r["product_category"], r["product"], r["sales_order"], r["sales_order_item"], CFG)


def sales_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days on which a channel sold far more or less than is usual for the weekday."""
    return sales_patterns.sales_anomalies(RawExtract(spark, source_dir)["sales_order"], CFG)


def repeat_purchase_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chance of a second purchase by days since the first."""
    return sales_patterns.repeat_purchase_curve(RawExtract(spark, source_dir)["sales_order"], CFG)


def order_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders waiting for payment, dispatch and delivery at every hour of the period."""
    r = RawExtract(spark, source_dir)
    orders = one_per_key(r["sales_order"], "order_id", ["channel_id", "status", "order_date"])
    milestones = milestones_from_extract(orders, r["payment"], r["shipment"], r["order_milestone"], CFG)
    first = dt.datetime.combine(CFG.first_day, dt.time())
    return backlog.order_backlog(milestones, first, dt.datetime.combine(CFG.last_day, dt.time(23)))


def personal_data_erasure(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Erases inactive customers' personal data in new copies of the tables that hold them; returns what was erased."""
    target = root or work_dir(spark, "erased", source_tag(source_dir), publish.new_version())
    return privacy.erase_personal_data(spark, RawExtract(spark, source_dir), F.col("status") == "I", target)


def campaign_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, sales, discounts and new customers of each campaign, against what usual days would have sold."""
    r = RawExtract(spark, source_dir)
    return marketing.campaign_results(r["sales_order"], r["sales_order_item"], CFG)


def nps_comment_words(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of survey comments, with how typical they are of unhappy customers."""
    return marketing.comment_words(RawExtract(spark, source_dir)["nps_response"])
