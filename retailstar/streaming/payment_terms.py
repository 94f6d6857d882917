"""Alerts for orders that are not paid within their term, kept from two streams.

The first payment of every order is kept in streaming state, so rows may come
in any order, late or repeatedly. Each batch writes the orders that it found
unpaid, and those found paid after all, into a folder of its own named by the
batch id. A restart writes its last batch again, and the newest row of an order
holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.config import DEFAULT_CONFIG
from retailstar.session import source_tag, work_dir
from retailstar.streaming.activity import read_stream

UNPAID_ORDER_ALERTS_SQL = """
SELECT DISTINCT order_id, customer_id, order_date + INTERVAL 72 HOURS AS due_at, total_amount FROM sales_order o
WHERE due_at <= TIMESTAMP '2025-09-30 23:59:59'
  AND NOT EXISTS (SELECT 1 FROM payment p WHERE p.order_id = o.order_id AND p.paid_at <= o.order_date + INTERVAL 72 HOURS)
"""

TERM_HOURS = 72
FOUND = "order_id bigint, customer_id bigint, due_at timestamp_ntz, total_amount decimal(12,2), unpaid boolean, batch bigint"


def order_payments(orders: DataFrame, payments: DataFrame, term_hours: int) -> DataFrame:
    """Each order met in either stream, with the end of its term and whether it was paid by then."""
    both = orders.select("order_id", F.struct("order_date", "customer_id", "total_amount").alias("o"), F.lit(None).cast("timestamp_ntz").alias("paid_at"))
    both = both.unionByName(payments.select("order_id", F.lit(None).cast(both.schema["o"].dataType).alias("o"), "paid_at"))
    # All copies of an order are the same, so the largest value is that of any copy.
    latest = both.groupBy("order_id").agg(F.max("o.order_date").alias("order_date"), F.max("o.customer_id").alias("customer_id"),
                                          F.max("o.total_amount").alias("total_amount"), F.min("paid_at").alias("paid_at"))
    due = F.col("order_date") + F.make_dt_interval(hours=F.lit(term_hours))
    return latest.where(F.col("order_date").isNotNull()).select(
        "order_id", "customer_id", due.alias("due_at"), "total_amount", F.coalesce(F.col("paid_at") > due, F.lit(True)).alias("unpaid"))


def _found(spark: SparkSession, root: str) -> DataFrame:
    try:
        return spark.read.schema(FOUND).parquet(f"{root}/found")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], FOUND)


def watch_payments(spark: SparkSession, orders: DataFrame, payments: DataFrame, root: str, term_hours: int = TERM_HOURS) -> None:
    """Takes in what both streams hold now and updates the alerts under ``root``; resumes where it stopped."""
    def keep(batch: DataFrame, number: int) -> None:
        batch = batch.persist()
        earlier = _found(spark, root).where(F.col("batch") < number).where("unpaid").select("order_id").distinct()
        # Paid orders matter only if an alert has to be withdrawn.
        rows = batch.where("unpaid").unionByName(batch.where("NOT unpaid").join(earlier, "order_id", "left_semi").select(batch.columns))
        rows.write.mode("overwrite").parquet(f"{root}/found/batch={number}")
        batch.unpersist()

    query = order_payments(orders, payments, term_hours).writeStream.outputMode("update").foreachBatch(keep) \
        .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()


def alerts(spark: SparkSession, root: str, now: dt.datetime) -> DataFrame:
    """Orders whose term has ended by ``now`` without a payment in time, as far as the streams have been read."""
    columns = ["customer_id", "due_at", "total_amount", "unpaid"]
    newest = _found(spark, root).groupBy("order_id").agg(F.max_by(F.struct(*columns), "batch").alias("r")).select("order_id", "r.*")
    return newest.where(F.col("unpaid") & (F.col("due_at") <= F.lit(now).cast("timestamp_ntz"))).drop("unpaid")


def unpaid_order_alerts(spark: SparkSession, source_dir: str, state_root: str | None = None) -> DataFrame:
    """Orders that were not paid within three days, kept current from orders and payments read as streams."""
    root = state_root or work_dir(spark, "streams", "payment_terms", source_tag(source_dir))
    watch_payments(spark, read_stream(spark, source_dir, "sales_order"), read_stream(spark, source_dir, "payment"), root)
    return alerts(spark, root, DEFAULT_CONFIG.cutoff)
