"""Continuously maintained daily aggregates over orders and web sessions.

Both jobs read a raw table as a file stream, keep the ids they have seen in
the streaming state store so a repeated row counts once, and keep their
aggregates in state with no watermark: late rows are never dropped. The
complete result is written after every micro-batch into a folder named by
the batch id, so a restart from the checkpoint rewrites the same batch
folder and the newest folder is always a consistent result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from retailstar.config import DEFAULT_CONFIG, WarehouseConfig
from retailstar.functions.measures import MONEY_SUM, is_sale
from retailstar.sources.raw import RAW_SCHEMAS, table_path
from retailstar.session import source_tag, work_dir


def read_stream(spark: SparkSession, source_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    """A raw Parquet table as a stream, with its declared schema."""
    r = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    # As a pattern, since only then does a stream also take a single file.
    folder, _, name = table_path(spark, source_dir, table).rpartition("/")
    return r.parquet(f"{folder}/{{{name}}}")


def order_daily_sales_stream(orders: DataFrame, cfg: WarehouseConfig = DEFAULT_CONFIG) -> DataFrame:
    """Streaming daily sales: each order id once, then orders and sales per sale day."""
    once = orders.select("order_id", "status", "order_date", "total_amount").dropDuplicates(["order_id"])
    return (once.where(is_sale("status", cfg))
            .groupBy(F.to_date("order_date").alias("calendar_date"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast(MONEY_SUM).alias("sales")))


def session_daily_users_stream(sessions: DataFrame, customers: DataFrame) -> DataFrame:
    """Streaming daily active users.

    Sessions are deduplicated by id, matched to the (static) customer table,
    and reduced to one member per day: the customer for identified sessions,
    the session itself for anonymous ones. Deduplicating members per day and
    counting them gives distinct customers plus anonymous sessions.
    """
    known = customers.select(F.col("customer_id").alias("_known")).distinct()
    once = sessions.select("session_id", "customer_id", "started_at").dropDuplicates(["session_id"])
    j = once.join(known, once["customer_id"] == known["_known"], "left")
    members = j.select(F.to_date("started_at").alias("calendar_date"),
                       F.col("_known").isNotNull().alias("identified"),
                       F.when(F.col("_known").isNotNull(), F.col("_known")).otherwise(F.col("session_id"))
                       .alias("member"))
    distinct_members = members.dropDuplicates(["calendar_date", "identified", "member"])
    return distinct_members.groupBy("calendar_date").agg(
        F.count_if(F.col("identified")).alias("identified_customers"),
        F.count_if(~F.col("identified")).alias("anonymous_sessions"),
    ).withColumn("active_users", F.col("identified_customers") + F.col("anonymous_sessions"))


def run_to_completion(agg: DataFrame, out_root: str, checkpoint: str) -> None:
    """Process everything available, writing the complete result per micro-batch."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out_root, f"batch={batch_id}"))

    q = (agg.writeStream.outputMode("complete").foreachBatch(write_batch)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def latest_result(spark: SparkSession, out_root: str, schema: str) -> DataFrame:
    """The newest complete result written by :func:`run_to_completion`.

    Batch folders are discovered as a ``batch`` partition column; a batch
    whose write did not commit has no data files and is never the newest.
    """
    try:
        all_batches = spark.read.schema(schema + ", batch bigint").parquet(out_root)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    newest = all_batches.agg(F.max("batch").alias("_b"))
    cols = [c for c in all_batches.columns if c != "batch"]
    return all_batches.join(F.broadcast(newest), F.col("batch") == F.col("_b")).select(*cols)


ORDER_RESULT = "calendar_date date, orders bigint, sales decimal(22,2)"
SESSION_RESULT = "calendar_date date, identified_customers bigint, anonymous_sessions bigint, active_users bigint"


def order_stream_daily_sales(spark: SparkSession, source_dir: str, state_root: str | None = None) -> DataFrame:
    """Daily sales maintained from ``sales_order`` read as a stream; resumes from its checkpoint."""
    root = state_root or work_dir(spark, "streams", "order_daily_sales", source_tag(source_dir))
    agg = order_daily_sales_stream(read_stream(spark, source_dir, "sales_order"))
    run_to_completion(agg, os.path.join(root, "result"), os.path.join(root, "checkpoint"))
    return latest_result(spark, os.path.join(root, "result"), ORDER_RESULT)


def session_activity_stream(spark: SparkSession, source_dir: str, state_root: str | None = None) -> DataFrame:
    """Daily active users maintained from ``web_session`` read as a stream; resumes from its checkpoint."""
    from retailstar.sources.raw import read_table
    root = state_root or work_dir(spark, "streams", "session_activity", source_tag(source_dir))
    customers = read_table(spark, source_dir, "customer_account")
    agg = session_daily_users_stream(read_stream(spark, source_dir, "web_session"), customers)
    run_to_completion(agg, os.path.join(root, "result"), os.path.join(root, "checkpoint"))
    return latest_result(spark, os.path.join(root, "result"), SESSION_RESULT)
