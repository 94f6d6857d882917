"""Dimension tables of the star schema.

Every dimension carries a dense surrogate key in natural-id order, copies its
attributes as stored (no trimming or merging), and keeps no history: a full
refresh rebuilds it. Missing references stay NULL rather than pointing at an
"unknown" member.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailstar.config import WarehouseConfig
from retailstar.operators.keys import surrogate_key

# Number of range buckets used to number dimensions whose size grows with the business.
GROWING_DIMENSION_BUCKETS = 64


def dim_date(spark: SparkSession, cfg: WarehouseConfig) -> DataFrame:
    """One row per day of the reporting period, both ends included."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(cfg.first_day), F.lit(cfg.last_day), F.expr("INTERVAL 1 DAY"))).alias("calendar_date"))
    return days.select(
        (F.year("calendar_date") * 10000 + F.month("calendar_date") * 100 + F.dayofmonth("calendar_date"))
        .cast("int").alias("date_key"),
        "calendar_date",
        F.year("calendar_date").cast("int").alias("year"),
        F.month("calendar_date").cast("int").alias("month"),
        F.dayofmonth("calendar_date").cast("int").alias("day"),
        F.quarter("calendar_date").cast("int").alias("quarter"),
    )


def dim_channel(spark: SparkSession, cfg: WarehouseConfig) -> DataFrame:
    """The fixed sales channels, keyed densely in channel-id order."""
    rows = [(k, cid, code, name) for k, (cid, code, name) in enumerate(sorted(cfg.channels), start=1)]
    schema = T.StructType([
        T.StructField("channel_key", T.IntegerType()), T.StructField("channel_id", T.LongType()),
        T.StructField("code", T.StringType()), T.StructField("name", T.StringType())])
    return spark.createDataFrame(rows, schema)


def dim_province(province: DataFrame) -> DataFrame:
    return surrogate_key(province.select("province_id", "name", "code"), "province_id", "province_key",
                         what="dim_province").select("province_key", "province_id", "name", "code")


def dim_product(product: DataFrame, category: DataFrame) -> DataFrame:
    """Products with their category name and the category's parent name as ``family``.

    Exactly two levels of the category tree are used. Inactive and
    uncategorised products are kept; an unknown category or parent gives NULL.
    """
    cat = category.select(F.col("category_id").alias("_cat_id"), F.col("name").alias("category"),
                          F.col("parent_id").alias("_parent_id"))
    parent = category.select(F.col("category_id").alias("_par_id"), F.col("name").alias("family"))
    p = (product.join(F.broadcast(cat), product["category_id"] == cat["_cat_id"], "left")
         .join(F.broadcast(parent), F.col("_parent_id") == F.col("_par_id"), "left"))
    p = p.select("product_id", "sku", "name", "category", "family", "list_price")
    return surrogate_key(p, "product_id", "product_key", what="dim_product").select(
        "product_key", "product_id", "sku", "name", "category", "family", "list_price")


def dim_customer(customer: DataFrame, buckets: int = GROWING_DIMENSION_BUCKETS,
                 bounds: list | None = None) -> DataFrame:
    """Customers as stored, with a dense key; no cleaning and no merging of shared emails."""
    c = customer.select("customer_id", "email", "first_name", "last_name", "phone", "status", "created_at")
    return surrogate_key(c, "customer_id", "customer_key", buckets=buckets, what="dim_customer",
                         bounds=bounds).select(
        "customer_key", "customer_id", "email", "first_name", "last_name", "phone", "status", "created_at")


def dim_store(store: DataFrame, address: DataFrame, province: DataFrame) -> DataFrame:
    """Stores flattened with the city, postal code and province name of their own address.

    Store addresses are looked up with a semi-join on the store list first,
    so only as many address rows as there are stores are broadcast.
    """
    addr = (address.select("address_id", "city", "postal_code", "province_id")
            .join(F.broadcast(store.select(F.col("address_id").alias("_sa")).distinct()),
                  F.col("address_id") == F.col("_sa"), "left_semi"))
    prov = province.select(F.col("province_id").alias("_pid"), F.col("name").alias("province"))
    s = (store.select("store_id", "name", F.col("address_id").alias("_store_addr"))
         .join(F.broadcast(addr), F.col("_store_addr") == F.col("address_id"), "left")
         .join(F.broadcast(prov), F.col("province_id") == F.col("_pid"), "left")
         .select("store_id", "name", "city", "province", "postal_code"))
    return surrogate_key(s, "store_id", "store_key", what="dim_store").select(
        "store_key", "store_id", "name", "city", "province", "postal_code")
