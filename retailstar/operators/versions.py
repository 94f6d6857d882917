"""Stored versions of a table, and the rows in which two of them differ.

A version is stored in ranges of its key, each with a digest of its rows.
Comparing versions reads the digests first; only ranges whose digests differ
are then read and compared row by row. Since ids rise with time, recent
changes touch few ranges, whatever the size of the table.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Key ranges of a version: at least so many, and more where they would hold more rows than that.
LEAST_RANGES, RANGE_ROWS = 128, 1_000_000


def range_width(table: DataFrame, key: str, least_ranges: int = LEAST_RANGES) -> int:
    """The width of key ranges to store ``table`` in; versions that are to be compared must share it."""
    ends = table.agg(F.min(key).alias("a"), F.max(key).alias("z"), F.count(key).alias("n")).first()
    return 1 if ends["a"] is None else (ends["z"] - ends["a"]) // max(least_ranges, ends["n"] // RANGE_ROWS) + 1


def store_version(table: DataFrame, path: str, key: str, width: int) -> None:
    """Writes ``table`` into the new folder ``path``, repeated rows once, with the digest of every key range.

    A digest counts the rows and adds up their hashes, so the order of rows
    does not matter.
    """
    spark = table.sparkSession
    rows = table.distinct().withColumn("range", F.floor(F.col(key) / width))
    rows.hint("rebalance", "range").write.partitionBy("range").parquet(f"{path}/rows")
    spark.createDataFrame([(rows.schema.json(),)], "value string").coalesce(1).write.text(f"{path}/schema")
    stored = _rows(spark, path)
    row = F.xxhash64(*[x for c in table.columns for x in (F.col(c).isNull(), F.col(c))]).cast("decimal(38,0)")
    stored.groupBy("range").agg(F.count(F.lit(1)).alias("n"), F.sum(row).alias("digest"), F.sum(F.crc32(F.to_json(F.struct(*table.columns)))).alias("check")) \
        .coalesce(1).write.parquet(f"{path}/digests")


def _rows(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType.fromJson(json.loads(spark.read.text(f"{path}/schema").first()[0]))
    return spark.read.schema(schema).parquet(f"{path}/rows")


def differing_ranges(spark: SparkSession, old: str, new: str) -> list[int]:
    """Key ranges whose rows are not the same in both stored versions."""
    a, b = (spark.read.parquet(f"{p}/digests") for p in (old, new))
    return sorted(r[0] for r in a.unionByName(b).groupBy(*a.columns).count().where("count = 1").select("range").distinct().collect())


def version_difference(spark: SparkSession, old: str, new: str, key: str) -> DataFrame:
    """``(key, change, changed_columns)`` of every row that was added, removed or changed from ``old`` to ``new``.

    NULL equals NULL and differs from every value. Keys must be unique.
    """
    ranges = differing_ranges(spark, old, new)
    a, b = (_rows(spark, p).where(F.col("range").isin(ranges)).drop("range") for p in (old, new))
    columns = [c for c in a.columns if c != key]
    a, b = (df.select(key, F.struct(*columns).alias(side)) for df, side in ((a, "old"), (b, "new")))
    differing = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), c) for c in columns]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").when(F.size(differing) > 0, "changed")
    return a.join(b, key, "full").select(key, change.alias("change"), F.when(change == "changed", differing).alias("changed_columns")) \
        .where(F.col("change").isNotNull())
