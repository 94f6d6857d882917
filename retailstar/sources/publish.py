"""Versioned publishing of table sets, and CSV export with a strict read-back.

A set of tables is written into a fresh version folder under a root. Only
when every table is written (and checked, for the warehouse) is a manifest
entry appended for that version; readers always take the newest version that
has a manifest entry. A run that stops part-way therefore publishes nothing
and leaves the previous version current, and nothing already published is
overwritten or deleted.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST = "_manifest"

# CSV dialect of exports: UTF-8, one header row, NULL as an empty field,
# minimal quoting with doubled inner quotes, spaces kept as they are.
CSV_WRITE_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss", "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd", "encoding": "UTF-8", "lineSep": "\n",
}
CSV_READ_OPTIONS = {
    "header": "true", "quote": '"', "escape": '"', "multiLine": "true", "mode": "FAILFAST",
    "enforceSchema": "false", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss", "dateFormat": "yyyy-MM-dd", "encoding": "UTF-8",
}


def new_version() -> str:
    """A version name that sorts by creation time."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    w = df.write.mode("overwrite")
    if fmt == "csv":
        w.options(**CSV_WRITE_OPTIONS).csv(path)
    else:
        w.parquet(path)
    return path


def write_tables(tables: dict[str, DataFrame], root: str, version: str, fmt: str = "parquet",
                 parallel: int = 4) -> dict[str, str]:
    """Write each table into ``root/version/name``; returns name -> path. Nothing is published yet.

    Independent tables are written as concurrent Spark jobs (``parallel`` at
    a time), so small tables do not wait for each other's scheduling.
    """
    paths = {name: os.path.join(root, version, name) for name in tables}
    if parallel <= 1 or len(tables) <= 1:
        for name, df in tables.items():
            write_table(df, paths[name], fmt)
        return paths
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        futures = [pool.submit(write_table, df, paths[name], fmt) for name, df in tables.items()]
        for f in futures:
            f.result()
    return paths


def stage_and_union(frames: dict[str, DataFrame], root: str, version: str, parallel: int = 8) -> DataFrame:
    """Write several frames of one schema as concurrent jobs, then read them back as one frame.

    Many small independent checks run faster as parallel jobs than as one
    plan with a wide union, and the written parts cut their lineage.
    """
    spark = next(iter(frames.values())).sparkSession
    paths = write_tables(frames, root, version, parallel=parallel)
    parts = [spark.read.schema(frames[n].schema).parquet(p) for n, p in paths.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def publish(spark: SparkSession, root: str, version: str, counts: dict[str, int | None]) -> None:
    """Append the manifest entries that make ``version`` the current one."""
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat(" ")
    # Literals need no Python worker, whose start would take longer than the write.
    rows = [F.struct(F.lit(version).alias("version"), F.lit(name).alias("table_name"), F.lit(n).cast("bigint").alias("row_count"),
                     F.lit(now).cast("timestamp_ntz").alias("published_at")) for name, n in counts.items()]
    spark.range(1).select(F.inline(F.array(*rows))).coalesce(1).write.mode("append").json(os.path.join(root, MANIFEST))


def current_version(spark: SparkSession, root: str) -> str | None:
    """Newest published version under ``root``, or None.

    Only Spark looks for the manifest, so any file system it reads will do. A
    damaged manifest stops the job instead of passing for an empty one.
    """
    path = os.path.join(root, MANIFEST)
    try:
        m = spark.read.schema("version string, table_name string, row_count bigint, published_at timestamp_ntz") \
            .option("mode", "FAILFAST").json(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return m.agg(F.max("version").alias("v")).first()["v"]


def manifest(spark: SparkSession, root: str, version: str) -> DataFrame:
    path = os.path.join(root, MANIFEST)
    return spark.read.schema("version string, table_name string, row_count bigint, published_at timestamp_ntz") \
        .json(path).where(F.col("version") == version).select("table_name", "row_count")


def read_published(spark: SparkSession, root: str, names: list[str], fmt: str = "parquet") -> dict[str, DataFrame]:
    """Tables of the current version (Parquet exports only)."""
    v = current_version(spark, root)
    if v is None:
        raise FileNotFoundError(f"nothing published under {root}")
    return {n: spark.read.parquet(os.path.join(root, v, n)) for n in names}


def read_csv_strict(spark: SparkSession, path: str, schema: T.StructType, measures: list[str]) -> DataFrame:
    """Read an exported CSV folder with its declared types, strictly.

    Fails on a malformed or ragged row (wrong number of fields), on a header
    that does not match the schema, on a NULL in a measure column, and on a
    non-finite number.
    """
    df = spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)
    checks = []
    for f in schema.fields:
        if f.name in measures:
            checks.append(F.col(f.name).isNull())
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            checks.append(F.isnan(f.name) | (F.abs(f.name) == float("inf")))
    if not checks:
        return df
    bad = checks[0]
    for c in checks[1:]:
        bad = bad | c
    first = schema.fields[0].name
    message = F.concat(F.lit(f"{path}: missing or non-finite measure in row with {first}="),
                       F.coalesce(F.col(first).cast("string"), F.lit("NULL")))
    # A filter, so that the check runs whichever columns the reader picks.
    return df.where(F.when(F.coalesce(bad, F.lit(False)), F.raise_error(message)).otherwise(F.lit(True)))
