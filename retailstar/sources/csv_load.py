"""Loading an extract delivered as headed CSV files, with unreadable rows set aside."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailstar.sources import publish
from retailstar.sources.raw import FREE_TEXT_TABLES, RAW_SCHEMAS, RAW_TABLES

QUARANTINE = "_quarantine"
_RECORD = "_record"


def _load_table(spark: SparkSession, csv_dir: str, table: str, folder: str) -> None:
    schema = T.StructType([*RAW_SCHEMAS[table].fields, T.StructField(_RECORD, T.StringType())])
    options = publish.CSV_READ_OPTIONS | {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _RECORD,
                                          "multiLine": str(table in FREE_TEXT_TABLES).lower()}
    # Kept on disk while both outputs are written, so that the files are parsed once.
    rows = spark.read.options(**options).schema(schema).csv(os.path.join(csv_dir, table)).persist(StorageLevel.DISK_ONLY)
    try:
        publish.write_table(rows.where(F.col(_RECORD).isNull()).drop(_RECORD), os.path.join(folder, table))
        publish.write_table(rows.where(F.col(_RECORD).isNotNull()).select(F.col(_RECORD).alias("record")),
                            os.path.join(folder, QUARANTINE, table))
    finally:
        rows.unpersist()


def load_csv_extract(spark: SparkSession, csv_dir: str, root: str, parallel: int = 4) -> DataFrame:
    """Load every raw table from ``csv_dir/<table>`` and report rows read, loaded and set aside.

    A row with too few or too many fields, or with a value that does not fit
    its declared type, goes to ``_quarantine/<table>`` as it stood in the file;
    it does not stop the load. A header that differs from the declared columns
    does. Repeated rows stay. The loaded tables become the current version
    under ``root`` once all are written, ready to be read as an extract.
    """
    version = publish.new_version()
    folder = os.path.join(root, version)
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        list(pool.map(lambda t: _load_table(spark, csv_dir, t, folder), RAW_TABLES))
    report = None
    for t in RAW_TABLES:
        texts = [F.coalesce(F.length(f.name), F.lit(0)) for f in RAW_SCHEMAS[t].fields if f.dataType == T.StringType()]
        characters = F.coalesce(F.sum(sum(texts, F.lit(0)).cast("bigint")), F.lit(0))
        loaded = spark.read.parquet(os.path.join(folder, t)) \
            .agg(F.count(F.lit(1)).alias("rows_loaded"), characters.alias("text_characters"))
        aside = spark.read.parquet(os.path.join(folder, QUARANTINE, t)).agg(F.count(F.lit(1)).alias("rows_quarantined"))
        row = loaded.crossJoin(aside).select(
            F.lit(t).alias("table_name"), (F.col("rows_loaded") + F.col("rows_quarantined")).alias("rows_in_file"),
            "rows_loaded", "rows_quarantined", "text_characters")
        report = row if report is None else report.unionByName(row)
    counts = report.collect()
    publish.publish(spark, root, version, {r["table_name"]: r["rows_loaded"] for r in counts})
    return spark.createDataFrame(counts, report.schema)
