"""Typed access to the retailer's raw extract.

Each of the twelve source tables has a declared schema. Reading a table casts
every column to it with ANSI casts, so a value that does not fit stops the job
instead of turning silently into NULL. Tables may be stored as Parquet (one
file or folder per table) or as headed CSV files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ID = T.LongType()
MONEY = T.DecimalType(12, 2)
TS = T.TimestampNTZType()
TEXT = T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "province": _schema(("province_id", ID), ("name", TEXT), ("code", TEXT)),
    "product_category": _schema(("category_id", ID), ("name", TEXT), ("parent_id", ID)),
    "product": _schema(("product_id", ID), ("sku", TEXT), ("name", TEXT), ("category_id", ID),
                       ("list_price", MONEY), ("status", TEXT), ("created_at", TS)),
    "retail_store": _schema(("store_id", ID), ("name", TEXT), ("address_id", ID)),
    "customer_account": _schema(("customer_id", ID), ("email", TEXT), ("first_name", TEXT), ("last_name", TEXT),
                                ("phone", TEXT), ("status", TEXT), ("created_at", TS)),
    "address": _schema(("address_id", ID), ("line1", TEXT), ("line2", TEXT), ("city", TEXT), ("province_id", ID),
                       ("postal_code", TEXT), ("country_code", TEXT), ("created_at", TS)),
    "sales_order": _schema(("order_id", ID), ("customer_id", ID), ("channel_id", ID), ("store_id", ID),
                           ("order_date", TS), ("billing_address_id", ID), ("shipping_address_id", ID),
                           ("status", TEXT), ("currency_code", TEXT), ("subtotal", MONEY), ("tax_amount", MONEY),
                           ("shipping_fee", MONEY), ("total_amount", MONEY)),
    "sales_order_item": _schema(("order_item_id", ID), ("order_id", ID), ("product_id", ID),
                                ("quantity", T.IntegerType()), ("unit_price", MONEY), ("discount_amount", MONEY),
                                ("line_total", MONEY)),
    "payment": _schema(("payment_id", ID), ("order_id", ID), ("method", TEXT), ("status", TEXT), ("amount", MONEY),
                       ("paid_at", TS), ("transaction_ref", TEXT)),
    "shipment": _schema(("shipment_id", ID), ("order_id", ID), ("carrier", TEXT), ("tracking_number", TEXT),
                        ("status", TEXT), ("shipped_at", TS), ("delivered_at", TS)),
    "web_session": _schema(("session_id", ID), ("customer_id", ID), ("started_at", TS), ("ended_at", TS),
                           ("source", TEXT), ("device", TEXT)),
    "nps_response": _schema(("nps_id", ID), ("customer_id", ID), ("channel_id", ID), ("score", T.ShortType()),
                            ("comment", TEXT), ("responded_at", TS)),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Moments of an order's life that its own row does not date. Beside the extract proper; only the status history reads it.
MILESTONE_SCHEMA = _schema(("milestone_id", ID), ("order_id", ID), ("kind", TEXT), ("happened_at", TS))
# What users did in the app, which also lies beside the extract.
EVENT_SCHEMA = _schema(("event_id", ID), ("ts", T.TimestampNTZType()), ("user_id", ID), ("event_type", TEXT))
_SCHEMAS = RAW_SCHEMAS | {"order_milestone": MILESTONE_SCHEMA, "events": EVENT_SCHEMA}

# Master tables are fixed in size (a few provinces, categories, stores and
# products); they are safe to broadcast. Every other table grows with sales.
FIXED_SIZE_TABLES = frozenset({"province", "product_category", "product", "retail_store"})

# Tables that may hold exact copies of a row. The key of every other table is unique.
REPEATING_TABLES = frozenset({"sales_order", "sales_order_item", "web_session", "nps_response"})

# When the rows of the tables that record events happened. Lines, payments and shipments belong to their order's time.
EVENT_TIMES = {"sales_order": "order_date", "web_session": "started_at", "nps_response": "responded_at"}

# Tables whose text may hold line breaks inside quoted fields. Only these are
# read from CSV in multi-line mode, which cannot split a file across tasks.
FREE_TEXT_TABLES = frozenset({"nps_response", "address", "customer_account", "product"})


def key_column(table: str) -> str:
    """The first column of a raw table, its natural key."""
    return RAW_SCHEMAS[table].fields[0].name


def table_path(spark: SparkSession, source_dir: str, table: str, fmt: str = "parquet") -> str:
    """Where a raw table lies: ``<table>.<fmt>`` if that exists, else the folder ``<table>``.

    Spark itself looks, so folders on any file system that it reads will do.
    """
    single = f"{source_dir.rstrip('/')}/{table}.{fmt}"
    try:
        spark.read.schema(_SCHEMAS[table]).format(fmt).load(single)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return f"{source_dir.rstrip('/')}/{table}"
    return single


def conform(df: DataFrame, table: str) -> DataFrame:
    """Cast a frame to the declared schema of ``table``, keeping column order.

    Casts are ANSI casts: a text that is not a number or timestamp fails.
    """
    schema = _SCHEMAS[table]
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{table}: missing columns {missing}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, source_dir: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table with its declared types.

    ``fmt`` is ``parquet`` or ``csv``. CSV files are read as UTF-8 with a
    header, an empty field as NULL and doubled quotes as escapes (quoted
    fields may span lines in the free-text tables), then cast like Parquet
    input.
    """
    if table not in _SCHEMAS:
        raise KeyError(f"unknown raw table {table!r}")
    path = table_path(spark, source_dir, table, fmt)
    if fmt == "parquet":
        df = spark.read.parquet(path)
    elif fmt == "csv":
        df = (spark.read.option("header", True).option("escape", '"')
              .option("multiLine", table in FREE_TEXT_TABLES)
              .option("mode", "FAILFAST").option("encoding", "UTF-8")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .schema(T.StructType([T.StructField(f.name, T.StringType()) for f in _SCHEMAS[table].fields]))
              .csv(path))
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return conform(df, table)


def read_raw(spark: SparkSession, source_dir: str, tables: tuple[str, ...] | None = None,
             fmt: str = "parquet") -> dict[str, DataFrame]:
    """Read several raw tables lazily; returns name -> typed DataFrame."""
    return {t: read_table(spark, source_dir, t, fmt) for t in (tables or RAW_TABLES)}


def distinct_rows(df: DataFrame) -> DataFrame:
    """Keep one of each group of rows equal in every column (NULL equal to NULL)."""
    return df.dropDuplicates()


def one_per_key(df: DataFrame, key: str, cols: list[str] | tuple[str, ...]) -> DataFrame:
    """Project ``key`` and ``cols`` and keep one row per key.

    The extract promises that rows sharing the key of ``sales_order``,
    ``sales_order_item``, ``web_session`` or ``nps_response`` are exact copies,
    so a DISTINCT over the projected columns yields one row per key while
    reading only the columns a job needs. The aggregate combines map-side, so
    repeats are removed before the shuffle.
    """
    wanted = [key] + [c for c in cols if c != key]
    return df.select(*wanted).distinct()


class RawExtract:
    """Lazily read raw tables of one extract, each read at most once per job."""

    def __init__(self, spark: SparkSession, source_dir: str, fmt: str = "parquet", repeats_removed: bool = False):
        self.spark = spark
        self.repeats_removed = repeats_removed
        self.source_dir = source_dir
        self.fmt = fmt
        self._cache: dict[str, DataFrame] = {}
        self.whole = self  # the extract that this one is a month of

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._cache:
            self._cache[table] = read_table(self.spark, self.source_dir, table, self.fmt)
        return self._cache[table]

    def once(self, table: str) -> DataFrame:
        """The table with exact repeats removed, unless it has none to remove."""
        return distinct_rows(self[table]) if table in REPEATING_TABLES and not self.repeats_removed else self[table]

    def month(self, period: str) -> RawExtract:
        """The extract with only the orders, sessions and answers of one month (``yyyy-MM``).

        The condition is on the stored timestamps, so it reaches the scan.
        """
        first = dt.datetime.strptime(period, "%Y-%m")
        end = (first + dt.timedelta(days=31)).replace(day=1)
        part = RawExtract(self.spark, self.source_dir, self.fmt, self.repeats_removed)
        part.whole = self.whole
        for table, at in EVENT_TIMES.items():
            part._cache[table] = self[table].where((F.col(at) >= F.lit(first).cast(TS)) & (F.col(at) < F.lit(end).cast(TS)))
        return part

    def tables(self) -> dict[str, DataFrame]:
        return {t: self[t] for t in RAW_TABLES}
