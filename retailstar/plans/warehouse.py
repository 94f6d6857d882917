"""The star schema of one raw extract, built lazily table by table.

:class:`Warehouse` wires dimensions, facts and marts together. Nothing is
computed until a table is used; each table's plan is built once per object,
so a job that needs several tables shares the same sub-plans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.config import DEFAULT_CONFIG, WarehouseConfig
from retailstar.operators import dimensions as D
from retailstar.operators import facts as FA
from retailstar.operators import marts as M
from retailstar.operators.keys import frequent_keys_of, quantile_bounds, surrogate_key
from retailstar.sources import publish as PB
from retailstar.sources.raw import RawExtract, key_column

DIMENSIONS = ("dim_product", "dim_customer", "dim_channel", "dim_province", "dim_store", "dim_date")
FACTS = ("fact_order", "fact_order_item", "fact_payment", "fact_shipment", "fact_web_session", "fact_nps_response")
MARTS = ("mart_daily_sales", "mart_daily_product_sales", "mart_ticket_cube", "mart_nps_cube", "mart_active_users",
         "mart_daily_sessions_by_source")
WAREHOUSE_TABLES = DIMENSIONS + FACTS + MARTS

# Rows that a task sorts to find repeats: up to 200 MB of memory with the sums made from them.
ROWS_PER_TASK = 1_000_000

# Work-splitting hints per (application, extract folder, format); see Warehouse._hints.
_SESSION_HINTS: dict[tuple, dict] = {}


class Warehouse:
    """Lazily built warehouse tables of one extract."""

    def __init__(self, raw: RawExtract, cfg: WarehouseConfig = DEFAULT_CONFIG):
        self.raw = raw
        self.cfg = cfg
        self.spark: SparkSession = raw.spark
        self._stored: set[str] = set()

    @classmethod
    def from_dir(cls, spark: SparkSession, source_dir: str, cfg: WarehouseConfig = DEFAULT_CONFIG,
                 fmt: str = "parquet") -> Warehouse:
        return cls(RawExtract(spark, source_dir, fmt), cfg)

    def table(self, name: str) -> DataFrame:
        if name not in WAREHOUSE_TABLES:
            raise KeyError(f"unknown warehouse table {name!r}")
        return getattr(self, name)

    def tables(self) -> dict[str, DataFrame]:
        return {n: self.table(n) for n in WAREHOUSE_TABLES}

    # Deduplicated sources -------------------------------------------------------------
    def _once(self, table: str, *columns: str) -> DataFrame:
        return FA.checked_copies(self.raw[table], key_column(table), table, columns, self._parts(table))

    def _parts(self, table: str) -> int | None:
        """Into how many parts to deal the rows of ``table``, so that a task sorts about ROWS_PER_TASK; None: as many as usual.

        Adaptive execution joins small partitions until each core has one, so a
        task's memory would grow with the table. Parquet files know their number of
        rows; CSV files would have to be read for it.
        """
        if self.raw.fmt != "parquet":
            return None
        hints, name = self._hints(), f"rows of {table}"
        if name not in hints:
            hints[name] = self.raw.whole[table].count()
        parts = hints[name] // ROWS_PER_TASK
        if parts <= self.spark.sparkContext.defaultParallelism:
            return None
        return max(parts, int(self.spark.conf.get("spark.sql.shuffle.partitions")))

    @cached_property
    def orders(self) -> DataFrame:
        return self._once("sales_order")

    @cached_property
    def lines(self) -> DataFrame:
        return self._once("sales_order_item")

    @cached_property
    def sessions(self) -> DataFrame:
        return self._once("web_session")

    @cached_property
    def answers(self) -> DataFrame:
        return self._once("nps_response")

    # Dimensions -----------------------------------------------------------------------
    @cached_property
    def dim_date(self) -> DataFrame:
        return D.dim_date(self.spark, self.cfg)

    @cached_property
    def dim_channel(self) -> DataFrame:
        return D.dim_channel(self.spark, self.cfg)

    @cached_property
    def dim_province(self) -> DataFrame:
        return D.dim_province(self.raw["province"])

    @cached_property
    def dim_product(self) -> DataFrame:
        return D.dim_product(self.raw["product"], self.raw["product_category"])

    @cached_property
    def dim_customer(self) -> DataFrame:
        hints = self._hints()
        if "customer_bounds" not in hints:
            hints["customer_bounds"] = quantile_bounds(self.raw["customer_account"], "customer_id",
                                                       D.GROWING_DIMENSION_BUCKETS)
        return D.dim_customer(self.raw["customer_account"], bounds=hints["customer_bounds"])

    def _hints(self) -> dict:
        """Work-splitting hints of this extract (bucket bounds, hot keys), kept for the session.

        Hints only decide how work is divided among tasks, never what is
        computed, so hints from an earlier job on the same folder stay valid
        even if the folder has changed since; they are worked out once.
        """
        key = (self.spark.sparkContext.applicationId, self.raw.source_dir, self.raw.fmt)
        return _SESSION_HINTS.setdefault(key, {})

    @cached_property
    def customer_keys(self) -> DataFrame:
        """``customer_id -> customer_key`` only; the attributes are not needed by the facts."""
        return self.dim_customer.select("customer_id", "customer_key")

    @cached_property
    def dim_store(self) -> DataFrame:
        return D.dim_store(self.raw["retail_store"], self.raw["address"], self.raw["province"])

    @cached_property
    def store_keys(self) -> DataFrame:
        """``store_id -> store_key`` only, without the addresses of the stores."""
        return surrogate_key(self.raw["retail_store"].select("store_id"), "store_id", "store_key", what="dim_store")

    # Hot join keys ----------------------------------------------------------------------
    @cached_property
    def hot_keys(self) -> dict[str, list]:
        """Bounded lists of hot join keys, found in one light job.

        Customers holding a large share of orders or of sessions (a shared
        account) are estimated on a sample.
        """
        hints = self._hints()
        if "hot_keys" not in hints:
            hints["hot_keys"] = frequent_keys_of({"orders": (self.raw["sales_order"], "customer_id"),
                                                  "sessions": (self.raw["web_session"], "customer_id")})
        return hints["hot_keys"]

    @property
    def hot_order_customers(self) -> list:
        return self.hot_keys["orders"]

    @property
    def hot_session_customers(self) -> list:
        return self.hot_keys["sessions"]

    # Facts ----------------------------------------------------------------------------
    @cached_property
    def order_base(self) -> DataFrame:
        return FA.order_base(self.orders, self.raw["address"], self.dim_province, self.cfg, self.raw["retail_store"])

    @cached_property
    def fact_order(self) -> DataFrame:
        return FA.fact_order(self.order_base, self.customer_keys, self.store_keys, self.hot_order_customers)

    @cached_property
    def order_context(self) -> DataFrame:
        return FA.order_keys(self.orders, self.customer_keys, self.store_keys, self.cfg, self.hot_order_customers)

    @cached_property
    def lines_with_context(self) -> DataFrame:
        return FA.lines_with_context(self.lines, self.order_context, self.dim_product)

    @cached_property
    def fact_order_item(self) -> DataFrame:
        return FA.fact_order_item(self.lines_with_context)

    @cached_property
    def fact_payment(self) -> DataFrame:
        return FA.fact_payment(self.raw["payment"], self.order_context, self.cfg)

    @cached_property
    def fact_shipment(self) -> DataFrame:
        return FA.fact_shipment(self.raw["shipment"], self.order_context, self.cfg)

    @cached_property
    def session_base(self) -> DataFrame:
        return FA.session_base(self.sessions, self.cfg)

    @cached_property
    def fact_web_session(self) -> DataFrame:
        return FA.fact_web_session(self.session_base, self.customer_keys, self.hot_session_customers)

    @cached_property
    def answer_base(self) -> DataFrame:
        return FA.answer_base(self.answers, self.cfg)

    @cached_property
    def fact_nps_response(self) -> DataFrame:
        return FA.fact_nps_response(self.answer_base, self.customer_keys)

    # Inputs of the marts: the stored facts once written, otherwise the same rows straight from
    # raw, with only the columns that the mart needs and without customer and store keys.
    @cached_property
    def mart_orders(self) -> DataFrame:
        if "fact_order" in self._stored:
            return self.fact_order
        orders = self._once("sales_order", "channel_id", "order_date", "shipping_address_id", "status", "subtotal", "shipping_fee", "total_amount")
        return FA.order_base(orders, self.raw["address"], self.dim_province, self.cfg, self.raw["retail_store"])

    @cached_property
    def mart_lines(self) -> DataFrame:
        if "fact_order_item" in self._stored:
            return self.fact_order_item.join(self.fact_order.select("order_id", "province_key"), "order_id")
        orders = self._once("sales_order", "channel_id", "order_date", "shipping_address_id", "status")
        base = FA.order_base(orders, self.raw["address"], self.dim_province, self.cfg, self.raw["retail_store"])
        lines = self._once("sales_order_item", "order_id", "product_id", "quantity", "line_total")
        return FA.lines_with_context(lines, FA.sale_context(base), self.dim_product)

    @cached_property
    def customer_months(self) -> DataFrame:
        """Sessions per month and customer; only these few rows meet the customer table, not the sessions."""
        if "fact_web_session" in self._stored:
            return M.customer_months(self.fact_web_session, "customer_key")
        sessions = FA.session_base(self._once("web_session", "customer_id", "started_at"), self.cfg)
        return FA.known_customers(M.customer_months(sessions, "customer_id"), self.raw["customer_account"])

    @cached_property
    def mart_answers(self) -> DataFrame:
        if "fact_nps_response" in self._stored:
            return self.fact_nps_response
        return FA.answer_base(self._once("nps_response", "channel_id", "score", "responded_at"), self.cfg)

    # Marts ----------------------------------------------------------------------------
    @cached_property
    def mart_daily_sales(self) -> DataFrame:
        return M.mart_daily_sales(self.mart_orders, self.cfg)

    @cached_property
    def mart_daily_product_sales(self) -> DataFrame:
        return M.mart_daily_product_sales(self.mart_lines, self.cfg)

    @cached_property
    def mart_ticket_cube(self) -> DataFrame:
        return M.mart_ticket_cube(self.mart_daily_sales, self.dim_province, self.cfg)

    @cached_property
    def mart_nps_cube(self) -> DataFrame:
        return M.mart_nps_cube(self.mart_answers.select("date_key", "channel_key", "score"), self.cfg)

    @cached_property
    def mart_active_users(self) -> DataFrame:
        return M.mart_active_users(self.customer_months, self.cfg)

    @cached_property
    def mart_daily_sessions_by_source(self) -> DataFrame:
        if "fact_web_session" in self._stored:
            return M.mart_daily_sessions_by_source(self.fact_web_session)
        return M.mart_daily_sessions_by_source(FA.session_base(self._once("web_session", "started_at", "source"), self.cfg))

    # Materialisation ------------------------------------------------------------------
    def write_all(self, root: str, version: str, parallel: int = 4,
                  only: tuple[str, ...] = WAREHOUSE_TABLES) -> dict[str, str]:
        """Write all eighteen tables, or ``only`` some, under ``root/version``, in dependency order.

        After each table is written, later tables are built from the written
        copy instead of recomputing it: facts read the stored dimensions and
        marts read the stored facts. This also cuts the lineage of every
        table at a durable folder, so a lost executor only recomputes the
        table being written.
        """
        paths: dict[str, str] = {}

        def wave(names: tuple[str, ...]) -> None:
            # Tables of one wave depend only on earlier waves, so they are written as concurrent jobs.
            plans = {n: self.table(n) for n in names if n in only}
            written = PB.write_tables(plans, root, version, parallel=parallel)
            for n, path in written.items():
                self.__dict__[n] = self.spark.read.parquet(path)
                self._stored.add(n)
                paths[n] = path

        wave(DIMENSIONS)
        self.__dict__.pop("customer_keys", None)
        wave(("fact_order", "fact_web_session", "fact_nps_response"))
        if "fact_order" in self._stored:
            self.__dict__["order_context"] = FA.order_context(self.fact_order)
        wave(("fact_order_item", "fact_payment", "fact_shipment", "mart_daily_sales", "mart_nps_cube",
              "mart_active_users", "mart_daily_sessions_by_source"))
        wave(("mart_daily_product_sales", "mart_ticket_cube"))
        return paths


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, row_count`` of each table; on stored Parquet tables the counts come from file footers."""
    out = None
    for name, df in tables.items():
        c = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        out = c if out is None else out.unionByName(c)
    return out
