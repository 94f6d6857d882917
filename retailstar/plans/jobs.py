"""Runnable jobs over one raw extract.

Every function here takes a Spark session and the folder that holds the raw
tables (one Parquet file or folder per table) and returns a DataFrame. They
are the entry points a scheduler or notebook calls; the logic lives in
:mod:`retailstar.operators`.
"""

from __future__ import annotations

import datetime as dt
import os
import warnings
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailstar.config import DEFAULT_CONFIG, WarehouseConfig
from retailstar.functions.measures import MONEY_SUM, nps_value, period_key, ratio
from retailstar.operators import business_rules as BR
from retailstar.operators import dashboard as SV
from retailstar.operators import kpis as KP
from retailstar.operators import quality as DQ
from retailstar.operators import marts as M
from retailstar.operators import reconcile as RC
from retailstar.operators.catalog import describe_columns
from retailstar.operators.contracts import constraint_checks, enforce_contracts, warehouse_contracts
from retailstar.plans.warehouse import DIMENSIONS, FACTS, WAREHOUSE_TABLES, Warehouse, row_counts
from retailstar.sources import publish as PB
from retailstar.sources.raw import RAW_TABLES, RawExtract, distinct_rows, key_column, one_per_key
from retailstar.sources.views import register_views
from retailstar.session import source_tag, work_dir

CFG = DEFAULT_CONFIG


def _wh(spark: SparkSession, source_dir: str, cfg: WarehouseConfig = CFG) -> Warehouse:
    return Warehouse.from_dir(spark, source_dir, cfg)


def _month(spark: SparkSession, source_dir: str, period: str | None) -> Warehouse:
    """The warehouse of one month's rows, or of all without ``period``."""
    SV.Selection(period).validate(CFG)
    return Warehouse(_raw(spark, source_dir).month(period) if period else _raw(spark, source_dir), CFG)


def _raw(spark: SparkSession, source_dir: str) -> RawExtract:
    return RawExtract(spark, source_dir)


def _warn_of_strays(raw: RawExtract, stray: Column, what: str) -> None:
    """Warns if the extract has orders that a fixed table has no row for; the table itself stays as it is."""
    n = raw["sales_order"].where(stray).count()
    if n:
        warnings.warn(f"sales_order has {n} rows with {what}; jobs that build facts from them will stop", stacklevel=3)


def _warn_of_days(raw: RawExtract, cfg: WarehouseConfig) -> None:
    _warn_of_strays(raw, ~F.to_date("order_date").between(F.lit(cfg.first_day), F.lit(cfg.last_day)), "a day outside the calendar")


# Dimensions, facts and marts ----------------------------------------------------------------

def build_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar of the reporting period; warns of orders outside it."""
    w = _wh(spark, source_dir)
    _warn_of_days(w.raw, w.cfg)
    return w.dim_date


def build_dim_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fixed channels; warns of orders that refer to another one."""
    w = _wh(spark, source_dir)
    _warn_of_strays(w.raw, ~F.col("channel_id").isin(*[c[0] for c in w.cfg.channels]), "an unknown channel")
    return w.dim_channel


def build_table(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return _wh(spark, source_dir).table(name)
    job.__name__ = f"build_{name}"
    job.__doc__ = f"Build the warehouse table ``{name}`` from the raw extract."
    return job


build_dim_province = build_table("dim_province")
build_dim_product = build_table("dim_product")
build_dim_customer = build_table("dim_customer")
build_dim_store = build_table("dim_store")
build_fact_order = build_table("fact_order")
build_fact_order_item = build_table("fact_order_item")
build_fact_payment = build_table("fact_payment")
build_fact_shipment = build_table("fact_shipment")
build_fact_web_session = build_table("fact_web_session")
build_fact_nps_response = build_table("fact_nps_response")
build_mart_daily_sales = build_table("mart_daily_sales")
build_mart_daily_product_sales = build_table("mart_daily_product_sales")
build_mart_ticket_cube = build_table("mart_ticket_cube")
build_mart_nps_cube = build_table("mart_nps_cube")
build_mart_active_users = build_table("mart_active_users")
build_mart_daily_sessions_by_source = build_table("mart_daily_sessions_by_source")


# KPIs ---------------------------------------------------------------------------------------

def total_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum of order totals over all sold orders of the extract."""
    return KP.total_sales(_raw(spark, source_dir)["sales_order"], CFG)


def average_ticket(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sold orders, their sales and the average ticket rounded to cents."""
    return KP.average_ticket(_raw(spark, source_dir)["sales_order"], CFG)


def active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct identified customers plus anonymous sessions over the whole period."""
    r = _raw(spark, source_dir)
    return KP.active_users(r["web_session"], r["customer_account"])


def daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active users per day a session started."""
    r = _raw(spark, source_dir)
    return KP.daily_active_users(r["web_session"], r["customer_account"])


def nps_overall(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net Promoter Score over all survey answers, rounded to two decimals."""
    return KP.nps_overall(_raw(spark, source_dir)["nps_response"])


def daily_nps_by_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Net Promoter Score per answer day and channel code."""
    return KP.daily_nps_by_channel(_raw(spark, source_dir)["nps_response"], CFG)


def daily_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per day that has at least one sold order."""
    return KP.daily_sales(_raw(spark, source_dir)["sales_order"], CFG)


def sales_by_province(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales per destination province name, largest first."""
    r = _raw(spark, source_dir)
    return KP.sales_by_province(r["sales_order"], r["address"], r["province"], CFG, r["retail_store"])


def monthly_product_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line sales per month and product with the product's dense rank in its month."""
    w = _wh(spark, source_dir)
    return KP.monthly_product_ranking(w.raw["sales_order"], w.raw["sales_order_item"], w.dim_product, CFG)


def approx_monthly_active_customers(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct identified customers per month (HyperLogLog++), exact anonymous sessions.

    Sessions are collapsed to one row per (month, customer) first, so repeated
    rows and a very active account weigh like any other customer.
    """
    r = _raw(spark, source_dir)
    pairs = KP.identified_sessions(r["web_session"].withColumn("period", period_key("started_at")),
                                   r["customer_account"], ("period",))
    return pairs.groupBy("period").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("identified_customers_approx"),
        F.coalesce(F.sum(F.when(F.col("customer_id").isNull(), F.col("_n"))), F.lit(0)).cast("bigint")
        .alias("anonymous_sessions"))


# Dashboard ----------------------------------------------------------------------------------

def sales_slice(spark: SparkSession, source_dir: str, period: str | None = "2024-11", channel: int | None = 1,
                province: int | None = None) -> DataFrame:
    """Daily sales mart cells of one month and channel (a dashboard slice)."""
    w = _month(spark, source_dir, period)
    return SV.slice_mart(w.mart_daily_sales, SV.Selection(period, channel, province), CFG, w.dim_province)


def kpi_cards(spark: SparkSession, source_dir: str, period: str | None = "2025-05", channel: int | None = 2,
              province: int | None = None, amount: str = "gross") -> DataFrame:
    """Headline cards for a selection (default: May 2025 in physical stores)."""
    w = _month(spark, source_dir, period)
    sel = SV.Selection(period, channel, province, None, amount)
    return SV.kpi_cards(w.mart_daily_sales, w.mart_ticket_cube, w.mart_active_users, w.mart_nps_cube, sel, CFG,
                        w.dim_province)


def monthly_sales_series(spark: SparkSession, source_dir: str, period: str | None = None,
                         channel: int | None = None, province: int | None = 1, amount: str = "net") -> DataFrame:
    """Monthly series of a chosen sales amount (default: net sales to province key 1)."""
    w = _month(spark, source_dir, period)
    return SV.monthly_sales(w.mart_daily_sales, SV.Selection(period, channel, province, None, amount), CFG,
                            w.dim_province)


def province_breakdown(spark: SparkSession, source_dir: str, period: str | None = None,
                       channel: int | None = None, amount: str = "gross") -> DataFrame:
    """Chosen sales amount per destination province key, unknown provinces labelled as such."""
    w = _month(spark, source_dir, period)
    return SV.province_breakdown(w.mart_daily_sales, w.dim_province, SV.Selection(period, channel, None, None, amount),
                                 CFG)


def product_ranking_positions(spark: SparkSession, source_dir: str, period: str | None = None,
                              channel: int | None = 1, province: int | None = None, product: int | None = None,
                              top: int | None = None) -> DataFrame:
    """Product ranking with unique positions (default: online channel, whole period)."""
    w = _month(spark, source_dir, period)
    return SV.product_ranking(w.mart_daily_product_sales, w.dim_product,
                              SV.Selection(period, channel, province, product), CFG, w.dim_province, top)


def activity_series(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly active users for the dashboard, without the whole-period row."""
    return SV.activity_series(_wh(spark, source_dir).mart_active_users, CFG)


def nps_series(spark: SparkSession, source_dir: str, channel: int | None = 1) -> DataFrame:
    """Monthly NPS for a channel key (default: online store), or all channels with ``None``."""
    return SV.nps_series(_wh(spark, source_dir).mart_nps_cube, SV.Selection(channel=channel), CFG)


def nps_distribution(spark: SparkSession, source_dir: str, period: str | None = "2025-01",
                     channel: int | None = None) -> DataFrame:
    """Detractors, passives and promoters of one month and channel (default: January 2025, all channels)."""
    return SV.nps_distribution(_month(spark, source_dir, period).mart_nps_cube, SV.Selection(period, channel), CFG)


DASHBOARD_TABLES = ("dim_province", *M.MART_SCHEMAS)
EXAMPLE_SELECTIONS = {"month": SV.Selection("2024-12", 1, 2, None, "ex_shipping"),
                      "all": SV.Selection(amount="ex_shipping")}


def store_marts(spark: SparkSession, source_dir: str, root: str) -> None:
    """Build the marts from raw and make them the current version under ``root``."""
    version = PB.new_version()
    paths = _wh(spark, source_dir).write_all(root, version, parallel=8, only=DASHBOARD_TABLES)
    PB.publish(spark, root, version, {n: spark.read.parquet(p).count() for n, p in paths.items()})


def stored_mart_dashboard(spark: SparkSession, source_dir: str, mart_root: str | None = None,
                          selections: dict[str, SV.Selection] | None = None) -> DataFrame:
    """Store the marts once, then answer every dashboard panel for several selections from them alone.

    With ``mart_root`` given, marts already published there are used as they
    are (see :func:`store_marts` to renew them) and no raw table is read.
    """
    root = mart_root or work_dir(spark, "marts", source_tag(source_dir), PB.new_version())
    if PB.current_version(spark, root) is None:
        store_marts(spark, source_dir, root)
    return SV.panels(PB.read_published(spark, root, list(DASHBOARD_TABLES)), selections or EXAMPLE_SELECTIONS, CFG)


def filter_options(spark: SparkSession, source_dir: str) -> DataFrame:
    """Selectable dashboard filter values with their display labels."""
    w = _wh(spark, source_dir)
    return SV.filter_options(w.mart_active_users, w.dim_channel, w.dim_province, w.dim_product, CFG)


# Reconciliation -----------------------------------------------------------------------------

def _rc(fn, needs_raw: bool = True):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        w = _wh(spark, source_dir)
        return fn(w.raw, w) if needs_raw else fn(w)
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


missing_province_by_channel = _rc(RC.missing_province_by_channel, needs_raw=False)
control_totals = _rc(RC.control_totals)
fact_key_coverage = _rc(RC.fact_key_coverage)
order_amount_diffs = _rc(RC.order_amount_diffs)
amount_identities = _rc(RC.amount_identities, needs_raw=False)
header_vs_lines = _rc(RC.header_vs_lines, needs_raw=False)
lost_order_keys = _rc(RC.lost_order_keys)
lost_customer_keys = _rc(RC.lost_customer_keys)
date_and_score_diffs = _rc(RC.date_and_score_diffs)
sales_parity = _rc(RC.sales_parity)
activity_nps_parity = _rc(RC.activity_nps_parity)
province_sales_parity = _rc(RC.province_sales_parity)
ranking_parity = _rc(RC.ranking_parity)


def warehouse_reconciliation(spark: SparkSession, source_dir: str, target_root: str | None = None) -> DataFrame:
    """All thirteen control checks between the raw extract and the warehouse, in one long table.

    The warehouse is first written once into a staging version (never
    published), so the checks compare stored tables instead of each
    rebuilding the star schema.
    """
    w = _wh(spark, source_dir)
    root = target_root or work_dir(spark, "reconciliation", source_tag(source_dir))
    version = PB.new_version()
    w.write_all(root, version, only=DIMENSIONS + FACTS)
    # The thirteen checks run as concurrent jobs over the stored tables and are staged, then read together.
    return PB.stage_and_union(RC.reconciliation_checks(w.raw, w), os.path.join(root, "checks"), version)


# Source quality -----------------------------------------------------------------------------

def _dq(fn, needs_cfg: bool = True):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        raw = _raw(spark, source_dir)
        return fn(raw, CFG) if needs_cfg else fn(raw)
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


primary_key_violations = _dq(DQ.primary_key_violations, needs_cfg=False)
foreign_key_violations = _dq(DQ.foreign_key_violations)
accepted_value_violations = _dq(DQ.accepted_value_violations)
duplicate_natural_keys = _dq(DQ.duplicate_natural_keys, needs_cfg=False)
non_ascii_emails = _dq(DQ.non_ascii_emails, needs_cfg=False)
line_amount_violations = _dq(DQ.line_amount_violations)
order_line_structure_violations = _dq(DQ.order_line_structure_violations)
order_amount_violations = _dq(DQ.order_amount_violations)
channel_rule_violations = _dq(DQ.channel_rule_violations)
shipping_fee_violations = _dq(DQ.shipping_fee_violations)
payment_count_violations = _dq(DQ.payment_count_violations, needs_cfg=False)
order_state_violations = _dq(DQ.order_state_violations)
payment_field_violations = _dq(DQ.payment_field_violations)
shipment_field_violations = _dq(DQ.shipment_field_violations, needs_cfg=False)
period_and_cutoff_violations = _dq(DQ.period_and_cutoff_violations)
signup_and_session_time_violations = _dq(DQ.signup_and_session_time_violations, needs_cfg=False)
store_hours_violations = _dq(DQ.store_hours_violations)
shared_customer_addresses = _dq(DQ.shared_customer_addresses)
online_orders_without_session = _dq(DQ.online_orders_without_session)
nps_without_eligible_order = _dq(DQ.nps_without_eligible_order)
inactive_customers_with_recent_orders = _dq(DQ.inactive_customers_with_recent_orders)


def source_quality_audit(spark: SparkSession, source_dir: str, target_root: str | None = None,
                         strict: bool = False) -> DataFrame:
    """Every source rule: number of cases, passed or not, and up to five sample keys.

    Rules count exact repeated rows once, so each raw table is first landed
    once without repeats into a staging folder and the rules read those
    copies; only the primary-key rule reads the tables as given. The report
    is written under ``target_root`` and returned as read back; beside it,
    ``run_status`` says FAILED when any rule has a case, else PASSED. With
    ``strict`` the job then ends with :class:`QualityCheckFailed` when any
    rule has a case, as a scheduled audit should.
    """
    raw = _raw(spark, source_dir)
    root = target_root or work_dir(spark, "audit", source_tag(source_dir))
    version = PB.new_version()
    PB.write_tables({t: raw.once(t) for t in RAW_TABLES}, os.path.join(root, "landed"), version, parallel=8)
    landed = RawExtract(spark, os.path.join(root, "landed", version), repeats_removed=True)
    # Each rule family runs as its own concurrent job; their offenders are staged, then reported together.
    violations = PB.stage_and_union(DQ.rule_families(landed, CFG, pk_source=raw),
                                    os.path.join(root, "violations"), version)
    paths = PB.write_tables({"report": DQ.quality_report(violations, CFG).coalesce(1)}, root, version)
    report = spark.read.parquet(paths["report"])
    failed = report.where(~F.col("passed")).count()
    status = spark.createDataFrame([("FAILED" if failed else "PASSED", failed)], "status string, failed_rules bigint")
    PB.write_tables({"run_status": status}, root, version)
    PB.publish(spark, root, version, {"report": report.count(), "run_status": 1})
    if strict and failed:
        raise DQ.QualityCheckFailed(f"{failed} source rules have cases; report at {paths['report']}")
    return report


def monthly_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales, ticket, activity, NPS and top product straight from raw, as a cross-check.

    Unlike the warehouse, activity here counts every non-NULL customer id,
    known or not, and the top product is chosen by product name.
    """
    r = _raw(spark, source_dir)
    o = KP.sold_orders(r["sales_order"], CFG, ("order_date", "total_amount")) \
        .withColumn("month", period_key("order_date"))
    sales = o.groupBy("month").agg(F.count(F.lit(1)).alias("orders"),
                                   F.sum("total_amount").cast(MONEY_SUM).alias("sales"))
    a = one_per_key(r["nps_response"], "nps_id", ["score", "responded_at"]) \
        .groupBy(period_key("responded_at").alias("month")).agg(
            F.count(F.lit(1)).alias("_r"), F.count_if(F.col("score") >= 9).alias("_p"),
            F.count_if(F.col("score") <= 6).alias("_d"))
    a = a.select("month", nps_value("_p", "_d", "_r").alias("nps"))
    s = one_per_key(r["web_session"], "session_id", ["customer_id", "started_at"]) \
        .withColumn("month", period_key("started_at"))
    act = s.groupBy("month", "customer_id").agg(F.count(F.lit(1)).alias("_n")).groupBy("month").agg(
        F.count("customer_id").alias("identified_customers"),
        F.coalesce(F.sum(F.when(F.col("customer_id").isNull(), F.col("_n"))), F.lit(0)).cast("bigint")
        .alias("anonymous_sessions"))
    li = one_per_key(r["sales_order_item"], "order_item_id", ["order_id", "product_id", "line_total"])
    prod = F.broadcast(r["product"].select(F.col("product_id").alias("_pid"), F.col("name").alias("_name")))
    by_name = li.join(o.select("order_id", "month"), "order_id").join(prod, F.col("product_id") == F.col("_pid")) \
        .groupBy("month", "_name").agg(F.sum("line_total").alias("_s"))
    top = by_name.groupBy("month").agg(F.min_by("_name", F.struct(-F.col("_s"), F.col("_name"))).alias("top_product"))
    months = sales.select("month").unionByName(a.select("month")).distinct()
    j = months.join(sales, "month", "left").join(a, "month", "left").join(act, "month", "left") \
        .join(top, "month", "left")
    return j.select(
        "month", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("sales", F.lit(0)).cast(MONEY_SUM).alias("sales"),
        F.coalesce(ratio(F.col("sales"), F.col("orders")), F.lit(0.0)).alias("avg_ticket"),
        F.coalesce("identified_customers", F.lit(0)).cast("bigint").alias("identified_customers"),
        F.coalesce("anonymous_sessions", F.lit(0)).cast("bigint").alias("anonymous_sessions"),
        F.coalesce("nps", F.lit(0.0)).alias("nps"), F.coalesce("top_product", F.lit("-")).alias("top_product"))


# Business rules -----------------------------------------------------------------------------

def _extract_days(spark: SparkSession, source_dir: str) -> DataFrame:
    _warn_of_days(_raw(spark, source_dir), CFG)
    return BR.calendar_days(spark, CFG.first_day, CFG.last_day)


def commercial_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Commercial tags of every day of the extract window."""
    return BR.commercial_calendar(_extract_days(spark, source_dir), CFG)


def business_day_offsets(spark: SparkSession, source_dir: str, max_n: int = 5) -> DataFrame:
    """For each day of the extract window and n in 0..max_n, the n-th business day after it."""
    return BR.business_day_offsets(_extract_days(spark, source_dir), max_n, CFG)


def reprice_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected amounts of each order recomputed from list prices, campaigns and tariffs."""
    r = _raw(spark, source_dir)
    orders = one_per_key(r["sales_order"], "order_id", ["channel_id", "order_date", "shipping_address_id"])
    return BR.price_orders(r["sales_order_item"], orders, r["product"], r["address"], CFG)


def dispatch_due_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day each paid web order's parcel is due to leave the warehouse."""
    r = _raw(spark, source_dir)
    return BR.dispatch_due_dates(r["payment"], one_per_key(r["sales_order"], "order_id", ["channel_id"]),
                                 CFG)


def survey_schedule(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each paid, uncancelled order is due its satisfaction survey."""
    r = _raw(spark, source_dir)
    return BR.survey_schedule(one_per_key(r["sales_order"], "order_id", ["status", "order_date"]),
                              r["payment"], r["shipment"], CFG)


def order_status_as_of(spark: SparkSession, source_dir: str,
                       cutoff: dt.datetime = dt.datetime(2024, 12, 31, 23, 59, 59)) -> DataFrame:
    """Order, payment and shipment status of every order as they stood at ``cutoff``."""
    r = _raw(spark, source_dir)
    m = BR.milestones_from_extract(one_per_key(r["sales_order"], "order_id", ["channel_id", "status", "order_date"]),
                                   r["payment"], r["shipment"], r["order_milestone"], CFG)
    return BR.status_as_of(m, cutoff)


def dormant_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers without a recent order at the cutoff, or who never ordered long after signing up."""
    r = _raw(spark, source_dir)
    return BR.dormant_customers(r["customer_account"], one_per_key(r["sales_order"], "order_id",
                                                                   ["customer_id", "order_date"]), CFG)


# Loads, exports and views -------------------------------------------------------------------

def raw_extract_landing(spark: SparkSession, source_dir: str, target_root: str | None = None) -> DataFrame:
    """Land every raw table typed and without exact repeats; report rows read and kept.

    Each landed table is written into a new version under ``target_root``
    (by default a folder of the session's work directory), published when all
    twelve are written.
    """
    raw = _raw(spark, source_dir)
    root = target_root or work_dir(spark, "landing", source_tag(source_dir))
    version = PB.new_version()
    stats = []
    landed = {}
    for t in RAW_TABLES:
        df = raw[t]
        k = key_column(t)
        read = df.agg(F.count(F.lit(1)).alias("rows_read"), F.count_distinct(k).alias("distinct_keys"),
                      F.count_if(F.col(k).isNull()).alias("null_keys"))
        landed[t] = distinct_rows(df)
        stats.append((t, read))
    PB.write_tables(landed, root, version, parallel=8)
    counts = {}
    out = None
    for t, read in stats:
        kept = spark.read.parquet(os.path.join(root, version, t)).agg(F.count(F.lit(1)).alias("rows_landed"))
        row = read.crossJoin(kept).select(F.lit(t).alias("table_name"), "rows_read", "rows_landed",
                                         (F.col("rows_read") - F.col("rows_landed")).alias("repeated_rows"),
                                         "distinct_keys", "null_keys")
        out = row if out is None else out.unionByName(row)
    result = out.collect()
    for r in result:
        counts[r["table_name"]] = r["rows_landed"]
    PB.publish(spark, root, version, counts)
    return spark.createDataFrame(result, out.schema)


def warehouse_full_refresh(spark: SparkSession, source_dir: str, target_root: str | None = None) -> DataFrame:
    """Rebuild all eighteen tables, check their constraints, and publish them together.

    Tables are written into a new version folder. Constraints are checked on
    the written tables, one concurrent job per table; only if all hold is the
    version published. A failed or interrupted run publishes nothing and the
    previous version stays current.
    """
    w = _wh(spark, source_dir)
    root = target_root or work_dir(spark, "warehouse", source_tag(source_dir))
    version = PB.new_version()
    paths = w.write_all(root, version)
    written = {n: spark.read.parquet(p) for n, p in paths.items()}
    checks = constraint_checks(written, warehouse_contracts(CFG))
    enforce_contracts(PB.stage_and_union(checks, os.path.join(root, "_constraints"), version))
    counts_df = row_counts(written)
    rows = counts_df.collect()
    PB.publish(spark, root, version, {r["table_name"]: r["row_count"] for r in rows})
    return spark.createDataFrame(rows, counts_df.schema)


def warehouse_constraint_check(spark: SparkSession, source_dir: str, target_root: str | None = None) -> DataFrame:
    """Violations per declared constraint of every warehouse table, without failing.

    The tables are built once into a staging version (never published) and
    the constraints are evaluated on the stored copies, one concurrent job
    per table.
    """
    w = _wh(spark, source_dir)
    root = target_root or work_dir(spark, "constraint_check", source_tag(source_dir))
    version = PB.new_version()
    paths = w.write_all(root, version)
    checks = constraint_checks({n: spark.read.parquet(p) for n, p in paths.items()}, warehouse_contracts(CFG))
    return PB.stage_and_union(checks, os.path.join(root, "_constraints"), version)


def warehouse_catalog(spark: SparkSession, source_dir: str, target_root: str | None = None) -> DataFrame:
    """Every column of the built warehouse: type, key role, referenced table, missing and distinct values."""
    root = target_root or work_dir(spark, "catalog", source_tag(source_dir))
    version = PB.new_version()
    paths = _wh(spark, source_dir).write_all(root, version)
    contracts = warehouse_contracts(CFG)
    described = {n: describe_columns(spark.read.parquet(p), contracts[n]) for n, p in paths.items()}
    return PB.stage_and_union(described, os.path.join(root, "columns"), version)


def read_marts(spark: SparkSession, export_root: str, version: str | None = None) -> dict[str, DataFrame]:
    """The six marts of a CSV export, read strictly with their declared types.

    ``version`` defaults to the current published export. A ragged row, a
    header that does not match, a missing measure or a non-finite number
    stops the read.
    """
    v = version or PB.current_version(spark, export_root)
    if v is None:
        raise FileNotFoundError(f"no published export under {export_root}")
    return {n: PB.read_csv_strict(spark, os.path.join(export_root, v, n), T.StructType.fromDDL(ddl),
                                  M.MART_MEASURES[n])
            for n, ddl in M.MART_SCHEMAS.items()}


def mart_export_roundtrip(spark: SparkSession, source_dir: str, export_root: str | None = None) -> DataFrame:
    """Export every warehouse table as headed CSV, then read the marts back strictly and compare.

    The export goes to a new version folder and becomes current only after
    all eighteen writes succeed. Each mart is read back with its declared
    types and compared row for row with what was written (a symmetric
    difference of the two, which must be empty).
    """
    w = _wh(spark, source_dir)
    root = export_root or work_dir(spark, "exports", source_tag(source_dir))
    version = PB.new_version()
    # The marts are written from Parquet snapshots so that the CSV and the
    # comparison see the same rows.
    snap_root = os.path.join(root, "_snapshots")
    snaps = w.write_all(snap_root, version)
    tables = {n: spark.read.parquet(p) for n, p in snaps.items()}
    PB.write_tables(tables, root, version, fmt="csv")
    marts_back = read_marts(spark, root, version)

    def verify(n: str) -> tuple[str, int, int | None]:
        written = tables[n]
        n_written = written.count()
        if n not in marts_back:
            return n, n_written, None
        back = marts_back[n]
        n_back = back.count()
        signed = written.withColumn("_n", F.lit(1)).union(back.withColumn("_n", F.lit(-1)))
        diff = signed.groupBy(*written.columns).agg(F.sum("_n").alias("_n")).where("_n != 0").limit(1).count()
        if n_back != n_written or diff:
            raise RuntimeError(f"{n}: CSV read-back differs from the written table")
        return n, n_written, n_back

    # The eighteen counts and six comparisons are independent jobs; run them concurrently.
    with ThreadPoolExecutor(max_workers=4) as pool:
        results = list(pool.map(verify, WAREHOUSE_TABLES))
    PB.publish(spark, root, version, {n: c for n, c, _ in results})
    return spark.createDataFrame(results, "table_name string, rows_written bigint, rows_read_back bigint")


def adhoc_sql_views(spark: SparkSession, source_dir: str, with_warehouse: bool = False) -> DataFrame:
    """Register the raw tables (and optionally the warehouse) as temporary views; list them.

    Analysts then query them with ``spark.sql``. The returned frame lists each
    view with its row count, computed through the view itself.
    """
    raw = _raw(spark, source_dir)
    names = [("raw", t) for t in register_views(raw.tables())]
    if with_warehouse:
        names += [("warehouse", t) for t in register_views(Warehouse(raw, CFG).tables())]
    out = None
    for layer, t in names:
        q = spark.sql(f"SELECT '{layer}' AS layer, '{t}' AS view_name, count(*) AS row_count FROM {t}")
        out = q if out is None else out.unionByName(q)
    return out
