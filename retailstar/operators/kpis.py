"""Headline commerce KPIs: sales, ticket, active users, NPS, province and product rankings.

Each KPI reads only the columns it needs from the raw tables. Orders,
sessions and answers that repeat in the extract are exact copies of one row
per id, so they are collapsed with a DISTINCT over the projected columns,
which combines map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailstar.config import WarehouseConfig
from retailstar.functions.measures import (
    MONEY_SUM, checked_channel_label, is_sale, nps_counts, pct_2dp, ratio_2dp, to_cents,
)
from retailstar.operators.facts import fail_unless
from retailstar.operators.keys import lookup, lookup_hot_first
from retailstar.sources.raw import one_per_key


def sold_orders(sales_order: DataFrame, cfg: WarehouseConfig, cols: tuple[str, ...] = ("total_amount",)) -> DataFrame:
    """One row per sold order (status exactly one of the sale statuses) with ``cols``."""
    return one_per_key(sales_order.where(is_sale("status", cfg)), "order_id", list(cols))


def total_sales(sales_order: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """Sum of order totals over all sales; NULL when there is none."""
    return sold_orders(sales_order, cfg).agg(F.sum("total_amount").cast(MONEY_SUM).alias("sales"))


def average_ticket(sales_order: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """Sold orders, their sales and the ticket (sales over orders, 2 decimals, half away from zero)."""
    agg = sold_orders(sales_order, cfg).agg(F.count(F.lit(1)).alias("orders"),
                                            F.sum("total_amount").cast(MONEY_SUM).alias("sales"))
    return agg.select("orders", "sales", ratio_2dp(to_cents("sales"), F.col("orders")).alias("avg_ticket"))


def identified_sessions(web_session: DataFrame, customer_account: DataFrame, extra_cols: tuple = ()) -> DataFrame:
    """One row per session with ``customer_id`` kept only when that customer exists.

    Sessions are collapsed first to one row per (customer, extra columns)
    with a session count; only those pre-aggregated rows meet the customer
    table, so neither the shared account nor the anonymous mass is shuffled
    row by row. Returns ``extra_cols, customer_id (NULL if anonymous), _n``.
    """
    s = one_per_key(web_session, "session_id", ["customer_id", *extra_cols])
    per_customer = s.groupBy(*extra_cols, "customer_id").agg(F.count(F.lit(1)).alias("_n"))
    known = customer_account.select(F.col("customer_id").alias("_known")).distinct()
    j = per_customer.join(known, per_customer["customer_id"] == known["_known"], "left")
    return j.select(*extra_cols, F.col("_known").alias("customer_id"), "_n")


def _users(pairs: DataFrame, group: tuple) -> DataFrame:
    anon = F.coalesce(F.sum(F.when(F.col("customer_id").isNull(), F.col("_n"))), F.lit(0)).cast("bigint")
    g = pairs.groupBy(*group) if group else pairs
    # Identified rows are one per (group, customer) already; unknown ids became
    # NULL and count only as anonymous sessions.
    out = g.agg(F.count("customer_id").alias("identified_customers"), anon.alias("anonymous_sessions"))
    return out.withColumn("active_users", F.col("identified_customers") + F.col("anonymous_sessions"))


def active_users(web_session: DataFrame, customer_account: DataFrame) -> DataFrame:
    """Distinct identified customers plus anonymous sessions over the whole period."""
    return _users(identified_sessions(web_session, customer_account), ())


def daily_active_users(web_session: DataFrame, customer_account: DataFrame) -> DataFrame:
    """Active users per day a session started; days without sessions get no row."""
    s = web_session.withColumn("calendar_date", F.to_date("started_at"))
    return _users(identified_sessions(s, customer_account, ("calendar_date",)), ("calendar_date",))


def nps_overall(nps_response: DataFrame) -> DataFrame:
    """Answers, promoters, detractors and NPS rounded to 2 decimals, over all answers."""
    a = one_per_key(nps_response, "nps_id", ["score"]).agg(*nps_counts("score"))
    return a.select("responses", "promoters", "detractors",
                    pct_2dp(F.col("promoters") - F.col("detractors"), F.col("responses")).alias("nps"))


def daily_nps_by_channel(nps_response: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """NPS per answer day and channel code; an unknown channel stops the job."""
    a = one_per_key(nps_response, "nps_id", ["channel_id", "score", "responded_at"])
    a = a.select(F.to_date("responded_at").alias("calendar_date"),
                 checked_channel_label("channel_id", cfg, "code", "daily_nps_by_channel").alias("channel"), "score")
    g = a.groupBy("calendar_date", "channel").agg(*nps_counts("score"))
    return g.select("calendar_date", "channel", "responses", "promoters", "detractors",
                    pct_2dp(F.col("promoters") - F.col("detractors"), F.col("responses")).alias("nps"))


def daily_sales(sales_order: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """Sales per day with at least one sale; gaps are not filled."""
    s = sold_orders(sales_order, cfg, ("order_date", "total_amount"))
    return s.groupBy(F.to_date("order_date").alias("calendar_date")) \
        .agg(F.sum("total_amount").cast(MONEY_SUM).alias("sales"))


def order_provinces(orders: DataFrame, address: DataFrame, province: DataFrame,
                    store: DataFrame | None = None) -> DataFrame:
    """Adds ``province_id`` and ``province_name`` of each order's shipping address (NULL when unknown).

    The address table grows with customers, so it is joined by key; provinces
    are a fixed handful and are broadcast. With ``store`` given, the stores'
    own addresses (hot: every carry-out sale ships to one) are matched first
    from a broadcast copy.
    """
    prov = province.select(F.col("province_id").alias("_pid"), F.col("name").alias("province_name"))
    addr = address.select(F.col("address_id").alias("_aid"), F.col("province_id").alias("_addr_pid"))
    if store is None:
        j = lookup(orders, "shipping_address_id", addr, "_aid", {"_addr_pid": "_addr_pid"})
    else:
        store_ids = store.select(F.col("address_id").alias("_sa")).distinct()
        hot = addr.join(F.broadcast(store_ids), F.col("_aid") == F.col("_sa"), "left_semi")
        j = lookup_hot_first(orders, "shipping_address_id", addr, "_aid", {"_addr_pid": "_addr_pid"}, hot)
    j = j.join(F.broadcast(prov), F.col("_addr_pid") == F.col("_pid"), "left")
    return j.withColumn("province_id", F.col("_pid")).drop("_addr_pid", "_pid")


def sales_by_province(sales_order: DataFrame, address: DataFrame, province: DataFrame,
                      cfg: WarehouseConfig, store: DataFrame | None = None) -> DataFrame:
    """Sales per destination province name, largest first; unknown provinces are left out."""
    s = sold_orders(sales_order, cfg, ("shipping_address_id", "total_amount"))
    p = order_provinces(s, address, province, store).where(F.col("province_name").isNotNull())
    return (p.groupBy(F.col("province_name").alias("province"))
            .agg(F.sum("total_amount").cast(MONEY_SUM).alias("sales"))
            .orderBy(F.desc("sales"), "province"))


def sold_lines(sales_order: DataFrame, sales_order_item: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """Lines of sold orders, each line once, with the first day of the order's month."""
    o = sold_orders(sales_order, cfg, ("order_date",))
    li = one_per_key(sales_order_item, "order_item_id", ["order_id", "product_id", "line_total"])
    return li.join(o, "order_id").select("order_item_id", "product_id", "line_total",
                                         F.trunc(F.to_date("order_date"), "month").alias("month"))


def monthly_product_ranking(sales_order: DataFrame, sales_order_item: DataFrame, dim_product: DataFrame,
                            cfg: WarehouseConfig) -> DataFrame:
    """Line sales per month and product key with the dense rank of the product in its month.

    Products are told apart by key, never by name; a line of an unknown
    product stops the job. The ranking window only sees the monthly
    aggregate: at most (products x months) rows.
    """
    li = sold_lines(sales_order, sales_order_item, cfg)
    prod = dim_product.select(F.col("product_id").alias("_pid"), "product_key", F.col("name").alias("product"))
    agg = li.groupBy("month", "product_id").agg(F.sum("line_total").cast(MONEY_SUM).alias("product_sales"))
    j = agg.join(F.broadcast(prod), F.col("product_id") == F.col("_pid"), "left")
    j = j.select("month",
                 fail_unless(F.col("product_key").isNotNull(), F.col("product_key"),
                             F.concat(F.lit("monthly_product_ranking: unknown product "),
                                      F.col("product_id").cast("string"))).alias("product_key"),
                 "product", "product_sales")
    w = Window.partitionBy("month").orderBy(F.desc("product_sales"))
    return j.withColumn("rank", F.dense_rank().over(w).cast("int")).orderBy("month", "rank", "product")
