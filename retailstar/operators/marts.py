"""Data marts: the finest daily grains, and cubes with subtotal rows.

Additive measures (orders, amounts, units, sessions) live in the daily marts
and may be summed over any selection. Non-additive ones (ticket, NPS, active
users) are precomputed for every filter combination in the cubes, where
subtotal rows sit next to detail rows and are selected, never summed.

Cubes aggregate to their finest grain first, so the row expansion that
``cube``/``grouping sets`` performs runs over a small pre-aggregate, not over
the facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.config import WarehouseConfig
from retailstar.functions.measures import (
    MONEY_SUM, channel_label, is_sale, month_name, nps_counts, pct, period_of_date_key, ratio, sale_amounts,
)

# Declared schemas of the marts, used to read exported copies back with their types.
MART_SCHEMAS = {
    "mart_daily_sales": "date_key int, channel_key int, province_key int, orders bigint, "
                        "sales_gross decimal(22,2), sales_ex_shipping decimal(22,2), sales_net decimal(22,2)",
    "mart_daily_product_sales": "date_key int, product_key int, channel_key int, province_key int, units bigint, "
                                "product_sales decimal(22,2)",
    "mart_ticket_cube": "period string, channel string, province string, orders bigint, sales decimal(22,2), "
                        "avg_ticket double",
    "mart_nps_cube": "period string, channel string, year int, month int, month_name string, responses bigint, "
                     "promoters bigint, passives bigint, detractors bigint, pct_promoters double, "
                     "pct_passives double, pct_detractors double, nps double",
    "mart_active_users": "period string, year int, month int, month_name string, identified_customers bigint, "
                         "anonymous_sessions bigint, active_users bigint",
    "mart_daily_sessions_by_source": "date_key int, source string, sessions bigint",
}

# Measure columns of each mart: never NULL in a valid copy.
MART_MEASURES = {
    "mart_daily_sales": ["orders", "sales_gross", "sales_ex_shipping", "sales_net"],
    "mart_daily_product_sales": ["units", "product_sales"],
    "mart_ticket_cube": ["orders"],
    "mart_nps_cube": ["responses", "promoters", "passives", "detractors"],
    "mart_active_users": ["identified_customers", "anonymous_sessions", "active_users"],
    "mart_daily_sessions_by_source": ["sessions"],
}


def mart_daily_sales(fact_order: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """Orders and three sales amounts per day, channel and destination province (NULL kept)."""
    return (fact_order.where(is_sale("status", cfg))
            .groupBy("date_key", "channel_key", "province_key")
            .agg(F.count(F.lit(1)).alias("orders"), *sale_amounts()))


def mart_daily_product_sales(lines_ctx: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """Units and line sales per day, product, channel and destination province of sold lines."""
    return (lines_ctx.where(is_sale("order_status", cfg))
            .groupBy("date_key", "product_key", "channel_key", "province_key")
            .agg(F.sum("quantity").cast("bigint").alias("units"),
                 F.sum("line_total").cast(MONEY_SUM).alias("product_sales")))


def mart_ticket_cube(daily_sales: DataFrame, dim_province: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """Orders, sales and unrounded average ticket for all 8 groupings of month, channel and province.

    Built from the daily sales mart. A real NULL province stays NULL, apart
    from the ``All provinces`` label of rolled-up rows. With no sales at all the
    result is the single all-labels row with 0 orders and NULL sales.
    """
    prov = dim_province.select("province_key", F.col("name").alias("province_name"))
    base = (daily_sales.join(F.broadcast(prov), "province_key", "left")
            .select(period_of_date_key("date_key").alias("p"), channel_label("channel_key", cfg).alias("c"),
                    F.col("province_name").alias("v"), "orders", "sales_gross"))
    cubed = (base.cube("p", "c", "v")
             .agg(F.sum("orders").alias("orders"), F.sum("sales_gross").cast(MONEY_SUM).alias("sales"),
                  F.grouping_id().alias("_g"))
             .where(F.col("_g") != 7)
             .select(_label_gid("p", 4, cfg.all_periods).alias("period"),
                     _label_gid("c", 2, cfg.all_channels).alias("channel"),
                     _label_gid("v", 1, cfg.all_provinces).alias("province"),
                     F.col("orders").cast("bigint").alias("orders"), "sales"))
    total = base.agg(F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"),
                     F.sum("sales_gross").cast(MONEY_SUM).alias("sales")) \
        .select(F.lit(cfg.all_periods).alias("period"), F.lit(cfg.all_channels).alias("channel"),
                F.lit(cfg.all_provinces).alias("province"), "orders", "sales")
    return cubed.unionByName(total).withColumn("avg_ticket", ratio(F.col("sales"), F.col("orders")))


def _label_gid(c: str, bit: int, label: str):
    return F.when((F.col("_g").bitwiseAND(bit)) != 0, F.lit(label)).otherwise(F.col(c))


def _month_columns(period_col: str, cfg: WarehouseConfig) -> list:
    is_month = F.col(period_col) != F.lit(cfg.all_periods)
    y = F.substring(period_col, 1, 4).cast("int")
    m = F.substring(period_col, 6, 2).cast("int")
    return [F.when(is_month, y).alias("year"), F.when(is_month, m).alias("month"),
            F.when(is_month, month_name(m, cfg)).alias("month_name")]


def mart_nps_cube(fact_nps: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """Answer counts, bucket percentages and NPS per month and channel name, with subtotals.

    Ratios are unrounded doubles recomputed from counts at every level. With
    no answers there is one total row with zero counts and NULL ratios.
    """
    fine = (fact_nps.select(period_of_date_key("date_key").alias("p"), "channel_key", "score")
            .groupBy("p", "channel_key").agg(*nps_counts("score"))
            .select("p", channel_label("channel_key", cfg).alias("c"), "responses", "promoters", "passives",
                    "detractors"))
    sums = [F.sum(c).cast("bigint").alias(c) for c in ("responses", "promoters", "passives", "detractors")]
    cubed = (fine.cube("p", "c").agg(*sums, F.grouping_id().alias("_g")).where(F.col("_g") != 3)
             .select(_label_gid("p", 2, cfg.all_periods).alias("period"),
                     _label_gid("c", 1, cfg.all_channels).alias("channel"),
                     "responses", "promoters", "passives", "detractors"))
    total = fine.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
                       for c in ("responses", "promoters", "passives", "detractors")]) \
        .select(F.lit(cfg.all_periods).alias("period"), F.lit(cfg.all_channels).alias("channel"),
                "responses", "promoters", "passives", "detractors")
    rows = cubed.unionByName(total)
    return rows.select(
        "period", "channel", *_month_columns("period", cfg), "responses", "promoters", "passives", "detractors",
        pct(F.col("promoters"), F.col("responses")).alias("pct_promoters"),
        pct(F.col("passives"), F.col("responses")).alias("pct_passives"),
        pct(F.col("detractors"), F.col("responses")).alias("pct_detractors"),
        pct(F.col("promoters") - F.col("detractors"), F.col("responses")).alias("nps"),
    )


def customer_months(sessions: DataFrame, customer: str) -> DataFrame:
    """``period, <customer>, _n``: the sessions of each customer and month.

    The counts combine map-side: a very active account or the mass of
    anonymous sessions shrinks to one row per task before any shuffle.
    """
    return sessions.groupBy(period_of_date_key("date_key").alias("period"), customer).agg(F.count(F.lit(1)).alias("_n"))


def mart_active_users(pairs: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """Active users per month and for the whole period from :func:`customer_months` rows.

    The whole-period row counts each customer once; it is never a sum of months.
    """
    monthly = pairs.groupBy("period").agg(
        F.count("customer_key").alias("identified_customers"),
        F.coalesce(F.sum(F.when(F.col("customer_key").isNull(), F.col("_n"))), F.lit(0)).cast("bigint")
        .alias("anonymous_sessions"))
    overall = pairs.agg(
        F.count_distinct("customer_key").alias("identified_customers"),
        F.coalesce(F.sum(F.when(F.col("customer_key").isNull(), F.col("_n"))), F.lit(0)).cast("bigint")
        .alias("anonymous_sessions")).select(F.lit(cfg.all_periods).alias("period"), "identified_customers",
                                             "anonymous_sessions")
    rows = monthly.unionByName(overall)
    return rows.select("period", *_month_columns("period", cfg), "identified_customers", "anonymous_sessions",
                       (F.col("identified_customers") + F.col("anonymous_sessions")).alias("active_users"))


def mart_daily_sessions_by_source(fact_sessions: DataFrame) -> DataFrame:
    """Sessions per day and traffic source as stored; a NULL source is its own group."""
    return fact_sessions.groupBy("date_key", "source").agg(F.count(F.lit(1)).alias("sessions"))
