"""Dashboard queries over the marts: slices, headline cards, series, breakdowns and filters.

A :class:`Selection` holds the user's filters. Filters apply unevenly, as in
the dashboard: sales and orders honour period, channel and province; the
product ranking also honours product; active users honour only the period;
NPS honours period and channel. Additive measures are summed from the daily
marts; ticket, active users and NPS are looked up in the cubes.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailstar.config import WarehouseConfig
from retailstar.functions.measures import MONEY_SUM, period_of_date_key

AMOUNT_COLUMNS = {"gross": "sales_gross", "ex_shipping": "sales_ex_shipping", "net": "sales_net"}


@dataclass(frozen=True)
class Selection:
    """Dashboard filters. ``None`` means "all"."""

    period: str | None = None          # 'yyyy-MM'
    channel: int | None = None         # channel_key
    province: int | None = None        # province_key
    product: int | None = None         # product_key
    amount: str = "gross"              # gross, ex_shipping or net

    def validate(self, cfg: WarehouseConfig) -> None:
        if self.period is not None and not re.fullmatch(r"\d{4}-(0[1-9]|1[0-2])", self.period):
            raise ValueError(f"malformed period {self.period!r}")
        if self.channel is not None and self.channel not in range(1, len(cfg.channels) + 1):
            raise ValueError(f"unknown channel {self.channel!r}")
        if self.amount not in AMOUNT_COLUMNS:
            raise ValueError(f"unknown amount {self.amount!r}")

    @property
    def amount_column(self) -> str:
        return AMOUNT_COLUMNS[self.amount]

    def date_range(self) -> tuple[int, int] | None:
        if self.period is None:
            return None
        y, m = int(self.period[:4]), int(self.period[5:7])
        return y * 10000 + m * 100 + 1, y * 10000 + m * 100 + 31


def _check_province(dim_province: DataFrame, sel: Selection) -> None:
    """Raise when the selected province key is not in the (fixed-size) province dimension."""
    if dim_province.where(F.col("province_key") == sel.province).limit(1).count() == 0:
        raise ValueError(f"unknown province {sel.province!r}")


def slice_mart(mart: DataFrame, sel: Selection, cfg: WarehouseConfig, dim_province: DataFrame | None = None,
               use_product: bool = False) -> DataFrame:
    """Rows of a daily mart matching the selection, columns unchanged.

    Filters are plain comparisons on the mart's keys, so on a stored mart
    they reach the Parquet scan as pushed filters.
    """
    sel.validate(cfg)
    out = mart
    rng = sel.date_range()
    if rng:
        out = out.where(F.col("date_key").between(*rng))
    if sel.channel is not None:
        out = out.where(F.col("channel_key") == sel.channel)
    if sel.province is not None:
        out = out.where(F.col("province_key") == sel.province)
        if dim_province is not None:
            _check_province(dim_province, sel)
    if use_product and sel.product is not None:
        out = out.where(F.col("product_key") == sel.product)
    return out


def cube_cell(cube: DataFrame, conds: dict[str, str]) -> DataFrame:
    """The single precomputed cube row for ``conds``; more than one row stops the job."""
    out = cube
    for c, v in conds.items():
        out = out.where(F.col(c) == v)
    w = Window.partitionBy(*conds.keys())
    # The check is a filter: as a column that nobody reads, it would never run.
    return out.withColumn("_n", F.count(F.lit(1)).over(w)) \
        .where(F.when(F.col("_n") > 1, F.raise_error(F.lit(f"ambiguous cube cell {conds}"))).otherwise(F.lit(True))).drop("_n")


def kpi_cards(daily_sales: DataFrame, ticket_cube: DataFrame, active_users_mart: DataFrame, nps_cube: DataFrame,
              sel: Selection, cfg: WarehouseConfig, dim_province: DataFrame) -> DataFrame:
    """One row: summed sales and orders (0 when empty) and looked-up ticket, active users and NPS."""
    sliced = slice_mart(daily_sales, sel, cfg, dim_province)
    sums = sliced.agg(F.coalesce(F.sum(sel.amount_column), F.lit(0)).cast(MONEY_SUM).alias("sales"),
                      F.coalesce(F.sum("orders"), F.lit(0)).cast("bigint").alias("orders"))
    period = sel.period or cfg.all_periods
    channel = cfg.channel_name(sorted(cfg.channels)[sel.channel - 1][0]) if sel.channel else cfg.all_channels
    if sel.province is not None:
        pname = dim_province.where(F.col("province_key") == sel.province).select(F.col("name").alias("_pn"))
        ticket = cube_cell(ticket_cube.join(F.broadcast(pname), F.col("province") == F.col("_pn")),
                           {"period": period, "channel": channel}).select("avg_ticket")
    else:
        ticket = cube_cell(ticket_cube, {"period": period, "channel": channel, "province": cfg.all_provinces}) \
            .select("avg_ticket")
    users = cube_cell(active_users_mart, {"period": period}).select("active_users")
    nps = cube_cell(nps_cube, {"period": period, "channel": channel}).select("nps")
    return (sums.join(ticket.agg(F.max("avg_ticket").alias("avg_ticket")), how="cross")
            .join(users.agg(F.max("active_users").alias("active_users")), how="cross")
            .join(nps.agg(F.max("nps").alias("nps")), how="cross"))


def monthly_sales(daily_sales: DataFrame, sel: Selection, cfg: WarehouseConfig,
                  dim_province: DataFrame | None = None) -> DataFrame:
    """Chosen sales amount per ``yyyy-MM`` month of the selection, summed exactly."""
    s = slice_mart(daily_sales, sel, cfg, dim_province)
    return (s.groupBy(period_of_date_key("date_key").alias("month"))
            .agg(F.sum(sel.amount_column).cast(MONEY_SUM).alias("amount")).orderBy("month"))


def province_breakdown(daily_sales: DataFrame, dim_province: DataFrame, sel: Selection,
                       cfg: WarehouseConfig) -> DataFrame:
    """Chosen amount per province key (NULL included, labelled as having no province)."""
    s = slice_mart(daily_sales, sel, cfg, dim_province)
    g = s.groupBy("province_key").agg(F.sum(sel.amount_column).cast(MONEY_SUM).alias("amount"))
    names = dim_province.select("province_key", F.col("name").alias("_name"))
    return (g.join(F.broadcast(names), "province_key", "left")
            .select("province_key", F.coalesce("_name", F.lit(cfg.no_province)).alias("province"), "amount")
            .orderBy(F.desc("amount"), F.collate(F.col("province"), cfg.name_collation)))


def product_ranking(daily_product_sales: DataFrame, dim_product: DataFrame, sel: Selection, cfg: WarehouseConfig,
                    dim_province: DataFrame | None = None, top: int | None = None) -> DataFrame:
    """Line sales per product for the selection, with unique positions 1..n.

    Ties go to the product name in the configured collation (Spanish,
    ignoring case and accents by default), then to the key. The window runs
    over one row per product, a set bounded by the product catalogue.
    """
    s = slice_mart(daily_product_sales, sel, cfg, dim_province, use_product=True)
    g = s.groupBy("product_key").agg(F.sum("product_sales").cast(MONEY_SUM).alias("product_sales"))
    names = dim_product.select("product_key", F.col("name").alias("_name"))
    j = g.join(F.broadcast(names), "product_key", "left") \
        .select("product_key", F.coalesce("_name", F.lit(cfg.unknown_product)).alias("product"), "product_sales")
    w = Window.orderBy(F.desc("product_sales"), F.collate(F.col("product"), cfg.name_collation), "product_key")
    out = j.withColumn("position", F.row_number().over(w).cast("int"))
    if top is not None:
        out = out.where(F.col("position") <= top)
    return out


def activity_series(active_users_mart: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """Monthly active users without the whole-period row; filters do not apply to users."""
    return (active_users_mart.where(F.col("period") != cfg.all_periods)
            .select("period", "identified_customers", "anonymous_sessions", "active_users").orderBy("period"))


def nps_series(nps_cube: DataFrame, sel: Selection, cfg: WarehouseConfig) -> DataFrame:
    """Monthly NPS for the selected channel, or for all channels."""
    channel = cfg.channel_name(sorted(cfg.channels)[sel.channel - 1][0]) if sel.channel else cfg.all_channels
    return (nps_cube.where((F.col("channel") == channel) & (F.col("period") != cfg.all_periods))
            .select("period", "responses", "nps").orderBy("period"))


def nps_distribution(nps_cube: DataFrame, sel: Selection, cfg: WarehouseConfig) -> DataFrame:
    """Detractors, passives and promoters of one cube cell; no rows without answers."""
    period = sel.period or cfg.all_periods
    channel = cfg.channel_name(sorted(cfg.channels)[sel.channel - 1][0]) if sel.channel else cfg.all_channels
    cell = cube_cell(nps_cube, {"period": period, "channel": channel}).where(F.col("responses") > 0)
    return cell.select(F.inline(F.array(
        F.struct(F.lit("detractors").alias("bucket"), F.col("detractors").alias("answers"),
                 F.col("pct_detractors").alias("pct")),
        F.struct(F.lit("passives").alias("bucket"), F.col("passives").alias("answers"),
                 F.col("pct_passives").alias("pct")),
        F.struct(F.lit("promoters").alias("bucket"), F.col("promoters").alias("answers"),
                 F.col("pct_promoters").alias("pct")),
    )))


def filter_options(active_users_mart: DataFrame, dim_channel: DataFrame, dim_province: DataFrame,
                   dim_product: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """Selectable filter values with display labels: months, channels, provinces and products."""
    periods = active_users_mart.where(F.col("period") != cfg.all_periods) \
        .select(F.lit("period").alias("filter"), F.col("period").alias("value"), F.col("period").alias("label"))
    chans = dim_channel.select(F.lit("channel").alias("filter"), F.col("channel_key").cast("string").alias("value"),
                               F.col("name").alias("label"))
    provs = dim_province.select(F.lit("province").alias("filter"),
                                F.col("province_key").cast("string").alias("value"), F.col("name").alias("label"))
    prods = dim_product.select(F.lit("product").alias("filter"), F.col("product_key").cast("string").alias("value"),
                               F.col("name").alias("label"))
    return periods.unionByName(chans).unionByName(provs).unionByName(prods)


def panels(marts: dict[str, DataFrame], selections: dict[str, Selection], cfg: WarehouseConfig) -> DataFrame:
    """Every value that the dashboard shows for each named selection: ``selection, panel, item, value``.

    ``marts`` holds the stored marts and ``dim_province``; nothing else is read.
    """
    provinces, sales = marts["dim_province"], marts["mart_daily_sales"]
    out = None
    for name, sel in selections.items():
        cards = kpi_cards(sales, marts["mart_ticket_cube"], marts["mart_active_users"], marts["mart_nps_cube"], sel, cfg,
                          provinces)
        products = slice_mart(marts["mart_daily_product_sales"], sel, cfg, use_product=True).groupBy("product_key") \
            .agg(F.sum("product_sales").alias("product_sales"))
        in_period = F.lit(True) if sel.period is None else F.col("period") == sel.period
        shown = {
            "card": cards.select(F.inline(F.array(*[
                F.struct(F.lit(c).alias("item"), F.col(c).cast("double").alias("value")) for c in cards.columns]))),
            "sales": monthly_sales(sales, sel, cfg).select("month", "amount"),
            "province": province_breakdown(sales, provinces, sel, cfg).select("province_key", "amount"),
            "product": products,
            "users": activity_series(marts["mart_active_users"], cfg).where(in_period).select("period", "active_users"),
            "nps": nps_series(marts["mart_nps_cube"], sel, cfg).where(in_period).select("period", "nps"),
            "opinion": nps_distribution(marts["mart_nps_cube"], sel, cfg).select("bucket", "pct"),
        }
        for panel, values in shown.items():
            item, value = values.columns
            rows = values.select(F.lit(name).alias("selection"), F.lit(panel).alias("panel"),
                                 F.coalesce(F.col(item).cast("string"), F.lit("none")).alias("item"),
                                 F.col(value).cast("double").alias("value"))
            out = rows if out is None else out.unionByName(rows)
    return out
