"""Deterministic business rules of the retailer, as table transformations.

The commercial calendar (holidays, campaigns, run-ups, seasons), business-day
arithmetic, order pricing, dispatch and survey scheduling, order status at
an earlier moment, and customer dormancy. All of them are column
expressions, small calendar tables or keyed aggregates; none needs a
calendar table that grows with the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.config import WarehouseConfig
from retailstar.functions.measures import MONEY, MONEY_SUM, is_business_day, is_holiday, next_business_day
from retailstar.operators.quality import first_payment, first_shipment, tariff_of
from retailstar.sources.raw import one_per_key


def campaign_rate(day: Column, cfg: WarehouseConfig) -> Column:
    """Campaign discount percentage of a day (0 outside campaigns)."""
    expr = None
    for c in cfg.campaigns:
        cond = day.between(F.lit(c.first_day), F.lit(c.last_day))
        expr = F.when(cond, F.lit(c.discount_pct)) if expr is None else expr.when(cond, F.lit(c.discount_pct))
    return (expr.otherwise(F.lit(0)) if expr is not None else F.lit(0)).cast("int")


def free_shipping_day(day: Column, cfg: WarehouseConfig) -> Column:
    cond = F.lit(False)
    for c in cfg.campaigns:
        if c.free_shipping:
            cond = cond | day.between(F.lit(c.first_day), F.lit(c.last_day))
    return cond


def third_sunday(year: Column, month: int) -> Column:
    """The third Sunday of ``month`` in ``year``."""
    first = F.make_date(year, F.lit(month), F.lit(1))
    # next_day is strictly after, so start from the day before the 1st.
    return F.date_add(F.next_day(F.date_sub(first, 1), "Sun"), 14)


def runup_label(day: Column, cfg: WarehouseConfig) -> Column:
    expr = None
    for month, label, days in cfg.runups:
        sunday = third_sunday(F.year(day), month)
        cond = day.between(F.date_sub(sunday, days), sunday)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def season_label(day: Column, cfg: WarehouseConfig) -> Column:
    md = F.month(day) * 100 + F.dayofmonth(day)
    expr = None
    for label, m1, d1, m2, d2 in cfg.seasons:
        cond = md.between(m1 * 100 + d1, m2 * 100 + d2)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def calendar_days(spark: SparkSession, first: dt.date, last: dt.date) -> DataFrame:
    """One row per day from ``first`` to ``last`` inclusive (a calendar, bounded by its length)."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))).alias("calendar_date"))


def commercial_calendar(days: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """Tag each day with holiday, business day, campaign, run-up, season, carrier delay and newsletter flags."""
    d = F.col("calendar_date")
    dom = F.dayofmonth(d)
    return days.select(
        d.alias("calendar_date"),
        is_holiday(d, cfg).alias("is_holiday"),
        is_business_day(d, cfg).alias("is_business_day"),
        campaign_rate(d, cfg).alias("discount_pct"),
        free_shipping_day(d, cfg).alias("free_shipping"),
        runup_label(d, cfg).alias("runup"),
        season_label(d, cfg).alias("season"),
        d.between(F.lit(cfg.carrier_delay[0]), F.lit(cfg.carrier_delay[1])).alias("carrier_delay"),
        # Second and fourth Tuesday of the month.
        ((F.weekday(d) == 1) & (dom.between(8, 14) | dom.between(22, 28))).alias("newsletter_day"),
    )


def add_business_days(day: Column, n: int, cfg: WarehouseConfig) -> Column:
    """The n-th business day strictly after ``day``; ``n = 0`` returns ``day``."""
    out = day
    for _ in range(n):
        out = next_business_day(out, cfg)
    return out


def business_day_offsets(days: DataFrame, max_n: int, cfg: WarehouseConfig) -> DataFrame:
    """For each day and each n in 0..max_n, the n-th business day strictly after it.

    Successive offsets are materialised as columns one step at a time, so
    the expression stays linear in ``max_n``.
    """
    df = days.select("calendar_date", F.col("calendar_date").alias("_o0"))
    for i in range(1, max_n + 1):
        df = df.withColumn(f"_o{i}", next_business_day(F.col(f"_o{i - 1}"), cfg))
    arr = F.array(*[F.struct(F.lit(i).alias("n"), F.col(f"_o{i}").alias("result_date")) for i in range(max_n + 1)])
    return df.select("calendar_date", F.inline(arr)).select("calendar_date", F.col("n").cast("int"), "result_date")


def price_orders(lines: DataFrame, orders: DataFrame, product: DataFrame, address: DataFrame,
                 cfg: WarehouseConfig) -> DataFrame:
    """Expected subtotal, tax, shipping fee and total of each order with lines.

    Lines are priced at the product's list price with the campaign discount
    of the order day; rounding is half away from zero in exact decimals. An
    unknown product, address or tariff makes the dependent values NULL.
    """
    o = orders.select("order_id", "channel_id", "order_date", "shipping_address_id")
    prod = F.broadcast(product.select(F.col("product_id").alias("_pid"), "list_price"))
    day = F.to_date("order_date")
    li = one_per_key(lines, "order_item_id", ["order_id", "product_id", "quantity"]) \
        .join(o.select("order_id", "order_date"), "order_id") \
        .join(prod, F.col("product_id") == F.col("_pid"), "left")
    gross = (F.col("quantity") * F.col("list_price"))
    discount = F.round(gross * campaign_rate(day, cfg) / F.lit(100), 2)
    li = li.withColumn("_line", (gross - discount).cast(MONEY_SUM))
    sub = li.groupBy("order_id").agg(
        F.when(F.count_if(F.col("_line").isNull()) > 0, F.lit(None)).otherwise(F.sum("_line"))
        .cast(MONEY_SUM).alias("expected_subtotal"))
    # Store sales never pay shipping, so only online orders need their address.
    addr = address.select(F.col("address_id").alias("_aid"), F.col("province_id").alias("_prov"))
    oo = o.withColumn("_ship_to", F.when(F.col("channel_id") != cfg.store_channel, F.col("shipping_address_id")))
    oo = oo.join(addr, F.col("_ship_to") == F.col("_aid"), "left")
    j = sub.join(oo, "order_id", "inner")
    tax = F.round(F.col("expected_subtotal") * F.lit(cfg.tax_rate).cast("decimal(4,2)"), 2).cast(MONEY_SUM)
    zero = F.lit(0).cast(MONEY)
    fee = (F.when(F.col("channel_id") == cfg.store_channel, zero)
           .when(free_shipping_day(F.to_date("order_date"), cfg), zero)
           .when(F.col("expected_subtotal").isNull(), F.lit(None).cast(MONEY))
           .when(F.col("expected_subtotal") >= F.lit(cfg.free_shipping_threshold).cast(MONEY), zero)
           .otherwise(tariff_of(F.col("_prov"), cfg))).cast(MONEY)
    j = j.select("order_id", "expected_subtotal", tax.alias("expected_tax"), fee.alias("expected_shipping_fee"))
    return j.withColumn("expected_total", (F.col("expected_subtotal") + F.col("expected_tax")
                                           + F.col("expected_shipping_fee")).cast(MONEY_SUM))


def dispatch_due_dates(payments: DataFrame, orders: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """Due day of each paid web order's parcel: same day before the cut-off hour of a business day, else the next."""
    online = orders.where(F.col("channel_id") == cfg.online_channel).select("order_id").distinct()
    p = payments.where(F.col("paid_at").isNotNull()).select("payment_id", "order_id", "paid_at") \
        .join(online, "order_id", "left_semi")
    day = F.to_date("paid_at")
    same_day = is_business_day(day, cfg) & (F.hour("paid_at") < cfg.dispatch_cutoff_hour)
    return p.select("payment_id", "order_id", "paid_at",
                    F.when(same_day, day).otherwise(next_business_day(day, cfg)).alias("due_date"))


def survey_schedule(orders: DataFrame, payments: DataFrame, shipments: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """When each paid, uncancelled order is due its satisfaction survey.

    A week after the first shipment's delivery (no survey while undelivered),
    or the day after the order for orders without shipment, at the configured hour.
    """
    o = orders.where(F.col("status") != "CANCELLED").select("order_id", "order_date")
    fp = first_payment(payments).where(F.col("first_paid_at").isNotNull()).select("order_id")
    fs = first_shipment(shipments).select("order_id", "first_delivered_at", F.lit(True).alias("_shipped"))
    j = o.join(fp, "order_id", "left_semi").join(fs, "order_id", "left")
    at = F.make_interval(hours=F.lit(cfg.survey_hour))
    delivered = F.date_add(F.to_date("first_delivered_at"), cfg.survey_days_after_delivery)
    store = F.date_add(F.to_date("order_date"), cfg.survey_days_after_store_sale)
    when_day = F.when(F.col("_shipped").isNotNull(), delivered).otherwise(store)
    out = j.select("order_id", when_day.alias("_day")).where(F.col("_day").isNotNull())
    return out.select("order_id", (F.col("_day").cast("timestamp_ntz") + at).alias("survey_at"))


def milestones_from_extract(orders: DataFrame, payments: DataFrame, shipments: DataFrame, events: DataFrame,
                            cfg: WarehouseConfig) -> DataFrame:
    """Lifecycle milestones of each order, from the timestamps the extract records.

    ``order_date``, ``paid_at`` (the earliest of all payment attempts),
    ``shipped_at`` and ``delivered_at`` (first shipment) come from those tables.
    ``events`` (order_id, kind, happened_at) dates failures, cancellations and
    refunds, the earliest report of each; one without a report is placed at
    the latest recorded milestone of the order, the earliest moment it can
    have happened. ``ships`` is true for online orders.
    """
    dated = events.groupBy("order_id").agg(*[
        F.min(F.when(F.col("kind") == k, F.col("happened_at"))).alias("_" + k) for k in ("FAILED", "CANCELLED", "REFUNDED")])
    paid = payments.groupBy("order_id").agg(F.min("paid_at").alias("paid_at"))
    fs = first_shipment(shipments)
    j = orders.select("order_id", "channel_id", "status", "order_date").join(paid, "order_id", "left") \
        .join(fs, "order_id", "left").join(dated, "order_id", "left")
    last = F.greatest("order_date", "paid_at", "first_shipped_at", "first_delivered_at")
    st, ss = F.col("status"), F.col("first_shipment_status")
    return j.select(
        "order_id", "order_date", (F.col("channel_id") == cfg.online_channel).alias("ships"),
        "paid_at",
        F.when((st == "CANCELLED") & F.col("paid_at").isNull(), F.coalesce("_FAILED", last)).alias("failed_at"),
        F.when((st == "CANCELLED") & F.col("paid_at").isNotNull(), F.coalesce("_CANCELLED", last)).alias("cancelled_at"),
        F.when(st == "REFUNDED", F.coalesce("_REFUNDED", last)).alias("refunded_at"),
        F.col("first_shipped_at").alias("shipped_at"),
        F.when(F.coalesce(ss == "DELIVERED", F.lit(True)), F.col("first_delivered_at")).alias("delivered_at"),
    )


def status_as_of(milestones: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Order, payment and shipment status as they stood at ``cutoff``.

    Milestones after the cutoff are hidden. Precedence: failed, unpaid,
    cancelled, refunded, fulfilled (delivered, or never shipped), paid. A
    shipment exists only once an order that ships is paid. Orders placed
    after the cutoff are left out.
    """
    c = F.lit(cutoff).cast("timestamp_ntz")

    def seen(col: str) -> Column:
        return F.coalesce(F.col(col) <= c, F.lit(False))

    paid, failed = seen("paid_at"), seen("failed_at")
    cancelled, refunded = seen("cancelled_at"), seen("refunded_at")
    delivered, shipped = seen("delivered_at"), seen("shipped_at")
    order_status = (F.when(failed, "CANCELLED").when(~paid, "CREATED").when(cancelled, "CANCELLED")
                    .when(refunded, "REFUNDED").when(~F.col("ships") | delivered, "FULFILLED").otherwise("PAID"))
    payment_status = (F.when(failed, "FAILED").when(~paid, "PENDING").when(cancelled | refunded, "REFUNDED")
                      .otherwise("PAID"))
    shipment_status = (F.when(~F.col("ships") | ~paid | failed, F.lit(None))
                       .when(cancelled, "CANCELLED").when(delivered, "DELIVERED").when(shipped, "SHIPPED")
                       .otherwise("READY"))
    return milestones.where(F.col("order_date") <= c).select(
        "order_id", order_status.alias("order_status"), payment_status.alias("payment_status"),
        shipment_status.cast("string").alias("shipment_status"))


def dormant_customers(customers: DataFrame, orders: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """Customers whose last order is too old at the cutoff, or who never ordered and signed up long ago.

    The last order per customer is a keyed max, combined map-side, so the
    shared account's many orders shrink before the shuffle.
    """
    cutoff = F.lit(cfg.cutoff).cast("timestamp_ntz")
    last = orders.groupBy(F.col("customer_id").alias("_c")).agg(F.max("order_date").alias("last_order_at"))
    c = customers.select("customer_id", "created_at").distinct() \
        .join(last, F.col("customer_id") == F.col("_c"), "left")
    old = F.col("last_order_at") < cutoff - F.make_dt_interval(days=F.lit(cfg.dormant_after_days))
    never = F.col("last_order_at").isNull() & \
        (F.col("created_at") < cutoff - F.make_dt_interval(days=F.lit(cfg.dormant_signup_days)))
    return c.where(F.coalesce(old, F.lit(False)) | never).select("customer_id", "last_order_at")
