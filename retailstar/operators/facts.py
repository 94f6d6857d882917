"""Fact tables of the star schema.

Each fact keeps one declared grain. Natural ids are swapped for surrogate
keys; a reference that matches nothing stays NULL. Rules that the target
schema declares (a key repeated with different content, a channel or day
outside the dimensions, a score out of range, an unknown status) stop the job
through ``raise_error`` inside the plan, so no extra pass over the data is
needed to enforce them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar.config import WarehouseConfig
from retailstar.functions.measures import (
    MONEY, checked_channel_key, checked_date_key, in_domain, optional_date_key,
)
from retailstar.operators.keys import lookup, lookup_hot_first


def checked_copies(df: DataFrame, key: str, what: str, columns: tuple[str, ...] = (), parts: int | None = None) -> DataFrame:
    """One row per ``key`` from rows that may repeat exactly; only with ``columns`` if any are given.

    The frame is hash-partitioned and sorted on ``key`` once, and each row is
    compared with the one before: a sort spills what does not fit, where a hash
    table of whole rows would stay in memory. Later joins on ``key`` can reuse
    the partitioning and the order. ``parts`` sets the number of partitions, for
    tables so large that the usual number would leave each task too many rows.
    """
    d = df.select(key, *columns) if columns else df
    d = d.repartition(parts, key) if parts else d.repartition(key)
    row = F.struct(*d.columns)
    msg = F.concat(F.lit(f"{what}: different rows share {key} "), F.col(key).cast("string"))
    return d.withColumn("_before", F.lag(row).over(Window.partitionBy(key).orderBy(key))) \
        .where(F.when(F.col("_before").isNull(), True).when(F.col("_before").eqNullSafe(row), False).otherwise(F.raise_error(msg))).drop("_before")


def _held(df: DataFrame, *columns: str) -> list[str]:
    """Those of ``columns`` that ``df`` has."""
    return [c for c in columns if c in df.columns]


def fail_unless(cond: Column, value: Column, message: str | Column) -> Column:
    """``value`` when ``cond`` holds; otherwise stop the job with ``message``."""
    msg = F.lit(message) if isinstance(message, str) else message
    return F.when(cond, value).otherwise(F.raise_error(msg))


def address_provinces(address: DataFrame, dim_province: DataFrame) -> DataFrame:
    """``address_id -> province_key``; addresses whose province is unknown are left out."""
    return (address.select("address_id", "province_id")
            .join(F.broadcast(dim_province.select("province_id", "province_key")), "province_id")
            .select("address_id", "province_key"))


def order_base(orders: DataFrame, address: DataFrame, dim_province: DataFrame, cfg: WarehouseConfig,
               store: DataFrame | None = None) -> DataFrame:
    """Orders with their channel, date and destination-province keys, before customer and store look-ups.

    ``orders`` must already hold one row per order (see :func:`checked_copies`).
    The destination province is that of the shipping address. Marts that do
    not need the customer or store keys are built from this frame directly.
    Every carry-out sale ships to its store's own address, so with ``store``
    given those few addresses are matched first from a broadcast copy and
    never concentrate in one task of the keyed join. Columns that ``orders``
    lacks are missing from the result too.
    """
    ap = address_provinces(address, dim_province)
    if store is None:
        o = lookup(orders, "shipping_address_id", ap, "address_id", {"province_key": "province_key"})
    else:
        store_ids = store.select(F.col("address_id").alias("_sa")).distinct()
        hot = ap.join(F.broadcast(store_ids), F.col("address_id") == F.col("_sa"), "left_semi")
        o = lookup_hot_first(orders, "shipping_address_id", ap, "address_id", {"province_key": "province_key"}, hot)
    return o.select(
        *_held(orders, "order_id", "customer_id", "store_id"),
        checked_channel_key("channel_id", cfg, "fact_order").alias("channel_key"),
        checked_date_key("order_date", cfg, "fact_order").alias("date_key"),
        F.col("province_key").cast("int").alias("province_key"),
        *_held(orders, "status", "currency_code", "subtotal", "tax_amount", "shipping_fee", "total_amount"),
        *[(F.col("total_amount") - F.col("shipping_fee")).cast(MONEY).alias("amount_with_tax_without_shipping")
          for _ in _held(orders, "shipping_fee")],
    )


def fact_order(base: DataFrame, dim_customer: DataFrame, dim_store: DataFrame,
               hot_customers: list | None = None) -> DataFrame:
    """One row per order, any status, with its five dimension keys and amounts (from :func:`order_base`)."""
    o = lookup(base, "customer_id", dim_customer, "customer_id", {"customer_key": "customer_key"},
               hot_keys=hot_customers)
    o = lookup(o, "store_id", dim_store, "store_id", {"store_key": "store_key"}, small=True)
    return o.select(
        "order_id", F.col("customer_key").cast("int").alias("customer_key"), "channel_key", "date_key",
        F.col("store_key").cast("int").alias("store_key"), "province_key",
        "status", "currency_code", "subtotal", "tax_amount", "shipping_fee", "total_amount",
        "amount_with_tax_without_shipping",
    )


def order_context(fact_order_df: DataFrame) -> DataFrame:
    """The order columns that lines, payments and shipments inherit."""
    return fact_order_df.select("order_id", "customer_key", "channel_key", "date_key", "store_key",
                                F.col("status").alias("order_status"))


def order_keys(orders: DataFrame, dim_customer: DataFrame, dim_store: DataFrame, cfg: WarehouseConfig,
               hot_customers: list | None = None) -> DataFrame:
    """:func:`order_context` straight from orders (one row each), without the address look-up that only provinces need."""
    o = orders.select("order_id", "customer_id", "store_id", F.col("status").alias("order_status"),
                      checked_channel_key("channel_id", cfg, "fact_order").alias("channel_key"),
                      checked_date_key("order_date", cfg, "fact_order").alias("date_key"))
    o = lookup(o, "customer_id", dim_customer, "customer_id", {"customer_key": "customer_key"}, hot_keys=hot_customers)
    o = lookup(o, "store_id", dim_store, "store_id", {"store_key": "store_key"}, small=True)
    return o.select("order_id", F.col("customer_key").cast("int").alias("customer_key"), "channel_key", "date_key",
                    F.col("store_key").cast("int").alias("store_key"), "order_status")


def sale_context(base: DataFrame) -> DataFrame:
    """The order columns the product mart needs, taken from :func:`order_base`."""
    return base.select("order_id", "channel_key", "date_key", "province_key", F.col("status").alias("order_status"))


def lines_with_context(lines: DataFrame, context: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Order lines of existing orders with their product key and the order's keys.

    Lines of orders missing from the extract are dropped. An unknown or NULL
    product, or a quantity not above zero, stops the job.
    """
    prod = dim_product.select(F.col("product_id").alias("_pid"), "product_key")
    j = (lines.join(context, "order_id", "inner")
         .join(F.broadcast(prod), F.col("product_id") == F.col("_pid"), "left"))
    inherited = [c for c in context.columns if c != "order_id"]
    return j.select(
        "order_item_id", "order_id",
        fail_unless(F.col("product_key").isNotNull(), F.col("product_key"),
                    F.concat(F.lit("fact_order_item: unknown product on line "),
                             F.col("order_item_id").cast("string"))).cast("int").alias("product_key"),
        *inherited,
        fail_unless(F.col("quantity") > 0, F.col("quantity"),
                    F.concat(F.lit("fact_order_item: quantity not above 0 on line "),
                             F.col("order_item_id").cast("string"))).alias("quantity"),
        *_held(lines, "unit_price", "discount_amount", "line_total"),
    )


FACT_ORDER_ITEM_COLUMNS = ["order_item_id", "order_id", "product_key", "customer_key", "channel_key", "date_key",
                           "store_key", "order_status", "quantity", "unit_price", "discount_amount", "line_total"]


def fact_order_item(lines_ctx: DataFrame) -> DataFrame:
    return lines_ctx.select(*FACT_ORDER_ITEM_COLUMNS)


def fact_payment(payments: DataFrame, context: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """Payments of existing orders; dated by ``paid_at`` (NULL when unpaid or outside the calendar)."""
    j = payments.join(context, "order_id", "inner")
    return j.select(
        "payment_id", "order_id", "customer_key", "channel_key", "store_key",
        optional_date_key("paid_at", cfg).alias("payment_date_key"),
        fail_unless(in_domain("method", cfg.payment_methods), F.col("method"),
                    F.concat(F.lit("fact_payment: method outside its domain on payment "),
                             F.col("payment_id").cast("string"))).alias("method"),
        fail_unless(in_domain("status", cfg.payment_statuses), F.col("status"),
                    F.concat(F.lit("fact_payment: status outside its domain on payment "),
                             F.col("payment_id").cast("string"))).alias("status"),
        fail_unless(F.col("amount").isNotNull(), F.col("amount"), "fact_payment: NULL amount").alias("amount"),
        "paid_at", "transaction_ref",
    )


def fact_shipment(shipments: DataFrame, context: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """Shipments of existing orders with shipped and delivered date keys."""
    j = shipments.join(context, "order_id", "inner")
    return j.select(
        "shipment_id", "order_id", "customer_key", "channel_key", "store_key",
        optional_date_key("shipped_at", cfg).alias("shipped_date_key"),
        optional_date_key("delivered_at", cfg).alias("delivered_date_key"),
        "carrier", "tracking_number",
        fail_unless(in_domain("status", cfg.shipment_statuses), F.col("status"),
                    F.concat(F.lit("fact_shipment: status outside its domain on shipment "),
                             F.col("shipment_id").cast("string"))).alias("status"),
        "shipped_at", "delivered_at",
    )


def session_base(sessions: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """Sessions (one row per id) with their checked date key, before the customer look-up."""
    return sessions.select(*_held(sessions, "session_id", "customer_id"),
                           checked_date_key("started_at", cfg, "fact_web_session").alias("date_key"),
                           *_held(sessions, "started_at", "ended_at", "source", "device"))


def fact_web_session(base: DataFrame, dim_customer: DataFrame, hot_customers: list | None = None) -> DataFrame:
    """One row per session; an unknown customer makes the session anonymous."""
    s = lookup(base, "customer_id", dim_customer, "customer_id", {"customer_key": "customer_key"},
               hot_keys=hot_customers)
    return s.select("session_id", F.col("customer_key").cast("int").alias("customer_key"), "date_key",
                    "started_at", "ended_at", "source", "device")


def answer_base(answers: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """Survey answers (one row per id) with checked channel and date keys and score, before the customer look-up."""
    return answers.select(
        *_held(answers, "nps_id", "customer_id"),
        checked_channel_key("channel_id", cfg, "fact_nps_response").alias("channel_key"),
        checked_date_key("responded_at", cfg, "fact_nps_response").alias("date_key"),
        fail_unless(F.col("score").between(0, 10), F.col("score"),
                    F.concat(F.lit("fact_nps_response: score outside 0..10 on answer "),
                             F.col("nps_id").cast("string"))).alias("score"),
        *_held(answers, "comment", "responded_at"),
    )


def fact_nps_response(base: DataFrame, dim_customer: DataFrame, hot_customers: list | None = None) -> DataFrame:
    """One row per survey answer with optional customer key; the score must lie in 0..10."""
    a = lookup(base, "customer_id", dim_customer, "customer_id", {"customer_key": "customer_key"},
               hot_keys=hot_customers)
    return a.select("nps_id", F.col("customer_key").cast("int").alias("customer_key"), "channel_key", "date_key",
                    "score", "comment", "responded_at")


def known_customers(base: DataFrame, customers: DataFrame, out: str = "customer_key",
                    hot_customers: list | None = None) -> DataFrame:
    """Adds ``out``: the row's customer id when that customer exists, else NULL.

    Distinct counts over it equal those over the dense customer key (the two
    are in one-to-one correspondence), so marts that only count customers can
    skip numbering them.
    """
    ids = customers.select(F.col("customer_id").alias("_cid"), F.col("customer_id").alias(out))
    return lookup(base, "customer_id", ids, "_cid", {out: out}, hot_keys=hot_customers)
