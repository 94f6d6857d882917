"""Data-quality rules over the raw extract.

Each rule family returns one row per offender: ``rule, table_name, key``,
where ``key`` is the offending row's id (or value) as decimal text. Exact
repeated rows count once, and each key appears once per rule. Rules that
need another table join it by key; fixed-size master tables (stores,
products, provinces) are broadcast. :func:`quality_report` turns the
offenders into a per-rule pass/fail summary with a few sample keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar.config import WarehouseConfig
from retailstar.functions.measures import in_domain, is_holiday
from retailstar.operators.keys import frequent_keys_of, lookup
from retailstar.sources.raw import RAW_TABLES, RawExtract, key_column

OUT_COLUMNS = ("rule", "table_name", "key")


def _out(df: DataFrame, rule: str | Column, table: str, key: str | Column) -> DataFrame:
    k = F.col(key) if isinstance(key, str) else key
    r = F.lit(rule) if isinstance(rule, str) else rule
    return df.select(r.alias("rule"), F.lit(table).alias("table_name"), k.cast("string").alias("key"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _rows(raw: RawExtract, table: str) -> DataFrame:
    return raw.once(table)


def _columns(raw: RawExtract, table: str, *columns: str) -> DataFrame:
    """The key and other columns of a table, each row once.

    A table landed without repeats holds each key once, so it needs no shuffle for that.
    """
    d = raw[table].select(*columns)
    return d if raw.repeats_removed else d.distinct()


# Integrity --------------------------------------------------------------------------------

def primary_key_violations(raw: RawExtract) -> DataFrame:
    """Every value of a table's first column held by two or more rows, and NULL when present.

    Exact repeated rows count as repeats here: the table is taken as given.
    """
    parts = []
    for t in RAW_TABLES:
        k = key_column(t)
        g = raw[t].groupBy(k).agg(F.count(F.lit(1)).alias("_n")).where(F.col(k).isNull() | (F.col("_n") > 1))
        parts.append(_out(g, "primary_key", t, k))
    return _union(parts)


FOREIGN_KEYS = (
    ("sales_order", "customer_id", "customer_account", "customer_id"),
    ("web_session", "customer_id", "customer_account", "customer_id"),
    ("nps_response", "customer_id", "customer_account", "customer_id"),
    ("sales_order", "store_id", "retail_store", "store_id"),
    ("sales_order", "billing_address_id", "address", "address_id"),
    ("sales_order", "shipping_address_id", "address", "address_id"),
    ("retail_store", "address_id", "address", "address_id"),
    ("sales_order_item", "order_id", "sales_order", "order_id"),
    ("payment", "order_id", "sales_order", "order_id"),
    ("shipment", "order_id", "sales_order", "order_id"),
    ("sales_order_item", "product_id", "product", "product_id"),
    ("product", "category_id", "product_category", "category_id"),
    ("product_category", "parent_id", "product_category", "category_id"),
    ("address", "province_id", "province", "province_id"),
)


def foreign_key_violations(raw: RawExtract, cfg: WarehouseConfig) -> DataFrame:
    """Child rows whose non-NULL reference has no parent row (one row per child row and link)."""
    parts = []
    for child, col, parent, pcol in FOREIGN_KEYS:
        k = key_column(child)
        c = _columns(raw, child, k, col).where(F.col(col).isNotNull())
        p = raw[parent].select(F.col(pcol).alias("_p")).where(F.col("_p").isNotNull())
        if parent in ("retail_store", "product", "product_category", "province"):
            p = F.broadcast(p)
        bad = c.join(p, F.col(col) == F.col("_p"), "left_anti").select(k).distinct()
        parts.append(_out(bad, f"foreign_key:{child}.{col}", child, k))
    channel_ids = [ch[0] for ch in cfg.channels]
    for child in ("sales_order", "nps_response"):
        k = key_column(child)
        bad = raw[child].select(k, "channel_id") \
            .where(F.col("channel_id").isNotNull() & ~F.col("channel_id").isin(*channel_ids)).select(k).distinct()
        parts.append(_out(bad, f"foreign_key:{child}.channel_id", child, k))
    return _union(parts)


def accepted_value_violations(raw: RawExtract, cfg: WarehouseConfig) -> DataFrame:
    """Values outside their domains (exact match; NULL fails), scores outside 0..10, quantities not above 0."""
    domains = (
        ("customer_account", "status", cfg.customer_statuses),
        ("product", "status", cfg.product_statuses),
        ("sales_order", "status", cfg.order_statuses),
        ("sales_order", "currency_code", cfg.currencies),
        ("address", "country_code", cfg.countries),
        ("payment", "method", cfg.payment_methods),
        ("payment", "status", cfg.payment_statuses),
        ("shipment", "status", cfg.shipment_statuses),
    )
    parts = []
    by_table: dict[str, list] = {}
    for t, c, vals in domains:
        by_table.setdefault(t, []).append((c, vals))
    for t, checks in by_table.items():
        k = key_column(t)
        # One pass per table: every failing (row, column) becomes one rule row.
        rows = _columns(raw, t, k, *[c for c, _ in checks])
        fails = F.array(*[F.when(~in_domain(c, vals), F.lit(f"accepted_values:{t}.{c}")) for c, vals in checks])
        e = rows.select(k, F.explode(F.array_compact(fails)).alias("_rule")).distinct()
        parts.append(_out(e, F.col("_rule"), t, k))
    s = _columns(raw, "nps_response", "nps_id", "score") \
        .where(F.col("score").isNull() | ~F.col("score").between(0, 10)).select("nps_id").distinct()
    parts.append(_out(s, "score_range", "nps_response", "nps_id"))
    q = _columns(raw, "sales_order_item", "order_item_id", "quantity") \
        .where(F.col("quantity").isNull() | (F.col("quantity") <= 0)).select("order_item_id").distinct()
    parts.append(_out(q, "positive_quantity", "sales_order_item", "order_item_id"))
    return _union(parts)


def duplicate_natural_keys(raw: RawExtract) -> DataFrame:
    """Emails, SKUs and province codes held by two or more distinct rows; NULL is one value."""
    parts = []
    for t, c in (("customer_account", "email"), ("product", "sku"), ("province", "code")):
        g = _rows(raw, t).groupBy(c).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
        parts.append(_out(g, f"unique:{t}.{c}", t, c))
    return _union(parts)


def non_ascii_emails(raw: RawExtract) -> DataFrame:
    """Customers whose email holds any character above U+007F."""
    c = _columns(raw, "customer_account", "customer_id", "email") \
        .where(F.col("email").rlike("[^\\x00-\\x7F]")).select("customer_id").distinct()
    return _out(c, "ascii_email", "customer_account", "customer_id")


# Amounts ----------------------------------------------------------------------------------

def _off_by_more(a: Column, b: Column, cfg: WarehouseConfig) -> Column:
    """True when |a - b| exceeds the tolerance or either side is NULL (exact decimals)."""
    return F.coalesce(F.abs(a - b) > F.lit(cfg.amount_tolerance).cast("decimal(12,2)"), F.lit(True))


def line_amount_violations(raw: RawExtract, cfg: WarehouseConfig) -> DataFrame:
    """Line totals that do not add up, and unit prices off the product's list price."""
    li = _columns(raw, "sales_order_item", "order_item_id", "product_id", "quantity", "unit_price",
                  "discount_amount", "line_total")
    f = li.where(_off_by_more(F.col("line_total"),
                              F.col("quantity") * F.col("unit_price") - F.col("discount_amount"), cfg))
    a = _out(f.select("order_item_id").distinct(), "line_total_formula", "sales_order_item", "order_item_id")
    prod = F.broadcast(raw["product"].select(F.col("product_id").alias("_pid"), "list_price"))
    p = li.join(prod, F.col("product_id") == F.col("_pid"), "inner") \
        .where(~F.coalesce(F.col("unit_price") == F.col("list_price"), F.lit(False)))
    b = _out(p.select("order_item_id").distinct(), "price_matches_list", "sales_order_item", "order_item_id")
    return a.unionByName(b)


def order_line_structure_violations(raw: RawExtract, cfg: WarehouseConfig) -> DataFrame:
    """Repeated products in an order, orders without lines, and subtotals that differ from their lines."""
    li = raw["sales_order_item"].select("order_item_id", "order_id", "product_id", "line_total").distinct()
    dup = li.groupBy("order_id", "product_id").agg(F.count_distinct("order_item_id").alias("_n")) \
        .where(F.col("_n") > 1).select("order_id").distinct()
    a = _out(dup, "one_line_per_product", "sales_order", "order_id")
    per_order = li.groupBy("order_id").agg(F.sum("line_total").alias("_lines"),
                                           F.count_if(F.col("line_total").isNull()).alias("_nulls"))
    o = _columns(raw, "sales_order", "order_id", "subtotal")
    j = o.join(per_order, "order_id", "left")
    b = _out(j.where(F.col("_lines").isNull() & F.col("_nulls").isNull()).select("order_id").distinct(),
             "order_has_lines", "sales_order", "order_id")
    mism = j.where((F.coalesce(F.col("_nulls"), F.lit(0)) > 0)
                   | _off_by_more(F.col("subtotal"), F.coalesce(F.col("_lines"), F.lit(0)), cfg))
    c = _out(mism.select("order_id").distinct(), "subtotal_matches_lines", "sales_order", "order_id")
    return _union([a, b, c])


def order_amount_violations(raw: RawExtract, cfg: WarehouseConfig) -> DataFrame:
    """Tax off 21% of the subtotal, and totals that are not subtotal + tax + shipping."""
    o = _columns(raw, "sales_order", "order_id", "subtotal", "tax_amount", "shipping_fee", "total_amount")
    tax = F.round(F.col("subtotal") * F.lit(cfg.tax_rate).cast("decimal(4,2)"), 2)
    a = o.where(_off_by_more(F.col("tax_amount"), tax, cfg)).select("order_id").distinct()
    b = o.where(_off_by_more(F.col("total_amount"),
                             F.col("subtotal") + F.col("tax_amount") + F.col("shipping_fee"), cfg)) \
        .select("order_id").distinct()
    return _out(a, "tax_matches_rate", "sales_order", "order_id") \
        .unionByName(_out(b, "total_formula", "sales_order", "order_id"))


# Channels, shipping and lifecycle ---------------------------------------------------------

def _carry_out(orders: DataFrame, store: DataFrame) -> DataFrame:
    """Adds ``_carry_out``: the order has a known store and ships to that store's own address."""
    s = F.broadcast(store.select(F.col("store_id").alias("_sid"), F.col("address_id").alias("_store_addr")))
    return orders.join(s, F.col("store_id") == F.col("_sid"), "left") \
        .withColumn("_carry_out", F.coalesce(F.col("_sid").isNotNull()
                                             & (F.col("shipping_address_id") == F.col("_store_addr")), F.lit(False)))


def shipped_order_ids(shipment: DataFrame) -> DataFrame:
    return shipment.select(F.col("order_id").alias("_shipped")).distinct()


def channel_rule_violations(raw: RawExtract, cfg: WarehouseConfig) -> DataFrame:
    """Store only on store sales; carry-out sales not shipped; web orders never shipped to a store."""
    o = _columns(raw, "sales_order", "order_id", "channel_id", "store_id", "shipping_address_id",
                 "shipping_fee")
    a = o.where((F.col("channel_id") == cfg.online_channel) != F.col("store_id").isNull()).select("order_id")
    co = _carry_out(o, raw["retail_store"]).where(F.col("_carry_out"))
    co = co.join(shipped_order_ids(raw["shipment"]), F.col("order_id") == F.col("_shipped"), "left")
    b = co.where(~F.coalesce(F.col("shipping_fee") == 0, F.lit(False)) | F.col("_shipped").isNotNull()) \
        .select("order_id")
    store_addr = F.broadcast(raw["retail_store"].select(F.col("address_id").alias("_sa")).distinct())
    c = o.where(F.col("channel_id") == cfg.online_channel) \
        .join(store_addr, F.col("shipping_address_id") == F.col("_sa"), "left_semi").select("order_id")
    return _union([_out(a.distinct(), "store_null_iff_online", "sales_order", "order_id"),
                   _out(b.distinct(), "carry_out_not_shipped", "sales_order", "order_id"),
                   _out(c.distinct(), "online_not_sent_to_store", "sales_order", "order_id")])


def tariff_of(province_id: Column, cfg: WarehouseConfig) -> Column:
    """Shipping tariff of a destination province id; NULL without tariff."""
    expr = None
    for pid, fee in cfg.tariffs:
        v = F.lit(fee).cast("decimal(12,2)")
        expr = F.when(province_id == pid, v) if expr is None else expr.when(province_id == pid, v)
    return expr


def shipping_fee_violations(raw: RawExtract, cfg: WarehouseConfig) -> DataFrame:
    """Shipped orders whose fee is neither 0 nor the destination tariff, or not 0 from the threshold."""
    o = _columns(raw, "sales_order", "order_id", "store_id", "shipping_address_id", "subtotal", "shipping_fee")
    o = _carry_out(o, raw["retail_store"]).where(~F.col("_carry_out"))
    addr = raw["address"].select(F.col("address_id").alias("_aid"), F.col("province_id").alias("_pid"))
    j = o.join(addr, F.col("shipping_address_id") == F.col("_aid"), "left")
    tariff = tariff_of(F.col("_pid"), cfg)
    zero = F.coalesce(F.col("shipping_fee") == 0, F.lit(False))
    fails = ~zero & (F.col("shipping_fee").isNull() | tariff.isNull() | (F.col("shipping_fee") != tariff)
                     | (F.col("subtotal") >= F.lit(cfg.free_shipping_threshold).cast("decimal(12,2)")))
    return _out(j.where(F.coalesce(fails, F.lit(True))).select("order_id").distinct(), "shipping_fee_tariff",
                "sales_order", "order_id")


def payment_count_violations(raw: RawExtract) -> DataFrame:
    """Orders without exactly one payment, orders with two shipments, payments off the order total."""
    o = _columns(raw, "sales_order", "order_id", "total_amount")
    pay = raw.once("payment")
    n_pay = pay.groupBy("order_id").agg(F.count_distinct("payment_id").alias("_n"))
    a = o.join(n_pay, "order_id", "left").where(F.coalesce(F.col("_n"), F.lit(0)) != 1).select("order_id")
    b = raw.once("shipment").groupBy("order_id").agg(F.count_distinct("shipment_id").alias("_n")) \
        .where(F.col("_n") > 1).select("order_id")
    c = pay.select("payment_id", "order_id", "amount").join(o, "order_id", "inner") \
        .where(~F.coalesce(F.col("amount") == F.col("total_amount"), F.lit(False))).select("payment_id")
    return _union([_out(a.distinct(), "one_payment_per_order", "sales_order", "order_id"),
                   _out(b.distinct(), "at_most_one_shipment", "shipment", "order_id"),
                   _out(c.distinct(), "payment_matches_total", "payment", "payment_id")])


def first_payment(payment: DataFrame) -> DataFrame:
    """Per order, the lowest-id payment's status and ``paid_at``."""
    return payment.groupBy("order_id").agg(
        F.min_by("status", "payment_id").alias("first_payment_status"),
        F.min_by("paid_at", "payment_id").alias("first_paid_at"))


def first_shipment(shipment: DataFrame) -> DataFrame:
    """Per order, the lowest-id shipment's status and timestamps."""
    return shipment.groupBy("order_id").agg(
        F.min_by("status", "shipment_id").alias("first_shipment_status"),
        F.min_by("delivered_at", "shipment_id").alias("first_delivered_at"),
        F.min_by("shipped_at", "shipment_id").alias("first_shipped_at"))


def order_state_violations(raw: RawExtract, cfg: WarehouseConfig) -> DataFrame:
    """Invalid (order, first payment, first shipment) status triples; paid web orders without shipment."""
    o = _columns(raw, "sales_order", "order_id", "channel_id", "status")
    fp = first_payment(raw.once("payment"))
    fs = first_shipment(raw.once("shipment"))
    j = o.join(fp, "order_id", "inner").join(fs, "order_id", "left")
    valid = F.broadcast(j.sparkSession.createDataFrame(
        [(a, b, c) for a, b, c in cfg.state_combinations], "_o string, _p string, _s string"))
    cond = (F.col("status") == F.col("_o")) & (F.col("first_payment_status") == F.col("_p")) \
        & F.col("first_shipment_status").eqNullSafe(F.col("_s"))
    a = j.join(valid, cond, "left_anti").select("order_id")
    shipped = shipped_order_ids(raw["shipment"])
    b = o.where((F.col("channel_id") == cfg.online_channel) & F.col("status").isin("PAID", "FULFILLED", "REFUNDED")) \
        .join(shipped, F.col("order_id") == F.col("_shipped"), "left_anti").select("order_id")
    return _out(a.distinct(), "valid_state_combination", "sales_order", "order_id") \
        .unionByName(_out(b.distinct(), "paid_online_has_shipment", "sales_order", "order_id"))


def payment_field_violations(raw: RawExtract, cfg: WarehouseConfig) -> DataFrame:
    """Payment fields against status, method against channel, payment time against order time."""
    p = raw.once("payment")
    has_paid = F.col("paid_at").isNotNull()
    has_ref = F.coalesce(F.length("transaction_ref") > 0, F.lit(False))
    fields = (has_paid != F.coalesce(F.col("status").isin("PAID", "REFUNDED"), F.lit(False))) \
        | (has_ref & ~has_paid) | (has_paid & ~F.coalesce(F.col("method") == "CASH", F.lit(False)) & ~has_ref)
    a = p.where(fields).select("payment_id")
    o = _columns(raw, "sales_order", "order_id", "channel_id", "order_date")
    j = p.select("payment_id", "order_id", "method", "paid_at").join(o, "order_id", "inner")
    allowed = None
    for ch, methods in cfg.channel_methods:
        c = (F.col("channel_id") == ch) & F.col("method").isin(*methods)
        allowed = c if allowed is None else allowed | c
    b = j.where(~F.coalesce(allowed, F.lit(False))).select("payment_id")
    c = j.where(F.col("paid_at") < F.col("order_date")).select("payment_id")
    late = F.col("paid_at") > F.col("order_date") + F.make_dt_interval(secs=F.lit(cfg.store_payment_seconds))
    d = j.where((F.col("channel_id") == cfg.store_channel) & late).select("payment_id")
    return _union([_out(a.distinct(), "payment_fields_match_status", "payment", "payment_id"),
                   _out(b.distinct(), "method_allowed_for_channel", "payment", "payment_id"),
                   _out(c.distinct(), "paid_after_order", "payment", "payment_id"),
                   _out(d.distinct(), "store_payment_immediate", "payment", "payment_id")])


def shipment_field_violations(raw: RawExtract) -> DataFrame:
    """Shipment dates and tracking against status; shipping after payment; delivery after shipping."""
    s = raw.once("shipment")
    fp = first_payment(raw.once("payment")).select("order_id", "first_paid_at")
    j = s.join(fp, "order_id", "left")
    sh, de = F.col("shipped_at").isNotNull(), F.col("delivered_at").isNotNull()
    st = F.col("status")
    has_tracking = F.coalesce(F.length("tracking_number") > 0, F.lit(False))
    bad = (st.isin("READY", "CANCELLED") & (sh | de)) | ((st == "SHIPPED") & (~sh | de)) \
        | ((st == "DELIVERED") & ~(sh & de)) | (has_tracking != sh) \
        | F.coalesce(F.col("shipped_at") < F.col("first_paid_at"), F.lit(False)) \
        | F.coalesce(F.col("delivered_at") <= F.col("shipped_at"), F.lit(False))
    return _out(j.where(F.coalesce(bad, F.lit(False))).select("shipment_id").distinct(),
                "shipment_fields_match_status", "shipment", "shipment_id")


# Time -------------------------------------------------------------------------------------

CUTOFF_COLUMNS = (
    ("customer_account", "created_at"), ("address", "created_at"), ("sales_order", "order_date"),
    ("payment", "paid_at"), ("shipment", "shipped_at"), ("shipment", "delivered_at"),
    ("web_session", "started_at"), ("web_session", "ended_at"), ("nps_response", "responded_at"),
)


def period_and_cutoff_violations(raw: RawExtract, cfg: WarehouseConfig) -> DataFrame:
    """Timestamps after the extract cutoff, and orders outside the reporting period."""
    cutoff = F.lit(cfg.cutoff).cast("timestamp_ntz")
    parts = []
    by_table: dict[str, list] = {}
    for t, c in CUTOFF_COLUMNS:
        by_table.setdefault(t, []).append(c)
    for t, cols in by_table.items():
        k = key_column(t)
        rows = _columns(raw, t, k, *cols)
        fails = F.array(*[F.when(F.col(c) > cutoff, F.lit(f"nothing_after_cutoff:{c}")) for c in cols])
        e = rows.select(k, F.explode(F.array_compact(fails)).alias("_rule")).distinct()
        parts.append(_out(e, F.col("_rule"), t, k))
    start = F.lit(cfg.first_day).cast("timestamp_ntz")
    o = _columns(raw, "sales_order", "order_id", "order_date") \
        .where(F.col("order_date").isNull() | (F.col("order_date") < start) | (F.col("order_date") > cutoff))
    parts.append(_out(o.select("order_id").distinct(), "order_in_period", "sales_order", "order_id"))
    return _union(parts)


def signup_and_session_time_violations(raw: RawExtract) -> DataFrame:
    """Orders and sessions before sign-up, addresses created after the order, sessions ending before they start.

    Orders and sessions meet the customer table through a look-up whose hot
    customers (a shared account) are spread over salted sub-keys.
    """
    o = _columns(raw, "sales_order", "order_id", "customer_id", "order_date", "billing_address_id",
                 "shipping_address_id")
    s = _columns(raw, "web_session", "session_id", "customer_id", "started_at", "ended_at")
    hot = frequent_keys_of({"orders": (raw["sales_order"], "customer_id"),
                            "sessions": (raw["web_session"], "customer_id")})
    cust = raw["customer_account"].select(F.col("customer_id").alias("_cid"), F.col("created_at").alias("_signup"))
    a = lookup(o, "customer_id", cust, "_cid", {"_signup": "_signup"}, hot_keys=hot["orders"]) \
        .where(F.col("order_date") < F.col("_signup")).select("order_id")
    addr = raw["address"].select(F.col("address_id").alias("_aid"), F.col("created_at").alias("_acreated"))
    roles = o.select("order_id", "order_date", F.inline(F.array(
        F.struct(F.lit("billing").alias("_role"), F.col("billing_address_id").alias("_addr")),
        F.struct(F.lit("shipping").alias("_role"), F.col("shipping_address_id").alias("_addr")))))
    b = roles.join(addr, F.col("_addr") == F.col("_aid"), "inner").where(F.col("_acreated") > F.col("order_date")) \
        .select("order_id", F.concat(F.lit("address_before_order:"), F.col("_role")).alias("_rule")).distinct()
    c = lookup(s.where(F.col("customer_id").isNotNull()), "customer_id", cust, "_cid", {"_signup": "_signup"},
               hot_keys=hot["sessions"]) \
        .where(F.col("started_at") < F.col("_signup")).select("session_id")
    d = s.where(F.col("ended_at") < F.col("started_at")).select("session_id")
    return _union([_out(a.distinct(), "order_after_signup", "sales_order", "order_id"),
                   _out(b, F.col("_rule"), "sales_order", "order_id"),
                   _out(c.distinct(), "session_after_signup", "web_session", "session_id"),
                   _out(d.distinct(), "session_end_after_start", "web_session", "session_id")])


def store_hours_violations(raw: RawExtract, cfg: WarehouseConfig) -> DataFrame:
    """Store sales on a closed weekday, outside opening hours, or on a holiday."""
    o = _columns(raw, "sales_order", "order_id", "channel_id", "order_date") \
        .where(F.col("channel_id") == cfg.store_channel)
    day = F.to_date("order_date")
    bad = ~F.weekday(day).isin(*cfg.store_open_weekdays) \
        | ~F.hour("order_date").between(cfg.store_first_hour, cfg.store_last_hour) | is_holiday(day, cfg)
    return _out(o.where(bad).select("order_id").distinct(), "store_opening_hours", "sales_order", "order_id")


def shared_customer_addresses(raw: RawExtract, cfg: WarehouseConfig) -> DataFrame:
    """Customer addresses used, as billing or shipping address, by orders of two or more customers."""
    o = _columns(raw, "sales_order", "order_id", "customer_id", "billing_address_id", "shipping_address_id")
    roles = o.select("customer_id", F.explode(F.array("billing_address_id", "shipping_address_id")).alias("_addr"))
    # One row per (address, customer) first: a busy shared account combines map-side.
    pairs = roles.where((F.col("_addr") > cfg.store_address_max_id) & F.col("customer_id").isNotNull()).distinct()
    g = pairs.groupBy("_addr").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return _out(g, "address_single_owner", "address", "_addr")


def online_orders_without_session(raw: RawExtract, cfg: WarehouseConfig, bucket_seconds: int = 3600) -> DataFrame:
    """Web orders that lie within no session of the same customer (inclusive bounds; open end allowed).

    An order at time t is covered when some session of its customer started
    at or before t and ends at or after t, i.e. when the running maximum of
    session ends, over that customer's sessions ordered by start, reaches t.
    Pairing orders with sessions would multiply the shared account's rows, so
    the running maximum is computed in two bounded steps:

    * per (customer, hour bucket) the latest session end is aggregated, and a
      window over those few rows per customer carries the maximum of all
      earlier buckets into each bucket;
    * inside one (customer, bucket) a window over that bucket's sessions and
      orders, ordered by time with sessions first on ties, adds the sessions
      that started earlier in the same bucket.

    Each window partition holds one customer-hour of activity at most.
    """
    far = F.lit("9999-12-31 23:59:59").cast("timestamp_ntz")
    secs = F.lit(bucket_seconds)

    def bucket(ts: str) -> Column:
        return F.floor(F.unix_seconds(F.to_timestamp(ts)) / secs).cast("bigint")

    o = _columns(raw, "sales_order", "order_id", "customer_id", "channel_id", "order_date") \
        .where(F.col("channel_id") == cfg.online_channel)
    s = _columns(raw, "web_session", "session_id", "customer_id", "started_at", "ended_at") \
        .where(F.col("customer_id").isNotNull())
    sess = s.select(F.col("customer_id").alias("c"), bucket("started_at").alias("b"),
                    F.col("started_at").alias("t"), F.lit(0).alias("kind"),
                    F.coalesce("ended_at", far).alias("end"), F.lit(None).cast("bigint").alias("order_id"))
    ords = o.where(F.col("customer_id").isNotNull()).select(
        F.col("customer_id").alias("c"), bucket("order_date").alias("b"), F.col("order_date").alias("t"),
        F.lit(1).alias("kind"), F.lit(None).cast("timestamp_ntz").alias("end"), "order_id")
    per_bucket = sess.groupBy("c", "b").agg(F.max("end").alias("m")) \
        .unionByName(ords.select("c", "b").distinct().withColumn("m", F.lit(None).cast("timestamp_ntz"))) \
        .groupBy("c", "b").agg(F.max("m").alias("m"))
    carry = per_bucket.select("c", "b", F.max("m").over(
        Window.partitionBy("c").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)).alias("carry"))
    inside = Window.partitionBy("c", "b").orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, 0)
    events = sess.unionByName(ords).withColumn("run", F.max("end").over(inside)).where(F.col("kind") == 1)
    covered = events.join(carry, ["c", "b"], "left") \
        .where(F.coalesce(F.greatest("run", "carry"), F.col("run")) >= F.col("t")).select("order_id")
    bad = o.select("order_id").join(covered, "order_id", "left_anti").distinct()
    return _out(bad, "online_order_in_session", "sales_order", "order_id")


def nps_without_eligible_order(raw: RawExtract, cfg: WarehouseConfig) -> DataFrame:
    """Identified answers given before any order of that customer and channel became eligible."""
    o = _columns(raw, "sales_order", "order_id", "customer_id", "channel_id", "status", "order_date") \
        .where(F.col("status").isin("FULFILLED", "REFUNDED"))
    fs = first_shipment(raw.once("shipment")).select("order_id", "first_delivered_at",
                                                               F.lit(True).alias("_has_ship"))
    j = o.join(fs, "order_id", "left")
    eligible = F.when(F.col("_has_ship").isNotNull(),
                      F.date_add(F.to_date("first_delivered_at"), cfg.survey_days_after_delivery)) \
        .otherwise(F.date_add(F.to_date("order_date"), cfg.survey_days_after_store_sale))
    first_eligible = j.select("customer_id", "channel_id", eligible.alias("_eligible")) \
        .groupBy("customer_id", "channel_id").agg(F.min("_eligible").alias("_eligible"))
    a = _columns(raw, "nps_response", "nps_id", "customer_id", "channel_id", "responded_at") \
        .where(F.col("customer_id").isNotNull())
    k = a.join(first_eligible, ["customer_id", "channel_id"], "left") \
        .where(F.col("_eligible").isNull() | (F.to_date("responded_at") < F.col("_eligible")))
    return _out(k.select("nps_id").distinct(), "nps_after_eligible_order", "nps_response", "nps_id")


def inactive_customers_with_recent_orders(raw: RawExtract, cfg: WarehouseConfig) -> DataFrame:
    """Customers flagged inactive who ordered in the last days before the cutoff."""
    since = F.lit(cfg.cutoff).cast("timestamp_ntz") - F.make_dt_interval(days=F.lit(cfg.inactive_after_days))
    recent = raw["sales_order"].select("customer_id", "order_date").where(F.col("order_date") > since) \
        .select(F.col("customer_id").alias("_c")).distinct()
    c = _columns(raw, "customer_account", "customer_id", "status").where(F.col("status") == "I") \
        .join(recent, F.col("customer_id") == F.col("_c"), "left_semi")
    return _out(c.select("customer_id").distinct(), "inactive_has_no_recent_order", "customer_account",
                "customer_id")


# Report -----------------------------------------------------------------------------------

def rule_families(raw: RawExtract, cfg: WarehouseConfig, pk_source: RawExtract | None = None) -> dict[str, DataFrame]:
    """Offenders of every rule family, by family name.

    ``pk_source`` is the extract as given when ``raw`` already holds copies
    without exact repeats; the primary-key rule must see the repeats.
    """
    return {
        "primary_key_violations": primary_key_violations(pk_source or raw),
        "foreign_key_violations": foreign_key_violations(raw, cfg),
        "accepted_value_violations": accepted_value_violations(raw, cfg),
        "duplicate_natural_keys": duplicate_natural_keys(raw),
        "non_ascii_emails": non_ascii_emails(raw),
        "line_amount_violations": line_amount_violations(raw, cfg),
        "order_line_structure_violations": order_line_structure_violations(raw, cfg),
        "order_amount_violations": order_amount_violations(raw, cfg),
        "channel_rule_violations": channel_rule_violations(raw, cfg),
        "shipping_fee_violations": shipping_fee_violations(raw, cfg),
        "payment_count_violations": payment_count_violations(raw),
        "order_state_violations": order_state_violations(raw, cfg),
        "payment_field_violations": payment_field_violations(raw, cfg),
        "shipment_field_violations": shipment_field_violations(raw),
        "period_and_cutoff_violations": period_and_cutoff_violations(raw, cfg),
        "signup_and_session_time_violations": signup_and_session_time_violations(raw),
        "store_hours_violations": store_hours_violations(raw, cfg),
        "shared_customer_addresses": shared_customer_addresses(raw, cfg),
        "online_orders_without_session": online_orders_without_session(raw, cfg),
        "nps_without_eligible_order": nps_without_eligible_order(raw, cfg),
        "inactive_customers_with_recent_orders": inactive_customers_with_recent_orders(raw, cfg),
    }


def all_violations(raw: RawExtract, cfg: WarehouseConfig, pk_source: RawExtract | None = None) -> DataFrame:
    """Offenders of every rule, in one frame."""
    return _union(list(rule_families(raw, cfg, pk_source).values()))


def rule_catalogue(cfg: WarehouseConfig) -> list[tuple[str, str]]:
    """Every (rule, table) pair the audit runs, so passing rules are reported too."""
    rules = [("primary_key", t) for t in RAW_TABLES]
    rules += [(f"foreign_key:{c}.{col}", c) for c, col, _, _ in FOREIGN_KEYS]
    rules += [("foreign_key:sales_order.channel_id", "sales_order"), ("foreign_key:nps_response.channel_id",
                                                                      "nps_response")]
    rules += [(f"accepted_values:{t}.{c}", t) for t, c in (
        ("customer_account", "status"), ("product", "status"), ("sales_order", "status"),
        ("sales_order", "currency_code"), ("address", "country_code"), ("payment", "method"),
        ("payment", "status"), ("shipment", "status"))]
    rules += [("score_range", "nps_response"), ("positive_quantity", "sales_order_item"),
              ("unique:customer_account.email", "customer_account"), ("unique:product.sku", "product"),
              ("unique:province.code", "province"), ("ascii_email", "customer_account"),
              ("line_total_formula", "sales_order_item"), ("price_matches_list", "sales_order_item"),
              ("one_line_per_product", "sales_order"), ("order_has_lines", "sales_order"),
              ("subtotal_matches_lines", "sales_order"), ("tax_matches_rate", "sales_order"),
              ("total_formula", "sales_order"), ("store_null_iff_online", "sales_order"),
              ("carry_out_not_shipped", "sales_order"), ("online_not_sent_to_store", "sales_order"),
              ("shipping_fee_tariff", "sales_order"), ("one_payment_per_order", "sales_order"),
              ("at_most_one_shipment", "shipment"), ("payment_matches_total", "payment"),
              ("valid_state_combination", "sales_order"), ("paid_online_has_shipment", "sales_order"),
              ("payment_fields_match_status", "payment"), ("method_allowed_for_channel", "payment"),
              ("paid_after_order", "payment"), ("store_payment_immediate", "payment"),
              ("shipment_fields_match_status", "shipment")]
    rules += [(f"nothing_after_cutoff:{c}", t) for t, c in CUTOFF_COLUMNS]
    rules += [("order_in_period", "sales_order"), ("order_after_signup", "sales_order"),
              ("address_before_order:billing", "sales_order"), ("address_before_order:shipping", "sales_order"),
              ("session_after_signup", "web_session"), ("session_end_after_start", "web_session"),
              ("store_opening_hours", "sales_order"), ("address_single_owner", "address"),
              ("online_order_in_session", "sales_order"), ("nps_after_eligible_order", "nps_response"),
              ("inactive_has_no_recent_order", "customer_account")]
    return rules


def quality_report(violations: DataFrame, cfg: WarehouseConfig, samples: int = 5) -> DataFrame:
    """Per (rule, table): ``cases``, ``passed`` and up to ``samples`` sample keys.

    Every rule of the catalogue appears, with 0 cases when it passes. Sample
    keys are the smallest offending keys in text order; a NULL key is left
    out. The sample window is a ranked filter, which Spark limits per task
    before the shuffle, so a rule with millions of offenders moves only a few
    keys per task.
    """
    spark = violations.sparkSession
    catalogue = spark.createDataFrame(rule_catalogue(cfg), "rule string, table_name string")
    counts = violations.groupBy("rule", "table_name").agg(F.count(F.lit(1)).alias("cases"))
    w = Window.partitionBy("rule", "table_name").orderBy("key")
    top = violations.where(F.col("key").isNotNull()).withColumn("_rn", F.row_number().over(w)) \
        .where(F.col("_rn") <= samples).groupBy("rule", "table_name") \
        .agg(F.array_sort(F.collect_list(F.struct(F.col("_rn"), F.col("key").alias("k")))).alias("_s"))
    rules = catalogue.unionByName(counts.select("rule", "table_name")).distinct()
    j = F.broadcast(rules).join(counts, ["rule", "table_name"], "left").join(top, ["rule", "table_name"], "left")
    cases = F.coalesce("cases", F.lit(0)).cast("bigint")
    return j.select("rule", "table_name", cases.alias("cases"), (cases == 0).alias("passed"),
                    F.coalesce(F.transform("_s", lambda x: x["k"]), F.array().cast("array<string>"))
                    .alias("sample_keys"))


class QualityCheckFailed(RuntimeError):
    """At least one source rule has offenders; the report was written before raising."""
