"""Control checks that compare the built warehouse with the raw extract.

Every check compares exactly, with no tolerance, and returns its figures
rather than failing: a healthy load gives zero differences (or, for the
parity lists, no rows). Raw orders, lines, sessions and answers are taken
once per id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailstar.functions.measures import MONEY_SUM, date_of_key, is_sale, nps_value, ratio
from retailstar.plans.warehouse import Warehouse
from retailstar.sources.raw import RawExtract, one_per_key


def _sum(df: DataFrame, c: str, alias: str) -> DataFrame:
    return df.agg(F.sum(c).cast(MONEY_SUM).alias(alias))


def missing_province_by_channel(w: Warehouse) -> DataFrame:
    """Per channel code: all orders and those whose destination province key is NULL."""
    cfg = w.cfg
    codes = F.when(F.col("channel_key") == 1, F.lit(sorted(cfg.channels)[0][1])) \
        .when(F.col("channel_key") == 2, F.lit(sorted(cfg.channels)[1][1]))
    return w.fact_order.groupBy(codes.alias("channel")).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if(F.col("province_key").isNull()).alias("orders_without_province"))


def control_totals(raw: RawExtract, w: Warehouse) -> DataFrame:
    """Raw and warehouse sums of order totals, line totals and payment amounts, with the difference."""
    pairs = [
        ("order_total", raw["sales_order"].select("order_id", "total_amount").distinct(), "total_amount",
         w.fact_order, "total_amount"),
        ("line_total", raw["sales_order_item"].select("order_item_id", "line_total").distinct(), "line_total",
         w.fact_order_item, "line_total"),
        ("payment_amount", raw.once("payment").select("amount"), "amount", w.fact_payment, "amount"),
    ]
    rows = None
    for name, rdf, rc, wdf, wc in pairs:
        r = _sum(rdf, rc, "raw_total").crossJoin(_sum(wdf, wc, "warehouse_total"))
        r = r.select(F.lit(name).alias("measure"), "raw_total", "warehouse_total",
                     (F.coalesce("warehouse_total", F.lit(0)) - F.coalesce("raw_total", F.lit(0)))
                     .cast(MONEY_SUM).alias("difference"))
        rows = r if rows is None else rows.unionByName(r)
    return rows


FACT_SOURCES = (
    ("fact_order", "sales_order", "order_id"),
    ("fact_order_item", "sales_order_item", "order_item_id"),
    ("fact_payment", "payment", "payment_id"),
    ("fact_shipment", "shipment", "shipment_id"),
    ("fact_web_session", "web_session", "session_id"),
    ("fact_nps_response", "nps_response", "nps_id"),
)


def fact_key_coverage(raw: RawExtract, w: Warehouse) -> DataFrame:
    """Per fact: distinct raw ids, warehouse ids, ids missing from the fact and fact ids without source.

    One full outer join of the two distinct id sets per fact; the four
    counts come from one aggregate over it.
    """
    out = None
    for fact, table, key in FACT_SOURCES:
        r = raw[table].select(F.col(key).alias("_id")).where(F.col("_id").isNotNull()).distinct() \
            .withColumn("_r", F.lit(True))
        f = w.table(fact).select(F.col(key).alias("_id")).distinct().withColumn("_f", F.lit(True))
        j = r.join(f, "_id", "full")
        row = j.agg(F.count_if(F.col("_r")).alias("raw_ids"), F.count_if(F.col("_f")).alias("warehouse_ids"),
                    F.count_if(F.col("_r") & F.col("_f").isNull()).alias("missing_in_warehouse"),
                    F.count_if(F.col("_f") & F.col("_r").isNull()).alias("without_source"))
        row = row.select(F.lit(fact).alias("fact"), "raw_ids", "warehouse_ids", "missing_in_warehouse",
                         "without_source")
        out = row if out is None else out.unionByName(row)
    return out


def _raw_orders(raw: RawExtract, *columns: str) -> DataFrame:
    """Only ``columns`` of each raw order: repeats are exact, and what a check does not compare need not be shuffled."""
    return one_per_key(raw["sales_order"], "order_id", columns)


def order_amount_diffs(raw: RawExtract, w: Warehouse) -> DataFrame:
    """Null-safe mismatch counts of the order amounts between raw orders and the order fact."""
    amounts = ("subtotal", "tax_amount", "shipping_fee", "total_amount")
    r = _raw_orders(raw, *amounts).select("order_id", *[F.col(c).alias("r_" + c) for c in amounts])
    f = w.fact_order.select("order_id", "subtotal", "tax_amount", "shipping_fee", "total_amount",
                            "amount_with_tax_without_shipping")
    j = r.join(f, "order_id")

    def diff(a, b):
        return F.count_if(~F.col(a).eqNullSafe(b))
    return j.agg(F.count(F.lit(1)).alias("matched_orders"),
                 diff("subtotal", F.col("r_subtotal")).alias("subtotal_diffs"),
                 diff("tax_amount", F.col("r_tax_amount")).alias("tax_diffs"),
                 diff("shipping_fee", F.col("r_shipping_fee")).alias("fee_diffs"),
                 diff("total_amount", F.col("r_total_amount")).alias("total_diffs"),
                 diff("amount_with_tax_without_shipping", F.col("r_total_amount") - F.col("r_shipping_fee"))
                 .alias("derived_diffs"))


def amount_identities(w: Warehouse) -> DataFrame:
    """Warehouse orders and lines whose amounts break their identities; a NULL operand counts."""
    o = w.fact_order.agg(F.count_if(~F.coalesce(
        F.col("total_amount") == F.col("subtotal") + F.col("tax_amount") + F.col("shipping_fee"), F.lit(False)))
        .alias("order_mismatches"))
    li = w.fact_order_item.agg(F.count_if(~F.coalesce(
        F.col("line_total") == F.col("quantity") * F.col("unit_price") - F.col("discount_amount"), F.lit(False)))
        .alias("line_mismatches"))
    return o.crossJoin(li)


def header_vs_lines(w: Warehouse) -> DataFrame:
    """Orders without lines, and orders whose subtotal differs from the sum of their lines."""
    sums = w.fact_order_item.groupBy("order_id").agg(F.sum("line_total").alias("_lines"),
                                                    F.count(F.lit(1)).alias("_n"))
    j = w.fact_order.select("order_id", "subtotal").join(sums, "order_id", "left")
    return j.agg(F.count_if(F.col("_n").isNull()).alias("orders_without_lines"),
                 F.count_if(F.col("_n").isNotNull() & ~F.col("subtotal").eqNullSafe(F.col("_lines")))
                 .alias("subtotal_mismatches"))


def lost_order_keys(raw: RawExtract, w: Warehouse) -> DataFrame:
    """Orders whose source value was present but whose warehouse key is NULL, per key."""
    r = _raw_orders(raw, "customer_id", "channel_id", "order_date", "store_id", "shipping_address_id")
    addr = raw["address"].select(F.col("address_id").alias("_aid"), F.col("province_id").alias("_apid"))
    r = r.join(addr, F.col("shipping_address_id") == F.col("_aid"), "left")
    j = r.join(w.fact_order.select("order_id", "customer_key", "channel_key", "date_key", "store_key",
                                   "province_key"), "order_id")
    return j.agg(
        F.count_if(F.col("customer_id").isNotNull() & F.col("customer_key").isNull()).alias("lost_customer"),
        F.count_if(F.col("channel_id").isNotNull() & F.col("channel_key").isNull()).alias("lost_channel"),
        F.count_if(F.col("order_date").isNotNull() & F.col("date_key").isNull()).alias("lost_date"),
        F.count_if(F.col("store_id").isNotNull() & F.col("store_key").isNull()).alias("lost_store"),
        F.count_if(F.col("_aid").isNotNull() & F.col("_apid").isNotNull() & F.col("province_key").isNull())
        .alias("lost_province"))


def lost_customer_keys(raw: RawExtract, w: Warehouse) -> DataFrame:
    """Sessions and answers whose raw customer id was present but whose customer key is NULL."""
    rows = None
    for source, table, key, fact in (("web_session", "web_session", "session_id", w.fact_web_session),
                                     ("nps_response", "nps_response", "nps_id", w.fact_nps_response)):
        r = raw[table].select(key, "customer_id").distinct()
        j = r.join(fact.select(key, "customer_key"), key)
        row = j.agg(F.count_if(F.col("customer_id").isNotNull() & F.col("customer_key").isNull()).alias("lost")) \
            .select(F.lit(source).alias("source"), "lost")
        rows = row if rows is None else rows.unionByName(row)
    return rows


def date_and_score_diffs(raw: RawExtract, w: Warehouse) -> DataFrame:
    """Date keys that do not decode to the source day, and changed survey scores."""
    def check(name, table, key, ts, fact):
        r = raw[table].select(key, F.to_date(ts).alias("_day")).distinct()
        j = r.join(fact.select(key, date_of_key("date_key").alias("_fday")), key)
        return j.agg(F.count_if(~F.col("_day").eqNullSafe(F.col("_fday"))).alias("mismatches")) \
            .select(F.lit(name).alias("check"), "mismatches")
    a = check("order_date", "sales_order", "order_id", "order_date", w.fact_order)
    b = check("session_date", "web_session", "session_id", "started_at", w.fact_web_session)
    c = check("nps_date", "nps_response", "nps_id", "responded_at", w.fact_nps_response)
    r = raw["nps_response"].select("nps_id", F.col("score").alias("_rs")).distinct()
    d = r.join(w.fact_nps_response.select("nps_id", "score"), "nps_id") \
        .agg(F.count_if(~F.col("_rs").eqNullSafe(F.col("score"))).alias("mismatches")) \
        .select(F.lit("nps_score").alias("check"), "mismatches")
    return a.unionByName(b).unionByName(c).unionByName(d)


def _ticket_side(orders: DataFrame, prefix: str) -> DataFrame:
    return orders.agg(F.count(F.lit(1)).alias(f"{prefix}_orders"),
                      F.sum("total_amount").cast(MONEY_SUM).alias(f"{prefix}_sales"))


def sales_parity(raw: RawExtract, w: Warehouse) -> DataFrame:
    """Sold orders, sales and ticket on both sides, with warehouse minus raw."""
    cfg = w.cfg
    r = _ticket_side(raw["sales_order"].where(is_sale("status", cfg)).select("order_id", "total_amount").distinct(),
                     "raw")
    f = _ticket_side(w.fact_order.where(is_sale("status", cfg)), "warehouse")
    j = r.crossJoin(f)
    j = j.withColumn("raw_ticket", ratio(F.col("raw_sales"), F.col("raw_orders"))) \
        .withColumn("warehouse_ticket", ratio(F.col("warehouse_sales"), F.col("warehouse_orders")))
    diff_ticket = F.col("warehouse_ticket") - F.col("raw_ticket")
    return j.select(
        "raw_orders", "warehouse_orders", (F.col("warehouse_orders") - F.col("raw_orders")).alias("diff_orders"),
        "raw_sales", "warehouse_sales",
        (F.col("warehouse_sales") - F.col("raw_sales")).cast(MONEY_SUM).alias("diff_sales"),
        "raw_ticket", "warehouse_ticket",
        # Rounded half away from zero after subtracting, on the double difference.
        (F.signum(diff_ticket) * F.floor(F.abs(diff_ticket) * 100 + 0.5) / 100).alias("diff_ticket"))


def activity_nps_parity(raw: RawExtract, w: Warehouse) -> DataFrame:
    """Identified customers, anonymous sessions and unrounded NPS on both sides, as doubles."""
    rs = raw["web_session"].select("session_id", "customer_id").distinct()
    r_act = rs.agg(F.count_distinct("customer_id").alias("ic"), F.count_if(F.col("customer_id").isNull()).alias("an"))
    f_act = w.fact_web_session.agg(F.count_distinct("customer_key").alias("ic"),
                                   F.count_if(F.col("customer_key").isNull()).alias("an"))

    def nps(df):
        return df.agg(F.count(F.lit(1)).alias("r"), F.count_if(F.col("score") >= 9).alias("p"),
                      F.count_if(F.col("score") <= 6).alias("d")).select(nps_value("p", "d", "r").alias("nps"))
    r_nps = nps(raw["nps_response"].select("nps_id", "score").distinct())
    f_nps = nps(w.fact_nps_response)
    rside = r_act.crossJoin(r_nps).select(F.lit(1).alias("_k"), F.col("ic").cast("double").alias("r_ic"),
                                          F.col("an").cast("double").alias("r_an"), F.col("nps").alias("r_nps"))
    fside = f_act.crossJoin(f_nps).select(F.col("ic").cast("double").alias("f_ic"),
                                          F.col("an").cast("double").alias("f_an"), F.col("nps").alias("f_nps"))
    j = rside.crossJoin(fside)
    out = j.select(F.inline(F.array(
        F.struct(F.lit("identified_customers").alias("metric"), F.col("r_ic").alias("raw_value"),
                 F.col("f_ic").alias("warehouse_value")),
        F.struct(F.lit("anonymous_sessions").alias("metric"), F.col("r_an").alias("raw_value"),
                 F.col("f_an").alias("warehouse_value")),
        F.struct(F.lit("nps").alias("metric"), F.col("r_nps").alias("raw_value"),
                 F.col("f_nps").alias("warehouse_value")))))
    return out.withColumn("difference", F.col("warehouse_value") - F.col("raw_value"))


def province_sales_parity(raw: RawExtract, w: Warehouse) -> DataFrame:
    """Sales per destination province id on both sides; NULL matches NULL; OK or REVIEW."""
    cfg = w.cfg
    r_orders = raw["sales_order"].where(is_sale("status", cfg)) \
        .select("order_id", "shipping_address_id", "total_amount").distinct()
    addr = raw["address"].select(F.col("address_id").alias("_aid"), F.col("province_id").alias("_pid"))
    r = r_orders.join(addr, F.col("shipping_address_id") == F.col("_aid"), "left") \
        .groupBy(F.col("_pid").alias("r_pid")).agg(F.sum("total_amount").cast(MONEY_SUM).alias("raw_sales"))
    prov = w.dim_province.select("province_key", F.col("province_id").alias("_wpid"))
    f = w.fact_order.where(is_sale("status", cfg)).join(F.broadcast(prov), "province_key", "left") \
        .groupBy(F.col("_wpid").alias("w_pid")).agg(F.sum("total_amount").cast(MONEY_SUM).alias("warehouse_sales"))
    j = r.join(f, r["r_pid"].eqNullSafe(f["w_pid"]), "full")
    diff = (F.coalesce("warehouse_sales", F.lit(0)) - F.coalesce("raw_sales", F.lit(0))).cast(MONEY_SUM)
    return j.select(F.coalesce("r_pid", "w_pid").alias("province_id"), "raw_sales", "warehouse_sales",
                    diff.alias("difference"),
                    F.when(diff == 0, F.lit("OK")).otherwise(F.lit("REVIEW")).alias("status"))


def ranking_parity(raw: RawExtract, w: Warehouse) -> DataFrame:
    """Monthly product sales and dense ranks from raw against the warehouse; only mismatches."""
    cfg = w.cfg
    ro = raw["sales_order"].where(is_sale("status", cfg)).select("order_id", "order_date").distinct()
    rl = raw["sales_order_item"].select("order_item_id", "order_id", "product_id", "line_total").distinct()
    r = rl.join(ro, "order_id").groupBy(F.trunc(F.to_date("order_date"), "month").alias("month"), "product_id") \
        .agg(F.sum("line_total").cast(MONEY_SUM).alias("raw_sales"))
    rw = Window.partitionBy("month").orderBy(F.desc("raw_sales"))
    r = r.withColumn("raw_rank", F.dense_rank().over(rw).cast("int"))
    prod = w.dim_product.select("product_key", "product_id")
    f = w.fact_order_item.where(is_sale("order_status", cfg)) \
        .join(F.broadcast(prod), "product_key", "left") \
        .groupBy(F.trunc(date_of_key("date_key"), "month").alias("month"), "product_id") \
        .agg(F.sum("line_total").cast(MONEY_SUM).alias("warehouse_sales"))
    fw = Window.partitionBy("month").orderBy(F.desc("warehouse_sales"))
    f = f.withColumn("warehouse_rank", F.dense_rank().over(fw).cast("int"))
    j = r.join(f, ["month", "product_id"], "full")
    bad = (F.col("raw_sales").isNull() | F.col("warehouse_sales").isNull()
           | ~F.col("raw_sales").eqNullSafe(F.col("warehouse_sales"))
           | ~F.col("raw_rank").eqNullSafe(F.col("warehouse_rank")))
    return j.where(bad).select("month", "product_id", "raw_sales", "warehouse_sales", "raw_rank", "warehouse_rank")


def reconciliation_checks(raw: RawExtract, w: Warehouse) -> dict[str, DataFrame]:
    """The thirteen control checks, each unpivoted to ``check, item, metric, value``.

    Values are rendered as text so figures of different types share one
    column; ``item`` names the row of the check (its key columns joined by
    ``|``), empty for one-row checks.
    """
    parts = {
        "missing_province_by_channel": (missing_province_by_channel(w), ["channel"]),
        "control_totals": (control_totals(raw, w), ["measure"]),
        "fact_key_coverage": (fact_key_coverage(raw, w), ["fact"]),
        "order_amount_diffs": (order_amount_diffs(raw, w), []),
        "amount_identities": (amount_identities(w), []),
        "header_vs_lines": (header_vs_lines(w), []),
        "lost_order_keys": (lost_order_keys(raw, w), []),
        "lost_customer_keys": (lost_customer_keys(raw, w), ["source"]),
        "date_and_score_diffs": (date_and_score_diffs(raw, w), ["check"]),
        "sales_parity": (sales_parity(raw, w), []),
        "activity_nps_parity": (activity_nps_parity(raw, w), ["metric"]),
        "province_sales_parity": (province_sales_parity(raw, w), ["province_id"]),
        "ranking_parity": (ranking_parity(raw, w), ["month", "product_id"]),
    }
    out = {}
    for name, (df, keys) in parts.items():
        item = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("NULL")) for k in keys]) if keys \
            else F.lit("")
        values = [c for c in df.columns if c not in keys]
        long = df.select(item.alias("item"), F.inline(F.array(*[
            F.struct(F.lit(v).alias("metric"), F.col(v).cast("string").alias("value")) for v in values])))
        out[name] = long.select(F.lit(name).alias("check"), "item", "metric", "value")
    return out


def reconciliation_report(raw: RawExtract, w: Warehouse) -> DataFrame:
    """All thirteen control checks in one long table: ``check, item, metric, value``."""
    parts = list(reconciliation_checks(raw, w).values())
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
