"""What customers did before: the session that led to an order, and the steps that a visit reaches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailstar.config import WarehouseConfig
from retailstar.functions.measures import wall_clock_micros

TRAFFIC_SOURCE_SQL = """
WITH o AS (SELECT DISTINCT order_id, customer_id, order_date FROM sales_order WHERE channel_id = 1),
met AS (SELECT o.order_id, max((s.started_at, s.session_id)) AS latest
        FROM o JOIN web_session s ON s.customer_id = o.customer_id AND s.started_at <= o.order_date GROUP BY 1)
SELECT o.order_id, s.session_id, s.source, s.started_at AS session_started_at
FROM o LEFT JOIN met USING (order_id)
LEFT JOIN (SELECT DISTINCT session_id, source, started_at FROM web_session) s ON s.session_id = met.latest[2]
"""

EVENT_PATHS_SQL = """
WITH e AS (SELECT DISTINCT user_id, ts, event_type FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
cut AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) <= INTERVAL 12 HOURS THEN 0 ELSE 1 END AS new FROM e),
v AS (SELECT *, sum(new) OVER (PARTITION BY user_id ORDER BY ts RANGE UNBOUNDED PRECEDING) AS visit FROM cut),
every AS (SELECT DISTINCT user_id, visit FROM v),
s1 AS (SELECT user_id, visit, min(ts) AS met FROM v WHERE event_type = 'signup' GROUP BY ALL),
s2 AS (SELECT v.user_id, v.visit, min(ts) AS met FROM v JOIN s1 USING (user_id, visit) WHERE event_type = 'view' AND ts >= met GROUP BY ALL),
s3 AS (SELECT v.user_id, v.visit, min(ts) AS met FROM v JOIN s2 USING (user_id, visit) WHERE event_type = 'click' AND ts >= met GROUP BY ALL),
s4 AS (SELECT v.user_id, v.visit, min(ts) AS met FROM v JOIN s3 USING (user_id, visit) WHERE event_type = 'purchase' AND ts >= met GROUP BY ALL),
n AS (SELECT 1 AS step, 'signup' AS event_type, count(*) AS visits FROM s1 UNION ALL SELECT 2, 'view', count(*) FROM s2
      UNION ALL SELECT 3, 'click', count(*) FROM s3 UNION ALL SELECT 4, 'purchase', count(*) FROM s4)
SELECT step, event_type, visits, visits / nullif((SELECT count(*) FROM every), 0) AS share FROM n
"""


def order_traffic_source(orders: DataFrame, sessions: DataFrame, cfg: WarehouseConfig) -> DataFrame:
    """Each web order with the latest session that its customer had started by then, if any.

    Sessions and orders are put in one row of time per customer and day, and
    the last session is carried forward. What earlier days leave behind comes
    in as one more row at the start of the day. So the work of a shared account
    with very many sessions is split by days, and no order meets more than one
    session.
    """
    session = F.struct("started_at", "session_id", "source")
    visits = sessions.where(F.col("customer_id").isNotNull()).select(
        "customer_id", F.to_date("started_at").alias("day"), F.col("started_at").alias("at"), F.lit(None).cast("bigint").alias("order_id"),
        session.alias("session"))
    bought = orders.where(F.col("channel_id") == cfg.online_channel).select(
        "customer_id", F.to_date("order_date").alias("day"), F.col("order_date").alias("at"), "order_id",
        F.lit(None).cast(visits.schema["session"].dataType).alias("session"))
    every = visits.unionByName(bought)

    earlier = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    left_behind = every.groupBy("customer_id", "day").agg(F.max("session").alias("last"), F.count("order_id").alias("n")) \
        .withColumn("session", F.max("last").over(earlier)).where((F.col("n") > 0) & F.col("session").isNotNull())
    every = every.unionByName(left_behind.select("customer_id", "day", F.col("day").cast("timestamp_ntz").alias("at"),
                                                 F.lit(None).cast("bigint").alias("order_id"), "session"))
    so_far = Window.partitionBy("customer_id", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = every.withColumn("session", F.max("session").over(so_far)).where(F.col("order_id").isNotNull()).dropDuplicates(["order_id"])
    return found.select("order_id", "session.session_id", "session.source", F.col("session.started_at").alias("session_started_at"))


def event_paths(events: DataFrame, path: tuple[str, ...], longest_gap_hours: int = 12) -> DataFrame:
    """How many visits reach each step of ``path``, in order, whatever else happens between.

    A visit ends where more than ``longest_gap_hours`` pass without an event.
    Events are first gathered in slots of that length, inside which no visit
    can end. Each slot is reduced to what it does to a visit: the step that
    one reaches by its end, for every step it may have reached before. The
    slots of a visit are then chained, so a user with very many events is
    spread over slots and ends as a few numbers for each.
    """
    gap = longest_gap_hours * 3600 * 1_000_000
    number = F.coalesce(F.array_position(F.array(*map(F.lit, path)), F.col("event_type")), F.lit(0)).cast("int")
    seen = events.where("user_id IS NOT NULL AND ts IS NOT NULL").select("user_id", wall_clock_micros("ts").alias("at"), number.alias("step"))
    steps = F.array_sort(F.collect_set(F.when(F.col("step") > 0, F.struct("at", "step"))))  # equal times in the order of the path
    slots = seen.groupBy("user_id", F.floor(F.col("at") / gap).alias("slot")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), steps.alias("steps"))
    start = F.sequence(F.lit(0), F.lit(len(path)))
    after = F.aggregate("steps", start, lambda reached, e: F.transform(reached, lambda r: F.when(r + 1 == e["step"], r + 1).otherwise(r)))

    in_order = Window.partitionBy("user_id").orderBy("slot")
    cut = F.coalesce(F.col("first") - F.lag("last").over(in_order) > gap, F.lit(True)).cast("int")
    visits = slots.select("user_id", "slot", after.alias("after"), cut.alias("cut")).withColumn("visit", F.sum("cut").over(in_order)) \
        .groupBy("user_id", "visit").agg(F.array_sort(F.collect_list(F.struct("slot", "after"))).alias("slots"))
    reached = visits.select(F.aggregate("slots", F.lit(0), lambda r, s: F.get(s["after"], r)).alias("reached"))
    counts = reached.agg(F.count(F.lit(1)).alias("all"), *[F.count_if(F.col("reached") >= n).alias(f"s{n}") for n in range(1, len(path) + 1)])
    rows = F.array(*[F.struct(F.lit(n).alias("step"), F.lit(p).alias("event_type"), F.col(f"s{n}").alias("visits")) for n, p in enumerate(path, 1)])
    return counts.select("all", F.explode(rows).alias("r")).select("r.*", F.expr("try_divide(r.visits, all)").cast("double").alias("share"))
