"""How many orders wait for payment, dispatch or delivery, hour by hour."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar.functions.measures import wall_clock_micros

STATES = ("awaiting_payment", "to_dispatch", "in_transit")


def order_backlog(milestones: DataFrame, first: dt.datetime, last: dt.datetime) -> DataFrame:
    """Orders in each waiting state at every full hour from ``first`` to ``last``.

    ``milestones`` come from ``business_rules.milestones_from_extract``, and the
    states are those that ``status_as_of`` gives for that hour as its cutoff.
    An order waits from one milestone to another, which is two rows: one more
    from the first full hour on, one less from the second. They are summed up
    by hour, and a running sum over the hours of the period gives the counts.
    """
    ended = F.least("failed_at", "cancelled_at", "refunded_at", "delivered_at")
    spans = {
        "awaiting_payment": (F.col("order_date"), F.least("paid_at", "failed_at"), F.lit(True)),
        "to_dispatch": (F.greatest("order_date", "paid_at"), F.least(ended, "shipped_at"), F.col("ships") & F.col("paid_at").isNotNull()),
        "in_transit": (F.greatest("order_date", "paid_at", "shipped_at"), ended,
                       F.col("ships") & F.col("paid_at").isNotNull() & F.col("shipped_at").isNotNull()),
    }
    zero = F.lit(first).cast("timestamp_ntz")

    def hour(at: Column) -> Column:
        """Number of the first full hour at or after ``at``; 0 if that is before the period."""
        return F.greatest(F.ceil((wall_clock_micros(at) - wall_clock_micros(zero)) / 3_600_000_000), F.lit(0))

    steps = []
    for state, (start, end, applies) in spans.items():
        real = applies & F.coalesce(start < end, F.lit(True))
        steps += [F.when(real, F.struct(hour(start).alias("hour"), F.lit(state).alias("state"), F.lit(1).alias("n"))),
                  F.when(real & end.isNotNull(), F.struct(hour(end).alias("hour"), F.lit(state).alias("state"), F.lit(-1).alias("n")))]
    changes = milestones.select(F.explode(F.array_compact(F.array(*steps))).alias("s")).groupBy("s.hour").agg(
        *[F.sum(F.when(F.col("s.state") == state, F.col("s.n"))).alias(state) for state in STATES])
    hours = int((last - first).total_seconds() // 3600)
    so_far = Window.orderBy("id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    every = milestones.sparkSession.range(hours + 1).join(F.broadcast(changes), F.col("id") == F.col("hour"), "left")
    moment = zero + F.make_dt_interval(hours=F.col("id").cast("int"))
    return every.select(moment.alias("moment"), *[F.coalesce(F.sum(s).over(so_far), F.lit(0)).cast("bigint").alias(s) for s in STATES])
