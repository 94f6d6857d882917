"""Active customers of any range of days, answered from stored daily summaries.

A summary holds a sketch of a day's customers and its number of anonymous
sessions. Sketches can be united and intersected, which counts cannot.
Besides single days, aligned blocks of 2, 4, 8 ... days are stored, so that a
range of any length is put together from a few disjoint blocks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.operators.kpis import identified_sessions

# Customers are counted exactly up to 2 ** SKETCH_SIZE of them, and beyond with a standard error of 2 ** (-SKETCH_SIZE / 2).
SKETCH_SIZE = 14
# The longest blocks have 2 ** LEVELS days.
LEVELS = 8
DAY_ZERO = dt.date(2000, 1, 1)


def _day_number(day: str | Column) -> Column:
    return F.date_diff(day, F.lit(DAY_ZERO))


def daily_summaries(sessions: DataFrame, customers: DataFrame) -> DataFrame:
    """``(level, block, customers, anonymous_sessions)``: one row for each day (level 0) and each longer block with sessions.

    Block ``b`` of level ``n`` holds the ``2 ** n`` days from number
    ``b * 2 ** n`` on. Sessions of one customer on one day are merged before
    anything else, so repeated rows and very active accounts weigh nothing.
    """
    days = identified_sessions(sessions.withColumn("day", _day_number(F.to_date("started_at"))), customers, ("day",))
    anonymous = F.coalesce(F.sum(F.when(F.col("customer_id").isNull(), F.col("_n"))), F.lit(0)).cast("bigint")
    single = days.groupBy("day").agg(F.theta_sketch_agg("customer_id", F.lit(SKETCH_SIZE)).alias("customers"), anonymous.alias("anonymous_sessions"))
    level = F.explode(F.sequence(F.lit(0), F.lit(LEVELS))).alias("level")
    blocks = single.select("*", level).groupBy("level", F.expr("shiftright(day, level)").alias("block"))
    return blocks.agg(F.theta_union_agg("customers", F.lit(SKETCH_SIZE)).alias("customers"), F.sum("anonymous_sessions").alias("anonymous_sessions"))


def _blocks(first: Column, last: Column) -> Column:
    """The fewest aligned blocks that make up the days from ``first`` to ``last``.

    On each level, of the blocks inside the range only the outermost can lie
    in no longer block inside it: the first if its number is odd, the last if
    it is even.
    """
    def on_level(n: int) -> Column:
        a, z = F.ceil(first / 2 ** n).cast("int"), (F.floor((last + 1) / 2 ** n) - 1).cast("int")
        if n == LEVELS:
            whole = F.when(a <= z, F.sequence(a, z)).otherwise(F.array().cast("array<int>"))
        else:
            whole = F.filter(F.array_distinct(F.array(a, z)), lambda b: (b >= a) & (b <= z) & (((b == a) & (b % 2 == 1)) | ((b == z) & (b % 2 == 0))))
        return F.transform(whole, lambda b: F.struct(F.lit(n).alias("level"), b.alias("block")))

    return F.concat(*[on_level(n) for n in range(LEVELS + 1)])


def active_in_ranges(summaries: DataFrame, ranges: DataFrame) -> DataFrame:
    """Active, returning and anonymous users of each range (first_day, last_day) of days.

    Returning customers were also active in the equally many days before the
    range. Only ``summaries`` (see :func:`daily_summaries`) are read.
    """
    first, last = _day_number("first_day"), _day_number("last_day")
    spans = F.array(F.struct(F.lit(True).alias("asked"), first.alias("a"), last.alias("z")),
                    F.struct(F.lit(False).alias("asked"), (first * 2 - last - 1).alias("a"), (first - 1).alias("z")))
    parts = ranges.select("first_day", "last_day", F.explode(spans).alias("s")) \
        .select("first_day", "last_day", "s.asked", F.explode(_blocks(F.col("s.a"), F.col("s.z"))).alias("b"))
    met = parts.join(summaries, (F.col("b.level") == summaries["level"]) & (F.col("b.block") == summaries["block"]), "left")
    united = lambda asked: F.theta_union_agg(F.when(F.col("asked") == asked, F.col("customers")), F.lit(SKETCH_SIZE))
    found = met.groupBy("first_day", "last_day").agg(
        united(True).alias("now"), united(False).alias("before"),
        F.coalesce(F.sum(F.when(F.col("asked"), F.col("anonymous_sessions"))), F.lit(0)).cast("bigint").alias("anonymous_sessions"))
    return found.select("first_day", "last_day", F.theta_sketch_estimate("now").cast("double").alias("active_customers"),
                        F.theta_sketch_estimate(F.theta_intersection("now", "before")).cast("double").alias("returning_customers"),
                        "anonymous_sessions")
