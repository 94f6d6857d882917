"""Column expressions shared by the warehouse, KPI, mart and audit jobs.

They are plain ``pyspark.sql.functions`` compositions, so they stay inside
whole-stage code generation and never call into Python per row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from retailstar.config import WarehouseConfig

MONEY = "decimal(12,2)"
MONEY_SUM = "decimal(22,2)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_sale(status: str | Column, cfg: WarehouseConfig) -> Column:
    """True for orders that count as a sale (status matched exactly)."""
    return col(status).isin(*cfg.sale_statuses)


def in_domain(c: str | Column, values: Iterable[str]) -> Column:
    """True when the value is in the domain; NULL counts as outside it."""
    return F.coalesce(col(c).isin(*list(values)), F.lit(False))


def date_key(c: str | Column) -> Column:
    """``yyyyMMdd`` integer key of a date or timestamp."""
    d = F.to_date(col(c))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_of_key(c: str | Column) -> Column:
    """The date a ``yyyyMMdd`` key encodes."""
    k = col(c)
    return F.make_date(F.floor(k / 10000).cast("int"), F.floor(k / 100).cast("int") % 100, k % 100)


def wall_clock_micros(c: str | Column) -> Column:
    """Microseconds from 1970 to a timestamp as the clock shows it, whatever the session's time zone."""
    t = col(c)
    seconds = F.date_diff(F.to_date(t), F.lit(dt.date(1970, 1, 1))).cast("bigint") * 86400 + F.hour(t) * 3600 + F.minute(t) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("bigint")


def period_key(c: str | Column) -> Column:
    """The ``yyyy-MM`` label of a date or timestamp."""
    return F.date_format(F.to_date(col(c)), "yyyy-MM")


def period_of_date_key(c: str | Column) -> Column:
    """The ``yyyy-MM`` label of a ``yyyyMMdd`` key, computed arithmetically."""
    k = col(c)
    y = F.floor(k / 10000).cast("int")
    m = (F.floor(k / 100).cast("int") % 100)
    return F.format_string("%04d-%02d", y, m)


def checked_date_key(c: str | Column, cfg: WarehouseConfig, what: str) -> Column:
    """Date key of a timestamp that must fall inside the reporting period.

    A day outside the calendar stops the job, as a foreign key into the date
    dimension would. A NULL timestamp gives a NULL key.
    """
    d = F.to_date(col(c))
    outside = (d < F.lit(cfg.first_day)) | (d > F.lit(cfg.last_day))
    return F.when(outside, F.raise_error(F.concat(F.lit(f"{what}: day outside the calendar: "), d.cast("string")))) \
        .otherwise(date_key(d))


def optional_date_key(c: str | Column, cfg: WarehouseConfig) -> Column:
    """Date key of a timestamp, NULL when it is NULL or outside the period."""
    d = F.to_date(col(c))
    return F.when((d >= F.lit(cfg.first_day)) & (d <= F.lit(cfg.last_day)), date_key(d))


def checked_channel_key(c: str | Column, cfg: WarehouseConfig, what: str) -> Column:
    """Channel key of a channel id; an unknown channel stops the job.

    Channel keys are dense in channel-id order over the fixed channel list.
    """
    ids = sorted(ch[0] for ch in cfg.channels)
    expr = None
    for key, cid in enumerate(ids, start=1):
        expr = (F.when(col(c) == cid, F.lit(key)) if expr is None else expr.when(col(c) == cid, F.lit(key)))
    return expr.otherwise(F.raise_error(F.concat(F.lit(f"{what}: unknown channel "), col(c).cast("string")))) \
        .cast("int")


def channel_label(key: str | Column, cfg: WarehouseConfig, field: str = "name") -> Column:
    """Display name (``field='name'``) or code (``field='code'``) of a channel key."""
    idx = 2 if field == "name" else 1
    ids = sorted(cfg.channels)
    expr = None
    for k, ch in enumerate(ids, start=1):
        expr = F.when(col(key) == k, F.lit(ch[idx])) if expr is None else expr.when(col(key) == k, F.lit(ch[idx]))
    return expr


def checked_channel_label(channel_id: str | Column, cfg: WarehouseConfig, field: str, what: str) -> Column:
    """Name or code of a channel id; any other id stops the job."""
    idx = 2 if field == "name" else 1
    expr = None
    for ch in cfg.channels:
        cond = col(channel_id) == ch[0]
        expr = F.when(cond, F.lit(ch[idx])) if expr is None else expr.when(cond, F.lit(ch[idx]))
    return expr.otherwise(F.raise_error(F.concat(F.lit(f"{what}: unknown channel "), col(channel_id).cast("string"))))


def month_name(month: str | Column, cfg: WarehouseConfig) -> Column:
    """Month name from a month number 1..12, NULL for NULL."""
    return F.element_at(F.array(*[F.lit(m) for m in cfg.month_names]), col(month))


def to_cents(c: str | Column) -> Column:
    """A money amount as an exact whole number of cents (decimal(38,0))."""
    return (col(c) * 100).cast("decimal(38,0)")


def round_half_away(num: Column, den: Column) -> Column:
    """Integer nearest to ``num / den``; halves go away from zero.

    Both operands are exact integers (long or decimal with scale 0) and
    ``den`` is positive. Integer arithmetic keeps the result exact however
    large the sums are, unlike rounding a double.
    """
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    mag = (F.abs(n) * 2 + d).cast("decimal(38,0)")
    q = F.floor(mag / (d * 2))
    return F.when(n < 0, -q).otherwise(q)


def ratio_2dp(num_cents: Column, den: Column) -> Column:
    """``num_cents / den / 100`` rounded to 2 decimals half away from zero; NULL when ``den`` is 0."""
    return F.when(den > 0, (round_half_away(num_cents, den) / F.lit(100)).cast("double"))


def pct_2dp(num: Column, den: Column) -> Column:
    """``100 * num / den`` rounded to 2 decimals half away from zero; NULL when ``den`` is 0."""
    return F.when(den > 0, (round_half_away(num * F.lit(10000), den) / F.lit(100)).cast("double"))


def ratio(num: Column, den: Column) -> Column:
    """Unrounded ``num / den`` as a double; NULL when ``den`` is 0 or NULL."""
    return F.when(den > 0, num.cast("double") / den.cast("double"))


def pct(num: Column, den: Column) -> Column:
    """Unrounded ``100 * num / den`` as a double, multiplying before dividing."""
    return F.when(den > 0, (num.cast("double") * 100.0) / den.cast("double"))


def nps_counts(score: str | Column) -> list[Column]:
    """Aggregates ``responses, promoters, passives, detractors`` of a score column."""
    s = col(score)
    return [
        F.count(F.lit(1)).alias("responses"),
        F.count_if(s >= 9).alias("promoters"),
        F.count_if((s >= 7) & (s <= 8)).alias("passives"),
        F.count_if(s <= 6).alias("detractors"),
    ]


def nps_value(promoters: str | Column, detractors: str | Column, responses: str | Column) -> Column:
    """Unrounded Net Promoter Score: ``100 * (promoters - detractors) / responses``."""
    return pct(col(promoters) - col(detractors), col(responses))


def is_holiday(day: Column, cfg: WarehouseConfig) -> Column:
    return F.coalesce(day.isin(*[F.lit(h) for h in cfg.holidays]), F.lit(False))


def is_business_day(day: Column, cfg: WarehouseConfig) -> Column:
    """Monday to Friday and not a holiday (``weekday`` is 0 on Monday)."""
    return (F.weekday(day) < 5) & ~is_holiday(day, cfg)


def _longest_closed_run(cfg: WarehouseConfig) -> int:
    """Longest run of consecutive non-business days the holiday list can create."""
    closed = set(cfg.holidays)
    days = sorted(closed)
    best = 2
    for h in days:
        for start in (h - dt.timedelta(days=k) for k in range(0, 8)):
            run, d = 0, start
            while d.weekday() >= 5 or d in closed:
                run += 1
                d += dt.timedelta(days=1)
            best = max(best, run)
    return best


def next_business_day(day: Column, cfg: WarehouseConfig) -> Column:
    """First business day strictly after ``day``.

    Written as a short chain of candidates whose length is derived from the
    configured holidays, so it needs no calendar table and covers any date.
    """
    steps = _longest_closed_run(cfg) + 1
    cands = [F.date_add(day, i) for i in range(1, steps + 1)]
    return F.coalesce(*[F.when(is_business_day(c, cfg), c) for c in cands])


def sale_amounts() -> list[Column]:
    """The three sales amounts of the marts, summed exactly to the cent."""
    return [
        F.sum("total_amount").cast(MONEY_SUM).alias("sales_gross"),
        F.sum(F.col("total_amount") - F.col("shipping_fee")).cast(MONEY_SUM).alias("sales_ex_shipping"),
        F.sum("subtotal").cast(MONEY_SUM).alias("sales_net"),
    ]
