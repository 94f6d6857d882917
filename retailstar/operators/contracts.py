"""Declared constraints of the warehouse tables, and their enforcement.

Parquet tables cannot carry primary keys or CHECK constraints, so each
table's contract is declared here and verified after the table is built:
primary key unique and not NULL, NOT NULL columns, unique natural ids, value
checks and foreign keys (a NULL reference passes, as in SQL). Row rules of
one table are evaluated in a single aggregate pass; key uniqueness is a
keyed count; each foreign key is an anti-join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.config import DEFAULT_CONFIG, WarehouseConfig


@dataclass(frozen=True)
class TableContract:
    name: str
    primary_key: str | None
    not_null: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    checks: tuple[tuple[str, str], ...] = ()             # (name, SQL boolean expression that must hold)
    foreign_keys: tuple[tuple[str, str, str], ...] = ()  # (column, parent table, parent column)


def _in(col: str, values) -> str:
    return f"{col} IN ({', '.join(repr(v) for v in values)})"


def warehouse_contracts(cfg: WarehouseConfig = DEFAULT_CONFIG) -> dict[str, TableContract]:
    """The constraints of the eighteen warehouse tables."""
    c = [
        TableContract("dim_product", "product_key", ("product_id", "sku", "name"), ("product_id",)),
        TableContract("dim_customer", "customer_key", ("customer_id",), ("customer_id",)),
        TableContract("dim_channel", "channel_key", ("channel_id",), ("channel_id",)),
        TableContract("dim_province", "province_key", ("province_id",), ("province_id",)),
        TableContract("dim_store", "store_key", ("store_id",), ("store_id",)),
        TableContract("dim_date", "date_key", ("calendar_date",), ("calendar_date",)),
        TableContract("fact_order", "order_id", ("channel_key", "date_key"), (), (), (
            ("customer_key", "dim_customer", "customer_key"), ("channel_key", "dim_channel", "channel_key"),
            ("date_key", "dim_date", "date_key"), ("store_key", "dim_store", "store_key"),
            ("province_key", "dim_province", "province_key"))),
        TableContract("fact_order_item", "order_item_id",
                      ("order_id", "product_key", "channel_key", "date_key", "quantity", "unit_price",
                       "discount_amount", "line_total"), (),
                      (("quantity_positive", "quantity > 0"),), (
            ("product_key", "dim_product", "product_key"), ("customer_key", "dim_customer", "customer_key"),
            ("channel_key", "dim_channel", "channel_key"), ("date_key", "dim_date", "date_key"),
            ("store_key", "dim_store", "store_key"))),
        TableContract("fact_payment", "payment_id", ("order_id", "channel_key", "method", "status", "amount"), (),
                      (("method_domain", _in("method", cfg.payment_methods)),
                       ("status_domain", _in("status", cfg.payment_statuses))), (
            ("customer_key", "dim_customer", "customer_key"), ("channel_key", "dim_channel", "channel_key"),
            ("store_key", "dim_store", "store_key"), ("payment_date_key", "dim_date", "date_key"))),
        TableContract("fact_shipment", "shipment_id", ("order_id", "channel_key", "status"), (),
                      (("status_domain", _in("status", cfg.shipment_statuses)),), (
            ("customer_key", "dim_customer", "customer_key"), ("channel_key", "dim_channel", "channel_key"),
            ("store_key", "dim_store", "store_key"), ("shipped_date_key", "dim_date", "date_key"),
            ("delivered_date_key", "dim_date", "date_key"))),
        TableContract("fact_web_session", "session_id", ("date_key", "started_at"), (), (), (
            ("customer_key", "dim_customer", "customer_key"), ("date_key", "dim_date", "date_key"))),
        TableContract("fact_nps_response", "nps_id", ("channel_key", "date_key", "score", "responded_at"), (),
                      (("score_range", "score BETWEEN 0 AND 10"),), (
            ("customer_key", "dim_customer", "customer_key"), ("channel_key", "dim_channel", "channel_key"),
            ("date_key", "dim_date", "date_key"))),
        TableContract("mart_daily_sales", None),
        TableContract("mart_daily_product_sales", None),
        TableContract("mart_ticket_cube", None),
        TableContract("mart_nps_cube", None),
        TableContract("mart_active_users", None),
        TableContract("mart_daily_sessions_by_source", None),
    ]
    return {t.name: t for t in c}


def _row(table: str, kind: str, name: str, n: Column) -> Column:
    return F.struct(F.lit(table).alias("table_name"), F.lit(kind).alias("kind"), F.lit(name).alias("constraint_name"),
                    n.cast("bigint").alias("violations"))


def constraint_violations(tables: dict[str, DataFrame], contracts: dict[str, TableContract]) -> DataFrame:
    """One row per declared constraint: ``table_name, kind, constraint_name, violations``."""
    parts = list(constraint_checks(tables, contracts).values())
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def constraint_checks(tables: dict[str, DataFrame], contracts: dict[str, TableContract]) -> dict[str, DataFrame]:
    """Per table, one row per declared constraint with its number of violations."""
    checks: dict[str, DataFrame] = {}
    for name, ct in contracts.items():
        out = None
        if name not in tables:
            continue
        df = tables[name]
        rows = []
        for c in ((ct.primary_key,) if ct.primary_key else ()) + ct.not_null:
            rows.append(_row(name, "not_null", c, F.count_if(F.col(c).isNull())))
        for cname, expr in ct.checks:
            rows.append(_row(name, "check", cname, F.count_if(~F.coalesce(F.expr(expr), F.lit(True)))))
        parts = []
        if rows:
            parts.append(df.agg(F.array(*rows).alias("_r")).select(F.inline("_r")))
        for c in ((ct.primary_key,) if ct.primary_key else ()) + ct.unique:
            kind = "primary_key" if c == ct.primary_key else "unique"
            dup = df.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("_n")) \
                .agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("violations"))
            parts.append(dup.select(F.lit(name).alias("table_name"), F.lit(kind).alias("kind"),
                                    F.lit(c).alias("constraint_name"), "violations"))
        for col, parent, pcol in ct.foreign_keys:
            if parent not in tables:
                continue
            p = tables[parent].select(F.col(pcol).alias("_p"))
            if not parent.startswith("dim_customer"):
                p = F.broadcast(p)
            bad = df.select(col).where(F.col(col).isNotNull()).join(p, F.col(col) == F.col("_p"), "left_anti") \
                .agg(F.count(F.lit(1)).alias("violations"))
            parts.append(bad.select(F.lit(name).alias("table_name"), F.lit("foreign_key").alias("kind"),
                                    F.lit(f"{col}->{parent}.{pcol}").alias("constraint_name"), "violations"))
        for p in parts:
            out = p if out is None else out.unionByName(p)
        if out is not None:
            checks[name] = out
    return checks


class ContractViolation(RuntimeError):
    """A built table breaks its declared constraints."""


def enforce_contracts(report: DataFrame) -> DataFrame:
    """Raise :class:`ContractViolation` listing every broken constraint of a constraint report.

    The report (one small row per constraint, as :func:`constraint_violations`
    builds it) is returned when all constraints hold.
    """
    rows = report.collect()
    broken = [r for r in rows if r["violations"]]
    if broken:
        detail = ", ".join(f"{r['table_name']}.{r['constraint_name']} ({r['kind']}): {r['violations']}"
                           for r in broken)
        raise ContractViolation(f"constraints broken: {detail}")
    return report
