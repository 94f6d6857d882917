"""Load checks, constraints and views on a warehouse into which faults have been planted."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from retailstar.operators import reconcile as RC
from retailstar.operators.contracts import ContractViolation, constraint_checks, enforce_contracts, warehouse_contracts
from retailstar.plans.warehouse import Warehouse
from retailstar.sources.views import register_views


@pytest.fixture(scope="module")
def damaged(spark, small_dir, tmp_path_factory):
    """The small extract's warehouse with one sold order, its lines, one session's day and one score changed."""
    w = Warehouse.from_dir(spark, small_dir)
    root = str(tmp_path_factory.mktemp("damaged"))
    w.write_all(root, "v", only=("dim_product", "dim_customer", "dim_province", "dim_store", "dim_channel", "dim_date", "fact_order", "fact_order_item",
                                 "fact_web_session", "fact_nps_response"))
    sold = w.fact_order.where("status = 'PAID'").agg(F.min("order_id")).first()[0]
    session, answer = (w.table(t).agg(F.min(k)).first()[0] for t, k in (("fact_web_session", "session_id"), ("fact_nps_response", "nps_id")))

    def change(table, key, value, column, new):
        df = w.table(table)
        w.__dict__[table] = df.withColumn(column, F.when(F.col(key) == value, new).otherwise(F.col(column)).cast(df.schema[column].dataType))

    change("fact_order", "order_id", sold, "total_amount", F.col("total_amount") + 7)
    change("fact_order_item", "order_id", sold, "line_total", F.col("line_total") + 100_000)
    change("fact_web_session", "session_id", session, "date_key", F.col("date_key") + 1)
    change("fact_nps_response", "nps_id", answer, "score", F.col("score") + 20)
    return w


def test_load_checks_report_changed_amounts_days_and_scores(damaged):
    raw = damaged.raw
    amounts = RC.order_amount_diffs(raw, damaged).first()
    assert (amounts.total_diffs, amounts.subtotal_diffs) == (1, 0)
    found = {r.check: r.mismatches for r in RC.date_and_score_diffs(raw, damaged).collect()}
    assert found == {"order_date": 0, "session_date": 1, "nps_date": 0, "nps_score": 1}
    sales = RC.sales_parity(raw, damaged).first()
    assert (sales.diff_orders, sales.diff_sales) == (0, Decimal("7.00"))
    ranked = RC.ranking_parity(raw, damaged).collect()
    assert ranked and any(r.warehouse_sales - r.raw_sales >= 100_000 for r in ranked)


def test_broken_constraints_stop_the_job(damaged):
    tables = {t: damaged.table(t) for t in ("fact_nps_response", "dim_customer", "dim_channel", "dim_date")}
    checks = constraint_checks(tables, warehouse_contracts())
    assert enforce_contracts(checks["dim_customer"]).where("violations > 0").isEmpty()
    with pytest.raises(ContractViolation, match="fact_nps_response.*: 1"):
        enforce_contracts(checks["fact_nps_response"])


def test_views_answer_sql(spark, damaged):
    assert register_views({"dim_province": damaged.dim_province}, "checked_") == ["checked_dim_province"]
    assert spark.sql("SELECT count(*) FROM checked_dim_province").first()[0] == 4
