"""What keeps the memory of a task and the size of a shuffle low: rows are sorted, not hashed, and only used columns move."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from retailstar.config import DEFAULT_CONFIG
from retailstar.operators.facts import checked_copies
from retailstar.operators.quality import online_orders_without_session
from retailstar.operators.reconcile import lost_order_keys, order_amount_diffs
from retailstar.plans import warehouse
from retailstar.plans.warehouse import Warehouse
from retailstar.sources.raw import RawExtract


def plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as out:
        df.explain()
    return out.getvalue()


def test_repeats_are_found_by_sorting(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (2, None), (None, "b"), (None, "b"), (3, "c")], "id long, x string")
    once = checked_copies(rows, "id", "made-up table")
    assert sorted(map(str, once.collect())) == sorted(map(str, rows.distinct().collect()))
    assert "Aggregate" not in plan(once)
    for pair in ([(1, None), (1, "a")], [(1, "a"), (1, "b"), (1, "a")]):
        with pytest.raises(Exception, match="different rows share id 1"):
            checked_copies(spark.createDataFrame(pair, "id long, x string"), "id", "made-up table").collect()


@pytest.mark.parametrize("table", ["mart_active_users", "fact_web_session"])
def test_sessions_are_not_held_in_a_hash_table(spark, small_dir, table):
    assert "keys=[session_id" not in plan(Warehouse.from_dir(spark, small_dir).table(table))


@pytest.mark.parametrize("check", [order_amount_diffs, lost_order_keys])
def test_checks_shuffle_only_the_order_columns_they_compare(spark, small_dir, check):
    w = Warehouse.from_dir(spark, small_dir)
    w.__dict__["fact_order"] = w.fact_order.drop("currency_code").limit(0).localCheckpoint()
    assert "currency_code" not in plan(check(w.raw, w))


def test_sessions_are_dealt_into_more_parts_the_more_there_are(spark, small_dir, monkeypatch):
    rows = RawExtract(spark, small_dir)["web_session"].count()
    monkeypatch.setattr(warehouse, "ROWS_PER_TASK", rows // 40)
    w = Warehouse.from_dir(spark, small_dir)
    parts = re.search(r"hashpartitioning\(session_id#\d+L?, (\d+)\)", plan(w.mart_active_users))
    assert 40 <= int(parts[1]) <= 41
    month = Warehouse(w.raw.month("2025-09"))
    assert month._parts("web_session") == int(parts[1])


def test_rules_look_for_repeats_only_where_there_may_be_some(spark, small_dir):
    rule = lambda **kind: plan(online_orders_without_session(RawExtract(spark, small_dir, **kind), DEFAULT_CONFIG))
    assert "keys=[session_id" in rule() and "keys=[session_id" not in rule(repeats_removed=True)
