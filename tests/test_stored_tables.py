"""The dashboard over stored marts, the column catalogue and the CSV load."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from retailstar.operators.dashboard import Selection
from retailstar.operators.quality import QualityCheckFailed
from retailstar.plans import jobs
from retailstar.plans.warehouse import WAREHOUSE_TABLES, Warehouse
from retailstar.sources.csv_load import QUARANTINE, load_csv_extract
from retailstar.sources.publish import CSV_WRITE_OPTIONS, current_version, read_published
from retailstar.sources.raw import RAW_TABLES, RawExtract, read_table


def test_stored_marts_answer_like_the_raw_extract(spark, small_dir, tmp_path):
    got = {(r.selection, r.panel, r.item): r.value
           for r in jobs.stored_mart_dashboard(spark, small_dir, str(tmp_path)).collect()}
    cards = jobs.kpi_cards(spark, small_dir, "2024-12", 1, 2, "ex_shipping").first().asDict()
    assert {i: v for (s, p, i), v in got.items() if (s, p) == ("month", "card")} == \
        {c: None if v is None else float(v) for c, v in cards.items()}
    months = jobs.monthly_sales_series(spark, small_dir, None, None, None, "ex_shipping").collect()
    assert {i: v for (s, p, i), v in got.items() if (s, p) == ("all", "sales")} == {r.month: float(r.amount) for r in months}
    # A second dashboard over the same marts needs no raw table.
    again = jobs.stored_mart_dashboard(spark, "/no/such/extract", str(tmp_path), {"one": Selection("2025-01")})
    assert again.where("panel = 'users'").count() == 1


def test_catalog_counts_match_the_tables(spark, small_dir):
    rows = jobs.warehouse_catalog(spark, small_dir).collect()
    tables = Warehouse.from_dir(spark, small_dir)
    assert {r.table_name for r in rows} == set(WAREHOUSE_TABLES)
    for name in ("dim_product", "fact_order", "fact_shipment", "mart_nps_cube"):
        df = tables.table(name)
        exact = df.agg(*[F.count_distinct(c) for c in df.columns], *[F.count_if(F.col(c).isNull()) for c in df.columns]).first()
        mine = sorted((r for r in rows if r.table_name == name), key=lambda r: r.position)
        assert [r.column_name for r in mine] == df.columns
        assert [r.null_count for r in mine] == list(exact[len(df.columns):])
        assert all(abs(r.distinct_values - n) <= 0.05 * n for r, n in zip(mine, exact))
    keys = {(r.table_name, r.column_name): (r.key_role, r.referenced_table) for r in rows}
    assert keys["fact_shipment", "shipped_date_key"] == ("FK", "dim_date")
    assert keys["fact_order", "order_id"] == ("PK", None) and keys["mart_daily_sales", "date_key"] == (None, None)


@pytest.fixture()
def csv_dir(spark, small_dir, tmp_path):
    for t in RAW_TABLES:
        read_table(spark, small_dir, t).write.options(**CSV_WRITE_OPTIONS).csv(str(tmp_path / "files" / t))
    return tmp_path


def test_csv_load_keeps_rows_and_sets_unreadable_ones_aside(spark, small_dir, csv_dir):
    # Made up for the test: a short row, a long row and one whose id is no number.
    bad = ["9001,Short", "9002,Long,X,Y", "nine,Word,Z"]
    (csv_dir / "files" / "province" / "part-bad.csv").write_text("\n".join(["province_id,name,code", *bad]) + "\n")
    root = str(csv_dir / "loaded")
    report = {r.table_name: r for r in load_csv_extract(spark, str(csv_dir / "files"), root).collect()}
    folder = os.path.join(root, current_version(spark, root))
    assert report["province"].rows_quarantined == 3
    assert sorted(r.record for r in spark.read.parquet(f"{folder}/{QUARANTINE}/province").collect()) == sorted(bad)
    loaded = RawExtract(spark, folder)
    # An empty text and a missing one look alike in CSV, and times are written in whole seconds.
    as_written = {"string": lambda c: F.nullif(c, F.lit("")), "timestamp_ntz": lambda c: F.date_format(c, "yyyy-MM-dd HH:mm:ss")}
    for t in RAW_TABLES:
        raw, back = (df.select(*[as_written.get(k, F.col)(c).alias(c) for c, k in df.dtypes])
                     for df in (read_table(spark, small_dir, t), loaded[t]))
        assert raw.exceptAll(back).count() == back.exceptAll(raw).count() == 0, t


def test_strict_audit_stores_report_and_status_before_it_fails(spark, small_dir, tmp_path):
    with pytest.raises(QualityCheckFailed):
        jobs.source_quality_audit(spark, small_dir, str(tmp_path), strict=True)
    stored = read_published(spark, str(tmp_path), ["report", "run_status"])
    failed = stored["report"].where("NOT passed").count()
    assert failed and tuple(stored["run_status"].first()) == ("FAILED", failed)


def test_an_export_that_reads_back_one_repeated_row_for_another_stops(spark, small_dir, tmp_path, monkeypatch):
    read = jobs.read_marts

    def swapped(*args):
        marts = read(*args)
        first = marts["mart_active_users"].orderBy("period").limit(1)
        rest = marts["mart_active_users"].orderBy("period").offset(2)
        return marts | {"mart_active_users": rest.unionByName(first).unionByName(first)}

    monkeypatch.setattr(jobs, "read_marts", swapped)
    with pytest.raises(RuntimeError, match="mart_active_users: CSV read-back differs"):
        jobs.mart_export_roundtrip(spark, small_dir, str(tmp_path))
