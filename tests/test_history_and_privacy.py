"""Histories of master tables, erasure of personal data, campaigns and comment words, on made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from retailstar.operators.history import history, merge_delivery
from retailstar.operators.marketing import comment_words
from retailstar.operators.privacy import addresses_used_only_by, erase_personal_data
from retailstar.sources import publish as PB
from retailstar.sources.raw import RAW_SCHEMAS, RawExtract, read_table


def test_versions_follow_each_other_without_gaps_or_repeats(spark, tmp_path, monkeypatch):
    root, day = str(tmp_path), lambda m: dt.date(2024, m, 1)
    table = lambda rows: spark.createDataFrame(rows, "id long, price int, note string")
    deliveries = {1: [(1, 10, None), (2, 20, "a"), (3, 30, None)], 2: [(1, 10, None), (2, 21, "a"), (4, 40, None)], 3: [(1, 10, "b"), (2, 21, "a"), (3, 30, None)]}
    merge = lambda m: merge_delivery(spark, root, table(deliveries[m]), "id", day(m))
    read = lambda: sorted((r.id, r.valid_from.month, r.valid_to and r.valid_to.isoformat(), r.price) for r in history(spark, root).collect())
    merge(1)
    with monkeypatch.context() as m, pytest.raises(OSError):
        m.setattr(PB, "publish", lambda *_: (_ for _ in ()).throw(OSError("made-up stop")))
        merge(2)
    assert read() == [(1, 1, None, 10), (2, 1, None, 20), (3, 1, None, 30)]
    for m in (2, 2, 1, 3, 3):
        merge(m)
    assert read() == [(1, 1, "2024-02-29", 10), (1, 3, None, 10), (2, 1, "2024-01-31", 20), (2, 2, None, 21), (3, 1, "2024-01-31", 30), (3, 3, None, 30),
                      (4, 2, "2024-02-29", 40)]


def test_an_address_of_several_customers_or_a_store_stays(spark):
    orders = spark.createDataFrame([(1, 10, 11), (1, None, 12), (2, 12, 13), (3, 13, 5), (1, 5, 14), (1, 14, 14)],
                                   "customer_id long, billing_address_id long, shipping_address_id long")
    gone = spark.createDataFrame([(1,), (3,)], "customer_id long")
    stores = spark.createDataFrame([(5,)], "address_id long")
    assert sorted(r[0] for r in addresses_used_only_by(gone, orders, stores).collect()) == [10, 11, 14]


def test_copies_keep_everything_else_and_a_second_run_erases_nothing(spark, small_dir, tmp_path):
    raw = RawExtract(spark, small_dir)
    first = erase_personal_data(spark, raw, F.col("status") == "I", str(tmp_path / "a"))
    assert first.agg(F.min("values_erased")).first()[0] > 0
    copies = f"{tmp_path}/a/{PB.current_version(spark, str(tmp_path / 'a'))}"
    for table, kept in (("customer_account", ["customer_id", "status", "created_at"]), ("nps_response", ["nps_id", "customer_id", "score"]),
                        ("address", ["address_id", "city", "province_id"])):
        before, after = raw[table], read_table(spark, copies, table)
        assert after.schema == before.schema and before.select(kept).exceptAll(after.select(kept)).isEmpty() and before.count() == after.count()
    people = read_table(spark, copies, "customer_account")
    assert people.where("status = 'I'").select("email", "phone", "first_name", "last_name").distinct().collect() == [(None, None, "ERASED", "ERASED")]
    assert people.where("status <> 'I'").exceptAll(raw["customer_account"]).isEmpty()
    again = RawExtract(spark, small_dir)
    again._cache = {t: read_table(spark, copies, t) for t in ("customer_account", "nps_response", "address")}
    assert erase_personal_data(spark, again, F.col("status") == "I", str(tmp_path / "b")).agg(F.sum("values_erased")).first()[0] == 0


def test_words_are_letters_of_any_alphabet_in_lower_case(spark):
    rows = [(1, 5, 1, 2, "Mal, MAL: envío\ntardío 24hs 👍", None), (2, 5, 1, 9, "envío Привет x2y", None), (3, 5, 1, 0, "...", None), (4, 5, 1, 0, None, None)]
    found = {r.word: tuple(r)[1:] for r in comment_words(spark.createDataFrame(rows + rows[:1], RAW_SCHEMAS["nps_response"])).collect()}
    assert found == {"mal": (1, 1, 0, 1.5), "envío": (2, 1, 1, 0.75), "tardío": (1, 1, 0, 1.5), "hs": (1, 1, 0, 1.5), "привет": (1, 0, 1, 0.0),
                     "x": (1, 0, 1, 0.0), "y": (1, 0, 1, 0.0)}
