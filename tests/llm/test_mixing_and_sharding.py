from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from retailstar.llm.mixing import mixed, temperature, token_count
from retailstar.llm.sharding import lookup_table, shard_names, with_shard
from tests.llm.rows import ODD, documents


def test_temperature_meets_its_target(spark):
    p = [0.7, 0.2, 0.06, 0.04]
    shares = spark.createDataFrame([(x,) for x in [*p, 0.0]], "p double")
    a = temperature(shares, max_repeats=3.0)
    assert abs((0.7 / 0.04) ** (1 - a) - 3) < 1e-6
    a = temperature(shares, target_entropy=1.2)
    w = [x ** a / sum(y ** a for y in p) for x in p]
    assert abs(-sum(x * math.log(x) for x in w) - 1.2) < 1e-6
    assert temperature(shares, target_entropy=9.0) == 0 and temperature(shares, max_repeats=0.5) == 1
    assert temperature(shares.limit(0), max_repeats=2.0) == 1
    with pytest.raises(ValueError):
        temperature(shares)


def test_small_sources_repeat_and_no_document_is_lost(spark, monkeypatch):
    monkeypatch.setattr("retailstar.llm.mixing.source_plan.__defaults__", (50,))
    big = documents(spark, [(i, "w " * 10) for i in range(2000)], "big")
    small = documents(spark, [(i, "w " * 10) for i in range(5000, 5500)], "small")
    docs = big.unionByName(small).unionByName(documents(spark, ODD, None))
    rows = mixed(docs, token_count(), max_repeats=1.5).select("doc.doc_id", "doc.source", "copy", "position").collect()
    count = Counter(r.source for r in rows)
    sizes = {"big": 2000 * 10, "small": 500 * 10, None: 30_000 + 9}
    assert all(0 <= r.position <= 1 for r in rows) and {r.doc_id for r in rows} == {r.doc_id for r in docs.collect()}
    assert abs(count["small"] / 500 - 1.5) < 0.08 and count["big"] / 2000 < 1.5 and count[None] == len(ODD)
    assert sizes[None] > sizes["big"] and mixed(docs.limit(0), token_count(), max_repeats=2.0).count() == 0


def test_shards_own_equal_parts_and_few_slots_move():
    names = shard_names(10)
    table = lookup_table(names, 1009)
    assert set(Counter(table).values()) <= {100, 101}
    fewer = lookup_table(names[:9], 1009)
    assert sum(a != b for a, b in zip(table, fewer)) < 1009 * 0.3
    with pytest.raises(ValueError):
        lookup_table(["a", "a"], 11)


def test_every_row_gets_a_shard(spark):
    docs = documents(spark, ODD + [(i, "t") for i in range(100, 3000)]).withColumn("shard", F.lit("old"))
    placed = with_shard(docs, shard_names(4), "doc_id")
    assert placed.columns == [*docs.columns, "shard_"] and placed.count() == docs.count()
    assert placed.where("doc_id = 4").select("shard_").distinct().count() == 1
    assert all(550 < r["count"] < 900 for r in placed.groupBy("shard_").count().collect())
