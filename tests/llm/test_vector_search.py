from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from retailstar.llm import vector_search
from retailstar.llm.vector_search import integer_vectors, top_k


def test_results_equal_a_full_scan(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CELL_BLOCK", 100)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 10)
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(400, 8)).round(1)
    vectors[50:170] = vectors[0]  # many copies, among them queries
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1010, [1.0, None] * 4), (1020, [float("nan")] * 8), (1030, [float("inf")] * 8), (1040, [0.5, 0.5])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = {tuple(r) for r in top_k(integer_vectors(table), F.col("vec_id") % 10 == 0).collect()}
    ids = np.array([*range(400), 1040])
    whole = np.floor(1024 * np.vstack([vectors, [0.5, 0.5, 0, 0, 0, 0, 0, 0]]).astype(np.float32).astype(float)).astype(int)
    expected = set()
    for q in np.flatnonzero(ids % 10 == 0):
        scores = sorted((-int(s), int(i)) for s, i in zip(whole @ whole[q], ids) if i != ids[q])[:10]
        expected |= {(int(ids[q]), n, i, -s) for n, (s, i) in enumerate(scores, 1)}
    assert found == expected


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [2.0])], "vec_id long, embedding array<float>")
    every = F.col("vec_id") == 0
    assert sorted(r.vec_id for r in top_k(integer_vectors(table), every).collect()) == [1, 2]
    assert top_k(integer_vectors(table.limit(0)), every).count() == 0
