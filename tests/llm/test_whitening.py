from __future__ import annotations

import numpy as np

from retailstar.llm import whitening
from retailstar.llm.whitening import whiten, whitened_embeddings


def test_components_equal_local_ones(spark, monkeypatch):
    monkeypatch.setattr(whitening, "LEAST_BLOCK_ROWS", 16)  # several blocks
    rng = np.random.default_rng(3)
    x = np.floor(rng.normal(size=(230, 6)) @ np.diag([90, 70, 50, 30, 20, 10]) + 1_000_000).astype(int)
    x[100:150] = x[0]  # repeated vectors
    rows = [(i if i % 50 else None, v.tolist()) for i, v in enumerate(x)]
    found = whiten(spark.createDataFrame(rows, "vec_id long, v array<long>").repartition(5), 4)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = {tuple(v): w for v, w in zip(x, (x - x.mean(0)) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4]))}
    out = found.rows.collect()
    assert len(out) == 230 and found.sums == x.sum(0).tolist() and found.identity_error < 1e-9
    signs = np.sign(np.array(out[0].whitened) * expected[tuple(out[0].v)])
    assert all(np.allclose(np.array(r.whitened) * signs, expected[tuple(r.v)], atol=1e-8) for r in out)
    assert np.allclose(found.explained, values[::-1][:4] / values.sum())


def test_odd_tables(spark, tmp_path):
    def run(rows, name):
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int").write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
        return whitened_embeddings(spark, f"{tmp_path}/{name}").collect()

    odd = [(1, None, 0), (2, [1.0, None], 0), (3, [float("nan"), 1.0], 0), (4, [float("inf"), 1.0], 0)]
    assert run(odd, "unusable") == [] and run([], "empty") == []
    assert run(odd + [(5, [1.0, 2.0], 0), (6, [1.0, 2.0], 0)], "equal") == []  # no direction has variance
    line = run(odd + [(5, [1.0, 2.0], 0), (6, [3.0], 0), (6, [3.0], 0)], "line")  # one direction; a short vector ends in zeros
    assert [(r.vec_id, r.component, r.n) for r in sorted(line)] == [(5, 1, 3), (6, 1, 3), (6, 1, 3)]
    assert sorted(r.deviation for r in line) == [2 * 128**2, 2 * 128**2, 8 * 128**2] and abs(line[0].explained - 1) < 1e-9
