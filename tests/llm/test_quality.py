from __future__ import annotations

import random

import numpy as np

from retailstar.llm.quality import QuadraticDiscriminant, document_quality, drop_low_quality
from tests.llm.rows import ODD, documents, prose


def junk(seed: int) -> str:
    """Made-up low-quality text: symbols after every word."""
    rng = random.Random(seed)
    return " ".join(w + rng.choice(["###", "$$$", "%%%"]) for w in prose(rng.randint(20, 200), seed).split())


def test_score_is_the_ratio_of_two_normal_densities():
    rng = np.random.default_rng(1)
    means, roots = rng.normal(size=(2, 3)), rng.normal(size=(2, 3, 3))
    covariances = roots @ roots.transpose(0, 2, 1) + np.eye(3)
    x = rng.normal(size=(20, 3))
    density = lambda k: np.exp(-0.5 * np.einsum("ij,jk,ik->i", x - means[k], np.linalg.inv(covariances[k]), x - means[k])) / \
        np.sqrt(np.linalg.det(covariances[k]))
    expected = 0.7 * density(1) / (0.7 * density(1) + 0.3 * density(0))
    assert np.allclose(QuadraticDiscriminant(means, covariances, np.log(0.7 / 0.3)).score(x), expected)


def test_held_out_documents_are_told_apart(spark, tmp_path):
    texts = [(i, junk(i) if i % 4 == 0 else prose(20 + i, i)) for i in range(10, 400)]
    docs = documents(spark, texts + ODD)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i % 4 > 0)) for i, _ in texts] + [(None, 1), (10, None), (11, 1), (999, 0)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    found = document_quality(spark, str(tmp_path)).collect()
    assert len(found) == docs.count() and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5) for r in found)
    tested = [r.predicted == int(r.doc_id % 4 > 0) for r in found if r.held_out and r.doc_id >= 10]
    assert len(tested) > 80 and np.mean(tested) > 0.97
    kept = drop_low_quality(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert np.mean([r.doc_id % 4 > 0 for r in kept.where("doc_id >= 10").collect()]) > 0.97


def test_without_labels_every_score_is_one_half(spark, tmp_path):
    documents(spark, ["a text", None]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert [r.score for r in document_quality(spark, str(tmp_path)).collect()] == [0.5, 0.5]
