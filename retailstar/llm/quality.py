"""Text quality by regularised quadratic discriminant analysis of document statistics."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from retailstar.llm.common import if_small, read, settled

_KINDS = np.full(256, 5, np.uint8)  # 5: other symbols
_KINDS[[*range(97, 123), *range(128, 256)]] = 0  # lower-case ASCII letters and bytes of non-ASCII characters
_KINDS[65:91], _KINDS[48:58] = 1, 2
_KINDS[[9, 10, 11, 12, 13, 32]] = 3
_KINDS[list(b".,;:'\"()-")] = 4
STATISTICS = ("words", "word length", "capitals", "digits", "usual punctuation", "other symbols", "different words",
              "different lines", "line length", "symbol variety")


def statistics(text: bytes | None) -> list[float]:
    """Transformed statistics of a whole UTF-8 text, in the order of STATISTICS.

    Counts enter as logarithms and shares as log-odds, which brings their
    distributions near the normal one that the discriminant assumes. Shares
    are drawn towards a usual value, so that a few characters of a short text
    weigh little. NULL counts as an empty text.
    """
    text = text or b""
    words, lines = text.lower().split(), text.splitlines()
    kinds = np.bincount(_KINDS[np.frombuffer(text, np.uint8)], minlength=6)
    n, seen = len(words), len(text) - kinds[3]
    odds = lambda part, whole, usual, weight=40: float(np.log((part + weight * usual) / (whole - part + weight * (1 - usual))))
    # The share of different words falls with length by itself; the root makes long and short texts comparable.
    return [float(np.log1p(n)), float(np.log((seen + 1) / (n + 1))), odds(kinds[1], seen, 0.03),
            odds(kinds[2], seen, 0.002), odds(kinds[4], seen, 0.03), odds(kinds[5], seen, 0.001), float(np.log((len(set(words)) + 1) / (n + 1) ** 0.8)),
            odds(len(set(lines)), len(lines), 0.98, 5), float(np.log((len(text) + 1) / (len(lines) + 1))),
            float(np.log1p(len(set(text.translate(None, _PLAIN)))))]


_PLAIN = bytes(b for b in range(256) if _KINDS[b] < 5)


def document_statistics(text: str) -> Column:
    """``statistics`` of a text column."""
    @pandas_udf("array<double>")
    def run(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield part.map(statistics)

    return run(F.col(text).cast("binary"))


@dataclass
class QuadraticDiscriminant:
    """Two normal densities with covariances shrunk towards a common one and towards a multiple of the identity."""

    means: np.ndarray
    covariances: np.ndarray
    log_prior_odds: float

    @cached_property
    def factors(self) -> list[np.ndarray]:
        """Cholesky factors of both covariances, computed once."""
        return [np.linalg.cholesky(c) for c in self.covariances]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row, from the difference of the log densities."""
        logs = []
        for mean, factor in zip(self.means, self.factors):
            distance = np.square(np.linalg.solve(factor, (x - mean).T)).sum(axis=0)
            logs.append(-0.5 * distance - np.log(np.diag(factor)).sum())
        return 1 / (1 + np.exp(-np.clip(logs[1] - logs[0] + self.log_prior_odds, -500, 500)))


def fit(labelled: DataFrame, to_pooled: float = 0.1, to_identity: float = 0.001) -> QuadraticDiscriminant | float:
    """The discriminant of ``labelled`` (x array<double>, label 0 or 1), from sums that Spark adds up.

    ``to_pooled`` of each class covariance is replaced by the covariance of
    both classes, then ``to_identity`` by the mean variance. With fewer than
    two rows of a class there is nothing to fit: the result is the share of
    class 1 (0.5 without rows), to be used as everyone's score.
    """
    d = len(STATISTICS)
    pairs = [(i, j) for i in range(d) for j in range(i + 1)]
    at = lambda i: F.element_at("x", i + 1)
    sums = labelled.groupBy("label").agg(F.count("*").alias("n"), F.array(*(F.sum(at(i)) for i in range(d))).alias("s"),
                                         F.array(*(F.sum(at(i) * at(j)) for i, j in pairs)).alias("ss"))
    rows = {r["label"]: r for r in sums.where("label in (0, 1)").collect()}
    n = np.array([rows[k]["n"] if k in rows else 0 for k in (0, 1)], float)
    if n.min() < 2:
        return float(n[1] / n.sum()) if n.sum() else 0.5
    means = np.array([rows[k]["s"] for k in (0, 1)]) / n[:, None]
    second = np.zeros((2, d, d))
    for k in (0, 1):
        for (i, j), v in zip(pairs, rows[k]["ss"]):
            second[k, i, j] = second[k, j, i] = v / n[k]
    own = second - means[:, :, None] * means[:, None, :]
    shrunk = (1 - to_pooled) * own + to_pooled * np.average(own, axis=0, weights=n)
    scale = np.trace(shrunk, axis1=1, axis2=2)[:, None, None] / d + 1e-9
    return QuadraticDiscriminant(means, (1 - to_identity) * shrunk + to_identity * scale * np.eye(d), float(np.log(n[1] / n[0])))


def scored(model: QuadraticDiscriminant | float, x: str) -> Column:
    """Score, 0 to 1, of a column of statistics."""
    if isinstance(model, float):
        return F.lit(model)

    @pandas_udf("double")
    def run(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series(model.score(np.stack(part.to_numpy())) if len(part) else [], dtype=float)

    return run(x)


def text_score(model: QuadraticDiscriminant | float, text: str) -> Column:
    """Score, 0 to 1, of a text column, measured and scored in one step."""
    if isinstance(model, float):
        return F.lit(model)

    @pandas_udf("double")
    def run(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series(model.score(np.array([statistics(t) for t in part])) if len(part) else [], dtype=float)

    return run(F.col(text).cast("binary"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of training: a third of all, chosen by a checksum of the id; never one without id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def trained_on(measured: DataFrame, labels: DataFrame) -> QuadraticDiscriminant | float:
    """The discriminant fitted to ``measured`` (doc_id, x) with ``labels`` (doc_id, quality), without held-out documents.

    Rows with a NULL id or label are not used; a document labelled both ways counts for both classes.
    """
    marks = labels.select("doc_id", F.col("quality").alias("label")).dropna().distinct()
    return fit(measured.where(~held_out()).join(marks, "doc_id").select("x", "label"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled documents outside the held-out third."""
    docs = read(spark, source_dir, "documents")
    measured = settled(docs.select("doc_id", document_statistics("text").alias("x")))
    found = measured.select("doc_id", held_out().alias("held_out"),
                            scored(trained_on(measured, read(spark, source_dir, "labels")), "x").alias("score"))
    return found.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """``docs`` without the documents that the classifier holds likelier to be of low quality."""
    marks = read(spark, source_dir, "labels")
    labelled = docs.select("doc_id", "text").join(if_small(marks.select("doc_id").distinct()), "doc_id", "left_semi")
    model = trained_on(labelled.select("doc_id", document_statistics("text").alias("x")), marks)
    return docs.where(text_score(model, "text") >= 0.5)
