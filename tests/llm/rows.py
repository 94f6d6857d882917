"""Made-up rows for the corpus operators: ordinary ones and the odd ones that real tables hold."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, source string, score double, matches string, slot string"


def prose(n_words: int, seed: int) -> str:
    """Made-up prose with one sentence a line."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("aeiourstlnm", k=rng.randint(2, 8))) for _ in range(n_words)]
    return "\n".join(" ".join(words[i:i + 9]).capitalize() + "." for i in range(0, n_words, 9))


def documents(spark, texts: list, source: str | None = "a"):
    """One document for each text, or for each (doc_id, text); further columns clash with names that operators use."""
    rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame([(i, t, source, 0.5, "m", "s") for i, t in rows], DOCS)


ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (4, "one"), (5, "é ü"), (None, "no id here"), (6, "x " * 30_000), (4, "another text")]
