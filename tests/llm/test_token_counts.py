from __future__ import annotations

import os
import random

from tokenizers import Tokenizer

from retailstar.llm.token_counts import VOCABULARY_FILE, token_counts
from tests.llm.rows import ODD, documents, prose


def test_counts_equal_the_tokenizer_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    rng = random.Random(3)
    alphabet = [*"aab'sd ltre\n\t 12!?", "é", "日本", "🙂", "<|endoftext|>", "\x1c", "\x85", "　", "'ll"]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(1, 80))) for _ in range(500)]
    texts += [prose(700, 1), "a" * 3000, " " * 3000, "ab" * 1000 + "<|endoftext|>"]
    rows = [(100 + i, t) for i, t in enumerate(texts)] + ODD
    found = sorted(tuple(-1 if v is None else v for v in r) for r in token_counts(documents(spark, rows), path).collect())
    counts = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch([t or "" for _, t in rows], add_special_tokens=False)]
    assert found == sorted((-1 if i is None else i, len((t or "").encode()), n, n > 512) for (i, t), n in zip(rows, counts))
    assert token_counts(documents(spark, ODD).limit(0), path).count() == 0
