from __future__ import annotations

import random

import numpy as np

from retailstar.llm import phrase_index
from retailstar.llm.phrase_index import contamination, drop_contaminated, occurrences, words_of
from tests.llm.rows import ODD, documents, prose


def slow_hits(text, items):
    words, hit, found = words_of((text or "").encode()), set(), set()
    for item, phrase in items:
        phrase = words_of((phrase or "").encode())
        size = min(13, len(phrase))
        windows = {tuple(phrase[i:i + size]) for i in range(len(phrase) - size + 1)} if phrase else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(item)
    return len(words), len(hit), sorted(found)


def test_hits_equal_a_plain_scan(spark, monkeypatch):
    items = [(1, prose(40, 1)), (2, prose(13, 2)), (3, "Short phrase"), (4, None), (5, "..."), (6, prose(40, 1)[:150])]
    texts = [(100 + i, f"{prose(60, 50 + i)} {p} {prose(30, 90 + i)}") for i, (_, p) in enumerate(items)]
    texts += ODD + [(200, items[0][1][20:]), (201, "short, PHRASE short phrase!"), (202, items[1][1] * 3)]
    docs, bench = documents(spark, texts), spark.createDataFrame(items, "item_id long, text string")
    expected = sorted((i or -1, *slow_hits(t, items)) for i, t in texts)
    read_off = lambda: sorted((r.doc_id or -1, r.n_words, r.n_hit, sorted(r.item_ids)) for r in contamination(docs, bench).collect())
    assert read_off() == expected
    monkeypatch.setattr(phrase_index, "PASS_BYTES", 100)  # several passes over the index
    monkeypatch.setattr(phrase_index, "SEGMENT_BYTES", 500)
    assert read_off() == expected
    assert contamination(docs.limit(0), bench).count() == 0
    assert not any(r.contaminated for r in contamination(docs, bench.limit(0)).collect())


def test_proximity_matches_allow_words_to_shift():
    rng = random.Random(2)
    text = [rng.choice("abc") for _ in range(300)]
    lists = [np.array([i for i, w in enumerate(text) if w == x]) for x in "abca"]
    for slop in (0, 1, 2):
        expected = [s for s in range(-slop, 300) if all(any(abs(p - s - i) <= slop for p in x) for i, x in enumerate(lists))]
        assert occurrences(lists, slop).tolist() == expected


def test_only_contaminated_documents_go(spark, tmp_path):
    spark.createDataFrame([(1, prose(40, 1))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents(spark, [(1, prose(300, 7)), (2, prose(100, 8) + " " + prose(40, 1)), (3, prose(3000, 9) + " " + prose(40, 1)), (4, None)])
    kept = drop_contaminated(spark, docs, str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4] and kept.columns == docs.columns


def test_a_stored_index_gives_the_same_matches(spark, tmp_path):
    docs = documents(spark, [(1, prose(50, 1)), (2, None), (3, prose(30, 3))]).selectExpr("doc_id AS row_key", "text")
    bench = spark.createDataFrame([(1, prose(50, 1)[40:])], "item_id long, text string")
    phrase_index.build_index(docs).write.parquet(f"{tmp_path}/index")
    stored = phrase_index.search(spark.read.parquet(f"{tmp_path}/index"), bench).collect()
    assert sorted(stored) == sorted(phrase_index.search(docs, bench, indexed=False).collect()) and max(len(r.matches) for r in stored) == 1
