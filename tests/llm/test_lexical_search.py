from __future__ import annotations

import math
import random
from collections import Counter

from retailstar.llm import lexical_search
from retailstar.llm.lexical_search import Segment, _segments, best_of, build_index, search
from retailstar.llm.phrase_index import words_of
from tests.llm.rows import ODD, documents, prose


def plain_scan(texts, queries, k=10):
    """Every document scored for every query, straight from the definition."""
    bags = [(i, Counter(words_of((t or "").encode()))) for i, t in texts]
    n, total = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    holders = Counter(w for _, b in bags for w in b)
    weight = {w: math.floor(1000 * math.log((2 * n + 2) / (2 * c + 1))) for w, c in holders.items()}
    found = []
    for item, text in queries:
        scores = []
        for i, bag in bags:
            m = 25 + 75 * bag.total() * n // max(total, 1)
            s = sum(weight[w] * (10**9 * bag[w] // (1000 * bag[w] + 8 * m)) for w in words_of((text or "").encode()) if bag[w])
            scores += [(-s, i is None, i or 0)] if s else []
        found += [(item, rank, None if no_id else i, -s) for rank, (s, no_id, i) in enumerate(sorted(scores)[:k], 1)]
    return found


def test_results_equal_a_plain_scan(spark, monkeypatch):
    copies = [(300 + i, prose(30, 3)) for i in range(40)]  # more equal scores than results
    texts = ODD + copies + [(100 + i, prose(20 + i, i)) for i in range(60)] + [(200, "Common common COMMON rare"), (201, "common")]
    queries = [(1, prose(30, 3)), (2, "common rare words"), (3, "no such thing at all"), (4, None), (5, "..."), (6, "x one é x"), (None, "text")]
    docs = documents(spark, texts).repartition(3)
    table = spark.createDataFrame(queries + queries[:1], "item_id long, text string")
    key = lambda r: (r[0] or -1, r[1])
    expected = sorted(plain_scan(texts, queries), key=key)
    index = build_index(docs)
    assert sorted((tuple(r) for r in search(index, table).collect()), key=key) == expected
    monkeypatch.setattr(lexical_search, "PASS_BYTES", 10)  # several passes over the index
    assert sorted((tuple(r) for r in search(index, table).collect()), key=key) == expected


def test_skipping_loses_nothing(monkeypatch):
    import pyarrow as pa
    monkeypatch.setattr(lexical_search, "WINDOW", 7)
    rng = random.Random(1)
    texts = [(i, " ".join(rng.choices("abcdefghijklmnop", range(16, 0, -1), k=rng.randint(1, 9))).encode()) for i in range(300)]
    batch = pa.RecordBatch.from_pydict({"doc_id": [i for i, _ in texts], "text": pa.array([t for _, t in texts], pa.binary())})
    row = next(_segments(iter([batch])))
    columns = {c: row.column(c)[0].values for c in row.schema.names[2:]}
    segment = Segment(columns, 300, row.column("n_words")[0].as_py())
    for _ in range(50):
        terms = [(t, rng.randint(1, 900)) for t in rng.sample(range(16), 5)]
        total = [0] * 300
        for t, w in terms:
            own = slice(segment.starts[t], segment.starts[t + 1])
            for doc, s in zip(segment.docs[own], segment.scores(own, w)):
                total[doc] += int(s)
        floor = rng.choice([1, sorted(total)[-5]])
        expected = sorted((-s, i) for i, s in enumerate(total) if s >= floor)[:10]
        scores, places = best_of(segment, terms, floor, 10)
        assert list(zip((-scores).tolist(), places.tolist())) == expected


def test_ids_of_any_type_and_empty_tables(spark):
    docs = spark.createDataFrame([("b", "one two"), ("a", "one two"), (None, "one two")], "doc_id string, text string")
    queries = spark.createDataFrame([("q", "two")], "item_id string, text string")
    assert [r.doc_id for r in search(build_index(docs), queries).orderBy("rank").collect()] == ["a", "b", None]
    assert search(build_index(docs.limit(0)), queries).count() == 0
    assert search(build_index(docs), queries.limit(0)).count() == 0
