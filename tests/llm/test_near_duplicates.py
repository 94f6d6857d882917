from __future__ import annotations

import random

import numpy as np
import xxhash

from retailstar.llm.components import connected_components
from retailstar.llm.simhash import fingerprint, near_duplicates, near_links, one_of_each_group
from tests.llm.rows import ODD, documents, prose


def slow_fingerprint(text: str) -> int:
    words = "".join(c.lower() if c.isascii() else c for c in text).split()
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_follows_its_definition():
    for text in ["", "One", "one TWO", "a b c", "a b c a b c d", prose(300, 1)]:
        assert fingerprint(text.encode()) == slow_fingerprint(text)
    assert fingerprint(None) == 0


def components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_links_join_what_all_near_pairs_join(spark):
    rng = random.Random(5)
    fps = {rng.getrandbits(64) for _ in range(150)}
    for center in list(fps)[:15]:  # made-up clusters whose members drift apart step by step
        for _ in range(12):
            center ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4)))
            fps.add(center)
    signed = [int(np.uint64(f).astype(np.int64)) for f in fps]
    near = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 3]
    links = near_links(spark.createDataFrame([(f,) for f in signed], "fp long"))
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert {f: found.get(f, f) for f in signed} == components(signed, near)


def test_components_of_chains_and_repeated_links(spark):
    links = [(i + 1, i) for i in range(40)] + [(50, 51), (51, 50), (60, 60), (51, 52)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == {**{i: 0 for i in range(41)}, 50: 50, 51: 50, 52: 50}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_odd_documents_and_one_left_of_each_group(spark):
    docs = documents(spark, ODD + [(7, prose(200, 3)), (8, prose(200, 3)), (9, prose(200, 4))])
    groups = near_duplicates(docs)
    got = sorted((r.doc_id or -1, r.component_id) for r in groups.collect())
    assert len(got) == docs.count()
    assert {(1, 1), (2, 1), (3, 1), (7, 7), (8, 7), (9, 9)} <= set(got)
    left = sorted(r.doc_id or -1 for r in one_of_each_group(docs, groups).collect())
    assert left == [-1, 1, 4, 5, 6, 7, 9]
    assert near_duplicates(docs.limit(0)).count() == 0
