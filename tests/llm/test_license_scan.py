from __future__ import annotations

import re

import pytest

from retailstar.llm.license_scan import NOTICES, PHRASES, document_licenses, find_notices
from tests.llm.rows import ODD, documents, prose

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text):
    return re.findall(WORD, "".join(c.lower() if c < "\x80" else c for c in text or ""))


def places(text, phrase):
    w, p = words(text), words(phrase)
    return [i for i in range(len(w) - len(p) + 1) if w[i:i + len(p)] == p]


def test_phrases_equal_a_plain_scan(spark, tmp_path):
    texts = ODD + [(10, "CC BY cc-by, cc (by) " + prose(50, 1) + " ALL rights\nreserved"), (11, "cc"), (12, "by cc"), (13, "cc by" * 3),
                   (14, "cc by " * 4000), (15, "general public licence; General Public License"), (16, "ñcc by all rights éreserved")]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    for i, text in texts:
        found = {label: places(text, phrase) for label, phrase in PHRASES}
        at = sorted(sum(found.values(), []))
        expected.append((i or -1, len(words(text)), len(at), at[0] if at else -1, at[-1] if at else -1, ",".join(k for k in sorted(found) if found[k])))
    rows = document_licenses(spark, str(tmp_path)).collect()
    none = lambda x: -1 if x is None else x
    assert sorted((none(r.doc_id), r.n_words, r.n_base, none(r.first_word), none(r.last_word), r.base_labels) for r in rows) == sorted(expected)
    assert all(0 <= r.score <= 1 and set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""} for r in rows)


def test_changed_notices_are_found(spark):
    mit = next(t for label, t in NOTICES if label == "mit" and len(t) > 99)
    changed = mit.replace("free of charge", "without any charge").replace("person obtaining", "person who is obtaining")
    half = " ".join(mit.split()[:12])
    docs = documents(spark, [(1, prose(40, 1) + " " + mit), (2, prose(7, 2) + " " + changed + " " + prose(9, 3)), (3, half), (4, prose(400, 5)),
                             (5, mit + " " + prose(30, 6) + " " + mit), (6, " ".join(reversed(mit.split())))])
    found = {r.doc_id: [(f.label, f.share == 1) for f in r.found] for r in find_notices(docs).collect()}
    assert found == {1: [("mit", True)], 2: [("mit", False)], 3: [], 4: [], 5: [("mit", True)] * 2, 6: []}


def test_empty_tables_and_unusable_notices(spark):
    docs = documents(spark, ["all rights reserved"])
    assert find_notices(docs.limit(0)).count() == 0
    with pytest.raises(Exception, match="too short or too long"):
        find_notices(docs, (("a", "word"),)).collect()
