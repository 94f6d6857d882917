from __future__ import annotations

import random
import time

import pytest

from retailstar.llm.line_runs import documents_without_repeated_runs, repeated_runs, without_repeated_runs
from tests.llm.rows import ODD, documents, prose


def slow(texts, size, single_lines=False, least_chars=0):
    """Line by line: every window that an earlier place holds, windows that overlap joined to runs."""
    seen, lone, left = {}, set(), {}
    for i, text in sorted(texts):
        lines, found = text.split("\n"), []
        for k in range(len(lines) - size + 1):
            window = tuple(lines[k:k + size])
            if window in seen:
                doc, first = seen[window]
                found.append((max(k, first + size) if doc == i else k, k + size))
            seen.setdefault(window, (i, k))
        for k, line in enumerate(lines):
            if single_lines and (len(lines) == 1 or len(line) >= 300 or len(line.split()) >= 50):
                found += [(k, k + 1)] if line in lone else []
                lone.add(line)
        runs = []
        for a, z in sorted(found):
            if runs and a < runs[-1][1]:
                runs[-1][1] = max(z, runs[-1][1])
            else:
                runs.append([a, z])
        gone = {k for a, z in runs if z - a == len(lines) or sum(len(x.strip(" ")) for x in lines[a:z]) >= least_chars for k in range(a, z)}
        left[i] = ("\n".join(x for k, x in enumerate(lines) if k not in gone), len(gone))
    return left


def made_up_texts(seed, longest=3):
    rng = random.Random(seed)
    texts = [(i, "\n".join(rng.choice("abcdefgh") * rng.randint(1, longest) for _ in range(rng.randint(1, 12)))) for i in range(60)]
    return texts + [(60, texts[3][1]), (61, "a\na\na\na\na")]


@pytest.mark.parametrize("size", [1, 2, 4])
def test_later_copies_go_and_first_ones_stay(spark, size):
    texts = made_up_texts(size)
    found = {r.doc_id: (r.text, r.n_removed) for r in without_repeated_runs(documents(spark, texts), size, least_chars=0).collect()}
    assert found == slow(texts, size)


def test_the_setting_for_whole_corpora_equals_a_plain_scan(spark, tmp_path):
    rng = random.Random(9)
    paragraphs = [prose(n, n).replace("\n", " ") for n in (12, 13, 60, 61)]
    texts = [(i, "\n".join(rng.choice([*paragraphs, "", "}", "short", "x y"]) for _ in range(rng.randint(1, 9)))) for i in range(80)]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: (r.text, r.n_removed) for r in documents_without_repeated_runs(spark, str(tmp_path)).collect()}
    assert found == slow(texts, 2, single_lines=True, least_chars=40)


def test_first_copies_and_trivial_runs_stay(spark):
    block = "\n".join(prose(9, i) for i in range(3))
    code = "if a:\n\n\n  }\n}\n"
    texts = [(1, "\n".join([prose(9, 1)] * 3)), (2, code + prose(9, 5)), (3, code + prose(9, 6)), (4, "\n\n" + block), (5, "\n\n" + block)]
    found = {r.doc_id: (r.n_removed, r.copy_of) for r in without_repeated_runs(documents(spark, texts)).collect()}
    assert found == {1: (1, [1]), 2: (0, []), 3: (0, []), 4: (0, []), 5: (5, [4])}


def test_a_maximal_run_is_one_row(spark):
    block = "\n".join(f"line {i}" for i in range(11))
    runs = repeated_runs(documents(spark, [(1, f"x\n{block}\ny"), (2, f"{block}\nz"), (3, "q")])).collect()
    assert [(r.doc_id, r.first_line, r.end_line, r.copy_of) for r in runs] == [(2, 0, 11, 1)]


def test_long_lines_and_one_line_documents_go_without_a_second_line(spark, tmp_path):
    long, other = (prose(60, i).replace("\n", " ") for i in (1, 2))
    texts = [(1, f"a\n{long}\nshort"), (2, f"b\n{other}"), (3, f"c\n{long}\n{other}\nd"), (4, "short"), (5, "short"), (6, "e\nshort"), (7, long)]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: (r.text, r.n_removed, r.copy_of) for r in documents_without_repeated_runs(spark, str(tmp_path)).collect()}
    changed = {3: ("c\nd", 2, [1, 2]), 5: ("", 1, [4]), 7: ("", 1, [1])}
    assert found == {i: changed.get(i, (t, 0, [])) for i, t in texts}


def test_odd_rows_stay_as_they_are(spark):
    rows = without_repeated_runs(documents(spark, ODD)).collect()
    assert sorted(str((r.doc_id, r.text)) for r in rows) == sorted(str(r) for r in ODD)
    assert without_repeated_runs(documents(spark, ODD).limit(0)).count() == 0
    with pytest.raises(ValueError):
        repeated_runs(documents(spark, ODD), 3)


def test_the_time_of_a_turn_does_not_grow_with_the_turns_before(spark):
    text = "\n".join(f"made-up line {i}" for i in range(5000))  # a copy of this takes 13 turns
    began = time.monotonic()
    found = without_repeated_runs(documents(spark, [(1, text), (2, text)])).select("doc_id", "n_removed").collect()
    assert sorted(map(tuple, found)) == [(1, 0), (2, 5000)]
    assert time.monotonic() - began < 120
