from __future__ import annotations

from hypothesis import given
from hypothesis import strategies as st

from retailstar.llm.chat_format import CONTROL, escape, format_conversations, formatting_digest, locate_turns, plain_template, read_back, unescape

PIECES = st.lists(st.sampled_from([*CONTROL, "<", "[", "\\", "s>", "/s>", "INST]", "x", "\n", "é", ""])).map("".join)


@given(PIECES)
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    assert unescape(escape(text)) == text
    assert not any(c in escape(text) for c in CONTROL)


@given(st.lists(st.tuples(st.one_of(st.sampled_from(["user", "assistant"]), PIECES), PIECES), max_size=5))
def test_turns_can_be_read_back(messages):
    text, turns, rewritten = locate_turns(plain_template, messages)
    assert not rewritten and read_back(text, [t._asdict() for t in turns]) == messages
    assert [t.start for t in turns] == [0, *(t.end for t in turns)][:len(turns)]


def test_a_template_that_rewrites_history_is_noticed():
    last_only = lambda messages: "".join(f"[{t if i == len(messages) - 1 else '...'}]" for i, (_, t) in enumerate(messages))
    assert locate_turns(last_only, [("user", "a"), ("user", "b")]) == ("[...][b]", [], True)


def test_rows_without_role_text_or_id(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", None), (1, None, None, "z"), (None, 0, "user", "q"), (1, 1, "assistant", "b")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in formatting_digest(turns).collect()}
    assert (found[1].n_turns, found[1].loss_chars, found[None].n_turns) == (4, 2, 1)
    text = {r.conv_id: r.formatted for r in format_conversations(turns).collect()}[1]
    assert text == "<s>\nz</s><s>user\n</s><s>assistant\nb</s><s>assistant\nb</s>" and len(text) == found[1].formatted_chars
    assert formatting_digest(turns.limit(0)).count() == 0
