"""Chat formatting through any template, with the span of every turn found by rendering successive prefixes."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Message = tuple[str, str]  # role, text
Template = Callable[[list[Message]], str]

CONTROL = ("<s>", "</s>", "[INST]", "[/INST]")
LEARNED_ROLE = "assistant"
# A control string, or one that was escaped before: backslashes after its first character.
_CONTROL_TEXT = re.compile("|".join(rf"(?<={re.escape(c[0])})\\*(?={re.escape(c[1:])})" for c in CONTROL))
_PROBE = "\ue000"


def escape(text: str) -> str:
    """``text`` without control strings: each gets one more backslash after its first character."""
    return _CONTROL_TEXT.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _CONTROL_TEXT.sub(lambda m: m[0][1:], text)


@lru_cache(maxsize=16_384)
def _plain_turn(role: str, text: str) -> str:
    """One turn; remembered, since successive prefixes of a conversation hold it again and again."""
    return f"<s>{escape(role.replace('\\', '\\\\').replace('\n', '\\n'))}\n{escape(text)}</s>"


def plain_template(messages: list[Message]) -> str:
    """Turns one after another: start mark, role, line break, text, end mark. Control strings in texts are escaped."""
    return "".join([_plain_turn(role, text) for role, text in messages])


class Turn(NamedTuple):
    """Places in the formatted conversation: the turn from ``start`` to ``end``, its text from ``text_start`` to ``text_end``."""

    start: int
    text_start: int
    text_end: int
    end: int


def locate_turns(template: Template, messages: list[Message]) -> tuple[str, list[Turn], bool]:
    """The formatted conversation, the place of each turn, and whether the template rewrites history.

    The template is only called, never looked into. It renders the first turn,
    the first two, and so on; what each output adds to the one before is the
    new turn. If an output does not begin with the one before, the template
    changes earlier turns when later ones arrive: places would be wrong, so
    none are given. Where the text lies in its turn is seen by rendering the
    turn once more with a single private-use character as its text.
    """
    before, turns = template([]), []
    for i, (role, _) in enumerate(messages):
        after = template(messages[:i + 1])
        probe = template([*messages[:i], (role, _PROBE)])
        if not (after.startswith(before) and probe.startswith(before)):
            return template(messages), [], True
        at = probe.rindex(_PROBE)
        turns.append(Turn(len(before), at, len(after) - (len(probe) - at - 1), len(after)))
        before = after
    return before, turns, False


FORMATTED = ("conv_id {id}, formatted string, rewrites_history boolean, "
             "turns array<struct<start:int,text_start:int,text_end:int,end:int,learned:boolean>>")


def format_conversations(turns: DataFrame, template: Template = plain_template, learned_role: str = LEARNED_ROLE) -> DataFrame:
    """One row for each conversation of ``turns`` (conv_id, turn, role, text): its text and the places of its turns.

    Turns are ordered by number, then by role and text; repeated rows are
    turns like others, and NULL roles and texts are empty. ``learned`` marks
    the turns of ``learned_role``, whose texts carry the training loss. Rows
    with a NULL conv_id form one conversation.
    """
    rows = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))
    place = pa.struct([(c, pa.int32()) for c in Turn._fields] + [("learned", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts, rewrites, places = [], [], []
            for conversation in b.column("turns"):
                messages = [(t["role"], t["text"]) for t in conversation.as_py()]
                text, found, rewritten = locate_turns(template, messages)
                texts.append(text)
                rewrites.append(rewritten)
                places.append([t._asdict() | {"learned": role == learned_role} for t, (role, _) in zip(found, messages)])
            yield pa.RecordBatch.from_arrays([b.column("conv_id"), pa.array(texts, pa.string()), pa.array(rewrites, pa.bool_()),
                                              pa.array(places, pa.list_(place))],
                                             ["conv_id", "formatted", "rewrites_history", "turns"])

    return rows.mapInArrow(run, FORMATTED.format(id=turns.schema["conv_id"].dataType.simpleString()))


def read_back(text: str, turns: list[dict]) -> list[Message]:
    """Roles and texts of a conversation in ``plain_template``'s format, from its text and the places of its turns."""
    def role(turn: dict) -> str:
        head = unescape(text[turn["start"] + len("<s>"):turn["text_start"] - 1])
        return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], head)

    return [(role(t), unescape(text[t["text_start"]:t["text_end"]])) for t in turns]


def formatting_digest(turns: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation: digests of its turns and of the text under the loss mask."""
    formatted = format_conversations(turns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for text, places in zip(b.column("formatted"), b.column("turns")):
                text, places = text.as_py(), places.as_py()
                messages = read_back(text, places)
                learned = "".join(t for (_, t), p in zip(messages, places) if p["learned"])
                digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
                rows.append((len(messages), digest("".join(f"{r}\n{t}\n" for r, t in messages)), len(learned), digest(learned), len(text)))
            names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pa.RecordBatch.from_arrays([b.column("conv_id"), *map(pa.array, zip(*rows))] if rows else
                                             [b.column("conv_id")] + [pa.array([], pa.string() if "sha" in n else pa.int64()) for n in names],
                                             ["conv_id", *names])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                                     "loss_sha256 string, formatted_chars long")
