"""Conversations as training text with a loss mask, in DataFrame functions only.

A template declares, per role, the strings that open and close a turn and whether
the model is trained on the turn's text. A small state machine over the roles checks
the order of turns. Control strings that occur inside a text are broken up with a
backslash, and a broken one gets another, so that the text can be read back exactly.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastre.llm.chunks import stage


class Turn(NamedTuple):
    open: str
    close: str
    loss: bool = False


TEMPLATE = {
    "system": Turn("<s>[SYS] ", " [/SYS]"),
    "user": Turn("[INST] ", " [/INST]"),
    "assistant": Turn("[ANSWER] ", "</s>", loss=True),
}
#: For roles that the template doesn't name; the role itself is written out.
OTHER = Turn("[ROLE] ", " [/ROLE]")
OTHER_TEXT = "[TEXT] "
#: state -> role -> next state; a missing entry is a turn out of order.
TURN_ORDER = {
    "start": {"system": "briefed", "user": "asked"},
    "briefed": {"user": "asked"},
    "asked": {"assistant": "answered"},
    "answered": {"user": "asked"},
}


def _controls(template: dict[str, Turn]) -> list[str]:
    marks = [OTHER.open, OTHER.close, OTHER_TEXT, "<s>", "</s>"]
    return sorted({m.strip() for m in marks} | {m.strip() for t in template.values() for m in (t.open, t.close)})


def _broken(template: dict[str, Turn]) -> str:
    """Pattern of a control string with any number of backslashes after its first character."""
    rests = "|".join(re.escape(c[1:]) for c in _controls(template))
    firsts = "".join(sorted({re.escape(c[0]) for c in _controls(template)}))
    return rf"([{firsts}])(\\*)({rests})"


def escape(text: Column, template: dict[str, Turn] = TEMPLATE) -> Column:
    return F.regexp_replace(text, _broken(template), r"$1\\$2$3")


def unescape(text: Column, template: dict[str, Turn] = TEMPLATE) -> Column:
    return F.regexp_replace(text, _broken(template).replace(r"(\\*)", r"\\(\\*)"), "$1$2$3")


def _pick(role: Column, template: dict[str, Turn], value, other) -> Column:
    out = F.lit(other) if not isinstance(other, Column) else other
    for name, turn in template.items():
        out = F.when(role == name, F.lit(value(turn))).otherwise(out)
    return out


def format_conversations(turns: DataFrame, template: dict[str, Turn] = TEMPLATE) -> DataFrame:
    """One row per conversation: `conv_id`, `formatted`, `segments`, `in_order`.

    `turns` has `conv_id`, `turn`, `role` and `text`. Rows are ordered by turn, then
    role and text; a missing turn number comes first. `segments` are pieces of the
    text in order, each with `start` and `length` in characters and a `loss` flag.
    `in_order` tells whether the roles follow TURN_ORDER; other conversations are
    formatted all the same. A null text or role counts as empty, repeated rows are
    repeated turns, a null `conv_id` is one conversation, and other columns are ignored.
    """
    role = F.coalesce("role", F.lit(""))
    text = escape(F.coalesce("text", F.lit("")), template)
    opening = _pick(role, template, lambda t: t.open, F.concat(F.lit(OTHER.open), escape(role), F.lit(OTHER_TEXT)))
    steps = [(f"{s}>{r}", to) for s, by_role in TURN_ORDER.items() for r, to in by_role.items()]
    moves = F.create_map(*[F.lit(x) for step in steps for x in step])
    rows = turns.select(
        "conv_id",
        F.struct(
            F.col("turn"),
            role.alias("role"),
            opening.alias("open"),
            text.alias("text"),
            _pick(role, template, lambda t: t.close, OTHER.close).alias("close"),
            _pick(role, template, lambda t: t.loss, False).alias("loss"),
        ).alias("t"),
    )
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    pieces = F.flatten(
        F.transform(
            "turns",
            lambda t: F.array(
                F.struct(t["open"].alias("text"), F.lit(False).alias("loss")),
                F.struct(t["text"].alias("text"), t["loss"].alias("loss")),
                F.struct(t["close"].alias("text"), F.lit(False).alias("loss")),
            ),
        )
    )
    ends = F.aggregate(
        F.transform("pieces", lambda p: F.length(p["text"])),
        F.array(F.lit(0)),
        lambda done, n: F.concat(done, F.array(F.element_at(done, -1) + n)),
    )
    state = F.aggregate(
        "turns",
        F.lit("start"),
        lambda at, t: F.coalesce(F.try_element_at(moves, F.concat(at, F.lit(">"), t["role"])), F.lit("wrong")),
    )
    return (
        grouped.withColumn("pieces", pieces)
        .withColumn("ends", ends)
        .select(
            "conv_id",
            F.array_join(F.transform("pieces", lambda p: p["text"]), "").alias("formatted"),
            # Zipped, so that the ends are computed once and not for every piece.
            F.zip_with(
                "pieces",
                F.slice("ends", 1, F.size("pieces")),
                lambda p, start: F.struct(
                    start.alias("start"), F.length(p["text"]).alias("length"), p["loss"].alias("loss")
                ),
            ).alias("segments"),
            (state != "wrong").alias("in_order"),
        )
    )


def read_turns(formatted: Column, template: dict[str, Turn] = TEMPLATE) -> Column:
    """The turns of a formatted conversation, as an array of `role` and `text`."""
    known = [(re.escape(t.open), re.escape(t.close)) for t in template.values()]
    known.append((re.escape(OTHER.open), re.escape(OTHER.close)))
    turn = "(?s)(" + "|".join(f"{a}.*?{b}" for a, b in known) + ")"

    def parse(part: Column) -> Column:
        body = F.substring_index(part, OTHER_TEXT, 1)
        name = F.substr(body, F.lit(len(OTHER.open) + 1))
        rest = F.substr(part, F.length(body) + len(OTHER_TEXT) + 1)
        out = F.struct(
            unescape(name, template).alias("role"),
            unescape(F.substr(rest, F.lit(1), F.length(rest) - len(OTHER.close)), template).alias("text"),
        )
        for role, t in template.items():
            inner = F.substr(part, F.lit(len(t.open) + 1), F.length(part) - len(t.open) - len(t.close))
            named = F.struct(F.lit(role).alias("role"), unescape(inner, template).alias("text"))
            out = F.when(part.startswith(t.open), named).otherwise(out)
        return out

    return F.transform(F.regexp_extract_all(formatted, F.lit(turn), F.lit(1)), parse)


def loss_text(template: dict[str, Turn] = TEMPLATE) -> Column:
    """All text under the loss mask, cut from `formatted` and unescaped."""
    masked = F.filter("segments", lambda s: s["loss"])
    cut = F.transform(
        masked, lambda s: unescape(F.substr(F.col("formatted"), s["start"] + 1, s["length"]), template)
    )
    return F.array_join(cut, "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of what a reader gets back from each formatted conversation, once written."""
    back = stage(format_conversations(turns), "conversations").select(
        "conv_id",
        "in_order",
        F.length("formatted").cast("long").alias("formatted_chars"),
        read_turns(F.col("formatted")).alias("turns"),
        loss_text().alias("loss"),
    )
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
        "in_order",
    )
