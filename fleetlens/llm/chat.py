"""Formatting conversations as training text, with a mask of what to learn.

A conversation reads ``<turn ROLE>text</turn>`` and a line feed for each
speaker in turn; adjacent turns of one role share a block, with ``<turn/>``
between their texts.  Marks that a text itself contains are escaped and come
back when it is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "</turn>"
NEXT = "<turn/>"


def escape(text: Column) -> Column:
    """``text`` without any of the template's marks."""
    text = F.regexp_replace(text, r"&((?:amp;)*lt;/?turn)", r"&amp;$1")
    return F.regexp_replace(text, r"<(/?turn)", r"&lt;$1")


def unescape(text: Column) -> Column:
    """What ``escape`` was given."""
    text = F.regexp_replace(text, r"&lt;(/?turn)", r"<$1")
    return F.regexp_replace(text, r"&amp;((?:amp;)*lt;/?turn)", r"&$1")


def _escape_role(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("&"), F.lit("&amp;")), F.lit(">"), F.lit("&gt;"))


def _read_role(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("&gt;"), F.lit(">")), F.lit("&amp;"), F.lit("&"))


def format_conversations(turns: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One formatted text for each conversation of ``turns(conv_id, turn, role, text)``.

    Returns ``conv_id``, ``formatted`` and ``learn``, the character spans
    (start, length) of the texts that ``learn_role`` says.  Turns stand in
    order of ``turn``, then role and text, nulls first; repeated rows are
    turns of their own.  A null role or text is empty, and turns without a
    conversation id form one conversation of that id.  Other columns are
    ignored.
    """
    empty = F.lit("")
    turn = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def piece(t: Column, i: Column) -> Column:
        # The turn before and after, or nothing at either end.
        before, after = (F.try_element_at("turns", place) for place in (F.when(i > 0, i), i + 2))
        opening = F.concat(F.lit("<turn "), _escape_role(t.role), F.lit(">"))
        return F.struct(
            F.when(before.role.eqNullSafe(t.role), F.lit(NEXT)).otherwise(opening).alias("opening"),
            escape(t.text).alias("text"),
            F.when(after.role.eqNullSafe(t.role), empty).otherwise(F.lit(END + "\n")).alias("closing"),
            (t.role == learn_role).alias("learn"),
        )

    pieces = grouped.select("conv_id", F.transform("turns", piece).alias("pieces"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def add(state: Column, p: Column) -> Column:
        begin = state.at + F.length(p.opening)
        span = F.array(F.struct(begin.alias("start"), F.length(p.text).alias("length")))
        return F.struct(
            (begin + F.length(p.text) + F.length(p.closing)).alias("at"),
            F.when(p.learn, F.concat(state.spans, span)).otherwise(state.spans).alias("spans"),
        )

    return pieces.select(
        "conv_id",
        F.array_join(F.transform("pieces", lambda p: F.concat(p.opening, p.text, p.closing)), "").alias("formatted"),
        F.aggregate("pieces", start, add).spans.alias("learn"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns, as (role, text), that a formatted conversation was made of."""
    blocks = F.filter(F.split(formatted, END + "\n", -1), lambda b: b != "")

    def turns(block: Column) -> Column:
        mark = F.instr(block, ">")
        role = _read_role(F.substring(block, F.lit(7), mark - 7))
        texts = F.split(F.substring(block, mark + 1, F.length(block)), NEXT, -1)
        return F.transform(texts, lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def read_learned(formatted: Column, learn: Column) -> Column:
    """All text under the mask, as it was said."""
    return F.array_join(F.transform(learn, lambda s: unescape(F.substring(formatted, s.start + 1, s.length))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` and sum up what is read back from the result."""
    read = format_conversations(turns).select(
        "conv_id",
        "formatted",
        read_turns(F.col("formatted")).alias("turns"),
        read_learned(F.col("formatted"), F.col("learn")).alias("learned"),
    )
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
