"""Conversations as training text with a loss mask, from Spark expressions alone.

A conversation becomes one string. Turns of one role that follow each other share a block;
a mark between them keeps their borders. Text that looks like a control string, of this
template or of another common one, gets a backslash, which reading takes away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, BODY, MORE, CLOSE = "<|im_start|>", "<|im_sep|>", "<|im_more|>", "<|im_end|>"
# After a first bracket, and maybe backslashes: what makes a control string.
_CONTROL = r"\||/?s>|/?INST\]|/?SYS\]|</?SYS>>"


def escape(text: Column) -> Column:
    """Put one more backslash into everything that could be read as a control string."""
    return F.regexp_replace(text, rf"([<\[])(\\*)(?={_CONTROL})", r"$1\\$2")


def unescape(text: Column) -> Column:
    """Exact reverse of ``escape``."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)(?={_CONTROL})", "$1$2")


def format_conversations(turns: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """Format the rows (``conv_id``, ``turn``, ``role``, ``text``) of each conversation.

    Returns ``conv_id``, ``formatted`` (the whole text) and ``pieces``, the same text cut into
    structs of ``text`` and ``loss``; ``loss`` marks what a model learns: the texts of
    ``learn_role``, without marks. Turns are in order of ``turn``, then role, then text; repeated rows
    all stay. NULL roles and texts are empty, a NULL turn comes first, and rows without a
    conversation id form one conversation. Columns other than these four take no part.
    """
    row = F.struct(
        F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    turns = turns.select("conv_id", row.alias("row")).groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("turns"))

    def pieces(turn: Column, i: Column) -> Column:
        goes_on = (i > 0) & (F.get(F.col("turns"), i - 1)["role"] == turn["role"])
        before = F.when(goes_on, F.lit(MORE)).otherwise(
            F.concat(F.when(i > 0, F.lit(CLOSE)).otherwise(F.lit("")), F.lit(OPEN), escape(turn["role"]), F.lit(BODY))
        )
        learn = turn["role"] == learn_role
        return F.array(
            F.struct(before.alias("text"), F.lit(False).alias("loss")),
            F.struct(escape(turn["text"]).alias("text"), learn.alias("loss")),
        )

    end = F.array(F.struct(F.lit(CLOSE).alias("text"), F.lit(False).alias("loss")))
    cut = turns.select("conv_id", F.concat(F.flatten(F.transform("turns", pieces)), end).alias("pieces"))
    return cut.select("conv_id", F.array_join("pieces.text", "").alias("formatted"), "pieces")


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: ``conv_id``, ``turns`` (role and text, one for each original
    turn) and ``loss_text``, everything under the loss mask without escapes."""
    blocks = F.filter(F.split("formatted", r"<\|im_start\|>"), lambda b: b != "")

    def turns(block: Column) -> Column:
        role = F.substring_index(block, BODY, 1)
        body = F.regexp_replace(block, r"(?s)^.*?<\|im_sep\|>|<\|im_end\|>$", "")
        return F.transform(
            F.split(body, r"<\|im_more\|>"),
            lambda text: F.struct(unescape(role).alias("role"), unescape(text).alias("text")),
        )

    learnt = F.filter("pieces", lambda p: p["loss"])
    return formatted.select(
        "conv_id",
        F.flatten(F.transform(blocks, turns)).alias("turns"),
        F.array_join(F.transform(learnt, lambda p: unescape(p["text"])), "").alias("loss_text"),
        F.char_length("formatted").alias("formatted_chars"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back and return counts and digests of what was read."""
    # A conversation can be large: keep what was formatted in one stage with what reads it.
    read = read_conversations(format_conversations(turns))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )
