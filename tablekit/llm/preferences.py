"""Preference pairs as one prompt and two masked completions.

A chosen and a rejected conversation usually begin alike. Their longest common
prefix of turns is rendered once as the prompt; what follows becomes the two
completions. Masks name the characters of a completion that the model should
learn from: what the assistant says, with the mark that ends its turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_BEGIN = "<|{role}|>\n"
TURN_END = "<|end|>\n"


def turns_of(messages: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Gather a table of messages into one array of turns per conversation.

    Returns the id and ``turns``, in turn order. Repeated messages count once;
    messages without a conversation are left out; a null role or text is empty.
    """
    message = F.struct(
        F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )
    own = messages.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(F.sort_array(F.collect_set(message)).alias("turns"))
    return own.withColumn("turns", F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))))


def _head(turn: Column) -> Column:
    before, after = TURN_BEGIN.split("{role}")
    return F.concat(F.lit(before), turn["role"], F.lit(after))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, lambda t: F.concat(_head(t), t["text"], F.lit(TURN_END))), "")


def _mask(turns: Column) -> Column:
    """(start, stop) characters of the assistant's turns in their rendered text."""
    def step(state: Column, turn: Column) -> Column:
        start = state["at"] + F.char_length(_head(turn))
        stop = start + F.char_length(turn["text"]) + len(TURN_END)
        own = F.array(F.struct(start.alias("start"), stop.alias("stop")))
        return F.struct(stop.alias("at"), F.when(turn["role"] == "assistant", F.concat(state["spans"], own)).otherwise(state["spans"]).alias("spans"))

    empty = F.array().cast("array<struct<start:int,stop:int>>")
    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step, lambda state: state["spans"])


def format_preferences(pairs: DataFrame, id_col: str = "pair_id", chosen_col: str = "chosen", rejected_col: str = "rejected") -> DataFrame:
    """Render pairs of conversations for preference training.

    ``chosen`` and ``rejected`` are arrays of (role, text). Returns the id,
    ``prompt_turns``, ``prompt``, the two completions and their masks, one row
    per input row. A null conversation counts as empty; a null role or text is
    empty. If one conversation begins with the whole other, that other's
    completion is empty; if both are equal, both are.
    """
    def clean(column: str) -> Column:
        turns = F.coalesce(F.col(column), F.array().cast("array<struct<role:string,text:string>>"))
        return F.transform(turns, lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")))

    rows = pairs.select(F.col(id_col).alias(id_col), clean(chosen_col).alias("a"), clean(rejected_col).alias("b"))
    alike = F.zip_with("a", "b", lambda x, y: F.coalesce(x == y, F.lit(False)))
    parted = F.array_position(alike, False)
    shared = F.when(parted > 0, parted - 1).otherwise(F.size("a")).cast("int")
    rows = rows.withColumn("prompt_turns", shared)
    rest = {c: F.slice(c, F.col("prompt_turns") + 1, F.greatest(F.size(c) - F.col("prompt_turns"), F.lit(0))) for c in ("a", "b")}
    return rows.select(
        id_col, "prompt_turns", _render(F.slice("a", F.lit(1), F.col("prompt_turns"))).alias("prompt"),
        _render(rest["a"]).alias("chosen"), _mask(rest["a"]).alias("chosen_mask"),
        _render(rest["b"]).alias("rejected"), _mask(rest["b"]).alias("rejected_mask"),
    )
