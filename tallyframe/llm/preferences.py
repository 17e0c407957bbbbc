"""Preference pairs for training: one prompt and two completions with loss masks.

The turns with which the chosen and the rejected conversation both begin are
rendered once, as the prompt. What follows is rendered for each side, with the
character spans that the model is to learn from: the assistant's replies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END_OF_TURN = "<|end|>\n"


def conversation_turns(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """``(id_col, turns)``: each conversation as one array of ``(role, text)`` in turn order.

    Null roles count as ``user`` and null texts as empty. Turns of equal number
    are ordered by role and text. A conversation is one training example, so
    its turns have to fit in one row.
    """
    turn = F.struct(
        "turn", F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    ordered = F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return turns.groupBy(id_col).agg(ordered.alias("turns"))


def _rendered(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"), turn["text"], F.lit(END_OF_TURN))


def _text(turns: Column) -> Column:
    return F.array_join(F.transform(turns, _rendered), "")


def _learned(turns: Column) -> Column:
    """Spans of the assistant's replies in the rendered ``turns``, each with its end mark."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, end: int>>").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        end = state["at"] + F.length(_rendered(turn))
        begin = end - F.length(turn["text"]) - len(END_OF_TURN)
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        spans = F.when(turn["role"] == "assistant", F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    return F.aggregate(turns, start, add, lambda state: state["spans"])


def format_preferences(pairs: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Render ``pairs(id_col, chosen, rejected)``, both arrays of ``(role, text)``.

    Returns ``id_col``, ``prompt``, and for either side its ``completion`` and
    ``mask`` (``start``, ``end`` in characters of the completion, end
    exclusive), named ``chosen_completion`` and so on. Equal conversations have
    empty completions; null ones count as having no turns. Other columns are
    ignored.
    """
    turns = "array<struct<role: string, text: string>>"
    sides = pairs.select(id_col, *(F.coalesce(F.col(s), F.array()).cast(turns).alias(s) for s in ("chosen", "rejected")))
    shorter = F.least(F.size("chosen"), F.size("rejected"))
    places = F.when(shorter > 0, F.sequence(F.lit(0), shorter - 1)).otherwise(F.array().cast("array<int>"))
    differing = F.filter(places, lambda i: ~F.get("chosen", i).eqNullSafe(F.get("rejected", i)))
    split = sides.withColumn("_common", F.coalesce(F.array_min(differing), shorter))
    rest = lambda side: F.slice(side, F.col("_common") + 1, F.greatest(F.size(side), F.lit(1)))
    return split.select(
        id_col,
        _text(F.slice("chosen", F.lit(1), F.col("_common"))).alias("prompt"),
        *(
            column
            for side in ("chosen", "rejected")
            for column in (_text(rest(side)).alias(f"{side}_completion"), _learned(rest(side)).alias(f"{side}_mask"))
        ),
    )
