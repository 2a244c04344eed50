"""Format pairs of a chosen and a rejected conversation for preference training.

The turns that both conversations start with are rendered once, as the prompt.
What follows is rendered as two completions, each with the spans that count for
the loss: the words of the assistant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _conversations(turns: DataFrame, name: str) -> DataFrame:
    """All turns of a conversation in order; of turns with one number the first by role and text stays."""
    one = turns.groupBy("pair_id", "turn").agg(
        F.min(F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))).alias("said")
    )
    ordered = F.array_sort(F.collect_list(F.struct("turn", "said")))
    return one.groupBy("pair_id").agg(F.transform(ordered, lambda t: t["said"]).alias(name))


def _render(turns: Column) -> Column:
    return F.array_join(F.transform(turns, _render_turn), "")


def _render_turn(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"), turn["text"], F.lit("\n"))


def _loss_spans(turns: Column) -> Column:
    """``[start, end)`` in code points of each assistant text, with its line end."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, end: int>>").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        end = state["at"] + F.length(_render_turn(turn))
        begin = end - F.length(turn["text"]) - 1
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct(
            end.alias("at"),
            F.when(turn["role"] == "assistant", F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"),
        )

    return F.aggregate(turns, start, add, lambda state: state["spans"])


def preference_pairs(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """One row per ``pair_id`` that both tables of ``(pair_id, turn, role, text)`` hold.

    Returns ``prompt, chosen, rejected, chosen_loss, rejected_loss`` and
    ``shared_turns``; prompt and completion together are the whole conversation.
    The prompt is the longest common prefix of turns, so that equal conversations
    have empty completions.  Repeated
    turns count once, null roles and texts are empty, a null turn number comes
    first, and null ids form no pair.  Other columns are not read.
    """
    both = _conversations(chosen, "a").join(_conversations(rejected, "b"), "pair_id")
    shorter = F.least(F.size("a"), F.size("b"))
    differs = F.filter(F.sequence(F.lit(1), shorter), lambda i: F.element_at("a", i) != F.element_at("b", i))
    shared = F.coalesce(F.get(differs, F.lit(0)) - 1, shorter)
    tail = lambda side: F.slice(side, F.col("shared_turns") + 1, F.greatest(F.size(side), F.lit(1)))
    return both.withColumn("shared_turns", shared).select(
        "pair_id",
        "shared_turns",
        _render(F.slice("a", F.lit(1), F.col("shared_turns"))).alias("prompt"),
        _render(tail("a")).alias("chosen"),
        _render(tail("b")).alias("rejected"),
        _loss_spans(tail("a")).alias("chosen_loss"),
        _loss_spans(tail("b")).alias("rejected_loss"),
    )
