"""Preference pairs for training on chosen and rejected conversations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<start: int, end: int>>"


def _conversations(turns: DataFrame, pair: str, name: str) -> DataFrame:
    """(pair, name): the turns of each conversation in order, rendered one by one."""
    role, text = F.coalesce("role", F.lit("unknown")), F.coalesce("text", F.lit(""))
    piece = F.struct(
        F.concat(F.lit("<|"), role, F.lit("|>\n")).alias("head"),
        F.concat(text, F.lit("<|end|>\n")).alias("body"),
        (role == "assistant").alias("learned"))
    in_order = F.sort_array(F.collect_list(F.struct(F.coalesce("turn", F.lit(-1)).alias("turn"), role.alias("role"), piece.alias("piece"))))
    return turns.where(F.col(pair).isNotNull()).groupBy(pair).agg(F.transform(in_order, lambda t: t["piece"]).alias(name))


def _text(pieces: Column) -> Column:
    return F.array_join(F.transform(pieces, lambda p: F.concat(p["head"], p["body"])), "")


def _learned_spans(pieces: Column) -> Column:
    """Where the assistant's turns, end marker included, lie in the rendered text."""
    def step(state: Column, p: Column) -> Column:
        start = state["at"] + F.length(p["head"])
        end = start + F.length(p["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end"))).cast(SPANS)
        return F.struct(end.alias("at"), F.when(p["learned"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(pieces, F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans")), step)["spans"]


def format_preferences(chosen: DataFrame, rejected: DataFrame, pair: str = "pair_id") -> DataFrame:
    """(pair, prompt_turns, prompt, chosen, rejected, chosen_spans, rejected_spans).

    Both inputs hold turns (pair, turn, role, text). The longest run of equal leading turns
    is rendered once as the prompt, and what follows on either side as its completion. A
    trainer computes the loss only inside the spans (character offsets into the
    completion): the assistant's turns. Turns with equal numbers are ordered by role, then
    text; a NULL turn comes first, a NULL role is 'unknown' and a NULL text empty. Pairs with
    one side only are left out, since they state no preference; equal conversations give
    two empty completions. Other columns are ignored.
    """
    both = _conversations(chosen, pair, "c").join(_conversations(rejected, pair, "r"), pair)
    shorter = F.least(F.size("c"), F.size("r"))
    equal = F.zip_with(F.slice("c", 1, shorter), F.slice("r", 1, shorter), lambda a, b: a == b)
    first_difference = F.array_position(equal, False)
    both = both.withColumn("prompt_turns", F.when(first_difference > 0, first_difference - 1).otherwise(shorter).cast("int"))
    rest = {side: F.slice(side, F.col("prompt_turns") + 1, F.size(side)) for side in ("c", "r")}
    return both.select(
        pair, "prompt_turns", _text(F.slice("c", F.lit(1), F.col("prompt_turns"))).alias("prompt"),
        _text(rest["c"]).alias("chosen"), _text(rest["r"]).alias("rejected"),
        _learned_spans(rest["c"]).alias("chosen_spans"), _learned_spans(rest["r"]).alias("rejected_spans"))
