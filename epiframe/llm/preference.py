"""Format pairs of a chosen and a rejected conversation for preference training.

The turns that both sides share at the start are rendered once, as the prompt.
What follows on each side is its completion, cut into segments that say whether
a model learns from them: only the words of the learning role count, not the
markup around them and not the turns of others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _conversations(turns: DataFrame, pair_col: str, name: str) -> DataFrame:
    said = F.struct(
        F.col("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return turns.groupBy(F.col(pair_col).alias("pair_id")).agg(F.array_sort(F.collect_list(said)).alias(name))


def _opening(turn):
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


_CLOSING = "<|end|>\n"


def _segments(turns, role: str):
    def of_turn(turn):
        return F.array(
            F.struct(_opening(turn).alias("text"), F.lit(False).alias("learn")),
            F.struct(turn["text"].alias("text"), (turn["role"] == role).alias("learn")),
            F.struct(F.lit(_CLOSING).alias("text"), (turn["role"] == role).alias("learn")),
        )

    return F.flatten(F.transform(turns, of_turn))


def format_preferences(
    chosen: DataFrame, rejected: DataFrame, pair_col: str = "pair_id", role: str = "assistant"
) -> DataFrame:
    """One row per pair: ``pair_id``, ``prompt_turns``, ``prompt``, ``chosen`` and ``rejected``.

    Both inputs hold one row per turn with ``turn``, ``role`` and ``text``.
    Turns are compared in order by role and text; NULL counts as empty. Where
    one side is a prefix of the other its completion is empty, and equal sides
    have two empty ones. Repeated turns stay repeated. Pairs that lack a side or
    an identifier are left out.
    """
    pairs = _conversations(chosen, pair_col, "better").join(_conversations(rejected, pair_col, "worse"), "pair_id")
    same = F.zip_with(
        "better",
        "worse",
        lambda a, b: F.coalesce((a["role"] == b["role"]) & (a["text"] == b["text"]), F.lit(False)),
    )
    first_difference = F.array_position(same, False)
    shared = F.when(first_difference > 0, first_difference - 1).otherwise(F.size("better")).cast("int")

    def rest(side: str):
        return F.slice(side, F.col("prompt_turns") + 1, F.greatest(F.size(side) - F.col("prompt_turns"), F.lit(0)))

    prompt = F.transform(
        F.slice("better", 1, F.col("prompt_turns")), lambda t: F.concat(_opening(t), t["text"], F.lit(_CLOSING))
    )
    return pairs.withColumn("prompt_turns", shared).select(
        "pair_id",
        "prompt_turns",
        F.array_join(prompt, "").alias("prompt"),
        _segments(rest("better"), role).alias("chosen"),
        _segments(rest("worse"), role).alias("rejected"),
    )
