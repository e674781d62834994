"""Preference pairs for training: one shared prompt and two completions with their trained parts marked."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _segments(turns: Column) -> Column:
    """Rendered pieces of turns; only what the assistant says, and its end mark, is trained on."""

    def pieces(turn: Column) -> Column:
        head = F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))
        return F.array(
            F.struct(head.alias("text"), F.lit(False).alias("trained")),
            F.struct(F.concat(turn["text"], F.lit("<|end|>\n")).alias("text"), (turn["role"] == "assistant").alias("trained")),
        )

    return F.flatten(F.transform(turns, pieces))


def _joined(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Pair two tables of ``(conv_id, turn, role, text)``: the preferred and the other version of each conversation.

    The longest run of first turns that both versions share, role and text alike, is rendered once
    as ``prompt``. ``chosen`` and ``rejected`` are the remaining turns as text; ``chosen_mask`` and
    ``rejected_mask`` cut them into pieces and tell which are trained on. Turns are ordered by
    ``turn``, then role and text; turns repeated exactly count once. A null role is ``user``, a
    null text empty, a null turn comes first. A version without turns has an empty completion, and
    equal versions have two empty ones. A conversation is one row, so it must fit into a task.
    """

    def side(turns: DataFrame, preferred: bool) -> DataFrame:
        role, text = F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
        return turns.select("conv_id", F.lit(preferred).alias("preferred"), F.struct("turn", role, text).alias("said"))

    def turns_of(preferred: bool) -> Column:
        said = F.sort_array(F.collect_set(F.when(F.col("preferred") == preferred, F.col("said"))))
        return F.transform(said, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))

    both = side(chosen, True).union(side(rejected, False)).groupBy("conv_id").agg(turns_of(True).alias("a"), turns_of(False).alias("b"))
    shortest = F.least(F.size("a"), F.size("b"))
    parting = F.filter(F.sequence(F.lit(1), shortest + 1), lambda i: (i > shortest) | (F.get("a", i - 1) != F.get("b", i - 1)))
    split = both.withColumn("shared", F.element_at(parting, 1) - 1)

    def rest(name: str) -> Column:
        return _segments(F.slice(name, F.col("shared") + 1, F.size(name) + 1))

    return split.select(
        "conv_id",
        F.col("shared").alias("prompt_turns"),
        _joined(_segments(F.slice("a", 1, F.col("shared")))).alias("prompt"),
        rest("a").alias("chosen_mask"),
        rest("b").alias("rejected_mask"),
    ).select("conv_id", "prompt_turns", "prompt", _joined(F.col("chosen_mask")).alias("chosen"), _joined(F.col("rejected_mask")).alias("rejected"), "chosen_mask", "rejected_mask")
