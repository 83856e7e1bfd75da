"""Format preference pairs: a shared prompt and two masked completions.

The turns that a chosen and a rejected conversation have in common, from the
first on, are rendered once as the prompt. What follows in either is its
completion, cut into segments that say which text is trained on: the words of
the assistant are, the markers and the other roles' turns are not.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How a turn starts and ends in rendered text.
TURN_START, TURN_END = "<|{role}|>\n", "<|end|>\n"
TRAINED_ROLE = "assistant"


def _start(turn: Column) -> Column:
    before, after = TURN_START.split("{role}")
    return F.concat(F.lit(before), turn["role"], F.lit(after))


def _render(turns: Column) -> Column:
    """Turns as one text."""
    return F.array_join(F.transform(turns, lambda t: F.concat(_start(t), t["text"], F.lit(TURN_END))), "")


def _segments(turns: Column) -> Column:
    """Turns as (text, trained) segments; the end marker of a trained turn is
    trained too, so that the model learns to stop."""
    def parts(turn: Column) -> Column:
        return F.array(
            F.struct(_start(turn).alias("text"), F.lit(False).alias("trained")),
            F.struct(F.concat(turn["text"], F.lit(TURN_END)).alias("text"), (turn["role"] == TRAINED_ROLE).alias("trained")))

    return F.flatten(F.transform(turns, parts))


def format_pairs(chosen: DataFrame, rejected: DataFrame, pair: str = "pair_id", turn: str = "turn",
                 role: str = "role", text: str = "text") -> DataFrame:
    """A row per pair: ``prompt``, ``prompt_turns`` (how many turns it holds),
    ``chosen`` and ``rejected`` (arrays of ``text`` and ``trained``).

    Both inputs have a row per turn. A null role or text is empty, a null turn
    number comes first; turns with one number are taken by role and text, and
    rows that are equal in all of these count once. A pair that only one input has gets an
    empty completion on the other side and no prompt; equal conversations are
    all prompt. Other columns are ignored.
    """
    def side(turns: DataFrame, is_chosen: bool) -> DataFrame:
        return turns.select(
            F.col(pair).alias("pair_id"), F.lit(is_chosen).alias("is_chosen"), F.col(turn).cast("long").alias("turn"),
            F.struct(F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text")).alias("said"))

    def said(is_chosen: bool) -> Column:
        own = F.when(F.col("is_chosen") == is_chosen, F.struct("turn", "said"))
        return F.transform(F.sort_array(F.collect_list(own)), lambda t: t["said"])

    pairs = (side(chosen, True).unionByName(side(rejected, False)).distinct()
             .groupBy("pair_id").agg(said(True).alias("c"), said(False).alias("r")))
    differ = F.array_position(F.zip_with("c", "r", lambda a, b: ~a.eqNullSafe(b)), True).cast("int")
    common = F.when(differ > 0, differ - 1).otherwise(F.size("c"))
    return (pairs.withColumn("prompt_turns", common)
            .select("pair_id", _render(F.slice("c", F.lit(1), F.col("prompt_turns"))).alias("prompt"), "prompt_turns",
                    _segments(F.slice("c", F.col("prompt_turns") + 1, F.size("c"))).alias("chosen"),
                    _segments(F.slice("r", F.col("prompt_turns") + 1, F.size("r"))).alias("rejected")))
