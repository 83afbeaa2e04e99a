"""Preference data for training: a shared prompt and two masked completions per pair of conversations.

The longest run of equal turns at the start of the chosen and the rejected
conversation is rendered once, as the prompt.  The turns after it are the two
completions, each as a list of segments that say whether they are trained on:
the words of the assistant and the end mark after them are, everything else
isn't.  Built-in expressions only, without a shuffle.

Defined results: a null conversation has no turns; a null role or text counts
as empty; turns are equal if both role and text are; where one conversation
starts with all of the other, the shorter one's completion is empty.  Repeated
rows are formatted alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role: string, text: string>>"
TRAINED_ROLE = "assistant"
OPENING, OPENED, CLOSING = "<|", "|>\n", "<|end|>\n"


def _turns(column: str) -> Column:
    turns = F.coalesce(F.col(column).cast(TURNS), F.array().cast(TURNS))
    return F.transform(turns, lambda t: F.struct(
        F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")))


def _opening(turn: Column) -> Column:
    return F.concat(F.lit(OPENING), turn["role"], F.lit(OPENED))


def _segments(turns: Column) -> Column:
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(_opening(t).alias("text"), F.lit(False).alias("trained")),
        F.struct(F.concat(t["text"], F.lit(CLOSING)).alias("text"), (t["role"] == TRAINED_ROLE).alias("trained")))))


def format_preferences(pairs: DataFrame, chosen: str = "chosen", rejected: str = "rejected") -> DataFrame:
    """Add ``prompt``, ``prompt_turns``, ``chosen_segments`` and ``rejected_segments`` in place of the two conversations."""
    others = [F.col(c) for c in pairs.columns if c not in (chosen, rejected)]
    turns = pairs.select(*others, _turns(chosen).alias("_chosen"), _turns(rejected).alias("_rejected"))
    differs = F.array_position(F.zip_with("_chosen", "_rejected", lambda a, b: a.eqNullSafe(b)), False)
    shared = F.when(differs > 0, differs - 1).otherwise(F.size("_chosen")).cast("int")
    split = turns.withColumn("_shared", shared)
    rest = lambda column: F.slice(column, F.col("_shared") + 1, F.size(column))
    return split.select(
        *others,
        F.array_join(F.transform(F.slice("_chosen", 1, F.col("_shared")), lambda t: F.concat(_opening(t), t["text"], F.lit(CLOSING))), "").alias("prompt"),
        F.col("_shared").alias("prompt_turns"),
        _segments(rest("_chosen")).alias("chosen_segments"),
        _segments(rest("_rejected")).alias("rejected_segments"),
    )
