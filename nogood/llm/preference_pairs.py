"""Preference examples from pairs of conversations, chosen and rejected.

The two conversations of a pair usually share their first turns. The longest
common run of turns from the start (same role and text, in turn order) is
rendered once, as the prompt. What follows on each side becomes that side's
completion: a list of segments, each marked as template marker or content
and as learned or not. Only assistant turns, with their end marker, are
learned. Markers are kept apart from content so that a tokenizer can encode
them as special tokens without trusting what people wrote.

Repeated rows of a turn count once; different rows with one turn number are
ordered by role and text. A null role or text is rendered as empty. A pair of
equal conversations has two empty completions, and a pair with one side
missing has an empty prompt and an empty completion for that side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
NEWLINE = "\n"


def _segment(text: Column, marker: bool, learn: Column) -> Column:
    return F.struct(text.alias("text"), F.lit(marker).alias("marker"), learn.alias("learn"))


def _segments(turns: Column) -> Column:
    def one(turn: Column) -> Column:
        role = F.coalesce(turn["role"], F.lit(""))
        learned, never = role == "assistant", F.lit(False)
        return F.array(
            _segment(F.concat(F.lit(START), role, F.lit(NEWLINE)), True, never),
            _segment(F.coalesce(turn["text"], F.lit("")), False, learned),
            _segment(F.lit(END), True, learned),
            _segment(F.lit(NEWLINE), True, never),
        )

    return F.flatten(F.transform(turns, one))


def preference_examples(
    chosen: DataFrame,
    rejected: DataFrame,
    pair_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """``pair, shared_turns, prompt, chosen, rejected``: one row per pair."""

    def side(df: DataFrame, is_chosen: bool) -> DataFrame:
        return df.select(
            F.col(pair_col).alias("pair"),
            F.lit(is_chosen).alias("is_chosen"),
            F.struct(
                F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text")
            ).alias("said"),
        )

    turns = side(chosen, True).unionAll(side(rejected, False))
    gathered = turns.groupBy("pair").agg(
        *[
            F.sort_array(F.array_distinct(F.collect_list(F.when(which, F.col("said"))))).alias(name)
            for name, which in (("yes", F.col("is_chosen")), ("no", ~F.col("is_chosen")))
        ]
    )
    same = F.zip_with(
        "yes",
        "no",
        lambda a, b: a.isNotNull()
        & b.isNotNull()
        & a["role"].eqNullSafe(b["role"])
        & a["text"].eqNullSafe(b["text"]),
    )
    first_difference = F.array_position(F.concat(same, F.array(F.lit(False))), F.lit(False)).cast("int")
    split = gathered.withColumn("shared_turns", first_difference - 1)
    rest = lambda name: _segments(F.slice(F.col(name), F.col("shared_turns") + 1, F.greatest(F.size(name), F.lit(1))))
    prompt = _segments(F.slice("yes", F.lit(1), F.col("shared_turns")))
    return split.select(
        F.col("pair").alias(pair_col),
        "shared_turns",
        F.array_join(F.transform(prompt, lambda s: s["text"]), "").alias("prompt"),
        rest("yes").alias("chosen"),
        rest("no").alias("rejected"),
    )
