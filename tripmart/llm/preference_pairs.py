"""Preference pairs: one prompt, and a chosen and a rejected completion.

A conversation is the turns that share an id, in order of their turn number; equal rows
count once, and turns with equal numbers follow their role and text. The longest run of
turns with which both conversations begin is rendered once, as the prompt. What follows
in each is its completion, a list of pieces with a mark on those to train on: the texts
of assistant turns and their ends.

Equal conversations have empty completions, and so has a conversation that is missing or
the beginning of the other. A null text or role counts as empty. Turns without an id
belong to no conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, ROLE_END, TURN_END = "<|turn|>", "\n", "<|end|>\n"


def header(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), turn["role"], F.lit(ROLE_END))


def completion(turns: Column, trained_role: str) -> Column:
    """Pieces (text, trained) of the turns; joined, they are the rendered turns."""

    def pieces(turn: Column) -> Column:
        head = F.struct(header(turn).alias("text"), F.lit(False).alias("trained"))
        body = F.struct(F.concat(turn["text"], F.lit(TURN_END)).alias("text"), (turn["role"] == trained_role).alias("trained"))
        return F.array(head, body)

    return F.flatten(F.transform(turns, pieces))


def preference_pairs(
    chosen: DataFrame,
    rejected: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    trained_role: str = "assistant",
) -> DataFrame:
    """(id, n_common, prompt, chosen, rejected) for each conversation id of either table."""

    def turns(rows: DataFrame, is_chosen: bool) -> DataFrame:
        text, role = (F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(n) for c, n in ((text_col, "text"), (role_col, "role")))
        turn = F.struct(F.col(f"`{turn_col}`").alias("turn"), role, text)
        return rows.select(F.col(f"`{id_col}`").alias("id"), turn.alias("turn"), F.lit(is_chosen).alias("is_chosen"))

    def side(is_chosen: bool) -> Column:
        return F.array_sort(F.collect_set(F.when(F.col("is_chosen") == is_chosen, F.col("turn"))))

    both = turns(chosen, True).unionByName(turns(rejected, False)).where("id is not null")
    both = both.groupBy("id").agg(side(True).alias("a"), side(False).alias("b"))
    pairs = F.arrays_zip(F.transform("a", lambda t: F.struct(t["role"], t["text"])).alias("x"), F.transform("b", lambda t: F.struct(t["role"], t["text"])).alias("y"))
    differing = F.transform(pairs, lambda p: ~p["x"].eqNullSafe(p["y"]))
    common = F.array_position(differing, True)
    both = both.withColumn("n", F.when(common > 0, common - 1).otherwise(F.size("a")).cast("int"))
    rest = lambda c: F.slice(c, F.col("n") + 1, F.greatest(F.size(c) - F.col("n"), F.lit(0)))
    shared = F.transform(F.slice("a", F.lit(1), F.col("n")), lambda t: F.concat(header(t), t["text"], F.lit(TURN_END)))
    return both.select(
        F.col("id").alias(id_col),
        F.col("n").cast("bigint").alias("n_common"),
        F.array_join(shared, "").alias("prompt"),
        completion(rest("a"), trained_role).alias("chosen"),
        completion(rest("b"), trained_role).alias("rejected"),
    )
