"""Format pairs of a chosen and a rejected conversation for preference training.

The turns both conversations begin with are the prompt and are rendered once; what follows
is rendered for each side as its completion. Every turn is a row, so a conversation of any
length spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _side(turns: DataFrame, side: str) -> DataFrame:
    return turns.select("pair_id", F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"),
                        F.lit(side).alias("side"))


def preference_segments(chosen: DataFrame, rejected: DataFrame,
                        trained_role: str = "assistant") -> DataFrame:
    """One row per rendered turn: the shared prompt once, then both completions.

    ``chosen`` and ``rejected`` hold ``pair_id, turn, role, text``; other columns are
    ignored. Returns ``pair_id``, ``part`` (prompt, chosen or rejected), ``turn``, ``tie``,
    ``role``, ``rendered`` and ``trained``: true for turns of ``trained_role`` in a
    completion, the only text a loss counts. Concatenated by turn (nulls first) and tie, a
    pair's prompt and either completion give back that side's whole conversation.

    Null roles and texts are rendered as empty. Rows with equal turn numbers are ordered by
    role and text. A side without turns has an empty completion, and if one side of a pair is
    missing or the first turns differ, the prompt is empty. Rows with a null ``pair_id``
    belong to no pair and are left out.
    """
    ties = Window.partitionBy("pair_id", "turn", "side").orderBy("role", "text")
    turns = (_side(chosen, "chosen").unionByName(_side(rejected, "rejected"))
             .where(F.col("pair_id").isNotNull()).repartition("pair_id", "turn")
             .withColumn("tie", F.row_number().over(ties)))
    # Two equal rows at one place are shared; any other number of rows there is a difference.
    shared = turns.groupBy("pair_id", "turn", "tie").agg(
        F.count("*").alias("sides"), F.min(F.struct("role", "text")).alias("low"),
        F.max(F.struct("role", "text")).alias("high"))
    place = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", "tie")
    parting = (shared.where((F.col("sides") < 2) | (F.col("low") != F.col("high")))
               .groupBy("pair_id").agg(F.min(place).alias("parting")))
    common = F.col("parting").isNull() | (place < F.col("parting"))
    rendered = F.concat(F.lit("<|"), "role", F.lit("|>\n"), "text", F.lit("\n"))
    return (turns.join(parting, "pair_id", "left").withColumn("common", common)
            .where(~F.col("common") | (F.col("side") == "chosen"))
            .select("pair_id", F.when(F.col("common"), "prompt").otherwise(
                        F.col("side")).alias("part"), "turn", "tie", "role",
                    rendered.alias("rendered"),
                    (~F.col("common") & (F.col("role") == trained_role)).alias("trained")))
