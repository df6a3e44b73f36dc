"""Training texts from dialogues of several parties, one for each party's view.

For every participant the whole dialogue is rendered with that speaker as the
assistant and the others as users under their names. The mask lists the parts
of the text to learn from: what the assistant says, with the marker that ends
the turn. System turns keep their role in every view and have no view of
their own.

Turns stand in the order of their numbers, nulls first, ties by speaker and
text; repeated rows count once. Null texts are empty turns. A turn without a
speaker is a user's without a name. Markers inside a text are broken by a
blank, so no text can end its turn. A dialogue of more than ``PART_TURNS``
turns comes in parts of so many, numbered from 0, as a row has to fit into
memory. Each later part begins with the system turns that open the dialogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimsieve.llm.tables import stage

SYSTEM = "system"
PART_TURNS = 256
_OPEN, _CLOSE = "<|im_start|>", "<|im_end|>"


def _parts(rows: DataFrame) -> DataFrame:
    """The turns of each dialogue in order, as ``conversation, part, turns``."""
    order = ["turn", "speaker", "said"]
    turns = F.sort_array(F.collect_list(F.struct(*order))).alias("turns")
    long = rows.groupBy("conversation").count().where(F.col("count") > PART_TURNS)
    long = stage(long.select(F.col("conversation").alias("_long")), "long-dialogues")
    is_long = F.col("conversation").eqNullSafe(F.col("_long"))
    whole = rows.join(long, is_long, "left_anti").distinct().groupBy("conversation").agg(turns)
    whole = whole.select("conversation", F.lit(0).cast("bigint").alias("part"), "turns")
    if long.isEmpty():
        return whole

    # Turns are counted within stretches of the sorted rows, so no task has to see a whole long dialogue.
    ranged = rows.join(long, is_long, "left_semi").distinct().repartitionByRange("conversation", *order)
    ranged = stage(ranged.withColumn("stretch", F.spark_partition_id()), "stretches")
    earlier = Window.partitionBy("conversation").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("conversation", "stretch").count().select(
        F.col("conversation").alias("_conversation"),
        F.col("stretch").alias("_stretch"),
        F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"),
    )
    place = F.row_number().over(Window.partitionBy("conversation", "stretch").orderBy(*order))
    same = F.col("conversation").eqNullSafe(F.col("_conversation"))
    placed = ranged.withColumn("place", place).join(offsets, same & (F.col("stretch") == F.col("_stretch")))
    part = F.floor((F.col("before") + F.col("place") - 1) / PART_TURNS).alias("part")
    parts = stage(placed.groupBy("conversation", part).agg(turns), "parts")

    others = F.transform("turns", lambda t: ~t["speaker"].eqNullSafe(F.lit(SYSTEM)))
    first_other = F.array_position(others, True)
    opening = F.when(first_other > 0, F.slice("turns", 1, first_other.cast("int") - 1)).otherwise(F.col("turns"))
    openings = parts.where("part = 0").select(F.col("conversation").alias("_conversation"), opening.alias("opening"))
    full = F.when(F.col("part") == 0, F.col("turns")).otherwise(F.concat("opening", "turns")).alias("turns")
    return whole.unionByName(parts.join(openings, same).select("conversation", "part", full))


def perspectives(
    turns: DataFrame,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    speaker_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """``conversation, participant, part, text, mask`` for each participant and part of each dialogue.

    ``mask`` is an array of ``start, end`` in code points, end exclusive.
    """
    rows = turns.select(
        F.col(conversation_col).alias("conversation"),
        F.col(turn_col).cast("bigint").alias("turn"),
        F.col(speaker_col).alias("speaker"),
        F.replace(F.coalesce(text_col, F.lit("")), F.lit("<|im_"), F.lit("< |im_")).alias("said"),
    )
    participants = rows.where(F.col("speaker") != SYSTEM).select(
        F.col("conversation").alias("_conversation"), F.col("speaker").alias("participant")
    )
    parts = _parts(rows)

    own = F.col("participant")

    def head(turn):
        name = F.concat(F.lit("user name="), turn["speaker"])
        role = F.when(turn["speaker"] == own, "assistant").when(turn["speaker"] == SYSTEM, SYSTEM)
        return F.concat(F.lit(_OPEN), F.coalesce(role, name, F.lit("user")), F.lit("\n"))

    def add(state, turn):
        start = state["at"] + F.length(head(turn))
        end = start + F.length(turn["said"]) + len(_CLOSE)
        span = F.array(F.struct(start.cast("bigint").alias("start"), end.cast("bigint").alias("end")))
        mask = F.when(turn["speaker"] == own, F.concat(state["mask"], span)).otherwise(state["mask"])
        return F.struct((end + 1).cast("bigint").alias("at"), mask.alias("mask"))

    empty = F.struct(
        F.lit(0).cast("bigint").alias("at"), F.array().cast("array<struct<start:bigint,end:bigint>>").alias("mask")
    )
    text = F.array_join(F.transform("turns", lambda t: F.concat(head(t), t["said"], F.lit(_CLOSE + "\n"))), "")
    views = parts.join(participants.distinct(), parts["conversation"].eqNullSafe(F.col("_conversation")))
    return views.select(
        "conversation", "participant", "part", text.alias("text"), F.aggregate("turns", empty, add)["mask"].alias("mask")
    )
