"""Dialogues rendered once for each participant, who speaks there as the assistant."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

_SPOKEN = """transform(said, t -> struct(
    concat('<|', case when t.speaker = assistant then 'assistant'
                      when array_contains(narrators, t.speaker) then t.speaker
                      else concat('user name=', regexp_replace(coalesce(t.speaker, 'unknown'), '[|<>\\\\p{Cntrl}]+', ' ')) end,
           '|>\\n') as head,
    replace(coalesce(t.text, ''), '<|', '< |') as body,
    coalesce(t.speaker = assistant, false) as trained))"""

_SPANS = """aggregate(spoken,
    struct(0L as at, cast(array() as array<struct<start: bigint, end: bigint>>) as spans),
    (a, t) -> struct(
        a.at + length(t.head) + length(t.body) + length('<|end|>\\n') as at,
        if(t.trained, concat(a.spans, array(struct(
            a.at + length(t.head) as start,
            a.at + length(t.head) + length(t.body) + length('<|end|>') as end))), a.spans) as spans),
    a -> a.spans)"""


def participant_views(turns: DataFrame, narrators: tuple[str, ...] = ("system",), part_turns: int = 200,
                      conversation: str = "conv_id", turn: str = "turn", speaker: str = "role",
                      text: str = "text") -> DataFrame:
    """One row per conversation, participant, part and piece: the dialogue from that participant's side.

    In ``text`` the participant named in ``assistant`` speaks as the assistant
    and all others as users with a name; ``narrators`` keep their own role and
    get no view. ``mask`` has the half-open character spans to train on: what
    the assistant says, with the end mark. Marks within a message are broken
    up by a blank, and characters that could form one are left out of names.

    Turns are in order of their number, then of speaker and text; one without
    a number comes first. Repeated rows count once. A null text is an empty
    message, and a turn without a speaker belongs to a user named unknown.
    Turns without a conversation are left out, as are conversations in which
    only narrators speak. Every ``part_turns`` turn numbers begin a new
    ``part``. Two speakers may share each number; a part in which still more
    turns do, or have none, is cut into pieces of ``part_turns``. So a very
    long conversation never stands in one row. The texts of all parts and pieces in order, one
    after the other, are the whole view, and spans count from the start of
    their piece.
    """
    rows = turns.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).alias("conversation"), F.coalesce(F.col(turn).cast("long"), F.lit(-1)).alias("turn"),
        F.col(speaker).cast("string").alias("speaker"), F.col(text).alias("text"))
    numbered = rows.withColumn("part", F.greatest(F.floor(F.col("turn") / part_turns), F.lit(0)))
    # repeated rows have one rank
    part = Window.partitionBy("conversation", "part")
    ranked = numbered.withColumn("rank", F.dense_rank().over(part.orderBy("turn", "speaker", "text")))
    crowded = F.max("rank").over(part) > 2 * part_turns
    piece = F.when(crowded, F.floor((F.col("rank") - 1) / part_turns)).otherwise(F.lit(0).cast("long"))
    parts = (ranked.withColumn("piece", piece).groupBy("conversation", "part", "piece")
             .agg(F.array_sort(F.collect_set(F.struct("turn", "speaker", "text"))).alias("said")))
    speakers = (rows.where(F.col("speaker").isNotNull() & ~F.col("speaker").isin(*narrators))
                .select("conversation", F.col("speaker").alias("assistant")).distinct())
    return (parts.join(speakers, "conversation")
            .withColumn("narrators", F.array(*map(F.lit, narrators)).cast("array<string>"))
            .withColumn("spoken", F.expr(_SPOKEN))
            .select(F.col("conversation").alias(conversation), "assistant", "part", "piece",
                    F.expr("concat_ws('', transform(spoken, t -> concat(t.head, t.body, '<|end|>\\n')))").alias("text"),
                    F.expr(_SPANS).alias("mask"), F.size("said").cast("long").alias("n_turns")))
