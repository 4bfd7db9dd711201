"""Dialogues written once from each participant's side, for training on every role."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Roles that set the scene. Their turns stay as they are, and no text is written from their side.
SCENE_ROLES = ("system",)


def rotate_perspectives(turns: DataFrame, part_turns: int = 200, scene_roles: tuple[str, ...] = SCENE_ROLES) -> DataFrame:
    """Render each dialogue for every speaker, who then is the assistant while others are named users.

    ``turns`` has ``conv_id``, ``turn`` (its number), ``role`` (the speaker)
    and ``text``. Returns ``conv_id``, ``speaker``, ``part``, ``text``,
    ``mask`` and ``n_turns``. ``mask`` lists the ranges of characters of
    ``text`` (``start``, ``end`` exclusive) that the speaker says and a model
    is to learn. Numbers ``0`` to ``part_turns - 1`` make part 0, and so on, so
    a dialogue of any length is written in pieces of bounded size.

    A turn given more than once counts once; turns of equal number follow one
    another by speaker, then text. A null number counts as 0, a null text as
    empty; a null speaker is called ``unknown``. Dialogues in which only scene
    roles speak give no rows.
    """
    clean = turns.select("conv_id", F.coalesce("turn", F.lit(0)).cast("long").alias("turn"),
                         F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    speakers = clean.filter(~F.col("role").isin(*scene_roles)).select(
        F.col("conv_id").alias("_conv"), F.col("role").alias("speaker")).distinct()
    parts = clean.groupBy("conv_id", F.floor(F.col("turn") / part_turns).alias("part")).agg(
        F.array_sort(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    joined = parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("_conv")))

    def head(role: Column) -> Column:
        return (F.when(role == F.col("speaker"), "<|im_start|>assistant\n")
                .when(role.isin(*scene_roles), F.concat(F.lit("<|im_start|>"), role, F.lit("\n")))
                .otherwise(F.concat(F.lit("<|im_start|>user name="), role, F.lit("\n"))))

    tail = "<|im_end|>\n"
    lengths = F.transform("turns", lambda t: F.length(head(t.role)) + F.length(t.text) + len(tail))
    begins = F.aggregate(lengths, F.array(F.lit(0)), lambda got, n: F.concat(got, F.array(F.element_at(got, -1) + n)))
    spans = F.transform("turns", lambda t, i: F.struct(
        (F.get("begins", i) + F.length(head(t.role))).alias("start"),
        (F.get("begins", i + 1) - len(tail) + len("<|im_end|>")).alias("end"), (t.role == F.col("speaker")).alias("own")))
    return joined.withColumn("begins", begins).select(
        "conv_id", "speaker", "part",
        F.array_join(F.transform("turns", lambda t: F.concat(head(t.role), t.text, F.lit(tail))), "").alias("text"),
        F.transform(F.filter(spans, lambda s: s.own), lambda s: F.struct(s.start.alias("start"), s.end.alias("end"))).alias("mask"),
        F.size("turns").alias("n_turns"))
