"""Multi-party dialogues turned into chat training text, once from each participant's side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"


def _plain(said: Column) -> Column:
    """Text in which no marker can be read: the start of one gets a space."""
    return F.replace(said, F.lit("<|"), F.lit("< |"))


def _header(role: Column, name: Column) -> Column:
    return F.concat(F.lit(TURN_START), role, F.coalesce(F.concat(F.lit(" name="), name), F.lit("")), F.lit("\n"))


def rotate_perspectives(
    turns: DataFrame,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    speaker_col: str = "role",
    text_col: str = "text",
    stage_speakers: tuple[str, ...] = ("system",),
) -> DataFrame:
    """Render every dialogue once for each participant, who then speaks as the assistant.

    The others become users who are named in the header of their turns. Speakers in
    ``stage_speakers`` set the scene: they keep their own role and have no perspective.

    Returns one row per turn and participant: the conversation and turn columns, ``perspective``
    (the participant), ``chat_role``, ``rendered`` (the turn with its markers), and ``learn_from`` and
    ``learn_to``, the characters of ``rendered`` that count for the loss: text and end marker of the
    participant's own turns, nothing (0, 0) elsewhere. The rows of a perspective in order of turn,
    joined without a separator, are its training text; ``whole_dialogues`` puts them together.

    What people write can't open or close a turn: ``<|`` in a text or a name becomes ``< |``, and line
    breaks in a name become spaces.

    A null text is an empty turn. A turn without a speaker is an unnamed user's and gives no
    perspective; a conversation with such turns only, or with stage speakers only, has no rows.
    Turns without a conversation id form one conversation. Repeated turns are rendered as often as
    they occur. Other columns have no influence.
    """
    plain = turns.select(
        F.col(conv_col).alias("conversation"), F.col(turn_col).alias("position"),
        F.col(speaker_col).cast("string").alias("speaker"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("said"),
    )
    on_stage = F.col("speaker").isin(*stage_speakers)
    participants = plain.where(~on_stage).select(F.col("conversation").alias("of"), F.col("speaker").alias("perspective")).distinct()
    own = F.coalesce(F.col("speaker") == F.col("perspective"), F.lit(False))
    role = F.when(own, "assistant").when(on_stage, F.col("speaker")).otherwise("user")
    name = F.translate(_plain(F.col("speaker")), "\r\n", "  ")
    header = _header(F.col("role"), F.when(F.col("role") == "user", name))
    rendered = F.concat(header, _plain(F.col("said")), F.lit(TURN_END))
    return (
        plain.join(participants, F.col("conversation").eqNullSafe(F.col("of")))
        .withColumns({"role": role, "own": own})
        .select(
            F.col("conversation").alias(conv_col), F.col("position").alias(turn_col), "perspective", F.col("role").alias("chat_role"),
            rendered.alias("rendered"),
            F.when(F.col("own"), F.length(header)).otherwise(0).alias("learn_from"),
            F.when(F.col("own"), F.length(rendered)).otherwise(0).alias("learn_to"),
        )
    )


def whole_dialogues(rendered: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", turns_per_row: int = 1_000) -> DataFrame:
    """Put the turns of ``rotate_perspectives`` together: one training text per dialogue and participant.

    Returns the conversation, ``perspective``, ``part``, ``n_turns``, ``text`` and ``learn``, the stretches
    (``start``, ``end`` in characters of ``text``) that count for the loss. A row holds the turns whose
    numbers share the same ``part``, their quotient by ``turns_per_row``. A longer dialogue goes on
    in the next part, so no conversation has to fit into one row. Nothing is cut: the parts in order
    are the whole dialogue.

    Turns with the same number are put in order of their rendered text. Turns without a number form
    a part of their own, which is null.
    """
    of = [F.col(conv_col), F.col("perspective"), F.floor(F.col(turn_col) / F.lit(turns_per_row)).alias("part")]
    turns = rendered.select(*of, F.col(turn_col).alias("position"), "rendered", "learn_from", "learn_to")
    so_far = Window.partitionBy(conv_col, "perspective", "part").orderBy("position", "rendered", "learn_to").rowsBetween(Window.unboundedPreceding, 0)
    placed = turns.withColumn("end", F.sum(F.length("rendered")).over(so_far)).withColumn("start", F.col("end") - F.length("rendered"))
    learn = F.struct((F.col("start") + F.col("learn_from")).alias("start"), (F.col("start") + F.col("learn_to")).alias("end"))
    rows = placed.groupBy(conv_col, "perspective", "part").agg(
        F.count(F.lit(1)).alias("n_turns"),
        F.array_sort(F.collect_list(F.struct("end", "rendered"))).alias("said"),
        F.array_sort(F.collect_list(F.when(F.col("learn_to") > 0, learn))).alias("learn"),
    )
    return rows.select(conv_col, "perspective", "part", "n_turns", F.array_join("said.rendered", "").alias("text"), "learn")
