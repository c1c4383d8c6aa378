"""Turn multi-party dialogues into one training dialogue per participant.

In a participant's perspective their own turns are the assistant's and are learnt from; all
other speakers are users under their names and are masked out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNNAMED = "unknown"


def _render(role: Column, name: Column, text: Column) -> Column:
    """One turn as ``<|role name|>`` on a line, the text, and ``<|end|>``."""
    return F.concat(F.lit("<|"), role, F.lit(" "), name, F.lit("|>\n"), text, F.lit("<|end|>\n"))


def rotate_perspectives(
    turns: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    speaker: str = "role",
    text: str = "text",
    narrator: str = "system",
) -> DataFrame:
    """Every dialogue as seen by each of its participants.

    Returns a row per turn and participant: ``conversation``, ``perspective`` (who is the
    assistant), ``turn``, ``name`` (who speaks), ``role`` (``assistant``, ``user``, or
    ``system`` for the narrator, who is no participant), ``rendered`` (the turn's text with
    its header), ``learn_from`` and ``learn_to`` (the code points of ``rendered`` to learn
    from, end exclusive; equal in a masked turn). A perspective's ``rendered`` values in the
    order of ``turn`` make up its training text. A dialogue may be far too long for one row,
    so its turns stay rows and no conversation is gathered in one place.

    Speakers without a name are one participant, ``unknown``; a NULL text is empty; repeated
    turns stay; rows without a conversation id form one dialogue. A dialogue in which only
    the narrator speaks has no participant and gives no rows.
    """
    rows = turns.select(
        F.col(conversation).alias("conversation"),
        F.col(turn).alias("turn"),
        F.coalesce(F.col(speaker), F.lit(_UNNAMED)).alias("name"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    participants = rows.where(F.col("name") != narrator).select("conversation", F.col("name").alias("perspective")).distinct()
    same = F.col("t.conversation").eqNullSafe(F.col("p.conversation"))
    own = F.col("name") == F.col("perspective")
    role = F.when(F.col("name") == narrator, "system").when(own, "assistant").otherwise("user")
    rendered = _render(F.col("role"), F.col("name"), F.col("text"))
    header = F.length(F.col("role")) + F.length(F.col("name")) + len("<| |>\n")
    return (
        rows.alias("t")
        .join(participants.alias("p"), same)
        .select("t.conversation", "perspective", "turn", "name", role.alias("role"), "text")
        .select(
            F.col("conversation").alias(conversation),
            "perspective",
            F.col("turn").alias(turn),
            "name",
            "role",
            rendered.alias("rendered"),
            header.alias("learn_from"),
            F.when(F.col("role") == "assistant", F.length("rendered")).otherwise(header).alias("learn_to"),
        )
    )
