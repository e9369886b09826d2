"""Format preference data: one prompt, and a chosen and a rejected completion with loss masks.

Both conversations of a pair usually begin alike. Their longest common run of turns becomes the prompt and
is rendered once. What follows is rendered as a completion for each side, cut into segments that say
whether a model should learn from them: what the assistant says is trained on, role headers and the other
speakers' turns are not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"


def _header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("unknown")), F.lit("|>\n"))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit("<|end|>\n"))


def _segments(turn: Column) -> Column:
    trained = F.coalesce(turn["role"] == TRAINED_ROLE, F.lit(False))
    return F.array(
        F.struct(_header(turn).alias("text"), F.lit(False).alias("trained")),
        F.struct(_body(turn).alias("text"), trained.alias("trained")),
    )


def preference_pairs(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Pair the conversations of both tables (``conv_id``, ``turn``, ``role``, ``text``) by ``conv_id``.

    Returns ``conv_id``, ``prompt``, ``chosen`` and ``rejected`` (arrays of ``text`` and ``trained``),
    and ``prompt_turns``. Turns are ordered by number, then role and text; repeated rows count once. A null
    role is written ``unknown`` and a null text is empty. If both sides are equal, everything is prompt
    and the completions are empty. A conversation that only one table has is left out, as is a null
    ``conv_id``. Each conversation becomes one row, so it has to fit in one.
    """
    turns = ["conv_id", "turn", "role", "text"]
    both = chosen.select(*turns, F.lit(True).alias("good")).unionByName(rejected.select(*turns, F.lit(False).alias("good")))
    turn = F.struct("turn", "role", "text")
    pairs = (
        both.where("conv_id is not null").groupBy("conv_id")
        .agg(
            F.array_sort(F.collect_set(F.when(F.col("good"), turn))).alias("good"),
            F.array_sort(F.collect_set(F.when(~F.col("good"), turn))).alias("bad"),
        )
        .where("size(good) > 0 and size(bad) > 0")
    )
    # Whether both sides have the same turn; the shorter one is padded with null turns.
    same = F.zip_with(
        "good", "bad",
        lambda a, b: a.isNotNull() & b.isNotNull() & a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]),
    )
    differs = F.array_position(same, False)
    shared = F.when(differs > 0, differs - 1).otherwise(F.size("good")).cast("int")
    pairs = pairs.withColumn("shared", shared)

    def rest(side: str) -> Column:
        return F.flatten(F.transform(F.slice(side, F.col("shared") + 1, F.size(side)), _segments))

    prompt = F.array_join(F.transform(F.slice("good", F.lit(1), F.col("shared")), lambda t: F.concat(_header(t), _body(t))), "")
    return pairs.select(
        "conv_id", prompt.alias("prompt"), rest("good").alias("chosen"), rest("bad").alias("rejected"),
        F.col("shared").alias("prompt_turns"),
    )
