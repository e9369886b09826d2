"""Change feeds: statements numbered by ``batch_id``, merged into current state.

A feed row whose key already exists replaces that key's row, and batches
apply in increasing ``batch_id``. Rows of one key inside one batch are
identical copies, so any of them may stand for the batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BATCH = "batch_id"


def latest_per_key(feed: DataFrame, keys: list[str], order: str = BATCH) -> DataFrame:
    """One row per key: the row with the highest ``order`` value.

    ``row_number() == 1`` is planned as a partial WindowGroupLimit before the
    shuffle, so each map task forwards a single row per key and a hot key costs
    no more shuffle than a cold one.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc_nulls_last())
    return feed.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def is_add(change: Column) -> Column:
    """A line statement adds its pair only when its change code is exactly 'I'."""
    return F.coalesce(change == F.lit("I"), F.lit(False))


def current_lines(lines: DataFrame) -> DataFrame:
    """Pairs (rental_id, book_id) whose latest statement added them, with that batch."""
    latest = latest_per_key(lines, ["rental_id", "book_id"])
    return latest.where(is_add(F.col("change"))).select("rental_id", "book_id", BATCH)
