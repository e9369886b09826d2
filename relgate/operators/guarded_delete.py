"""Guarded deletion: remove rows by key, refusing a whole batch while other rows refer to one of them.

Deleting never cascades, and what refers to a key can only become less. So a request's verdict follows from
counts: the rows that refer to its key, less those deleted before it. Tables are judged children first;
no batch has to be replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def judge_deletes(requests: DataFrame, existing: DataFrame, references: DataFrame) -> DataFrame:
    """Judge requests (``at``, ``key``) to delete rows of one table.

    ``at`` orders all batches; equal values form a batch. ``existing`` has the table's ``key`` values.
    ``references`` has a row per referring row: its ``key`` and ``gone_at``, the batch that deleted it, or
    NULL. Returns ``at``, ``key``, ``outcome`` ('deleted', 'refused' for all keys of a refused batch, 'absent'
    if there is no such row any more) and ``child_rows``, the rows that referred to the key just before.
    """
    requests = requests.select("at", "key").distinct()
    keys = requests.select("key").distinct().join(existing.select("key"), "key", "left_semi")
    # Referring rows are counted per key and deletion before they meet the requests.
    referring = references.join(keys, "key", "left_semi").groupBy("key", "gone_at").agg(F.count(F.lit(1)).alias("n"))
    standing = referring.groupBy("key").agg(F.sum("n").alias("standing"))
    none = F.lit(0).cast("long")
    events = requests.select("key", "at", F.lit(True).alias("asks"), none.alias("n")).unionByName(
        referring.where("gone_at is not null").select("key", F.col("gone_at").alias("at"), F.lit(False).alias("asks"), "n")
    )
    before = Window.partitionBy("key").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    asked = events.withColumn("gone", F.coalesce(F.sum("n").over(before), none)).where("asks")
    asked = asked.join(keys.withColumn("known", F.lit(True)), "key", "left").join(standing, "key", "left")
    asked = asked.select(
        "at", "key", F.col("known").isNotNull().alias("known"), (F.coalesce("standing", none) - F.col("gone")).alias("child_rows")
    )
    refused = asked.where("child_rows > 0").select("at").distinct().withColumn("refused", F.lit(True))
    judged = asked.join(refused, "at", "left")
    deleted = judged.where("known and refused is null").groupBy("key").agg(F.min("at").alias("deleted_at"))
    outcome = F.expr("case when refused then 'refused' when at = deleted_at then 'deleted' else 'absent' end")
    return judged.join(deleted, "key", "left").select("at", "key", outcome.alias("outcome"), "child_rows")
