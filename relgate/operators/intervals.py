"""Count overlaps between time intervals without listing pairs.

Two intervals overlap when each starts before the other ends. Of all intervals of a resource, those that
start before mine ends, less those that have ended when mine starts, are the ones that overlap mine, and
mine itself. Both numbers are running counts over the starts and ends in time order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def overlap_counts(rows: DataFrame, resource: Sequence[str], key: str, start: str, end: str, bucket: Column) -> DataFrame:
    """How many other intervals of the same resource each one overlaps: ``resource``, ``key``, ``overlaps``.

    Every row must end after it starts, and no value may be NULL. ``key`` names the intervals of a resource.
    ``bucket`` is an expression over a column ``at`` that grows with time. Counts run inside a
    bucket and over the list of buckets, so a resource that holds a large share of all rows is split by time.
    """
    ends_first = F.array(  # at the same moment, an end comes before a start
        F.struct(F.col(end).alias("at"), F.lit(0).alias("starts")), F.struct(F.col(start).alias("at"), F.lit(1).alias("starts"))
    )
    points = rows.select(*resource, key, F.explode(ends_first).alias("p")).select(*resource, key, "p.*")
    points = points.withColumn("bucket", bucket)
    totals = points.groupBy(*resource, "bucket").agg(F.sum("starts").alias("started"), F.sum(1 - F.col("starts")).alias("ended"))
    earlier = Window.partitionBy(*resource).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        *resource, "bucket", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c) for c in ("started", "ended"))
    )
    inside = Window.partitionBy(*resource, "bucket").orderBy("at", "starts").rowsBetween(Window.unboundedPreceding, -1)
    started = F.coalesce(F.sum("starts").over(inside), F.lit(0)).alias("started_inside")
    ended = F.coalesce(F.sum(1 - F.col("starts")).over(inside), F.lit(0)).alias("ended_inside")
    counted = points.select("*", started, ended).join(totals, [*resource, "bucket"])
    part = F.when(F.col("starts") == 0, F.col("started") + F.col("started_inside")).otherwise(
        -F.col("ended") - F.col("ended_inside")
    )
    return counted.groupBy(*resource, key).agg((F.sum(part) - 1).alias("overlaps"))
