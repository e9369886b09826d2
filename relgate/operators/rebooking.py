"""Resolve overlapping bookings: settle who keeps a resource, and find free ones for the others.

Bookings have the columns ``key``, ``resource``, ``start`` and ``end`` (whole numbers, ``start`` before ``end``,
none NULL). One that starts at the very moment another ends doesn't overlap it.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relgate.session import ensure_checkpoint_dir

BOOKING = ["key", "resource", "start", "end"]
FOREVER = 1 << 61


def keep_disjoint(bookings: DataFrame) -> DataFrame:
    """Of each resource's bookings by ``end``, then ``key``, those that overlap none kept before.

    Of bookings with the same start, only the first to end can be kept: the others contain it, so they overlap
    either it or what it overlaps. They go before the shuffle. What is left is read in order, one row at a
    time, so memory doesn't follow the number of a resource's bookings.
    """
    first = bookings.groupBy("resource", "start").agg(F.min(F.struct("end", "key")).alias("first"))
    ordered = first.select("first.key", "resource", "start", "first.end").repartition("resource")

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, free_from = None, 0
        for batch in batches:
            kept = np.zeros(len(batch), bool)
            for i, (resource, start, end) in enumerate(zip(batch["resource"], batch["start"], batch["end"])):
                if resource != current or start >= free_from:
                    current, free_from, kept[i] = resource, end, True
            yield batch[kept]

    return ordered.sortWithinPartitions("resource", "end", "key").mapInPandas(keep, ordered.schema)


def _fill_gaps(events: DataFrame, schema: str) -> DataFrame:
    """Place bookings in gaps; ``events`` are both, sorted by pool, window and time, gaps first."""

    def sweep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cell = None
        for batch in batches:
            placed = []
            for pool, window, at, is_booking, until, name in batch.itertuples(index=False, name=None):
                if (pool, window) != cell:
                    cell, free, taken = (pool, window), [], []
                if not is_booking:
                    insort(free, (until, name))
                    continue
                while taken and taken[0][0] <= at:
                    insort(free, heappop(taken)[1:])
                del free[: bisect_left(free, (at + 1,))]  # gaps that have closed
                fit = bisect_left(free, (until,))  # the gap that closes first of those long enough
                if fit < len(free):
                    gap = free.pop(fit)
                    placed.append((name, gap[1], at, until))
                    heappush(taken, (until, *gap))
            yield pd.DataFrame(placed, columns=BOOKING)

    return events.mapInPandas(sweep, schema)


def rebook(waiting: DataFrame, kept: DataFrame, resources: DataFrame, span: int) -> DataFrame:
    """Give ``waiting`` bookings a resource of their ``pool`` that is free for their whole time.

    ``kept`` bookings stay; no two of one resource may overlap. ``resources`` lists each ``resource`` once with
    its ``pool``, a string; a NULL pool matches nothing. Returns the bookings that were placed, with their new
    resource. None of the others would fit any resource of its pool.

    Pools are split by time. Windows are ``2 * span`` long and start every ``span``, so that a booking no longer
    than ``span`` lies inside the window it starts in the first half of. Longer ones use windows of twice
    the length, and so on. Windows that don't overlap are filled at the same time, the others in turn. Each booking
    is tried once against all gaps of its pool; gaps only shrink, so what fails would also fail later.
    """
    ensure_checkpoint_dir(waiting.sparkSession)
    resources = resources.where("resource is not null and pool is not null").select("resource", "pool")
    spans = F.expr(f"(end - start - 1) div {span}")
    waiting = waiting.where("pool is not null").select("pool", "key", "start", "end")
    waiting = waiting.withColumn("level", F.when(spans == 0, 0).otherwise(F.length(F.bin(spans))))
    waiting = waiting.withColumn("step", F.expr(f"cast(floor(start / ({span}L * shiftleft(1L, level))) as long)"))
    waiting = waiting.withColumn("odd", F.expr("cast(pmod(step, 2) as int)")).checkpoint()
    turns = waiting.groupBy("level", "odd").agg(F.min("start").alias("first"), F.max("end").alias("last"))

    # Every resource starts with a booking before all time, so that each gap follows a booking.
    taken = kept.select("resource", "start", "end").join(resources, "resource")
    taken = taken.unionByName(resources.selectExpr("resource", f"-{FOREVER}L start", f"-{FOREVER}L end", "pool"))
    schema = f"key {waiting.schema['key'].dataType.simpleString()}, resource string, start long, end long"
    placed = waiting.sparkSession.createDataFrame([], schema)
    for turn in turns.orderBy("level", "odd").collect():  # two rows for each doubling of the length at most
        step = span << turn["level"]
        now = waiting.where((F.col("level") == turn["level"]) & (F.col("odd") == turn["odd"]))
        now = now.withColumn("window", F.expr("(step - odd) div 2"))
        gaps = taken.selectExpr(
            "pool", "resource", "end opens",
            f"lead(start, 1, {FOREVER}L) over (partition by resource order by start) closes",
        ).where(f"opens < closes and opens < {turn['last']}L and closes > {turn['first']}L")

        def window(moment: str) -> str:
            return f"cast(floor(({moment} - {turn['odd'] * step}L) / {2 * step}L) as long)"

        first, last = window(f"greatest(opens, {turn['first']}L)"), window(f"least(closes, {turn['last']}L) - 1")
        gaps = gaps.withColumn("window", F.explode(F.expr(f"sequence({first}, {last})")))
        gaps = gaps.join(now.select("pool", "window").distinct(), ["pool", "window"], "left_semi")
        events = gaps.selectExpr("pool", "window", "opens at", "0 is_booking", "closes until", "resource name").unionAll(
            now.selectExpr("pool", "window", "start at", "1 is_booking", "end until", "key name")
        )
        order = ["pool", "window", "at", "is_booking", "until", "name"]
        found = _fill_gaps(events.repartition("pool", "window").sortWithinPartitions(*order), schema).checkpoint()
        placed = placed.unionByName(found)
        taken = taken.unionByName(found.select("resource", "start", "end").join(resources, "resource"))
    return placed
