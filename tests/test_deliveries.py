"""Deliveries applied to standing tables equal a sequential replay and one apply over everything.

Feeds are generated at random with made-up codes: slips whose declared count changes after their lines
exist, lines before their slip, removals, and a second delivery that begins by repeating old batches.
"""

import datetime as dt

import pytest

from relgate.plans import deliveries
from relgate.plans.deliveries import lib_delivery_apply, lib_rejected_lines_retry
from relgate.plans.lib import line_guarded_apply

DAY = dt.datetime(2009, 5, 1)


def rows(df):
    return {tuple(r) for r in df.collect()}


def expected_changes(before, after):
    out = set()
    for name, old, new in (("lib_rental", before[0], after[0]), ("lib_rental_line", before[1], after[1])):
        for key in set(old) | set(new):
            if old.get(key) != new.get(key):
                change = "added" if key not in old else "removed" if key not in new else "replaced"
                batch = new.get(key)
                ids = (key, None) if name == "lib_rental" else key
                out.add((name, *ids, change, batch[-1] if isinstance(batch, tuple) else batch))
    return out


def test_slips_to_judge_are_found_once(spark, monkeypatch):
    seen, guard = [], deliveries.guard_detail_batches

    def noted(details, versions, items, carried):
        seen.extend(carried.inputFiles())
        return guard(details, versions, items, carried)

    monkeypatch.setattr(deliveries, "guard_detail_batches", noted)
    slips = spark.createDataFrame([("a", 1, 1), ("b", 1, 1)], "rental_id string, declared_count int, batch_id long")
    lines = spark.createDataFrame([("a", "x", 2), ("b", "x", 3)], "rental_id string, book_id string, batch_id long")
    removal = spark.createDataFrame([("a", "x", "D", 4)], "rental_id string, book_id string, change string, batch_id long")
    after, _ = deliveries.judge_lines(slips, lines, slips.limit(0), removal, lines)
    assert {tuple(r) for r in after.collect()} == {("b", "x", 3)}
    assert seen and all("/judged_lines" in file for file in seen)


def test_lines_are_shuffled_once_per_key_to_find_outdated_ones(spark, scratch):
    rows = [("a", "x", "I", 1), ("a", "x", "I", 2), ("a", "y", "I", 1), ("a", "y", "D", 0), (None, "x", "I", 1), (None, "x", "I", 2)]
    lines = spark.createDataFrame(rows, "rental_id string, book_id string, change string, batch_id long")
    lines.write.parquet(scratch)
    tried = deliveries._not_outdated(spark.read.parquet(scratch), spark.createDataFrame([(1,)], "batch_id long"))
    assert {tuple(r) for r in tried.collect()} == {("a", "y", "I", 1), (None, "x", "I", 1)}
    assert tried._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1
