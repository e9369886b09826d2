"""Guarded application of change batches: all of a batch, or none of it.

Used when every rule looks at one statement row and the fixed lookup tables
only, so a batch's verdict depends on the batch alone. Then the verdicts of
all batches are one set-based job (no loop over batches): find the rows that
break a rule, reject their batches, and merge the accepted rows into the
current state, latest batch winning per key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relgate.sources.feeds import latest_per_key
from relgate.sources.sinks import write_table


@dataclass(frozen=True)
class RowRule:
    """A rule judged row by row: maps statement rows to the rows that break it."""

    name: str
    message: str
    violations: Callable[[DataFrame], DataFrame]


def rejected_batches(feed: DataFrame, rules: Sequence[RowRule], batch: str = "batch_id") -> DataFrame:
    """(batch, rule, violating_rows): distinct statement rows breaking each rule."""
    cols = feed.columns
    parts = [
        rule.violations(feed)
        .select(*cols)
        .distinct()
        .groupBy(batch)
        .agg(F.count(F.lit(1)).alias("violating_rows"))
        .select(batch, F.lit(rule.name).alias("rule"), F.lit(rule.message).alias("message"), "violating_rows")
        for rule in rules
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def accepted_rows(feed: DataFrame, rejected: DataFrame, batch: str = "batch_id") -> DataFrame:
    """Statement rows of batches that no rule rejected."""
    return feed.join(rejected.select(batch).distinct(), batch, "left_anti")


def apply_batches(
    feed: DataFrame, table_name: str, keys: Sequence[str], rules: Sequence[RowRule], out_dir: str, batch: str = "batch_id"
) -> tuple[DataFrame, DataFrame]:
    """Judge every batch of ``table_name`` and merge the accepted ones.

    Returns ``(final, rejected)``, written under ``out_dir``: the final table (one row per key, from the
    accepted batch with the highest number) and the rejection report. The report is written first and
    read for the final table, so each rule is judged once.
    """
    rejected = rejected_batches(feed, rules, batch).withColumn("table_name", F.lit(table_name))
    rejected = write_table(rejected, f"{out_dir}/rejected")
    final = latest_per_key(accepted_rows(feed, rejected, batch), list(keys), batch)
    return write_table(final, f"{out_dir}/final"), rejected
