"""Relational building blocks: matching paths, division and leaders with ties.

All of them are plain DataFrame plans. Leaders join each group's best value,
which is combined before the shuffle, so a group holding a third of all rows
stays spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def having_match(entities: DataFrame, facts: DataFrame, on: str | Sequence[str] | Column) -> DataFrame:
    """Entities with at least one matching fact, each kept once (a semi join).

    This is what ``SELECT DISTINCT`` over a join chain means when the entity
    key is unique, without multiplying rows or aggregating afterwards.
    """
    return entities.join(facts, on, "left_semi")


def lacking_match(rows: DataFrame, facts: DataFrame, on: str | Sequence[str] | Column) -> DataFrame:
    """Rows with no matching fact (``NOT EXISTS``, an anti join)."""
    return rows.join(facts, on, "left_anti")


def divide(
    candidates: DataFrame,
    key: str,
    pairs: DataFrame,
    item: str,
    divisor: DataFrame,
) -> DataFrame:
    """Candidates paired (through ``pairs``) with every item of ``divisor``.

    Relational division by counting: distinct (key, item) pairs restricted to
    divisor items are counted per key and compared with the number of divisor
    items. Candidate rows keep their multiplicity, and an empty divisor keeps
    every candidate. No candidates-by-divisor product is ever built; the only
    cross join is against a one-row count.
    """
    items = divisor.select(item).where(F.col(item).isNotNull()).distinct()
    need = items.agg(F.count(F.lit(1)).alias("_need"))
    have = (
        pairs.select(key, item)
        .where(F.col(key).isNotNull() & F.col(item).isNotNull())
        .join(candidates.select(key).distinct(), key, "left_semi")
        .join(items, item, "left_semi")
        .distinct()
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_have"))
    )
    return (
        candidates.join(have, key, "left")
        .crossJoin(need)
        .where(F.coalesce(F.col("_have"), F.lit(0)) == F.col("_need"))
        .drop("_have", "_need")
    )


def group_leaders(df: DataFrame, group: Sequence[str], measure: str, lowest: bool = False) -> DataFrame:
    """Rows whose ``measure`` is the highest (or lowest) of their group, ties kept.

    Rows with a NULL group value or measure are left out, as an equality
    match would never select them. The best value per group comes from a
    partial aggregation and is joined back, so any number of tied rows (even
    a third of the table in one group) stays spread over many tasks.
    """
    keep = F.col(measure).isNotNull()
    for g in group:
        keep = keep & F.col(g).isNotNull()
    rows = df.where(keep)
    pick = F.min if lowest else F.max
    best = rows.groupBy(*group).agg(pick(measure).alias("_best"))
    joined = rows.join(best, list(group)) if group else rows.crossJoin(best)
    return joined.where(F.col(measure) == F.col("_best")).drop("_best")


def top_with_ties(
    df: DataFrame, measure: str, n: int, partition: Sequence[str] = (), rank_col: str = "rank"
) -> DataFrame:
    """Rows whose rank is at most ``n``, where rank is 1 plus the number of rows
    (in the same partition) with a higher ``measure``; ties at the cut are kept.

    Only distinct measure values are ranked: at most ``n`` of them per
    partition can qualify, and they are found with a row limit that Spark
    applies before the shuffle. Their ranks are joined back to the rows.
    NULL measures rank after every value; when all are NULL they share rank 1.
    """
    values = df.groupBy(*partition, measure).agg(F.count(F.lit(1)).alias("_rows"))
    order = F.col(measure).desc_nulls_last()
    by_value = Window.partitionBy(*partition).orderBy(order) if partition else Window.orderBy(order)
    if partition:
        top_values = values.withColumn("_pos", F.row_number().over(by_value)).where(F.col("_pos") <= n)
    else:  # only the n largest values reach the task that ranks them, whatever n is
        top_values = values.orderBy(order).limit(n)
    higher = by_value.rowsBetween(Window.unboundedPreceding, -1)
    ranks = top_values.withColumn(
        rank_col, (F.lit(1) + F.coalesce(F.sum("_rows").over(higher), F.lit(0))).cast("int")
    ).where(F.col(rank_col) <= n)
    ranks = ranks.select(*[F.col(c).alias(f"_r_{c}") for c in partition], F.col(measure).alias("_r_value"), rank_col)
    cond = F.col(measure).eqNullSafe(F.col("_r_value"))
    for c in partition:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_r_{c}"))
    out = df.join(ranks, cond)
    return out.drop("_r_value", *[f"_r_{c}" for c in partition])


def top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows under a total order (TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(n)
