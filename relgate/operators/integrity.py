"""Key, reference and row checks, and the audit report that combines them.

Each check is a lazy DataFrame of violating rows; the report counts them in a
single job, one row per rule (also when the count is 0).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_text(keys: Sequence[str]) -> Column:
    """The key as text: a single code, or a pair written 'a/b'. NULL if any part is NULL."""
    if len(keys) == 1:
        return F.col(keys[0]).cast("string")
    parts: list[Column] = []
    for i, k in enumerate(keys):
        if i:
            parts.append(F.lit("/"))
        parts.append(F.col(k).cast("string"))
    return F.concat(*parts)


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that are NULL (any part) or carried by several rows.

    Returns ``key_value`` (NULL for the NULL group) and ``row_count``. Groups
    by the key columns themselves, so distinct pairs never merge through their
    text form, and rows already dealt out by a key column stay where they are;
    the map-side partial count keeps hot keys cheap.
    """
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    found = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(any_null | (F.col("_n") > 1))
    # Only the keys found are left to merge: those with a NULL part form one group.
    merged = (
        found.select(*[F.when(~any_null, F.col(k)).alias(k) for k in keys], any_null.alias("_null"), "_n")
        .groupBy("_null", *keys)
        .agg(F.sum("_n").alias("row_count"))
    )
    return merged.select(F.when(~F.col("_null"), key_text(keys)).alias("key_value"), "row_count")


def key_violation_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every row whose key is NULL or shared with another row (all copies)."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    dup = (
        df.where(~any_null).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).drop("_n")
    )
    return df.where(any_null).unionByName(df.where(~any_null).join(dup, list(keys), "left_semi"))


def reference_violations(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` names no parent row (anti join)."""
    parents = parent.select(F.col(parent_key).alias("_parent_key")).where(F.col("_parent_key").isNotNull())
    return child.where(F.col(column).isNotNull()).join(
        parents, F.col(column) == F.col("_parent_key"), "left_anti"
    )


@dataclass(frozen=True)
class Rule:
    """A named rule: its message and the lazy DataFrame of violating rows.

    If equal violations were counted together, ``rows`` names the column with their number.
    """

    name: str
    message: str
    violations: DataFrame
    rows: str | None = None

    def count(self) -> Column:
        return F.coalesce(F.sum(self.rows), F.lit(0)).cast("long") if self.rows else F.count(F.lit(1))


def audit_report(rules: Sequence[Rule]) -> DataFrame:
    """One row per rule with its message and violation count (0 when clean)."""
    parts = [
        r.violations.agg(r.count().alias("violations")).select(
            F.lit(r.name).alias("rule"), F.lit(r.message).alias("message"), "violations"
        )
        for r in rules
    ]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report
