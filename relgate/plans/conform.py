"""Conformance of stored values to the types the domains declare.

The domains declare bounded text (VARCHAR(n), NVARCHAR(n), CHAR(n)), exact
decimals and minute-precision timestamps, none of which Parquet or a Spark
cast enforces. These jobs flag values that do not fit and produce the
conformed value, one pass per table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relgate.functions.dates import outside_minute_range, round_to_minute
from relgate.functions.numbers import conform_double_decimal, conform_text_decimal
from relgate.functions.text import char_count, strip_trailing_blanks
from relgate.plans.fleet import current_assignments
from relgate.plans.lib import current_rentals
from relgate.plans.pub import current_releases
from relgate.sources.tables import load


@dataclass(frozen=True)
class TableSpec:
    """Declared types of one table's conformed columns (codes are exempt)."""

    name: str
    key: str
    widths: dict[str, int] = field(default_factory=dict)
    decimals: dict[str, tuple[int, int]] = field(default_factory=dict)
    minutes: tuple[str, ...] = ()


# Declared text widths, exact decimal types and minute-precision timestamps.
SPECS: dict[str, TableSpec] = {
    s.name: s
    for s in [
        TableSpec("pub_author", "author_id", {"name": 40, "address": 100}, {"phone": (10, 2)}, ("born_at",)),
        TableSpec("pub_book", "book_id", {"title": 40, "genre": 40}),
        TableSpec("pub_author_book", "author_id"),
        TableSpec("pub_release", "release_id", {"publisher": 100}, {}, ("released_at",)),
        TableSpec("fleet_department", "dept_id", {"dept_name": 25}),
        TableSpec("fleet_employee", "employee_id", {"name": 20}, {"pay_factor": (4, 2)}, ("hired_at",)),
        TableSpec("fleet_vehicle", "vehicle_id", {"make": 20}),
        TableSpec("fleet_assignment", "assignment_id", {"destination": 25}, {}, ("departed_at", "returned_at")),
        TableSpec("lib_reader", "reader_id", {"name": 30, "address": 30, "phone": 15}, {}, ("born_at",)),
        TableSpec("lib_book", "book_id", {"title": 25, "genre": 25, "publisher": 30}),
        TableSpec("lib_rental", "rental_id", {}, {}, ("rented_at", "returned_at")),
    ]
}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Extracts as stored; feeds at their current state."""
    feeds = {
        "pub_release": current_releases,
        "fleet_assignment": current_assignments,
        "lib_rental": current_rentals,
    }
    return feeds[name](spark, data_dir) if name in feeds else load(spark, data_dir, name)


def _explode(df: DataFrame, items: list[Column]) -> DataFrame:
    """One row per (row, conformed column): a single scan, then ``inline``."""
    return df.select(F.inline(F.array(*items)))


# ---- text widths ----

def width_length(col: str) -> Column:
    """Characters counted for the width check: trailing U+0020 blanks do not count."""
    return char_count(strip_trailing_blanks(F.col(col)))


def width_flag(col: str, width: int) -> Column:
    return F.coalesce(width_length(col) > F.lit(width), F.lit(False))


def conform_text_widths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text values longer than their column's declared width."""
    parts = []
    for spec in SPECS.values():
        if not spec.widths:
            continue
        df = _table(spark, data_dir, spec.name)
        items = [
            F.struct(
                F.col(spec.key).cast("string").alias("key_value"),
                F.lit(col).alias("column_name"),
                width_length(col).cast("int").alias("length"),
                F.lit(width).alias("width"),
            )
            for col, width in spec.widths.items()
        ]
        parts.append(
            _explode(df, items)
            .where(F.col("length") > F.col("width"))
            .select(F.lit(spec.name).alias("table_name"), "key_value", "column_name", "length")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---- exact decimals ----

def decimal_value(df: DataFrame, col: str, precision: int, scale: int) -> tuple[Column, Column, Column]:
    """(raw text, conformed decimal, issue) for a double or text column."""
    dtype = dict(df.dtypes)[col]
    if dtype == "double":
        return conform_double_decimal(F.col(col), precision, scale)
    raw = F.col(col).cast("string")
    value, issue = conform_text_decimal(raw, precision, scale)
    return raw, value, issue


def conform_decimal_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw salary factors and author phones as exact decimals, with issues."""
    parts = []
    for spec in SPECS.values():
        if not spec.decimals:
            continue
        df = _table(spark, data_dir, spec.name)
        items = []
        for col, (precision, scale) in spec.decimals.items():
            raw, value, issue = decimal_value(df, col, precision, scale)
            items.append(
                F.struct(
                    F.col(spec.key).cast("string").alias("key_value"),
                    F.lit(col).alias("column_name"),
                    raw.alias("raw"),
                    value.cast("decimal(10,2)").alias("value"),
                    issue.alias("issue"),
                )
            )
        parts.append(
            _explode(df, items).where(F.col("raw").isNotNull()).select(
                F.lit(spec.name).alias("table_name"), "key_value", "column_name", "raw", "value", "issue"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---- minute timestamps ----

def conform_minute_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored timestamp rounded to the minute, flagged when out of range."""
    parts = []
    for spec in SPECS.values():
        if not spec.minutes:
            continue
        df = _table(spark, data_dir, spec.name)
        items = [
            F.struct(
                F.col(spec.key).cast("string").alias("key_value"),
                F.lit(col).alias("column_name"),
                F.col(col).alias("raw"),
                round_to_minute(F.col(col)).alias("rounded"),
            )
            for col in spec.minutes
        ]
        parts.append(
            _explode(df, items)
            .where(F.col("raw").isNotNull())
            .select(
                F.lit(spec.name).alias("table_name"),
                "key_value",
                "column_name",
                "raw",
                "rounded",
                outside_minute_range(F.col("rounded")).alias("out_of_range"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
