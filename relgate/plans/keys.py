"""Key and reference checks across the three extract-based domains, and the
shape of each change feed's repeated keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relgate.operators.integrity import key_text, key_violations, reference_violations
from relgate.plans.fleet import current_assignments
from relgate.plans.lib import current_line_pairs, current_rentals
from relgate.plans.pub import current_releases
from relgate.sources.tables import TABLE_KEYS, load

# Extracts whose keys are checked (the feeds are keyed by statement order instead).
KEYED_EXTRACTS = [
    "pub_author",
    "pub_book",
    "pub_author_book",
    "fleet_department",
    "fleet_employee",
    "fleet_vehicle",
    "lib_reader",
    "lib_book",
]

FEEDS = ["pub_release", "fleet_assignment", "lib_rental", "lib_rental_line"]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values that are NULL or carried by several rows, per extract."""
    return _union(
        [
            key_violations(load(spark, data_dir, name), TABLE_KEYS[name]).select(
                F.lit(name).alias("table_name"), "key_value", "row_count"
            )
            for name in KEYED_EXTRACTS
        ]
    )


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-NULL references with no parent row, with how many child rows carry them.

    Feeds are checked at their current state; the link table with all its rows.
    """
    authors = load(spark, data_dir, "pub_author")
    books = load(spark, data_dir, "pub_book")
    staff = load(spark, data_dir, "fleet_employee")
    vehicles = load(spark, data_dir, "fleet_vehicle")
    readers = load(spark, data_dir, "lib_reader")
    lib_books = load(spark, data_dir, "lib_book")
    links = load(spark, data_dir, "pub_author_book")
    releases = current_releases(spark, data_dir)
    trips = current_assignments(spark, data_dir)
    rentals = current_rentals(spark, data_dir)
    lines = current_line_pairs(spark, data_dir)
    refs = [
        ("pub_author_book", "author_id", links, authors, "author_id"),
        ("pub_author_book", "book_id", links, books, "book_id"),
        ("pub_release", "book_id", releases, books, "book_id"),
        ("fleet_assignment", "employee_id", trips, staff, "employee_id"),
        ("fleet_assignment", "vehicle_id", trips, vehicles, "vehicle_id"),
        ("lib_rental", "reader_id", rentals, readers, "reader_id"),
        ("lib_rental_line", "rental_id", lines, rentals, "rental_id"),
        ("lib_rental_line", "book_id", lines, lib_books, "book_id"),
    ]
    return _union(
        [
            reference_violations(child.select(col), col, parent, key)
            .groupBy(col)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(
                F.lit(table).alias("child_table"),
                F.lit(col).alias("child_column"),
                F.col(col).cast("string").alias("value"),
                "row_count",
            )
            for table, col, child, parent, key in refs
        ]
    )


def feed_key_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed keys with several rows: how many rows, batches and distinct versions."""
    parts = []
    for name in FEEDS:
        feed = load(spark, data_dir, name)
        keys = TABLE_KEYS[name]
        body = [c for c in feed.columns if c != "batch_id"]
        # Most keys occur once; only the others are worth comparing whole rows.
        repeated = feed.groupBy(*keys).count().where(F.col("count") > 1).drop("count")
        stats = feed.join(repeated, keys, "left_semi").groupBy(*keys).agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("batch_id").alias("batch_count"),
            F.count_distinct(F.struct(*[F.col(c) for c in body])).alias("version_count"),
        )
        parts.append(
            stats.where(F.col("row_count") > 1).select(
                F.lit(name).alias("table_name"), key_text(keys).alias("key_value"), "row_count", "batch_count", "version_count"
            )
        )
    return _union(parts)
