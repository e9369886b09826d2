"""One report of every batch the guarded applies reject, across the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relgate.plans import fleet, lib, pub
from relgate.session import run_dir
from relgate.sources.tables import load

REPORT_COLUMNS = ["table_name", "batch_id", "rule", "violating_rows"]


def feed_rejected_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected (table, batch, rule) with the number of rows breaking the rule."""
    root = run_dir(spark, "feed_rejected_batches")
    _, releases = pub.release_guarded_apply(spark, data_dir, f"{root}/pub_release")
    _, trips = fleet.assignment_guarded_apply(spark, data_dir, f"{root}/fleet_assignment")
    rentals = lib.line_guarded_apply(spark, data_dir, f"{root}/lib")["rejected"]
    return (
        releases.select(*REPORT_COLUMNS)
        .unionByName(trips.select(*REPORT_COLUMNS))
        .unionByName(rentals.select(*REPORT_COLUMNS))
        .withColumn("violating_rows", F.col("violating_rows").cast("bigint"))
    )


def feed_batch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: statement batches seen, batches rejected, and rows in the final table."""
    root = run_dir(spark, "feed_batch_outcomes")
    _, releases = pub.release_guarded_apply(spark, data_dir, f"{root}/pub_release")
    final_releases = spark.read.parquet(f"{root}/pub_release/final")
    _, trips = fleet.assignment_guarded_apply(spark, data_dir, f"{root}/fleet_assignment")
    final_trips = spark.read.parquet(f"{root}/fleet_assignment/final")
    guarded = lib.line_guarded_apply(spark, data_dir, f"{root}/lib")
    feeds = [
        ("pub_release", "pub_release", releases, final_releases),
        ("fleet_assignment", "fleet_assignment", trips, final_trips),
        ("lib_rental", "lib_rental", guarded["rejected"].where(F.col("table_name") == "lib_rental"), guarded["rentals"]),
        ("lib_rental_line", "lib_rental_line", guarded["rejected"].where(F.col("table_name") == "lib_rental_line"), guarded["lines"]),
    ]
    parts = []
    for name, table, rejected, final in feeds:
        seen = load(spark, data_dir, table).agg(F.count_distinct("batch_id").alias("batches"))
        bad = rejected.agg(F.count_distinct("batch_id").alias("rejected_batches"))
        rows = final.agg(F.count(F.lit(1)).alias("final_rows"))
        parts.append(seen.crossJoin(bad).crossJoin(rows).select(F.lit(name).alias("table_name"), "batches", "rejected_batches", "final_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
