"""Continuous guarded applies and rule alerts for the domains' feeds.

Each ``*_stream_apply`` drains a landing folder of statement files (Parquet,
each batch whole in one file, files arriving in batch order) through the
domain's guard and commits to ``out_root``; the matching ``*_table`` reads the
guarded table back. Restarting a function on the same ``out_root`` resumes
from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from relgate.plans import fleet, lib, media, pub
from relgate.sources.media import media_customer, media_rental
from relgate.sources.tables import RAW_SCHEMAS, load
from relgate.streaming.guards import alert_decider, alerts, current_table, guard_decider, run_stream

MEDIA_APPLIED = T.StructType(
    [
        T.StructField("rental_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("rented_at", T.TimestampNTZType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("batch_date", T.DateType()),
    ]
)


def _source(spark: SparkSession, landing: str, schema: T.StructType, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def pub_release_stream_apply(spark: SparkSession, landing: str, data_dir: str, out_root: str, max_files: int | None = None):
    source = _source(spark, landing, RAW_SCHEMAS["pub_release"], max_files)
    return run_stream(spark, source, out_root, guard_decider(pub.release_row_rules(spark, data_dir)))


def pub_release_table(spark: SparkSession, out_root: str) -> DataFrame:
    return current_table(spark, out_root, RAW_SCHEMAS["pub_release"], ["release_id"])


def fleet_assignment_stream_apply(
    spark: SparkSession, landing: str, data_dir: str, out_root: str, max_files: int | None = None
):
    source = _source(spark, landing, RAW_SCHEMAS["fleet_assignment"], max_files)
    return run_stream(spark, source, out_root, guard_decider(fleet.assignment_row_rules(spark, data_dir)))


def fleet_assignment_table(spark: SparkSession, out_root: str) -> DataFrame:
    return current_table(spark, out_root, RAW_SCHEMAS["fleet_assignment"], ["assignment_id"])


def media_rental_stream_apply(spark: SparkSession, landing: str, data_dir: str, out_root: str, max_files: int | None = None):
    """Orders arrive as a stream of whole days; each day is one guarded batch."""
    customers = media_customer(load(spark, data_dir, "customer"))
    decide = guard_decider(media.rental_day_rules(customers), batch_col="batch_date")
    source = media.daily_batches(media_rental(_source(spark, landing, RAW_SCHEMAS["orders"], max_files)))
    return run_stream(spark, source, out_root, decide)


def media_rental_table(spark: SparkSession, out_root: str) -> DataFrame:
    return current_table(spark, out_root, MEDIA_APPLIED, ["rental_id"], batch_col="batch_date")


def lib_rule_alerts_stream(spark: SparkSession, landing: str, data_dir: str, out_root: str, max_files: int | None = None):
    source = _source(spark, landing, RAW_SCHEMAS["lib_rental"], max_files)
    return run_stream(spark, source, out_root, alert_decider(lib.rental_row_rules(spark, data_dir), "rental_id"))


def lib_rule_alerts(spark: SparkSession, out_root: str) -> DataFrame:
    return alerts(spark, out_root, T.StructField("rental_id", T.StringType()))


def fleet_rule_alerts_stream(spark: SparkSession, landing: str, data_dir: str, out_root: str, max_files: int | None = None):
    source = _source(spark, landing, RAW_SCHEMAS["fleet_assignment"], max_files)
    return run_stream(spark, source, out_root, alert_decider(fleet.assignment_row_rules(spark, data_dir), "assignment_id"))


def fleet_rule_alerts(spark: SparkSession, out_root: str) -> DataFrame:
    return alerts(spark, out_root, T.StructField("assignment_id", T.StringType()))


