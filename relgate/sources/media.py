"""The tape and disc rental domain, derived from the shared order tables.

customer -> media_customer, part -> media_item, orders -> media_rental and
distinct (order, part) line pairs -> media_rental_line. Keys stay 64-bit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relgate.sources.tables import load

# Tier thresholds on the account balance, and the part type that carries no genre.
VIP_BALANCE_OVER = 8000
REGULAR_BALANCE_FROM = 0
GENRELESS_TYPE = "ECONOMY"

# Lines that one task compares at a time, so that its memory doesn't follow the size of the table.
TASK_ROWS = 1_000_000


def media_customer(customer: DataFrame) -> DataFrame:
    tier = (
        F.when(F.col("c_acctbal") > VIP_BALANCE_OVER, F.lit("VIP"))
        .when(F.col("c_acctbal") >= REGULAR_BALANCE_FROM, F.lit("REGULAR"))
    )
    return customer.select(
        F.col("c_custkey").alias("customer_id"), F.col("c_name").alias("name"), tier.alias("tier")
    )


def media_item(part: DataFrame) -> DataFrame:
    genre = F.when(F.col("p_type") != F.lit(GENRELESS_TYPE), F.col("p_type"))
    return part.select(F.col("p_partkey").alias("item_id"), F.col("p_name").alias("title"), genre.alias("genre"))


def media_rental(orders: DataFrame) -> DataFrame:
    return orders.select(
        F.col("o_orderkey").alias("rental_id"),
        F.col("o_custkey").alias("customer_id"),
        F.col("o_orderdate").alias("rented_at"),
        (F.lit(1) + F.col("o_orderkey") % 7).cast("int").alias("quantity"),
    )


def media_rental_line(lineitem: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """Distinct lines; those of a large table are dealt out by rental, at most about ``task_rows`` to a task."""
    lines = lineitem.select(F.col("l_orderkey").alias("rental_id"), F.col("l_partkey").alias("item_id"))
    tasks = lineitem.count() // task_rows + 1
    if tasks > int(lineitem.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        lines = lines.repartition(tasks, "rental_id")
    return lines.distinct()


def media_tables(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    """Build the requested media tables (all four by default) from ``data_dir``."""
    builders = {
        "media_customer": lambda: media_customer(load(spark, data_dir, "customer")),
        "media_item": lambda: media_item(load(spark, data_dir, "part")),
        "media_rental": lambda: media_rental(load(spark, data_dir, "orders")),
        "media_rental_line": lambda: media_rental_line(load(spark, data_dir, "lineitem")),
    }
    return {name: builders[name]() for name in (names or builders)}
