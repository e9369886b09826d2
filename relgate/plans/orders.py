"""Questions over the shared order tables: customers, parts, orders and line items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relgate.functions.dates import calendar_days
from relgate.operators.integrity import reference_violations
from relgate.operators.relational import divide, group_leaders, lacking_match, top_n, top_with_ties
from relgate.sources.tables import load


def orders_without_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders no line item refers to (a NULL order key matches nothing, so it is kept)."""
    orders = load(spark, data_dir, "orders").select("o_orderkey", "o_custkey")
    lines = load(spark, data_dir, "lineitem").select(F.col("l_orderkey"))
    return lacking_match(orders, lines, F.col("o_orderkey") == F.col("l_orderkey"))


def customers_all_part_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with orders covering every part type.

    Line items meet the part dimension first and collapse to distinct
    (order, type) pairs before the join with orders.
    """
    part = load(spark, data_dir, "part").select("p_partkey", "p_type")
    order_types = (
        load(spark, data_dir, "lineitem")
        .select("l_orderkey", "l_partkey")
        .join(part, F.col("l_partkey") == F.col("p_partkey"))
        .select("l_orderkey", "p_type")
        .where(F.col("p_type").isNotNull())
        .distinct()
    )
    customer_types = (
        order_types.join(load(spark, data_dir, "orders").select("o_orderkey", "o_custkey"), F.col("l_orderkey") == F.col("o_orderkey"))
        .select(F.col("o_custkey").alias("c_custkey"), "p_type")
    )
    customers = load(spark, data_dir, "customer").select("c_custkey", "c_name")
    return divide(customers, "c_custkey", customer_types, "p_type", part).select("c_custkey", "c_name")


def lineitem_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """(order, line number) keys carried by several rows, and keys with a NULL part."""
    keys = load(spark, data_dir, "lineitem").select("l_orderkey", "l_linenumber")
    counts = keys.groupBy("l_orderkey", "l_linenumber").agg(F.count(F.lit(1)).alias("row_count"))
    return counts.where(
        (F.col("row_count") > 1) | F.col("l_orderkey").isNull() | F.col("l_linenumber").isNull()
    )


def lineitem_orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line item references to orders, parts or suppliers that do not exist."""
    lines = load(spark, data_dir, "lineitem")
    refs = [
        ("l_orderkey", load(spark, data_dir, "orders"), "o_orderkey"),
        ("l_partkey", load(spark, data_dir, "part"), "p_partkey"),
        ("l_suppkey", load(spark, data_dir, "supplier"), "s_suppkey"),
    ]
    parts = [
        reference_violations(lines.select(col), col, parent, key)
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(col).alias("column_name"), F.col(col).alias("value"), "row_count")
        for col, parent, key in refs
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def top_customers_by_orders(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` customers with the most orders, ties at the cut kept."""
    customers = load(spark, data_dir, "customer").select("c_custkey", "c_name")
    counts = (
        load(spark, data_dir, "orders")
        .select(F.col("o_custkey").alias("c_custkey"))
        .groupBy("c_custkey")
        .agg(F.count(F.lit(1)).alias("order_count"))
        .join(customers, "c_custkey")
    )
    return top_with_ties(counts, "order_count", n).select(
        "c_custkey", "c_name", "order_count", F.col("rank").cast("int").alias("rank")
    )


def cheapest_parts_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per part type, every part at the lowest retail price."""
    parts = load(spark, data_dir, "part").select("p_type", "p_partkey", "p_retailprice").where(
        F.col("p_retailprice").isNotNull()
    )
    return group_leaders(parts, ["p_type"], "p_retailprice", lowest=True)


def supplier_most_part_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one supplier whose line items cover the most part types (smallest key on ties)."""
    part = load(spark, data_dir, "part").select("p_partkey", "p_type")
    supplied = (
        load(spark, data_dir, "lineitem")
        .select("l_suppkey", "l_partkey")
        .distinct()
        .join(part, F.col("l_partkey") == F.col("p_partkey"))
    )
    counts = supplied.groupBy("l_suppkey").agg(F.count_distinct("p_type").alias("type_count"))
    return top_n(counts, [F.col("type_count").desc(), F.col("l_suppkey").asc_nulls_last()], 1)


def order_ship_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order, calendar days from ordering to its last shipment.

    Both sides are reduced to one row per order key (latest ship date, latest
    order date) before they meet, and both aggregations share the join's
    partitioning.
    """
    last_ship = (
        load(spark, data_dir, "lineitem")
        .where(F.col("l_shipdate").isNotNull())
        .groupBy(F.col("l_orderkey").alias("o_orderkey"))
        .agg(F.max("l_shipdate").alias("_ship"))
    )
    ordered = (
        load(spark, data_dir, "orders")
        .where(F.col("o_orderdate").isNotNull())
        .groupBy("o_orderkey")
        .agg(F.max("o_orderdate").alias("_ordered"))
    )
    return ordered.join(last_ship, "o_orderkey").select(
        "o_orderkey", calendar_days(F.col("_ordered"), F.col("_ship")).alias("ship_days")
    )
