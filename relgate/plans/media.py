"""Tape and disc rental, derived from the shared order tables.

Rules: an item's genre must be one of the four the shop stocks, and only VIP
customers may rent more than five items at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relgate.operators.guards import RowRule, apply_batches
from relgate.operators.integrity import Rule, audit_report, key_violations, reference_violations
from relgate.operators.relational import group_leaders, having_match, top_with_ties
from relgate.session import run_dir
from relgate.sources.media import media_tables
from relgate.sources.sinks import write_table

# Domain literals: the four stocked genres (music, action film, romance film,
# animated film), the romance genre and item count of the customer query, the
# VIP tier and the largest rental a non-VIP may make.
ALLOWED_GENRES = ("ca nhạc", "phim hành động", "phim tình cảm", "phim hoạt hình")
ROMANCE = "phim tình cảm"
OVER = 3
VIP = "VIP"
BULK_LIMIT = 5

MESSAGES = {
    "pk_media_customer": "customer code missing or repeated",
    "pk_media_item": "item code missing or repeated",
    "pk_media_rental": "rental code missing or repeated",
    "pk_media_rental_line": "rental line missing a code or repeated",
    "fk_rental_customer": "rental names an unknown customer",
    "fk_line_rental": "line names an unknown rental",
    "fk_line_item": "line names an unknown item",
    "rule_genre_in_domain": "an item's genre must be one of the stocked genres",
    "rule_bulk_needs_vip": "only VIP customers may rent more than the item limit at once",
}

TABLE_KEYS = {
    "media_customer": ["customer_id"],
    "media_item": ["item_id"],
    "media_rental": ["rental_id"],
    "media_rental_line": ["rental_id", "item_id"],
}


# ---- rules ----

def foreign_genre_items(items: DataFrame, allowed: tuple[str, ...] = ALLOWED_GENRES) -> DataFrame:
    return items.where(F.col("genre").isNotNull() & ~F.col("genre").isin(*allowed))


def bulk_without_vip(rentals: DataFrame, customers: DataFrame, limit: int = BULK_LIMIT, tier: str = VIP) -> DataFrame:
    """Rental rows over ``limit`` items by an existing customer of another non-NULL tier."""
    others = customers.where(F.col("tier").isNotNull() & (F.col("tier") != F.lit(tier))).select("customer_id")
    return having_match(rentals.where(F.col("quantity") > F.lit(limit)), others, "customer_id")


def rule_genre_in_domain(spark: SparkSession, data_dir: str, allowed: tuple[str, ...] = ALLOWED_GENRES) -> DataFrame:
    """Items whose non-NULL genre is not one of ``allowed``."""
    items = media_tables(spark, data_dir, "media_item")["media_item"]
    return foreign_genre_items(items, allowed).select("item_id", "genre")


def rule_bulk_needs_vip(spark: SparkSession, data_dir: str, limit: int = BULK_LIMIT, tier: str = VIP) -> DataFrame:
    """Rentals of more than ``limit`` items by customers whose tier is not ``tier``."""
    t = media_tables(spark, data_dir, "media_rental", "media_customer")
    return bulk_without_vip(t["media_rental"], t["media_customer"], limit, tier).select("rental_id")


# ---- questions ----

def customers_by_genre_quantity(spark: SparkSession, data_dir: str, genre: str = ROMANCE, over: int = OVER) -> DataFrame:
    """Customers with a rental of more than ``over`` items that holds an item of ``genre``."""
    t = media_tables(spark, data_dir)
    items = t["media_item"].where(F.col("genre") == F.lit(genre)).select("item_id")
    lines = having_match(t["media_rental_line"], items, "item_id").select("rental_id")
    rentals = having_match(t["media_rental"].where(F.col("quantity") > F.lit(over)), lines, "rental_id")
    return having_match(t["media_customer"].select("customer_id", "name"), rentals.select("customer_id"), "customer_id")


def top_vip_customers(spark: SparkSession, data_dir: str, tier: str = VIP) -> DataFrame:
    """Customers of ``tier`` with the largest total declared quantity (ties kept)."""
    t = media_tables(spark, data_dir, "media_customer", "media_rental")
    members = t["media_customer"].where(F.col("tier") == F.lit(tier)).select("customer_id", "name")
    totals = (
        t["media_rental"]
        .select("customer_id", "quantity")
        .join(members.select("customer_id"), "customer_id", "left_semi")
        .groupBy("customer_id")
        .agg(F.sum(F.col("quantity").cast("bigint")).alias("total_quantity"))
    )
    leaders = top_with_ties(totals.join(members, "customer_id"), "total_quantity", 1)
    return leaders.select("customer_id", "name", "total_quantity")


def top_customers_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre, the customers with the most rental lines (ties kept).

    Lines are counted per (rental, genre) before meeting the rentals, so the
    big join carries one row per rental and genre instead of one per line.
    """
    t = media_tables(spark, data_dir)
    items = t["media_item"].where(F.col("genre").isNotNull()).select("item_id", "genre")
    per_rental = (
        t["media_rental_line"].join(items, "item_id").groupBy("rental_id", "genre").agg(F.count(F.lit(1)).alias("_n"))
    )
    per_customer = (
        per_rental.join(t["media_rental"].select("rental_id", "customer_id"), "rental_id")
        .groupBy("genre", "customer_id")
        .agg(F.sum("_n").alias("rental_count"))
    )
    customers = t["media_customer"].select("customer_id", "name")
    leaders = group_leaders(per_customer.join(customers, "customer_id"), ["genre"], "rental_count")
    return leaders.select("genre", "customer_id", "name", F.col("rental_count").cast("bigint").alias("rental_count"))


# ---- audit, build and guarded application ----

def audit_rules(spark: SparkSession, data_dir: str) -> list[Rule]:
    t = media_tables(spark, data_dir)
    per_item = t["media_rental_line"].groupBy("item_id").agg(F.count(F.lit(1)).alias("row_count"))
    counted = {f"pk_{name}": key_violations(t[name], keys) for name, keys in TABLE_KEYS.items()}
    counted["fk_line_item"] = reference_violations(per_item, "item_id", t["media_item"], "item_id")
    found = {
        "fk_rental_customer": reference_violations(t["media_rental"], "customer_id", t["media_customer"], "customer_id"),
        "fk_line_rental": reference_violations(t["media_rental_line"], "rental_id", t["media_rental"], "rental_id"),
        "rule_genre_in_domain": foreign_genre_items(t["media_item"]),
        "rule_bulk_needs_vip": bulk_without_vip(t["media_rental"], t["media_customer"]),
    }
    rules = [Rule(name, MESSAGES[name], df, "row_count") for name, df in counted.items()]
    return rules + [Rule(name, MESSAGES[name], df) for name, df in found.items()]


def media_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    report = write_table(audit_report(audit_rules(spark, data_dir)), run_dir(spark, "media_audit"))
    return report.select("rule", "violations")


def build_tables(spark: SparkSession, data_dir: str, namespace_dir: str) -> dict[str, DataFrame]:
    """Write the four media tables under ``namespace_dir`` and read them back."""
    return {
        name: write_table(df, f"{namespace_dir}/{name}") for name, df in media_tables(spark, data_dir).items()
    }


def media_build_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts and key violations of the four written media tables."""
    written = build_tables(spark, data_dir, f"{run_dir(spark, 'media_build_tables')}/media")
    parts = []
    for name, keys in TABLE_KEYS.items():
        df = written[name]
        rows = df.agg(F.count(F.lit(1)).alias("row_count"))
        bad = key_violations(df, keys).agg(F.coalesce(F.sum("row_count"), F.lit(0)).cast("bigint").alias("key_violations"))
        parts.append(rows.crossJoin(bad).select(F.lit(name).alias("table_name"), "row_count", "key_violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rental_day_rules(customers: DataFrame, limit: int = BULK_LIMIT, tier: str = VIP) -> list[RowRule]:
    """The rules a day of rentals must pass, judged row by row."""
    return [
        RowRule(
            "fk_rental_customer",
            MESSAGES["fk_rental_customer"],
            lambda feed: reference_violations(feed, "customer_id", customers, "customer_id"),
        ),
        RowRule("rule_bulk_needs_vip", MESSAGES["rule_bulk_needs_vip"], lambda feed: bulk_without_vip(feed, customers, limit, tier)),
    ]


def daily_batches(rentals: DataFrame) -> DataFrame:
    """Rentals numbered by the calendar date of renting; NULL dates form no batch."""
    return rentals.withColumn("batch_date", F.to_date("rented_at")).where(F.col("batch_date").isNotNull())


def rental_guarded_apply(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    t = media_tables(spark, data_dir, "media_customer", "media_rental")
    rules = rental_day_rules(t["media_customer"])
    return apply_batches(daily_batches(t["media_rental"]), "media_rental", ["rental_id"], rules, out_dir, "batch_date")


def media_rental_guarded_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    final, _ = rental_guarded_apply(spark, data_dir, run_dir(spark, "media_rental_guarded_apply"))
    return final.select("rental_id", "customer_id", "rented_at", "quantity", "batch_date")
