"""The whole rental domain as versions: readers, books, slips and lines that always fit together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relgate.plans.deletions import apply_deletions, blocking_references
from relgate.plans.deliveries import apply_delivery
from relgate.plans.loads import conformed, split_by_key
from relgate.session import run_dir
from relgate.sources.tables import TABLE_KEYS, load
from relgate.sources.versions import TableVersions, table_changes

REFERENCE_TABLES = ["lib_reader", "lib_book"]
DOMAIN = [*REFERENCE_TABLES, "lib_rental", "lib_rental_line"]


def publish_rentals(store: TableVersions, data_dir: str) -> None:
    """Publish the domain's tables after the first delivery, after the next one, and after all deletions.

    Each step is a version of its own and starts from the tables of the one before. Steps that ``store`` has
    already are skipped, so a run that was stopped goes on where it ended, and another run adds nothing.
    Rows and batches that a step refused stand in the same version: extract rows with an unusable key in
    ``aside_lib_reader`` and ``aside_lib_book``, batches in ``rejected`` or ``refused``.
    """
    spark = store.spark
    if store.latest() < 1:
        extracts = {}
        for name in REFERENCE_TABLES:
            kept, aside = split_by_key(load(spark, data_dir, name), TABLE_KEYS[name])
            extracts |= {name: conformed(kept, name), f"aside_{name}": aside}
        apply_delivery(store, load(spark, data_dir, "lib_rental"), load(spark, data_dir, "lib_rental_line"), data_dir, extracts)
    if store.latest() < 2:
        unchanged = dict(zip(DOMAIN, store.read(*DOMAIN)))
        references = {name: unchanged[name] for name in REFERENCE_TABLES}
        slips, lines = (load(spark, data_dir, f"{name}_next") for name in ("lib_rental", "lib_rental_line"))
        if apply_delivery(store, slips, lines, data_dir, references) < 2:
            store.publish(unchanged, store.judged())  # the delivery held nothing new
    if store.latest() < 3:
        remaining, outcomes = apply_deletions(load(spark, data_dir, "lib_delete"), dict(zip(DOMAIN, store.read(*DOMAIN))))
        store.publish(remaining | {"outcomes": outcomes, "refused": blocking_references(outcomes)}, store.judged())


def version_changes(store: TableVersions, version: int) -> DataFrame:
    """Per table of a version: its rows, and how many were added, removed or changed since the version before."""
    tables = store.read(*DOMAIN, version=version)
    earlier = store.read(*DOMAIN, version=version - 1) if version > 1 else [t.limit(0) for t in tables]
    counts = []
    for name, before, after in zip(DOMAIN, earlier, tables):
        changed = table_changes(before, after, TABLE_KEYS[name]).agg(
            F.count_if(F.col("change") == "added").alias("rows_added"),
            F.count_if(F.col("change") == "removed").alias("rows_removed"),
            F.count_if(F.col("change") == "replaced").alias("rows_changed"),
        )
        rows = after.agg(F.count(F.lit(1)).alias("row_count"))
        counts.append(rows.crossJoin(changed).select(F.lit(version).alias("version"), F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, counts)


def lib_publish_versions(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Publish the rental domain at ``root`` (a fresh folder unless given) and count what each version changed."""
    store = TableVersions(spark, root or run_dir(spark, "lib_domain"))
    publish_rentals(store, data_dir)
    return reduce(DataFrame.unionByName, (version_changes(store, v) for v in range(1, store.latest() + 1)))
