"""Deleting readers, books and rental slips that nothing refers to any more."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relgate.operators.guarded_delete import judge_deletes
from relgate.plans.lib import current_line_pairs, current_rentals
from relgate.session import ensure_checkpoint_dir, run_dir
from relgate.sources.tables import load
from relgate.sources.versions import TableVersions

# Tables that rows can be deleted from, in the order in which batches with equal numbers apply,
# with their key and what refers to it.
DELETABLE = {
    "lib_rental": ("rental_id", "lib_rental_line"),
    "lib_reader": ("reader_id", "lib_rental"),
    "lib_book": ("book_id", "lib_rental_line"),
}


def apply_deletions(requests: DataFrame, tables: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Apply requests (``batch_id``, ``table_name``, ``key_value``) to the rental domain's four ``tables``.

    Rows sharing a batch number and table form a batch, which is refused if slips or lines still refer to a row
    it would delete. Requests for other tables are ignored. Returns the tables with the rows that remain and
    the outcome of every request.
    """
    ensure_checkpoint_dir(requests.sparkSession)
    remaining, outcomes = dict(tables), []
    deleted_slips = None
    for turn, (name, (key, child)) in enumerate(DELETABLE.items()):
        asked = requests.where(F.col("table_name") == name).select(
            (F.col("batch_id") * len(DELETABLE) + turn).alias("at"), F.col("key_value").alias("key")
        )
        references = tables[child].select(F.col(key).alias("key"), *(["rental_id"] if child == "lib_rental" else []))
        if child == "lib_rental":
            references = references.join(deleted_slips, "rental_id", "left")
        else:
            references = references.withColumn("gone_at", F.lit(None).cast("long"))
        judged = judge_deletes(asked, tables[name].select(F.col(key).alias("key")), references).checkpoint()
        gone = judged.where("outcome = 'deleted'").select(F.col("key").alias(key), F.col("at").alias("gone_at"))
        if name == "lib_rental":
            deleted_slips = gone
        remaining[name] = tables[name].join(gone, key, "left_anti")
        outcomes.append(
            judged.select(
                F.expr(f"(at - {turn}) div {len(DELETABLE)}").alias("batch_id"),
                F.lit(name).alias("table_name"), F.col("key").alias("key_value"), "outcome", "child_rows",
            )
        )
    return remaining, reduce(DataFrame.unionByName, outcomes)


def blocking_references(outcomes: DataFrame) -> DataFrame:
    """The keys that made their batch be refused, and the table whose rows refer to them."""
    children = F.create_map(*(F.lit(x) for name, (_, child) in DELETABLE.items() for x in (name, child)))
    return outcomes.where("outcome = 'refused' and child_rows > 0").select(
        "batch_id", "table_name", "key_value", children[F.col("table_name")].alias("referring_table"), "child_rows"
    )


def lib_guarded_delete(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Apply all requests to delete readers, books and slips of the current tables; one row per request.

    The remaining rows are published together at ``root`` (a fresh folder unless given), with the requests'
    ``outcomes`` and the references that blocked refused batches in ``refused``.
    """
    tables = {
        "lib_reader": load(spark, data_dir, "lib_reader"),
        "lib_book": load(spark, data_dir, "lib_book"),
        "lib_rental": current_rentals(spark, data_dir),
        "lib_rental_line": current_line_pairs(spark, data_dir),
    }
    remaining, outcomes = apply_deletions(load(spark, data_dir, "lib_delete"), tables)
    store = TableVersions(spark, root or run_dir(spark, "lib_guarded_delete"))
    store.publish(remaining | {"outcomes": outcomes, "refused": blocking_references(outcomes)})
    return store.read("outcomes")[0]
