"""Rental slips and lines as tables that live on: deliveries of statements are applied to what earlier ones left.

The tables stand in a named place (``sources/versions.py``) together with the highest batch number
judged so far. A delivery may repeat batches; those at or below that number are ignored, so
applying it twice changes nothing. Only slips that a delivery touches, and slips whose count is wrong
already, go through the line guard. All others are carried over as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relgate.operators.detail_guard import CARRIED_STATE_BATCH, DetailOutcome, guard_detail_batches
from relgate.operators.guards import accepted_rows, rejected_batches
from relgate.plans.lib import RENTAL_COLUMNS, header_line_mismatches, rental_row_rules
from relgate.session import ensure_checkpoint_dir, run_dir
from relgate.sources.feeds import latest_per_key
from relgate.sources.sinks import write_table
from relgate.sources.tables import RAW_SCHEMAS, load
from relgate.sources.versions import TableVersions, table_changes

LINE_COLUMNS = ["rental_id", "book_id", "batch_id"]
REPORT_COLUMNS = ["table_name", "batch_id", "rule", "violating_rows"]


def judge_lines(
    slips: DataFrame, lines: DataFrame, versions: DataFrame, statements: DataFrame, books: DataFrame
) -> tuple[DataFrame, DetailOutcome]:
    """Apply line ``statements`` to ``lines`` while ``versions`` of slips arrive in the same batch order.

    ``slips`` and ``lines`` are the tables before. Returns all lines afterwards and the guard's outcome.
    """
    # A line batch can only be blocked by slips that it touches or that are mismatched at the time.
    changing = statements.select("rental_id").unionByName(versions.select("rental_id"))
    scope = changing.unionByName(header_line_mismatches(slips, lines).select("rental_id")).distinct()
    # Written once, since the slips and lines before and after are all split by it.
    folder = run_dir(slips.sparkSession, "judged_lines")
    scope = write_table(scope, f"{folder}/scope")
    carried = slips.join(scope, "rental_id", "left_semi").withColumn("batch_id", F.lit(CARRIED_STATE_BATCH).cast("long"))
    counts = ["rental_id", "declared_count", "batch_id"]
    outcome = guard_detail_batches(
        statements,
        carried.select(*counts).unionByName(versions.select(*counts).distinct()),
        books.select("book_id"),
        write_table(lines.join(scope, "rental_id", "left_semi"), f"{folder}/carried"),
    )
    untouched = lines.join(scope, "rental_id", "left_anti")
    return outcome.details.select(*LINE_COLUMNS).unionByName(untouched.select(*LINE_COLUMNS)), outcome


def _report(rejected: DataFrame, table: str) -> DataFrame:
    return rejected.select(F.lit(table).alias("table_name"), "batch_id", "rule", F.col("violating_rows").cast("long"))


def apply_delivery(
    store: TableVersions, slips: DataFrame, lines: DataFrame, data_dir: str, alongside: dict[str, DataFrame] | None = None
) -> int:
    """Apply a delivery of slip and line statements to the current tables, batch by batch in shared order.

    A batch that breaks a rule changes nothing. Publishes ``lib_rental``, ``lib_rental_line`` and the
    batches ``rejected`` with the rules they broke as one version, and returns its number. If every batch
    was judged before, the current version stays. Readers and books are looked up in ``data_dir``. Tables in
    ``alongside`` are published in the same version.
    """
    spark = store.spark
    ensure_checkpoint_dir(spark)
    numbers = slips.select("batch_id").unionByName(lines.select("batch_id"))
    last = numbers.agg(F.max("batch_id")).first()[0]
    judged = store.judged()
    if judged is not None:
        if last is None or last <= judged:
            return store.latest()
        slips, lines = (x.where(F.col("batch_id") > judged) for x in (slips, lines))
        old_slips, old_lines = store.read("lib_rental", "lib_rental_line")
    else:
        old_slips = spark.createDataFrame([], RAW_SCHEMAS["lib_rental"])
        old_lines = spark.createDataFrame([], RAW_SCHEMAS["lib_rental_line"]).select(*LINE_COLUMNS)
    rejected_slips = rejected_batches(slips, rental_row_rules(spark, data_dir)).checkpoint()
    accepted = accepted_rows(slips, rejected_slips).select(*RENTAL_COLUMNS)
    new_lines, outcome = judge_lines(old_slips, old_lines, accepted, lines, load(spark, data_dir, "lib_book"))
    tables = {
        "lib_rental": latest_per_key(old_slips.unionByName(accepted), ["rental_id"]),
        "lib_rental_line": new_lines,
        "rejected": _report(rejected_slips, "lib_rental").unionByName(_report(outcome.rejected, "lib_rental_line")),
    }
    return store.publish(tables | (alongside or {}), last)


def first_delivery(spark: SparkSession, data_dir: str, root: str) -> TableVersions:
    """The rental tables at ``root``, made from the first delivery unless they exist."""
    store = TableVersions(spark, root)
    if not store.latest():
        apply_delivery(store, load(spark, data_dir, "lib_rental"), load(spark, data_dir, "lib_rental_line"), data_dir)
    return store


def lib_delivery_apply(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Apply the next delivery to the tables at ``root`` and list every slip and line that it changed.

    Without ``root`` the tables go to a fresh folder of the session's work folder.
    """
    store = first_delivery(spark, data_dir, root or run_dir(spark, "lib_tables"))
    before = store.latest()
    after = apply_delivery(
        store, load(spark, data_dir, "lib_rental_next"), load(spark, data_dir, "lib_rental_line_next"), data_dir
    )
    changes = []
    for name, keys in (("lib_rental", ["rental_id"]), ("lib_rental_line", ["rental_id", "book_id"])):
        old, new = (store.read(name, version=v)[0] for v in (before, after))
        found = table_changes(old, new, keys, "batch_id").withColumn("table_name", F.lit(name))
        if "book_id" not in keys:
            found = found.withColumn("book_id", F.lit(None).cast("string"))
        changes.append(found.select("table_name", "rental_id", "book_id", "change", "batch_id"))
    return changes[0].unionByName(changes[1])


def _not_outdated(lines: DataFrame, refused: DataFrame) -> DataFrame:
    """Statements of the batches ``refused``, without those whose pair a later accepted batch decided on."""
    judged = lines.join(refused.withColumn("refused", F.lit(True)), "batch_id", "left")
    decided = F.max(F.when(F.col("refused").isNull(), F.col("batch_id"))).over(Window.partitionBy("rental_id", "book_id"))
    # Statements without a whole key share no pair.
    decided = F.when(F.col("rental_id").isNotNull() & F.col("book_id").isNotNull(), decided)
    tried = judged.withColumn("decided", decided).where("refused and (decided is null or decided < batch_id)")
    return tried.select(*lines.columns)


def retry_rejected_lines(store: TableVersions, lines: DataFrame, data_dir: str) -> DataFrame:
    """Try the line batches that the current version rejected once more, now that all slips are in.

    ``lines`` are the statements judged for that version. A row is out of date, and left out, if a later
    accepted batch decided on its pair. Publishes the tables with the recovered lines, where ``rejected`` has
    the batches rejected again, and returns the outcome of each batch.
    """
    ensure_checkpoint_dir(store.spark)
    slips, held, rejected = store.read("lib_rental", "lib_rental_line", "rejected")
    refused = rejected.where("table_name = 'lib_rental_line'").select("batch_id").distinct()
    tried = _not_outdated(lines, refused).checkpoint()
    recovered, outcome = judge_lines(slips, held, slips.limit(0), tried, load(store.spark, data_dir, "lib_book"))
    batches = (
        refused.join(outcome.verdicts.select("batch_id", "accepted"), "batch_id", "left")
        .join(outcome.changes, "batch_id", "left")
        .selectExpr(
            "batch_id",
            "case when accepted then 'accepted' when accepted is null then 'outdated' else 'rejected' end outcome",
            "coalesce(added, 0L) lines_added",
            "coalesce(removed, 0L) lines_removed",
        )
    )
    again = _report(outcome.rejected, "lib_rental_line")
    tables = {"lib_rental": slips, "lib_rental_line": recovered, "rejected": again, "retried": batches}
    version = store.publish(tables, store.judged())
    return store.read("retried", version=version)[0]


def lib_rejected_lines_retry(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Recover lines that arrived before their slip: the outcome of every line batch rejected at first."""
    store = first_delivery(spark, data_dir, root or run_dir(spark, "lib_tables"))
    return retry_rejected_lines(store, load(spark, data_dir, "lib_rental_line"), data_dir)
