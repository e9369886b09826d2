"""Book rental: readers, books, the rental slip feed and the rental line feed.

Rules: a rental may last at most ten calendar days, and a slip's declared
book count must equal the number of lines it holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relgate.functions.dates import calendar_days, in_year, month_start, ntz
from relgate.operators.detail_guard import guard_detail_batches
from relgate.operators.guards import RowRule, accepted_rows, apply_batches, rejected_batches
from relgate.operators.integrity import Rule, audit_report, key_violation_rows, reference_violations
from relgate.operators.relational import divide, group_leaders, having_match, top_with_ties
from relgate.session import run_dir
from relgate.sources.feeds import current_lines, latest_per_key
from relgate.sources.sinks import write_table
from relgate.sources.tables import load

# Domain literals: the computing genre and year of the reader query, the
# longest allowed rental in calendar days, and the moment open rentals are
# measured at.
COMPUTING = "Tin học"
YEAR = 2007
MAX_DAYS = 10
AS_OF = dt.datetime(2010, 1, 1)

MESSAGES = {
    "pk_lib_reader": "reader code missing or repeated",
    "pk_lib_book": "book code missing or repeated",
    "fk_rental_reader": "rental names an unknown reader",
    "fk_line_rental": "line names a rental that does not exist",
    "fk_line_book": "line names an unknown book",
    "rule_max_rental_days": "a rental may last at most the allowed number of calendar days",
    "rule_header_matches_lines": "a slip's declared book count must equal its number of lines",
}

RENTAL_COLUMNS = ["rental_id", "reader_id", "rented_at", "returned_at", "declared_count", "batch_id"]


def current_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The slip feed merged to one row per rental (highest batch wins)."""
    return latest_per_key(load(spark, data_dir, "lib_rental"), ["rental_id"])


def current_line_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(rental_id, book_id, batch_id) pairs whose latest statement added them."""
    return current_lines(load(spark, data_dir, "lib_rental_line"))


# ---- rules ----

def overlong_rentals(rentals: DataFrame, days: int = MAX_DAYS) -> DataFrame:
    """Rental rows kept more than ``days`` calendar days (open ones pass)."""
    return rentals.withColumn("rental_days", calendar_days(F.col("rented_at"), F.col("returned_at"))).where(
        F.col("rental_days") > F.lit(days)
    )


def header_line_mismatches(rentals: DataFrame, lines: DataFrame, include_empty: bool = False) -> DataFrame:
    """Rentals whose non-NULL declared count differs from their distinct line pairs.

    Without ``include_empty`` slips holding no line are not reported.
    """
    counts = (
        lines.select("rental_id", "book_id").distinct().groupBy("rental_id").agg(F.count(F.lit(1)).alias("line_count"))
    )
    how = "left" if include_empty else "inner"
    joined = rentals.select("rental_id", "declared_count").join(counts, "rental_id", how)
    joined = joined.withColumn("line_count", F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint"))
    return joined.where(
        F.col("declared_count").isNotNull() & (F.col("declared_count").cast("bigint") != F.col("line_count"))
    )


def rule_max_rental_days(spark: SparkSession, data_dir: str, days: int = MAX_DAYS) -> DataFrame:
    """Current rentals kept more than ``days`` calendar days."""
    return overlong_rentals(current_rentals(spark, data_dir), days).select("rental_id", "rental_days")


def rule_header_matches_lines(spark: SparkSession, data_dir: str, include_empty: bool = False) -> DataFrame:
    """Current slips whose declared count differs from their current lines."""
    return header_line_mismatches(
        current_rentals(spark, data_dir), current_line_pairs(spark, data_dir), include_empty
    ).select("rental_id", "declared_count", "line_count")


def rule_header_matches_lines_with_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``rule_header_matches_lines``, also reporting declared slips without lines."""
    return rule_header_matches_lines(spark, data_dir, include_empty=True)


# ---- questions ----

def _rental_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current line pairs joined to their current rental (reader and times)."""
    rentals = current_rentals(spark, data_dir).select("rental_id", "reader_id", "rented_at", "returned_at")
    return current_line_pairs(spark, data_dir).select("rental_id", "book_id").join(rentals, "rental_id")


def readers_by_genre_year(spark: SparkSession, data_dir: str, genre: str = COMPUTING, year: int = YEAR) -> DataFrame:
    """Readers with a rental in calendar ``year`` holding a book of ``genre``."""
    books = load(spark, data_dir, "lib_book").where(F.col("genre") == F.lit(genre)).select("book_id")
    lines = having_match(current_line_pairs(spark, data_dir).select("rental_id", "book_id"), books, "book_id")
    rentals = current_rentals(spark, data_dir).where(in_year(F.col("rented_at"), year)).select("rental_id", "reader_id")
    readers = having_match(rentals, lines.select("rental_id"), "rental_id").select("reader_id")
    return having_match(load(spark, data_dir, "lib_reader").select("reader_id", "name"), readers, "reader_id")


def _reader_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """(reader_id, genre) for every current line on a known book."""
    books = load(spark, data_dir, "lib_book").select("book_id", "genre")
    return _rental_lines(spark, data_dir).select("reader_id", "book_id").join(books, "book_id").select(
        "reader_id", "genre"
    )


def readers_most_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readers who rented the most distinct genres (ties kept)."""
    readers = load(spark, data_dir, "lib_reader").select("reader_id", "name")
    counts = (
        _reader_genres(spark, data_dir)
        .groupBy("reader_id")
        .agg(F.count_distinct("genre").alias("genre_count"))
        .join(readers, "reader_id")
    )
    return top_with_ties(counts, "genre_count", 1).select("reader_id", "name", "genre_count")


def readers_all_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readers who rented at least one book of every genre of the catalogue."""
    readers = load(spark, data_dir, "lib_reader").select("reader_id", "name")
    result = divide(readers, "reader_id", _reader_genres(spark, data_dir), "genre", load(spark, data_dir, "lib_book"))
    return result.select("reader_id", "name")


def top_titles_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per genre, the most rented titles, pooling books that share a title (ties kept)."""
    books = load(spark, data_dir, "lib_book").where(F.col("genre").isNotNull()).select("book_id", "title", "genre")
    counts = (
        current_line_pairs(spark, data_dir)
        .select("book_id")
        .join(books, "book_id")
        .groupBy("genre", "title")
        .agg(F.count(F.lit(1)).alias("rental_count"))
    )
    return group_leaders(counts, ["genre"], "rental_count").select("genre", "title", "rental_count")


def reader_activity_summary(spark: SparkSession, data_dir: str, days: int = MAX_DAYS) -> DataFrame:
    """Per reader: rentals, lines, distinct genres, over-long and open rentals."""
    rentals = current_rentals(spark, data_dir)
    per_rentals = rentals.groupBy("reader_id").agg(
        F.count(F.lit(1)).alias("rentals"),
        F.count(F.when(calendar_days(F.col("rented_at"), F.col("returned_at")) > F.lit(days), F.lit(1))).alias(
            "overdue"
        ),
        F.count(F.when(F.col("returned_at").isNull(), F.lit(1))).alias("open"),
    )
    books = load(spark, data_dir, "lib_book").select("book_id", "genre")
    lines = current_line_pairs(spark, data_dir).select("rental_id", "book_id").join(
        rentals.select("rental_id", "reader_id"), "rental_id"
    )
    per_lines = lines.groupBy("reader_id").agg(F.count(F.lit(1)).alias("lines"))
    per_genres = lines.join(books, "book_id").groupBy("reader_id").agg(F.count_distinct("genre").alias("genres"))
    readers = load(spark, data_dir, "lib_reader").select("reader_id")
    out = (
        readers.join(per_rentals, "reader_id", "left")
        .join(per_lines, "reader_id", "left")
        .join(per_genres, "reader_id", "left")
    )
    return out.select(
        "reader_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["rentals", "lines", "genres", "overdue", "open"]],
    )


def open_rentals_overdue(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = AS_OF, days: int = MAX_DAYS
) -> DataFrame:
    """Unreturned rentals held more than ``days`` calendar days at ``as_of``."""
    moment = ntz(as_of)
    open_ = current_rentals(spark, data_dir).where(
        F.col("returned_at").isNull() & F.col("rented_at").isNotNull() & (F.col("rented_at") <= moment)
    )
    out = open_.withColumn("days_out", calendar_days(F.col("rented_at"), moment))
    return out.where(F.col("days_out") > F.lit(days)).select("rental_id", "reader_id", "days_out")


def monthly_rental_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rentals, lines and distinct readers per calendar month of renting."""
    rentals = current_rentals(spark, data_dir).where(F.col("rented_at").isNotNull()).withColumn(
        "month", month_start(F.col("rented_at"))
    )
    per_month = rentals.groupBy("month").agg(
        F.count(F.lit(1)).alias("rentals"), F.count_distinct("reader_id").alias("readers")
    )
    lines = (
        current_line_pairs(spark, data_dir)
        .select("rental_id")
        .join(rentals.select("rental_id", "month"), "rental_id")
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    out = per_month.join(lines, "month", "left")
    return out.select(
        "month", "rentals", F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"), "readers"
    )


def top_books_per_year(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Per year of renting, the ``n`` most rented books (ties at the cut kept)."""
    counts = (
        _rental_lines(spark, data_dir)
        .where(F.col("rented_at").isNotNull())
        .select(F.year("rented_at").alias("year"), "book_id")
        .groupBy("year", "book_id")
        .agg(F.count(F.lit(1)).alias("line_count"))
    )
    return top_with_ties(counts, "line_count", n, partition=["year"]).select(
        "year", "book_id", "line_count", F.col("rank").cast("int").alias("rank")
    )


def approx_distinct_readers_per_genre(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct readers per genre (HyperLogLog++ sketches merged per
    genre; ``rsd`` is the relative standard deviation of the estimate)."""
    books = load(spark, data_dir, "lib_book").where(F.col("genre").isNotNull()).select("book_id", "genre")
    lines = _rental_lines(spark, data_dir).select("reader_id", "book_id").join(books, "book_id")
    return lines.groupBy("genre").agg(F.approx_count_distinct("reader_id", rsd).alias("readers"))


def approx_rental_days_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of rental length per genre from mergeable
    quantile sketches (rank error about 1/``accuracy`` of the count)."""
    books = load(spark, data_dir, "lib_book").where(F.col("genre").isNotNull()).select("book_id", "genre")
    days = calendar_days(F.col("rented_at"), F.col("returned_at"))
    values = (
        _rental_lines(spark, data_dir)
        .join(books, "book_id")
        .select("genre", days.alias("days"))
        .where(F.col("days").isNotNull())
    )
    q = values.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("days", [0.5, 0.9], accuracy).alias("_q")
    )
    return q.select(
        "genre", "n", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90")
    )


# ---- audit ----

def audit_rules(
    spark: SparkSession, data_dir: str, rentals: DataFrame | None = None, lines: DataFrame | None = None
) -> list[Rule]:
    """Every rule of the domain; merged slip and line tables may be passed in."""
    readers = load(spark, data_dir, "lib_reader")
    books = load(spark, data_dir, "lib_book")
    rentals = rentals if rentals is not None else current_rentals(spark, data_dir)
    lines = lines if lines is not None else current_line_pairs(spark, data_dir)
    found = {
        "pk_lib_reader": key_violation_rows(readers, ["reader_id"]),
        "pk_lib_book": key_violation_rows(books, ["book_id"]),
        "fk_rental_reader": reference_violations(rentals, "reader_id", readers, "reader_id"),
        "fk_line_rental": reference_violations(lines, "rental_id", rentals, "rental_id"),
        "fk_line_book": reference_violations(lines, "book_id", books, "book_id"),
        "rule_max_rental_days": overlong_rentals(rentals),
        "rule_header_matches_lines": header_line_mismatches(rentals, lines),
    }
    return [Rule(name, MESSAGES[name], df) for name, df in found.items()]


def lib_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation counts of every rule; merged slips and lines are written once for all rules."""
    out = run_dir(spark, "lib_audit")
    rentals = write_table(current_rentals(spark, data_dir), f"{out}/current_rentals")
    lines = write_table(current_line_pairs(spark, data_dir), f"{out}/current_lines")
    report = write_table(audit_report(audit_rules(spark, data_dir, rentals, lines)), f"{out}/report")
    return report.select("rule", "violations")


def rental_row_rules(spark: SparkSession, data_dir: str, days: int = MAX_DAYS) -> list[RowRule]:
    """The rules a batch of rental slip statements must pass, judged row by row."""
    readers = load(spark, data_dir, "lib_reader")
    return [
        RowRule(
            "fk_rental_reader",
            MESSAGES["fk_rental_reader"],
            lambda feed: reference_violations(feed, "reader_id", readers, "reader_id"),
        ),
        RowRule("rule_max_rental_days", MESSAGES["rule_max_rental_days"], lambda feed: overlong_rentals(feed, days).drop("rental_days")),
    ]


def lib_rental_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the slip feed into its current state and write it."""
    return write_table(current_rentals(spark, data_dir).select(*RENTAL_COLUMNS), run_dir(spark, "lib_rental_current"))


def lib_rental_line_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the line feed's adds and removals and write the pairs slips hold now."""
    return write_table(current_line_pairs(spark, data_dir), run_dir(spark, "lib_rental_line_current"))


# ---- guarded application ----

def rental_guarded_apply(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Apply slip batches, rejecting a batch if any row has an unknown reader or
    an over-long rental; writes ``final`` and ``rejected`` under ``out_dir``."""
    feed = load(spark, data_dir, "lib_rental")
    return apply_batches(feed, "lib_rental", ["rental_id"], rental_row_rules(spark, data_dir), out_dir)


def lib_rental_guarded_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    final, _ = rental_guarded_apply(spark, data_dir, run_dir(spark, "lib_rental_guarded_apply"))
    return final.select(*RENTAL_COLUMNS)


def line_guarded_apply(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """Apply slip and line batches in their shared order.

    Slip batches are judged row by row; line batches by the header/detail
    guard against the slips accepted before them. Writes the final lines, the
    accepted slips and one rejection report for both feeds under ``out_dir``.
    """
    rentals = load(spark, data_dir, "lib_rental")
    rejected_slips = write_table(rejected_batches(rentals, rental_row_rules(spark, data_dir)), f"{out_dir}/rejected_slips")
    accepted = accepted_rows(rentals, rejected_slips)
    outcome = guard_detail_batches(
        load(spark, data_dir, "lib_rental_line"),
        accepted.select("rental_id", "declared_count", "batch_id").distinct(),
        load(spark, data_dir, "lib_book").select("book_id"),
    )
    report = rejected_slips.select(F.lit("lib_rental").alias("table_name"), "batch_id", "rule", "violating_rows").unionByName(
        outcome.rejected.select(F.lit("lib_rental_line").alias("table_name"), "batch_id", "rule", "violating_rows")
    )
    return {
        "lines": write_table(outcome.details, f"{out_dir}/lines"),
        "rentals": write_table(latest_per_key(accepted, ["rental_id"]).select(*RENTAL_COLUMNS), f"{out_dir}/rentals"),
        "rejected": write_table(report, f"{out_dir}/rejected"),
    }


def lib_rental_line_guarded_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    out = line_guarded_apply(spark, data_dir, run_dir(spark, "lib_rental_line_guarded_apply"))
    return out["lines"].select("rental_id", "book_id", "batch_id")
