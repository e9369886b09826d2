"""Book publishing: authors, books, author-book links and the release feed.

Rules: a release must come after the birth of every author of its book, and
textbooks may only be released by the education publisher.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relgate.operators.guards import RowRule, apply_batches
from relgate.operators.integrity import Rule, audit_report, key_violation_rows, reference_violations
from relgate.operators.relational import group_leaders, having_match, top_n
from relgate.session import run_dir
from relgate.sources.feeds import latest_per_key
from relgate.sources.sinks import write_table
from relgate.sources.tables import load

# Domain literals: the literature genre and the youth publisher used by the
# author query, and the textbook genre reserved to the education publisher.
LITERATURE = "Văn học"
YOUTH_PUBLISHER = "Trẻ"
TEXTBOOK = "Giáo khoa"
EDUCATION_PUBLISHER = "Giáo dục"

MESSAGES = {
    "pk_pub_author": "author code missing or repeated",
    "pk_pub_book": "book code missing or repeated",
    "pk_pub_author_book": "author-book link missing a code or repeated",
    "fk_author_book_author": "link names an unknown author",
    "fk_author_book_book": "link names an unknown book",
    "fk_release_book": "release names an unknown book",
    "rule_release_after_birth": "a release must be dated after the birth of every author of its book",
    "rule_genre_exclusive_publisher": "textbooks may only be released by the education publisher",
}


def current_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The release feed merged to one row per release (highest batch wins)."""
    return latest_per_key(load(spark, data_dir, "pub_release"), ["release_id"])


# ---- rules (each maps release rows to the rows that break it) ----

def release_birth_violations(releases: DataFrame, author_book: DataFrame, authors: DataFrame) -> DataFrame:
    """Release rows dated on or before the birth of one of the book's authors,
    with that ``author_id`` (one row per release row and author)."""
    births = (
        author_book.select("author_id", "book_id")
        .where(F.col("book_id").isNotNull())
        .distinct()
        .join(authors.select("author_id", "born_at").where(F.col("born_at").isNotNull()), "author_id")
    )
    return releases.join(
        births, (releases["book_id"] == births["book_id"]) & (releases["released_at"] <= births["born_at"])
    ).select(*[releases[c] for c in releases.columns], births["author_id"]).distinct()


def textbook_publisher_violations(
    releases: DataFrame, books: DataFrame, genre: str = TEXTBOOK, publisher: str = EDUCATION_PUBLISHER
) -> DataFrame:
    """Release rows of a book in ``genre`` by a non-NULL publisher other than ``publisher``."""
    textbooks = books.where(F.col("genre") == F.lit(genre)).select("book_id")
    return having_match(
        releases.where(F.col("publisher").isNotNull() & (F.col("publisher") != F.lit(publisher))),
        textbooks,
        "book_id",
    )


def unknown_book_releases(releases: DataFrame, books: DataFrame) -> DataFrame:
    return reference_violations(releases, "book_id", books, "book_id")


def rule_release_after_birth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current releases dated on or before the birth of any of the book's authors."""
    v = release_birth_violations(
        current_releases(spark, data_dir), load(spark, data_dir, "pub_author_book"), load(spark, data_dir, "pub_author")
    )
    return v.select("release_id", "author_id").distinct()


def rule_genre_exclusive_publisher(
    spark: SparkSession, data_dir: str, genre: str = TEXTBOOK, publisher: str = EDUCATION_PUBLISHER
) -> DataFrame:
    """Current releases of textbooks by a publisher other than the education publisher."""
    v = textbook_publisher_violations(current_releases(spark, data_dir), load(spark, data_dir, "pub_book"), genre, publisher)
    return v.select("release_id")


# ---- questions ----

def authors_by_genre_publisher(
    spark: SparkSession, data_dir: str, genre: str = LITERATURE, publisher: str = YOUTH_PUBLISHER
) -> DataFrame:
    """Authors of a book in ``genre`` that ``publisher`` released (current releases)."""
    books = load(spark, data_dir, "pub_book").where(F.col("genre") == F.lit(genre)).select("book_id")
    released = current_releases(spark, data_dir).where(F.col("publisher") == F.lit(publisher)).select("book_id")
    links = having_match(having_match(load(spark, data_dir, "pub_author_book"), books, "book_id"), released, "book_id")
    authors = load(spark, data_dir, "pub_author").select("author_id", "name", "phone")
    return having_match(authors, links.select("author_id"), "author_id")


def publisher_most_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single publisher with the most distinct genres; ties to the smallest name."""
    joined = current_releases(spark, data_dir).select("book_id", "publisher").join(
        load(spark, data_dir, "pub_book").select("book_id", "genre"), "book_id"
    )
    counts = joined.groupBy("publisher").agg(F.count_distinct("genre").alias("genre_count"))
    return top_n(counts, [F.col("genre_count").desc(), F.col("publisher").asc_nulls_last()], 1)


def top_authors_per_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per publisher, the authors credited with the most distinct releases (ties kept)."""
    releases = current_releases(spark, data_dir).where(F.col("publisher").isNotNull()).select(
        "release_id", "book_id", "publisher"
    )
    books = load(spark, data_dir, "pub_book").select("book_id")
    authors = load(spark, data_dir, "pub_author").select("author_id", "name")
    credits = (
        load(spark, data_dir, "pub_author_book")
        .select("author_id", "book_id")
        .where(F.col("book_id").isNotNull())
        .distinct()
        .join(authors.select("author_id"), "author_id", "left_semi")
    )
    counts = (
        having_match(releases, books, "book_id")
        .join(credits, "book_id")
        .groupBy("publisher", "author_id")
        .agg(F.count_distinct("release_id").alias("release_count"))
    )
    leaders = group_leaders(counts, ["publisher"], "release_count")
    return leaders.join(authors, "author_id").select("publisher", "author_id", "name", "release_count")


def publisher_genre_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Releases and copies per exact (publisher, genre) pair of current releases."""
    joined = current_releases(spark, data_dir).join(load(spark, data_dir, "pub_book").select("book_id", "genre"), "book_id")
    return joined.groupBy("publisher", "genre").agg(
        F.count(F.lit(1)).alias("releases"), F.sum(F.col("quantity").cast("bigint")).alias("copies")
    )


def coauthor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of different authors linked to a common book, with their shared books.

    The self-join runs on distinct links per book. A prolific author on a
    large share of books still yields only the pairs that really exist.
    """
    links = (
        load(spark, data_dir, "pub_author_book")
        .select("author_id", "book_id")
        .where(F.col("book_id").isNotNull() & F.col("author_id").isNotNull())
        .distinct()
    )
    a = links.select(F.col("book_id"), F.col("author_id").alias("author_a"))
    b = links.select(F.col("book_id"), F.col("author_id").alias("author_b"))
    pairs = a.join(b, "book_id").where(F.col("author_a") < F.col("author_b"))
    return pairs.groupBy("author_a", "author_b").agg(F.count(F.lit(1)).alias("shared_books"))


# ---- audit and guarded application ----

def audit_rules(spark: SparkSession, data_dir: str, releases: DataFrame | None = None) -> list[Rule]:
    """Every rule of the domain; ``releases`` may pass an already merged release table."""
    authors = load(spark, data_dir, "pub_author")
    books = load(spark, data_dir, "pub_book")
    links = load(spark, data_dir, "pub_author_book")
    releases = releases if releases is not None else current_releases(spark, data_dir)
    found = {
        "pk_pub_author": key_violation_rows(authors, ["author_id"]),
        "pk_pub_book": key_violation_rows(books, ["book_id"]),
        "pk_pub_author_book": key_violation_rows(links, ["author_id", "book_id"]),
        "fk_author_book_author": reference_violations(links, "author_id", authors, "author_id"),
        "fk_author_book_book": reference_violations(links, "book_id", books, "book_id"),
        "fk_release_book": unknown_book_releases(releases, books),
        "rule_release_after_birth": release_birth_violations(releases, links, authors)
        .select("release_id", "author_id")
        .distinct(),
        "rule_genre_exclusive_publisher": textbook_publisher_violations(releases, books),
    }
    return [Rule(name, MESSAGES[name], df) for name, df in found.items()]


def pub_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violation counts of every key, reference and business rule.

    The merged release table is written once and read by every rule; the
    full report with messages is written beside it.
    """
    out = run_dir(spark, "pub_audit")
    releases = write_table(current_releases(spark, data_dir), f"{out}/current_releases")
    report = write_table(audit_report(audit_rules(spark, data_dir, releases)), f"{out}/report")
    return report.select("rule", "violations")


def release_row_rules(spark: SparkSession, data_dir: str) -> list[RowRule]:
    """The rules a batch of release statements must pass, judged row by row."""
    books = load(spark, data_dir, "pub_book")
    links = load(spark, data_dir, "pub_author_book")
    authors = load(spark, data_dir, "pub_author")
    return [
        RowRule("fk_release_book", MESSAGES["fk_release_book"], lambda feed: unknown_book_releases(feed, books)),
        RowRule(
            "rule_release_after_birth",
            MESSAGES["rule_release_after_birth"],
            lambda feed: release_birth_violations(feed, links, authors),
        ),
        RowRule(
            "rule_genre_exclusive_publisher",
            MESSAGES["rule_genre_exclusive_publisher"],
            lambda feed: textbook_publisher_violations(feed, books),
        ),
    ]


def release_guarded_apply(spark: SparkSession, data_dir: str, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Apply release batches in order, rejecting a batch if any row breaks a
    rule; writes ``final`` and ``rejected`` under ``out_dir``."""
    feed = load(spark, data_dir, "pub_release")
    return apply_batches(feed, "pub_release", ["release_id"], release_row_rules(spark, data_dir), out_dir)


def pub_release_guarded_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    final, _ = release_guarded_apply(spark, data_dir, run_dir(spark, "pub_release_guarded_apply"))
    return final.select("release_id", "book_id", "released_at", "quantity", "publisher", "batch_id")


def pub_release_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the release feed into its current state and write it."""
    merged = current_releases(spark, data_dir).select(
        "release_id", "book_id", "released_at", "quantity", "publisher", "batch_id"
    )
    return write_table(merged, run_dir(spark, "pub_release_current"))
