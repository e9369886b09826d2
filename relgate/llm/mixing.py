"""Mix sources of documents to target weights by repeating and sampling whole documents.

Word counts are summed per source, and each source gets a target share of the mix. Its repetition rate
is the target divided by what it has. Every document is then taken as often as the whole part of its
source's rate, plus once more with a probability equal to the remaining fraction. That draw comes from
a hash of the document's id, so reruns and retried tasks agree.

A single draw can miss the target of a small source with long documents by a lot. So what each of
several seeds would take is summed per source first, and every source uses the seed that comes nearest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relgate.session import ensure_checkpoint_dir
from relgate.sources.tables import load

BROADCAST_SOURCES = 100_000  # rows of a few numbers and a name


def word_count(text: str | Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3) -> DataFrame:
    """Add each source's ``target`` to ``sizes`` (``source``, ``source_size``; a row per source).

    Sources in code point order, null last, get the ``weights`` in turn and share the sum of all sizes.
    No target exceeds ``most`` times its source's size; what is cut off is shared among the others by
    weight. The windows run over the list of sources, never over documents.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(named) - 1) % len(weights) + 1
    table = sizes.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn))
    table = table.withColumn("top", F.lit(float(most)) * F.col("source_size"))
    # Sources reach their limit in the order of limit to weight. ``level`` is what a unit of weight
    # gets if all sources before this one are at their limits; its largest value is the final one.
    ranked = Window.orderBy(F.col("top") / F.col("weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("top").over(ranked.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    after = F.sum("weight").over(ranked.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    whole = F.sum("source_size").over(ranked.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    table = table.withColumn("level", (whole - before) / after)
    level = F.max("level").over(ranked.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    target = F.least("top", F.col("weight") * level)
    return table.select("source", "source_size", target.alias("target"))


def _drawn(hashed: str, seed: Column) -> Column:
    """A number from 0 to 1 that follows from the hash of a document and a seed."""
    return F.shiftrightunsigned(F.xxhash64(seed, hashed), 11) / F.lit(float(1 << 53))


def _joinable(table: DataFrame) -> DataFrame:
    """Let Spark send a table to every task if it is small, so that texts needn't be shuffled to join it."""
    return F.broadcast(table) if table.count() <= BROADCAST_SOURCES else table


def source_rates(
    sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3, seed: int = 17, draws: int = 64
) -> DataFrame:
    """Each source's ``source_size``, ``target``, ``rate`` and the ``seed`` of its draws.

    ``sizes`` has the ``source``, ``size`` and ``hashed`` id of every document.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = source_targets(totals, weights, most).withColumn("rate", rate).checkpoint()
    rest = targets.select(F.col("source").alias("of"), (F.col("rate") - F.floor("rate")).alias("rest"))
    drawn = sizes.join(_joinable(rest), F.col("source").eqNullSafe(F.col("of")))
    extra = [F.sum(F.when(_drawn("hashed", F.lit(seed + i)) < F.col("rest"), F.col("size")).otherwise(0)) for i in range(draws)]
    taken = drawn.groupBy("of").agg(*(x.alias(f"taken{i}") for i, x in enumerate(extra)))
    wanted = F.col("target") - F.floor("rate") * F.col("source_size")
    misses = F.array(*(F.struct(F.abs(F.col(f"taken{i}") - wanted), F.lit(seed + i).alias("seed")) for i in range(draws)))
    best = targets.join(taken, F.col("source").eqNullSafe(F.col("of"))).withColumn("seed", F.array_min(misses)["seed"])
    return best.select("source", "source_size", "target", "rate", "seed").checkpoint()


def with_copies(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3, seed: int = 17) -> DataFrame:
    """How often the mix takes each document: columns ``doc``, ``size``, ``source_size``, ``target``, ``copies``.

    ``doc`` holds the input row, so its columns can't clash with the new ones. Rows without an id are
    drawn by their text. Texts without words have size 0 and are taken at their source's rate, or not at
    all if the whole source has no words. Texts aren't shuffled unless there are more than
    ``BROADCAST_SOURCES`` sources.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    key = F.coalesce(F.col("doc.doc_id").cast("string"), F.col("doc.text"), F.lit(""))
    rows = docs.select(F.struct(*docs.columns).alias("doc"))
    rows = rows.select("doc", word_count("doc.text").alias("size"), F.xxhash64(key).alias("hashed"))
    rates = source_rates(rows.select("doc.source", "size", "hashed").checkpoint(), weights, most, seed)
    joined = rows.join(_joinable(rates), F.col("doc.source").eqNullSafe(F.col("source")))
    once_more = _drawn("hashed", F.col("seed")) < F.col("rate") - F.floor("rate")
    copies = (F.floor("rate") + once_more.cast("int")).cast("long")
    return joined.select("doc", "size", "source_size", "target", copies.alias("copies"))


def mixed(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3, seed: int = 17) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken."""
    taken = with_copies(docs, weights, most, seed).where("copies > 0")
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("doc.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of all sources at weights 5, 2, 1 takes from each document."""
    return with_copies(load(spark, data_dir, "documents")).selectExpr(
        "doc.doc_id", "size", "source_size", "target", "size * copies taken"
    )
