"""When rental slips and their lines disagreed, over the whole history of both feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relgate.operators.detail_guard import prefix_before
from relgate.session import ensure_checkpoint_dir
from relgate.sources.feeds import is_add
from relgate.sources.tables import load


def continued_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """All slip and all line statements: the first delivery, and what is new in the next one.

    The next delivery may repeat batches. Those numbered at or below the highest batch of the first are left out.
    """
    slips, lines = load(spark, data_dir, "lib_rental"), load(spark, data_dir, "lib_rental_line")
    last = slips.select("batch_id").unionByName(lines.select("batch_id")).agg(F.max("batch_id")).first()[0]
    later = [load(spark, data_dir, f"{name}_next") for name in ("lib_rental", "lib_rental_line")]
    if last is not None:
        later = [feed.where(F.col("batch_id") > last) for feed in later]
    return slips.unionByName(later[0]), lines.unionByName(later[1])


def mismatch_stretches(slips: DataFrame, lines: DataFrame) -> DataFrame:
    """Unbroken stretches in which a slip's declared count differed from its number of lines.

    Every statement applies, in batch order. A slip without lines or without a declared count agrees. Returns
    ``rental_id``, ``from_batch``, ``until_batch`` (NULL if it still lasts) and both counts at its beginning.
    """
    adds = is_add(F.col("change")).cast("int")
    of_pair = Window.partitionBy("rental_id", "book_id").orderBy("batch_id")
    steps = lines.select("rental_id", "batch_id", (adds - F.coalesce(F.lag(adds).over(of_pair), F.lit(0))).alias("step"))
    # A declared count stands in a struct, so that a later NULL replaces it and a batch without the slip doesn't.
    steps = steps.withColumn("declared", F.lit(None).cast("struct<n:int>"))
    declared = slips.select("rental_id", "batch_id", F.lit(0).alias("step"), F.struct(F.col("declared_count").alias("n")).alias("declared"))
    moments = steps.unionByName(declared).groupBy("rental_id", "batch_id").agg(
        F.sum("step").alias("step"), F.max("declared").alias("declared")
    )
    of_slip = Window.partitionBy("rental_id").orderBy("batch_id")
    so_far = of_slip.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = moments.select(
        "rental_id", "batch_id",
        F.sum("step").over(so_far).alias("line_count"),
        F.last("declared", ignorenulls=True).over(so_far)["n"].alias("declared_count"),
    ).withColumn("wrong", F.expr("coalesce(line_count > 0 and declared_count != line_count, false)"))
    turns = states.withColumn("was_wrong", F.lag("wrong", 1, False).over(of_slip)).where("wrong != was_wrong")
    return turns.withColumn("until_batch", F.lead("batch_id").over(of_slip)).where("wrong").select(
        "rental_id", F.col("batch_id").alias("from_batch"), "until_batch", "declared_count", "line_count"
    )


def lib_count_mismatch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stretch in which a slip's count was wrong, and how many line batches arrived meanwhile.

    ``line_batches`` counts batches for any slip: the count rule would have refused all of them.
    """
    ensure_checkpoint_dir(spark)
    slips, lines = continued_feeds(spark, data_dir)
    stretches = mismatch_stretches(slips, lines).checkpoint()
    arrived = lines.select(F.col("batch_id").alias("t")).distinct()
    ends = stretches.select(F.explode(F.array("from_batch", "until_batch")).alias("t")).where("t is not null").distinct()
    before = prefix_before(ends, arrived.withColumn("d", F.lit(1))).checkpoint()
    total = arrived.agg(F.count(F.lit(1)).alias("total"))
    at_start = before.select(F.col("t").alias("from_batch"), F.col("before").alias("at_start"))
    at_end = before.select(F.col("t").alias("until_batch"), F.col("before").alias("at_end"))
    counted = stretches.join(at_start, "from_batch").join(at_end, "until_batch", "left").crossJoin(total)
    return counted.select(
        "rental_id", "from_batch", "until_batch", "declared_count", "line_count",
        (F.coalesce("at_end", "total") - F.col("at_start")).alias("line_batches"),
    )
