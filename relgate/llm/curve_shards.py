"""Cut a table into files that can be skipped by several columns at once, along a Hilbert curve.

Each dimension is quantised to levels that hold about equally many rows. The levels are a cell of a
grid, and the Hilbert curve puts all cells in a line on which neighbours are close in every dimension.
Rows are sorted along the curve and the line is cut into runs of nearly equal size. A run then has a
narrow range of each dimension, so a reader's filter on any of them skips most files.

Sorting is spread over range partitions. Sums that run across partitions add one small row per
partition, so no task sees all rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relgate.session import ensure_checkpoint_dir
from relgate.sources.tables import load


def hilbert_index(levels: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Place on the Hilbert curve of points given by an array of levels per dimension, ``bits`` wide."""
    axes = [np.asarray(a, np.int64) for a in levels]
    # From coarse to fine, undo how the curve turns inside each cell: mirror the first axis or swap it.
    for bit in range(bits - 1, 0, -1):
        finer = (1 << bit) - 1
        for i, axis in enumerate(axes):
            upper = (axis >> bit & 1) == 1
            swap = np.where(upper, 0, (axes[0] ^ axis) & finer)
            axes[0] = axes[0] ^ np.where(upper, finer, swap)
            axes[i] = axes[i] ^ swap
    # What is left is a Gray code with the bits of all axes in turn.
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    flip = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    index = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | ((axis ^ flip) >> bit & 1)
    return index


def running_sums(rows: DataFrame, order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Sort ``rows`` and add, for each of ``columns``, the sum ``<column>_before`` over all earlier rows."""
    ensure_checkpoint_dir(rows.sparkSession)
    added = [f"{c}_before" for c in columns]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(columns), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            arrays = list(batch.columns)
            for i, c in enumerate(columns):
                values = batch.column(c).to_numpy(zero_copy_only=False)
                ends = total[i] + np.cumsum(values)
                arrays.append(pa.array(ends - values))
                total[i] = ends[-1]
            yield pa.RecordBatch.from_arrays(arrays, [*batch.schema.names, *added])

    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = rows.repartitionByRange(partitions, *order).sortWithinPartitions(*order)
    placed = placed.withColumn("part", F.spark_partition_id())
    schema = T.StructType(placed.schema.fields + [T.StructField(c, T.LongType()) for c in added])
    summed = placed.mapInArrow(add, schema).checkpoint()
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = summed.groupBy("part").agg(*(F.max(F.col(a) + F.col(c)).alias(a) for a, c in zip(added, columns)))
    parts = parts.select("part", *(F.coalesce(F.sum(a).over(earlier), F.lit(0)).alias(f"{a}_part") for a in added))
    joined = summed.join(F.broadcast(parts), "part")  # a row per partition
    return joined.select(*rows.columns, *((F.col(a) + F.col(f"{a}_part")).alias(a) for a in added))


def quantised(rows: DataFrame, value: str, bits: int) -> DataFrame:
    """Each ``value`` of that column with its ``level``; levels hold about equally many rows."""
    counts = running_sums(rows.groupBy(value).agg(F.count(F.lit(1)).alias("n")), [value], ["n"])
    total = counts.agg(F.max(F.col("n_before") + F.col("n")).alias("total"))
    level = F.floor((F.col("n_before") + F.col("n") / 2) / F.col("total") * (1 << bits)).cast("int")
    return counts.crossJoin(total).select(F.col(value).alias("value"), level.alias("level"))


def sharded(
    rows: DataFrame, dimensions: Sequence[str], shards: int, size: str, within: Sequence[str] = (), bits: int = 5
) -> DataFrame:
    """Deal all rows to ``shards`` runs of nearly equal total ``size`` along the curve.

    Returns ``row`` (a struct of the columns of ``rows``), ``shard`` (from 0) and ``slot``, the row's place
    in its shard. ``dimensions`` name the columns to prune by; null is a value like others and sorts first.
    ``size`` names an integer column, where null and less than 1 count as 1. No shard is further from the mean
    than the size of one row at each end, so shards can only stay empty if single rows exceed the mean.
    Rows in one cell of the grid are sorted by the columns ``within``, then by all their values.
    """
    if not 1 <= bits * len(dimensions) <= 62:
        raise ValueError("the curve has room for 62 bits")
    names = [f"d{i}" for i in range(len(dimensions))]
    placed = rows.select(F.struct(*rows.columns).alias("row"), *(F.col(d).alias(n) for d, n in zip(dimensions, names)))
    for name in names:
        levels = quantised(placed, name, bits)
        placed = placed.join(levels, placed[name].eqNullSafe(levels["value"])).drop("value", name)
        placed = placed.withColumnRenamed("level", f"level_{name}")

    @F.pandas_udf("long")
    def curve(*levels: pd.Series) -> pd.Series:
        return pd.Series(hilbert_index([x.to_numpy() for x in levels], bits))

    order = [f"o{i}" for i in range(len(within))]
    keyed = placed.select(
        "row",
        curve(*(F.col(f"level_{n}") for n in names)).alias("curve"),
        *(F.col(f"row.{w}").alias(o) for w, o in zip(within, order)),
        F.xxhash64("row").alias("tie"),
        F.greatest(F.col(f"row.{size}"), F.lit(1)).cast("long").alias("size"),
        F.lit(1).cast("long").alias("one"),
    )
    sums = running_sums(keyed, ["curve", *order, "tie"], ["size", "one"])
    total = sums.agg(F.max(F.col("size_before") + F.col("size")).alias("total"))
    middle = F.col("size_before") + F.col("size") / 2
    cut = F.least(F.floor(middle / F.col("total") * shards), F.lit(shards - 1))
    dealt = sums.crossJoin(total).withColumn("shard", cut.cast("int"))
    first = dealt.groupBy("shard").agg(F.min("one_before").alias("first"))
    return dealt.join(first, "shard").select("row", "shard", (F.col("one_before") - F.col("first")).alias("slot"))


def write_shards(rows: DataFrame, path: str, dimensions: Sequence[str], shards: int, size: str) -> None:
    """Write ``rows`` to a new folder ``path``, a subfolder ``shard=K`` for each run, sorted along the curve."""
    dealt = sharded(rows, dimensions, shards, size).sortWithinPartitions("shard", "slot")
    dealt.select("row.*", "shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents in 24 shards of equal size that can be pruned by language, source and length."""
    docs = load(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 8L size",
        "crc32(cast(coalesce(text, '') as binary)) text_crc32",
        "lang",
        "source",
    )
    dealt = sharded(docs, ["lang", "source", "size"], 24, "size", within=["text_crc32", "doc_id"])
    return dealt.selectExpr(
        "row.doc_id", "row.size", "row.text_crc32", "'bytes' law", "shard", "slot", "cast(null as int) grown_shard"
    )
