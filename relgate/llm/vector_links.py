"""Link vectors of equal label whose cosine reaches a threshold, using randomised binary codes.

Pairs that are worth a look share a cell: the signs of a few random projections, in one of several
tables. The number of signs follows the number of vectors, so that cells keep their size, and the number
of tables follows from the recall asked for at the threshold itself; closer pairs are found more surely.

Within a cell, each vector is represented by the signs of its randomly rotated coordinates, one bit each,
and a stored correction factor that makes the inner product with such a code an unbiased estimate. The
factor also bounds the error, so only pairs whose upper bound reaches the threshold are computed exactly.

Equal vectors are compared once. Large cells are cut into blocks, and each pair of blocks is a task's
worth of work of its own. Tasks return counts and connections per vector, never lists of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relgate.llm.components import components, local_roots
from relgate.llm.vectors import USABLE, matrix
from relgate.session import ensure_checkpoint_dir
from relgate.sources.tables import load

CELL = 512
BLOCK = 2048
# Standard deviations that the estimate may be off; beyond five, fewer than one pair in 1,000,000 is missed.
CONFIDENCE = 5.0
CODED = "node long, copies long, label string, dims int, embedding array<float>, code binary, factor double, keys array<long>"


def rotation(dims: int) -> np.ndarray:
    """The same random rotation in every task."""
    return np.linalg.qr(np.random.default_rng([11, dims]).normal(size=(dims, dims)))[0]


def encode(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sign bits of rotated unit vectors, packed, and the inner product of each with its own code."""
    turned = unit @ rotation(unit.shape[1])
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / math.sqrt(unit.shape[1])


def estimates(unit: np.ndarray, codes: np.ndarray, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unbiased estimates of all inner products of ``unit`` rows with coded vectors, and error bounds."""
    dims = unit.shape[1]
    signs = np.unpackbits(codes, axis=1, count=dims).astype(np.float32) * 2 - 1
    turned = (unit @ rotation(dims)).astype(np.float32)
    error = CONFIDENCE * np.sqrt(np.maximum(1 - factors**2, 0) / factors**2 / max(dims - 1, 1)) + 1e-5
    return turned @ (signs / (math.sqrt(dims) * factors[:, None])).astype(np.float32).T, error


def tables_for(vectors: int, threshold: float, recall: float) -> tuple[int, int]:
    """Signs per cell and number of tables for so many vectors under one label."""
    bits = max(0, math.ceil(math.log2(max(vectors, 1) / CELL)))
    if not bits:
        return 0, 1
    together = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - together))


def _coded(vectors: DataFrame, bits: int, tables: int) -> DataFrame:
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dims, part in batch.groupby("dims"):
                x = matrix(part["embedding"])
                unit = x / np.linalg.norm(x, axis=1, keepdims=True)
                codes, factors = encode(unit)
                planes = np.random.default_rng([5, int(dims)]).normal(size=(int(dims), tables * bits))
                signs = (unit @ planes > 0).reshape(len(x), tables, bits)
                part = part.assign(code=[c.tobytes() for c in codes], factor=factors)
                part["keys"] = list((signs << np.arange(bits)).sum(axis=2).astype(np.int64))
                yield part

    return vectors.mapInPandas(read, CODED)


def links_within(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Count each vector's links in one cell, and name the smallest vector it is connected to there.

    If the rows come from two blocks, only pairs across them count. A pair that already met in an earlier
    table is left to that table.
    """
    rows = rows.sort_values("node", ignore_index=True)
    table, low, high = (int(rows[c][0]) for c in ("table", "low", "high"))
    x = matrix(rows["embedding"])
    norms = np.linalg.norm(x, axis=1)
    unit = x / norms[:, None]
    codes = np.stack([np.frombuffer(c, np.uint8) for c in rows["code"]])
    keys, block, copies = np.stack(rows["keys"].to_numpy()), rows["block"].to_numpy(), rows["copies"].to_numpy()
    links, root = np.zeros(len(x), np.int64), np.arange(len(x))
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    for first in range(0, len(left), 256):
        a = left[first : first + 256]
        guess, error = estimates(unit[a], codes[right], rows["factor"].to_numpy()[right])
        i, j = np.nonzero(guess + error >= threshold)
        i, j = a[i], right[j]
        if low == high:
            i, j = i[i < j], j[i < j]
        near = np.zeros(len(i), bool)
        for at in range(0, len(i), 1 << 16):
            p, q = i[at : at + (1 << 16)], j[at : at + (1 << 16)]
            exact = np.einsum("ij,ij->i", x[p], x[q]) / (norms[p] * norms[q]) >= threshold
            near[at : at + len(p)] = exact & ~(keys[p, :table] == keys[q, :table]).any(axis=1)
        i, j = i[near], j[near]
        np.add.at(links, i, copies[j])
        np.add.at(links, j, copies[i])
        root = local_roots(len(x), np.r_[i, np.arange(len(x))], np.r_[j, root])
    found = np.flatnonzero(links)
    node = rows["node"].to_numpy()
    return pd.DataFrame({"node": node[found], "links": links[found], "root": node[root[found]]})


def linked(vectors: DataFrame, threshold: float = 0.93, recall: float = 0.999999) -> DataFrame:
    """Links among ``vectors`` (``vec_id``, ``embedding``, ``label``) with equal labels.

    Returns a row per input row: ``vec_id``, ``n_links`` (other rows linked directly, copies included),
    ``component_id`` (the smallest ``vec_id`` reachable by links) and ``kept`` (whether that is the row's
    own). Under labels of more than ``CELL`` different vectors, a link right at the threshold is found with
    the probability ``recall``, and a closer one more surely. Unusable vectors and those without a label
    have no links. Vectors of different length never link. A row without an id has no component.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.selectExpr(
        "cast(vec_id as long) vec_id", "cast(label as string) label", "cast(embedding as array<float>) embedding"
    )
    usable = rows.where(USABLE).where("label is not null")
    distinct = usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    distinct = distinct.withColumn("dims", F.size("embedding")).checkpoint()
    largest = distinct.groupBy("label", "dims").count().agg(F.max("count")).first()[0] or 0
    bits, tables = tables_for(largest, threshold, recall)
    coded = _coded(distinct, bits, tables).select("*", F.posexplode("keys").alias("table", "key"))
    cell = ["label", "dims", "table", "key"]
    parts = coded.groupBy(*cell).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    grid = coded.join(parts, cell).withColumn("block", F.expr("int(pmod(xxhash64(node), parts))"))
    grid = grid.withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
    grid = grid.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
    found = grid.groupBy(*cell, "low", "high").applyInPandas(
        lambda part: links_within(part, threshold), "node long, links long, root long"
    ).checkpoint()
    groups = components(found.selectExpr("node a", "root b"))
    result = (
        distinct.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(groups, "node", "left")
        .selectExpr("label", "embedding", "coalesce(links, 0) + copies - 1 n_links", "coalesce(component, node) component_id")
    )
    takes_part = F.expr(USABLE)
    return (
        rows.withColumn("label", F.when(takes_part, F.col("label")))
        .join(result, ["label", "embedding"], "left")
        .selectExpr("vec_id", "coalesce(n_links, 0) n_links", "coalesce(component_id, vec_id) component_id")
        .withColumn("kept", F.expr("coalesce(vec_id = component_id, false)"))
    )


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates among all embeddings: links, groups, and which vector of each group stays."""
    return linked(load(spark, data_dir, "embeddings"))
