"""Approximate search for the largest inner products over balanced posting lists.

Vectors are filed in lists around centroids. A vector near the boundary of several lists is stored in each
of them. The centroids stay in memory and are searched through a graph of their neighbours. A query reads
the lists whose centroid is at most a certain ratio farther away than the nearest one; that ratio is
measured on a sample, so that it reaches the wanted recall on the data at hand.

Centroids are fitted on a bounded sample, but every vector is indexed. Inner products become distances by
one more coordinate that gives all vectors the same length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relgate.llm.vectors import USABLE, matrix
from relgate.session import ensure_checkpoint_dir
from relgate.sources.tables import load

SAMPLE = 16_384
LIST = 256
MAX_LISTS = 2048
# Neighbouring lists stand on one shelf. A vector is sent there once, whichever of its lists it is in.
SHELF = 32
BLOCK = 16_384
DEGREE = 16


def balanced_centroids(x: np.ndarray, lists: int, seed: int = 3) -> np.ndarray:
    """Means of equally large parts, found by halving the vectors again and again."""
    rng, parts = np.random.default_rng(seed), [np.arange(len(x))]
    while len(parts) < lists:
        halves = []
        for part in parts:
            own = x[part]
            a, b = own[rng.integers(len(own), size=2)]
            for _ in range(8):
                side = own @ (a - b)
                order = np.argsort(side, kind="stable")
                low, high = np.array_split(order, 2)
                b, a = own[low].mean(axis=0), own[high].mean(axis=0)
            halves += [part[low], part[high]]
        parts = halves
    return np.array([x[part].mean(axis=0) for part in parts])


def distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((x * x).sum(axis=1)[:, None] + (y * y).sum(axis=1) - 2 * x @ y.T, 0))


@dataclass
class CentroidGraph:
    """Centroids with links to their nearest neighbours and to a few at random."""

    centroids: np.ndarray
    links: np.ndarray
    length: float  # of the longest vector, to which all are extended

    @classmethod
    def build(cls, centroids: np.ndarray, length: float) -> CentroidGraph:
        n = len(centroids)
        near = np.argsort(distances(centroids, centroids), axis=1, kind="stable")[:, 1 : DEGREE + 1]
        # A ring through all centroids keeps the graph connected.
        return cls(centroids, np.c_[near, (np.arange(n) + 1) % n, (np.arange(n) * 2 + 1) % n], length)

    def extended(self, x: np.ndarray) -> np.ndarray:
        """Indexed vectors with the coordinate that makes them equally long."""
        return np.c_[x, np.sqrt(np.maximum(self.length**2 - (x * x).sum(axis=1), 0))]

    def search(self, x: np.ndarray, ratio: float) -> np.ndarray:
        """Distances to the centroids within ``ratio`` of the nearest one found; infinite for others.

        All rows of ``x`` walk the graph at once. Each expands its closest open centroid until none is
        left within the ratio.
        """
        found = np.full((len(x), len(self.centroids)), np.inf)
        closed = np.zeros(found.shape, bool)
        start = np.arange(0, len(self.centroids), max(1, len(self.centroids) // 8))
        found[:, start] = distances(x, self.centroids[start])
        rows = np.arange(len(x))
        squares, centres = (self.centroids**2).sum(axis=1), self.centroids
        while len(rows):
            best = np.where(closed[rows], np.inf, found[rows])
            at = best.argmin(axis=1)
            # A little slack lets the walk pass a worse centroid on the way to better ones.
            near = best[np.arange(len(rows)), at] <= found[rows].min(axis=1) * max(ratio, 1.04)
            near &= np.isfinite(best[np.arange(len(rows)), at])
            rows, at = rows[near], at[near]
            closed[rows, at] = True
            to = self.links[at]
            d = (x[rows] ** 2).sum(axis=1)[:, None] + squares[to] - 2 * np.einsum("ij,ikj->ik", x[rows], centres[to])
            found[rows[:, None], to] = np.sqrt(np.maximum(d, 0))
        found[found > found.min(axis=1, keepdims=True) * ratio + 1e-12] = np.inf
        return found

    def homes(self, x: np.ndarray, ratio: float = 1.04) -> list[np.ndarray]:
        """The lists that store each vector: the nearest, and others about as near.

        A list is left out if its centroid is closer to one already chosen than to the vector, as that
        list covers the same side.
        """
        out = []
        for row in self.search(self.extended(x), ratio):
            near = np.flatnonzero(np.isfinite(row))
            chosen: list[int] = []
            for c in near[np.argsort(row[near], kind="stable")]:
                gaps = np.linalg.norm(self.centroids[chosen] - self.centroids[c], axis=1)
                if (gaps >= row[c]).all():
                    chosen.append(int(c))
            out.append(np.array(chosen))
        return out

    def probes(self, x: np.ndarray, ratio: float) -> list[np.ndarray]:
        """The lists that each query reads."""
        return [np.flatnonzero(np.isfinite(row)) for row in self.search(np.c_[x, np.zeros(len(x))], ratio)]


def needed_ratio(graph: CentroidGraph, x: np.ndarray, k: int, recall: float, queries: int = 512) -> float:
    """How far out queries must look to find this share of their nearest vectors within a sample."""
    asked = x[: min(queries, len(x))]
    best = np.argsort(-(asked @ x.T), axis=1, kind="stable")[:, 1 : k + 1]
    stored = np.zeros((len(x), len(graph.centroids)), bool)
    for i, lists in enumerate(graph.homes(x)):
        stored[i, lists] = True
    ratio = 1.0
    while ratio < 8:
        read = np.isfinite(graph.search(np.c_[asked, np.zeros(len(asked))], ratio))
        if not best.size or (stored[best] & read[:, None]).any(axis=2).mean() >= recall:
            break
        ratio *= 1.03
    return ratio


def _shelved(vectors: DataFrame, lists_of) -> DataFrame:
    """A row per vector and shelf; ``lists`` has a bit for each of the vector's lists on it."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), 1024):
                part = batch[first : first + 1024]
                yield from _places(part, lists_of(matrix(part["embedding"])))

    return vectors.mapInPandas(read, "node long, embedding array<float>, shelf int, lists long")


def _places(vectors: pd.DataFrame, lists: list[np.ndarray], most: int = 4096) -> Iterator[pd.DataFrame]:
    """Each vector once per shelf, at most ``most`` rows at a time however many lists there are."""
    row, number = np.repeat(np.arange(len(lists)), [len(x) for x in lists]), np.concatenate(lists).astype(np.int64)
    places, place = np.unique(np.c_[row, number // SHELF], axis=0, return_inverse=True)
    bits = np.zeros(len(places), np.int64)
    np.bitwise_or.at(bits, place.ravel(), np.int64(1) << number % SHELF)
    for first in range(0, len(places), most):
        at, shelf = places[first : first + most].T
        yield vectors.iloc[at].assign(shelf=shelf, lists=bits[first : first + most])


def _best(queries: pd.DataFrame, stored: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` largest inner products of each query among the lists that it reads on one shelf."""
    found = [pd.DataFrame({"query": [], "node": [], "score": []})]
    x, node, held = matrix(stored["embedding"]), stored["node"].to_numpy(), stored["lists"].to_numpy()
    n = min(k, len(node))
    for first in range(0, len(queries) if n else 0, 256):
        part = queries[first : first + 256]
        scores = matrix(part["embedding"]) @ x.T
        scores[part["lists"].to_numpy()[:, None] & held == 0] = -np.inf
        least = np.partition(scores, -n, axis=1)[:, -n, None]
        row, at = np.nonzero((scores >= least) & (scores > -np.inf))
        found.append(pd.DataFrame({"query": part["node"].to_numpy()[row], "node": node[at], "score": scores[row, at]}))
    best = pd.concat(found[1:] or found, ignore_index=True).sort_values(["query", "score", "node"], ascending=[True, False, True])
    return best.groupby("query").head(k).astype({"query": "int64", "node": "int64", "score": "float64"})


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.98) -> DataFrame:
    """The ``k`` largest inner products of each query among ``vectors``, the query itself excluded.

    Both tables have ``vec_id`` and ``embedding``, and each query is one of the vectors. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller ``vec_id``. Unusable
    vectors and rows without an id take no part. Repeated rows count once. All vectors are expected to
    have the length most of them have; others take no part either.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    columns = ["cast(vec_id as long) vec_id", "cast(embedding as array<float>) embedding"]
    rows = vectors.selectExpr(*columns).where(USABLE)
    usual = rows.groupBy(F.size("embedding").alias("dims")).count().orderBy(F.desc("count"), "dims").first()
    rows = rows.where(F.size("embedding") == (usual.dims if usual else 0)).distinct()
    # Of equal vectors, only the k + 1 smallest ids can ever be among a query's nearest.
    turn = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    distinct = (
        rows.withColumn("turn", turn).where(F.col("turn") <= k + 1).groupBy("embedding")
        .agg(F.min("vec_id").alias("node"), F.collect_list("vec_id").alias("ids")).checkpoint()
    )
    count = distinct.count()
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    longest = distinct.agg(F.max(length)).first()[0] or 0.0
    sample = distinct.orderBy(F.xxhash64("node"), "node").limit(SAMPLE).select("embedding").toPandas()
    x = matrix(sample["embedding"])
    lists = min(MAX_LISTS, max(1, count // LIST), max(1, len(x) // 8))
    graph, ratio = CentroidGraph(np.zeros((1, 1)), np.zeros((1, 1), int), longest), 1.0
    if count:
        graph = CentroidGraph.build(balanced_centroids(graph.extended(x), lists), longest)
        ratio = needed_ratio(graph, x, k, recall)
    shared = vectors.sparkSession.sparkContext.broadcast(graph)

    asked = queries.selectExpr(*columns).join(distinct.select("embedding", "node"), "embedding").select("vec_id", "node").distinct().checkpoint()
    posted = _shelved(distinct.select("node", "embedding"), lambda x: shared.value.homes(x))
    probing = distinct.select("node", "embedding").join(asked.select("node").distinct(), "node", "left_semi")
    probed = _shelved(probing.select("node", "embedding"), lambda x: shared.value.probes(x, ratio))
    posted, probed = posted.checkpoint(), probed.checkpoint()

    # Full shelves are cut into blocks on both sides; every block of queries meets every block of vectors.
    sizes = posted.groupBy("shelf").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).join(
        probed.groupBy("shelf").agg(F.ceil(F.count("*") / (2 * BLOCK)).cast("int").alias("query_blocks")), "shelf"
    )
    stored = posted.join(sizes, "shelf").selectExpr(
        "node", "embedding", "lists", "shelf", "int(pmod(xxhash64(node), blocks)) block", "explode(sequence(0, query_blocks - 1)) query_block"
    )
    asking = probed.join(sizes, "shelf").selectExpr(
        "node", "embedding", "lists", "shelf", "explode(sequence(0, blocks - 1)) block", "int(pmod(xxhash64(node), query_blocks)) query_block"
    )
    cell = ["shelf", "block", "query_block"]
    found = asking.groupBy(*cell).cogroup(stored.groupBy(*cell)).applyInPandas(
        lambda q, s: _best(q, s, k + 1), "query long, node long, score double"
    )
    best = found.groupBy("query", "node").agg(F.max("score").alias("score"))
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "node"))
    best = best.withColumn("place", place).where(F.col("place") <= k + 1)
    named = best.join(distinct.select("node", "ids"), "node").select("query", "score", F.explode("ids").alias("vec_id"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    named = named.withColumn("place", rank).where(F.col("place") <= k + 1).drop("place")
    answers = asked.select(F.col("vec_id").alias("query_id"), F.col("node").alias("query")).join(named, "query")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (
        answers.where("query_id <> vec_id").withColumn("rank", rank).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = load(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
