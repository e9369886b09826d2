"""Connected components of a graph whose links are spread over the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relgate.session import ensure_checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """Map each node of ``links`` (``a long, b long``) to the smallest node it reaches.

    Returns ``node`` and ``component``. Each pass hangs all larger neighbours of a node under its
    smallest one, then does the same with the smaller neighbours. The links turn into stars within a
    few passes, also for long chains. Minima are combined before each shuffle, so a node with very
    many links doesn't gather them in one task.
    """
    ensure_checkpoint_dir(links.sparkSession)
    edges = links.where("a <> b").selectExpr("greatest(a, b) n", "least(a, b) m").distinct().checkpoint()
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("n", "m").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.selectExpr("n node", "m component").unionByName(
                edges.selectExpr("m node", "m component").distinct()
            )
        before = state
        both = edges.unionByName(edges.selectExpr("m n", "n m"))
        low = both.groupBy("n").agg(F.least(F.min("m"), "n").alias("low"))
        large = both.join(low, "n").where("m > n").selectExpr("m n", "low m").distinct()
        low = large.groupBy("n").agg(F.min("m").alias("low"))
        small = large.join(low, "n").where("m <> low").selectExpr("m n", "low m")
        edges = small.unionByName(low.selectExpr("n", "low m")).distinct().checkpoint()


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest of ``n`` nodes that each of them reaches by the links between ``a`` and ``b``."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        while (new != new[new]).any():
            new = new[new]
        root = new
        open_links = root[a] != root[b]
        a, b = a[open_links], b[open_links]
    return root
