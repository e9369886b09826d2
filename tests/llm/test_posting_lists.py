"""Nearest vectors, compared with a full search."""

import numpy as np
import pandas as pd
import pytest

from relgate.llm import posting_lists
from relgate.llm.posting_lists import CentroidGraph, balanced_centroids, distances, nearest


def full_search(rows, k, step):
    ok = {v: np.array(e, float) for v, e in rows if e and None not in e and np.isfinite(e).all() and any(e)}
    out = {}
    for q in (v for v in ok if v % step == 0):
        scored = sorted((-float(ok[q] @ x), v) for v, x in ok.items() if v != q)[:k]
        out[q] = [(v, pytest.approx(-s)) for s, v in scored]
    return out


def answers(found):
    out = {}
    for r in sorted(found.collect(), key=lambda r: r.rank):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


@pytest.mark.parametrize("length", [256, 40])
def test_recall_against_a_full_search(spark, monkeypatch, length):
    monkeypatch.setattr(posting_lists, "LIST", length)
    monkeypatch.setattr(posting_lists, "BLOCK", 64)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(10, 16))
    rows = [(i, np.float32((centres[i % 10] + rng.normal(size=16)) * rng.uniform(0.5, 2)).tolist()) for i in range(1500)]
    rows += [(2000 + i, rows[7][1]) for i in range(60)] + [(3000, None), (3020, [0.0] * 16), (3040, [float("nan")] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = answers(nearest(vectors, vectors.where("vec_id % 20 = 0")))
    wanted = full_search(rows, 20, 20)
    assert got.keys() == wanted.keys()
    hits = [len({v for v, _ in got[q]} & {v for v, _ in wanted[q]}) for q in wanted]
    assert np.mean(hits) / 20 > 0.95
    assert got[2000] == wanted[2000]  # ties among copies go to the smaller ids


def test_few_vectors_return_all_candidates(spark):
    rows = [(i, [1.0, float(i)], i) for i in range(5)] + [(0, [1.0, 0.0], 9), (None, [1.0, 1.0], 9)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank int")
    assert answers(nearest(vectors, vectors.where("vec_id = 0"))) == {0: [(i, 1.0) for i in range(1, 5)]}
    assert nearest(vectors.limit(0), vectors.limit(0)).count() == 0


def test_graph_finds_the_nearest_centroid():
    rng = np.random.default_rng(6)
    centroids = balanced_centroids(rng.normal(size=(4000, 9)), 256)
    graph, x = CentroidGraph.build(centroids, 5.0), rng.normal(size=(500, 9))
    found, true = graph.search(x, 1.2), distances(x, centroids)
    assert (found.argmin(axis=1) == true.argmin(axis=1)).mean() > 0.98
    assert np.allclose(found[np.isfinite(found)], true[np.isfinite(found)])


def test_vectors_in_very_many_lists_are_passed_on_in_small_parts():
    vectors = pd.DataFrame({"node": range(300), "embedding": [np.float32([i, 1]) for i in range(300)]})
    lists = [np.arange(i % 7, 2048) for i in range(300)]
    parts = list(posting_lists._places(vectors, lists))
    assert max(map(len, parts)) <= 4096
    rows = pd.concat(parts)
    assert not rows.duplicated(["node", "shelf"]).any()
    named = {n: sorted(s * 32 + i for s, bits in zip(g["shelf"], g["lists"]) for i in range(32) if bits >> i & 1)
             for n, g in rows.groupby("node")}
    assert named == {i: x.tolist() for i, x in enumerate(lists)}
