"""Vector links, compared with all pairs."""

import numpy as np
import pytest

from relgate.llm import vector_links
from relgate.llm.vector_links import encode, estimates, linked


def all_pairs(rows, threshold=0.93):
    links = {v: 0 for v, _, _ in rows}
    group = {v: v for v, _, _ in rows}
    ok = [(v, np.array(e, float), l) for v, e, l in rows if e and l is not None and None not in e and np.isfinite(e).all() and any(e)]
    near = [
        (a, b) for i, (a, x, l) in enumerate(ok) for b, y, m in ok[:i]
        if l == m and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= threshold
    ]
    for a, b in near:
        links[a] += 1
        links[b] += 1
    for _ in rows:
        for a, b in near:
            group[a] = group[b] = min(group[a], group[b])
    return {v: (links[v], group[v]) for v in links}


@pytest.mark.parametrize(("cell", "block"), [(512, 2048), (20, 2048), (20, 16)])
def test_links_equal_all_pairs(spark, monkeypatch, cell, block):
    monkeypatch.setattr(vector_links, "CELL", cell)
    monkeypatch.setattr(vector_links, "BLOCK", block)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 24))
    rows = []
    for i in range(400):
        noise = rng.choice([0.0, 0.1, 0.3, 1.0])
        x = (centres[i % 12] + noise * rng.normal(size=24)) * rng.choice([1, 7])
        rows.append((i + 3, np.float32(x).tolist(), int(i % 12 > 5)))
    # Vectors that take no part, and one of another length.
    odd = [None, [], [0.0] * 24, [float("nan")] + [1.0] * 23, [None] + [1.0] * 23, [float("inf")] * 24, [1.0, 2.0]]
    rows += [(1000 + i, x, 0) for i, x in enumerate(odd)] + [(2000, rows[0][1], None)]
    got = linked(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == all_pairs(rows)
    assert all(r.kept == (r.vec_id == r.component_id) for r in got)
    assert sum(r.n_links for r in got) > 1000


def test_estimates_are_unbiased_and_bounded():
    rng = np.random.default_rng(4)
    # No direction is preferred: with one fixed rotation, only then do the errors average out.
    x = rng.normal(size=(600, 64))
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    guess, error = estimates(unit, *encode(unit))
    off = (guess - unit @ unit.T)[~np.eye(600, dtype=bool)]
    assert abs(off.mean()) < 0.01
    assert (np.abs(guess - unit @ unit.T) <= error).mean() > 0.9999


def test_empty_table_and_repeated_rows(spark):
    rows = [(None, [1.0], 1, 0), (5, [1.0], 1, 0), (5, [1.0], 1, 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, links int")
    assert sorted(map(str, linked(vectors).select("vec_id", "n_links").collect())) == [
        "Row(vec_id=5, n_links=1)", "Row(vec_id=5, n_links=1)", "Row(vec_id=None, n_links=0)"
    ]
    assert linked(vectors.limit(0)).count() == 0


def test_links_at_the_threshold_are_found_under_a_large_label(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "CELL", 64)
    rng = np.random.default_rng(4)
    a, b = rng.normal(size=(2, 8000, 64))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.linalg.norm(b, axis=1, keepdims=True)
    vectors = np.r_[a, 0.931 * a + np.sqrt(1 - 0.931**2) * b]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    got = linked(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label string"))
    assert got.where("n_links = 0").count() == 0
