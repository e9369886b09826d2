"""Fingerprints and near copies, compared with plain pairwise versions."""

import random

import numpy as np
import pytest
import xxhash

from relgate.llm import simhash
from relgate.llm.components import components, local_roots
from relgate.llm.simhash import close_pairs, near_copies


def plain_print(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, radius=3):
    group = {doc: doc for doc in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= radius and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def documents(seed):
    """Made-up texts with exact copies, near copies, empty and very long ones."""
    rng = random.Random(seed)
    texts = [None, "", " \n", "One", "one two", "ÉTÉ Été x", "w " * 5000]
    for _ in range(25):
        words = [f"w{rng.randint(0, 500)}" for _ in range(rng.randint(100, 600))]
        for _ in range(4):
            copy = list(words)
            copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
        texts.append(" ".join(words))
    return [(i + 5, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("large", [2048, 2])
def test_groups_equal_a_pairwise_comparison(spark, monkeypatch, large):
    monkeypatch.setattr(simhash, "_LARGE", large)
    rows = documents(large)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    prints = {doc: plain_print(text) for doc, text in rows}
    got = near_copies(docs).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == plain_groups(prints)
    assert len({r.component_id for r in got}) < len(rows)


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_bit_sliced_distances(radius):
    rng = np.random.default_rng(radius)
    prints = rng.integers(0, 16, 300).astype(np.uint64) << np.uint64(59)
    edges = np.array([1, 70, 71, 200, 300])
    ends = np.repeat(edges, np.diff(np.r_[0, edges]))
    got = {(int(i), int(j)) for a, b in close_pairs(prints, ends, radius) for i, j in zip(a, b)}
    assert got == {
        (i, j) for i in range(300) for j in range(i + 1, int(ends[i]))
        if int(prints[i] ^ prints[j]).bit_count() <= radius
    }


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (3, 2), (2, 3)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 10 for i in range(10, 61)}, **{i: 100 for i in range(100, 140)}, 2: 2, 3: 2}
    assert local_roots(5, np.array([4, 3]), np.array([3, 1])).tolist() == [0, 1, 2, 1, 1]


def test_odd_rows(spark):
    rows = [(None, "a b c d", 1), (4, "a b c d", 2), (4, "a b c d", 2), (2, None, None), (None, "x y z", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    got = {(r.doc_id, r.component_id) for r in near_copies(docs).collect()}
    assert got == {(None, 4), (4, 4), (2, 2), (None, None)}
    assert near_copies(docs.limit(0)).count() == 0
