"""Repeated words and bytes, compared with a search over every passage."""

import hashlib
import random
from collections import Counter

import pytest

from relgate.llm.phrase_copies import without_copies
from relgate.llm.suffix_levels import SuffixLevels, without_repeats


def corpus(seed):
    """Made-up texts with copies, shared passages, periodic text, blanks and nulls."""
    rng = random.Random(seed)
    words = [rng.choice("abcdefgh") * rng.randint(1, 4) + rng.choice(["", "é", "x"]) for _ in range(60)]
    shared = [rng.choices(words, k=rng.randint(18, 45)) for _ in range(4)]
    texts = [None, "", "  \t\n ", "one", " ".join(["same"] * 90), " ".join(["a", "b"] * 40)]
    for _ in range(60):
        parts = rng.choices(words, k=rng.randint(0, 80))
        if rng.random() < 0.6:
            at = rng.randint(0, len(parts))
            parts[at:at] = rng.choice(shared)[rng.randint(0, 3) :]
        texts.append(rng.choice([" ", "\n", "  "]).join(parts))
    texts += [texts[10], texts[10], texts[12] + " tail", "head " + texts[12]]
    return [(i * 3, text) for i, text in enumerate(texts)]


def removed_words(rows, width):
    seen, out = set(), {}
    for doc, text in rows:
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - width + 1):
            passage = tuple(words[i : i + width])
            if passage in seen:
                gone[i : i + width] = [True] * width
            seen.add(passage)
        out[doc] = (len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode())
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_words_equal_a_search_over_every_passage(spark, seed):
    rows = corpus(seed)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in without_copies(docs, 20, 8).collect()}
    assert got == removed_words(rows, 20)
    assert sum(x[1] for x in got.values()) > 100


def test_words_of_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(30))
    alone = " ".join(f"v{i}" for i in range(30))
    rows = [(None, text, 1), (1, text, 2), (2, text, 3), (2, text, 3), (3, alone, 4), (3, alone, 4), (None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key int")
    got = sorted((str(r.doc_id), r.n_removed) for r in without_copies(docs).collect())
    assert got == [("1", 0), ("2", 30), ("2", 30), ("3", 0), ("3", 0), ("None", 0), ("None", 0)]
    assert without_copies(docs.limit(0)).count() == 0


def removed_bytes(rows, width):
    texts = {doc: (text or "").encode() for doc, text in rows}
    count = Counter(t[i : i + width] for t in texts.values() for i in range(len(t) - width + 1))
    out = {}
    for doc, t in texts.items():
        gone = [False] * len(t)
        for i in range(len(t) - width + 1):
            if count[t[i : i + width]] > 1:
                gone[i : i + width] = [True] * width
        spans = sum(g and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out[doc] = (len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("batches", [1, 5])
def test_bytes_equal_a_search_over_every_passage(spark, batches):
    rows = corpus(3)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {
        r.doc_id: (r.n_bytes, r.n_removed, len(r.spans), hashlib.sha256(r.kept).hexdigest())
        for r in without_repeats(docs, 60, 30, batches).collect()
    }
    assert got == removed_bytes(rows, 60)
    assert sum(x[1] for x in got.values()) > 500


def test_levels_merge_geometrically(spark):
    levels = SuffixLevels(spark, 60, 30)
    for _ in range(5):
        levels.add(spark.createDataFrame(corpus(4), "doc_id long, text string"))
    assert [rank for rank, _ in levels.levels] == [2, 0]


def test_bytes_of_odd_rows(spark):
    rows = [(None, "x" * 500, 1), (1, None, 2), (2, "y" * 399, 3), (3, "é" * 300, 4), (3, "é" * 300, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key int")
    got = sorted((str(r.doc_id), r.n_bytes, r.n_removed) for r in without_repeats(docs).collect())
    assert got == [("1", 0, 0), ("2", 399, 0), ("3", 600, 600), ("3", 600, 600), ("None", 500, 0)]
    assert without_repeats(docs.limit(0)).count() == 0
