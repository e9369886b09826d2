"""Runs against a plain search over every period, on small made-up texts."""

import random

import numpy as np
import pytest

from relgate.llm import periodic_runs as module
from relgate.llm.periodic_runs import collapsed, runs_of


def plain_runs(words, shortest):
    found = {}
    n = len(words)
    for q in range(1, n // 2 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(shortest, 2 * q):
                found.setdefault((i, j + q - i), q)
            i = max(j, i + 1)
    return sorted((s, l, q) for (s, l), q in found.items())


def made_up_words(rng):
    words = [rng.choice("abcdefgh"[: rng.choice([1, 2, 3, 8])]) for _ in range(rng.randrange(60))]
    for _ in range(rng.randrange(3)):
        at = rng.randrange(len(words) + 1)
        words[at:at] = words[at : at + rng.randrange(1, 9)] * rng.randrange(2, 6)
    return words


@pytest.mark.parametrize("shortest", [2, 12])
def test_equals_plain_search(shortest):
    rng = random.Random(shortest)
    for _ in range(1500):
        words = made_up_words(rng)
        got = runs_of(np.array([ord(w) for w in words], np.int64), shortest)
        assert list(zip(*(x.tolist() for x in got))) == plain_runs(words, shortest), words


def test_long_periodic_text():
    n = 1 << 17
    start, length, period = runs_of(np.arange(n) % 5, 12)
    assert (start.tolist(), length.tolist(), period.tolist()) == ([0], [n], [5])


def plain_collapse(text, shortest=12):
    words = (text or "").encode().split()
    runs = plain_runs(words, shortest)
    gone = {i for s, l, q in runs for i in range(s + q, s + l)}
    return len(words), runs, b" ".join(w for i, w in enumerate(words) if i not in gone).decode()


def test_texts(spark, monkeypatch):
    monkeypatch.setattr(module, "_CHUNK", 100)
    rng = random.Random(1)
    texts = [rng.choice([" ", "\n", " \t "]).join(made_up_words(rng)) for _ in range(300)]
    # The same text twice in a row must not make a run; \x1c and \xa0 are no white space.
    texts += [None, "", " ", "é " * 30, "ab cd " * 3, "ab cd " * 3, "a\x1cb\xa0c " * 12, " \x0b".join("xyz" * 9) + "\x0c"]
    rows = [(i if i % 50 else None, t, "clash") for i, t in enumerate(texts)]
    got = collapsed(spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)).collect()
    key = repr
    expected = sorted(((i, *plain_collapse(t)) for i, t, _ in rows), key=key)
    assert sorted(((r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.kept) for r in got), key=key) == expected
    parts = list(module.collapse_batch(module.pa.array(texts), 12))
    assert len(parts) > 5
    assert [x for p in parts for x in p[3].to_pylist()] == [plain_collapse(t)[2] for t in texts]


def test_empty_table(spark):
    assert collapsed(spark.createDataFrame([], "doc_id long, text string")).count() == 0
