"""Phrase mining against plain counting over every phrase of small texts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from relgate.llm import collocations as module
from relgate.llm.collocations import collocations, frequent_phrases

SCHEMA = "doc_id long, text string, lang string, phrase string, n int"


def plain_counts(rows):
    counts = defaultdict(Counter)
    for _, text, lang, *_ in rows:
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            counts[lang or "und"][()] += len(words)
            for size in range(1, 6):
                for i in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[i : i + size])] += 1
    return counts


def plain_collocations(rows, least, top):
    out = set()
    for lang, counts in plain_counts(rows).items():
        n = counts[()]
        found = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in found.items():
            longer = (q for q in found if len(q) > len(p) and found[q] >= a)
            if any(q[i : i + len(p)] == p for q in longer for i in range(len(q) - len(p) + 1)):
                continue
            cuts = [(1000 * a * n // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, l, r, n, -score))
    return out


def made_up_rows():
    """Random texts over few words, with a repeated phrase, odd separators and odd rows."""
    rng = random.Random(5)
    rows = []
    for i in range(120):
        words = [rng.choice(["ab", "Cd", "é", "ÉÉ", "x-y", "the", "of", "\xa0q", "zz"]) for _ in range(rng.randrange(40))]
        if i % 3 == 0:
            words[5:5] = ["New york  city hall steps"]
        seps = [rng.choice([" ", " ", " ", "  ", "\t", ". ", "\n", "\x0b", ";", "? "]) for _ in words]
        rows.append((i, "".join(w + s for w, s in zip(words, seps)), rng.choice(["en", "fr", None]), "clash", 1))
    odd = [(None, "new York City hall steps", "en"), (7, None, "de"), (8, "", "de"), (9, " .,\n ", None), (3, "one", "de")]
    return rows + [(*x, "clash", 2) for x in odd]


@pytest.mark.parametrize("shards, least, top", [(1, 12, 5), (3, 6, 1000)])
def test_equals_plain_mining(spark, shards, least, top):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = {tuple(r) for r in collocations(docs, least=least, top=top, shards=shards).collect()}
    assert got == plain_collocations(rows, least, top)
    assert any(len(r[2].split(" ")) == 5 for r in got)


def test_counts_stay_exact_when_phrases_share_cells(spark):
    """All phrases in two cells: nearly everything is counted, over one cycle each."""
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    found = frequent_phrases(docs, least=6, shards=2, cells=2).collect()
    got = {(r.lang, tuple(r.phrase.split(" ")) if r.phrase else ()): r.n for r in found}
    expected = {(l, p): n for l, c in plain_counts(rows).items() for p, n in c.items() if n >= 6 or not p}
    assert {k: n for k, n in got.items() if n} == {k: n for k, n in expected.items() if n}


def test_long_texts_are_cut_where_pieces_end(monkeypatch):
    monkeypatch.setattr(module, "_CHUNK", 16)
    texts = [b"one two three four five six seven. eight", b"", b"nine, ten"]
    assert [c.split(b"\n") for c in module.chunks(texts)][0][0] == b"one two three four five six seven"
    assert b"".join(module.chunks(texts)).split() == b" ".join(texts).translate(None, b".,").split()


@pytest.mark.parametrize("n", range(1, 8))
def test_chunks_of_few_words(n):
    words = [f"w{i}" for i in range(n)]
    never = module.np.full(64, module._NEVER, module.np.uint8)
    empty, single = module.count_chunk(" ".join(words).encode() + b"\n", "en", never, scan=0, cycle=4, longest=5)
    assert empty[3].tolist() == [n]
    assert dict(zip(single[0].to_pylist(), single[3].tolist())) == dict.fromkeys(words, 1)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_scores_beyond_64_bits(spark, monkeypatch):
    rows = [("en", "", 4 * 10**14), ("en", "a", 3 * 10**12), ("en", "b", 7 * 10**11), ("en", "a b", 5 * 10**11)]
    monkeypatch.setattr(module, "frequent_phrases", lambda *_: spark.createDataFrame(rows, "lang string, phrase string, n long"))
    (row,) = collocations(spark.createDataFrame([], SCHEMA)).collect()
    assert row.score == 1000 * 5 * 10**11 * 4 * 10**14 // (3 * 10**12 * 7 * 10**11)
