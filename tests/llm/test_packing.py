"""Packing is an exact round trip, and close to the fewest possible sequences."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from relgate.llm.packing import best_fit, drain, packed, word_ids

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

# Made-up texts with capitals, accents, digits, odd blanks and the tokenizer's own markers.
TEXTS = [
    None, "", " ", "Hello, World. it's 42 o'clock... don't!", "Überraschung für ÉTÉ, naïve façade. ﬁ ΣΑΣ Σ.",
    "a b c\x1cd\x85e\tf\r\ng", "é ́x <|endoftext|>y", "日本語 текст 🎉.", "x." * 3000, "word " * 5000, "µ ª º ß ÿ Ÿ İ",
]


def encoded(text):
    tokenizer = Tokenizer.from_file(TOKENIZER)
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def test_chunks_have_the_ids_of_the_whole_text():
    for text in TEXTS:
        assert [*np.frombuffer(word_ids(TOKENIZER).of(text or ""), "<u4"), 0] == encoded(text)


def test_round_trip(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)] + [(1, "", 1), (None, "z", 2)], "doc_id long, text string, row int")
    rows = packed(docs, TOKENIZER, with_ids=True).collect()
    for i, text in enumerate(TEXTS):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        if i != 1:
            assert [x for r in own for x in r.ids] == encoded(text)
            assert [r.piece for r in own] == list(range(len(own)))
        assert all(zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 for r in own)
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 2048
    assert len(sequences) == -(-sum(r.length for r in rows) // 2048)
    assert packed(docs.limit(0), TOKENIZER).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_local_search_keeps_sizes_and_never_adds_bins(seed):
    rng = np.random.default_rng(seed)
    sizes = rng.integers(*[(1, 2049), (300, 900), (600, 1100), (1, 60)][seed], 3000)
    bins, room = best_fit(sizes, 2048)
    better = drain(sizes, bins, room, 2048)
    assert np.bincount(better, sizes).max() <= 2048
    assert len(np.unique(better)) <= len(room)
    if seed == 3:
        assert len(np.unique(better)) == -(-sizes.sum() // 2048)


def test_exchanges_empty_a_bin():
    # Three bins of 10: [6, 3], [6, 3], [2]. Nothing fits by a move alone once a bin holds 2.
    sizes, bins = np.array([6, 3, 5, 4, 2]), np.array([0, 0, 1, 1, 2])
    assert len(np.unique(drain(sizes, bins, [1, 1, 8], 10))) == 2
