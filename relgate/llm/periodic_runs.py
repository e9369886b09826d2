"""Find stretches of a text that repeat themselves word for word, and keep one period of each.

A run is a stretch in which words one period apart are identical and which no neighbouring word extends.
Every run ends in exactly one square (the same words twice) that can't move right. Such a square of
length ``2 * d`` joins two suffixes whose longest common prefix is ``d``. They are found in an
enhanced suffix array: where an interval of suffixes with a common prefix of ``d`` words splits, each suffix of
the smaller side looks up whether the one ``d`` words before or behind it lies on the other side. A square
is then rotated left as far as it goes, which gives its run.

All texts of a chunk share one array. Words of different texts count as different, so no match crosses
texts. Whole arrays are processed at once; no tree is built.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RUNS = "array<struct<start: long, length: long, period: long>>"

_CHUNK = 1 << 18  # words looked at together; a longer text is a chunk of its own
_PAIRS = 1 << 20  # suffixes looked up together


def prefix_ranks(tokens: np.ndarray) -> list[np.ndarray]:
    """``ranks[k][i]`` ranks the ``2**k`` tokens from place ``i``, cut off at the end of all tokens.

    Equal stretches share a rank, and the last array has no equal ranks. Only stretches that aren't
    unique yet are sorted again, so text with few repeats costs little more than one sort.
    """
    n = len(tokens)
    order = np.argsort(tokens, kind="stable")
    first = np.r_[True, tokens[order[1:]] != tokens[order[:-1]]]
    ranks = [_ranks(n, order, first)]
    reach = 1
    places = np.arange(n)  # places in the order that aren't settled
    while True:
        rank = ranks[-1]
        edge = np.r_[first, True]
        places = places[~(edge[places] & edge[places + 1])]
        if not len(places):
            return ranks
        at = order[places]
        behind = np.where(at + reach < n, rank[np.minimum(at + reach, n - 1)] + 1, 0)
        key = rank[at].astype(np.int64) << 32 | behind
        moved = np.argsort(key, kind="stable")
        key = key[moved]
        order[places] = at[moved]
        first = first.copy()
        first[places[1:]] |= key[1:] != key[:-1]
        new = rank.copy()
        starts = np.maximum.accumulate(np.where(first[places], places, 0))
        new[order[places]] = starts
        ranks.append(new)
        reach *= 2


def _ranks(n: int, order: np.ndarray, first: np.ndarray) -> np.ndarray:
    rank = np.empty(n, np.int32)
    rank[order] = np.maximum.accumulate(np.where(first, np.arange(n), 0))
    return rank


def common_prefix(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the longest common prefix of the suffixes at ``a`` and ``b``, which differ."""
    n = len(ranks[0])
    length = np.zeros(len(a), np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        x, y = a + length, b + length
        same = np.maximum(x, y) + (1 << k) <= n
        same &= ranks[k][np.minimum(x, n - 1)] == ranks[k][np.minimum(y, n - 1)]
        length[same] += 1 << k
    return length


def _reach(values: np.ndarray, at: np.ndarray, strict: bool) -> np.ndarray:
    """How many values behind each place ``at`` are larger, or as large unless ``strict``."""
    levels = [values]
    while (1 << len(levels)) <= len(values):
        half = 1 << len(levels) - 1
        levels.append(np.minimum(levels[-1][:-half], levels[-1][half:]))
    least = values[at] + (1 if strict else 0)
    place = at + 1
    for k in range(len(levels) - 1, -1, -1):
        fits = place + (1 << k) <= len(values)
        fits &= levels[k][np.minimum(place, len(levels[k]) - 1)] >= least
        place[fits] += 1 << k
    return place - at - 1


def branching_squares(ranks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Start and half length of every square that can't move right."""
    place = ranks[-1].astype(np.int64)
    n = len(place)
    suffix = np.empty(n, np.int64)
    suffix[place] = np.arange(n)
    # Suffixes that share no word with a neighbour take no part.
    word = ranks[0][suffix]
    split = np.flatnonzero(word[1:] == word[:-1]) + 1
    if not len(split):
        return split, split
    common = np.zeros(n, np.int64)
    common[split] = common_prefix(ranks, suffix[split - 1], suffix[split])
    # At each split, the sides are the suffixes before and behind it that share its prefix.
    right = _reach(common, split, strict=False) + 1
    left = n - 1 - split  # the same from the other end
    left = _reach(common[::-1], left, strict=True) + 1
    depth = common[split]
    from_left = left <= right
    size = np.where(from_left, left, right)
    begin = np.where(from_left, split - left, split)
    other = np.where(from_left, split, split - left)
    other_end = np.where(from_left, split + right, split)
    found = []
    ends = np.cumsum(size)
    done = 0
    while done < len(split):
        upto = max(int(np.searchsorted(ends, (ends[done - 1] if done else 0) + _PAIRS, "right")), done + 1)
        some = slice(done, upto)
        n_here = size[some]
        of = np.repeat(np.arange(done, upto), n_here)
        offset = np.arange(len(of)) - np.repeat(np.cumsum(n_here) - n_here, n_here)
        i = suffix[begin[of] + offset]
        for partner, start in ((i + depth[of], i), (i - depth[of], i - depth[of])):
            inside = (partner >= 0) & (partner < n)
            at = place[np.clip(partner, 0, n - 1)]
            hit = inside & (at >= other[of]) & (at < other_end[of])
            found.append((start[hit], depth[of[hit]]))
        done = upto
    return tuple(np.concatenate(x) for x in zip(*found))


def runs_of(tokens: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run of at least ``shortest`` tokens and two periods."""
    if len(tokens) < 2:
        return (np.empty(0, np.int64),) * 3
    ranks = prefix_ranks(tokens)
    start, period = branching_squares(ranks)
    end = start + 2 * period
    # Rotate left, by the largest powers of two first.
    for k in range(len(ranks) - 1, -1, -1):
        moving = np.arange(len(start))
        while len(moving):
            to = start[moving] - (1 << k)
            ok = to >= 0
            moving, to = moving[ok], to[ok]
            ok = ranks[k][to] == ranks[k][to + period[moving]]
            moving = moving[ok]
            start[moving] -= 1 << k
    long = end - start >= shortest
    start, end, period = start[long], end[long], period[long]
    # A run is also found by multiples of its period, with the same ends.
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    new = np.r_[True, (start[1:] != start[:-1]) | (end[1:] != end[:-1])][: len(start)]
    start, end, period = start[new], end[new], period[new]
    order = np.lexsort((period, start))
    return start[order], (end - start)[order], period[order]


def _groups(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut texts into chunks of up to ``_CHUNK`` words."""
    first, total = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if total and total + size > _CHUNK:
            yield first, i
            first, total = i, 0
        total += size
    if first < len(sizes):
        yield first, len(sizes)


def collapse_batch(texts: pa.Array, shortest: int) -> Iterator[tuple[int, int, pa.Array, pa.Array, np.ndarray]]:
    """For groups of texts: first and last text, runs, words kept and number of words."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    sizes = np.diff(lists.offsets.to_numpy())
    for first, last in _groups(sizes):
        part = lists.slice(first, last - first)
        words, text = part.flatten(), pc.list_parent_indices(part).to_numpy(zero_copy_only=False)
        solid = pc.greater(pc.binary_length(words), 0)
        text, words = text[solid.to_numpy(zero_copy_only=False)], words.filter(solid)
        count = np.bincount(text, minlength=last - first)
        offsets = np.r_[0, np.cumsum(count)]
        coded = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
        start, length, period = runs_of(text.astype(np.int64) << 32 | coded, shortest)
        dropped = np.zeros(len(words) + 1, np.int64)
        np.add.at(dropped, start + period, 1)
        np.add.at(dropped, start + length, -1)
        keep = np.cumsum(dropped[:-1]) == 0
        owner = text[start]
        fields = [pa.array(x) for x in (start - offsets[owner], length, period)]
        runs = pa.ListArray.from_arrays(
            pa.array(np.r_[0, np.cumsum(np.bincount(owner, minlength=last - first))].astype(np.int32)),
            pa.StructArray.from_arrays(fields, ["start", "length", "period"]),
        )
        left = np.r_[0, np.cumsum(np.bincount(text[keep], minlength=last - first))].astype(np.int32)
        kept = pc.binary_join(pa.ListArray.from_arrays(pa.array(left), words.filter(pa.array(keep))), " ")
        yield first, last, runs, kept, count


def collapsed(docs: DataFrame, shortest: int = 12) -> DataFrame:
    """Find all runs of ``shortest`` words or more, and drop each run's words after its first period.

    Returns a row per input row: ``doc_id``, ``n_words``, ``runs`` (``start``, ``length`` and smallest
    ``period`` in words, by start, then period) and ``kept`` (the words left, joined by single blanks).
    Words are separated by ASCII white space. Null texts have no words. Memory grows with the longest text.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, runs, kept, count in collapse_batch(batch.column("text"), shortest):
                ids = batch.column("doc_id").slice(first, last - first)
                yield pa.RecordBatch.from_arrays([ids, pa.array(count), runs, kept], ["doc_id", "n_words", "runs", "kept"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(read, f"doc_id long, n_words long, runs {RUNS}, kept string")
