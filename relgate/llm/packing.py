"""Pack tokenised documents into as few fixed-length training sequences as possible.

Documents longer than a sequence are cut; the pieces are packed best-fit, longest first. A local search
then works on the sequences that still have room: it moves a piece, or exchanges one or two pieces for
one, whenever that makes the fuller sequence fuller. The sum of squared fills only grows, so sparse
sequences drain until they are empty and can be dropped.

Pieces are dealt at random into parts of bounded size that are packed independently. A part loses at
most about one sequence against packing everything at once.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relgate.session import ensure_checkpoint_dir
from relgate.sources.tables import load

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>"
PACKED = "doc_id long, piece int, start long, length long, ids_crc32 long, row long, sequence_id long, offset long"
_PART = 1 << 16


class WordIds(dict):
    """Token ids of white-space-separated chunks as little-endian 32-bit numbers, made on demand.

    The tokenizer drops white space and never joins words, so the ids of a text are those of its chunks.
    Plain Latin words skip the tokenizer's normaliser and splitter, which leave them whole.
    """

    _limit = 1 << 19

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        # Byte-level vocabularies write each byte above 127 as a letter of its own.
        shown = [*range(0xA1, 0xAD), *range(0xAE, 0x100)]
        hidden = [b for b in range(256) if not 33 <= b <= 126 and b not in shown]
        letter = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
        self.letters = {c: "".join(letter[b] for b in chr(c).encode()) for c in range(0x80, 0x100)}

    def __missing__(self, chunk: str) -> bytes:
        if not chunk:
            return b""
        if chunk[-1] in ".," and chunk[:-1].isalpha():
            ids = self[chunk[:-1]] + self._encoded(chunk[-1])
        elif chunk.isalpha() and max(chunk) <= "\xff":
            word = chunk.lower().translate(self.letters)
            ids = np.array([t.id for t in self.model.tokenize(word)], "<u4").tobytes()
        else:
            ids = self._encoded(chunk)
        if len(self) >= self._limit:
            self.clear()
        if len(chunk) <= 64:
            self[chunk] = ids
        return ids

    def _encoded(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def of(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


_loaded: dict[str, WordIds] = {}


def word_ids(path: str) -> WordIds:
    """The tokenizer at ``path``, loaded once per Python worker."""
    if path not in _loaded:
        _loaded[path] = WordIds(path)
    return _loaded[path]


def pieces(docs: DataFrame, tokenizer: str, length: int = 2048, end: int = 0, with_ids: bool = False) -> DataFrame:
    """Tokenise whole texts, add the ``end`` token, and cut what is longer than ``length``.

    A null text is empty, so it has the ``end`` token alone. ``ids`` is null unless ``with_ids``.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer)
        last = int(end).to_bytes(4, "little")
        for batch in batches:
            rows, size = [], 0
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = words.of(text.as_py() or "") + last
                for i, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at : at + 4 * length]
                    kept = np.frombuffer(part, "<i4") if with_ids else None
                    rows.append((doc, i, at // 4, len(part) // 4, zlib.crc32(part), kept))
                size += len(ids)
                if size > 1 << 24:
                    yield _piece_batch(rows)
                    rows, size = [], 0
            if rows:
                yield _piece_batch(rows)

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(read, PIECES)


def _piece_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())
    names = [x.split()[0] for x in PIECES.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names)


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, list[int]]:
    """Bin of each piece, longest first into the fullest bin with room; and the room left per bin."""
    bins, room = np.empty(len(sizes), np.int64), []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    filled = 0  # bit r is set if some bin has room r
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fitting = filled >> size
        if fitting:
            left = size + (fitting & -fitting).bit_length() - 1
            to = by_room[left].pop()
            if not by_room[left]:
                filled ^= 1 << left
        else:
            left, to = capacity, len(room)
            room.append(0)
        left -= size
        bins[i], room[to] = to, left
        by_room[left].append(to)
        filled |= 1 << left
    return bins, room


def drain(sizes: np.ndarray, bins: np.ndarray, room: list[int], capacity: int, patience: int = 64) -> np.ndarray:
    """Empty sparse bins by moves and exchanges that raise the sum of squared fills.

    Stops at the least possible number of bins, or when two passes in a row empty none. A pass visits
    the sparsest bins first and ends after ``patience`` bins in a row that can't be emptied.
    """
    bins, free = bins.copy(), np.array(room, np.int64)
    least = -(-int(sizes.sum()) // capacity)
    used, idle = int((free < capacity).sum()), 0
    while used > least and idle < 2:
        before, failed = used, 0
        for source in np.argsort(-free, kind="stable").tolist():
            if free[source] == capacity:
                continue
            if used == least or failed >= patience:
                break
            while free[source] < capacity and _improved(sizes, bins, free, source, capacity):
                pass
            emptied = free[source] == capacity
            failed = 0 if emptied else failed + 1
            used -= int(emptied)
        idle = idle + 1 if used == before else 0
    return bins


def _improved(sizes, bins, free, source, capacity) -> bool:
    """Make one change that shrinks the ``source`` bin in favour of a fuller one, if there is any."""
    own = np.flatnonzero(bins == source)
    own = own[np.argsort(-sizes[own])]
    other = (bins != source) & (free[bins] < capacity) & (free[bins] <= free[source])
    room = np.where(other, sizes + free[bins], -1)
    open_bins = np.flatnonzero((free <= free[source]) & (free < capacity))
    open_bins = open_bins[open_bins != source]
    pair_sizes = None
    for i in own:
        size = sizes[i]
        fits = open_bins[free[open_bins] >= size]
        if len(fits):  # move
            to, back = fits[np.argmin(free[fits])], np.empty(0, np.int64)
        else:
            swaps = np.flatnonzero((room >= size) & (sizes < size))
            if len(swaps):  # one for one
                back = swaps[[np.argmin(sizes[swaps])]]
            else:  # two for one: the two smallest pieces of a bin against a larger one
                if pair_sizes is None:
                    order = np.lexsort((sizes, bins))
                    order = order[other[order]]
                    head = np.flatnonzero(np.r_[True, bins[order][1:] != bins[order][:-1]]) if len(order) else np.empty(0, np.int64)
                    head = head[head + 1 < len(order)]
                    head = head[bins[order[head]] == bins[order[head + 1]]]
                    first, second = order[head], order[head + 1]
                    pair_sizes = sizes[first] + sizes[second]
                pairs = np.flatnonzero((pair_sizes < size) & (pair_sizes + free[bins[first]] >= size))
                if not len(pairs):
                    continue
                best = pairs[np.argmin(pair_sizes[pairs])]
                back = np.array([first[best], second[best]])
            to = bins[back[0]]
        returned = sizes[back].sum()
        free[to] += returned - size
        free[source] += size - returned
        bins[back], bins[i] = source, to
        return True
    return False


def packed(docs: DataFrame, tokenizer: str, length: int = 2048, end: int = 0, with_ids: bool = False) -> DataFrame:
    """Place every piece of every document in a sequence of at most ``length`` tokens.

    Returns a row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``
    and ``offset``, with the token ``ids`` if asked for. Repeated rows and rows without an id are packed
    like any others.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    cut = pieces(docs, tokenizer, length, end, with_ids).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    parts = -(-cut.count() // _PART)

    def place(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("row", ignore_index=True)
        sizes = part["length"].to_numpy()
        bins, room = best_fit(sizes, length)
        part["sequence_id"] = drain(sizes, bins, room, length) + part.pop("part").astype("int64") * (1 << 32)
        part = part.sort_values(["sequence_id", "row"], ignore_index=True)
        part["offset"] = part.groupby("sequence_id")["length"].cumsum() - part["length"]
        return part

    part = F.pmod(F.xxhash64("row"), F.lit(max(parts, 1))).alias("part")
    placed = cut.drop("ids").select("*", part).groupBy("part").applyInPandas(place, PACKED)
    if with_ids:
        placed = placed.join(cut.select("row", "ids"), "row")
    return placed.drop("row")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents in sequences of 2048 tokens.

    ``tokenizer_dir`` holds ``word_bpe_49k.json``; it defaults to the environment variable TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return packed(load(spark, data_dir, "documents"), f"{folder}/word_bpe_49k.json")
