"""Find passages of a fixed width that occur more than once in a corpus, exactly.

A passage is ``width`` consecutive tokens (words or bytes) of one document. Comparing every
passage with every other would ship one hash per token, so the search works in three steps whose
traffic is a small share of the text:

1. **Sampling.** Every passage is filed under the smallest hash among its ``gram``-token pieces.
   Neighbouring passages mostly share that piece, so a run of them becomes one row: the piece
   (``key``), a hash of all tokens the run spans (``context``), and where it stands. Equal
   passages always carry the same key.
2. **Sorting.** All runs are sorted by key and context over range partitions, as a suffix array
   sorts suffixes. Runs with the same key and context are copies as a whole. A key that only one
   run has cannot repeat, and is dropped.
3. **Checking.** Where contexts differ under one key (the ends of a copied stretch), the passages
   of one run per context are compared one by one.

A frequent passage never gathers in one task: range boundaries fall inside its rows, since document
and position are part of the sort order, and the counts of step 3 are combined before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relgate.session import ensure_checkpoint_dir

RUNS = "key long, context long, doc_id long, start long, passages long"
FOUND = RUNS + ", compare boolean"

# Documents are cut into slices of this many passages, so memory doesn't follow their length.
SLICE = 1 << 19
_BASE = 0x9E3779B97F4A7C15  # any odd multiplier will do
_INVERSE = pow(_BASE, -1, 1 << 64)
_POSITION = np.uint64((1 << 20) - 1)

_BLANK = np.zeros(256, bool)
_BLANK[[32, *range(9, 14)]] = True
_BYTE_VALUE = np.random.default_rng(7).integers(1, 1 << 63, 256).astype(np.uint64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Hasher:
    """Hashes of any stretch of a token sequence, from running sums (all modulo 2**64)."""

    _up = _powers(_BASE, 1)
    _down = _powers(_INVERSE, 1)

    def __init__(self, values: np.ndarray):
        n = len(values)
        if len(Hasher._up) <= n:
            size = 1 << (n + 1).bit_length()
            Hasher._up, Hasher._down = _powers(_BASE, size), _powers(_INVERSE, size)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values * Hasher._up[:n], out=self.sums[1:])

    def stretch(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * Hasher._down[start])

    def grams(self, size: int) -> np.ndarray:
        n = len(self.sums) - size
        return mixed((self.sums[size:] - self.sums[:n]) * Hasher._down[:n])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def byte_tokens(text: bytes) -> np.ndarray:
    """One value per UTF-8 byte."""
    return _BYTE_VALUE[np.frombuffer(text, np.uint8)]


def word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word; words are runs of anything but ASCII white space."""
    blank = np.ones(len(text) + 2, bool)
    blank[1:-1] = _BLANK[np.frombuffer(text, np.uint8)]
    edge = np.flatnonzero(blank[1:] != blank[:-1])
    return edge[::2], edge[1::2]


def word_tokens(text: bytes) -> np.ndarray:
    """One value per word of the text."""
    start, end = word_bounds(text)
    if not len(start):
        return np.empty(0, np.uint64)
    if len(text) <= 1 << 22:
        return Hasher(byte_tokens(text)).stretch(start, end)
    parts = []  # whole words at a time, so that memory stays bounded
    first = 0
    while first < len(start):
        last = max(int(np.searchsorted(end, start[first] + (1 << 22))), first + 1)
        at = int(start[first])
        part = Hasher(byte_tokens(text[at : int(end[last - 1])]))
        parts.append(part.stretch(start[first:last] - at, end[first:last] - at))
        first = last
    return np.concatenate(parts)


def _smallest(values: np.ndarray, span: int) -> np.ndarray:
    """Smallest of each ``span`` consecutive values."""
    reach, out = 1, values
    while reach * 2 <= span:
        out = np.minimum(out[:-reach], out[reach:])
        reach *= 2
    rest = span - reach
    return np.minimum(out[: len(out) - rest], out[rest:]) if rest else out


def runs_of(tokens: np.ndarray, width: int, gram: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Key, context, start and number of passages of each run of a document."""
    for first in range(0, len(tokens) - width + 1, SLICE):
        part = tokens[first : first + SLICE + width - 1]
        hasher = Hasher(part)
        pieces = hasher.grams(gram)
        # The position in the low bits picks the leftmost of equal pieces.
        ranked = (pieces & ~_POSITION) | np.arange(len(pieces), dtype=np.uint64)
        chosen = (_smallest(ranked, width - gram + 1) & _POSITION).astype(np.int64)
        start = np.flatnonzero(np.r_[True, chosen[1:] != chosen[:-1]])
        end = np.r_[start[1:], len(chosen)]
        shape = ((end - start) << 20 | chosen[start] - start).astype(np.uint64)
        context = hasher.stretch(start, end + width - 1) ^ mixed(shape)
        yield pieces[chosen[start]], context, start + first, end - start


def sampled_runs(
    docs: DataFrame, tokens: Callable[[bytes], np.ndarray], width: int, gram: int
) -> DataFrame:
    """The runs of all documents (columns ``doc_id``, ``text``) that are at least a passage long."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            parts: list[tuple[np.ndarray, ...]] = []
            size = 0
            for doc, text in zip(ids, batch.column("text")):
                for key, context, start, n in runs_of(tokens(text.as_buffer().to_pybytes()), width, gram):
                    parts.append((key.view(np.int64), context.view(np.int64), np.full(len(key), doc), start, n))
                    size += len(key)
                    if size > 1 << 17:
                        yield _batch(parts, RUNS)
                        parts, size = [], 0
            if parts:
                yield _batch(parts, RUNS)

    return texts(docs).where(F.length("text") >= width).mapInArrow(read, RUNS)


def texts(docs: DataFrame) -> DataFrame:
    """The UTF-8 bytes of every text that has an id."""
    return docs.where("doc_id is not null").selectExpr("cast(doc_id as long) doc_id", "cast(text as binary) text")


def _batch(parts: list[tuple[np.ndarray, ...]], schema: str) -> pa.RecordBatch:
    columns = [np.concatenate(x) for x in zip(*parts)]
    return pa.RecordBatch.from_arrays(
        [pa.array(x) for x in columns], [x.split()[0] for x in schema.split(", ")]
    )


def neighbours(runs: DataFrame, later_only: bool) -> DataFrame:
    """Sort the runs and keep those that repeat, or may repeat in part.

    Rows with ``compare`` false are copies as a whole: of an earlier run if ``later_only``, else of
    any other. Rows with ``compare`` true stand for their context in the one-by-one comparison.
    At the ends of a partition the neighbour is out of sight, so those rows are always compared.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if batch.num_rows:
                rows = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
                done, held = _judge(held, rows, later_only)
                yield from done
        if held is not None:
            yield from _judge(held, None, later_only)[0]

    order = ["key", "context", "doc_id", "start"]
    partitions = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return runs.repartitionByRange(partitions, *order).sortWithinPartitions(*order).mapInArrow(scan, FOUND)


_COPIED, _COMPARED, _LEADING = 1, 2, 4


def _judge(held, rows, later_only):
    """Rows to report after reading ``rows`` (None at the end), and the rows to hold back.

    Held back are the first row of the last context and the last row, whose neighbours are still to
    come. Their last column says what was reported of them, and which row leads the partition.
    """
    if rows is None:
        whole = held
    else:
        flags = np.zeros(len(rows[0]), np.int8)
        if held is None:
            flags[0] = _LEADING
        rows = [*rows, flags]
        whole = rows if held is None else [np.concatenate(x) for x in zip(held, rows)]
    # A row read twice, as when an id repeats, is no copy of itself.
    new = np.r_[True, np.any([x[1:] != x[:-1] for x in whole[:4]], axis=0)]
    whole = [x[new] for x in whole]
    key, context, flag = whole[0], whole[1], whole[-1]
    same = (key[1:] == key[:-1]) & (context[1:] == context[:-1])
    copied = np.r_[False, same]
    if not later_only:
        copied[:-1] |= same
    heads = np.flatnonzero(np.r_[True, ~same])
    shared = key[heads][1:] == key[heads][:-1]
    compare = (flag & _LEADING) > 0
    compare[heads[1:][shared]] = compare[heads[:-1][shared]] = True
    if rows is None:
        compare[heads[-1]] = True
    done = [
        _batch([(*(x[new] for x in whole[:-1]), np.full(new.sum(), value))], FOUND)
        for new, value in ((copied & (flag & _COPIED == 0), False), (compare & (flag & _COMPARED == 0), True))
        if new.any()
    ]
    last = np.unique([heads[-1], len(key) - 1])
    marks = flag | copied * np.int8(_COPIED) | compare * np.int8(_COMPARED)
    return done, [*(x[last] for x in whole[:-1]), marks[last].astype(np.int8)]


def split_by_ids(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` whose ``doc_id`` may be among ``ids``, and those that surely aren't.

    Only the first part then has to be shuffled for a join. The test is a table of at most 2**18 rows with
    64 bits each, so it is safe to broadcast; with very many ids more rows land in the first part, which
    stays correct.
    """
    place = "xxhash64(cast(doc_id as long))"
    row, bit = f"shiftrightunsigned({place}, 46)", f"shiftleft(1L, int({place} & 63))"
    bits = ids.groupBy(F.expr(row).alias(_ROW)).agg(F.expr(f"bit_or({bit})").alias(_BITS))
    tested = docs.join(F.broadcast(bits), F.expr(row) == F.col(_ROW), "left")
    hit = F.coalesce(F.col(_BITS).bitwiseAND(F.expr(bit)) != 0, F.lit(False))
    return tested.where(hit).select(*docs.columns), tested.where(~hit).select(*docs.columns)


_ROW, _BITS = "row of the id", "bits of the row"


def compared(
    docs: DataFrame, found: DataFrame, tokens: Callable[[bytes], np.ndarray], width: int, later_only: bool
) -> DataFrame:
    """Look at each passage of the runs to ``compare``; return those that repeat, as runs of one."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, runs in zip(*(batch.column(x) for x in ("doc_id", "text", "runs"))):
                values, parts, size = tokens(text.as_buffer().to_pybytes()), [], 0
                for key, start, n in zip(*(runs.values.field(x).to_numpy() for x in ("key", "start", "passages"))):
                    part = Hasher(values[start : start + n + width - 1]).grams(width)
                    part = (part ^ mixed(np.array([key]).view(np.uint64))).view(np.int64)
                    one, at = np.ones(len(part), np.int64), np.arange(start, start + len(part))
                    parts.append((part, part, one * doc.as_py(), at, one))
                    size += len(part)
                    if size > 1 << 17:
                        yield _batch(parts, RUNS)
                        parts, size = [], 0
                if parts:
                    yield _batch(parts, RUNS)

    runs = found.where("compare").groupBy("doc_id").agg(F.collect_list(F.struct("key", "start", "passages")).alias("runs"))
    likely, _ = split_by_ids(texts(docs), found.where("compare"))
    passages = likely.join(runs, "doc_id").select("doc_id", "text", "runs").mapInArrow(read, RUNS)
    sorted_passages = neighbours(passages, later_only).checkpoint()
    # A passage stands for itself, so only the rows at the ends of partitions are still open.
    place = F.struct("doc_id", "start")
    ends = sorted_passages.where("compare")
    repeated = ends.groupBy("key").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
    again = ends.join(repeated, "key")
    if later_only:
        again = again.where(F.col("first") < place)
    return sorted_passages.where("not compare").unionByName(again.select(*sorted_passages.columns))


def with_stretches(docs: DataFrame, found: DataFrame, single: DataFrame, name: str = "stretches") -> DataFrame:
    """Add the repeated runs and single passages of each document, as an array ``name``.

    The array is null for documents without any. Each element has a ``start`` and a number of ``passages``.
    """
    repeated = found.where("not compare").unionByName(single)
    stretches = repeated.groupBy("doc_id").agg(F.collect_list(F.struct("start", "passages")).alias(name))
    likely, others = split_by_ids(docs, repeated)
    return likely.join(stretches, "doc_id", "left").select(*docs.columns, name).unionByName(
        others.withColumn(name, F.lit(None).cast(stretches.schema[name].dataType))
    )


def covered(n: int, stretches: pa.StructArray, width: int) -> np.ndarray:
    """Which of ``n`` tokens lie in a repeated passage."""
    start, passages = (stretches.field(x).to_numpy(zero_copy_only=False) for x in ("start", "passages"))
    end = start + passages + (width - 1)
    change = np.zeros(n + 1, np.int32)
    np.add.at(change, np.minimum(start, n), 1)
    np.subtract.at(change, np.minimum(end, n), 1)
    return np.cumsum(change[:-1], dtype=np.int32) > 0
