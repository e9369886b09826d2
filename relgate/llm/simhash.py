"""Find near copies of texts by 64-bit SimHash fingerprints that differ in a few bits.

Fingerprints within three bits agree on at least one of any four separate parts of their bits. They
are therefore grouped by each part. Groups that are still large are divided again by four parts of the
remaining bits, which loses no pair, until every group is small.

Within groups, fingerprints are compared bit-sliced: 64 of them form a block that is stored as 64 bit
planes, one machine word per bit position. One fingerprint meets a whole block plane by plane, and
64 distances are counted at once in carry-save counters. Blocks are abandoned as soon as all their
distances exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relgate.llm.components import components, local_roots
from relgate.session import ensure_checkpoint_dir
from relgate.sources.tables import load

SEED = 42
MAX_RADIUS = 3

# Each list cuts the bits into four parts; parts of different lists cross each other.
_PARTS = [[0xFFFF << 16 * i for i in range(4)], [0x000F000F000F000F << 4 * i for i in range(4)], [0x1111111111111111 << i for i in range(4)]]
_LARGE = 2048
_ALL = np.uint64((1 << 64) - 1)
_LANES = np.uint64(0x0101010101010101)


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def shingle_hashes(text: bytes, size: int) -> list[int]:
    """XXH64 of every run of ``size`` words, or of all words if there are fewer."""
    words = text.lower().split()
    if not words:
        return []
    joined = b" ".join(words)
    if len(words) <= size:
        return [xxhash.xxh64_intdigest(joined, SEED)]
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.r_[0, ends[:-1]][: len(words) - size + 1].tolist()
    digest = xxhash.xxh64_intdigest
    return [digest(joined[a : b - 1], SEED) for a, b in zip(starts, ends[size - 1 :].tolist())]


def majority_bits(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Per document, the bits set in over half of its hashes; ``lengths`` cuts ``hashes``."""
    out = np.zeros(len(lengths), np.uint64)
    full = np.flatnonzero(lengths)
    if not len(full):
        return out
    # Eight counters of eight bits share a word, so at most 255 hashes are added at a time.
    n = lengths[full]
    blocks = -(-n // 255)
    first_block = np.r_[0, np.cumsum(blocks)[:-1]]
    first_hash = np.r_[0, np.cumsum(n)[:-1]]
    within = np.arange(blocks.sum()) - np.repeat(first_block, blocks)
    cuts = np.repeat(first_hash, blocks) + within * 255
    for shift in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(shift)) & _LANES, cuts)
        counts = np.add.reduceat(sums.view(np.uint8).reshape(-1, 8).astype(np.int64), first_block)
        for byte in range(8):
            out[full] |= (counts[:, byte] * 2 > n).astype(np.uint64) << np.uint64(8 * byte + shift)
    return out


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and the 64-bit ``fingerprint`` of each text; 0 for a text without words."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints, hashes, lengths, size = [], [], [], 0
            for text in batch.column("text"):
                found = shingle_hashes(text.as_buffer().to_pybytes(), shingle) if text.is_valid else []
                hashes.append(np.array(found, np.uint64))
                lengths.append(len(found))
                size += len(found)
                if size > 1 << 20:
                    prints.append(majority_bits(np.concatenate(hashes), np.array(lengths)))
                    hashes, lengths, size = [], [], 0
            if lengths:
                prints.append(majority_bits(np.concatenate(hashes), np.array(lengths)))
            if prints:
                column = pa.array(np.concatenate(prints).view(np.int64))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), column], ["doc_id", "fingerprint"])

    texts = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as binary) text")
    return texts.mapInArrow(read, "doc_id long, fingerprint long")


def close_pairs(prints: np.ndarray, ends: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions in the same group whose fingerprints differ in at most ``radius`` bits.

    Groups are consecutive; ``ends`` has the end of each row's group.
    """
    blocks = -(-len(prints) // 64)
    padded = np.zeros(blocks * 64, np.uint64)
    padded[: len(prints)] = prints
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    planes = np.packbits(bits.reshape(blocks, 64, 64).transpose(2, 0, 1), axis=2, bitorder="little")
    planes = np.ascontiguousarray(planes).view(np.uint64)[..., 0]
    digits = radius.bit_length()
    spare = (1 << digits) - 1 - radius  # counters start here, so that they overflow beyond the radius
    row = np.flatnonzero(np.arange(len(prints)) + 1 < ends)
    block = row // 64
    while len(row):
        low = np.maximum(row + 1 - block * 64, 0).astype(np.uint64)
        high = np.minimum(ends[row] - block * 64, 64)
        open_lanes = (_ALL << np.minimum(low, 63)) & (_ALL >> (64 - high).astype(np.uint64))
        open_lanes[low > 63] = 0
        r, b = row, block
        own = prints[r]
        counters = [np.full(len(r), _ALL if spare >> d & 1 else 0, np.uint64) for d in range(digits)]
        for bit in range(64):
            carry = planes[bit][b] ^ (np.uint64(0) - (own >> np.uint64(bit) & np.uint64(1)))
            for d, counter in enumerate(counters):
                counters[d], carry = counter ^ carry, counter & carry
            open_lanes &= ~carry
            if bit % 8 == 7:
                live = open_lanes != 0
                if not live.all():
                    r, b, own, open_lanes = r[live], b[live], own[live], open_lanes[live]
                    counters = [c[live] for c in counters]
                if not len(r):
                    break
        if len(r):
            at, lane = np.nonzero(np.unpackbits(open_lanes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
            yield r[at], b[at] * 64 + lane
        block = block + 1
        more = block * 64 < ends[row]
        row, block = row[more], block[more]


def _linked(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Compare whole groups (rows with equal ``part`` and ``bits``); emit links that keep them joined."""
    held = None
    for batch in batches:
        rows = [batch.column(x).to_numpy(zero_copy_only=False) for x in ("part", "bits", "fingerprint", "node")]
        held = rows if held is None else [np.concatenate(x) for x in zip(held, rows)]
        if len(held[0]) < 1 << 15:
            continue
        edge = np.flatnonzero((held[0][1:] != held[0][:-1]) | (held[1][1:] != held[1][:-1]))
        if len(edge):
            done, held = [x[: edge[-1] + 1] for x in held], [x[edge[-1] + 1 :] for x in held]
            yield from _links(done, radius)
    if held is not None and len(held[0]):
        yield from _links(held, radius)


def _links(rows: list[np.ndarray], radius: int) -> Iterator[pa.RecordBatch]:
    part, bits, prints, node = rows
    n = len(node)
    edge = np.r_[np.flatnonzero((part[1:] != part[:-1]) | (bits[1:] != bits[:-1])) + 1, n]
    ends = np.repeat(edge, np.diff(np.r_[0, edge]))
    root = np.arange(n)
    for a, b in close_pairs(prints.view(np.uint64), ends, radius):
        root = local_roots(n, np.r_[a, np.arange(n)], np.r_[b, root])
    joined = np.flatnonzero(root != np.arange(n))
    if len(joined):
        yield pa.RecordBatch.from_arrays([pa.array(node[joined]), pa.array(node[root[joined]])], ["a", "b"])


def near_prints(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links between distinct fingerprints (``fingerprint``, ``node``) within ``radius`` bits.

    ``a`` and ``b`` are nodes. Pairs that other links already connect may be left out.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"the radius must lie between 0 and {MAX_RADIUS}")
    rows = prints.selectExpr("0L part", "fingerprint", "node")
    ready = None
    for level, parts in enumerate(_PARTS):
        masks = F.array(*(F.lit(_signed(x)) for x in parts))
        rows = rows.select(F.explode(masks).alias("mask"), "part", "fingerprint", "node").selectExpr(
            "part | mask part", "fingerprint & (part | mask) bits", "fingerprint", "node"
        )
        if level == len(_PARTS) - 1:
            large = None
        else:
            large = rows.groupBy("part", "bits").count().where(F.col("count") > _LARGE).drop("count").checkpoint()
            if large.isEmpty():
                large = None
        small = rows if large is None else rows.join(large, ["part", "bits"], "left_anti")
        ready = small if ready is None else ready.unionByName(small)
        if large is None:
            break
        rows = rows.join(large, ["part", "bits"], "left_semi").drop("bits")
    sorted_rows = ready.repartition("part", "bits").sortWithinPartitions("part", "bits")
    return sorted_rows.mapInArrow(lambda batches: _linked(batches, radius), "a long, b long")


def near_copies(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """Group texts whose fingerprints are linked, directly or through others.

    Returns a row per input row: ``doc_id``, ``fingerprint`` and ``component_id``, the smallest
    ``doc_id`` of the group. Equal texts share a fingerprint, so a text with very many copies is compared
    once. Null texts and texts without words have fingerprint 0. A row without an id joins the group of
    its fingerprint, but isn't compared if no row with that fingerprint has an id.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle).checkpoint()
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")).where("node is not null").checkpoint()
    groups = components(near_prints(nodes, radius))
    found = nodes.join(groups, "node", "left").selectExpr("fingerprint", "coalesce(component, node) component_id")
    return prints.join(found, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def without_near_copies(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """The rows of ``docs``, less all but the smallest ``doc_id`` of each group of near copies.

    Rows without an id stay, and so do all rows that repeat an id that stays.
    """
    gone = near_copies(docs, shingle, radius).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def simhash_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, with its fingerprint in hexadecimal."""
    return near_copies(load(spark, data_dir, "documents")).selectExpr(
        "doc_id", "lpad(lower(hex(fingerprint)), 16, '0') fingerprint", "component_id"
    )
