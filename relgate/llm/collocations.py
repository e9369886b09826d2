"""Mine frequent phrases per language by dynamic itemset counting, and rank them as collocations.

The texts are dealt into a few shards, which are scanned in turn, again and again. Single words are
counted from the first scan on. A longer phrase joins in as soon as both phrases that are one word
shorter have reached the threshold, and stays until it has seen every shard once. So phrases of
all lengths are counted side by side, and each count is complete and exact.

What has reached the threshold is told to the tasks through a table of fixed size: each phrase owns a
cell, which holds the scan in which the phrase got there. When phrases share a cell, some are counted
that needn't be; none is missed, and none is counted over more or less than one cycle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relgate.llm.passages import Hasher, byte_tokens, mixed
from relgate.session import run_dir
from relgate.sources.tables import load

UNKNOWN_LANGUAGE = "und"
COUNTS = "lang string, phrase string, cell int, since int, n long"

_NEVER = 255  # scan number of a cell whose phrases are all below the threshold
_CHUNK = 1 << 21  # bytes of text looked at together

# Upper case becomes lower case, marks that end a piece become line feeds, tabs become blanks.
_PLAIN = bytes.maketrans(b"\t.,;:!?\x0b\x0c\r" + bytes(range(65, 91)), b" " + b"\n" * 9 + bytes(range(97, 123)))


def chunks(texts: list[bytes]) -> Iterator[bytes]:
    """The texts in plain form, joined to chunks that end where a piece ends."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text) + 1
        if size < _CHUNK:
            continue
        plain = b"\n".join(held).translate(_PLAIN) + b"\n"
        first = 0
        while first < len(plain):
            last = plain.rfind(b"\n", first, first + _CHUNK)
            last = last if last >= 0 else plain.index(b"\n", first)
            yield plain[first : last + 1]
            first = last + 1
        held, size = [], 0
    if held:
        yield b"\n".join(held).translate(_PLAIN) + b"\n"


def words_of(plain: bytes, lang: str) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The words of a chunk, a hash of each that differs between languages, and the piece it stands in."""
    raw = np.frombuffer(plain, np.uint8)
    ends_piece = raw == 10
    solid = ~ends_piece & (raw != 32)
    edge = np.flatnonzero(np.diff(np.r_[False, solid, False].view(np.int8)))
    start, end = edge[::2], edge[1::2]
    offsets, letters = np.r_[0, np.cumsum(end - start)], raw[solid].tobytes()
    words = pa.StringArray.from_buffers(len(start), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters))
    hashes = Hasher(byte_tokens(letters)).stretch(offsets[:-1], offsets[1:])
    return words, mixed(hashes ^ np.uint64(crc32(lang.encode()))), np.cumsum(ends_piece, dtype=np.int32)[start]


def cell_of(codes: np.ndarray, cells: int) -> np.ndarray:
    return (codes % np.uint64(cells)).astype(np.int32)


def count_chunk(plain: bytes, lang: str, since: np.ndarray, scan: int, cycle: int, longest: int) -> Iterator[tuple]:
    """Phrases of a chunk that are being counted in this scan: ``phrase, cell, since, n`` as arrays."""
    words, hashes, piece = words_of(plain, lang)
    if not len(words):
        return
    if scan < cycle:
        yield pa.array([""]), np.zeros(1, np.int32), np.zeros(1, np.int32), np.array([len(words)])
    # For every length, each place's phrase and the scan after which counting it began.
    codes, begun = [hashes], [np.zeros(len(words), np.uint8)]
    for size in range(2, min(longest, len(words)) + 1):
        shorter, before = codes[-1], begun[-1]
        reached = np.maximum(before, since[cell_of(shorter, len(since))])
        within = piece[size - 1 :] == piece[: len(piece) - size + 1]
        begun.append(np.where(within, np.maximum(reached[:-1], reached[1:]), _NEVER).astype(np.uint8))
        codes.append(mixed(shorter[:-1] * np.uint64(3) + hashes[size - 1 :]))
    counted = [(b < _NEVER) & (b.astype(np.int64) <= scan) & (scan < b.astype(np.int64) + cycle) for b in begun]
    # Number the phrases at the places where they, or longer ones that begin there, are counted.
    needed = np.zeros(len(words), bool)
    wanted = []
    for mask in reversed(counted):
        needed[: len(mask)] |= mask
        wanted.append(needed[: len(mask)].copy())
    wanted.reverse()
    used = np.zeros(len(words), bool)
    for offset, mask in enumerate(wanted):
        used[offset:] |= mask
    coded = words.filter(pa.array(used)).dictionary_encode()
    names, word = coded.dictionary, np.zeros(len(words), np.int32)
    word[used] = coded.indices.to_numpy(zero_copy_only=False)
    ids = np.zeros(len(words), np.int64)
    for size, (mask, code, start) in enumerate(zip(counted, codes, begun), 1):
        at = np.flatnonzero(wanted[size - 1])
        if not len(at):
            return
        _, first, number = np.unique(ids[at] << 32 | word[at + size - 1], return_index=True, return_inverse=True)
        ids[at] = number
        n = np.bincount(number[mask[at]], minlength=len(first))
        first = at[first[n > 0]]
        if len(first):
            parts = [names.take(pa.array(word[first + i])) for i in range(size)]
            phrase = pc.binary_join_element_wise(*parts, " ") if size > 1 else parts[0]
            yield phrase, cell_of(code[first], len(since)), start[first].astype(np.int32), n[n > 0]


def scan_shard(shard: DataFrame, since: np.ndarray, scan: int, cycle: int, longest: int) -> DataFrame:
    """Count the active phrases of one shard; rows of one phrase may repeat."""
    table = shard.sparkSession.sparkContext.broadcast(since)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch.column("lang").dictionary_encode()
            for i, lang in enumerate(languages.dictionary.to_pylist()):
                texts = batch.column("text").filter(pc.equal(languages.indices, i))
                for plain in chunks(x.as_buffer().to_pybytes() for x in texts):
                    for phrase, *numbers in count_chunk(plain, lang, table.value, scan, cycle, longest):
                        columns = [pa.array([lang] * len(phrase), pa.string()), phrase, *map(pa.array, numbers)]
                        yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "cell", "since", "n"])

    return shard.select("lang", F.col("text").cast("binary").alias("text")).mapInArrow(read, COUNTS)


def frequent_phrases(
    docs: DataFrame, least: int = 100, longest: int = 5, shards: int = 4, cells: int = 1 << 22
) -> DataFrame:
    """Every phrase of up to ``longest`` words that occurs ``least`` times in texts of one language.

    Returns ``lang``, ``phrase`` (words joined by blanks) and ``n``, its number of occurrences within
    pieces, overlaps included. The empty phrase stands for all words. ``docs`` has ``text`` and ``lang``;
    a null language is ``und``, and null texts hold no words. Counts of each scan are written to the
    session's work folder, so a lost executor costs one scan at most. ``cells`` is the size of the table
    that the tasks share, in bytes; a larger one spares counting when very many phrases are frequent.
    """
    if not 1 <= shards <= 250 // longest:
        raise ValueError(f"the number of shards must lie between 1 and {250 // longest}")
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "phrases")
    texts = docs.where("text is not null").select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text")
    dealt = texts.withColumn("shard", F.pmod(F.xxhash64("text"), F.lit(shards)).cast("int"))
    dealt.write.partitionBy("shard").parquet(f"{folder}/texts")
    parts = spark.read.schema("lang string, text string, shard int").parquet(f"{folder}/texts")

    since = np.full(cells, _NEVER, np.uint8)
    counting, scan, last_change = None, 0, 0
    complete = []
    while scan < last_change + shards:
        new = scan_shard(parts.where(F.col("shard") == scan % shards), since, scan, shards, longest)
        both = new if counting is None else counting.unionByName(new)
        counts = both.groupBy("lang", "phrase").agg(
            F.max("cell").alias("cell"), F.max("since").alias("since"), F.sum("n").alias("n")
        )
        ending = F.col("since") + shards == scan + 1
        keep = ~ending | (F.col("n") >= least) | (F.col("phrase") == "")
        counts.where(keep).write.parquet(f"{folder}/{scan}")
        counts = spark.read.schema(COUNTS).parquet(f"{folder}/{scan}")
        complete.append(counts.where(ending))
        counting = counts.where(~ending)
        scan += 1
        if _mark(counts.where((F.col("n") >= least) & (F.col("phrase") != "")), since, scan):
            last_change = scan
    found = f"{folder}/found"
    reduce(DataFrame.unionByName, complete).select("lang", "phrase", "n").write.parquet(found)
    return spark.read.schema("lang string, phrase string, n long").parquet(found)


def _mark(reached: DataFrame, since: np.ndarray, scan: int) -> bool:
    """Note the cells of phrases that reached the threshold; say whether any is new."""
    bit = F.expr("shiftleft(1L, cell & 63)")
    rows = reached.groupBy(F.shiftright("cell", 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toPandas()
    bits = np.unpackbits(rows["bits"].to_numpy(np.int64).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    row, place = np.nonzero(bits)
    cells = rows["word"].to_numpy(np.int64)[row] * 64 + place
    fresh = cells[since[cells] == _NEVER]
    since[fresh] = scan
    return bool(len(fresh))


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, shards: int = 4) -> DataFrame:
    """The phrases of each language whose words attract each other most.

    A phrase that occurs ``a`` times is cut in two parts with ``l`` and ``r`` occurrences among ``n``
    words, and scores ``1000 * a * n / (l * r)``, rounded down, at its weakest cut. Phrases that only
    occur inside one longer phrase are left out. Columns: ``lang``, ``rank``, ``phrase``, ``a``, ``l``,
    ``r``, ``n``, ``score``. Ties go to the more frequent phrase, then to byte order.
    """
    found = frequent_phrases(docs, least, longest, shards)
    total = found.where("phrase = ''").select("lang", F.col("n").alias("words"))
    counts = found.where("phrase <> ''").withColumn("size", F.size(F.split("phrase", " ")))
    phrases = counts.where("size > 1").withColumnRenamed("n", "a")

    def sub_phrases(first: str, size: str) -> str:
        return f"array_join(slice(split(phrase, ' '), {first}, {size}), ' ')"

    inner = phrases.where("size > 2").selectExpr("lang", "phrase", "a", "size", "explode(sequence(2, size - 1)) part")
    inner = inner.selectExpr("lang", "phrase", "a", "part", "explode(sequence(1, size - part + 1)) first")
    around = inner.selectExpr("lang", sub_phrases("first", "part") + " phrase", "a").groupBy("lang", "phrase")
    cuts = phrases.selectExpr("*", "explode(sequence(1, size - 1)) k").selectExpr(
        "lang", "phrase", "a", "k", sub_phrases("1", "k") + " head", sub_phrases("k + 1", "size - k") + " tail"
    )
    heads = counts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    tails = counts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r"))
    # Products of three counts pass 64 bits, so they are exact decimals.
    score = F.expr(
        "(cast(1000 as decimal(4)) * a * cast(words as decimal(15)))"
        " div (cast(l as decimal(19)) * cast(r as decimal(18)))"
    )
    both = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"])
    scored = both.join(F.broadcast(total), "lang").withColumn("score", score)  # a row per language
    weakest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "words")).alias("cut"))
    kept = weakest.join(around.agg(F.max("a").alias("outer")), ["lang", "phrase"], "left").where(
        "outer is null or outer < cut.a"
    )
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("cut.a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.selectExpr("lang", "rank", "phrase", "cut.a", "cut.l", "cut.r", "cut.words n", "cut.score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language in the documents."""
    return collocations(load(spark, data_dir, "documents"))
