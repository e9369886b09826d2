"""Remove byte passages that occur more than once, with a growing family of suffix arrays.

The index is a short list of levels. Each level is a suffix array of everything that one or more
batches brought: sampled suffixes (see ``passages``), sorted by their leading bytes and stored as a
table. A new array consists of one sorted file per task; merging makes one order of all files. A new
batch gets its own array, which is merged in sorted order against all levels to find the
long matches, and then joins the list. Levels of the same rank merge into one of the next rank, so
there are never more than log2(batches) of them and each suffix is rewritten as often at most.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relgate.llm.passages import byte_tokens, compared, covered, neighbours, sampled_runs, with_stretches
from relgate.session import ensure_checkpoint_dir, run_dir
from relgate.sources.tables import load

RESULT = "doc_id long, n_bytes long, n_removed long, kept binary, spans array<struct<start: long, bytes: long>>"


class SuffixLevels:
    """Suffix arrays of all batches so far, stored in the session's shared work folder."""

    def __init__(self, spark: SparkSession, width: int = 400, gram: int = 256):
        self.spark, self.width, self.gram = spark, width, gram
        self.folder = run_dir(spark, "suffix-levels")
        self.levels: list[tuple[int, DataFrame]] = []
        self._written = 0

    def add(self, docs: DataFrame) -> DataFrame:
        """Index a batch; return its matches within itself and with all earlier batches.

        The result has the runs that repeat in full, and those to ``compare`` passage by passage.
        """
        self._merge()
        new = self._write(sampled_runs(docs, byte_tokens, self.width, self.gram))
        seen = [level.join(new, "key", "left_semi") for _, level in self.levels]
        self.levels.append((0, new))
        ensure_checkpoint_dir(self.spark)
        return neighbours(reduce(DataFrame.unionByName, seen, new), later_only=False).checkpoint()

    def _merge(self) -> None:
        while len(self.levels) > 1 and self.levels[-1][0] == self.levels[-2][0]:
            (rank, last), (_, before) = self.levels.pop(), self.levels.pop()
            self.levels.append((rank + 1, self._write(before.unionByName(last).repartitionByRange("key", "context", "doc_id", "start"))))

    def _write(self, runs: DataFrame) -> DataFrame:
        path = f"{self.folder}/{self._written}"
        self._written += 1
        runs.sortWithinPartitions("key", "context").write.parquet(path)
        return self.spark.read.schema(runs.schema).parquet(path)


def without_repeats(docs: DataFrame, width: int = 400, gram: int = 256, batches: int = 4) -> DataFrame:
    """Cut every byte covered by a ``width``-byte string that also starts anywhere else.

    Documents are indexed in ``batches`` parts; the result doesn't depend on their number. Returns a
    row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``kept`` (the bytes left) and ``spans``
    (the stretches cut). A null text is empty. Rows without an id take no part in the comparison and
    keep all their bytes. Rows that share an id count as versions of one document: they aren't copies
    of each other, and lose the same positions.
    """
    levels = SuffixLevels(docs.sparkSession, width, gram)
    part = F.pmod(F.xxhash64("doc_id"), F.lit(batches))
    found = reduce(DataFrame.unionByName, [levels.add(docs.where(part == i)) for i in range(batches)])
    single = compared(docs, found, byte_tokens, width, later_only=False)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column("text"), batch.column("stretches")):
                kept = text.as_buffer().to_pybytes() if text.is_valid else b""
                total, spans = len(kept), []
                if found.is_valid:
                    gone = covered(total, found.values, width)
                    edge = np.flatnonzero(np.diff(np.r_[False, gone, False].astype(np.int8)))
                    spans = [{"start": int(a), "bytes": int(b - a)} for a, b in zip(edge[::2], edge[1::2])]
                    kept = np.frombuffer(kept, np.uint8)[~gone].tobytes()
                rows.append((total, total - len(kept), kept, spans))
            kinds = pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.struct([("start", pa.int64()), ("bytes", pa.int64())]))
            columns = [pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *columns], ["doc_id", "n_bytes", "n_removed", "kept", "spans"]
            )

    texts = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as binary) text")
    return with_stretches(texts, found, single).mapInArrow(cut, RESULT)


def suffix_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document is text that also stands elsewhere, with a digest of what is left."""
    return without_repeats(load(spark, data_dir, "documents")).selectExpr(
        "doc_id", "n_bytes", "n_removed", "cast(size(spans) as long) n_spans", "sha2(kept, 256) kept_sha256"
    )
