"""Remove passages copied from earlier text, found by sorting hashes of sampled runs of passages.

The corpus itself is the reference. Its index holds one row per sampled run of passages (see
``passages``) and is split over range partitions. Runs copied as a whole are found side by side there;
where a copied stretch begins or ends, each passage across the boundary is looked up by itself, so no
copy is missed. Repeated passages that touch or overlap are then merged into the stretches to cut.

This isn't a relative Lempel-Ziv parse: documents aren't factored greedily against blocks of reference
text. That would read every document against every block, and the work would grow with the square of the
corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relgate.llm.passages import compared, covered, neighbours, sampled_runs, with_stretches, word_bounds, word_tokens
from relgate.session import ensure_checkpoint_dir
from relgate.sources.tables import load

RESULT = "doc_id long, n_words long, n_removed long, kept string, factors array<struct<start: long, words: long>>"


def with_factors(docs: DataFrame, width: int, gram: int, name: str) -> DataFrame:
    """Add each document's runs of ``width``-word passages that also start earlier.

    Earlier means a smaller ``doc_id``, or an earlier word of the same document.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    found = neighbours(sampled_runs(docs, word_tokens, width, gram), later_only=True).checkpoint()
    return with_stretches(docs, found, compared(docs, found, word_tokens, width, later_only=True), name)


def without_copies(docs: DataFrame, width: int = 20, gram: int = 8) -> DataFrame:
    """Cut every word that a copied passage covers.

    Returns a row per input row: ``doc_id``, ``n_words``, ``n_removed``, ``kept`` (the words left,
    joined by single blanks) and ``factors`` (the stretches cut). A null text has no words. Rows
    without an id take no part in the comparison and keep all their words. Rows that share an id count
    as versions of one document: they aren't copies of each other, and lose the same positions.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, stretches = (batch.column(x) for x in ("doc_id", "text", "stretches"))
            rows = []
            for text, found in zip(texts, stretches):
                words = text.as_buffer().to_pybytes().split() if text.is_valid else []
                factors = []
                total = len(words)
                if found.is_valid:
                    gone = covered(total, found.values, width)
                    edge = np.flatnonzero(np.diff(np.r_[False, gone, False].astype(np.int8)))
                    factors = [{"start": int(a), "words": int(b - a)} for a, b in zip(edge[::2], edge[1::2])]
                    words = list(compress(words, ~gone))
                rows.append((total, total - len(words), b" ".join(words).decode(), factors))
            columns = [pa.array(x) for x in zip(*rows)][:3]
            spans = pa.array([x[3] for x in rows], pa.list_(pa.struct([("start", pa.int64()), ("words", pa.int64())])))
            yield pa.RecordBatch.from_arrays(
                [ids, *columns, spans], ["doc_id", "n_words", "n_removed", "kept", "factors"]
            )

    texts = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as binary) text")
    return with_factors(texts, width, gram, "stretches").mapInArrow(cut, RESULT)


_FACTORS = "copied factors"


def cut_copies(docs: DataFrame, width: int = 20, gram: int = 8) -> DataFrame:
    """The rows of ``docs`` with copied passages cut out of ``text``.

    White space between the words that stay is kept, and texts without copies don't change. Rows that had
    words and lose them all are dropped. A column ``n_chars`` is brought up to date.
    """

    names = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, keep = [], []
            for text, found in zip(batch.column("text"), batch.column(_FACTORS)):
                left = text.as_py()
                if found.is_valid and left is not None:
                    raw = left.encode()
                    start, _ = word_bounds(raw)
                    gone = covered(len(start), found.values, width)
                    # A word goes with the white space behind it.
                    edge = np.flatnonzero(np.diff(np.r_[True, gone, True].astype(np.int8)))
                    ends = np.r_[start, len(raw)]
                    left = b"".join(raw[ends[a] : ends[b]] for a, b in zip(edge[::2], edge[1::2])).decode()
                    keep.append(bool(len(edge)))
                else:
                    keep.append(True)
                texts.append(left)
            columns = [pa.array(texts, pa.string()) if f == "text" else batch.column(f) for f in names]
            yield pa.RecordBatch.from_arrays(columns, names).filter(pa.array(keep, pa.bool_()))

    left = with_factors(docs, width, gram, _FACTORS).mapInArrow(cut, docs.schema)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in names else left


def phrase_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier text, with a digest of what is left."""
    return without_copies(load(spark, data_dir, "documents")).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(cast(kept as binary), 256) kept_sha256"
    )
