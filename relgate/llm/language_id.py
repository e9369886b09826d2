"""Tell the language of texts with multinomial naive Bayes over hashed character n-grams.

The counts of all labelled texts are summed per language and n-gram bucket on the cluster. The
log-probability matrix has a fixed number of buckets and a checked number of languages, so it can be
broadcast at any corpus size. Tasks score texts in numpy, reading only the matrix rows of the n-grams
that a text has.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relgate.sources.tables import load

BUCKETS = 1 << 16
MAX_LANGUAGES = 512
UNKNOWN = "und"
_SLICE = 1 << 20
_LETTER = re.compile(r"[^\W\d_]")
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Buckets of all runs of one to three characters, a slice of the text at a time."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    for first in range(0, len(points), _SLICE):
        part = points[first : first + _SLICE + 2] + np.uint32(1)
        sums = part * _FACTORS[0]
        found = [sums[:_SLICE]]
        for n in (1, 2):
            if len(part) <= n:
                break
            sums = (sums[:-1] ^ (sums[:-1] >> np.uint32(15))) * _FACTORS[n] + part[n:]
            found.append(sums[:_SLICE])
        hashes = np.concatenate(found)
        yield (hashes * _FACTORS[1]) >> np.uint32(32 - BUCKETS.bit_length() + 1)


@dataclass
class LanguageModel:
    """Languages, their log priors, and log probabilities by bucket (rows) and language."""

    languages: list[str]
    priors: np.ndarray
    weights: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` for a text without letters."""
        if not text or not self.languages or not _LETTER.search(text):
            return UNKNOWN, 0.0
        total = self.priors.copy()
        for buckets in ngram_buckets(text):
            total += self.weights[buckets].sum(axis=0, dtype=np.float64)
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(total - total[best]).sum())


def fit(docs: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Learn from all rows of ``docs`` with a text and a ``lang``.

    Raises ``ValueError`` beyond ``MAX_LANGUAGES`` languages, which would make the matrix too large to
    broadcast. With no labelled text, the model answers ``und`` to everything.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        texts: dict[str, int] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                if lang not in totals:
                    totals[lang] = np.zeros(BUCKETS, np.int64)
                texts[lang] = texts.get(lang, 0) + 1
                for buckets in ngram_buckets(text.as_py()):
                    if len(buckets) < 1 << 14:
                        np.add.at(totals[lang], buckets, 1)
                    else:
                        totals[lang] += np.bincount(buckets, minlength=BUCKETS)
        for lang, counts in totals.items():
            used = np.flatnonzero(counts)
            columns = [pa.array([lang] * (len(used) + 1)), pa.array(np.r_[-1, used]), pa.array(np.r_[texts[lang], counts[used]])]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "bucket", "n"])

    known = docs.where("lang is not null and text is not null").selectExpr("cast(lang as string) lang", "cast(text as string) text")
    counts = known.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    # Bucket -1 counts texts. One row per language tells how large the matrix will be.
    languages = sorted(r.lang for r in counts.where("bucket = -1").select("lang").limit(MAX_LANGUAGES + 1).collect())
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    rows = counts.toPandas()
    table = np.zeros((BUCKETS + 1, len(languages)))
    table[rows["bucket"] + 1, np.searchsorted(languages, rows["lang"])] = rows["n"]
    smooth = table[1:] + smoothing
    return LanguageModel(
        languages, np.log(table[0] / table[0].sum()), np.log(smooth / smooth.sum(axis=0)).astype(np.float32)
    )


def predictions(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every row, from its text alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = [shared.value.predict(text.as_py()) for text in batch.column("text")]
                columns = [pa.array(x) for x in zip(*found)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "lang_pred", "score"])

    texts = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    return texts.mapInArrow(read, "doc_id long, lang_pred string, score double")


def held_out(parts: int, part: int):
    """Whether a row is kept from learning: a fixed share of ids, by checksum."""
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts
    return F.coalesce(remainder == part, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = load(spark, data_dir, "documents")
    model = fit(docs.where(~held_out(4, 2)))
    return predictions(docs, model).select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")
