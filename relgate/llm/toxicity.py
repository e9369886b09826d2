"""Score texts for toxicity with two class-conditional Kneser-Ney models.

One model describes toxic texts, the other ordinary ones. Their expressions are words and, a level below,
the beginnings of words. As in Kneser-Ney smoothing, an expression counts by the number of different
contexts it occurs in, here texts, so that a word repeated a thousand times in one text weighs no more than
once in the models. Each count is discounted, and the mass set free goes to a distribution that both classes share.

A word that doesn't tell the classes apart by itself, as it is rare or new, backs off to its longest beginning
that does. So the many endings of one stem share their counts. If no beginning does either, the word is left to
the shared distribution, where both models give it the same probability.

A text's score compares the two log-likelihoods of all its words, repeated ones included, divided by
their number. So it depends on how dense toxic words are, not on how long the text is.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relgate.llm.language_id import held_out
from relgate.llm.passages import Hasher, byte_tokens, word_bounds
from relgate.session import ensure_checkpoint_dir
from relgate.sources.tables import load

DISCOUNT = 0.75
MAX_EXPRESSIONS = 1 << 20
CALIBRATION_ROWS = 50_000
BEGINNINGS = (4, 6, 8)  # lengths in bytes
MIN_RATIO = 2.0  # natural logarithm; many weak hints, each certain in a large corpus, would drown the strong ones
_SLICE = 1 << 22  # texts are read in slices of about this many bytes, so that memory stays bounded
_WORDS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def expressions(text: str | None) -> Iterator[np.ndarray]:
    """Hashes of all words of a text, repeated ones included, ignoring case and ASCII punctuation.

    Yields arrays with a column for each word. The first rows hold its beginnings, from short to long, the last one
    the whole word, which also stands for beginnings that it is too short for.
    """
    text = (text or "").lower().encode("utf-8", "replace").translate(_WORDS)
    start, end = word_bounds(text)
    first = 0
    while first < len(start):
        last = max(int(np.searchsorted(end, start[first] + _SLICE)), first + 1)
        at = int(start[first])
        hasher = Hasher(byte_tokens(text[at : int(end[last - 1])]))
        begin, stop = start[first:last] - at, end[first:last] - at
        rows = np.tile(hasher.stretch(begin, stop), (len(BEGINNINGS) + 1, 1))
        for row, size in zip(rows, BEGINNINGS):
            long = stop - begin >= size
            row[long] = hasher.stretch(begin[long], begin[long] + size) ^ np.uint64(size)
        yield rows.view(np.int64)
        first = last


@dataclass
class ToxicityModel:
    """Log-likelihood ratios of the expressions that tell the classes apart, and the score's scale."""

    keys: np.ndarray
    ratios: np.ndarray
    slope: float = 0.0
    offset: float = -20.0

    def ratio(self, text: str | None) -> float:
        """Log-likelihood ratio of toxic to ordinary, per word of the text."""
        total, words = 0.0, 0
        for rows in expressions(text) if len(self.keys) else ():
            ratios = np.zeros(rows.shape[1])
            for row in rows:  # what is longer overrules what is shorter
                at = np.minimum(np.searchsorted(self.keys, row), len(self.keys) - 1)
                ratios = np.where(self.keys[at] == row, self.ratios[at], ratios)
            total, words = total + float(ratios.sum()), words + len(ratios)
        return total / words if words else 0.0

    def score(self, text: str | None) -> float:
        x = self.slope * self.ratio(text) + self.offset
        return 1 / (1 + math.exp(-x)) if x > -500 else 0.0


def _class_counts(labelled: DataFrame) -> DataFrame:
    """In how many toxic and ordinary texts each expression occurs (``key``, ``toxic``, ``plain``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[list[np.ndarray]] = [[], []]
            for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
                slices = [np.unique(rows) for rows in expressions(text.as_py())]
                if slices:
                    found[toxic].append(np.unique(np.concatenate(slices)))
            for toxic, parts in enumerate(found):
                if parts:
                    keys, n = np.unique(np.concatenate(parts), return_counts=True)
                    own, none = pa.array(n), pa.array(np.zeros(len(n), np.int64))
                    columns = [pa.array(keys), own if toxic else none, none if toxic else own]
                    yield pa.RecordBatch.from_arrays(columns, ["key", "toxic", "plain"])

    counts = labelled.mapInArrow(count, "key long, toxic long, plain long")
    return counts.groupBy("key").agg(F.sum("toxic").alias("toxic"), F.sum("plain").alias("plain"))


def fit(labelled: DataFrame, docs: DataFrame | None = None) -> ToxicityModel:
    """Learn from all rows (``doc_id``, ``text``, ``toxic`` 0 or 1) whose text isn't null.

    If ``labelled`` is itself a join, give the ``docs`` that it took its texts from. The few texts for the
    scale are then read there, and the join isn't made again for them.

    Raises ``ValueError`` if more than ``MAX_EXPRESSIONS`` expressions tell the classes apart, which would
    make the model too large to broadcast. The scale of the scores is fitted on at most
    ``CALIBRATION_ROWS`` rows. If either class is missing, every text scores near 0.
    """
    labelled = labelled.where("text is not null and toxic in (0, 1)").selectExpr("doc_id", "cast(text as string) text", "cast(toxic as int) toxic")
    ensure_checkpoint_dir(labelled.sparkSession)
    counts = _class_counts(labelled).checkpoint()
    low = f"least({{0}}, {DISCOUNT})"
    total = counts.selectExpr(
        "count(*) n", "sum(toxic) toxic", "sum(plain) plain",
        f"sum({low.format('toxic')}) toxic_rest", f"sum({low.format('plain')}) plain_rest",
    ).first()
    empty = ToxicityModel(np.empty(0, np.int64), np.empty(0))
    if not total.toxic or not total.plain:
        return empty
    whole = total.toxic + total.plain

    def probability(name: str) -> str:
        own = getattr(total, name)
        rest = float(getattr(total, f"{name}_rest")) / own
        return f"(greatest({name} - {DISCOUNT}, 0) / {own}D + {rest!r}D * (toxic + plain) / {whole}D)"

    # Twice the log-likelihood gained by separate rates. By chance alone, the largest of n such values
    # is about 2 log n.
    def surprise(name: str) -> str:
        return f"if({name} > 0, {name} * ln({name} * {whole}D / ((toxic + plain) * {getattr(total, name)}D)), 0)"

    telling = counts.selectExpr(
        "key", f"ln({probability('toxic')} / {probability('plain')}) ratio", f"2 * ({surprise('toxic')} + {surprise('plain')}) gain"
    ).where((F.col("gain") >= 2 * math.log(total.n)) & (F.abs("ratio") >= MIN_RATIO))
    rows = telling.select("key", "ratio").limit(MAX_EXPRESSIONS + 1).toPandas().sort_values("key")
    if len(rows) > MAX_EXPRESSIONS:
        raise ValueError(f"more than {MAX_EXPRESSIONS} expressions tell the classes apart")
    model = ToxicityModel(rows["key"].to_numpy(np.int64), rows["ratio"].to_numpy(float))
    ids = labelled.select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(CALIBRATION_ROWS)
    texts = labelled if docs is None else docs.where("text is not null")
    sample = texts.join(F.broadcast(ids.select("doc_id").distinct()), "doc_id", "left_semi")
    ratios = _scored(sample, model, ToxicityModel.ratio).join(ids.distinct(), "doc_id").select("score", "toxic").toPandas()
    model.slope, model.offset = logistic(ratios["score"].to_numpy(float), ratios["toxic"].to_numpy(float))
    return model


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> tuple[float, float]:
    """Slope and offset of a logistic regression on one value, by Newton's method."""
    scale = x.std() or 1.0
    design, beta = np.c_[x / scale, np.ones(len(x))], np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (y - p) - ridge * beta
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + ridge * np.eye(2), slope)
        beta += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0] / scale), float(beta[1])


def _scored(docs: DataFrame, model: ToxicityModel, measure) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array([measure(shared.value, text.as_py()) for text in batch.column("text")], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), scores], ["doc_id", "score"])

    texts = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
    return texts.mapInArrow(read, "doc_id long, score double")


def scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row. Null and empty texts get the score of no evidence."""
    return _scored(docs, model, ToxicityModel.score)


def without_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score below ``limit``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array([shared.value.score(t.as_py()) < limit for t in batch.column("text")], pa.bool_()))

    return docs.mapInArrow(read, docs.schema)


def fit_documents(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the labelled documents that aren't held out.

    Labels grow with the documents, so they are merged at every size and never broadcast.
    """
    known = labels.where("toxic is not null").select("doc_id", "toxic").where(~held_out(5, 0))
    texts = docs.select("doc_id", "text")
    return fit(texts.join(known.hint("merge"), "doc_id"), texts)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labelled ones."""
    docs = load(spark, data_dir, "documents")
    model = fit_documents(docs, load(spark, data_dir, "labels"))
    return scores(docs, model).select(
        "doc_id", held_out(5, 0).alias("held_out"), "score", F.expr("int(score >= 0.5)").alias("predicted")
    )
