"""Text quality learned from trusted good texts and unlabelled text.

A network reads measures of a whole text's characters, words and repetition. It
minimises the non-negative risk of positive-unlabelled learning: what trusted texts
say about the good class, and what unlabelled texts say about the other class after
the good texts among them, known from the class prior, are taken off.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veritab.llm.common import picked, table, with_text_columns
from veritab.llm.shingle_join import word_hashes

# Texts of each kind (trusted, unlabelled) that the model is learned from, at most.
SAMPLE = 10_000
# A text is taken as good from this score on.
ACCEPT = 0.3

_BYTES = np.arange(256)
_KINDS = {
    "upper": (_BYTES >= 65) & (_BYTES <= 90),
    "digit": (_BYTES >= 48) & (_BYTES <= 57),
    "space": np.isin(_BYTES, [9, 10, 11, 12, 13, 32]),
    "line": _BYTES == 10,
    "stop": np.isin(_BYTES, [ord(c) for c in ".,;:?'\"-()"]),
    "mark": _BYTES == ord("!"),
    "symbol": np.isin(_BYTES, [ord(c) for c in "#$%&*+/<=>@[\\]^_`{|}~"]),
}


def text_measures(texts: pa.Array) -> np.ndarray:
    """One row of measures per text; a null text counts as empty."""
    texts = pc.fill_null(texts, "")
    words, offsets = word_hashes(texts)
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.r_[0, np.cumsum(sizes)]
    data = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)

    def per_text(flags: np.ndarray, edges: np.ndarray) -> np.ndarray:
        total = np.r_[0, np.cumsum(flags, dtype=np.int64)]
        return total[edges[1:]] - total[edges[:-1]]

    counts = np.diff(offsets)
    shares = [per_text(kind[data], ends) / np.maximum(sizes, 1) for kind in _KINDS.values()]
    doc = np.repeat(np.arange(len(texts), dtype=np.uint64), counts)
    seen = np.sort((doc << np.uint64(40)) | (words >> np.uint64(24)))
    new = np.r_[True, seen[1:] != seen[:-1]][: len(seen)]
    again = np.r_[False, (words[1:] == words[:-1]) & (doc[1:] == doc[:-1])][: len(words)]
    length = np.log1p(counts)
    distinct = np.log1p(per_text(new, offsets))
    return np.column_stack(
        [
            *(np.log(share + 1e-3) for share in shares),
            length,
            np.minimum(length, np.log(30)),
            length - distinct,
            np.log(per_text(again, offsets) / np.maximum(counts, 1) + 1e-2),
            np.log1p(sizes / np.maximum(counts, 1)),
        ]
    )


@dataclass(frozen=True)
class QualityModel:
    """Centre and scale of the measures, and the weights of a network with one hidden layer."""

    centre: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, ...]

    def score(self, measures: np.ndarray) -> np.ndarray:
        return _sigmoid(_forward(self.weights, np.clip((measures - self.centre) / self.scale, -8, 8))[1])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _forward(weights: tuple[np.ndarray, ...], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(x @ weights[0] + weights[1])
    return hidden, hidden @ weights[2] + x @ weights[3] + weights[4]


def learn(trusted: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1000, hidden: int = 16) -> QualityModel:
    """Minimise the non-negative positive-unlabelled risk with logistic loss.

    The risk of the bad class is measured on unlabelled texts less the share of good
    ones. Where that difference turns negative, the model has learned the sample by
    heart, and the step undoes some of it.
    """
    both = np.vstack([trusted, unlabelled])
    centre, scale = both.mean(0), both.std(0) + 1e-3
    x = np.clip((both - centre) / scale, -8, 8)
    n = len(trusted)
    random = np.random.default_rng(5)
    width = x.shape[1]
    weights = [random.normal(size=(width, hidden)) / np.sqrt(width), np.zeros(hidden), np.zeros(hidden), np.zeros(width), np.zeros(1)]
    weights[4] += np.log(prior / (1 - prior))
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        inner, out = _forward(tuple(weights), x)
        good = _sigmoid(out)
        bad_risk = np.logaddexp(0, out[n:]).mean() - prior * np.logaddexp(0, out[:n]).mean()
        from_good, from_bad = np.zeros(len(x)), np.zeros(len(x))
        from_good[:n] = prior * (good[:n] - 1) / n
        from_bad[:n] = -prior * good[:n] / n
        from_bad[n:] = good[n:] / (len(x) - n)
        slope = from_good + from_bad if bad_risk >= 0 else -from_bad
        back = np.outer(slope, weights[2]) * (1 - inner**2)
        slopes = [x.T @ back, back.sum(0), inner.T @ slope, x.T @ slope, slope.sum(keepdims=True)]
        for i, (weight, change) in enumerate(zip(weights, slopes, strict=True)):
            change = change + (1e-3 * weight if i in (0, 2, 3) else 0)
            first[i] = 0.9 * first[i] + 0.1 * change
            second[i] = 0.999 * second[i] + 0.001 * change**2
            weight -= 0.01 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return QualityModel(centre, scale, tuple(weights))


def held_out(doc_id: str = "doc_id") -> Column:
    """The fifth of all documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def learn_quality(documents: DataFrame, labels: DataFrame, most: int = SAMPLE) -> QualityModel | None:
    """Learn from texts with the label ``quality`` 1 and from unlabelled texts, at most ``most`` of each.

    Held-out documents are left out of both. The class prior is the share of good
    texts among the labelled ones, kept off 0 and 1. Returns None without a good text.
    """
    known = labels.where(~held_out() & F.col("quality").isNotNull())
    prior = known.agg(F.avg(F.when(F.col("quality") == 1, 1.0).otherwise(0.0))).first()[0]
    if not prior:
        return None
    good = picked(known.where("quality = 1"), "doc_id", most).withColumn("trusted", F.lit(True))
    some = picked(documents.where(~held_out()), "doc_id", most).withColumn("trusted", F.lit(False))
    # At most 2 x most ids: small enough for every task.
    texts = documents.select("doc_id", "text").join(F.broadcast(good.union(some)), "doc_id")
    rows = with_text_columns(texts, "measures array<double>", lambda text: [pa.array(text_measures(text).tolist())])
    found = rows.orderBy("doc_id", "trusted").select("trusted", "measures").toArrow()
    measures = np.array(found["measures"].to_pylist())
    trusted = found["trusted"].to_numpy() if len(measures) else np.zeros(0, bool)
    if not trusted.any() or trusted.all():
        return None
    return learn(measures[trusted], measures[~trusted], min(max(prior, 0.05), 0.95))


def with_quality(df: DataFrame, model: QualityModel | None) -> DataFrame:
    """Append ``score`` (0 to 1, higher is better) from the whole ``text`` alone; 1 for all where nothing was learned.

    Null texts score as empty ones.
    """
    if model is None:
        return df.withColumn("score", F.lit(1.0))
    return with_text_columns(df, "score double", lambda text: [pa.array(model.score(text_measures(text)))])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and decision for each of the ``documents``, learned from ``labels`` outside the held-out fifth."""
    documents = table(spark, folder, "documents")
    scored = with_quality(documents.select("doc_id", "text"), learn_quality(documents, table(spark, folder, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))
