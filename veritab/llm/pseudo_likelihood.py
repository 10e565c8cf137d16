"""Score texts by a masked language model: how well each character follows from both sides.

A small network sees the characters around a masked one and predicts it. The sum of the
log probabilities over a text is its pseudo-log-likelihood. Since many positions look
alike, all windows of the corpus are counted first. The network is trained on the counts
in several places at once, and the places are averaged after each round.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veritab.llm.common import over_groups, stored, table, text_slices, with_text_columns

# Characters seen on each side of the masked one. A window has 8 bits for each.
SIDE = 2
WIDTH = 2 * SIDE
# A code point below 128 is a token; the others share the tokens from 128 to 255.
TOKENS = 256
VECTOR, HIDDEN = 12, 48
# Rounds of training, least steps of a round and windows per step in each place, and different windows that a place holds about.
ROUNDS, STEPS, BATCH, PLACE_WINDOWS = 3, 250, 1024, 500_000
# Windows that a task counts before it passes them on.
COUNTED = 2_000_000

_SHAPES = ((TOKENS, VECTOR), (WIDTH * VECTOR, HIDDEN), (HIDDEN,), (HIDDEN, TOKENS), (TOKENS,))
Weights = list[np.ndarray]


def windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One number per character, with its neighbours in the high bytes and itself in the lowest, and each text's length."""
    texts = pc.fill_null(texts, "")
    sizes = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    gap = "\0" * SIDE  # beyond the ends of a text
    joined = gap + "".join(text + gap for text in texts.to_pylist())
    points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    tokens = np.where(points < 128, points, 128 + points % 128).astype(np.int64)
    keys = np.zeros(len(tokens) - WIDTH, np.int64)
    for shift in (*range(SIDE), *range(SIDE + 1, WIDTH + 1), SIDE):
        keys = (keys << 8) | tokens[shift : shift + len(keys)]
    ends = np.cumsum(sizes + SIDE)
    inside = np.ones(len(keys) + SIDE, bool)
    for gap_at in range(1, SIDE + 1):
        inside[ends - gap_at] = False
    return keys[inside[: len(keys)]], sizes


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in text_slices(batches):
        codes, new = pd.factorize(windows(batch["text"])[0])
        both, all_keys = pd.factorize(np.r_[keys, new])
        counts = np.bincount(both, np.r_[counts, np.bincount(codes, minlength=len(new))], len(all_keys)).astype(np.int64)
        keys = all_keys
        if len(keys) > COUNTED:
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["window", "n"])
            keys, counts = keys[:0], counts[:0]
    yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["window", "n"])


def first_weights() -> Weights:
    random = np.random.default_rng(9)
    return [random.normal(size=s) / math.sqrt(s[0] if i else 4) if len(s) > 1 else np.zeros(s) for i, s in enumerate(_SHAPES)]


def _split(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (keys[:, None] >> np.arange(8, 8 * WIDTH + 1, 8)) & 255, keys & 255


def _predict(weights: Weights, around: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Input vectors, hidden layer, and log probabilities of all tokens."""
    inputs = weights[0][around].reshape(len(around), -1)
    hidden = np.tanh(inputs @ weights[1] + weights[2])
    out = hidden @ weights[3] + weights[4]
    out -= out.max(1, keepdims=True)
    out -= np.log(np.exp(out).sum(1, keepdims=True))
    return inputs, hidden, out


def shares(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every window at least once, with the share of its count that each time stands for.

    A frequent window comes several times, so no share exceeds the mean count, and there
    are at most twice as many shares as windows.
    """
    times = np.ceil(counts / counts.mean()).astype(np.int64)
    return np.repeat(np.arange(len(counts)), times), np.repeat(counts / times, times)


def train(weights: Weights, keys: np.ndarray, counts: np.ndarray, seed: int, rate: float) -> Weights:
    """Adam steps in whole passes over all windows, weighted by their counts. Few windows are passed several times."""
    weights, random = [w.copy() for w in weights], np.random.default_rng(seed)
    which, share = shares(counts)
    share = share / share.mean()
    passes = math.ceil(STEPS * BATCH / len(which))
    order = random.permuted(np.tile(np.arange(len(which)), (passes, 1)), axis=1).ravel()
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step, own in enumerate(np.array_split(order, math.ceil(len(order) / BATCH)), 1):
        around, target = _split(keys[which[own]])
        inputs, hidden, out = _predict(weights, around)
        miss = np.exp(out)
        miss[np.arange(len(own)), target] -= 1
        miss *= share[own, None] / len(own)
        back = (miss @ weights[3].T) * (1 - hidden**2)
        by_token = np.zeros_like(weights[0])
        np.add.at(by_token, around.ravel(), (back @ weights[1].T).reshape(-1, VECTOR))
        slopes = [by_token, inputs.T @ back, back.sum(0), hidden.T @ miss, miss.sum(0)]
        for i, slope in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.99 * second[i] + 0.01 * slope**2
            weights[i] -= rate * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-8)
    return weights


def learn_language(df: DataFrame) -> Weights | None:
    """Train on the windows of every whole ``text``. None where there is no character.

    Every place trains on its own windows from the same weights; the next round starts
    from their average, weighted by the characters behind them.
    """
    counted = df.select("text").mapInArrow(_count, "window long, n long").groupBy("window").agg(F.sum("n").alias("n"))
    counted = stored(counted)
    places = max(1, counted.count() // PLACE_WINDOWS)
    placed = counted.withColumn("place", F.pmod(F.xxhash64("window"), places))
    weights = None
    for turn in range(ROUNDS):
        start = weights or first_weights()

        def run(rows: pa.Table, start: Weights = start, turn: int = turn) -> Iterator[pa.RecordBatch]:
            places_, windows_, n = (rows[c].to_numpy() for c in ("place", "window", "n"))
            for place in np.unique(places_):
                own = np.flatnonzero(places_ == place)
                own = own[np.argsort(windows_[own])]
                found = train(start, windows_[own], n[own], 1000 * turn + int(place), 0.01 / (1 + 2 * turn))
                flat = np.concatenate([w.ravel() for w in found])
                yield pa.RecordBatch.from_arrays([pa.array([int(n[own].sum())]), pa.array([flat.tolist()])], ["n", "weights"])

        found = over_groups(placed, "place", run, "n long, weights array<double>")
        average = F.sum(F.col("n") * F.col("weight")) / F.sum("n")
        values = found.select("n", F.posexplode("weights").alias("at", "weight")).groupBy("at").agg(average.alias("weight"))
        flat = values.orderBy("at").toArrow()["weight"].to_numpy()
        if not len(flat):
            return None
        cuts = np.cumsum([math.prod(s) for s in _SHAPES])[:-1]
        weights = [part.reshape(shape) for part, shape in zip(np.split(flat, cuts), _SHAPES, strict=True)]
    return weights


def window_scores(weights: Weights, keys: np.ndarray) -> np.ndarray:
    """Log probability of each window's masked character."""
    out = np.zeros(len(keys))
    for at in range(0, len(keys), 8192):
        around, target = _split(keys[at : at + 8192])
        out[at : at + 8192] = _predict(weights, around)[2][np.arange(len(target)), target]
    return out


def with_likelihood(df: DataFrame, weights: Weights | None) -> DataFrame:
    """Append ``n_tokens`` (characters of the whole ``text``), ``log_likelihood`` (their sum) and ``per_token`` (its mean).

    A null or empty text has 0 tokens, a sum of 0 and a null mean.
    """
    # Single precision halves the time of a prediction.
    small = [w.astype(np.float32) for w in weights or first_weights()]

    def run(texts: pa.Array) -> list[pa.Array]:
        keys, sizes = windows(texts)
        codes, new = pd.factorize(keys)
        total = np.r_[0, np.cumsum(window_scores(small, new)[codes])]
        ends = np.r_[0, np.cumsum(sizes)]
        sums = total[ends[1:]] - total[ends[:-1]]
        return [pa.array(sizes), pa.array(sums), pa.array(sums / np.maximum(sizes, 1), mask=sizes == 0)]

    return with_text_columns(df, "n_tokens long, log_likelihood double, per_token double", run)


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudo-log-likelihood of each of the ``documents`` under a model of them all."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return with_likelihood(documents, learn_language(documents)).drop("text")
