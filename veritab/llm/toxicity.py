"""Toxic passages and text scores from word odds.

Each word gets the log-odds of occurring in toxic rather than in other texts. Its
counts are weighed against those of its beginnings as a Dirichlet prior, so an
inflected form that was never seen is judged by its stem. A linear scan then finds
every passage whose score no shorter or longer one beats. The scores of chance
passages follow an extreme-value law, and what a text's passages score beyond it is
calibrated to a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veritab.llm.common import picked, stored, table, text_slices, with_text_columns

# Texts of each kind (toxic, other) that the model is learned from, at most.
SAMPLE = 10_000
# A text is taken as toxic from this score on.
TOXIC = 0.3
# Beginnings of these many bytes are priors of the whole word. All share one table of this size.
BEGINNINGS = (4, 6)
SLOTS = 1 << 20
# Occurrences that the prior of a word counts for.
PRIOR = 2.0
# Taken off each word's log-odds, so that chance passages stay short.
DRIFT = 1.5


def word_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slots of the different words and their beginnings, the word at each place, and the offsets of the texts.

    Words are runs of letters and digits in lower case; a null text has none.
    """
    plain = pc.utf8_lower(pc.fill_null(texts, ""))
    words = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.replace_substring_regex(plain, r"[^\pL\pM\pN]+", " ")))
    offsets, flat = words.offsets.to_numpy(), words.values
    used = flat.slice(offsets[0], offsets[-1] - offsets[0])
    coded = used.dictionary_encode()
    known = coded.dictionary
    sizes = pc.binary_length(known).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.r_[0, np.cumsum(sizes)][: len(sizes)]
    data = np.frombuffer(b"".join(known.cast(pa.binary()).to_pylist()) + b"\0", np.uint8)
    hashed, slots = np.full(len(known), 7, np.uint64), []
    longer = np.arange(len(known))
    for place in range(int(sizes.max(initial=0))):
        longer = longer[sizes[longer] > place]
        hashed[longer] = (hashed[longer] ^ data[starts[longer] + place]) * np.uint64(0x100000001B3)
        if place + 1 in BEGINNINGS:
            slots.append(_slot(hashed, place + 1))
    slots += [_slot(hashed, b) for b in BEGINNINGS[len(slots) :]]
    return np.column_stack([*slots, _slot(hashed, 0)]), coded.indices.to_numpy(), offsets - offsets[0]


def _slot(hashed: np.ndarray, kind: int) -> np.ndarray:
    mixed = (hashed + np.uint64(kind)) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(44)).astype(np.int64)


def log_odds(toxic: np.ndarray, other: np.ndarray, totals: tuple[float, float]) -> np.ndarray:
    """Log-odds of words, given the counts of their beginnings and of themselves, one column each from the shortest on."""
    share = np.full(len(toxic), totals[0] / max(sum(totals), 1))
    root = share
    for seen, unseen in zip(toxic.T, other.T, strict=True):
        share = (seen + PRIOR * share) / (seen + unseen + PRIOR)
    share = np.clip(share, 1e-6, 1 - 1e-6)
    return np.log(share / (1 - share)) - np.log(root / (1 - root))


def best_passages(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring passages in order: start, end (exclusive) and score, found in one scan.

    Words of one sign that follow each other count as one step. A new rise joins the
    earlier ones back to the last that began lower and ended lower, until none is left.
    """
    if not len(scores):
        return []
    steps = np.r_[0, 1 + np.flatnonzero((scores[1:] > 0) != (scores[:-1] > 0))]
    sums = np.add.reduceat(scores, steps)
    edges = [*steps.tolist(), len(scores)]
    total, found = 0.0, []  # start, end, sum before, sum after, place of the last earlier one that began lower
    for i, gain in enumerate(sums.tolist()):
        if gain > 0:
            start, end, low, high = edges[i], edges[i + 1], total, total + gain
            before = len(found) - 1
            while before >= 0:
                if found[before][2] >= low:
                    before = found[before][4]
                elif found[before][3] >= high:
                    break
                else:
                    start, low = found[before][0], found[before][2]
                    del found[before:]
                    before = len(found) - 1
            found.append((start, end, low, high, before))
        total += gain
    return [(start, end, high - low) for start, end, low, high, _ in found]


@dataclass(frozen=True)
class ToxicityModel:
    """Counts by slot, the law of chance passages, and the weights that make a probability of the excess."""

    toxic: np.ndarray
    other: np.ndarray
    totals: tuple[float, float]
    rate: float = 1.0
    volume: float = 1.0
    weights: tuple[float, ...] = (0.0, 0.0)

    def passages(self, texts: pa.Array, known: np.ndarray | None = None) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
        """Words and maximal passages of each text. With ``known`` (1 toxic, 0 other), a text is judged by the counts of all others."""
        slots, word, offsets = word_slots(texts)
        odds = log_odds(self.toxic[slots], self.other[slots], self.totals) - DRIFT
        for i, (start, end) in enumerate(zip(offsets, offsets[1:], strict=False)):
            own = word[start:end]
            scores = odds[own]
            if known is not None and len(own):
                different, place, times = np.unique(own, return_inverse=True, return_counts=True)
                own_slots = slots[different]
                used, at = np.unique(own_slots, return_inverse=True)
                less = np.bincount(at.ravel(), np.repeat(times, own_slots.shape[1]), len(used))[at.reshape(own_slots.shape)]
                counts = [self.toxic[own_slots] - less * known[i], self.other[own_slots] - less * (1 - known[i])]
                totals = (self.totals[0] - len(own) * known[i], self.totals[1] - len(own) * (1 - known[i]))
                scores = (log_odds(*counts, totals) - DRIFT)[place]
            yield end - start, best_passages(scores)

    def excess(self, words: int, passages: list[tuple[int, int, float]]) -> float:
        """How far the significant passages of a text score above what chance gives texts of its length."""
        chance = np.log(max(self.volume * words, 1.0))
        return float(sum(max(self.rate * score - chance, 0.0) for _, _, score in passages))

    def probability(self, excess: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + self.weights[1] * np.log1p(excess), -40, 40)))


def chance_law(words: np.ndarray, highest: np.ndarray) -> tuple[float, float]:
    """Rate and volume of the extreme-value law that best fits the highest passages of harmless texts.

    The highest of ``n`` words stays below ``x`` with the probability ``exp(-volume * n * exp(-rate * x))``.
    """
    if len(words) < 2 or highest.max() <= 0:
        return 1.0, 1.0
    low, high = 1e-2, 1e2
    for _ in range(100):  # the likelihood has one peak in the rate
        rate = np.sqrt(low * high)
        tail = words * np.exp(-rate * highest)
        slope = 1 / rate - highest.mean() + (tail * highest).sum() / tail.sum()
        low, high = (rate, high) if slope > 0 else (low, rate)
    return float(rate), float(len(words) / (words * np.exp(-rate * highest)).sum())


def calibrated(excess: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Logistic weights of the excess by Newton's method, held back a little so that clear cases stay finite."""
    x = np.column_stack([np.ones(len(excess)), np.log1p(excess)])
    weights, held = np.zeros(2), np.diag([1e-3, 1e-1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (weight * (chance - toxic)) + held @ weights
        weights = weights - np.linalg.solve((x * (weight * chance * (1 - chance))[:, None]).T @ x + held, slope)
    return float(weights[0]), float(weights[1])


def held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of all documents whose labels are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def _slot_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        slots, word, offsets = word_slots(batch["text"])
        toxic = np.repeat(batch["toxic"].to_numpy(), np.diff(offsets))
        counts = [np.bincount(slots[word[toxic == kind]].ravel(), minlength=SLOTS) for kind in (1, 0)]
        used = np.flatnonzero(counts[0] + counts[1])
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(c[used]) for c in counts)], ["slot", "toxic", "other"])


def learn_toxicity(documents: DataFrame, labels: DataFrame, most: int = SAMPLE) -> ToxicityModel | None:
    """Learn from texts labelled ``toxic`` 1 or 0, at most ``most`` of each, none of them held out. None if a kind is missing."""
    known = labels.where(~held_out() & F.col("toxic").isin(0, 1))
    kinds = [picked(known.where(F.col("toxic") == kind), "doc_id", most).withColumn("toxic", F.lit(kind).cast("long")) for kind in (1, 0)]
    # At most 2 x most ids: small enough for every task.
    texts = stored(documents.select("doc_id", "text").join(F.broadcast(kinds[0].union(kinds[1])), "doc_id"))
    counts = texts.select("text", "toxic").mapInArrow(_slot_counts, "slot long, toxic long, other long")
    found = counts.groupBy("slot").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).toArrow()
    toxic, other = np.zeros(SLOTS), np.zeros(SLOTS)
    for name, into in (("toxic", toxic), ("other", other)):
        into[found["slot"].to_numpy()] = found[name].to_numpy()
    totals = (toxic.sum() / (len(BEGINNINGS) + 1), other.sum() / (len(BEGINNINGS) + 1))
    if not all(totals):
        return None
    first = ToxicityModel(toxic, other, totals)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = [(n, [s for _, _, s in found]) for n, found in first.passages(batch["text"], batch["toxic"].to_numpy())]
            columns = [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), batch["toxic"], *columns], ["doc_id", "toxic", "words", "scores"])

    judged = texts.mapInArrow(judge, "doc_id long, toxic long, words long, scores array<double>").orderBy("doc_id", "toxic").toArrow()
    words, label = judged["words"].to_numpy(), judged["toxic"].to_numpy()
    scores = judged["scores"].to_pylist()
    highest = np.array([max(s, default=0.0) for s in scores])
    harmless = (label == 0) & (words > 0)
    rate, volume = chance_law(words[harmless], highest[harmless])
    model = ToxicityModel(toxic, other, totals, rate, volume)
    excess = np.array([model.excess(n, [(0, 0, s) for s in own]) for n, own in zip(words, scores, strict=True)])
    # Where a kind was sampled, its texts stand for all of its kind.
    sizes = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    weight = np.where(label == 1, sizes[1] / (label == 1).sum(), sizes[0] / (label == 0).sum())
    return ToxicityModel(toxic, other, totals, rate, volume, calibrated(excess, label, weight))


def with_toxicity(df: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Append ``toxicity`` (0 to 1) of the whole ``text``, and its significant ``passages`` as places of their first and last word.

    Only the text is read. A null text counts as empty. Without a model, all score 0.
    Columns of these names are replaced.
    """
    fields = "toxicity double, passages array<struct<first:int,last:int,score:double>>"
    if model is None:
        return df.withColumn("toxicity", F.lit(0.0)).withColumn("passages", F.array().cast(fields.split("passages ")[1]))

    def run(texts: pa.Array) -> list[pa.Array]:
        excess, passages = [], []
        for words, found in model.passages(texts):
            excess.append(model.excess(words, found))
            chance = np.log(max(model.volume * words, 1.0)) / model.rate
            passages.append([{"first": a, "last": b - 1, "score": s} for a, b, s in found if s > chance])
        kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("score", pa.float64())]))
        return [pa.array(model.probability(np.array(excess)), pa.float64()), pa.array(passages, kind)]

    return with_text_columns(df, fields, run)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and decision for each of the ``documents``, learned from ``labels`` outside the held-out quarter."""
    documents = table(spark, folder, "documents")
    scored = with_toxicity(documents.select("doc_id", "text"), learn_toxicity(documents, table(spark, folder, "labels")))
    return scored.select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"), "passages"
    )
