"""The masked language model: exact sums, held-out text, odd rows."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from veritab.llm import pseudo_likelihood
from veritab.llm.pseudo_likelihood import first_weights, learn_language, window_scores, windows, with_likelihood


def test_every_character_has_its_window():
    keys, sizes = windows(pa.array(["abc", None, "", "é"]))
    a, b, c = (ord(x) for x in "abc")
    other = 128 + ord("é") % 128
    expected = [(0, 0, b, c, a), (0, a, c, 0, b), (a, b, 0, 0, c), (0, 0, 0, 0, other)]
    assert keys.tolist() == [int.from_bytes(bytes(w), "big") for w in expected]
    assert sizes.tolist() == [3, 0, 0, 1]


def test_sums_equal_single_windows(spark):
    texts = ["The masked letter.", "ab" * 3000, "", None, "日本 \x00\n"]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    got = {r.doc_id: r for r in with_likelihood(df, None).collect()}
    for i, text in enumerate(texts):
        scores = [window_scores(first_weights(), np.array([key]))[0] for key in windows(pa.array([text], pa.string()))[0][:6000]]
        assert got[i].n_tokens == len(text or "") == len(scores)
        assert got[i].log_likelihood == pytest.approx(sum(scores), rel=1e-4, abs=1e-6)
    assert got[2].per_token is None


def test_training_passes_over_all_windows(monkeypatch):
    counts = np.array([10_000_000, *[1] * 2999])
    which, share = pseudo_likelihood.shares(counts)
    assert np.bincount(which, share) == pytest.approx(counts)
    assert len(which) <= 2 * len(counts)
    seen, split = set(), pseudo_likelihood._split
    monkeypatch.setattr(pseudo_likelihood, "_split", lambda keys: seen.update(keys.tolist()) or split(keys))
    pseudo_likelihood.train(first_weights(), np.arange(3000), counts, 1, 0.01)
    assert seen == set(range(3000))


def test_held_out_texts_are_likelier_than_mixed_up_ones(spark, sf001):
    documents = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text")
    weights = learn_language(documents.where("doc_id % 5 <> 0"))
    pick = random.Random(3)
    held = [r.text for r in documents.where("doc_id % 5 = 0 and length(text) > 100").collect()]
    rows = [(i, text, "".join(pick.sample(text, len(text)))) for i, text in enumerate(held)]
    df = spark.createDataFrame(rows, "doc_id long, text string, mixed string")
    plain = with_likelihood(df, weights).select("doc_id", "per_token")
    mixed = with_likelihood(df.select("doc_id", F.col("mixed").alias("text")), weights).select("doc_id", F.col("per_token").alias("low"))
    both = plain.join(mixed, "doc_id").collect()
    assert sum(r.per_token > r.low for r in both) >= 0.98 * len(both)
    assert np.median([r.per_token for r in both]) > -2.2


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert learn_language(empty) is None
    assert with_likelihood(empty, None).count() == 0
