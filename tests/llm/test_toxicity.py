"""Passages against their definition, the model on held-out texts, and odd rows."""

import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from veritab.llm.toxicity import best_passages, chance_law, document_toxicity, learn_toxicity, log_odds, with_toxicity


def by_definition(scores, start, end):
    """The best passage, then those of what lies before and after it."""
    sums = [(sum(scores[a:b]), a, b) for a in range(start, end) for b in range(a + 1, end + 1)]
    best = max(sums, default=(0,), key=lambda s: (s[0], s[1] - s[2]))
    if best[0] <= 0:
        return []
    _, a, b = best
    return [*by_definition(scores, start, a), (a, b, best[0]), *by_definition(scores, b, end)]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(-900, 900).filter(bool), max_size=14), st.randoms())
def test_passages_by_definition(numbers, dice):
    scores = [n + dice.randint(1, 999) / 1000 for n in numbers]  # fractions keep sums apart
    found = best_passages(np.array(scores))
    expected = by_definition(scores, 0, len(scores))
    assert [f[:2] for f in found] == [e[:2] for e in expected]
    assert np.allclose([f[2] for f in found], [e[2] for e in expected])


def test_odds_follow_the_beginnings_until_words_are_known():
    beginning, word = [90.0, 0.0, 0.0], [0.0, 0.0, 500.0]
    odds = log_odds(np.column_stack([beginning, word]), np.column_stack([[10.0, 0.0, 0.0], [0.0, 0.0, 0.0]]), (100.0, 900.0))
    assert odds[0] > 3 and abs(odds[1]) < 1e-9 and odds[2] > odds[0]


def test_chance_law_is_found_again():
    dice = np.random.default_rng(1)
    words = dice.integers(20, 5000, 20_000)
    highest = (np.log(0.05 * words) - np.log(-np.log(dice.random(len(words))))) / 1.7
    assert np.allclose(chance_law(words, highest), (1.7, 0.05), rtol=0.05)


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    scores = document_toxicity(spark, folder)
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    rows = scores.where("held_out").join(labels.where("quality = 1"), "doc_id").collect()
    toxic, other = [r for r in rows if r.toxic == 1], [r for r in rows if r.toxic == 0]
    assert sum(r.predicted for r in toxic) >= 0.95 * len(toxic)
    assert sum(r.predicted for r in other) <= 0.02 * len(other)


def test_odd_rows(spark, sf001):
    documents, labels = (spark.read.parquet(os.path.join(sf001, f"{name}.parquet")) for name in ("documents", "labels"))
    model = learn_toxicity(documents, labels)
    # Insults are what the model looks for; these sentences are made up for the test.
    rows = [(1, None), (1, ""), (None, "and the " * 200_000 + "you stupid pathetic idiot, worthless clown"), (2, "\x00퟿ é"), (2, "\x00퟿ é")]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("toxicity", F.lit("old")).withColumn("toxic", F.lit(1))
    got = with_toxicity(df, model).collect()
    assert [r.doc_id for r in got] == [r[0] for r in rows] and all(0 <= r.toxicity <= 1 and r.toxic == 1 for r in got)
    assert got[0].toxicity == got[1].toxicity < 0.3 and got[0].passages == []
    assert any(p.last >= 400_001 for p in got[2].passages)
    assert with_toxicity(df.limit(0), model).count() == 0
    assert learn_toxicity(documents, labels.where("toxic = 0")) is None
    assert with_toxicity(df, None).where("toxicity = 0 and size(passages) = 0").count() == len(rows)
