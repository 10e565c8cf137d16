"""Words taken per source against targets worked out step by step."""

import random
import re

import pytest
from pyspark.sql import functions as F

from veritab.llm.source_mix import mix_sources, tilted_rates

SCHEMA = "doc_id long, source string, text string, size string, target int"


def targets(words, weights=(5, 2, 1), share=1.5, most=2.0):
    names = sorted(words, key=lambda s: (s is None, s or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    total, fixed = share * sum(words.values()), {}
    while True:
        rest = total - sum(fixed.values())
        open_ = [n for n in names if n not in fixed]
        level = {n: rest * weight[n] / sum(weight[m] for m in open_) for n in open_}
        over = {n: most * words[n] for n in open_ if level[n] > most * words[n]}
        if not over:
            return fixed | level
        fixed |= over


def test_sources_meet_their_targets(spark):
    pick = random.Random(2)
    names = ["a", "b", "B", "é", "z", None]
    rows = []
    for i in range(2500):
        source = "a" if i % 3 == 0 else pick.choice(names)
        text = " ".join(["w"] * min(20_000, int(pick.lognormvariate(4, 1.3)))) + pick.choice(["", "\t", "\n x"])
        rows.append((i, source, text, "x", 1))
    rows += [(3000, "a", None, None, None), (3001, "empty", "", None, None), (3002, None, " \t ", None, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r for r in mix_sources(df).collect()}
    size = {i: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, _, text, _, _ in rows}
    words = {}
    for i, source, *_ in rows:
        words[source] = words.get(source, 0) + size[i]
    want = targets(words)
    assert len(got) == len(rows)
    for source in words:
        mine = [got[i] for i, s, *_ in rows if s == source]
        assert {r.source_size for r in mine} == {words[source]}
        assert mine[0].target == pytest.approx(want[source])
        assert sum(r.taken for r in mine) == pytest.approx(want[source], abs=3)
    assert all(got[i].size == size[i] and 0 <= got[i].taken <= 2 * size[i] for i in size)
    again = {r.doc_id: r.taken for r in mix_sources(df.repartition(5)).collect()}
    assert again == {i: r.taken for i, r in got.items()}


def test_two_margins(spark):
    cells = spark.createDataFrame([("a", "x", 100.0), ("a", "y", 300.0), ("b", "x", 200.0), ("b", "y", 50.0)], "s string, l string, words double")
    wanted = {
        "s": spark.createDataFrame([("a", 300.0), ("b", 350.0)], "key string, target double"),
        "l": spark.createDataFrame([("x", 400.0), ("y", 250.0)], "key string, target double"),
    }
    rates = tilted_rates(cells, wanted, 2.0)
    for margin, target in wanted.items():
        sums = {r[0]: r[1] for r in rates.groupBy(margin).agg(F.sum(F.col("words") * F.col("rate"))).collect()}
        assert sums == pytest.approx({r.key: r.target for r in target.collect()}, rel=1e-3)


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
