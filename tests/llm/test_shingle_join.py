"""Linked texts against brute-force Jaccard similarity, on texts made up for the tests."""

import random

from pyspark.sql import functions as F

from veritab.llm import shingle_join
from veritab.llm.common import with_possible
from veritab.llm.shingle_join import similar_texts

SCHEMA = "source string, doc_id long, text string, node string"


def runs(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets = {i: runs(text) for i, text in rows if i is not None}
    ids = [i for i in sets if sets[i]]
    links = {i: set() for i in sets}
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                links[a].add(b)
                links[b].add(a)
    root = {}
    for i in sorted(sets):
        if i not in root:
            todo = [i]
            while todo:
                if (j := todo.pop()) not in root:
                    root[j] = i
                    todo += links[j]
    return {i: (len(links[i]), root[i], root[i] == i) for i in sets}


def made_up_texts():
    pick = random.Random(4)
    words = [f"w{i}" for i in range(3000)]
    texts = [" ".join(pick.choices(words, k=pick.randint(3, 400))) for _ in range(120)]
    for text in texts[:40]:
        for changes in (0, 1, 2, 6):
            copy = text.split()
            for _ in range(changes):
                copy[pick.randrange(len(copy))] = pick.choice(words)
            texts.append("  ".join(copy))
    texts += [None, "", " \n\t", "one", "one", "one two", "b " * 50_000, "b " * 49_000]
    return list(enumerate(texts))


def found(spark, rows):
    df = spark.createDataFrame([("s", i, text, None) for i, text in rows], SCHEMA)
    return {r.doc_id: (r.n_links, r.class_id, r.kept) for r in similar_texts(df).collect()}


def test_links_equal_brute_force(spark):
    rows = made_up_texts()
    got, want = found(spark, rows), expected(rows)
    assert got.keys() == want.keys()
    assert len([i for i in want if got[i] != want[i]]) <= 2  # a pair just at the threshold may be missed


def test_large_group_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "TEXT_ROWS", 16)
    monkeypatch.setattr(shingle_join, "SIGNATURE_ROWS", 16)
    base = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join([*base[: i + 1], "x", *base[i + 1 :]])) for i in range(100)]
    assert found(spark, rows) == expected(rows)


def test_repeats_do_not_count(spark):
    line = " ".join(f"w{i}" for i in range(36)) + " "
    rows = [(1, line * 10), (2, line * 60)]
    assert found(spark, rows) == expected(rows) == {1: (1, 1, True), 2: (1, 1, False)}


def test_odd_rows(spark):
    rows = [("s", None, "a b c d e f", None), ("s", 1, "a b c d e f", None), ("s", 1, "a b c d e f", None), ("s", 1, "z", None)]
    got = similar_texts(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.n_links, r.class_id, r.kept) for r in got if r.doc_id) == [
        (1, 0, 1, True), (1, 1, 1, True), (1, 1, 1, True)
    ]
    assert [tuple(r) for r in got if r.doc_id is None] == [(None, 0, None, True)]
    assert similar_texts(spark.createDataFrame([], SCHEMA)).count() == 0


def test_possible_matches_lose_none(spark):
    keys = spark.range(0, 40_000, 7).withColumn("b", F.col("id") % 5)
    rows = with_possible(spark.range(40_000).withColumn("b", F.col("id") % 5), keys, "id", "b")
    assert rows.columns == ["id", "b", "possible"] and rows.count() == 40_000
    assert rows.where("not possible and id % 7 = 0").count() == 0
    assert rows.where("possible").count() < 6000
    assert with_possible(keys, keys.limit(0), "id", "b").where("possible").count() == 0
