"""Vector search and near-duplicate vectors against brute force, on rows made up for the tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from veritab.llm.vector_dedup import near_duplicate_vectors
from veritab.llm.vector_search import nearest_vectors
from veritab.llm.vectors import sampled

SCHEMA = "vec_id long, embedding array<float>, score string"


def cosines(rows):
    good = {
        i: np.array(v, float)
        for i, v, _ in rows
        if i is not None and v is not None and None not in v and np.isfinite(np.array(v, float)).all() and any(v)
    }
    ids = sorted(good)
    unit = np.array([good[i] / np.linalg.norm(good[i]) for i in ids])
    return ids, unit @ unit.T


@pytest.fixture(scope="module")
def rows():
    random = np.random.default_rng(3)
    base = random.normal(size=(1500, 16)).astype("float32")
    near = base[:60] + random.normal(size=(60, 16)).astype("float32") * 0.05
    vectors = [*base, *near, *(base[7],) * 9]
    out = [(i, [float(x) for x in v], "x") for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [math.nan] * 16, [math.inf] + [1.0] * 15, [None] + [1.0] * 15]
    return out + [(10_000 + i, v, None) for i, v in enumerate(odd)]


def test_links_equal_brute_force(spark, rows):
    got = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    ids, score = cosines(rows)
    linked = score >= 0.95
    np.fill_diagonal(linked, False)
    root = {i: i for i in ids}
    for _ in range(20):
        for a, b in zip(*np.nonzero(linked), strict=True):
            root[ids[a]] = min(root[ids[a]], root[ids[b]])
    assert len(got) == len(rows)
    expected = {i: (int(n), root[i], root[i] == i) for i, n in zip(ids, linked.sum(1), strict=True)}
    wrong = [i for i in ids if (got[i].n_links, got[i].component_id, got[i].kept) != expected[i]]
    assert len(wrong) <= 2  # a pair just at the threshold may be missed
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in range(10_000, 10_006))


def test_nearest_rows(spark, rows):
    got = nearest_vectors(spark.createDataFrame(rows, SCHEMA), "vec_id % 50 = 0 or vec_id = 7").collect()
    ids, score = cosines(rows)
    place = {i: n for n, i in enumerate(ids)}
    answers = {}
    for r in sorted(got, key=lambda r: (r.query_id, r["rank"])):
        answers.setdefault(r.query_id, []).append(r.vec_id)
        assert r.score == pytest.approx(score[place[r.query_id], place[r.vec_id]], abs=1e-12)
        assert r["rank"] == len(answers[r.query_id])
    hits = 0
    for q, found in answers.items():
        best = sorted((i for i in ids if i != q), key=lambda i: (-round(score[place[q], place[i]], 12), i))[:5]
        hits += len(set(best) & set(found))
        assert len(found) == 5
    assert set(answers) == {i for i in ids if i % 50 == 0 or i == 7}
    assert hits >= 0.9 * 5 * len(answers)
    # Of nine copies, the five with the smallest ids, and not the row itself.
    assert answers[7] == [1560, 1561, 1562, 1563, 1564]


def test_neighbour_of_two_lists_comes_once(spark, rows, monkeypatch):
    from veritab.llm import vector_search

    exact = vector_search._best

    def rounded_by_part(most):
        search = exact(most)

        def run(part):
            for batch in search(part):
                score = batch["score"].to_numpy() * (1 - part["part"][0].as_py() % 8 * 2.0**-52)
                yield type(batch).from_arrays([batch["query"], batch["found"], type(batch["score"]).from_pandas(score)], batch.schema.names)

        return run

    monkeypatch.setattr(vector_search, "_best", rounded_by_part)
    got = nearest_vectors(spark.createDataFrame(rows, SCHEMA), "vec_id % 50 = 0").collect()
    assert len({(r.query_id, r.vec_id) for r in got}) == len(got) == 5 * len({r.query_id for r in got})


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicate_vectors(empty).count() == 0
    assert nearest_vectors(empty, "vec_id % 50 = 0").count() == 0


def test_few_candidates(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0], ""), (1, [1.0, 1.0], ""), (2, [2.0, 2.0], "")], SCHEMA)
    got = nearest_vectors(df, "vec_id = 0").orderBy("rank").collect()
    assert [r.vec_id for r in got] == [1, 2]
    assert near_duplicate_vectors(df).where("n_links = 1").count() == 2


def test_large_group_is_compared_in_blocks(spark, monkeypatch):
    from veritab.llm import vector_dedup

    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", 40)
    random = np.random.default_rng(5)
    vectors = 1 + random.normal(size=(300, 8)) * 0.01
    df = spark.createDataFrame([(i, [float(x) for x in v], "") for i, v in enumerate(vectors)], SCHEMA)
    got = near_duplicate_vectors(df).collect()
    assert {(r.n_links, r.component_id) for r in got} == {(299, 0)}


def test_sample_is_the_same_however_rows_are_spread(spark):
    rows = spark.range(50_000)
    lowest = [r.id for r in rows.orderBy(F.xxhash64("id")).limit(500).collect()]
    for parts in (1, 60):
        assert [r.id for r in sampled(rows.repartition(parts), "id", 500).collect()] == lowest
    assert sampled(rows.limit(700), "id", 500).count() == 500 and sampled(rows.limit(0), "id", 500).count() == 0
