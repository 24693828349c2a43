"""Exact whitening, hard negatives and sharding against plain recomputation."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from epipanel.llm import hard_negatives
from epipanel.llm.hard_negatives import best_allowed, inner_products, mine_hard_negatives, strassen
from epipanel.llm.sharding import shard_rows
from epipanel.llm.whitening import block_moments, whiten

ODD_VECTORS = [None, [], [1.0, None, 0.0], [float("nan"), 0.0, 1.0], [float("inf"), 0.0, 1.0]]


def test_bit_counts_give_exact_products():
    values = np.random.default_rng(1).integers(-(10**6), 10**6, (203, 5))
    sums, products = block_moments(values)
    exact = values.astype(object)
    assert (sums == exact.sum(axis=0)).all()
    assert (products == exact.T @ exact).all()


@pytest.fixture(scope="module")
def vectors():
    random = np.random.default_rng(5)
    return random.normal(size=(700, 3)) @ np.array([[0.9, 0.2, 0.0], [0.0, 0.4, 0.1], [0.0, 0.0, 0.1]])


def test_whitened_vectors_have_unit_covariance(spark, vectors):
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(1000 + i, v, "x") for i, v in enumerate(ODD_VECTORS)] + [(2000, [0.5, 0.5], "x"), (2001, [0.5, 0.5], "x")]
    given = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string").repartition(5)
    got = {r.vec_id: r for r in whiten(given, components=2).collect()}
    assert set(got) == {*range(700), 2000, 2001}
    # Vectors without variance have no component to be scaled.
    assert got[2000].whitened == [] and got[2000].deviation == 0 and got[2000].n == 2
    x = np.floor(1024 * vectors).astype(int) + 100_000
    away = 700 * x - x.sum(axis=0)
    assert [int(got[i].deviation) for i in range(700)] == (away**2).sum(axis=1).tolist()
    whitened = np.array([got[i].whitened for i in range(700)])
    assert np.abs(np.cov(whitened.T, bias=True) - np.eye(2)).max() < 1e-9
    values = np.linalg.eigvalsh(np.cov(x.T.astype(float), bias=True))[::-1]
    assert np.allclose(got[0].explained, values[:2] / values.sum(), rtol=1e-9)


def test_large_numbers_do_not_overflow(spark):
    given = spark.createDataFrame([(1, [2.0**39, 0.0]), (2, [-(2.0**39), 1.0])], "vec_id long, embedding array<double>")
    got = whiten(given).collect()
    assert [int(r.deviation) for r in got] == [(2**40 * 1024) ** 2 + 1024**2] * 2


def test_no_vectors_give_no_rows(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert whiten(empty).collect() == []
    assert mine_hard_negatives(empty, F.lit(True)).collect() == []


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 17, 50), (64, 64, 64), (5, 100, 37)])
def test_strassen_equals_plain_products(shape):
    random = np.random.default_rng(2)
    a, b = random.integers(-(2**28), 2**28, shape[:2]), random.integers(-(2**28), 2**28, shape[1:])
    assert (strassen(a, b) == a @ b).all()


def test_best_allowed_breaks_ties_by_column():
    scores = np.array([[3, 9, 9, 9, 1], [5, 5, 5, 5, 5]])
    allowed = np.array([[True, False, True, True, True], [False] * 5])
    row, column = best_allowed(scores, allowed, 2)
    assert row.tolist() == [0, 0] and column.tolist() == [2, 3]


@pytest.mark.parametrize("largest", [2**8, 2**30])
def test_inner_products_are_exact(largest):
    random = np.random.default_rng(5)
    x, y = random.integers(-largest, largest, (70, 65)), random.integers(-largest, largest, (90, 65))
    assert (inner_products(x, y) == x @ y.T).all()


def test_small_tiles_are_compared_by_many_tasks(spark):
    rows = spark.range(400).selectExpr("2 AS size", "id AS vec_id", "id % 3 AS label", "array(id, 1L) AS x")
    anchors, candidates = (hard_negatives._tiles(rows, 20, name) for name in ("anchors", "candidates"))

    def task(asked, ids, labels, other_ids, other_labels, scores):
        return [[TaskContext.get().partitionId()]]

    found = hard_negatives._compare(anchors, candidates, task, "task long").collect()
    assert len(found) == 400 and len(set(found)) > 2


def expected_negatives(rows, anchors):
    known = {i: (label, np.floor(256 * np.array(v)).astype(int)) for i, label, v in rows}
    for anchor in anchors:
        label, vector = known[anchor]
        scores = {i: int(other @ vector) for i, (_, other) in known.items() if i != anchor}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for positive in [i for i in order if known[i][0] == label][:5]:
            bar = scores[positive]
            fits = [i for i in order if known[i][0] != label and 80 * bar <= 100 * scores[i] <= 100 * bar]
            yield from ((anchor, positive, rank, i, bar, scores[i]) for rank, i in enumerate(fits[:5], 1))


def test_hard_negatives_equal_a_full_search(spark):
    random = np.random.default_rng(3)
    # Few distinct vectors, so that many scores are equal.
    rows = [(i, int(random.integers(4)), random.integers(-1, 2, 6).astype(float).tolist()) for i in range(900)]
    odd = [(5000 + i, 1, v) for i, v in enumerate(ODD_VECTORS)] + [(6000, None, [1.0] * 6), (None, 1, [1.0] * 6), rows[17]]
    given = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>").withColumn("size", F.lit("own")).repartition(7)
    got = mine_hard_negatives(given, F.col("vec_id") % 50 == 0).collect()
    assert sorted(map(tuple, got)) == sorted(expected_negatives(rows, range(0, 900, 50)))


def shard_table(spark, rows):
    given = spark.createDataFrame(rows, "key long, id long, size long, slot string").repartition(6)
    placed = shard_rows(given, F.col("key"), F.col("id"), F.col("size"), shards=7)
    assert placed.columns == ["key", "id", "size", "shard", "slot"]
    return placed.orderBy("shard", "slot").collect()


def test_shards_are_even_ordered_and_gapless(spark):
    random = np.random.default_rng(4)
    # A third of the rows share one key, and keys lie unevenly.
    keys = np.where(random.random(3000) < 0.33, 7, (random.random(3000) ** 8 * 2**62).astype(np.int64) - 2**40)
    rows = [(int(k), i, int(s), "x") for i, (k, s) in enumerate(zip(keys, random.integers(1, 500, 3000)))]
    got = shard_table(spark, rows)
    assert [(r.key, r.id, r["size"]) for r in got] == sorted(r[:3] for r in rows)
    sizes = np.bincount([r.shard for r in got], [r["size"] for r in got])
    assert len(sizes) == 7 and np.abs(sizes - sizes.mean()).max() <= 0.02 * sizes.mean() + 500
    counts = np.bincount([r.shard for r in got])
    assert [r.slot for r in got] == [slot for n in counts for slot in range(n)]


def test_shards_of_odd_tables(spark):
    assert shard_table(spark, []) == []
    least, most = -(2**63), 2**63 - 1
    rows = [(None, None, None, None), (most, most, 5, "x"), (least, 1, 5, "x"), *[(3, 3, 9, "x")] * 20]
    got = shard_table(spark, rows)
    assert [r.key for r in got] == [None, least, *[3] * 20, most]
    # Rows with equal keys can't be told apart and stay together.
    assert len({r.shard for r in got if r.key == 3}) == 1
