"""Nearest vectors against brute force in double precision."""

import numpy as np
from pyspark.sql import functions as F

from parcelgrid.llm import nearest

ROWS = "vec_id long, embedding array<double>, label int, part int, score int"


def by_hand(vectors, queries, k):
    ids = np.array(sorted(vectors))
    matrix = np.array([vectors[i] for i in ids])
    out = {}
    for q in queries:
        scores = matrix @ vectors[q]
        order = [j for j in np.lexsort((ids, -scores.round(9))) if ids[j] != q][:k]
        out[q] = [(int(ids[j]), float(scores[j])) for j in order]
    return out


def compared(frame, vectors, k=20):
    """Share of the true neighbours found. Ranks, scores and the number of rows must be right."""
    true = by_hand(vectors, [i for i in vectors if i % 20 == 0], k)
    found = {}
    for r in nearest.nearest_vectors(frame, F.col("vec_id") % 20 == 0, k).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id]) and abs(r.score - vectors[r.query_id] @ vectors[r.vec_id]) < 1e-9
    assert {q: len(v) for q, v in found.items()} == {q: len(v) for q, v in true.items() if v}
    for own in found.values():
        assert [(-round(s, 9), i) for i, s in own] == sorted((-round(s, 9), i) for i, s in own)
    return np.mean([len({i for i, _ in found[q]} & {i for i, _ in true[q]}) / len(true[q]) for q in found])


def test_vectors_of_any_length_in_several_shards(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD", 24 * 1500)
    draw = np.random.default_rng(3)
    matrix = draw.normal(size=(3000, 24)) * draw.uniform(0.5, 2, (3000, 1))
    matrix[1000:1040] = draw.normal(size=24) * 3 + draw.normal(size=(40, 24)) * 0.01  # a small, tight group
    frame = spark.createDataFrame([(i, v.tolist(), 1, 2, 3) for i, v in enumerate(matrix)], ROWS)
    assert compared(frame, dict(enumerate(matrix))) >= 0.95


def test_many_equal_vectors_and_odd_rows(spark):
    draw = np.random.default_rng(4)
    matrix = draw.normal(size=(400, 8))
    matrix[::3] = matrix[0]
    rows = [(i, v.tolist(), 1, 2, 3) for i, v in enumerate(matrix)]
    odd = [(400, None), (420, []), (440, [0.0] * 8), (460, [float("nan")] * 8), (480, [None] * 8), (500, [float("inf")] * 8), (None, [1.0] * 8)]
    frame = spark.createDataFrame(rows + rows[:60] + [(*o, 1, 2, 3) for o in odd], ROWS)
    assert compared(frame, dict(enumerate(matrix))) == 1


def test_few_rows_and_none(spark):
    few = {0: np.array([1.0, 2.0]), 1: np.array([3.0, 0.0]), 20: np.array([-1.0, 1.0])}
    assert compared(spark.createDataFrame([(i, v.tolist(), 1, 2, 3) for i, v in few.items()], ROWS), few) == 1
    assert nearest.nearest_vectors(spark.createDataFrame([(0, [1.0], 1, 2, 3)], ROWS), F.lit(True)).count() == 0
    assert nearest.nearest_vectors(spark.createDataFrame([], ROWS), F.lit(True)).count() == 0
