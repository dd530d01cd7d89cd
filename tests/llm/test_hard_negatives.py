"""Hard negatives against brute force in whole numbers of any size."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelgrid.llm import hard_negatives as hn

ROWS = "vec_id long, embedding array<double>, label int, anchor_id string, is_anchor int"


def by_hand(rows, is_anchor, positives=5, negatives=10):
    kept = {}
    for i, v, label, *_ in rows:
        if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v):
            kept[i] = ([math.floor(256 * x) for x in v], label)
    out = []
    for a, (va, la) in kept.items():
        if is_anchor(a):
            ranked = sorted((-sum(x * y for x, y in zip(va, v)), i, label) for i, (v, label) in kept.items() if i != a)
            for ps, p, _ in [r for r in ranked if r[2] == la][:positives]:
                near = [r for r in ranked if r[2] != la and 30 * -ps <= 100 * -r[0] <= 90 * -ps][:negatives]
                out += [(a, p, k, n, -ps, -ns) for k, (ns, n, _) in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("size, spread", [(16, 0.4), (300, 2000.0)])
def test_triples_equal_brute_force(spark, monkeypatch, size, spread):
    monkeypatch.setattr(hn, "BLOCK", size * 70)
    monkeypatch.setattr(hn, "SCORES", 500)
    draw = np.random.default_rng(4)
    rows = [(i, (draw.normal(size=size) * spread).tolist(), int(draw.integers(3)), "x", 7) for i in range(240)]
    for i in range(0, 60, 3):
        rows[i + 1] = (i + 1, rows[i][1], *rows[i + 1][2:])  # equal vectors, so equal scores
    rows += [(300, None, 1, None, None), (305, [None] * size, 1, None, None), (310, [math.inf] * size, 1, None, None), (315, [math.nan], 0, None, None),
             (320, [0.5] * size, None, None, None), (None, [0.5] * size, 1, None, None), (325, [], 1, None, None), (330, [1.0, -1.0], 2, None, None)]
    frame = spark.createDataFrame(rows + rows[:9], ROWS)
    found = sorted(tuple(r) for r in hn.hard_negatives(frame, F.col("vec_id") % 5 == 0).collect())
    padded = [(i, v and v + [0.0] * (size - len(v)) if v != [] else [0.0] * size, *r) if v is None or len(v) < 3 and v != [math.nan] else (i, v, *r)
              for i, v, *r in rows]
    assert found == by_hand(padded, lambda i: i % 5 == 0) and len(found) > 300


def test_empty_table_and_numbers_too_large(spark):
    assert hn.hard_negatives(spark.createDataFrame([], ROWS), F.col("vec_id") % 5 == 0).count() == 0
    with pytest.raises(ValueError, match="64 bits"):
        hn.hard_negatives(spark.createDataFrame([(1, [1e200], 1, "", 1)], ROWS), F.lit(True))


def test_scores_at_the_edge_of_64_bits():
    left, right = np.array([[2.0 ** 31 - 1, -(2.0 ** 30), 3.0]]), np.array([[2.0 ** 31 - 1, 5.0, 7.0], [-(2.0 ** 31), -9.0, 1.0]])
    primes = hn.primes_for(2 ** 63 - 1)
    found = hn.exact_scores(hn.residues(left, primes), hn.residues(right, primes), primes)
    assert found.tolist() == [[sum(int(x) * int(y) for x, y in zip(left[0], r)) for r in right]]
