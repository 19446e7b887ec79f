"""Hard-negative mining against a brute-force search."""

from __future__ import annotations

import numpy as np
import pytest

from feedlens.llm import hard_negatives
from feedlens.llm.hard_negatives import integer_vectors, mine_hard_negatives, packed_products

SCHEMA = "vec_id long, label int, embedding array<float>, block string, rank int"


@pytest.mark.parametrize("size", [1, 255, 70_000, 2**27])
def test_packed_products_are_exact(size):
    rng = np.random.default_rng(size)
    anchors, vectors = (rng.integers(-size, size + 1, (n, 7)) for n in (5, 11))
    assert (packed_products(anchors, vectors) == anchors @ vectors.T).all()
    assert packed_products(anchors, vectors[:0]).shape == (5, 0)
    assert (packed_products(anchors * 0, vectors) == 0).all()


def brute_force(rows, every):
    """Mined pairs of (id, label, integer vector) rows, one anchor after the other."""
    found = set()
    for a, label, vector in rows:
        if a % every:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other == label) for i, other, v in rows if i != a)
        for p, positive, _ in [x for x in scored if x[2]][:5]:
            near = [(s, i) for s, i, same in scored if not same and 50 * -p <= 100 * -s <= 95 * -p]
            found |= {(a, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(near[:3], 1)}
    return found


def test_mined_negatives_equal_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(300, 6)).round(2)
    vectors[100:180] = vectors[100]  # ties
    labels = rng.integers(0, 3, 300)
    rows = [(i, int(labels[i]), [float(x) for x in np.float32(v)]) for i, v in enumerate(vectors)]
    odd = [(900, None, rows[0][2]), (910, 1, None), (920, 1, [0.1, None]), (930, 1, [float("nan")] * 6), (940, 1, [float("inf")] * 6), (None, 1, rows[0][2])]
    given = spark.createDataFrame([(*r, "x", 7) for r in [*rows, *rows[:20], *odd]], SCHEMA)
    monkeypatch.setattr(hard_negatives, "BLOCK", 90)
    monkeypatch.setattr(hard_negatives, "GROUP", 20)
    got = mine_hard_negatives(integer_vectors(given), hard_negatives.F.expr("vec_id % 10 = 0")).collect()
    want = brute_force([(i, label, [int(np.floor(256 * x)) for x in v]) for i, label, v in rows], 10)
    assert len(got) == len(want) > 100 and {tuple(r) for r in got} == want


def test_nothing_to_mine(spark):
    given = integer_vectors(spark.createDataFrame([(0, 1, [1.0, 2.0], "", 0), (1, 2, [1.0], "", 0)], SCHEMA))
    assert mine_hard_negatives(given, hard_negatives.F.lit(True)).count() == 0
    assert mine_hard_negatives(given.limit(0), hard_negatives.F.lit(True)).count() == 0
