"""Source mixing: targets, words taken, order and reruns."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from feedlens.llm.curriculum import due_moment, in_training_order, mix_sources


def expected_targets(sizes, weights, most):
    """Shares out step by step: whoever is above its limit is fixed there."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode("utf-32-be")) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    fixed = {}
    while True:
        rest = sum(sizes.values()) - sum(fixed.values())
        open_ = [s for s in names if s not in fixed]
        share = {s: rest * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = [s for s in open_ if share[s] > most * sizes[s]]
        if not over:
            return fixed | share
        fixed |= {s: most * sizes[s] for s in over}


def test_targets_and_taken_words(spark):
    rng = random.Random(3)
    rows = [(i, "w " * rng.randint(0, 9), rng.choice(["a", "a", "a", "b", "c", "Z", None])) for i in range(900)]
    rows += [(1000, None, "b"), (1001, "", "tiny"), (1002, "one word", "small"), (5, rows[5][1], rows[5][2]), (None, "x y", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("target", F.lit("old"))
    got = mix_sources(docs.repartition(5)).collect()
    assert len(got) == len(rows)
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    want, taken = expected_targets(sizes, (1, 2, 3), 3), dict.fromkeys(sizes, 0)
    for r in got:
        assert r.size == len((r.text or "").split()) and r.source_size == sizes[r.source]
        assert r.target == pytest.approx(want[r.source])
        assert r.taken == r.size * len(r.positions) <= 3 * r.size
        assert all(0 <= p <= 1 for p in r.positions)
        taken[r.source] += r.taken
    assert all(abs(taken[s] - want[s]) <= 5 for s in sizes)
    again = mix_sources(docs.repartition(3)).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))
    firsts = [r.positions[0] if r.positions else 2 for r in in_training_order(mix_sources(docs)).collect()]
    assert firsts == sorted(firsts)


def test_schedule_is_inverted(spark):
    rows = spark.range(0, 101).select(
        (F.col("id") / 100).alias("share"), F.explode(F.array(*map(F.lit, (-1.0, -0.5, 0.0, 0.5, 1.0)))).alias("tilt")
    )
    for share, tilt, t in rows.select("share", "tilt", due_moment(F.col("share"), F.col("tilt"))).collect():
        assert t + tilt * (t * t - t) == pytest.approx(share, abs=1e-9)


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
