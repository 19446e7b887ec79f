"""Lattice scores against sums over all cuts, and counts against plain Python."""

from __future__ import annotations

import math
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from feedlens.llm.lattice_lm import _BYTE, lattice, score_texts


def test_lattice_sums_all_cuts():
    weights = {"": -1.0, "a": -2.0, "ab": -2.5, "b": -3.0, "ba": -1.5, "aba": -4.0}
    word, total = "ababa", 0.0
    for cuts in product([0, 1], repeat=len(word) - 1):
        parts, start = [], 0
        for i, cut in enumerate([*cuts, 1], 1):
            if cut:
                parts.append(word[start:i])
                start = i
        options = [[math.exp(weights.get(p, -math.inf)), math.exp(_BYTE) * (len(p) == 1)] for p in parts]
        total += math.prod(map(sum, options))
    assert lattice(word, weights, 3) == pytest.approx(math.log(total) - 1)


def test_counts_and_base_score(spark, monkeypatch):
    rows = [(i, f"the cat {'sat ' * (i % 4)}on W{i % 9} É") for i in range(60)] + [(60, None), (61, ""), (None, "the new"), (3, "the cat on w3 é")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    split = lambda t: (t or "").encode().lower().split()
    is_held = lambda d: d is not None and d % 5 == 0
    counts = Counter(w for d, t in rows if not is_held(d) for w in [*split(t), "end"])
    tokens, kinds = sum(counts.values()), len(counts)
    want = Counter()
    for d, t in rows:
        seen = [counts[w] for w in [*split(t), "end"]]
        base = sum(math.log10((c + 1) / (tokens + kinds + 1)) for c in seen)
        want[(str(d), is_held(d), len(seen), sum(c > 0 for c in seen), tokens, round(base, 6))] += 1
    for frequent in (1 << 17, 2):  # words that every task holds, and words that are joined
        monkeypatch.setattr("feedlens.llm.lattice_lm.FREQUENT", frequent)
        got = score_texts(docs, F.coalesce(F.col("doc_id") % 5 == 0, F.lit(False)), ["the", "t", "a", "on"]).collect()
        assert Counter((str(r[0]), *r[1:5], round(r[5], 6)) for r in got) == want
        assert all(r.score < 0 for r in got)


def test_empty_table(spark):
    assert score_texts(spark.createDataFrame([], "doc_id long, text string"), F.lit(False), ["a"]).count() == 0
