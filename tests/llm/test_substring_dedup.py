"""Passage removal against a direct search of every window."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from feedlens.llm import repeats
from feedlens.llm.substring_dedup import COVERS, _anchors, period_for, remove_repeated_passages


def brute_force(rows, width):
    first = {}
    for doc_id, text in rows:
        words = (text or "").encode().split()
        for i in range(len(words) - width + 1):
            key = tuple(words[i : i + width])
            at = (doc_id is not None, doc_id or 0, i)
            first[key] = min(first.get(key, at), at)
    result = []
    for doc_id, text in rows:
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - width + 1):
            if first[tuple(words[i : i + width])] < (doc_id is not None, doc_id or 0, i):
                gone.update(range(i, i + width))
        kept = [w for i, w in enumerate(words) if i not in gone]
        result.append((doc_id, b" ".join(kept).decode(), len(words), len(gone)))
    return result


def test_difference_covers_hold_every_difference():
    for period, cover in COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))
    assert period_for(20) == 13 and period_for(4) == 1


def test_matches_brute_force(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)] + ["é", "A", "a"]
    shared = [[rng.choice(words) for _ in range(n)] for n in (19, 20, 21, 45)]
    rows = []
    for i in range(160):
        text = []
        for _ in range(rng.randint(0, 4)):
            text += rng.choice(shared) if rng.random() < 0.5 else [rng.choice(words) for _ in range(rng.randint(1, 30))]
        rows.append((rng.randint(0, 10**6) * 1000 + i, rng.choice([" ", "  ", "\n", "\t "]).join(text)))
    rows += [(-5, "x " * 70), (-4, None), (-3, ""), (None, " ".join(shared[3])), (-2, "no break " * 25)]
    rows += [rows[3], rows[3]]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    for width in (20, 3):
        got = remove_repeated_passages(docs, width).collect()
        assert sorted(map(str, map(tuple, got))) == sorted(map(str, brute_force(rows, width)))


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, of int, repeats string, places int")
    assert remove_repeated_passages(docs).count() == 0


def test_shuffled_rows_compress_well():
    texts = [" ".join(f"{i}x{j}" for j in range(400)) for i in range(20)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(20)), "text": texts})
    (anchors,) = _anchors(20)(iter([batch]))
    assert not np.any(anchors["anchor"].to_numpy() & 0xFFFFFF)
    # Rows of a document follow one another, in whatever order the hashes are.
    windows = np.random.default_rng(1).integers(0, 2**63, 100).astype(np.uint64)
    found = repeats.occurrences(windows, np.repeat(np.arange(10), 10), np.tile(np.arange(10), 10), pa.array(range(10)))
    assert found["doc_id"].to_pylist() == sorted(found["doc_id"].to_pylist())
