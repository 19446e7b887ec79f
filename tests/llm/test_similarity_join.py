"""Near-duplicate components against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from feedlens.llm.similarity_join import (
    _ranks,
    links_within,
    near_duplicate_components,
    packed_ranks,
    prefix_length,
    shingle_ranks,
    shingle_sets,
    unpacked_ranks,
)


def shingles(text, width=5):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute_force(rows, percent=80):
    sets, root = [shingles(t) for _, t in rows], list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root[find(i)] = find(j)
    least = {}
    for i, (doc_id, _) in enumerate(rows):
        ids = [x for x in (least.get(find(i)), doc_id) if x is not None]
        least[find(i)] = min(ids, default=None)
    return [(doc_id, len(sets[i]), least[find(i)]) for i, (doc_id, _) in enumerate(rows)]


def some_documents(rng):
    vocabulary = [f"w{i}" for i in range(5000)]
    some = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passage, rows = some(60), []
    for _ in range(25):
        base = some(rng.choice([2, 5, 6, 30, 90, 200]))
        for _ in range(rng.choice([1, 1, 2, 12])):
            text = list(base)
            for _ in range(rng.randint(0, max(1, len(text) // 40))):
                text[rng.randrange(len(text))] = rng.choice(vocabulary)
            if rng.random() < 0.2:
                text += passage
            rows.append((rng.randrange(10**6) * 100 + len(rows) % 100, rng.choice([" ", "\n"]).join(text).upper()))
    return rows


def test_matches_all_pairs(spark, monkeypatch):
    rows = some_documents(random.Random(8))
    rows += [(-1, None), (-2, " "), (-3, ""), (-4, "short"), (-5, "Short"), (None, rows[0][1]), rows[2], rows[2], (None, "alone in null")]
    rows += [(rows[4][0], "another text under a known id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(9)
    want = sorted(map(str, brute_force(rows)))
    assert sorted(map(str, map(tuple, near_duplicate_components(docs).collect()))) == want
    # So do families that are compared block by block, and shingles of more groups than are paired.
    monkeypatch.setattr("feedlens.llm.similarity_join.PAIRED", 2)
    monkeypatch.setattr("feedlens.llm.similarity_join.BLOCK_SHINGLES", 150)
    assert sorted(map(str, map(tuple, near_duplicate_components(docs).collect()))) == want


def test_links_of_a_group_that_another_speaks_for(spark):
    some = lambda name, n: [f"{name}{i}" for i in range(n)]
    body, footer = some("body", 94), some("footer", 40)
    # The footer is frequent elsewhere, so all of these documents are found by the body's shingles.
    # The longest one comes first; it is too long to be similar to the body alone, the shortest is not.
    cut = [(i, " ".join(body + footer[: 40 - i * 5 // 2])) for i in range(9)]
    others = [(100 + i, " ".join(some(f"other{i}x", 200) + body[-4:] + footer)) for i in range(30)]
    alone = [(50, " ".join(body))]
    rows = cut + others[:11] + alone + others[11:]
    docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), "doc_id long, text string")
    found = sorted(map(tuple, near_duplicate_components(docs).collect()))
    assert found == sorted(brute_force(rows))
    assert (50, 90, 0) in found


def test_rare_shingles_stay_rare_among_many(spark):
    """A million others don't make a shingle look frequent."""
    texts = [" ".join(f"{i}x{j}" for j in range(10_000)) for i in range(100)]
    twice, often = "one two three four five", "six seven eight nine ten"
    rows = [(t,) for t in texts + [twice] * 2 + [often] * 40]
    tables = shingle_ranks(spark.createDataFrame(rows, "text string"), 5)
    alone, (two,), (forty,) = (_ranks(s, tables) for s in shingle_sets(pa.array([texts[7], twice, often]), 5))
    assert np.mean(alone > 0) < 0.001
    assert 0 < two < forty


def test_links_of_a_chain():
    sets = [np.arange(i, i + 20, dtype=np.uint64) for i in range(40)] + [np.arange(500, 520, dtype=np.uint64)]
    root = links_within(sets, 80)
    assert len(set(root[:40])) == 1 and root[40] not in root[:40]


def test_prefix_length():
    assert [prefix_length(n, 80) for n in (1, 4, 5, 10, 100)] == [1, 1, 2, 3, 23]


def test_empty_table(spark):
    assert near_duplicate_components(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_tables_of_a_small_corpus_are_small(spark):
    docs = spark.createDataFrame([(f"word{i} two three four five six",) for i in range(20)], "text string")
    packed = packed_ranks(docs, 5)
    assert packed.nbytes < 100_000
    assert [int(np.count_nonzero(table)) for table in unpacked_ranks(packed)] == [1, 1]
