"""Benchmark passages found in documents, against a direct search."""

from __future__ import annotations

import random
import re

from feedlens.llm.decontamination import contaminated, find_contamination
from tests.conftest import shuffled_bytes

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall((text or "").encode().lower())


def brute_force(docs, items, width):
    windows = {}
    for item_id, text in items:
        words = words_of(text)
        n = min(width, len(words))
        for i in range(len(words) - n + 1 if n else 0):
            windows.setdefault(tuple(words[i : i + n]), set()).add(str(item_id))
    result = []
    for doc_id, text in docs:
        words, hit, found = words_of(text), set(), set()
        for n in range(1, width + 1):
            for i in range(len(words) - n + 1):
                if met := windows.get(tuple(words[i : i + n])):
                    hit.update(range(i, i + n))
                    found |= met
        result.append((doc_id, len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)))
    return result


def test_matches_brute_force(spark):
    rng = random.Random(9)
    vocabulary = [f"w{i}" for i in range(300)] + ["Étude", "B", "x9"]
    some = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    items = [(i, " ".join(some(rng.choice([1, 3, 12, 13, 14, 40])))) for i in range(30)]
    items += [(97, items[5][1]), (98, None), (99, " .. "), (5, items[5][1]), (None, "null item of " + items[6][1])]
    docs = []
    for i in range(150):
        text = some(rng.randint(0, 60))
        if rng.random() < 0.6:
            source = words_of(rng.choice(items)[1])
            cut = rng.randint(0, max(0, len(source) - 13))
            text += [w.decode() for w in source[cut : cut + rng.randint(11, 40)]] + some(rng.randint(0, 300))
        docs.append((i, rng.choice([" ", ", ", "-"]).join(text)))
    docs += [(-1, None), (-2, ""), (None, items[4][1]), (7, docs[7][1]), (7, docs[8][1])]
    got = contaminated(
        find_contamination(
            spark.createDataFrame(docs, "doc_id long, text string").repartition(5),
            spark.createDataFrame(items, "item_id long, text string"),
        )
    ).collect()
    # An item without an id counts as a hit but isn't listed.
    want = [(*row[:3], [x for x in row[3] if x != "None"], row[4]) for row in brute_force(docs, items, 13)]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, item_id int, print long")
    some = spark.createDataFrame([(1, "a b c", 1, 1)], none.schema)
    assert find_contamination(none, some).count() == 0
    assert find_contamination(some, none).first()["n_hit"] == 0


def test_texts_without_benchmark_words_are_not_shuffled(spark):
    item = " ".join(f"q{i}" for i in range(20))
    docs = [(i, " ".join(f"w{i}x{j}" for j in range(2000))) for i in range(100)]
    docs += [(100, item), (100, "another text with the same id"), (None, "no id " + item), (None, None)]
    found = find_contamination(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(1, item)], "item_id long, text string")
    )
    got = sorted(map(str, (tuple(row) for row in found.collect())))
    want = [(i, 2000, 0, []) for i in range(100)] + [(100, 20, 20, ["1"]), (100, 6, 0, []), (None, 22, 20, ["1"]), (None, 0, 0, [])]
    assert got == sorted(map(str, want))
    assert shuffled_bytes(found) < sum(len(text or "") for _, text in docs) / 20


def test_texts_larger_than_a_batch_piece(spark):
    item = " ".join(f"q{i}" for i in range(20))
    docs = [(i, (item if i % 2 else "") + " w" * 1_800_000) for i in range(4)]
    found = find_contamination(
        spark.createDataFrame(docs, "doc_id long, text string").coalesce(1), spark.createDataFrame([(1, item)], "item_id long, text string")
    )
    assert sorted((row["doc_id"], row["n_hit"]) for row in found.collect()) == [(0, 0), (1, 20), (2, 0), (3, 20)]
