"""Collocations against a brute-force count in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from feedlens.llm import collocations
from feedlens.llm.collocations import count_phrases, find_collocations, score_phrases

SCHEMA = "doc_id long, text string, lang string, n string, phrase int"
LOWER = {c: c + 32 for c in range(65, 91)}


def brute_force(rows, longest, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = set()
    for lang, f in counts.items():
        scored = []
        for phrase, a in f.items():
            if len(phrase) > 1 and a >= least:
                cuts = [(10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]], phrase))
        inside = lambda p, q: len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))
        kept = [s for s in scored if not any(inside(s[5], q[5]) and 100 * -q[1] >= 50 * -s[1] for q in scored)]
        for rank, (score, a, phrase, left, right, _) in enumerate(sorted(kept)[:top], 1):
            found.add((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return found


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_collocations_equal_brute_force(spark, longest):
    rng = random.Random(longest)
    words = ["New", "york", "the", "CITY", "É", "a\u0085b", "of", "x" * 200]
    joints = [" ", " ", " ", "\t ", ", ", ".", "\n", "!"]
    texts = ["".join(rng.choice(words) + rng.choice(joints) for _ in range(rng.randrange(60))) for _ in range(80)]
    rows = [(i, t, rng.choice(["en", "fr", None, "und"]), "x", 1) for i, t in enumerate(texts)]
    rows += [rows[0]] * 5 + [(None, None, "en", None, None), (900, "", None, None, None), (901, " .,!", "xx", None, None)]
    rows.append((902, "of the city " * 3000, "en", None, None))
    given = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = [tuple(r) for r in find_collocations(given, longest, 5, 20).collect()]
    want = brute_force(rows, longest, 5, 20)
    assert len(got) == len(set(got)) and set(got) == want and len(want) > 40


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 3_000_000_007, 4_000_000_000_003, 5_000_000_019
    rows = [("en", "", 0, 10**14), ("en", "u", 1, left), ("en", "v", 1, right), ("en", "u v", 2, a)]
    phrases = spark.createDataFrame(rows, "lang string, phrase string, words int, n long")
    found = score_phrases(phrases.where("words = 2"), phrases).first()
    assert found.score == 10**6 * a * a // (left * right) and (found.l, found.r) == (left, right)


def test_windows_are_sent_once_and_in_few_bytes():
    rng = random.Random(5)
    words = ["".join(rng.choices("aeinrst", k=rng.randrange(2, 9))) for _ in range(300)]
    text = " ".join(rng.choices(words, k=20_000))
    batch = pa.RecordBatch.from_pydict({"lang": ["656E"], "text": [text]})
    every_phrase = SimpleNamespace(value=np.full(1 << (collocations.BUCKET_BITS + collocations.FILTER_BITS - 3), 255, np.uint8))
    packed = list(collocations._pack(3, every_phrase)(iter([batch] * 10)))
    padded = [*text.split(), "", ""]
    want = {("656E", *window): 10 * n for window, n in Counter(zip(padded, padded[1:], padded[2:], strict=False)).items()}
    assert sum(sum(part["rows"].to_pylist()) for part in packed) == len(want)
    assert sum(part.nbytes for part in packed) < 20 * len(want)
    rows = [tuple(row.values()) for part in collocations._unpack(3)(iter(packed)) for row in part.to_pylist()]
    assert len(rows) == len(want) and {row[:-1]: row[-1] for row in rows} == want


def test_any_name_of_a_language(spark):
    rows = [(1, "new york " * 10, "a b\nc", None, None), (2, "new york " * 10, "", None, None)]
    counts = count_phrases(spark.createDataFrame(rows, SCHEMA)).where("phrase = 'new york'").collect()
    assert {(row.lang, row.n) for row in counts} == {("a b\nc", 10), ("", 10)}


def test_no_texts(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert count_phrases(empty).count() == 0 and find_collocations(empty).count() == 0
    assert collocations.BREAKS.sum() == 10
