"""Line removal against a direct search of every window."""

from __future__ import annotations

import random

from feedlens.llm.line_dedup import remove_repeated_lines


def brute_force(rows, width=3):
    at = lambda doc_id, i: (doc_id is not None, doc_id or 0, i)
    first = {}
    windows = lambda lines: [(i, tuple(lines[i : i + width])) for i in range(len(lines) - width + 1)]
    for doc_id, text in rows:
        for i, key in windows((text or "").split("\n")):
            first[key] = min(first.get(key, at(doc_id, i)), at(doc_id, i))
    result = []
    for doc_id, text in rows:
        lines = [] if text is None else text.split("\n")
        gone = {j for i, key in windows(lines) if first[key] < at(doc_id, i) and "".join(key).strip() for j in range(i, i + width)}
        kept = None if text is None else "\n".join(x for i, x in enumerate(lines) if i not in gone)
        result.append((doc_id, kept, len(lines), len(gone)))
    return result


def test_matches_brute_force(spark):
    rng = random.Random(2)
    pool = [f"line {i}" for i in range(12)] + ["", " ", "", "é"]
    rows = [(i * 7 % 101, "\n".join(rng.choice(pool) for _ in range(rng.randint(0, 12)))) for i in range(101)]
    rows += [(-1, None), (-2, ""), (None, "\n".join(pool)), (500, "\n".join(pool)), (501, "\n" * 30), (502, "same\n" * 30)]
    rows += [rows[5], rows[5]]
    docs = spark.createDataFrame([(i, t, "x", 5) for i, t in rows], "doc_id long, text string, of string, n_lines int")
    got = remove_repeated_lines(docs.repartition(6))
    assert got.columns == ["doc_id", "text", "of", "n_lines", "n_removed"]
    assert sorted(map(str, map(tuple, got.drop("of").collect()))) == sorted(map(str, brute_force(rows)))


def test_empty_table(spark):
    assert remove_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
