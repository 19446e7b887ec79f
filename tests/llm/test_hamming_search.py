"""Multi-index search against a comparison with every code."""

from __future__ import annotations

import random

from feedlens.llm.hamming_search import nearest_codes, segment_borders, sign_codes


def test_matches_full_scan(spark, monkeypatch):
    rng = random.Random(5)
    centres = [rng.getrandbits(64) for _ in range(6)]
    codes = {}
    for i in range(700):
        code = rng.choice(centres)
        for _ in range(rng.choice([0, 0, 3, 12, 30])):
            code ^= 1 << rng.randrange(64)
        codes[i] = code - 2**63
    rows = spark.createDataFrame([*codes.items(), (3, codes[3])], "vec_id long, code long")
    want = []
    for q in range(0, 700, 50):
        near = sorted((((codes[q] ^ c) & (2**64 - 1)).bit_count(), i) for i, c in codes.items() if i != q)[:10]
        want += [(q, rank, i, d) for rank, (d, i) in enumerate(near, 1)]
    # Segments as wide as for this table, and as for a table of 30,000 codes.
    for borders in (segment_borders(700), segment_borders(30_000)):
        monkeypatch.setattr("feedlens.llm.hamming_search.segment_borders", lambda n, borders=borders: borders)
        assert sorted(map(tuple, nearest_codes(rows, rows.where("vec_id % 50 = 0")).collect())) == want


def test_codes_and_small_tables(spark):
    rows = [(1, [1.0] * 64), (2, [-1.0] * 64), (3, None), (4, [1.0]), (None, [1.0] * 64), (5, [0.5] + [-1.0] * 62 + [None])]
    codes = sign_codes(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    assert dict(codes.collect()) == {1: -1, 2: 0, 5: -(2**63)}
    assert nearest_codes(codes, codes).count() == 6
    assert nearest_codes(codes.limit(0), codes.limit(0)).count() == 0


def test_segments_grow_with_the_table():
    assert [len(segment_borders(n)) - 1 for n in (0, 700, 60_000, 10**9, 10**15)] == [16, 7, 4, 3, 2]
    assert segment_borders(60_000) == [0, 16, 32, 48, 64]


def test_many_copies_of_one_code(spark):
    rows = spark.createDataFrame([(i, 7 if i < 40 else i * 2**40) for i in range(60)], "vec_id long, code long")
    found = sorted(map(tuple, nearest_codes(rows, rows.where("vec_id in (0, 30)"), 3).collect()))
    assert found == [(0, 1, 1, 0), (0, 2, 2, 0), (0, 3, 3, 0), (30, 1, 0, 0), (30, 2, 1, 0), (30, 3, 2, 0)]
