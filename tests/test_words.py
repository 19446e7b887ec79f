"""Topics against planted ones; rising words and stored changes against reference SQL."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from feedlens.operators import topics
from feedlens.plans import history, words
from feedlens.schemas import SCHEMAS
from tests.conftest import assert_same_rows, shuffled_bytes


def test_emerging_words(spark, duck, data_dir):
    assert_same_rows(words.emerging_words(spark, data_dir), duck, words.EMERGING_WORDS_SQL)


def test_stored_post_changes(spark, duck, data_dir):
    changes = history.stored_post_changes(spark, data_dir)
    assert not changes.isEmpty()
    assert_same_rows(changes, duck, history.STORED_POST_CHANGES_SQL)


def test_stored_post_changes_take_one_shuffle_of_the_posts(spark, tmp_path):
    writes = [
        ("a", 1, "Ann", "x" * 500, None, "en"),
        ("a", 3, "Ann", "x" * 500, "", "en"),
        ("a", 3, "Ann", "x" * 500, "", "en"),
        ("a", 7, "Ann", "x" * 500, None, "en"),
        (None, 2, None, None, None, None),
        (None, 2, None, None, None, None),
        (None, 9, "Bo", None, None, None),
        ("A", 4, "Bo", "y", "Peru", "es"),
    ]
    writes += [(f"single {i}", 10 + i, "Cy", f"{i} " * 100, "Chad", "fr") for i in range(500)]
    spark.createDataFrame(writes, SCHEMAS["tweet"]).write.parquet(f"{tmp_path}/tweet.parquet")
    changes = history.stored_post_changes(spark, str(tmp_path))
    assert sorted(map(str, map(tuple, changes.collect()))) == sorted(
        map(str, [("a", 3, "country", None, ""), ("a", 7, "country", "", None), (None, 9, "user_name", None, "Bo")])
    )
    # Numbers and lengths of the columns take less than 100 bytes a row.
    assert shuffled_bytes(changes) < sum(100 + sum(len(v) for v in row if isinstance(v, str)) for row in writes)


def test_planted_topics_are_found(spark):
    rng = random.Random(3)
    themes = [
        "train station platform delay ticket conductor carriage".split(),
        "goal striker referee penalty keeper stadium league".split(),
        "flour oven butter recipe dough sugar bake".split(),
    ]
    rows = [(i, " ".join(rng.choices(themes[i % 3], k=8)) + " @someone") for i in range(600)]
    rows += [(1000, "12 !"), (1001, ""), (1002, None)]
    texts = spark.createDataFrame(rows, "status_id long, text string")
    found = {r.status_id: r for r in words.find_topics(texts, n_topics=3, n_words=7, common=0.5).collect()}
    assert set(found) == {*range(600), 1000, 1001}
    for theme in range(3):
        (topic, n), = Counter(found[i].topic for i in range(theme, 600, 3)).most_common(1)
        assert n >= 190
        of_topic = next(r for r in found.values() if r.topic == topic)
        assert set(of_topic.topic_words) == set(themes[theme])
    assert found[1000].share == found[1001].share == 0


def test_topics_are_learned_in_parts(spark):
    euler, least = 0.5772156649, 1e-7
    assert abs(topics.digamma(np.array([1.0]))[0] + euler) < least
    assert abs(topics.trigamma(np.array([1.0]))[0] - np.pi**2 / 6) < least
    # Words 0 to 4 stand together, and so do words 5 to 9; each part has texts of both kinds.
    rng = np.random.default_rng(4)
    texts = [(i, sorted(rng.choice(5, 3, replace=False) + 5 * (i % 2)), [1.0, 2.0, 1.0]) for i in range(400)]
    rows = spark.createDataFrame([(i, [int(w) for w in ws], c) for i, ws, c in texts], "id long, words array<int>, counts array<double>")
    parts = [rows.where(F.pmod(F.floor(F.col("id") / 2), F.lit(2)) == i).select("words", "counts") for i in range(2)]
    learned = topics.learn_topics(parts, 10, 2, passes=20, seed=1)
    empty = spark.createDataFrame([(-1, [], [])], rows.schema)
    judged = {r.id: r for r in topics.judge_topics(rows.union(empty), *learned).collect()}
    assert judged[-1].topic is None and judged[-1].share == 0
    assert {judged[i].topic for i in range(0, 400, 2)} != {judged[i].topic for i in range(1, 400, 2)}
    assert all(judged[i].topic == judged[i % 2].topic and judged[i].share > 0.5 for i in range(400))


def test_topics_of_no_texts(spark):
    assert words.find_topics(spark.createDataFrame([], "status_id long, text string")).count() == 0
