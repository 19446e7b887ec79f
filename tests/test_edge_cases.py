"""Hand-written posts and statuses covering the semantics the jobs keep.

All rows below are made up for these tests.
"""

from __future__ import annotations

import os
import tempfile
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from feedlens.context import checkpoint_root
from feedlens.plans import posts
from feedlens.schemas import LANGUAGES, STATUS_FEED, TWEET
from feedlens.streaming import jobs

AS_OF = 1706659200000  # 2024-01-31 00:00 UTC

POSTS = [
    ("1706659199000", "ana", "Euphoria tonight", "Poland", "en"),
    ("1706659198000", "ana", "more EUPHORIA", "Poland", "en"),
    ("1706054400000", "bo", "euphoria, exactly seven days old", "Spain", "en"),
    ("1706054400001", "cy", "#euphoriafans, 1 ms inside", "France", "fr"),
    ("1706745600000", "di", "Euphoria from the future", "Germany", "de"),
    ("1706659197000", "ed", "100% unrelated", "France", "fr"),
    ("1706659196000", None, "Euphoria", None, "en-gb"),
    ("1706659195000", "Undefined", "", "Undefined", "Unknown"),
    ("abc", "fy", "Euphoria", "Spain", "en"),
    ("1706659194000", "gu", None, "Spain", "en"),
    ("1706659193000", "hu", "plain", "Spain", None),
]

STATUSES = [
    (1, 1706659100000, "I like #facebook", ("ana", 10), ("Poland",), "en"),
    (2, 1706659101000, "#Facebook is down", ("bo", 0), None, "en"),
    (3, 1706659102000, "#facebooklive", None, ("France",), "fr"),
    (4, 1706659103000, "euphoria", (None, 5), (None,), None),
    (5, 1706659103000, "Euphoria too", ("cy", 7), ("Spain",), "es"),
    (6, 1706659104000, "unrelated", ("di", 1), None, "de"),
]

LANGS = [("en", "production", "English"), ("fr", "production", "French"), ("de", "production", "German"), ("pl", "production", "Polish")]


@pytest.fixture(scope="module")
def folder(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(p[0], i + 1, *p[1:]) for i, p in enumerate(POSTS)]
    spark.createDataFrame(rows, TWEET).coalesce(1).write.parquet(os.path.join(root, "tweet.parquet"))
    feed = [
        (
            seq, seq, ms, None, text,
            None if a is None else (seq * 10, a[0], None, a[1], False),
            None if p is None else (p[0], None, None),
            lang, [], None, None, None,
        )
        for seq, ms, text, a, p, lang in STATUSES
    ]
    df = spark.createDataFrame(feed, STATUS_FEED).withColumn("created_at", F.timestamp_millis("received_ms"))
    # Landed feed files sit directly in the folder, as single files.
    staged = os.path.join(root, "staged_feed")
    df.select(*STATUS_FEED.fieldNames()).coalesce(1).write.parquet(staged)
    part = [f for f in os.listdir(staged) if f.endswith(".parquet")][0]
    os.link(os.path.join(staged, part), os.path.join(root, "status_feed.parquet"))
    spark.createDataFrame(LANGS, LANGUAGES).coalesce(1).write.parquet(os.path.join(root, "languages.parquet"))
    return root


def _names(df):
    return sorted((r[0] for r in df.collect()), key=lambda v: (v is None, v))


def test_recent_keyword_users(spark, folder):
    got = posts.recent_keyword_users(spark, folder, keyword="Euphoria", as_of_ms=AS_OF)
    assert _names(got) == ["ana", "ana", "cy", "di", None]


def test_language_keyword_count(spark, folder):
    assert posts.language_keyword_count(spark, folder, keyword="Euphoria").first()["n"] == 4
    assert posts.language_keyword_count(spark, folder, keyword="nothing here").first()["n"] == 0


def test_top_languages_order_and_limits(spark, folder):
    got = [(r.language, r.n) for r in posts.top_languages(spark, folder, 10).orderBy("rank").collect()]
    assert got == [("en", 5), ("fr", 2), ("Unknown", 1), ("de", 1), ("en-gb", 1), (None, 1)]
    assert posts.top_languages(spark, folder, 0).count() == 0


def test_keyword_is_literal_and_empty_matches_all_text(spark, folder):
    pct = posts.keyword_search(spark, folder, keyword="%")
    assert [r.user_name for r in pct.collect()] == ["ed"]
    assert posts.keyword_search(spark, folder, keyword="").count() == 10


def test_language_names_keep_unknown_codes(spark, folder):
    got = posts.language_name_lookup(spark, folder)
    assert got.count() == 11
    counts = {r[0]: r[1] for r in got.groupBy("language_name").count().collect()}
    assert counts == {"English": 5, "French": 2, "German": 1, "Unknown": 3}


def test_exact_case_monitor(spark, folder):
    got = jobs.stream_keyword_monitor(spark, folder, keyword="#facebook")
    assert sorted(r.seq for r in got.collect()) == [1, 3]


def test_text_followers_of_tracked_records(spark, folder):
    got = sorted((r.seq, r.followers_count) for r in jobs.stream_text_followers(spark, folder, terms=["#facebook"]).collect())
    assert got == [(1, 10), (2, 0), (3, None)]


def test_flatten_defaults_replace_missing_parents_only(spark, folder):
    from feedlens.plans.feed import flatten_status

    got = {r.seq: r for r in flatten_status(spark, folder).collect()}
    assert got[2].country == "Undefined"
    assert got[3].user_name == "Undefined"
    assert got[4].user_name is None and got[4].country is None and got[4].language == "Unknown"


def test_malformed_ids_are_not_times(spark):
    from feedlens.functions.time import parse_id_millis

    # Made-up ids: blanks, signs, exponents and overflow.
    ids = [" 1772 ", "+12", "-5", "1.7e12", "NaN", "abc", "", "12.5", "9223372036854775808", "\t7"]
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    got = [r[0] for r in df.select(parse_id_millis("id")).collect()]
    assert got == [1772, 12, -5, None, None, None, None, None, None, 7]


def _land_feed(spark, rows, name="status_feed.parquet"):
    """Write made-up feed rows as one landed file in a new folder."""
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    staged = os.path.join(root, "staged")
    df = spark.createDataFrame(rows, STATUS_FEED)
    df.coalesce(1).write.parquet(staged)
    part = [f for f in os.listdir(staged) if f.endswith(".parquet")][0]
    os.link(os.path.join(staged, part), os.path.join(root, name))
    return root


def _record(seq, status_id, ms, author_id=7):
    return (seq, status_id, ms, None, f"text {seq}", (author_id, "a", "a", 1, False), None, "en", [], None, None, None)


def test_redelivery_chain_within_the_hour_is_dropped(spark):
    from feedlens.streaming.arrivals import stream_dedup_statuses

    minute = 60_000
    t0 = 1_772_400_000_000
    # Made-up deliveries of one status at 0, 50, 100 and 170 minutes, with a copy of the first.
    rows = [
        _record(1, 10, t0),
        _record(1, 10, t0),
        _record(2, 10, t0 + 50 * minute),
        _record(3, 10, t0 + 100 * minute),
        _record(4, 10, t0 + 170 * minute),
        _record(5, 11, t0 + 5 * minute),
    ]
    folder = _land_feed(spark, rows)
    got = sorted(r.seq for r in stream_dedup_statuses(spark, folder).collect())
    assert got == [1, 4, 5]


def test_arrival_sessions_split_at_exactly_the_gap(spark):
    from feedlens.streaming.arrivals import stream_author_sessions

    minute = 60_000
    t0 = 1_772_400_000_000
    # Made-up arrivals of one author: 29 minutes apart, then exactly 30, then a copy.
    rows = [
        _record(1, 1, t0),
        _record(2, 2, t0 + 29 * minute),
        _record(3, 3, t0 + 59 * minute),
        _record(3, 3, t0 + 59 * minute),
        _record(4, 4, t0 + 60 * minute, author_id=8),
    ]
    folder = _land_feed(spark, rows)
    got = sorted(tuple(r) for r in stream_author_sessions(spark, folder).collect())
    half = 30 * minute
    assert got == [
        (7, t0, t0 + 29 * minute + half, 2),
        (7, t0 + 59 * minute, t0 + 59 * minute + half, 1),
        (8, t0 + 60 * minute, t0 + 60 * minute + half, 1),
    ]


def _landed_one_by_one(spark, records):
    """A landing folder with one file for each record, to be read in this order."""
    folder = _land_feed(spark, records[:1], "status_feed-0.parquet")
    for i, record in enumerate(records[1:], 1):
        one = _land_feed(spark, [record], "status_feed-0.parquet")
        path = os.path.join(folder, f"status_feed-{i}.parquet")
        os.link(os.path.join(one, "status_feed-0.parquet"), path)
        os.utime(path, (2e9 + i, 2e9 + i))
    os.utime(os.path.join(folder, "status_feed-0.parquet"), (2e9, 2e9))
    return folder


@pytest.mark.parametrize("order", [[0, 1, 2, 3], [0, 3, 2, 1, 1], [3, 2, 1, 0, 3]])
def test_files_may_land_in_any_order(spark, order):
    from feedlens.streaming.arrivals import stream_author_sessions, stream_dedup_statuses

    minute, t0 = 60_000, 1_772_400_000_000
    # Made-up deliveries of one status at 0, 50, 70 and 135 minutes.
    rows = [_record(i, 10, t0 + at * minute) for i, at in enumerate((0, 50, 70, 135))]
    folder = _landed_one_by_one(spark, [rows[i] for i in order])
    got = stream_dedup_statuses(spark, folder, max_files_per_trigger=1)
    assert sorted(tuple(r) for r in got.collect()) == [(0, 10, t0, "text 0"), (3, 10, t0 + 135 * minute, "text 3")]
    got = stream_author_sessions(spark, folder, max_files_per_trigger=1)
    assert sorted((r.session_start_ms - t0) // minute * 10 + r.n_rows for r in got.collect()) == [1, 502, 1351]


def test_monitor_log_keeps_any_text_and_resumes(spark):
    from feedlens.streaming.monitor_log import read_monitor_log, start_monitor_log

    # Made-up texts with newlines, the log's own marks, blanks and other cases of the keyword.
    texts = [" Hot\n\nHot \n", "Hot\x1e", "\x1b1Hot\x1b0\x1b", "hot", None, "", "Hot", "Hot\r\n", "\x1e\x1eHot"]
    rows = [(*_record(i, i, 1_772_400_000_000)[:4], text, *_record(i, i, 0)[5:]) for i, text in enumerate(texts)]
    folder = _land_feed(spark, rows[:3], "status_feed-0.parquet")
    paths = (folder, os.path.join(folder, "_log"), os.path.join(folder, "_checkpoint"))
    assert read_monitor_log(spark, paths[1]).count() == 0
    for some in (rows[3:6], rows[6:]):
        monitor = start_monitor_log(spark, *paths, keyword="Hot")
        monitor.processAllAvailable()
        new = _land_feed(spark, some, "new.parquet")
        os.link(os.path.join(new, "new.parquet"), os.path.join(folder, f"status_feed-{some[0][0]}.parquet"))
        monitor.processAllAvailable()
        monitor.stop()
    got = sorted(r.entry for r in read_monitor_log(spark, paths[1]).collect())
    assert got == sorted(t + "\n\n" for t in texts if t and "Hot" in t)


@pytest.mark.parametrize("master,allowed", [("local[4]", True), ("spark://host:7077", False), ("yarn", False)])
def test_a_cluster_needs_a_shared_checkpoint_folder(master, allowed):
    """Stand-in sessions, made up for the test, with the settings that matter."""
    settings = {"spark.master": master, "spark.sql.warehouse.dir": "file:/srv/warehouse"}
    context = SimpleNamespace(getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf=settings, sparkContext=context)
    if allowed:
        assert checkpoint_root(session).startswith("file:/srv/warehouse/")
    else:
        with pytest.raises(RuntimeError):
            checkpoint_root(session)
