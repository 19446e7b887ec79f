"""Streaming jobs: drained results equal their batch meaning, in any batching,
and a restart on the same checkpoint neither repeats nor skips records."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from feedlens.sources.tables import read_table
from feedlens.streaming import arrivals, deletes, ingest, jobs
from tests.conftest import assert_same_rows, rows_of_spark

CASES = [
    (jobs, "stream_keyword_monitor", jobs.STREAM_KEYWORD_MONITOR_SQL),
    (jobs, "stream_text_followers", jobs.STREAM_TEXT_FOLLOWERS_SQL),
    (jobs, "stream_language_counts", jobs.STREAM_LANGUAGE_COUNTS_SQL),
    (jobs, "stream_keyword_minute_counts", jobs.STREAM_KEYWORD_MINUTE_COUNTS_SQL),
    (jobs, "stream_notice_monitor", jobs.STREAM_NOTICE_MONITOR_SQL),
    (jobs, "stream_keyword_alerts", jobs.STREAM_KEYWORD_ALERTS_SQL),
    (jobs, "stream_hashtag_trends", jobs.STREAM_HASHTAG_TRENDS_SQL),
    (jobs, "stream_watch_term_counts", jobs.STREAM_WATCH_TERM_COUNTS_SQL),
    (jobs, "stream_hashtag_first_seen", jobs.STREAM_HASHTAG_FIRST_SEEN_SQL),
    (jobs, "stream_follower_max", jobs.STREAM_FOLLOWER_MAX_SQL),
    (jobs, "stream_late_arrival_monitor", jobs.STREAM_LATE_ARRIVAL_MONITOR_SQL),
    (jobs, "stream_source_app_counts", jobs.STREAM_SOURCE_APP_COUNTS_SQL),
    (arrivals, "stream_dedup_statuses", arrivals.STREAM_DEDUP_STATUSES_SQL),
    (arrivals, "stream_author_sessions", arrivals.STREAM_AUTHOR_SESSIONS_SQL),
    (ingest, "stream_ingest", ingest.STREAM_INGEST_SQL),
    (deletes, "stream_apply_deletes", deletes.STREAM_APPLY_DELETES_SQL),
]


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_drained_stream_matches_reference_sql(spark, duck, data_dir, module, name, sql):
    assert_same_rows(getattr(module, name)(spark, data_dir), duck, sql)


@pytest.fixture(scope="module")
def folder_tables(spark, data_dir):
    """The streamed tables as folders of several part files."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for table in ("status_feed", "feed_notices", "watch_terms", "tweet", "languages"):
        read_table(spark, data_dir, table).repartition(3).write.parquet(os.path.join(folder, f"{table}.parquet"))
    return folder


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_tables_stored_as_folders_are_streamed(spark, duck, folder_tables, module, name, sql):
    assert_same_rows(getattr(module, name)(spark, folder_tables), duck, sql)


@pytest.fixture(scope="module")
def landed(spark, data_dir):
    """The feed and notices split by arrival into three files each, in a new folder."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for table in ("status_feed", "feed_notices"):
        rows = read_table(spark, data_dir, table)
        lo, hi = rows.approxQuantile("received_ms", [1 / 3, 2 / 3], 0.0)
        ms = F.col("received_ms")
        parts = [rows.filter(ms <= lo), rows.filter((ms > lo) & (ms <= hi)), rows.filter(ms > hi)]
        for i, part in enumerate(parts):
            part.orderBy("received_ms").coalesce(1).write.parquet(
                os.path.join(folder, f"staging-{table}-{i}")
            )
    return folder


def _land(spark, landed, folder, table, i):
    """Move one staged part into the landing folder as ``<table>-<i>.parquet``."""
    staged = os.path.join(landed, f"staging-{table}-{i}")
    part = [f for f in os.listdir(staged) if f.endswith(".parquet")][0]
    os.link(os.path.join(staged, part), os.path.join(folder, f"{table}-{i}.parquet"))


@pytest.mark.parametrize(
    "module,name",
    [
        (jobs, "stream_keyword_monitor"),
        (jobs, "stream_language_counts"),
        (jobs, "stream_keyword_minute_counts"),
        (jobs, "stream_hashtag_trends"),
        (arrivals, "stream_dedup_statuses"),
        (arrivals, "stream_author_sessions"),
        (deletes, "stream_apply_deletes"),
    ],
)
def test_one_file_per_batch_equals_single_batch(spark, data_dir, landed, module, name):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for table in ("status_feed", "feed_notices"):
        for i in range(3):
            _land(spark, landed, folder, table, i)
    job = getattr(module, name)
    split = job(spark, data_dir, source=folder, max_files_per_trigger=1)
    whole = job(spark, data_dir)
    assert rows_of_spark(split) == rows_of_spark(whole)


@pytest.mark.parametrize(
    "name,table",
    [
        ("stream_keyword_minute_counts", "status_feed"),
        ("stream_keyword_alerts", "status_feed"),
        ("stream_hashtag_trends", "status_feed"),
        ("stream_late_arrival_monitor", "status_feed"),
        ("stream_notice_monitor", "feed_notices"),
    ],
)
def test_a_file_that_lands_again_much_later_counts_again(spark, duck, data_dir, landed, name, table):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for i in range(3):
        _land(spark, landed, folder, table, i)
    shutil.copy(os.path.join(folder, f"{table}-0.parquet"), os.path.join(folder, f"{table}-9.parquet"))
    got = getattr(jobs, name)(spark, data_dir, source=folder, max_files_per_trigger=1)
    sql = getattr(jobs, f"{name.upper()}_SQL")
    again = f"WITH {table} AS (SELECT * FROM read_parquet('{folder}/*.parquet')) "
    sql = sql.strip()
    sql = again.rstrip() + ", " + sql[5:] if sql.upper().startswith("WITH ") else again + sql
    assert_same_rows(got, duck, sql)


def test_restart_emits_every_record_once(spark, data_dir, landed):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = os.path.join(folder, "_out")
    ckpt = os.path.join(folder, "_checkpoint")
    for i in range(2):
        _land(spark, landed, folder, "status_feed", i)
    first = jobs.stream_keyword_monitor(spark, data_dir, keyword="", source=folder, output=out, checkpoint=ckpt)
    n_first = first.count()
    _land(spark, landed, folder, "status_feed", 2)
    again = jobs.stream_keyword_monitor(spark, data_dir, keyword="", source=folder, output=out, checkpoint=ckpt)
    total = read_table(spark, data_dir, "status_feed").filter(F.col("text").isNotNull()).count()
    assert 0 < n_first < total
    assert again.count() == total
    assert again.select("seq").distinct().count() == read_table(spark, data_dir, "status_feed").filter(
        F.col("text").isNotNull()
    ).select("seq").distinct().count()


def test_restarted_counts_count_no_row_twice(spark, data_dir, landed):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = os.path.join(folder, "_out")
    ckpt = os.path.join(folder, "_checkpoint")
    _land(spark, landed, folder, "status_feed", 0)
    jobs.stream_language_counts(spark, data_dir, source=folder, output=out, checkpoint=ckpt)
    for i in (1, 2):
        _land(spark, landed, folder, "status_feed", i)
    got = jobs.stream_language_counts(spark, data_dir, source=folder, output=out, checkpoint=ckpt)
    want = jobs.language_counts(read_table(spark, data_dir, "status_feed"))
    assert rows_of_spark(got) == rows_of_spark(want)


def test_compacted_updates_equal_the_resolved_history(spark, data_dir):
    from feedlens.streaming.sinks import compact_keyed_updates

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = os.path.join(folder, "updates")
    got = jobs.stream_language_counts(spark, data_dir, output=out)
    compacted = compact_keyed_updates(spark, out, ["lang"], os.path.join(folder, "compacted"))
    assert rows_of_spark(compacted) == rows_of_spark(got)


def test_running_monitor_follows_new_files(spark, data_dir, landed):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    out = os.path.join(folder, "_out")
    _land(spark, landed, folder, "status_feed", 0)
    query = jobs.stream_keyword_monitor(
        spark, data_dir, keyword="deal", source=folder, output=out, checkpoint=os.path.join(folder, "_ckpt"), wait=False
    )
    try:
        query.processAllAvailable()
        first = spark.read.schema("seq long, text string").parquet(out).count()
        _land(spark, landed, folder, "status_feed", 1)
        query.processAllAvailable()
        both = spark.read.schema("seq long, text string").parquet(out).count()
    finally:
        query.stop()
    want = jobs.keyword_matches(read_table(spark, data_dir, "status_feed"), "deal")
    lo, hi = read_table(spark, data_dir, "status_feed").approxQuantile("received_ms", [1 / 3, 2 / 3], 0.0)
    assert first == want.join(read_table(spark, data_dir, "status_feed").filter(F.col("received_ms") <= lo).select("seq").distinct(), "seq").count()
    assert both > first
