"""Jobs over the raw feed and its notices, compared with reference SQL."""

from __future__ import annotations

import os
import tempfile

import pytest

from feedlens.plans import coverage, feed, notices, summary
from tests.conftest import assert_same_rows, rows_of_spark

CASES = [
    (feed, "dedup_feed", feed.DEDUP_FEED_SQL),
    (feed, "duplicate_deliveries", feed.DUPLICATE_DELIVERIES_SQL),
    (feed, "late_arrivals", feed.LATE_ARRIVALS_SQL),
    (feed, "latest_author_followers", feed.LATEST_AUTHOR_FOLLOWERS_SQL),
    (feed, "top_authors_by_followers", feed.TOP_AUTHORS_BY_FOLLOWERS_SQL),
    (feed, "keyword_reach", feed.KEYWORD_REACH_SQL),
    (feed, "follower_growth", feed.FOLLOWER_GROWTH_SQL),
    (feed, "flatten_status", feed.FLATTEN_STATUS_SQL),
    (feed, "feed_record_quarantine", feed.FEED_RECORD_QUARANTINE_SQL),
    (feed, "hashtag_counts", feed.HASHTAG_COUNTS_SQL),
    (feed, "hashtag_hourly_trends", feed.HASHTAG_HOURLY_TRENDS_SQL),
    (feed, "hashtag_bursts", feed.HASHTAG_BURSTS_SQL),
    (coverage, "feed_outages", coverage.FEED_OUTAGES_SQL),
    (coverage, "missing_statuses", coverage.MISSING_STATUSES_SQL),
    (summary, "daily_feed_summary", summary.DAILY_FEED_SUMMARY_SQL),
    (feed, "retweet_counts", feed.RETWEET_COUNTS_SQL),
    (feed, "source_app_counts", feed.SOURCE_APP_COUNTS_SQL),
    (feed, "top_authors_per_language", feed.TOP_AUTHORS_PER_LANGUAGE_SQL),
    (feed, "author_activity_sessions", feed.AUTHOR_ACTIVITY_SESSIONS_SQL),
    (feed, "status_term_matches", feed.STATUS_TERM_MATCHES_SQL),
    (notices, "apply_deletion_notices", notices.APPLY_DELETION_NOTICES_SQL),
    (notices, "apply_geo_scrub", notices.APPLY_GEO_SCRUB_SQL),
    (notices, "notice_daily_counts", notices.NOTICE_DAILY_COUNTS_SQL),
    (notices, "track_limit_peaks", notices.TRACK_LIMIT_PEAKS_SQL),
]


@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, duck, data_dir, module, name, sql):
    df = getattr(module, name)(spark, data_dir)
    assert_same_rows(df, duck, sql)


def _exact(duck, sql):
    return {r[0]: r[1] for r in duck.execute(sql).fetchall()}


def test_approx_distinct_authors_within_five_percent(spark, duck, data_dir):
    got = {r[0]: r[1] for r in feed.approx_distinct_authors_by_language(spark, data_dir).collect()}
    want = _exact(duck, "SELECT lang, count(DISTINCT author.id) FROM status_feed GROUP BY lang")
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) <= 0.05 * v, (k, got[k], v)


def test_approx_keyword_distinct_users_within_five_percent(spark, duck, data_dir):
    got = feed.approx_keyword_distinct_users(spark, data_dir).first()[0]
    want = duck.execute(
        "SELECT count(DISTINCT author.id) FROM status_feed WHERE contains(lower(text), 'deal')"
    ).fetchone()[0]
    assert abs(got - want) <= 0.05 * want


def test_approx_follower_quantiles_rank_rule(spark, duck, data_dir):
    row = feed.approx_follower_quantiles(spark, data_dir).first()
    values = sorted(
        r[0]
        for r in duck.execute(feed._LATEST_AUTHOR + "SELECT followers_count FROM a WHERE followers_count IS NOT NULL").fetchall()
    )
    n = len(values)
    for q, v in zip((0.5, 0.9, 0.99), row):
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert ranks and min(abs(r - q * n) for r in ranks) <= 0.001 * n + 1


def test_approx_top_hashtags_thresholds(spark, duck, data_dir):
    got = {r[0]: r[1] for r in feed.approx_top_hashtags(spark, data_dir).collect()}
    exact = _exact(duck, feed.HASHTAG_COUNTS_SQL)
    total = duck.execute(feed._FIRST + "SELECT count(*) FROM s").fetchone()[0]
    for tag, n in exact.items():
        if n >= 0.01 * total:
            assert tag in got and abs(got[tag] - n) <= 0.05 * n
        if n < 0.005 * total:
            assert tag not in got


def test_quarantine_and_kept_cover_all_records(spark, data_dir):
    records = feed.feed(spark, data_dir)
    kept, bad = feed.split_feed_records(records)
    assert kept.columns == records.columns
    distinct = records.select("seq").distinct().count()
    assert kept.select("seq").distinct().count() + bad.count() == distinct
    written = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "kept")
    assert bad.count() == feed.feed_record_quarantine(spark, data_dir, kept_output=written).count()
    assert rows_of_spark(spark.read.parquet(written)) == rows_of_spark(kept)
