"""The incremental summary, outages and bursts on small feeds made up for the test."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

from feedlens.plans import coverage, feed, summary
from feedlens.schemas import FEED_NOTICES, STATUS_FEED

DAY = 86_400_000
START = 20_514 * DAY  # 2026-03-02


def record(seq, status_id, received_ms, posted_ms, author=7, tags=(), reply=None):
    posted = dt.datetime.fromtimestamp(posted_ms / 1000, dt.UTC)
    return (seq, status_id, received_ms, posted, "text", (author, "a", "a", 1, False), None, "en", list(tags), reply, None, None)


def tables(spark, records, notices=()):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(records, STATUS_FEED).write.parquet(os.path.join(folder, "status_feed.parquet"))
    rows = [(ms, "warning", *[None] * (len(FEED_NOTICES) - 2)) for ms in notices]
    spark.createDataFrame(rows, FEED_NOTICES).write.parquet(os.path.join(folder, "feed_notices.parquet"))
    return folder


def test_loads_touch_only_days_with_new_statuses(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    load = lambda *records: summary.load_feed(folder, spark.createDataFrame(list(records), STATUS_FEED))
    days = lambda: {(r.day.day, r.n_posts, r.n_authors, r.n_replies) for r in summary.read_summary(spark, folder).collect()}
    files = lambda: {f for _, _, names in os.walk(os.path.join(folder, "days")) for f in names if f.endswith(".parquet")}
    first = [record(1, 10, START, START), record(2, 11, START + 5, START + 5, author=8), record(2, 11, START + 5, START + 5, author=8)]
    assert load(*first) == 2 and days() == {(2, 2, 2, 0)}
    before = files()
    assert load(*first) == 0 and load() == 0 and files() == before
    # The next day brings a redelivery, a late status of the first day and one of its own.
    second = [record(3, 10, START + DAY, START, author=9), record(4, 9, START + DAY, START + 7, reply=10), record(5, 30, START + DAY, START + DAY)]
    assert load(*second) == 2 and days() == {(2, 3, 2, 1), (3, 1, 1, 0)}
    # What a load wrote before it failed is not read.
    spark.createDataFrame([(99, dt.date(2026, 3, 3), 1, False, False)], "status_id long, day date, author_id long, is_reply boolean, is_repost boolean").write.parquet(
        os.path.join(folder, "statuses", "load=failed")
    )
    assert load(record(6, 99, START + 2 * DAY, START + DAY)) == 1
    assert days() == {(2, 3, 2, 1), (3, 2, 1, 0)} and len(files()) == 3


def test_outages_across_slices(spark):
    rng = random.Random(6)
    times = [START + rng.randrange(0, 9_000_000) for _ in range(700)] + [START + 40_000_000] * 3 + [START + 90_000_000]
    folder = tables(spark, [record(i, i, ms, START) for i, ms in enumerate(times[::2])], times[1::2])
    for silence in (1, 500, 20_000, 50_000_000):
        ordered = sorted(set(times))
        want = {(a, b) for a, b in zip(ordered, ordered[1:]) if b - a > silence}
        got = coverage.feed_outages(spark, folder, silence).collect()
        assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_bursts_equal_a_plain_count(spark):
    rng = random.Random(8)
    hours = [rng.choice([3, 4, 26, 27, 28, 160, 167, 168, 170, 191, 192, 193, 335, 336, 400]) for _ in range(900)]
    records = [record(i, i, START + i, START + h * 3_600_000 + i, tags=["Up", "up", rng.choice("abc")]) for i, h in enumerate(hours)]
    got = feed.hashtag_bursts(spark, tables(spark, records), min_posts=5, factor=20).collect()
    counts = {}
    for r, h in zip(records, hours):
        for tag in {t.lower() for t in r[8]}:
            counts[tag, h] = counts.get((tag, h), 0) + 1
    want = set()
    for (tag, h), n in counts.items():
        before = sum(counts.get((tag, h - i), 0) for i in range(1, 25))
        if n >= 5 and 24 * n > 20 * before:
            want.add((tag, h, n, before))
    start = dt.datetime.fromtimestamp(START / 1000, dt.UTC).replace(tzinfo=None)
    found = {(r.hashtag, int((r.hour.replace(tzinfo=None) - start).total_seconds() // 3600), r.n_posts, r.n_day_before) for r in got}
    assert found == want and len(got) == len(want) > 10
