"""Streaming jobs over the landed feed and notices.

Each job has two parts: a transform from a (streaming or batch) DataFrame to
its output rows, shared with batch use, and a runner that reads the landed
files as a stream and writes to a checkpointed sink. With ``wait`` (the
default) the runner lets the stream catch up with what has landed, stops it
and returns the sink's contents; with ``wait=False`` it returns the running
query, which keeps following the landing folder on its trigger.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.context import scratch_path
from feedlens.functions.text import contains_ci, contains_text, term_matches
from feedlens.functions.time import epoch_millis
from feedlens.operators.filters import filter_track
from feedlens.operators.flatten import project_text_followers
from feedlens.operators.hashtags import lowered_tags
from feedlens.operators.joins import bounded_broadcast
from feedlens.operators.ranking import top_k_per_group
from feedlens.sources.tables import read_table
from feedlens.streaming.sinks import (
    DEFAULT_TRIGGER,
    DRAIN,
    finish,
    read_batch_counts,
    read_batch_rows,
    read_keyed_updates,
    start_append,
    start_batch_counts,
    start_keyed_updates,
    start_threshold_alerts,
)
from feedlens.streaming.sources import feed_stream, notice_stream


def _paths(spark: SparkSession, purpose: str, output: str | None, checkpoint: str | None):
    base = scratch_path(spark, purpose)
    return output or f"{base}/output", checkpoint or f"{base}/checkpoint"


def _arrival(df: DataFrame) -> DataFrame:
    """Add the arrival time ``ts``."""
    return df.withColumn("ts", F.timestamp_millis("received_ms"))


# --- append-only monitors -------------------------------------------------


def keyword_matches(df: DataFrame, keyword: str) -> DataFrame:
    """(seq, text) of records containing the keyword in exactly this case."""
    return df.filter(contains_text("text", keyword)).select("seq", "text")


def tracked_text_followers(df: DataFrame, terms: Sequence[str]) -> DataFrame:
    """(seq, text, followers_count) of records mentioning any tracked term."""
    return project_text_followers(filter_track(df, terms))


def _run_append(spark, rows: DataFrame, purpose, output, checkpoint, trigger, wait) -> DataFrame | StreamingQuery:
    out, ckpt = _paths(spark, purpose, output, checkpoint)
    query = start_append(rows, out, ckpt, trigger)
    if not wait:
        return query
    finish(query, trigger)
    return spark.read.schema(rows.schema).parquet(out)


def stream_keyword_monitor(
    spark: SparkSession,
    data_dir: str,
    keyword: str = "Deal",
    source: str | None = None,
    output: str | None = None,
    checkpoint: str | None = None,
    trigger: dict = DEFAULT_TRIGGER,
    wait: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Text of every landed record containing the keyword in exact case.

    Runs on one-second micro-batches by default; with ``wait`` it stops once it
    has caught up with the landed files and returns what the sink holds.
    """
    stream = feed_stream(spark, source or data_dir, max_files_per_trigger=max_files_per_trigger)
    return _run_append(spark, keyword_matches(stream, keyword), "keyword_monitor", output, checkpoint, trigger, wait)


def stream_text_followers(
    spark: SparkSession,
    data_dir: str,
    terms: Sequence[str] = ("deal",),
    source: str | None = None,
    output: str | None = None,
    checkpoint: str | None = None,
    trigger: dict = DRAIN,
    wait: bool = True,
    max_files_per_trigger: int | None = None,
):
    """(text, author follower count) of every landed record matching tracked terms."""
    stream = feed_stream(spark, source or data_dir, max_files_per_trigger=max_files_per_trigger)
    rows = tracked_text_followers(stream, list(terms))
    return _run_append(spark, rows, "text_followers", output, checkpoint, trigger, wait)


# --- running aggregates -----------------------------------------------------


def _run_keyed(spark, rows: DataFrame, key, purpose, output, checkpoint, trigger, wait):
    out, ckpt = _paths(spark, purpose, output, checkpoint)
    query = start_keyed_updates(rows, out, ckpt, trigger)
    if not wait:
        return query
    finish(query, trigger)
    return read_keyed_updates(spark, out, key, schema=rows.schema)


def _run_counts(spark, stream: DataFrame, count, value, purpose, output, checkpoint, trigger, wait):
    """Counts per window that take in every record, however late its file lands."""
    out, ckpt = _paths(spark, purpose, output, checkpoint)
    query = start_batch_counts(stream, count, out, ckpt, trigger)
    if not wait:
        return query
    finish(query, trigger)
    return read_batch_counts(spark, out, value, count(stream).schema)


def language_counts(df: DataFrame) -> DataFrame:
    """Records per reported language, repeats included (one state row per language)."""
    return df.groupBy("lang").agg(F.count(F.lit(1)).alias("n"))


def stream_language_counts(
    spark: SparkSession, data_dir: str, source=None, output=None, checkpoint=None, trigger=DRAIN, wait: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Running number of landed records per reported language."""
    stream = feed_stream(spark, source or data_dir, max_files_per_trigger=max_files_per_trigger)
    return _run_keyed(spark, language_counts(stream), ["lang"], "language_counts", output, checkpoint, trigger, wait)


def keyword_minute_counts(df: DataFrame, keyword: str) -> DataFrame:
    """Matching records per UTC minute of arrival."""
    rows = _arrival(df).filter(contains_ci("text", keyword))
    counts = rows.groupBy(F.window("ts", "1 minute")).agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.col("window.start").alias("window_start"), "n")


def stream_keyword_minute_counts(
    spark: SparkSession, data_dir: str, keyword: str = "deal",
    source=None, output=None, checkpoint=None, trigger=DRAIN, wait: bool = True, max_files_per_trigger: int | None = None,
):
    """Per minute of arrival, landed records mentioning the keyword in any case."""
    stream = feed_stream(spark, source or data_dir, max_files_per_trigger=max_files_per_trigger)
    count = partial(keyword_minute_counts, keyword=keyword)
    return _run_counts(spark, stream, count, "n", "keyword_minute_counts", output, checkpoint, trigger, wait)


def notice_minute_counts(df: DataFrame) -> DataFrame:
    """Notices per UTC minute of arrival and kind."""
    counts = _arrival(df).groupBy(F.window("ts", "1 minute"), "kind").agg(
        F.count(F.lit(1)).alias("n")
    )
    return counts.select(F.col("window.start").alias("window_start"), "kind", "n")


def stream_notice_monitor(
    spark: SparkSession, data_dir: str,
    source=None, output=None, checkpoint=None, trigger=DRAIN, wait: bool = True, max_files_per_trigger: int | None = None,
):
    """Per minute of arrival, landed notices of each kind."""
    stream = notice_stream(spark, source or data_dir, max_files_per_trigger=max_files_per_trigger)
    return _run_counts(spark, stream, notice_minute_counts, "n", "notice_monitor", output, checkpoint, trigger, wait)


def keyword_window_counts(df: DataFrame, keyword: str) -> DataFrame:
    """Keyword mentions per five-minute arrival window."""
    rows = _arrival(df).filter(contains_ci("text", keyword))
    counts = rows.groupBy(F.window("ts", "5 minutes")).agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "n")


def stream_keyword_alerts(
    spark: SparkSession, data_dir: str, keyword: str = "deal", threshold: int = 3,
    source=None, output=None, checkpoint=None, trigger=DRAIN, wait: bool = True,
    max_files_per_trigger: int | None = None,
):
    """An alert per five-minute window in which the keyword reaches the threshold.

    Alerts are written as soon as a window has reached it, to ``alerts`` in the output
    folder; later mentions write the window again with its new count.
    """
    stream = feed_stream(spark, source or data_dir, max_files_per_trigger=max_files_per_trigger)
    count = partial(keyword_window_counts, keyword=keyword)
    out, ckpt = _paths(spark, "keyword_alerts", output, checkpoint)
    query = start_threshold_alerts(stream, count, "n", threshold, out, ckpt, trigger)
    if not wait:
        return query
    finish(query, trigger)
    return read_keyed_updates(spark, f"{out}/alerts", ["window_start"], schema=count(stream).schema)


def hashtag_window_counts(df: DataFrame) -> DataFrame:
    """Records per (one-hour window sliding by 15 minutes, lower-cased tag)."""
    rows = _arrival(df).select("ts", F.explode(lowered_tags("hashtags")).alias("hashtag"))
    counts = rows.groupBy(F.window("ts", "1 hour", "15 minutes"), "hashtag").agg(
        F.count(F.lit(1)).alias("n")
    )
    return counts.select(F.col("window.start").alias("window_start"), "hashtag", "n")


def stream_hashtag_trends(
    spark: SparkSession, data_dir: str, k: int = 5,
    source=None, output=None, checkpoint=None, trigger=DRAIN, wait: bool = True, max_files_per_trigger: int | None = None,
):
    """Top ``k`` hashtags per sliding one-hour arrival window.

    The sink holds each micro-batch's counts per window and tag; the ranking
    runs on their sums.
    """
    stream = feed_stream(spark, source or data_dir, max_files_per_trigger=max_files_per_trigger)
    counts = _run_counts(spark, stream, hashtag_window_counts, "n", "hashtag_trends", output, checkpoint, trigger, wait)
    if not wait:
        return counts
    ranked = top_k_per_group(counts, ["window_start"], [F.desc("n"), F.asc("hashtag")], k)
    return ranked.select("window_start", "rank", "hashtag", "n")


def hashtag_first_arrivals(df: DataFrame) -> DataFrame:
    """(hashtag, first_seen_ms): the first arrival of each lower-cased tag."""
    tags = df.select("received_ms", F.explode(lowered_tags("hashtags")).alias("hashtag"))
    return tags.groupBy("hashtag").agg(F.min("received_ms").alias("first_seen_ms"))


def stream_hashtag_first_seen(
    spark: SparkSession, data_dir: str,
    source=None, output=None, checkpoint=None, trigger=DRAIN, wait: bool = True, max_files_per_trigger: int | None = None,
):
    """First arrival of every hashtag in the landed feed, in whatever order its files land.

    The sink holds each micro-batch's first arrivals; the smallest one of a tag counts.
    """
    out, ckpt = _paths(spark, "hashtag_first_seen", output, checkpoint)
    stream = feed_stream(spark, source or data_dir, max_files_per_trigger=max_files_per_trigger)
    query = start_batch_counts(stream, hashtag_first_arrivals, out, ckpt, trigger)
    if not wait:
        return query
    finish(query, trigger)
    rows = read_batch_rows(spark, out, "hashtag string, first_seen_ms long")
    return rows.groupBy("hashtag").agg(F.min("first_seen_ms").alias("first_seen_ms"))


def watch_term_counts(df: DataFrame, terms: DataFrame) -> DataFrame:
    """Matching records per watched term, counted from the moment it was added."""
    t = terms.select(
        "term_id",
        F.col("term").alias("_term"),
        F.lower("term").alias("_term_low"),
        F.col("case_sensitive").alias("_cs"),
        F.col("lang").alias("_term_lang"),
        epoch_millis("added_at").alias("_added_ms"),
    )
    rule = term_matches(
        "text", "lang", "_term", "_cs", "_term_lang", lowered_text="_low_text", lowered_term="_term_low"
    ) & (F.col("received_ms") >= F.col("_added_ms"))
    records = df.withColumn("_low_text", F.lower("text"))
    matched = records.join(bounded_broadcast(t), rule, "inner")
    return matched.groupBy("term_id").agg(F.count(F.lit(1)).alias("n"))


def stream_watch_term_counts(
    spark: SparkSession, data_dir: str, source=None, output=None, checkpoint=None, trigger=DRAIN, wait: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Running matches per watched term over the landed feed."""
    stream = feed_stream(spark, source or data_dir, max_files_per_trigger=max_files_per_trigger)
    rows = watch_term_counts(stream, read_table(spark, data_dir, "watch_terms"))
    return _run_keyed(spark, rows, ["term_id"], "watch_term_counts", output, checkpoint, trigger, wait)


def follower_max(df: DataFrame) -> DataFrame:
    """Largest follower count seen per author (null when every count was null)."""
    return df.filter(F.col("author").isNotNull()).groupBy(F.col("author.id").alias("author_id")).agg(
        F.max("author.followers_count").alias("max_followers")
    )


def stream_follower_max(
    spark: SparkSession, data_dir: str, source=None, output=None, checkpoint=None, trigger=DRAIN, wait: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Running largest follower count of every author in the landed feed."""
    stream = feed_stream(spark, source or data_dir, max_files_per_trigger=max_files_per_trigger)
    return _run_keyed(spark, follower_max(stream), ["author_id"], "follower_max", output, checkpoint, trigger, wait)


def source_app_counts(df: DataFrame) -> DataFrame:
    """Records per client application, repeats included (one state row per application)."""
    return df.groupBy("source").agg(F.count(F.lit(1)).alias("n"))


def stream_source_app_counts(
    spark: SparkSession, data_dir: str, source=None, output=None, checkpoint=None, trigger=DRAIN,
    wait: bool = True, max_files_per_trigger: int | None = None,
):
    """Running number of landed records per client application."""
    stream = feed_stream(spark, source or data_dir, max_files_per_trigger=max_files_per_trigger)
    return _run_keyed(spark, source_app_counts(stream), ["source"], "source_app_counts", output, checkpoint, trigger, wait)


def late_arrival_minute_counts(
    df: DataFrame, threshold_ms: int = 3_600_000
) -> DataFrame:
    """Per UTC minute of arrival, deliveries that came more than ``threshold_ms`` after posting."""
    lag = F.col("received_ms") - epoch_millis("created_at")
    rows = _arrival(df).filter(lag > F.lit(int(threshold_ms)))
    counts = rows.groupBy(F.window("ts", "1 minute")).agg(F.count(F.lit(1)).alias("n_late"))
    return counts.select(F.col("window.start").alias("window_start"), "n_late")


def stream_late_arrival_monitor(
    spark: SparkSession, data_dir: str, threshold_ms: int = 3_600_000,
    source=None, output=None, checkpoint=None, trigger=DRAIN, wait: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Per minute of arrival, landed deliveries that arrived late (repeats included)."""
    stream = feed_stream(spark, source or data_dir, max_files_per_trigger=max_files_per_trigger)
    count = partial(late_arrival_minute_counts, threshold_ms=threshold_ms)
    return _run_counts(spark, stream, count, "n_late", "late_arrivals", output, checkpoint, trigger, wait)


# Reference SQL (DuckDB) for the drained jobs above with default parameters.


def _low(x: str) -> str:
    return f"lower(replace({x}, 'İ', 'i' || chr(775)))"


_MINUTE = "to_timestamp((received_ms // 60000) * 60) AT TIME ZONE 'UTC'"

STREAM_KEYWORD_MONITOR_SQL = "SELECT seq, text FROM status_feed WHERE contains(text, 'Deal')"

STREAM_TEXT_FOLLOWERS_SQL = f"""
SELECT seq, text, author.followers_count AS followers_count FROM status_feed
WHERE contains({_low('text')}, lower('deal'))
"""

STREAM_LANGUAGE_COUNTS_SQL = "SELECT lang, count(*) AS n FROM status_feed GROUP BY lang"

STREAM_KEYWORD_MINUTE_COUNTS_SQL = f"""
SELECT {_MINUTE} AS window_start, count(*) AS n FROM status_feed
WHERE contains({_low('text')}, lower('deal')) GROUP BY window_start
"""

STREAM_NOTICE_MONITOR_SQL = f"""
SELECT {_MINUTE} AS window_start, kind, count(*) AS n FROM feed_notices GROUP BY window_start, kind
"""

STREAM_KEYWORD_ALERTS_SQL = f"""
SELECT to_timestamp((received_ms // 300000) * 300) AT TIME ZONE 'UTC' AS window_start,
       to_timestamp((received_ms // 300000) * 300 + 300) AT TIME ZONE 'UTC' AS window_end,
       count(*) AS n
FROM status_feed WHERE contains({_low('text')}, lower('deal'))
GROUP BY ALL HAVING count(*) >= 3
"""

STREAM_HASHTAG_TRENDS_SQL = f"""
WITH tags AS (
  SELECT DISTINCT rid, received_ms, {_low('h')} AS hashtag
  FROM (SELECT row_number() OVER () AS rid, received_ms, unnest(hashtags) AS h FROM status_feed)
  WHERE h IS NOT NULL
), win AS (
  SELECT to_timestamp(((received_ms // 900000) - k) * 900) AT TIME ZONE 'UTC' AS window_start, hashtag
  FROM tags, range(0, 4) AS r(k)
), c AS (
  SELECT window_start, hashtag, count(*) AS n FROM win GROUP BY ALL
)
SELECT window_start, CAST(rank AS INT) AS rank, hashtag, n FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, hashtag) AS rank FROM c)
WHERE rank <= 5
"""

STREAM_WATCH_TERM_COUNTS_SQL = f"""
SELECT w.term_id, count(*) AS n FROM status_feed s JOIN watch_terms w
  ON (CASE WHEN w.case_sensitive THEN contains(s.text, w.term)
           ELSE contains({_low('s.text')}, {_low('w.term')}) END)
 AND (w.lang IS NULL OR s.lang = w.lang)
 AND s.received_ms >= epoch_ms(w.added_at)
GROUP BY w.term_id
"""

STREAM_FOLLOWER_MAX_SQL = """
SELECT author.id AS author_id, max(author.followers_count) AS max_followers
FROM status_feed WHERE author IS NOT NULL GROUP BY author.id
"""

STREAM_LATE_ARRIVAL_MONITOR_SQL = f"""
SELECT {_MINUTE} AS window_start, count(*) AS n_late FROM status_feed
WHERE received_ms - epoch_us(created_at) // 1000 > 3600000
GROUP BY window_start
"""

STREAM_SOURCE_APP_COUNTS_SQL = "SELECT source, count(*) AS n FROM status_feed GROUP BY source"

STREAM_HASHTAG_FIRST_SEEN_SQL = """
SELECT lower(replace(h, 'İ', 'i' || chr(775))) AS hashtag, min(received_ms) AS first_seen_ms
FROM (SELECT received_ms, unnest(hashtags) AS h FROM status_feed) WHERE h IS NOT NULL GROUP BY 1
"""
