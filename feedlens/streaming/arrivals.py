"""Jobs whose results depend on what arrived before, from files that land in any order.

Whether a delivery repeats an earlier one, or continues a burst, can change with a
record that lands hours later. No stream state could tell how late that may be, so the
stream keeps none: each micro-batch appends the few columns that decide to a
checkpointed table, and every record takes its place by arrival time when the table
is read. Late and re-landed files thus give the same result as one batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.operators.sessions import sessionize
from feedlens.streaming.jobs import _paths
from feedlens.streaming.sinks import DRAIN, finish, read_batch_rows, start_batch_counts
from feedlens.streaming.sources import feed_stream

HOUR_MS = 3_600_000
HALF_HOUR_MS = 1_800_000

DELIVERIES = "seq long, status_id long, received_ms long, text string"
ARRIVALS = "author_id long, seq long, received_ms long"


def _run(spark, stream: DataFrame, reduce, purpose, output, checkpoint, trigger, wait, schema):
    out, ckpt = _paths(spark, purpose, output, checkpoint)
    query = start_batch_counts(stream, reduce, out, ckpt, trigger)
    if not wait:
        return query
    finish(query, trigger)
    return read_batch_rows(spark, out, schema)


# --- redeliveries within an hour ------------------------------------------------


def _repeats_earlier(window_ms: int):
    """Whether a delivery comes at most ``window_ms`` after the one before it."""
    order = Window.partitionBy("status_id").orderBy("received_ms", "seq")
    gap = F.col("received_ms") - F.lag("received_ms").over(order)
    return F.coalesce(gap <= F.lit(int(window_ms)), F.lit(False))


def reduce_deliveries(rows: DataFrame, window_ms: int = HOUR_MS) -> DataFrame:
    """One row per record. What repeats an earlier delivery loses its text: it can only make others repeats."""
    once = rows.select("seq", "status_id", "received_ms", "text").dropDuplicates(["seq"])
    marked = once.withColumn("repeats", _repeats_earlier(window_ms))
    return marked.select("seq", "status_id", "received_ms", F.when(~F.col("repeats"), F.col("text")).alias("text"))


def passed_deliveries(rows: DataFrame, window_ms: int = HOUR_MS) -> DataFrame:
    """The deliveries that don't come at most ``window_ms`` after an earlier one of their status.

    ``rows`` are those of :func:`reduce_deliveries`, of any number of batches. Every
    earlier delivery counts, passed or not; copies of a record pass at most once.
    """
    once = rows.groupBy("seq", "status_id", "received_ms").agg(F.max("text").alias("text"))
    return once.withColumn("repeats", _repeats_earlier(window_ms)).where(~F.col("repeats")).drop("repeats")


def stream_dedup_statuses(
    spark: SparkSession, data_dir: str, window_ms: int = HOUR_MS,
    source=None, output=None, checkpoint=None, trigger=DRAIN, wait: bool = True, max_files_per_trigger: int | None = None,
):
    """Pass the landed feed through without redeliveries within ``window_ms``.

    With ``wait=False`` the running query is returned; :func:`passed_deliveries` of
    what its output holds (:func:`~feedlens.streaming.sinks.read_batch_rows`) is the result so far.
    """
    stream = feed_stream(spark, source or data_dir, max_files_per_trigger=max_files_per_trigger)
    reduce = lambda batch: reduce_deliveries(batch, window_ms)
    rows = _run(spark, stream, reduce, "dedup_statuses", output, checkpoint, trigger, wait, DELIVERIES)
    return passed_deliveries(rows, window_ms) if wait else rows


# --- sessions of arrivals -------------------------------------------------------


def author_arrivals(rows: DataFrame) -> DataFrame:
    """(author_id, seq, received_ms) of each record with an author, once."""
    authored = rows.where(F.col("author").isNotNull())
    return authored.select(F.col("author.id").alias("author_id"), "seq", "received_ms").dropDuplicates(["seq"])


def author_sessions(arrivals: DataFrame, gap_ms: int = HALF_HOUR_MS) -> DataFrame:
    """Sessions of arrivals per author, split at ``gap_ms`` or more of silence; they end ``gap_ms`` after the last arrival.

    A busy author's arrivals are spread over tasks by time.
    """
    found = sessionize(arrivals.dropDuplicates(["seq"]), "author_id", "received_ms", gap_ms, inclusive=True)
    return found.select(
        "author_id", F.col("start").alias("session_start_ms"), (F.col("end") + F.lit(int(gap_ms))).alias("session_end_ms"), F.col("n").alias("n_rows")
    )


def stream_author_sessions(
    spark: SparkSession, data_dir: str, gap_ms: int = HALF_HOUR_MS,
    source=None, output=None, checkpoint=None, trigger=DRAIN, wait: bool = True, max_files_per_trigger: int | None = None,
):
    """Per author, bursts of arrivals in the landed feed.

    With ``wait=False`` the running query is returned; :func:`author_sessions` of what
    its output holds (:func:`~feedlens.streaming.sinks.read_batch_rows`) are the sessions so far.
    """
    stream = feed_stream(spark, source or data_dir, max_files_per_trigger=max_files_per_trigger)
    rows = _run(spark, stream, author_arrivals, "author_sessions", output, checkpoint, trigger, wait, ARRIVALS)
    return author_sessions(rows, gap_ms) if wait else rows


# Reference SQL (DuckDB) for the drained jobs above with default parameters.

STREAM_DEDUP_STATUSES_SQL = """
WITH d AS (SELECT DISTINCT seq, status_id, received_ms, text FROM status_feed)
SELECT * FROM d r
WHERE NOT EXISTS (
  SELECT 1 FROM d e
  WHERE e.status_id = r.status_id AND (e.received_ms, e.seq) < (r.received_ms, r.seq)
    AND r.received_ms - e.received_ms <= 3600000)
"""

STREAM_AUTHOR_SESSIONS_SQL = """
WITH d AS (
  SELECT DISTINCT seq, author.id AS author_id, received_ms FROM status_feed WHERE author IS NOT NULL
), e AS (
  SELECT *, CASE WHEN received_ms - lag(received_ms) OVER w >= 1800000
                   OR lag(received_ms) OVER w IS NULL THEN 1 ELSE 0 END AS is_start
  FROM d WINDOW w AS (PARTITION BY author_id ORDER BY received_ms, seq)
), g AS (
  SELECT *, sum(is_start) OVER (PARTITION BY author_id ORDER BY received_ms, seq
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM e
)
SELECT author_id, min(received_ms) AS session_start_ms, max(received_ms) + 1800000 AS session_end_ms,
       count(*) AS n_rows
FROM g GROUP BY author_id, sid
"""
