"""What the feed did not deliver: silent periods and statuses that others point at."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators.sessions import previous_times
from feedlens.plans.feed import feed, statuses
from feedlens.sources.tables import read_table

#: Cells of time that are put in order together when outages are searched.
CELLS_TOGETHER = 1000


def feed_outages(spark: SparkSession, data_dir: str, min_silence_ms: int = 600_000) -> DataFrame:
    """(start_ms, end_ms) of periods longer than ``min_silence_ms`` without any status or notice.

    No outage fits into a cell of that length, so each cell's first and last arrival are
    all that matters. Their neighbours are found slice by slice, and only one row per
    slice is ordered as a whole.
    """
    tables = (feed(spark, data_dir), read_table(spark, data_dir, "feed_notices"))
    arrivals = tables[0].select("received_ms").unionAll(tables[1].select("received_ms"))
    width = max(1, int(min_silence_ms))
    cells = arrivals.groupBy(F.floor(F.col("received_ms") / width).alias("cell"))
    ends = cells.agg(F.min("received_ms").alias("first"), F.max("received_ms").alias("last"))
    times = ends.select(F.lit(0).alias("feed"), F.explode(F.array("first", "last")).alias("ms"))
    gaps = previous_times(times, "feed", "ms", width * CELLS_TOGETHER)
    return gaps.where(F.col("_t") - F.col("prev") > min_silence_ms).select(F.col("prev").alias("start_ms"), F.col("_t").alias("end_ms"))


def missing_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """(status_id, n_replies, n_reposts): statuses that replies or reposts name but the feed never had.

    References are counted before they meet the feed's ids, so a status that many
    point at is one row by then.
    """
    ways = F.array(
        F.struct(F.col("in_reply_to_status_id").alias("status_id"), F.lit(1).alias("reply"), F.lit(0).alias("repost")),
        F.struct(F.col("retweeted_status_id").alias("status_id"), F.lit(0).alias("reply"), F.lit(1).alias("repost")),
    )
    named = statuses(spark, data_dir).select(F.inline(ways)).where(F.col("status_id").isNotNull())
    counts = named.groupBy("status_id").agg(F.sum("reply").alias("n_replies"), F.sum("repost").alias("n_reposts"))
    return counts.join(feed(spark, data_dir).select("status_id"), "status_id", "left_anti")


# Reference SQL (DuckDB) for the jobs above with default parameters.
FEED_OUTAGES_SQL = """
WITH a AS (SELECT received_ms AS t FROM status_feed UNION SELECT received_ms FROM feed_notices),
g AS (SELECT lag(t) OVER (ORDER BY t) AS start_ms, t AS end_ms FROM a)
SELECT start_ms, end_ms FROM g WHERE end_ms - start_ms > 600000
"""
MISSING_STATUSES_SQL = """
WITH s AS (
  SELECT * FROM status_feed
  QUALIFY row_number() OVER (PARTITION BY status_id ORDER BY received_ms, seq) = 1
), r AS (
  SELECT in_reply_to_status_id AS status_id, 1 AS reply, 0 AS repost FROM s
  UNION ALL SELECT retweeted_status_id, 0, 1 FROM s
)
SELECT status_id, sum(reply)::BIGINT AS n_replies, sum(repost)::BIGINT AS n_reposts FROM r
WHERE status_id IS NOT NULL AND status_id NOT IN (SELECT status_id FROM status_feed)
GROUP BY status_id
"""
