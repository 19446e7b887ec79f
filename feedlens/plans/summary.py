"""The daily summary of the feed, kept up to date load by load.

The folder of a summary has two tables, and a load only adds to them:

- ``statuses``: the statuses that each load was the first to deliver;
- ``days``: new summary rows for the days on which those were posted.

A day's row of the latest load is valid, so days without new statuses stay as they
are. A load counts once its rows are in ``days``, which are written last as one file:
what a failed load left in ``statuses`` is never read.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.context import scratch_path
from feedlens.functions.time import MS_PER_DAY, epoch_millis, utc_day
from feedlens.operators.versions import first_delivery, pick_row
from feedlens.sources.tables import read_table

STATUSES = "status_id long, day date, author_id long, is_reply boolean, is_repost boolean, load string"
DAYS = "day date, n_posts long, n_authors long, n_replies long, n_reposts long, number long, load string"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:  # before the first load
        return spark.createDataFrame([], schema)


def summarize_days(statuses: DataFrame) -> DataFrame:
    """One summary row per day of posting."""
    return statuses.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_distinct("author_id").alias("n_authors"),
        F.count_if("is_reply").alias("n_replies"),
        F.count_if("is_repost").alias("n_reposts"),
    )


def load_feed(folder: str, records: DataFrame) -> int:
    """Take newly arrived feed records into the summary in ``folder``; returns the number of new statuses.

    Loads must come in the order of arrival, one at a time. Statuses that an earlier load
    had add nothing, so loading records again changes nothing. Status ids grow with the
    time of posting: files of earlier loads whose ids are all smaller are skipped by
    their statistics.
    """
    spark = records.sparkSession
    done = _read(spark, f"{folder}/days", DAYS)
    loads = {r.load: r.number for r in done.select("load", "number").distinct().collect()}
    known = _read(spark, f"{folder}/statuses", STATUSES).where(F.col("load").isin(list(loads)))
    posted = first_delivery(records).select(
        "status_id",
        utc_day(epoch_millis("created_at")).alias("day"),
        F.col("author.id").alias("author_id"),
        F.col("in_reply_to_status_id").isNotNull().alias("is_reply"),
        F.col("retweeted_status_id").isNotNull().alias("is_repost"),
    )
    least = records.agg(F.min("status_id")).first()[0]
    if least is None:
        return 0
    load = uuid.uuid4().hex
    seen = known.where(F.col("status_id") >= least).select("status_id")
    path = f"{folder}/statuses/load={load}"
    posted.join(seen, "status_id", "left_anti").sortWithinPartitions("status_id").write.parquet(path)
    new = spark.read.schema(STATUSES).parquet(path).drop("load")
    touched = {r.day: r.n for r in new.groupBy("day").agg(F.count(F.lit(1)).alias("n")).collect()}
    if touched:
        every = known.drop("load").where(F.col("day").isin(list(touched))).unionByName(new)
        rows = summarize_days(every).withColumn("number", F.lit(max(loads.values(), default=0) + 1).cast("long"))
        rows.coalesce(1).write.parquet(f"{folder}/days/load={load}")
    return sum(touched.values())


def read_summary(spark: SparkSession, folder: str) -> DataFrame:
    """(day, n_posts, n_authors, n_replies, n_reposts): the summary after the last load."""
    latest = pick_row(_read(spark, f"{folder}/days", DAYS), ["day"], ["number"], latest=True)
    return latest.drop("number", "load")


def daily_feed_summary(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Load the feed one arrival day after the other, oldest first, and return the summary table."""
    folder = folder or scratch_path(spark, "daily-summary")
    feed = read_table(spark, data_dir, "status_feed")
    arrived = F.floor(F.col("received_ms") / MS_PER_DAY)
    for row in feed.select(arrived.alias("day")).distinct().orderBy("day").collect():
        start = row.day * MS_PER_DAY
        load_feed(folder, feed.where((F.col("received_ms") >= start) & (F.col("received_ms") < start + MS_PER_DAY)))
    return read_summary(spark, folder)


# Reference SQL (DuckDB): one computation over all rows.
DAILY_FEED_SUMMARY_SQL = """
WITH s AS (
  SELECT * FROM status_feed
  QUALIFY row_number() OVER (PARTITION BY status_id ORDER BY received_ms, seq) = 1
)
SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_posts,
       count(DISTINCT author.id) AS n_authors, count(in_reply_to_status_id) AS n_replies,
       count(retweeted_status_id) AS n_reposts
FROM s GROUP BY day
"""
