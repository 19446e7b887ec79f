"""Jobs that apply or summarise the feed's side notices (``feed_notices``).

Deletes and geo scrubs are applied to the de-duplicated status table. Both are
set operations keyed on ids, so a notice that arrives before its status is
applied just the same, and repeated notices change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.context import scratch_path
from feedlens.functions.time import utc_day
from feedlens.plans.feed import statuses, write_table
from feedlens.schemas import PLACE, STATUS_FEED
from feedlens.sources.tables import read_table
from pyspark.sql import types as T


def notices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_notices")


def deleted_ids(notice_rows: DataFrame) -> DataFrame:
    """Distinct status ids announced as deleted."""
    deletes = notice_rows.filter((F.col("kind") == "delete") & F.col("status_id").isNotNull())
    return deletes.select("status_id").distinct()


def drop_deleted(status_rows: DataFrame, notice_rows: DataFrame) -> DataFrame:
    """Statuses not named by any delete notice (an anti join on ``status_id``)."""
    return status_rows.join(deleted_ids(notice_rows), "status_id", "left_anti").select(
        *status_rows.columns
    )


def apply_deletion_notices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the status table without announced deletions and return it."""
    cleaned = drop_deleted(statuses(spark, data_dir), notices(spark, data_dir))
    out = output or scratch_path(spark, "statuses_without_deletes")
    return write_table(cleaned, out, STATUS_FEED)


def scrub_places(status_rows: DataFrame, notice_rows: DataFrame) -> DataFrame:
    """Null the place of statuses covered by a geo-scrub notice of their author.

    A user's notices collapse to the largest ``up_to_status_id``: a status is
    covered by some notice exactly when it is covered by that one.
    """
    scrubs = (
        notice_rows.filter((F.col("kind") == "scrub_geo") & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.max("up_to_status_id").alias("_up_to"))
    )
    joined = status_rows.join(scrubs, F.col("author.id") == F.col("user_id"), "left")
    covered = F.coalesce(F.col("_up_to") >= F.col("status_id"), F.lit(False))
    place = F.when(covered, F.lit(None).cast(PLACE)).otherwise(F.col("place"))
    return joined.select(*[place.alias(c) if c == "place" else F.col(c) for c in status_rows.columns])


def apply_geo_scrub(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write (status_id, place) with scrubbed places blanked and return it."""
    scrubbed = scrub_places(statuses(spark, data_dir), notices(spark, data_dir))
    out = output or scratch_path(spark, "statuses_geo_scrubbed")
    schema = T.StructType([T.StructField("status_id", T.LongType()), T.StructField("place", PLACE)])
    return write_table(scrubbed.select("status_id", "place"), out, schema)


def notice_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notices per UTC day and kind, repeats included."""
    rows = notices(spark, data_dir).select(utc_day("received_ms").alias("day"), "kind")
    return rows.groupBy("day", "kind").agg(F.count(F.lit(1)).alias("n"))


def track_limit_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day, the largest count of statuses withheld by the rate limit."""
    limits = notices(spark, data_dir).filter(
        (F.col("kind") == "limit") & F.col("undelivered").isNotNull()
    )
    return limits.groupBy(utc_day("received_ms").alias("day")).agg(
        F.max("undelivered").alias("max_undelivered"), F.count(F.lit(1)).alias("n_notices")
    )


_FIRST = """
WITH s AS (
  SELECT * FROM status_feed
  QUALIFY row_number() OVER (PARTITION BY status_id ORDER BY received_ms, seq) = 1
)
"""

APPLY_DELETION_NOTICES_SQL = _FIRST + """
SELECT * FROM s
WHERE status_id NOT IN (SELECT status_id FROM feed_notices
                        WHERE kind = 'delete' AND status_id IS NOT NULL)
"""

APPLY_GEO_SCRUB_SQL = _FIRST + """
SELECT s.status_id,
       CASE WHEN EXISTS (SELECT 1 FROM feed_notices n
                         WHERE n.kind = 'scrub_geo' AND n.user_id = s.author.id
                           AND n.up_to_status_id >= s.status_id)
            THEN NULL ELSE s.place END AS place
FROM s
"""

NOTICE_DAILY_COUNTS_SQL = """
SELECT CAST(to_timestamp(received_ms // 1000) AT TIME ZONE 'UTC' AS DATE) AS day, kind, count(*) AS n
FROM feed_notices GROUP BY day, kind
"""

TRACK_LIMIT_PEAKS_SQL = """
SELECT CAST(to_timestamp(received_ms // 1000) AT TIME ZONE 'UTC' AS DATE) AS day,
       max(undelivered) AS max_undelivered, count(*) AS n_notices
FROM feed_notices WHERE kind = 'limit' AND undelivered IS NOT NULL GROUP BY day
"""
