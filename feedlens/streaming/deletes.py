"""Applying delete notices to the streamed statuses, whatever their order.

Statuses and delete notices are followed as two streams into two checkpointed
tables: the statuses and the tombstones. The live view is the first delivery
of each status without a tombstone, so a delete that lands before its status
still removes it, and repeated notices change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.context import scratch_path
from feedlens.operators.versions import first_delivery
from feedlens.schemas import STATUS_FEED
from feedlens.streaming.sinks import DRAIN, finish, start_append
from feedlens.streaming.sources import feed_stream, notice_stream


def tombstones(notices: DataFrame) -> DataFrame:
    """(status_id, received_ms) of delete notices."""
    deletes = notices.filter((F.col("kind") == "delete") & F.col("status_id").isNotNull())
    return deletes.select("status_id", "received_ms")


def live_statuses(status_rows: DataFrame, tombstone_rows: DataFrame) -> DataFrame:
    """First delivery of every status that no delete names."""
    live = first_delivery(status_rows).join(
        tombstone_rows.select("status_id").distinct(), "status_id", "left_anti"
    )
    return live.select(*status_rows.columns)


def stream_apply_deletes(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    folder: str | None = None,
    trigger: dict = DRAIN,
    wait: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Follow statuses and notices; return the statuses not announced as deleted."""
    base = folder or scratch_path(spark, "stream_deletes")
    landing = source or data_dir
    statuses_q = start_append(
        feed_stream(spark, landing, max_files_per_trigger=max_files_per_trigger),
        f"{base}/statuses",
        f"{base}/checkpoints/statuses",
        trigger,
    )
    tombs = tombstones(notice_stream(spark, landing, max_files_per_trigger=max_files_per_trigger))
    tombs_q = start_append(tombs, f"{base}/tombstones", f"{base}/checkpoints/tombstones", trigger)
    if not wait:
        return statuses_q, tombs_q
    finish(statuses_q, trigger)
    finish(tombs_q, trigger)
    status_rows = spark.read.schema(STATUS_FEED).parquet(f"{base}/statuses")
    tomb_rows = spark.read.schema("status_id long, received_ms long").parquet(f"{base}/tombstones")
    return live_statuses(status_rows, tomb_rows)


# Reference SQL (DuckDB): first deliveries without a delete notice.
STREAM_APPLY_DELETES_SQL = """
SELECT seq, status_id, received_ms, created_at, text, author, place, lang, hashtags,
       in_reply_to_status_id, retweeted_status_id, source
FROM status_feed
WHERE status_id NOT IN (SELECT status_id FROM feed_notices WHERE kind = 'delete' AND status_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY status_id ORDER BY received_ms, seq) = 1
"""
