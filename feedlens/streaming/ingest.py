"""Streaming ingestion of tracked feed records into the keyed post table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feedlens.plans.store import DEFAULT_TERMS, backfill_rows, fresh_namespace
from feedlens.sources.catalog import create_namespace, create_posts_table
from feedlens.sources.store import keyed_upsert, read_keyed
from feedlens.streaming.jobs import _paths
from feedlens.streaming.sinks import DRAIN, finish
from feedlens.streaming.sources import feed_stream

POST_KEY = ("id", "seq")


def _upsert_batch(table: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        keyed_upsert(batch.dropDuplicates(list(POST_KEY)), table, key=POST_KEY)

    return write


def stream_ingest(
    spark: SparkSession,
    data_dir: str,
    terms: Sequence[str] = DEFAULT_TERMS,
    namespace: str | None = None,
    table: str = "tweet",
    source: str | None = None,
    checkpoint: str | None = None,
    trigger: dict = DRAIN,
    wait: bool = True,
    max_files_per_trigger: int | None = None,
):
    """Flatten tracked landed records and upsert each micro-batch by (id, seq).

    The key keeps distinct records of one millisecond apart; a replayed batch
    re-appends rows that readers collapse, so a restart adds no visible row.
    Returns the stored table, resolved, once the stream has drained.
    """
    terms = list(terms)
    if not terms:
        raise ValueError("terms must be a non-empty list")
    ns, location = (namespace, None) if namespace else fresh_namespace(spark)
    full = f"{ns}.{table}"
    create_namespace(spark, ns, location)
    create_posts_table(spark, full)
    stream = feed_stream(spark, source or data_dir, max_files_per_trigger=max_files_per_trigger)
    rows = backfill_rows(stream, terms)
    _, ckpt = _paths(spark, "stream_ingest", None, checkpoint)
    query = (
        rows.writeStream.foreachBatch(_upsert_batch(full))
        .option("checkpointLocation", ckpt)
        .trigger(**trigger)
        .start()
    )
    if not wait:
        return query
    finish(query, trigger)
    return read_keyed(spark, full, key=POST_KEY)


def _low(x: str) -> str:
    return f"lower(replace({x}, 'İ', 'i' || chr(775)))"


# Reference SQL (DuckDB): the drained table with the default terms.
STREAM_INGEST_SQL = f"""
SELECT DISTINCT CAST(received_ms AS VARCHAR) AS id, seq,
       CASE WHEN author IS NULL THEN 'Undefined' ELSE author.name END AS user_name,
       text AS tweet_text,
       CASE WHEN place IS NULL THEN 'Undefined' ELSE place.country END AS country,
       coalesce(lang, 'Unknown') AS language
FROM status_feed
WHERE contains({_low('text')}, lower('That')) OR contains({_low('text')}, lower('elle'))
"""
