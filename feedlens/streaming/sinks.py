"""Checkpointed sinks and the runner that drives a stream.

Three sink shapes cover every job:

- append: each output row is final when emitted; a Parquet file sink with a
  checkpoint, so a restart neither repeats nor skips rows.
- keyed updates: a stateful aggregation emits the new value of every group it
  changed in a micro-batch; ``foreachBatch`` appends those rows tagged with
  the batch id, and readers keep the row of the latest batch per key. A
  replayed batch writes the same rows under the same id, so nothing a reader
  sees changes, and Spark's state store only holds groups the watermark has
  not yet closed.
- batch counts: each micro-batch is counted on its own and its counts are
  appended, tagged with the batch id; readers add them up. No state is kept
  and no watermark needed, so records count however late they land.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from feedlens.operators.versions import pick_row

# Micro-batch interval of the long-running monitors.
DEFAULT_TRIGGER = {"processingTime": "1 second"}

# Process everything that has landed, then stop: the finite runs of a job.
DRAIN = {"availableNow": True}

BATCH_COL = "_batch_id"


def start_append(
    df: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    fmt: str = "parquet",
    name: str | None = None,
) -> StreamingQuery:
    """Append the stream's rows to files at ``path``, checkpointed."""
    writer = (
        df.writeStream.outputMode("append")
        .format(fmt)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
    )
    if name:
        writer = writer.queryName(name)
    return writer.start()


def _append_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH_COL, F.lit(batch_id).cast("long")).write.mode("append").parquet(path)

    return write


def start_keyed_updates(
    df: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    output_mode: str = "update",
    name: str | None = None,
) -> StreamingQuery:
    """Append each micro-batch's changed groups, tagged with the batch id."""
    writer = (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(_append_batch(path))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
    )
    if name:
        writer = writer.queryName(name)
    return writer.start()


def start_batch_counts(
    df: DataFrame,
    count: Callable[[DataFrame], DataFrame],
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append ``count`` of each micro-batch, tagged with the batch id."""
    write = _append_batch(path)
    return (
        df.writeStream.foreachBatch(lambda batch, batch_id: write(count(batch), batch_id))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def start_threshold_alerts(
    df: DataFrame, count: Callable[[DataFrame], DataFrame], value: str, threshold: int, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append an alert whenever a group's sum of ``value`` over all micro-batches has reached the threshold.

    ``path`` gets two tables: ``counts`` of each micro-batch, and ``alerts`` with the
    sums so far of those groups that the micro-batch has changed; the latest one of a
    group is valid (:func:`read_keyed_updates`).
    """
    schema = count(df).schema
    key = [c for c in schema.names if c != value]

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _append_batch(f"{path}/counts")(count(batch), batch_id)
        changed = _read_tagged(spark, f"{path}/counts", schema).where(F.col(BATCH_COL) == batch_id).select(*key).distinct()
        sums = read_batch_counts(spark, f"{path}/counts", value, schema).join(changed, key, "left_semi")
        _append_batch(f"{path}/alerts")(sums.where(F.col(value) >= F.lit(int(threshold))), batch_id)

    return df.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER)).start()


def _read_tagged(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """Rows with their batch id; None if no micro-batch has written any."""
    tagged = T.StructType([*schema.fields, T.StructField(BATCH_COL, T.LongType())])
    try:
        return spark.read.schema(tagged).parquet(path)
    except AnalysisException:
        return None


def read_batch_counts(spark: SparkSession, path: str, value: str, schema) -> DataFrame:
    """The sums of ``value`` over all batches written by :func:`start_batch_counts`.

    All other columns of ``schema`` are the key. A batch that was written again
    after a failure has equal rows under the same id and counts once.
    """
    rows = _read_tagged(spark, path, schema)
    if rows is None:
        return spark.createDataFrame([], schema)
    key = [c for c in schema.names if c != value]
    once = rows.groupBy(*key, BATCH_COL).agg(F.max(value).alias(value))
    return once.groupBy(*key).agg(F.sum(value).alias(value)).select(*schema.names)


def read_batch_rows(spark: SparkSession, path: str, schema) -> DataFrame:
    """All rows that :func:`start_batch_counts` has written, those of a batch written again included."""
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = _read_tagged(spark, path, schema)
    return spark.createDataFrame([], schema) if rows is None else rows.drop(BATCH_COL)


def read_keyed_updates(
    spark: SparkSession, path: str, key: Sequence[str], schema=None
) -> DataFrame:
    """The latest value of every group written by :func:`start_keyed_updates`."""
    rows = spark.read.parquet(path) if schema is None else _read_tagged(spark, path, schema)
    if rows is None:
        return spark.createDataFrame([], schema)
    return pick_row(rows, key, [BATCH_COL], latest=True).drop(BATCH_COL)


def drain(query: StreamingQuery) -> None:
    """Wait for a stream started with the ``DRAIN`` trigger; re-raise its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def finish(query: StreamingQuery, trigger: dict | None) -> None:
    """Let a stream catch up with everything that has landed, then stop it.

    A ``DRAIN`` stream stops by itself; one on an interval trigger keeps its
    interval until it is caught up and is then stopped between batches.
    """
    if (trigger or DEFAULT_TRIGGER).get("availableNow"):
        drain(query)
        return
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    err = query.exception()
    if err is not None:
        raise err


def compact_keyed_updates(
    spark: SparkSession, path: str, key: Sequence[str], output: str, schema=None
) -> DataFrame:
    """Write the latest value of every group to a new folder and return it.

    A long-running aggregate appends one small set of rows per micro-batch;
    readers can switch to the compacted copy (plus later batches) instead of
    resolving the whole history each time.
    """
    latest = read_keyed_updates(spark, path, key, schema=schema)
    latest.write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)
