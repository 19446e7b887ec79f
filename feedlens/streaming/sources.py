"""Landed files as streams.

The feed and its notices land as Parquet files in a folder. A stream over the
folder binds the fixed schema (file streams never infer one) and picks up only
files, and files in folders, whose names match the table's pattern, so several
tables may share a landing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.schemas import SCHEMAS


def landed_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the files of one table landing in ``folder``.

    ``file_glob`` defaults to ``<table>*.parquet``; ``max_files_per_trigger``
    caps how many new files one micro-batch takes.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    # The pattern stands in the path, so that it may also match a folder of part files.
    return reader.parquet(f"{folder.rstrip('/')}/{file_glob or f'{table}*.parquet'}")


def feed_stream(spark: SparkSession, folder: str, **options) -> DataFrame:
    """The landed nested feed records as a stream."""
    return landed_stream(spark, folder, "status_feed", **options)


def notice_stream(spark: SparkSession, folder: str, **options) -> DataFrame:
    """The landed feed notices as a stream."""
    return landed_stream(spark, folder, "feed_notices", **options)
