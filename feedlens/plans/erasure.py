"""Erasing what given authors posted, with every copy that reposts made of it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.context import scratch_path
from feedlens.plans.feed import feed, write_table
from feedlens.schemas import STATUS_FEED

#: Authors whose deletion requests are carried out by default.
AUTHORS = (1_460_000_000_000_000_001, 1_500_000_000_000_007_932)


def erased_statuses(rows: DataFrame, author_ids: Sequence[int]) -> DataFrame:
    """(status_id) of the authors' statuses, their reposts, the reposts of those, and so on.

    Each round follows reposts of the statuses found last, and is written before the next.
    """
    spark, folder = rows.sparkSession, scratch_path(rows.sparkSession, "erased-statuses")
    read = spark.read.schema("status_id long")
    reposts = rows.where("retweeted_status_id is not null").select("status_id", F.col("retweeted_status_id").alias("of")).distinct()
    found, n = rows.where(F.col("author.id").isin(list(author_ids))).select("status_id").distinct(), 0
    while True:
        found.write.parquet(f"{folder}/round={n}")
        known, last = read.parquet(folder).select("status_id"), read.parquet(f"{folder}/round={n}")
        if last.isEmpty():
            return known
        copies = reposts.join(last.withColumnRenamed("status_id", "of"), "of", "left_semi").select("status_id").distinct()
        found, n = copies.join(known, "status_id", "left_anti"), n + 1


def erase_authors(spark: SparkSession, data_dir: str, author_ids: Sequence[int] = AUTHORS, output: str | None = None) -> DataFrame:
    """Write the feed without the authors' statuses and all reposts of them, and return it.

    A status goes with all of its rows, also redeliveries that lack the author. All other
    rows stay as they are, as often as they landed.
    """
    rows = feed(spark, data_dir)
    # A row without a status id can only go by its author.
    others = rows.where(~F.coalesce(F.col("author.id").isin(list(author_ids)), F.lit(False)))
    kept = others.join(erased_statuses(rows, author_ids), "status_id", "left_anti").select(*rows.columns)
    return write_table(kept, output or scratch_path(spark, "erased-feed"), STATUS_FEED)


# Reference SQL (DuckDB) for the default authors.
ERASE_AUTHORS_SQL = """
WITH RECURSIVE gone AS (
  SELECT status_id FROM status_feed WHERE author.id IN (1460000000000000001, 1500000000000007932)
  UNION
  SELECT f.status_id FROM status_feed f JOIN gone ON f.retweeted_status_id = gone.status_id
)
SELECT * FROM status_feed f WHERE NOT EXISTS (SELECT 1 FROM gone WHERE gone.status_id = f.status_id)
"""
