"""What later writes changed in the stored posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.sources.tables import read_table

VALUES = ("user_name", "tweet_text", "country", "language")


def stored_post_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id, seq, column_name, old_value, new_value): every value that a version changed.

    Each version is compared with the one before it, exactly: case, white space and an
    empty text against null all count. Copies of a write count once.
    """
    writes = read_table(spark, data_dir, "tweet").select("id", "seq", *VALUES)
    in_order = Window.partitionBy("id").orderBy("seq")
    # Plain columns only: a struct of them would be shuffled as well. Copies of a write stand next
    # to each other in this order, so they drop out without a shuffle of their own.
    before = [F.lag(c).over(in_order).alias(f"old_{c}") for c in ("seq", *VALUES)]
    later = writes.select("*", F.row_number().over(in_order).alias("place"), *before).where("place > 1 and not seq <=> old_seq")
    values = [F.struct(F.lit(c).alias("column_name"), F.col(f"old_{c}").alias("old_value"), F.col(c).alias("new_value")) for c in VALUES]
    return later.select("id", "seq", F.inline(F.array(*values))).where(~F.col("old_value").eqNullSafe(F.col("new_value")))


# Reference SQL (DuckDB).
STORED_POST_CHANGES_SQL = """
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq) AS version
  FROM (SELECT DISTINCT ON (id, seq) id, seq, user_name, tweet_text, country, language FROM tweet)
), p AS (
  SELECT b.id, b.seq, unnest(['user_name', 'tweet_text', 'country', 'language']) AS column_name,
         unnest([a.user_name, a.tweet_text, a.country, a.language]) AS old_value,
         unnest([b.user_name, b.tweet_text, b.country, b.language]) AS new_value
  FROM v a JOIN v b ON a.id IS NOT DISTINCT FROM b.id AND b.version = a.version + 1
)
SELECT * FROM p WHERE old_value IS DISTINCT FROM new_value
"""
