"""Text reports of the search jobs, written as text files and returned as lines.

A report is a table of (line_no, line). It is written as text, one line per
row in line order, to a folder the caller names (a fresh folder under the
checkpoint root by default).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.context import scratch_path
from feedlens.functions.posts import format_count_line, format_pair_line
from feedlens.functions.time import SEVEN_DAYS_MS
from feedlens.operators.aggregates import count_rows
from feedlens.operators.filters import filter_keyword_ci, filter_language
from feedlens.operators.numbering import number_rows
from feedlens.plans.posts import (
    DEFAULT_AS_OF_MS,
    language_ranking,
    recent_keyword_posts,
    resolved_posts,
)
from feedlens.plans.store import BATCH_INGEST_BACKFILL_SQL, DEFAULT_TERMS, batch_ingest_backfill

REPORT = T.StructType([T.StructField("line_no", T.IntegerType()), T.StructField("line", T.StringType())])


def write_report(lines: DataFrame, folder: str) -> None:
    """Write the report lines as text, in line order."""
    lines.orderBy("line_no").select("line").write.mode("errorifexists").text(folder)


def recent_keyword_report(
    spark: SparkSession,
    data_dir: str,
    keyword: str = "That",
    as_of_ms: int = DEFAULT_AS_OF_MS,
    window_ms: int = SEVEN_DAYS_MS,
    folder: str | None = None,
) -> DataFrame:
    """``SIZE n`` and then the author of each recent post mentioning the keyword.

    The matching names are written to a table first; the size line and the
    line numbers are computed from that stable copy, with names numbered in
    code point order. Sorting by name and key lets several tasks share the
    posts of one very active author.
    """
    posts = resolved_posts(spark, data_dir, ["user_name", "tweet_text"])
    names = recent_keyword_posts(posts, keyword, as_of_ms, window_ms).select(
        F.coalesce("user_name", F.lit("null")).alias("line"), "id"
    )
    staged = scratch_path(spark, "report_names")
    names.write.parquet(staged)
    stored = spark.read.parquet(staged)
    size = count_rows(stored).select(F.lit(0).alias("line_no"), format_count_line("n").alias("line"))
    lines = size.unionByName(number_rows(stored.orderBy("line", "id").select("line"), start=1))
    write_report(lines, folder or scratch_path(spark, "recent_keyword_report"))
    return lines


def keyword_language_report(
    spark: SparkSession,
    data_dir: str,
    keyword: str = "That",
    n_top: int = 10,
    language: str = "en",
    folder: str | None = None,
) -> DataFrame:
    """``SIZE n`` for the keyword in one language, then ``(language,count)`` lines."""
    posts = resolved_posts(spark, data_dir, ["language", "tweet_text"])
    size = count_rows(filter_keyword_ci(filter_language(posts, language), keyword)).select(
        F.lit(0).alias("line_no"), format_count_line("n").alias("line")
    )
    ranked = language_ranking(posts.select("id", "seq", "language"), n_top).select(
        F.col("rank").alias("line_no"), format_pair_line("language", "n").alias("line")
    )
    lines = size.unionByName(ranked)
    write_report(lines, folder or scratch_path(spark, "keyword_language_report"))
    return lines


def feed_to_reports(
    spark: SparkSession,
    data_dir: str,
    terms: Sequence[str] = DEFAULT_TERMS,
    keyword: str = "That",
    as_of_ms: int = DEFAULT_AS_OF_MS,
    window_ms: int = SEVEN_DAYS_MS,
    n_top: int = 10,
) -> DataFrame:
    """(report, line): both reports over a fresh post store filled from the landed feed.

    Every tracked record is a post of its own, also those that share an arrival time
    and with it their key. Lines come in any order.
    """
    posts = batch_ingest_backfill(spark, data_dir, terms)
    recent = recent_keyword_posts(posts, keyword, as_of_ms, window_ms)
    in_english = filter_keyword_ci(filter_language(posts, "en"), keyword)
    ranked = language_ranking(posts.select("id", "seq", "language"), n_top)
    parts = [
        ("recent", count_rows(recent).select(format_count_line("n").alias("line"))),
        ("recent", recent.select(F.coalesce("user_name", F.lit("null")).alias("line"))),
        ("language", count_rows(in_english).select(format_count_line("n").alias("line"))),
        ("language", ranked.select(format_pair_line("language", "n").alias("line"))),
    ]
    lines = [part.select(F.lit(name).alias("report"), "line") for name, part in parts]
    return reduce(DataFrame.unionAll, lines)


def _low(x: str) -> str:
    return f"lower(replace({x}, 'İ', 'i' || chr(775)))"


_RESOLVED = """
WITH p AS (
  SELECT *, CASE WHEN regexp_full_match(id, '\\s*[+-]?[0-9]+\\s*')
                 THEN try_cast(trim(id) AS BIGINT) END AS ms
  FROM tweet
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
)
"""

# Reference SQL (DuckDB): the size line and the multiset of name lines.
RECENT_KEYWORD_REPORT_SQL = _RESOLVED + f"""
, m AS (
  SELECT coalesce(user_name, 'null') AS line FROM p
  WHERE ms IS NOT NULL AND 1775001600000 - ms < 604800000
    AND contains({_low('tweet_text')}, lower('That'))
)
SELECT 0 AS line_no, 'SIZE ' || (SELECT count(*) FROM m) AS line
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY line) AS INT) AS line_no, line FROM m
"""

KEYWORD_LANGUAGE_REPORT_SQL = _RESOLVED + f"""
SELECT 0 AS line_no,
       'SIZE ' || (SELECT count(*) FROM p WHERE language = 'en'
                   AND contains({_low('tweet_text')}, lower('That'))) AS line
UNION ALL
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY n DESC, language ASC NULLS LAST) AS INT) AS line_no,
         '(' || coalesce(language, 'null') || ',' || n || ')' AS line
  FROM (SELECT language, count(*) AS n FROM p GROUP BY language)
  ORDER BY line_no LIMIT 10)
"""

FEED_TO_REPORTS_SQL = f"""
WITH p AS ({BATCH_INGEST_BACKFILL_SQL}),
m AS (
  SELECT coalesce(user_name, 'null') AS line FROM p
  WHERE 1775001600000 - CAST(id AS BIGINT) < 604800000 AND contains({_low('tweet_text')}, 'that')
)
SELECT 'recent' AS report, 'SIZE ' || (SELECT count(*) FROM m) AS line
UNION ALL SELECT 'recent', line FROM m
UNION ALL SELECT 'language', 'SIZE ' || (SELECT count(*) FROM p WHERE language = 'en' AND contains({_low('tweet_text')}, 'that'))
UNION ALL SELECT 'language', line FROM (
  SELECT '(' || language || ',' || count(*) || ')' AS line FROM p GROUP BY language
  ORDER BY count(*) DESC, language LIMIT 10)
"""
