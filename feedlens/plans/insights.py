"""Further feed and post analytics: mentions, co-occurring hashtags, country mixes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.context import ensure_checkpoint_dir, scratch_path
from feedlens.functions.text import contains_ci
from feedlens.operators.aggregates import count_by
from feedlens.operators.hashtags import explode_tags
from feedlens.operators.ranking import top_k_per_group
from feedlens.plans.feed import statuses, write_table
from feedlens.plans.posts import resolved_posts

DAY_US = 86_400_000_000

# An @handle: letters, digits and underscores after an at sign.
_HANDLE = r"@(\w+)"


def mentioned_handles_daily(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most mentioned @handles per UTC day of posting.

    Handles are lower-cased and counted once per status (first deliveries).
    """
    st = statuses(spark, data_dir).filter(F.col("text").isNotNull())
    day = F.date_from_unix_date(F.floor(F.unix_micros("created_at") / F.lit(DAY_US)).cast("int"))
    handles = st.select(
        day.alias("day"),
        F.explode(
            F.array_distinct(F.transform(F.regexp_extract_all("text", F.lit(_HANDLE), 1), lambda h: F.lower(h)))
        ).alias("handle"),
    )
    counts = handles.groupBy("day", "handle").agg(F.count(F.lit(1)).alias("n_statuses"))
    ranked = top_k_per_group(counts, ["day"], [F.desc("n_statuses"), F.asc("handle")], k)
    return ranked.select("day", "rank", "handle", "n_statuses")


def keyword_cooccurring_hashtags(spark: SparkSession, data_dir: str, keyword: str = "deal") -> DataFrame:
    """Hashtags of statuses mentioning a keyword, with their share of those statuses."""
    ensure_checkpoint_dir(spark)
    # Counted and exploded below: de-duplicated once and written.
    st = statuses(spark, data_dir).filter(contains_ci("text", keyword)).select("status_id", "hashtags").checkpoint()
    tags = count_by(explode_tags(st), "hashtag", name="n_posts")
    n_matching = st.count()  # one scalar: the number of matching statuses
    return tags.select(
        "hashtag",
        "n_posts",
        (F.col("n_posts") / F.lit(float(n_matching) if n_matching else 1.0)).alias("share"),
    )


def country_language_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored posts per (country, language), with each pair's share of its country."""
    pairs = count_by(resolved_posts(spark, data_dir, ["country", "language"]), "country", "language")
    country_total = F.sum("n").over(Window.partitionBy("country"))
    return pairs.select("country", "language", "n", (F.col("n") / country_total).alias("share"))


def verified_author_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reported language: statuses with an author, those by verified authors, and the share."""
    st = statuses(spark, data_dir).filter(F.col("author").isNotNull())
    verified = F.coalesce(F.col("author.verified"), F.lit(False))
    return st.groupBy("lang").agg(
        F.count(F.lit(1)).alias("n_statuses"),
        F.count(F.when(verified, 1)).alias("n_verified"),
    ).withColumn("share", F.col("n_verified") / F.col("n_statuses"))


def _low(x: str) -> str:
    return f"lower(replace({x}, 'İ', 'i' || chr(775)))"


_FIRST = """
WITH s AS (
  SELECT * FROM status_feed
  QUALIFY row_number() OVER (PARTITION BY status_id ORDER BY received_ms, seq) = 1
)
"""

def author_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the authors who first posted in one week post in each later week.

    (cohort_week, weeks_later, n_authors, share); weeks start on Monday, UTC. Each author is
    reduced to the set of their weeks, so a busy one weighs no more than others.
    """
    # Day 0 of the epoch was a Thursday.
    week = F.floor((F.floor(F.unix_seconds("created_at") / 86_400) + 3) / 7)
    posted = statuses(spark, data_dir).select(F.col("author.id").alias("author_id"), week.alias("week"))
    weeks = posted.where(F.col("author_id").isNotNull()).groupBy("author_id").agg(F.collect_set("week").alias("weeks"))
    active = weeks.select(F.array_min("weeks").alias("cohort"), F.explode("weeks").alias("week"))
    counts = active.groupBy("cohort", (F.col("week") - F.col("cohort")).cast("int").alias("weeks_later")).agg(F.count(F.lit(1)).alias("n_authors"))
    # All of a cohort posted in its first week.
    size = F.max("n_authors").over(Window.partitionBy("cohort"))
    monday = F.date_from_unix_date((F.col("cohort") * 7 - 3).cast("int"))
    return counts.select(monday.alias("cohort_week"), "weeks_later", "n_authors", (F.col("n_authors") / size).alias("share"))


def fill_missing_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """(status_id, country_code, is_estimated): untagged statuses get their author's most frequent country.

    Ties go to the smallest code. Statuses stay without one if their author is unknown or never tagged any.
    """
    posted = statuses(spark, data_dir).select("status_id", F.col("author.id").alias("author_id"), F.col("place.country_code").alias("code"))
    # Counted and completed below: de-duplicated once and written.
    posted = write_table(posted, scratch_path(spark, "status-countries"))
    tagged = posted.where(F.col("code").isNotNull() & F.col("author_id").isNotNull())
    counts = tagged.groupBy("author_id", "code").agg(F.count(F.lit(1)).alias("n"))
    usual = counts.groupBy("author_id").agg(F.min(F.struct(-F.col("n"), F.col("code").alias("usual"))).alias("most")).select("author_id", "most.usual")
    # Only untagged statuses of a known author have something to look up.
    missing = F.col("code").isNull() & F.col("author_id").isNotNull()
    known = posted.where(~missing).select("status_id", F.col("code").alias("country_code"), F.lit(False).alias("is_estimated"))
    filled = posted.where(missing).join(usual, "author_id", "left")
    return known.unionByName(filled.select("status_id", F.col("usual").alias("country_code"), F.col("usual").isNotNull().alias("is_estimated")))


# Reference SQL (DuckDB) for the jobs above with default parameters.
MENTIONED_HANDLES_DAILY_SQL = _FIRST + f"""
, h AS (
  SELECT DISTINCT status_id, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day,
         {_low('m')} AS handle
  FROM (SELECT status_id, created_at, unnest(regexp_extract_all(text, '@(\\w+)', 1)) AS m
        FROM s WHERE text IS NOT NULL)
), c AS (SELECT day, handle, count(*) AS n_statuses FROM h GROUP BY day, handle)
SELECT day, CAST(rank AS INT) AS rank, handle, n_statuses FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY n_statuses DESC, handle) AS rank FROM c)
WHERE rank <= 10
"""

KEYWORD_COOCCURRING_HASHTAGS_SQL = _FIRST + f"""
, k AS (SELECT * FROM s WHERE contains({_low('text')}, lower('deal')))
, t AS (SELECT DISTINCT status_id, {_low('h')} AS hashtag
        FROM (SELECT status_id, unnest(hashtags) AS h FROM k) WHERE h IS NOT NULL)
SELECT hashtag, count(*) AS n_posts, count(*) / (SELECT count(*) FROM k) AS share
FROM t GROUP BY hashtag
"""

COUNTRY_LANGUAGE_MATRIX_SQL = """
WITH p AS (SELECT * FROM tweet QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)
SELECT country, language, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY country) AS share
FROM p GROUP BY country, language
"""

VERIFIED_AUTHOR_SHARE_SQL = _FIRST + """
SELECT lang, count(*) AS n_statuses,
       count(*) FILTER (WHERE coalesce(author.verified, false)) AS n_verified,
       (count(*) FILTER (WHERE coalesce(author.verified, false))) / count(*) AS share
FROM s WHERE author IS NOT NULL GROUP BY lang
"""

_FIRST_DELIVERIES = """
WITH s AS (
  SELECT *, author.id AS author_id, place.country_code AS code FROM status_feed
  QUALIFY row_number() OVER (PARTITION BY status_id ORDER BY received_ms, seq) = 1
)
"""
AUTHOR_RETENTION_SQL = _FIRST_DELIVERIES + """
, w AS (SELECT DISTINCT author_id, CAST(date_trunc('week', created_at AT TIME ZONE 'UTC') AS DATE) AS week
        FROM s WHERE author_id IS NOT NULL),
c AS (SELECT *, min(week) OVER (PARTITION BY author_id) AS cohort_week FROM w),
n AS (SELECT cohort_week, CAST((week - cohort_week) // 7 AS INT) AS weeks_later, count(*) AS n_authors FROM c GROUP BY ALL)
SELECT cohort_week, weeks_later, n_authors,
       n_authors / (SELECT count(DISTINCT author_id) FROM c WHERE c.cohort_week = n.cohort_week) AS share
FROM n
"""
FILL_MISSING_COUNTRIES_SQL = _FIRST_DELIVERIES + """
, u AS (
  SELECT author_id, code AS usual FROM s WHERE author_id IS NOT NULL AND code IS NOT NULL GROUP BY author_id, code
  QUALIFY row_number() OVER (PARTITION BY author_id ORDER BY count(*) DESC, code) = 1
)
SELECT status_id, coalesce(code, usual) AS country_code, code IS NULL AND usual IS NOT NULL AS is_estimated
FROM s LEFT JOIN u USING (author_id)
"""
