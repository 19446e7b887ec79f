"""Jobs over the stored post table (``tweet``).

Every job reads the table with versions resolved, the latest ``seq`` per exact
``id``, before it filters: filtering first would let a superseded version
answer for its key. Each job projects the columns it needs before resolving,
so the version shuffle carries only those columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions.time import MS_PER_DAY, SEVEN_DAYS_MS, parse_id_millis, utc_day
from feedlens.operators.aggregates import count_by, count_rows
from feedlens.operators.filters import (
    filter_keyword_ci,
    filter_language,
    filter_recent,
)
from feedlens.operators.joins import attach_language_name, bounded_broadcast, match_terms
from feedlens.operators.ranking import top_n
from feedlens.operators.versions import resolve_latest
from feedlens.schemas import POST_COLUMNS, TWEET
from feedlens.sources.tables import read_languages, read_table, table_path

# 2026-04-01 00:00 UTC, the end of the stored period: the default "now".
DEFAULT_AS_OF_MS = 1_775_001_600_000


def resolved_posts(
    spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """The stored posts, latest version per id, limited to ``columns``."""
    wanted = list(dict.fromkeys(["id", "seq", *(columns or POST_COLUMNS)]))
    return resolve_latest(read_table(spark, data_dir, "tweet").select(*wanted))


def recent_keyword_posts(
    posts: DataFrame,
    keyword: str,
    as_of_ms: int = DEFAULT_AS_OF_MS,
    window_ms: int = SEVEN_DAYS_MS,
) -> DataFrame:
    """Resolved posts of the last ``window_ms`` before ``as_of_ms`` mentioning the keyword."""
    return filter_keyword_ci(filter_recent(posts, as_of_ms, window_ms), keyword)


def read_compacted(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType([*TWEET.fields, T.StructField("ingest_day", T.LongType())])
    return spark.read.schema(schema).parquet(path).select(*POST_COLUMNS, "ingest_day")


def recent_keyword_posts_compacted(
    spark: SparkSession,
    path: str,
    keyword: str,
    as_of_ms: int = DEFAULT_AS_OF_MS,
    window_ms: int = SEVEN_DAYS_MS,
) -> DataFrame:
    """The recent keyword search on a compacted table, reading only recent days.

    A post strictly younger than the window has a key above
    ``as_of_ms - window_ms``, so days before that day's number cannot qualify.
    """
    first_day = (int(as_of_ms) - int(window_ms)) // MS_PER_DAY
    df = read_compacted(spark, path).filter(F.col("ingest_day") >= F.lit(first_day))
    return filter_keyword_ci(filter_recent(df, as_of_ms, window_ms), keyword)


def current_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full scan of the post table with versions resolved."""
    return resolved_posts(spark, data_dir)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parallel full scan of the stored post table with its fixed schema."""
    return read_table(spark, data_dir, "tweet")


def recent_keyword_users(
    spark: SparkSession,
    data_dir: str,
    keyword: str = "That",
    as_of_ms: int = DEFAULT_AS_OF_MS,
    window_ms: int = SEVEN_DAYS_MS,
    compacted: str | None = None,
    report: Observation | None = None,
) -> DataFrame:
    """Author name of every recent post mentioning the keyword, in any case.

    One row per qualifying post, unordered, nulls and repeats kept. Their number
    is reported as ``n_posts`` while the names are computed, without a second
    pass: to ``report`` if given, else to the session's query listeners under
    the name ``recent_keyword_users``. With
    ``compacted``, the path of a table written by the compaction job, the
    search reads only the day partitions the window can reach and needs no
    version shuffle.
    """
    if compacted is not None:
        found = recent_keyword_posts_compacted(spark, compacted, keyword, as_of_ms, window_ms)
    else:
        posts = resolved_posts(spark, data_dir, ["user_name", "tweet_text"])
        found = recent_keyword_posts(posts, keyword, as_of_ms, window_ms)
    return found.select("user_name").observe(report or "recent_keyword_users", F.count(F.lit(1)).alias("n_posts"))


def language_keyword_count(
    spark: SparkSession, data_dir: str, keyword: str = "That", language: str = "en"
) -> DataFrame:
    """Number of posts in exactly one language mentioning the keyword, all time."""
    posts = resolved_posts(spark, data_dir, ["language", "tweet_text"])
    return count_rows(filter_keyword_ci(filter_language(posts, language), keyword))


def language_ranking(posts: DataFrame, n_top: int) -> DataFrame:
    """Languages by post count, descending, then code point order, null last."""
    counts = count_by(posts, "language")
    return top_n(counts, n_top, [F.desc("n"), F.asc_nulls_last("language")])


def top_languages(spark: SparkSession, data_dir: str, n_top: int = 3) -> DataFrame:
    """The first ``n_top`` languages of the whole table by number of posts."""
    posts = resolved_posts(spark, data_dir, ["language"])
    return language_ranking(posts, n_top).select("rank", "language", "n")


def keyword_search(
    spark: SparkSession,
    data_dir: str,
    keyword: str = "coffee",
    language: str | None = None,
    as_of_ms: int = DEFAULT_AS_OF_MS,
    window_ms: int | None = None,
) -> DataFrame:
    """Matching posts themselves, by keyword and optionally language and recency."""
    posts = resolved_posts(spark, data_dir)
    if window_ms is not None:
        posts = filter_recent(posts, as_of_ms, window_ms)
    if language is not None:
        posts = filter_language(posts, language)
    return filter_keyword_ci(posts, keyword)


def language_id_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language: posts, and the earliest and latest valid key time."""
    posts = resolved_posts(spark, data_dir, ["language"])
    ms = parse_id_millis("id")
    return posts.groupBy("language").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(ms).alias("min_id_ms"),
        F.max(ms).alias("max_id_ms"),
    )


def keyword_counts_by_language(
    spark: SparkSession, data_dir: str, keyword: str = "That"
) -> DataFrame:
    """Posts mentioning the keyword, in any case, per raw language value."""
    posts = resolved_posts(spark, data_dir, ["language", "tweet_text"])
    return count_by(filter_keyword_ci(posts, keyword), "language")


def keyword_daily_counts(spark: SparkSession, data_dir: str, keyword: str = "That") -> DataFrame:
    """Posts mentioning the keyword per UTC day of the key time."""
    posts = resolved_posts(spark, data_dir, ["tweet_text"])
    ms = parse_id_millis("id")
    dated = filter_keyword_ci(posts, keyword).filter(ms.isNotNull())
    return count_by(dated.withColumn("day", utc_day(ms)), "day")


def country_post_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per country value exactly as stored."""
    return count_by(resolved_posts(spark, data_dir, ["country"]), "country")


def top_countries_for_keyword(
    spark: SparkSession, data_dir: str, keyword: str = "price", n_top: int = 5
) -> DataFrame:
    """The ``n_top`` countries with most posts mentioning the keyword."""
    posts = resolved_posts(spark, data_dir, ["country", "tweet_text"])
    counts = count_by(filter_keyword_ci(posts, keyword), "country")
    return top_n(counts, n_top, [F.desc("n"), F.asc_nulls_last("country")])


def recent_keyword_user_posts(
    spark: SparkSession,
    data_dir: str,
    keyword: str = "That",
    as_of_ms: int = DEFAULT_AS_OF_MS,
    window_ms: int = SEVEN_DAYS_MS,
) -> DataFrame:
    """Recent posts mentioning the keyword, counted per author name."""
    posts = resolved_posts(spark, data_dir, ["user_name", "tweet_text"])
    return count_by(recent_keyword_posts(posts, keyword, as_of_ms, window_ms), "user_name")


def top_keyword_authors(
    spark: SparkSession, data_dir: str, keyword: str = "deal", n_top: int = 10
) -> DataFrame:
    """The ``n_top`` author names with most posts mentioning the keyword."""
    posts = resolved_posts(spark, data_dir, ["user_name", "tweet_text"])
    counts = count_by(filter_keyword_ci(posts, keyword), "user_name")
    return top_n(counts, n_top, [F.desc("n"), F.asc_nulls_last("user_name")])


def language_daily_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and language: posts, and their share of the day's posts."""
    posts = resolved_posts(spark, data_dir, ["language"])
    ms = parse_id_millis("id")
    daily = count_by(posts.filter(ms.isNotNull()).withColumn("day", utc_day(ms)), "day", "language")
    # The window runs over the aggregated rows: one per (day, language).
    day_total = F.sum("n").over(Window.partitionBy("day"))
    return daily.select("day", "language", "n", (F.col("n") / day_total).alias("share"))


def unknown_language_rate_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country: posts, posts of unknown language, and their share."""
    posts = resolved_posts(spark, data_dir, ["country", "language"])
    unknown = (F.col("language") == "Unknown") | F.col("language").isNull()
    return (
        posts.groupBy("country")
        .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(unknown, 1)).alias("n_unknown"))
        .withColumn("rate", F.col("n_unknown") / F.col("n"))
    )


def cached_language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per language, persisted for reuse by several later steps.

    The caller owns the cache and unpersists it; reuse returns the same rows as
    a fresh computation.
    """
    counts = count_by(resolved_posts(spark, data_dir, ["language"]), "language")
    return counts.persist()


def language_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved posts with the language name; unknown codes are kept."""
    posts = resolved_posts(spark, data_dir)
    langs = read_languages(spark, table_path(data_dir, "languages"))
    return attach_language_name(posts, langs)


def top_languages_named(spark: SparkSession, data_dir: str, n_top: int = 5) -> DataFrame:
    """The language ranking with names from the language list."""
    ranked = language_ranking(resolved_posts(spark, data_dir, ["language"]), n_top)
    langs = read_languages(spark, table_path(data_dir, "languages"))
    named = attach_language_name(ranked, langs)
    return named.select("rank", "language", "language_name", "n")


def watch_term_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every watched term, the number of posts it matches under its own rules."""
    posts = resolved_posts(spark, data_dir, ["tweet_text", "language"])
    terms = read_table(spark, data_dir, "watch_terms")
    pairs = match_terms(posts, terms, text_col="tweet_text", lang_col="language")
    counts = pairs.groupBy("term_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        terms.select("term_id", "term")
        .join(counts, "term_id", "left")
        .select("term_id", "term", F.coalesce("n", F.lit(0)).alias("n"))
    )


def unmatched_language_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language values of posts and feed records missing from the language list."""
    langs = read_languages(spark, table_path(data_dir, "languages")).select("code")
    posts = resolved_posts(spark, data_dir, ["language"]).select(
        F.lit("tweet").alias("source"), F.col("language").alias("code")
    )
    feed = read_table(spark, data_dir, "status_feed").select(
        F.lit("status_feed").alias("source"), F.col("lang").alias("code")
    )
    counts = count_by(posts.unionByName(feed), "source", "code")
    # The anti join keeps null codes: null equals no code.
    return counts.join(bounded_broadcast(langs), "code", "left_anti").select("source", "code", "n")


__all__ = [
    "DEFAULT_AS_OF_MS",
    "cached_language_counts",
    "country_post_counts",
    "current_tweets",
    "keyword_counts_by_language",
    "keyword_daily_counts",
    "keyword_search",
    "language_daily_share",
    "language_id_range",
    "language_keyword_count",
    "language_name_lookup",
    "recent_keyword_user_posts",
    "recent_keyword_users",
    "resolved_posts",
    "table_scan",
    "top_countries_for_keyword",
    "top_keyword_authors",
    "top_languages",
    "top_languages_named",
    "unknown_language_rate_by_country",
    "unmatched_language_codes",
    "watch_term_match_counts",
]


# Reference SQL (DuckDB dialect) stating what the jobs above return with their
# default parameters, over views named after the tables. Tests compare each
# job with its statement. DuckDB's lower maps 'İ' to a bare 'i'; the
# replace gives it the full mapping ('i' and a combining dot) that Spark uses.

_RESOLVED = """
WITH r AS (
  SELECT * FROM tweet
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
), p AS (
  SELECT *, CASE WHEN regexp_full_match(id, '\\s*[+-]?[0-9]+\\s*')
                 THEN try_cast(trim(id) AS BIGINT) END AS ms
  FROM r
)
"""

CURRENT_TWEETS_SQL = _RESOLVED + "SELECT id, seq, user_name, tweet_text, country, language FROM p"

RECENT_KEYWORD_USERS_SQL = _RESOLVED + """
SELECT user_name FROM p
WHERE ms IS NOT NULL AND 1775001600000 - ms < 604800000
  AND contains(lower(replace(tweet_text, 'İ', 'i' || chr(775))), lower('That'))
"""

LANGUAGE_KEYWORD_COUNT_SQL = _RESOLVED + """
SELECT count(*) AS n FROM p
WHERE language = 'en' AND contains(lower(replace(tweet_text, 'İ', 'i' || chr(775))), lower('That'))
"""

TOP_LANGUAGES_SQL = _RESOLVED + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, language ASC NULLS LAST) AS INT) AS rank, language, n
FROM (SELECT language, count(*) AS n FROM p GROUP BY language)
ORDER BY rank LIMIT 3
"""

KEYWORD_SEARCH_SQL = _RESOLVED + """
SELECT id, seq, user_name, tweet_text, country, language FROM p
WHERE contains(lower(replace(tweet_text, 'İ', 'i' || chr(775))), lower('coffee'))
"""

LANGUAGE_ID_RANGE_SQL = _RESOLVED + """
SELECT language, count(*) AS n, min(ms) AS min_id_ms, max(ms) AS max_id_ms
FROM p GROUP BY language
"""

KEYWORD_COUNTS_BY_LANGUAGE_SQL = _RESOLVED + """
SELECT language, count(*) AS n FROM p
WHERE contains(lower(replace(tweet_text, 'İ', 'i' || chr(775))), lower('That')) GROUP BY language
"""

KEYWORD_DAILY_COUNTS_SQL = _RESOLVED + """
SELECT CAST(to_timestamp(ms // 1000) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n FROM p
WHERE ms IS NOT NULL AND contains(lower(replace(tweet_text, 'İ', 'i' || chr(775))), lower('That')) GROUP BY day
"""

COUNTRY_POST_COUNTS_SQL = _RESOLVED + "SELECT country, count(*) AS n FROM p GROUP BY country"

TOP_COUNTRIES_FOR_KEYWORD_SQL = _RESOLVED + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, country ASC NULLS LAST) AS INT) AS rank, country, n
FROM (SELECT country, count(*) AS n FROM p
      WHERE contains(lower(replace(tweet_text, 'İ', 'i' || chr(775))), lower('price')) GROUP BY country)
ORDER BY rank LIMIT 5
"""

RECENT_KEYWORD_USER_POSTS_SQL = _RESOLVED + """
SELECT user_name, count(*) AS n FROM p
WHERE ms IS NOT NULL AND 1775001600000 - ms < 604800000
  AND contains(lower(replace(tweet_text, 'İ', 'i' || chr(775))), lower('That'))
GROUP BY user_name
"""

TOP_KEYWORD_AUTHORS_SQL = _RESOLVED + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, user_name ASC NULLS LAST) AS INT) AS rank, user_name, n
FROM (SELECT user_name, count(*) AS n FROM p
      WHERE contains(lower(replace(tweet_text, 'İ', 'i' || chr(775))), lower('deal')) GROUP BY user_name)
ORDER BY rank LIMIT 10
"""

LANGUAGE_DAILY_SHARE_SQL = _RESOLVED + """
SELECT day, language, n, n / sum(n) OVER (PARTITION BY day) AS share
FROM (SELECT CAST(to_timestamp(ms // 1000) AT TIME ZONE 'UTC' AS DATE) AS day, language, count(*) AS n
      FROM p WHERE ms IS NOT NULL GROUP BY day, language)
"""

UNKNOWN_LANGUAGE_RATE_BY_COUNTRY_SQL = _RESOLVED + """
SELECT country, count(*) AS n,
       count(*) FILTER (WHERE language = 'Unknown' OR language IS NULL) AS n_unknown,
       (count(*) FILTER (WHERE language = 'Unknown' OR language IS NULL)) / count(*) AS rate
FROM p GROUP BY country
"""

CACHED_LANGUAGE_COUNTS_SQL = _RESOLVED + "SELECT language, count(*) AS n FROM p GROUP BY language"

LANGUAGE_NAME_LOOKUP_SQL = _RESOLVED + """
SELECT p.id, p.seq, p.user_name, p.tweet_text, p.country, p.language,
       coalesce(l.name, 'Unknown') AS language_name
FROM p LEFT JOIN languages l ON p.language = l.code
"""

TOP_LANGUAGES_NAMED_SQL = _RESOLVED + """
SELECT t.rank, t.language, coalesce(l.name, 'Unknown') AS language_name, t.n
FROM (SELECT CAST(row_number() OVER (ORDER BY n DESC, language ASC NULLS LAST) AS INT) AS rank, language, n
      FROM (SELECT language, count(*) AS n FROM p GROUP BY language)
      ORDER BY rank LIMIT 5) t
LEFT JOIN languages l ON t.language = l.code
"""

WATCH_TERM_MATCH_COUNTS_SQL = _RESOLVED + """
SELECT w.term_id, w.term,
       count(p.id) AS n
FROM watch_terms w LEFT JOIN p
  ON (CASE WHEN w.case_sensitive THEN contains(p.tweet_text, w.term)
           ELSE contains(lower(replace(p.tweet_text, 'İ', 'i' || chr(775))), lower(replace(w.term, 'İ', 'i' || chr(775)))) END)
 AND (w.lang IS NULL OR p.language = w.lang)
GROUP BY w.term_id, w.term
"""

UNMATCHED_LANGUAGE_CODES_SQL = _RESOLVED + """
SELECT source, code, count(*) AS n FROM (
  SELECT 'tweet' AS source, language AS code FROM p
  UNION ALL
  SELECT 'status_feed' AS source, lang AS code FROM status_feed
) u
WHERE code IS NULL OR code NOT IN (SELECT code FROM languages)
GROUP BY source, code
"""
