"""Single-operator jobs: each applies one building block to the stored tables.

They make every operator runnable on its own over whole tables, for checking
and for composing pipelines step by step. Catalog and sink operators, which
return nothing themselves, return what they leave behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.context import scratch_path
from feedlens.functions import (
    age_millis,
    contains_text,
    default_country,
    default_language,
    default_user,
    format_pair_line,
    lower_text,
    parse_id_millis,
    stamp_id,
)
from feedlens.operators.aggregates import count_by, count_rows
from feedlens.operators.filters import (
    filter_keyword_ci,
    filter_keyword_cs,
    filter_language,
    filter_recent,
    filter_track,
)
from feedlens.operators.flatten import project_post, project_text_followers
from feedlens.operators.ranking import sort_by_count, top_n
from feedlens.plans.feed import feed
from feedlens.plans.posts import DEFAULT_AS_OF_MS, resolved_posts
from feedlens.plans.store import fresh_namespace
from feedlens.schemas import STATUS_FEED
from feedlens.sources.catalog import create_namespace as make_namespace
from feedlens.sources.catalog import create_posts_table
from feedlens.sources.store import keyed_upsert
from feedlens.sources.tables import read_table
from feedlens.streaming.sinks import DRAIN, drain, start_append
from feedlens.streaming.sources import feed_stream

# --- catalog -----------------------------------------------------------------


def create_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the post table, load the stored rows, create it again; its rows."""
    ns, location = fresh_namespace(spark)
    make_namespace(spark, ns, location)
    table = f"{ns}.tweet"
    create_posts_table(spark, table)
    keyed_upsert(read_table(spark, data_dir, "tweet"), table)
    create_posts_table(spark, table)
    return spark.table(table)


# --- projections, filters and expressions --------------------------------------


def project_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved posts under the field names of a post record."""
    return project_post(resolved_posts(spark, data_dir))


def text_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """(seq, text, followers_count) of every landed record."""
    return project_text_followers(feed(spark, data_dir))


def recent_posts(spark: SparkSession, data_dir: str, as_of_ms: int = DEFAULT_AS_OF_MS) -> DataFrame:
    """Resolved posts of the seven days before ``as_of_ms``."""
    return filter_recent(resolved_posts(spark, data_dir), as_of_ms)


def keyword_posts(spark: SparkSession, data_dir: str, keyword: str = "That") -> DataFrame:
    """Resolved posts mentioning the keyword in any case."""
    return filter_keyword_ci(resolved_posts(spark, data_dir), keyword)


def exact_keyword_records(spark: SparkSession, data_dir: str, keyword: str = "Deal") -> DataFrame:
    """Landed records containing the keyword in exactly this case."""
    return filter_keyword_cs(feed(spark, data_dir), keyword).select("seq", "text")


def language_posts(spark: SparkSession, data_dir: str, code: str = "en") -> DataFrame:
    """Resolved posts of exactly one language code."""
    return filter_language(resolved_posts(spark, data_dir), code)


def tracked_records(spark: SparkSession, data_dir: str, terms=("That", "elle")) -> DataFrame:
    """Landed records mentioning any tracked term."""
    return filter_track(feed(spark, data_dir), list(terms)).select("seq", "text")


def lowered_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post text lower-cased with the locale-independent full mapping."""
    return resolved_posts(spark, data_dir, ["tweet_text"]).select("id", lower_text("tweet_text").alias("lower_text"))


def text_contains(spark: SparkSession, data_dir: str, needle: str = "100%") -> DataFrame:
    """Whether each post's text contains a literal substring (wildcards are plain)."""
    posts = resolved_posts(spark, data_dir, ["tweet_text"])
    return posts.select("id", contains_text("tweet_text", needle).alias("contains"))


def id_millis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored key with its parsed time (null when not an integer)."""
    return read_table(spark, data_dir, "tweet").select("id", "seq", parse_id_millis("id").alias("id_ms"))


def post_age(spark: SparkSession, data_dir: str, as_of_ms: int = DEFAULT_AS_OF_MS) -> DataFrame:
    """Age of every resolved post at ``as_of_ms`` (null for keys that are not times)."""
    posts = resolved_posts(spark, data_dir, ["id"])
    return posts.select("id", age_millis(parse_id_millis("id"), as_of_ms).alias("age_ms"))


def arrival_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The post key each landed record gets: its arrival time as text."""
    return feed(spark, data_dir).select("seq", "received_ms", stamp_id("received_ms").alias("id"))


def record_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author name with the placeholder for a missing author."""
    return feed(spark, data_dir).select("seq", default_user("author").alias("user_name"))


def record_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Country with the placeholder for a missing place."""
    return feed(spark, data_dir).select("seq", default_country("place").alias("country"))


def record_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language code with the placeholder for a missing one."""
    return feed(spark, data_dir).select("seq", default_language("lang").alias("language"))


def language_count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(language,count)`` lines of the language counts."""
    counts = count_by(resolved_posts(spark, data_dir, ["language"]), "language")
    return counts.select("language", format_pair_line("language", "n").alias("line"))


# --- aggregation and ordering -----------------------------------------------------


def post_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of resolved posts, one row."""
    return count_rows(resolved_posts(spark, data_dir, ["id"]))


def language_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw language value: posts and the smallest and largest key."""
    posts = resolved_posts(spark, data_dir, ["language"])
    return posts.groupBy("language").agg(
        F.count(F.lit(1)).alias("n"), F.min("id").alias("min_id"), F.max("id").alias("max_id")
    )


def language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per raw language value."""
    return count_by(resolved_posts(spark, data_dir, ["language"]), "language")


def cached_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language counts kept in memory and read twice; the second read is returned."""
    counts = language_counts(spark, data_dir).persist()
    counts.count()
    return counts


def sorted_language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language counts by descending count, ties by language, nulls last."""
    return sort_by_count(language_counts(spark, data_dir))


def top_language_counts(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The first ``n`` sorted language counts, ranked."""
    return top_n(language_counts(spark, data_dir), n, [F.desc("n"), F.asc_nulls_last("language")])


# --- sinks and streams -------------------------------------------------------------


def report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language count lines written as a text file, read back."""
    out = scratch_path(spark, "report_sink")
    language_count_lines(spark, data_dir).select("line").write.text(out)
    return spark.read.text(out)


def stream_text_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text of every landed record streamed to a Parquet sink, read back."""
    base = scratch_path(spark, "text_sink")
    query = start_append(feed_stream(spark, data_dir).select("seq", "text"), f"{base}/out", f"{base}/ckpt", DRAIN)
    drain(query)
    return spark.read.schema("seq long, text string").parquet(f"{base}/out")


def streamed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed feed read as a stream with the fixed schema, drained to a sink."""
    base = scratch_path(spark, "stream_source")
    query = start_append(feed_stream(spark, data_dir, max_files_per_trigger=1), f"{base}/out", f"{base}/ckpt", DRAIN)
    drain(query)
    return spark.read.schema(STATUS_FEED).parquet(f"{base}/out").select("seq", "text")


def micro_batches(spark: SparkSession, data_dir: str, interval: str = "1 second") -> DataFrame:
    """The feed processed on a fixed micro-batch interval until caught up."""
    base = scratch_path(spark, "micro_batch")
    query = start_append(
        feed_stream(spark, data_dir).select("seq", "text"), f"{base}/out", f"{base}/ckpt", {"processingTime": interval}
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return spark.read.schema("seq long, text string").parquet(f"{base}/out")


def per_batch_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """A batch transform and write applied to every micro-batch (``foreachBatch``).

    Each micro-batch has a folder of its own, which it writes anew when it is tried again after a failure.
    """
    base = scratch_path(spark, "per_batch")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select("seq", "text").write.mode("overwrite").parquet(f"{base}/out/batch_id={batch_id}")

    query = (
        feed_stream(spark, data_dir)
        .writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{base}/ckpt")
        .trigger(availableNow=True)
        .start()
    )
    drain(query)
    return spark.read.parquet(f"{base}/out").select("seq", "text")


def standing_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run, stop and restart a standing query on one checkpoint; every record once."""
    base = scratch_path(spark, "standing")
    rows = feed_stream(spark, data_dir).select("seq", "text")
    for _ in range(2):
        drain(start_append(rows, f"{base}/out", f"{base}/ckpt", DRAIN))
    return spark.read.schema("seq long, text string").parquet(f"{base}/out")


# Reference SQL (DuckDB) for the single-operator jobs with default parameters.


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
_POST = "id, seq, user_name, tweet_text, country, language"
_COUNTS = _RESOLVED + ", c AS (SELECT language, count(*) AS n FROM p GROUP BY language)\n"

PROJECT_POST_SQL = _RESOLVED + """
SELECT id AS timestamp, country AS place, tweet_text AS text, user_name, language FROM p
"""
PROJECT_TEXT_FOLLOWERS_SQL = "SELECT seq, text, author.followers_count AS followers_count FROM status_feed"
FILTER_RECENT_SQL = _RESOLVED + f"SELECT {_POST} FROM p WHERE 1775001600000 - ms < 604800000"
FILTER_KEYWORD_CI_SQL = _RESOLVED + f"SELECT {_POST} FROM p WHERE contains({_low('tweet_text')}, 'that')"
FILTER_KEYWORD_CS_SQL = "SELECT seq, text FROM status_feed WHERE contains(text, 'Deal')"
FILTER_LANGUAGE_SQL = _RESOLVED + f"SELECT {_POST} FROM p WHERE language = 'en'"
FILTER_TRACK_SQL = f"""
SELECT seq, text FROM status_feed
WHERE contains({_low('text')}, 'that') OR contains({_low('text')}, 'elle')
"""
CONTAINS_TEXT_SQL = _RESOLVED + "SELECT id, contains(tweet_text, '100%') AS contains FROM p"
PARSE_ID_MILLIS_SQL = """
SELECT id, seq, CASE WHEN regexp_full_match(id, '\\s*[+-]?[0-9]+\\s*')
                     THEN try_cast(trim(id) AS BIGINT) END AS id_ms
FROM tweet
"""
AGE_MILLIS_SQL = _RESOLVED + "SELECT id, 1775001600000 - ms AS age_ms FROM p"
STAMP_ID_SQL = "SELECT seq, received_ms, CAST(received_ms AS VARCHAR) AS id FROM status_feed"
DEFAULT_USER_SQL = """
SELECT seq, CASE WHEN author IS NULL THEN 'Undefined' ELSE author.name END AS user_name FROM status_feed
"""
DEFAULT_COUNTRY_SQL = """
SELECT seq, CASE WHEN place IS NULL THEN 'Undefined' ELSE place.country END AS country FROM status_feed
"""
DEFAULT_LANGUAGE_SQL = "SELECT seq, coalesce(lang, 'Unknown') AS language FROM status_feed"
FORMAT_LINES_SQL = _COUNTS + """
SELECT language, '(' || coalesce(language, 'null') || ',' || n || ')' AS line FROM c
"""
COUNT_ROWS_SQL = _RESOLVED + "SELECT count(*) AS n FROM p"
GROUP_BY_LANGUAGE_SQL = _RESOLVED + """
SELECT language, count(*) AS n, min(id) AS min_id, max(id) AS max_id FROM p GROUP BY language
"""
COUNT_BY_LANGUAGE_SQL = _COUNTS + "SELECT language, n FROM c"
TOP_N_SQL = _COUNTS + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, language ASC NULLS LAST) AS INT) AS rank, language, n
FROM c ORDER BY rank LIMIT 3
"""
CREATE_TABLE_SQL = "SELECT * FROM tweet"
REPORT_SINK_SQL = _COUNTS + "SELECT '(' || coalesce(language, 'null') || ',' || n || ')' AS value FROM c"
STREAMED_TEXT_SQL = "SELECT seq, text FROM status_feed"
