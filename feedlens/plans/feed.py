"""Jobs over the raw feed table (``status_feed``).

Most jobs start from the first delivery of each status (smallest
``received_ms``, then ``seq``): whole files land twice and some statuses are
delivered again later, so counting rows as they land would count statuses
more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.context import scratch_path
from feedlens.functions.text import contains_ci
from feedlens.functions.time import epoch_millis
from feedlens.operators.flatten import flatten_status as flatten
from feedlens.operators.hashtags import explode_tags, lowered_tags
from feedlens.operators.joins import match_terms
from feedlens.operators.ranking import top_k_per_group, top_n
from feedlens.operators.sessions import sessionize
from feedlens.operators.versions import distinct_copies, first_delivery, pick_row
from feedlens.schemas import STATUS_FEED
from feedlens.sources.tables import read_table

HOUR_US = 3_600_000_000


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "status_feed")


def statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """First delivery of every status."""
    return first_delivery(feed(spark, data_dir))


def _with_author_id(df: DataFrame) -> DataFrame:
    return df.withColumn("author_id", F.col("author.id"))


def write_table(df: DataFrame, path: str, schema=None) -> DataFrame:
    """Write ``df`` as a Parquet table at ``path`` and return the written rows."""
    df.write.mode("errorifexists").parquet(path)
    reader = df.sparkSession.read
    return (reader.schema(schema) if schema is not None else reader).parquet(path)


def dedup_feed(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write the de-duplicated feed, one row per status, and return it."""
    out = output or scratch_path(spark, "dedup_feed")
    return write_table(statuses(spark, data_dir), out, STATUS_FEED)


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statuses that landed more than once: rows, deliveries and arrival span."""
    rows = feed(spark, data_dir).select("status_id", "seq", "received_ms")
    grouped = rows.groupBy("status_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("seq").alias("n_deliveries"),
        F.min("received_ms").alias("first_received_ms"),
        F.max("received_ms").alias("last_received_ms"),
    )
    return grouped.filter(F.col("n_rows") > 1)


def late_arrivals(spark: SparkSession, data_dir: str, threshold_ms: int = 3_600_000) -> DataFrame:
    """Deliveries that arrived more than ``threshold_ms`` after posting."""
    rows = feed(spark, data_dir).select(
        "seq", "status_id", (F.col("received_ms") - epoch_millis("created_at")).alias("lag_ms")
    )
    # Copies of a record are identical, so filtering before collapsing them
    # gives the same rows and shuffles only the late ones.
    return distinct_copies(rows.filter(F.col("lag_ms") > F.lit(int(threshold_ms))))


def latest_author_rows(df: DataFrame) -> DataFrame:
    """Each author's latest feed row (largest ``received_ms``, then ``seq``)."""
    rows = _with_author_id(df.filter(F.col("author").isNotNull())).select(
        "author_id",
        "received_ms",
        "seq",
        F.col("author.screen_name").alias("screen_name"),
        F.col("author.followers_count").alias("followers_count"),
    )
    return pick_row(rows, ["author_id"], ["received_ms", "seq"], latest=True)


def latest_author_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each author's most recent follower count and handle."""
    latest = latest_author_rows(feed(spark, data_dir))
    return latest.select(
        "author_id", "screen_name", "followers_count", F.col("received_ms").alias("last_seen_ms")
    )


def top_authors_by_followers(spark: SparkSession, data_dir: str, n_top: int = 10) -> DataFrame:
    """The ``n_top`` authors with the largest latest follower counts."""
    latest = latest_author_rows(feed(spark, data_dir)).filter(F.col("followers_count").isNotNull())
    ranked = top_n(
        latest.select("author_id", "followers_count"),
        n_top,
        [F.desc("followers_count"), F.asc("author_id")],
    )
    return ranked.select("rank", "author_id", "followers_count")


def keyword_reach(spark: SparkSession, data_dir: str, keyword: str = "deal") -> DataFrame:
    """Statuses and distinct authors mentioning a keyword, and those authors' audience.

    One pass groups the matching statuses by author, keeping the count and the
    latest follower count; a second, single-row aggregation adds them up.
    """
    kept = _with_author_id(statuses(spark, data_dir).filter(contains_ci("text", keyword)))
    per_author = kept.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.struct("received_ms", "seq", F.col("author.followers_count").alias("f"))).alias("last"),
    )
    known = F.col("author_id").isNotNull()
    return per_author.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_posts"),
        F.count(F.when(known, 1)).cast("long").alias("n_authors"),
        F.coalesce(F.sum(F.when(known, F.col("last.f"))), F.lit(0)).cast("long").alias("reach"),
    )


def follower_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: follower count at first and last sighting, and the change."""
    rows = _with_author_id(feed(spark, data_dir).filter(F.col("author").isNotNull())).select(
        "author_id", "received_ms", "seq", F.col("author.followers_count").alias("f")
    )
    grouped = rows.groupBy("author_id").agg(
        F.min(F.struct("received_ms", "seq", "f")).alias("first"),
        F.max(F.struct("received_ms", "seq", "f")).alias("last"),
        F.count_distinct("seq").alias("n_deliveries"),
    )
    return grouped.select(
        "author_id",
        F.col("first.f").alias("first_followers"),
        F.col("last.f").alias("last_followers"),
        (F.col("last.f").cast("long") - F.col("first.f").cast("long")).alias("change"),
        "n_deliveries",
    )


def flatten_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed record in the flat post layout, with the missing-value defaults."""
    return flatten(feed(spark, data_dir))


def quarantine_reasons(df: DataFrame) -> DataFrame:
    """Adds ``reason`` (null for records that can become posts)."""
    blank = F.col("text").rlike(r"(?U)^\s*$")  # empty or only Unicode white space
    future = epoch_millis("created_at") > F.col("received_ms")
    reason = (
        F.when(F.col("text").isNull(), "null_text")
        .when(blank, "blank_text")
        .when(future, "future_created")
    )
    return df.withColumn("reason", reason)


def split_feed_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, quarantined): records that can become posts, unchanged, and the rest.

    Quarantined rows are (seq, status_id, reason), one per distinct ``seq``;
    kept rows keep every column as landed.
    """
    judged = quarantine_reasons(records)
    kept = judged.filter(F.col("reason").isNull()).select(*records.columns)
    bad = distinct_copies(judged.filter(F.col("reason").isNotNull()).select("seq", "status_id", "reason"))
    return kept, bad


def feed_record_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None, kept_output: str | None = None
) -> DataFrame:
    """Write the feed records that cannot become posts to a quarantine table and return it.

    The kept records go unchanged to a second table at ``kept_output`` (see
    :func:`split_feed_records`).
    """
    kept, bad = split_feed_records(feed(spark, data_dir))
    write_table(kept, kept_output or scratch_path(spark, "feed_kept"))
    return write_table(bad, output or scratch_path(spark, "feed_quarantine"))


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct statuses per lower-cased hashtag."""
    tags = explode_tags(statuses(spark, data_dir).select("status_id", "hashtags"))
    return tags.groupBy("hashtag").agg(F.count(F.lit(1)).alias("n_posts"))


def hashtag_hourly_trends(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most used hashtags in each UTC hour of posting time."""
    hour = F.timestamp_micros(F.unix_micros("created_at") - F.pmod(F.unix_micros("created_at"), F.lit(HOUR_US)))
    st = statuses(spark, data_dir).select(hour.alias("hour"), "hashtags")
    counts = explode_tags(st, "hour").groupBy("hour", "hashtag").agg(F.count(F.lit(1)).alias("n_posts"))
    ranked = top_k_per_group(counts, ["hour"], [F.desc("n_posts"), F.asc("hashtag")], k)
    return ranked.select("hour", "rank", "hashtag", "n_posts")


def retweet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every reposted status: reposting statuses and distinct reposting authors."""
    st = statuses(spark, data_dir).filter(F.col("retweeted_status_id").isNotNull())
    return st.groupBy(F.col("retweeted_status_id").alias("status_id")).agg(
        F.count(F.lit(1)).alias("n_retweets"), F.count_distinct("author.id").alias("n_retweeters")
    )


def source_app_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statuses and distinct authors per client application."""
    return statuses(spark, data_dir).groupBy("source").agg(
        F.count(F.lit(1)).alias("n_posts"), F.count_distinct("author.id").alias("n_authors")
    )


def top_authors_per_language(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` most active authors in each reported language."""
    st = _with_author_id(statuses(spark, data_dir).filter(F.col("author").isNotNull()))
    counts = st.groupBy("lang", "author_id").agg(F.count(F.lit(1)).alias("n_posts"))
    ranked = top_k_per_group(counts, ["lang"], [F.desc("n_posts"), F.asc("author_id")], k)
    return ranked.select("lang", "rank", "author_id", "n_posts")


def author_activity_sessions(
    spark: SparkSession, data_dir: str, gap_ms: int = 1_800_000
) -> DataFrame:
    """Bursts of posting per author, split at more than ``gap_ms`` of silence."""
    st = _with_author_id(statuses(spark, data_dir).filter(F.col("author").isNotNull()))
    events = st.select("author_id", F.unix_micros("created_at").alias("t_us"))
    sessions = sessionize(events, "author_id", "t_us", gap=gap_ms * 1000)
    return sessions.select(
        "author_id",
        F.timestamp_micros("start").alias("session_start"),
        F.timestamp_micros("end").alias("session_end"),
        F.col("n").alias("n_posts"),
    )


def status_term_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (status, watched term) pair where the status matches the term."""
    st = statuses(spark, data_dir).select("status_id", "text", "lang")
    terms = read_table(spark, data_dir, "watch_terms")
    return match_terms(st, terms, text_col="text", lang_col="lang").select("status_id", "term_id")


def approx_distinct_authors_by_language(
    spark: SparkSession, data_dir: str, rsd: float = 0.01
) -> DataFrame:
    """Estimated distinct authors per reported language (HyperLogLog++)."""
    return feed(spark, data_dir).groupBy("lang").agg(
        F.approx_count_distinct("author.id", rsd).cast("double").alias("n_authors_est")
    )


def approx_keyword_distinct_users(
    spark: SparkSession, data_dir: str, keyword: str = "deal", rsd: float = 0.01
) -> DataFrame:
    """Estimated distinct authors of feed records mentioning a keyword."""
    rows = feed(spark, data_dir).filter(contains_ci("text", keyword))
    return rows.agg(F.approx_count_distinct("author.id", rsd).cast("double").alias("n_authors_est"))


def approx_follower_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 10_000
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of latest follower counts."""
    latest = latest_author_rows(feed(spark, data_dir)).filter(F.col("followers_count").isNotNull())
    q = F.percentile_approx("followers_count", [0.5, 0.9, 0.99], accuracy)
    return latest.agg(q.alias("q")).select(
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def approx_top_hashtags(spark: SparkSession, data_dir: str, min_share: float = 0.01, tracked: int = 100_000) -> DataFrame:
    """Hashtags carried by at least ``min_share`` of statuses, with estimated counts.

    Each task sums up its tags in a sketch of at most ``tracked`` entries, and the sketches
    are merged, so memory doesn't grow with the number of tags. An estimate is off by no
    more than about 4 / ``tracked`` of all tags; tags a little below ``min_share`` may show up.
    """
    tags = statuses(spark, data_dir).select(F.posexplode_outer(lowered_tags("hashtags")).alias("place", "hashtag"))
    found = tags.agg(
        F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("n_statuses"),
        F.expr(f"approx_top_k(hashtag, {int(tracked) // 10}, {int(tracked)}) FILTER (WHERE hashtag IS NOT NULL)").alias("top"),
    )
    each = found.select("n_statuses", F.inline("top").alias("hashtag", "n"))
    return each.where(F.col("n") >= F.lit(0.95 * min_share) * F.col("n_statuses")).select("hashtag", F.col("n").cast("double").alias("n_posts_est"))


def hashtag_bursts(spark: SparkSession, data_dir: str, min_posts: int = 5, factor: float = 3) -> DataFrame:
    """Hours in which a hashtag was used more than ``factor`` times as much as in a mean hour of the day before.

    Hours are UTC hours of posting with ``min_posts`` statuses or more. Counts per hour are
    dealt to slices of a week, the last day of each also to the next one as its day
    before, so that a tag in use for years is spread over many tasks.
    """
    hour = F.floor(F.unix_micros("created_at") / F.lit(HOUR_US))
    tags = explode_tags(statuses(spark, data_dir).select(hour.alias("h"), "hashtags"), "h")
    counts = tags.groupBy("hashtag", "h").agg(F.count(F.lit(1)).alias("n_posts"))
    week = lambda h: F.floor(h / F.lit(7 * 24))
    dealt = counts.withColumn("slice", F.explode(F.array_distinct(F.array(week(F.col("h")), week(F.col("h") + 24)))))
    before = Window.partitionBy("hashtag", "slice").orderBy("h").rangeBetween(-24, -1)
    summed = dealt.withColumn("n_day_before", F.coalesce(F.sum("n_posts").over(before), F.lit(0)))
    own = summed.where((F.col("slice") == week(F.col("h"))) & (F.col("n_posts") >= min_posts))
    bursts = own.where(24 * F.col("n_posts") > factor * F.col("n_day_before"))
    return bursts.select("hashtag", F.timestamp_seconds(F.col("h") * 3600).alias("hour"), "n_posts", "n_day_before")


# Reference SQL (DuckDB dialect) for the jobs above with default parameters.
# DuckDB's lower maps 'İ' to a bare 'i'; the replace gives it the full mapping
# ('i' and a combining dot) that Spark uses.


def _low(x: str) -> str:
    return f"lower(replace({x}, 'İ', 'i' || chr(775)))"


_FIRST = """
WITH s AS (
  SELECT * FROM status_feed
  QUALIFY row_number() OVER (PARTITION BY status_id ORDER BY received_ms, seq) = 1
)
"""

_LATEST_AUTHOR = """
WITH a AS (
  SELECT author.id AS author_id, author.screen_name AS screen_name,
         author.followers_count AS followers_count, received_ms
  FROM status_feed WHERE author IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY author.id ORDER BY received_ms DESC, seq DESC) = 1
)
"""

_TAGS = _FIRST + f"""
, t AS (
  SELECT DISTINCT status_id, created_at, {_low('h')} AS hashtag
  FROM (SELECT status_id, created_at, unnest(hashtags) AS h FROM s)
  WHERE h IS NOT NULL
)
"""

DEDUP_FEED_SQL = _FIRST + "SELECT * FROM s"

DUPLICATE_DELIVERIES_SQL = """
SELECT status_id, count(*) AS n_rows, count(DISTINCT seq) AS n_deliveries,
       min(received_ms) AS first_received_ms, max(received_ms) AS last_received_ms
FROM status_feed GROUP BY status_id HAVING count(*) > 1
"""

LATE_ARRIVALS_SQL = """
SELECT DISTINCT seq, status_id, received_ms - epoch_us(created_at) // 1000 AS lag_ms
FROM status_feed WHERE received_ms - epoch_us(created_at) // 1000 > 3600000
"""

LATEST_AUTHOR_FOLLOWERS_SQL = _LATEST_AUTHOR + """
SELECT author_id, screen_name, followers_count, received_ms AS last_seen_ms FROM a
"""

TOP_AUTHORS_BY_FOLLOWERS_SQL = _LATEST_AUTHOR + """
SELECT CAST(row_number() OVER (ORDER BY followers_count DESC, author_id) AS INT) AS rank,
       author_id, followers_count
FROM a WHERE followers_count IS NOT NULL
ORDER BY rank LIMIT 10
"""

KEYWORD_REACH_SQL = _FIRST + f"""
, k AS (SELECT * FROM s WHERE contains({_low('text')}, lower('deal')))
, la AS (
  SELECT author.followers_count AS f FROM k WHERE author.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY author.id ORDER BY received_ms DESC, seq DESC) = 1
)
SELECT (SELECT count(*) FROM k) AS n_posts,
       (SELECT count(DISTINCT author.id) FROM k) AS n_authors,
       (SELECT coalesce(sum(f), 0) FROM la)::BIGINT AS reach
"""

FOLLOWER_GROWTH_SQL = """
SELECT author.id AS author_id,
       arg_min(author.followers_count, (received_ms, seq)) AS first_followers,
       arg_max(author.followers_count, (received_ms, seq)) AS last_followers,
       (arg_max(author.followers_count, (received_ms, seq))::BIGINT
        - arg_min(author.followers_count, (received_ms, seq))::BIGINT) AS change,
       count(DISTINCT seq) AS n_deliveries
FROM status_feed WHERE author IS NOT NULL GROUP BY author.id
"""

FLATTEN_STATUS_SQL = """
SELECT seq, CAST(received_ms AS VARCHAR) AS id,
       CASE WHEN author IS NULL THEN 'Undefined' ELSE author.name END AS user_name,
       text AS tweet_text,
       CASE WHEN place IS NULL THEN 'Undefined' ELSE place.country END AS country,
       coalesce(lang, 'Unknown') AS language
FROM status_feed
"""

FEED_RECORD_QUARANTINE_SQL = """
SELECT seq, status_id, reason FROM (
  SELECT DISTINCT seq, status_id,
    CASE WHEN text IS NULL THEN 'null_text'
         WHEN regexp_full_match(text, '\\s*') THEN 'blank_text'
         WHEN epoch_us(created_at) // 1000 > received_ms THEN 'future_created' END AS reason
  FROM status_feed)
WHERE reason IS NOT NULL
"""

HASHTAG_COUNTS_SQL = _TAGS + "SELECT hashtag, count(*) AS n_posts FROM t GROUP BY hashtag"

HASHTAG_HOURLY_TRENDS_SQL = _TAGS + """
SELECT hour, CAST(rank AS INT) AS rank, hashtag, n_posts FROM (
  SELECT hour, hashtag, n_posts,
         row_number() OVER (PARTITION BY hour ORDER BY n_posts DESC, hashtag) AS rank
  FROM (SELECT date_trunc('hour', created_at AT TIME ZONE 'UTC') AS hour, hashtag, count(*) AS n_posts
        FROM t GROUP BY ALL))
WHERE rank <= 10
"""

HASHTAG_BURSTS_SQL = _TAGS + """
, c AS (SELECT hashtag, date_trunc('hour', created_at AT TIME ZONE 'UTC') AS hour, count(*) AS n_posts FROM t GROUP BY ALL),
b AS (
  SELECT *, coalesce(sum(n_posts) OVER (PARTITION BY hashtag ORDER BY hour
    RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING), 0)::BIGINT AS n_day_before
  FROM c
)
SELECT hashtag, hour, n_posts, n_day_before FROM b WHERE n_posts >= 5 AND 24 * n_posts > 3 * n_day_before
"""

RETWEET_COUNTS_SQL = _FIRST + """
SELECT retweeted_status_id AS status_id, count(*) AS n_retweets,
       count(DISTINCT author.id) AS n_retweeters
FROM s WHERE retweeted_status_id IS NOT NULL GROUP BY retweeted_status_id
"""

SOURCE_APP_COUNTS_SQL = _FIRST + """
SELECT source, count(*) AS n_posts, count(DISTINCT author.id) AS n_authors FROM s GROUP BY source
"""

TOP_AUTHORS_PER_LANGUAGE_SQL = _FIRST + """
SELECT lang, CAST(rank AS INT) AS rank, author_id, n_posts FROM (
  SELECT lang, author_id, n_posts,
         row_number() OVER (PARTITION BY lang ORDER BY n_posts DESC, author_id) AS rank
  FROM (SELECT lang, author.id AS author_id, count(*) AS n_posts
        FROM s WHERE author IS NOT NULL GROUP BY ALL))
WHERE rank <= 3
"""

AUTHOR_ACTIVITY_SESSIONS_SQL = _FIRST + """
, e AS (
  SELECT author.id AS author_id, created_at,
         CASE WHEN lag(created_at) OVER w IS NULL
                OR epoch_us(created_at) - epoch_us(lag(created_at) OVER w) > 1800000000
              THEN 1 ELSE 0 END AS is_start
  FROM s WHERE author IS NOT NULL
  WINDOW w AS (PARTITION BY author.id ORDER BY created_at)
), g AS (
  SELECT *, sum(is_start) OVER (PARTITION BY author_id ORDER BY created_at
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM e
)
SELECT author_id, min(created_at) AS session_start, max(created_at) AS session_end,
       count(*) AS n_posts
FROM g GROUP BY author_id, sid
"""

STATUS_TERM_MATCHES_SQL = _FIRST + f"""
SELECT s.status_id, w.term_id FROM s JOIN watch_terms w
  ON (CASE WHEN w.case_sensitive THEN contains(s.text, w.term)
           ELSE contains({_low('s.text')}, {_low('w.term')}) END)
 AND (w.lang IS NULL OR s.lang = w.lang)
"""
