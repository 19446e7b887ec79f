"""Fixed schemas of the tables the jobs read and write.

Every reader binds these explicitly: the stored layouts never evolve, and an
explicit schema keeps file scans from sampling or inferring types.
"""

from __future__ import annotations

from pyspark.sql import types as T

AUTHOR = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("followers_count", T.IntegerType()),
        T.StructField("verified", T.BooleanType()),
    ]
)

PLACE = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("full_name", T.StringType()),
    ]
)

# Raw nested statuses as they land from the feed.
STATUS_FEED = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("status_id", T.LongType()),
        T.StructField("received_ms", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("text", T.StringType()),
        T.StructField("author", AUTHOR),
        T.StructField("place", PLACE),
        T.StructField("lang", T.StringType()),
        T.StructField("hashtags", T.ArrayType(T.StringType())),
        T.StructField("in_reply_to_status_id", T.LongType()),
        T.StructField("retweeted_status_id", T.LongType()),
        T.StructField("source", T.StringType()),
    ]
)

# Stored posts: the five-string post layout plus the write order `seq`.
TWEET = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("tweet_text", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("language", T.StringType()),
    ]
)

POST_COLUMNS = [f.name for f in TWEET.fields]

# Side messages of the feed (deletes, geo scrubs, rate limits, stall warnings).
FEED_NOTICES = T.StructType(
    [
        T.StructField("received_ms", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("status_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("up_to_status_id", T.LongType()),
        T.StructField("undelivered", T.LongType()),
        T.StructField("warning_code", T.StringType()),
        T.StructField("warning_message", T.StringType()),
        T.StructField("percent_full", T.IntegerType()),
    ]
)

LANGUAGES = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("name", T.StringType()),
    ]
)

WATCH_TERMS = T.StructType(
    [
        T.StructField("term_id", T.LongType()),
        T.StructField("term", T.StringType()),
        T.StructField("case_sensitive", T.BooleanType()),
        T.StructField("lang", T.StringType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "status_feed": STATUS_FEED,
    "tweet": TWEET,
    "feed_notices": FEED_NOTICES,
    "languages": LANGUAGES,
    "watch_terms": WATCH_TERMS,
}
