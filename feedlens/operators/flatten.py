"""Projections between the nested feed record and the flat post layout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.posts import default_country, default_language, default_user
from feedlens.functions.time import stamp_id


def flatten_status(feed: DataFrame, key_col: str = "received_ms") -> DataFrame:
    """Nested feed records to (seq, id, user_name, tweet_text, country, language).

    The key is the arrival time as decimal text; the write order ``seq`` keeps
    distinct records of the same millisecond apart.
    """
    return feed.select(
        F.col("seq"),
        stamp_id(key_col).alias("id"),
        default_user("author").alias("user_name"),
        F.col("text").alias("tweet_text"),
        default_country("place").alias("country"),
        default_language("lang").alias("language"),
    )


def project_post(posts: DataFrame) -> DataFrame:
    """Stored columns renamed to the fields of a post record."""
    return posts.select(
        F.col("id").alias("timestamp"),
        F.col("country").alias("place"),
        F.col("tweet_text").alias("text"),
        F.col("user_name").alias("user_name"),
        F.col("language").alias("language"),
    )


def project_text_followers(feed: DataFrame) -> DataFrame:
    """(text, author's follower count); null count when the author is missing."""
    return feed.select(
        F.col("seq"),
        F.col("text"),
        F.col("author.followers_count").alias("followers_count"),
    )
