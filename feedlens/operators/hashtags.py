"""Hashtag extraction from the feed's ``hashtags`` column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lowered_tags(hashtags: Column | str = "hashtags") -> Column:
    """Distinct lower-cased tags of one record (full Unicode mapping), nulls removed."""
    tags = F.col(hashtags) if isinstance(hashtags, str) else hashtags
    return F.array_distinct(F.filter(F.transform(tags, lambda h: F.lower(h)), lambda h: h.isNotNull()))


def explode_tags(df: DataFrame, *keep: str, name: str = "hashtag") -> DataFrame:
    """One row per (record, distinct lower-cased tag)."""
    return df.select(*keep, F.explode(lowered_tags("hashtags")).alias(name))
