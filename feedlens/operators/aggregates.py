"""Counting operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def count_rows(df: DataFrame, name: str = "n") -> DataFrame:
    """Exactly one row holding the number of rows; 0 for an empty input."""
    return df.agg(F.count(F.lit(1)).alias(name))


def count_by(df: DataFrame, *keys: str, name: str = "n") -> DataFrame:
    """Rows per group of the raw key values; null is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def key_range_by(df: DataFrame, key: str, value: str) -> DataFrame:
    """Per group: the row count and the smallest and largest value."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.min(value).alias("min"), F.max(value).alias("max")
    )
