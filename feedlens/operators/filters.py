"""Row filters of the search and monitoring jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.text import contains_any_ci, contains_ci, contains_text
from feedlens.functions.time import SEVEN_DAYS_MS, is_recent, parse_id_millis


def filter_recent(
    df: DataFrame,
    as_of_ms: int,
    window_ms: int = SEVEN_DAYS_MS,
    id_col: str = "id",
) -> DataFrame:
    """Posts whose key time is strictly less than ``window_ms`` before ``as_of_ms``.

    The bound is one-sided: future posts pass. Keys that are not integer
    milliseconds are dropped. The predicate reads only the key, so Catalyst
    can evaluate it below a version-resolving aggregation on that key.
    """
    return df.filter(is_recent(parse_id_millis(F.col(id_col)), as_of_ms, window_ms))


def filter_keyword_ci(df: DataFrame, keyword: str, col: str = "tweet_text") -> DataFrame:
    """Posts whose text contains the keyword, ignoring case."""
    return df.filter(contains_ci(col, keyword))


def filter_keyword_cs(df: DataFrame, keyword: str, col: str = "text") -> DataFrame:
    """Posts whose text contains the keyword in exactly this case."""
    return df.filter(contains_text(col, keyword))


def filter_language(df: DataFrame, code: str = "en", col: str = "language") -> DataFrame:
    """Posts of exactly this language code (``en-gb`` and ``EN`` are not ``en``)."""
    return df.filter(F.col(col) == F.lit(code))


def filter_track(df: DataFrame, terms: Iterable[str], col: str = "text") -> DataFrame:
    """Records mentioning any tracked term, ignoring case; the list must not be empty."""
    return df.filter(contains_any_ci(col, terms))
