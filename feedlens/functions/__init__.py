"""Column expressions shared by the batch and streaming jobs.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from feedlens.functions.text import (
    contains_any_ci,
    contains_ci,
    contains_text,
    lower_text,
    term_matches,
)
from feedlens.functions.time import (
    MS_PER_DAY,
    age_millis,
    epoch_millis,
    is_recent,
    millis_to_timestamp,
    parse_id_millis,
    stamp_id,
    truncate_millis,
    utc_day,
)
from feedlens.functions.posts import (
    default_country,
    default_language,
    default_user,
    format_count_line,
    format_pair_line,
)

__all__ = [
    "MS_PER_DAY",
    "age_millis",
    "contains_any_ci",
    "contains_ci",
    "contains_text",
    "default_country",
    "default_language",
    "default_user",
    "epoch_millis",
    "format_count_line",
    "format_pair_line",
    "is_recent",
    "lower_text",
    "millis_to_timestamp",
    "parse_id_millis",
    "stamp_id",
    "term_matches",
    "truncate_millis",
    "utc_day",
]
