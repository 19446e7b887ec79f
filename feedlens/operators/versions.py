"""Choosing one row per key: latest version, first delivery, distinct copies.

Each is a row_number() = 1 filter over a window on the key. Spark plans it
with a partial group limit before the shuffle, so every task sends at most
one row per key: a key that holds a large share of the rows is reduced in
each task before it reaches its reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def pick_row(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    latest: bool = True,
) -> DataFrame:
    """One row per key: the row with the largest (or smallest) ``order`` tuple.

    Rows that tie on the whole ``order`` tuple must be copies of each other;
    which copy is kept is then immaterial.
    """
    key = list(key)
    order = [c for c in order if c not in key]  # constant within a key group
    if not order:
        return df.dropDuplicates(key)
    w = Window.partitionBy(*key).orderBy(*[F.desc(c) if latest else F.asc(c) for c in order])
    return df.withColumn("_pick", F.row_number().over(w)).filter(F.col("_pick") == 1).drop("_pick")


def resolve_latest(df: DataFrame, key: Sequence[str] = ("id",), order: str = "seq") -> DataFrame:
    """Latest version of each key: the row with the largest write order.

    Keys compare exactly (``' 1772'`` and ``'1772'`` differ). Null keys form
    one group, like any other value.
    """
    return pick_row(df, key, [order], latest=True)


def first_delivery(feed: DataFrame) -> DataFrame:
    """First delivery of each status: smallest ``received_ms``, then ``seq``."""
    return pick_row(feed, ["status_id"], ["received_ms", "seq"], latest=False)


def distinct_copies(df: DataFrame, key: str = "seq") -> DataFrame:
    """Collapse rows repeated byte for byte, identified by their ``seq``."""
    return df.dropDuplicates([key])
