"""Consecutive row numbers without gathering the rows into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.context import ensure_checkpoint_dir


def number_rows(df: DataFrame, start: int = 1, name: str = "line_no") -> DataFrame:
    """Add consecutive numbers ``start, start + 1, ...`` in the input's own order.

    Rows are numbered inside each input partition, and each partition is
    offset by the sizes of the partitions before it: only one row per
    partition is ever ordered globally. A sorted input is numbered in its
    sort order.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # Materialise the partition tags once, so both uses below see the same rows.
    tagged = (
        df.withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint()
    )
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_pid", "_offset")
    local = F.row_number().over(Window.partitionBy("_pid").orderBy("_pos"))
    numbered = tagged.withColumn("_local", local).join(F.broadcast(offsets), "_pid")
    return numbered.select(
        (F.col("_offset") + F.col("_local") + F.lit(start - 1)).cast("int").alias(name),
        *df.columns,
    )
