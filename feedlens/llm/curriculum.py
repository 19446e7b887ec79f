"""Mixing of sources to target shares, with weights that change over training.

Each source gets a number of words to contribute, and a schedule that says how
its weight changes while training goes on. The integral of the schedule is the
source's share of words due up to each moment. Inverting it gives every
document the moment at which its words are due: its position in training. Sorting
by position yields the training order, with every source in its due proportion
at every moment.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.context import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"
#: Documents of one source that are put in order together.
ORDERED_TOGETHER = 20_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most_repeats: int) -> DataFrame:
    """Adds ``weight`` and ``target`` to (source, source_size), one row per source.

    Sources in code point order, null last, take the weights in turn. They share
    the sum of all sizes by weight; none gets more than ``most_repeats`` times its
    size, and what is over goes to the others by weight. Sorted by the share at
    which they fill up, the full sources come first, so one pass finds the level
    of the rest. One task holds one row per source.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    weighted = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int")))
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    everything = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))) / F.sum("weight").over(onward)
    return (
        weighted.withColumn("most", F.col("source_size") * most_repeats)
        .withColumn("level", level)
        .withColumn("level", F.first(F.when(F.col("most") > F.col("level") * F.col("weight"), F.col("level")), ignorenulls=True).over(everything))
        .withColumn("target", F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")))
        .drop("most", "level")
    )


def due_moment(share: Column, tilt: Column) -> Column:
    """When a source has delivered ``share`` of its words, from 0 (start) to 1 (end).

    The weight at moment t is 1 + tilt * (2t - 1), whose integral up to t is
    t + tilt * (t^2 - t); this is its inverse. A tilt of -1 starts at double weight
    and fades out, 0 is steady, 1 fades in.
    """
    fixed = 1 - tilt
    return F.when(share <= 0, F.lit(0.0)).otherwise(2 * share / (fixed + F.sqrt(fixed * fixed + 4 * tilt * share)))


def mix_sources(
    documents: DataFrame,
    weights: tuple[float, ...] = (1, 2, 3),
    tilts: tuple[float, ...] = (-0.5, 0.0, 0.5),
    most_repeats: int = 3,
    seed: int = 7,
) -> DataFrame:
    """The documents with size, source_size, target, taken and their training positions.

    ``size`` is the number of words (runs without ASCII white space), 0 for a null
    text; ``target`` the words due from the source; ``taken`` the words that the mix
    takes from the document, repeats counted; ``positions`` the moments of its
    copies, from 0 to 1, empty if it isn't taken. A source's words are laid end to
    end in an order drawn by hash, round after round, up to its target; a document
    is taken once for each round in which its middle lies before the target, so a
    source misses its target by half a document at most. Every row counts, also
    one that repeats another; null is a source of its own. Existing columns with
    the names of the results are replaced.
    """
    made = ("size", "source_size", "target", "taken", "positions")
    documents = documents.drop(*made)
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    if not {"source", "doc_id", "text"} <= set(documents.columns):
        raise ValueError("documents need doc_id, text and source")
    # The caller's columns travel under numbered names, which none of the names below can clash with.
    numbered = {name: f"c{i}" for i, name in enumerate(documents.columns)}
    source, doc_id, text = (F.col(numbered[name]) for name in ("source", "doc_id", "text"))
    size = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    sized = documents.toDF(*numbered.values()).select("*", source.alias("source"), doc_id.alias("doc_id"), size.alias("size"))
    n_bits = max(0, math.ceil(math.log2(max(1, documents.count()) / ORDERED_TOGETHER)))
    draw = F.xxhash64(F.lit(seed), "doc_id")
    part = F.shiftrightunsigned(draw, 64 - n_bits) if n_bits else F.lit(0).cast("long")
    keys = sized.select("source", part.alias("_part"), "size")
    parts = keys.groupBy("source", "_part").agg(F.sum("size").alias("_size")).checkpoint()
    ahead = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sources = source_targets(parts.groupBy("source").agg(F.sum("_size").alias("source_size")), weights, most_repeats)
    tilt = F.element_at(F.array(*[F.lit(float(t)) for t in tilts]), ((F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(tilts) + 1).cast("int"))
    plan = parts.withColumn("_ahead", F.coalesce(F.sum("_size").over(ahead), F.lit(0))).select(
        F.col("source").alias("_source"), F.col("_part").alias("_of"), "_ahead"
    )
    named = sources.withColumn("_tilt", tilt).select(
        F.col("source").alias("_name"), "source_size", "target", "_tilt"
    )
    plan = plan.join(named, F.col("_source").eqNullSafe(F.col("_name"))).drop("_name")
    within = Window.partitionBy("source", "_part").orderBy("_draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        sized.withColumns({"_part": part, "_draw": draw})
        .withColumn("_before", F.coalesce(F.sum("size").over(within), F.lit(0)))
        .join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_part") == F.col("_of")))
    )
    middle = F.col("_ahead") + F.col("_before") + F.col("size") / 2
    rounds = F.array(*[middle + F.col("source_size") * i for i in range(most_repeats)])
    due = F.filter(rounds, lambda at: (at < F.col("target")) & (F.col("size") > 0))
    return (
        placed.withColumn("positions", due)
        .withColumn("taken", F.col("size") * F.size("positions"))
        .withColumn("positions", F.transform("positions", lambda at: due_moment(at / F.col("target"), F.col("_tilt"))))
        .select(*[F.col(number).alias(name) for name, number in numbered.items()], *made)
    )


def in_training_order(mixed: DataFrame) -> DataFrame:
    """Range-sorted by first position; documents that aren't taken come last."""
    return mixed.orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of every document, in training order."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source")
    return in_training_order(mix_sources(documents).drop("text", "source"))
