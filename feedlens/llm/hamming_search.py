"""Exact nearest neighbours of binary codes by multi-index hashing.

A code is cut into segments, each with its own table from a segment's value to the
codes that have it. A search looks up all values that differ from the query's in a few
bits, the radius, and verifies the distances of what it finds. Codes that differ in more
than r bits in every one of m segments are at least m * (r + 1) apart, so radius r covers
all smaller distances. The radius grows until the k-th best distance is covered;
queries that are done drop out, and no other code can be nearer to them.

The tables are rows that Spark joins with the looked-up values: each code moves
once per segment and round, however many queries there are.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.context import scratch_path

BITS = 64


def segment_borders(n_codes: int) -> list[int]:
    """Where segments begin and end. They are about as wide as the number of codes has bits.

    So a value has about one code, and the values of a segment are about as many as the codes.
    """
    n = math.ceil(BITS / min(BITS // 2, max(4, n_codes.bit_length())))
    return [BITS * i // n for i in range(n + 1)]


def _mask(start: int, end: int) -> int:
    """The bits from ``start`` up to ``end`` as Spark's signed 64-bit number."""
    mask = (1 << end) - (1 << start)
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _by_segment(codes: DataFrame, borders: list[int]) -> DataFrame:
    """One row for each code and segment: where the segment starts and ends, and its bits of the code."""
    parts = [
        F.struct(F.lit(start).alias("start"), F.lit(end).alias("end"), F.col("code").bitwiseAND(F.lit(_mask(start, end))).alias("value"))
        for start, end in zip(borders, borders[1:])
    ]
    return codes.select("*", F.inline(F.array(*parts)))


def _flipped(values: DataFrame, radius: int) -> DataFrame:
    """All values that differ from the given ones in exactly ``radius`` bits of their segment."""
    values = values.withColumn("next", F.col("start"))
    for _ in range(radius):
        # Bits are flipped in rising order, so that each set of bits comes up once.
        values = values.where("next < end").withColumn("bit", F.explode(F.expr("sequence(next, end - 1)")))
        values = values.withColumn("value", F.expr("value ^ shiftleft(1L, bit)")).withColumn("next", F.col("bit") + 1).drop("bit")
    return values.drop("next", "end")


def _found_first(borders: list[int]) -> Column:
    """Whether no smaller radius, and no earlier segment, finds the same pair of codes."""
    apart = F.col("code").bitwiseXOR(F.col("asked"))
    tests = []
    for start, end in zip(borders, borders[1:]):
        bits = F.bit_count(apart.bitwiseAND(F.lit(_mask(start, end))))
        tests.append(bits >= F.col("radius") + (F.col("start") > start).cast("int"))
    return reduce(Column.__and__, tests)


def sign_codes(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """(vec_id, code): bit i says whether component i is positive. Vectors that are null, or not of 64 numbers, have none."""
    bits = F.transform(column, lambda x, i: F.when(x > 0, F.lit(1)).otherwise(0).cast("string"))
    code = F.conv(F.array_join(bits, ""), 2, -10).cast("long")
    return vectors.where((F.size(column) == BITS) & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long"), code.alias("code"))


def _nearest(rows: DataFrame, n: int) -> DataFrame:
    """The first ``n`` codes of each query, by distance and then by their smallest id."""
    place = F.row_number().over(Window.partitionBy("asked").orderBy("distance", "least"))
    return rows.withColumn("place", place).where(F.col("place") <= n).drop("place")


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, distance): the k nearest codes of each query, itself left out.

    Both sides have (vec_id, code). Ties go to the smaller vec_id. Rows that repeat an
    id with its code count once. Equal codes are searched as one, with their k + 1
    smallest ids, since no more can be among k neighbours. With fewer than k other
    codes a query has fewer rows.
    """
    spark, folder = codes.sparkSession, scratch_path(codes.sparkSession, "hamming-search")
    codes, queries = codes.select("vec_id", "code").distinct(), queries.select("vec_id", "code").distinct()
    place = F.row_number().over(Window.partitionBy("code").orderBy("vec_id"))
    codes.withColumn("place", place).where(F.col("place") <= k + 1).write.parquet(f"{folder}/members")
    members = spark.read.schema("vec_id long, code long, place int").parquet(f"{folder}/members")
    borders = segment_borders(members.where("place = 1").count())
    n_segments, widest = len(borders) - 1, max(end - start for start, end in zip(borders, borders[1:]))
    distinct = members.groupBy("code").agg(F.min("vec_id").alias("least"), F.max("place").alias("copies"))
    _by_segment(distinct, borders).drop("end").write.parquet(f"{folder}/tables")
    tables = spark.read.schema("code long, least long, copies int, start int, value long").parquet(f"{folder}/tables")

    asked = every = queries.select(F.col("code").alias("asked")).distinct()
    rounds = spark.read.schema("asked long, code long, least long, copies int, distance int")
    # The first round looks up radius 0 and 1, since so few values would hardly fill a round each.
    for radii in [(0, 1), *((radius,) for radius in range(2, widest + 1))]:
        values = _by_segment(asked.withColumnRenamed("asked", "code"), borders).withColumnRenamed("code", "asked")
        found = reduce(DataFrame.unionByName, [_flipped(values, r).withColumn("radius", F.lit(r)) for r in radii])
        # Spark can't tell how many values come up, so it is kept from broadcasting them.
        found = found.hint("merge").join(tables, ["start", "value"]).where(_found_first(borders))
        distance = F.bit_count(F.col("code").bitwiseXOR(F.col("asked"))).alias("distance")
        _nearest(found.select("asked", "code", "least", "copies", distance), k + 1).write.parquet(f"{folder}/found/radius={radii[-1]}")
        # Done are the queries with enough ids within the distance that is covered now.
        near = rounds.parquet(f"{folder}/found").where(F.col("distance") < n_segments * (radii[-1] + 1))
        done = near.groupBy("asked").agg(F.sum("copies").alias("n")).where(F.col("n") > k)
        asked = every.join(done, "asked", "left_anti")
        if asked.isEmpty():
            break

    near = _nearest(rounds.parquet(f"{folder}/found"), k + 1).select("asked", "code", "distance")
    pairs = queries.select(F.col("vec_id").alias("query_id"), F.col("code").alias("asked")).join(near, "asked")
    pairs = pairs.join(members.drop("place"), "code").where("vec_id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "vec_id"))
    return pairs.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "distance")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest sign codes of every embedding whose id is divisible by 50, among all embeddings."""
    codes = sign_codes(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return nearest_codes(codes, codes.where("vec_id % 50 = 0"))
