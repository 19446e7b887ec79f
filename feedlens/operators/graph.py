"""Iterative graph operators on DataFrames: chain roots, components, PageRank.

Each round is a join plus an aggregation; the number of rounds grows with the
logarithm of the chain length (roots, components) or is bounded by the
tolerance (PageRank). Every round's result is checkpointed to the shared
checkpoint folder, which cuts the lineage so a lost executor recomputes one
round, not all of them, and keeps plans from growing with the round count.
Convergence is tested with one scalar per round; no vertex or edge is ever
collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.context import ensure_checkpoint_dir


def _cut(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def chain_roots(nodes: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Root and distance of every node of a forest given as (id, parent).

    ``parent`` must be null or the id of another node in ``nodes``, with every
    chain finite. Pointer jumping: each round, every node not yet pointing at
    a root jumps to its pointer's pointer, doubling the distance it covers.
    Nodes already pointing at a root leave the working set, so a long-resolved
    thread costs nothing in later rounds. Returns (id, root, depth).
    """
    ensure_checkpoint_dir(nodes.sparkSession)
    is_root = F.col("parent").isNull()
    ptr = nodes.select(
        "id",
        F.coalesce("parent", "id").alias("anc"),
        F.when(is_root, 0).otherwise(1).alias("dist"),
    )
    # A pointer is final when it points at a root.
    roots = nodes.filter(is_root).select(F.col("id").alias("anc"), F.lit(True).alias("done"))
    ptr = _cut(ptr.join(roots, "anc", "left").withColumn("done", F.coalesce("done", F.lit(False))))
    # Resolved pointers are kept as the checkpointed pieces they were found
    # in; only the rows still jumping are rewritten each round.
    parts = [ptr.filter("done")]
    active = ptr.filter(~F.col("done"))
    for _ in range(max_rounds):
        if active.isEmpty():
            break
        current = active
        for part in parts:
            current = current.unionByName(part)
        hop = current.select(
            F.col("id").alias("anc"),
            F.col("anc").alias("_anc2"),
            F.col("dist").alias("_dist2"),
            F.col("done").alias("_done2"),
        )
        jumped = active.join(hop, "anc").select(
            "id",
            F.col("_anc2").alias("anc"),
            (F.col("dist") + F.col("_dist2")).alias("dist"),
            F.col("_done2").alias("done"),
        )
        jumped = _cut(jumped)
        parts.append(jumped.filter("done"))
        active = jumped.filter(~F.col("done"))
    else:
        raise RuntimeError("chains did not resolve within max_rounds")
    done = parts[0]
    for part in parts[1:]:
        done = done.unionByName(part)
    return done.select("id", F.col("anc").alias("root"), F.col("dist").cast("int").alias("depth"))


def _normalise(edges: DataFrame) -> DataFrame:
    """Undirected edges as (hi, lo) with hi > lo, each once."""
    return edges.select(
        F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")
    ).filter(F.col("hi") != F.col("lo")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Equal for equal sets of distinct (hi, lo) edges; computed in one pass, map-side combined."""
    code = F.xxhash64("hi", "lo")
    return tuple(edges.agg(F.count("*"), F.bit_xor(code), F.bit_xor(F.xxhash64(code))).first())


def connected_components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Component of every vertex of an undirected graph given as (a, b) edges.

    Alternates the large-star and small-star rounds of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (SoCC 2014), until the edge
    set is a star around each component's smallest vertex. Neighbour minima are
    aggregations (combined map-side), so a vertex of huge degree never lands
    whole in one task. Returns (vertex, component) with component = the
    smallest vertex of the component.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    e = _cut(_normalise(edges))
    before = _fingerprint(e)
    for _ in range(max_rounds):
        # Large star: link every larger neighbour of u to the minimum around u.
        both = e.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
            e.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
        )
        m = both.groupBy("u").agg(F.min("v").alias("mv")).select(
            "u", F.least("u", "mv").alias("m")
        )
        large = _normalise(
            both.join(m, "u").filter(F.col("v") > F.col("u")).select(F.col("v").alias("a"), F.col("m").alias("b"))
        )
        # Small star: link u and its smaller neighbours to the smallest of them.
        ms = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = _normalise(
            large.join(ms, "hi")
            .select(F.col("lo").alias("a"), F.col("m").alias("b"))
            .unionByName(ms.select(F.col("hi").alias("a"), F.col("m").alias("b")))
        )
        small = _cut(small)
        e, after = small, _fingerprint(small)
        if after == before:
            break
        before = after
    else:
        raise RuntimeError("components did not converge within max_rounds")
    # Converged: every edge joins a vertex to its component's minimum.
    members = e.select(F.col("hi").alias("vertex"), F.col("lo").alias("component"))
    minima = e.select(F.col("lo").alias("vertex"), F.col("lo").alias("component")).distinct()
    return members.unionByName(minima)


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tol: float = 1e-10,
    max_rounds: int = 500,
    checkpoint_every: int = 1,
) -> DataFrame:
    """Stationary scores of a weighted directed graph given as (src, dst, w).

    Vertices are those on some edge; scores sum to 1. The mass of vertices
    without outgoing edges is spread evenly over all vertices each round.
    Iterates until the L1 change of a round is below ``tol``. The transition
    table is partitioned by source once and kept; each round shuffles only the
    per-destination partial sums. A round is one job, which also yields the
    change and the next dangling mass; every ``checkpoint_every`` rounds the
    scores are checkpointed to cut the lineage. Each round refers to the
    previous scores twice, so an uncut plan doubles per round: keep the
    interval small.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    e = edges.groupBy("src", "dst").agg(F.sum("w").alias("w"))
    out = e.groupBy("src").agg(F.sum("w").alias("out_w"))
    vertices = e.select(F.col("src").alias("v")).unionByName(e.select(F.col("dst").alias("v"))).distinct()
    vertices = _cut(vertices.join(out.withColumnRenamed("src", "v"), "v", "left").repartition(parts, "v"))
    n = vertices.count()
    if n == 0:
        return vertices.select(F.col("v").alias("id"), F.lit(0.0).alias("score")).limit(0)
    trans = _cut(
        e.join(out, "src")
        .select(F.col("src").alias("v"), "dst", (F.col("w") / F.col("out_w")).alias("p"))
        .repartition(parts, "v")
    )
    rank = _cut(vertices.select("v", F.lit(1.0 / n).alias("r"), F.col("out_w").isNull().alias("dangling")))
    dangling_mass = rank.filter("dangling").agg(F.sum("r")).first()[0] or 0.0
    cached = None
    for round_no in range(1, max_rounds + 1):
        base = (1.0 - damping) / n + damping * dangling_mass / n
        flow = trans.join(rank.select("v", "r"), "v").groupBy(F.col("dst").alias("v")).agg(
            F.sum(F.col("r") * F.col("p")).alias("inflow")
        )
        new = rank.join(flow, "v", "left").select(
            "v",
            (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("r"),
            "dangling",
            F.col("r").alias("r_old"),
        )
        new = _cut(new) if round_no % checkpoint_every == 0 else new.persist()
        stats = new.agg(
            F.sum(F.abs(F.col("r") - F.col("r_old"))).alias("change"),
            F.sum(F.when(F.col("dangling"), F.col("r"))).alias("dangling_mass"),
        ).first()
        if cached is not None:
            cached.unpersist()
        cached = new if round_no % checkpoint_every else None
        dangling_mass = stats["dangling_mass"] or 0.0
        rank = new.select("v", "r", "dangling")
        if stats["change"] < tol:
            break
    else:
        raise RuntimeError("scores did not converge within max_rounds")
    return rank.select(F.col("v").alias("id"), F.col("r").alias("score"))
