"""Reply threads and the author interaction graph of the feed.

All jobs work on first deliveries. Reply links point from a status to the one
it answers; repost and reply links between statuses become links between
their authors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators.graph import chain_roots, connected_components, pagerank
from feedlens.plans.feed import statuses


def reply_forest(status_rows: DataFrame) -> DataFrame:
    """(id, parent): the parent is the replied-to status when present and older.

    Only an id smaller than the status's own counts, which rules out cycles.
    """
    nodes = status_rows.select(F.col("status_id").alias("id"), F.col("in_reply_to_status_id").alias("to"))
    present = nodes.select(F.col("id").alias("to"))
    # Only replies are joined: all others would meet under the null key in one task.
    linked = nodes.filter("to is not null").join(present.withColumn("_hit", F.lit(True)), "to", "left")
    parent = F.when(F.col("_hit") & (F.col("to") < F.col("id")), F.col("to"))
    others = nodes.filter("to is null").select("id", F.col("to").alias("parent"))
    return linked.select("id", parent.alias("parent")).unionByName(others)


def reply_thread_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every status: the first status of its reply chain and the distance to it."""
    roots = chain_roots(reply_forest(statuses(spark, data_dir)))
    return roots.select(
        F.col("id").alias("status_id"), F.col("root").alias("root_status_id"), "depth"
    )


def thread_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and depth of every reply thread with at least one reply."""
    roots = chain_roots(reply_forest(statuses(spark, data_dir)))
    sizes = roots.groupBy(F.col("root").alias("root_status_id")).agg(
        F.count(F.lit(1)).alias("n_statuses"), F.max("depth").cast("int").alias("max_depth")
    )
    return sizes.filter(F.col("n_statuses") > 1)


def author_links(status_rows: DataFrame) -> DataFrame:
    """(src, dst) author pairs, one per repost or reply link between present statuses."""
    st = status_rows.select("status_id", F.col("author.id").alias("author_id"), "retweeted_status_id", "in_reply_to_status_id")
    targets = st.select(F.col("status_id").alias("target"), F.col("author_id").alias("dst"))
    refs = st.select(
        F.col("author_id").alias("src"),
        F.explode(F.array("retweeted_status_id", "in_reply_to_status_id")).alias("target"),
    ).filter(F.col("target").isNotNull() & F.col("src").isNotNull())
    links = refs.join(targets, "target").select("src", "dst")
    return links.filter(F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))


def author_influence_rank(
    spark: SparkSession, data_dir: str, damping: float = 0.85, tol: float = 1e-10
) -> DataFrame:
    """PageRank of authors over who reposts or replies to whom."""
    links = author_links(statuses(spark, data_dir)).withColumn("w", F.lit(1.0))
    scores = pagerank(links, damping=damping, tol=tol)
    return scores.select(F.col("id").alias("author_id"), "score")


def author_interaction_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of authors linked by reposts or replies, named by their smallest id."""
    links = author_links(statuses(spark, data_dir)).select(F.col("src").alias("a"), F.col("dst").alias("b"))
    comps = connected_components(links)
    return comps.select(F.col("vertex").alias("author_id"), F.col("component").alias("component_id"))


# Reference SQL (DuckDB): reply chains walked one step at a time.
_WALK = """
WITH RECURSIVE s AS (
  SELECT * FROM status_feed
  QUALIFY row_number() OVER (PARTITION BY status_id ORDER BY received_ms, seq) = 1
), n AS (
  SELECT s.status_id AS id,
         CASE WHEN p.status_id IS NOT NULL AND s.in_reply_to_status_id < s.status_id
              THEN s.in_reply_to_status_id END AS parent
  FROM s LEFT JOIN (SELECT status_id FROM s) p ON p.status_id = s.in_reply_to_status_id
), walk(id, cur, depth) AS (
  SELECT id, id, 0 FROM n
  UNION ALL
  SELECT w.id, n.parent, w.depth + 1 FROM walk w JOIN n ON n.id = w.cur WHERE n.parent IS NOT NULL
), r AS (
  SELECT id, arg_max(cur, depth) AS root, max(depth) AS depth FROM walk GROUP BY id
)
"""

REPLY_THREAD_ROOTS_SQL = _WALK + """
SELECT id AS status_id, root AS root_status_id, CAST(depth AS INT) AS depth FROM r
"""

THREAD_SIZES_SQL = _WALK + """
SELECT root AS root_status_id, count(*) AS n_statuses, CAST(max(depth) AS INT) AS max_depth
FROM r GROUP BY root HAVING count(*) > 1
"""
