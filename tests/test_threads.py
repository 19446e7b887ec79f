"""Graph jobs checked against brute-force computations on the collected graph."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.operators.graph import chain_roots, connected_components, pagerank
from feedlens.plans import feed, threads


def _first(spark, data_dir):
    return [
        (r.status_id, r.in_reply_to_status_id, r.retweeted_status_id, r.author_id)
        for r in feed.statuses(spark, data_dir)
        .select("status_id", "in_reply_to_status_id", "retweeted_status_id", F.col("author.id").alias("author_id"))
        .collect()
    ]


def _brute_roots(rows):
    ids = {r[0] for r in rows}
    parent = {r[0]: (r[1] if r[1] is not None and r[1] in ids and r[1] < r[0] else None) for r in rows}
    out = {}
    for s in parent:
        cur, depth = s, 0
        while parent[cur] is not None:
            cur, depth = parent[cur], depth + 1
        out[s] = (cur, depth)
    return out


def test_reply_roots_and_thread_sizes(spark, data_dir):
    want = _brute_roots(_first(spark, data_dir))
    got = {r[0]: (r[1], r[2]) for r in threads.reply_thread_roots(spark, data_dir).collect()}
    assert got == want
    sizes = defaultdict(lambda: [0, 0])
    for root, depth in want.values():
        sizes[root][0] += 1
        sizes[root][1] = max(sizes[root][1], depth)
    want_sizes = {k: tuple(v) for k, v in sizes.items() if v[0] > 1}
    got_sizes = {r[0]: (r[1], r[2]) for r in threads.thread_sizes(spark, data_dir).collect()}
    assert got_sizes == want_sizes


def _brute_links(rows):
    author = {r[0]: r[3] for r in rows}
    links = []
    for sid, reply, rt, a in rows:
        for target in (rt, reply):
            if target is not None and target in author:
                b = author[target]
                if a is not None and b is not None and a != b:
                    links.append((a, b))
    return links


def test_components_equal_union_find(spark, data_dir):
    links = _brute_links(_first(spark, data_dir))
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for v in list(parent):
        members[find(v)].append(v)
    want = {v: min(vs) for vs in members.values() for v in vs}
    got = {r[0]: r[1] for r in threads.author_interaction_components(spark, data_dir).collect()}
    assert got == want


def test_pagerank_equals_power_iteration(spark, data_dir):
    links = _brute_links(_first(spark, data_dir))
    nodes = sorted({x for e in links for x in e})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b in links:
        w[idx[a], idx[b]] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = r[out == 0].sum()
        flow = (r[out > 0] / out[out > 0]) @ w[out > 0]
        new = 0.15 / n + 0.85 * (flow + dangling / n)
        if np.abs(new - r).sum() < 1e-14:
            r = new
            break
        r = new
    got = {row[0]: row[1] for row in threads.author_influence_rank(spark, data_dir).collect()}
    assert set(got) == set(nodes)
    assert max(abs(got[v] - r[idx[v]]) for v in nodes) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_operators_on_made_up_graphs(spark):
    # Made-up chain 1 <- 2 <- ... <- 40 plus a lone node, to force many jumps.
    nodes = spark.createDataFrame([(i, i - 1 if i > 1 else None) for i in range(1, 41)] + [(100, None)], "id long, parent long")
    got = {r.id: (r.root, r.depth) for r in chain_roots(nodes).collect()}
    assert got[40] == (1, 39) and got[1] == (1, 0) and got[100] == (100, 0)
    # Made-up path 10-9-...-1 and a separate pair.
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 10)] + [(50, 60)], "a long, b long")
    comps = {r.vertex: r.component for r in connected_components(edges).collect()}
    assert all(comps[i] == 1 for i in range(1, 11)) and comps[60] == 50
    ring = spark.createDataFrame([(1, 2, 1.0), (2, 3, 1.0), (3, 1, 1.0)], "src long, dst long, w double")
    scores = [r.score for r in pagerank(ring).collect()]
    assert all(abs(s - 1 / 3) < 1e-9 for s in scores)


def test_roots_match_reference_sql(spark, duck, data_dir):
    from tests.conftest import assert_same_rows

    assert_same_rows(threads.reply_thread_roots(spark, data_dir), duck, threads.REPLY_THREAD_ROOTS_SQL)
    assert_same_rows(threads.thread_sizes(spark, data_dir), duck, threads.THREAD_SIZES_SQL)


def test_pagerank_without_convergence_is_an_error(spark):
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 3, 1.0), (3, 1, 1.0), (1, 3, 1.0)], "src long, dst long, w double")
    with pytest.raises(RuntimeError):
        pagerank(edges, max_rounds=2)
