"""Property tests on generated posts (all rows are made up by Hypothesis)."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedlens.operators.aggregates import count_by
from feedlens.operators.joins import attach_language_name
from feedlens.operators.versions import resolve_latest
from feedlens.schemas import LANGUAGES, TWEET

IDS = st.sampled_from(["1", "2", " 2", "3", "abc", "", "1706659199000"])
LANGS = st.sampled_from(["en", "EN", "fr", "en-gb", "Unknown", None])
POSTS = st.lists(st.tuples(IDS, LANGS, st.sampled_from(["a", None, "That one"])), min_size=0, max_size=25)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _frame(spark, rows):
    data = [(i, seq, "u", text, "PL", lang) for seq, (i, lang, text) in enumerate(rows, start=1)]
    return spark.createDataFrame(data, TWEET)


def _latest(rows):
    best = {}
    for seq, (i, lang, text) in enumerate(rows, start=1):
        best[i] = (seq, lang)
    return best


@SETTINGS
@given(rows=POSTS)
def test_resolution_and_group_counts(spark, rows):
    df = _frame(spark, rows)
    resolved = resolve_latest(df)
    want = _latest(rows)
    assert sorted(r.seq for r in resolved.collect()) == sorted(s for s, _ in want.values())
    counts = {r.language: r.n for r in count_by(resolved, "language").collect()}
    assert counts == dict(Counter(lang for _, lang in want.values()))
    assert sum(counts.values()) == len(want)


@SETTINGS
@given(rows=POSTS)
def test_language_names_keep_every_row(spark, rows):
    df = resolve_latest(_frame(spark, rows))
    # Made-up list with a repeated code, which must not multiply posts.
    langs = spark.createDataFrame(
        [("en", "production", "English"), ("en", "production", "English again"), ("fr", "production", "French")],
        LANGUAGES,
    )
    named = attach_language_name(df, langs)
    assert named.count() == df.count()
    unknown = named.filter(~F.col("language").isin("en", "fr") | F.col("language").isNull())
    assert unknown.filter(F.col("language_name") != "Unknown").count() == 0


def test_plan_shapes(spark, data_dir):
    from feedlens.plans import posts

    plan = posts.language_name_lookup(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    scan = posts.top_languages(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id:string,seq:bigint,language:string>" in scan
    for job in (posts.top_languages, posts.recent_keyword_users, posts.keyword_counts_by_language):
        text = job(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text


def test_term_matching_paths_agree(spark, data_dir):
    from feedlens.operators.joins import match_terms
    from feedlens.plans.feed import statuses
    from feedlens.sources.tables import read_table

    st = statuses(spark, data_dir).select("status_id", "text", "lang")
    terms = read_table(spark, data_dir, "watch_terms")
    small = {(r.status_id, r.term_id) for r in match_terms(st, terms).collect()}
    # A bound of zero forces the character-gram join used for large term lists.
    large = {(r.status_id, r.term_id) for r in match_terms(st, terms, max_broadcast_terms=0).collect()}
    assert small == large and small


def test_row_numbers_are_consecutive_across_partitions(spark):
    from feedlens.operators.numbering import number_rows

    # Made-up values spread over many partitions, numbered in sorted order.
    df = spark.range(0, 5000, numPartitions=13).select((F.col("id") * 7 % 5000).alias("v"))
    got = number_rows(df.orderBy("v"), start=1).collect()
    assert sorted(r.line_no for r in got) == list(range(1, 5001))
    assert all(r.line_no == r.v + 1 for r in got)
