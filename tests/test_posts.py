"""Jobs over the stored post table, each compared with its reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from feedlens.plans import posts, steps
from tests.conftest import assert_same_rows

CASES = [
    ("current_tweets", posts.CURRENT_TWEETS_SQL),
    ("recent_keyword_users", posts.RECENT_KEYWORD_USERS_SQL),
    ("language_keyword_count", posts.LANGUAGE_KEYWORD_COUNT_SQL),
    ("top_languages", posts.TOP_LANGUAGES_SQL),
    ("keyword_search", posts.KEYWORD_SEARCH_SQL),
    ("language_id_range", posts.LANGUAGE_ID_RANGE_SQL),
    ("keyword_counts_by_language", posts.KEYWORD_COUNTS_BY_LANGUAGE_SQL),
    ("keyword_daily_counts", posts.KEYWORD_DAILY_COUNTS_SQL),
    ("country_post_counts", posts.COUNTRY_POST_COUNTS_SQL),
    ("top_countries_for_keyword", posts.TOP_COUNTRIES_FOR_KEYWORD_SQL),
    ("recent_keyword_user_posts", posts.RECENT_KEYWORD_USER_POSTS_SQL),
    ("top_keyword_authors", posts.TOP_KEYWORD_AUTHORS_SQL),
    ("language_daily_share", posts.LANGUAGE_DAILY_SHARE_SQL),
    ("unknown_language_rate_by_country", posts.UNKNOWN_LANGUAGE_RATE_BY_COUNTRY_SQL),
    ("cached_language_counts", posts.CACHED_LANGUAGE_COUNTS_SQL),
    ("language_name_lookup", posts.LANGUAGE_NAME_LOOKUP_SQL),
    ("top_languages_named", posts.TOP_LANGUAGES_NAMED_SQL),
    ("watch_term_match_counts", posts.WATCH_TERM_MATCH_COUNTS_SQL),
    ("unmatched_language_codes", posts.UNMATCHED_LANGUAGE_CODES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, duck, data_dir, name, sql):
    df = getattr(posts, name)(spark, data_dir)
    assert_same_rows(df, duck, sql)


def test_top_languages_prefix_and_ties(spark, data_dir):
    three = [tuple(r) for r in posts.top_languages(spark, data_dir, 3).orderBy("rank").collect()]
    four = [tuple(r) for r in posts.top_languages(spark, data_dir, 4).orderBy("rank").collect()]
    assert four[:3] == three
    assert [r[0] for r in four] == [1, 2, 3, 4]
    assert posts.top_languages(spark, data_dir, 0).count() == 0
    assert posts.top_languages(spark, data_dir, -2).count() == 0


def test_language_counts_sum_to_resolved_rows(spark, data_dir):
    counts = posts.cached_language_counts(spark, data_dir)
    total = counts.agg(F.sum("n")).first()[0]
    assert total == posts.current_tweets(spark, data_dir).count()
    first = sorted(counts.collect(), key=repr)
    assert sorted(counts.collect(), key=repr) == first
    counts.unpersist()


def test_plans_stay_in_the_jvm(spark, data_dir):
    plan = posts.recent_keyword_users(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    top = posts.top_languages(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in top


def test_keyword_search_reports_its_count(spark, data_dir):
    report = Observation("found")
    names = posts.recent_keyword_users(spark, data_dir, report=report).collect()
    assert report.get == {"n_posts": len(names)} and names


def test_counts_are_sorted_and_text_lowered(spark, data_dir):
    counts = [(-r.n, r.language is None, r.language or "") for r in steps.sorted_language_counts(spark, data_dir).collect()]
    assert counts == sorted(counts) and len(counts) > 3
    texts = {r.id: r.tweet_text for r in posts.resolved_posts(spark, data_dir).collect()}
    # Spark keeps a final sigma as it is written elsewhere in a word.
    same = lambda text: None if text is None else text.lower().replace("ς", "σ")
    lowered = steps.lowered_text(spark, data_dir).collect()
    assert len(lowered) == len(texts)
    assert all((r.lower_text and r.lower_text.replace("ς", "σ")) == same(texts[r.id]) for r in lowered)
