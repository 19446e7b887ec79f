"""Further analytics compared with reference SQL."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from feedlens.plans import insights
from feedlens.schemas import STATUS_FEED
from tests.conftest import assert_same_rows

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

CASES = [
    ("mentioned_handles_daily", insights.MENTIONED_HANDLES_DAILY_SQL),
    ("keyword_cooccurring_hashtags", insights.KEYWORD_COOCCURRING_HASHTAGS_SQL),
    ("country_language_matrix", insights.COUNTRY_LANGUAGE_MATRIX_SQL),
    ("verified_author_share", insights.VERIFIED_AUTHOR_SHARE_SQL),
    ("author_retention", insights.AUTHOR_RETENTION_SQL),
    ("fill_missing_countries", insights.FILL_MISSING_COUNTRIES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, duck, data_dir, name, sql):
    assert_same_rows(getattr(insights, name)(spark, data_dir), duck, sql)


def test_missing_countries_take_one_pass_over_the_feed(spark, tmp_path):
    author = lambda i: (i, "name", "handle", 1, False)
    place = lambda code: ("country", code, "town")
    deliveries = [
        # (status_id, author, place): the first delivery counts.
        (1, author(1), place("PE")),
        (2, author(1), place("PE")),
        (3, author(1), place("CL")),
        (4, author(1), None),
        (4, author(1), place("CL")),
        (5, author(1), place(None)),
        (6, author(2), place("b")),
        (7, author(2), place("B")),
        (8, author(2), None),
        (9, author(3), None),
        (10, author(None), place("TD")),
        (11, author(None), None),
        (12, None, place("TD")),
        (13, None, None),
        (1, author(1), place("CL")),
    ]
    rows = [(i, status, 1000 + i, EPOCH, "text", who, where, "en", [], None, None, "app") for i, (status, who, where) in enumerate(deliveries)]
    spark.createDataFrame(rows + rows[:4], STATUS_FEED).write.parquet(f"{tmp_path}/status_feed.parquet")
    found = insights.fill_missing_countries(spark, str(tmp_path))
    own = {1: "PE", 2: "PE", 3: "CL", 6: "b", 7: "B", 9: None, 10: "TD", 11: None, 12: "TD", 13: None}
    estimated = {4: "PE", 5: "PE", 8: "B"}
    assert sorted(map(tuple, found.collect())) == sorted([(i, c, False) for i, c in own.items()] + [(i, c, True) for i, c in estimated.items()])
    # First deliveries aren't picked again for the counts and for the join.
    assert "Window" not in found._jdf.queryExecution().executedPlan().toString()
