"""Erased authors against reference SQL and a chain of reposts."""

from __future__ import annotations

from feedlens.plans import erasure
from tests.conftest import assert_same_rows


def test_matches_reference_sql(spark, duck, data_dir):
    assert_same_rows(erasure.erase_authors(spark, data_dir), duck, erasure.ERASE_AUTHORS_SQL)


def test_chains_of_reposts_go_whole(spark):
    # Made-up statuses: 2 to 5 repost one another in a row, 6 and 7 repost each other.
    rows = [(1, 9, None), (1, None, None), (2, 8, 1), (3, 8, 2), (4, None, 3), (5, 7, 4), (6, 7, 7), (7, 7, 6), (8, None, None)]
    feed = spark.createDataFrame(rows, "status_id long, author_id long, retweeted_status_id long")
    feed = feed.selectExpr("status_id", "named_struct('id', author_id) as author", "retweeted_status_id")
    erased = lambda *ids: sorted(r.status_id for r in erasure.erased_statuses(feed, ids).collect())
    assert erased(9) == [1, 2, 3, 4, 5]
    assert erased(7) == [5, 6, 7]
    assert erased() == erased(123) == []
