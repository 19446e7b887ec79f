"""Catalog, keyed store, maintenance and report jobs."""

from __future__ import annotations

import json
import os
import tempfile

import pytest

from feedlens.plans import reports
from tests.conftest import assert_same_rows


@pytest.mark.parametrize(
    "name,sql",
    [
        ("recent_keyword_report", reports.RECENT_KEYWORD_REPORT_SQL),
        ("keyword_language_report", reports.KEYWORD_LANGUAGE_REPORT_SQL),
    ],
)
def test_reports_match_reference_sql(spark, duck, data_dir, name, sql):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/report"
    lines = getattr(reports, name)(spark, data_dir, folder=folder)
    assert_same_rows(lines, duck, sql)
    written = spark.read.text(folder).count()
    assert written == lines.count()


def test_reports_on_a_store_filled_from_the_feed(spark, duck, data_dir):
    assert_same_rows(reports.feed_to_reports(spark, data_dir), duck, reports.FEED_TO_REPORTS_SQL)
