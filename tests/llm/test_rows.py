"""Columns that clash with names inside the operators, or that need quotes, come back unchanged."""

from __future__ import annotations

import pytest

from feedlens.llm.curriculum import mix_sources
from feedlens.llm.language_id import identify_languages, learn_languages
from feedlens.llm.line_dedup import remove_repeated_lines
from feedlens.llm.quality import score_quality
from feedlens.llm.toxicity import score_toxicity

OPERATORS = {
    "language": lambda docs: identify_languages(docs, learn_languages(docs)),
    "lines": remove_repeated_lines,
    "mix": mix_sources,
    "quality": lambda docs: score_quality(docs, None),
    "toxicity": lambda docs: score_toxicity(docs, None),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_column_names(spark, name):
    odd = ["source url", "_ahead", "_part", "row", "a.b", "tick`s", "c0"]
    rows = [(i, f"one text {i}", "en", "s") for i in range(4)] + [(None, None, None, None)]
    rows = [(*r, *[f"{name} {r[0]}" for name in odd]) for r in rows]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", *odd])
    got = OPERATORS[name](docs)
    assert got.columns[: len(docs.columns)] == docs.columns
    key = lambda row: str(row[0])
    assert sorted((tuple(r)[: len(docs.columns)] for r in got.collect()), key=key) == sorted(rows, key=key)
