"""The stages from raw documents to a training set, on a corpus made up for the test."""

from __future__ import annotations

import os
import tempfile

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, `source url` string"
WORDS = {
    "en": "the house that stood by the river was old and quiet when we came back from town in the evening",
    "de": "das alte haus am fluss war still und leer als wir am abend aus der stadt zum garten kamen",
}


def prose(lang: str, seed: int, n: int = 60) -> str:
    """Words of one language in an order of their own."""
    words = WORDS[lang].split()
    return " ".join(words[(seed * 7 + i * (seed % 5 + 1) + i * i // (seed + 2)) % len(words)] + str(seed * (i % 9 == 0) or "") for i in range(n))


@pytest.fixture(scope="module")
def corpus(spark):
    menu = "\n".join(["home of the river house", "about the old town", "news from the evening"])
    item = prose("en", 77, 40)
    texts = {i: prose("de" if i % 3 == 0 else "en", i) for i in range(1, 31)}
    texts |= {40: texts[1], 41: texts[2] + " again", 42: f"{menu}\n{prose('en', 42)}", 43: f"{menu}\n{prose('en', 43)}"}
    texts |= {44: item + " " + prose("en", 44, 20), 45: None, 46: "", 47: "12 !! 34", 48: menu, 49: prose("en", 49, 300_000)}
    rows = [(i, t, "de" if i % 3 == 0 and i < 40 else "en", f"s{i % 2}", len(t or ""), f"u{i}") for i, t in texts.items()]
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame([("b1", item)], "item_id string, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
    return folder


def test_each_stage_drops_what_it_should(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    columns, gone = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, corpus)
        assert kept.columns == columns
        kept = spark.createDataFrame(kept.collect(), SCHEMA)
        gone.append({r.doc_id for r in docs.collect()} - {r.doc_id for r in kept.collect()})
        docs = kept
    # Without letters; nothing but a menu that another page has; copies; a benchmark item inside.
    assert gone == [{45, 46, 47}, {48}, {40, 41}, {44}]
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert texts[42].startswith("home of") and not texts[43].startswith("home of")


def test_whole_run_and_empty_corpus(spark, corpus):
    mixed = corpus_pipeline.run(spark, corpus)
    ids = [r.doc_id for r in mixed.collect()]
    assert len(ids) == len(set(ids)) > 10 and not {40, 41, 44, 45, 46, 47, 48} & set(ids)
    empty = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, corpus).count() == 0
