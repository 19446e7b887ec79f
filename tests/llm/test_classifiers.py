"""Language identification and toxicity: held-out accuracy and odd rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from feedlens.llm import toxicity
from feedlens.llm.language_id import LanguageFilters, identify_languages, language_of_documents, learn_languages
from feedlens.llm.toxicity import fit_examples, score_toxicity, toxicity_of_documents

ODD = "doc_id long, text string, lang string, score string"


def test_language_accuracy(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "lang")
    right = language_of_documents(spark, data_dir).join(labels, "doc_id").where("held_out and lang is not null")
    assert right.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_language_of_odd_texts(spark):
    train = spark.createDataFrame([("the cat and the dog", "en"), ("der hund und die katze", "de"), (None, "en"), ("x", None)], "text string, lang string")
    rows = [(1, None, "a", "s"), (2, "", "a", "s"), (3, "12 !?", None, "s"), (4, "the dog", "de", "s"), (4, "the dog", "de", "s"), (None, "die katze", None, None)]
    docs = spark.createDataFrame(rows, ODD)
    got = identify_languages(docs, learn_languages(train))
    assert got.columns == ["doc_id", "text", "lang", "lang_pred", "score"]
    assert sorted((str(r.doc_id), r.lang_pred) for r in got.collect()) == [
        ("1", "und"), ("2", "und"), ("3", "und"), ("4", "en"), ("4", "en"), ("None", "de"),
    ]
    assert {r.lang_pred for r in identify_languages(docs, LanguageFilters.build({})).collect()} == {"und"}
    assert identify_languages(docs.limit(0), learn_languages(train)).count() == 0


def test_toxicity_accuracy(spark, data_dir):
    """At this size few labelled texts are toxic, so the bar is low; it rises with the data."""
    found = toxicity_of_documents(spark, data_dir).join(spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id").where("held_out")
    right = found.agg(F.avg((F.col("toxic") == F.col("predicted")).cast("int"))).first()[0]
    assert right > 0.9


def weighted_terms(text, examples, toxic, documents):
    """A text's vector as a dictionary, by the definition: TF-IDF, more for terms that tell toxic examples apart."""
    terms = lambda t: [x for w in re.findall(r"[a-z]+", (t or "").lower()) for x in (w, (w[:4],))]
    share, vector = sum(toxic) / len(toxic), {}
    for term, n in Counter(terms(text)).items():
        having = [is_toxic for example, is_toxic in zip(examples, toxic) if term in terms(example)]
        if having:
            idf = math.log((len(documents) + 1) / (sum(term in terms(d) for d in documents) + 1)) + 1
            telling = (sum(having) - len(having) * share) ** 2 / (len(having) * share * (1 - share))
            vector[term] = (1 + math.log(n)) * idf * max(1, telling / toxicity.TELLING)
    length = math.sqrt(sum(x * x for x in vector.values()))
    return {term: x / length for term, x in vector.items()}


def test_nearest_examples_equal_a_plain_search(spark):
    """The words are made up for the test; "vile" marks the toxic texts."""
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcde") for _ in range(rng.choice([1, 2, 2, 3, 6])))
    texts = [" ".join(word() for _ in range(rng.randrange(1, 30))) + " vile" * (i % 3 == 0) for i in range(260)]
    docs = spark.createDataFrame([*enumerate(texts), (900, None), (901, ""), (902, "9 9"), (None, "vile")], "doc_id long, text string")
    toxic = [int(i % 3 == 0) for i in range(200)]
    index = fit_examples(docs, spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int"))
    every = [*texts, None, "", "9 9", "vile"]
    vectors = [weighted_terms(t, texts[:200], toxic, every) for t in texts]
    found, starts = toxicity._vectors(pa.array(texts), index.vocabulary), np.arange(len(texts) + 1)
    starts = np.searchsorted(found[0], starts)
    nearest = index.nearest([(found[1][a:b], found[2][a:b]) for a, b in zip(starts, starts[1:])], 15)
    for own, (places, cosines) in zip(vectors, nearest):
        want = {i: sum(x * example.get(term, 0) for term, x in own.items()) for i, example in enumerate(vectors[:200])}
        best = sorted((x for x in want.values() if x > 0), reverse=True)[:15]
        assert np.allclose(cosines, best, atol=2e-5)
        assert np.allclose([want[i] for i in index.ids[places]], cosines, atol=2e-5)
    got = {r.doc_id: r for r in score_toxicity(docs, index).collect()}
    assert len(got) == 264 and got[None].predicted == 1 and got[900].score == got[901].score == got[902].score
    assert all(got[i].predicted == int(i % 3 == 0) for i in range(200, 260))


def test_blocks_without_near_examples_are_left_out(monkeypatch):
    """Texts of four languages, each with a common word of its own: each looks into its own blocks."""
    rng = np.random.default_rng(2)
    texts = [f"{c} " * 5 + " ".join(f"{c}{x}" for x in "".join(rng.choice(list("pqrstuv"), 12))) for c in "abcd" for _ in range(128)]
    monkeypatch.setattr(toxicity, "TEXTS", 1)
    found = toxicity._vectors(pa.array(texts), np.unique(toxicity._terms(pa.array(texts))[0]))
    size = len(np.unique(found[1]))
    index = toxicity.ExampleIndex.build(np.arange(size, dtype=np.uint64), np.ones(size), np.arange(512), np.arange(512) % 2, found, 0.5)
    looked = []
    plain = index._among_blocks
    monkeypatch.setattr(index, "_among_blocks", lambda *args: looked.append(plain(*args)) or looked[-1])
    starts = np.searchsorted(found[0], np.arange(513))
    index.nearest([(found[1][a:b], found[2][a:b]) for a, b in zip(starts, starts[1:])], 15)
    share = np.mean([(x.reshape(len(x), -1, toxicity.BLOCK) > 0).any(axis=2).mean() for x in looked])
    assert share < 0.5


def test_no_examples(spark):
    docs = spark.createDataFrame([(1, "a text"), (2, None)], "doc_id long, text string")
    assert score_toxicity(docs, None).where("score > 0").count() == 0
    assert fit_examples(docs, spark.createDataFrame([], "doc_id long, toxic int")) is None
    assert score_toxicity(docs.limit(0), None).count() == 0


def test_copy_of_an_example_without_telling_words(spark):
    """The words are made up for the test; "vile" marks most of the toxic texts, but not the copied one."""
    texts = [f"vile rant{i}" if i % 3 == 0 else f"good day{i}" for i in range(90)] + ["quiet words nobody else has"] * 2
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(91)], "doc_id long, toxic int")
    found = score_toxicity(docs, fit_examples(docs, labels)).where("doc_id = 91").first()
    assert found.nearest == [90] and found.predicted == 1
