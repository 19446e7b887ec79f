"""Quality scores: held-out accuracy, odd rows and labels."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from feedlens.llm.quality import features, fit_pairs, learn_quality, quality_of_documents, score_quality


def test_quality_accuracy(spark, data_dir):
    found = quality_of_documents(spark, data_dir).join(spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id").where("held_out")
    right = found.groupBy("quality").agg(F.avg((F.col("quality") == F.col("predicted")).cast("int")).alias("share"))
    assert all(r.share > 0.9 for r in right.collect())


def test_weights_follow_preferences():
    """The second number decides which row is better, the first is noise."""
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(2000, 2)).astype(np.float32)
    good = rows[:, 1] + 0.1 * rng.normal(size=2000) > -1
    model = fit_pairs(rows, good)
    assert model.weights[1] > 20 * abs(model.weights[0])
    assert np.mean((rows @ model.weights >= model.threshold) == good) > 0.97


def test_odd_texts_and_labels(spark):
    rows = [(i, "plain words in a row" if i % 3 else f"!! ## {i} ||", "x") for i in range(60)]
    rows += [(100, None, "x"), (101, "", "x"), (102, "plain words " * 100_000, None), (None, "plain words", "x"), (0, "!! ## 0 ||", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `Score` string")
    labels = spark.createDataFrame([(i, min(i % 3, 1)) for i in range(60)] + [(1, 1), (None, 0), (2, None)], "doc_id long, quality int")
    got = score_quality(docs, learn_quality(docs, labels))
    assert got.columns == ["doc_id", "text", "score", "predicted"]
    found = got.collect()
    assert len(found) == 65 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found)
    assert all(r.predicted == min(r.doc_id % 3, 1) for r in found if r.doc_id is not None and r.doc_id < 60)
    assert learn_quality(docs, labels.where("quality = 1")) is None and learn_quality(docs, labels.limit(0)) is None
    assert {r.predicted for r in score_quality(docs, None).collect()} == {1}
    assert score_quality(docs.limit(0), None).count() == 0


def test_every_labelled_text_counts(spark):
    """Made-up texts: of 400 examples only three are poor, and groups hold 40."""
    rows = [(i, "!! ## || ##" if i in (7, 150, 333) else f"plain words in row {i}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.select("doc_id", F.col("doc_id").isin(7, 150, 333).cast("int").alias("poor")).selectExpr("doc_id", "1 - poor AS quality")
    found = score_quality(docs, learn_quality(docs, labels, examples=40)).where("predicted = 0")
    assert {r.doc_id for r in found.collect()} == {7, 150, 333}


def test_features_do_not_depend_on_neighbours():
    texts = pa.array(["a a a b", None, "", "Zürich 12!", "a a"])
    alone = np.concatenate([features(texts.slice(i, 1)) for i in range(5)])
    assert np.allclose(features(texts), alone)
