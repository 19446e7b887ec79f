"""Quality scores learned from preferences between pairs of texts.

A text's strength is a weighted sum of simple features: how often each kind of
character occurs, how long and how varied its words are. In the Bradley-Terry model
the better of two texts wins with the logistic probability of the difference of their
strengths. The weights are fitted to pairs of one good and one poor labelled
text, so only differences count, however rare poor texts are. Many examples are dealt
into groups, whose weights are fitted side by side and averaged. The threshold is the
quantile of all strengths that leaves out as many examples as are poor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.context import scratch_path
from feedlens.llm import text as T
from feedlens.llm.language_id import held_out
from feedlens.llm.rows import add_columns

#: Labelled examples that weights are fitted on at once; more of them make more groups.
EXAMPLES = 20_000
#: Examples of the rarer kind that a group has on average at least; they go to several groups if need be.
LEAST_RARE = 50
#: Steps of the fit, and pairs compared in each.
STEPS, PAIRS = 400, 20_000

#: Each ASCII mark is a kind of character; digits, capitals, small letters and all others are one each.
_MARKS = [b for b in range(128) if not chr(b).isalnum()]
KINDS = np.full(256, len(_MARKS) + 3, np.int32)
KINDS[_MARKS] = np.arange(len(_MARKS))
for _place, _range in enumerate((slice(48, 58), slice(65, 91), slice(97, 123))):
    KINDS[_range] = len(_MARKS) + _place
N_KINDS = len(_MARKS) + 4


def features(texts: pa.Array) -> np.ndarray:
    """One row of numbers for each text; a null one counts as empty."""
    size = len(texts)
    data = texts.cast(pa.large_binary()).fill_null(b"")
    ends = np.frombuffer(data.buffers()[1], np.int64, size + 1, data.offset * 8)
    raw = np.frombuffer(data.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    lengths = np.diff(ends)
    kinds = np.stack([np.bincount(KINDS[raw[a:b]], minlength=N_KINDS) for a, b in zip(ends[:-1] - ends[0], ends[1:] - ends[0], strict=True)])
    words = T.Words(texts)
    counts, owners, hashes = np.maximum(1, words.counts()), words.owners(), words.hashes()
    # Words that repeat one before them, and those that repeat the last one.
    order = np.lexsort((hashes, owners))
    known = (hashes[order][1:] == hashes[order][:-1]) & (owners[order][1:] == owners[order][:-1])
    echoed = (hashes[1:] == hashes[:-1]) & (owners[1:] == owners[:-1])
    known, echoed = (np.bincount(of[1:][same], minlength=size) / counts for of, same in ((owners[order], known), (owners, echoed)))
    letters = np.diff(words.bounds)
    mean, single = (np.bincount(owners, x, minlength=size) / counts for x in (letters, letters == 1))
    shares = np.sqrt(kinds / np.maximum(1, lengths)[:, None])
    others = [known, np.sqrt(echoed), mean / 10, single, np.log(counts) / 5, np.log1p(lengths) / 5]
    return np.column_stack([shares, np.log1p(kinds) / 5, *others]).astype(np.float32)


@dataclass
class QualityModel:
    """Strengths are ``features @ weights``; texts from ``threshold`` on are good."""

    weights: np.ndarray
    threshold: float

    def scores(self, texts: pa.Array, cut: float) -> np.ndarray:
        """From 0 to 1; the threshold scores ``cut``."""
        above = features(texts) @ self.weights - self.threshold + np.log(cut / (1 - cut))
        return 1 / (1 + np.exp(-np.clip(above, -500, 500)))


def fit_pairs(rows: np.ndarray, good: np.ndarray, steps: int = STEPS, pairs: int = PAIRS) -> QualityModel:
    """The weights under which good rows most likely beat poor ones, by gradient steps on random pairs."""
    middle, spread = rows.mean(axis=0), rows.std(axis=0) + 1e-3
    rows = (rows - middle) / spread
    better, worse = np.flatnonzero(good), np.flatnonzero(~good)
    rng = np.random.default_rng(1)
    weights, mean, square = np.zeros((3, rows.shape[1]))
    for step in range(1, steps + 1):
        a, b = rng.choice(better, pairs), rng.choice(worse, pairs)
        strength = rows @ weights
        surprise = 1 / (1 + np.exp(np.clip(strength[a] - strength[b], -500, 500)))
        push = np.bincount(a, surprise, len(rows)) - np.bincount(b, surprise, len(rows))
        slope = 1e-4 * weights - push @ rows / pairs
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights = weights - 0.03 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    weights = weights / spread
    strengths = (rows * spread + middle) @ weights
    return QualityModel(weights.astype(np.float32), float(np.quantile(strengths, np.mean(~good), method="midpoint")))


def _with_features(batch: pa.RecordBatch) -> pa.RecordBatch:
    rows = features(batch["text"])
    flat = pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), rows.shape[1]).cast(pa.list_(pa.float32()))
    return pa.RecordBatch.from_arrays([batch["doc_id"], flat], ["doc_id", "features"])


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def _fit_group(group: pa.Table) -> pa.Table:
    group = group.sort_by("doc_id")
    good = group["quality"].to_numpy() == 1
    fitted = [] if good.all() or not good.any() else [fit_pairs(_matrix(group["features"]), good).weights.tolist()]
    return pa.table({"n": pa.array([len(good)] * len(fitted), pa.int64()), "weights": pa.array(fitted, pa.list_(pa.float32()))})


def _strengths(weights: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield pa.RecordBatch.from_pydict({"strength": _matrix(batch["features"]).astype(np.float64) @ weights})

    return run


def learn_quality(documents: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> QualityModel | None:
    """A model of ``labels`` (doc_id, quality 0 or 1); None unless both values occur.

    Every labelled document counts. Weights are fitted on groups of about ``examples`` of them,
    and only the weights of each group reach the driver.
    """
    spark = documents.sparkSession
    labelled = labels.select("doc_id", F.col("quality").cast("int")).where("quality in (0, 1) and doc_id is not null").dropDuplicates(["doc_id"])
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    folder = scratch_path(spark, "quality-examples")
    texts.mapInArrow(T.each_piece(_with_features), "doc_id long, features array<float>").join(labelled, "doc_id").write.parquet(folder)
    found = spark.read.parquet(folder)
    n_good, n_poor = found.agg(F.count_if(F.col("quality") == 1), F.count_if(F.col("quality") == 0)).first()
    if not n_good or not n_poor:
        return None
    total, rarer = n_good + n_poor, min(n_good, n_poor)
    n_groups = -(-total // examples)
    copies = F.when(F.col("quality") == int(n_good < n_poor), min(n_groups, -(-LEAST_RARE * n_groups // rarer))).otherwise(1)
    dealt = found.withColumn("copy", F.explode(F.sequence(F.lit(1), copies)))
    dealt = dealt.withColumn("group", F.pmod(F.xxhash64("doc_id") + F.col("copy"), F.lit(n_groups)))
    fitted = dealt.groupBy("group").applyInArrow(_fit_group, "n long, weights array<float>").toArrow()
    weights = np.average(_matrix(fitted["weights"]), axis=0, weights=fitted["n"].to_numpy()).astype(np.float32)
    # The threshold lies in the middle between the two strengths around that quantile.
    around = [(n_poor - 0.5) / total, (n_poor + 0.5) / total]
    strengths = found.select("features").mapInArrow(_strengths(weights), "strength double")
    return QualityModel(weights, float(np.mean(strengths.agg(F.percentile_approx("strength", around, 1_000_000)).first()[0])))


def score_quality(documents: DataFrame, model: QualityModel | None, cut: float = 0.3) -> DataFrame:
    """The documents with ``score`` (0 to 1) and ``predicted`` (1 from ``cut`` on, the model's threshold).

    Only ``text`` is looked at, whole; a null text counts as empty. Without a model all
    scores are ``cut``. Rows are independent; existing columns named like the results
    are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def find(texts: pa.Array) -> list[pa.Array]:
        model = shared.value
        return [pa.array(np.full(len(texts), cut) if model is None else model.scores(texts, cut).astype(np.float64))]

    scored = add_columns(documents.drop("predicted"), find, "score double")
    return scored.withColumn("predicted", (F.col("score") >= cut).cast("int"))


def quality_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out for measuring."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").withColumn("held_out", held_out(5, 0))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out(5, 0))
    return score_quality(documents.select("doc_id", "held_out", "text"), learn_quality(documents, labels)).drop("text")
