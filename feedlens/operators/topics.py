"""Latent Dirichlet allocation for many short texts, by online variational Bayes.

Texts are rows (words, counts): the numbers of their distinct words and how often each
occurs. Tasks work on thousands of texts at once and add up what they learn for each
topic, so that only one row a topic reaches the driver in each step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, IntegerType, StructType

#: A text's mixture is settled when its weights move by less than this on average.
SETTLED = 1e-3
#: Rounds between two looks at which texts are settled.
ROUNDS = 4
#: Later steps change the topics less: by (DELAY + step) ** -DECAY.
DELAY, DECAY = 1024, 0.51


def digamma(x: np.ndarray) -> np.ndarray:
    """The derivative of log gamma at positive values, to eight digits."""
    below = 1 / x
    for ahead in range(1, 6):
        below += 1 / (x + ahead)
    x = x + 6
    square = 1 / (x * x)
    return np.log(x) - 0.5 / x - square * (1 / 12 - square * (1 / 120 - square / 252)) - below


def trigamma(x: np.ndarray) -> np.ndarray:
    """The derivative of :func:`digamma` at positive values."""
    below = sum(1 / (x + ahead) ** 2 for ahead in range(6))
    x = x + 6
    return below + 1 / x + 0.5 / x**2 + 1 / (6 * x**3) - 1 / (30 * x**5) + 1 / (42 * x**7)


def _mixtures(likely: np.ndarray, counts: np.ndarray, prior: np.ndarray) -> np.ndarray:
    """(topic, text) weights of texts that have equally many distinct words.

    ``likely`` is (topic, word, text): how likely each topic makes each word of a text.
    """
    left, weights = np.arange(counts.shape[1]), np.ones((len(prior), counts.shape[1]))
    settled = np.empty_like(weights)
    while len(left):
        for _ in range(ROUNDS):
            before, shares = weights, np.exp(digamma(weights))
            explained = np.einsum("kt,kwt->wt", shares, likely) + 1e-100
            weights = shares * np.einsum("wt,kwt->kt", counts / explained, likely) + prior[:, None]
        moving = np.abs(weights - before).mean(axis=0) > SETTLED
        settled[:, left[~moving]] = weights[:, ~moving]
        left, weights, counts, likely = left[moving], weights[:, moving], counts[:, moving], likely[:, :, moving]
    return settled


def _groups(batch: pa.RecordBatch, topics: np.ndarray, prior: np.ndarray):
    """(rows, words, counts, likely, mixtures) for each number of distinct words in the batch."""
    sizes = batch["words"].value_lengths().fill_null(0).to_numpy().astype(np.int64)
    starts, words, counts = np.cumsum(sizes) - sizes, batch["words"].flatten().to_numpy(), batch["counts"].flatten().to_numpy()
    for size in np.unique(sizes[sizes > 0]):
        rows = np.flatnonzero(sizes == size)
        places = starts[rows] + np.arange(size)[:, None]
        likely = np.take(topics, words[places], axis=1)
        yield rows, words[places], counts[places], likely, _mixtures(likely, counts[places], prior)


def _learn(shared):
    """One row a topic: how often it made each word, and the sum of its expected log shares."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        topics, prior = shared.value
        made, logs, n = np.zeros_like(topics), np.zeros(len(prior)), 0
        for batch in batches:
            found = []
            for rows, words, counts, likely, weights in _groups(batch, topics, prior):
                expected = digamma(weights)
                shares = np.exp(expected)
                explained = np.einsum("kt,kwt->wt", shares, likely) + 1e-100
                found.append((words.ravel(), (shares[:, None] * (counts / explained)).reshape(len(prior), -1)))
                logs += (expected - digamma(weights.sum(axis=0))).sum(axis=1)
                n += len(rows)
            if found:
                words, parts = np.concatenate([x for x, _ in found]), np.concatenate([x for _, x in found], axis=1)
                for topic, part in enumerate(parts):
                    made[topic] += np.bincount(words, part, made.shape[1])
        if n:
            columns = [range(len(prior)), [row.tobytes() for row in made * topics], logs, [n] * len(prior)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["topic", "made", "logs", "n"])

    return run


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, list] = {}
    for batch in batches:
        for row in batch.to_pylist():
            made, logs, n = sums.get(row["topic"], (0, 0, 0))
            sums[row["topic"]] = [made + np.frombuffer(row["made"]), logs + row["logs"], n + row["n"]]
    for topic, (made, logs, n) in sums.items():
        yield pa.RecordBatch.from_pylist([{"topic": topic, "made": made.tobytes(), "logs": logs, "n": n}])


def learn_topics(parts: list[DataFrame], vocabulary: int, n_topics: int, passes: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """(topics, prior): the weight of each of ``vocabulary`` words in each topic, and of each topic in any text.

    Each step learns from one of the ``parts``, and each pass from all of them. Parts should be
    random and about equally large; each of their rows has at least one word.
    """
    context, chance = parts[0].sparkSession.sparkContext, np.random.default_rng(seed)
    topics, prior = chance.gamma(100, 1 / 100, (n_topics, vocabulary)), np.full(n_topics, 1 / n_topics)
    columns = "topic long, made binary, logs double, n long"
    for step in range(passes * len(parts)):
        shared = context.broadcast((word_chances(topics), prior))
        learned = parts[step % len(parts)].mapInArrow(_learn(shared), columns)
        rows = learned.repartition("topic").mapInArrow(_add_up, columns).toArrow().sort_by("topic").to_pylist()
        shared.unpersist()
        if not rows:
            continue
        rate = (DELAY + step + 1) ** -DECAY
        made = np.stack([np.frombuffer(row["made"]) for row in rows])
        topics = (1 - rate) * topics + rate * (len(parts) * made + 1 / n_topics)
        # A Newton step towards the prior under which the texts' shares are likeliest.
        slope = digamma(prior.sum()) - digamma(prior) + np.array([row["logs"] / row["n"] for row in rows])
        bend = -trigamma(prior)
        common = (slope / bend).sum() / (1 / trigamma(prior.sum()) + (1 / bend).sum())
        moved = prior - rate * (slope - common) / bend
        prior = moved if (moved > 0).all() else prior
    return topics, prior


def word_chances(topics: np.ndarray) -> np.ndarray:
    """How likely each topic makes each word, as expected from the words' weights."""
    return np.exp(digamma(topics) - digamma(topics.sum(axis=1, keepdims=True)))


def judge_topics(texts: DataFrame, topics: np.ndarray, prior: np.ndarray) -> DataFrame:
    """``texts`` with the topic that explains most of each and its share instead of words and counts.

    Texts without words have no topic and share 0.
    """
    shared = texts.sparkSession.sparkContext.broadcast((word_chances(topics), prior))
    others = [field for field in texts.schema if field.name not in ("words", "counts")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            topic, share = np.full(len(batch), -1, np.int32), np.zeros(len(batch))
            for rows, _, _, _, weights in _groups(batch, *shared.value):
                topic[rows], share[rows] = weights.argmax(axis=0), weights.max(axis=0) / weights.sum(axis=0)
            columns = [*(batch[field.name] for field in others), pa.array(topic, mask=topic < 0), pa.array(share)]
            yield pa.RecordBatch.from_arrays(columns, [*(field.name for field in others), "topic", "share"])

    return texts.mapInArrow(run, StructType([*others]).add("topic", IntegerType()).add("share", DoubleType()))
