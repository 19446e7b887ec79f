"""Toxicity scores from the nearest labelled examples.

Texts are compared by the cosine of their TF-IDF vectors over all terms of the
examples; terms that tell toxic texts from others weigh more. The nearest examples are
exact. Rare terms have short posting lists, which are added up in full. The long lists of
frequent terms are kept in blocks of examples with the highest weight of each term in
each block, and a block is looked into only if these could lift one of its examples among
the nearest. The nearest examples vote with their similarity, and come with the
score as evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.context import ensure_checkpoint_dir
from feedlens.llm import text as T
from feedlens.llm.language_id import held_out
from feedlens.llm.rows import add_columns, quoted

#: Labelled examples that the classifier is fitted on, drawn by a hash of their id, and their distinct terms in all.
EXAMPLES, POSTINGS = 4_000, 3_000_000
#: Terms of the most examples, whose lists are kept in blocks, and examples in a block.
FREQUENT, BLOCK = 1024, 32
#: From this squared distance from the expected number of toxic texts on, in variances, a term weighs more.
TELLING = 15
#: Texts compared at once.
TEXTS = 64
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Terms of all texts and their owners: whole words, and the words' first four bytes."""
    words = T.Words(texts, T.LETTER_WORDS)
    if not len(words):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    sizes = np.diff(words.bounds)
    data = np.concatenate((words.data, np.zeros(4, np.uint8)))
    stems = sum(np.where(sizes > i, data[words.bounds[:-1] + i], 0).astype(np.uint64) << np.uint64(8 * i) for i in range(4))
    owners = words.owners()
    return np.concatenate((words.hashes(), (stems + np.uint64(1)) * _ODD)), np.concatenate((owners, owners))


def _vectors(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, term, frequency) for the vocabulary's terms; ``vocabulary`` is sorted."""
    terms, owners = _terms(texts)
    at = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
    known = vocabulary[at] == terms
    keys, n = np.unique(owners[known] * len(vocabulary) + at[known], return_counts=True)
    return keys // len(vocabulary), keys % len(vocabulary), n


@dataclass
class ExampleIndex:
    """Unit vectors of the examples as one posting list for each term.

    The list of term i lies from ``begin[i]`` to ``begin[i + 1]`` in ``places`` and
    ``weights``; ``vocabulary`` is sorted. Similar examples have neighbouring places.
    """

    vocabulary: np.ndarray
    importance: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    begin: np.ndarray
    places: np.ndarray
    weights: np.ndarray
    prior: float

    @classmethod
    def build(cls, vocabulary, importance, ids, toxic, rows, prior) -> ExampleIndex:
        texts, terms, n = rows
        weights = ((1 + np.log(n)) * importance[terms]).astype(np.float32)
        weights /= np.sqrt(np.bincount(texts, weights**2, len(ids))).astype(np.float32)[texts]
        having = np.bincount(terms, minlength=len(vocabulary))
        # Examples stand beside those with the same most common term, then the same weighty one, so that a block has one language.
        first = np.searchsorted(texts, np.arange(len(ids)))
        common, weighty = (terms[np.lexsort((-weights * having[terms] ** power, texts))[first]] for power in (1.0, 0.5))
        order = np.lexsort((weighty, common))
        place = np.empty(len(ids), np.int32)
        place[order] = np.arange(len(ids), dtype=np.int32)
        by_term = np.argsort(terms, kind="stable")
        begin = np.concatenate(([0], np.cumsum(having)))
        return cls(vocabulary, importance, ids[order], toxic[order], begin, place[texts[by_term]], weights[by_term], prior)

    @cached_property
    def blocks(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each term's row among the frequent ones, or -1; their weights by (block, row, example); the highest by (row, block)."""
        terms = np.argsort(-np.diff(self.begin), kind="stable")[:FREQUENT]
        rows, inside = np.full(len(self.vocabulary), -1), np.zeros((-(-len(self.ids) // BLOCK), len(terms), BLOCK), np.float32)
        rows[terms] = np.arange(len(terms))
        for row, term in enumerate(terms):
            own = slice(self.begin[term], self.begin[term + 1])
            inside[self.places[own] // BLOCK, row, self.places[own] % BLOCK] = self.weights[own]
        return rows, inside, inside.max(axis=2).T.copy()

    def _rare(self, terms: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
        begin = self.begin[terms]
        n = self.begin[terms + 1] - begin
        at = np.arange(n.sum()) + np.repeat(begin - (np.cumsum(n) - n), n)
        return np.bincount(self.places[at], self.weights[at] * np.repeat(weights, n), size)

    def nearest(self, queries: list[tuple[np.ndarray, np.ndarray]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Places and cosines of the k examples most similar to each query, given as its terms and their
        frequencies; equal ones by id. Examples without a common term are left out."""
        rows, inside, highest = self.blocks
        frequent, rare = np.zeros((len(queries), inside.shape[1]), np.float32), []
        for i, (terms, n) in enumerate(queries):
            query = ((1 + np.log(n)) * self.importance[terms]).astype(np.float32)
            query /= np.sqrt((query**2).sum())
            row = rows[terms]
            frequent[i, row[row >= 0]] = query[row >= 0]
            rare.append((terms[row < 0], query[row < 0]))
        bounds = frequent @ highest
        results: list = [None] * len(queries)
        # Queries with the same best block have most blocks in common.
        order = np.argsort(bounds.argmax(axis=1), kind="stable")
        for some in np.array_split(order, -(-len(order) // TEXTS)):
            found = self._among_blocks(frequent[some], [rare[i] for i in some], bounds[some], k)
            for i, cosines in zip(some, found, strict=True):
                places = np.flatnonzero(cosines > max(np.partition(cosines, -k)[-k] - 2e-6 if len(cosines) > k else 0, 0))
                # Sums in another order differ in the last digits.
                near = np.round(cosines[places].astype(np.float64), 6)
                best = np.lexsort((self.ids[places], -near))[:k]
                results[i] = places[best], near[best]
        return results

    def _among_blocks(self, frequent: np.ndarray, rare: list, bounds: np.ndarray, k: int) -> np.ndarray:
        """Cosines of each query with all examples, but 0 in blocks that have none of its k nearest."""
        _, inside, _ = self.blocks
        shape = (len(rare), len(inside), BLOCK)
        others = np.stack([self._rare(*query, shape[1] * BLOCK) for query in rare]).astype(np.float32).reshape(shape)
        bounds = bounds + others.max(axis=2)
        cosines, seen = np.zeros(shape, np.float32), np.zeros(len(inside), bool)
        seen[np.argsort(-bounds, axis=1)[:, : k // BLOCK + 2]] = True
        for block in np.flatnonzero(seen):
            cosines[:, block] = frequent @ inside[block] + others[:, block]
        flat = cosines.reshape(len(rare), -1)
        least = np.partition(flat, -k, axis=1)[:, -k] if flat.shape[1] > k else np.zeros(len(rare))
        for block in np.flatnonzero((bounds >= least[:, None] - 1e-5).any(axis=0) & ~seen):
            cosines[:, block] = frequent @ inside[block] + others[:, block]
        return flat


def _examples(batch: pa.RecordBatch) -> pa.RecordBatch:
    terms, owners = _terms(batch["text"])
    order = np.argsort(owners, kind="stable")
    parts = np.split(terms[order], np.searchsorted(owners[order], np.arange(1, batch.num_rows)))
    found = [np.unique(part, return_counts=True) for part in parts]
    packed = [pa.array([x[i].astype(kind).tobytes() for x in found], pa.binary()) for i, kind in ((0, np.uint64), (1, np.int32))]
    return pa.RecordBatch.from_arrays([batch["doc_id"], batch["toxic"], *packed], ["doc_id", "toxic", "terms", "n"])


def _documents_with(vocabulary):
    """Number of a task's texts that have each term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary.value), np.int64)
        for piece in T.pieces(batches):
            counts += np.bincount(_vectors(piece["text"], vocabulary.value)[1], minlength=len(counts))
        terms = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(counts[terms])], ["term", "n"])

    return run


def fit_examples(documents: DataFrame, labels: DataFrame) -> ExampleIndex | None:
    """An index of labelled rows of ``labels`` (doc_id, toxic); None unless both values occur.

    It has at most EXAMPLES rows, and as many as have POSTINGS distinct terms together.
    Only their terms reach the driver, all of them. Their IDF counts all ``documents``.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    labelled = labels.select("doc_id", F.col("toxic").cast("int")).where("toxic in (0, 1) and doc_id is not null").dropDuplicates(["doc_id"])
    chosen = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES)
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    found = sample.mapInArrow(T.each_piece(_examples), "doc_id long, toxic int, terms binary, n binary").checkpoint()
    so_far = F.sum(F.octet_length("terms").cast("long")).over(Window.orderBy(F.xxhash64("doc_id"), "doc_id"))
    fitting = found.select("doc_id", so_far.alias("bytes")).where(F.col("bytes") <= 8 * POSTINGS).select("doc_id")
    rows = found.join(F.broadcast(fitting), "doc_id").toArrow().sort_by([("doc_id", "ascending")])
    ids, toxic = (rows[c].to_numpy() for c in ("doc_id", "toxic"))
    if not 0 < toxic.sum() < len(toxic):
        return None
    terms, n = (np.frombuffer(b"".join(rows[c].to_pylist()), kind) for c, kind in (("terms", np.uint64), ("n", np.int32)))
    sizes = pc.binary_length(rows["terms"]).to_numpy() // 8
    del rows
    # Examples without any term: what such a text is worth.
    prior = (toxic[sizes == 0].sum() + toxic.mean()) / ((sizes == 0).sum() + 1)
    ids, toxic, sizes = ids[sizes > 0], toxic[sizes > 0], sizes[sizes > 0]
    vocabulary = np.unique(terms)
    if not len(vocabulary):
        return None
    terms = np.searchsorted(vocabulary, terms).astype(np.int32)
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    counts = documents.select("text").mapInArrow(_documents_with(shared), "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(len(vocabulary))
    frequency[counts["term"].to_numpy()] = counts["n"].to_numpy()
    idf = np.log((documents.count() + 1) / (frequency + 1)) + 1
    texts = np.repeat(np.arange(len(ids), dtype=np.int32), sizes)
    share, having = toxic.mean(), np.bincount(terms)
    telling = (np.bincount(terms, toxic[texts]) - having * share) ** 2 / (having * max(share * (1 - share), 1e-9))
    importance = idf * np.maximum(1, telling / TELLING)
    return ExampleIndex.build(vocabulary, importance, ids, toxic, (texts, terms, n), float(prior))


def score_toxicity(documents: DataFrame, index: ExampleIndex | None, k: int = 15) -> DataFrame:
    """The documents with ``score`` (0 to 1), ``predicted`` (1 from 0.5 on) and ``nearest``.

    Only ``text`` is looked at, whole. ``nearest`` has the ids of the three most similar
    examples. A text that shares no term with them, also a null or empty one, gets the
    share of toxic examples among those without terms; without an index all scores are 0.
    Rows are independent; existing columns named like the results are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(index)

    def find(column: pa.Array) -> list[pa.Array]:
        model, size = shared.value, len(column)
        scores, evidence = np.full(size, 0.0 if model is None else model.prior), [[] for _ in range(size)]
        if model is not None:
            texts, terms, n = _vectors(column, model.vocabulary)
            bounds = np.searchsorted(texts, np.arange(size + 1))
            filled = np.flatnonzero(np.diff(bounds))
            queries = [(terms[bounds[t] : bounds[t + 1]], n[bounds[t] : bounds[t + 1]]) for t in filled]
            for text, (places, cosines) in zip(filled, model.nearest(queries, k) if queries else [], strict=True):
                votes = cosines**2
                scores[text] = (votes @ model.toxic[places] + 0.1 * model.prior) / (votes.sum() + 0.1)
                evidence[text] = model.ids[places[:3]].tolist()
        return [pa.array(scores), pa.array(evidence, pa.list_(pa.int64()))]

    found = add_columns(documents.drop("predicted"), find, "score double, nearest array<long>")
    names = [c for c in found.columns if c != "nearest"]
    return found.select(*[F.col(quoted(c)) for c in names], (F.col("score") >= 0.5).cast("int").alias("predicted"), "nearest")


def toxicity_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out for measuring."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").withColumn("held_out", held_out(5, 0))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out(5, 0))
    return score_toxicity(documents.select("doc_id", "held_out", "text"), fit_examples(documents, labels)).drop("text")
