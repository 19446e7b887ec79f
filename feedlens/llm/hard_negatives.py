"""Hard negatives for contrastive training: near vectors that carry another label.

Every anchor is scored against all vectors by exact integer inner products.
Several vectors are packed side by side into wide integers (Kronecker
substitution): each has its own field of bits, so that one multiplication by an
anchor's component serves all of them. Vectors are dealt to blocks, blocks meet
groups of anchors, and only the best few of each block travel on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.context import ensure_checkpoint_dir

#: Vectors of a block, anchors of a group, and anchors scored at once.
BLOCK, GROUP, AT_ONCE = 10_000, 50_000, 64
#: Vectors this long have products beyond 64 bits.
LONGEST = 2.0**31


def packed_products(anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of all rows of two int64 matrices, exact up to 63 bits.

    Components are biased to be non-negative and packed into fields wide enough for
    any product. Sums run modulo 2^64, in which the biases cancel exactly.
    """
    if not anchors.size or not vectors.size:
        return np.zeros((len(anchors), len(vectors)), np.int64)
    norms = [np.sqrt((x.astype(np.float64) ** 2).sum(axis=1).max()) for x in (anchors, vectors)]
    reach = int(norms[0] * norms[1] * (1 + 1e-9)) + 1
    width = (2 * reach).bit_length()
    fields = max(1, 64 // width)
    bias = max(0, -int(vectors.min()))
    shifts = [np.uint64(width * i) for i in range(fields)]
    size = -(-len(vectors) // fields)
    biased = np.zeros((fields * size, vectors.shape[1]), np.uint64)
    biased[: len(vectors)] = (vectors + bias).view(np.uint64)
    wide = np.zeros((vectors.shape[1], size), np.uint64)
    for i, shift in enumerate(shifts):
        wide += biased[i * size : (i + 1) * size].T << shift
    total, product = np.zeros((len(anchors), size), np.uint64), np.empty((len(anchors), size), np.uint64)
    for component, packed in zip(anchors.astype(np.int64).view(np.uint64).T, wide, strict=True):
        total += np.multiply(component[:, None], packed, out=product)
    # Every field now holds its product plus the bias times the anchor's sum.
    ones = sum(1 << int(shift) for shift in shifts) % 2**64
    spare = np.array([(reach - bias * int(x)) * ones % 2**64 for x in anchors.sum(axis=1)], np.uint64)
    total += spare[:, None]
    mask = np.uint64((1 << width) - 1)
    unpacked = np.concatenate([(total >> shift & mask).view(np.int64) - reach for shift in shifts], axis=1)
    return unpacked[:, : len(vectors)]


def _best(scores: np.ndarray, places: np.ndarray, k: int) -> np.ndarray:
    """Of ``places``, those of the k highest scores, highest first; ties by place."""
    own = scores[places]
    if len(own) > k:
        near = own >= np.partition(own, len(own) - k)[len(own) - k]
        places, own = places[near], own[near]
    return places[np.argsort(-own, kind="stable")[:k]]


def _matrix(column: pa.ChunkedArray, dims: int) -> np.ndarray:
    """Lists of integers as rows; shorter ones end in zeros."""
    lists = column.combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    found = np.zeros((len(lists), dims), np.int64)
    found[np.arange(dims) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return found


def _scored(anchors: pa.Table, vectors: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Each anchor's place with its products with all vectors."""
    dims = max(int(pa.compute.max(pa.compute.list_value_length(t["vector"])).as_py() or 0) for t in (anchors, vectors))
    asked, given = _matrix(anchors["vector"], dims), _matrix(vectors["vector"], dims)
    for start in range(0, len(asked), AT_ONCE):
        yield from enumerate(packed_products(asked[start : start + AT_ONCE], given), start)


def _search(choose: Callable, names: list[str]) -> Callable:
    """A cogroup function: rows that ``choose`` makes of each anchor and its products."""

    def run(key, vectors: pa.Table, anchors: pa.Table) -> pa.Table:
        rows = [np.zeros((0, len(names)), np.int64)]
        if len(vectors) and len(anchors):
            vectors = vectors.sort_by("vec_id")
            ids, labels = vectors["vec_id"].to_numpy(), vectors["label"].to_numpy()
            asked = anchors.drop_columns(["vector"]).to_pylist()
            for place, scores in _scored(anchors, vectors):
                rows.extend(choose(asked[place], ids, labels, scores))
        return pa.Table.from_arrays([pa.array(x) for x in np.concatenate(rows).T], names)

    return run


def _positives(k: int) -> Callable:
    def choose(anchor: dict, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> list[np.ndarray]:
        best = _best(scores, np.flatnonzero((labels == anchor["label"]) & (ids != anchor["vec_id"])), k)
        return [np.stack([np.full(len(best), anchor["vec_id"]), ids[best], scores[best]], axis=1)]

    return choose


def _negatives(k: int, least: int, most: int) -> Callable:
    def choose(anchor: dict, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> Iterator[np.ndarray]:
        others = np.flatnonzero(labels != anchor["label"])
        own = scores[others]
        # Positives with equal scores share their negatives.
        for positive in set(anchor["positive_scores"]):
            low, high = -(-least * positive // 100), most * positive // 100
            best = _best(scores, others[(own >= low) & (own <= high)], k)
            yield np.stack([np.full(len(best), anchor["vec_id"]), np.full(len(best), positive), ids[best], scores[best]], axis=1)

    return choose


def _dealt(vectors: DataFrame, anchors: DataFrame, n_vectors: int, n_anchors: int, choose: Callable, names: list[str]) -> DataFrame:
    """``choose`` applied to every anchor and every block of vectors."""
    n_blocks, n_groups = n_vectors // BLOCK + 1, n_anchors // GROUP + 1
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    cells = n_blocks * n_groups
    given = vectors.select("*", own(n_blocks).alias("block")).select("*", every(n_groups).alias("group"))
    # Anchors come from the same rows; renewed columns keep the two sides apart.
    renewed = anchors.select(*[F.col(name).alias(name) for name in anchors.columns])
    asked = renewed.select("*", own(n_groups).alias("group")).select("*", every(n_blocks).alias("block"))
    given, asked = (x.repartition(cells, "block", "group").groupBy("block", "group") for x in (given, asked))
    return given.cogroup(asked).applyInArrow(_search(choose, names), ", ".join(f"{name} long" for name in names))


def integer_vectors(embeddings: DataFrame, scale: int = 256, column: str = "embedding") -> DataFrame:
    """(vec_id, label, vector) with components floor(scale * x).

    Rows without id, label or vector, and those with a null or non-finite component,
    are left out, as are vectors so long that their products pass 64 bits. Equal rows
    count once.
    """
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    scaled = F.transform(column, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    length = F.aggregate(column, F.lit(0.0), lambda total, x: total + (x.cast("double") * scale) ** 2)
    whole = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col(column).isNotNull())
    usable = whole.where(finite).where(length < (LONGEST / 2) ** 2)
    return usable.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), scaled.alias("vector")).distinct()


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` are those of :func:`integer_vectors`. An anchor's positives are the
    ``positives`` best other vectors of its label. For each of them, the
    ``negatives`` best vectors of other labels are returned whose scores are from
    ``least`` to ``most`` percent of the positive's, so no near copies that may be
    mislabelled. Ties go to the smaller id. Anchors without positives, and
    positives without such negatives, have no rows. Missing components of shorter
    vectors count as 0.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    anchors = vectors.where(is_anchor)
    n_vectors, n_anchors = vectors.count(), anchors.count()
    found = _dealt(vectors, anchors, n_vectors, n_anchors, _positives(positives), ["anchor_id", "positive_id", "positive_score"])
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    pairs = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives).drop("place")
    # Both the search for negatives and the result need them; they are searched for once.
    pairs = pairs.checkpoint()
    asked = pairs.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("positive_scores"))
    names = ["anchor_id", "positive_score", "negative_id", "negative_score"]
    found = _dealt(vectors, anchors.join(asked, "vec_id"), n_vectors, n_anchors, _negatives(negatives, least, most), names)
    order = Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return pairs.join(ranked, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
