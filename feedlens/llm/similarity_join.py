"""Groups of documents whose sets of word shingles are nearly the same.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold; a component is what links connect. Copies make an all-pairs join
hopeless, so the search narrows down in steps:

1. Shingles are counted and put in one order for all documents, rare ones first. Two
   sets that are similar enough share several shingles among the first of each, its prefix.
2. Documents with equal prefix and size form a group. Groups are paired where they
   share a prefix shingle, and pairs dropped whose sizes differ too much or which
   share too few. A shingle of many groups ties them to one of them instead, so
   that pairs grow with the corpus and not with its square. What pairs and ties
   connect is a family.
3. Within a family the distinct sets are compared exactly. Members of the
   component found so far need no comparison with each other, only the others
   with them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.context import scratch_path
from feedlens.llm import text as T
from feedlens.operators.graph import connected_components

#: Shingles are counted by a hash: its first bits name a bucket, the next 32 the shingle in it.
BUCKET_BITS = 12
#: Places for each bucket in the tables of repeated and of frequent shingles, which take 32 MB
#: for any corpus. Results don't depend on their number.
REPEATED_BITS, LEVEL_BITS = 15, 12
#: Counts of one bucket that are held before equal ones are summed up.
HELD_COUNTS = 4_000_000
#: Groups before it with which a group is paired for each shingle they share.
PAIRED = 8
#: Shingles that one block of a family may hold; a larger family is compared block by block.
BLOCK_SHINGLES = 1_000_000
#: Place of a shingle whose posting also stands for groups tied to the one that posts it.
FOR_OTHERS = -1
_MIX = np.uint64(0xFF51AFD7ED558CCD)


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's distinct shingle hashes, sorted. Fewer than ``width`` words make one shingle."""
    words = T.Words(texts, T.LOWER_WORDS)
    hashes = words.hashes()
    runs = T.run_hashes(hashes, width)
    sets = []
    for start, end in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if end - start >= width:
            sets.append(np.unique(runs[start : end - width + 1]))
        elif end > start:
            sets.append(T.run_hashes(hashes[start:end], end - start) + np.uint64(end - start))
        else:
            sets.append(hashes[:0])
    return sets


def _pack_shingles(width: int):
    """One row per bucket and batch, with the shingles that occur there, each as often as it does."""

    def make(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = T.Words(batch["text"], T.LOWER_WORDS)
        runs = T.run_hashes(words.hashes(), width)[T.run_starts(words.first, width)]
        runs = np.sort(runs >> np.uint64(32 - BUCKET_BITS))
        buckets, first = np.unique(runs >> np.uint64(32), return_index=True)
        ends = pa.py_buffer(np.append(first, len(runs)).astype(np.int32) * 4)
        packed = pa.Array.from_buffers(pa.binary(), len(buckets), [None, ends, pa.py_buffer(runs.astype(np.uint32))])
        return pa.RecordBatch.from_arrays([pa.array(buckets.astype(np.int64)), packed], ["bucket", "shingles"])

    return T.each_piece(make)


def _tables_of_bucket(shingles: np.ndarray, counts: np.ndarray) -> tuple[bytes, bytes]:
    repeated, levels = np.zeros(1 << REPEATED_BITS, bool), np.zeros(1 << LEVEL_BITS, np.uint8)
    repeated[shingles[counts > 1] >> np.uint32(32 - REPEATED_BITS)] = True
    many = counts > PAIRED
    np.maximum.at(levels, shingles[many] >> np.uint32(32 - LEVEL_BITS), (2 * np.log2(counts[many])).astype(np.uint8))
    # Most places are empty unless the corpus is large.
    return tuple(pa.compress(table.tobytes(), "zstd", asbytes=True) for table in (np.packbits(repeated, bitorder="little"), levels))


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The tables of each bucket, from rows that are sorted by bucket."""
    bucket, held, size = None, [], 0
    shingles, counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def summed() -> tuple[np.ndarray, np.ndarray]:
        found, n = np.unique(np.concatenate(held or [shingles[:0]]), return_counts=True)
        values, places = np.unique(np.concatenate((shingles, found)), return_inverse=True)
        return values, np.bincount(places, np.concatenate((counts, n)), len(values)).astype(np.int64)

    def row() -> pa.RecordBatch:
        repeated, levels = _tables_of_bucket(*summed())
        return pa.RecordBatch.from_pydict({"bucket": [bucket], "repeated": [repeated], "levels": [levels]})

    for batch in batches:
        for key, packed in zip(batch["bucket"].to_pylist(), batch["shingles"].to_pylist(), strict=True):
            if key != bucket:
                if bucket is not None:
                    yield row()
                bucket, held, size, shingles, counts = key, [], 0, shingles[:0], counts[:0]
            held.append(np.frombuffer(packed, np.uint32))
            size += len(held[-1])
            if size > HELD_COUNTS:
                shingles, counts = summed()
                held, size = [], 0
    if bucket is not None:
        yield row()


def packed_ranks(docs: DataFrame, width: int) -> pa.Table:
    """The tables of ``shingle_ranks``, compressed, with one row per bucket."""
    return (
        docs.select("text")
        .mapInArrow(_pack_shingles(width), "bucket long, shingles binary")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_count_buckets, "bucket long, repeated binary, levels binary")
        .toArrow()
    )


def unpacked_ranks(found: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    repeated = np.zeros((1 << BUCKET_BITS, (1 << REPEATED_BITS) // 8), np.uint8)
    levels = np.zeros((1 << BUCKET_BITS, 1 << LEVEL_BITS), np.uint8)
    for bucket, *packed in zip(*(found[name].to_pylist() for name in found.column_names), strict=True):
        for table, values in zip((repeated, levels), packed, strict=True):
            table[bucket] = np.frombuffer(pa.decompress(values, table.shape[1], "zstd"), np.uint8)
    return repeated.ravel(), levels.ravel()


def shingle_ranks(docs: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which shingles occur more than once, as a bitmap, and how often those of many documents do.

    Every shingle is counted by itself, so that rare ones are told from frequent ones in
    a corpus of any size. Where two share a place in a table, the more frequent one counts.
    """
    return unpacked_ranks(packed_ranks(docs, width))


def _ranks(shingles: np.ndarray, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """0 for shingles that occur only once, more for more frequent ones."""
    repeated, levels = tables
    place = (shingles >> np.uint64(64 - BUCKET_BITS - REPEATED_BITS)).astype(np.int64)
    known = repeated[place >> 3] >> (place & 7).astype(np.uint8) & 1
    return known * (1 + levels[place >> (REPEATED_BITS - LEVEL_BITS)])


def shared_at_least(size):
    """How many shingles the prefixes of two similar sets share, by the smaller of the two values."""
    return 1 + size // 50


def prefix_length(size: int, percent: int) -> int:
    """Length of the prefix that makes ``shared_at_least`` hold.

    A set's similar ones hold ``percent`` % of it. Even if all that they lack came
    first, this many shingles reach far enough.
    """
    return min(size, size - -(-percent * size // 100) + shared_at_least(size))


def _total(hashes: np.ndarray, factor: int = 1) -> int:
    """One number for a set of hashes, whatever their order."""
    mixed = (hashes ^ (hashes >> np.uint64(29))) * _MIX
    return int(((mixed ^ (mixed >> np.uint64(32))).sum(keepdims=True) * np.uint64(factor)).view(np.int64)[0])


def _profile(width: int, percent: int, tables):
    def make(batch: pa.RecordBatch, known: tuple[np.ndarray, np.ndarray]) -> pa.RecordBatch:
        sizes, sets, groups, prefixes, unposted = [], [], [], [], []
        seen: set[int] = set()
        for shingles in shingle_sets(batch["text"], width):
            sizes.append(len(shingles))
            if not len(shingles):
                sets.append(None)
                groups.append(None)
                prefixes.append(shingles)
                unposted.append(0)
                continue
            ranks = _ranks(shingles, known)
            order = np.argsort(ranks, kind="stable")[: prefix_length(len(shingles), percent)]
            first = shingles[order]
            sets.append(_total(shingles))
            group = _total(first, 2 * len(shingles) + 1)
            groups.append(group)
            # Shingles that no other document has come first in the prefix and lead to nothing.
            unposted.append(int(np.count_nonzero(ranks[order] == 0)))
            prefixes.append(first[:0] if group in seen else first[unposted[-1] :])
            seen.add(group)
        # A shingle of many groups in this batch is passed on by one of them; the others are tied to it.
        flat = np.concatenate(prefixes)
        lengths = np.array([len(p) for p in prefixes])
        whose = np.repeat(np.arange(len(prefixes)), lengths)
        _, head, name, n = np.unique(flat, return_index=True, return_inverse=True, return_counts=True)
        many = n[name] > PAIRED
        own = (head[name] == np.arange(len(flat))) | ~many
        places = np.where(many, FOR_OTHERS, np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths - unposted, lengths))
        ties: list[set[int]] = [set() for _ in prefixes]
        for row, other in zip(whose[~own].tolist(), whose[head[name[~own]]].tolist(), strict=True):
            ties[row].add(groups[other])
        offsets = pa.array(np.concatenate(([0], np.cumsum(np.bincount(whose[own], minlength=len(prefixes))))).astype(np.int32))
        return pa.RecordBatch.from_arrays(
            [
                batch["doc_id"],
                pa.array(sizes, pa.int64()),
                pa.array(sets, pa.int64()),
                pa.array(groups, pa.int64()),
                pa.ListArray.from_arrays(offsets, T.signed(flat[own])),
                pa.ListArray.from_arrays(offsets, pa.array(places[own].astype(np.int32))),
                pa.array([sorted(t) for t in ties], pa.list_(pa.int64())),
            ],
            ["doc_id", "n_shingles", "node", "family", "prefix", "places", "ties"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = unpacked_ranks(tables.value)
        return T.each_piece(lambda batch: make(batch, known))(batches)

    return run


def _pair(percent: int):
    """Pairs of groups from (shingle, place, family, n_shingles) rows sorted by shingle and place."""

    def pairs(shingle: np.ndarray, place: np.ndarray, family: np.ndarray, size: np.ndarray, known: int) -> Iterator[tuple[np.ndarray, ...]]:
        opens = np.concatenate(([True], shingle[1:] != shingle[:-1]))
        head = np.maximum.accumulate(np.where(opens, np.arange(len(shingle)), 0))
        # The groups that a posting stands for may be similar to any other, so all of the shingle are tied.
        tied = place[head] == FOR_OTHERS
        at = np.flatnonzero(tied & ~opens)
        at = at[at >= known]
        yield family[at - 1], family[at], np.zeros(len(at), np.int64)
        for step in range(1, PAIRED + 1):
            later = np.flatnonzero((np.arange(len(shingle)) - head >= step) & ~tied)
            later = later[later >= known]
            a, b = size[later - step], size[later]
            need = shared_at_least(np.minimum(a, b))
            # What stands before the first shingles in common is in one set only; similar sets have little of that.
            apart = place[later - step] + place[later] - 2 * (need - 1)
            fits = (100 * np.minimum(a, b) >= percent * np.maximum(a, b)) & ((100 + percent) * apart <= (100 - percent) * (a + b))
            later, need = later[fits], need[fits]
            yield family[later - step], family[later], need
        # A shingle of more groups ties each of them to the one before, whatever else they share.
        far = np.flatnonzero(np.arange(len(shingle)) - head >= PAIRED)
        for step in range(1, PAIRED + 1):
            at = far[far >= known] - step + 1
            yield family[at - 1], family[at], np.zeros(len(at), np.int64)

    def summed(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        a, b, need = (np.concatenate(x) for x in zip(*found, strict=True))
        a, b = np.minimum(a, b), np.maximum(a, b)
        order = np.lexsort((need, b, a))
        a, b, need = a[order], b[order], need[order]
        new = np.flatnonzero(np.concatenate(([True], (a[1:] != a[:-1]) | (b[1:] != b[:-1]) | (need[1:] != need[:-1])))) if len(a) else a
        n = np.diff(np.append(new, len(a)))
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (a[new], b[new], need[new], n)], ["a", "b", "need", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = [np.zeros(0, np.int64)] * 4
        found, count = [], 0
        for batch in batches:
            known = len(held[0])
            held = [np.concatenate((old, batch[i].to_numpy(zero_copy_only=False))) for i, old in enumerate(held)]
            for some in pairs(*held, known):
                found.append(some)
                count += len(some[0])
            held = [column[-PAIRED - 1 :] for column in held]
            if count > 1_000_000:
                yield summed(found)
                found, count = [], 0
        if count:
            yield summed(found)

    return run


def _shingles(width: int):
    def make(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = shingle_sets(batch["text"], width)
        # Rows that share a doc_id may have other texts.
        right = [len(s) > 0 and _total(s) == node for s, node in zip(sets, batch["node"].to_pylist(), strict=True)]
        columns = [batch["node"], batch["family"], batch["n_blocks"], pa.array([s.tobytes() for s in sets], pa.binary())]
        made = pa.RecordBatch.from_arrays(columns, ["node", "family", "n_blocks", "shingles"])
        return made.filter(pa.array(right))

    return T.each_piece(make)


def links_within(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the place of one set of its component: exact, without comparing all pairs.

    Comparing a set with all others takes one look at an inverted index. Once
    every set outside the largest component was compared, no link between
    components can be missing.
    """
    count, sizes = len(sets), np.array([len(s) for s in sets])
    root = np.arange(count)
    _, token = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(count), sizes)
    postings = owner[np.argsort(token, kind="stable")]
    length = np.bincount(token)
    begin = np.cumsum(length) - length
    shared = length[token]
    central = np.argsort(-np.bincount(owner, shared, minlength=count) / np.maximum(1, sizes), kind="stable")
    first = np.cumsum(sizes) - sizes
    compared = np.zeros(count, dtype=bool)
    while True:
        largest = np.bincount(root, minlength=count).argmax()
        left = central[~compared[central] & (root[central] != largest)]
        if not len(left):
            return root
        place = left[0]
        compared[place] = True
        own = token[first[place] : first[place] + sizes[place]]
        n = length[own]
        at = np.arange(n.sum()) + np.repeat(begin[own] - (np.cumsum(n) - n), n)
        common = np.bincount(postings[at], minlength=count)
        near = 100 * common >= percent * (sizes + sizes[place] - common)
        joined = np.unique(root[near])
        root[np.isin(root, joined)] = joined[0]


def _compare(percent: int):
    """Reads blocks one after the other; a block's rows follow each other."""

    def finish(rows: list[tuple[int, bytes]]) -> tuple[list[int], list[int]]:
        nodes = dict(rows)
        names = list(nodes)
        root = links_within([np.frombuffer(s, np.uint64) for s in nodes.values()], percent)
        tied = [(names[i], names[r]) for i, r in enumerate(root.tolist()) if i != r]
        return [a for a, _ in tied], [b for _, b in tied]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, rows, a, b = None, [], [], []
        for batch in batches:
            for key, node, shingles in zip(batch["block"].to_pylist(), batch["node"].to_pylist(), batch["shingles"].to_pylist(), strict=True):
                if key != block and rows:
                    for mine, new in zip((a, b), finish(rows), strict=True):
                        mine += new
                    rows = []
                block = key
                rows.append((node, shingles))
            if len(a) > 10_000:
                yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
                a, b = [], []
        if rows:
            for mine, new in zip((a, b), finish(rows), strict=True):
                mine += new
        yield pa.RecordBatch.from_pydict({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def near_duplicate_components(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``documents`` (doc_id, text).

    Words are separated by ASCII white space, A-Z in lower case. A document's set holds its
    runs of ``width`` words, or its whole sequence if it has fewer. Documents link if
    their sets' intersection is at least ``percent`` % of their union, and
    ``component_id`` is the smallest doc_id that links reach. Null and empty texts have
    empty sets, link with nothing and keep their own id. Every row counts, also
    one that repeats another. A null doc_id never names a component with others in it.
    """
    spark = documents.sparkSession
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    tables = spark.sparkContext.broadcast(packed_ranks(docs, width))
    folder = scratch_path(spark, "shingle-profiles")
    docs.mapInArrow(
        _profile(width, percent, tables),
        "doc_id long, n_shingles long, node long, family long, prefix array<long>, places array<int>, ties array<long>",
    ).write.parquet(folder)
    tables.destroy()
    profiles = spark.read.parquet(folder)

    # Families: groups tied through shared prefix shingles.
    postings = profiles.select(F.inline(F.arrays_zip("prefix", "places")).alias("shingle", "place"), "family", "n_shingles")
    across = (
        postings.repartition("shingle")
        .sortWithinPartitions("shingle", "place")
        .mapInArrow(_pair(percent), "a long, b long, need long, n long")
        .groupBy("a", "b")
        .agg(F.sum("n").alias("n"), F.min("need").alias("need"))
        .where("n >= need and a < b")
        .select("a", "b")
    )
    local = profiles.select(F.explode("ties").alias("a"), F.col("family").alias("b"))
    families = connected_components(across.unionByName(local))

    nodes = profiles.where("n_shingles > 0").groupBy("node", "family").agg(F.min("doc_id").alias("least"), F.max("n_shingles").alias("size"))
    placed = nodes.join(families.withColumnRenamed("vertex", "family"), "family", "left").select(
        "node", "least", "size", F.coalesce("component", "family").alias("family")
    )
    crowds = (
        placed.groupBy("family")
        .agg(F.count("*").alias("n"), F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("n_blocks"))
        .where("n > 1")
        .drop("n")
    )
    compared = placed.join(crowds, "family").select("least", "node", "family", "n_blocks")
    # Blocks a and b of a family meet once, so each set goes to as many places as its family has blocks.
    own = F.pmod(F.xxhash64("node"), F.col("n_blocks")).cast("int")
    texts = docs.join(compared, F.col("doc_id").eqNullSafe(F.col("least"))).select("text", "node", "family", "n_blocks")
    blocks = texts.mapInArrow(_shingles(width), "node long, family long, n_blocks int, shingles binary")
    blocks = (
        blocks.withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
        .select(F.concat_ws(":", "family", F.least("own", "other"), F.greatest("own", "other")).alias("block"), "node", "shingles")
    )
    links = blocks.repartition("block").sortWithinPartitions("block").mapInArrow(_compare(percent), "a long, b long")
    components = connected_components(links)

    least = nodes.groupBy("node").agg(F.min("least").alias("least"))
    named = components.join(least.withColumnRenamed("node", "vertex"), "vertex")
    smallest = named.groupBy("component").agg(F.min("least").alias("smallest"))
    linked = named.join(smallest, "component").select(F.col("vertex").alias("node"), "smallest")
    by_node = least.join(linked, "node", "left").select("node", F.coalesce("smallest", "least").alias("component_id"))
    return profiles.select("doc_id", "n_shingles", "node").join(by_node, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicate_components(spark.read.parquet(f"{data_dir}/documents.parquet"))
