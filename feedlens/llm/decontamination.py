"""Marking of documents that contain passages of benchmark items.

A passage is ``width`` consecutive words of an item, or a whole item of fewer words.
Winnowing finds the documents worth a look: of every ``width - gram + 1``
neighbouring word k-grams the one with the smallest hash is kept, so two texts
that share a passage of ``width`` words keep a common k-gram. The kept k-grams of
documents and items are joined, and each hit is extended by comparing the
document's full passages with those of the items that it met. Shorter items
have no such guarantee, so the runs of their length are looked up one by one.

Documents are read once. Most share no k-gram with any item; of these only the id
and the number of words go on, so their texts are never shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.context import scratch_path
from feedlens.llm import text as T

GRAM = 5
#: Bits of the table that drops most document fingerprints before the join; its size is fixed.
FILTER_BITS = 1 << 23
#: Each fingerprint sets a bit for its lowest bits and for those from these places on. A single bit
#: would let a false match into most longer documents once items have some 100,000 fingerprints.
FILTER_SHIFTS = (0, 20, 40)


def winnowed(hashes: np.ndarray, first: np.ndarray, width: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest k-gram hash of every run of ``width`` words: (hashes, places of the runs)."""
    grams = T.run_hashes(hashes, gram)
    span = width - gram + 1
    least, reach = grams, 1
    while reach < span:
        step = min(reach, span - reach)
        least = np.minimum(least[: max(0, len(least) - step)], least[step:])
        reach += step
    at = np.flatnonzero(T.run_starts(first, width))
    if not len(at):
        return least[:0], at
    chosen = least[at]
    new = np.ones(len(at), dtype=bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (at[1:] != at[:-1] + 1)
    return chosen[new], at[new]


def _fingerprints(words: T.Words, width: int, gram: int, short: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of each document and their owners. ``short``: item lengths to look up in full."""
    hashes, owners = words.hashes(), words.owners()
    chosen, at = winnowed(hashes, words.first, width, gram)
    found, whose = [chosen], [owners[at]]
    for n in short:
        at = np.flatnonzero(T.run_starts(words.first, n))
        found.append(T.run_hashes(hashes, n)[at] + np.uint64(n))
        whose.append(owners[at])
    return np.concatenate(found), np.concatenate(whose)


def _of_items(width: int, gram: int):
    def make(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = T.Words(batch["text"], T.LETTER_WORDS)
        counts = words.counts()
        prints, owners = _fingerprints(words, width, gram, [])
        hashes = words.hashes()
        for place in np.flatnonzero((counts > 0) & (counts < width)):
            whole = T.run_hashes(hashes[words.first[place] : words.first[place + 1]], counts[place])
            prints = np.append(prints, whole + np.uint64(counts[place]))
            owners = np.append(owners, place)
        return pa.RecordBatch.from_arrays(
            [T.signed(prints), batch["item_id"].take(pa.array(owners)), pa.array(counts[owners].astype(np.int32))],
            ["print", "item_id", "item_words"],
        )

    return T.each_piece(make)


def _known(table: np.ndarray, prints: np.ndarray) -> np.ndarray:
    """Whether each fingerprint may be one of an item: true for all of these and few others."""
    known = np.ones(len(prints), dtype=bool)
    for shift in FILTER_SHIFTS:
        slot = (prints >> np.uint64(shift)) % np.uint64(FILTER_BITS)
        known &= (table[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 > 0
    return known


def _of_documents(width: int, gram: int, short: list[int], table):
    def make(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = T.Words(batch["text"], T.LETTER_WORDS)
        prints, owners = _fingerprints(words, width, gram, short)
        known = _known(table.value, prints)
        pairs = np.unique(np.stack((owners[known].astype(np.uint64), prints[known])), axis=1)
        ends = np.searchsorted(pairs[0], np.arange(batch.num_rows + 1, dtype=np.uint64))
        shared = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), T.signed(pairs[1]))
        text = batch["text"].take(pa.array(np.arange(batch.num_rows), mask=np.diff(ends) == 0))
        return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(words.counts()), shared, text], ["doc_id", "n_words", "prints", "text"])

    return T.each_piece(make)


def _filter_table(prints: DataFrame) -> np.ndarray:
    """A bit for each slot that a fingerprint of an item uses: 1 MB, however many items there are."""
    # Unsigned remainder: FILTER_BITS divides 2^64, so it equals the signed positive one.
    slots = F.array(*[F.pmod(F.shiftrightunsigned("print", shift), F.lit(FILTER_BITS)) for shift in FILTER_SHIFTS])
    rows = (
        prints.select(F.explode(slots).alias("slot"))
        .groupBy((F.col("slot") / 32768).cast("int").alias("part"))
        .agg(F.bitmap_construct_agg((F.col("slot") % 32768)).alias("bits"))
        .collect()
    )
    table = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for part, bits in rows:
        table[part * 4096 : part * 4096 + len(bits)] = np.frombuffer(bits, dtype=np.uint8)
    return table


def _extend(width: int):
    def passages(words: T.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, length and owner of every passage of the given items."""
        hashes, owners, counts = words.hashes(), words.owners(), words.counts()
        at = np.flatnonzero(T.run_starts(words.first, width))
        found, lengths, whose = [T.run_hashes(hashes, width)[at]], [np.full(len(at), width)], [owners[at]]
        for place in np.flatnonzero((counts > 0) & (counts < width)):
            found.append(T.run_hashes(hashes[words.first[place] : words.first[place + 1]], counts[place]))
            lengths.append(counts[place : place + 1])
            whose.append(np.array([place]))
        return np.concatenate(found), np.concatenate(lengths), np.concatenate(whose)

    def make(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = T.Words(batch["text"], T.LETTER_WORDS)
        hashes = words.hashes()
        hits, items = np.zeros(batch.num_rows, np.int64), [[] for _ in range(batch.num_rows)]
        met = batch["items"]
        for place in np.flatnonzero(met.is_valid().to_numpy(zero_copy_only=False)):
            candidates = met[int(place)].values
            wanted, lengths, whose = passages(T.Words(candidates.field("text"), T.LETTER_WORDS))
            own = hashes[words.first[place] : words.first[place + 1]]
            hit, found = np.zeros(len(own), dtype=bool), set()
            for n in np.unique(lengths).tolist():
                here = T.run_hashes(own, n)
                of_length = lengths == n
                starts = np.flatnonzero(np.isin(here, wanted[of_length]))
                if len(starts):
                    hit |= T.covered(len(own), starts, n)
                    found.update(whose[of_length][np.isin(wanted[of_length], here[starts])].tolist())
            hits[place] = hit.sum()
            ids = candidates.field("item_id").take(pa.array(sorted(found), pa.int64())).drop_null()
            items[place] = sorted(set(map(str, ids.to_pylist())))
        return pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["n_words"], pa.array(hits), pa.array(items, pa.list_(pa.string()))],
            ["doc_id", "n_words", "n_hit", "items"],
        )

    return T.each_piece(make)


def find_contamination(documents: DataFrame, benchmark: DataFrame, width: int = 13, gram: int = GRAM) -> DataFrame:
    """(doc_id, n_words, n_hit, items) for every row of ``documents`` (doc_id, text).

    ``benchmark`` has (item_id, text). Words are runs of letters, digits and non-ASCII
    characters, A-Z in lower case. ``n_hit`` counts the words inside any occurrence of
    an item's passage, ``items`` holds the ids of the items with such passages as
    strings, in order; an item without an id can't be listed. Null and empty texts have no words and no passages. Items
    with equal text are all listed; rows that repeat an item_id count as one item.
    Rows that repeat a doc_id are each judged by their own text.
    """
    spark = documents.sparkSession
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = benchmark.select("item_id", F.col("text").cast("string").alias("text")).distinct()
    item_type = items.schema["item_id"].dataType.simpleString()
    prints = items.mapInArrow(_of_items(width, gram), f"print long, item_id {item_type}, item_words int")
    # At most width - 1 lengths.
    short = sorted(r[0] for r in prints.where(F.col("item_words") < width).select("item_words").distinct().collect())
    table = spark.sparkContext.broadcast(_filter_table(prints))
    # Written, as it is read twice: to find the items that documents met, and to compare texts.
    folder, columns = scratch_path(spark, "benchmark-search"), "doc_id long, n_words long, prints array<long>, text string"
    docs.mapInArrow(_of_documents(width, gram, short, table), columns).write.parquet(folder)
    searched = spark.read.schema(columns).parquet(folder)
    met = (
        searched.select(F.col("doc_id").alias("of"), F.explode("prints").alias("print"))
        .join(prints.select("print", "item_id").distinct(), "print")
        .select("of", "item_id")
        .distinct()
    )
    texts = met.join(items.withColumnRenamed("item_id", "item"), F.col("item_id").eqNullSafe(F.col("item")))
    by_document = texts.groupBy("of").agg(F.collect_list(F.struct("item_id", "text")).alias("items"))
    looked_at = searched.drop("prints").join(by_document, F.col("doc_id").eqNullSafe(F.col("of")), "left").drop("of")
    return looked_at.mapInArrow(_extend(width), "doc_id long, n_words long, n_hit long, items array<string>")


def contaminated(found: DataFrame, least_percent: int = 5) -> DataFrame:
    """Adds whether hit words make up ``least_percent`` of a document's words or more."""
    return found.withColumn("contaminated", F.expr(f"n_hit > 0 and 100 * n_hit >= {int(least_percent)} * n_words"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and a digest of the items met."""
    found = find_contamination(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )
    return contaminated(found).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
