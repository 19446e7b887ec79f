"""Removal of word passages that occur earlier in the corpus.

Every run of ``width`` words that also starts earlier, in a document of smaller id
or further up in the same one, is covered; covered words go. Comparing all
windows of a corpus would shuffle one row per word. Difference-cover anchors
need a third of that: a set D modulo p in which every difference occurs holds,
for any two places i and j, a shift s < p with both i + s and j + s in D. So two
equal windows always share a shorter anchor that starts at a place in D in both
documents. Anchors that occur twice are extended to the windows around them,
and only those windows are compared in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.llm import repeats
from feedlens.llm import text as T

#: Perfect difference sets by period: each nonzero difference occurs exactly once.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}
#: Shorter anchors would repeat by chance in ordinary prose.
LEAST_ANCHOR = 6
#: The part of an anchor's hash that is shuffled. Anchors that agree in it by chance only
#: add windows to compare in full.
ANCHOR_BITS = np.uint64(0xFFFFFFFFFF000000)


def period_for(width: int) -> int:
    """The longest period that leaves anchors of LEAST_ANCHOR words, else 1."""
    return max((p for p in COVERS if width - p + 1 >= LEAST_ANCHOR), default=1)


def _anchors(width: int):
    period = period_for(width)
    length = width - period + 1
    chosen = np.isin(np.arange(period), COVERS[period])

    def make(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = T.Words(batch["text"])
        hashes = T.run_hashes(words.hashes(), length)
        owners = words.owners()[: len(hashes)]
        places = np.arange(len(hashes)) - words.first[owners]
        keep = chosen[places % period] & T.run_starts(words.first, length) & (words.counts()[owners] >= width)
        hashes, owners, places = hashes[keep], owners[keep], places[keep]
        # One row stands for all of a batch's occurrences of an anchor; the others are known to repeat.
        order = np.argsort(hashes, kind="stable")
        ordered = hashes[order]
        same = ordered[1:] == ordered[:-1]
        known = np.zeros(len(hashes), dtype=bool)
        known[order[1:][same]] = True
        known[order[:-1][same]] = True
        spare = order[1:][same]
        hashes[spare] = hashes[spare] * np.uint64(3) + spare.astype(np.uint64)
        return pa.RecordBatch.from_pydict(
            {
                "anchor": T.signed(hashes & ANCHOR_BITS),
                "place": pa.array(np.where(known, -1 - places, places).astype(np.int32)),
                "doc_id": batch["doc_id"].cast(pa.int64()).take(pa.array(owners)),
            }
        )

    return T.each_piece(make)


def _windows(width: int):
    reach = period_for(width)

    def make(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = T.Words(batch["text"])
        hashes = T.run_hashes(words.hashes(), width)
        places = batch["places"]
        lengths = places.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        anchors = places.flatten().to_numpy(zero_copy_only=False) + np.repeat(words.first[:-1], lengths)
        near = T.covered(len(words) + reach, anchors, reach)[reach - 1 :][: len(hashes)]
        at = np.flatnonzero(near & T.run_starts(words.first, width))
        owners = words.owners()[at]
        return repeats.occurrences(hashes[at], owners, at - words.first[owners], batch["doc_id"])

    return T.each_piece(make)


def _remove(width: int):
    def make(batch: pa.RecordBatch) -> pa.RecordBatch:
        kept, total, removed = [], [], []
        for text, runs in zip(batch["text"].to_pylist(), batch["repeats"].to_pylist(), strict=True):
            words = (text or "").encode().split()
            if runs:
                gone = repeats.covered_places(len(words), runs, width)
                left = [word for word, drop in zip(words, gone.tolist(), strict=True) if not drop]
            else:
                left = words
            kept.append(b" ".join(left).decode())
            total.append(len(words))
            removed.append(len(words) - len(left))
        return pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(kept, pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())],
            ["doc_id", "kept_text", "n_words", "n_removed"],
        )

    return T.each_piece(make)


def remove_repeated_passages(documents: DataFrame, width: int = 20) -> DataFrame:
    """(doc_id, kept_text, n_words, n_removed) for every row of (doc_id, text).

    Words are separated by ASCII white space; the kept ones are joined by one
    space. Windows are judged on the input, not on what is left. A null or empty
    text has no words. Texts shorter than ``width`` words stay whole. A null
    doc_id counts as the smallest; rows that repeat a doc_id with its text don't
    make each other repeats. Other columns are ignored.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    anchors = docs.mapInArrow(_anchors(width), "anchor long, place int, doc_id long")
    shared = (
        anchors.withColumn("n", F.count("*").over(Window.partitionBy("anchor")))
        .where("n > 1 or place < 0")
        .groupBy("doc_id")
        .agg(F.collect_list(F.when(F.col("place") < 0, -1 - F.col("place")).otherwise(F.col("place"))).alias("places"))
    )
    near = docs.join(shared.withColumnRenamed("doc_id", "of"), F.col("doc_id").eqNullSafe(F.col("of"))).drop("of")
    later = repeats.later_starts(near.mapInArrow(_windows(width), repeats.OCCURRENCES))
    marked = docs.join(later.withColumnRenamed("doc_id", "of"), F.col("doc_id").eqNullSafe(F.col("of")), "left").drop("of")
    return marked.mapInArrow(_remove(width), "doc_id long, kept_text string, n_words long, n_removed long")


def passage_free_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document, as word counts and the digest of the kept words."""
    kept = remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
