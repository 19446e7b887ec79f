"""Language identification with bit-sliced Bloom filters of letter n-grams.

Each language has a Bloom filter of the byte n-grams that are typical of it. The
filters share one table: a slot holds one bit per language, so looking an
n-gram up returns all languages that contain it at once. A document's n-grams
are looked up, and the hits of each language counted. A filter that is partly
full also hits n-grams that it never saw; its known fill corrects the counts. The
language with the largest corrected share wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.llm import text as T
from feedlens.llm.rows import add_columns

GRAM = 4
SLOTS = 1 << 18
UNKNOWN = "und"
_SEEDS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9))


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of lower-cased texts as numbers, and the document of each.

    All that isn't a letter, a digit or beyond ASCII becomes one space, also around a text.
    """
    words = T.Words(pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), "")), T.LETTER_WORDS)
    if not len(words):
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    # Each word is followed by a space; the first n - 2 bytes of the next one complete its n-grams.
    places = np.arange(len(words.data)) + np.repeat(np.arange(len(words)), np.diff(words.bounds)) + 1
    spaced = np.full(len(words.data) + len(words) + GRAM, T.SPACE, dtype=np.uint8)
    spaced[places] = words.data
    count = len(words.data) + len(words)
    grams = np.zeros(count, np.uint32)
    for i in range(GRAM):
        grams |= spaced[i : i + count].astype(np.uint32) << np.uint32(8 * i)
    ends = (words.bounds + np.arange(len(words) + 1))[words.first]
    return grams, ends


def slots_of(grams: np.ndarray) -> list[np.ndarray]:
    return [(grams.astype(np.uint64) * seed >> np.uint64(46)).astype(np.int64) for seed in _SEEDS]


def _count_by_language(batch: pa.RecordBatch) -> pa.RecordBatch | None:
    languages = batch["lang"].dictionary_encode()
    codes = languages.indices.to_numpy(zero_copy_only=False).astype(np.uint64)
    grams, ends = _grams(batch["text"])
    if not len(grams):
        return None
    keys, counts = np.unique(np.repeat(codes, np.diff(ends)) << np.uint64(32) | grams, return_counts=True)
    return pa.RecordBatch.from_arrays(
        [
            languages.dictionary.take(pa.array((keys >> np.uint64(32)).astype(np.int64))),
            pa.array((keys & np.uint64(0xFFFFFFFF)).astype(np.int64)),
            pa.array(counts),
        ],
        ["lang", "gram", "n"],
    )


@dataclass
class LanguageFilters:
    """``table[p, slot]`` has the bits of languages 64p to 64p + 63, by place in ``languages``."""

    languages: list[str]
    table: np.ndarray

    @classmethod
    def build(cls, grams: dict[str, list[int]]) -> LanguageFilters:
        table = np.zeros((max(1, -(-len(grams) // 64)), SLOTS), dtype=np.uint64)
        for place, members in enumerate(grams.values()):
            for slots in slots_of(np.array(members, dtype=np.uint32)):
                table[place // 64, slots] |= np.uint64(1) << np.uint64(place % 64)
        return cls(list(grams), table)

    def shares(self, texts: pa.Array) -> np.ndarray:
        """For each text and language, the share of the text's n-grams in the filter, corrected for false hits."""
        grams, ends = _grams(texts)
        total = np.maximum(1, np.diff(ends))
        found = np.zeros((len(texts), len(self.languages)))
        slots = slots_of(grams) if len(grams) else []
        for plane in range(len(self.table)) if slots else ():
            masks = self.table[plane, slots[0]]
            for more in slots[1:]:
                masks &= self.table[plane, more]
            for place in range(64 * plane, min(64 * plane + 64, len(self.languages))):
                bit = np.uint64(1) << np.uint64(place % 64)
                hits = np.concatenate(([0], np.cumsum((masks & bit) != 0, dtype=np.int64)))
                false = np.mean((self.table[plane] & bit) != 0) ** len(_SEEDS)
                found[:, place] = np.clip((np.diff(hits[ends]) / total - false) / (1 - false + 1e-12), 0, 1)
        return found


def learn_languages(documents: DataFrame, grams_per_language: int = 20_000, least_ratio: float = 0.4) -> LanguageFilters:
    """Filters from the non-null ``text`` and ``lang`` of all given documents.

    An n-gram belongs to a language if it is among its ``grams_per_language`` most
    frequent ones, and at least ``least_ratio`` times as frequent in it as in the
    language where it is most frequent. Only these bounded lists reach the driver.
    """
    labelled = documents.select(F.col("lang").cast("string"), F.col("text").cast("string")).where("lang is not null and text is not null")
    counted = labelled.mapInArrow(T.each_piece(_count_by_language), "lang string, gram long, n long")
    counts = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    top = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    rows = counts.withColumn("place", F.row_number().over(top)).where(F.col("place") <= grams_per_language).select("lang", "gram", "n").toPandas()
    if rows.empty:
        return LanguageFilters.build({})
    rows["rate"] = rows.n / rows.groupby("lang").n.transform("sum")
    kept = rows[rows.rate >= least_ratio * rows.groupby("gram").rate.transform("max")]
    # Languages by size, so that the larger one wins a tie.
    by_size = rows.groupby("lang").n.sum().sort_index().sort_values(ascending=False, kind="stable")
    return LanguageFilters.build({lang: kept.gram[kept.lang == lang].tolist() for lang in by_size.index})


def identify_languages(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """The documents with ``lang_pred`` and ``score``, the share of n-grams that the language knows.

    Only ``text`` is looked at, whole. A text that is null or has no letter is ``und``
    with score 0, as is every text if no language was learned. Rows are independent
    and all columns are kept; existing ones named like the results are replaced.
    """
    model = documents.sparkSession.sparkContext.broadcast(filters)

    def find(texts: pa.Array) -> list[pa.Array]:
        filters = model.value
        if not filters.languages:
            return [pa.array([UNKNOWN] * len(texts)), pa.array(np.zeros(len(texts)))]
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False)
        shares = filters.shares(texts)
        best = shares.argmax(axis=1)
        score = np.where(lettered.to_numpy(zero_copy_only=False), shares[np.arange(len(best)), best], 0.0)
        return [pc.if_else(lettered, pa.array(filters.languages).take(pa.array(best)), UNKNOWN), pa.array(score)]

    return add_columns(documents, find, "lang_pred string, score double")


def held_out(parts: int, part: int) -> Column:
    """Whether a document's id falls into the part that isn't learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def language_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language and score of every document; a quarter of the labels is held out for measuring."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").withColumn("held_out", held_out(4, 2))
    filters = learn_languages(documents.where("not held_out"))
    return identify_languages(documents.select("doc_id", "held_out", "text"), filters).drop("text")
