"""Phrases whose words stand together far more often than chance has it.

Every word leads one window of itself and the words after it, padded where its
piece of text ends. Only these longest windows are counted from the texts. Each
shorter phrase is the prefix of some windows, so a ROLLUP over the window's columns
sums up all its occurrences, and no text is gone through once for each length.

Most phrases of natural text occur only a few times. A first pass therefore counts
words and phrases by a short hash, and a window ends before it becomes such a rare phrase.
What is left of the windows repeats a lot: it is summed up within each task, and shuffled
as compressed lists of neighbouring windows, which take a few bytes for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.context import scratch_path
from feedlens.llm import text as T

#: Punctuation and line ends; no phrase goes across them.
BREAKS = np.isin(np.arange(256), [*b".,;:!?", *range(10, 14)])
WORDS = T.byte_map((9, T.SPACE, *np.flatnonzero(BREAKS)), lower=True)
UNKNOWN = "und"
#: Phrases are counted by a hash: its first bits name a bucket, the others a slot in it.
BUCKET_BITS, SLOT_BITS = 12, 24
#: A task's windows are sent in so many lists, and summed up whenever they take so many bytes.
LISTS, HELD_BYTES = 1024, 64_000_000
#: Bits for each bucket in the filter of frequent phrases, which takes 16 MB for any corpus.
FILTER_BITS = 15


def _columns(longest: int) -> list[str]:
    return [f"w{i}" for i in range(1, longest + 1)]


def _runs(words: T.Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``size`` words from each word on, and whether these stand in one piece of text."""
    hashes = T.run_hashes(words.hashes(), size) >> np.uint64(64 - BUCKET_BITS - SLOT_BITS)
    return hashes.view(np.int64), words.piece[size - 1 :] == words.piece[: len(hashes)]


def _count_runs(longest: int, least: int):
    """One row per bucket and batch, with its slots and their counts; none needs to pass ``least``."""

    def make(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = T.Words(batch["text"], WORDS, BREAKS)
        runs = [hashes[joined] for hashes, joined in (_runs(words, size) for size in range(1, longest + 1))]
        found, counts = np.unique(np.concatenate(runs), return_counts=True)
        buckets, first = np.unique(found >> SLOT_BITS, return_index=True)
        first = np.append(first, len(found)).astype(np.int32)
        # A slot takes the three lower bytes of its number.
        slots = np.ascontiguousarray(found.astype("<i8").view(np.uint8).reshape(-1, 8)[:, : SLOT_BITS // 8])
        columns = (slots, SLOT_BITS // 8), (np.minimum(counts, least).astype(np.int32), 4)
        packed = [pa.Array.from_buffers(pa.binary(), len(buckets), [None, pa.py_buffer(first * width), pa.py_buffer(x)]) for x, width in columns]
        return pa.RecordBatch.from_arrays([pa.array(buckets), *packed], ["bucket", "slots", "counts"])

    return T.each_piece(make, T.PIECE_BYTES // 2)


def _frequent(least: int):
    """The filter's bits of each bucket, from rows that are sorted by bucket."""

    def bits(slots: np.ndarray, counts: np.ndarray) -> bytes:
        frequent = np.zeros(1 << FILTER_BITS, bool)
        frequent[slots[counts >= least] >> (SLOT_BITS - FILTER_BITS)] = True
        return np.packbits(frequent, bitorder="little").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = lambda: pa.RecordBatch.from_pydict({"bucket": [bucket], "bits": [bits(slots, counts)]})
        bucket, slots, counts = None, np.zeros(0, np.int32), np.zeros(0, np.int64)
        for batch in filter(len, batches):
            buckets = batch["bucket"].to_numpy()
            borders = np.flatnonzero(np.concatenate(([True], buckets[1:] != buckets[:-1], [True])))
            for start, end in pairwise(borders.tolist()):
                if buckets[start] != bucket:
                    if bucket is not None:
                        yield row()
                    bucket, slots, counts = int(buckets[start]), slots[:0], counts[:0]
                more = [np.frombuffer(b"".join(batch[name].slice(start, end - start).to_pylist()), kind) for name, kind in (("slots", np.uint8), ("counts", np.int32))]
                more[0] = np.pad(more[0].reshape(-1, SLOT_BITS // 8), ((0, 0), (0, 4 - SLOT_BITS // 8))).view("<i4").ravel()
                # No more than 2^SLOT_BITS sums are kept, however many rows a bucket has.
                slots, places = np.unique(np.concatenate((slots, more[0])), return_inverse=True)
                counts = np.bincount(places, np.concatenate((counts, more[1]))).astype(np.int64)
        if bucket is not None:
            yield row()

    return run


def frequent_runs(texts: DataFrame, longest: int, least: int) -> np.ndarray:
    """A bitmap with a set bit for every phrase of up to ``longest`` words that occurs ``least`` times or more.

    Few other bits are set, up to tens of millions of frequent phrases. With more of them,
    windows are cut less, but never where a frequent phrase goes on.
    """
    counts = texts.mapInArrow(_count_runs(longest, least), "bucket long, slots binary, counts binary")
    together = counts.repartition("bucket").sortWithinPartitions("bucket")
    bitmap = np.zeros((1 << BUCKET_BITS, (1 << FILTER_BITS) // 8), np.uint8)
    found = together.mapInArrow(_frequent(least), "bucket long, bits binary").toArrow()
    for bucket, bits in zip(found["bucket"].to_pylist(), found["bits"].to_pylist(), strict=True):
        bitmap[bucket] = np.frombuffer(bits, np.uint8)
    return bitmap.ravel()


def _windows(longest: int, frequent):
    """Distinct padded windows of a batch with their counts and the list that each belongs to.

    A window is the language and ``longest`` words, joined by spaces; missing words are empty.
    """

    def make(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        words = T.Words(batch["text"], WORDS, BREAKS)
        if not len(words):
            return None
        languages = batch["lang"].dictionary_encode()
        terms, codes = words.distinct()
        terms, pad, count = pa.concat_arrays([terms, pa.array([b""], terms.type)]), len(terms), len(words)
        columns, reaches, lists = [], np.ones(count, bool), np.zeros(count, np.int64)
        for ahead in range(longest):
            runs, joined = _runs(words, ahead + 1)
            bits = runs >> (SLOT_BITS - FILTER_BITS)
            known = frequent.value[bits >> 3] >> (bits & 7).astype(np.uint8) & 1
            reaches = reaches[: len(runs)] & joined & (known == 1)
            led, at = np.full(count, pad, np.int64), np.flatnonzero(reaches)
            led[at] = codes[at + ahead]
            lists[at] = runs[at] % LISTS
            columns.append(led)
        key = languages.indices.to_numpy(zero_copy_only=False)[words.owners()].astype(np.int64)
        most = len(languages.dictionary)
        for column in columns:
            most *= pad + 1
            if most >= 2**63:
                values, key = np.unique(key, return_inverse=True)
                most = len(values) * (pad + 1)
            key = key * (pad + 1) + column
        _, first, counts = np.unique(key, return_index=True, return_counts=True)
        lang = languages.dictionary.take(languages.indices.take(pa.array(words.owners()[first])))
        leads = [terms.take(pa.array(column[first])) for column in columns]
        windows = pc.binary_join_element_wise(lang.cast(pa.large_binary()), *leads, pa.scalar(b" ", pa.large_binary()))
        return pa.RecordBatch.from_arrays([pa.array(lists[first], pa.int16()), windows, pa.array(counts)], ["list", "window", "n"])

    return T.each_piece(make, T.PIECE_BYTES // 2)


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The same counts in fewer rows: equal windows are added up, as far as memory for ``HELD_BYTES`` allows."""
    add = lambda: pa.Table.from_batches(held).group_by(["list", "window"]).aggregate([("n", "sum")]).rename_columns(["list", "window", "n"])
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size > HELD_BYTES:
            table = add()
            held, size = table.to_batches(), table.nbytes
            if size > HELD_BYTES * 3 // 4:
                held, size = [], 0
                yield table
    if held:
        table, held = add(), []
        yield table


def _pack(longest: int, frequent):
    """One row per list, with its windows in order and their counts, both compressed."""
    windows = _windows(longest, frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _summed(windows(batches)):
            table = table.sort_by([("list", "ascending"), ("window", "ascending")]).combine_chunks()
            lists, first = np.unique(table["list"].to_numpy(), return_index=True)
            first, counts = np.append(first, len(table)), table["n"].to_numpy()
            lines = pc.binary_join(pa.ListArray.from_arrays(pa.array(first, pa.int32()), table["window"].chunk(0)), pa.scalar(b"\n", pa.large_binary()))
            packed = [pa.compress(line.as_buffer(), "zstd", asbytes=True) for line in lines]
            numbers = [pa.compress(counts[start:end].tobytes(), "zstd", asbytes=True) for start, end in pairwise(first.tolist())]
            sizes = pc.binary_length(lines).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(lists, pa.int64()), sizes, pa.array(np.diff(first)), pa.array(packed), pa.array(numbers)], ["list", "bytes", "rows", "windows", "counts"])

    return run


def _unpack(longest: int):
    """The windows of packed lists in columns; those of lists that stand together are summed up."""

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, size, rows, windows, counts in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                lines = pa.array([pa.decompress(windows, size, "zstd", asbytes=True)], pa.large_binary())
                numbers = np.frombuffer(pa.decompress(counts, rows * 8, "zstd"), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(rows, at), pa.int16()), pc.split_pattern(lines, b"\n").flatten(), pa.array(numbers)], ["list", "window", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _summed(lists(batches)):
            for batch in table.to_batches(max_chunksize=100_000):
                fields = pc.split_pattern(batch["window"], b" ").flatten()
                columns = [fields.take(pa.array(np.arange(i, len(fields), longest + 1))).cast(pa.large_string()).cast(pa.string()) for i in range(longest + 1)]
                yield pa.RecordBatch.from_arrays([*columns, batch["n"]], ["lang", *_columns(longest), "n"])

    return run


def count_phrases(documents: DataFrame, longest: int = 3, least: int = 10) -> DataFrame:
    """(lang, phrase, words, n): phrases of up to ``longest`` words that occur ``least`` times or more.

    ``words`` is the phrase's length; the row with 0 words has the number of all words of
    the language. Only ``text`` and ``lang`` are looked at, whole; a null language is
    ``und``, and a null or empty text has no words. Repeated rows count each time.
    """
    names = _columns(longest)
    # In hexadecimal digits, any name of a language can stand in a line of words.
    texts = documents.select(F.hex(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN))).alias("lang"), F.col("text").cast("string").alias("text"))
    shared = documents.sparkSession.sparkContext.broadcast(frequent_runs(texts, longest, least))
    packed = texts.mapInArrow(_pack(longest, shared), "list long, bytes long, rows long, windows binary, counts binary")
    together = packed.repartition("list").sortWithinPartitions("list")
    windows = together.mapInArrow(_unpack(longest), f"lang string, {', '.join(f'{name} string' for name in names)}, n long")
    sums = documents.sparkSession.sql(
        f"""SELECT lang, {', '.join(names)}, grouping_id() AS rolled, sum(n) AS n FROM {{windows}}
        GROUP BY lang, ROLLUP ({', '.join(names)}) HAVING sum(n) >= {int(least)} OR grouping_id() = {2**longest - 1}""",
        windows=windows,
    )
    length = F.lit(longest) - F.bit_count("rolled")
    kept = sums.select(F.unhex("lang").cast("string").alias("lang"), length.alias("words"), F.array_compact(F.array(*names)).alias("parts"), "n")
    # Padded windows are no phrases of their own; their prefixes have rows without the padding.
    kept = kept.where((F.col("words") == 0) | (F.try_element_at("parts", F.greatest("words", F.lit(1))) != ""))
    return kept.select("lang", F.array_join("parts", " ").alias("phrase"), "words", "n")


def score_phrases(candidates: DataFrame, phrases: DataFrame) -> DataFrame:
    """(lang, phrase, words, a, l, r, score) of the ``candidates``, which have two words or more.

    ``phrases`` has the counts of all their parts, as of :func:`count_phrases`. A phrase that occurs a times is cut in
    two parts that occur l and r times; its score is floor(1000000 * a * a / (l * r)) at the
    cut where that is lowest, the first of equal ones.
    """
    exact = lambda name: F.col(name).cast("decimal(15,0)")
    longer = candidates.withColumn("parts", F.split("phrase", " "))
    cuts = longer.select("lang", "words", F.col("n").alias("a"), "parts", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    side = lambda start, n: F.array_join(F.slice("parts", start, n), " ")
    cuts = cuts.select("*", side(F.lit(1), F.col("cut")).alias("left"), side(F.col("cut") + 1, F.col("words") - F.col("cut")).alias("right")).drop("parts")
    known = phrases.where("words > 0")
    for part, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(part), F.col("n").alias(count)), ["lang", part])
    scored = cuts.select("*", exact("a").alias("x"), (exact("l") * exact("r")).alias("y")).withColumn("score", F.expr("(1000000 * x * x) div y"))
    lowest = F.min(F.struct("score", "cut", "l", "r")).alias("best")
    return scored.groupBy("lang", F.concat_ws(" ", "left", "right").alias("phrase"), "words", "a").agg(lowest).select("lang", "phrase", "words", "a", "best.l", "best.r", "best.score")


def drop_parts(phrases: DataFrame, percent: int = 50) -> DataFrame:
    """The phrases without those that mostly occur inside one longer phrase.

    A phrase goes if some longer one that contains its words in a row occurs at least
    ``percent`` percent as often. Longer phrases count whether they go themselves or not.
    """
    parts = F.split("phrase", " ")
    starts = lambda size: F.transform(F.sequence(F.lit(1), F.col("words") - size + 1), lambda at: F.array_join(F.slice(parts, at, size), " "))
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), starts))
    holders = phrases.where("words > 2").select("lang", F.explode(inner).alias("phrase"), "n")
    most = holders.groupBy("lang", "phrase").agg(F.max("n").alias("within"))
    kept = phrases.join(most, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("within") < percent * F.col("n"), F.lit(True)))
    return kept.select(*phrases.columns)


def find_collocations(documents: DataFrame, longest: int = 3, least: int = 10, top: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` best phrases of each language.

    Ordered by score, then number of occurrences, both descending, then phrase; ``n`` is
    the number of words of the language. See :func:`count_phrases` for odd rows.
    """
    spark = documents.sparkSession
    folder = scratch_path(spark, "phrase-counts")
    count_phrases(documents, longest, least).write.parquet(folder)
    phrases = spark.read.parquet(folder)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    candidates = drop_parts(phrases.where("words > 1"))
    ranked = score_phrases(candidates, phrases).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = phrases.where("words = 0").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of two and three words in each language's documents."""
    return find_collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
