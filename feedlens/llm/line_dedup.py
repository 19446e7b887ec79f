"""Removal of lines that repeat in blocks across the corpus.

Every ``width`` consecutive lines form a window. A window that also starts earlier,
in a document of smaller id or further up in the same one, is a repeat, and the
lines that any repeated window covers go. Menus, licences and copied sections
vanish from all documents but the first; single lines that happen to be equal stay.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types

from feedlens.llm import repeats
from feedlens.llm import text as T
from feedlens.llm.rows import quoted


def _windows(width: int):
    digest = xxhash.xxh3_64_intdigest

    def make(batch: pa.RecordBatch) -> pa.RecordBatch | None:
        lines = pc.split_pattern(pc.fill_null(batch["text"], ""), "\n")
        counts = lines.value_lengths().to_numpy(zero_copy_only=False)
        flat = lines.flatten()
        first = np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))
        hashes = np.fromiter(map(digest, flat.to_pylist()), np.uint64, len(flat))
        written = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(flat)), 0).to_numpy(zero_copy_only=False)
        fits = T.run_starts(first, width)
        filled = np.flatnonzero(written)
        near = np.searchsorted(filled, np.arange(len(fits)) + width) > np.searchsorted(filled, np.arange(len(fits)))
        at = np.flatnonzero(fits & near)
        owners = np.repeat(np.arange(len(counts)), counts)[at]
        return repeats.occurrences(T.run_hashes(hashes, width)[at], owners, at - first[owners], batch["doc_id"])

    return T.each_piece(make)


def _remove(width: int):
    def make(batch: pa.RecordBatch) -> pa.RecordBatch:
        kept, total, removed = [], [], []
        for text, runs in zip(batch["text"].to_pylist(), batch["repeats"].to_pylist(), strict=True):
            lines = [] if text is None else text.split("\n")
            total.append(len(lines))
            if runs:
                gone = repeats.covered_places(len(lines), runs, width).tolist()
                lines = [line for line, drop in zip(lines, gone, strict=True) if not drop]
                text = "\n".join(lines)
            kept.append(text)
            removed.append(total[-1] - len(lines))
        return pa.RecordBatch.from_arrays(
            [batch["rest"], pa.array(kept, pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())],
            ["rest", "text", "n_lines", "n_removed"],
        )

    return T.each_piece(make)


def remove_repeated_lines(documents: DataFrame, width: int = 3) -> DataFrame:
    """The documents with their remaining text, ``n_lines`` and ``n_removed``.

    Lines end at a newline and are compared exactly. Windows are judged on the
    input, not on what is left; a window of blank lines only is never a repeat.
    Texts of fewer than ``width`` lines stay whole, and a null text stays null and
    has no lines. A null doc_id counts as the smallest; rows that repeat a doc_id
    with its text don't make each other repeats. All other columns are kept;
    existing ones named like the two counts are replaced.
    """
    names = [c for c in documents.columns if c not in ("n_lines", "n_removed")]
    rest = F.struct(*[F.col(quoted(c)) for c in names if c != "text"])
    docs = documents.select(
        rest.alias("rest"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
    )
    later = repeats.later_starts(docs.select("doc_id", "text").mapInArrow(_windows(width), repeats.OCCURRENCES))
    marked = docs.join(later.withColumnRenamed("doc_id", "of"), F.col("doc_id").eqNullSafe(F.col("of")), "left")
    results = types.StructType([docs.schema["rest"], *types.StructType.fromDDL("text string, n_lines long, n_removed long")])
    out = marked.select("rest", "text", "repeats").mapInArrow(_remove(width), results)
    return out.select(*[F.col("text") if c == "text" else F.col("rest").getField(c).alias(c) for c in names], "n_lines", "n_removed")


def line_deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, text, n_lines, n_removed) of every document without its repeated blocks of lines."""
    kept = remove_repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "text", "n_lines", "n_removed")
