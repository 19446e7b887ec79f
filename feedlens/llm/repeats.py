"""Which occurrences of a window have an earlier one anywhere in the corpus.

A window is a run of words or lines, known by its hash. An occurrence is earlier
if its document has a smaller id, or if it starts earlier in the same document.
A passage may stand in a third of all documents, so each task first settles what
it can alone: of all occurrences of a window in a batch only the first is
compared with other batches; the later ones are known to be repeats and travel
as runs, spread evenly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm import text as T

#: A row is ``width`` windows from ``start`` on; a negative width marks settled repeats.
#: The columns that differ from row to row stand together, which halves what a
#: shuffle adds to the hashes once it is compressed.
OCCURRENCES = "window long, start int, width int, doc_id long"


def order_ids(ids: pa.Array) -> np.ndarray:
    """Document ids as numbers in Spark's order, null first."""
    return ids.cast(pa.int64()).fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)


def occurrences(windows: np.ndarray, owners: np.ndarray, starts: np.ndarray, ids: pa.Array) -> pa.RecordBatch:
    """One batch's occurrences as rows; ``owners`` are places in ``ids``."""
    numbers = order_ids(ids)[owners]
    order = np.lexsort((starts, numbers, windows))
    windows, owners, starts, numbers = windows[order], owners[order], starts[order], numbers[order]
    opens = np.ones(len(windows), dtype=bool)
    opens[1:] = windows[1:] != windows[:-1]
    head = np.maximum.accumulate(np.where(opens, np.arange(len(windows)), 0))
    later = (numbers != numbers[head]) | (starts != starts[head])
    # Repeats that follow one another in a document make one row.
    own, at = owners[later], starts[later]
    order = np.lexsort((at, own))
    own, at = own[order], at[order]
    breaks = np.flatnonzero(np.concatenate(([True], (own[1:] != own[:-1]) | (at[1:] != at[:-1] + 1)))) if len(own) else own
    widths = np.diff(np.append(breaks, len(own)))
    spread = numbers[later][order][breaks].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + at[breaks].astype(np.uint64)
    # In the order of the documents, neighbours share an id, which compresses well.
    first = np.flatnonzero(~later)
    first = first[np.lexsort((starts[first], owners[first]))]
    return pa.RecordBatch.from_pydict(
        {
            "window": T.signed(np.concatenate((windows[first], spread))),
            "start": pa.array(np.concatenate((starts[first], at[breaks])).astype(np.int32)),
            "width": pa.array(np.concatenate((np.ones(len(first)), -widths)).astype(np.int32)),
            "doc_id": ids.cast(pa.int64()).take(pa.array(np.concatenate((owners[first], own[breaks])))),
        }
    )


def later_starts(found: DataFrame) -> DataFrame:
    """Per document, the runs of windows that also start earlier.

    A run is one number: the first window's start times 2^32, plus the number of
    windows. Occurrences with equal document id and start, as repeated rows have
    them, are equally early: neither makes the other a repeat.
    """
    order = Window.partitionBy("window", F.col("width") < 0).orderBy(F.asc_nulls_first("doc_id"), "start")
    run = F.shiftleft(F.col("start").cast("long"), 32) + F.abs("width")
    return (
        found.withColumn("place", F.rank().over(order))
        .where("width < 0 or place > 1")
        .groupBy("doc_id")
        .agg(F.collect_list(run).alias("repeats"))
    )


def covered_places(length: int, repeats: list[int], width: int) -> np.ndarray:
    """Which of a document's elements lie in one of its repeated windows."""
    runs = np.array(repeats, dtype=np.int64)
    starts = runs >> 32
    edge = np.zeros(length + 1, dtype=np.int64)
    np.add.at(edge, np.minimum(starts, length), 1)
    np.add.at(edge, np.minimum(starts + (runs & 0xFFFFFFFF) - 1 + width, length), -1)
    return np.cumsum(edge[:-1]) > 0
