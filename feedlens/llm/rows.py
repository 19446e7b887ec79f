"""Results of a function of texts as new columns, whatever the other columns are called."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types

from feedlens.llm import text as T


def quoted(name: str) -> str:
    """A column's name for use in an expression."""
    return "`" + name.replace("`", "``") + "`"


def packed(documents: DataFrame, leave_out: tuple[str, ...] = ()) -> tuple[list[str], DataFrame]:
    """The names of all other columns, and (row, text) with those columns in the struct ``row``."""
    left = {name.lower() for name in leave_out}
    names = [c for c in documents.columns if c.lower() not in left]
    return names, documents.select(F.struct(*[F.col(quoted(c)) for c in names]).alias("row"), F.col("text").cast("string").alias("text"))


def add_columns(documents: DataFrame, find: Callable[[pa.Array], list[pa.Array]], made: str) -> DataFrame:
    """``documents`` with the columns ``made``, as ``find`` returns them for a batch of texts.

    Existing columns with names of ``made`` are replaced.
    """
    fields = types.StructType.fromDDL(made)
    names, rows = packed(documents, tuple(fields.names))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([batch["row"], *find(batch["text"])], ["row", *fields.names])

    found = rows.mapInArrow(T.each_piece(run), types.StructType([rows.schema["row"], *fields]))
    return found.select(*[F.col("row").getField(c).alias(c) for c in names], *fields.names)
