"""Reading the tables of a data folder with their fixed schemas.

A data folder holds one file (or folder of files) per table, named
``<table>.parquet``. Readers always bind the schema from
:mod:`feedlens.schemas`, so the scan never infers types and Catalyst can prune
columns and push filters down to the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.schemas import LANGUAGES, SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Full parallel scan of one table by name, with its fixed schema."""
    reader = spark.read.format(fmt).options(**(options or {}))
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    path = table_path(data_dir, name) if fmt == "parquet" else f"{data_dir.rstrip('/')}/{name}"
    return reader.load(path)


def read_languages(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Load the language list (code, status, name) as a small dimension.

    Accepts the Parquet table or the list as one multi-line JSON array. A JSON
    array read line by line would silently give all-null rows, so multi-line
    parsing is always on, and any row without a code is rejected.
    """
    fmt = fmt or ("json" if path.endswith(".json") else "parquet")
    reader = spark.read.schema(LANGUAGES)
    if fmt == "json":
        reader = reader.option("multiLine", True).option("mode", "FAILFAST")
    df = reader.format(fmt).load(path)
    # The list is small, so it is checked at once: later steps may not read the code at all.
    if not df.filter(F.col("code").isNull()).isEmpty():
        raise ValueError(f"language list {path} has a row without a code")
    return df
