"""The live keyword monitor that runs until it is stopped and keeps a text log.

Every matching record makes one entry: its text and two newlines. Texts may hold
newlines themselves, so entries end with the record separator character (ASCII
30), which text viewers don't show. Where a text has that character, or the escape
character (27), the log writes an escape and a digit instead, and reading puts it back.
The log and its checkpoint belong together: a monitor started again on both goes on
where the last one stopped, and no record is logged twice or skipped.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.functions.text import contains_text
from feedlens.streaming.sinks import DEFAULT_TRIGGER
from feedlens.streaming.sources import feed_stream

ENTRY_END = "\n\n"
SEPARATOR, ESCAPE = "\x1e", "\x1b"


def _replaced(text: Column | str, changes: list[tuple[str, str]]) -> Column:
    for old, new in changes:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def log_entries(records: DataFrame, keyword: str) -> DataFrame:
    """One entry for each record that contains the keyword in exactly this case, ready to be written."""
    escaped = _replaced(F.col("text"), [(ESCAPE, ESCAPE + "0"), (SEPARATOR, ESCAPE + "1")])
    return records.where(contains_text("text", keyword)).select(F.concat(escaped, F.lit(ENTRY_END)).alias("value"))


def start_monitor_log(
    spark: SparkSession,
    source: str,
    log: str,
    checkpoint: str,
    keyword: str = "Euphoria",
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Follow the feed files landing in ``source`` and append matching texts to ``log`` until stopped."""
    stream = feed_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    return (
        log_entries(stream, keyword)
        .writeStream.format("text")
        .option("lineSep", SEPARATOR)
        .option("path", log)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def read_monitor_log(spark: SparkSession, log: str) -> DataFrame:
    """(entry): what the monitor has logged so far, each text exactly as it came plus two newlines."""
    try:
        lines = spark.read.option("lineSep", SEPARATOR).text(log)
    except AnalysisException:  # nothing has matched yet
        return spark.createDataFrame([], "entry string")
    return lines.select(_replaced(F.col("value"), [(ESCAPE + "1", SEPARATOR), (ESCAPE + "0", ESCAPE)]).alias("entry"))
