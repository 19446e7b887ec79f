"""From raw documents to a mixed training set, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; its result is
written as Parquet and read again as the next stage's ``docs``. All but the last
return the columns of ``docs``. Run it with ``run(spark, data_dir)``.

``doc_id`` names a document: rows that share one are kept or dropped together. Null and
empty texts go with the first stage, as they are in no language.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.context import scratch_path
from feedlens.llm import curriculum, decontamination, language_id, line_dedup, similarity_join

#: Below this share of n-grams that its language knows, a text is in none of the languages.
LEAST_LANGUAGE_SCORE = 0.2


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without letters and those in none of the labelled languages."""
    found = language_id.identify_languages(docs, language_id.learn_languages(docs))
    known = (F.col("lang_pred") != language_id.UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return found.where(known).select(*docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes out blocks of lines that an earlier document has; drops documents left without any text."""
    kept = line_dedup.remove_repeated_lines(docs)
    emptied = (F.col("n_removed") > 0) & (F.length(F.trim("text")) == 0)
    return kept.where(~emptied).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    groups = similarity_join.near_duplicate_components(docs.select("doc_id", "text"))
    others = groups.where("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents of which 5 % or more stands in the benchmark."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = decontamination.contaminated(decontamination.find_contamination(docs, benchmark))
    return docs.join(found.where("contaminated").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the mix takes, in training order, with how often and when."""
    return curriculum.in_training_order(curriculum.mix_sources(docs).where("taken > 0"))


STAGES = [
    ("language identification", keep_known_languages),
    ("line de-duplication", remove_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    folder = scratch_path(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
