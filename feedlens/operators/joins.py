"""Joins against small dimensions: the language list and the watched terms.

A dimension is broadcast only after its row count has been checked against a
bound; beyond the bound the join falls back to a shuffled plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.context import ensure_checkpoint_dir
from feedlens.functions.text import term_matches

# Largest dimension (in rows) that is shipped whole to every task.
MAX_BROADCAST_ROWS = 100_000

# Length of the character grams that index watched terms on the shuffled path.
GRAM = 3


def is_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Whether the table has at most ``max_rows`` rows (reads at most that many + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when its checked size is within the bound."""
    return F.broadcast(df) if is_small(df, max_rows) else df


def attach_language_name(
    posts: DataFrame,
    languages: DataFrame,
    code_col: str = "language",
    name_col: str = "language_name",
) -> DataFrame:
    """Add the language name by exact code match; ``Unknown`` when unmatched.

    Every input row appears exactly once: the list is reduced to one row per
    code first, so a repeated code cannot multiply posts.
    """
    dim = languages.select(
        F.col("code").alias("_code"), F.col("name").alias("_name")
    ).dropDuplicates(["_code"])
    joined = posts.join(bounded_broadcast(dim), F.col(code_col) == F.col("_code"), "left")
    return joined.select(*posts.columns, F.coalesce("_name", F.lit("Unknown")).alias(name_col))


def _grams(text, n: int):
    """Distinct character n-grams (of code points) of a string column; empty when shorter."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{n}}}))"), 1))


def match_terms(
    posts: DataFrame,
    terms: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    max_broadcast_terms: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Every (post, term) pair where the post matches the watched term.

    Returns the post columns plus ``term_id`` and ``added_at``. A checked small
    term list is broadcast and tested against every post. A larger list is
    indexed by its first character ``GRAM``-gram: posts emit their distinct
    grams, candidates meet in an equi-join on the gram, and the full rule is
    checked on the candidates; terms shorter than a gram are still broadcast.
    """
    t = terms.select(
        "term_id",
        F.col("term").alias("_term"),
        F.lower("term").alias("_term_low"),
        F.col("case_sensitive").alias("_cs"),
        F.col("lang").alias("_term_lang"),
        "added_at",
    )
    prepared = posts.withColumn("_low_text", F.lower(text_col))
    rule = term_matches(
        text_col, lang_col, "_term", "_cs", "_term_lang", lowered_text="_low_text", lowered_term="_term_low"
    )
    out_cols = [*posts.columns, "term_id", "added_at"]
    if is_small(t, max_broadcast_terms):
        return prepared.join(F.broadcast(t), rule, "inner").select(*out_cols)

    short = t.filter(F.length("_term") < GRAM)
    if not is_small(short, MAX_BROADCAST_ROWS):
        raise ValueError("too many watched terms shorter than the gram length")
    long_terms = t.filter(F.length("_term") >= GRAM).withColumn(
        "_gram",
        F.when(F.col("_cs"), F.substring("_term", 1, GRAM)).otherwise(F.substring("_term_low", 1, GRAM)),
    )
    ensure_checkpoint_dir(posts.sparkSession)
    # Row ids must stay the same in both uses below: written once.
    keyed = prepared.withColumn("_pid", F.monotonically_increasing_id()).checkpoint()
    exact = keyed.select("_pid", F.lit(True).alias("_cs"), F.explode(_grams(F.col(text_col), GRAM)).alias("_gram"))
    folded = keyed.select("_pid", F.lit(False).alias("_cs"), F.explode(_grams(F.col("_low_text"), GRAM)).alias("_gram"))
    candidates = exact.unionByName(folded).join(long_terms, ["_cs", "_gram"])
    via_grams = candidates.join(keyed, "_pid").filter(rule).select(*out_cols)
    via_short = prepared.join(F.broadcast(short), rule, "inner").select(*out_cols)
    return via_grams.unionByName(via_short)
