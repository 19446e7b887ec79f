"""What the feed talks about: topics of statuses and words on the rise."""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.context import scratch_path
from feedlens.functions.time import SEVEN_DAYS_MS, epoch_millis, is_recent
from feedlens.operators.ranking import top_n
from feedlens.operators.text_features import clean_text
from feedlens.operators.topics import judge_topics, learn_topics
from feedlens.plans.feed import statuses

# A letter or number with all letters, marks and numbers directly after it.
_WORD = r"[\p{L}\p{N}][\p{L}\p{M}\p{N}]*"
# Words of three letters or more; shorter ones say little about a topic.
_TOPIC_WORD = r"\p{L}[\p{L}\p{M}]{2,}"
# A pass over the texts learns topics in so many steps.
PARTS = 5


def find_topics(
    texts: DataFrame,
    n_topics: int = 12,
    n_words: int = 8,
    common: float = 0.1,
    vocabulary: int = 20_000,
    passes: int = 10,
    seed: int = 42,
) -> DataFrame:
    """(status_id, topic, share, topic_words) of every row of ``texts`` (status_id, text) with a text.

    Topics are learned by latent Dirichlet allocation from the distinct word lists, so a
    text posted many times weighs no more than another. Links, handles and tags don't
    count, nor do words in more than a ``common`` share of the lists; of the others, the
    ``vocabulary`` most frequent ones do. ``share`` is how much of the text the topic
    explains. Texts without any known word get the topic of most statuses, with share 0.
    """
    spark, folder = texts.sparkSession, scratch_path(texts.sparkSession, "topics")
    words = F.regexp_extract_all(clean_text("text"), F.lit(_TOPIC_WORD), 0)
    texts.where(F.col("text").isNotNull()).select("status_id", words.alias("words")).write.parquet(f"{folder}/words")
    listed = spark.read.parquet(f"{folder}/words")
    lists = listed.where(F.size("words") > 0).select("words").distinct()
    if lists.isEmpty():
        return listed.select("status_id", F.lit(0).alias("topic"), F.lit(0.0).alias("share"), F.array().cast("array<string>").alias("topic_words"))

    counter = CountVectorizer(inputCol="words", outputCol="features", vocabSize=vocabulary, maxDF=common).fit(lists)
    vector = F.unwrap_udt("features")
    counted = lambda rows: counter.transform(rows).select("*", vector["indices"].alias("known"), vector["values"].alias("counts"))
    # Each step of learning reads a random fifth of the lists, which are counted once. Lists of
    # one length lie together, since they are worked on together.
    part = F.pmod(F.xxhash64("words"), F.lit(PARTS)).alias("part")
    known = counted(lists).where(F.size("known") > 0).select(part, F.col("known").alias("words"), "counts")
    known.sortWithinPartitions("part", F.size("words")).write.partitionBy("part").parquet(f"{folder}/lists")
    learned = spark.read.schema("words array<int>, counts array<double>, part int").parquet(f"{folder}/lists")
    parts = [learned.where(F.col("part") == i).select("words", "counts") for i in range(PARTS)]
    weights, prior = learn_topics(parts, len(counter.vocabulary), n_topics, passes, seed)
    judged = judge_topics(counted(listed).select("status_id", F.col("known").alias("words"), "counts"), weights, prior)
    judged.write.parquet(f"{folder}/topics")
    found = spark.read.parquet(f"{folder}/topics")

    sizes = found.where("topic is not null").groupBy("topic").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.orderBy(F.desc("n"), "topic").first()
    main = np.argsort(-weights, axis=1, kind="stable")[:, :n_words]
    names = counter.vocabulary
    described = [(topic, [names[i] for i in words]) for topic, words in enumerate(main)]
    topics = spark.createDataFrame(described, "topic int, topic_words array<string>")
    filled = found.withColumn("topic", F.coalesce("topic", F.lit(largest.topic if largest else 0)))
    # One row for each topic.
    return filled.join(F.broadcast(topics), "topic").select("status_id", "topic", "share", "topic_words")


def status_topics(spark: SparkSession, data_dir: str, n_topics: int = 12) -> DataFrame:
    """The topic of every status with a text, and the topic's main words."""
    return find_topics(statuses(spark, data_dir).select("status_id", "text"), n_topics)


def emerging_words(
    spark: SparkSession, data_dir: str, as_of_ms: int = 1_775_001_600_000, window_ms: int = SEVEN_DAYS_MS, n_top: int = 50
) -> DataFrame:
    """(rank, word, n_recent, n_earlier, score): words whose share of statuses grew most in the last days.

    The score is the log-likelihood ratio of the word's recent and earlier counts against
    equal shares. It is high only where growth is unlikely to be chance, so rare
    words don't crowd the list. A status counts once for each of its words.
    """
    texts = statuses(spark, data_dir).where(F.col("text").isNotNull())
    recent = is_recent(epoch_millis("created_at"), as_of_ms, window_ms)
    counts = F.count_if("recent").alias("n_recent"), F.count_if(~F.col("recent")).alias("n_earlier")
    posted = texts.select(F.coalesce(recent, F.lit(False)).alias("recent"), "text")
    n_recent, n_earlier = posted.agg(*counts).first()
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(_WORD), 0))
    by_word = posted.select("recent", F.explode(words).alias("word")).groupBy("word").agg(*counts)
    a, b = F.col("n_recent"), F.col("n_earlier")
    both = float(n_recent + n_earlier)
    part = lambda n, total: F.when(n > 0, n * F.log(n * both / (float(total) * (a + b)))).otherwise(0.0)
    grown = by_word.where(a * n_earlier > b * n_recent)
    scored = grown.withColumn("score", F.round(2 * (part(a, n_recent) + part(b, n_earlier)), 6))
    return top_n(scored, n_top, [F.desc("score"), F.asc("word")])


# Reference SQL (DuckDB) for emerging_words with default parameters.
EMERGING_WORDS_SQL = """
WITH s AS (
  SELECT * FROM status_feed
  QUALIFY row_number() OVER (PARTITION BY status_id ORDER BY received_ms, seq) = 1
), t AS (
  SELECT status_id, lower(replace(text, 'İ', 'i' || chr(775))) AS text,
         coalesce(1775001600000 - epoch_ms(created_at) < 604800000, false) AS recent
  FROM s WHERE text IS NOT NULL
), n AS (
  SELECT CAST(count(*) FILTER (recent) AS DOUBLE) AS ra, CAST(count(*) FILTER (NOT recent) AS DOUBLE) AS rb FROM t
), w AS (
  SELECT word, count(*) FILTER (recent) AS a, count(*) FILTER (NOT recent) AS b
  FROM (SELECT DISTINCT status_id, recent, unnest(regexp_extract_all(text, '[\\p{L}\\p{N}][\\p{L}\\p{M}\\p{N}]*')) AS word FROM t)
  GROUP BY word
), c AS (
  SELECT word, a, b, round(2 * (a * ln(a * (ra + rb) / (ra * (a + b)))
         + CASE WHEN b = 0 THEN 0 ELSE b * ln(b * (ra + rb) / (rb * (a + b))) END), 6) AS score
  FROM w, n WHERE a * rb > b * ra
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, word) AS INT) AS rank, word, a AS n_recent, b AS n_earlier, score
FROM c ORDER BY score DESC, word LIMIT 50
"""
