"""Log-probability of texts under a subword lattice model.

A word can be cut into known pieces in many ways; the model adds up the
probability of all of them with a forward recursion in log space. The pieces are
those of an existing tokenizer's vocabulary, weighted by how many distinct
training words use them. Words seen in training also count as one piece of their own:

    P(word) = (1 - new) * count / tokens + new * P(pieces of the word)

where ``new`` is the share of tokens seen only once, an estimate of how often an
unseen word comes next. Each text ends with an end token. Words make up the text,
so a text's probability is the product of theirs.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.context import scratch_path
from feedlens.llm import text as T
from feedlens.llm.language_id import held_out

#: The most frequent words, which every task holds; the others are joined.
FREQUENT = 1 << 17
_BYTE = math.log(1e-6)


def vocabulary_pieces(model_file: str) -> list[str]:
    """The ordinary pieces of a sentencepiece model, without word marks."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    plain = [i for i in range(len(model)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    return sorted({model.id_to_piece(i).strip("▁") for i in plain} - {""})


def _count_words(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = T.Words(batch["text"], T.LOWER_WORDS)
    distinct, codes = words.distinct()
    learned = ~batch["held_out"].to_numpy(zero_copy_only=False)
    counts = np.bincount(codes, learned[words.owners()], minlength=len(distinct)).astype(np.int64)
    return pa.RecordBatch.from_arrays([distinct.cast(pa.binary()), pa.array(counts)], ["word", "n"])


def _use_of_pieces(pieces):
    """How many training words use each piece if cut greedily, the longest piece first."""

    def run(batches):
        known, uses = set(pieces.value), {}
        longest = max(map(len, known), default=1)
        for batch in batches:
            for raw in batch["word"].to_pylist():
                word, at = raw.decode(), 0
                while at < len(word):
                    end = min(len(word), at + longest)
                    while end > at + 1 and word[at:end] not in known:
                        end -= 1
                    uses[word[at:end]] = uses.get(word[at:end], 0) + 1
                    at = end
                uses[""] = uses.get("", 0) + 1
        kept = {piece: n for piece, n in uses.items() if piece in known or not piece}
        yield pa.RecordBatch.from_arrays([pa.array(list(kept), pa.string()), pa.array(list(kept.values()), pa.int64())], ["piece", "n"])

    return run


def lattice(word: str, weights: dict[str, float], longest: int) -> float:
    """Natural log of the summed probability of all ways to cut ``word`` into pieces and end it.

    Any character can also stand as its bytes, which keeps every word possible.
    """
    forward = [0.0]
    for end in range(1, len(word) + 1):
        terms = [forward[end - 1] + _BYTE * len(word[end - 1].encode())]
        for start in range(max(0, end - longest), end):
            weight = weights.get(word[start:end])
            if weight is not None:
                terms.append(forward[start] + weight)
        top = max(terms)
        forward.append(top + math.log(sum(math.exp(x - top) for x in terms)) if len(terms) > 1 else top)
    return forward[-1] + weights[""]


def _weigh(weights, tokens: int, new: float):
    def run(batches):
        known = weights.value
        longest = max(map(len, known))
        for batch in batches:
            words = T.Words(batch["word"], T.LOWER_WORDS)
            pieces = np.array([lattice(raw.decode(), known, longest) for raw in batch["word"].to_pylist()])
            seen = batch["n"].to_numpy() / max(1, tokens)
            with np.errstate(divide="ignore"):
                log = np.logaddexp(np.log((1 - new) * seen), math.log(new) + pieces) / math.log(10)
            yield pa.RecordBatch.from_arrays([T.signed(words.hashes()), batch["n"], pa.array(log)], ["word", "n", "log"])

    return run


def _score(frequent, shift: float):
    def make(batch: pa.RecordBatch) -> pa.RecordBatch:
        names, counts, logs = frequent.value
        words = T.Words(batch["text"], T.LOWER_WORDS)
        hashes, owners, size = words.hashes().view(np.int64), words.owners(), batch.num_rows
        at = np.minimum(np.searchsorted(names, hashes), max(0, len(names) - 1))
        found = names[at] == hashes if len(names) else np.zeros(len(hashes), bool)
        at, whose = at[found], owners[found]
        base = np.bincount(whose, np.log10(counts[at] + 1) - shift, size)
        sums = [words.counts(), np.bincount(whose, counts[at] > 0, size).astype(np.int64), base, np.bincount(whose, logs[at], size)]
        order = np.lexsort((hashes[~found], owners[~found]))
        rare, whose = hashes[~found][order], owners[~found][order]
        new = np.flatnonzero(np.concatenate(([True], (rare[1:] != rare[:-1]) | (whose[1:] != whose[:-1])))) if len(rare) else rare
        n = np.diff(np.append(new, len(rare)))
        rows = batch["row"].take(pa.array(np.concatenate((np.arange(size), whose[new]))))
        none = np.zeros(len(new))
        columns = [pa.array(np.concatenate((s, none.astype(s.dtype)))) for s in sums]
        # A text's own row has no word to look up; its number spreads such rows evenly.
        keys = np.concatenate((batch["row"].to_numpy() * 0x9E3779B9, rare[new]))
        times = pa.array(np.concatenate((np.zeros(size, np.int64), n)))
        own = pa.array(np.concatenate((np.arange(size), np.zeros(len(new), np.int64))), mask=np.arange(size + len(new)) >= size)
        about = [batch["doc_id"].take(own), batch["held_out"].take(own)]
        names = ["word", "times", "row", "doc_id", "held_out", "n_words", "n_known", "base", "score"]
        return pa.RecordBatch.from_arrays([pa.array(keys), times, rows, *about, *columns], names)

    return T.each_piece(make)


def score_texts(documents: DataFrame, held_out_rows: Column, pieces: list[str]) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) for every row of (doc_id, text).

    Words are separated by ASCII white space, A-Z in lower case; each text has an end
    token more than words, so null and empty texts have one. The model learns from the
    rows that aren't held out. ``score`` is the log10 probability of the whole text,
    ``base_score`` that of add-one word frequencies. Every row counts, also one that
    repeats another. Without any training row all counts are 0.
    """
    spark = documents.sparkSession
    docs = documents.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").cast("long").alias("doc_id"),
        held_out_rows.alias("held_out"),
        F.col("text").cast("string").alias("text"),
    )
    folder = scratch_path(spark, "word-counts")
    counted = docs.select("text", "held_out").mapInArrow(T.each_piece(_count_words), "word binary, n long")
    counted.groupBy("word").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/counts")
    words = spark.read.parquet(f"{folder}/counts")
    total = words.agg(F.sum("n").alias("n"), F.count_if(F.col("n") > 0).alias("kinds"), F.count_if(F.col("n") == 1).alias("once")).first()
    ends = docs.where("not held_out").count()
    tokens, kinds = (total["n"] or 0) + ends, total["kinds"] + (ends > 0)
    new = min(0.5, max(total["once"], 1) / max(tokens, 2))
    used = words.where("n > 0").select("word").mapInArrow(_use_of_pieces(spark.sparkContext.broadcast(pieces)), "piece string, n long")
    uses = dict.fromkeys(["", *pieces], 1)  # every piece once more than seen
    for piece, n in used.groupBy("piece").agg(F.sum("n")).collect():
        uses[piece] += n
    whole = sum(uses.values())
    weights = spark.sparkContext.broadcast({piece: math.log(n / whole) for piece, n in uses.items()})
    words.mapInArrow(_weigh(weights, tokens, new), "word long, n long, log double").write.parquet(f"{folder}/weights")
    weighed = spark.read.parquet(f"{folder}/weights")
    top = weighed.orderBy(F.desc("n"), "word").limit(FREQUENT).toPandas().drop_duplicates("word").sort_values("word")
    frequent = spark.sparkContext.broadcast((top.word.to_numpy(np.int64), top.n.to_numpy(np.int64), top.log.to_numpy(np.float64)))

    shift = math.log10(tokens + kinds + 1)
    # The row number holds within this plan only: another scan could number rows differently.
    partial = docs.mapInArrow(
        _score(frequent, shift),
        "word long, times long, row long, doc_id long, held_out boolean, n_words long, n_known long, base double, score double",
    )
    looked_up = partial.join(weighed.withColumnRenamed("n", "count"), "word", "left").select(
        "row",
        "doc_id",
        "held_out",
        "n_words",
        (F.col("n_known") + F.when(F.col("count") > 0, F.col("times")).otherwise(0)).alias("n_known"),
        (F.col("base") + F.when(F.col("times") > 0, F.col("times") * (F.log10(F.col("count") + 1) - shift)).otherwise(0)).alias("base"),
        (F.col("score") + F.when(F.col("times") > 0, F.col("times") * F.col("log")).otherwise(0)).alias("score"),
    )
    sums = looked_up.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        F.max("held_out").alias("held_out"),
        *[F.sum(c).alias(c) for c in ("n_words", "n_known", "base", "score")],
    )
    end_base = math.log10(ends + 1) - shift
    end_score = math.log10((1 - new) * max(ends, 0.5) / max(tokens, 1))
    return sums.select(
        "doc_id",
        "held_out",
        (F.col("n_words") + 1).alias("n_tokens"),
        (F.col("n_known") + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + end_base).alias("base_score"),
        (F.col("score") + end_score).alias("score"),
    )


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probabilities of every document; a seventh of them is held out from learning.

    The pieces are those of piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    pieces = vocabulary_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return score_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), held_out(7, 2), pieces)
