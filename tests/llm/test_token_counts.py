"""Prefix token counts against the tokenizer library."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from feedlens.llm.token_counts import characters_within, count_prefixes, total_tokens

TEXTS = [
    "", " ", "  ", "a", " a", "a  b", "a \n\n b\t", "▁x ▁", "<s> </s> <unk> <0x0A>", "café 你好 \U0001f600!", "x" * 70,
    " " * 37 + "y" + " " * 20, "The quick brown fox, and the lazy dog's 12345 bones.", "Ⅷ é 　z", "\x00\x7f",
    "antidisestablishmentarianism internationalization", "    def f(x):\n        return x\n",
]


@pytest.fixture(scope="module")
def library():
    sentencepiece = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR has no piece_bpe_32k.model")
    return sentencepiece.SentencePieceProcessor(model_file=path), path


def test_every_prefix_matches_the_library(spark, library):
    tokenizer, path = library
    rng = random.Random(6)
    texts = TEXTS + ["".join(rng.choice("aeinrst  \n.,éTHEthe") for _ in range(rng.randint(1, 80))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, None, 1)], "doc_id long, text string, n_bytes int")
    got = count_prefixes(docs.repartition(4), path).withColumn("fits", characters_within(5)).collect()
    assert len(got) == len(texts) + 1
    for row in got:
        text = "" if row.doc_id is None else texts[row.doc_id]
        want = [len(tokenizer.encode(text[:i])) for i in range(1, len(text) + 1)]
        assert row.prefix_tokens == want, text
        assert row.n_bytes == len(text.encode())
        assert row.fits == next((i for i, n in enumerate(want) if n > 5), len(text))


def test_totals_on_documents(spark, library, data_dir):
    tokenizer, path = library
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    got = dict(count_prefixes(docs, path).select("doc_id", total_tokens()).collect())
    texts = dict(docs.select("doc_id", F.coalesce("text", F.lit(""))).collect())
    assert got == dict(zip(texts, map(len, tokenizer.encode(list(texts.values())))))


def test_empty_table(spark, library):
    assert count_prefixes(spark.createDataFrame([], "doc_id long, text string"), library[1]).count() == 0
