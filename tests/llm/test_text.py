"""Words, their hashes and the pieces that batches are handled in."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from feedlens.llm import text as T


def test_order_of_parts_counts_in_long_words():
    a, x, y = "a" * 64, "x" * 64, "y" * 64
    texts = pa.array([a + x + y + y + x, a + y + x + x + y, a + x + y + y + x, None, ""])
    hashes = T.Words(texts).hashes()
    assert hashes[0] == hashes[2] != hashes[1] and len(hashes) == 3


def test_words_do_not_depend_on_pieces():
    texts = pa.array(["one two", None, "", "three " * 50, "four, five.\nsix", "seven"])
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    breaks = np.isin(np.arange(256), [*b",.\n"])
    whole = T.Words(texts, T.LETTER_WORDS, breaks)
    parts = [T.Words(p["text"], T.LETTER_WORDS, breaks) for p in T.pieces(iter([batch, batch.slice(0, 0)]), max_bytes=10)]
    assert len(parts) > 3
    assert np.concatenate([p.hashes() for p in parts]).tolist() == whole.hashes().tolist()
    assert np.concatenate([p.counts() for p in parts]).tolist() == whole.counts().tolist() == [2, 0, 0, 50, 3, 1]
    assert len(np.unique(whole.piece)) == 6
