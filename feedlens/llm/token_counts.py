"""Exact subword token counts of every prefix of a text.

A byte-pair encoding has a useful property: a sequence of tokens is what the
tokenizer gives for a text exactly if each pair of neighbours is what it gives for
that pair alone. So the last token of every prefix follows from the last tokens of
shorter prefixes, and one pass from left to right yields the count of every
prefix. With these counts stored, questions such as "how much of this text
fits into 4096 tokens" need no further encoding.

Tokens never reach across a newline or a space that follows a non-space, so the recursion runs
once for each distinct word of a batch.
"""

from __future__ import annotations

import os
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import text as T

MARK = "▁"
#: Words whose counts a worker remembers between batches.
REMEMBERED = 200_000
_OTHER, _START = -1, -2


class PrefixCounter:
    """Token counts of all prefixes under a sentencepiece BPE model, given as its file's bytes."""

    def __init__(self, model: bytes):
        self.model = model
        self._ready = False

    def __getstate__(self) -> bytes:
        return self.model

    def __setstate__(self, model: bytes) -> None:
        self.__init__(model)

    def _load(self) -> None:
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        plain = [i for i in range(len(library)) if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))]
        self.pieces = {library.id_to_piece(i): i for i in plain}
        self.names = {i: piece for piece, i in self.pieces.items()}
        self.score = {piece: library.get_score(i) for piece, i in self.pieces.items()}
        if any(MARK in piece.lstrip(MARK) or "\n" in piece for piece in self.pieces):
            raise ValueError("this vocabulary has tokens that reach across words")
        self.endings: dict = {}  # the pieces spelt backwards, letter by letter
        for piece, i in self.pieces.items():
            node = self.endings
            for letter in reversed(piece):
                node = node.setdefault(letter, {})
            node[""] = i
        self.fits: dict[tuple[int, int], bool] = {}
        self.seen: dict[bytes, bytes] = {}
        self._ready = True

    def merged(self, text: str) -> list[str]:
        """The tokenizer's own rule: join the best-scored neighbours, leftmost first, until none fit."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _follows(self, before: int, token: int) -> bool:
        known = self.fits.get((before, token))
        if known is None:
            own = [self.names[token]]
            pair = own if before < 0 else [self.names[before], *own]
            known = self.fits[before, token] = self.merged("".join(pair)) == pair
        return known

    def _extend(self, word: str, last: list[int], counts: list[int]) -> None:
        """Adds the last token and the count of each prefix of ``word`` that the lists lack."""
        fits, root = self.fits, self.endings
        for end in range(len(last), len(word) + 1):
            node, start, tokens = root, end, []
            while start:
                node = node.get(word[start - 1])
                if node is None:
                    break
                start -= 1
                if "" in node:
                    tokens.append((start, node[""]))
            for start, token in reversed(tokens):
                known = fits.get((last[start], token))
                if known or known is None and self._follows(last[start], token):
                    last.append(token)
                    counts.append(counts[start] + 1)
                    break
            else:  # a character outside the vocabulary becomes its bytes
                last.append(_OTHER)
                counts.append(counts[-1] + len(word[end - 1].encode()))

    def of_words(self, words: list[bytes]) -> list[bytes]:
        """For each word, the number of tokens of its prefixes as the bytes of 32-bit integers.

        Words are taken in order, so that each starts from what it shares with the one before.
        """
        if not self._ready:
            self._load()
        if len(self.seen) > REMEMBERED:
            self.seen.clear()
        seen, before, last, counts = self.seen, "", [_START], [0]
        for raw in sorted(word for word in words if word not in seen):
            word = raw.decode().replace(" ", MARK)
            same = 0
            for a, b in zip(word, before):
                if a != b:
                    break
                same += 1
            del last[same + 1 :], counts[same + 1 :]
            self._extend(word, last, counts)
            seen[raw] = array("i", counts[1:]).tobytes()
            before = word
        return [seen[word] for word in words]


def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words with the spaces before them, each word's place among them, and each text's first word."""
    ends = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    space, alone = data == T.SPACE, data == ord("\n")
    opens = space | alone
    opens[1:] &= ~(space[1:] & space[:-1])
    opens[1:] |= alone[:-1]
    opens[ends[:-1][ends[:-1] < len(data)]] = True
    at = np.flatnonzero(opens)
    bounds = np.append(at, len(data))
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(at), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    coded = words.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(zero_copy_only=False), np.searchsorted(at, ends)


def _count(counter):
    def make(batch: pa.RecordBatch) -> pa.RecordBatch:
        # The tokenizer puts a space before a text that isn't empty, and treats its own mark as a space.
        texts = pc.fill_null(batch["text"].cast(pa.large_string()), "")
        texts = pc.replace_substring(texts, MARK, " ")
        filled = pc.greater(pc.binary_length(texts), 0)
        texts = pc.binary_join_element_wise(pc.if_else(filled, pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())), texts, pa.scalar("", pa.large_string()))
        words, codes, first = _split(texts.cast(pa.large_binary()))
        counts = counter.value.of_words(words.to_pylist())
        flat = np.frombuffer(b"".join(counts), np.int32)
        sizes = np.fromiter(map(len, counts), np.int64, len(counts)) // 4
        ends = np.cumsum(sizes)
        # Lay the prefix counts of each text's words end to end, raised by what came before.
        size = sizes[codes]
        stops = np.concatenate(([0], np.cumsum(size)))
        total = np.concatenate(([0], np.cumsum(flat[ends - 1][codes], dtype=np.int64)))
        before = total[:-1] - np.repeat(total[first[:-1]], np.diff(first))
        laid = flat[np.arange(stops[-1]) + np.repeat((ends - sizes)[codes] - stops[:-1], size)]
        laid = laid + np.repeat(before.astype(np.int32), size)
        # The first count of a text belongs to the space put before it.
        keep = np.ones(len(laid), dtype=bool)
        heads = stops[first[:-1]][np.diff(first) > 0]
        keep[heads] = False
        lengths = np.diff(stops[first]) - (np.diff(first) > 0)
        offsets = np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)
        prefixes = pa.ListArray.from_arrays(pa.array(offsets), pa.array(laid[keep]))
        return pa.RecordBatch.from_arrays([batch["doc_id"], prefixes], ["doc_id", "prefix_tokens"])

    def run(batches):
        for piece in T.pieces(batches, max_bytes=T.PIECE_BYTES // 2):
            yield make(piece)

    return run


def count_prefixes(documents: DataFrame, model_file: str) -> DataFrame:
    """(doc_id, n_bytes, prefix_tokens) for every row of ``documents`` (doc_id, text).

    ``prefix_tokens[i]`` is the exact number of tokens of the text's first i + 1
    characters, without begin and end tokens; ``n_bytes`` is the UTF-8 size of the
    whole text. Null and empty texts have no prefixes. Rows are independent, so
    repeated ones repeat. ``model_file`` is a sentencepiece BPE model on the
    driver's disk; its bytes travel to the executors.
    """
    with open(model_file, "rb") as file:
        counter = documents.sparkSession.sparkContext.broadcast(PrefixCounter(file.read()))
    docs = documents.select(
        F.struct("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")).alias("doc_id"), "text"
    )
    kind = docs.schema["doc_id"].dataType.simpleString()
    counted = docs.mapInArrow(_count(counter), f"doc_id {kind}, prefix_tokens array<int>")
    return counted.select("doc_id.doc_id", "doc_id.n_bytes", "prefix_tokens")


def total_tokens(prefix_tokens: str = "prefix_tokens"):
    """The number of tokens of the whole text."""
    return F.coalesce(F.try_element_at(prefix_tokens, F.lit(-1)), F.lit(0)).cast("long")


def characters_within(budget: int, prefix_tokens: str = "prefix_tokens"):
    """Length in characters of the longest prefix up to which no prefix needs more than ``budget`` tokens."""
    over = F.array_position(F.transform(prefix_tokens, lambda n: n > budget), True)
    return F.when(over > 0, over - 1).otherwise(F.size(prefix_tokens)).cast("long")


def token_counted_documents(spark: SparkSession, data_dir: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than ``limit`` tokens.

    The tokenizer is piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = count_prefixes(spark.read.parquet(f"{data_dir}/documents.parquet"), model_file)
    return counted.select("doc_id", "n_bytes", total_tokens().alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > limit)
