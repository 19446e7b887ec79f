"""Words, word hashes and word windows of many texts at once.

Spark partitions and shuffles the work; inside a task these helpers turn an
Arrow batch of texts into flat numpy arrays, one element per word. Documents
are never cut: a batch is split between documents, never inside one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = 32
#: Text bytes handled at once; bounds a task's memory unless one document is larger.
PIECE_BYTES = 6_000_000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_HALF = np.uint64(32)
_PLACES = 64
_RANDOM = np.random.PCG64(20260302).random_raw(_PLACES * 256)


def byte_map(separators: Iterable[int], lower: bool) -> np.ndarray:
    """A table from byte to byte: separators become spaces, A-Z lower case if asked."""
    table = np.arange(256, dtype=np.uint8)
    if lower:
        table[65:91] += 32
    table[list(separators)] = SPACE
    return table


WHITE = (*range(9, 14), SPACE)
PLAIN_WORDS = byte_map(WHITE, lower=False)
LOWER_WORDS = byte_map(WHITE, lower=True)
#: Words of letters, digits and any non-ASCII characters.
LETTER_WORDS = byte_map((*range(0, 48), *range(58, 65), *range(91, 97), *range(123, 128)), lower=True)


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``max_bytes`` of text, at least one row each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        start, base = 0, 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(sizes, base + max_bytes, "right")))
            yield batch.slice(start, end - start)
            start, base = end, int(sizes[end - 1])


class Words:
    """The words of a column of texts, in order; a null text has none.

    Document d owns the words ``first[d]`` to ``first[d + 1]``; the bytes of
    word w are ``data[bounds[w]:bounds[w + 1]]``. Bytes for which ``breaks`` is true
    also split the text into pieces: ``piece[w]`` numbers the piece of word w.
    """

    def __init__(self, texts: pa.Array, table: np.ndarray = PLAIN_WORDS, breaks: np.ndarray | None = None):
        texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
        ends = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
        raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
        data = table[raw]
        ends = ends - ends[0]
        inside = data != SPACE
        starts = inside.copy()
        starts[1:] &= ~inside[:-1]
        # A word ends with its document even when no space follows.
        cut = ends[1:-1][ends[1:-1] < len(data)]
        starts[cut] = inside[cut]
        at = np.flatnonzero(starts)
        self.first = np.searchsorted(at, ends)
        if breaks is not None:
            borders = np.searchsorted(at, np.concatenate((np.flatnonzero(breaks[raw]), ends[1:-1])))
            self.piece = np.cumsum(np.bincount(borders, minlength=len(at) + 1)[: len(at)] > 0)
        self.data = data[inside]
        self.bounds = np.append(np.flatnonzero(starts[inside]), len(self.data))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def counts(self) -> np.ndarray:
        """Number of words of each document."""
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """The document of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word: the sum of a random number for each byte and its place."""
        if not len(self):
            return np.zeros(0, np.uint64)
        place = np.arange(len(self.data)) - np.repeat(self.bounds[:-1], np.diff(self.bounds))
        values = _RANDOM[((place & (_PLACES - 1)) << 8) | self.data]
        far = np.flatnonzero(place >= _PLACES)
        # Each further part of a long word has its own power of an odd number, so that their order counts.
        powers = np.cumprod(np.full(int(place.max()) // _PLACES + 1, _ODD))
        values[far] *= powers[place[far] // _PLACES]
        return np.add.reduceat(values, self.bounds[:-1])

    def array(self) -> pa.Array:
        """The words themselves."""
        buffers = [None, pa.py_buffer(self.bounds.astype(np.int64)), pa.py_buffer(self.data)]
        return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(self), buffers)

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """The distinct words and the place of each word among them."""
        coded = self.array().dictionary_encode()
        return coded.dictionary, coded.indices.to_numpy(zero_copy_only=False)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _ODD + right
    mixed ^= mixed >> _HALF
    mixed *= _MIX
    mixed ^= mixed >> _HALF
    return mixed


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n consecutive elements starting at each place; ends that lack n are left out.

    Built by doubling: a run of 13 is a run of 8, one of 4 and one of 1.
    """
    count = len(hashes) - n + 1
    if count <= 0:
        return hashes[:0]
    total, done, power, width = None, 0, hashes, 1
    while True:
        if n & width:
            part = power[done : done + count]
            total = part if total is None else _joined(total, part)
            done += width
        if done == n:
            return total
        power = _joined(power[:-width], power[width:])
        width *= 2


def run_starts(first: np.ndarray, n: int) -> np.ndarray:
    """Whether a run of n elements starting at each place stays in its document.

    As long as the array of ``run_hashes``.
    """
    total = int(first[-1])
    fits = np.ones(max(0, total - n + 1), dtype=bool)
    for end in np.unique(first[1:-1]):
        fits[max(0, end - n + 1) : end] = False
    return fits


def covered(length: int, starts: np.ndarray, width: int) -> np.ndarray:
    """Which of ``length`` places lie in a run of ``width`` from one of ``starts``."""
    edge = np.zeros(length + width + 1, dtype=np.int32)
    np.add.at(edge, starts, 1)
    np.add.at(edge, starts + width, -1)
    return np.cumsum(edge[:length]) > 0


def signed(hashes: np.ndarray) -> pa.Array:
    """Hashes as Spark's 64-bit integers."""
    return pa.array(np.ascontiguousarray(hashes).view(np.int64))


def each_piece(
    make: Callable[[pa.RecordBatch], pa.RecordBatch | None], max_bytes: int = PIECE_BYTES
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that applies ``make`` to batches of bounded text size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, max_bytes=max_bytes):
            made = make(piece)
            if made is not None and made.num_rows:
                yield made

    return run
