"""Whole texts inside tasks: bounded chunks of documents, their words and hashes.

Words are maximal runs of characters other than U+0020 and U+0009-U+000D,
which is what ``bytes.split()`` gives on UTF-8, and ``bytes.lower()`` lowers
A-Z only. Hashes are 64-bit; rows carry them as signed longs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash

CHUNK_BYTES = 4 << 20
MEMO_WORDS = 150_000
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


class WordHashes(dict):
    """Hash of each word; keeps the first ``MEMO_WORDS`` distinct words."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(self) < MEMO_WORDS:
            self[word] = value
        return value

    def of(self, texts: list[list[bytes]]) -> np.ndarray:
        """Hashes of the words of all ``texts``, one after the other."""
        return np.fromiter(map(self.__getitem__, chain.from_iterable(texts)), np.uint64,
                           sum(map(len, texts)))


def text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list, list[bytes]]]:
    """Ids and UTF-8 texts (null: empty) of the first two columns, in chunks.

    A chunk ends after ``CHUNK_BYTES`` of text, so that its word lists stay
    small; a longer text is a chunk of its own and is never cut.
    """
    for batch in batches:
        ids = batch.column(0).to_pylist()
        texts = [t or b"" for t in batch.column(1).cast(pa.binary()).to_pylist()]
        start = size = 0
        for i, text in enumerate(texts):
            size += len(text)
            if size >= CHUNK_BYTES or i == len(texts) - 1:
                yield ids[start:i + 1], texts[start:i + 1]
                start, size = i + 1, 0


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` successive word hashes (empty if there are fewer)."""
    m = len(words) - n + 1
    if m <= 0:
        return np.empty(0, np.uint64)
    total = words[:m].copy()
    for k in range(1, n):
        total *= _STEP
        total += words[k:k + m]
    total ^= total >> np.uint64(29)
    total *= _MIX
    total ^= total >> np.uint64(32)
    return total


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each window of ``width`` values."""
    m = len(values) - width + 1
    if m <= 0:
        return values[:0]
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values[:m]
