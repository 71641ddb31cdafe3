"""Hashed words of whole Arrow batches, without a Python string for each word.

The corpus operators that look at word n-grams run inside ``mapInArrow``. They
take a batch's text as one byte buffer and find and hash all its words with a
few NumPy passes. Batches are cut into slices of a few megabytes of text first,
so that the work arrays stay small however long the documents are; a document
is never split.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000
_ODD = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """The words of a slice: hashes, byte spans in ``data``, and where each document's words begin."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray  # one more than documents
    data: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch where its text passes ``limit`` bytes; a longer document stands alone."""
    sizes = np.diff(_offsets(batch.column(column)))
    start = used = 0
    for i, size in enumerate(sizes.tolist()):
        if used and used + size > limit:
            yield batch.slice(start, i - start)
            start, used = i, 0
        used += size
    if start < batch.num_rows:
        yield batch.slice(start)


def _offsets(text: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(text.type) else np.int32
    return np.frombuffer(text.buffers()[1], dtype=kind, count=len(text) + text.offset + 1)[text.offset:].astype(np.int64)


def hash_words(text: pa.Array) -> Words:
    """Hash every run of bytes without white space; ``text`` must have no nulls."""
    bounds = _offsets(text)
    buffer = text.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8)[bounds[0]:bounds[-1]] if buffer else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = (data != 32) & ((data < 9) | (data > 13))
    change = inside[1:] != inside[:-1]
    # A word also ends where its document does.
    cut = bounds[1:-1]
    cut = np.unique(cut[inside[cut] & inside[cut + 1]]) if len(cut) else cut
    edges = np.flatnonzero(change)
    starts, ends = np.sort(np.concatenate([edges[::2], cut])), np.sort(np.concatenate([edges[1::2], cut]))
    offsets = np.searchsorted(starts, bounds)
    return Words(_hash_spans(data, starts, ends), starts, ends, offsets, data)


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    if not len(starts):
        return np.zeros(0, np.uint64)
    sizes = ends - starts
    powers = np.cumprod(np.full(int(sizes.max()), _ODD, dtype=np.uint64))
    place = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    inside = place + np.repeat(starts, sizes)
    terms = (data[inside].astype(np.uint64) + np.uint64(1)) * powers[place]
    return mix(np.add.reduceat(terms, np.cumsum(sizes) - sizes))


def ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``n``-word runs inside one document, and their offsets by document.

    A document of fewer than ``n`` words, but at least one, has one run: all its words.
    """
    hashes, offsets = words.hashes, words.offsets
    counts = np.diff(offsets)
    runs = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    ends = np.cumsum(runs)
    first = np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(offsets[:-1] - (ends - runs), runs)
    last = np.repeat(offsets[1:], runs)
    out = np.zeros(len(first), np.uint64)
    padded = np.concatenate([hashes, np.zeros(n, np.uint64)])
    for k in range(n):
        out = mix(out * _ODD + np.where(first + k < last, padded[first + k], np.uint64(0)))
    return out, np.concatenate([[0], ends])
