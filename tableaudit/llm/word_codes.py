"""Words of text columns as 64-bit codes, in bounded memory however long a text is."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

from tableaudit.llm.textbytes import SLICE_BYTES, SubstringHashes, text_slices


def _bounds(solid: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of true values; runs also end at ``cuts``."""
    change = np.zeros(len(solid) + 1, dtype=bool)
    change[1:-1] = solid[1:] != solid[:-1]
    change[[0, -1]] = True
    change[cuts] = True
    edges = np.flatnonzero(change)
    inside = solid[edges[:-1]]
    return edges[:-1][inside], edges[1:][inside]


def _pieces(data: np.ndarray, solid: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut a long text between words into pieces of at most ``SLICE_BYTES``; a longer word is a piece by itself."""
    start = 0
    while len(data) - start > SLICE_BYTES:
        gaps = np.flatnonzero(~solid[start:start + SLICE_BYTES])
        if len(gaps):
            end = start + int(gaps[-1]) + 1
        else:
            end = start + SLICE_BYTES
            while end < len(data) and solid[end]:
                rest = np.flatnonzero(~solid[end:end + SLICE_BYTES])
                end += int(rest[0]) if len(rest) else min(SLICE_BYTES, len(data) - end)
        yield start, end
        start = end
    yield start, len(data)


def _codes(data: np.ndarray, solid: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    start, end = _bounds(solid, cuts)
    if len(start) == 1 and end[0] - start[0] >= SLICE_BYTES:  # too long for the table of substring hashes
        return np.array([xxhash.xxh64_intdigest(data[start[0]:end[0]])], np.uint64), start
    return SubstringHashes(data).of(start, end), start


def word_codes(texts: pa.Array, word_bytes: np.ndarray, fold: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The codes of all words, in runs of rows of about a megabyte (one row at least).

    Words are the longest runs of the UTF-8 bytes marked in ``word_bytes``; ``fold`` maps each
    byte to the one that it counts as.  Yields the first row, the codes in order, and the index
    of each row's first word (one more entry at the end).  Nulls read as empty texts.
    """
    for first, data, offsets in text_slices(texts):
        if len(offsets) == 2 and len(data) > SLICE_BYTES:
            solid = word_bytes[data]
            codes = np.concatenate([_codes(fold[data[a:b]], solid[a:b], np.zeros(0, int))[0]
                                    for a, b in _pieces(data, solid)])
            yield first, codes, np.array([0, len(codes)])
        elif len(data):
            codes, start = _codes(fold[data], word_bytes[data], offsets)
            yield first, codes, np.searchsorted(start, offsets)
        else:
            yield first, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
