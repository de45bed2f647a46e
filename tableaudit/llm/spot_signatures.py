"""Document fingerprints from spot signatures.

A common word (an anchor) and the chain of content words after it form a spot
signature.  Running text has many anchors, while menus, tables and lists have few,
so the set of signatures follows what a text says and survives changes around it.
A fingerprint is that set, written as text; fingerprints are compared by the Jaccard
similarity of their sets.  Sets whose sizes differ too much for the similarity asked
for are told apart by size alone.

A text without a signature (no anchor with enough words after it) has one: the hash
of all its words, or the empty set if it has no words.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tableaudit.llm.quality_rules import COMMON_WORDS
from tableaudit.llm.textbytes import LOWER, SubstringHashes, mix, text_slices, word_bounds

#: Content words in a chain.
CHAIN = 2
#: Texts are looked at in slices of this size, whose hashes take up to 50 times as much memory.
SLICE_BYTES = 1 << 18
PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?\"'()"))


def _anchors() -> np.ndarray:
    data = np.frombuffer(" ".join(COMMON_WORDS.values()).encode(), dtype=np.uint8)
    start, end, _ = word_bounds(data, np.array([0, len(data)]))
    return np.unique(SubstringHashes(data).of(start, end))


def signature_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted, distinct 32-bit signatures of every text."""
    anchors, out = _anchors(), []
    for _, data, offsets in text_slices(texts, SLICE_BYTES):
        data = LOWER[data]
        starts, ends, first_word = word_bounds(data, offsets)
        if len(starts):
            ends = np.where((ends - starts > 1) & PUNCTUATION[data[ends - 1]], ends - 1, ends)
        word = SubstringHashes(data).of(starts, ends)
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(first_word))
        common = np.isin(word, anchors)
        at, content = np.flatnonzero(common), np.flatnonzero(~common)
        following = np.searchsorted(content, at)
        fits = following + CHAIN <= len(content)
        at, following = at[fits], following[fits]
        fits = row[content[following + CHAIN - 1]] == row[at] if len(at) else np.zeros(0, dtype=bool)
        at, following = at[fits], following[fits]
        spot = word[at]
        for k in range(CHAIN):
            spot = mix(spot * np.uint64(31) + word[content[following + k]])
        spot = (spot >> np.uint64(32)).astype("<u4")
        cut = np.searchsorted(row[at], np.arange(len(offsets)))
        for i in range(len(offsets) - 1):
            found = np.unique(spot[cut[i]:cut[i + 1]])
            if not len(found) and first_word[i] < first_word[i + 1]:
                own = word[first_word[i]:first_word[i + 1]]
                whole = SubstringHashes(np.frombuffer(own.tobytes(), dtype=np.uint8)).of(
                    np.array([0]), np.array([8 * len(own)]))
                found = (whole >> np.uint64(32)).astype("<u4")
            out.append(found)
    return out


def fingerprint(text: Column) -> Column:
    """The text's signatures as base64 of sorted little-endian 32-bit numbers; nulls read as empty texts."""

    @F.arrow_udf("string")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([base64.b64encode(s.tobytes()).decode() for s in signature_sets(texts)], pa.string())

    return fingerprints(text)


def jaccard(a: np.ndarray, b: np.ndarray, least: float = 0.0) -> float:
    """Similarity of two sorted sets; 0 if their sizes rule out ``least``.  Two empty sets are equal."""
    if not len(a) and not len(b):
        return 1.0
    small, large = sorted((len(a), len(b)))
    if small < least * large or not small:
        return 0.0
    both = np.concatenate([a, b])
    both.sort()
    common = int((both[1:] == both[:-1]).sum())
    return common / (len(a) + len(b) - common)


def likeness(first: Column, second: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two fingerprints, 0 to 1; pairs that can't reach ``least`` get 0."""

    @F.arrow_udf("double")
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        def sets(side: pa.Array) -> Iterator[np.ndarray]:
            return (np.frombuffer(base64.b64decode(x.as_py() or ""), dtype="<u4") for x in side)

        return pa.array([jaccard(x, y, least) for x, y in zip(sets(a), sets(b), strict=True)], pa.float64())

    return compare(first, second)
