"""Fillings of sequences against all combinations, and long white space against the vocabulary's own tokenizer."""

from __future__ import annotations

import itertools
import os

import numpy as np
import pytest

from tableaudit.llm import packing


def test_fillings_leave_the_least_waste():
    counts = np.zeros(501, dtype=int)
    counts[430:496], counts[250] = 1, 2
    assert packing.best_filling(500, counts) == [250, 250]
    rng = np.random.default_rng(5)
    for _ in range(200):
        lengths = rng.integers(1, 30, 7)
        room = int(rng.integers(0, 60))
        got = packing.best_filling(room, np.bincount(lengths, minlength=61))
        assert not np.setdiff1d(got, lengths).size and len(got) <= len(lengths)
        sums = (sum(c) for n in range(8) for c in itertools.combinations(lengths.tolist(), n))
        assert sum(got) == max(s for s in sums if s <= room)


def test_long_white_space_is_encoded():
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ["TOKENIZER_DIR"]
    full = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as f:
        both = packing._encodings_of(f.read())
    for text in ("a" + " " * 1_200_000 + "b", "x" + "\n" * 3_000 + " y", " " * 2_000 + "<|endoftext|>" + "\t" * 1_500,
                 " " * 999 + "é", "a" + "\t " * 900 + "\x1c", "\r\n" * 2_000 + "1"):
        assert packing.encode(*both, text) == full.encode(text, add_special_tokens=False).ids
