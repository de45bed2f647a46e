"""Document quality rules from word counts and distribution divergence.

Each text is described by two histograms: its characters by class (lower-case
letters, upper-case letters, digits, separators, symbols, ...) and its words by
common word of its language (with one bin for all others).  The corpus itself
gives the reference of every language: the same histograms summed over all
documents.  A document whose Jensen-Shannon distance from its reference is over
a threshold is rejected.  The threshold allows for the noise of short texts, and
the shortest aren't compared at all.

Before that come two base rules: at least ``MIN_WORDS`` words, and at most a
fifth of the words inside five-word windows that the text repeats.

Null texts count as empty: no words, so the base rules reject them.  Languages
without a common-word list share one reference.  Repeated rows are judged alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableaudit.llm.textbytes import SPACE, SubstringHashes, mix, text_slices, word_bounds

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW_WORDS = 5
#: Texts with fewer words aren't compared with their language.
MIN_WORDS_COMPARED = 20
#: Largest accepted Jensen-Shannon distances (base 2, 0 to 1) of a text of n words: limit + noise / sqrt(n),
#: as the histogram of a short text strays further from its source by chance.
CHAR_LIMIT, CHAR_NOISE = 0.18, 0.8
WORD_LIMIT, WORD_NOISE = 0.13, 1.8

#: The most frequent function words of each language.
COMMON_WORDS = {
    "en": "the of and to in a is that it was for on are as with be by this at from or an have not which",
    "fr": "de la le et les des en un une du dans est que qui par pour sur au pas plus ce il se avec ne",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es an werden aus",
    "es": "de la que el en y a los se del las un por con no una su para es al lo como más o pero",
}
LANGUAGES = [*COMMON_WORDS, ""]

SYMBOLS = b"#*$%&|<>"
#: Character classes by first byte: 0 lower-case, 1 upper-case, 2 digits, 3 white space, 4 sentence marks,
#: 5 other ASCII marks, 6 the listed symbols, 7 letters and signs beyond ASCII, 8 bytes inside a character.
CHAR_CLASS = np.full(256, 5, dtype=np.int64)
CHAR_CLASS[ord("a"):ord("z") + 1] = 0
CHAR_CLASS[ord("A"):ord("Z") + 1] = 1
CHAR_CLASS[ord("0"):ord("9") + 1] = 2
CHAR_CLASS[np.flatnonzero(SPACE)] = 3
CHAR_CLASS[list(b".,;:?'\"()-")] = 4
CHAR_CLASS[list(SYMBOLS)] = 6
CHAR_CLASS[0xC0:] = 7
CHAR_CLASS[0x80:0xC0] = 8
N_CLASSES = 8
N_WORD_BINS = 26

#: Bytes of text looked at together: the arrays made from them take about a hundred times as much memory.
HISTOGRAM_BYTES = 1 << 18

METRICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def _word_codes() -> dict[str, np.ndarray]:
    out = {}
    for lang, words in COMMON_WORDS.items():
        data = np.frombuffer(words.encode(), dtype=np.uint8)
        start, end, _ = word_bounds(data, np.array([0, len(data)]))
        out[lang] = SubstringHashes(data).of(start, end)
    return out


def histograms(texts: pa.Array, langs: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, dict]]:
    """Language index, character and word histograms, and the pieces they were made from, by slice of rows."""
    codes = _word_codes()
    lang_of = {name: i for i, name in enumerate(LANGUAGES)}
    lang_index = np.array([lang_of.get(x, len(LANGUAGES) - 1) for x in langs.to_pylist()], dtype=np.int64)
    for first, data, offsets in text_slices(texts, HISTOGRAM_BYTES):
        rows = len(offsets) - 1
        lang = lang_index[first:first + rows]
        row_of_byte = np.repeat(np.arange(rows), np.diff(offsets))
        chars = np.bincount(row_of_byte * (N_CLASSES + 1) + CHAR_CLASS[data], minlength=rows * (N_CLASSES + 1))
        lowered = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
        starts, ends, first_word = word_bounds(data, offsets)
        n_words = np.diff(first_word)
        row_of_word = np.repeat(np.arange(rows), n_words)
        hashes = SubstringHashes(lowered)
        stripped = ends - np.isin(data[ends - 1], list(b".,;:!?")) if len(ends) else ends
        word = hashes.of(starts, np.maximum(stripped, starts))
        bins = np.full(len(word), N_WORD_BINS - 1, dtype=np.int64)
        for i, name in enumerate(LANGUAGES[:-1]):
            known, order = codes[name], np.argsort(codes[name])
            at = np.minimum(np.searchsorted(known[order], word), len(known) - 1)
            hit = (known[order][at] == word) & (lang[row_of_word] == i)
            bins[hit] = order[at[hit]]
        words = np.bincount(row_of_word * N_WORD_BINS + bins, minlength=rows * N_WORD_BINS)
        parts = {"data": data, "offsets": offsets, "starts": starts, "ends": ends, "first_word": first_word,
                 "row_of_byte": row_of_byte, "row_of_word": row_of_word}
        yield (lang, chars.reshape(rows, N_CLASSES + 1)[:, :N_CLASSES], words.reshape(rows, N_WORD_BINS), parts)


def repeated(groups: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value, whether its group holds it again, and whether an earlier place of the group does."""
    keys = mix(values + groups.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, later = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    later[order[1:]] = same
    again[order[1:]] |= same
    again[order[:-1]] |= same
    return again, later


def count_metrics(parts: dict, rows: int) -> dict[str, np.ndarray]:
    data, offsets = parts["data"], parts["offsets"]
    starts, ends, row_of_word = parts["starts"], parts["ends"], parts["row_of_word"]
    hashes = SubstringHashes(data)
    visible = ~SPACE[data] & ((data & 0xC0) != 0x80)
    per_row = lambda where: np.bincount(parts["row_of_byte"][where], minlength=rows)

    # Lines: a newline or the row's end closes a line; only lines with a word count.
    newline = np.flatnonzero(data == 10)
    line_start = np.sort(np.concatenate([offsets[:-1], newline + 1]))
    line_end = np.sort(np.concatenate([newline, offsets[1:]]))
    has_word = np.searchsorted(starts, line_end) > np.searchsorted(starts, line_start)
    line_start, line_end = line_start[has_word], line_end[has_word]
    line_row = np.searchsorted(offsets, line_start, side="right") - 1
    _, dup_line = repeated(line_row, hashes.of(line_start, line_end))

    word = hashes.of(starts, ends)
    in_repeat = np.zeros(len(word), dtype=bool)
    n = len(word) - WINDOW_WORDS + 1
    if n > 0:
        window = np.zeros(n, dtype=np.uint64)
        for k in range(WINDOW_WORDS):
            window = mix(window * np.uint64(31) + word[k:k + n])
        inside = np.flatnonzero(row_of_word[:n] == row_of_word[WINDOW_WORDS - 1:])
        again, _ = repeated(row_of_word[inside], window[inside])
        for k in range(WINDOW_WORDS):
            in_repeat[inside[again] + k] = True
    return {
        "n_words": np.diff(parts["first_word"]),
        "word_chars": per_row(visible),
        "n_symbols": per_row(CHAR_CLASS[data] == 6),
        "n_dup_lines": np.bincount(line_row[dup_line], minlength=rows),
        "n_repeat_words": np.bincount(row_of_word[in_repeat], minlength=rows),
    }


def js_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2) between each row of counts and its reference distribution."""
    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    q = reference
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        kl = lambda a: np.where(a > 0, a * np.log2(a / m), 0.0).sum(axis=1)
        return np.sqrt(np.clip((kl(p) + kl(q)) / 2, 0, 1))


def language_references(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """Character and word distributions of every language over all documents.

    Tasks send one row of sums per language, so the driver receives as many
    rows as there are listed languages, whatever the corpus holds.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(LANGUAGES), N_CLASSES + N_WORD_BINS), dtype=np.int64)
        for batch in batches:
            for index, chars, words, _ in histograms(batch.column(0), batch.column(1)):
                np.add.at(total, index, np.hstack([chars, words]))
        lang_no, bin_no = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(lang_no), pa.array(bin_no), pa.array(total[lang_no, bin_no])],
                                         names=["lang_no", "bin_no", "n"])

    rows = (docs.select(F.col(text), F.col(lang).cast("string"))
            .mapInArrow(sums, "lang_no long, bin_no long, n long")
            .groupBy("lang_no", "bin_no").agg(F.sum("n").alias("n")).collect())
    total = np.zeros((len(LANGUAGES), N_CLASSES + N_WORD_BINS))
    for r in rows:
        total[r["lang_no"], r["bin_no"]] = r["n"]
    share = lambda x: x / np.maximum(x.sum(axis=1, keepdims=True), 1)
    return {"chars": share(total[:, :N_CLASSES]), "words": share(total[:, N_CLASSES:])}


def judge_documents(docs: DataFrame, text: str = "text", lang: str = "lang", verdict: str = "quality") -> DataFrame:
    """Add a struct column with the counts, both distances, ``base_failed`` and ``kept``."""
    reference = language_references(docs, text, lang)

    @F.arrow_udf(f"struct<{METRICS.replace(' long', ':bigint')},char_distance:double,word_distance:double,"
                 "base_failed:boolean,kept:boolean>".replace(" ", ""))
    def judge(texts: pa.Array, langs: pa.Array) -> pa.Array:
        out = []
        for index, chars, words, parts in histograms(texts, langs):
            m = count_metrics(parts, len(index))
            m["char_distance"] = js_distance(chars, reference["chars"][index])
            m["word_distance"] = js_distance(words, reference["words"][index])
            m["base_failed"] = ((m["n_words"] < MIN_WORDS)
                                | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"]))
            noise = 1 / np.sqrt(np.maximum(m["n_words"], 1))
            far = ((m["char_distance"] > CHAR_LIMIT + CHAR_NOISE * noise)
                   | (m["word_distance"] > WORD_LIMIT + WORD_NOISE * noise))
            m["kept"] = ~m["base_failed"] & ~(far & (m["n_words"] >= MIN_WORDS_COMPARED))
            out.append(pd.DataFrame(m))
        if not out:
            return pa.array([], judge_type)
        return pa.RecordBatch.from_pandas(pd.concat(out), preserve_index=False).to_struct_array()

    judge_type = pa.struct([(c.split()[0], pa.int64()) for c in METRICS.split(", ")]
                           + [("char_distance", pa.float64()), ("word_distance", pa.float64()),
                              ("base_failed", pa.bool_()), ("kept", pa.bool_())])
    return docs.withColumn(verdict, judge.asNondeterministic()(F.col(text), F.col(lang).cast("string")))
