"""Passages that documents share, found by paragraph.

Texts are cut into short paragraphs: at line ends and after every sentence of at
least ``MIN_WORDS`` words, so that the cuts inside a shared passage are the same
wherever it stands.  MinHash bands of the paragraphs' word shingles bring together
those that may be alike; the bands are tuned for recall (six bands of one value
miss 0.006 % of the pairs at a similarity of 0.8, and no equal pair).  Paragraphs that
share a band with another are compared exactly and clustered by connected components.

In every cluster the first paragraph stays, and the others are marked for removal if
they stand in a repeated run of at least ``MIN_RUN_WORDS`` words.  The run may be one
of similar paragraphs, or one of equal words that begins or ends inside the paragraphs
around: a shared passage seldom begins and ends with a paragraph.  Equal words are
found by the hashes of all windows of ``MIN_RUN_WORDS`` words around a paragraph, so
that members of a cluster are counted and never paired.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableaudit.llm.near_duplicates import link_near_duplicates
from tableaudit.llm.tables import discard, written
from tableaudit.llm.textbytes import LOWER, SubstringHashes, mix, text_slices, word_bounds

MIN_RUN_WORDS = 30
BANDS = 6
MIN_WORDS = SHINGLE_WORDS = 5
SENTENCE_MARKS = np.isin(np.arange(256), list(b".!?"))
_MULTIPLIERS = np.random.default_rng(11).integers(1, 2**62, BANDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def paragraph_bounds(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Row, number, byte range and word range of every paragraph of at least ``MIN_WORDS`` words of some texts."""
    starts, ends, _ = word_bounds(data, offsets)
    marks = SENTENCE_MARKS[data]
    marks[:-1] &= ~marks[1:]
    sentence = np.union1d(np.flatnonzero(marks | (data == 10)) + 1, offsets[1:][np.diff(offsets) > 0])
    words = np.searchsorted(starts, sentence)
    cut = ((np.diff(words, prepend=0) >= MIN_WORDS) | np.isin(sentence, offsets[1:])
           | (data[sentence - 1] == 10 if len(data) else np.zeros(0, dtype=bool)))
    end, last_word = sentence[cut], words[cut]
    start, first_word = np.concatenate([[0], end])[:-1], np.concatenate([[0], last_word])[:-1]
    kept = last_word - first_word >= MIN_WORDS
    start, end, first_word, last_word = start[kept], end[kept], first_word[kept], last_word[kept]
    row = np.searchsorted(offsets, start, side="right") - 1
    no = np.arange(len(row)) - np.searchsorted(row, row)  # without gaps, so that blank lines don't end a run
    return {"row": row, "no": no, "start": start, "end": end, "first_word": first_word, "last_word": last_word,
            "word_starts": starts, "word_ends": ends}


def _bands(data: np.ndarray, p: dict[str, np.ndarray]) -> np.ndarray:
    """The smallest shingle hash of every paragraph, by each of the multipliers."""
    word = SubstringHashes(LOWER[data]).of(p["word_starts"], p["word_ends"])
    shingle = word
    for k in range(1, SHINGLE_WORDS):
        shingle = mix(shingle[:-1] * np.uint64(31) + word[k:])
    shingle = np.append(shingle, np.uint64(0))  # so that the last range may end behind the last shingle
    ranges = np.column_stack([p["first_word"], p["last_word"] - SHINGLE_WORDS + 1]).ravel()
    return np.column_stack([np.minimum.reduceat(shingle * m, ranges)[::2] + m for m in _MULTIPLIERS])


def _windows(data: np.ndarray, offsets: np.ndarray, p: dict[str, np.ndarray]) -> pa.Array:
    """For every paragraph, the hashes of the windows of ``MIN_RUN_WORDS`` words of its text that contain it.

    A hash includes the paragraph's place in the window, so one window around two paragraphs has two hashes.
    """
    word = SubstringHashes(LOWER[data]).of(p["word_starts"], p["word_ends"])
    window = np.zeros(max(0, len(word) - MIN_RUN_WORDS + 1), dtype=np.uint64)
    for k in range(MIN_RUN_WORDS if len(window) else 0):
        window = mix(window * np.uint64(31) + word[k:k + len(window)])
    text_words = np.searchsorted(p["word_starts"], offsets)
    low = np.maximum(p["last_word"] - MIN_RUN_WORDS, text_words[p["row"]])
    high = np.minimum(p["first_word"], text_words[p["row"] + 1] - MIN_RUN_WORDS)
    n = np.maximum(high - low + 1, 0)
    ends = np.cumsum(n)
    at = np.arange(n.sum()) + np.repeat(low - ends + n, n)
    place = (np.repeat(p["first_word"], n) - at).astype(np.uint64)
    hashes = mix(window[at] * np.uint64(31) + place)
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(hashes.view(np.int64)))


def _split(docs: DataFrame, result: str) -> DataFrame:
    """The paragraphs of the texts, with their ``bands``, ``text`` or ``windows``, as ``result`` says.

    Bands are given for all paragraphs of ``docs(id, text)``; the others for those that ``docs(id, text, nos)`` lists in ``nos``.
    """
    kind = docs.schema["id"].dataType.simpleString()

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_slices(batch.column(1)):
                p = paragraph_bounds(data, offsets)
                if result != "bands":
                    listed = batch.column(2).slice(first, len(offsets) - 1)
                    owner = np.repeat(np.arange(len(listed)), listed.value_lengths().to_numpy(zero_copy_only=False))
                    wanted = np.isin(p["row"] << 32 | p["no"], owner << 32 | listed.flatten().to_numpy(zero_copy_only=False))
                    p |= {k: p[k][wanted] for k in ("row", "no", "start", "end", "first_word", "last_word")}
                if not len(p["row"]):
                    continue
                found = {"id": batch.column(0).take(pa.array(first + p["row"])), "no": pa.array(p["no"].astype(np.int32))}
                if result == "bands":
                    found["bands"] = pa.ListArray.from_arrays(pa.array(np.arange(len(p["row"]) + 1, dtype=np.int32) * BANDS),
                                                              pa.array(_bands(data, p).view(np.int64).ravel()))
                elif result == "text":
                    raw = data.tobytes()
                    found["words"] = pa.array((p["last_word"] - p["first_word"]).astype(np.int32))
                    found["text"] = pa.array([raw[a:b].decode() for a, b in zip(p["start"], p["end"])], pa.string())
                else:
                    found["windows"] = _windows(data, offsets, p)
                yield pa.RecordBatch.from_pydict(found)

    columns = {"bands": "bands array<long>", "text": "words int, text string", "windows": "windows array<long>"}
    return docs.mapInArrow(split, f"id {kind}, no int, {columns[result]}")


def _in_equal_words(source: DataFrame, repeated: DataFrame) -> DataFrame:
    """The places of copies in short runs that stand in ``MIN_RUN_WORDS`` words which occur elsewhere too.

    Equal words around a paragraph hold an equal paragraph, so only clusters with such a copy are looked at.
    """
    short = repeated.where((F.col("place") != F.col("component")) & (F.col("run_words") < MIN_RUN_WORDS))
    members = repeated.join(short.select("component").distinct(), "component", "left_semi")
    listed = members.groupBy("place.id").agg(F.collect_set("place.no").alias("nos"))
    windows = written(_split(source.join(listed, "id").select("id", "text", "nos"), "windows")
                      .select(F.struct("id", "no").alias("place"), "windows"), "paragraph-windows")
    again = (windows.select(F.xxhash64("place").alias("at"), F.explode("windows").alias("window"))
             .groupBy("window").agg(F.min("at").alias("low"), F.max("at").alias("high")).where("low != high").select("window"))
    again = written(again, "shared-windows")
    inside = (windows.join(short.select("place"), "place", "left_semi").select("place", F.explode("windows").alias("window"))
              .join(again, "window", "left_semi").select("place").distinct())
    inside = written(inside, "paragraphs-in-equal-words")
    discard(windows, again)
    return inside


def repeated_paragraphs(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each paragraph to remove: the document, the paragraph's number and text, and the document and
    paragraph that keep it.

    Null and empty texts and paragraphs under five words have none.  Rows without
    an id are left alone; rows with the same id are one document.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")).where("id IS NOT NULL")
    bands = _split(source, "bands").select("id", "no", F.explode("bands").alias("band"))
    shared = written(bands.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("band"), "shared-bands")
    colliding = (bands.join(shared, "band", "left_semi").groupBy("id").agg(F.collect_set("no").alias("nos")))
    colliding = written(colliding, "colliding-paragraphs")
    discard(shared)
    texts = _split(source.join(colliding, "id").select("id", "text", "nos"), "text")
    texts = written(texts.select(F.struct("id", "no").alias("place"), "words", "text"), "paragraph-texts")
    discard(colliding)

    groups = link_near_duplicates(texts, "place", "text", width=SHINGLE_WORDS, percent=80, bands=8, values=2)
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    repeated = (texts.select("place", "words")
                .join(groups.join(sizes, "component").select(F.col("id").alias("place"), "component"), "place"))
    order = Window.partitionBy("place.id").orderBy("place.no")
    run = F.col("place.no") - F.row_number().over(order)
    words = F.sum("words").over(Window.partitionBy("place.id", "run"))
    repeated = written(repeated.withColumn("run", run).select("place", "component", words.alias("run_words")), "repeated-paragraphs")

    copies = repeated.where(F.col("place") != F.col("component"))
    short = copies.where(F.col("run_words") < MIN_RUN_WORDS).join(_in_equal_words(source, repeated), "place", "left_semi")
    removed = copies.where(F.col("run_words") >= MIN_RUN_WORDS).union(short.select(*copies.columns)).dropDuplicates(["place"])
    return (texts.join(removed, "place")
            .select(F.col("place.id").alias(id_column), F.col("place.no").alias("paragraph"), F.col("text").alias(text),
                    F.col("component.id").alias(f"kept_{id_column}"), F.col("component.no").alias("kept_paragraph")))
