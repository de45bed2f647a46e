"""Passages that occur again anywhere in a corpus, by prefix-free parsing.

A string of ``length`` bytes that starts in two places must be found without
comparing all places.  Prefix-free parsing cuts every text where a rolling hash
triggers, so that equal passages are cut alike wherever they stand.  Here a string's
trigger is the smallest rolling hash near its start, which bounds the phrases and
makes a string's trigger depend on the string alone.  A phrase is a run of
consecutive strings with the same trigger, together with the bytes they cover.

Suffix arrays would sort the strings to find equal neighbours.  Only equality
matters here, so the corpus order is taken by fingerprint instead, which needs no
total order and no task that holds one:

* **the parse**: phrases are grouped by their core, the bytes that all strings with
  this trigger and place share.  A core that occurs once has no repeated string.  If
  all phrases of a core are equal, all their strings are repeated.
* **the dictionary**: the other phrases, each kept once with its number of uses.
  Their strings are compared the same way, first in blocks of 16 starts and then one
  by one where a block's strings are partly equal.

All strings of a phrase contain its core, so what they cover together is one span.
Counts are combined before each shuffle and only small keys are joined, so that a
passage in a third of all documents is no single task's work.

Matches never cross rows.  Texts shorter than ``length`` bytes and nulls have none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableaudit.llm.tables import written
from tableaudit.llm.textbytes import SubstringHashes, mix, text_slices

TRIGGER_BYTES = 16
CORE_BYTES = 48
BLOCK = 16
_PLACE = np.uint64((1 << 32) - 1)


def text_key(id_column: str, text: str) -> Column:
    """Names a row by id and text; equal rows share it and are treated alike."""
    return F.xxhash64(F.coalesce(F.col(id_column).cast("string"), F.lit("")), F.coalesce(F.col(text), F.lit("")))


def _triggers(hashes: SubstringHashes, strings: int, length: int) -> np.ndarray:
    """For the string at each place, the place of the (first) smallest rolling hash that starts early enough in it."""
    reach = length - CORE_BYTES + 1
    rolling = hashes.rolling(TRIGGER_BYTES)
    least = (rolling & ~_PLACE) | np.arange(len(rolling), dtype=np.uint64)
    step = 1
    while 2 * step <= reach:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    return (np.minimum(least[:strings], least[reach - step:reach - step + strings]) & _PLACE).astype(np.int64)


def parse_phrases(data: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """The phrases of some texts: row, first string, number of strings, distance to the trigger, core and whole hash."""
    strings = max(0, len(data) - length + 1)
    hashes = SubstringHashes(data)
    empty = np.zeros(0, dtype=np.int64)
    if not strings:
        return {"row": empty, "start": empty, "strings": empty, "trigger": empty, "core": empty, "whole": empty}
    trigger = _triggers(hashes, strings, length)
    counts = np.maximum(np.diff(offsets) - length + 1, 0)
    rows = np.flatnonzero(counts)
    first, last = offsets[rows], offsets[rows] + counts[rows]
    opens = np.zeros(strings + 1, dtype=bool)
    opens[1:strings] = trigger[1:] != trigger[:-1]
    opens[first] = True
    inside = np.zeros(strings + 1, dtype=np.int8)
    inside[first] += 1
    inside[last] -= 1  # a text's last string is always followed by places without a string
    start = np.flatnonzero(opens & (np.cumsum(inside) > 0))
    opens[last] = True
    cuts = np.flatnonzero(opens)
    end = cuts[np.searchsorted(cuts, start, side="right")]
    row = np.searchsorted(offsets, start, side="right") - 1
    at = trigger[start]
    whole = mix(hashes.of(start, end - 1 + length) * np.uint64(31) + (at - start).astype(np.uint64))
    return {"row": row, "start": start - offsets[row], "strings": end - start, "trigger": at - start,
            "core": hashes.of(at, at + CORE_BYTES).view(np.int64), "whole": whole.view(np.int64)}


def _phrases(docs: DataFrame, length: int) -> DataFrame:
    """Phrases of ``docs(key, text)``."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0)
            for first, data, offsets in text_slices(batch.column(1), limit=1 << 18):
                p = parse_phrases(data, offsets, length)
                yield pa.RecordBatch.from_arrays(
                    [keys.take(pa.array(first + p["row"])), pa.array(p["start"].astype(np.int32)),
                     pa.array(p["strings"].astype(np.int16)), pa.array(p["trigger"].astype(np.int16)),
                     pa.array(p["core"]), pa.array(p["whole"])],
                    names=["key", "start", "strings", "trigger", "core", "whole"])

    return docs.mapInArrow(parse, "key long, start int, strings short, trigger short, core long, whole long")


def _repeated(rows: DataFrame, group: str, whole: str, weight: Column) -> DataFrame:
    """Groups that occur at least twice, and whether their members differ."""
    return (rows.groupBy(group).agg(F.sum(weight).alias("uses"), F.min(whole).alias("low"), F.max(whole).alias("high"))
            .where("uses > 1").select(group, (F.col("low") != F.col("high")).alias("mixed")))


def _blocks(dictionary: DataFrame, length: int) -> DataFrame:
    """The strings of each dictionary phrase in blocks of ``BLOCK`` places counted from the trigger."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole, uses, trigger = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            for first, data, offsets in text_slices(batch.column(3), limit=1 << 18):
                hashes, rows = SubstringHashes(data), np.arange(first, first + len(offsets) - 1)
                strings = np.diff(offsets) - length + 1
                t = trigger[rows].astype(np.int64)
                low, high = (t - strings + 1) // BLOCK, t // BLOCK  # distance from start to trigger, in blocks
                n = high - low + 1
                phrase = np.repeat(np.arange(len(rows)), n)
                block = np.repeat(low, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                at = offsets[phrase] + t[phrase]
                begin = np.maximum(at - block * BLOCK - BLOCK + 1, offsets[phrase])
                end = np.minimum(at - block * BLOCK, offsets[phrase] + strings[phrase] - 1)
                core = hashes.of(at - block * BLOCK, at - block * BLOCK - BLOCK + 1 + length)
                core = mix(core * np.uint64(31) + block.astype(np.uint64))
                span = mix(hashes.of(begin, end + length) * np.uint64(31) + (at - begin).astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(whole[rows][phrase]), pa.array(uses[rows][phrase]),
                     pa.array((begin - offsets[phrase]).astype(np.int16)), pa.array((end - offsets[phrase]).astype(np.int16)),
                     pa.array(core.view(np.int64)), pa.array(span.view(np.int64))],
                    names=["whole", "uses", "first", "last", "core", "span"])

    return dictionary.select("whole", "uses", "trigger", "bytes").mapInArrow(
        cut, "whole long, uses long, first short, last short, core long, span long")


def _covered(dictionary: DataFrame, length: int) -> DataFrame:
    """The span of each dictionary phrase that repeated strings cover, relative to the phrase."""
    blocks = _blocks(dictionary, length)
    found = written(blocks.join(_repeated(blocks, "core", "span", F.col("uses")), "core")
                    .select("whole", "uses", "first", "last", "mixed"), "phrase-blocks")

    @F.arrow_udf("array<long>")
    def strings(texts: pa.Array, first: pa.Array, last: pa.Array) -> pa.Array:
        out, first, last = [], first.to_numpy(zero_copy_only=False), last.to_numpy(zero_copy_only=False)
        for row, data, offsets in text_slices(texts, limit=1 << 18):
            hashes = SubstringHashes(data).rolling(length).view(np.int64)
            out += [hashes[o + first[row + i]:o + last[row + i] + 1] for i, o in enumerate(offsets[:-1])]
        return pa.array(out, pa.list_(pa.int64()))

    single = (dictionary.select("whole", "bytes").join(found.where("mixed"), "whole")
              .select("whole", "uses", "first", F.posexplode(strings(F.col("bytes"), F.col("first"), F.col("last"))).alias("step", "string")))
    again = single.groupBy("string").agg(F.sum("uses").alias("n")).where("n > 1").select("string")
    single = single.join(again, "string", "left_semi").select("whole", (F.col("first") + F.col("step")).alias("first"),
                                                              (F.col("first") + F.col("step")).alias("last"))
    return (found.where("NOT mixed").select("whole", "first", "last").union(single)
            .groupBy("whole").agg(F.min("first").alias("first"), F.max("last").alias("last")))


def repeated_spans(docs: DataFrame, id_column: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """``key`` (see ``text_key``) and ``spans``: byte ranges of each text that repeated strings cover.

    A byte is covered if a string of ``length`` bytes around it also starts
    anywhere else, in the same text or another; overlaps count.  The ranges are
    in order, and overlapping ones are not joined.  Rows without any are left out.
    """
    source = docs.select(text_key(id_column, text).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    phrases = _phrases(source, length)
    cores = _repeated(phrases.select("core", "whole"), "core", "whole", F.lit(1))
    found = written(phrases.join(cores, "core").drop("core"), "phrases")

    mixed = found.where("mixed")
    places = (mixed.groupBy("whole").agg(F.count(F.lit(1)).alias("uses"),
                                         F.min(F.struct("key", "start", "strings", "trigger")).alias("at"))
              .groupBy("at.key").agg(F.collect_list(F.struct("whole", "uses", "at.start", "at.strings", "at.trigger"))
                                     .alias("phrases")))

    @F.arrow_udf("array<binary>")
    def cut(texts: pa.Array, starts: pa.Array, strings: pa.Array) -> pa.Array:
        rows = zip(texts, starts.to_pylist(), strings.to_pylist())
        return pa.array([[raw[a:a + n + length - 1] for a, n in zip(start, number)]
                         for value, start, number in rows for raw in [value.as_py().encode()]], pa.list_(pa.binary()))

    pieces = F.arrays_zip("phrases", cut(F.col("text"), F.col("phrases.start"), F.col("phrases.strings")).alias("bytes"))
    dictionary = written(source.join(places, "key").select(F.explode(pieces).alias("p"))
                         .select("p.phrases.whole", "p.phrases.uses", "p.phrases.trigger", "p.bytes"), "dictionary")
    covered = _covered(dictionary, length)
    end = F.col("start") + F.col("strings") - 1 + length
    spans = found.where("NOT mixed").select("key", "start", end.alias("end")).union(
        mixed.join(covered, "whole").select("key", (F.col("start") + F.col("first")).alias("start"),
                                            (F.col("start") + F.col("last") + length).alias("end")))
    return spans.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"))


def _keep(raw: bytes, spans: list[dict]) -> tuple[bytes, int]:
    """The bytes outside all spans, and the number of separate ranges they leave out."""
    kept, runs, reached = [], 0, 0
    for span in spans:
        if span["start"] > reached or not runs:
            kept.append(raw[reached:span["start"]])
            runs += 1
        reached = max(reached, span["end"])
    return b"".join([*kept, raw[reached:]]), runs


def remove_repeated(docs: DataFrame, id_column: str = "doc_id", text: str = "text", length: int = 200,
                    as_text: bool = False) -> DataFrame:
    """Add ``n_bytes``, ``n_spans`` (separate ranges removed) and ``kept_bytes`` to every row.

    Null texts read as empty.  Every occurrence of a repeated string is removed,
    as ``repeated_spans`` finds it.  With ``as_text``, ``kept_text`` takes the place of
    ``kept_bytes``; characters of which only a part is left are dropped from it.
    """
    column, kind = ("kept_text", "string") if as_text else ("kept_bytes", "binary")

    @F.arrow_udf(f"struct<{column}:{kind},n_spans:bigint>")
    def keep(texts: pa.Array, spans: pa.Array) -> pa.Array:
        rows = [_keep((t.as_py() or "").encode(), s.as_py() or []) for t, s in zip(texts, spans)]
        kept = pa.array((r[0].decode("utf-8", "ignore") for r in rows), pa.string()) if as_text else pa.array(
            [r[0] for r in rows], pa.binary())
        return pa.StructArray.from_arrays([kept, pa.array([r[1] for r in rows], pa.int64())], names=[column, "n_spans"])

    spans = repeated_spans(docs, id_column, text, length).select(F.col("key").alias("_key"), F.col("spans").alias("_spans"))
    return (docs.withColumn("_key", text_key(id_column, text)).join(spans, "_key", "left")
            .withColumn("_kept", keep.asNondeterministic()(F.col(text), F.col("_spans")))
            .select(*docs.columns, F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
                    "_kept.n_spans", f"_kept.{column}"))
