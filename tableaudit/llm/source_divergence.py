"""How far the sources of a language differ in the words they use.

Every language keeps the terms that enough of its documents hold.  Each source has a
smoothed share for every kept term, in billionths; two sources differ by the sum of the
absolute differences of their shares.

The terms of a language are dealt to blocks, and one task handles a block for all sources
of the language.  There, each source has a segment tree over the block's terms: a leaf is
a count, an inner node the pair of its halves.  Equal subtrees are one node, whichever
sources they come from, so long runs of rare terms take a few nodes.  Two sources are
compared by walking down both trees at once.  Pairs of nodes that are met again are not
walked again: they are carried down once, with how often they occur, and priced at the
leaves.

Rows: null texts, languages and sources read as empty strings.  Sources without a kept term
are compared as well.  Repeated rows count each time.  Other columns are not read.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableaudit.llm.tables import written

#: Terms are runs of ASCII letters and of all characters beyond ASCII.
TERM = re.compile(rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
#: Occurrences that every term is given on top of its own.
SMOOTHING = 5
SCALE = 1_000_000_000
#: Counts (terms times sources) that one task compares at once.
BLOCK_CELLS = 1 << 17
#: Distinct terms that a task counts before it hands them on.
HELD_TERMS = 200_000


def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, uses, docs), summed per task; a source has at least one row, with a null term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses: dict[tuple, Counter] = defaultdict(Counter)
        holders: dict[tuple, Counter] = defaultdict(Counter)

        def rows() -> pa.RecordBatch:
            flat = [(*group, None, 0, 0) for group in uses]
            flat += [(*group, term.decode(), n, holders[group][term]) for group, terms in uses.items()
                     for term, n in terms.items()]
            uses.clear()
            holders.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*flat, strict=True), types, strict=True)], names)

        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found = Counter(TERM.findall(text.encode().lower()))
                uses[lang, source].update(found)
                holders[lang, source].update(found.keys())
            if sum(map(len, uses.values())) > HELD_TERMS:
                yield rows()
        if uses:
            yield rows()

    names, types = ["lang", "source", "term", "uses", "docs"], [pa.string()] * 3 + [pa.int64()] * 2
    filled = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    return filled.mapInArrow(count, "lang string, source string, term string, uses long, docs long")


def share_nodes(counts: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Segment trees over the columns of ``counts``, one per row, in which equal subtrees are one node.

    Returns the leaves' counts, the children of every node (a table of left and right per
    level, from the leaves up) and the root of every row.  Short rows are filled with -1.
    """
    width = 1 << max(0, counts.shape[1] - 1).bit_length()
    padded = np.full((len(counts), width), -1, np.int64)
    padded[:, :counts.shape[1]] = counts
    leaves, nodes = np.unique(padded, return_inverse=True)
    nodes, size, levels = nodes.reshape(padded.shape), len(leaves), []
    while nodes.shape[1] > 1:
        halves, nodes = np.unique(nodes[:, ::2] * size + nodes[:, 1::2], return_inverse=True)
        nodes = nodes.reshape(len(counts), -1)
        levels.append(np.stack([halves // size, halves % size]))
        size = len(halves)
    return leaves, levels, nodes[:, 0]


def paired_counts(leaves: np.ndarray, levels: list[np.ndarray], one: int, others: np.ndarray) -> tuple[np.ndarray, ...]:
    """Walk the tree ``one`` together with each of ``others``.

    Returns which of the others, its count, the count of ``one``, and for how many terms.
    """
    which, left, right = np.arange(len(others)), np.full(len(others), one), others
    times = np.ones(len(others), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        halves, size = levels[k], levels[k - 1].shape[1] if k else len(leaves)
        which, times = np.tile(which, 2), np.tile(times, 2)
        met = (which * size + halves[:, left].ravel()) * size + halves[:, right].ravel()
        met, same = np.unique(met, return_inverse=True)
        times = np.bincount(same, times).astype(np.int64)
        which, left, right = met // size // size, met // size % size, met % size
    real = leaves[right] >= 0
    return which[real], leaves[right][real], leaves[left][real], times[real]


def share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Smoothed share of a term, in billionths and never 0."""
    return 1 + SCALE * (count + SMOOTHING) // total


def compare_block(terms: pd.DataFrame, sources: pd.DataFrame, top: int) -> Iterator[tuple[str, str, str, int]]:
    """(source, part, item, value) of one block: its share in every pair's distance, and each source's top terms."""
    sources = sources.sort_values("source")
    names, total = sources["source"].to_numpy(), sources["smoothed_total"].to_numpy()
    terms = terms.sort_values(["uses", "term"])  # rare terms lie side by side
    counts = np.zeros((len(names), len(terms)), np.int64)
    row = {name: i for i, name in enumerate(names)}
    for column, users in enumerate(terms["users"]):
        for user in users:
            counts[row[user["source"]], column] = user["uses"]
    leaves, levels, roots = share_nodes(counts) if len(terms) else (np.array([-1]), [], np.zeros(len(names), np.int64))
    for i in range(len(names) - 1):
        which, theirs, own, times = paired_counts(leaves, levels, roots[i], roots[i + 1:])
        gap = np.abs(share(theirs, total[i + 1 + which]) - share(own, total[i])) * times
        distance = np.zeros(len(names) - i - 1, np.int64)
        np.add.at(distance, which, gap)
        for other, value in zip(names[i + 1:], distance.tolist(), strict=True):
            yield names[i], "pair", other, value
            yield other, "pair", names[i], value
    if not len(terms):
        return
    usual = share(terms["uses"].to_numpy(), sources["smoothed_lang_total"].iloc[0])
    words = terms["term"].to_numpy()
    for i, name in enumerate(names):
        excess = np.where(counts[i] > 0, share(counts[i], total[i]) - usual, 0)
        found = np.flatnonzero(excess > 0)
        if len(found) > top:
            found = found[excess[found] >= np.partition(excess[found], -top)[-top]]
        best = sorted(((-excess[j], words[j].encode()) for j in found))[:top]
        yield from ((name, "term", word.decode(), int(-value)) for value, word in best)


def source_divergence(docs: DataFrame, least_docs: int = 30, top: int = 50) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    Part ``pair``: the distance to each other source of the language.  Part ``term``: the
    ``top`` terms that the source uses more than its language does, by the difference of
    their shares.  Ranks start at the largest value; equal values follow the items' bytes.
    """
    counts = written(count_terms(docs).groupBy("lang", "source", "term").agg(
        F.sum("uses").alias("uses"), F.sum("docs").alias("docs")), "term-counts")
    kept = written(counts.where("term IS NOT NULL").groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("uses").alias("uses"), F.collect_list(F.struct("source", "uses")).alias("users"))
        .where(F.col("docs") >= least_docs).drop("docs"), "kept-terms")

    by_lang = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("uses").alias("lang_uses"))
    by_source = (kept.select("lang", F.inline("users")).groupBy("lang", "source").agg(F.sum("uses").alias("uses")))
    every = counts.select("lang", "source").distinct()
    smoothing = SMOOTHING * F.coalesce("terms", F.lit(0))
    sources = every.join(by_source, ["lang", "source"], "left").join(by_lang, "lang", "left").select(
        "lang", "source", F.coalesce("terms", F.lit(0)).alias("terms"),
        (F.coalesce("uses", F.lit(0)) + smoothing).alias("smoothed_total"),
        (F.coalesce("lang_uses", F.lit(0)) + smoothing).alias("smoothed_lang_total"))
    width = every.groupBy("lang").agg(F.count("*").alias("sources"))
    sources = written(sources.join(width, "lang").withColumn(
        "blocks", F.greatest(F.lit(1), F.ceil(F.col("terms") * F.col("sources") / BLOCK_CELLS))), "source-totals")

    langs = sources.select("lang", "blocks").distinct()
    dealt = kept.join(langs, "lang").withColumn("block", F.pmod(F.xxhash64("term"), "blocks")).drop("blocks")
    copied = sources.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

    def compare(key: tuple, terms: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
        out = pd.DataFrame(compare_block(terms, sources, top), columns=["source", "part", "item", "value"])
        return out.assign(lang=key[0])[["lang", "source", "part", "item", "value"]]

    found = dealt.groupBy("lang", "block").cogroup(copied.groupBy("lang", "block")).applyInPandas(
        compare, "lang string, source string, part string, item string, value long")
    values = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return values.withColumn("rank", F.row_number().over(order)).where(
        (F.col("part") == "pair") | (F.col("rank") <= top))
