"""Near-duplicate documents by MinHash bands and odd sketches.

A document is the set of its word shingles.  Its MinHash values are grouped into
bands; documents that share a band are candidates.  The same values are folded into
an odd sketch: each flips one bit of a small bitmap, so that the bits in which two
sketches differ count the values in which two sets differ, most precisely for very
similar sets.  Only candidates whose sketches are close are compared on their full
sets.

Groups of copies stay linear in their size:

* equal sets are one candidate, whatever their number;
* what is counted by bucket is written before rows are joined with it, so
  that Spark can split a join on a hot key;
* each bucket first links its members with one center (the smallest id), never
  with each other;
* what remains are documents that share a bucket without being connected.  A second
  odd sketch, of all shingles, never differs in more bits than two sets differ in
  shingles, so it rules out pairs for certain.  That happens inside the join; only
  the few pairs around the similarity asked for come out and are compared.

Empty texts have no shingle and no link.  Rows with the same id are one document.
Rows without an id are compared with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableaudit.llm.components import connected_components
from tableaudit.llm.tables import discard, written
from tableaudit.llm.textbytes import LOWER, SubstringHashes, mix, text_slices, word_bounds

#: Bands of MinHash values.  A pair of similarity 0.8 shares no band with probability (1 - 0.8**5)**40 = 1e-7.
BANDS, BAND_VALUES = 40, 5
#: 64-bit words of the odd sketches of MinHash values and of all shingles.
SKETCH_WORDS, PARITY_WORDS = 8, 32
_MULTIPLIERS = np.random.default_rng(7).integers(1, 2**62, BANDS * BAND_VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def most_odd_bits(similarity: float, values: int) -> int:
    """Differing sketch bits that pairs of at least this similarity stay under (by five standard deviations)."""
    bits = 64 * SKETCH_WORDS
    differing = values * (1 - similarity) + 5 * np.sqrt(values * similarity * (1 - similarity))
    return int(bits * (1 - np.exp(-4 * min(differing, values) / bits)) / 2 + 5 * np.sqrt(bits) / 4)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Sorted hashes of each text's distinct shingles; texts with fewer words have one, of all their words."""
    for _, data, offsets in text_slices(texts, limit=1 << 18):
        data = LOWER[data]
        starts, ends, first_word = word_bounds(data, offsets)
        word = SubstringHashes(data).of(starts, ends)
        shingle = word
        for k in range(1, width):
            shingle = mix(shingle[:max(0, len(word) - k)] * np.uint64(31) + word[k:])
        for a, b in zip(first_word[:-1], first_word[1:]):
            if b - a >= width:
                yield np.unique(shingle[a:b - width + 1])
            elif b > a:
                yield reduce(lambda x, k: mix(x * np.uint64(31) + word[k:k + 1]), range(a + 1, b), word[a:a + 1])
            else:
                yield np.zeros(0, dtype=np.uint64)


def odd_sketch(elements: np.ndarray, row: np.ndarray, rows: int, words: int) -> np.ndarray:
    """A bitmap for each row in which every element has flipped the bit that its hash names."""
    bit = (elements >> np.uint64(32)).astype(np.int64) % (64 * words)
    flips = np.bincount(row * (64 * words) + bit, minlength=rows * 64 * words) & 1
    return np.packbits(flips.astype(np.uint8).reshape(rows, -1), axis=1, bitorder="little").view(np.uint64)


def sketch_sets(sets: list[np.ndarray], bands: int, values: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of the whole set, band keys and odd sketch of every (non-empty) set."""
    flat, first = np.concatenate(sets), np.cumsum([0, *map(len, sets)])[:-1]
    whole = np.add.reduceat(mix(flat ^ np.uint64(0xA5A5A5A5)), first)
    least = np.column_stack([np.minimum.reduceat(flat * m, first) for m in _MULTIPLIERS[:bands * values]])
    keys = np.zeros((len(sets), bands), dtype=np.uint64)
    for j in range(values):
        keys = mix(keys * np.uint64(31) + least[:, j::values])
    keys = mix(keys + np.arange(bands, dtype=np.uint64))
    elements = mix(least + np.arange(bands * values, dtype=np.uint64))
    row = np.repeat(np.arange(len(sets)), bands * values)
    return whole, keys, odd_sketch(elements.ravel(), row, len(sets), SKETCH_WORDS)


def _lists(values: np.ndarray) -> pa.Array:
    rows, width = values.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * width), pa.array(values.view(np.int64).ravel()))


def sketches(docs: DataFrame, id_column: str, text: str, width: int, bands: int, values: int) -> DataFrame:
    """``id``, set size ``n``, ``whole`` (hash of the set), ``bands`` and ``odd``; the last three are null for empty sets."""
    kind = docs.schema[id_column].dataType.simpleString()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                sets = list(shingle_sets(part.column(1), width))
                n = np.array([len(s) for s in sets])
                full = np.flatnonzero(n)
                ids = part.column(0)
                for rows in (full, np.flatnonzero(n == 0)):
                    if len(rows) and n[rows[0]]:
                        whole, keys, odd = sketch_sets([sets[i] for i in rows], bands, values)
                        columns = [pa.array(whole.view(np.int64)), _lists(keys), _lists(odd)]
                    else:
                        columns = [pa.nulls(len(rows), t) for t in (pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()))]
                    yield pa.RecordBatch.from_arrays([ids.take(pa.array(rows)), pa.array(n[rows]), *columns],
                                                     names=["id", "n", "whole", "bands", "odd"])

    return docs.select(id_column, text).mapInArrow(
        sketch, f"id {kind}, n long, whole long, bands array<long>, odd array<long>")


def similar_sets(a: Column, b: Column, percent: int) -> Column:
    common = F.size(F.array_intersect(a, b))
    return 100 * common >= percent * (F.size(a) + F.size(b) - common)


def _odd_bits(sketch: str, words: int) -> Column:
    """Differing bits in the first words of two sketches.

    A sum over many words makes a join's generated code so long that the JVM doesn't compile it.
    """
    a, b = F.col(f"{sketch}_a"), F.col(f"{sketch}_b")
    return reduce(lambda x, y: x + y, (F.bit_count(a[k].bitwiseXOR(b[k])) for k in range(words)))


def _all_odd_bits(sketch: str) -> Column:
    differing = F.zip_with(f"{sketch}_a", f"{sketch}_b", lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    return F.aggregate(differing, F.lit(0), lambda total, bits: total + bits)


def _may_match(percent: int) -> Column:
    """Whether the sets may be so similar, as they differ in at least as many shingles as their sketches in bits.

    Half of the sketch settles most pairs.
    """
    most = (100 - percent) * (F.col("n_a") + F.col("n_b"))
    half, whole = _odd_bits("parity", PARITY_WORDS // 2), _all_odd_bits("parity")
    return (half * (100 + percent) <= most) & (whole * (100 + percent) <= most)


def _named(df: DataFrame, side: str, *columns: str) -> DataFrame:
    return df.select(*[F.col(c).alias(side if c == "id" else f"{c}_{side}") for c in columns])


def link_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text", width: int = 5,
                         percent: int = 80, bands: int = BANDS, values: int = BAND_VALUES) -> DataFrame:
    """``id``, ``n`` (its number of shingles) and ``component`` (the smallest id it is linked with over any path)."""
    table = written(sketches(docs, id_column, text, width, bands, values), "sketches")
    first = written(table.where("n > 0 AND id IS NOT NULL").groupBy("whole", "n").agg(F.min("id").alias("first")), "first-of-equal")
    equal = written(table.join(first, ["whole", "n"]).select("id", "first"), "equal-sets")
    own = table.join(first.select(F.col("first").alias("id")), "id", "left_semi")
    sizes = written(table.select("id", "n"), "set-sizes")

    band = own.select("id", F.explode("bands").alias("band"))
    centers = written(band.groupBy("band").agg(F.min("id").alias("center"), F.count(F.lit(1)).alias("members"))
                      .where("members > 1").select("band", "center"), "centers")
    members = written(band.join(centers, "band"), "buckets")
    discard(centers)
    candidates = members.select("id").distinct()

    @F.arrow_udf("array<long>")
    def shingles(texts: pa.Array) -> pa.Array:
        return pa.array([s.view(np.int64) for s in shingle_sets(texts, width)], pa.list_(pa.int64()))

    @F.arrow_udf("array<long>")
    def parity(sets: pa.Array) -> pa.Array:
        out = [np.zeros((0, PARITY_WORDS), dtype=np.uint64)]
        for first in range(0, len(sets), 500):  # the bits are counted in 16 KB a row
            part = sets.slice(first, 500)
            flat = part.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            row = np.repeat(np.arange(len(part)), part.value_lengths().to_numpy(zero_copy_only=False))
            out.append(odd_sketch(flat, row, len(part), PARITY_WORDS))
        return _lists(np.concatenate(out))

    texts = (docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")).join(candidates, "id", "left_semi")
             .select("id", shingles(F.col("text")).alias("shingles")))
    sets = written(texts.join(own.select("id", "odd", "n"), "id").where(F.size("shingles") == F.col("n")), "shingle-sets")
    traits = written(sets.select("id", "n", "odd", parity(F.col("shingles")).alias("parity")), "traits")
    discard(table, first)
    close = (_odd_bits("odd", SKETCH_WORDS) <= most_odd_bits(percent / 100, bands * values)) & _may_match(percent)
    side_a, side_b = (_named(traits, side, "id", "n", "odd", "parity") for side in "ab")
    sets_a, sets_b = (_named(sets, side, "id", "shingles") for side in "ab")

    def confirmed(pairs: DataFrame) -> DataFrame:
        return (pairs.join(sets_a, "a").join(sets_b, "b")
                .where(similar_sets(F.col("shingles_a"), F.col("shingles_b"), percent)).select("a", "b"))

    # Each document with the closest center of its buckets, then with the other centers it isn't connected with.
    stars = members.where("id != center").select(F.col("id").alias("a"), F.col("center").alias("b")).distinct()
    stars = written(stars.join(side_a, "a").join(side_b, "b").where(close)
                    .select("a", "b", _all_odd_bits("parity").alias("bits")), "stars")
    nearest = stars.groupBy("a").agg(F.min(F.struct("bits", "b")).alias("m")).select("a", "m.b")
    near = written(confirmed(nearest), "links")

    def across(pairs: DataFrame, links: DataFrame) -> DataFrame:
        group = connected_components(links)
        pairs = pairs.join(_named(group.withColumnRenamed("node", "id"), "a", "id", "component"), "a", "left")
        pairs = pairs.join(_named(group.withColumnRenamed("node", "id"), "b", "id", "component"), "b", "left")
        return pairs.where(F.coalesce("component_a", "a") != F.coalesce("component_b", "b")).select("a", "b")

    links = written(near.union(confirmed(across(stars.select("a", "b"), near))), "links")
    discard(near, stars)
    strays = _confirm_strays(members, traits, connected_components(links), close, confirmed)
    discard(members, traits, sets)
    # Copies follow the first document with their set, so only first documents take part in the search for components.
    home = written(equal.groupBy("id").agg(F.min("first").alias("home"), F.max("first").alias("last")), "homes")
    several = equal.join(home.where("home != last"), "id").where("first != home")  # rows with one id and different texts
    component = connected_components(links.union(strays).union(several.select(F.col("home").alias("a"), F.col("first").alias("b"))))
    discard(equal, links, strays)
    return (sizes.join(home.select("id", "home"), "id", "left")
            .join(component, F.col("home") == F.col("node"), "left")
            .select("id", "n", F.coalesce("component", "home", "id").alias("component")))


def _confirm_strays(members: DataFrame, traits: DataFrame, group: DataFrame, close: Column, confirmed) -> DataFrame:
    """Links between members of a bucket that centers left in different components.

    In each bucket, the members outside its largest component are paired with all
    members of other components.
    """
    placed = (members.select("band", "id").join(group, members["id"] == group["node"], "left")
              .select("band", "id", F.coalesce("component", "id").alias("component")))
    counts = placed.groupBy("band", "component").agg(F.count(F.lit(1)).alias("size"))
    mixed = written(counts.groupBy("band").agg(F.max(F.struct("size", "component")).alias("largest"), F.sum("size").alias("members"),
                                               F.count(F.lit(1)).alias("parts")).where("parts > 1 AND members > 2")
                    .select("band", F.col("largest.component").alias("main")), "mixed-bands")
    rows = written(placed.join(mixed, "band").join(traits, "id"), "mixed-buckets")
    traits_and_group = ("id", "n", "odd", "parity", "component")
    side_a = _named(rows.where("component != main"), "a", "band", *traits_and_group)
    side_b = _named(rows, "b", "band", *traits_and_group)
    pairs = side_a.join(side_b, F.col("band_a") == F.col("band_b")).where((F.col("component_a") != F.col("component_b")) & close)
    links = written(confirmed(pairs.select("a", "b").distinct()), "links")
    discard(mixed, rows)
    return links
