"""Packing tokenized documents into sequences of a fixed size.

Documents become pieces of at most ``capacity`` tokens.  Which piece goes where is
decided on the histogram of piece lengths, which has at most ``capacity`` entries
for any corpus, by bin completion: take the longest length left, find the best
filling of the room beside it (longest part first; a table of the sums that shorter
lengths can reach bounds the waste of every branch exactly, so only the best one is
followed), and use it for as many sequences as the counts allow.  The result is a
short list of patterns.  Pieces of a length are numbered over the cluster, and their numbers
tell their sequence and place.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableaudit.llm.tables import task_count, written

#: The split pattern that belongs to the byte-level vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Tokens that stand for a whole marker in the text, with their ids in that vocabulary.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
#: White space that is one piece by itself: a long run, but for the character that belongs to the word after it.
#: Left to the split pattern, a run of a million characters overflows the stack of the pattern matcher.
LONG_SPACE = re.compile(r"[^\S\x1C-\x1F]{1000,}+(?=<\|endoftext\|>|\Z)|[^\S\x1C-\x1F]{1000,}(?=[^\S\x1C-\x1F])")
#: Most groups that the pieces of one length are numbered in.
MAX_GROUPS = 1_000

_encodings: dict[int, tuple] = {}


class Slot(NamedTuple):
    """Pieces ``first_rank <= rank < first_rank + count`` of a length lie at ``offset`` in consecutive sequences."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    offset: int


def _encodings_of(ranks: bytes) -> tuple:
    """The tokenizer of a rank file's content, and one that splits nothing, built once per Python process."""
    import tiktoken

    key = zlib.crc32(ranks)
    if key not in _encodings:
        table = {base64.b64decode(t): int(n) for t, n in (line.split() for line in ranks.splitlines() if line)}
        _encodings[key] = (
            tiktoken.Encoding("byte_bpe", pat_str=SPLIT, special_tokens=SPECIAL_TOKENS, mergeable_ranks=table),
            tiktoken.Encoding("byte_bpe_unsplit", pat_str=r"(?s:.+)", special_tokens={}, mergeable_ranks=table))
    return _encodings[key]


def encode(encoding, plain, text: str) -> list[int]:
    """The ids of a text; ``plain`` encodes long white space, which is not split."""
    ids, done = [], 0
    for run in LONG_SPACE.finditer(text):
        ids += encoding.encode(text[done:run.start()], allowed_special="all")
        ids += plain.encode(run[0])
        done = run.end()
    return ids + encoding.encode(text[done:], allowed_special="all")


def token_pieces(docs: DataFrame, ranks_file: str, capacity: int, end_id: int, id_column: str = "doc_id",
                 text: str = "text", keep_ids: bool = False) -> DataFrame:
    """Tokenize every text, add ``end_id``, and cut documents over ``capacity`` tokens.

    All pieces but the first of a long document have ``capacity`` tokens.
    Returns the id, ``piece``, ``start``, ``length``, ``ids_crc32`` (of the ids
    as little-endian unsigned 32-bit numbers) and, if asked for, ``token_ids``.
    A null or empty text has ``end_id`` alone.
    """
    with open(ranks_file, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())  # a vocabulary, under 1 MB
    kind = docs.schema[id_column].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, plain = _encodings_of(ranks.value)
        for batch in batches:
            rows, piece, start, length, crc, ids = [], [], [], [], [], []
            for i, value in enumerate(batch.column(1)):
                tokens = np.array([*encode(encoding, plain, value.as_py() or ""), end_id], dtype="<u4")
                head = (len(tokens) - 1) % capacity + 1
                begin = 0
                for k, end in enumerate(range(head, len(tokens) + 1, capacity)):
                    rows.append(i)
                    piece.append(k)
                    start.append(begin)
                    length.append(end - begin)
                    crc.append(zlib.crc32(tokens[begin:end].tobytes()))
                    if keep_ids:
                        ids.append(tokens[begin:end].astype(np.int32))
                    begin = end
            columns = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()),
                       pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())]
            names = [id_column, "piece", "start", "length", "ids_crc32"]
            if keep_ids:
                columns.append(pa.array(ids, pa.list_(pa.int32())))
                names.append("token_ids")
            yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = f"`{id_column}` {kind}, piece int, start long, length long, ids_crc32 long"
    return docs.select(id_column, text).mapInArrow(cut, schema + ", token_ids array<int>" * keep_ids)


def best_filling(room: int, counts: np.ndarray) -> list[int]:
    """Lengths, longest first, that fill ``room`` with the least waste from the counts at hand.

    Of the fillings with that waste, it is the one with the longest parts: others are dominated.
    """
    lengths = np.flatnonzero(counts[:max(0, room) + 1])[::-1].tolist()
    within = [1]  # bit s: some of the shorter lengths add up to s
    for x in reversed(lengths):
        sums, left, step = within[-1], min(int(counts[x]), room // x), 1
        while left:
            step = min(step, left)
            sums |= sums << x * step
            left, step = left - step, step * 2
        within.append(sums & ((2 << room) - 1))
    free, filling = within.pop().bit_length() - 1, []
    for x in lengths:
        shorter = within.pop()
        times = next(n for n in range(min(int(counts[x]), free // x), -1, -1) if shorter >> free - n * x & 1)
        filling += [x] * times
        free -= times * x
    return filling


def plan_sequences(counts: np.ndarray, capacity: int) -> tuple[list[Slot], int]:
    """Slots for ``counts[length]`` pieces of every length, and the number of sequences they fill."""
    counts = counts.copy()
    taken = np.zeros_like(counts)
    slots, sequence = [], 0
    for longest in range(capacity, 0, -1):
        while counts[longest]:
            counts[longest] -= 1
            pattern = [longest, *best_filling(capacity - longest, counts)]
            counts[longest] += 1
            need = np.bincount(pattern, minlength=len(counts))
            used = np.flatnonzero(need)
            times = int((counts[used] // need[used]).min())
            offset = 0
            for length in pattern:
                slots.append(Slot(length, int(taken[length]), times, sequence, offset))
                taken[length] += times
                counts[length] -= times
                offset += length
            sequence += times
    return slots, sequence


def pack(pieces: DataFrame, capacity: int, order: list[str]) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece.

    ``pieces`` is read twice, so it should be a written table.  ``order`` names
    columns that tell pieces apart; pieces equal in them may swap places.
    """
    groups = max(1, min(MAX_GROUPS, task_count(pieces.sparkSession)))
    pieces = pieces.withColumn("_group", F.pmod(F.xxhash64(*order), F.lit(groups)).cast("int"))
    sizes = pieces.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("n")).collect()  # capacity x groups rows
    table = np.zeros((capacity + 1, groups), dtype=np.int64)
    for r in sizes:
        table[r["length"], r["_group"]] = r["n"]
    before = np.cumsum(table, axis=1) - table
    slots, _ = plan_sequences(table.sum(axis=1), capacity)
    by_rank = np.array(sorted(slots), dtype=np.int64).reshape(-1, len(Slot._fields))
    span = int(table.sum()) + 1
    slot_keys = by_rank[:, 0] * span + by_rank[:, 1]

    @F.arrow_udf("struct<sequence_id:bigint,offset:bigint>")
    def place(length: pa.Array, group: pa.Array, number: pa.Array) -> pa.Array:
        length = length.to_numpy(zero_copy_only=False)
        rank = before[length, group.to_numpy(zero_copy_only=False)] + number.to_numpy(zero_copy_only=False) - 1
        slot = by_rank[np.searchsorted(slot_keys, length * span + rank, side="right") - 1]
        return pa.StructArray.from_arrays([pa.array(slot[:, 3] + rank - slot[:, 1]), pa.array(slot[:, 4])],
                                          names=["sequence_id", "offset"])

    numbered = pieces.withColumn("_number", F.row_number().over(
        Window.partitionBy("length", "_group").orderBy(*order)).cast("long"))
    return (numbered.withColumn("_place", place(F.col("length"), F.col("_group"), F.col("_number")))
            .select(*[c for c in pieces.columns if c != "_group"], "_place.sequence_id", "_place.offset"))


def pack_documents(docs: DataFrame, ranks_file: str, capacity: int = 1024, end_id: int = 2,
                   id_column: str = "doc_id", text: str = "text", keep_ids: bool = False) -> DataFrame:
    """Tokenize, cut and pack all documents; one row per piece (see ``token_pieces`` and ``pack``).

    An empty table gives no rows.  Repeated rows are packed as often as they occur.
    """
    pieces = written(token_pieces(docs, ranks_file, capacity, end_id, id_column, text, keep_ids), "token-pieces")
    return pack(pieces, capacity, [id_column, "piece", "ids_crc32"])
