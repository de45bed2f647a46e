"""Ranked lexical search: the best documents of a whole corpus for every query of a set.

Documents are scored by BM25 in whole numbers (k1 = 1, b = 0.5), so scores are equal
on every machine and at every partitioning.

1. One pass over the texts keeps, per document, its length and how often it uses the
   terms of the queries.
2. Each task turns blocks of these rows into one list per term and answers all queries
   on them.  For a query, the short lists are summed term by term into one list of
   accumulators.  That list, bounded by its largest sum, then counts as one more term
   in a search document by document over the long lists: lists that together can't
   lift a document among the best are only looked up for documents that other lists
   bring in, and only while those can still get there.
3. The best of all tasks are ranked.

Queries are taken in blocks of bounded size, so the terms sent to all tasks don't grow
with the number of queries; each block reads the corpus once.

Rows: documents without a term (null and empty texts too) are never found.  Repeated
documents are ranked one by one.  Texts with the same query id form one query.  Equal
scores are ranked by document id, nulls first.  Other columns are not read.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableaudit.llm.tables import written

#: Terms are runs of ASCII letters and digits and of all other characters beyond ASCII.
TERM = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Characters of query texts answered by one pass over the corpus.
QUERY_CHARS = 4_000_000
#: Entries of term lists that a task holds at once.
BLOCK_ENTRIES = 2_000_000
#: Documents between two updates of the score to beat.
STRIDE = 4_096


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in UTF-8, with only A-Z in lower case."""
    return TERM.findall((text or "").encode().lower())


def count_query_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(id, n, terms, uses): a document's length and its uses of the terms in ``vocabulary``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, lengths, terms, uses = [], [], [], []
            for row, text in enumerate(batch.column(1)):
                found = terms_of(text.as_py())
                if found:
                    counts = Counter(filter(vocabulary.__contains__, found))
                    kept.append(row)
                    lengths.append(len(found))
                    terms.append([vocabulary[t] for t in counts])
                    uses.append(list(counts.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(kept, pa.int64())), pa.array(lengths, pa.int64()),
                 pa.array(terms, pa.list_(pa.int32())), pa.array(uses, pa.list_(pa.int64()))],
                ["id", "n", "terms", "uses"])

    return docs.mapInArrow(count, "id long, n long, terms array<int>, uses array<long>")


class Best:
    """The ``k`` best documents so far: largest score first, then smallest row order."""

    def __init__(self, k: int):
        self.k, self.scores, self.ids = k, np.zeros(0, np.int64), np.zeros((0, 2), np.int64)

    @property
    def to_beat(self) -> int:
        """The least score that can still enter; an equal score can, by a smaller id."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids[:, 1], ids[:, 0], -scores))[:self.k]
        self.scores, self.ids = scores[order], ids[order]


def sum_lists(lists: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """One list of documents with their summed scores."""
    docs, where = np.unique(np.concatenate([d for d, _ in lists]), return_inverse=True)
    sums = np.zeros(len(docs), np.int64)
    np.add.at(sums, where, np.concatenate([s for _, s in lists]))
    return docs, sums


def look_up(docs: np.ndarray, entries: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The score that a list gives to each of ``docs``, 0 where it has none."""
    listed, scores = entries
    at = np.minimum(np.searchsorted(listed, docs), len(listed) - 1)
    return np.where(listed[at] == docs, scores[at], 0)


def search_block(lists: list[tuple[np.ndarray, np.ndarray]], n_docs: int, ids: np.ndarray, best: Best) -> None:
    """Add the best documents of one block to ``best``.

    ``lists`` holds ascending documents and their scores for every term of a query.
    """
    lists = sorted((entries for entries in lists if len(entries[0])), key=lambda e: len(e[0]))
    sizes = np.cumsum([len(docs) for docs, _ in lists])
    short = int(np.searchsorted(sizes, n_docs // 8, side="right"))
    if short > 1:
        lists = [sum_lists(lists[:short]), *lists[short:]]
    lists.sort(key=lambda e: int(e[1].max()))
    reach = np.cumsum([int(scores.max()) for _, scores in lists])  # what a list and all before it can give
    for first in range(0, n_docs, STRIDE):
        need = int(np.searchsorted(reach, best.to_beat))  # from this list on, a document can be good enough
        if need == len(lists):
            return
        spans = [np.searchsorted(docs, (first, first + STRIDE)) for docs, _ in lists[need:]]
        parts = [(docs[a:b], scores[a:b]) for (docs, scores), (a, b) in zip(lists[need:], spans, strict=True)]
        docs, scores = sum_lists(parts)
        for k in range(need - 1, -1, -1):
            hopeful = scores + reach[k] >= best.to_beat
            docs, scores = docs[hopeful], scores[hopeful]
            scores = scores + look_up(docs, lists[k])
        good = scores >= best.to_beat
        if good.any():
            best.add(scores[good], ids[docs[good]])


def score_documents(rows: DataFrame, queries: list[tuple[int | None, list[int]]], weights: list[int], n_docs: int,
                    n_terms: int, k: int) -> DataFrame:
    """(query, doc_id, score): every task's ``k`` best rows for every query (by its number)."""
    weight = np.array(weights, np.int64)

    def answer(block: list[pa.RecordBatch], best: list[Best]) -> None:
        table = pa.Table.from_batches(block).combine_chunks()
        n = table["n"].to_numpy()
        known = table["id"].is_valid().to_numpy()
        ids = np.stack([known, table["id"].fill_null(0).to_numpy()], axis=1).astype(np.int64)
        terms = pa.concat_arrays(table["terms"].chunks)
        doc = np.repeat(np.arange(len(n)), np.diff(terms.offsets.to_numpy()))
        term, uses = terms.flatten().to_numpy(), pa.concat_arrays(table["uses"].chunks).flatten().to_numpy()
        length = 50 + (50 * n * n_docs) // n_terms
        scores = weight[term] * ((1_000_000_000 * uses) // (1000 * uses + 20 * length[doc]))
        order = np.argsort(term, kind="stable")
        doc, scores = doc[order], scores[order]
        cuts = np.searchsorted(term[order], np.arange(len(weight) + 1))
        for (_, wanted), found in zip(queries, best, strict=True):
            search_block([(doc[cuts[t]:cuts[t + 1]], scores[cuts[t]:cuts[t + 1]]) for t in wanted], len(n), ids, found)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in queries]
        block, entries = [], 0
        for batch in batches:
            block.append(batch)
            entries += batch.num_rows + len(batch["terms"].flatten())
            if entries >= BLOCK_ENTRIES:
                answer(block, best)
                block, entries = [], 0
        if entries:
            answer(block, best)
        for number, found in enumerate(best):
            if len(found.scores):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found.scores), number), pa.int32()),
                     pa.array(found.ids[:, 1], mask=found.ids[:, 0] == 0), pa.array(found.scores)],
                    ["query", "doc_id", "score"])

    return rows.mapInArrow(search, "query int, doc_id long, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 50, doc_id: str = "doc_id", text: str = "text",
                   query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """(``query_id``, rank, ``doc_id``, score): the ``k`` best documents with a score above 0 for every query.

    Both ids are whole numbers.
    """
    spark = docs.sparkSession
    texts = queries.select(F.col(query_id).cast("long").alias("query_id"), F.col(query_text).alias("text"))
    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    blocks = math.ceil((texts.agg(F.sum(F.char_length("text"))).first()[0] or 0) / QUERY_CHARS)
    ranked = []
    for block in range(blocks):
        wanted: dict[int | None, set[bytes]] = {}
        for row in texts.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block).collect():
            wanted.setdefault(row["query_id"], set()).update(terms_of(row["text"]))
        vocabulary = {term: i for i, term in enumerate(sorted(set().union(*wanted.values())))}
        if not vocabulary:
            continue
        rows = written(count_query_terms(docs, vocabulary), "query-term-counts")
        n_docs, n_terms = rows.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        if not n_docs:
            continue
        holders = dict(rows.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
        weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders.get(t, 0) + 1)))
                   for t in range(len(vocabulary))]
        numbered = [(key, sorted(vocabulary[t] for t in terms)) for key, terms in wanted.items()]
        names = spark.createDataFrame([(i, key) for i, (key, _) in enumerate(numbered)], "query int, query_id long")
        found = score_documents(rows, numbered, weights, n_docs, n_terms, k)
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
        ranked.append(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                      .join(F.broadcast(names), "query")
                      .select(F.col("query_id").alias(query_id), "rank", F.col("doc_id").alias(doc_id), "score"))
    if not ranked:
        return spark.createDataFrame([], f"`{query_id}` long, rank int, `{doc_id}` long, score long")
    out = ranked[0]
    for more in ranked[1:]:
        out = out.unionByName(more)
    return out
