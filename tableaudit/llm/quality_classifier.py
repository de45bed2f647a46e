"""A document quality score learned from preferences.

A labelled good document is preferred to a labelled bad one.  The Bradley-Terry
model gives every document a strength, linear in features of its text, such that
the chance of ``a`` being preferred to ``b`` is ``sigmoid(strength(a) - strength(b))``;
it is fitted by logistic loss on differences of features.  The threshold between good
and bad is a quantile of the strengths: the share of labelled documents that are bad.

The model is fitted on all labelled documents.  Each is paired with ``PAIRS_PER_DOCUMENT``
or more of the other kind that lie in the same partition, and the partitions' sums make
the steps of Newton's method.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableaudit.functions.lineage import cut_lineage
from tableaudit.functions.ranks import exact_quantiles
from tableaudit.llm.quality_rules import COMMON_WORDS, N_CLASSES, count_metrics, histograms
from tableaudit.llm.tables import task_count
from tableaudit.llm.textbytes import LOWER, SubstringHashes, word_bounds

PAIRS_PER_DOCUMENT = 4
#: Partitions are so few that each can expect this many documents of either label.
LABEL_ROWS_PER_PARTITION = 100
#: Weight of the squared coefficients in the loss.
RIDGE = 1e-3
#: The score at the threshold.
THRESHOLD_SCORE = 0.3


class QualityModel(NamedTuple):
    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; ``THRESHOLD_SCORE`` lies at the threshold."""
        strength = ((features - self.center) / self.scale) @ self.weights - self.threshold
        shift = np.log(THRESHOLD_SCORE / (1 - THRESHOLD_SCORE))
        return 1 / (1 + np.exp(-np.clip(strength + shift, -500, 500)))


def text_features(texts: pa.Array) -> np.ndarray:
    """Shares of character classes, marks, common words and repeats, word lengths and text length, by text."""
    out = []
    words = " ".join(COMMON_WORDS.values()).encode()
    data = np.frombuffer(words, dtype=np.uint8)
    start, end, _ = word_bounds(data, np.array([0, len(data)]))
    common = np.unique(SubstringHashes(data).of(start, end))
    for lang, chars, _, parts in histograms(texts, pa.nulls(len(texts), pa.string())):
        rows = len(lang)
        m = count_metrics(parts, rows)
        data, row, starts, ends = parts["data"], parts["row_of_word"], parts["starts"], parts["ends"]
        n_words, n_chars = np.maximum(m["n_words"], 1), np.maximum(chars.sum(axis=1), 1)
        word = SubstringHashes(LOWER[data]).of(starts, ends)
        per_row = lambda where: np.bincount(row[where], minlength=rows) / n_words
        same_as_last = np.zeros(len(word), dtype=bool)
        same_as_last[1:] = (word[1:] == word[:-1]) & (row[1:] == row[:-1])
        marks = [np.bincount(parts["row_of_byte"][data == b], minlength=rows) / n_words for b in b"|!.,"]
        features = [*(chars / n_chars[:, None]).T, *marks,
                    per_row(np.isin(word, common)), per_row(same_as_last),
                    per_row((data[starts] >= 65) & (data[starts] <= 90)) if len(starts) else np.zeros(rows),
                    m["n_repeat_words"] / n_words, m["n_symbols"] / n_words, m["n_dup_lines"] / n_words,
                    np.minimum(m["word_chars"] / n_words, 50) / 10, np.log1p(m["n_words"]) / 10]
        x = np.column_stack(features)
        out.append(np.hstack([x, np.sqrt(x)]))
    return np.vstack(out) if out else np.zeros((0, 2 * (N_CLASSES + 12)))


def _sums(rows: DataFrame, measure: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all partitions of what ``measure`` makes of their good and bad documents' features."""

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if len(b)]
        if batches:
            table = pa.Table.from_batches(batches).sort_by("place").combine_chunks()
            x = np.concatenate([c.flatten().to_numpy() for c in table["x"].chunks]).reshape(len(table), -1)
            good = table["label"].to_numpy() == 1
            yield pa.RecordBatch.from_arrays([pa.array([measure(x[good], x[~good]).ravel()], pa.list_(pa.float64()))], names=["sums"])

    return np.sum([r["sums"] for r in rows.mapInArrow(of_partition, "sums array<double>").collect()], axis=0)


def fit_preferences(rows: DataFrame, width: int) -> QualityModel:
    """Fit strengths on pairs of a good and a bad document by Newton's method.

    ``rows`` has the ``label`` and the ``width`` features ``x`` of all labelled documents, dealt
    at random, and ``place``, their order in a partition.  Each step sends one row of sums per partition.
    """
    moments = _sums(rows, lambda good, bad: np.concatenate(
        [[len(good), len(bad)], *(good.sum(axis=0) + bad.sum(axis=0), (good ** 2).sum(axis=0) + (bad ** 2).sum(axis=0))]))
    if np.ndim(moments) == 0 or not moments[0] or not moments[1]:
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), 0.0)
    n_good, n_bad = moments[:2]
    center, squares = moments[2:].reshape(2, width) / (n_good + n_bad)
    scale = np.sqrt(np.maximum(squares - center ** 2, 0))
    scale[scale < 1e-6] = 1.0
    weights = np.zeros(width)

    def slopes(good: np.ndarray, bad: np.ndarray) -> np.ndarray:
        """Number of pairs, gradient and curvature of the loss."""
        total = np.zeros(1 + width + width * width)
        if len(good) and len(bad):
            at = np.arange(max(len(good), len(bad)))
            rng = np.random.default_rng(0)
            for _ in range(PAIRS_PER_DOCUMENT):
                pairs = (rng.permutation(good)[at % len(good)] - rng.permutation(bad)[at % len(bad)]) / scale
                p = 1 / (1 + np.exp(-np.clip(pairs @ weights, -500, 500)))
                total += np.concatenate([[len(at)], pairs.T @ (p - 1), ((pairs * (p * (1 - p))[:, None]).T @ pairs).ravel()])
        return total

    for _ in range(30):
        total = _sums(rows, slopes)
        n = max(1.0, total[0])
        step = np.linalg.solve(total[1 + width:].reshape(width, width) / n + RIDGE * np.eye(width),
                               total[1:1 + width] / n + RIDGE * weights)
        weights = weights - step
        if np.abs(step).max() < 1e-4:
            break

    @F.arrow_udf("double")
    def strength(x: pa.Array) -> pa.Array:
        return pa.array(((x.flatten().to_numpy().reshape(len(x), -1) - center) / scale) @ weights)

    # Half way between the strengths that have as many documents below them as are bad.
    share = float((n_bad - 0.5) / (n_good + n_bad - 1))
    threshold = exact_quantiles(rows.select(strength("x").alias("strength")), ["strength"], [share])["strength"][share]
    return QualityModel(center, scale, weights, threshold)


def fit_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text",
                label: str = "quality") -> QualityModel:
    """Fit the model on all labelled documents; labels other than 0 and 1 are left out.

    If either label is missing, every score is ``THRESHOLD_SCORE``.
    """
    labels = labels.select(F.col(id_column).alias("_id"), F.col(label).cast("int").alias("label")).where("label IN (0, 1)")
    counts = [r["count"] for r in labels.groupBy("label").count().collect()]
    parts = max(1, min(task_count(docs.sparkSession), min(counts, default=0) // LABEL_ROWS_PER_PARTITION))

    @F.arrow_udf("array<double>")
    def features(texts: pa.Array) -> pa.Array:
        return pa.array(list(text_features(texts)), pa.list_(pa.float64()))

    # Features come before the join, which then shuffles no texts.
    rows = docs.select(F.col(id_column).alias("_id"), features(F.col(text)).alias("x")).join(labels, "_id").select(
        "label", "x", F.xxhash64("_id").alias("place")).repartition(parts, "place")
    return fit_preferences(cut_lineage(rows), text_features(pa.array([""])).shape[1])


def quality_score(text: Column, model: QualityModel) -> Column:
    """Score from 0 to 1, higher for better texts; null texts are scored as empty ones."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(text_features(texts)))

    return score(text)
