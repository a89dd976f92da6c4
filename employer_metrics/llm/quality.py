"""Document quality by gradient-boosted trees over statistics of the text.

The statistics describe how a text is written, not what it says: sizes and
shares of words, lines and kinds of characters. Trees are grown on histograms
of binned statistics from a bounded sample of labelled documents and scored as
flat arrays, all documents of a batch at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from employer_metrics.llm.tables import stored

#: Labelled documents that the trees are grown on, at most about as many.
TRAINING_DOCUMENTS = 20_000
TREES = 80
DEPTH = 4
BINS = 64
LEARNING_RATE = 0.15
MIN_WEIGHT = 4.0

STATISTICS = (
    "log_words", "word_length", "upper", "digits", "commas_stops", "pipes", "other_symbols", "non_ascii",
    "line_words", "distinct_lines", "longest_line", "distinct_words", "short_words", "symbol_ends", "sentence_words",
)


def _chars(chars: bytes) -> np.ndarray:
    return np.frombuffer(chars, np.uint8)


_UPPER, _DIGITS = np.arange(65, 91), np.arange(48, 58)
_SYMBOLS = np.setdiff1d(np.arange(33, 127), np.concatenate([_UPPER, _UPPER + 32, _DIGITS, _chars(b",.|")]))


def text_statistics(text: str | None) -> list[float]:
    """The values of STATISTICS for one text; a missing text counts as empty."""
    text = text or ""
    counts = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    words, lines = text.split(), text.split("\n")
    n, size = max(1, len(words)), max(1, len(text))
    letters = size - counts[32] - counts[10]
    return [
        np.log1p(len(words)),
        letters / n,
        counts[_UPPER].sum() / n,
        counts[_DIGITS].sum() / size,
        (counts[44] + counts[46]) / n,
        counts[124] / n,
        counts[_SYMBOLS].sum() / size,
        counts[128:].sum() / size,
        n / len(lines),
        len(set(lines)) / len(lines),
        max(map(len, lines)) / size,
        len(set(words)) / n,
        sum(size < 4 for size in map(len, words)) / n,
        sum(not w[-1].isalnum() for w in words) / n,
        n / (counts[46] + 1),
    ]


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [text_statistics(text) for text in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], names=["doc_id", "statistics"])


class Trees(NamedTuple):
    """Complete binary trees: inner node k has the children 2k + 1 and 2k + 2."""

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of statistics."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - (2**DEPTH - 1)]
        return 1 / (1 + np.exp(-total))


def grow(x: np.ndarray, y: np.ndarray) -> Trees:
    """Boost trees for the log loss. Without rows, every score is 0.5."""
    share = (y.sum() + 1) / (len(y) + 2)
    base = float(np.log(share / (1 - share)))
    inner, leaves = 2**DEPTH - 1, 2**DEPTH
    feature = np.zeros((TREES, inner), np.int64)
    threshold, leaf = np.full((TREES, inner), np.inf), np.zeros((TREES, leaves))
    if not len(y):
        return Trees(base, feature, threshold, leaf)
    edges = np.quantile(x, np.linspace(0, 1, BINS + 1)[1:-1], axis=0)
    binned = np.stack([np.searchsorted(edges[:, f], x[:, f]) for f in range(x.shape[1])], axis=1)
    total = np.full(len(y), base)
    for t in range(TREES):
        p = 1 / (1 + np.exp(-total))
        slope, weight = y - p, p * (1 - p)
        node = np.zeros(len(y), np.int64)
        for depth in range(DEPTH):
            first, width = 2**depth - 1, 2**depth
            best = np.full(width, 1e-9)
            for f in range(x.shape[1]):
                cell = (node - first) * BINS + binned[:, f]
                g, h = (np.bincount(cell, w, width * BINS).reshape(width, BINS) for w in (slope, weight))
                left_g, left_h = g.cumsum(1), h.cumsum(1)
                all_g, all_h = left_g[:, -1:], left_h[:, -1:]
                gain = left_g**2 / (left_h + 1) + (all_g - left_g) ** 2 / (all_h - left_h + 1) - all_g**2 / (all_h + 1)
                gain[(left_h < MIN_WEIGHT) | (all_h - left_h < MIN_WEIGHT)] = 0
                cut = gain[:, :-1].argmax(1)
                better = np.flatnonzero(gain[np.arange(width), cut] > best)
                best[better] = gain[better, cut[better]]
                feature[t, first + better] = f
                threshold[t, first + better] = edges[cut[better], f]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[t, node]] > threshold[t, node])
        ends = node - inner
        leaf[t] = LEARNING_RATE * np.bincount(ends, slope, leaves) / (np.bincount(ends, weight, leaves) + 1)
        total += leaf[t][ends]
    return Trees(base, feature, threshold, leaf)


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document: (doc_id, score), from 0 to 1, higher for better ones.

    ``labels`` has doc_id and quality (0 or 1) of the documents to learn from;
    rows with another or no quality are ignored. Beyond TRAINING_DOCUMENTS of
    them, a sample chosen by a hash of the id is used. Missing and empty texts
    get a score like any other. Without labels every score is 0.5. Repeated
    rows are scored each.
    """
    described = stored(docs.select("doc_id", "text").mapInArrow(_described, "doc_id bigint, statistics array<double>"), "text-statistics")
    labels = labels.filter("quality IN (0, 1)").select("doc_id", F.col("quality").cast("double").alias("quality"))
    share = min(1.0, TRAINING_DOCUMENTS / max(1, labels.count()))
    sample = labels.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.lit(int(share * (1 << 20))))
    known = sample.join(described, "doc_id").select("doc_id", "quality", "statistics").toPandas().sort_values("doc_id")
    x = np.array(known["statistics"].tolist(), float).reshape(len(known), len(STATISTICS))
    trees = grow(x, known["quality"].to_numpy(float))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(1).flatten().to_numpy().reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(trees.scores(values))], names=["doc_id", "score"])

    return described.mapInArrow(scored, "doc_id bigint, score double")
