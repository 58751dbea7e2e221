"""Text quality by a generalised additive model with pairwise interactions.

A text's features are binned; the score is the logistic of a sum of table
entries, one table per feature and one per chosen pair of features. The tables are
learned by cyclic boosting: each round fits one shallow tree on one feature's
residuals and adds its leaves to that feature's table, feature after feature; then
the pairs that explain most of the remaining residuals get two-way trees.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from hirescope.llm.annotate import annotate
from hirescope.llm.wordspans import (ALPHANUMERIC, NON_SPACE, byte_class, mix, span_hashes, spans, text_bytes)

FEATURES = ("words", "characters_per_word", "upper_case", "digits", "marks", "bars", "exclamations",
            "white_space", "marks_in_word_ends", "distinct_words", "commonest_word", "repeated_triples",
            "words_per_line", "distinct_lines")
BINS = 32
ROUNDS = 150
PAIRS = 6
RATE = 0.15

_UPPER = byte_class(bytes(range(65, 91)))
_DIGITS = byte_class(bytes(range(48, 58)))
_SPACE = ~NON_SPACE
_MARKS = ~ALPHANUMERIC & ~_SPACE & ~byte_class(b".,'\"-()")
_NOT_NEWLINE = ~byte_class(b"\n")


def features(column: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text, over whole texts; NULL counts as empty."""
    data, offsets = text_bytes(column)
    size = np.maximum(np.diff(offsets), 1)

    def share(members: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(members[data])])[offsets]) / size

    starts, ends, first = spans(data, offsets, NON_SPACE)
    words = span_hashes(data, starts, ends)
    opens, closes, first_line = spans(data, offsets, _NOT_NEWLINE)
    lines = span_hashes(data, opens, closes)
    marked = np.concatenate([[0], np.cumsum(_MARKS[data[ends - 1]])])
    triples = mix(words[:-2] * np.uint64(3) + mix(words[1:-1] * np.uint64(5) + mix(words[2:])))
    counts, spread = np.diff(first), np.zeros((len(column), 4))
    for row, (a, b, c, d) in enumerate(zip(first[:-1], first[1:], first_line[:-1], first_line[1:])):
        if b > a:
            uses = np.unique(words[a:b], return_counts=True)[1]
            three = triples[a:max(a, b - 2)]
            spread[row] = (len(uses) / np.sqrt(b - a), uses.max() / (b - a),
                           1 - len(np.unique(three)) / max(1, len(three)), len(np.unique(lines[c:d])) / (d - c))
    some = np.maximum(counts, 1)
    return np.column_stack([
        np.log1p(counts), np.diff(offsets) / some, share(_UPPER), share(_DIGITS), share(_MARKS),
        share(byte_class(b"|")), share(byte_class(b"!")), share(_SPACE),
        (marked[first[1:]] - marked[first[:-1]]) / some, spread[:, 0], spread[:, 1], spread[:, 2],
        np.log1p(counts / np.maximum(np.diff(first_line), 1)), spread[:, 3]])


@dataclass(frozen=True)
class AdditiveModel:
    base: float
    edges: list[np.ndarray]
    tables: np.ndarray
    pairs: dict[tuple[int, int], np.ndarray]

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, values[:, k], "right") for k, e in enumerate(self.edges)])

    def scores(self, values: np.ndarray) -> np.ndarray:
        at = self.bins(values)
        total = self.base + self.tables[np.arange(at.shape[1]), at].sum(axis=1)
        for (i, j), table in self.pairs.items():
            total += table[at[:, i], at[:, j]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _leaf(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient / (weight + 1.0)


def _shallow_tree(gradient: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """Leaf values per bin of the best tree over one feature's bins."""
    if depth and len(gradient) > 1:
        g, w = np.cumsum(gradient), np.cumsum(weight)
        gain = g[:-1] ** 2 / (w[:-1] + 1) + (g[-1] - g[:-1]) ** 2 / (w[-1] - w[:-1] + 1)
        cut = int(np.argmax(gain)) + 1
        if gain[cut - 1] > g[-1] ** 2 / (w[-1] + 1) + 1e-6:
            return np.concatenate([_shallow_tree(gradient[:cut], weight[:cut], depth - 1),
                                   _shallow_tree(gradient[cut:], weight[cut:], depth - 1)])
    return np.full(len(gradient), _leaf(gradient.sum(), weight.sum()))


def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and leaf values of the best tree with one cut in each of two features."""
    def parts(x: np.ndarray) -> list[np.ndarray]:
        c = x.cumsum(0).cumsum(1)
        low = c[:-1, :-1]
        left, top, all_ = c[:-1, -1:] - low, c[-1:, :-1] - low, c[-1, -1]
        return [low, left, top, all_ - low - left - top]
    g, w = parts(gradient), parts(weight)
    gain = sum(a ** 2 / (b + 1) for a, b in zip(g, w))
    i, j = np.unravel_index(np.argmax(gain), gain.shape)
    values = np.zeros_like(gradient)
    for (rows, columns), a, b in zip(((slice(i + 1), slice(j + 1)), (slice(i + 1), slice(j + 1, None)),
                                      (slice(i + 1, None), slice(j + 1)),
                                      (slice(i + 1, None), slice(j + 1, None))), g, w):
        values[rows, columns] = _leaf(a[i, j], b[i, j])
    return float(gain[i, j]), values


def fit(values: np.ndarray, labels: np.ndarray) -> AdditiveModel:
    """The model for a sample's features and 0/1 labels. A sample without both labels
    gives a model that scores every text by the share of label 1 (0.5 for no rows)."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    edges = [np.unique(np.quantile(values[:, k], np.linspace(0, 1, BINS + 1)[1:-1])) if len(values)
             else np.zeros(0) for k in range(len(FEATURES))]
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, np.zeros((len(FEATURES), BINS)), {})
    if not 0 < labels.sum() < len(labels):
        return model
    at, total = model.bins(values), np.full(len(labels), model.base)

    def residuals() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(ROUNDS):
        for k in range(len(FEATURES)):
            gradient, weight = (np.bincount(at[:, k], x, BINS) for x in residuals())
            step = RATE * _shallow_tree(gradient, weight)
            model.tables[k] += step
            total += step[at[:, k]]

    def two_way(i: int, j: int) -> tuple[float, np.ndarray]:
        return _quadrants(*(np.bincount(at[:, i] * BINS + at[:, j], x, BINS * BINS).reshape(BINS, BINS)
                            for x in residuals()))

    chosen = sorted(combinations(range(len(FEATURES)), 2), key=lambda p: -two_way(*p)[0])[:PAIRS]
    model.pairs.update({pair: np.zeros((BINS, BINS)) for pair in chosen})
    for _ in range(ROUNDS // 3):
        for i, j in chosen:
            step = RATE * two_way(i, j)[1]
            model.pairs[i, j] += step
            total += step[at[:, i], at[:, j]]
    return model


def learn_quality(sample: DataFrame) -> AdditiveModel:
    """A model from ``sample(text, label)``, a bounded sample, with label 1 for good texts.
    Only features and labels reach the driver."""
    found = annotate(sample, lambda batch: [pa.array(list(features(batch.column("text"))), pa.list_(pa.float64()))],
                     "features array<double>", drop=("text",)).toPandas()
    values = np.stack(found["features"].tolist()) if len(found) else np.zeros((0, len(FEATURES)))
    return fit(values, found["label"].to_numpy(dtype=np.int64))


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1, over whole texts. NULL counts as empty."""
    return annotate(docs, lambda batch: [pa.array(model.scores(features(batch.column("text"))))], "score double")
