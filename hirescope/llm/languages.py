"""Language identification by averaged hashed subword embeddings.

A text's subwords are all runs of two to four bytes of its letters, word ends
included. Each is hashed to a row of an embedding table; their average goes through
a linear softmax. Both are trained together by stochastic gradient descent on a
bounded sample. Averaging and the linear layer commute, so that for scoring they
are folded into one table of subword votes per language.

A part of the sample is set aside to calibrate the scores and to choose the score
below which a prediction is rejected as uncertain.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.llm.annotate import annotate
from hirescope.llm.wordspans import ALPHANUMERIC, byte_class, lower_ascii, mix, text_bytes

#: Expected number of texts per language to learn from, at most, and most languages.
SAMPLE, MOST_LANGUAGES = 3_000, 200
#: Subwords of each such text, taken evenly over its whole length.
BAG = 256
BUCKETS, DIMENSIONS, SIZES = 1 << 15, 16, (2, 3, 4)
EPOCHS, LEAST_STEPS, BATCH, RATE = 6, 500, 32, 0.5
#: Share of right predictions among those that are not rejected.
TRUSTED = 0.99
UNKNOWN = "und"

_LETTERS = ALPHANUMERIC & ~byte_class(b"0123456789")
#: Odd factors, one per subword size; the highest bits of the product are the row.
_MULTIPLIERS = mix(np.arange(1, max(SIZES) + 1, dtype=np.uint64)) | np.uint64(1)
_SHIFT = np.uint64(65 - BUCKETS.bit_length())


@dataclass(frozen=True)
class LanguageModel:
    names: list[str] = field(default_factory=list)
    #: Votes of each subword for each language, and of every text.
    votes: np.ndarray = field(default_factory=lambda: np.zeros((0, BUCKETS), np.float32))
    base: np.ndarray = field(default_factory=lambda: np.zeros(0))
    least: float = 0.0

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Language, score and whether the score is high enough to trust, per text."""
        known = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(False)
        if not self.names:
            return pa.array([UNKNOWN] * len(texts)), np.zeros(len(texts)), np.zeros(len(texts), bool)
        found, first = subwords(texts)
        counts = np.diff(first)
        sums = np.zeros((len(texts), len(self.names)))
        some = np.flatnonzero(counts)
        for k, votes in enumerate(self.votes if len(some) else ()):
            sums[some, k] = np.add.reduceat(votes[found], first[some], dtype=np.float64)
        chances = softmax(sums / np.maximum(counts, 1)[:, None] + self.base)
        best, score = chances.argmax(axis=1), np.where(known, chances.max(axis=1), 0.0)
        names = pc.if_else(pa.array(known), pa.array(self.names).take(pa.array(best)), UNKNOWN)
        return names, score, known & (score >= self.least)


def softmax(values: np.ndarray) -> np.ndarray:
    powers = np.exp(values - values.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of all subwords, text by text, and the index of each text's first one
    (with their number last)."""
    padded = pc.binary_join_element_wise("", pc.fill_null(texts, ""), "   ", " ")
    data, offsets = text_bytes(padded)
    letters = _LETTERS[data]
    data = np.append(np.where(letters, lower_ascii(data), np.uint8(32)), np.zeros(4, np.uint8))
    starts = letters.copy()
    starts[:-1] |= letters[1:]
    at = np.flatnonzero(starts)
    window = np.zeros(len(at), np.uint64)
    rows = np.empty((len(at), len(SIZES)), np.uint16)
    for n in range(max(SIZES)):
        window |= data[at + n].astype(np.uint64) << np.uint64(8 * n)
        if n + 1 in SIZES:
            rows[:, SIZES.index(n + 1)] = (window * _MULTIPLIERS[n]) >> _SHIFT
    return rows.ravel(), np.searchsorted(at, offsets) * len(SIZES)


def bags(texts: pa.Array) -> np.ndarray:
    """``BAG`` subwords of each text, evenly spaced; texts without any give zeros."""
    found, first = subwords(texts)
    counts = np.diff(first)
    if not len(found):
        return np.zeros((len(texts), BAG), np.int32)
    places = first[:-1, None] + (np.arange(BAG) + 0.5) / BAG * counts[:, None]
    return np.where(counts[:, None] > 0, found[np.minimum(places.astype(np.int64), len(found) - 1)], 0).astype(np.int32)


def fit(samples: np.ndarray, labels: np.ndarray, names: list[str]) -> LanguageModel:
    """The model for bags of subwords and the index of each one's language in ``names``.
    Every fifth bag is only used to calibrate."""
    if not len(labels):
        return LanguageModel()
    random = np.random.default_rng(0)
    order = random.permutation(len(labels))
    samples, labels = samples[order], labels[order]
    aside = np.arange(len(labels)) % 5 == 4
    table = random.uniform(-1, 1, (BUCKETS, DIMENSIONS)) / DIMENSIONS
    layer, base = np.zeros((DIMENSIONS, len(names))), np.zeros(len(names))
    learn = np.flatnonzero(~aside)
    batches = -(-len(learn) // BATCH)
    steps = max(EPOCHS * batches, LEAST_STEPS)
    for step in range(steps):
        if step % batches == 0:
            random.shuffle(learn)
        rows = learn[step % batches * BATCH:][:BATCH]
        # Bags of all sizes, so that short texts are learned too.
        picked = samples[rows][:, random.choice(BAG, BAG >> random.integers(0, 6), replace=False)]
        average = table[picked].mean(axis=1)
        wrong = softmax(average @ layer + base)
        wrong[np.arange(len(rows)), labels[rows]] -= 1
        rate = RATE * (1 - step / steps)
        back = rate * wrong @ layer.T / picked.shape[1]
        layer -= rate * average.T @ wrong
        base -= rate * wrong.mean(axis=0)
        cells = picked[:, :, None] * DIMENSIONS + np.arange(DIMENSIONS)
        np.subtract.at(table.reshape(-1), cells.ravel(), np.broadcast_to(back[:, None, :], cells.shape).ravel())
    held, truth = (samples[aside], labels[aside]) if aside.any() else (samples, labels)
    logits = np.stack([table[bag].mean(axis=0) for bag in held]) @ layer + base
    heat = min(2.0 ** np.arange(-4, 4.25, 0.25), key=lambda t: -np.log(
        softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean())
    chances = softmax(logits / heat)
    return LanguageModel(names, (table @ layer / heat).T.astype(np.float32), base / heat,
                         least_score(chances.max(axis=1), chances.argmax(axis=1) == truth))


def least_score(scores: np.ndarray, right: np.ndarray) -> float:
    """The lowest score from which on at least ``TRUSTED`` of the predictions are right;
    above 1 if there is none."""
    order = np.argsort(-scores)
    enough = np.flatnonzero(np.cumsum(right[order]) >= TRUSTED * np.arange(1, len(order) + 1))
    return float(scores[order[enough[-1]]]) if len(enough) else 2.0


def learn_languages(docs: DataFrame, learn: Column | None = None) -> LanguageModel:
    """A model of the languages in ``docs(doc_id, text, lang)``, learned from rows with a
    language where ``learn`` holds: for each language all of them, or an even share of
    about ``SAMPLE`` picked by a hash of their id; of more than ``MOST_LANGUAGES``
    languages, the most frequent. Only bags of subwords reach the driver. Without such
    rows, every text is of unknown language."""
    docs = docs.where(F.col("lang").isNotNull() & (F.lit(True) if learn is None else learn))
    counts = docs.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MOST_LANGUAGES).collect()
    if not counts:
        return LanguageModel()
    names = [row["lang"] for row in counts]
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    picked = reduce(Column.__or__, [(F.col("lang") == row["lang"]) & (place < int(1e6 * min(1, SAMPLE / row["count"])))
                                    for row in counts])
    sample = docs.where(picked).select("text", "lang").where(F.col("text").rlike(r"\p{L}"))
    found = annotate(sample, lambda batch: [pa.array(list(bags(batch.column("text"))), pa.list_(pa.int32()))],
                     "bag array<int>", drop=("text",)).toArrow()
    samples = found.column("bag").combine_chunks().flatten().to_numpy().reshape(-1, BAG)
    return fit(samples, pc.index_in(found.column("lang"), pa.array(names)).to_numpy(), names)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``trusted`` (not rejected) from
    whole texts. NULL and texts without a letter are ``und``, with score 0. Every row
    gets its own result, repeated ones the same; an empty table gives no rows."""
    return annotate(docs, lambda batch: [pa.array(x) for x in model.predict(batch.column("text"))],
                    "lang_pred string, score double, trusted boolean")
