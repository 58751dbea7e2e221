"""Toxicity scores from a weighted lexicon, matched by an Aho-Corasick automaton.

Texts are folded first: lower case, look-alike letters and digits to the Latin
letters they stand for, everything else to spaces. The lexicon holds beginnings of
words, and whole short words, that mark toxic documents in a labelled sample, weighted by their log-odds,
and exception phrases: a match with its next word that only clean documents have.
A text's matched weight, in total and for its length, gives the score through a
logistic curve fitted on the same sample.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from math import log

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.llm.annotate import annotate
from hirescope.llm.wordspans import slices

#: Look-alikes and the letters they stand for.
LOOK_ALIKES = {"а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ѕ": "s",
               "ј": "j", "к": "k", "м": "m", "т": "t", "в": "b", "н": "h", "α": "a", "ο": "o", "ι": "i",
               "ν": "v", "ρ": "p", "τ": "t", "κ": "k", "υ": "u", "ε": "e",
               "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
#: Letters in the beginning of a word. Words of two letters up to the shortest count whole.
SHORTEST, LONGEST = 4, 12
#: Least log-likelihood ratio of a lexicon entry, which a harmless word reaches about once
#: in 100,000, and least documents behind an exception.
LEAST_EVIDENCE = 20.0
LEAST_EXCEPTION = 3
_TABLE = {c: " " for c in range(128) if not chr(c).isalpha()} | {ord(a): b for a, b in LOOK_ALIKES.items()}
_WIDE = {c + 0xFEE0: chr(c).lower() for c in range(0x21, 0x7F) if chr(c).isalpha()}


def folded(text: str) -> str:
    """The text in lower case with look-alikes folded, between two spaces."""
    return f" {text.lower().translate(_TABLE | _WIDE if 'ａ' <= max(text, default='') else _TABLE)} "


def entries(text: str) -> set[str]:
    """What a text offers the lexicon: the beginnings of its words, and its short words
    with the space after them."""
    words = set(folded(text).split())
    return ({w[:n] for w in words for n in range(SHORTEST, min(LONGEST, len(w)) + 1)}
            | {f"{w} " for w in words if 2 <= len(w) < SHORTEST})


@dataclass(frozen=True)
class Lexicon:
    """Weights of :func:`entries`, exception phrases, and the logistic curve's
    coefficients for (1, total weight, weight for the length)."""
    weights: dict[str, float]
    exceptions: frozenset[str] = frozenset()
    curve: tuple[float, float, float] = (-3.0, 1.0, 1.0)
    automaton: ahocorasick.Automaton | None = field(default=None, compare=False)

    def ready(self) -> Lexicon:
        """With its automaton, which each worker builds once."""
        return _built(tuple(self.weights.items()), self.exceptions, self.curve)

    def matches(self, text: str) -> Iterator[tuple[float, str]]:
        """Weight and phrase (word and next word) of each match in a folded text."""
        if not len(self.automaton):
            return
        for end, (size, weight) in self.automaton.iter(text):
            start = end - size + 1
            stop = text.find(" ", start)
            following = text[stop:stop + 64].lstrip()
            phrase = f"{text[start:stop]} {following.partition(' ')[0]}"
            if phrase not in self.exceptions:
                yield weight, phrase

    def strength(self, text: str) -> tuple[float, float]:
        """Total matched weight, and that weight for a hundred characters, both as logs."""
        text = folded(text)
        total = sum(weight for weight, _ in self.matches(text))
        return float(np.log1p(total)), float(np.log1p(100 * total / len(text)))

    def scores(self, texts: list[str | None]) -> np.ndarray:
        found = np.array([(1.0, *self.strength(text or "")) for text in texts]).reshape(-1, 3)
        return 1 / (1 + np.exp(-np.clip(found @ np.array(self.curve), -30, 30)))


@lru_cache(maxsize=4)
def _built(weights: tuple, exceptions: frozenset[str], curve: tuple) -> Lexicon:
    automaton = ahocorasick.Automaton()
    for start, weight in weights:
        automaton.add_word(" " + start, (len(start), weight))
    if weights:
        automaton.make_automaton()
    return Lexicon(dict(weights), exceptions, curve, automaton)


def choose(counts: list[tuple[str, int, int]], toxic: int, clean: int) -> dict[str, float]:
    """Lexicon weights from ``(beginning, toxic documents, clean documents)``: entries with
    enough evidence, each as long as its documents allow, none within another."""
    def evidence(a: int, b: int) -> float:
        expected = (a + b) * toxic / (toxic + clean), (a + b) * clean / (toxic + clean)
        return 2 * sum(x * log(x / e) for x, e in zip((a, b), expected) if x)

    strong = {t: (a, b) for t, a, b in counts if a * clean > 8 * b * toxic and evidence(a, b) >= LEAST_EVIDENCE}
    longer = {t[:-1] for t, (a, _) in strong.items() if a >= 0.95 * strong.get(t[:-1], (a * 2, 0))[0]}
    kept: dict[str, float] = {}
    for term in sorted(strong.keys() - longer, key=lambda t: (len(t), t)):
        if not any(term[:n] in kept for n in range(SHORTEST, len(term))):
            a, b = strong[term]
            kept[term] = log((a + 0.5) / (toxic + 1)) - log((b + 0.5) / (clean + 1))
    return kept


def fit_curve(features: np.ndarray, labels: np.ndarray) -> tuple[float, float, float]:
    """Logistic coefficients by Newton's method, with a small ridge penalty."""
    x = np.column_stack([np.ones(len(features)), features])
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        ridge = np.diag([1e-3, 1e-1, 1e-1])
        beta += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (labels - p) - ridge @ beta)
    return tuple(beta.tolist())


def learn_lexicon(sample: DataFrame) -> Lexicon:
    """A lexicon from ``sample(text, label)``, with label 1 for toxic texts. A sample
    without both labels gives an empty lexicon, which scores every text alike."""
    sizes = {row["label"]: row["count"] for row in sample.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return Lexicon({})

    def beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            counts = Counter(), Counter()
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
                counts[label].update(entries(text))
            terms = list(counts[0].keys() | counts[1].keys())
            yield pa.record_batch([pa.array(terms, pa.string()), *(
                pa.array([counts[label][t] for t in terms], pa.int64()) for label in (1, 0))], ["term", "a", "b"])

    counts = (sample.mapInArrow(beginnings, "term string, a long, b long").groupBy("term")
              .agg(F.sum("a").alias("a"), F.sum("b").alias("b"))
              .where(f"a >= 3 AND a * {clean}L > 8 * b * {toxic}L"))
    lexicon = Lexicon(choose([tuple(r) for r in counts.collect()], toxic, clean))

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = lexicon.ready()
        for batch in slices(batches, "text"):
            rows = [(phrase, label) for text, label in zip(batch.column("text").to_pylist(),
                                                           batch.column("label").to_pylist())
                    for phrase in {p for _, p in own.matches(folded(text))}]
            yield pa.record_batch([pa.array([r[0] for r in rows], pa.string()),
                                   pa.array([r[1] for r in rows], pa.int32())], ["phrase", "label"])

    harmless = (sample.mapInArrow(phrases, "phrase string, label int").groupBy("phrase")
                .agg(F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("all"))
                .where(f"toxic = 0 AND all >= {LEAST_EXCEPTION}").select("phrase"))
    lexicon = Lexicon(lexicon.weights, frozenset(r[0] for r in harmless.collect()))

    def strengths(batch: pa.RecordBatch) -> list[pa.Array]:
        own = lexicon.ready()
        found = np.array([own.strength(t) for t in batch.column("text").to_pylist()]).reshape(-1, 2)
        return [pa.array(found[:, 0]), pa.array(found[:, 1])]

    found = annotate(sample, strengths, "total double, dense double", drop=("text",)).toPandas()
    return Lexicon(lexicon.weights, lexicon.exceptions,
                   fit_curve(found[["total", "dense"]].to_numpy(), found["label"].to_numpy()))


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1, over whole texts. NULL counts as empty; repeated
    rows are scored alike."""
    return annotate(docs, lambda batch: [pa.array(lexicon.ready().scores(batch.column("text").to_pylist()))],
                    "score double")
