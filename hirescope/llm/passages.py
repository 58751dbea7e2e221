"""Benchmark passages in documents, by Wu-Manber search over words.

The patterns are all windows of ``WINDOW`` consecutive words of a benchmark item;
a shorter item is one window. A shift table over the hash of the last few words
tells how far a search position may jump; where it says 0, the bucket of windows
with that suffix is looked up, and a word-by-word comparison confirms a match.
Texts are cut into lanes that advance together, so a batch takes a few vector
steps for each jump.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.llm.annotate import annotate
from hirescope.llm.wordspans import ALPHANUMERIC, mix, span_hashes, spans, text_bytes
from hirescope.workspace import new_run_dir

WINDOW = 13
SUFFIX = 3
LANE = 512
_SLOTS = 20
#: Benchmark text that one search holds. A larger benchmark takes several passes, so
#: many of which run at a time.
BLOCK_BYTES, PASSES = 8 << 20, 4


def words_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts and the index of each text's first word."""
    data, offsets = text_bytes(column)
    starts, ends, first = spans(data, offsets, ALPHANUMERIC)
    return span_hashes(data, starts, ends), first


def _combined(words: np.ndarray, last: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` words that end at each position of ``last``."""
    total = np.full(len(last), size, np.uint64)
    for k in range(size - 1, -1, -1):
        total = mix(total + words[last - k])
    return total


class WindowSearch:
    """Finds all windows of ``size`` words that start at ``starts`` in ``flat``."""

    def __init__(self, flat: np.ndarray, starts: np.ndarray, items: np.ndarray, size: int):
        self.flat, self.size = flat, size
        self.suffix = min(SUFFIX, self.size)
        last = starts + size - 1
        self.shifts = np.full(1 << _SLOTS, self.size - self.suffix + 1, np.uint8)
        for back in range(self.size - self.suffix, -1, -1):
            self.shifts[self._slot(_combined(flat, last - back, self.suffix))] = back
        keys = _combined(flat, last, self.size)
        order = np.argsort(keys, kind="stable")
        self.items = items[order]
        self.keys, self.first = np.unique(keys[order], return_index=True)
        self.count = np.diff(np.append(self.first, len(order)))
        self.windows = starts[order[self.first]]
        self.suffixes = np.unique(_combined(flat, last, self.suffix))

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return hashes >> np.uint64(64 - _SLOTS)

    def find(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Last word positions and window numbers of all occurrences."""
        lanes = []
        ends = first[1:]
        begins = first[:-1] + self.size - 1
        counts = np.maximum(0, -(-(ends - begins) // LANE))
        row = np.repeat(np.arange(len(begins)), counts)
        step = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        at = begins[row] + step * LANE
        stop = np.minimum(at + LANE, ends[row])
        while len(at):
            shift = self.shifts[self._slot(_combined(words, at, self.suffix))]
            lanes.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            going = at < stop
            at, stop = at[going], stop[going]
        last = np.concatenate(lanes) if lanes else np.zeros(0, np.int64)
        last = last[_position(self.suffixes, _combined(words, last, self.suffix)) >= 0]
        window = _position(self.keys, _combined(words, last, self.size))
        last, window = last[window >= 0], window[window >= 0]
        same = np.ones(len(last), dtype=bool)
        for k in range(self.size):
            same &= words[last - (self.size - 1 - k)] == self.flat[self.windows[window] + k]
        return last[same], window[same]


def _position(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return np.where(ordered[at] == values, at, -1)


def searches(item_ids: list[str | None], texts: list[str | None]) -> tuple[list[str | None], list[WindowSearch]]:
    """One search for each window length that the items need."""
    words, first = words_of(pa.array(texts, pa.string()))
    counts = np.diff(first)
    found = []
    for size in np.unique(np.minimum(counts[counts > 0], WINDOW)).tolist():
        items = np.flatnonzero(np.minimum(counts, WINDOW) == size)
        windows = counts[items] - size + 1
        ahead = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
        found.append(WindowSearch(words, np.repeat(first[items], windows) + ahead, np.repeat(items, windows), size))
    return item_ids, found


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words inside any occurrence of a window) and
    ``items`` (ids of the ``benchmark(item_id, text)`` items with occurring windows, as
    sorted strings).

    Words are runs of digits, letters and non-ASCII characters, with A-Z
    lower-cased. NULL and empty texts have no words and no hits. An item without
    an id marks words but is not listed; items that share an id are one. An empty
    benchmark hits nothing.
    """
    context = docs.sparkSession.sparkContext
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    items = benchmark.select(F.col("item_id").cast("string"), "text").withColumn(
        "block", F.pmod(F.xxhash64("text"), F.lit(blocks)))
    found = docs.withColumns({"hits": F.lit(None).cast("binary"),
                              "items": F.array().cast("array<string>")})
    for block in range(blocks):
        rows = items.where(F.col("block") == block).select("item_id", "text").toPandas()
        held = context.broadcast(searches(*([None if x is None or x != x else x for x in rows[c]]
                                            for c in ("item_id", "text"))))
        found = annotate(found, lambda batch, held=held: _mark(batch, *held.value),
                         "hits binary, items array<string>, n_words long, n_hit long")
        if block % PASSES == PASSES - 1 and block + 1 < blocks:
            # Stored, so that the next passes do not hold these searches too.
            folder = f"{new_run_dir(docs.sparkSession, 'passages')}/marked"
            found.write.parquet(folder)
            found = docs.sparkSession.read.parquet(folder)
    return found.withColumn("items", F.array_sort(F.array_distinct("items"))).drop("hits")


def _mark(batch: pa.RecordBatch, names: list[str | None], finders: list[WindowSearch]) -> list[pa.Array]:
    words, first = words_of(batch.column("text"))
    edges, met = np.zeros(len(words) + 1, np.int64), []
    for finder in finders:
        last, window = finder.find(words, first)
        np.add.at(edges, last - finder.size + 1, 1)
        np.add.at(edges, last + 1, -1)
        count = finder.count[window]
        place = np.repeat(finder.first[window] - (np.cumsum(count) - count), count) + np.arange(count.sum())
        row = np.searchsorted(first, np.repeat(last, count), "right") - 1
        met.append(row * len(names) + finder.items[place])
    hit = np.cumsum(edges[:-1]) > 0
    items = batch.column("items").to_pylist()
    for pair in np.unique(np.concatenate(met)).tolist() if met else ():
        row, item = divmod(pair, len(names))
        if names[item] is not None:
            items[row].append(names[item])
    packed, counts = [], []
    for row, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
        own, earlier = hit[a:b], batch.column("hits")[row].as_py()
        if earlier is not None:
            own = own | np.unpackbits(np.frombuffer(earlier, np.uint8), count=b - a).astype(bool)
        packed.append(np.packbits(own).tobytes())
        counts.append(int(own.sum()))
    return [pa.array(packed, pa.binary()), pa.array(items, pa.list_(pa.string())),
            pa.array(np.diff(first)), pa.array(counts, pa.int64())]
