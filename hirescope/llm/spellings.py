"""Groups spelling variants of a corpus's words by finite-state composition.

Two words are near if one inserted, deleted or replaced letter turns one into the
other. Such words share their first or their last half, so the vocabulary is split
by halves: each half is an initial state, and a task holds the rest of its words
in a minimised acceptor. Composing the acceptor with a one-edit transducer and
with itself walks pairs of states: both read the same letters, part at one edit
and then must agree again. Where both reach the same state, everything it accepts
ends both words alike, so all these pairs are read off at once.

Only each word's number of near words and its best one leave a task, never the
pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.llm.graph import tiles
from hirescope.llm.wordspans import (byte_class, lower_ascii, mix, slices, span_hashes, spans, strings,
                                     text_bytes)
from hirescope.workspace import new_run_dir

#: Words of one half that meet in one task, and words that a task composes at a time.
TILE, TOGETHER = 100_000, 200_000
_SLICE = 4 << 20
#: ASCII letters and the first byte of U+00C0 to U+00FF in UTF-8.
_LETTERS = byte_class(bytes([*range(65, 91), *range(97, 123), 0xC3]))


def letter_runs(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes with A-Z lower-cased; start, end and number of letters of each
    maximal run of A-Z, a-z and U+00C0 to U+00FF; and the index of each text's first
    run (with the number of runs last)."""
    data, offsets = text_bytes(column)
    accented = data == 0xC3
    marked = data.copy()
    marked[1:][accented[:-1]] = 0xC3
    starts, ends, first = spans(marked, offsets, _LETTERS)
    pairs = np.concatenate([[0], np.cumsum(accented)])
    return lower_ascii(data), starts, ends, ends - starts - pairs[ends] + pairs[starts], first


def count_words(docs: DataFrame, least_letters: int = 1) -> DataFrame:
    """``(word, n)``: how often each lower-cased word of at least ``least_letters``
    letters occurs in ``docs(text)``. NULL and empty texts have no words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", _SLICE):
            data, starts, ends, letters, _ = letter_runs(batch.column("text"))
            starts, ends = starts[letters >= least_letters], ends[letters >= least_letters]
            _, example, n = np.unique(span_hashes(data, starts, ends), return_index=True, return_counts=True)
            yield pa.record_batch([strings(data, starts[example], ends[example]), pa.array(n)], ["word", "n"])

    return (docs.select("text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def group_spellings(docs: DataFrame, least_letters: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """One row per word of ``docs(text)`` with at least ``least_letters`` letters and
    ``least_count`` occurrences: ``word``, ``form`` (its most frequent near word, the
    first in code-point order among equals, if that is at least ``ratio`` times as
    frequent, else NULL), ``root`` (the last word reached by following forms, or the
    word itself), ``n`` (occurrences), ``n_near`` (near words) and ``form_n``.

    Repeated rows count as often as they occur. NULL texts, empty texts and an empty
    table have no words. ``least_letters`` is at least 2 and ``ratio`` above 1.
    """
    folder = new_run_dir(docs.sparkSession, "spellings")
    (count_words(docs, least_letters).where(F.col("n") >= least_count).write.parquet(f"{folder}/words"))
    words = docs.sparkSession.read.parquet(f"{folder}/words")
    near = (near_words(words, least_letters, ratio).groupBy("word")
            .agg(F.sum("near").alias("n_near"),
                 F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("less"), "form"))).alias("best")))
    found = words.join(near, "word", "left").select(
        "word", "best.form", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), (-F.col("best.less")).alias("form_n"))
    found.write.parquet(f"{folder}/forms")
    forms = docs.sparkSession.read.parquet(f"{folder}/forms")
    return (forms.join(roots(forms.where("form IS NOT NULL").select("word", "form")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for ``forms(word, form)`` without cycles: each pass doubles how far
    every word has been followed."""
    found = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = found.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = found.join(further, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")).checkpoint()
        found = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return found


def near_words(words: DataFrame, least_letters: int, ratio: int) -> DataFrame:
    """``(word, near, form, form_n)`` from ``words(word, n)``: numbers of near words to add
    up, and the best form in each part of the vocabulary, if any. Every near pair
    counts in exactly one part."""
    size = F.length("word")
    lengths = F.filter(F.array(size, size - 1), lambda k: k >= least_letters)
    posts = (words.select("word", "n", F.explode(lengths).alias("short"))
             .withColumn("half", F.floor(F.col("short") / 2).cast("int"))
             .withColumn("turned", F.explode(F.array(F.lit(False), F.lit(True))))
             .withColumn("read", F.when(F.col("turned"), F.reverse("word")).otherwise(F.col("word")))
             .select("word", "n", "short", F.when(F.col("turned"), F.col("word").substr(F.lit(1), F.col("half"))).alias("front"),
                     F.concat_ws(" ", F.col("read").substr(F.lit(1), F.col("half")), "short", "turned").alias("start"),
                     F.encode(F.col("read").substr(F.col("half") + 1, size), "ISO-8859-1").alias("rest")))
    held = posts.groupBy("start").agg(F.count(F.lit(1)).alias("held")).where("held > 1")
    dealt = (tiles(posts.join(held, "start"), F.col("held"), "word", TILE)
             .withColumn("start", F.concat_ws(" ", "start", "low", "high"))
             .select("start", "rest", "word", "n", "short", "front", "block", (F.col("low") != F.col("high")).alias("mixed")))

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, "start", TOGETHER):
            yield _near(group, ratio)

    return (dealt.repartition("start").sortWithinPartitions("start", "rest")
            .mapInArrow(compose, "word string, near long, form string, form_n long"))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, least: int) -> Iterator[pa.Table]:
    """Runs of at least ``least`` rows, the last one excepted, from batches sorted by
    ``key``; rows of equal key stay together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) > least:
            table = pa.Table.from_batches(held).combine_chunks()
            keys = table.column(key)
            changes = np.flatnonzero(pc.not_equal(keys.slice(1), keys.slice(0, len(keys) - 1)).to_numpy())
            if len(changes):
                yield table.slice(0, changes[-1] + 1).combine_chunks()
                held = table.slice(changes[-1] + 1).to_batches()
    if sum(map(len, held)):
        yield pa.Table.from_batches(held).combine_chunks()


def _near(group: pa.Table, ratio: int) -> pa.RecordBatch:
    starts = group.column("start")
    new = np.ones(len(group), bool)
    new[1:] = pc.not_equal(starts.slice(1), starts.slice(0, len(group) - 1)).to_numpy()
    a, b = one_edit_pairs(Acceptor.of(np.cumsum(new) - 1, group.column("rest").combine_chunks()))
    word, n = group.column("word").combine_chunks(), group.column("n").to_numpy()
    sizes, short = pc.utf8_length(word).to_numpy(), group.column("short").to_numpy()
    block, mixed = group.column("block").to_numpy(), group.column("mixed").to_numpy()
    # Longer words meet each other, and words with equal fronts meet, in another part.
    own = (np.minimum(sizes[a], sizes[b]) == short[a]) & (~mixed[a] | (block[a] != block[b]))
    a, b = a[own], b[own]
    front = group.column("front").combine_chunks()
    own = ~pc.fill_null(pc.equal(front.take(pa.array(a)), front.take(pa.array(b))), False).to_numpy(False)
    a, b = np.concatenate([a[own], b[own]]), np.concatenate([b[own], a[own]])
    place = np.empty(len(word), np.int64)
    place[pc.sort_indices(word).to_numpy()] = np.arange(len(word))
    fits = n[b] >= ratio * n[a]
    order = np.lexsort((place[b], -n[b], ~fits, a))
    a, b, fits = a[order], b[order], fits[order]
    rows, first, near = np.unique(a, return_index=True, return_counts=True)
    form = pa.array(b[first], mask=~fits[first])
    return pa.record_batch([word.take(pa.array(rows)), pa.array(near), word.take(form), pa.array(n).take(form)],
                           ["word", "near", "form", "form_n"])


@dataclass
class Acceptor:
    """A minimised acceptor of several sorted word lists, with one initial state each.

    ``node_*`` describe the places where both copies of the acceptor can be before
    any edit: a state and the first row that passes it. Transitions are sorted by
    ``state * 256 + letter``; letter 0 ends a word. ``before`` counts the words that a
    state accepts by earlier letters, so that adding it up gives a word's row.
    """

    node_state: np.ndarray
    node_row: np.ndarray
    keys: np.ndarray
    targets: np.ndarray
    before: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, lists: np.ndarray, words: pa.Array) -> Acceptor:
        data, offsets = text_bytes(words)
        data = np.append(data, np.uint8(0))
        rows, place = np.arange(len(lists)), lists
        initial = np.flatnonzero(np.diff(lists, prepend=-1))
        above, letters, lows, sizes = [np.full(len(initial), -1)], [np.zeros(len(initial), np.int64)], [initial], [
            np.diff(np.append(initial, len(lists)))]
        levels = [len(initial)]
        for depth in range(int(np.diff(offsets).max(initial=-1)) + 1):
            at = offsets[rows] + depth
            letter = np.where(at < offsets[rows + 1], data[np.minimum(at, len(data) - 1)], 0).astype(np.int64)
            new = np.ones(len(rows), bool)
            new[1:] = (place[1:] != place[:-1]) | (letter[1:] != letter[:-1])
            first = np.flatnonzero(new)
            above.append(place[first])
            letters.append(letter[first])
            lows.append(rows[first])
            sizes.append(np.diff(np.append(first, len(rows))))
            place = sum(levels) + np.cumsum(new) - 1
            levels.append(len(first))
            rows, place = rows[letter > 0], place[letter > 0]
        above, letter, low, size = map(np.concatenate, (above, letters, lows, sizes))
        # States that accept the same endings are one: compare them from the ends up.
        ending = np.zeros(len(above), np.uint64)
        stop = len(above)
        for count in reversed(levels[1:]):
            part = slice(stop - count, stop)
            ending[part] = mix(ending[part] + np.uint64(1))
            np.add.at(ending, above[part], mix(ending[part] ^ mix(letter[part].astype(np.uint64) + np.uint64(7))))
            stop -= count
        ending[:stop] = mix(ending[:stop] + np.uint64(1))
        _, example, state = np.unique(ending, return_index=True, return_inverse=True)
        chosen = np.zeros(len(above), bool)
        chosen[example] = True
        steps = np.flatnonzero((above >= 0) & chosen[above])
        keys = state[above[steps]] * 256 + letter[steps]
        order = np.argsort(keys)
        steps = steps[order]
        return cls(state, low, keys[order], state[steps], low[steps] - low[above[steps]], size[example])

    def steps(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All transitions of the states, as (index into ``states``, transition)."""
        low, high = np.searchsorted(self.keys, states * 256), np.searchsorted(self.keys, states * 256 + 256)
        return _ranges(low, high - low)


def _ranges(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers from each start on, with the index of their start."""
    of = np.repeat(np.arange(len(starts)), counts)
    return of, np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(starts, counts)


def one_edit_pairs(words: Acceptor) -> tuple[np.ndarray, np.ndarray]:
    """Rows of all pairs of words of one list that differ by exactly one edit, each pair once."""
    of, step = words.steps(words.node_state)
    letter = words.keys[step] % 256
    of, step = of[letter > 0], step[letter > 0]
    row, to = words.node_row[of] + words.before[step], words.targets[step]
    # One word has a letter more, or both have different letters next.
    ends = np.searchsorted(of, of, "right")
    here, other = _ranges(np.arange(1, len(of) + 1), ends - np.arange(1, len(of) + 1))
    a, b = np.concatenate([words.node_row[of], row[here]]), np.concatenate([row, row[other]])
    p, q = np.concatenate([words.node_state[of], to[here]]), np.concatenate([to, to[other]])
    found = []
    while len(a):
        same = p == q
        of, ahead = _ranges(np.zeros(same.sum(), np.int64), words.sizes[p[same]])
        found.append((a[same][of] + ahead, b[same][of] + ahead))
        a, b, p, q = (x[~same] for x in (a, b, p, q))
        of, step = words.steps(p)
        wanted = q[of] * 256 + words.keys[step] % 256
        match = np.minimum(np.searchsorted(words.keys, wanted), len(words.keys) - 1)
        both = words.keys[match] == wanted
        of, step, match = of[both], step[both], match[both]
        a, b, p, q = a[of] + words.before[step], b[of] + words.before[match], words.targets[step], words.targets[match]
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    a, b = (np.concatenate(x) for x in zip(*found))
    pairs = np.unique(np.minimum(a, b) * len(words.node_row) + np.maximum(a, b))
    return pairs // len(words.node_row), pairs % len(words.node_row)
