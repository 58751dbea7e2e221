"""Frequent phrases and their collocation scores, mined by partitioning.

A phrase that occurs ``support`` times in a language must reach its proportional
share of that in at least one shard of the texts. So each shard is mined
completely at its own lowered support, the union of what is frequent somewhere
gives the candidates, and a second pass counts these in all texts exactly. Shards
also report how many occurrences they may have kept back, so that candidates that
cannot reach the support are left out.

This runs twice: for words and pairs, then for longer phrases, which hold only
frequent pairs. Tasks know frequent phrases by a bitmap of their hashes, whose size
is bounded; a needless bit costs some counting and no correctness, since every
phrase counted is counted in all texts and in full text form.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from hirescope.llm.wordspans import (byte_class, gather, lower_ascii, mix, slices, span_hashes, spans, strings,
                                     text_bytes)
from hirescope.workspace import new_run_dir

LONGEST = 5
#: Words of a shard (a single longer text is a shard of its own), and most bits of a bitmap.
SHARD, MOST_BITS = 3_000_000, 28
_MARKS = byte_class(b".,;:!?\n\x0b\x0c\r")
_WORDS = ~_MARKS & ~byte_class(b" \t")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Shard:
    """Consecutive texts as words: their bytes, each word followed by a space, hashes, the
    language of each and whether the next word follows in the same piece of text."""

    text: np.ndarray
    starts: np.ndarray
    words: np.ndarray
    joined: np.ndarray
    lang: np.ndarray
    langs: list[str]
    weights: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> Shard:
        data, offsets = text_bytes(batch.column("text"))
        starts, ends, first = spans(data, offsets, _WORDS)
        coded = batch.column("lang").dictionary_encode()
        of_text = coded.indices.to_numpy()
        lang = np.repeat(of_text, np.diff(first)).astype(np.int16)
        marks = np.concatenate([[0], np.cumsum(_MARKS[data])])
        joined = np.zeros(len(starts), bool)
        joined[:-1] = marks[starts[1:]] == marks[ends[:-1]]
        joined[first[(first > 0) & (first <= len(starts))] - 1] = False
        sizes = ends - starts + 1
        text = gather(np.append(lower_ascii(data), np.uint8(32)), starts, sizes)
        places = np.cumsum(sizes)
        text[places - 1] = 32
        return cls(text, places - sizes, span_hashes(data, starts, ends), joined, lang,
                   coded.dictionary.to_pylist(), np.bincount(of_text, np.diff(offsets), len(coded.dictionary)))

    @classmethod
    def merged(cls, parts: list[Shard]) -> Shard:
        langs = sorted({name for part in parts for name in part.langs})
        places = [np.array([langs.index(name) for name in part.langs], np.int16) for part in parts]
        before = np.cumsum([0, *(len(part.text) for part in parts)])
        weights = np.zeros(len(langs))
        for place, part in zip(places, parts):
            weights[place] += part.weights
        return cls(np.concatenate([p.text for p in parts]),
                   np.concatenate([p.starts + b for p, b in zip(parts, before)]),
                   np.concatenate([p.words for p in parts]), np.concatenate([p.joined for p in parts]),
                   np.concatenate([place[p.lang] for place, p in zip(places, parts)]), langs, weights)

    def walk(self, longest: int, judge: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> None:
        """Calls ``judge(size, places, hashes)`` for phrases of 1, 2, ... words. It says which
        of them may be part of longer phrases."""
        at = np.arange(len(self.words))
        hashes = mix(self.words ^ np.array([lang_key(name) for name in self.langs], np.uint64)[self.lang])
        for size in range(1, longest + 1):
            if size > 1:
                go = here[at + 1] & self.joined[at]
                at = at[go]
                hashes = mix(hashes[go] * _FACTOR + self.words[at + size - 1])
            keep = judge(size, at, hashes)
            at, hashes = at[keep], hashes[keep]
            here = np.zeros(len(self.words) + 1, bool)
            here[at] = True

    def phrases(self, at: np.ndarray, size: int) -> pa.Array:
        ends = np.append(self.starts[1:], len(self.text)) - 1
        return strings(self.text, self.starts[at], ends[at + size - 1])


def lang_key(lang: str) -> int:
    return xxh3_64_intdigest(lang.encode())


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
    parts, words = [], 0
    for batch in slices(batches, "text"):
        parts.append(Shard.of(batch))
        words += len(parts[-1].words)
        if words >= SHARD:
            yield Shard.merged(parts)
            parts, words = [], 0
    if words:
        yield Shard.merged(parts)


@dataclass(frozen=True)
class HashBitmap:
    """Which values of the first ``bits`` bits of a hash occur."""

    bits: int
    data: np.ndarray

    @classmethod
    def of(cls, hashes: DataFrame) -> HashBitmap:
        """From ``hashes(hash)``: 16 bits or more for each, up to the limit."""
        bits = min(MOST_BITS, max(15, (16 * hashes.count()).bit_length()))
        place = F.shiftrightunsigned("hash", 64 - bits)
        parts = (hashes.select(F.shiftright(place, 15).alias("part"), place.bitwiseAND(F.lit(32767)).alias("bit"))
                 .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("map")).collect())
        data = np.zeros(1 << bits - 3, np.uint8)
        for part, found in parts:
            data[part * 4096:][:4096] = np.frombuffer(found, np.uint8)
        return cls(bits, data)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes >> np.uint64(64 - self.bits)
        return (self.data[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def frequent_phrases(docs: DataFrame, support: int) -> DataFrame:
    """``(lang, phrase, size, f)``: the exact number of occurrences ``f`` of every phrase of
    up to ``LONGEST`` words that occurs at least ``support`` times in its language; and, as
    the empty phrase of size 0, each language's number of words."""
    spark = docs.sparkSession
    folder = new_run_dir(spark, "phrases")
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    sizes = {row["lang"]: row["bytes"] or 0 for row in
             docs.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("bytes")).collect()}
    filters: dict[int, HashBitmap] = {}
    for low, high in ((1, 2), (3, LONGEST)):
        local = f"{folder}/local-{high}"
        _mine(docs, support, sizes, (low, high), filters).write.parquet(local)
        candidates = HashBitmap.of(_candidates(spark.read.parquet(local), support))
        filters |= {size: candidates for size in range(low, high + 1)}
        counted = _count(docs, (low, high), filters).groupBy("lang", "phrase", "size").agg(
            F.sum("f").alias("f"), F.max("hash").alias("hash")).where((F.col("f") >= support) | (F.col("size") == 0))
        counted.write.parquet(f"{folder}/frequent/{high}")
        if high == 2:
            frequent = spark.read.parquet(f"{folder}/frequent/2")
            filters = {size: HashBitmap.of(frequent.where(F.col("size") == size).select("hash")) for size in (1, 2)}
    return spark.read.parquet(f"{folder}/frequent/2", f"{folder}/frequent/{LONGEST}").drop("hash")


def _mine(docs: DataFrame, support: int, sizes: dict[str, int], wanted: tuple[int, int],
          filters: dict[int, HashBitmap]) -> DataFrame:
    """What each shard holds often enough: ``(lang, hash, f, spare)``, where ``spare`` is the
    largest number of occurrences that the shard does not report. It also reports that
    number for each of its languages, without a hash."""
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches):
            least = np.array([max(1, -int(-support * w // max(1, sizes[name]))) for name, w in
                              zip(shard.langs, shard.weights.astype(int).tolist())])
            keys = np.array([lang_key(name) for name in shard.langs], np.uint64).view(np.int64)
            found = [(keys, np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64), least - 1)]

            def judge(size: int, at: np.ndarray, hashes: np.ndarray) -> np.ndarray:
                if size < wanted[0]:
                    return shared.value[size].holds(hashes)
                _, first, back, counts = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
                lang = shard.lang[at[first]]
                often = counts >= least[lang]
                found.append((keys[lang[often]], hashes[first[often]].view(np.int64), counts[often], least[lang[often]] - 1))
                return often[back]

            shard.walk(wanted[1], judge)
            for part in found:
                yield pa.record_batch([pa.array(x, pa.int64()) for x in part], ["lang", "hash", "f", "spare"])

    return docs.mapInArrow(run, "lang long, hash long, f long, spare long")


def _candidates(local: DataFrame, support: int) -> DataFrame:
    """Hashes of phrases that may reach the support, given what shards kept back."""
    hidden = local.where("f = 0").groupBy("lang").agg(F.sum("spare").alias("hidden"))
    return (local.where("f > 0").groupBy("lang", "hash").agg(F.sum(F.col("f") - F.col("spare")).alias("sure"))
            .join(F.broadcast(hidden), "lang").where(F.col("sure") + F.col("hidden") >= support).select("hash"))


def _count(docs: DataFrame, wanted: tuple[int, int], filters: dict[int, HashBitmap]) -> DataFrame:
    """Occurrences in each shard of all phrases that pass the filters, and of all words."""
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in shards(batches):
            names, found = pa.array(shard.langs), []

            def judge(size: int, at: np.ndarray, hashes: np.ndarray) -> np.ndarray:
                keep = shared.value[size].holds(hashes)
                if size >= wanted[0]:
                    some, first, counts = np.unique(hashes[keep], return_index=True, return_counts=True)
                    at = at[keep][first]
                    found.append((names.take(pa.array(shard.lang[at])), shard.phrases(at, size),
                                  np.full(len(at), size), counts, some.view(np.int64)))
                return keep

            shard.walk(wanted[1], judge)
            if wanted[0] == 1:
                totals = np.bincount(shard.lang, minlength=len(names))
                found.append((names, pa.array([""] * len(names)), totals * 0, totals, totals * 0))
            for part in found:
                yield pa.record_batch([pa.array(x) for x in part], ["lang", "phrase", "size", "f", "hash"])

    return docs.mapInArrow(run, "lang string, phrase string, size long, f long, hash long")


def collocations(docs: DataFrame, support: int = 100, top: int = 2000) -> DataFrame:
    """The best phrases of two to five words in each language of ``docs(text, lang)``.

    A phrase occurs ``a`` times, its first words ``l`` times, the rest ``r`` times, among
    ``n`` words. ``score`` is 1000 * a * n / (l * r), rounded down, for the cut where it is
    lowest (the first of equal ones). Phrases with ``a`` below ``support`` are left out,
    and so are those that only occur within one longer phrase. Each language gives its
    first ``top`` by score, then ``a``, then phrase: ``lang``, ``rank``, ``phrase``, ``a``,
    ``l``, ``r``, ``n`` and ``score``.

    Texts of NULL language form the language ``und``. NULL and empty texts hold no words;
    repeated rows count as often as they occur. An empty table gives no rows.
    """
    found = frequent_phrases(docs, support)
    phrases = found.where("size > 0").select("lang", "phrase", "size", "f")
    words = found.where("size = 0").select("lang", F.col("f").alias("n"))
    split = F.split("phrase", " ")

    def joined(first: int | F.Column, count: F.Column) -> F.Column:
        return F.array_join(F.slice(split, first, count), " ")

    longer = phrases.where("size > 1")
    inner = longer.where("size > 2").select("lang", "f", F.explode(F.array(
        joined(1, F.col("size") - 1), joined(2, F.col("size") - 1))).alias("phrase"))
    left, right = (phrases.select("lang", F.col("phrase").alias(part), F.col("f").alias(part[0]))
                   for part in ("left", "right"))
    cuts = (longer.join(inner, ["lang", "phrase", "f"], "left_anti")
            .withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
            .select("lang", "phrase", F.col("f").alias("a"), "cut", joined(1, F.col("cut")).alias("left"),
                    joined(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("right"))
            .join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(F.broadcast(words), "lang"))
    wide = "CAST({} AS DECIMAL(19, 0))".format
    score = F.expr(f"({wide('1000 * a')} * {wide('n')}) DIV ({wide('l')} * {wide('r')})")
    scored = (cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
              .select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score"))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = F.pmod(F.xxhash64("phrase"), F.lit(64))
    ahead = (scored.withColumn("part", part)
             .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top))
    return (ahead.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
            .where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
