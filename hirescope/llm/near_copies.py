"""Near-duplicate documents by an inverted join over MinHash coordinates.

Every distinct shingle set gets MinHash values, ``COORDINATES`` or more, and is
posted under each (coordinate, value) pair. A pair of sets is retained when enough
coordinates collide; :func:`matching` derives how many from the similarity.
Counting is kept small in three ways:

* values that one set alone holds are skipped, and sets left with fewer than
  that many shared values drop out;
* a set is listed under its rarest shared values only, as many as are needed for
  two sets with enough collisions to meet (prefix); frequent values are
  skipped unless a set has nothing else;
* a long list is dealt into tiles, and a tile returns a spanning forest of its
  retained pairs instead of the pairs.

The forests join sets into families. Within a family the full shingle sets
decide: links are pairs of Jaccard similarity at or above the threshold, again
returned as spanning forests, whose components are those of all the links.
A pair exactly at the threshold fails to be retained at most ``MISSED`` of the time:
5 times in a million at similarity 0.85, and twice in a million at 0.80.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, comb, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm.graph import connected_components, local_roots, sorted_groups, tiles
from hirescope.llm.sieve import sift
from hirescope.llm.wordspans import (NON_SPACE, mix, shingle_hashes, slices, span_hashes, spans,
                                     text_bytes)
from hirescope.workspace import new_run_dir

COORDINATES = 20
#: Largest share of pairs exactly at the threshold that may go unnoticed.
MISSED = 1e-5
TILE = 1024
#: Shingles of a set that counts as one member of a tile.
USUAL = 1000


def matching(percent: int) -> tuple[int, int]:
    """How many coordinates to compute, and how many must collide, so that a pair of
    ``percent`` per cent similarity is missed at most ``MISSED`` of the time: collisions
    are binomial. Low similarities need more coordinates than ``COORDINATES``."""
    if not 1 <= percent <= 100:
        raise ValueError(f"percent must be from 1 to 100, not {percent}")
    if percent == 100:
        return COORDINATES, COORDINATES
    share = percent / 100
    total = max(COORDINATES, ceil(log(MISSED) / log(1 - share)))
    missed, matches = (1 - share) ** total, 1
    while (missed := missed + comb(total, matches) * share ** matches * (1 - share) ** (total - matches)) <= MISSED:
        matches += 1
    return total, matches


def _sets(batch: pa.RecordBatch, words: int) -> list[np.ndarray]:
    data, offsets = text_bytes(batch.column("text"))
    starts, ends, first = spans(data, offsets, NON_SPACE)
    hashes = span_hashes(data, starts, ends)
    return [shingle_hashes(hashes[a:b], words) for a, b in zip(first[:-1], first[1:])]


def signatures(docs: DataFrame, words: int, coordinates: int = COORDINATES) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: set size, a 128-bit key of the shingle
    set (NULL when empty) and its MinHash values."""
    seeds = mix(np.arange(1, coordinates + 1, dtype=np.uint64)) | np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sizes, keys, others, values = [], [], [], []
            for shingles in _sets(batch, words):
                sizes.append(len(shingles))
                if not len(shingles):
                    keys.append(None), others.append(None), values.append(None)
                    continue
                keys.append(int(np.bitwise_xor.reduce(mix(shingles)).view(np.int64)))
                others.append(int(np.add.reduce(mix(shingles ^ seeds[0])).view(np.int64)))
                least = np.full(coordinates, np.iinfo(np.uint64).max, np.uint64)
                for start in range(0, len(shingles), 8192):
                    hashed = shingles[start:start + 8192, None] * seeds
                    np.minimum(least, hashed.min(axis=0), out=least)
                values.append((least >> np.uint64(32)).astype(np.uint32).view(np.int32))
            yield pa.record_batch([
                batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()),
                pa.array(keys, pa.int64()), pa.array(others, pa.int64()),
                pa.array(values, pa.list_(pa.int32()))],
                ["doc_id", "text_key", "n_shingles", "set_key", "set_key2", "coordinates"])

    keyed = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
    return keyed.mapInArrow(sign, "doc_id long, text_key long, n_shingles long, set_key long, "
                                  "set_key2 long, coordinates array<int>")


def _families(sets: DataFrame, coordinates: int, matches: int) -> DataFrame:
    """``(a, b)``: sets joined by retained pairs, as spanning forests."""
    posts = sets.select("set_id", F.posexplode("coordinates").alias("coordinate", "value"))
    shared = (posts.groupBy("coordinate", "value").agg(F.count(F.lit(1)).alias("size"))
              .where("size > 1"))
    prefix = (posts.join(shared, ["coordinate", "value"])
              .groupBy("set_id")
              .agg(F.array_sort(F.collect_list(F.struct("size", "coordinate", "value"))).alias("posts"))
              .where(F.size("posts") >= matches)
              .join(sets.select("set_id", "coordinates"), "set_id")
              .select("set_id", "coordinates",
                      F.explode(F.slice("posts", F.lit(1), F.size("posts") - (matches - 1))).alias("post"))
              .select("set_id", "coordinates", "post.*"))
    keys = ["coordinate", "value", "low", "high"]
    dealt = tiles(prefix, F.col("size"), "set_id", TILE).drop("size", "block")

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, keys):
            if len(group) < 2:
                continue
            ids = group.column("set_id").to_numpy()
            values = group.column("coordinates").combine_chunks().flatten().to_numpy()
            values = values.reshape(len(ids), coordinates)
            hits = np.zeros((len(ids), len(ids)), np.uint8 if coordinates < 256 else np.uint16)
            for k in range(coordinates):
                hits += values[:, k, None] == values[None, :, k]
            yield _forest(ids, hits >= matches)

    return (dealt.repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(merge, "a long, b long").distinct())


def _forest(ids: np.ndarray, linked: np.ndarray) -> pa.RecordBatch:
    """Every id with the smallest id that its links reach. Tiles that see the same
    group return the same rows."""
    roots = local_roots(linked)
    least = ids.copy()
    np.minimum.at(least, roots, ids)
    joined = ids != least[roots]
    return pa.record_batch([pa.array(ids[joined]), pa.array(least[roots][joined])], ["a", "b"])


def _confirmed(docs: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """``(a, b)``: spanning forests of the links that full shingle sets confirm
    within each family of ``members(set_id, doc_id, text_key, family, size)``. Only texts
    that may be members are shuffled."""
    keys = ["family", "low", "high"]
    key = F.xxhash64("doc_id", "text_key")
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
    texts = sift(texts, key, members.select(key.alias("key")))[1].join(members, ["doc_id", "text_key"])

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.record_batch([batch.column("set_id"), batch.column("family"),
                                   batch.column("size"),
                                   pa.array([s.tobytes() for s in _sets(batch, words)], pa.binary())],
                                  ["set_id", "family", "size", "shingles"])

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, keys):
            if len(group) < 2:
                continue
            ids = group.column("set_id").to_numpy()
            shingles = [np.frombuffer(s, np.uint64) for s in group.column("shingles").to_pylist()]
            yield _forest(ids, similar(shingles, percent))

    sets = texts.mapInArrow(full, "set_id long, family long, size long, shingles binary")
    return (tiles(sets, F.col("size"), "set_id", TILE).drop("size", "block")
            .repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(confirm, "a long, b long").distinct())


def similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the given sets overlap in at least ``percent`` per cent of their
    union, from exact intersection sizes."""
    sizes = np.array([len(s) for s in sets])
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = held[column] > 1
    row, column = np.repeat(np.arange(len(sets)), sizes)[shared], column[shared]
    column = np.unique(column, return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [first, first + width])
        holds = np.zeros((len(sets), width), np.float32)
        holds[row[a:b], column[a:b] - first] = 1
        both += holds @ holds.T
    both = both.astype(np.int64)
    return 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)


def near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (smallest
    document reachable over links, itself included), ``kept`` and ``text_key`` (hash
    of the text, which tells apart rows that repeat an id).

    Two documents are linked when their sets of ``words``-word shingles (white
    space separates words, A-Z are lower-cased, a shorter text is one shingle)
    overlap in at least ``percent`` per cent of their union. Empty and NULL texts
    have no shingles and no links. Rows that repeat a ``doc_id`` are one document,
    linked by any of its texts. A row without ``doc_id`` has no component and is
    kept. An empty table gives no rows.
    """
    spark: SparkSession = docs.sparkSession
    coordinates, matches = matching(percent)
    folder = new_run_dir(spark, "near-copies")
    signatures(docs, words, coordinates).write.parquet(f"{folder}/signatures")
    rows = spark.read.parquet(f"{folder}/signatures")
    usable = rows.where("doc_id IS NOT NULL AND n_shingles > 0")
    (usable.groupBy("set_key", "set_key2")
     .agg(F.min(F.struct("doc_id", "text_key", "coordinates")).alias("least"), F.first("n_shingles").alias("n_shingles"))
     .select("set_key", "set_key2", "n_shingles", F.col("least.doc_id").alias("first_doc"),
             F.col("least.text_key").alias("text_key"), F.xxhash64("set_key", "set_key2").alias("set_id"),
             F.col("least.coordinates").alias("coordinates"))
     .write.parquet(f"{folder}/sets"))
    sets = spark.read.parquet(f"{folder}/sets")
    families = connected_components(_families(sets, coordinates, matches))
    families = families.join(sets.select(F.col("set_id").alias("node"), F.col("first_doc").alias("doc_id"),
                                         "text_key", "n_shingles"), "node")
    # Large sets count for several, so that a tile is bounded in shingles too.
    sizes = families.groupBy("component").agg(F.greatest(
        F.count(F.lit(1)), F.ceil(F.sum("n_shingles") / USUAL)).alias("size"))
    (families.join(sizes, "component")
     .select(F.col("node").alias("set_id"), F.col("component").alias("family"), "size",
             "doc_id", "text_key")
     .write.parquet(f"{folder}/members"))
    links = _confirmed(docs, spark.read.parquet(f"{folder}/members"), words, percent)
    first = sets.select("set_id", "first_doc")
    between = (links.join(first.toDF("a", "doc_a"), "a").join(first.toDF("b", "doc_b"), "b")
               .select(F.col("doc_a").alias("a"), F.col("doc_b").alias("b")))
    labelled = rows.join(sets.select("set_key", "set_key2", "first_doc"),
                         ["set_key", "set_key2"], "left")
    versions = (labelled.groupBy("doc_id").agg(F.min("first_doc").alias("b"),
                                               F.collect_set("first_doc").alias("firsts"))
                .where("doc_id IS NOT NULL AND size(firsts) > 1")
                .select(F.explode("firsts").alias("a"), "b"))
    components = connected_components(between.union(versions))
    component = F.least(F.coalesce("component", "first_doc", "doc_id"), "doc_id")
    return (labelled.join(components.withColumnRenamed("node", "first_doc"), "first_doc", "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), component))
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True)).alias("kept"),
                    "text_key"))
