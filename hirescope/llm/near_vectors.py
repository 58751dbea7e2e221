"""Near-duplicate embeddings by a subspace pigeonhole join.

Unit vectors are rotated and split into ``BLOCKS`` subspaces. Two vectors of
cosine ``c`` are at squared distance ``2 - 2c``, so in at least one block they are
no further apart than that block's proportional share. Each block is a range
join: vectors are posted in slabs along the block's first axis, twice as wide as the
block's radius, and again in the next slab if they are within the radius of it, so
any two within the radius meet in exactly one slab. There, a strip of rows at a
time, the block's own coordinates are compared in single precision. The few pairs
within the block's budget are verified by their full cosine in double precision, and
counted in their first such block only.

Slabs are dealt into bounded tiles. A tile returns link counts and a spanning
forest of its links, never the pairs. Equal vectors are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.llm.graph import connected_components, sorted_groups, tiles
from hirescope.workspace import new_run_dir

BLOCKS = 4
TILE, STRIP = 8192, 256
_SLACK, _SINGLE = 1e-9, 1e-5


@lru_cache(maxsize=4)
def rotation(size: int) -> np.ndarray:
    """A fixed random rotation, so that no block holds more of the vectors' spread."""
    return np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))[0]


def _unit(column: pa.Array, size: int) -> np.ndarray:
    vectors = column.flatten().to_numpy().reshape(-1, size)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _blocks(size: int) -> list[slice]:
    edges = np.linspace(0, size, min(BLOCKS, size) + 1).astype(int).tolist()
    return [slice(a, b) for a, b in zip(edges[:-1], edges[1:])]


def _budgets(size: int, cosine: float) -> list[float]:
    return [(2 - 2 * cosine) * (b.stop - b.start) / size + _SLACK for b in _blocks(size)]


def near_vectors(vectors: DataFrame, cosine: float) -> DataFrame:
    """Per row of ``vectors(vec_id, embedding, label)``: ``vec_id``, ``n_links`` (other
    vectors of its label at a cosine of at least ``cosine``), ``component_id`` (smallest
    id reachable over links, itself included) and ``kept``.

    NULL labels, and vectors that are NULL, empty, zero or hold NULL or non-finite
    components, have no links; vectors of different lengths are not compared.
    Exact repeats of a row count as one vector. A row without ``vec_id`` has no
    component and is kept. An empty table gives no rows.
    """
    folder = new_run_dir(vectors.sparkSession, "vectors")
    rows = vectors.select(F.col("vec_id").cast("long"), F.xxhash64(F.col("label").cast("string")).alias("label"),
                          F.col("embedding").cast("array<double>").alias("embedding"),
                          (F.col("label").isNotNull() & F.col("vec_id").isNotNull()).alias("labelled"))
    sound = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(
        "embedding", lambda x: x != 0)
    rows = rows.withColumns({
        "key": F.when(F.col("labelled") & F.coalesce(sound, F.lit(False)), F.xxhash64("label", "embedding")),
        "key2": F.xxhash64(F.lit(1), "embedding")})
    (rows.where("key IS NOT NULL").groupBy("vec_id", "key", "key2")
     .agg(F.first("label").alias("label"), F.first("embedding").alias("embedding"))
     .groupBy("key", "key2")
     .agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"),
          F.first("label").alias("label"), F.first("embedding").alias("embedding"))
     .write.parquet(f"{folder}/points"))
    points = vectors.sparkSession.read.parquet(f"{folder}/points")
    _links(points, cosine).write.parquet(f"{folder}/links")
    links = vectors.sparkSession.read.parquet(f"{folder}/links")
    counts = links.where("n > 0").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("others"))
    components = connected_components(links.where("n = 0").select("a", "b"))
    found = (points.select("key", "key2", "node", "copies").join(counts, "node", "left")
             .join(components, "node", "left"))
    return (rows.select("vec_id", "key", "key2").join(found, ["key", "key2"], "left")
            .withColumn("component_id", F.coalesce("component", "node", "vec_id"))
            .select("vec_id", (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                    "component_id", F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept")))


def _links(points: DataFrame, cosine: float) -> DataFrame:
    """``(a, b, n)``: with n = 0 a link of a spanning forest, else n vectors linked to a."""
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            sizes = whole.column("embedding").value_lengths().to_numpy()
            for size in np.unique(sizes).tolist():
                batch = whole.filter(pa.array(sizes == size))
                turned = _unit(batch.column("embedding"), size) @ rotation(size)
                for block, (part, budget) in enumerate(zip(_blocks(size), _budgets(size, cosine))):
                    place = turned[:, part.start] / (2 * np.sqrt(budget))
                    for home, rows in ((True, np.arange(len(batch))), (False, np.flatnonzero(place % 1 >= 0.5 - _SINGLE))):
                        yield pa.record_batch(
                            [*batch.take(pa.array(rows)).columns,
                             *(pa.array(np.full(len(rows), x, np.int64)) for x in (size, block)),
                             pa.array(np.floor(place[rows]).astype(np.int64) + (not home)),
                             pa.array(np.full(len(rows), home))],
                            [*batch.schema.names, "size", "part", "slab", "home"])

    cell = ["label", "size", "part", "slab"]
    posts = points.select("node", "copies", "label", "embedding").mapInArrow(
        post, "node long, copies long, label long, embedding array<double>, size long, part long, "
              "slab long, home boolean")
    held = posts.groupBy(*cell).agg(F.count(F.lit(1)).alias("held"))
    keys = [*cell, "low", "high"]
    dealt = tiles(posts.join(held, cell), F.col("held"), "node", TILE).drop("held")

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in sorted_groups(batches, keys):
            if len(group) > 1:
                yield from _match(group.combine_chunks(), cosine)

    return (dealt.repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(match, "a long, b long, n long"))


def _match(group: pa.Table, cosine: float) -> Iterator[pa.RecordBatch]:
    size, part, low, high = (group.column(name)[0].as_py() for name in ("size", "part", "low", "high"))
    node, copies, home, block = (group.column(c).to_numpy() for c in ("node", "copies", "home", "block"))
    unit = _unit(group.column("embedding").combine_chunks(), size)
    turned, parts, budgets = unit @ rotation(size), _blocks(size), _budgets(size, cosine)
    own = turned[:, parts[part]].astype(np.float32)
    half = (own ** 2).sum(axis=1) / 2
    counts, roots = np.zeros(len(node), np.int64), np.arange(len(node))
    residents = np.flatnonzero(home)
    for start in range(0, len(residents), STRIP):
        rows = residents[start:start + STRIP]
        near = own[rows] @ own.T >= half[rows, None] + half - (budgets[part] / 2 + _SINGLE)
        near[np.arange(len(rows)), rows] = False
        rows, columns = rows[near.any(axis=1)], np.flatnonzero(near.any(axis=0))
        if not len(rows):
            continue
        # In one slab, residents meet each other and those of the slab before.
        linked = ~home[columns] | (node[rows, None] < node[columns])
        if low != high:
            linked &= block[rows, None] != block[columns]
        linked &= unit[rows] @ unit[columns].T >= cosine
        for k in range(part + 1 if linked.any() else 0):
            a, b = turned[rows, parts[k]], turned[columns, parts[k]]
            within = (a ** 2).sum(axis=1)[:, None] + (b ** 2).sum(axis=1) - 2 * a @ b.T <= budgets[k]
            linked &= within if k == part else ~within
        counts[rows] += linked @ copies[columns]
        counts[columns] += copies[rows] @ linked
        for row, others in zip(rows[linked.any(axis=1)], linked[linked.any(axis=1)]):
            met = np.unique(np.append(roots[columns[others]], roots[row]))
            if len(met) > 1:
                roots[np.isin(roots, met)] = met[0]
    has, joined = counts > 0, roots != np.arange(len(node))
    yield pa.record_batch([pa.array(np.concatenate([node[has], node[joined]])),
                           pa.array(np.concatenate([node[has], node[roots[joined]]])),
                           pa.array(np.concatenate([counts[has], np.zeros(joined.sum(), np.int64)]))],
                          ["a", "b", "n"])
