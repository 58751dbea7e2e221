"""Connected components of a link table, and bounded tiles of large groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.workspace import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``: the component is
    its smallest node. No links give no rows.

    Each pass joins every node to the smallest node near it, first over its
    larger neighbours and then over its smaller ones, until all links are stars.
    The links of a pass are checkpointed in the shared folder, so a lost
    executor costs one pass.
    """
    shared_dir(links.sparkSession)
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                         F.least("a", "b").alias("b")).distinct().checkpoint()
    while _not_in_stars(links):
        links = _toward_least(_toward_least(links, larger=True), larger=False).distinct().checkpoint()
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(links.select("b", "b").distinct()))


def _not_in_stars(links: DataFrame) -> int:
    """How many nodes have several smaller neighbours, or smaller and larger ones."""
    ends = (links.select(F.col("a").alias("node"), F.lit(1).alias("smaller"), F.lit(0).alias("larger"))
            .union(links.select("b", F.lit(0), F.lit(1))))
    return (ends.groupBy("node").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger"))
            .where("smaller > 1 OR smaller + larger > 1").count())


def _toward_least(links: DataFrame, larger: bool) -> DataFrame:
    if larger:
        ends = links.union(links.select("b", "a"))
        least = ends.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        moved = ends.where("b > a").join(least, "a").select(F.col("b").alias("a"),
                                                            F.col("least").alias("b"))
    else:
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        moved = links.join(least, "a").select("b", "least").union(least)
    return moved.toDF("a", "b").where("a <> b")


def tiles(rows: DataFrame, size: Column, member: str, limit: int) -> DataFrame:
    """Copies ``rows`` so that no group meets in one task whole: a group of
    ``size`` rows is dealt into blocks of about ``limit`` members, and every two
    blocks meet in one tile. Adds ``block``, ``low`` and ``high``: the row's block
    and the tile's two blocks, equal for a block compared with itself."""
    blocks = F.ceil(size / limit).cast("int")
    return (rows.withColumn("block", F.pmod(F.xxhash64(F.lit(7), member), blocks).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumn("low", F.least("block", "other"))
            .withColumn("high", F.greatest("block", "other")).drop("other"))


def sorted_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Runs of rows with equal integer ``keys``, from batches sorted by them."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if rest is not None:
            table = pa.concat_tables([rest, table]).combine_chunks()
        change = np.zeros(max(0, len(table) - 1), dtype=bool)
        for key in keys:
            values = table.column(key).to_numpy()
            change |= values[1:] != values[:-1]
        edges = [0, *(np.flatnonzero(change) + 1).tolist()]
        for start, stop in zip(edges[:-1], edges[1:]):
            yield table.slice(start, stop - start)
        rest = table.slice(edges[-1])
    if rest is not None and len(rest):
        yield rest


def local_roots(linked: np.ndarray) -> np.ndarray:
    """For a symmetric link matrix, the first member of each row's component."""
    roots = np.full(len(linked), -1)
    for first in range(len(linked)):
        if roots[first] >= 0:
            continue
        roots[first] = first
        edge = np.array([first])
        while len(edge):
            edge = np.flatnonzero(linked[edge].any(axis=0) & (roots < 0))
            roots[edge] = first
    return roots
