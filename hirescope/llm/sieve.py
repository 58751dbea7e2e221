"""A sieve ahead of a join, so that rows without a partner are not shuffled.

The join's keys are marked in bitmaps of at most 8 MB in all, however many they are, and
the bitmaps are broadcast. A row whose bit is not set has no partner. The bit of a few
others is set by another key, so an exact join has to follow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26
#: Bits of one of Spark's bitmaps.
_PER_BITMAP = 1 << 15


def sift(rows: DataFrame, key: Column, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose ``key`` is surely not in ``keys(key)``, and those
    whose key may be. Keys are 64-bit hashes; a NULL is in no table."""
    marks = (keys.select(F.col("key").bitwiseAND(F.lit(BITS - 1)).alias("_place"))
             .where("_place IS NOT NULL")
             .groupBy(F.floor(F.col("_place") / _PER_BITMAP).alias("_bitmap"))
             .agg(F.bitmap_construct_agg(F.col("_place") % _PER_BITMAP).alias("_bits")))
    placed = (rows.withColumn("_place", key.bitwiseAND(F.lit(BITS - 1)))
              .withColumn("_bitmap", F.floor(F.col("_place") / _PER_BITMAP)))
    byte = F.expr(f"conv(hex(substring(_bits, int(_place % {_PER_BITMAP} DIV 8) + 1, 1)), 16, 10)")
    found = (placed.join(F.broadcast(marks), "_bitmap", "left")
             .withColumn("_found", F.coalesce(F.getbit(byte.cast("int"), (F.col("_place") % 8).cast("int")) == 1,
                                              F.lit(False))))
    aside = ("_place", "_bitmap", "_bits", "_found")
    return found.where("NOT _found").drop(*aside), found.where("_found").drop(*aside)
