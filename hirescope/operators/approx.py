"""Approximate heavy hitters from Spark's frequent-items sketch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_items(df: DataFrame, column: str, k: int, tracked: int = 100_000) -> DataFrame:
    """The ``k`` items with the largest estimated counts, largest first, as ``column``
    and ``estimate``. The sketch follows ``tracked`` items, so an estimate is off by at
    most about ``3.5 / tracked`` of all rows; fewer than ``k`` rows come back only when
    there are fewer distinct items."""
    top = df.agg(F.call_function("approx_top_k", F.col(column).cast("string"), F.lit(k),
                                 F.lit(tracked)).alias("top"))
    return (top.select(F.explode("top").alias("t"))
            .select(F.col("t.item").alias(column), F.col("t.count").alias("estimate"))
            .orderBy(F.desc("estimate"), F.asc(column)))
