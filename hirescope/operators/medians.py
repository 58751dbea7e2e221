"""Exact medians of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope.workspace import new_run_dir, table_path


def exact_medians(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``keys``, ``count`` and ``median`` of the non-NULL numbers in ``value``; for an even
    count, the mean of the two middle ones. NULL keys form groups like any other.

    Equal values are counted before they move. Values are then dealt into ranges, and
    each range learns how many values of its group lie below it. So a large group is
    spread over many tasks, and none of them sorts it whole.
    """
    spark = rows.sparkSession
    folder = table_path(new_run_dir(spark, "medians"), "ranges")
    counts = rows.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    # Stored, since ranges are chosen from a sample and must not change between reads.
    (counts.repartitionByRange(*keys, value).withColumn("_range", F.spark_partition_id())
     .write.parquet(folder))
    stored = spark.read.parquet(folder)
    # One text per group, so that groups with NULL keys join like others.
    stored = stored.withColumn("_group", F.to_json(F.struct(*keys), {"ignoreNullFields": "false"}))
    ranges = stored.groupBy("_group", "_range").agg(F.sum("_n").alias("_in_range"))
    group = Window.partitionBy("_group")
    before = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("_group", "_range", F.sum("_in_range").over(group).alias("count"),
                           F.coalesce(F.sum("_in_range").over(before), F.lit(0)).alias("_below"))
    within = Window.partitionBy("_group", "_range").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    placed = stored.join(ranges, ["_group", "_range"]).withColumn("_last", F.col("_below") + F.sum("_n").over(within))
    low, high = F.floor((F.col("count") + 1) / 2), F.floor(F.col("count") / 2) + 1

    def holds(rank):
        return (rank <= F.col("_last")) & (rank > F.col("_last") - F.col("_n"))

    return (placed.where(holds(low) | holds(high)).groupBy(*keys)
            .agg(F.max("count").alias("count"), ((F.min(value) + F.max(value)) / 2).alias("median")))
