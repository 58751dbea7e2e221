"""Chains of reposts: postings of one opening linked when close in time.

Two postings are linked when they share employer, trimmed title and location
and their posting times are at most ``gap`` apart; clusters are the connected
groups. On a time line this equals cutting the sorted times wherever two
neighbours are more than ``gap`` apart.

The times are first cut into buckets ``gap`` wide. All postings of a bucket
are linked to each other, and only neighbouring buckets can link, so each
group shrinks to one row per non-empty bucket (an aggregate, combined
map-side) before the ordered pass. A group holding a third of all postings
becomes a few dozen bucket rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

GROUP = ["company_name_searched", "_title", "location"]


def _epoch():
    return F.lit("1970-01-01 00:00:00").cast(T.TimestampNTZType())


def repost_chains(silver: DataFrame, gap_days: int = 60) -> DataFrame:
    """One row per posting in a cluster of two or more: job_id, cluster_id
    (smallest member id), cluster_size, first_created, last_created."""
    gap_us = gap_days * 86400 * 1_000_000
    rows = (silver.where(F.col("job_id").isNotNull() & F.col("created").isNotNull()
                         & F.col("location").isNotNull())
            .select("job_id", "created", "company_name_searched", "location",
                    F.trim(F.col("title_clean")).alias("_title"),
                    F.timestamp_diff("MICROSECOND", _epoch(), F.col("created")).alias("_us")))
    rows = rows.withColumn("_bucket", F.floor(F.col("_us") / F.lit(gap_us)))
    buckets = rows.groupBy(*GROUP, "_bucket").agg(
        F.min("_us").alias("_lo"), F.max("_us").alias("_hi"),
        F.count(F.lit(1)).alias("_n"), F.min("job_id").alias("_min_id"),
        F.min("created").alias("_first"), F.max("created").alias("_last"))
    ordered = Window.partitionBy(*GROUP).orderBy("_bucket")
    starts = ((F.lag("_bucket").over(ordered).isNull())
              | (F.col("_bucket") != F.lag("_bucket").over(ordered) + 1)
              | (F.col("_lo") - F.lag("_hi").over(ordered) > F.lit(gap_us)))
    segmented = buckets.withColumn("_start", starts.cast("int")).withColumn(
        "_cluster", F.sum("_start").over(ordered.rowsBetween(Window.unboundedPreceding,
                                                             Window.currentRow)))
    clusters = segmented.groupBy(*GROUP, "_cluster").agg(
        F.sum("_n").alias("cluster_size"), F.min("_min_id").alias("cluster_id"),
        F.min("_first").alias("first_created"), F.max("_last").alias("last_created"))
    bucket_cluster = segmented.select(*GROUP, "_bucket", "_cluster")
    keyed = (clusters.where(F.col("cluster_size") >= 2)
             .join(bucket_cluster, GROUP + ["_cluster"], "inner"))
    return (rows.join(keyed, GROUP + ["_bucket"], "inner")
            .select("job_id", "cluster_id", "cluster_size", "first_created", "last_created"))
