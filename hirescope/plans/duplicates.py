"""Reposts and copied ads among Silver postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirescope.operators.reposts import repost_chains
from hirescope.operators.similarity import near_duplicate_pairs
from hirescope.plans.pipeline import silver_view


def repost_clusters(spark: SparkSession, data_dir: str, gap_days: int = 60) -> DataFrame:
    """Postings chained as reposts of one opening (same employer, title and
    location, at most ``gap_days`` apart, transitively)."""
    return repost_chains(silver_view(spark, data_dir), gap_days)


def near_duplicate_descriptions(spark: SparkSession, data_dir: str,
                                threshold: float = 0.7) -> DataFrame:
    """Pairs of different postings whose descriptions share most word trigrams."""
    silver = silver_view(spark, data_dir, "job_id", "description")
    return near_duplicate_pairs(silver, "job_id", "description", threshold)
