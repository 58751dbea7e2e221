"""Human title reviews: agreement between reviewers and with the rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.plans.pipeline import silver_view
from hirescope.sources.inputs import read_input


def latest_label(reviews: DataFrame, label: str) -> DataFrame:
    """Per job_id, the latest review with a non-NULL ``label`` (by reviewed_at,
    ties by the larger review_id), as ``job_id`` and ``label``."""
    rows = reviews.where(F.col(label).isNotNull())
    latest = rows.groupBy("job_id").agg(
        F.max(F.struct("reviewed_at", "review_id", label)).alias("r"))
    return latest.select("job_id", F.col(f"r.{label}").alias(label))


def confusion(silver: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviewed domain against the rule-based domain, for reviewed Silver postings."""
    labels = latest_label(reviews, "reviewed_domain")
    joined = silver.select("job_id", "capability_domain").join(labels, "job_id", "inner")
    return joined.groupBy("reviewed_domain", "capability_domain").agg(
        F.count(F.lit(1)).alias("postings"))


def classifier_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    return confusion(silver_view(spark, data_dir), read_input(spark, data_dir, "title_reviews"))


def agreement(reviews: DataFrame) -> DataFrame:
    """Postings reviewed at least twice, and whether their reviewers agreed."""
    agg = reviews.groupBy("job_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("reviewer_id").alias("reviewers"),
        F.count_distinct("reviewed_domain").alias("domain_labels"),
        F.count_distinct("reviewed_seniority").alias("seniority_labels"))
    return (agg.where(F.col("reviews") >= 2)
            .withColumn("agree", (F.col("domain_labels") <= 1) & (F.col("seniority_labels") <= 1)))


def reviewer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return agreement(read_input(spark, data_dir, "title_reviews"))
