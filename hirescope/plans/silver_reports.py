"""Reports over Silver: label mixes, rule diagnostics, salaries and latency.

They take Silver as a DataFrame; the entry points use the first Silver run
over stored Bronze, built lazily so each report reads only the columns it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope.functions import classify_whole_words, matching_domains
from hirescope.operators.approx import frequent_items
from hirescope.plans.pipeline import silver_view
from hirescope.rules import TECH_DOMAINS


def breakdown(silver: DataFrame) -> DataFrame:
    """Postings per capability domain, technical or not, largest first."""
    return (silver.groupBy("capability_domain").agg(F.count(F.lit(1)).alias("postings"))
            .orderBy(F.desc("postings"), "capability_domain"))


def domain_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return breakdown(silver_view(spark, data_dir, "capability_domain"))


def other_titles(silver: DataFrame) -> DataFrame:
    """Titles the rules leave as 'other', by frequency, with employer counts."""
    return (silver.where(F.col("capability_domain") == "other")
            .groupBy("title_clean")
            .agg(F.count(F.lit(1)).alias("postings"),
                 F.count_distinct("company_clean").alias("employers"))
            .orderBy(F.desc("postings"), "title_clean"))


def unclassified_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return other_titles(silver_view(spark, data_dir, "capability_domain", "title_clean", "company_clean"))


def multi_rule_titles(silver: DataFrame) -> DataFrame:
    """Titles matched by keywords of two or more domain rules; rule order decides."""
    per_title = (silver.groupBy("title_clean")
                 .agg(F.first("capability_domain").alias("assigned_domain"),
                      F.count(F.lit(1)).alias("postings")))
    labelled = per_title.withColumn("matching_domains", matching_domains(F.col("title_clean")))
    return (labelled.where(F.size("matching_domains") >= 2)
            .select("title_clean", "assigned_domain", "matching_domains", "postings"))


def ambiguous_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return multi_rule_titles(silver_view(spark, data_dir, "title_clean", "capability_domain"))


def whole_word_impact(silver: DataFrame) -> DataFrame:
    """How labels move when keywords must match whole words."""
    per_title = silver.groupBy("title_clean", "capability_domain").agg(
        F.count(F.lit(1)).alias("postings"))
    moved = per_title.select(F.col("capability_domain").alias("old_domain"),
                             classify_whole_words(F.col("title_clean")).alias("new_domain"),
                             "postings")
    return moved.groupBy("old_domain", "new_domain").agg(F.sum("postings").alias("postings"))


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return whole_word_impact(silver_view(spark, data_dir, "title_clean", "capability_domain"))


def seniority_by_month(silver: DataFrame) -> DataFrame:
    counts = silver.groupBy("company_clean", "year_month", "seniority").agg(
        F.count(F.lit(1)).alias("postings"))
    total = F.sum("postings").over(Window.partitionBy("company_clean", "year_month"))
    return counts.withColumn("share", F.col("postings") / total)


def seniority_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return seniority_by_month(silver_view(spark, data_dir, "company_clean", "year_month", "seniority"))


def remote_by_month(silver: DataFrame) -> DataFrame:
    agg = silver.groupBy("company_clean", "year_month").agg(
        F.count(F.lit(1)).alias("postings"),
        F.sum(F.col("is_remote").cast("long")).alias("remote_postings"))
    return agg.withColumn("remote_share", F.col("remote_postings") / F.col("postings"))


def remote_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return remote_by_month(silver_view(spark, data_dir, "company_clean", "year_month", "is_remote"))


def demand_by_city(silver: DataFrame) -> DataFrame:
    return silver.groupBy("city", "capability_domain").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_distinct("company_clean").alias("employers"))


def city_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand_by_city(silver_view(spark, data_dir, "city", "capability_domain", "company_clean"))


def domain_by_seniority(silver: DataFrame) -> DataFrame:
    return silver.groupBy("capability_domain", "seniority").agg(
        F.count(F.lit(1)).alias("postings"),
        F.sum(F.col("is_remote").cast("long")).alias("remote_postings"))


def domain_seniority_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return domain_by_seniority(silver_view(spark, data_dir, "capability_domain", "seniority", "is_remote"))


def tech_ratio(silver: DataFrame, domains=TECH_DOMAINS) -> DataFrame:
    agg = silver.groupBy("company_clean", "year_month").agg(
        F.count(F.lit(1)).alias("postings"),
        F.sum(F.col("capability_domain").isin(*domains).cast("long")).alias("tech_postings"))
    return agg.withColumn("tech_ratio", F.col("tech_postings") / F.col("postings"))


def tech_ratio_by_company_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return tech_ratio(silver_view(spark, data_dir, "company_clean", "year_month", "capability_domain"))


def _has_salary() -> F.Column:
    return (F.col("salary_min").isNotNull() & ~F.isnan("salary_min")
            & F.col("salary_max").isNotNull() & ~F.isnan("salary_max"))


def salary_ranges(silver: DataFrame) -> DataFrame:
    """Advertised salary ranges per domain, amounts used as given."""
    ok = _has_salary()
    return silver.groupBy("capability_domain").agg(
        F.count(F.lit(1)).alias("postings"),
        F.sum(ok.cast("long")).alias("with_salary"),
        F.avg(F.when(ok, F.col("salary_min"))).alias("avg_min"),
        F.avg(F.when(ok, F.col("salary_max"))).alias("avg_max"),
        F.min(F.when(ok, F.col("salary_min"))).alias("lowest"),
        F.max(F.when(ok, F.col("salary_max"))).alias("highest"))


def salary_by_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary_ranges(silver_view(spark, data_dir, "capability_domain", "salary_min", "salary_max"))


def contract_kinds(silver: DataFrame) -> DataFrame:
    return silver.groupBy("company_clean", "contract_type", "contract_time").agg(
        F.count(F.lit(1)).alias("postings"))


def contract_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return contract_kinds(silver_view(spark, data_dir, "company_clean", "contract_type", "contract_time"))


def category_vs_domain(silver: DataFrame) -> DataFrame:
    counts = silver.groupBy("category", "capability_domain").agg(
        F.count(F.lit(1)).alias("postings"))
    total = F.sum("postings").over(Window.partitionBy("category"))
    return counts.withColumn("share_of_category", F.col("postings") / total)


def category_domain_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_vs_domain(silver_view(spark, data_dir, "category", "capability_domain"))


def latency(silver: DataFrame) -> DataFrame:
    """How long postings had been listed when stored, per domain and load month."""
    lag_us = F.timestamp_diff("MICROSECOND", F.col("created"), F.col("extracted_at"))
    rows = (silver.where(F.col("created").isNotNull())
            .select("capability_domain",
                    F.date_format("extracted_at", "yyyy-MM").alias("load_month"),
                    lag_us.alias("lag_us")))
    day_us = 86400 * 1_000_000
    return rows.groupBy("capability_domain", "load_month").agg(
        F.count(F.lit(1)).alias("postings"),
        (F.avg("lag_us") / F.lit(float(day_us))).alias("avg_lag_days"),
        (F.max("lag_us") / F.lit(float(day_us))).alias("max_lag_days"),
        F.sum((F.col("lag_us") < 0).cast("long")).alias("negative_lag"),
        F.sum((F.col("lag_us") > F.lit(90 * day_us)).cast("long")).alias("over_90_days"))


def listing_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return latency(silver_view(spark, data_dir, "capability_domain", "created", "extracted_at"))


def match_rate(silver: DataFrame) -> DataFrame:
    """How often the postings found for an employer name that employer."""
    named = F.lower(F.trim(F.col("company")))
    hit = F.coalesce(named.startswith(F.col("company_clean")), F.lit(False))
    agg = silver.groupBy("company_name_searched").agg(
        F.first("company_clean").alias("company_clean"),
        F.count(F.lit(1)).alias("postings"),
        F.sum(hit.cast("long")).alias("matched"),
        F.sum(F.col("company").isNull().cast("long")).alias("unnamed"))
    return agg.withColumn("match_rate", F.col("matched") / F.col("postings"))


def employer_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return match_rate(silver_view(spark, data_dir, "company", "company_clean", "company_name_searched"))


def salary_quartiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate salary-midpoint quartiles per domain.

    ``percentile_approx`` keeps a mergeable sketch per group, so a large
    domain never sorts whole; relative rank error is about 1/accuracy.
    """
    value = (F.col("salary_min") + F.col("salary_max")) / 2
    rows = silver.where(_has_salary()).select("capability_domain", value.alias("value"))
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    agg = rows.groupBy("capability_domain").agg(F.count(F.lit(1)).alias("postings"),
                                                q.alias("q"))
    return agg.select("capability_domain", "postings", F.col("q")[0].alias("p25"),
                      F.col("q")[1].alias("p50"), F.col("q")[2].alias("p75"))


def approx_salary_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return salary_quartiles(silver_view(spark, data_dir, "capability_domain", "salary_min", "salary_max"))


def frequent_titles(silver: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent titles with estimated counts (see :func:`frequent_items`)."""
    return frequent_items(silver.select("title_clean"), "title_clean", k).withColumnRenamed(
        "estimate", "approx_postings")


def approx_top_titles(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return frequent_titles(silver_view(spark, data_dir, "title_clean"), k)
