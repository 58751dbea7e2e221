"""Dashboard queries over the published Gold table.

Each query has a DataFrame form that takes Gold (any DataFrame with the nine
Gold columns) and an entry point that publishes a fresh Silver run into the
stored Gold and queries the result. Month filters prune Gold's partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope.functions import month_index
from hirescope.operators.gold import GOLD_INPUT, gold_rows, rank_totals
from hirescope.plans.pipeline import published_gold, silver_view
from hirescope.rules import TECH_DOMAINS

DEFAULT_MONTH = "2026-11"
DEFAULT_COMPANY = "corvanta telecom"
DEFAULT_DOMAIN = "data_ai"


def _gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return published_gold(spark, data_dir).read()


# ---- the four example questions -------------------------------------------

def dominant_in_month(gold: DataFrame, month: str) -> DataFrame:
    """Each employer's dominant domains in ``month``, largest first."""
    return (gold.where((F.col("year_month") == month) & F.col("dominant_capability"))
            .select("company_clean", "capability_domain", "job_count", "tech_share")
            .orderBy(F.desc("job_count"), "company_clean", "capability_domain"))


def primary_focus(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return dominant_in_month(_gold(spark, data_dir), month)


def mix_of_company(gold: DataFrame, company: str) -> DataFrame:
    """One employer's rows month by month, strongest domain first."""
    return (gold.where(F.col("company_clean") == company)
            .orderBy(F.asc_nulls_first("year_month"), "capability_rank", "capability_domain")
            .select("year_month", "capability_domain", "job_count", "tech_share"))


def company_trend(spark: SparkSession, data_dir: str,
                  company: str = DEFAULT_COMPANY) -> DataFrame:
    return mix_of_company(_gold(spark, data_dir), company)


def demand_in_month(gold: DataFrame, month: str) -> DataFrame:
    """Postings per domain across employers in ``month``, largest first."""
    return (gold.where(F.col("year_month") == month)
            .groupBy("capability_domain").agg(F.sum("job_count").alias("total_jobs"))
            .orderBy(F.desc("total_jobs"), "capability_domain"))


def domain_demand(spark: SparkSession, data_dir: str, month: str = DEFAULT_MONTH) -> DataFrame:
    return demand_in_month(_gold(spark, data_dir), month)


def hirers_in(gold: DataFrame, domain: str, month: str) -> DataFrame:
    """Every employer hiring in ``domain`` in ``month``, largest first."""
    return (gold.where((F.col("capability_domain") == domain) & (F.col("year_month") == month))
            .select("company_clean", "job_count", "tech_share")
            .orderBy(F.desc("job_count"), "company_clean"))


def top_hirers(spark: SparkSession, data_dir: str, domain: str = DEFAULT_DOMAIN,
               month: str = DEFAULT_MONTH) -> DataFrame:
    return hirers_in(_gold(spark, data_dir), domain, month)


# ---- dashboard figures -----------------------------------------------------

def totals_per_domain(gold: DataFrame) -> DataFrame:
    return (gold.groupBy("capability_domain").agg(F.sum("job_count").alias("total_jobs"))
            .orderBy(F.desc("total_jobs"), "capability_domain"))


def domain_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals_per_domain(_gold(spark, data_dir))


def trend_per_domain(gold: DataFrame) -> DataFrame:
    return (gold.groupBy("year_month", "capability_domain")
            .agg(F.sum("job_count").alias("total_jobs"))
            .orderBy(F.asc_nulls_first("year_month"), "capability_domain"))


def domain_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return trend_per_domain(_gold(spark, data_dir))


def leaders_per_domain(gold: DataFrame) -> DataFrame:
    """Employers ranked within each domain by postings over all months (gaps after ties)."""
    totals = (gold.groupBy("capability_domain", "company_clean")
              .agg(F.sum("job_count").alias("total_jobs")))
    return (rank_totals(totals, "total_jobs", "capability_domain", "leader_rank", gaps=True)
            .orderBy("capability_domain", "leader_rank", "company_clean"))


def domain_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return leaders_per_domain(_gold(spark, data_dir))


def months_of(gold: DataFrame) -> DataFrame:
    return gold.select("year_month").distinct().orderBy(F.asc_nulls_first("year_month"))


def gold_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return months_of(_gold(spark, data_dir))


def coverage_of(gold: DataFrame) -> DataFrame:
    return gold.agg(F.count_distinct("company_clean").alias("companies"),
                    F.count(F.lit(1)).alias("rows"))


def gold_company_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage_of(_gold(spark, data_dir))


# ---- trends over months ----------------------------------------------------

def intensity_leaderboard(gold: DataFrame) -> DataFrame:
    """One row per employer-month: total, intensity rank, domain count and dominant set."""
    return (gold.groupBy("year_month", "company_clean")
            .agg(F.first("total_tech_jobs").alias("total_tech_jobs"),
                 F.first("tech_intensity_rank").alias("tech_intensity_rank"),
                 F.count(F.lit(1)).alias("domains"),
                 F.array_sort(F.collect_list(F.when(F.col("dominant_capability"),
                                                    F.col("capability_domain"))))
                 .alias("dominant_domains"))
            .orderBy(F.asc_nulls_first("year_month"), "tech_intensity_rank", "company_clean"))


def tech_intensity_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Over freshly computed Gold, whose totals and ranks agree with its counts."""
    return intensity_leaderboard(gold_rows(silver_view(spark, data_dir, *GOLD_INPUT)))


def _with_month_index(gold: DataFrame) -> DataFrame:
    return gold.where(F.col("year_month").isNotNull()).withColumn(
        "_m", month_index(F.col("year_month")))


def change_vs_previous_month(gold: DataFrame) -> DataFrame:
    """Each row against the same employer and domain one calendar month earlier.

    The previous month is found by an equi-join on the month number minus one,
    so a gap of several months compares with nothing.
    """
    cur = _with_month_index(gold).select("company_clean", "capability_domain", "year_month",
                                         "job_count", "_m")
    prev = cur.select("company_clean", "capability_domain",
                      (F.col("_m") + 1).alias("_m"), F.col("job_count").alias("prev_job_count"))
    joined = cur.join(prev, ["company_clean", "capability_domain", "_m"], "left")
    return joined.select(
        "company_clean", "capability_domain", "year_month", "job_count", "prev_job_count",
        (F.col("job_count") - F.coalesce(F.col("prev_job_count"), F.lit(0))).alias("change"))


def month_over_month_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return change_vs_previous_month(_gold(spark, data_dir))


def dominant_changes(gold: DataFrame) -> DataFrame:
    """Employer-months whose dominant set differs from the previous calendar month's."""
    sets = (_with_month_index(gold).groupBy("company_clean", "year_month", "_m")
            .agg(F.array_sort(F.collect_list(F.when(F.col("dominant_capability"),
                                                    F.col("capability_domain"))))
                 .alias("dominant")))
    prev = sets.select("company_clean", (F.col("_m") + 1).alias("_m"),
                       F.col("dominant").alias("previous_dominant"))
    joined = sets.join(prev, ["company_clean", "_m"], "inner")
    return (joined.where(F.col("previous_dominant") != F.col("dominant"))
            .select("company_clean", "year_month", "previous_dominant", "dominant"))


def dominant_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    return dominant_changes(_gold(spark, data_dir))


def first_entries(gold: DataFrame) -> DataFrame:
    """When each employer first hired in each domain, its count then, and months active."""
    dated = gold.where(F.col("year_month").isNotNull())
    agg = (dated.groupBy("company_clean", "capability_domain")
           .agg(F.min(F.struct("year_month", "job_count")).alias("first"),
                F.count_distinct("year_month").alias("months_active")))
    return agg.select("company_clean", "capability_domain",
                      F.col("first.year_month").alias("first_month"),
                      F.col("first.job_count").alias("first_job_count"), "months_active")


def new_domain_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_entries(_gold(spark, data_dir))


def domain_pivot(gold: DataFrame, domains=TECH_DOMAINS) -> DataFrame:
    """One row per employer with its postings in each technical domain side by side."""
    order = ["data_ai", "engineering", "cloud_infra", "security", "networking"]
    order = [d for d in order if d in domains] + [d for d in domains if d not in order]
    pivoted = (gold.groupBy("company_clean").pivot("capability_domain", order)
               .agg(F.sum("job_count")))
    cols = [F.coalesce(F.col(d), F.lit(0)).cast("long").alias(d) for d in order]
    out = pivoted.select("company_clean", *cols)
    return out.withColumn("total", sum((F.col(d) for d in order), F.lit(0)).cast("long"))


def company_domain_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return domain_pivot(_gold(spark, data_dir))


def rolling_three_months(gold: DataFrame) -> DataFrame:
    """Each row with the sum over it and the two calendar months before it.

    A range frame over the month number counts calendar months, so a missing
    month contributes nothing rather than stretching the window.
    """
    w = (Window.partitionBy("company_clean", "capability_domain").orderBy("_m")
         .rangeBetween(-2, 0))
    rows = _with_month_index(gold)
    return rows.select(
        "company_clean", "capability_domain", "year_month", "job_count",
        F.sum("job_count").over(w).alias("job_count_3m"),
        F.count(F.lit(1)).over(w).cast("int").alias("months_present"))


def rolling_quarter_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_three_months(_gold(spark, data_dir))



def concentration(gold: DataFrame) -> DataFrame:
    """Per employer-month: technical domains hired in, total postings, the
    Herfindahl index of the domain counts (1 = a single domain, 1/n = an even
    spread over n) and the largest domain's share, both unrounded."""
    per = gold.groupBy("company_clean", "year_month").agg(
        F.count(F.lit(1)).alias("domains"),
        F.sum("job_count").alias("postings"),
        F.sum(F.col("job_count") * F.col("job_count")).alias("_sq"),
        F.max("job_count").alias("_top"))
    return per.select("company_clean", "year_month", "domains", "postings",
                      (F.col("_sq") / (F.col("postings") * F.col("postings"))).alias("hhi"),
                      (F.col("_top") / F.col("postings")).alias("top_share"))


def domain_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How concentrated each employer's technical hiring is, month by month."""
    return concentration(_gold(spark, data_dir))
