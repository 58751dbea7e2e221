"""Silver to Gold: monthly counts per employer and technical domain, shares and ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions import exact_share
from hirescope.rules import TECH_DOMAINS
from hirescope.schemas import GOLD

GOLD_INPUT = ["company_clean", "capability_domain", "year_month"]


def filter_tech(silver: DataFrame, domains=TECH_DOMAINS) -> DataFrame:
    return silver.where(F.col("capability_domain").isin(*domains))


def monthly_counts(tech: DataFrame) -> DataFrame:
    """Postings per employer, domain and month (NULL month included).

    Partial aggregation runs before the shuffle, so only counts move.
    """
    return tech.groupBy(*GOLD_INPUT).agg(F.count(F.lit(1)).alias("job_count"))


def add_mix_metrics(counts: DataFrame) -> DataFrame:
    """Totals, shares and ranks over the employer-month, and the total's rank in the month.

    A month's distinct totals are far fewer than its employers, so they are ranked by
    themselves and joined back: no task holds a whole month.
    """
    company_month = Window.partitionBy("company_clean", "year_month")
    by_count = company_month.orderBy(F.desc("job_count"))
    mixed = (counts
             .withColumn("total_tech_jobs", F.sum("job_count").over(company_month))
             .withColumn("tech_share", exact_share(F.col("job_count"), F.col("total_tech_jobs")))
             .withColumn("capability_rank", F.rank().over(by_count))
             .withColumn("dominant_capability", F.col("capability_rank") == 1))
    return rank_totals(mixed, "total_tech_jobs", "year_month", "tech_intensity_rank")


def rank_totals(rows: DataFrame, total: str, group: str, name: str, gaps: bool = False) -> DataFrame:
    """``rows`` with the rank ``name`` of their ``total`` in their ``group``, largest first. With
    ``gaps``, ranks count the rows before, else the distinct totals."""
    totals = rows.groupBy(F.col(group).alias("_group"), F.col(total).alias("_total")).agg(
        F.count(F.lit(1)).alias("_n"))
    down = Window.partitionBy("_group").orderBy(F.desc("_total"))
    rank = F.sum("_n").over(down) - F.col("_n") + 1 if gaps else F.row_number().over(down)
    ranked = totals.select("_group", "_total", rank.cast("int").alias(name))
    return (rows.join(ranked, rows[group].eqNullSafe(ranked["_group"]) & (rows[total] == ranked["_total"]))
            .drop("_group", "_total"))


def conform_gold(df: DataFrame) -> DataFrame:
    """The nine Gold columns in order and type."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in GOLD.fields])


def gold_rows(silver: DataFrame, domains=TECH_DOMAINS) -> DataFrame:
    """Gold rows from Silver; only the three columns Gold needs are read."""
    slim = silver.select(*GOLD_INPUT)
    return conform_gold(add_mix_metrics(monthly_counts(filter_tech(slim, domains))))
