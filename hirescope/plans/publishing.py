"""Publishing the monthly hiring mix and checking it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope.functions import exact_share
from hirescope.operators.gold import GOLD_INPUT, gold_rows
from hirescope.plans import jobs
from hirescope.plans.pipeline import (
    bronze_table,
    published_gold,
    refined_silver,
    seeded_gold,
    silver_table,
    silver_view,
)
from hirescope.sources.inputs import read_input
from hirescope.sources.tables import GoldTable
from hirescope.workspace import new_run_dir, table_path


def publish_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold computed from a fresh Silver run and published into an empty Gold table."""
    silver = refined_silver(spark, data_dir, "publish")
    gold = GoldTable(spark, table_path(new_run_dir(spark, "gold"), "gold"))
    jobs.publish(silver, gold)
    return gold.read()


def publish_replace_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored Gold with the months of a fresh publish wholly replaced."""
    return published_gold(spark, data_dir).read()


def hiring_mix_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed pages to published Gold: ingest into Bronze, refine all of Bronze
    into a new Silver table, publish into the stored Gold."""
    run_dir = new_run_dir(spark, "refresh")
    bronze = bronze_table(spark, data_dir, run_dir)
    pages = read_input(spark, data_dir, "search_pages")
    watchlist = read_input(spark, data_dir, "watch_employers")
    ingested = jobs.ingest(pages, watchlist, bronze)
    silver = silver_table(spark, run_dir)
    refined = jobs.refine(bronze, silver)
    gold = seeded_gold(spark, data_dir, run_dir)
    published = jobs.publish(silver, gold)
    jobs.log.info("refresh: loaded %d, refined %d, published %d",
                  ingested.loaded, refined.loaded, published.rows)
    return gold.read()


def gold_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How freshly computed Gold rows differ from the stored ones in the months they replace."""
    new = gold_rows(silver_view(spark, data_dir, *GOLD_INPUT))
    old = read_input(spark, data_dir, "tech_mix_history")
    return change_report(old, new)


def change_report(old: DataFrame, new: DataFrame) -> DataFrame:
    """Per key in the replaced months: old and new counts and the kind of change."""
    key = ["company_clean", "capability_domain", "year_month"]
    months = new.select(F.col("year_month").alias("_month")).distinct()
    old_in = old.join(months, old["year_month"].eqNullSafe(months["_month"]), "left_semi")
    o = old_in.select(*[F.col(k).alias(f"o_{k}") for k in key],
                      F.col("job_count").alias("old_job_count"))
    n = new.select(*[F.col(k).alias(f"n_{k}") for k in key],
                   F.col("job_count").alias("new_job_count"))
    cond = [F.col(f"o_{k}").eqNullSafe(F.col(f"n_{k}")) for k in key]
    joined = o.join(n, cond, "full_outer")
    out = joined.select(
        *[F.coalesce(F.col(f"o_{k}"), F.col(f"n_{k}")).alias(k) for k in key],
        "old_job_count", "new_job_count")
    kind = (F.when(F.col("old_job_count").isNull(), "added")
            .when(F.col("new_job_count").isNull(), "removed")
            .when(F.col("old_job_count") != F.col("new_job_count"), "changed")
            .otherwise("same"))
    return out.withColumn("change_kind", kind)


def gold_invariant_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored Gold rows whose totals, shares or ranks disagree with their counts."""
    return invariant_violations(read_input(spark, data_dir, "tech_mix_history"))


def invariant_violations(gold: DataFrame) -> DataFrame:
    """One row per employer-month and failed check, with the rows failing it."""
    group = ["company_clean", "year_month"]
    cm = Window.partitionBy(*group)
    by_count = cm.orderBy(F.desc("job_count"))
    g = (gold.repartition("year_month")
         .withColumn("_sum", F.sum("job_count").over(cm))
         .withColumn("_share_sum", F.sum("tech_share").over(cm))
         .withColumn("_rank", F.rank().over(by_count)))
    # The intensity rank compares the group's sum with the distinct sums of
    # the month's groups, as a dense rank over one row per group.
    sums = g.select("company_clean", "year_month", "_sum").distinct()
    sums = sums.withColumn("_intensity", F.dense_rank().over(
        Window.partitionBy("year_month")
        .orderBy(F.desc("_sum"))))
    g = g.join(sums.select("company_clean", "year_month", "_intensity"),
               [g["company_clean"] == sums["company_clean"],
                g["year_month"].eqNullSafe(sums["year_month"])], "inner") \
        .drop(sums["company_clean"]).drop(sums["year_month"])
    share_ok = F.abs(F.col("_share_sum") - 1) <= F.lit(0.00025)
    flags = g.select(
        *group,
        (F.col("total_tech_jobs") != F.col("_sum")).cast("int").alias("total"),
        (F.coalesce(F.col("tech_share") != exact_share(F.col("job_count"),
                                                       F.col("total_tech_jobs")),
                    F.lit(True))).cast("int").alias("share"),
        (~share_ok).cast("int").alias("share_sum"),
        (F.col("capability_rank") != F.col("_rank")).cast("int").alias("capability_rank"),
        (F.col("dominant_capability") != (F.col("capability_rank") == 1)).cast("int")
        .alias("dominant"),
        (F.col("tech_intensity_rank") != F.col("_intensity")).cast("int").alias("intensity"),
    )
    checks = ["total", "share", "share_sum", "capability_rank", "dominant", "intensity"]
    counted = flags.groupBy(*group).agg(*[F.sum(c).alias(c) for c in checks])
    stacked = counted.select(*group, F.explode(F.array(*[
        F.struct(F.lit(c).alias("check"), F.col(c).cast("long").alias("rows_affected"))
        for c in checks])).alias("x"))
    return (stacked.select(*group, "x.check", "x.rows_affected")
            .where(F.col("rows_affected") > 0))
