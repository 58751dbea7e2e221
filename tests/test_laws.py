"""Invariants that tie the queries together and hold for any input."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hirescope.operators.gold import gold_rows
from hirescope.operators.refine import refine_rows
from hirescope.plans import jobs, landing, publishing, refining, silver_reports
from hirescope.plans.pipeline import bronze_table, seeded_gold, silver_table, silver_view
from hirescope.sources.inputs import read_input
from hirescope.workspace import new_run_dir


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_gold_invariants(spark, folder):
    gold = publishing.publish_gold(spark, folder)
    per = gold.groupBy("company_clean", "year_month").agg(
        F.sum("tech_share").alias("s"), F.max(F.col("dominant_capability").cast("int")).alias("d"),
        F.count_distinct("tech_intensity_rank").alias("r"),
        F.sum("job_count").alias("n"), F.max("total_tech_jobs").alias("t"))
    bad = per.where((F.abs(F.col("s") - 1) > 0.00025) | (F.col("d") != 1) | (F.col("r") != 1)
                    | (F.col("n") != F.col("t")))
    assert bad.count() == 0


def test_results_ignore_input_order_and_partitioning(spark, folder):
    bronze = read_input(spark, folder, "bronze_postings")
    shuffled = bronze.repartition(13).orderBy(F.rand(3)).repartition(5)
    silver_cols = [c for c in refine_rows(bronze).columns if c != "processed_at"]
    assert _rows(refine_rows(bronze).select(*silver_cols)) == \
        _rows(refine_rows(shuffled).select(*silver_cols))
    assert _rows(gold_rows(refine_rows(bronze))) == _rows(gold_rows(refine_rows(shuffled)))


def test_publishing_twice_changes_nothing(spark, folder):
    run = new_run_dir(spark, "law-publish")
    gold = seeded_gold(spark, folder, run)
    new = gold_rows(silver_view(spark, folder))
    gold.replace_months(new)
    once = _rows(gold.read())
    gold.replace_months(new)
    assert _rows(gold.read()) == once
    gold.replace_months(new.limit(0))
    assert _rows(gold.read()) == once


def test_refresh_again_gives_the_same_gold(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    run = new_run_dir(spark, "law-refresh")
    bronze = bronze_table(spark, folder, run)
    pages = read_input(spark, folder, "search_pages")
    watch = read_input(spark, folder, "watch_employers")
    results = []
    for attempt in range(2):
        jobs.ingest(pages, watch, bronze)
        silver = silver_table(spark, new_run_dir(spark, f"law-refresh-{attempt}"))
        jobs.refine(bronze, silver)
        gold = seeded_gold(spark, folder, new_run_dir(spark, f"law-gold-{attempt}"))
        jobs.publish(silver, gold)
        results.append(_rows(gold.read()))
    assert results[0] == results[1]


def test_load_count_identities(spark, folder):
    counts = landing.ingest_load_counts(spark, folder).collect()
    assert counts
    for r in counts:
        assert r["loaded"] + r["skipped_known"] == r["extracted"] <= r["results_fetched"]
        assert min(r["loaded"], r["skipped_known"], r["extracted"]) >= 0
    last = (landing.page_fetch_counts(spark, folder)
            .withColumn("k", F.row_number().over(
                Window.partitionBy("run_id").orderBy(F.desc("running_total"))))
            .where("k = 1").collect())
    fetched = {r["run_id"]: r["results_fetched"] for r in counts}
    assert {r["run_id"]: r["running_total"] for r in last} == fetched
    loaded = landing.ingest_pages(spark, folder).count()
    assert loaded == sum(r["loaded"] for r in counts)
    rerun = landing.ingest_rerun(spark, folder)
    nulls = rerun.where(F.col("job_id").isNull()).count()
    assert rerun.count() == loaded + nulls // 2


def test_refine_count_identities(spark, folder):
    fates = {r["fate"]: r["row_count"] for r in refining.refine_reconciliation(spark, folder)
             .collect()}
    assert set(fates) == {"loaded", "duplicate", "rejected_title"}
    assert sum(fates.values()) == read_input(spark, folder, "bronze_postings").count()
    silver = silver_view(spark, folder)
    n = silver.count()
    assert fates["loaded"] == n
    assert silver_reports.breakdown(silver).agg(F.sum("postings")).first()[0] == n
    assert silver_reports.whole_word_impact(silver).agg(F.sum("postings")).first()[0] == n
    ratio = silver_reports.tech_ratio(silver).select("company_clean", "year_month",
                                                     "tech_postings")
    gold = gold_rows(silver).groupBy("company_clean", "year_month").agg(
        F.first("total_tech_jobs").alias("t"))
    joined = ratio.join(gold, ["company_clean", "year_month"], "left")
    assert joined.where(F.coalesce(F.col("t"), F.lit(0)) != F.col("tech_postings")).where(
        F.col("year_month").isNotNull()).count() == 0


def test_missed_rows_are_those_the_second_run_skips(spark, folder):
    missed = refining.missed_late_rows(spark, folder)
    mark = refining.silver_high_water_mark(spark, folder).first()["mark"]
    assert missed.where(F.col("extracted_at") > F.lit(mark.isoformat(sep=" "))
                        .cast("timestamp_ntz")).count() == 0
    increment = read_input(spark, folder, "bronze_increment")
    assert missed.count() + increment.where(
        F.col("extracted_at") > F.lit(mark.isoformat(sep=" ")).cast("timestamp_ntz")).count() \
        == increment.count()
