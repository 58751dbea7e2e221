import os

import pytest
from pyspark.sql import functions as F

from hirescope.operators.approx import frequent_items
from hirescope.operators.learning import estimate_midpoints, learn_labels, word_model
from hirescope.plans import bronze_reports, silver_reports
from hirescope.plans.pipeline import silver_view
from hirescope.plans.reviews import latest_label
from hirescope.sources.inputs import read_input


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_approx_distinct_within_five_percent(spark, folder):
    got = {(r[0], r[1]): r[2] for r in
           bronze_reports.approx_distinct_postings(spark, folder).collect()}
    b = read_input(spark, folder, "bronze_postings").select(
        "company_name_searched", "job_id", "extracted_at")
    i = read_input(spark, folder, "bronze_increment").select(
        "company_name_searched", "job_id", "extracted_at")
    exact = (b.unionByName(i).groupBy("company_name_searched",
                                      F.date_format("extracted_at", "yyyy-MM"))
             .agg(F.count_distinct("job_id")).collect())
    for name, month, n in exact:
        est = got.get((name, month), 0)
        assert abs(est - n) <= 0.05 * n, (name, month, est, n)


def test_salary_quartiles_rank_error(spark, folder):
    silver = silver_view(spark, folder)
    got = {r[0]: r for r in silver_reports.salary_quartiles(silver).collect()}
    ok = (F.col("salary_min").isNotNull() & ~F.isnan("salary_min")
          & F.col("salary_max").isNotNull() & ~F.isnan("salary_max"))
    values = (silver.where(ok).select("capability_domain",
                                      ((F.col("salary_min") + F.col("salary_max")) / 2)
                                      .alias("v")).toPandas())
    for domain, group in values.groupby("capability_domain"):
        v = sorted(group["v"])
        n = len(v)
        assert got[domain]["postings"] == n
        for q, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            est = got[domain][col]
            lo = sum(1 for x in v if x < est)
            hi = sum(1 for x in v if x <= est)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (domain, q, est)


def test_frequent_items_bounds(spark):
    # an uneven made-up distribution: one hot title, a tail of rare ones
    rows = [("hot",)] * 300 + [("warm",)] * 120 + [("mild",)] * 60 + [
        (f"rare {i}",) for i in range(500)]
    df = spark.createDataFrame(rows, "t string").repartition(7)
    n = len(rows)
    got = {r[0]: r[1] for r in frequent_items(df, "t", 3).collect()}
    assert set(got) == {"hot", "warm", "mild"}
    for title, true in [("hot", 300), ("warm", 120), ("mild", 60)]:
        assert true - 0.001 * n <= got[title] <= true


def test_frequent_items_of_a_long_tail_fill_the_list(spark):
    # made up: one hot title and 5,000 titles that occur once
    df = spark.range(10_000).selectExpr("if(id < 5000, 'hot', concat('rare ', id)) AS t")
    got = frequent_items(df, "t", 20).collect()
    assert len(got) == 20 and tuple(got[0]) == ("hot", 5000)
    assert all(abs(r["estimate"] - 1) <= 5 for r in got[1:])


def test_approx_top_titles_against_exact(spark, folder):
    silver = silver_view(spark, folder)
    n = silver.count()
    got = {r[0]: r[1] for r in silver_reports.approx_top_titles(spark, folder).collect()}
    exact = {r[0]: r[1] for r in silver.groupBy("title_clean").count().collect()}
    assert len(got) == 20
    for title, est in got.items():
        assert abs(est - exact[title]) <= 0.001 * n
    kth = sorted(exact.values(), reverse=True)[19]
    for title, count in exact.items():
        if count > kth + 0.002 * n:
            assert title in got


def test_domain_classifier_beats_rules_on_held_out(spark, folder):
    silver = silver_view(spark, folder)
    labels = latest_label(read_input(spark, folder, "title_reviews"), "reviewed_domain")
    out, report = learn_labels(silver, labels, "reviewed_domain", "capability_domain",
                               "predicted_domain",
                               lambda: word_model("reviewed_domain", "capability_domain"))
    assert report.held_out_rows > 0
    chosen = report.model_accuracy if report.used == "model" else report.rule_accuracy
    assert chosen >= report.rule_accuracy
    assert out.count() == silver.count()


@pytest.mark.parametrize("name", ["sf0.01", "sf0.1"])
def test_salary_estimator_beats_domain_median(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    out, report = estimate_midpoints(silver_view(spark, folder))
    assert report.held_out_rows > 0
    assert report.model_mae <= 0.95 * report.baseline_mae
    assert out.where(F.col("predicted_midpoint") <= 0).count() == 0
