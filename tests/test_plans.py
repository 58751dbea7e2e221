"""Physical-plan checks: pruning, pushdown, partition pruning, JVM-only work."""

import contextlib
import datetime as dt
import io
import os

import pytest

from hirescope.operators.gold import gold_rows
from hirescope.plans import dashboard, jobs
from hirescope.plans.pipeline import bronze_table, published_gold, refined_silver
from hirescope.sources.tables import rows_after
from hirescope.workspace import new_run_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("extended")
    return out.getvalue()


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_gold_reads_three_silver_columns(spark, folder):
    silver = refined_silver(spark, folder, "plan")
    plan = plan_of(gold_rows(silver.read()))
    assert "ReadSchema: struct<company_clean:string,year_month:string,capability_domain:string>" \
        in plan or "struct<company_clean:string,capability_domain:string,year_month:string>" in plan
    assert "PushedFilters: [In(capability_domain" in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_month_filter_prunes_gold_partitions(spark, folder):
    gold = published_gold(spark, folder).read()
    plan = plan_of(dashboard.dominant_in_month(gold, "2026-11"))
    assert "PartitionFilters: [isnotnull(year_month" in plan
    assert "(year_month#" in plan and "= 2026-11)" in plan


def test_refine_reads_after_the_mark_in_the_scan(spark, folder):
    bronze = bronze_table(spark, folder, new_run_dir(spark, "plan"))
    df = rows_after(bronze.read(), dt.datetime(2026, 1, 1))
    plan = plan_of(df)
    assert "GreaterThan(extracted_at,2026-01-01T00:00)" in plan


def test_core_jobs_stay_in_the_jvm(spark, folder):
    from hirescope.operators.pages import conform_bronze, extract_postings, new_postings
    from hirescope.operators.refine import refine_rows
    from hirescope.sources.inputs import read_input
    bronze = read_input(spark, folder, "bronze_postings")
    pages = read_input(spark, folder, "search_pages")
    watch = read_input(spark, folder, "watch_employers")
    for df in (refine_rows(bronze), gold_rows(refine_rows(bronze)),
               new_postings(conform_bronze(extract_postings(pages, watch)), bronze)):
        plan = plan_of(df)
        assert not any(node in plan for node in PYTHON_NODES)
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_bronze_ids_are_filtered_in_place_not_shuffled(spark, folder):
    from hirescope.operators.pages import conform_bronze, extract_postings, new_postings
    from hirescope.sources.inputs import read_input
    bronze = read_input(spark, folder, "bronze_postings")
    pages = read_input(spark, folder, "search_pages")
    watch = read_input(spark, folder, "watch_employers")
    plan = plan_of(new_postings(conform_bronze(extract_postings(pages, watch)), bronze))
    assert "ReadSchema: struct<job_id:string>" in plan
    assert "LeftAnti" in plan
    # the batch ids are broadcast into the Bronze id scan's semi join
    assert "BroadcastHashJoin [job_id" in plan and "LeftSemi, BuildRight" in plan


def test_refine_job_skips_an_empty_batch(spark, folder):
    run = new_run_dir(spark, "plan-empty")
    bronze = bronze_table(spark, folder, run)
    from hirescope.plans.pipeline import silver_table
    silver = silver_table(spark, run)
    assert jobs.refine(bronze, silver).written
    assert not jobs.refine(bronze, silver).written
