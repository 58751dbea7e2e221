"""Jobs over stored tables on small made-up rows, worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hirescope import schemas
from hirescope.operators.medians import exact_medians
from hirescope.plans import insights, jobs, landing
from hirescope.plans.pipeline import silver_view
from hirescope.sources.inputs import RESPONSE
from hirescope.sources.tables import create_tables, table_layouts
from tests.test_jobs import result
from tests.test_plans import plan_of

AT = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


@pytest.fixture
def store(spark, tmp_path):
    tables = create_tables(spark, str(tmp_path / "store"))
    return tables["bronze"], tables["silver"], tables["gold"]


def posting(job, title, day, company="Acme", created=dt.datetime(2026, 2, 1)):
    return (company, job, title, company, "Town", "text", None, None, None, None, None, created, None,
            dt.datetime(2026, 1, day))


def add(spark, bronze, *rows):
    bronze.append(spark.createDataFrame(list(rows), schemas.BRONZE))


def pages(spark, *rows):
    return spark.createDataFrame([(run, name, page, AT + dt.timedelta(days=run), 200, found)
                                  for run, name, page, found in rows], schemas.SEARCH_PAGE)


def watch(spark, *names):
    return spark.createDataFrame([(n, k) for k, n in enumerate(names, 1)], schemas.WATCHLIST)


def counts(gold):
    return {(r["company_clean"], r["capability_domain"], r["year_month"]): r["job_count"] for r in gold.read().collect()}


def test_tables_are_reset_on_request_only(spark, store, tmp_path):
    bronze, _, gold = store
    add(spark, bronze, posting("1", "Data Engineer", 5))
    gold.replace_months(spark.createDataFrame([("a", "data_ai", None, 1, 1, 1.0, 1, True, 1)], schemas.GOLD))
    root = str(tmp_path / "store")
    for reset, expected in ((False, (1, 0, 1)), (True, (0, 0, 0)), (True, (0, 0, 0))):
        found = table_layouts(create_tables(spark, root, reset))
        assert tuple({r["layer"]: r["row_count"] for r in found}[x] for x in ("bronze", "silver", "gold")) == expected
        assert [(r["column_name"], r["data_type"]) for r in found if r["layer"] == "gold"] == [
            (f.name, f.dataType.simpleString()) for f in schemas.GOLD.fields]


def test_raw_responses_end_pages_at_unreadable_bodies(spark, store):
    bronze, *_ = store
    good = '{"count": 1, "results": [{"id": 7, "title": "Data Engineer", "company": null, "new": {"a": [1]}}]}'
    rows = [(1, "Acme", 1, AT, 200, good), (1, "Acme", 2, AT, 200, good[:60]),
            (1, "Acme", 3, AT, 200, good.replace("7", "8")), (1, "Zeta", 1, AT, 503, "busy"),
            (1, "Beta", 1, AT, 200, '{"results": [{"id": "9", "salary_min": 10.5}]}'), (1, "Beta", 2, AT, 200, None)]
    report = landing.ingest_responses(spark.createDataFrame(rows, RESPONSE), watch(spark, "Acme", "Zeta", "Beta"), bronze)
    stored = {r["job_id"]: (r["company"], r["salary_min"], r["extracted_at"]) for r in bronze.read().collect()}
    assert stored == {"7": (None, None, AT.replace(tzinfo=None)), "9": (None, 10.5, AT.replace(tzinfo=None))}
    assert [(f["outcome"], f["pages"]) for f in report.failures] == [("http_503", 1), ("unreadable", 2)]


def test_csv_backup_keeps_every_character(spark, store, tmp_path):
    bronze, *_ = store
    odd = ["", " ", "\\N", "\\", '"', '",\n"', "a\r\nb\rc\n", " é \t", "#x", "\\\\N", "nul\u0000l", None]
    landed = pages(spark, (1, "Acme", 1, [dict(result(f"00{k}", text), description=text, salary_min=0.1 + k)
                                          for k, text in enumerate(odd)]))
    extract = landing.extract_postings(landed, watch(spark, "Acme"))
    landing.back_up_extract(extract, str(tmp_path / "csv"))
    saved = landing.read_backup(spark, str(tmp_path / "csv")).select(*extract.columns)
    assert sorted(saved.collect(), key=lambda r: r["job_id"]) == sorted(extract.collect(), key=lambda r: r["job_id"])
    assert jobs.load_extract(saved, bronze).loaded == len(odd) and jobs.load_extract(saved, bronze).loaded == 0


def test_turnover_passes_over_runs_without_pages(spark):
    landed = pages(spark, (1, "Acme", 1, [result("1", "a"), result("2", "b"), result("2", "b")]), (2, "Acme", 1, []),
                   (3, "Acme", 1, [result("2", "b"), result("3", "c"), result(None, "d")]),
                   (4, "Acme", 1, [result(None, "d")]), (4, "Acme", 3, [result("1", "a")]))
    rows = [tuple(r)[2:] for r in landing.turnover(landed, watch(spark, "Acme")).orderBy("run_id").collect()]
    assert rows == [(None, 2, 2, 0, 0, False), (1, 2, 1, 1, 1, True), (3, 0, 0, 0, 2, False)]


def test_versions_return_to_older_values(spark):
    nan = float("nan")
    loads = [("1", "a", nan, 1), ("1", "a", nan, 2), ("1", "b", None, 3), ("1", "a", nan, 4), ("1", "a", nan, 4), (None, "x", 1.0, 1)]
    rows = [("Acme", job, title, None, None, None, pay, None, None, None, None, None, None, dt.datetime(2026, 1, day))
            for job, title, pay, day in loads]
    found = insights.versions(spark.createDataFrame(rows, schemas.BRONZE)).orderBy("version").collect()
    day = [None, *(dt.datetime(2026, 1, k) for k in range(1, 5))]
    assert [tuple(r) for r in found] == [("1", 1, day[1], day[3], None), ("1", 2, day[3], day[4], "job_title,salary_min"),
                                         ("1", 3, day[4], None, "job_title,salary_min")]


def test_medians_of_a_group_over_many_tasks(spark):
    values = [(k % 7 * 1000 + k, "a") for k in range(4001)] + [(1, "b"), (4, "b"), (5, None), (None, "c")]
    rows = spark.createDataFrame([(float(v) if v is not None else None, key) for v, key in values], "v double, key string")
    found = {r["key"]: (r["count"], r["median"]) for r in exact_medians(rows, ["key"], "v").collect()}
    whole = sorted(v for v, key in values if key == "a")
    assert found == {"a": (4001, whole[2000]), "b": (2, 2.5), None: (1, 5.0)}


def test_yearly_pay(spark):
    inf, nan = float("inf"), float("nan")
    rows = spark.createDataFrame([(20.0, 30.0), (90_000.0, 80_000.0), (nan, 100.0), (0.0, inf), (None, -5.0)],
                                 "salary_min double, salary_max double")
    assert [r[0] for r in rows.select(insights.yearly_pay()).collect()] == [52_000.0, 85_000.0, 208_000.0, None, None]


def test_words_of_descriptions(spark):
    texts = ["C++ and c# C++ Été x-y", "cut off her…", "not cut …", "…", ""]
    rows = spark.createDataFrame([(t,) for t in texts], "d string").select(insights.words_of(F.col("d"))).collect()
    assert [r[0] for r in rows] == [["c++", "and", "c#", "été", "x", "y"], ["cut", "off"], ["not", "cut"], [], []]


def test_reports_read_only_what_they_need(spark, sf_small):
    plan = plan_of(silver_view(spark, sf_small, "capability_domain"))
    read = plan.split("ReadSchema: ")[-1].split(">")[0]
    assert "description" not in read and "redirect_url" not in read and "job_title" in read
    paged = spark.read.schema(schemas.SEARCH_PAGE).parquet(f"{sf_small}/search_pages.parquet")
    read = plan_of(landing.cutoffs(paged, watch(spark, "Acme"))).split("ReadSchema: ")
    assert not any("description" in part or "redirect_url" in part for part in read[1:])
