import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from hirescope import schemas
from hirescope.operators.gold import gold_rows
from hirescope.operators.pages import extract_postings
from hirescope.plans import jobs, landing
from hirescope.plans.dashboard import demand_in_month, dominant_in_month, hirers_in
from hirescope.sources.tables import GoldTable, ParquetTable, high_water_mark


def _bronze_rows(spark, rows):
    """Bronze rows (made up for the test) from (job_id, title, company, extracted_at)."""
    full = [("Acme", jid, title, company, "Toronto, ON", "desc", None, None, None, None, None,
             dt.datetime(2026, 2, 1), None, at) for jid, title, company, at in rows]
    return spark.createDataFrame(full, schemas.BRONZE)


def _folder():
    return tempfile.mkdtemp(prefix="hirescope-job-test-")


def result(id_, title):
    return {"id": id_, "title": title, "description": None, "company": {"display_name": "X"},
            "location": {"display_name": "Town"}, "category": {"label": "C"},
            "salary_min": None, "salary_max": None, "contract_type": None,
            "contract_time": None, "created": "2026-01-01", "redirect_url": None}


def test_pages_acceptance_and_first_row(spark):
    at = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    pages = [
        (1, "Zeta", 1, at, 200, [result("1", "a"), result("2", "b")]),
        (1, "Zeta", 2, at, 200, []),
        (1, "Zeta", 3, at, 200, [result("3", "c")]),
        (1, "Alpha", 1, at, 200, [result("2", "x"), result("4", "d")]),
        (1, "Alpha", 2, at, 200, None),  # an unreadable body
        (1, "Alpha", 3, at, 200, [result("5", "e")]),
        (1, "Mu", 1, at, 200, [dict(result("6", "f"), company=None)]),
        (1, "Mu", 2, at, 200, [result("7", "g")]),
        (1, "Mu", 3, at, 200, [result("8", "h")]),
        (1, "Mu", 4, at, 200, [result("9", "i")]),
        (1, "Unlisted", 1, at, 200, [result("10", "j")]),
    ]
    df = spark.createDataFrame(pages, schemas.SEARCH_PAGE)
    watch = spark.createDataFrame([("Zeta", 1), ("Alpha", 2), ("Mu", 3)], schemas.WATCHLIST)
    got = {r["job_id"]: (r["company_name_searched"], r["company"])
           for r in extract_postings(df, watch, max_pages=3).collect()}
    assert got == {"1": ("Zeta", "X"), "2": ("Zeta", "X"), "4": ("Alpha", "X"),
                   "6": ("Mu", None), "7": ("Mu", "X"), "8": ("Mu", "X")}


def _silver_from_counts(spark, spec):
    rows = []
    i = 0
    for company, domain, month, n in spec:
        for _ in range(n):
            rows.append((str(i), company, domain, month))
            i += 1
    return spark.createDataFrame(rows, "job_id string, company_clean string, "
                                       "capability_domain string, year_month string")


def test_gold_metrics(spark):
    spec = [("alpha", "data_ai", "2026-02", 2), ("alpha", "engineering", "2026-02", 2),
            ("alpha", "security", "2026-02", 1), ("beta", "cloud_infra", "2026-02", 5),
            ("gamma", "networking", "2026-02", 2), ("gamma", "security", "2026-02", 1),
            ("alpha", "engineering", "2026-03", 31), ("alpha", "data_ai", "2026-03", 1),
            ("beta", "data_ai", "2026-03", 2),
            ("alpha", "gtm", "2026-02", 3), ("delta", "other", "2026-02", 4)]
    gold = gold_rows(_silver_from_counts(spark, spec))
    got = {(r[0], r[1], r[2]): tuple(r[3:]) for r in gold.collect()}
    assert got == {
        ("alpha", "data_ai", "2026-02"): (2, 5, 0.4, 1, True, 1),
        ("alpha", "engineering", "2026-02"): (2, 5, 0.4, 1, True, 1),
        ("alpha", "security", "2026-02"): (1, 5, 0.2, 3, False, 1),
        ("beta", "cloud_infra", "2026-02"): (5, 5, 1.0, 1, True, 1),
        ("gamma", "networking", "2026-02"): (2, 3, 0.6667, 1, True, 2),
        ("gamma", "security", "2026-02"): (1, 3, 0.3333, 2, False, 2),
        ("alpha", "engineering", "2026-03"): (31, 32, 0.9688, 1, True, 1),
        ("alpha", "data_ai", "2026-03"): (1, 32, 0.0313, 2, False, 1),
        ("beta", "data_ai", "2026-03"): (2, 2, 1.0, 1, True, 2),
    }
    assert [tuple(r) for r in dominant_in_month(gold, "2026-03").select(
        "company_clean", "capability_domain", "job_count").collect()] == [
        ("alpha", "engineering", 31), ("beta", "data_ai", 2)]
    assert [tuple(r) for r in demand_in_month(gold, "2026-03").collect()] == [
        ("engineering", 31), ("data_ai", 3)]
    assert [r[0] for r in hirers_in(gold, "data_ai", "2026-03").collect()] == ["beta", "alpha"]


def test_ingest_skips_stored_ids_and_keeps_null_ids(spark):
    folder = _folder()
    bronze = ParquetTable(spark, os.path.join(folder, "bronze"), schemas.BRONZE)
    at = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    watch = spark.createDataFrame([("Acme", 1)], schemas.WATCHLIST)

    def pages(run, results):
        return spark.createDataFrame([(run, "Acme", 1, at, 200, results)], schemas.SEARCH_PAGE)

    first = jobs.ingest(pages(1, [result("1", "one"), result("2", "two")]), watch, bronze)
    second = jobs.ingest(pages(2, [result("2", "edited"), result("3", "three")]), watch, bronze)

    def counts(report):
        return [tuple(run[c] for c in ("run_id", "results_fetched", "extracted", "loaded", "skipped_known"))
                for run in report.runs]

    assert counts(first) == [(1, 2, 2, 2, 0)] and counts(second) == [(2, 2, 2, 1, 1)]
    assert (first.loaded, second.loaded) == (2, 1)
    titles = {r["job_id"]: r["job_title"] for r in bronze.read().collect()}
    assert titles == {"1": "one", "2": "two", "3": "three"}
    again = jobs.ingest(pages(3, [result("1", "one")]), watch, bronze)
    assert not again.written
    for _ in range(2):
        jobs.ingest(pages(4, [result(None, "no id a"), result(None, "no id b")]), watch, bronze)
    assert bronze.read().where(F.col("job_id").isNull()).count() == 2


def test_refine_mark_and_late_rows(spark):
    folder = _folder()
    bronze = ParquetTable(spark, os.path.join(folder, "bronze"), schemas.BRONZE)
    silver = ParquetTable(spark, os.path.join(folder, "silver"), schemas.SILVER,
                          merge_columns=True)
    t = dt.datetime(2026, 3, 1)
    bronze.append(_bronze_rows(spark, [("1", "Data Engineer", "Acme", t),
                                       ("2", "CTO", "Acme", t + dt.timedelta(seconds=1))]))
    assert high_water_mark(silver) == dt.datetime(2000, 1, 1)
    first = jobs.refine(bronze, silver)
    assert first.loaded == 1 and first.domains == [("data_ai", 1)]
    # the rejected newest row does not move the mark
    assert high_water_mark(silver) == t
    bronze.append(_bronze_rows(spark, [("3", "Cloud Architect", "Acme", t),
                                       ("4", "Cloud Architect", "Acme",
                                        t + dt.timedelta(microseconds=1))]))
    second = jobs.refine(bronze, silver)
    # row 2 (rejected) is read again; row 3 at the mark is never read
    ids = sorted(r[0] for r in silver.read().select("job_id").collect())
    assert ids == ["1", "4"] and second.loaded == 1


def test_refine_takes_on_new_columns(spark):
    folder = _folder()
    bronze = ParquetTable(spark, os.path.join(folder, "bronze"), schemas.BRONZE,
                          merge_columns=True)
    silver = ParquetTable(spark, os.path.join(folder, "silver"), schemas.SILVER,
                          merge_columns=True)
    t = dt.datetime(2026, 3, 1)
    bronze.append(_bronze_rows(spark, [("1", "Data Engineer", "Acme", t)]))
    jobs.refine(bronze, silver)
    extra = _bronze_rows(spark, [("2", "Data Analyst", "Acme", t + dt.timedelta(days=1))]) \
        .withColumn("salary_is_predicted", F.lit("1"))
    bronze.append(extra)
    jobs.refine(bronze, silver)
    got = {r["job_id"]: r["salary_is_predicted"] for r in silver.read().collect()}
    assert got == {"1": None, "2": "1"}


def test_gold_month_replacement(spark):
    gold = GoldTable(spark, os.path.join(_folder(), "gold"))
    spec_old = [("alpha", "data_ai", "2026-01", 1), ("alpha", "data_ai", "2026-02", 9),
                ("alpha", "data_ai", None, 4)]
    gold.replace_months(gold_rows(_silver_from_counts(spark, spec_old)))
    spec_new = [("beta", "security", "2026-02", 2), ("beta", "security", "2026-03", 3)]
    new = gold_rows(_silver_from_counts(spark, spec_new))
    gold.replace_months(new)
    gold.replace_months(new.limit(0))
    got = sorted(((r[0], r[2], r[3]) for r in gold.read().collect()),
                 key=lambda x: (x[0], x[1] or "", x[2]))
    assert got == [("alpha", None, 4), ("alpha", "2026-01", 1), ("beta", "2026-02", 2),
                   ("beta", "2026-03", 3)]


def test_gold_seed_months_are_replaced_not_copied(spark):
    folder = _folder()
    seed_path = os.path.join(folder, "stored_gold.parquet")
    spec_old = [("alpha", "data_ai", "2026-01", 1), ("alpha", "data_ai", "2026-02", 9),
                ("alpha", "data_ai", None, 4)]
    gold_rows(_silver_from_counts(spark, spec_old)).write.parquet(seed_path)
    gold = GoldTable(spark, os.path.join(folder, "gold"), seed_paths=(seed_path,))
    assert gold.read().count() == 3
    spec_new = [("beta", "security", "2026-02", 2), ("beta", "security", None, 5)]
    gold.replace_months(gold_rows(_silver_from_counts(spark, spec_new)))
    got = sorted(((r[0], r[2], r[3]) for r in gold.read().collect()),
                 key=lambda x: (x[0], x[1] or "", x[2]))
    assert got == [("alpha", "2026-01", 1), ("beta", None, 5), ("beta", "2026-02", 2)]
    # the stored rows themselves are untouched
    assert spark.read.parquet(seed_path).count() == 3


def test_empty_silver_folder_is_an_empty_table(spark):
    folder = _folder()
    silver = ParquetTable(spark, folder, schemas.SILVER, merge_columns=True)
    assert os.listdir(folder) == []
    assert silver.read().count() == 0
    assert high_water_mark(silver) == dt.datetime(2000, 1, 1)


def test_publishing_without_technical_postings_changes_nothing(spark):
    silver = ParquetTable(spark, os.path.join(_folder(), "silver"), schemas.SILVER)
    gold = GoldTable(spark, os.path.join(_folder(), "gold"))
    assert jobs.publish(silver, gold) == jobs.PublishReport(rows=0, written=False)
    assert not gold.exists() and gold.read().count() == 0


def test_watch_list_of_any_length_is_compared(spark):
    pages = spark.createDataFrame(
        [(1, "firm 0", 1, dt.datetime(2026, 1, 1), 500, None)], schemas.SEARCH_PAGE)
    listed = spark.range(100_001).selectExpr("concat('firm ', id) AS company_name_searched",
                                             "cast(id AS int) AS company_ord")
    assert landing.gaps(pages, listed).count() == 100_001
