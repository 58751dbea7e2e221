import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from hirescope import schemas
from hirescope.operators.pages import extract_postings
from hirescope.sources.inputs import scan_pages_json
from hirescope.sources.tables import create_tables, high_water_mark


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def _posting(i):
    return {"id": str(i), "title": f"Engineer {i}", "company": {"display_name": "X"},
            "location": None, "category": {"label": "IT Jobs"}, "salary_min": 1.0,
            "created": "2026-01-01T00:00:00Z"}


def test_json_landing_scan(spark):
    root = tempfile.mkdtemp(prefix="hirescope-landing-")
    base = os.path.join(root, "run_id=7")
    _write(os.path.join(base, "company_name_searched=Zeta", "page=1", "r.json"),
           json.dumps({"results": [_posting(1), _posting(2)]}))
    _write(os.path.join(base, "company_name_searched=Zeta", "page=2", "r.json"),
           json.dumps({"results": []}))
    _write(os.path.join(base, "company_name_searched=Zeta", "page=3", "r.json"),
           json.dumps({"results": [_posting(3)]}))
    _write(os.path.join(base, "company_name_searched=Alpha", "page=1", "r.json"),
           json.dumps({"results": [_posting(2), _posting(4)]}))
    # a truncated body, made up for the test: the page reads as failed
    _write(os.path.join(base, "company_name_searched=Alpha", "page=2", "r.json"),
           '{"results": [{"id": "5"')
    _write(os.path.join(base, "company_name_searched=Alpha", "page=3", "r.json"),
           json.dumps({"results": [_posting(5)]}))
    pages = scan_pages_json(spark, root)
    statuses = {(r["company_name_searched"], r["page"]): r["http_status"]
                for r in pages.select("company_name_searched", "page", "http_status").collect()}
    assert statuses[("Alpha", 2)] != 200 and statuses[("Alpha", 1)] == 200
    watch = spark.createDataFrame([("Zeta", 1), ("Alpha", 2)], schemas.WATCHLIST)
    got = {r["job_id"]: r["company_name_searched"]
           for r in extract_postings(pages, watch, max_pages=3).collect()}
    assert got == {"1": "Zeta", "2": "Zeta", "4": "Alpha"}


def test_create_tables_and_default_mark(spark):
    root = tempfile.mkdtemp(prefix="hirescope-tables-")
    tables = create_tables(spark, root)
    assert tables["bronze"].read().schema == schemas.BRONZE
    assert tables["gold"].read().count() == 0
    assert high_water_mark(tables["silver"]) == dt.datetime(2000, 1, 1)
    row = spark.createDataFrame([("a", "1", "Data Engineer", None, None, None, None, None, None,
                                  None, None, None, None, dt.datetime(2026, 1, 1))],
                                schemas.BRONZE)
    tables["bronze"].append(row)
    again = create_tables(spark, root)
    assert again["bronze"].read().where(F.col("job_id").isNotNull()).count() == 1
