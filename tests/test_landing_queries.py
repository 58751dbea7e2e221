import pytest

from hirescope.plans import landing, reference_sql as ref
from tests.oracle import assert_same, duck

CASES = [
    (landing.flatten_search_pages, ref.FLATTEN_SEARCH_PAGES_SQL),
    (landing.ingest_pages, ref.INGEST_PAGES_SQL),
    (landing.ingest_rerun, ref.INGEST_RERUN_SQL),
    (landing.page_cutoffs, ref.PAGE_CUTOFFS_SQL),
    (landing.ingest_load_counts, ref.INGEST_LOAD_COUNTS_SQL),
    (landing.page_fetch_counts, ref.PAGE_FETCH_COUNTS_SQL),
    (landing.extract_company_coverage, ref.EXTRACT_COMPANY_COVERAGE_SQL),
    (landing.top_categories, ref.TOP_CATEGORIES_SQL),
    (landing.watchlist_gaps, ref.WATCHLIST_GAPS_SQL),
    (landing.listing_turnover, ref.LISTING_TURNOVER_SQL),
    (landing.restore_extract_backup, ref.INGEST_PAGES_SQL),
    (landing.fetch_outcomes, ref.FETCH_OUTCOMES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landing_matches_reference(spark, query, sql, folder):
    import os
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(query(spark, d), duck(d), sql)
