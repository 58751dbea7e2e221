import os

import pytest

from hirescope.plans import (
    bronze_reports,
    dashboard,
    insights,
    publishing,
    refining,
    reviews,
    silver_reports,
)
from hirescope.plans import reference_sql as ref
from hirescope.schemas import SILVER_COLUMNS
from tests.oracle import assert_same, duck

CASES = [
    (refining.silver_high_water_mark, ref.SILVER_HIGH_WATER_MARK_SQL),
    (refining.missed_late_rows, ref.MISSED_LATE_ROWS_SQL),
    (refining.refine_reconciliation, ref.REFINE_RECONCILIATION_SQL),
    (refining.classify_titles, ref.CLASSIFY_TITLES_SQL),
    (silver_reports.domain_breakdown, ref.DOMAIN_BREAKDOWN_SQL),
    (silver_reports.unclassified_titles, ref.UNCLASSIFIED_TITLES_SQL),
    (silver_reports.ambiguous_titles, ref.AMBIGUOUS_TITLES_SQL),
    (silver_reports.rule_change_impact, ref.RULE_CHANGE_IMPACT_SQL),
    (silver_reports.seniority_mix, ref.SENIORITY_MIX_SQL),
    (silver_reports.remote_share, ref.REMOTE_SHARE_SQL),
    (silver_reports.city_demand, ref.CITY_DEMAND_SQL),
    (silver_reports.domain_seniority_matrix, ref.DOMAIN_SENIORITY_MATRIX_SQL),
    (silver_reports.tech_ratio_by_company_month, ref.TECH_RATIO_BY_COMPANY_MONTH_SQL),
    (silver_reports.salary_by_domain, ref.SALARY_BY_DOMAIN_SQL),
    (silver_reports.contract_mix, ref.CONTRACT_MIX_SQL),
    (silver_reports.category_domain_crosstab, ref.CATEGORY_DOMAIN_CROSSTAB_SQL),
    (silver_reports.listing_latency, ref.LISTING_LATENCY_SQL),
    (silver_reports.employer_match_rate, ref.EMPLOYER_MATCH_RATE_SQL),
    (reviews.classifier_confusion, ref.CLASSIFIER_CONFUSION_SQL),
    (reviews.reviewer_agreement, ref.REVIEWER_AGREEMENT_SQL),
    (bronze_reports.bronze_quality_report, ref.BRONZE_QUALITY_REPORT_SQL),
    (bronze_reports.duplicate_job_ids, ref.DUPLICATE_JOB_IDS_SQL),
    (bronze_reports.employer_aliases, ref.EMPLOYER_ALIASES_SQL),
    (insights.posting_history, ref.POSTING_HISTORY_SQL),
    (insights.salary_layer, ref.SALARY_LAYER_SQL),
    (insights.description_terms, ref.DESCRIPTION_TERMS_SQL),
    (dashboard.tech_intensity_leaderboard, ref.TECH_INTENSITY_LEADERBOARD_SQL),
    (dashboard.month_over_month_change, ref.MONTH_OVER_MONTH_CHANGE_SQL),
    (dashboard.dominant_shift, ref.DOMINANT_SHIFT_SQL),
    (dashboard.new_domain_entries, ref.NEW_DOMAIN_ENTRIES_SQL),
    (dashboard.company_domain_pivot, ref.COMPANY_DOMAIN_PIVOT_SQL),
    (dashboard.rolling_quarter_mix, ref.ROLLING_QUARTER_MIX_SQL),
    (publishing.gold_change_report, ref.GOLD_CHANGE_REPORT_SQL),
    (publishing.gold_invariant_violations, ref.GOLD_INVARIANT_VIOLATIONS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference(spark, query, sql, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(query(spark, d), duck(d), sql)


RUNS = [
    (refining.refine_bronze, ref.REFINE_BRONZE_SQL),
]


@pytest.mark.parametrize("query,sql", RUNS, ids=[q.__name__ for q, _ in RUNS])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refine_runs_match_reference(spark, query, sql, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = query(spark, d)
    assert "processed_at" in df.columns
    compared = [c for c in df.columns if c != "processed_at"]
    expected = [c for c in SILVER_COLUMNS if c != "processed_at"]
    assert compared[:len(expected)] == expected
    assert_same(df.select(*compared), duck(d), sql, columns=compared)
