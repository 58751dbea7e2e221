import pytest

from hirescope.plans import dashboard, publishing, reference_sql as ref
from tests.oracle import assert_same, duck

ORDERED = [
    (dashboard.primary_focus, ref.PRIMARY_FOCUS_SQL),
    (dashboard.company_trend, ref.COMPANY_TREND_SQL),
    (dashboard.domain_demand, ref.DOMAIN_DEMAND_SQL),
    (dashboard.top_hirers, ref.TOP_HIRERS_SQL),
    (dashboard.domain_totals, ref.DOMAIN_TOTALS_SQL),
    (dashboard.domain_trend, ref.DOMAIN_TREND_SQL),
    (dashboard.domain_leaders, ref.DOMAIN_LEADERS_SQL),
    (dashboard.gold_months, ref.GOLD_MONTHS_SQL),
]


@pytest.mark.parametrize("query,sql", ORDERED, ids=[q.__name__ for q, _ in ORDERED])
def test_dashboard_matches_reference(spark, sf_mid, query, sql):
    assert_same(query(spark, sf_mid), duck(sf_mid), sql, ordered=True)


def test_domain_concentration(spark, sf_mid):
    assert_same(dashboard.domain_concentration(spark, sf_mid), duck(sf_mid),
                ref.DOMAIN_CONCENTRATION_SQL)


def test_coverage(spark, sf_mid):
    assert_same(dashboard.gold_company_coverage(spark, sf_mid), duck(sf_mid),
                ref.GOLD_COMPANY_COVERAGE_SQL)


def test_publish_gold(spark, sf_mid):
    assert_same(publishing.publish_gold(spark, sf_mid), duck(sf_mid), ref.PUBLISH_GOLD_SQL)


def test_publish_replace_months(spark, sf_mid):
    assert_same(publishing.publish_replace_months(spark, sf_mid), duck(sf_mid),
                ref.PUBLISH_REPLACE_MONTHS_SQL)
