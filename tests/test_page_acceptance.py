"""Which landed pages of a search run count."""

from hirescope.operators.pages import page_acceptance


def test_a_page_numbered_zero_does_not_stop_the_run(spark):
    results = [("one",)]
    pages = spark.createDataFrame(
        [(1, "A", page, status, results) for page, status in [(0, 200), (1, 200), (2, 200), (3, 500), (4, 200)]],
        "run_id long, company_name_searched string, page int, http_status int, results array<struct<id: string>>")
    assert sorted(r["page"] for r in page_acceptance(pages).where("accepted").collect()) == [1, 2]
