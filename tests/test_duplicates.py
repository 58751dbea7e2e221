import datetime as dt
import os

from pyspark.sql import functions as F

from hirescope.operators.reposts import repost_chains
from hirescope.operators.similarity import minhash_signatures, near_duplicate_pairs
from hirescope.plans import duplicates
from hirescope.plans import reference_sql as ref
from tests.oracle import assert_same, duck
from tests.test_plans import plan_of


def test_repost_clusters_match_reference(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    assert_same(duplicates.repost_clusters(spark, d), duck(d), ref.REPOST_CLUSTERS_SQL)


def test_repost_chaining_spans_more_than_the_gap(spark):
    t0 = dt.datetime(2026, 1, 1)
    rows = [
        # three reposts 50 days apart chain into one cluster 100 days long
        ("1", "Acme", " data engineer ", "Town", t0),
        ("2", "Acme", "data engineer", "Town", t0 + dt.timedelta(days=50)),
        ("3", "Acme", "data engineer", "Town", t0 + dt.timedelta(days=100)),
        # 61 days after the last one: a new opening, alone
        ("4", "Acme", "data engineer", "Town", t0 + dt.timedelta(days=161)),
        # exactly 60 days apart: linked
        ("5", "Beta", "qa lead", "City", t0),
        ("6", "Beta", "qa lead", "City", t0 + dt.timedelta(days=60)),
        # missing location or id: left out
        ("7", "Beta", "qa lead", None, t0),
        (None, "Beta", "qa lead", "City", t0),
    ]
    df = spark.createDataFrame(rows, "job_id string, company_name_searched string, "
                                     "title_clean string, location string, created timestamp_ntz")
    got = {r["job_id"]: (r["cluster_id"], r["cluster_size"]) for r in repost_chains(df).collect()}
    assert got == {"1": ("1", 3), "2": ("1", 3), "3": ("1", 3), "5": ("5", 2), "6": ("5", 2)}


def test_near_duplicates_against_exact_pairs(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = {(r[0], r[1]): r[2] for r in duplicates.near_duplicate_descriptions(spark, d).collect()}
    exact = {(r[0], r[1]): r[2] for r in duck(d).sql(
        ref.NEAR_DUPLICATE_DESCRIPTIONS_EXACT_SQL).fetchall()}
    assert exact, "the tables hold near-duplicate descriptions"
    found = sum(1 for k in exact if k in got)
    assert found / len(exact) >= 0.95
    for k, sim in got.items():
        assert k[0] < k[1]
        assert sim >= 0.5
        if k in exact:
            assert abs(sim - exact[k]) <= 0.05


def test_near_duplicates_small_cases(spark):
    # made-up descriptions: copies, a one-word edit with odd case and spacing,
    # an unrelated text, too few words and a NULL
    rows = [
        ("a", "one two three four five six seven eight nine ten"),
        ("b", "one two three four five six seven eight nine ten"),
        ("c", "ONE two  three four five six seven eight nine eleven"),
        ("d", "completely different words in this posting text here"),
        ("e", "two words"),
        ("f", None),
    ]
    df = spark.createDataFrame(rows, "job_id string, description string")
    got = {(r[0], r[1]): r[2] for r in near_duplicate_pairs(df, "job_id", "description").collect()}
    assert got[("a", "b")] == 1.0
    # 7 shared trigrams of 9 distinct ones in the union
    assert abs(got[("a", "c")] - 7 / 9) < 1e-12
    assert abs(got[("b", "c")] - 7 / 9) < 1e-12
    assert set(got) == {("a", "b"), ("a", "c"), ("b", "c")}


def test_repost_ordering_runs_on_bucket_aggregates(spark):
    import contextlib
    import io
    import re
    t0 = dt.datetime(2026, 1, 1)
    # made-up postings of one employer, title and location
    rows = [(str(i), "Acme", "qa lead", "City", t0 + dt.timedelta(days=i)) for i in range(50)]
    df = spark.createDataFrame(rows, "job_id string, company_name_searched string, "
                                     "title_clean string, location string, created timestamp_ntz")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        repost_chains(df).explain()
    # the ordered pass's exchange (per employer, title, location) reads the
    # bucket-level aggregate, not the postings
    shape = (r"Exchange hashpartitioning\(company_name_searched#\d+, _title#\d+, "
             r"location#\d+, \d+\)[^\n]*\n[^\n]*Aggregate\(key=\[company_name_searched#\d+, "
             r"_title#\d+, location#\d+, _bucket")
    assert re.search(shape, out.getvalue())
    got = {r["job_id"]: r["cluster_size"] for r in repost_chains(df).collect()}
    assert set(got.values()) == {50}


def test_signatures_of_grouped_sets_are_not_shuffled(spark):
    sets = (spark.createDataFrame([("1", 5, ["a", "b"]), ("2", 6, ["b"])], "doc string, h long, sh array<string>")
            .groupBy("h").agg(F.min("doc").alias("set_id"), F.first("sh").alias("sh")))
    plan = plan_of(minhash_signatures(sets, ["h", "set_id"], "sh", 4)).split("Physical Plan")[1]
    assert plan.count("Exchange hashpartitioning") == 1
