import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from hirescope.functions import (
    classify_domain,
    classify_seniority,
    clean_company,
    clean_title,
    date_parts,
    exact_share,
    extract_city,
    flag_remote,
    is_usable_title,
    normalize_nulls,
    parse_iso_timestamp,
)

# title, seniority, capability_domain (None: dropped by the title filter)
TITLES = [
    ("Senior Machine Learning Engineer", "Senior", "data_ai"),
    ("Data Engineer", "Mid", "data_ai"),
    ("Jr. ETL Developer", "Junior", "data_ai"),
    ("Cloud Security Engineer", "Mid", "cloud_infra"),
    ("Staff Platform Engineer", "Senior", "cloud_infra"),
    ("DevOps Lead (Remote)", "Senior", "cloud_infra"),
    ("Chief Security Officer", "Executive", "security"),
    ("Threat Researcher", "Mid", "security"),
    ("Principal Network Engineer", "Senior", "networking"),
    ("5G Routing Specialist", "Mid", "networking"),
    ("VP Sales", "Executive", "gtm"),
    ("Product Manager", "Manager", "gtm"),
    ("Engineering Manager", "Manager", "gtm"),
    ("Manager, Software Engineering", "Manager", "engineering"),
    ("Sr. Backend Developer", "Senior", "engineering"),
    ("Sr Frontend Developer", "Mid", "engineering"),
    ("Head of Engineering", "Director", "engineering"),
    ("Director of Engineering", "Executive", "engineering"),
    ("QA Contractor", "Executive", "engineering"),
    ("Sales Associate", "Junior", "security"),
    ("Retail Supervisor", "Mid", "data_ai"),
    ("IT Specialist", "Mid", "other"),
    ("UI Designer", "Mid", "other"),
    ("Technical Support Analyst", "Mid", "engineering"),
    ("Field Service Technician", "Mid", "support_services"),
    ("Customer Support Agent", "Mid", "support_services"),
    ("Accountant", "Mid", "gtm"),
    ("Représentant des ventes", "Mid", "gtm"),
    ("Cook", "Mid", "other"),
    ("CTO", None, None),
    (None, None, None),
]


def test_title_rules(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in TITLES], "job_title string")
    tc = clean_title(F.col("job_title"))
    rows = df.select("job_title", is_usable_title(F.col("job_title")).alias("ok"),
                     classify_seniority(tc).alias("s"), classify_domain(tc).alias("d")).collect()
    for (title, seniority, domain), row in zip(TITLES, rows):
        assert row["job_title"] == title
        if seniority is None:
            assert not row["ok"]
        else:
            assert row["ok"] and (row["s"], row["d"]) == (seniority, domain), title


@pytest.mark.parametrize("name,expected", [
    ("Acme Inc.", "acme"), ("Acme Corporation", "acme"), ("Acme, Inc.", "acme,"),
    ("Acme Corp Ltd", "acme corp"), ("Acme Inc ", "acme inc"), ("Acme Co", "acme co"),
    ("Zinc", "zinc"), (None, None)])
def test_clean_company(spark, name, expected):
    df = spark.createDataFrame([(name,)], "n string")
    assert df.select(clean_company(F.col("n"))).first()[0] == expected


@pytest.mark.parametrize("location,city,remote", [
    ("Toronto, Ontario", "Toronto", False), (" Ottawa , Ontario, Canada", "Ottawa", False),
    ("Canada", "Canada", False), ("REMOTE, Canada", "REMOTE", True), (", Quebec", "", False),
    ("", "", False), (None, None, False)])
def test_city_and_remote(spark, location, city, remote):
    df = spark.createDataFrame([("Analyst", location)], "t string, l string")
    row = df.select(extract_city(F.col("l")).alias("c"),
                    flag_remote(F.col("t"), F.col("l")).alias("r")).first()
    assert (row["c"], row["r"]) == (city, remote)


def test_remote_from_title(spark):
    df = spark.createDataFrame([("DevOps Lead (Remote)", None)], "t string, l string")
    assert df.select(flag_remote(F.col("t"), F.col("l"))).first()[0] is True


def test_normalize_nulls(spark):
    rows = [("nan", float("nan")), ("NaN", 0.0), ("NAN", 1.5), (" nan", None),
            ("Nanaimo", 2.0), ("null", 3.0), ("", 4.0)]
    df = spark.createDataFrame(rows, "s string, x double")
    got = [tuple(r) for r in normalize_nulls(df).collect()]
    assert got == [(None, None), (None, 0.0), (None, 1.5), (" nan", None), ("Nanaimo", 2.0),
                   ("null", 3.0), ("", 4.0)]


@pytest.mark.parametrize("zone", ["UTC", "America/Toronto"])
def test_date_parts_ignore_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = [(dt.datetime(2026, 2, 28, 23, 59, 59),), (dt.datetime(2026, 3, 1, 0, 0, 0),),
                (None,)]
        df = spark.createDataFrame(rows, "c timestamp_ntz")
        y, m, ym = date_parts(F.col("c"))
        got = [tuple(r) for r in df.select(y, m, ym).collect()]
        assert got == [(2026, 2, "2026-02"), (2026, 3, "2026-03"), (None, None, None)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_parse_iso_timestamp(spark):
    rows = ["2026-12-03T04:12:41Z", "2026-12-03T04:12:41", "2026-12-03", "N/A", "", None,
            "2026-02-30", "yesterday"]
    df = spark.createDataFrame([(r,) for r in rows], "t string")
    got = [r[0] for r in df.select(parse_iso_timestamp(F.col("t"))).collect()]
    assert got[:3] == [dt.datetime(2026, 12, 3, 4, 12, 41), dt.datetime(2026, 12, 3, 4, 12, 41),
                       dt.datetime(2026, 12, 3)]
    assert got[3:] == [None] * 5


def test_exact_share_rounds_half_up_from_the_fraction(spark):
    pairs = [(k, n) for n in range(1, 120) for k in range(0, n + 1)] + [(57, 800), (1, 3)]
    df = spark.createDataFrame(pairs, "k long, n long")
    got = df.select("k", "n", exact_share(F.col("k"), F.col("n")).alias("s")).collect()
    for k, n, s in got:
        expected = math.floor((20000 * k + n) / (2 * n)) / 10000
        assert s == expected, (k, n, s)
    assert dict(((r[0], r[1]), r[2]) for r in got)[(57, 800)] == 0.0713


def test_whole_word_domain_rules(spark):
    from hirescope.functions import classify_whole_words
    cases = [("sales associate", "gtm"), ("retail supervisor", "other"),
             ("engineering manager", "gtm"), ("manager, software engineering", "engineering"),
             ("director of engineering", "other"), ("sr. data engineer", "data_ai"),
             ("ai/ml engineer", "data_ai"), ("5g network planner", "networking"),
             ("cloud-native developer", "cloud_infra")]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r[0] for r in df.select(classify_whole_words(F.col("t"))).collect()]
    assert got == [d for _, d in cases]


def test_keyword_features_separate_words_from_substrings(spark):
    from hirescope.operators.learning import keyword_model
    stage = keyword_model("y", "seniority", ["sr.", "head of", "cto"])[0]
    df = spark.createDataFrame([("sr. engineer",), ("director",), ("cto",), ("srx engineer",)],
                               "title_clean string")
    got = [tuple(r) for r in stage.transform(df).select(
        "kw_any_0", "kw_word_0", "kw_any_2", "kw_word_2").collect()]
    assert got == [(1.0, 1.0, 0.0, 0.0), (0.0, 0.0, 1.0, 0.0), (0.0, 0.0, 1.0, 1.0),
                   (0.0, 0.0, 0.0, 0.0)]
