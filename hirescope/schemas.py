"""Typed schemas of the landed pages and the Bronze, Silver and Gold tables.

Every column is nullable. Reading with these schemas, rather than inferring,
keeps types stable across files and lets a partition column that holds only
NULL keep its declared type.
"""

from pyspark.sql import types as T

POSTING_RESULT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("company", T.StructType([T.StructField("display_name", T.StringType())])),
    T.StructField("location", T.StructType([T.StructField("display_name", T.StringType())])),
    T.StructField("category", T.StructType([T.StructField("label", T.StringType())])),
    T.StructField("salary_min", T.DoubleType()),
    T.StructField("salary_max", T.DoubleType()),
    T.StructField("contract_type", T.StringType()),
    T.StructField("contract_time", T.StringType()),
    T.StructField("created", T.StringType()),
    T.StructField("redirect_url", T.StringType()),
])

# One landed result page of one search run for one employer.
SEARCH_PAGE = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("company_name_searched", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("results", T.ArrayType(POSTING_RESULT)),
])

WATCHLIST = T.StructType([
    T.StructField("company_name_searched", T.StringType()),
    T.StructField("company_ord", T.IntegerType()),
])

BRONZE = T.StructType([
    T.StructField("company_name_searched", T.StringType()),
    T.StructField("job_id", T.StringType()),
    T.StructField("job_title", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("salary_min", T.DoubleType()),
    T.StructField("salary_max", T.DoubleType()),
    T.StructField("contract_type", T.StringType()),
    T.StructField("contract_time", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("created", T.TimestampNTZType()),
    T.StructField("redirect_url", T.StringType()),
    T.StructField("extracted_at", T.TimestampNTZType()),
])
BRONZE_COLUMNS = [f.name for f in BRONZE.fields]

# Columns Silver adds to the Bronze ones, in order.
SILVER_EXTRA = T.StructType([
    T.StructField("title_clean", T.StringType()),
    T.StructField("company_clean", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("year_month", T.StringType()),
    T.StructField("processed_at", T.TimestampType()),
    T.StructField("seniority", T.StringType()),
    T.StructField("is_remote", T.BooleanType()),
    T.StructField("capability_domain", T.StringType()),
])
SILVER = T.StructType(BRONZE.fields + SILVER_EXTRA.fields)
SILVER_COLUMNS = [f.name for f in SILVER.fields]

GOLD = T.StructType([
    T.StructField("company_clean", T.StringType()),
    T.StructField("capability_domain", T.StringType()),
    T.StructField("year_month", T.StringType()),
    T.StructField("job_count", T.LongType()),
    T.StructField("total_tech_jobs", T.LongType()),
    T.StructField("tech_share", T.DoubleType()),
    T.StructField("capability_rank", T.IntegerType()),
    T.StructField("dominant_capability", T.BooleanType()),
    T.StructField("tech_intensity_rank", T.IntegerType()),
])
GOLD_COLUMNS = [f.name for f in GOLD.fields]

TITLE_REVIEW = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("job_id", T.StringType()),
    T.StructField("reviewed_domain", T.StringType()),
    T.StructField("reviewed_seniority", T.StringType()),
    T.StructField("reviewer_id", T.LongType()),
    T.StructField("reviewed_at", T.TimestampType()),
])


def ddl(schema: T.StructType) -> str:
    """Column list as DDL text, for CREATE TABLE statements."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
