"""Reports over stored Bronze: data-quality counts, repeated ids, distinct estimates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope.functions import clean_company, is_usable_title
from hirescope.schemas import BRONZE_COLUMNS
from hirescope.sources.inputs import read_input

QUALITY_CHECKS = ["rows", "null_job_id", "repeated_job_id", "exact_repeat", "unusable_title",
                  "null_created", "created_after_extracted", "salary_min_above_max"]


def _stack(df: DataFrame, names: list[str]) -> DataFrame:
    """A one-row frame of counts as (check, row_count) rows."""
    x = df.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("check"), F.coalesce(F.col(n), F.lit(0)).cast("long")
                 .alias("row_count")) for n in names])).alias("x"))
    return x.select("x.check", "x.row_count")


def row_digest() -> Column:
    """A digest of all Bronze columns, so that equal rows meet without moving their texts."""
    return F.sha2(F.to_json(F.struct(*BRONZE_COLUMNS), {"ignoreNullFields": "false"}), 256)


def quality_report(bronze: DataFrame) -> DataFrame:
    """Rows flagged by each known kind of dirt; every check is listed."""
    flags = bronze.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("job_id").isNull().cast("long")).alias("null_job_id"),
        F.sum((~is_usable_title(F.col("job_title"))).cast("long")).alias("unusable_title"),
        F.sum(F.col("created").isNull().cast("long")).alias("null_created"),
        F.sum(F.coalesce(F.col("created") > F.col("extracted_at"), F.lit(False)).cast("long"))
        .alias("created_after_extracted"),
        F.sum(F.coalesce(F.col("salary_min") > F.col("salary_max"), F.lit(False)).cast("long"))
        .alias("salary_min_above_max"))
    per_id = (bronze.where(F.col("job_id").isNotNull()).groupBy("job_id")
              .agg(F.count(F.lit(1)).alias("n")))
    repeated = per_id.agg(F.sum(F.when(F.col("n") > 1, F.col("n"))).alias("repeated_job_id"))
    per_row = bronze.groupBy(row_digest()).agg(F.count(F.lit(1)).alias("n"))
    exact = per_row.agg(F.sum(F.col("n") - 1).alias("exact_repeat"))
    stacked = (_stack(flags, ["rows", "null_job_id", "unusable_title", "null_created",
                              "created_after_extracted", "salary_min_above_max"])
               .unionByName(_stack(repeated, ["repeated_job_id"]))
               .unionByName(_stack(exact, ["exact_repeat"])))
    return stacked


def bronze_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_report(read_input(spark, data_dir, "bronze_postings"))


def repeated_ids(bronze: DataFrame) -> DataFrame:
    """Ids stored more than once: copies, distinct versions, load-time span, employers.

    Identical rows are collapsed first (an aggregate, combined map-side), so a
    flood of copies of one row never lands whole in one task.
    """
    versions = (bronze.where(F.col("job_id").isNotNull())
                .groupBy("job_id", "extracted_at", "company_name_searched", row_digest())
                .agg(F.count(F.lit(1)).alias("n")))
    per_id = versions.groupBy("job_id").agg(
        F.sum("n").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        F.min("extracted_at").alias("first_extracted_at"),
        F.max("extracted_at").alias("last_extracted_at"),
        F.count_distinct("company_name_searched").alias("employers"))
    return per_id.where(F.col("copies") > 1)


def duplicate_job_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeated_ids(read_input(spark, data_dir, "bronze_postings"))


def distinct_estimates(bronze: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct non-NULL ids per employer and load month.

    A mergeable HyperLogLog sketch per group (2^14 buckets, about 0.8%
    standard error) is built map-side and merged after the shuffle. Small
    groups stay in the sketch's list mode, where the count is all but exact.
    """
    rows = bronze.select("company_name_searched",
                         F.date_format("extracted_at", "yyyy-MM").alias("load_month"), "job_id")
    sketch = F.hll_sketch_agg(F.col("job_id"), lg_config_k)
    return rows.groupBy("company_name_searched", "load_month").agg(
        F.hll_sketch_estimate(sketch).alias("approx_postings"))


def approx_distinct_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    bronze = read_input(spark, data_dir, "bronze_postings").select(
        "company_name_searched", "job_id", "extracted_at")
    increment = read_input(spark, data_dir, "bronze_increment").select(
        "company_name_searched", "job_id", "extracted_at")
    return distinct_estimates(bronze.unionByName(increment))


def aliases(bronze: DataFrame) -> DataFrame:
    """Company names the source returned for each searched employer.

    Per searched employer and returned name (NULL is a value): postings, the
    share of the employer's postings, and whether the returned name, trimmed
    and lower-cased, starts with the cleaned searched name.
    """
    counts = bronze.groupBy("company_name_searched", "company").agg(
        F.count(F.lit(1)).alias("postings"))
    total = F.sum("postings").over(Window.partitionBy("company_name_searched"))
    starts = F.lower(F.trim(F.col("company"))).startswith(
        clean_company(F.col("company_name_searched")))
    return counts.select("company_name_searched", "company", "postings",
                         (F.col("postings") / total).alias("share"),
                         F.coalesce(starts, F.lit(False)).alias("matches_searched"))


def employer_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names returned per searched employer in stored Bronze: aliases, staffing
    agencies and misattributed postings."""
    return aliases(read_input(spark, data_dir, "bronze_postings"))
