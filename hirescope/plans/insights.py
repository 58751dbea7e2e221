"""Reports on what postings say and how they change: salaries, words and edits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope.operators.medians import exact_medians
from hirescope.operators.refine import refine_rows
from hirescope.plans.pipeline import bronze_table, silver_view
from hirescope.rules import DEFAULT_MARK
from hirescope.sources.tables import ParquetTable, rows_after
from hirescope.workspace import new_run_dir, table_path

#: Fields whose edits make a new version of a posting.
EDITED_FIELDS = ["job_title", "company", "location", "description", "salary_min", "salary_max",
                 "contract_type", "contract_time", "category", "created"]
#: Amounts below this are pay for an hour; a year has so many working hours.
HOURLY_BELOW, HOURS = 500, 2080


def versions(loads: DataFrame, fields: list[str] = EDITED_FIELDS) -> DataFrame:
    """Every version of each stored posting, in time: when it was first and no longer
    loaded, and which of ``fields`` differ from the version before.

    Loads without an id are left out. A load equal to the one before it in all fields
    belongs to the same version. Rows of one id and load time are one load.
    """
    one = (loads.where("job_id IS NOT NULL").groupBy("job_id", "extracted_at")
           .agg(F.min(F.struct(*fields)).alias("now")))
    in_time = Window.partitionBy("job_id").orderBy("extracted_at")
    compared = one.withColumn("before", F.lag("now").over(in_time))
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"now.{c}").eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in fields]))
    starts = (compared.withColumn("changed", changed)
              .where(F.col("before").isNull() | (F.size("changed") > 0)))
    return starts.select(
        "job_id", F.row_number().over(in_time).alias("version"), F.col("extracted_at").alias("valid_from"),
        F.lead("extracted_at").over(in_time).alias("valid_to"),
        F.when(F.col("before").isNotNull(), F.array_join("changed", ",")).alias("changed_fields"))


def posting_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How stored postings were edited between loads."""
    return versions(_all_bronze(spark, data_dir).read())


def _all_bronze(spark: SparkSession, data_dir: str) -> ParquetTable:
    return bronze_table(spark, data_dir, new_run_dir(spark, "bronze"), extra=("bronze_increment",))


def yearly_pay() -> Column:
    """The mean of a posting's usable salary amounts, as pay for a year; NULL without any."""
    amounts = F.filter(F.array("salary_min", "salary_max"), lambda x: (x > 0) & (x < float("inf")))
    yearly = F.transform(amounts, lambda x: F.when(x < HOURLY_BELOW, x * HOURS).otherwise(x))
    return F.when(F.size(yearly) > 0, F.aggregate(yearly, F.lit(0.0), lambda a, x: a + x) / F.size(yearly))


def pay_levels(silver: DataFrame) -> DataFrame:
    """Median advertised pay per employer, capability domain and month, next to that of
    all employers. Predicted salaries do not count."""
    stated = silver
    if "salary_is_predicted" in silver.columns:
        stated = silver.where(~F.col("salary_is_predicted").eqNullSafe("1"))
    pay = stated.select("company_clean", "capability_domain", "year_month", yearly_pay().alias("pay"))
    market_keys = ["capability_domain", "year_month"]
    own = exact_medians(pay, ["company_clean", *market_keys], "pay")
    market = exact_medians(pay, market_keys, "pay").select(
        F.col("capability_domain").alias("_domain"), F.col("year_month").alias("_month"),
        F.col("median").alias("market_median"))
    return (own.join(market, (F.col("capability_domain") == F.col("_domain"))
                     & F.col("year_month").eqNullSafe(F.col("_month")))
            .select("company_clean", *market_keys, F.col("count").alias("postings_with_pay"),
                    F.col("median").alias("median_pay"), "market_median",
                    (F.col("median") / F.col("market_median")).alias("pay_to_market")))


def write_salary_layer(silver: DataFrame, layer: ParquetTable) -> None:
    """Compute :func:`pay_levels` and put them in place of the stored salary layer."""
    layer.replace(pay_levels(silver))


def salary_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """The salary layer over everything stored in Bronze, late rows included."""
    rows = rows_after(_all_bronze(spark, data_dir).read(), dt.datetime.fromisoformat(DEFAULT_MARK))
    layer = ParquetTable(spark, table_path(new_run_dir(spark, "salaries"), "salary_layer"))
    write_salary_layer(refine_rows(rows), layer)
    return layer.read()


def words_of(description: Column) -> Column:
    """Distinct words of a description: runs of letters, digits, "+" and "#", lower-cased.
    A word cut off by a final "…" does not count."""
    whole = F.regexp_replace(F.lower(description), r"[\p{L}\p{Nd}+#]+…\z", "")
    return F.array_distinct(F.regexp_extract_all(whole, F.lit(r"[\p{L}\p{Nd}+#]+"), F.lit(0)))


def typical_terms(silver: DataFrame) -> DataFrame:
    """Per capability domain and word of its descriptions: how many postings have it, as a
    share of the domain's and of all, and how much more typical it is of the domain."""
    described = silver.where("description IS NOT NULL").select("capability_domain", "description")
    sizes = described.groupBy("capability_domain").agg(F.count(F.lit(1)).alias("_size"))
    # One row per domain, so one small window over all of them.
    sizes = sizes.withColumn("_all", F.sum("_size").over(Window.partitionBy(F.lit(0))))
    counts = (described.select("capability_domain", F.explode(words_of(F.col("description"))).alias("word"))
              .groupBy("capability_domain", "word").agg(F.count(F.lit(1)).alias("postings")))
    everywhere = F.sum("postings").over(Window.partitionBy("word"))
    shares = (counts.withColumn("_everywhere", everywhere).join(F.broadcast(sizes), "capability_domain")
              .select("capability_domain", "word", "postings", (F.col("postings") / F.col("_size")).alias("domain_share"),
                      (F.col("_everywhere") / F.col("_all")).alias("overall_share")))
    return shares.withColumn("lift", F.col("domain_share") / F.col("overall_share"))


def description_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words typical of each capability domain in the first Silver run."""
    return typical_terms(silver_view(spark, data_dir, "capability_domain", "description"))
