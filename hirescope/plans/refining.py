"""Refining Bronze into Silver: the first run, the mark, late rows.

Silver is append-only. An incremental run (:func:`hirescope.plans.jobs.refine`)
reads Bronze rows loaded strictly after Silver's mark (its newest
``extracted_at``), so a row that arrives with an older load time is never
read; :func:`late_rows` finds such rows and :func:`repair` refines and appends
them without duplicating ids Silver holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirescope.functions import classify_domain, classify_seniority, clean_title, is_usable_title
from hirescope.operators.refine import refine_fates, refine_rows
from hirescope.operators.sizing import keys_present
from hirescope.plans.jobs import append_batch
from hirescope.plans.pipeline import refined_silver
from hirescope.rules import DEFAULT_MARK
from hirescope.schemas import SILVER
from hirescope.sources.inputs import read_input
from hirescope.sources.tables import ParquetTable, high_water_mark, ntz_literal
from hirescope.workspace import new_run_dir, table_path

INCREMENT = "bronze_increment"


def refine_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """First Silver run over the stored Bronze into a new Silver table."""
    return refined_silver(spark, data_dir, "refine").read()


def mark_of(silver: DataFrame) -> DataFrame:
    """One row: the newest ``extracted_at`` in Silver, or the default mark."""
    default = F.lit(DEFAULT_MARK).cast(T.TimestampNTZType())
    return silver.agg(F.coalesce(F.max("extracted_at"), default).alias("mark"))


def silver_high_water_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    return mark_of(refined_silver(spark, data_dir, "mark").read())


def late_rows(increment: DataFrame, mark: dt.datetime) -> DataFrame:
    """Rows loaded at or before the mark, which an incremental run never reads."""
    return increment.where(F.col("extracted_at") <= ntz_literal(mark))


def missed_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = refined_silver(spark, data_dir, "late")
    return late_rows(read_input(spark, data_dir, INCREMENT), high_water_mark(silver))


def backfill(late: DataFrame, silver: ParquetTable,
             processed_at: dt.datetime | None = None) -> DataFrame:
    """Refine late rows as one batch and keep those whose id Silver lacks.

    NULL ids never match, so a NULL-id survivor is appended.
    """
    refined = refine_rows(late, processed_at)
    held = keys_present(silver.read(), refined)
    return refined.join(held, "job_id", "left_anti").select(*refined.columns)


def repair(late: DataFrame, silver: ParquetTable) -> DataFrame:
    """Append to Silver what its runs missed of ``late``; returns the rows appended.

    The rows are stored before Silver changes, since they are chosen by the ids that
    Silver holds now.
    """
    rows = ParquetTable(silver.spark, table_path(new_run_dir(silver.spark, "repair"), "rows"),
                        SILVER, merge_columns=True)
    missed = backfill(late, silver)
    append_batch(missed, rows)
    if not rows.exists():
        return missed.limit(0)
    append_batch(rows.read(), silver)
    return rows.read()


def reconcile(bronze_rows: DataFrame) -> DataFrame:
    """Bronze rows of a refine run counted by fate; all three fates always listed."""
    fates = refine_fates(bronze_rows)
    sums = fates.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
                       for c in ("duplicate", "rejected_title", "loaded")])
    stacked = sums.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("fate"), F.col(c).alias("row_count"))
        for c in ("loaded", "duplicate", "rejected_title")])).alias("x"))
    return stacked.select("x.fate", "x.row_count")


def refine_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    bronze = read_input(spark, data_dir, "bronze_postings")
    mark = dt.datetime.fromisoformat(DEFAULT_MARK)
    return reconcile(bronze.where(F.col("extracted_at") > ntz_literal(mark)))


def label_titles(bronze: DataFrame) -> DataFrame:
    """Every distinct usable title with its lower-cased form and rule labels."""
    titles = bronze.select("job_title").where(is_usable_title(F.col("job_title"))).distinct()
    tc = clean_title(F.col("job_title"))
    return titles.select("job_title", tc.alias("title_clean"),
                         classify_seniority(tc).alias("seniority"),
                         classify_domain(tc).alias("capability_domain"))


def classify_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_titles(read_input(spark, data_dir, "bronze_postings"))
