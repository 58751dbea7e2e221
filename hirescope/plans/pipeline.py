"""Shared pipeline stages used by the query entry points.

They run the real jobs against fresh tables in the shared folder: Silver is
refined from Bronze, Gold is published into a copy of the stored Gold table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hirescope import schemas
from hirescope.operators.refine import SILVER_SOURCES, refine_rows, tie_order
from hirescope.plans import jobs
from hirescope.rules import DEFAULT_MARK
from hirescope.schemas import BRONZE_COLUMNS
from hirescope.sources.inputs import input_path, read_input
from hirescope.sources.tables import GoldTable, ParquetTable, rows_after
from hirescope.workspace import new_run_dir, table_path


def bronze_table(spark: SparkSession, data_dir: str, run_dir: str,
                 extra: tuple[str, ...] = ()) -> ParquetTable:
    """Bronze: the stored postings as seed, appends going to the run folder."""
    seeds = (input_path(data_dir, "bronze_postings"),) + tuple(
        input_path(data_dir, name) for name in extra)
    return ParquetTable(spark, table_path(run_dir, "bronze"), schemas.BRONZE,
                        seed_paths=seeds, merge_columns=bool(extra))


def silver_table(spark: SparkSession, run_dir: str) -> ParquetTable:
    return ParquetTable(spark, table_path(run_dir, "silver"), schemas.SILVER,
                        merge_columns=True)


def silver_view(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The first Silver run over stored Bronze, as a lazy DataFrame of the Silver
    ``columns`` named, or of all.

    Only the Bronze columns behind them, and those that break ties before these, are
    read and shuffled. The job that stores Silver is :func:`jobs.refine`.
    """
    bronze = rows_after(read_input(spark, data_dir, "bronze_postings"), dt.datetime.fromisoformat(DEFAULT_MARK))
    if not columns:
        return refine_rows(bronze)
    needed = {"job_title"}.union(*(SILVER_SOURCES.get(c, [c]) for c in columns))
    order = tie_order(BRONZE_COLUMNS)
    last = max(order.index(c) for c in needed if c in order)
    return refine_rows(bronze.select("job_id", "extracted_at", *order[:last + 1])).select(*columns)


def refined_silver(spark: SparkSession, data_dir: str, label: str = "silver") -> ParquetTable:
    """Run the first Silver job over stored Bronze into a fresh Silver table."""
    run_dir = new_run_dir(spark, label)
    bronze = bronze_table(spark, data_dir, run_dir)
    silver = silver_table(spark, run_dir)
    jobs.refine(bronze, silver)
    return silver


def seeded_gold(spark: SparkSession, data_dir: str, run_dir: str) -> GoldTable:
    """A Gold table whose earlier contents are the stored Gold rows (read in
    place); published months are written to the run folder."""
    return GoldTable(spark, table_path(run_dir, "gold"),
                     seed_paths=(input_path(data_dir, "tech_mix_history"),))


def published_gold(spark: SparkSession, data_dir: str) -> GoldTable:
    """Stored Gold after publishing a fresh Silver run into it."""
    silver = refined_silver(spark, data_dir, "publish")
    run_dir = new_run_dir(spark, "gold")
    gold = seeded_gold(spark, data_dir, run_dir)
    jobs.publish(silver, gold)
    return gold
