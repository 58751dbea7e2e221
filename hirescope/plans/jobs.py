"""The three batch jobs: ingest pages into Bronze, refine Bronze into Silver,
publish Silver into Gold. Only run counts and the Silver mark reach the
driver; the data moves from scan to write inside Spark.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from hirescope.functions import is_usable_title
from hirescope.operators.gold import gold_rows
from hirescope.operators.pages import (accepted_pages, conform_bronze, counts_per_run,
                                       extract_postings, fetched_per_run, new_postings, without_details)
from hirescope.operators.refine import refine_rows
from hirescope.rules import DOMAIN_DEFAULT, MAX_PAGES, domain_labels_in_order
from hirescope.schemas import BRONZE_COLUMNS
from hirescope.sources.tables import GoldTable, ParquetTable, high_water_mark, rows_after

log = logging.getLogger("hirescope")
if not log.hasHandlers() and log.level == logging.NOTSET:
    # Run reports are shown unless the application has set up logging itself.
    log.addHandler(logging.StreamHandler())
    log.setLevel(logging.INFO)


@dataclass
class IngestReport:
    loaded: int = 0
    written: bool = False
    runs: list[dict] = field(default_factory=list)


@dataclass
class RefineReport:
    mark: dt.datetime | None = None
    read: int = 0
    loaded: int = 0
    written: bool = False
    domains: list = field(default_factory=list)


@dataclass
class PublishReport:
    rows: int = 0
    months: int = 0
    companies: int = 0
    written: bool = False


def ingest(pages: DataFrame, watchlist: DataFrame, bronze: ParquetTable,
           max_pages: int = MAX_PAGES) -> IngestReport:
    """Append the new postings of every landed run to Bronze.

    Runs are processed together with run-order semantics: a stored id is
    skipped, and an id new to Bronze is loaded by the earliest run holding it.
    Nothing is written when no row is new. The report counts fetched, extracted,
    loaded and skipped postings of each run.
    """
    return load_extract(extract_postings(pages, watchlist, max_pages), bronze,
                        fetched_per_run(accepted_pages(without_details(pages), watchlist, max_pages)))


def load_extract(extract: DataFrame, bronze: ParquetTable, fetched: DataFrame | None = None,
                 counted: list[dict] | None = None) -> IngestReport:
    """Append the postings of an extract that Bronze lacks, as :func:`ingest` does.
    ``fetched`` counts the results of each run; without it, the extract's rows count.
    Rows that :func:`missing_postings` found are appended as they are, if their runs'
    counts are given as ``counted``."""
    if counted is None:
        with missing_postings(extract, bronze, fetched) as (batch, runs):
            return _append_postings(batch, bronze, runs)
    return _append_postings(extract, bronze, counted)


def _append_postings(batch: DataFrame, bronze: ParquetTable, runs: list[dict]) -> IngestReport:
    loaded = sum(run["loaded"] for run in runs)
    if loaded:
        bronze.append(batch.select(*BRONZE_COLUMNS))
    log.info("loaded %d postings into %s: %s", loaded, bronze.path, runs)
    return IngestReport(loaded=loaded, written=loaded > 0, runs=runs)


@contextmanager
def missing_postings(extract: DataFrame, bronze: ParquetTable,
                     fetched: DataFrame | None = None) -> Iterator[tuple[DataFrame, list[dict]]]:
    """The postings of an extract that Bronze lacks, with their ``run_id``, and the counts of
    each run in order. They are kept at hand until the context ends."""
    extract = conform_bronze(extract).persist(StorageLevel.MEMORY_AND_DISK)
    batch = new_postings(extract, bronze.read().select("job_id")).persist(
        StorageLevel.MEMORY_AND_DISK)
    if fetched is None:
        fetched = extract.groupBy("run_id").agg(F.count(F.lit(1)).alias("results_fetched"))
    try:
        yield batch, [row.asDict() for row in counts_per_run(fetched, extract, batch).orderBy("run_id").collect()]
    finally:
        batch.unpersist()
        extract.unpersist()


def append_batch(batch: DataFrame, table: ParquetTable) -> IngestReport:
    """Append ``batch`` unless it is empty; the batch is computed once."""
    batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if batch.isEmpty():
            return IngestReport()
        obs = Observation("appended")
        table.append(batch.observe(obs, F.count(F.lit(1)).alias("rows")))
        rows = obs.get["rows"]
        log.info("appended %d rows to %s", rows, table.path)
        return IngestReport(loaded=rows, written=True)
    finally:
        batch.unpersist()


def write_counted(silver_rows: DataFrame, write: Callable[[DataFrame], None]) -> tuple[int, list]:
    """Write Silver rows; their number, and postings per capability domain, largest
    first, are gathered on the way."""
    labels = domain_labels_in_order() + [DOMAIN_DEFAULT]
    obs = Observation("silver")
    metrics = [F.count(F.lit(1)).alias("rows")] + [
        F.sum(F.when(F.col("capability_domain") == label, 1).otherwise(0)).alias(label)
        for label in labels]
    write(silver_rows.observe(obs, *metrics))
    seen = obs.get
    return seen["rows"], sorted(((label, seen[label]) for label in labels if seen[label]),
                                key=lambda kv: (-kv[1], kv[0]))


def refine(bronze: ParquetTable, silver: ParquetTable,
           processed_at: dt.datetime | None = None) -> RefineReport:
    """Refine Bronze rows loaded after Silver's mark and append them to Silver.

    The mark is the newest ``extracted_at`` in Silver (a default when Silver
    is missing or empty). Rows at or before it are never read again. Nothing is
    written when none of the rows read has a usable title.
    """
    mark = high_water_mark(silver)
    new_rows = rows_after(bronze.read(), mark)
    read, usable = new_rows.select(F.count(F.lit(1)), F.count_if(is_usable_title(F.col("job_title")))).first()
    if not usable:
        log.info("Silver is up to date after %s", mark)
        return RefineReport(mark=mark, read=read)
    loaded, domains = write_counted(refine_rows(new_rows, processed_at), silver.append)
    log.info("refined %d rows after %s: %s", loaded, mark, domains)
    return RefineReport(mark=mark, read=read, loaded=loaded, written=loaded > 0, domains=domains)


def publish(silver: ParquetTable, gold: GoldTable, months: DataFrame | None = None) -> PublishReport:
    """Recompute Gold from all of Silver and replace the months it covers. Without a
    technical posting in Silver, nothing is written. With ``months(year_month)``, only
    those months are replaced, and those without technical postings end up empty.
    """
    rows = gold_rows(silver.read())
    if months is not None:
        listed = months.select(F.col("year_month").alias("_month")).distinct()
        rows = rows.join(listed, rows["year_month"].eqNullSafe(listed["_month"]), "left_semi")
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # One row per employer, domain and month: far fewer than postings.
        count, covered, companies = rows.select(
            F.count(F.lit(1)), F.count_distinct(F.coalesce("year_month", F.lit(""))),
            F.count_distinct("company_clean")).first()
        if count or months is not None:
            gold.replace_months(rows, months)
        log.info("published %d rows of %d months and %d employers into %s", count, covered, companies, gold.path)
        return PublishReport(rows=count, months=covered, companies=companies, written=count > 0)
    finally:
        rows.unpersist()
