"""Landed search pages to extract rows: page acceptance, flattening, keep-first dedup.

A search run fetches up to ``max_pages`` result pages per watch-list employer
and stops at the first page that failed, came back empty or never landed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirescope.functions import normalize_nulls, parse_iso_timestamp, utc_wall_time
from hirescope.operators.sizing import broadcast_if_small, keys_present
from hirescope.rules import MAX_PAGES
from hirescope.schemas import BRONZE_COLUMNS

RUN_EMPLOYER = ["run_id", "company_name_searched"]


def distinct_pages(pages: DataFrame) -> DataFrame:
    """One row per run, employer and page number; a page landed twice counts once.

    Copies are identical, so any one survives. The dedup is an aggregate, so
    copies collapse on the map side before the shuffle.
    """
    return pages.dropDuplicates(["run_id", "company_name_searched", "page"])


def without_details(pages: DataFrame) -> DataFrame:
    """Pages whose ``results`` hold posting ids alone, for reports about pages: no other
    posting field is read or shuffled."""
    return pages.withColumn("results", F.col("results.id"))


def apply_watchlist(pages: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Pages of listed employers only (exact name match), with their search order."""
    listed = broadcast_if_small(watchlist.select("company_name_searched", "company_ord"))
    return pages.join(listed, "company_name_searched", "inner")


def is_good_page() -> F.Column:
    return ((F.col("http_status") == 200) & F.col("results").isNotNull()
            & (F.size("results") > 0))


def page_acceptance(pages: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Mark each distinct page with ``good`` and ``accepted``.

    Pages 1..k of a run and employer are accepted, where page k+1 is the first
    page number that is not good; an absent page number counts as not good.
    A page is accepted when every page number up to it landed and is good,
    which a running count of good pages in page order detects. Numbers below 1 do
    not count.
    """
    w = (Window.partitionBy(*RUN_EMPLOYER).orderBy("page")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    good = is_good_page()
    return (pages
            .withColumn("good", F.coalesce(good, F.lit(False)))
            .withColumn("_good_so_far", F.sum((F.col("good") & (F.col("page") >= 1)).cast("int")).over(w))
            .withColumn("accepted", F.col("good") & (F.col("page") >= 1)
                        & (F.col("page") <= max_pages)
                        & (F.col("_good_so_far") == F.col("page")))
            .drop("_good_so_far"))


def accepted_pages(pages: DataFrame, watchlist: DataFrame,
                   max_pages: int = MAX_PAGES) -> DataFrame:
    """Distinct accepted pages of listed employers, with ``company_ord``."""
    listed = apply_watchlist(distinct_pages(pages), watchlist)
    return page_acceptance(listed, max_pages).where("accepted").drop("good", "accepted")


def flatten_results(pages: DataFrame) -> DataFrame:
    """One row per result with the extract's columns, plus ``pos`` in its page.

    A NULL ``company``, ``location`` or ``category`` object gives a NULL field;
    the row is kept.
    """
    exploded = pages.select("run_id", "company_name_searched", "company_ord", "page",
                            "fetched_at", F.posexplode("results").alias("pos", "r"))
    return exploded.select(
        "run_id", "company_name_searched", "company_ord", "page", "pos",
        F.col("r.id").alias("job_id"),
        F.col("r.title").alias("job_title"),
        F.col("r.company.display_name").alias("company"),
        F.col("r.location.display_name").alias("location"),
        F.col("r.description").alias("description"),
        F.col("r.salary_min").alias("salary_min"),
        F.col("r.salary_max").alias("salary_max"),
        F.col("r.contract_type").alias("contract_type"),
        F.col("r.contract_time").alias("contract_time"),
        F.col("r.category.label").alias("category"),
        F.col("r.created").alias("created"),
        F.col("r.redirect_url").alias("redirect_url"),
        utc_wall_time(F.col("fetched_at")).alias("extracted_at"),
    )


EXTRACT_COLUMNS = ["run_id", "company_name_searched", "job_id", "job_title", "company",
                   "location", "description", "salary_min", "salary_max", "contract_type",
                   "contract_time", "category", "created", "redirect_url", "extracted_at"]


def keep_first_per_id(rows: DataFrame) -> DataFrame:
    """Per run, the first row of each ``job_id`` in order of company_ord, page, pos.

    All NULL ids of a run form one group. The minimum of a struct led by the
    ordering columns picks the first row; as an aggregate it is combined on the
    map side, so a hot id or a flood of NULL ids never lands whole in one task.
    """
    payload = [c for c in EXTRACT_COLUMNS if c not in ("run_id", "job_id")]
    first = (rows.groupBy("run_id", "job_id")
             .agg(F.min(F.struct("company_ord", "page", "pos", *payload)).alias("f")))
    return first.select("run_id", "f.company_name_searched", "job_id",
                        *[f"f.{c}" for c in payload if c != "company_name_searched"])


def extract_postings(pages: DataFrame, watchlist: DataFrame,
                     max_pages: int = MAX_PAGES) -> DataFrame:
    """Landed pages to one deduplicated row per posting and run, NaN kept."""
    flat = flatten_results(accepted_pages(pages, watchlist, max_pages))
    return keep_first_per_id(flat).select(*EXTRACT_COLUMNS)


def conform_bronze(extract: DataFrame) -> DataFrame:
    """Extract rows as Bronze rows: missing-value markers to NULL, ``created``
    parsed as UTC wall time, the 14 Bronze columns in order (``run_id`` kept
    last for bookkeeping)."""
    cleaned = normalize_nulls(extract)
    return cleaned.select(
        *[parse_iso_timestamp(F.col("created")).alias("created") if c == "created" else F.col(c)
          for c in BRONZE_COLUMNS], "run_id")


def new_postings(batch: DataFrame, bronze: DataFrame) -> DataFrame:
    """Rows of ``batch`` to append to Bronze.

    A non-NULL id already stored is skipped (the stored version wins); among
    several runs holding a new id, the earliest run loads it. NULL ids never
    match, so each run keeps its NULL-id row. Only the stored ids that occur
    in the batch take part in the anti join (:func:`keys_present`). After
    the per-run dedup an id occurs at most once per run (NULL included), so
    the window over ids holds at most one row per run.
    """
    known = keys_present(bronze, batch)
    unseen = batch.join(known, "job_id", "left_anti")
    first_run = F.min("run_id").over(Window.partitionBy("job_id"))
    return (unseen.withColumn("_first_run", first_run)
            .where(F.col("job_id").isNull() | (F.col("run_id") == F.col("_first_run")))
            .drop("_first_run"))


def fetched_per_run(accepted: DataFrame) -> DataFrame:
    """Per run with accepted pages, the results they held."""
    return accepted.groupBy("run_id").agg(F.sum(F.size("results")).cast("long").alias("results_fetched"))


def counts_per_run(fetched: DataFrame, extract: DataFrame, loaded: DataFrame) -> DataFrame:
    """Per run of ``fetched``: its results, rows extracted, loaded and skipped as already
    stored."""
    extracted = extract.groupBy("run_id").agg(F.count(F.lit(1)).alias("extracted"))
    new = loaded.groupBy("run_id").agg(F.count(F.lit(1)).alias("loaded"))
    return (fetched.join(extracted, "run_id", "left").join(new, "run_id", "left")
            .select("run_id", "results_fetched",
                    F.coalesce("extracted", F.lit(0)).alias("extracted"),
                    F.coalesce("loaded", F.lit(0)).alias("loaded"))
            .withColumn("skipped_known", F.col("extracted") - F.col("loaded")))
