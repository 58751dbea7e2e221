"""Queries over landed search pages and the Bronze load.

A search run lands result pages for each watch-list employer. The extract
keeps pages 1..k of each employer (k+1 being the first bad or missing page,
at most ``max_pages``), flattens their results and keeps the first row of
each posting id per run. The load appends postings whose id Bronze does not
hold yet.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirescope.operators.pages import (
    EXTRACT_COLUMNS,
    RUN_EMPLOYER,
    accepted_pages,
    apply_watchlist,
    conform_bronze,
    counts_per_run,
    distinct_pages,
    extract_postings,
    fetched_per_run,
    new_postings,
    page_acceptance,
    without_details,
)
from hirescope.plans import jobs
from hirescope.plans.pipeline import bronze_table
from hirescope.rules import MAX_PAGES
from hirescope.schemas import BRONZE, BRONZE_COLUMNS
from hirescope.sources.inputs import parse_responses, read_input
from hirescope.sources.tables import ParquetTable
from hirescope.workspace import new_run_dir, table_path


def _pages(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (read_input(spark, data_dir, "search_pages"),
            read_input(spark, data_dir, "watch_employers"))


def flatten_search_pages(spark: SparkSession, data_dir: str,
                         max_pages: int = MAX_PAGES) -> DataFrame:
    """One deduplicated row per posting and run, as the extract hands them to loading."""
    pages, watchlist = _pages(spark, data_dir)
    return extract_postings(pages, watchlist, max_pages)


def ingest_pages(spark: SparkSession, data_dir: str, max_pages: int = MAX_PAGES) -> DataFrame:
    """Load every landed run into a Bronze table seeded with the stored postings;
    returns the rows appended."""
    pages, watchlist = _pages(spark, data_dir)
    bronze = bronze_table(spark, data_dir, new_run_dir(spark, "ingest"))
    jobs.ingest(pages, watchlist, bronze, max_pages)
    return appended(spark, bronze)


def appended(spark: SparkSession, bronze: ParquetTable) -> DataFrame:
    """The rows appended to a Bronze table on top of its earlier contents."""
    own = ParquetTable(spark, bronze.path, bronze.schema)
    return own.read().select(*BRONZE_COLUMNS)


def ingest_rerun(spark: SparkSession, data_dir: str, max_pages: int = MAX_PAGES) -> DataFrame:
    """The load run twice over the same pages, the second resuming from the Bronze
    the first left; returns every row both attempts appended."""
    pages, watchlist = _pages(spark, data_dir)
    bronze = bronze_table(spark, data_dir, new_run_dir(spark, "rerun"))
    jobs.ingest(pages, watchlist, bronze, max_pages)
    jobs.ingest(pages, watchlist, bronze, max_pages)
    return appended(spark, bronze)


@dataclass
class ResponseReport:
    """What a load of raw responses added, and how many responses of each run and
    outcome brought nothing (see :func:`outcomes`)."""

    ingested: jobs.IngestReport
    failures: list[dict]


def ingest_responses(responses: DataFrame, watchlist: DataFrame, bronze: ParquetTable,
                     max_pages: int = MAX_PAGES) -> ResponseReport:
    """Load landed search responses with raw JSON bodies into Bronze.

    An unreadable body counts as a failed page: it ends that employer's pages in that run
    and stops nothing else. Unreadable and failed responses are reported.
    """
    pages = parse_responses(responses)
    failures = [row.asDict() for row in outcomes(pages).where(~F.col("outcome").isin("ok", "empty"))
                .orderBy("run_id", "outcome").collect()]
    if failures:
        jobs.log.warning("responses that brought nothing: %s", failures)
    return ResponseReport(jobs.ingest(pages, watchlist, bronze, max_pages), failures)


_CSV = {"header": True, "quoteAll": True, "escape": '"', "multiLine": True, "lineSep": "\n", "nullValue": "\\N",
        "emptyValue": "", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def back_up_extract(extract: DataFrame, path: str) -> None:
    """Save an extract as CSV files with a header line, one folder per search run.

    Every value is quoted text. NULL is written as ``\\N``, and a text that starts with a
    backslash gets one more, so nothing is lost on the way back.
    """
    text = [F.when(F.col(c).cast("string").startswith("\\"), F.concat(F.lit("\\"), c))
            .otherwise(F.col(c).cast("string")).alias(c)
            for c in EXTRACT_COLUMNS if c != "run_id"]
    extract.select("run_id", *text).write.partitionBy("run_id").options(**_CSV).csv(path)


def read_backup(spark: SparkSession, path: str) -> DataFrame:
    """The extract that :func:`back_up_extract` saved."""
    types = {**{f.name: f.dataType for f in BRONZE.fields}, "created": T.StringType()}
    saved = T.StructType([T.StructField(c, T.StringType()) for c in EXTRACT_COLUMNS if c != "run_id"]
                         + [T.StructField("run_id", T.LongType())])
    rows = spark.read.schema(saved).options(**_CSV).csv(path)
    return rows.select("run_id", *[
        F.when(F.col(c).startswith("\\"), F.col(c).substr(F.lit(2), F.length(c)))
        .otherwise(F.col(c)).cast(types[c]).alias(c) for c in EXTRACT_COLUMNS if c != "run_id"])


def restore_extract_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's extract saved as CSV, and Bronze loaded from those files alone; returns
    the rows appended."""
    run_dir = new_run_dir(spark, "backup")
    folder = table_path(run_dir, "extract")
    back_up_extract(flatten_search_pages(spark, data_dir), folder)
    bronze = bronze_table(spark, data_dir, run_dir)
    jobs.load_extract(read_backup(spark, folder), bronze)
    return appended(spark, bronze)


def turnover(pages: DataFrame, watchlist: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Per run and listed employer with accepted pages: postings that appeared, stayed or
    vanished since the employer's latest earlier run with accepted pages.

    ``complete`` tells whether both runs saw all pages, so that vanished postings are
    really gone. Each posting id meets only its own earlier listing.
    """
    accepted = accepted_pages(without_details(pages), watchlist, max_pages)
    in_order = Window.partitionBy("company_name_searched").orderBy("run_id")
    whole = (F.col("pages_accepted") < max_pages) & F.col("stop_reason").isin("end", "empty")
    runs = (cutoffs(pages, watchlist, max_pages).where("pages_accepted > 0")
            .select(*RUN_EMPLOYER, F.lag("run_id").over(in_order).alias("prev_run_id"),
                    (whole & F.coalesce(F.lag(whole).over(in_order), F.lit(False))).alias("complete")))
    ids = (accepted.select(*RUN_EMPLOYER, F.explode("results").alias("id"))
           .where("id IS NOT NULL").distinct())
    earlier = F.lag("run_id").over(Window.partitionBy("company_name_searched", "id").orderBy("run_id"))
    seen = ids.withColumn("_earlier", earlier).join(runs.select(*RUN_EMPLOYER, "prev_run_id"), RUN_EMPLOYER)
    counts = seen.groupBy(*RUN_EMPLOYER).agg(
        F.count(F.lit(1)).alias("listed"),
        F.count_if(F.coalesce(F.col("_earlier") == F.col("prev_run_id"), F.lit(False))).alias("stayed"))
    found = runs.join(counts, RUN_EMPLOYER, "left").fillna(0, ["listed", "stayed"])
    return found.select(
        *RUN_EMPLOYER, "prev_run_id", "listed", (F.col("listed") - F.col("stayed")).alias("appeared"), "stayed",
        (F.coalesce(F.lag("listed").over(in_order), F.lit(0)) - F.col("stayed")).alias("vanished"), "complete")


def listing_turnover(spark: SparkSession, data_dir: str, max_pages: int = MAX_PAGES) -> DataFrame:
    pages, watchlist = _pages(spark, data_dir)
    return turnover(pages, watchlist, max_pages)


def cutoffs(pages: DataFrame, watchlist: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Per run and listed employer: pages landed, pages accepted and why loading stopped.

    The reason looks at page k+1 only: absent ('missing' when a later page
    landed, else 'end'), failed (status other than 200 or an unreadable body)
    or empty. Reaching the cap is 'cap' when later pages landed, else 'end'.
    """
    marked = page_acceptance(apply_watchlist(distinct_pages(without_details(pages)), watchlist), max_pages)
    group = Window.partitionBy(*RUN_EMPLOYER)
    marked = marked.withColumn("_k", F.coalesce(
        F.max(F.when(F.col("accepted"), F.col("page"))).over(group), F.lit(0)))
    failed = (F.col("http_status") != 200) | F.col("results").isNull()
    per = marked.groupBy(*RUN_EMPLOYER).agg(
        F.count_distinct("page").alias("pages_landed"),
        F.first("_k").cast("int").alias("pages_accepted"),
        F.max("page").alias("_max_page"),
        F.max(F.when(F.col("page") == F.col("_k") + 1,
                     F.when(failed, "failed").otherwise("empty"))).alias("_next"))
    k = F.col("pages_accepted")
    reason = (F.when(k >= max_pages,
                     F.when(F.col("_max_page") > max_pages, "cap").otherwise("end"))
              .when(F.col("_next").isNull(),
                    F.when(F.col("_max_page") > k + 1, "missing").otherwise("end"))
              .otherwise(F.col("_next")))
    return per.select(*RUN_EMPLOYER, "pages_landed", "pages_accepted",
                      reason.alias("stop_reason"))


def page_cutoffs(spark: SparkSession, data_dir: str, max_pages: int = MAX_PAGES) -> DataFrame:
    pages, watchlist = _pages(spark, data_dir)
    return cutoffs(pages, watchlist, max_pages)


def load_counts(pages: DataFrame, watchlist: DataFrame, bronze: DataFrame,
                max_pages: int = MAX_PAGES) -> DataFrame:
    """Per run with accepted pages: results fetched, rows extracted, loaded and
    skipped as already stored."""
    extract = conform_bronze(extract_postings(pages, watchlist, max_pages))
    return counts_per_run(fetched_per_run(accepted_pages(without_details(pages), watchlist, max_pages)), extract,
                          new_postings(extract, bronze.select("job_id")))


def ingest_load_counts(spark: SparkSession, data_dir: str,
                       max_pages: int = MAX_PAGES) -> DataFrame:
    pages, watchlist = _pages(spark, data_dir)
    bronze = read_input(spark, data_dir, "bronze_postings")
    return load_counts(pages, watchlist, bronze, max_pages)


def fetch_progress(pages: DataFrame, watchlist: DataFrame,
                   max_pages: int = MAX_PAGES) -> DataFrame:
    """Per accepted page: results held and the running total within its run,
    in order of employer search order, then page.

    The running total is built in two levels so that no task holds a whole
    run's pages: a running sum within each employer, plus the sum of the
    employers searched before it (one row per employer).
    """
    accepted = accepted_pages(without_details(pages), watchlist, max_pages)
    counted = accepted.select("run_id", "company_name_searched", "company_ord", "page",
                              F.size("results").cast("long").alias("results"))
    in_employer = (Window.partitionBy(*RUN_EMPLOYER).orderBy("page")
                   .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    within = counted.withColumn("_within", F.sum("results").over(in_employer))
    totals = counted.groupBy(*RUN_EMPLOYER, "company_ord").agg(F.sum("results").alias("_t"))
    before = (Window.partitionBy("run_id").orderBy("company_ord")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*RUN_EMPLOYER, F.coalesce(F.sum("_t").over(before), F.lit(0))
                            .alias("_offset"))
    return (within.join(offsets, RUN_EMPLOYER)
            .select("run_id", "company_name_searched", "page", "results",
                    (F.col("_offset") + F.col("_within")).alias("running_total")))


def page_fetch_counts(spark: SparkSession, data_dir: str,
                      max_pages: int = MAX_PAGES) -> DataFrame:
    pages, watchlist = _pages(spark, data_dir)
    return fetch_progress(pages, watchlist, max_pages)


def companies_per_run(extract: DataFrame) -> DataFrame:
    return (extract.groupBy("run_id")
            .agg(F.count_distinct("company_name_searched").alias("companies")))


def extract_company_coverage(spark: SparkSession, data_dir: str,
                             max_pages: int = MAX_PAGES) -> DataFrame:
    return companies_per_run(flatten_search_pages(spark, data_dir, max_pages))


def categories_per_run(extract: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent categories of each run's extract; ties by category."""
    counts = (extract.where(F.col("category").isNotNull())
              .groupBy("run_id", "category").agg(F.count(F.lit(1)).alias("postings")))
    w = Window.partitionBy("run_id").orderBy(F.desc("postings"), F.asc("category"))
    return (counts.withColumn("position", F.row_number().over(w))
            .where(F.col("position") <= k)
            .select("run_id", "category", "postings", F.col("position").cast("int")))


def top_categories(spark: SparkSession, data_dir: str, k: int = 10,
                   max_pages: int = MAX_PAGES) -> DataFrame:
    return categories_per_run(flatten_search_pages(spark, data_dir, max_pages), k)


def gaps(pages: DataFrame, watchlist: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Per run, listed employers with no extracted row, and how many pages landed for them.

    Each run is expected to search every listed employer, so every run meets the
    whole watch list, whatever its length.
    """
    runs = pages.select("run_id").distinct()
    grid = runs.crossJoin(watchlist.select("company_name_searched",
                                           F.col("company_ord").cast("int")))
    extract = extract_postings(pages, watchlist, max_pages)
    yielded = extract.select(*RUN_EMPLOYER).distinct()
    landed = (distinct_pages(pages).groupBy(*RUN_EMPLOYER)
              .agg(F.count_distinct("page").alias("pages_landed")))
    missing = grid.join(yielded, RUN_EMPLOYER, "left_anti")
    return (missing.join(landed, RUN_EMPLOYER, "left")
            .select("run_id", "company_name_searched", "company_ord",
                    F.coalesce("pages_landed", F.lit(0)).alias("pages_landed")))


def watchlist_gaps(spark: SparkSession, data_dir: str, max_pages: int = MAX_PAGES) -> DataFrame:
    pages, watchlist = _pages(spark, data_dir)
    return gaps(pages, watchlist, max_pages)


def outcomes(pages: DataFrame) -> DataFrame:
    """Per run and page outcome: distinct pages and employers affected.

    Outcomes: 'ok' (status 200 with results), 'empty' (200, no results),
    'unreadable' (200, body not readable) and 'http_<status>' otherwise.
    """
    kind = (F.when(F.col("http_status") != 200,
                   F.concat(F.lit("http_"), F.col("http_status").cast("string")))
            .when(F.col("results").isNull(), "unreadable")
            .when(F.size("results") == 0, "empty")
            .otherwise("ok"))
    marked = distinct_pages(without_details(pages)).select("run_id", "company_name_searched",
                                                           kind.alias("outcome"))
    return marked.groupBy("run_id", "outcome").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_distinct("company_name_searched").alias("employers"))


def fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each search run's landed pages fared, to spot rate limits and outages."""
    return outcomes(read_input(spark, data_dir, "search_pages"))
