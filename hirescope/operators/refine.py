"""Bronze rows to Silver rows: dedup, title filter, cleaning and labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirescope.functions import (
    classify_domain,
    classify_seniority,
    clean_company,
    clean_title,
    date_parts,
    extract_city,
    flag_remote,
    is_usable_title,
)
from hirescope.schemas import BRONZE_COLUMNS, SILVER_EXTRA


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Every column name lower-cased."""
    return df.toDF(*[c.lower() for c in df.columns])


#: Columns that break ties last, so that reports need not read them.
LONG_TEXTS = ["description", "redirect_url"]


def tie_order(columns: list[str]) -> list[str]:
    """The order in which columns decide between rows of one id and load time."""
    others = [c for c in columns if c not in ("job_id", "extracted_at", *LONG_TEXTS)]
    return others + [c for c in LONG_TEXTS if c in columns]


def keep_earliest_per_id(rows: DataFrame) -> DataFrame:
    """One row per ``job_id``: the earliest ``extracted_at``; NULL ids form one group.

    Ties on ``extracted_at`` are broken by the remaining columns, so the
    survivor does not depend on input order or partitioning. The minimum of a
    struct is an aggregate, combined on the map side before the shuffle.
    """
    others = tie_order(rows.columns)
    first = (rows.groupBy("job_id")
             .agg(F.min(F.struct("extracted_at", *others)).alias("f")))
    return first.select(*[F.col("job_id") if c == "job_id" else F.col(f"f.{c}")
                          for c in rows.columns])


#: The Bronze columns behind each column that Silver adds.
SILVER_SOURCES = {
    "title_clean": ["job_title"], "company_clean": ["company_name_searched"], "city": ["location"],
    "year": ["created"], "month": ["created"], "year_month": ["created"], "processed_at": [],
    "seniority": ["job_title"], "is_remote": ["job_title", "location"], "capability_domain": ["job_title"],
}


def silver_columns(rows: DataFrame, processed_at: dt.datetime | None = None) -> DataFrame:
    """Add the ten Silver columns after the Bronze ones (extra Bronze columns last). Of
    ``rows`` without all Bronze columns, Silver has what the others give."""
    title_clean = clean_title(F.col("job_title"))
    year, month, year_month = date_parts(F.col("created"))
    stamp: Column = (F.lit(processed_at).cast(T.TimestampType()) if processed_at is not None
                     else F.current_timestamp())
    added = {
        "title_clean": title_clean,
        "company_clean": clean_company(F.col("company_name_searched")),
        "city": extract_city(F.col("location")),
        "year": year,
        "month": month,
        "year_month": year_month,
        "processed_at": stamp,
        "seniority": classify_seniority(title_clean),
        "is_remote": flag_remote(F.col("job_title"), F.col("location")),
        "capability_domain": classify_domain(title_clean),
    }
    present = set(rows.columns)
    cols = [F.col(c) for c in BRONZE_COLUMNS if c in present]
    cols += [added[f.name].cast(f.dataType).alias(f.name) for f in SILVER_EXTRA.fields
             if present.issuperset(SILVER_SOURCES[f.name])]
    cols += [F.col(c) for c in rows.columns if c not in BRONZE_COLUMNS]
    return rows.select(*cols)


def refine_rows(bronze_rows: DataFrame, processed_at: dt.datetime | None = None) -> DataFrame:
    """One Silver batch: dedup first, then drop unusable titles, then label."""
    deduped = keep_earliest_per_id(lowercase_columns(bronze_rows))
    usable = deduped.where(is_usable_title(F.col("job_title")))
    return silver_columns(usable, processed_at)


def refine_fates(bronze_rows: DataFrame) -> DataFrame:
    """Every Bronze row with its fate in a refine run: 'duplicate',
    'rejected_title' or 'loaded'. Counting per fate needs no row identity:
    each id group keeps one row and the rest are duplicates."""
    # The title is among the first columns to break ties, so no other is needed.
    per_id = (bronze_rows.groupBy("job_id")
              .agg(F.count(F.lit(1)).alias("rows"),
                   F.min(F.struct("extracted_at", "company_name_searched", "job_title")).alias("f")))
    kept_usable = is_usable_title(F.col("f.job_title"))
    return per_id.select(
        (F.col("rows") - 1).alias("duplicate"),
        F.when(kept_usable, 0).otherwise(1).alias("rejected_title"),
        F.when(kept_usable, 1).otherwise(0).alias("loaded"))
