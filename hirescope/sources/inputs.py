"""Scans of landed search pages and stored tables.

Every scan is lazy and typed: column pruning and filters reach the Parquet
reader, so a report that needs two columns reads two columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirescope import schemas

# Declared schemas of the named input tables; others are read as stored.
_KNOWN = {
    "search_pages": schemas.SEARCH_PAGE,
    "watch_employers": schemas.WATCHLIST,
    "bronze_postings": schemas.BRONZE,
    "title_reviews": schemas.TITLE_REVIEW,
    "tech_mix_history": schemas.GOLD,
}


def input_path(data_dir: str, name: str) -> str:
    if "://" in data_dir:
        return data_dir.rstrip("/") + f"/{name}.parquet"
    return os.path.join(data_dir, f"{name}.parquet")


def read_input(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """One stored table ``<data_dir>/<name>.parquet``, with its declared schema if known."""
    schema = schema or _KNOWN.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(input_path(data_dir, name))


def scan_pages(spark: SparkSession, path: str) -> DataFrame:
    """Landed result pages stored as Parquet, one row per page."""
    return spark.read.schema(schemas.SEARCH_PAGE).parquet(path)


RESPONSE = T.StructType([f for f in schemas.SEARCH_PAGE.fields if f.name != "results"]
                        + [T.StructField("body", T.StringType())])


def parse_responses(responses: DataFrame) -> DataFrame:
    """Landed search responses (``RESPONSE``) as result pages.

    ``body`` is the raw JSON text that the search service returned, an object whose
    ``results`` list holds the postings. Fields that a posting does not have here are
    ignored. A body that is no such object gives NULL ``results``, so the page counts as
    failed. ``fetched_at`` stays the time at which the response was fetched.
    """
    body = T.StructType([T.StructField("results", T.ArrayType(schemas.POSTING_RESULT))])
    return responses.select(
        *[F.col(f.name).cast(f.dataType) for f in schemas.SEARCH_PAGE.fields if f.name != "results"],
        F.from_json("body", body)["results"].alias("results"))


def scan_pages_json(spark: SparkSession, path: str) -> DataFrame:
    """Landed result pages as one raw JSON file each.

    The layout is ``run_id=<id>/company_name_searched=<name>/page=<n>/*.json``,
    each file one response body. The time at which the file was written counts as the
    time of the fetch.
    """
    names = T.StructType([T.StructField("value", T.StringType()),
                          *[schemas.SEARCH_PAGE[c] for c in ("run_id", "company_name_searched", "page")]])
    files = spark.read.schema(names).option("wholetext", True).text(path)
    pages = parse_responses(files.select(
        "run_id", "company_name_searched", "page", F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.lit(200).alias("http_status"), F.col("value").alias("body")))
    return pages.withColumn("http_status", F.when(F.col("results").isNotNull(), 200).otherwise(500))
