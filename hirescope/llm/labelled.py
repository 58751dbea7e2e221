"""Bounded samples of labelled documents, to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Expected number of labelled texts that a classifier is fitted on, at most.
SAMPLE = 20_000


def remainder(parts: int) -> Column:
    """The fold of a document: the crc32 of its id as text, modulo ``parts``. Rows
    without an id are in fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("long").cast("string").cast("binary")) % parts, F.lit(0))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn: Column,
                    limit: int = SAMPLE) -> DataFrame:
    """``(text, label)`` of documents with a 0/1 label where ``learn`` holds: all of them,
    or an even share of about ``limit`` picked by a hash of their id. Of repeated
    labels, the largest counts. The ids picked are few at any size, so they go to the
    texts, which are not shuffled."""
    known = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label"))
             .where(learn & F.col("label").isin(0, 1) & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.max("label").alias("label")))
    share = min(1.0, limit / max(1, known.count()))
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(picked), "doc_id").select("text", "label"))
