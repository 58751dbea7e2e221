"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that it keeps,
with the columns of ``documents``; the last returns packed pieces. ``run`` writes
every stage's result to the cluster's shared folder and starts the next one from
there, so a failure costs one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm import near_copies, packing, passages, quality, repeated_lines
from hirescope.llm.labelled import labelled_sample, remainder
from hirescope.llm.sieve import sift
from hirescope.workspace import new_run_dir

LEAST_QUALITY = 0.3
END_ID = 1


def _beside(docs: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Applies a step that adds columns and keeps only the columns of ``docs``. Those that
    the step does not read are renamed meanwhile, so that no names clash."""
    aside = {c: f"carried_{k}" for k, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
    found = step(docs.withColumnsRenamed(aside))
    return found.select([F.col(aside.get(c, c)).alias(c) for c in docs.columns])


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose quality score is at least ``LEAST_QUALITY``."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = quality.learn_quality(labelled_sample(docs, labels, "quality", remainder(5) != 0))
    return _beside(docs, lambda d: quality.score_quality(d, model).where(F.col("score") >= LEAST_QUALITY))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that many documents repeat; ``n_chars`` follows."""
    cut = _beside(docs, repeated_lines.drop_repeated_lines)
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The text with the largest ``doc_id`` of each group of near copies, once: repeated
    lines stay in the largest id, too. Where that text lacks a repeated line that now stands
    in no other kept text, the largest holder of the line stays as well. Different texts
    that share an id are grouped each on its own. Documents without an id stay."""
    texts = docs.where("doc_id IS NOT NULL").select(
        F.xxhash64("doc_id", "text").alias("text_id"), "doc_id", F.xxhash64("text").alias("text_key"), "text")
    groups = (near_copies.near_copies(texts.select(F.col("text_id").alias("doc_id"), "text"))
              .select(F.col("doc_id").alias("text_id"), "component_id").distinct())
    folder = new_run_dir(spark, "kept")
    (texts.drop("text").join(groups, "text_id")
     .groupBy("component_id").agg(F.max(F.struct("doc_id", "text_key")).alias("last"))
     .select("last.*").write.parquet(f"{folder}/last"))
    last = spark.read.parquet(f"{folder}/last")
    before = spark.read.parquet(f"{data_dir}/documents.parquet")
    last.union(repeated_lines.missing_holders(before, docs, last)).write.parquet(f"{folder}/kept")
    kept = spark.read.parquet(f"{folder}/kept").toDF("kept_id", "kept_key")
    # Most texts stay and come once. Only the others, to drop or to take once, are shuffled.
    others = (texts.groupBy("doc_id", "text_key").agg(F.count(F.lit(1)).alias("rows"))
              .join(kept, (F.col("doc_id") == F.col("kept_id")) & (F.col("text_key") == F.col("kept_key")), "left")
              .where("rows > 1 OR kept_id IS NULL"))
    staying, doubtful = sift(docs.where("doc_id IS NOT NULL"), F.xxhash64("doc_id", F.xxhash64("text")),
                             others.select(F.xxhash64("doc_id", "text_key").alias("key")))
    named = doubtful.join(kept, (F.col("doc_id") == F.col("kept_id")) & (F.xxhash64("text") == F.col("kept_key")))
    return (named.dropDuplicates(["kept_id", "kept_key"]).select(*docs.columns)
            .union(staying).union(docs.where("doc_id IS NULL")))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents of which less than a twentieth of the words stands in the benchmark."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return _beside(docs, lambda d: passages.find_passages(d, benchmark)
                   .where("n_hit = 0 OR 20 * n_hit < n_words"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packed sequences of at most 2048 tokens in the proportions of the sources."""
    return packing.pack(docs, END_ID)


STAGES = [
    ("quality", keep_good_texts),
    ("repeated lines", drop_repeated_lines),
    ("near copies", keep_one_of_near_copies),
    ("benchmark passages", drop_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
