"""Corpus queries: each takes ``(spark, data_dir)``, runs one operator over whole
tables of ``data_dir`` and returns its result with digests of texts, ids and spans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm import (languages, near_copies, near_vectors, packing, passages, phrases, private_data,
                           quality, repeated_lines, token_files, toxicity, warc)
from hirescope.llm.labelled import labelled_sample, remainder
from hirescope.workspace import new_run_dir, shared_dir


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's near-copy group: three-word shingles, similarity 0.85."""
    return near_copies.near_copies(_table(spark, data_dir, "documents"), 3, 85).drop("text_key")


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as compressed token files and reads them back."""
    folder = new_run_dir(spark, "tokens")
    token_files.write_token_files(_table(spark, data_dir, "documents"), folder, end_id=2)
    return token_files.read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packs all documents into sequences of at most 2048 tokens."""
    return packing.pack(_table(spark, data_dir, "documents"), end_id=1).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset", "source")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = passages.find_passages(docs, _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))


def repeated_line_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text without the lines that many documents repeat."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return repeated_lines.drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped",
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all pages as WARC archives and reads them back."""
    folder = f"{new_run_dir(spark, 'archives')}/warc"
    warc.write_archives(_table(spark, data_dir, "pages"), folder)
    return warc.read_archives(spark, folder)


def near_vector_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings of equal label with a cosine of at least 0.93."""
    return near_vectors.near_vectors(_table(spark, data_dir, "embeddings"), 0.93)


def _verdicts(scored: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; one third of the labels is held out."""
    docs, held_out = _table(spark, data_dir, "documents").select("doc_id", "text"), remainder(3) == 1
    lexicon = toxicity.learn_lexicon(
        labelled_sample(docs, _table(spark, data_dir, "labels"), "toxic", ~held_out))
    return _verdicts(toxicity.score_toxicity(docs, lexicon), held_out, 0.7)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; one fifth of the labels is held out."""
    docs, held_out = _table(spark, data_dir, "documents").select("doc_id", "text"), remainder(5) == 0
    model = quality.learn_quality(
        labelled_sample(docs, _table(spark, data_dir, "labels"), "quality", ~held_out))
    return _verdicts(quality.score_quality(docs, model), held_out, 0.3)


def private_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data and credentials in every document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    shared_dir(spark)
    found = private_data.find_private_data(docs, private_data.learn_spans(docs))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", *[F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
                    for kind in private_data.PATTERNS],
        F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language that occur at least 100 times."""
    return phrases.collocations(_table(spark, data_dir, "documents"), support=100, top=2000)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; one third of the languages given is held out."""
    docs, held_out = _table(spark, data_dir, "documents"), remainder(3) == 1
    model = languages.learn_languages(docs, ~held_out)
    return languages.identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "trusted")
