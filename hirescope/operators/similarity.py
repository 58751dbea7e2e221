"""Near-duplicate texts: word-trigram shingles, MinHash signatures and LSH bands.

Postings with identical shingle sets are collapsed first, so copies of one
text are signed once. Each distinct set gets ``bands * rows`` MinHash values:
its elements are exploded, hashed with native seeded hashes and reduced by a
``min`` aggregate. Sets
sharing a whole band become candidates, and every candidate's Jaccard
similarity is then computed from the two whole shingle sets, so no pair is
reported on an estimate. Shingles are kept as 64-bit hashes, a third of their text. With 15 bands of 4 rows a pair of similarity 0.7
becomes a candidate with probability about 0.984.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Sets of one bucket that a task compares with the whole bucket.
BUCKET_PART = 2000


def shingles(text: Column) -> Column:
    """Distinct runs of three consecutive words of the lower-cased text, words
    split on white space, sorted; fewer than three words give an empty array.

    Word i is zipped with words i+1 and i+2 (shorter arrays pad with NULL, and
    a padded trigram is dropped), which keeps the work inside native array
    functions.
    """
    spaced = F.trim(F.regexp_replace(F.lower(text), r"[\p{IsWhite_Space}]+", " "))
    words = F.split(spaced, " ")
    joined = F.zip_with(
        F.zip_with(words, F.slice(words, 2, 1 << 30), lambda a, b: F.concat(a, F.lit(" "), b)),
        F.slice(words, 3, 1 << 30), lambda a, b: F.concat(a, F.lit(" "), b))
    grams = F.filter(joined, lambda g: g.isNotNull())
    return F.coalesce(F.array_sort(F.array_distinct(grams)), F.array().cast("array<string>"))


def minhash_signatures(sets: DataFrame, id_cols: list[str], set_col: str, count: int) -> DataFrame:
    """MinHash signatures as an aggregate: one row per set element carrying
    ``count`` seeded hashes (plain generated code), then per-set minimums.

    Partial aggregation keeps the shuffle at one row per set and task. Sets that lie
    grouped by some of ``id_cols`` already are not shuffled at all.
    """
    elements = sets.select(*id_cols, F.explode(set_col).alias("_e"))
    hashed = elements.select(*id_cols, *[F.xxhash64(F.lit(i), F.col("_e")).alias(f"_h{i}")
                                         for i in range(count)])
    mins = hashed.groupBy(*id_cols).agg(*[F.min(f"_h{i}").alias(f"_h{i}") for i in range(count)])
    return mins.select(*id_cols, F.array(*[F.col(f"_h{i}") for i in range(count)]).alias("sig"))


def _bucket_pairs(keys: DataFrame) -> DataFrame:
    """Distinct pairs ``set_a < set_b`` of sets that share a bucket of some band. A large
    bucket is dealt into parts: each part of its sets meets all of them in its own task."""
    parts = F.ceil(F.col("n") / BUCKET_PART).cast("int")
    shared = keys.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("band", "bucket"))).where("n > 1")
    a = shared.select("band", "bucket", F.pmod(F.xxhash64("set_id"), parts).cast("int").alias("part"),
                      F.col("set_id").alias("set_a"))
    b = shared.select("band", "bucket", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"),
                      F.col("set_id").alias("set_b"))
    return (a.join(b, ["band", "bucket", "part"]).where(F.col("set_a") < F.col("set_b"))
            .select("set_a", "set_b").distinct())


def near_duplicate_pairs(docs: DataFrame, id_col: str, text_col: str,
                         threshold: float = 0.7, bands: int = 15, rows: int = 4) -> DataFrame:
    """Pairs ``id_a < id_b`` of documents whose shingle Jaccard similarity is at
    least ``threshold``, with that exact similarity."""
    sh = (docs.where(F.col(id_col).isNotNull())
          .select(F.col(id_col).alias("doc"), F.transform(shingles(F.col(text_col)), lambda g: F.xxhash64(g)).alias("sh"))
          .where(F.size("sh") > 0)
          .withColumn("h1", F.xxhash64("sh")).withColumn("h2", F.hash("sh")))
    # Shingle sets feed several branches below; a checkpoint in the shared
    # folder computes them once and cuts the lineage.
    sh = sh.checkpoint(eager=True)
    sets = sh.groupBy("h1", "h2").agg(F.min("doc").alias("set_id"), F.first("sh").alias("sh"),
                                      F.count(F.lit(1)).alias("copies"))
    members = sh.select("doc", "h1", "h2").join(sets.select("h1", "h2", "set_id"),
                                                ["h1", "h2"])
    signatures = minhash_signatures(sets, ["h1", "h2", "set_id"], "sh", bands * rows)
    band_keys = signatures.select("set_id", F.posexplode(F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda b: F.xxhash64(b, F.slice("sig", b * rows + 1, rows)))).alias("band", "bucket"))
    candidates = _bucket_pairs(band_keys)
    shs = sets.select("set_id", "sh")
    with_sets = (candidates
                 .join(shs.withColumnsRenamed({"set_id": "set_a", "sh": "sh_a"}), "set_a")
                 .join(shs.withColumnsRenamed({"set_id": "set_b", "sh": "sh_b"}), "set_b"))
    inter = F.size(F.array_intersect("sh_a", "sh_b"))
    union = F.size("sh_a") + F.size("sh_b") - inter
    scale = 1_000_000
    similar = (with_sets.withColumn("_i", inter).withColumn("_u", union)
               .where(F.col("_i") * scale >= F.col("_u") * int(threshold * scale))
               .select("set_a", "set_b", (F.col("_i") / F.col("_u")).alias("similarity")))
    ma = members.select(F.col("set_id").alias("set_a"), F.col("doc").alias("x"))
    mb = members.select(F.col("set_id").alias("set_b"), F.col("doc").alias("y"))
    across = similar.join(ma, "set_a").join(mb, "set_b").select("x", "y", "similarity")
    m1 = members.select("set_id", F.col("doc").alias("x"))
    m2 = members.select("set_id", F.col("doc").alias("y"))
    copies = (m1.join(sets.where(F.col("copies") > 1).select("set_id"), "set_id")
              .join(m2, "set_id").where(F.col("x") < F.col("y"))
              .select("x", "y", F.lit(1.0).alias("similarity")))
    both = across.unionByName(copies)
    return both.select(F.least("x", "y").alias(f"{id_col}_a"),
                       F.greatest("x", "y").alias(f"{id_col}_b"), "similarity")
