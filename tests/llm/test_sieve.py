"""The sieve ahead of joins."""

from pyspark.sql import functions as F

from hirescope.llm.sieve import BITS, sift


def test_keys_are_always_found_and_hardly_any_others(spark):
    odd = [0, 1, 7, 8, (1 << 15) - 1, 1 << 15, BITS - 1, BITS + 2, -1, -(1 << 63), (1 << 63) - 1]
    hashes = spark.range(4000).select(F.xxhash64("id").alias("key"), (F.col("id") % 2 == 0).alias("member"))
    rows = hashes.union(spark.createDataFrame([(k, True) for k in odd] + [(3, False), (None, False)], "key long, member boolean"))
    keys = rows.where("member").select("key")
    absent, possible = sift(rows, F.col("key"), keys.union(keys).union(spark.sql("SELECT CAST(NULL AS LONG)")))
    assert absent.columns == possible.columns == ["key", "member"]
    assert absent.where("member").count() == 0 and possible.where("member").count() == 2000 + len(odd)
    assert absent.count() >= 1990
    assert {r["key"] for r in absent.where("key IS NULL OR key = 3").collect()} == {3, None}


def test_without_keys_no_row_is_possible(spark):
    rows = spark.range(5)
    absent, possible = sift(rows, F.col("id"), rows.where("id > 9").toDF("key"))
    assert absent.count() == 5 and possible.count() == 0
