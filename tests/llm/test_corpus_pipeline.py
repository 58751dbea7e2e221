"""Stages of the corpus pipeline on small made-up documents."""

import random
from pathlib import Path

import pytest

import corpus_pipeline

WORDS = [f"w{k}" for k in range(400)]


@pytest.fixture
def stages(spark, tmp_path):
    """Runs the stages of repeated lines and near copies over ``(doc_id, text)`` rows."""
    def run(rows):
        spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
        docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
        cut = corpus_pipeline.drop_repeated_lines(spark, docs, str(tmp_path))
        return [tuple(r) for r in corpus_pipeline.keep_one_of_near_copies(spark, cut, str(tmp_path)).collect()]
    return run


def test_every_repeated_line_survives_once(stages):
    first, second = "A line that many documents share", "Another line that many documents share"
    body = [" ".join(WORDS[k:k + 60]) for k in range(0, 360, 60)]
    found = stages([
        (1, f"{body[0]}\n{first}"), (2, f"{body[1]}\n{first}"), (3, f"{body[0]} end\n{first}"),
        # The largest of these near copies lacks the line that only the one before it still holds.
        (4, f"{body[2]}\n{second}"), (5, f"{body[3]}\n{second}"), (6, f"{body[4]}\n{second}"), (7, f"{body[4]} end")])
    assert sorted(doc for doc, _ in found) == [2, 3, 4, 5, 6, 7]
    lines = [line for _, text in found for line in text.split("\n")]
    assert lines.count(first) == lines.count(second) == 1


def test_different_texts_with_one_id_stay(stages):
    copied, other = " ".join(WORDS[:60]), " ".join(WORDS[100:160])
    found = stages([(5, copied), (5, other), (5, other), (9, copied), (None, copied), (11, None), (12, None)])
    assert sorted(found, key=str) == sorted(
        [(5, other), (9, copied), (None, copied), (11, None), (12, None)], key=str)


def shuffle_files(spark):
    """Size of every shuffle file of a local session."""
    blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {f: f.stat().st_size for d in blocks.localDirs() for f in Path(d.getPath()).glob("*/shuffle_*.data")}


def test_texts_without_near_copies_are_not_shuffled(spark, stages):
    draw = random.Random(3)
    # Random words made up for this test, which hardly compress.
    texts = [" ".join(f"{draw.getrandbits(64):x}" for _ in range(1500)) for _ in range(200)]
    before = shuffle_files(spark)
    found = stages([*enumerate(texts), (300, f"{texts[7]} end"), (301, texts[8]), (9, texts[9])])
    kept = {k: text for k, text in enumerate(texts) if k not in (7, 8)} | {300: f"{texts[7]} end", 301: texts[8]}
    assert sorted(found) == sorted(kept.items())
    written = sum(size for file, size in shuffle_files(spark).items() if file not in before)
    assert 0 < written < 0.9 * sum(map(len, texts))
