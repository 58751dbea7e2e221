"""Packing documents into fixed windows that hold the sources in set proportions.

Every source is a queue of runs: documents cut into at most ``RUN_TOKENS`` ids.
Sources are served by deficit round-robin. A round credits each source with its
share of one window; a run is served in the first round in which its source's
credit covers it, and what is left carries over to the next round. When a queue
runs dry, the others take over its share in proportion to their own. The round
of a run follows from its place in its queue and the lengths of the queues, so
rounds, windows and their order are computed in parallel: totals per task and
source give the places, totals per stretch of rounds give the positions.

Windows are cut from the served ids without gaps. The last ids, too few for a
window, go to sequences whose lengths are powers of two, so nothing is padded.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirescope.llm.tokens import encoder, tokenizer_json
from hirescope.llm.wordspans import slices
from hirescope.workspace import new_run_dir

WINDOW = 2048
RUN_TOKENS = 512
#: Ids in a stretch of rounds, which one task puts in order, and the most stretches.
STRETCH_TOKENS = 1 << 19
STRETCHES = 100_000
_UNNAMED = "\0"


def token_runs(docs: DataFrame, end_id: int, tokenizer: str | None) -> DataFrame:
    """Documents as runs of ids, with each run's place in its source's queue within
    this task (``before``)."""
    source = docs.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, served = TaskContext.get().partitionId(), defaultdict(int)
        for batch in slices(batches, "text"):
            flat, offsets = encoder(source.value).encode(batch.column("text"), end_id)
            raw, sizes = flat.tobytes(), np.diff(offsets)
            counts = -(-sizes // RUN_TOKENS)
            row = np.repeat(np.arange(len(sizes)), counts)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)) * RUN_TOKENS
            length = np.minimum(sizes[row] - start, RUN_TOKENS)
            names, before = batch.column("source").to_pylist(), np.zeros(len(sizes), np.int64)
            for k, size in enumerate(sizes.tolist()):
                before[k] = served[names[k]]
                served[names[k]] += size
            at = (offsets[row] + start).tolist()
            texts = [raw[4 * a:4 * (a + n)] for a, n in zip(at, length.tolist())]
            index = pa.array(row)
            yield pa.record_batch([
                pa.array(np.full(len(row), part, np.int32)), batch.column("source").take(index),
                batch.column("doc_id").take(index), pa.array(start), pa.array(length),
                pa.array(sizes[row]), pa.array(before[row] + start), pa.array(texts, pa.binary())],
                ["part", "source", "doc_id", "start", "length", "doc_tokens", "before", "ids"])

    named = docs.select(F.col("doc_id").cast("long"), "text",
                        F.coalesce(F.col("source").cast("string"), F.lit(_UNNAMED)).alias("source"))
    return named.mapInArrow(runs, "part int, source string, doc_id long, start long, length long, "
                                  "doc_tokens long, before long, ids binary")


def _served(queues: DataFrame, total: int, targets: dict[str, float]) -> Column:
    """Ids that all sources have been served once a run's source has had the run: its place
    in the queue over its share tells how far each other queue has come by then."""
    if any(share <= 0 for share in targets.values()) or sum(targets.values()) > 1 + 1e-9:
        raise ValueError("Target shares must be above 0 and sum to 1 at most")
    named = {row["source"]: row["source_tokens"] for row in queues.where("earlier = 0")
             .where(F.col("source").isin(list(targets))).select("source", "source_tokens").distinct().collect()}
    others, left = total - sum(named.values()), 1 - sum(targets.values())
    if others and left < 1e-9:
        raise ValueError("The target shares leave nothing for the sources that they do not name")
    share = F.col("source_tokens") / F.lit(max(others, 1)) * left
    for source in named:
        share = F.when(F.col("source") == source, F.lit(float(targets[source]))).otherwise(share)
    credit = (F.col("earlier") + F.col("before") + F.col("length")) / share
    paces = [(size, float(targets[source])) for source, size in named.items()] + [(others, left)]
    return reduce(add, [F.least(F.lit(float(size)), credit * pace) for size, pace in paces])


def pack(docs: DataFrame, end_id: int, tokenizer: str | None = None,
         targets: dict[str, float] | None = None) -> DataFrame:
    """Pieces of packed sequences: ``doc_id``, ``start`` (the document's ids before the
    piece), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` (place in the
    sequence), ``source`` and ``ids`` (little-endian unsigned 32-bit integers).

    ``docs`` needs ``doc_id``, ``text`` and ``source``. Each document is followed by
    ``end_id``; NULL and empty texts have that id alone. NULL sources form one queue.
    Repeated rows are packed as often as they stand there. An empty table gives no
    pieces.

    ``targets`` gives sources their share of each window, such as ``{"wiki": 0.4}``. The
    sources it does not name divide the rest by their number of ids; without it, all do.
    Every id is packed once, so a source with too few ids for its share runs dry and
    leaves the later windows to the others. Raises ValueError for shares that are not above
    0, sum to more than 1, or leave nothing for other sources.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "packing")
    token_runs(docs, end_id, tokenizer).write.option("compression", "zstd").parquet(f"{folder}/runs")
    runs = spark.read.parquet(f"{folder}/runs")
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    (runs.groupBy("source", "part").agg(F.sum("length").alias("n"))
     .select("source", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"),
             F.sum("n").over(Window.partitionBy("source")).alias("source_tokens"))
     .write.parquet(f"{folder}/queues"))
    queues = spark.read.parquet(f"{folder}/queues")
    total = queues.where("earlier = 0").agg(F.sum("source_tokens")).first()[0] or 0
    rounds = max(1, -(-total // WINDOW))
    stretch = max(1, rounds // min(STRETCHES, max(1, total // STRETCH_TOKENS)))
    served = (runs.join(queues, ["source", "part"])
              .withColumn("round", F.ceil(_served(queues, total, targets or {}) / WINDOW)).withColumn("stretch", F.expr(f"round div {stretch}"))
              .withColumn("place", F.col("earlier") + F.col("before")))
    (served.groupBy("stretch").agg(F.sum("length").alias("n"))
     .select("stretch", (F.sum("n").over(Window.orderBy("stretch")) - F.col("n")).alias("first"))
     .write.parquet(f"{folder}/stretches"))
    order = Window.partitionBy("stretch").orderBy("round", "source", "place")
    placed = (served.join(spark.read.parquet(f"{folder}/stretches"), "stretch")
              .withColumn("position", F.col("first") + F.sum("length").over(order) - F.col("length"))
              .withColumn("end", F.col("position") + F.col("length")))
    full = total // WINDOW
    tail, at = [], full * WINDOW
    for k, size in enumerate(1 << b for b in range(WINDOW.bit_length() - 2, -1, -1) if total % WINDOW >> b & 1):
        tail.append(f"named_struct('id', {full + k}L, 'low', {at}L, 'high', {at + size}L)")
        at += size
    windows = F.expr(f"""concat(
        transform(sequence(position div {WINDOW}, (end - 1) div {WINDOW}),
                  w -> named_struct('id', w, 'low', w * {WINDOW}L, 'high', (w + 1) * {WINDOW}L)),
        array({', '.join(tail)}))""" if tail else f"""
        transform(sequence(position div {WINDOW}, (end - 1) div {WINDOW}),
                  w -> named_struct('id', w, 'low', w * {WINDOW}L, 'high', (w + 1) * {WINDOW}L))""")
    # A whole window past the full ones gives way to the tail's sequences.
    meets = lambda w: ((w["low"] < F.col("end")) & (w["high"] > F.col("position"))
                       & ((w["id"] < full) | (w["high"] - w["low"] < WINDOW)))
    low, high = F.greatest("position", "w.low"), F.least("end", "w.high")
    return (placed.withColumn("w", F.explode(F.filter(windows, meets)))
            .select("doc_id", (F.col("start") + low - F.col("position")).alias("start"),
                    (high - low).alias("length"), "doc_tokens", F.col("w.id").alias("sequence_id"),
                    (low - F.col("w.low")).alias("offset"),
                    F.when(F.col("source") != _UNNAMED, F.col("source")).alias("source"),
                    F.substring("ids", (4 * (low - F.col("position")) + 1).cast("int"),
                                (4 * (high - low)).cast("int")).alias("ids")))
