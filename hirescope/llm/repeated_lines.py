"""Lines that many documents repeat, as compressed bitmaps of the lines to keep.

Only hashes of lines are shuffled. They are range-partitioned by (line,
document), so a line that very many documents share spreads over many
partitions, and within a partition they are sorted by line and document, the
largest first. Each partition then decides its lines as they stream by. The lines
at its two ends may go on in its neighbours: those wait for the counts of all
partitions, at most two short rows from each.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.llm.annotate import annotate
from hirescope.llm.wordspans import NON_SPACE, byte_class, mix, slices, span_hashes, spans, text_bytes
from hirescope.workspace import new_run_dir

_COLUMNS = ["line", "line2", "doc_id", "text_key", "position", "n_lines"]
_DDL = ", ".join(f"{name} long" for name in _COLUMNS)
_NOT_NEWLINE = ~byte_class(b"\n")


def _long_lines(batch: pa.RecordBatch, least: int) -> pa.RecordBatch:
    """One row per line whose key has at least ``least`` code points."""
    data, offsets = text_bytes(batch.column("text"))
    starts, ends, _ = spans(data, offsets, NON_SPACE)
    opens, closes, _ = spans(data, offsets, _NOT_NEWLINE)
    a, b = np.searchsorted(starts, opens), np.searchsorted(starts, closes)
    words = b > a
    low, high = starts[a[words]], ends[b[words] - 1]
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    long = points[high] - points[low] >= least
    low, high = low[long], high[long]
    row = np.searchsorted(offsets, low, "right") - 1
    breaks = np.concatenate([[0], np.cumsum(data == 10)])
    take = pa.array(row)
    first = span_hashes(data, low, high)
    second = span_hashes(data, low, high, seed=1)
    return pa.record_batch([
        pa.array(first.view(np.int64)), pa.array(second.view(np.int64)),
        batch.column("doc_id").take(take), batch.column("text_key").take(take),
        pa.array(breaks[low] - breaks[offsets[row]]),
        pa.array(breaks[offsets[row + 1]] - breaks[offsets[row]] + 1)], _COLUMNS)


def _marked(batch: pa.RecordBatch, waits: np.ndarray, docs: int = 0) -> pa.RecordBatch:
    return pa.record_batch([*batch.columns, pa.array(waits), pa.array(np.full(len(batch), docs))],
                           [*_COLUMNS, "waits", "docs"])


def _decide(batches: Iterator[pa.RecordBatch], least_docs: int) -> Iterator[pa.RecordBatch]:
    """Rows to drop, from rows sorted by line and falling ``doc_id``: the first document of
    a line keeps it, the others lose it if at least ``least_docs`` hold it. Only rows of a
    line that goes on in the next batch are held, and only until that many documents came.

    The rows of the partition's first line ``wait``, as do those still held at its end. For
    each of these two lines its first row comes again, with the documents here (``docs``).
    """
    lines, docs, last_doc, opening_docs = 0, 0, None, 0
    opening = current = None
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        line, line2, doc = (batch.column(c).to_numpy() for c in _COLUMNS[:3])
        fresh = current is None or (line[0], line2[0]) != tuple(current.column(c)[0].as_py() for c in _COLUMNS[:2])
        new_line = np.concatenate([[fresh], (line[1:] != line[:-1]) | (line2[1:] != line2[:-1])])
        new_doc = new_line | np.concatenate([[doc[0] != last_doc], doc[1:] != doc[:-1]])
        number, seen = lines + np.cumsum(new_line), np.cumsum(new_doc)
        edge = np.union1d(0, np.flatnonzero(new_line))
        before = seen[edge] - 1
        if not fresh:
            before[0] = -docs
        total = seen[np.append(edge[1:], len(doc)) - 1] - before
        size = np.diff(np.append(edge, len(doc)))
        later, enough = seen - np.repeat(before, size) > 1, np.repeat(total >= least_docs, size)

        if fresh or len(edge) > 1 and total[0] < least_docs:
            held = []
        elif total[0] >= least_docs:
            yield from (_marked(part, np.full(len(part), False)) for part in held)
            held = []
        first = number == 1
        rows = np.flatnonzero(first | (later & enough))
        yield _marked(batch.take(pa.array(rows)), first[rows])
        open_rows = np.flatnonzero((number == number[-1]) & ~first & later & ~enough)
        if len(open_rows):
            held.append(batch.take(pa.array(open_rows)))

        if new_line[edge[-1]]:
            current = batch.slice(int(edge[-1]), 1)
        opening = opening or batch.slice(0, 1)
        opening_docs += int(new_doc[first].sum())
        lines, docs, last_doc = int(number[-1]), int(total[-1]), doc[-1]
    if opening:
        yield _marked(opening, np.array([True]), opening_docs)
    if lines > 1:
        yield from (_marked(part, np.full(len(part), True)) for part in held)
        yield _marked(current, np.array([True]), docs)


def _lines_of(docs: DataFrame, least_length: int) -> DataFrame:
    """The long lines of all rows with ``doc_id`` and text."""
    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_long_lines(batch, least_length) for batch in slices(batches, "text"))

    return (docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
            .select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
            .mapInArrow(lines, _DDL))


def keep_bitmaps(docs: DataFrame, least_length: int = 20, least_docs: int = 3) -> DataFrame:
    """``(doc_id, text_key, n_dropped, keep)`` for every text that loses lines: ``keep`` is
    a zlib-compressed bitmap with one bit per line, first line first.

    A line's key is the line without white space at its ends, A-Z lower-cased. Keys
    of at least ``least_length`` code points that at least ``least_docs`` documents
    hold stay only in the largest ``doc_id`` that holds them, there with every
    repeat. Rows without ``doc_id`` or text lose nothing and do not count; rows that
    repeat an id are one document, told apart by ``text_key``, the text's hash.
    """
    spark = docs.sparkSession
    order = ["line", "line2", F.desc("doc_id")]

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _decide(batches, least_docs)

    folder = new_run_dir(spark, "lines")
    (_lines_of(docs, least_length).repartitionByRange(*order)
     .sortWithinPartitions(*order)
     .mapInArrow(decide, f"{_DDL}, waits boolean, docs long")
     .write.parquet(f"{folder}/decided"))
    decided = spark.read.parquet(f"{folder}/decided")
    # At most two lines of each partition wait, so their counts can be broadcast.
    whole = (decided.where("docs > 0").groupBy("line", "line2")
             .agg(F.max("doc_id").alias("last"), F.sum("docs").alias("all")))
    dropped = decided.where("NOT waits").select(*_COLUMNS).union(
        decided.where("waits AND docs = 0").join(F.broadcast(whole), ["line", "line2"])
        .where((F.col("all") >= least_docs) & (F.col("doc_id") != F.col("last"))).select(*_COLUMNS))
    lost = (dropped.groupBy("doc_id", "text_key")
            .agg(F.first("n_lines").alias("n_lines"), F.collect_set("position").alias("positions")))

    def bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maps = []
            for size, gone in zip(batch.column("n_lines").to_pylist(), batch.column("positions")):
                keep = np.ones(size, dtype=bool)
                keep[gone.values.to_numpy()] = False
                maps.append(zlib.compress(np.packbits(keep).tobytes()))
            yield pa.record_batch([batch.column("doc_id"), batch.column("text_key"),
                                   batch.column("positions").value_lengths().cast(pa.int64()),
                                   pa.array(maps, pa.binary())],
                                  ["doc_id", "text_key", "n_dropped", "keep"])

    return lost.mapInArrow(bitmaps, "doc_id long, text_key long, n_dropped long, keep binary")


def kept_lines(text: str, keep: bytes) -> str:
    """The lines of ``text`` whose bits are set in a compressed keep bitmap, joined."""
    lines = text.split("\n")
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), count=len(lines))
    return "\n".join([line for line, bit in zip(lines, bits.tolist()) if bit])


def drop_repeated_lines(docs: DataFrame, least_length: int = 20, least_docs: int = 3) -> DataFrame:
    """``docs`` with the lines dropped that :func:`keep_bitmaps` names, ``n_lines`` (before
    dropping; one for a NULL or empty text) and ``n_dropped``."""
    maps = keep_bitmaps(docs, least_length, least_docs).withColumnsRenamed(
        {"doc_id": "_doc", "text_key": "_key", "keep": "_keep", "n_dropped": "_dropped"})
    joined = docs.drop("n_dropped").join(
        maps, (docs["doc_id"].cast("long") == F.col("_doc")) & (F.xxhash64(docs["text"]) == F.col("_key")), "left")

    def cut(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = batch.column("text").to_pylist()
        for row, keep in enumerate(batch.column("_keep").to_pylist()):
            if keep is not None:
                texts[row] = kept_lines(texts[row], keep)
        return [pa.array(texts, pa.string())]

    order = [c for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")]
    return (annotate(joined.withColumn("n_lines", F.coalesce(
                F.length(F.regexp_replace("text", "[^\n]+", "")), F.lit(0)).cast("long") + 1),
                     cut, "text string", drop=("_doc", "_key", "_keep"))
            .select(*order, "n_lines", F.coalesce("_dropped", F.lit(0)).alias("n_dropped")))


def missing_holders(before: DataFrame, docs: DataFrame, kept: DataFrame, least_length: int = 20,
                    least_docs: int = 3) -> DataFrame:
    """``(doc_id, text_key)`` of the texts to keep besides ``kept(doc_id, text_key)``, so that no
    repeated line is lost: for each line that at least ``least_docs`` documents of ``before``
    hold and none of the kept texts in ``docs``, the text of the largest ``doc_id`` that holds it.
    Documents of ``before`` that ``docs`` no longer has do not count."""
    line, text = ["line", "line2"], ["doc_id", "text_key"]
    repeated = (_lines_of(before, least_length).select(*line, "doc_id")
                .join(docs.select(F.col("doc_id").cast("long")), "doc_id", "left_semi").distinct()
                .groupBy(*line).count().where(F.col("count") >= least_docs).select(*line))
    held = (_lines_of(docs, least_length).select(*line, *text).distinct().join(repeated, line)
            .join(kept.select(*text, F.lit(True).alias("stays")), text, "left"))
    return (held.groupBy(*line).agg(F.max("stays").alias("stays"), F.max(F.struct(*text)).alias("last"))
            .where("stays IS NULL").select("last.*").distinct())
