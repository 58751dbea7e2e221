"""Web pages as WARC 1.1 archives, written and read as a table of bounded chunks.

A payload longer than ``CHUNK`` bytes becomes several segment records, each a row
of (record, segment number), so neither writing nor reading builds a record
larger than a chunk. The archives are written by Spark's text writer with the
record separator as line separator, so they reach any store that Spark does, and
are read back by splitting at the start of the next record. No payload segment
holds that start: a segment ends inside every occurrence of it.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.llm.wordspans import slices
from hirescope.workspace import new_run_dir

CHUNK = 1 << 20
LEAST_REVISIT = 1000
_MARK = b"WARC/1.1\r\n"
_END = "\r\n\r\n"


def revisits(pages: DataFrame, least_bytes: int = LEAST_REVISIT) -> DataFrame:
    """``(page_id, url, text, digest, refers_to)``: of pages with equal payloads of at
    least ``least_bytes`` bytes, all but the one with the largest id refer to it."""
    hashed = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                          F.coalesce(F.col("html").cast("string"), F.lit("")).alias("text"))
    hashed = hashed.withColumn("digest", F.sha1(F.col("text").cast("binary")))
    last = (hashed.where(F.octet_length("text") >= least_bytes).groupBy("digest")
            .agg(F.max("page_id").alias("last"), F.min("page_id").alias("least"))
            .where("least < last").select("digest", "last"))
    return hashed.join(last, "digest", "left").select(
        "page_id", "url", "text", "digest",
        F.when(F.col("page_id") < F.col("last"), F.col("last")).alias("refers_to"))


def segments(payload: bytes) -> Iterator[bytes]:
    """The payload in pieces of at most ``CHUNK`` bytes, none of which holds the start of
    a record; an empty payload is one empty piece."""
    cuts = [m.start() + 1 for m in re.finditer(re.escape(_MARK), payload)]
    start = 0
    for stop in [*cuts, len(payload)]:
        while stop - start > CHUNK:
            yield payload[start:start + CHUNK]
            start += CHUNK
        if stop > start or not payload:
            yield payload[start:stop]
        start = stop


def _records(page: dict, row: int) -> Iterator[bytes]:
    payload = page["text"].encode()
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}{_END}").encode()
    name = f"urn:page:{'' if page['page_id'] is None else page['page_id']}"
    digest = base64.b32encode(bytes.fromhex(page["digest"])).decode()
    common = [f"WARC-Payload-Digest: sha1:{digest}", f"Row-Number: {row}",
              "Content-Type: application/http;msgtype=response"]
    if page["url"] is not None:
        common.append("WARC-Target-URI: " + quote(page["url"], safe=":/?#[]@!$&'()*+,;=%~"))
    if page["refers_to"] is not None:
        yield _record(["WARC-Type: revisit", f"WARC-Record-ID: <{name}>",
                       f"WARC-Refers-To: <urn:page:{page['refers_to']}>",
                       "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                       *common], http)
        return
    ahead = segments(payload)
    piece, number = next(ahead), 1
    while piece is not None:
        after = next(ahead, None)
        fields = [f"WARC-Type: {'response' if number == 1 else 'continuation'}",
                  f"WARC-Record-ID: <{name}{'' if number == 1 else f':{number}'}>"]
        if number > 1 or after is not None:
            fields.append(f"WARC-Segment-Number: {number}")
        if number > 1:
            fields.append(f"WARC-Segment-Origin-ID: <{name}>")
            if after is None:
                fields.append(f"WARC-Segment-Total-Length: {len(http) + len(payload)}")
        yield _record(fields + common, http + piece if number == 1 else piece)
        piece, number = after, number + 1


def _record(fields: list[str], block: bytes) -> bytes:
    head = "\r\n".join([*fields, f"Content-Length: {len(block)}"])
    return _MARK + head.encode() + _END.encode() + block


def write_archives(pages: DataFrame, folder: str) -> None:
    """Writes ``pages(page_id, url, html)`` as gzip-compressed WARC files. NULL html is an
    empty payload; a page without id is always a response; repeated rows are
    archived as often as they stand there."""
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, held, size = TaskContext.get().partitionId() << 40, [], 0
        for batch in slices(batches, "text"):
            for start in range(len(batch)):
                row += 1
                for record in _records(batch.slice(start, 1).to_pylist()[0], row):
                    held.append(record)
                    size += len(record)
                    if size >= CHUNK:
                        yield pa.record_batch([pa.array(held, pa.binary())], ["value"])
                        held, size = [], 0
        if held:
            yield pa.record_batch([pa.array(held, pa.binary())], ["value"])

    (revisits(pages).mapInArrow(records, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", _END).option("compression", "gzip").text(folder))


def _parse(record: bytes) -> dict:
    head, _, rest = record.removeprefix(_MARK).partition(_END.encode())
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n"))
    block = rest[:int(fields["Content-Length"])]
    number = int(fields.get("WARC-Segment-Number", 1))
    origin = fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"])
    found = {"page_id": _page(origin), "row": int(fields["Row-Number"]), "segment": number,
             "record_type": fields["WARC-Type"], "refers_to": _page(fields.get("WARC-Refers-To", "")),
             "payload_digest": base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex(),
             "payload_bytes": None, "chunk": None}
    if number == 1:
        http, _, block = block.partition(_END.encode())
        found["payload_bytes"] = int(re.search(rb"Content-Length: (\d+)", http)[1])
    if "WARC-Segment-Number" in fields:
        found["chunk"] = block
    elif fields["WARC-Type"] == "response":
        found |= {"payload_digest": hashlib.sha1(block).hexdigest(), "payload_bytes": len(block)}
    return found


def _page(name: str) -> int | None:
    digits = name.removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


_SCHEMA = pa.schema([("page_id", pa.int64()), ("row", pa.int64()), ("segment", pa.int64()),
                     ("record_type", pa.string()), ("refers_to", pa.int64()),
                     ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("chunk", pa.binary())])


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """``(page_id, payload_bytes, payload_digest, record_type, refers_to)`` per archived page.

    Sizes and SHA-1 digests come from the stored payloads, for segmented ones
    carried from chunk to chunk; a revisit's are those that its record states.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "value"):
            yield pa.RecordBatch.from_pylist([_parse(r) for r in batch.column(0).to_pylist()], _SCHEMA)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = None
        for batch in slices(batches, "chunk"):
            for piece in batch.to_pylist():
                if row is not None and piece["row"] != row["row"]:
                    yield pa.RecordBatch.from_pylist([row | {"payload_digest": state.hexdigest()}], _SCHEMA)
                    row = None
                if row is None:
                    row, state = piece | {"chunk": None, "payload_bytes": 0}, hashlib.sha1()
                state.update(piece["chunk"])
                row["payload_bytes"] += len(piece["chunk"])
        if row is not None:
            yield pa.RecordBatch.from_pylist([row | {"payload_digest": state.hexdigest()}], _SCHEMA)

    ddl = ("page_id long, row long, segment long, record_type string, refers_to long, "
           "payload_digest string, payload_bytes long, chunk binary")
    chunks = new_run_dir(spark, "warc-chunks")
    (spark.read.option("lineSep", _END + _MARK.decode()).text(folder)
     .select(F.col("value").cast("binary")).mapInArrow(parse, ddl).write.parquet(chunks))
    parsed = spark.read.parquet(chunks)
    segmented = (parsed.where("chunk IS NOT NULL").repartition("row")
                 .sortWithinPartitions("row", "segment").mapInArrow(digest, ddl))
    return parsed.where("chunk IS NULL").union(segmented).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
