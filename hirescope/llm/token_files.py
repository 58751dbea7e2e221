"""Token-id files compressed by a grammar of frequent pairs, readable at random.

Documents are encoded in ascending ``doc_id`` order and cut into shards of about
``SHARD_TOKENS`` ids. In each shard the most frequent pairs of neighbouring
symbols are replaced by new symbols, again and again; the shard keeps the rules,
the number of ids that every rule expands to, and the remaining symbols. No rule
reaches over the end of a document, so any document can be decoded alone.

A token folder holds two Parquet tables: ``shards`` and ``index``, the number of
ids before each shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope.llm.tokens import encoder, gather, tokenizer_json
from hirescope.llm.wordspans import slices

SHARD_TOKENS = 1 << 20
RULES_A_ROUND = 4000
LEAST_USES = 8
_SLOTS = 20


def compress(ids: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Symbols and rules (pairs of symbols) for a shard's ids, and the first rule's
    symbol. Rule k stands for symbol ``base + k``. Rounds go on until no pair occurs
    ``LEAST_USES`` times; pairs with ``end_id`` are left as they are."""
    base = first = int(ids.max(initial=0)) + 1
    symbols, rules = ids.astype(np.uint32), [np.zeros((0, 2), np.uint32)]
    # Where a pair may still be frequent: old pairs only lose uses, so a rare one stays rare.
    live = np.ones(len(symbols), dtype=bool)
    while len(symbols) > 1:
        half, pair = (16, np.uint32) if first <= 1 << 16 else (32, np.uint64)
        where = np.flatnonzero(live[:-1])
        pairs = (symbols[where].astype(pair) << pair(half)) | symbols[where + 1]
        slot = _slot(pairs).astype(np.intp)
        # A pair is used at most as often as its slot.
        often = (np.bincount(slot, minlength=1 << _SLOTS) >= LEAST_USES)[slot]
        live[where[~often]] = False
        where, pairs, slot = where[often], pairs[often], slot[often]
        if not len(pairs):
            break
        ordered = np.sort(pairs)
        edges = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1], [True]]))
        found, uses = ordered[edges[:-1]], np.diff(edges)
        mask = pair((1 << half) - 1)
        good = (uses >= LEAST_USES) & (found >> pair(half) != end_id) & (found & mask != end_id)
        found, uses = found[good], uses[good]
        best = found[np.argsort(-uses, kind="stable")[:RULES_A_ROUND]]
        slots = np.full(1 << _SLOTS, -1, np.int32)
        _, kept = np.unique(_slot(best), return_index=True)
        best = best[np.sort(kept)]
        if not len(best):
            break
        slots[_slot(best)] = np.arange(len(best))
        rule = slots[slot]
        hit = np.flatnonzero(rule >= 0)
        hit = hit[best[rule[hit]] == pairs[hit]]
        # Of neighbouring places that share a symbol, every other one is replaced.
        fresh = np.concatenate([[True], np.diff(where[hit]) > 1])
        run = np.flatnonzero(fresh)[np.cumsum(fresh) - 1]
        hit = hit[(np.arange(len(hit)) - run) % 2 == 0]
        at = where[hit]
        symbols[at] = rule[hit] + first
        live[at] = live[at - 1] = True
        stays = np.ones(len(symbols), dtype=bool)
        stays[at + 1] = False
        symbols, live = symbols[stays], live[stays]
        rules.append(np.stack([best >> pair(half), best & mask], axis=1).astype(np.uint32))
        first += len(best)
    width = np.uint16 if first <= 1 << 16 else np.uint32
    return symbols.astype(width), np.concatenate(rules).astype(width), base


def _slot(pairs: np.ndarray) -> np.ndarray:
    bits = pairs.dtype.itemsize * 8
    odd = 0x9E3779B1 if bits == 32 else 0x9E3779B97F4A7C15
    return (pairs * pairs.dtype.type(odd)) >> pairs.dtype.type(bits - _SLOTS)


def rule_sizes(rules: np.ndarray, base: int) -> np.ndarray:
    """The number of ids that each rule expands to."""
    sizes: list[int] = []
    for left, right in rules.tolist():
        sizes.append((sizes[left - base] if left >= base else 1)
                     + (sizes[right - base] if right >= base else 1))
    return np.array(sizes, np.uint32)


def expand(symbols: np.ndarray, rules: np.ndarray, base: int) -> np.ndarray:
    """The ids that a stretch of symbols stands for."""
    texts: list[bytes] = []
    single = np.arange(base, dtype=np.uint32)
    for left, right in rules.tolist():
        texts.append((texts[left - base] if left >= base else single[left].tobytes())
                     + (texts[right - base] if right >= base else single[right].tobytes()))
    flat = np.concatenate([single, np.frombuffer(b"".join(texts), np.uint32)])
    sizes = np.concatenate([np.ones(base, np.int64), np.array([len(t) // 4 for t in texts], np.int64)])
    return gather(flat, (np.cumsum(sizes) - sizes)[symbols], sizes[symbols])


def read_ids(shard: dict, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of one shard row: the stored expansion lengths lead to
    the symbols that cover them, and only those are expanded."""
    symbols, rules = _arrays(shard)
    sizes = np.concatenate([np.ones(shard["base"], np.uint32),
                            np.frombuffer(shard["rule_sizes"], np.uint32)])[symbols]
    ends = np.cumsum(sizes, dtype=np.int64)
    first, last = np.searchsorted(ends, [start, stop - 1], "right")
    before = int(ends[first] - sizes[first])
    return expand(symbols[first:last + 1], rules, shard["base"])[start - before:stop - before]


def _arrays(shard: dict) -> tuple[np.ndarray, np.ndarray]:
    width = np.dtype(f"u{shard['width']}")
    return (np.frombuffer(shard["symbols"], width),
            np.frombuffer(shard["rules"], width).reshape(-1, 2))


def write_token_files(docs: DataFrame, folder: str, end_id: int,
                      tokenizer: str | None = None) -> None:
    """Encodes ``docs(doc_id, text)`` into a new token folder, each document followed
    by ``end_id``. NULL texts count as empty; rows without ``doc_id`` come first, rows
    that repeat one stand side by side. An empty table gives an empty folder."""
    spark = docs.sparkSession
    source = spark.sparkContext.broadcast(tokenizer_json(tokenizer))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, shard, ids, docs_in, sizes = TaskContext.get().partitionId(), 0, [], [], []
        for batch in slices(batches, "text"):
            flat, offsets = encoder(source.value).encode(batch.column("text"), end_id)
            ids.append(flat)
            docs_in.append(batch.column("doc_id"))
            sizes.append(np.diff(offsets))
            if sum(map(len, ids)) >= SHARD_TOKENS:
                yield _shard(part, shard, np.concatenate(ids), docs_in, np.concatenate(sizes), end_id)
                shard, ids, docs_in, sizes = shard + 1, [], [], []
        if ids:
            yield _shard(part, shard, np.concatenate(ids), docs_in, np.concatenate(sizes), end_id)

    (docs.select(F.col("doc_id").cast("long"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(pack, "part int, shard int, n_ids long, doc_ids array<long>, doc_sizes array<long>, "
                       "base int, width int, rules binary, rule_sizes binary, symbols binary")
     .write.parquet(f"{folder}/shards"))
    sizes = spark.read.parquet(f"{folder}/shards").select("part", "shard", "n_ids")
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n_part"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("part").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    (sizes.join(parts.withColumn("before", F.coalesce(F.sum("n_part").over(before), F.lit(0))), "part")
     .select("part", "shard", (F.col("before") + F.coalesce(F.sum("n_ids").over(within), F.lit(0)))
             .alias("shard_start"))
     .write.parquet(f"{folder}/index"))


def _shard(part: int, shard: int, ids: np.ndarray, docs: list[pa.Array], sizes: np.ndarray,
           end_id: int) -> pa.RecordBatch:
    symbols, rules, base = compress(ids, end_id)
    row = {"part": part, "shard": shard, "n_ids": len(ids),
           "doc_ids": pa.concat_arrays(docs).to_pylist(), "doc_sizes": sizes, "base": base,
           "width": symbols.itemsize, "rules": rules.tobytes(),
           "rule_sizes": rule_sizes(rules, base).tobytes(), "symbols": symbols.tobytes()}
    kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()),
             pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    return pa.record_batch([pa.array([x], kind) for x, kind in zip(row.values(), kinds)], list(row))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids)`` of a token folder: each document's ids as
    little-endian unsigned 32-bit integers, and the number of ids before them."""
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                shard = batch.slice(row, 1).to_pylist()[0]
                symbols, rules = _arrays(shard)
                raw = expand(symbols, rules, shard["base"]).tobytes()
                sizes = np.array(shard["doc_sizes"], np.int64)
                ends = np.cumsum(sizes)
                for a in range(0, len(sizes), 1000):
                    b = min(a + 1000, len(sizes))
                    texts = [raw[4 * (e - n):4 * e] for e, n in zip(ends[a:b].tolist(), sizes[a:b].tolist())]
                    yield pa.record_batch([
                        pa.array(shard["doc_ids"][a:b], pa.int64()),
                        pa.array((ends - sizes)[a:b] + shard["shard_start"]), pa.array(sizes[a:b]),
                        pa.array(texts, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])

    shards = spark.read.parquet(f"{folder}/shards").join(
        spark.read.parquet(f"{folder}/index"), ["part", "shard"])
    return shards.mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary")
