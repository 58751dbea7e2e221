"""Words of Arrow text columns as NumPy arrays.

A batch's texts are read as one UTF-8 buffer. Runs of word bytes become
``[start, end)`` spans, and every span gets a 64-bit hash of its bytes, so no word
is turned into a Python string. NULL texts count as
empty. ``slices`` keeps the working arrays small: memory follows the slice
size, or the longest single text where that is larger.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_SHORT = 64  # longest span in bytes that is hashed together with others
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_HEADS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)  # masks of the first n bytes


def byte_class(members: bytes) -> np.ndarray:
    """A 256-entry table that is True for the given bytes."""
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


#: Everything but space and the controls 09-0D.
NON_SPACE = ~byte_class(b" \t\n\x0b\x0c\r")
#: Digits, ASCII letters and every byte of a non-ASCII character.
ALPHANUMERIC = byte_class(bytes([*range(48, 58), *range(65, 91), *range(97, 123),
                                 *range(128, 256)]))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts as one byte array, and the offset at which each one starts
    (with the total length last)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[
        column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    if data is None or not len(offsets):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], text: str,
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows whose texts hold about ``limit`` bytes."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(False)
        ends, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < len(sizes):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def spans(data: np.ndarray, offsets: np.ndarray, members: np.ndarray,
          cuts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all maximal runs of ``members`` bytes within a text,
    and the index of each text's first run (with the number of runs last). Runs
    also end before the positions ``cuts``."""
    inside = members[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    if cuts is not None:
        edges = np.concatenate([edges, cuts])
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


def gather(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The stretches ``flat[start:start + size]`` one after another."""
    ends = np.cumsum(sizes)
    return flat[np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)]


def strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The spans of UTF-8 bytes as an Arrow column."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets),
                                       pa.py_buffer(gather(data, starts, ends - starts)))


def mix(values: np.ndarray) -> np.ndarray:
    """Bijective scrambling of unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """The bytes with A-Z lower-cased."""
    return _LOWER[data]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each span's bytes, with A-Z lower-cased.

    Short spans are mixed eight bytes at a time, all spans together; the few long
    ones are hashed one by one.
    """
    sizes = ends - starts
    padded = np.zeros(len(data) + 8, np.uint8)
    np.take(_LOWER, data, out=padded[:len(data)])
    eights = np.lib.stride_tricks.sliding_window_view(padded, 8)
    total = mix(sizes.astype(np.uint64) + np.uint64(1 + (seed << 32)))
    at = np.flatnonzero((sizes > 0) & (sizes <= _SHORT))
    for done in range(0, _SHORT, 8):
        at = at[sizes[at] > done]
        if not len(at):
            break
        block = eights[starts[at] + done].view("<u8").ravel()
        total[at] = mix((total[at] ^ (block & _HEADS[np.minimum(sizes[at] - done, 8)])) + np.uint64(_BASE))
    for k in np.flatnonzero(sizes > _SHORT).tolist():
        total[k] = xxh3_64_intdigest(padded[starts[k]:ends[k]].data, seed)
    return total


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes of every ``size`` consecutive words of one text, sorted;
    a shorter text that has words gives one hash of all of them."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        total = mix(total * np.uint64(_BASE) + words[k:len(words) - size + 1 + k])
    return np.unique(total)
