"""Token ids of Arrow text columns with a public tokenizer file.

For tokenizers that drop white space and ignore case, a text is cut at white
space and between Latin letters and punctuation, and each distinct piece is
encoded once per worker; the ids of the texts are then gathered with NumPy.
Other tokenizers, and texts that hold one of the tokenizer's added tokens, are
encoded whole. Either way the ids equal those of encoding the whole text.
"""

from __future__ import annotations

import os
import re
from codecs import charmap_decode
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from hirescope.llm.wordspans import NON_SPACE, byte_class, gather, lower_ascii, span_hashes, spans, text_bytes

#: Bytes of distinct pieces and their ids that a worker remembers; beyond it, it starts over.
REMEMBERED_BYTES = 48 << 20

_KIND = (byte_class(bytes([*range(48, 58), *range(65, 91), *range(97, 123)])).astype(np.uint8)
         + 2 * byte_class(bytes(c for c in range(33, 127)
                                if not chr(c).isalnum() and c != ord("'"))).astype(np.uint8))
# In UTF-8 the letters from U+00C0 to U+00FF are the byte C3 and one of these.
_ACCENTED = byte_class(bytes({*range(0x80, 0xC0)} - {0x97, 0xB7}))
_ASCII_WORD = re.compile(rb"[a-z]+")
_LATIN_WORD = re.compile(rb"[a-z]*(?:\xc3[\x80-\x96\x98-\xb6\xb8-\xbf][a-z]*)*")
# Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on.
_PRINTED = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTE_LETTERS = "".join(chr(b if b in _PRINTED else 256 + b - sum(p < b for p in _PRINTED))
                        for b in range(256))


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer file's text, from ``path`` or the word tokenizer in the
    folder that TOKENIZER_DIR names. It is read once, on the driver, and travels
    to the workers with the job."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read_text()


@lru_cache(maxsize=2)
def encoder(source: str) -> Encoder:
    """This worker's encoder for a tokenizer file's text."""
    return Encoder(source)


class Remembered:
    """The ids of pieces met before, found by hash and compared byte by byte."""

    def __init__(self):
        # The empty piece has the largest hash, so every search ends at an entry.
        self.hashes, self.entries = np.array([2**64 - 1], np.uint64), np.zeros(1, np.int64)
        self.text, self.ids = bytearray(), bytearray()
        self.ends = bytearray(np.zeros((2, 2), np.int64).tobytes())

    def _ends(self) -> np.ndarray:
        """Ends of each entry's bytes and ids, after a row of zeros."""
        return np.frombuffer(self.ends, np.int64).reshape(-1, 2)

    def find(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray,
             sizes: np.ndarray) -> np.ndarray:
        """The entry of each piece of ``data``, -1 for new ones."""
        at, ends = np.searchsorted(self.hashes, hashes), self._ends()[:, 0]
        entry = self.entries[at]
        same = (self.hashes[at] == hashes) & (ends[entry + 1] - ends[entry] == sizes)
        rows = np.flatnonzero(same)
        differs = (gather(np.frombuffer(self.text, np.uint8), ends[entry[rows]], sizes[rows])
                   != gather(data, starts[rows], sizes[rows]))
        if differs.any():
            same[np.repeat(rows, sizes[rows])[differs]] = False
        return np.where(same, entry, -1)

    def add(self, hashes: np.ndarray, pieces: list[bytes], ids: list[list[int]]) -> np.ndarray:
        """Keeps new pieces, in ascending order of their hashes, and returns their entries."""
        sizes = np.array([[*map(len, pieces)], [*map(len, ids)]], np.int64).T
        entry = np.arange(len(pieces)) + len(self._ends()) - 1
        self.ends += (self._ends()[-1] + np.cumsum(sizes, axis=0)).tobytes()
        self.text += b"".join(pieces)
        self.ids += np.fromiter(chain.from_iterable(ids), np.uint32).tobytes()
        at = np.searchsorted(self.hashes, hashes)
        new = self.hashes[at] != hashes
        self.hashes = np.insert(self.hashes, at[new], hashes[new])
        self.entries = np.insert(self.entries, at[new], entry[new])
        return entry

    def ids_of(self, entry: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the entries one after another, and how many each one has."""
        ends = self._ends()[:, 1]
        sizes = ends[entry + 1] - ends[entry]
        return gather(np.frombuffer(self.ids, np.uint32), ends[entry], sizes), sizes


class Encoder:
    def __init__(self, source: str):
        self.tokenizer = Tokenizer.from_str(source)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.known = Remembered()
        self.model = self.tokenizer.model
        self.words = _LATIN_WORD
        self.accents = self._splits("Élan, (déjà) ÀÍ", ["Élan", ",", "(", "déjà", ")", "ÀÍ"])
        if not self.accents:
            self.words = _ASCII_WORD
        self.by_piece = self._splits("A cat, (The END)", ["a", "cat", ",", "(", "the", "end", ")"])

    def _splits(self, text: str, pieces: list[str]) -> bool:
        """Whether the ids of ``text`` are those of its pieces."""
        return self._whole([text])[0] == [*chain.from_iterable(self._ids([p.encode() for p in pieces]))]

    def _whole(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _ids(self, pieces: list[bytes]) -> list[list[int]]:
        """Ids of each piece; those of Latin words come straight from the vocabulary's merges."""
        is_word = [self.words.fullmatch(p) is not None for p in pieces]
        others = iter(self._whole([p.decode("utf-8", "replace")
                                   for p, word in zip(pieces, is_word) if not word]))
        return [[t.id for t in self.model.tokenize(_byte_letters(p))] if word else next(others)
                for p, word in zip(pieces, is_word)]

    def encode(self, column: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, each text followed by ``end_id``, and the offset at
        which each text's ids start (with the total last). NULL counts as empty."""
        special = np.zeros(len(column), dtype=bool)
        for token in self.added:
            special |= pc.fill_null(pc.match_substring(column, token), False).to_numpy(False)
        if not self.by_piece:
            special[:] = True
        plain = pc.if_else(pa.array(special), "", column) if special.any() else column
        flat, starts, sizes, first = self._pieces(plain)
        if special.any():
            rows = np.flatnonzero(special)
            whole = [np.array(x, np.uint32)
                     for x in self._whole([x or "" for x in column.take(pa.array(rows)).to_pylist()])]
            at = np.cumsum([len(flat), *map(len, whole)])
            flat = np.concatenate([flat, *whole])
            where = first[rows]
            starts, sizes = np.insert(starts, where, at[:-1]), np.insert(sizes, where, np.diff(at))
            first = first + np.concatenate([[0], np.cumsum(special)])
        flat = np.append(flat, np.uint32(end_id))
        starts = np.insert(starts, first[1:], len(flat) - 1)
        sizes = np.insert(sizes, first[1:], 1)
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return gather(flat, starts, sizes), ends[first + np.arange(len(first))]

    def _pieces(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        data, offsets = text_bytes(column)
        data = lower_ascii(data)
        kind = _KIND[data]
        if self.accents:
            lead = np.flatnonzero(data[:-1] == 0xC3)
            lead = lead[_ACCENTED[data[lead + 1]]]
            kind[lead] = kind[lead + 1] = 1
        cuts = np.flatnonzero(kind[1:] * kind[:-1] == 2) + 1
        starts, ends, first = spans(data, offsets, NON_SPACE, cuts)
        hashes, example, piece = np.unique(span_hashes(data, starts, ends),
                                           return_index=True, return_inverse=True)
        starts, ends = starts[example], ends[example]
        if len(self.known.text) + len(self.known.ids) > REMEMBERED_BYTES:
            self.known = Remembered()
        entry = self.known.find(hashes, data, starts, ends - starts)
        fresh = np.flatnonzero(entry < 0)
        raw = data.tobytes()
        pieces = [raw[a:b] for a, b in zip(starts[fresh].tolist(), ends[fresh].tolist())]
        entry[fresh] = self.known.add(hashes[fresh], pieces, self._ids(pieces))
        flat, sizes = self.known.ids_of(entry)
        return flat, (np.cumsum(sizes) - sizes)[piece], sizes[piece], first


def _byte_letters(word: bytes) -> str:
    """A Latin word in lower case, as byte-level vocabularies write it."""
    if word.isascii():
        return word.decode().lower()
    return charmap_decode(word.decode().lower().encode(), "strict", _BYTE_LETTERS)[0]
