"""Vectorised word and shingle hashing over Arrow string columns.

A column's texts lie one after another in one byte buffer, so numpy can find
and hash all words of a batch at once, without a Python object for each."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Space, tab, line feed, vertical tab, form feed and carriage return end words.
WHITE_SPACE = (0x20, *range(0x09, 0x0E))
CHUNK_BYTES = 4 << 20

_IS_WORD = np.ones(256, bool)
_IS_WORD[list(WHITE_SPACE)] = False
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit integers so that all their bits depend on each other."""
    with np.errstate(over="ignore"):
        x = values.astype(np.uint64) + np.uint64(seed * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def chunks(batches: Iterable[pa.RecordBatch], text: str = "text", most: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose texts hold at most ``most`` bytes
    together (or one longer text), so memory doesn't grow with a batch."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and each text's borders in them (one more than
    texts). Null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    borders = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[borders[0]:borders[-1]]
    return data, borders - borders[0]


class Words:
    """The words of a batch of texts: ``hashes`` in reading order, and
    ``borders``, where each text's words begin among them (one more than texts).

    ``lower`` hashes A-Z as a-z."""

    def __init__(self, column: pa.Array, lower: bool = False):
        data, texts = text_bytes(column)
        inside = _IS_WORD[data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        begins = texts[:-1][texts[:-1] < texts[1:]]
        first[begins] = inside[begins]
        starts = np.flatnonzero(first)
        self.borders = np.searchsorted(starts, texts)
        if not len(starts):
            self.hashes = np.zeros(0, np.uint64)
            return
        codes = _BYTE_CODES.copy()
        codes[list(WHITE_SPACE)] = 0
        if lower:
            codes[65:91] = codes[97:123]
        # Sum of byte code times multiplier to the power of the byte's place in its word.
        lengths = np.diff(starts, append=len(data))
        place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
        powers = np.cumprod(np.full(int(lengths.max()), _MULTIPLIER), dtype=np.uint64)
        values = codes[data[starts[0]:]]
        values *= powers[place]
        self.hashes = mix(np.add.reduceat(values, starts - starts[0]))

    def shingles(self, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of each text's runs of ``width`` words, and their borders. A
        shorter text with words has one shingle of all of them."""
        counts = np.diff(self.borders)
        doc = np.repeat(np.arange(len(counts)), counts)
        at = np.arange(len(self.hashes))
        end = self.borders[1:][doc]
        keep = (at + width <= end) | (at == self.borders[:-1][doc])
        at, end, doc = at[keep], end[keep], doc[keep]
        out = np.zeros(len(at), np.uint64)
        padded = np.append(self.hashes, np.zeros(width, np.uint64))
        for k in range(width):
            out = out * _MULTIPLIER + np.where(at + k < end, padded[at + k], np.uint64(0))
        return mix(out), np.searchsorted(doc, np.arange(len(counts) + 1))
