"""One-permutation MinHash fingerprints of whole texts."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.text_arrays import Words, chunks, mix

BINS = 512
BITS = 4
RANGE_ROWS = 4096
MOST_RANGES = 10_000
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_PROBES = 24
# Every bin's own order of all bins, in which an empty one looks for a value.
_ORDER = np.argsort(mix(np.arange(BINS * BINS), 1).reshape(BINS, BINS), axis=1).astype(np.int32)
_RANK = np.argsort(_ORDER, axis=1).astype(np.int32)


def bin_minima(texts: pa.Array) -> np.ndarray:
    """Per text and bin the least hash of the five-word shingles in that bin."""
    hashes, borders = Words(texts).shingles()
    out = np.full((len(texts), BINS), EMPTY)
    if len(hashes):
        doc = np.repeat(np.arange(len(texts)), np.diff(borders))
        np.minimum.at(out.reshape(-1), doc * BINS + (hashes >> np.uint64(55)).astype(np.int64), hashes)
    return out


def densify(minima: np.ndarray) -> np.ndarray:
    """Fill empty bins: each takes the value of the first non-empty bin in its
    own fixed random order, so two texts agree in a filled bin as often as their
    shingles overlap. Texts without shingles stay empty."""
    filled = minima.copy()
    row, column = np.nonzero((minima == EMPTY) & (minima != EMPTY).any(axis=1)[:, None])
    for k in range(_PROBES):
        found = minima[row, _ORDER[column, k]]
        hit = found != EMPTY
        filled[row[hit], column[hit]] = found[hit]
        row, column = row[~hit], column[~hit]
    for r in np.unique(row):  # texts with few shingles: rank their bins at once
        full, holes = np.flatnonzero(minima[r] != EMPTY), column[row == r]
        filled[r, holes] = minima[r, full[_RANK[np.ix_(holes, full)].argmin(axis=1)]]
    return filled


def fingerprints(texts: pa.Array) -> np.ndarray:
    """``BITS`` low-order bits of each bin, two bins to a byte; a last byte tells
    texts with words (1) from those without (0)."""
    minima = bin_minima(texts)
    low = (densify(minima) & np.uint64((1 << BITS) - 1)).astype(np.uint8)
    known = (minima != EMPTY).any(axis=1)
    packed = low[:, 0::2] << BITS | low[:, 1::2]
    return np.column_stack([np.where(known[:, None], packed, 0), known]).astype(np.uint8)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of the shingles behind two stacks of
    fingerprints. Unequal values share their few bits with a chance of
    2**-BITS, which is taken off. Two texts without words are alike (1)."""
    differ = a[:, :-1] ^ b[:, :-1]
    equal = (np.count_nonzero(differ >> BITS == 0, axis=1) + np.count_nonzero(differ & 15 == 0, axis=1)) / BINS
    chance = 2.0 ** -BITS
    estimate = np.clip((equal - chance) / (1 - chance), 0, 1)
    return np.where(a[:, -1] != b[:, -1], 0.0, estimate)


def fingerprint_texts(docs: DataFrame, text: str = "text", fingerprint: str = "fingerprint") -> DataFrame:
    """``docs`` with the packed fingerprint (binary) of each text, null as empty.
    Equal texts get equal fingerprints; nothing is shuffled."""
    kept = docs.drop(fingerprint)

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, text):
            marks = [x.tobytes() for x in fingerprints(batch.column(text))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(marks, pa.binary())],
                                             names=[*batch.schema.names, fingerprint])

    return kept.mapInArrow(add, kept.select("*", F.lit(b"").alias(fingerprint)).schema)


def neighbour_ranges(docs: DataFrame) -> list[int]:
    """Upper borders of doc_id ranges of about ``RANGE_ROWS`` rows (more if that
    makes over ``MOST_RANGES``), each one an id that occurs; the last is the largest."""
    n, top = docs.agg(F.count("doc_id"), F.max("doc_id")).first()
    if not n:
        return []
    parts = min(MOST_RANGES, -(-n // RANGE_ROWS))
    shares = [k / parts for k in range(1, parts)]
    inner = docs.agg(F.percentile_approx("doc_id", shares, 10 * parts)).first()[0] if shares else []
    return sorted({*inner, top})


OUT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
       "near_edited double, near_next double")
NOTHING = {"text": "", "mark": bytes(BINS * BITS // 8 + 1)}


def edit_report(docs: DataFrame) -> DataFrame:
    """How fingerprints follow an edit: each text is compared with itself after
    its last half was replaced by the start of the next document's text (by
    descending doc_id; after the last comes the first), and with that document.

    Texts move once, compressed, into ranges of doc_id; a range also gets the
    document that follows its last one. Null texts count as empty, and equal ids
    are ordered by their texts. A row without a doc_id has no place in the order,
    so the text after it counts as empty."""
    borders = neighbour_ranges(docs)
    ids, n_ranges = np.array(borders, np.int64), max(1, len(borders))

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, most=1 << 20):
            rows = []
            marks = fingerprints(batch.column("text"))
            for doc, text, mark in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), marks, strict=True):
                data = (text or "").encode()
                part = len(data) % n_ranges if doc is None else int(np.searchsorted(ids, doc))
                row = (doc, len(data), pa.compress(data, "zstd", asbytes=True), mark.tobytes())
                rows.append((part, False, *row))
                if doc is not None and doc == borders[part]:
                    # The largest id of a range follows the smallest of the range above.
                    rows.append(((part + 1) % n_ranges, True, *row))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                zip(*rows, strict=True), (pa.int32(), pa.bool_(), pa.int64(), pa.int64(), pa.binary(), pa.binary()),
                strict=True)], names=["part", "follows", "doc_id", "n_bytes", "packed", "mark"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, pairs, size = None, [], 0
        for batch in batches:
            for row in batch.to_pylist():
                row["text"] = pa.decompress(row.pop("packed"), row["n_bytes"], "zstd", asbytes=True).decode()
                if row["doc_id"] is None:
                    pairs.append((row, NOTHING))
                elif last and last["part"] == row["part"] and not last["follows"]:
                    pairs.append((last, row))
                if row["doc_id"] is not None:
                    last = row
                size += row["n_bytes"]
                if size > 1 << 20 and pairs:
                    yield compared(pairs)
                    pairs, size = [], 0
        if pairs:
            yield compared(pairs)

    dealt = docs.select("doc_id", "text").mapInArrow(
        deal, "part int, follows boolean, doc_id long, n_bytes long, packed binary, mark binary")
    ordered = (dealt.repartition(n_ranges, "part")
               .sortWithinPartitions("part", "follows", F.col("doc_id").desc_nulls_last(), "mark", "packed"))
    return ordered.mapInArrow(compare, OUT)


def compared(rows: list[tuple[dict, dict]]) -> pa.RecordBatch:
    """Result rows for documents and those that follow them."""
    own = [a["text"] for a, _ in rows]
    edited = [t[:len(t) - len(t) // 2] + b["text"][:len(t) // 2] for t, (_, b) in zip(own, rows, strict=True)]
    after = fingerprints(pa.array(edited, pa.large_string()))
    marks, following = (np.frombuffer(b"".join(r[k]["mark"] for r in rows), np.uint8).reshape(len(rows), -1) for k in (0, 1))
    coded = lambda stack: pa.array([base64.b64encode(x.tobytes()).decode() for x in stack])
    return pa.RecordBatch.from_arrays([
        pa.array([a["doc_id"] for a, _ in rows], pa.int64()), pa.array([len(t) for t in own], pa.int64()),
        pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]), coded(marks), coded(after),
        pa.array(likeness(marks, after)), pa.array(likeness(marks, following))],
        names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])
