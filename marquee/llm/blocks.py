"""Blocks of texts, and sums over the keys that they share.

Some work needs a figure from the whole corpus for nearly every word or byte: how
often an n-gram occurs, whether a passage is found elsewhere. Rows for each would
outweigh the texts many times. Here a block of texts sends arrays of its distinct
keys instead, cut into ranges, and gets the totals back in the same order."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import stored
from marquee.llm.text_arrays import chunks

BLOCK_BYTES = 8 << 20
KEY_BITS = 48  # within a range of keys, which tells a key's first bits
Keys = Callable[[dict], list[tuple[np.ndarray, np.ndarray]]]


def text_blocks(docs: DataFrame, *columns: str) -> DataFrame:
    """Pack documents into rows of about ``BLOCK_BYTES`` of text: ``columns`` as
    arrays, ``borders`` and ``packed`` for the texts (see ``unpack``). They are
    stored, so that every later step sees the same blocks."""
    kept = docs.select(*columns, "text")
    schema = ", ".join(f"{c} array<{t}>" for c, t in kept.dtypes if c != "text")

    def block(number: int, held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        texts = [(x or "").encode() for x in table.column("text").to_pylist()]
        name = (TaskContext.get().partitionId() << 32) + number
        packed = pa.compress(b"".join(texts), "zstd", asbytes=True)
        return pa.record_batch({
            "block": pa.array([name], pa.int64()), "packed": pa.array([packed], pa.binary()),
            "borders": pa.array([np.cumsum([0, *map(len, texts)])], pa.list_(pa.int64())),
            **{c: pa.array([table.column(c).to_pylist()], pa.list_(table.schema.field(c).type)) for c in columns}})

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, size = 0, [], 0
        for batch in chunks(batches, most=BLOCK_BYTES // 8):
            held.append(batch)
            size += batch.column("text").nbytes
            if size >= BLOCK_BYTES:
                yield block(number, held)
                number, held, size = number + 1, [], 0
        if held:
            yield block(number, held)

    return stored(kept.mapInArrow(pack, f"block long, packed binary, borders array<long>, {schema}"), "text-blocks")


def unpack(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """A block's texts as UTF-8 bytes, and their borders."""
    borders = np.asarray(row["borders"], np.int64)
    return np.frombuffer(pa.decompress(row["packed"], int(borders[-1]), "zstd", asbytes=True), np.uint8), borders


def text_array(data: np.ndarray, borders: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(len(borders) - 1, pa.py_buffer(borders), pa.py_buffer(data))


def bucket_count(docs: DataFrame) -> int:
    """As many key ranges as blocks, so that both stay within bounded memory."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(6, -(-size // BLOCK_BYTES))


def range_cuts(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Where each of ``n_buckets`` equal ranges begins among sorted 64-bit keys."""
    edges = np.array([(k << 64) // n_buckets for k in range(n_buckets)], np.uint64)
    return np.append(np.searchsorted(keys, edges), len(keys))


def squeezed(values: np.ndarray) -> bytes:
    """Pack 64-bit integers that are mostly small: first all their lowest bytes, then
    all second ones and so on, since a row of equal bytes takes next to no room."""
    octets = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(octets.tobytes(), "zstd", asbytes=True)


def unsqueezed(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    octets = np.frombuffer(pa.decompress(data[8:], 8 * size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(octets.reshape(8, size).T).view("<u8").ravel()


def shared_totals(blocks: DataFrame, keys_of: Keys, n_buckets: int) -> DataFrame:
    """Add up counts by key over all blocks. ``keys_of`` gives a block's kinds of
    keys in turn, each as sorted distinct keys and their counts.

    One row for each kind, bucket and block that has keys there holds ``totals``, in
    the order of these keys. A bucket's first row also has n_distinct, the keys
    with a total above 0, and n_seen, the sum of its totals.

    Keys go out sorted, as distances from one to the next, without the last bits that
    it doesn't take to tell them apart."""
    spare = np.uint64(max(0, 64 - KEY_BITS - n_buckets.bit_length()))

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                for kind, (keys, counts) in enumerate(keys_of(row)):
                    cuts = range_cuts(keys, n_buckets)
                    filled = np.flatnonzero(np.diff(cuts))
                    slices = [slice(cuts[k], cuts[k + 1]) for k in filled]
                    yield pa.record_batch({
                        "kind": pa.array([kind] * len(filled), pa.int32()), "bucket": pa.array(filled, pa.int32()),
                        "block": pa.array([row["block"]] * len(filled), pa.int64()),
                        "keys": pa.array([squeezed(np.diff(keys[s] >> spare, prepend=np.uint64(0))) for s in slices], pa.binary()),
                        "counts": pa.array([squeezed(counts[s]) for s in slices], pa.binary())})

    def add_up(group: pd.DataFrame) -> pd.DataFrame:
        sent_keys = [np.cumsum(unsqueezed(x), dtype=np.uint64) for x in group["keys"]]
        keys, counts = np.concatenate(sent_keys), np.concatenate([unsqueezed(x) for x in group["counts"]])
        distinct, place = np.unique(keys, return_inverse=True)
        totals = np.bincount(place, weights=counts, minlength=len(distinct)).astype(np.int64)
        cuts = np.cumsum([len(x) for x in sent_keys])[:-1]
        first = np.arange(len(group)) == 0
        return pd.DataFrame({
            "kind": group["kind"], "bucket": group["bucket"], "block": group["block"],
            "totals": [squeezed(x) for x in np.split(totals[place], cuts)],
            "n_distinct": np.where(first, np.count_nonzero(totals), 0), "n_seen": np.where(first, totals.sum(), 0)})

    sent = blocks.mapInArrow(send, "kind int, bucket int, block long, keys binary, counts binary")
    return stored(sent.groupBy("kind", "bucket").applyInPandas(
        add_up, "kind int, bucket int, block long, totals binary, n_distinct long, n_seen long"),
        "key-totals", compression="zstd")


def totals_of(parts: pd.DataFrame, kind: int = 0) -> np.ndarray:
    """A block's totals for one kind, in the order of its sorted keys."""
    own = parts[parts["kind"] == kind].sort_values("bucket")
    return np.concatenate([np.zeros(0, np.int64), *(unsqueezed(x).astype(np.int64) for x in own["totals"])])
