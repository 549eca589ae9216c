"""Removing long byte strings that occur earlier in the corpus.

Sorting all suffixes would move every byte's surroundings. Only a cover of
sampled places is sorted here. The sample follows the content: of each string of
``LENGTH`` bytes it holds the place whose next ``SEED`` bytes have the least hash,
so equal strings hold a sampled place at the same distance from their start.

Places with the same ``SEED`` bytes form a bucket. Buckets are sorted one range at
a time, forward and backward from the sampled place; the ranks in these two orders
then settle for all strings around the place which of them are equal."""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.blocks import bucket_count, range_cuts, shared_totals, text_blocks, totals_of, unpack
from marquee.llm.text_arrays import mix

LENGTH = 100
SEED = 32
SIDE = LENGTH - SEED
PIECE = 1 << 17
OUTSIDE = 0xFF  # never occurs in UTF-8
LAST = np.iinfo(np.int64).max

_CODES = mix(np.arange(1, 257, dtype=np.uint64), 7)
_STEP = 0x9E3779B97F4A7C15


def powers(base: int) -> np.ndarray:
    factors = np.full(PIECE + LENGTH, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


_UP, _DOWN = powers(_STEP), powers(pow(_STEP, -1, 1 << 64))


def cover(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sampled places in a block's bytes, ascending, and the hashes of the
    ``SEED`` bytes there."""
    fits = np.ones(len(data), bool)  # a string that starts here ends within its text
    for start, end in zip(borders[:-1].tolist(), borders[1:].tolist(), strict=True):
        fits[max(start, end - LENGTH + 1):end] = False
    places, hashes = [], []
    for start in range(0, len(data), PIECE):
        part = data[start:start + PIECE + LENGTH - 1]
        if len(part) < LENGTH:
            break
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_CODES[part] * _UP[:len(part)], dtype=np.uint64)])
        seeds = mix((sums[SEED:] - sums[:-SEED]) * _DOWN[:len(part) - SEED + 1])
        # The least hash of each run of SIDE + 1 places; the lower bits tell the place.
        least = (seeds & np.uint64(0xFFFFFFFFFF000000)) | np.arange(len(seeds), dtype=np.uint64)
        width = 1
        while 2 * width <= SIDE + 1:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        rest = SIDE + 1 - width
        least = np.minimum(least[:-rest], least[rest:])
        inside = fits[start:start + len(least)]
        found = np.unique(least[inside] & np.uint64(0xFFFFFF)).astype(np.int64)
        places.append(found + start)
        hashes.append(mix(seeds[found], 1))  # least hashes alone would crowd the first buckets
    if not places:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    places, first = np.unique(np.concatenate(places), return_index=True)
    return places, np.concatenate(hashes)[first]


class Surroundings:
    """The distinct surroundings of those of a block's sampled places whose seeds
    occur more than once in the corpus, in order of their hashes, each with the
    first document that has it."""

    def __init__(self, row: dict, totals: np.ndarray):
        self.data, self.borders = unpack(row)
        places, hashes = cover(self.data, self.borders)
        repeated = totals[np.unique(hashes, return_inverse=True)[1]] > 1
        places, hashes = places[repeated], hashes[repeated]
        doc = np.searchsorted(self.borders, places, side="right") - 1
        ids = np.array([LAST if x is None else x for x in row["doc_id"]], np.int64)[doc]
        order = np.lexsort((places, doc, ids, hashes))
        self.places, doc, ids, hashes = places[order], doc[order], ids[order], hashes[order]
        self.low, self.high = self.borders[doc], self.borders[doc + 1]
        padded = np.pad(self.data, (SIDE, LENGTH), constant_values=OUTSIDE)
        around = np.lib.stride_tricks.sliding_window_view(padded, SIDE + LENGTH)[self.places]
        for k in np.flatnonzero((self.places - SIDE < self.low) | (self.places + LENGTH > self.high)):
            around[k, :max(0, self.low[k] - self.places[k] + SIDE)] = OUTSIDE
            around[k, SIDE + self.high[k] - self.places[k]:] = OUTSIDE
        rows = np.ascontiguousarray(around).view(f"V{around.shape[1]}").ravel() if len(around) else np.zeros(0, "V168")
        # Equal surroundings have equal hashes: they lie in one run, but not side by side.
        first, self.distinct = np.unique(rows, return_index=True, return_inverse=True)[1:]
        rank = np.argsort(np.argsort(first))
        self.first = np.sort(first)
        self.distinct = rank[self.distinct]
        self.around, self.hashes, self.ids = around[self.first], hashes[self.first], ids[self.first]


def depth_ranks(group: np.ndarray, strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort ``strings`` (rows of bytes) within their groups: the order, and for
    each row in it the length of the start it shares with the row before it, -1
    where a group begins."""
    padded = np.zeros((len(strings), -(-strings.shape[1] // 8) * 8), np.uint8)
    padded[:, :strings.shape[1]] = strings
    words = padded.view(">u8").astype(np.uint64)
    order = np.lexsort((*words.T[::-1], group))
    ordered = strings[order]
    differ = np.column_stack([ordered[1:] != ordered[:-1], np.ones(max(len(order) - 1, 0), bool)])
    shared = np.where(group[order][1:] == group[order][:-1], differ.argmax(axis=1), -1)
    return order, np.concatenate([[-1], shared])


def seen_before(hashes: np.ndarray, around: np.ndarray) -> np.ndarray:
    """For surroundings in order of occurrence, and each of the ``SIDE`` + 1 strings
    of ``LENGTH`` bytes around the sampled place: does it occur in an earlier row?"""
    flags = np.zeros((len(hashes), SIDE + 1), bool)
    group, count = np.unique(hashes, return_inverse=True, return_counts=True)[1:]
    rows = np.flatnonzero(count[group] > 1)
    if not len(rows):
        return flags
    group, around = group[rows], around[rows]
    orders = [depth_ranks(group, side) for side in (around[:, SIDE - 1::-1], around[:, LENGTH:])]
    for start in range(SIDE + 1):
        ranks = []
        for (order, shared), depth in zip(orders, (SIDE - start, start), strict=True):
            rank = np.empty(len(rows), np.int64)
            rank[order] = np.cumsum(shared < depth)
            ranks.append(rank)
        first = np.unique(ranks[0] * (len(rows) + 1) + ranks[1], return_index=True)[1]
        again = np.ones(len(rows), bool)
        again[first] = False
        flags[rows, start] = again
    return flags


def removed_bytes(found: Surroundings, flags: np.ndarray) -> np.ndarray:
    """Which of a block's bytes a repeated string covers."""
    flags = flags[found.distinct]
    later = np.ones(len(flags), bool)
    later[found.first] = False
    flags[later] = True  # the same surroundings came earlier in this block
    starts = np.zeros(len(found.data) + LENGTH, np.int32)
    for k in range(SIDE + 1):
        at = found.places - SIDE + k
        starts[LENGTH + at[flags[:, k] & (at >= found.low) & (at + LENGTH <= found.high)]] = 1
    so_far = np.cumsum(starts, dtype=np.int32)
    return so_far[LENGTH:] > so_far[:-LENGTH]


def drop_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Each text's UTF-8 bytes without those covered by a string of ``LENGTH``
    bytes that also starts earlier: in a document with a smaller doc_id (null
    last; equal ids in no particular order), or before in the same text.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and
    ``kept``, the bytes that are left; they may cut a character. Null counts as
    empty. Texts under ``LENGTH`` bytes stay whole. Strings are judged on the
    input, not on what is left. Further columns are dropped."""
    blocks = text_blocks(docs, "doc_id")
    n_buckets = bucket_count(docs)

    def seeds(row: dict) -> list[tuple[np.ndarray, np.ndarray]]:
        return [np.unique(cover(*unpack(row))[1], return_counts=True)]

    totals = shared_totals(blocks, seeds, n_buckets).select("kind", "bucket", "block", "totals")

    def send(group: pd.DataFrame, parts: pd.DataFrame) -> pd.DataFrame:
        found = Surroundings(group.iloc[0], totals_of(parts))
        cuts = range_cuts(found.hashes, n_buckets)
        slices = [slice(a, b) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        return pd.DataFrame({"bucket": range(n_buckets), "block": group["block"].iloc[0],
                             "hashes": [found.hashes[s].tobytes() for s in slices],
                             "ids": [found.ids[s].tobytes() for s in slices],
                             "around": [found.around[s].tobytes() for s in slices]})

    def settle(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("block")
        hashes, ids = (np.frombuffer(b"".join(group[c]), t) for c, t in (("hashes", np.uint64), ("ids", np.int64)))
        around = np.frombuffer(b"".join(group["around"]), np.uint8).reshape(-1, SIDE + LENGTH)
        order = np.argsort(ids, kind="stable")
        flags = np.empty((len(ids), SIDE + 1), bool)
        flags[order] = seen_before(hashes[order], around[order])
        cuts = np.cumsum([len(x) // 8 for x in group["ids"]])[:-1]
        return pd.DataFrame({"bucket": group["bucket"], "block": group["block"],
                             "flags": [np.packbits(x, axis=1).tobytes() for x in np.split(flags, cuts)]})

    def remove(group: pd.DataFrame, parts: pd.DataFrame) -> pd.DataFrame:
        row, seen, verdicts = group.iloc[0], parts[parts["flags"].isna()], parts[parts["flags"].notna()]
        found = Surroundings(row, totals_of(seen))
        bits = np.frombuffer(b"".join(verdicts.sort_values("bucket")["flags"]), np.uint8).reshape(len(found.first), -1)
        gone = removed_bytes(found, np.unpackbits(bits, axis=1, count=SIDE + 1).astype(bool))
        spans = gone.copy()
        spans[1:] &= ~gone[:-1]
        begins = found.borders[:-1][np.diff(found.borders) > 0]
        spans[begins] = gone[begins]
        lost, runs = (np.diff(np.searchsorted(np.flatnonzero(x), found.borders)) for x in (gone, spans))
        kept = [found.data[a:b][~gone[a:b]].tobytes() for a, b in zip(found.borders[:-1], found.borders[1:], strict=True)]
        return pd.DataFrame({"doc_id": pd.array(list(row["doc_id"]), "Int64"), "n_bytes": np.diff(found.borders),
                             "n_removed": lost, "n_spans": runs, "kept": kept})

    blocks_by, totals_by = blocks.groupBy("block"), totals.groupBy("block")
    sent = blocks_by.cogroup(totals_by).applyInPandas(
        send, "bucket int, block long, hashes binary, ids binary, around binary")
    settled = sent.groupBy("bucket").applyInPandas(settle, "bucket int, block long, flags binary")
    answers = totals.withColumn("flags", F.lit(None).cast("binary")).unionByName(settled, allowMissingColumns=True)
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def removal_report(docs: DataFrame) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of the rest."""
    return drop_repeated_bytes(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
