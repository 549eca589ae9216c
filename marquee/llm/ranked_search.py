"""The best documents for each search text, by a ranking of shared terms.

Documents are indexed in shards. A shard lists for each term the documents that
hold it, in blocks, with the best that a block can promise. A search skips the
blocks whose promise cannot reach the best results found so far."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import cache, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.storage import stored
from marquee.llm.text_arrays import chunks
from marquee.operators.ranking import top_k_per_group

# Letters and digits of ASCII, and every character beyond it.
TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
SHARD_BYTES = 8 << 20
SHARD_ROWS = 1 << 16
BLOCK = 128  # documents of a term that are packed together
ITEM_BYTES = 1 << 20
NO_ID = np.iinfo(np.int64).max  # stands for a null doc_id, so that it comes last among equals

INDEX = ("n_docs long, n_terms long, ids binary, sizes binary, terms array<binary>, holders binary, "
         "most binary, shortest binary, last binary, widths binary, packed binary")


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in reading order, A-Z in lower case."""
    return TERM.findall((text or "").encode().lower())


def shard(ids: list[int | None], texts: list[list[bytes]]) -> dict:
    """Index some documents, given by their ids and terms.

    ``holders`` has the number of documents for each term. A term's documents are
    packed in blocks of ``BLOCK``: for each one the distance from the document
    before it and how often it has the term, all in as few bytes as the block's
    largest number needs (``widths``). ``most`` is the largest such frequency of a
    block, ``shortest`` its shortest document and ``last`` its last document."""
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    sizes = np.array([len(t) for t in texts], np.int64)
    term = np.fromiter((numbers[t] for text in texts for t in text), np.int64, sizes.sum())
    pairs, frequency = np.unique(term * len(texts) + np.repeat(np.arange(len(texts)), sizes), return_counts=True)
    term, doc = np.divmod(pairs, len(texts))
    holders = np.bincount(term, minlength=len(numbers))
    place = np.arange(len(doc)) - np.repeat(np.cumsum(holders) - holders, holders)
    first = np.flatnonzero(place % BLOCK == 0)
    distance = np.diff(doc, prepend=0)
    distance[first] = doc[first]
    numbers_packed = np.stack([distance, frequency], axis=1)

    def by_block(of: np.ufunc, values: np.ndarray) -> np.ndarray:
        return of.reduceat(values, first) if len(first) else values[:0]

    largest = by_block(np.maximum, numbers_packed.max(axis=1, initial=0))
    widths = np.where(largest < 1 << 8, 1, np.where(largest < 1 << 16, 2, 4))
    width = np.repeat(widths, np.diff(first, append=len(doc)))
    octets = numbers_packed.astype("<u4").view(np.uint8).reshape(len(doc), 2, 4)
    return {
        "n_docs": int((sizes > 0).sum()), "n_terms": int(sizes.sum()),
        "ids": np.array([NO_ID if x is None else x for x in ids], np.int64).tobytes(),
        "sizes": sizes.astype(np.int32).tobytes(), "terms": list(numbers), "holders": holders.astype(np.int32).tobytes(),
        "most": by_block(np.maximum, frequency).astype(np.int32).tobytes(),
        "shortest": by_block(np.minimum, sizes[doc]).astype(np.int32).tobytes(),
        "last": by_block(np.maximum, doc).astype(np.int32).tobytes(), "widths": widths.astype(np.uint8).tobytes(),
        "packed": octets[np.broadcast_to(np.arange(4) < width[:, None, None], octets.shape)].tobytes()}


def build_index(docs: DataFrame) -> DataFrame:
    """Index every whole text of ``docs`` (doc_id, text), a shard in each row."""
    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size = [], [], 0
        for batch in chunks(batches, most=SHARD_BYTES // 8):
            ids += batch.column("doc_id").to_pylist()
            texts += [terms_of(x.as_py()) for x in batch.column("text")]
            size += batch.column("text").nbytes
            if size >= SHARD_BYTES or len(ids) >= SHARD_ROWS:
                yield packed(ids, texts)
                ids, texts, size = [], [], 0
        if ids:
            yield packed(ids, texts)

    def packed(ids: list[int | None], texts: list[list[bytes]]) -> pa.RecordBatch:
        types = {"n_docs": pa.int64(), "n_terms": pa.int64(), "terms": pa.list_(pa.binary())}
        return pa.record_batch({k: pa.array([v], types.get(k, pa.binary())) for k, v in shard(ids, texts).items()})

    ids = docs.select(F.col("doc_id").cast("long"), "text")
    return stored(ids.mapInArrow(build, INDEX), "search-index", compression="zstd")


class Ranking:
    """What a term and a document add to a score, all in whole numbers."""

    def __init__(self, n_docs: int, n_terms: int):
        self.n_docs, self.n_terms = n_docs, n_terms

    def weight(self, holders: int) -> int:
        """Weight of a term that so many documents hold."""
        return math.floor(1000 * math.log((2 * self.n_docs + 2) / (2 * holders + 1)))

    def share(self, frequency: np.ndarray, size: np.ndarray) -> np.ndarray:
        """How well documents of ``size`` terms match a term that they have
        ``frequency`` times: more for a higher frequency, less for a longer text."""
        length = 75 + 25 * size.astype(np.int64) * self.n_docs // self.n_terms
        frequency = frequency.astype(np.int64)
        return 1_000_000_000 * frequency // (1000 * frequency + 12 * length)


class Shard:
    """A shard of the index, opened for searches. A block is unpacked when a
    search first needs it."""

    def __init__(self, row: dict, ranking: Ranking):
        self.ids, self.sizes, holders, most, shortest, self.last, self.widths = (
            np.frombuffer(row[name], dtype) for name, dtype in (
                ("ids", np.int64), ("sizes", np.int32), ("holders", np.int32), ("most", np.int32),
                ("shortest", np.int32), ("last", np.int32), ("widths", np.uint8)))
        self.numbers = {term: k for k, term in enumerate(row["terms"])}
        n_blocks = -(-holders // BLOCK)
        self.borders = np.append(0, np.cumsum(n_blocks))
        self.counts = np.full(len(self.last), BLOCK)
        self.counts[self.borders[1:] - 1] = holders - BLOCK * (n_blocks - 1)
        self.starts = np.append(0, np.cumsum(2 * self.counts * self.widths))
        self.promises = ranking.share(most, shortest)
        self.packed, self.ranking = row["packed"], ranking
        self.open = cache(self.unpack)

    def unpack(self, block: int) -> tuple[np.ndarray, np.ndarray]:
        """The documents of a block and their shares."""
        pairs = np.frombuffer(self.packed, f"<u{self.widths[block]}", 2 * self.counts[block], self.starts[block])
        docs = np.cumsum(pairs[::2], dtype=np.int64)
        return docs, self.ranking.share(pairs[1::2], self.sizes[docs])

    def search(self, weights: dict[bytes, int], least: int) -> tuple[np.ndarray, np.ndarray]:
        """All documents that score at least ``least`` (1 or more), and their scores.

        Lists are sorted by the most they can add. Documents found only in the
        first ones, whose sum stays below ``least``, can't get there; so the
        candidates come from the other lists, the essential ones. In the first
        lists only those blocks are opened that may lift a candidate over the
        bar, judging by the block's promise."""
        lists = [(slice(*self.borders[k:k + 2]), w) for term, w in weights.items() if w and (k := self.numbers.get(term)) is not None]
        lists = sorted(((int(self.promises[blocks].max()) * w, blocks.start, blocks.stop, w) for blocks, w in lists))
        sums = np.cumsum([0, *(most for most, *_ in lists)])
        n_other = int(np.searchsorted(sums, least, side="left")) - 1
        scores = np.zeros(len(self.ids), np.int64)
        for _, start, stop, weight in lists[n_other:]:
            for block in range(start, stop):
                docs, shares = self.open(block)
                scores[docs] += weight * shares
        found = np.flatnonzero(scores)
        for k in range(n_other - 1, -1, -1):
            found = found[scores[found] + sums[k + 1] >= least]
            if not len(found):
                break
            _, start, stop, weight = lists[k]
            block = start + np.searchsorted(self.last[start:stop], found)
            promise = np.append(self.promises[start:stop], 0)[block - start] * weight
            hopeful = scores[found] + promise + sums[k] >= least
            found, block = found[hopeful], block[hopeful]
            for b in np.unique(block[block < stop]).tolist():
                docs, shares = self.open(b)
                scores[docs] += weight * shares
        found = found[scores[found] >= least]
        return found, scores[found]


class Best:
    """The ``k`` best documents found so far; equal scores by ascending id."""

    def __init__(self, k: int):
        self.k, self.ids, self.scores = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def least(self) -> int:
        """The score that a further document needs."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.append(self.ids, ids), np.append(self.scores, scores)
        order = np.lexsort((ids, -scores))[:self.k]
        self.ids, self.scores = ids[order], scores[order]


def item_blocks(items: DataFrame) -> Iterator[list[tuple[int | None, Counter]]]:
    """Search texts in blocks of about ``ITEM_BYTES``: their ids and terms."""
    held, size = [], 0
    for item_id, text in items.select("item_id", "text").toLocalIterator():
        held.append((item_id, Counter(terms_of(text))))
        size += len(text or "")
        if size >= ITEM_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def holders_of(index: DataFrame, terms: set[bytes]) -> dict[bytes, int]:
    """How many documents of the whole index hold each of the terms."""
    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for held, holders in zip(*batch.columns, strict=True):
                counts = np.frombuffer(holders.as_py(), np.int32)
                total.update({t: int(counts[k]) for k, t in enumerate(held.as_py()) if t in terms})
        yield pa.record_batch({"term": pa.array(list(total), pa.binary()), "holders": pa.array(list(total.values()), pa.int64())})

    found = index.select("terms", "holders").mapInArrow(look_up, "term binary, holders long")
    return {bytes(term): n for term, n in found.groupBy("term").agg(F.sum("holders")).collect()}


def search(index: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best documents of ``index`` for each row of ``items`` (item_id,
    text): item_id, rank, doc_id, score, by falling score and rising doc_id.

    A score adds up over the terms of the search text, repeats included, and is
    above 0; an item with fewer such documents gets fewer rows, one without terms
    none. Rows of ``items`` are searched each by itself, also if their ids repeat.
    The driver holds one block of search texts at a time and sends it to all
    tasks; each task returns no more than k documents for an item."""
    n_docs, n_terms = index.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    ranking = Ranking(n_docs, n_terms)
    results = []
    for block in item_blocks(items):
        holders = holders_of(index, {term for _, terms in block for term in terms}) if n_terms else {}
        weights = [{t: n * ranking.weight(holders[t]) for t, n in terms.items() if t in holders} for _, terms in block]
        results.append(stored(top_of_block(index, ranking, [item_id for item_id, _ in block], weights, k), "search-results"))
    empty = index.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.union, results or [empty])


def top_of_block(index: DataFrame, ranking: Ranking, item_ids: list[int | None], weights: list[dict[bytes, int]], k: int) -> DataFrame:
    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(k) for _ in weights]
        for batch in batches:
            for at in range(batch.num_rows):
                part = Shard(batch.slice(at, 1).to_pylist()[0], ranking)
                for own, terms in zip(best, weights, strict=True):
                    found, scores = part.search(terms, own.least())
                    own.add(part.ids[found], scores)
        lengths = [len(own.ids) for own in best]
        yield pa.record_batch({
            "item": pa.array(np.repeat(np.arange(len(best)), lengths), pa.int64()),
            "item_id": pa.array([x for x, n in zip(item_ids, lengths, strict=True) for _ in range(n)], pa.int64()),
            "doc_id": pa.array(np.concatenate([own.ids for own in best])),
            "score": pa.array(np.concatenate([own.scores for own in best]))})

    found = index.mapInArrow(look_up, "item long, item_id long, doc_id long, score long")
    top = top_k_per_group(found, ["item"], [F.desc("score"), F.asc("doc_id")], k, salt_on="doc_id")
    return top.select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def search_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """Index ``docs`` and search it for each of ``items``.

    Null texts hold no terms. Each row of ``docs`` counts as a document, also if
    ids repeat; a null doc_id comes last among equal scores. If either table is
    empty, so is the result. Columns besides id and text play no part."""
    return search(build_index(docs), items, k)
