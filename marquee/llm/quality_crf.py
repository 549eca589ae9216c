"""Document quality from a linear-chain conditional random field over lines."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.text_arrays import Words, chunks, mix, text_bytes

TRAINING_DOCS = 6000  # bound of the sample of labelled documents to learn from
TRAINING_LINES = 400_000  # of all documents in that sample together
CHAIN_LINES = 400  # a longer document is learned from in several chains
STEPS = 300
THRESHOLD = 0.3

_KINDS = np.zeros(256, np.int64)  # 1 lower case, 2 upper case, 3 digit, 4 white space, 5 sentence mark, 6 other mark
_KINDS[33:128] = 6
_KINDS[97:123], _KINDS[65:91], _KINDS[48:58], _KINDS[128:] = 1, 2, 3, 1
_KINDS[[9, 10, 11, 12, 13, 32]] = 4
_KINDS[[ord(c) for c in ".,;:'\"?-()"]] = 5


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line and of the lines beside it, the lines' bytes, and
    where each text's lines begin (one more than texts). A null or empty text
    has one empty line."""
    data, borders = text_bytes(texts)
    breaks = np.flatnonzero(data == 10)
    # A line ends at a line feed or at its text's end.
    text_of_break = np.searchsorted(borders, breaks, side="right") - 1
    starts = np.concatenate([borders[:-1], breaks + 1])
    text_of = np.concatenate([np.arange(len(borders) - 1), text_of_break])
    order = np.lexsort((np.arange(len(starts)), starts, text_of))
    starts, text_of = starts[order], text_of[order]
    ends = np.append(starts[1:], len(data))
    lengths = ends - starts
    first = np.searchsorted(text_of, np.arange(len(borders)))

    def per_line(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[ends] - sums[starts]

    kinds = _KINDS[data]
    size = np.maximum(lengths, 1)
    shares = [per_line(kinds == k) / size for k in (2, 3, 5, 6)]

    lines = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(data)).astype(np.int64)),
                                             pa.py_buffer(np.ascontiguousarray(data)))
    words = Words(lines)
    n_words = np.diff(words.borders)
    line_of = np.repeat(np.arange(len(starts)), n_words)
    distinct = np.unique(mix(words.hashes + mix(line_of)), return_index=True)[1]
    repeated = 1 - np.bincount(line_of[distinct], minlength=len(starts)) / np.maximum(n_words, 1)
    again = np.bincount(line_of[1:][(words.hashes[1:] == words.hashes[:-1]) & (line_of[1:] == line_of[:-1])],
                        minlength=len(starts)) / np.maximum(n_words, 1)
    own = np.column_stack([
        *shares, *[s > 0.08 for s in shares], np.where(n_words > 0, repeated, 0), again, again > 0.2,
        np.log1p(n_words), np.log1p(lengths), lengths / np.maximum(n_words, 1) / 8, lengths == 0]).astype(np.float32)
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first[:-1]], after[first[1:] - 1] = 0, 0
    return np.column_stack([own, before, after]), lengths, first


def carry(odds: np.ndarray, stay: float) -> np.ndarray:
    """Log odds that reach the next line from those of this one."""
    return np.logaddexp(odds + stay, 0) - np.logaddexp(odds, stay)


def line_odds(own: np.ndarray, first: np.ndarray, stay: float) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward log odds of "good" for every line. Both passes go
    line by line through all texts at once; the longest come first, so a step
    touches only the texts that still have lines."""
    counts = np.diff(first)
    order = np.argsort(-counts, kind="stable")
    begins, counts = first[:-1][order], counts[order]
    active = np.searchsorted(-counts, -np.arange(counts.max(initial=0)), side="left")
    forward, backward = own.copy(), np.zeros(len(own))
    for step, n in enumerate(active[1:], 1):
        at = begins[:n] + step
        forward[at] += carry(forward[at - 1], stay)
        back = begins[:n] + counts[:n] - 1 - step
        backward[back] = carry(own[back + 1] + backward[back + 1], stay)
    return forward, backward


def logistic(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


@dataclass
class LineModel:
    """``weights`` per feature and a constant, for features less ``mean`` over
    ``scale``; ``stay`` rewards neighbouring lines for having the same label."""
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    stay: float

    def emissions(self, features: np.ndarray) -> np.ndarray:
        return ((features - self.mean) / self.scale) @ self.weights[:-1] + self.weights[-1]

    def quality(self, texts: pa.Array) -> np.ndarray:
        """Mean chance of the texts' lines to be good, weighted by length."""
        features, lengths, first = line_features(texts)
        forward, backward = line_odds(self.emissions(features), first, self.stay)
        weight = lengths + 1.0
        return (np.add.reduceat(logistic(forward + backward) * weight, first[:-1])
                / np.add.reduceat(weight, first[:-1]))


def fit(features: np.ndarray, first: np.ndarray, labels: np.ndarray) -> LineModel:
    """Maximise the likelihood of the line labels by Adam. Lines carry their
    document's label. Documents, not lines, weigh the same. All lines count; those of
    long documents form chains of ``CHAIN_LINES``, which are passed side by side."""
    mean, scale = features.mean(axis=0), features.std(axis=0) + 1e-3
    x = np.column_stack([(features - mean) / scale, np.ones(len(features))]).astype(np.float64)
    counts = np.diff(first)
    truth, weight = np.repeat(labels, counts), np.repeat(1 / counts, counts) / len(counts)
    first = np.append(np.concatenate([np.arange(a, b, CHAIN_LINES) for a, b in zip(first[:-1], first[1:], strict=True)]), first[-1])
    joined = np.ones(len(x), bool)
    joined[first[:-1]] = False
    at = np.flatnonzero(joined)
    theta, speed, energy = np.zeros(x.shape[1] + 1), 0.0, 0.0
    for step in range(1, STEPS + 1):
        own = x @ theta[:-1]
        forward, backward = line_odds(own, first, theta[-1])
        left, right = forward[at - 1], own[at] + backward[at]
        same = np.logaddexp(left + right, 0) + theta[-1]
        alike = logistic(same - np.logaddexp(left, right))
        gradient = np.append(((truth - logistic(forward + backward)) * weight) @ x, ((1 - alike) * weight[at]).sum())
        gradient -= 1e-3 * theta
        speed, energy = 0.9 * speed + 0.1 * gradient, 0.99 * energy + 0.01 * gradient ** 2
        theta += 0.1 * (speed / (1 - 0.9 ** step)) / (np.sqrt(energy / (1 - 0.99 ** step)) + 1e-9)
    return LineModel(mean, scale, theta[:-1], float(theta[-1]))


def training_sample(docs: DataFrame, labels: DataFrame) -> list[tuple[int, int]]:
    """Ids and labels of the documents to learn from: at most ``TRAINING_DOCS`` by a
    hash of doc_id, good and bad ones in turn, until they have ``TRAINING_LINES``
    lines together. A document is taken whole, and there is one of each label at
    least, however long it is."""
    sample = (labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", F.col("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id")).limit(TRAINING_DOCS))
    n_lines = F.coalesce(F.regexp_count("text", F.lit("\n")), F.lit(0)) + 1
    sizes = (docs.select("doc_id", n_lines.alias("n")).join(F.broadcast(sample), "doc_id")
             .groupBy("doc_id", "quality").agg(F.sum("n").alias("n")).orderBy(F.xxhash64("doc_id"), "quality").collect())
    seen, turns = Counter(), []
    for row in sizes:
        turns.append((seen[row["quality"]], row["quality"], row["doc_id"], row["n"]))
        seen[row["quality"]] += 1
    chosen, total = [], 0
    for turn, quality, doc_id, n in sorted(turns, key=lambda t: t[:2]):
        if turn == 0 or total + n <= TRAINING_LINES:
            chosen.append((doc_id, quality))
            total += n
    return chosen


def learn(docs: DataFrame, labels: DataFrame) -> LineModel | None:
    """Fit the model on a bounded sample of whole labelled documents. ``labels`` has
    doc_id and quality (0 or 1); null ones don't count. None without any."""
    chosen = training_sample(docs, labels)
    if not chosen:
        return None
    sample = docs.sparkSession.createDataFrame(chosen, "doc_id long, quality int")

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            features, _, first = line_features(batch.column("text"))
            rows = [features[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.record_batch({"quality": batch.column("quality"), "features": pa.array(rows, pa.binary())})

    found = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
             .select("doc_id", "quality", "text").mapInArrow(describe, "quality int, features binary").toArrow())
    width = line_features(pa.array([""]))[0].shape[1]
    stacks = [np.frombuffer(x, np.float32).reshape(-1, width) for x in found.column("features").to_pylist()]
    first = np.concatenate([[0], np.cumsum([len(s) for s in stacks])])
    return fit(np.concatenate(stacks), first, found.column("quality").to_numpy().astype(float))


def score_quality(docs: DataFrame, model: LineModel | None, score: str = "score") -> DataFrame:
    """``docs`` with the quality of each whole text, 0 to 1. Null and empty texts
    are judged as one empty line. Without a model every score is 1, so nothing is
    rejected. Only the text counts; no row is shuffled."""
    kept = docs.drop(score)

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, most=1 << 20):
            found = model.quality(batch.column("text")) if model else np.ones(batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())],
                                             names=[*batch.schema.names, score])

    return kept.mapInArrow(add, kept.select("*", F.lit(0.0).alias(score)).schema)


def held_out_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of every document by a model that learned without a fifth of the labels."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = score_quality(docs.select("doc_id", "text"), learn(docs, labels.where(~fold)))
    return scored.select("doc_id", fold.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier doesn't reject."""
    return score_quality(docs, learn(docs, labels), "_score").where(F.col("_score") >= THRESHOLD).drop("_score")
