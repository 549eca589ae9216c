"""Stretches of a text that repeat the same words over and over.

A run is a longest stretch of words in which words ``period`` apart are equal.
Generated and scraped texts get stuck in such loops; only a loop's first round
is worth keeping."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.text_arrays import chunks, mix

ROUNDS = 4  # a run is this many times as long as its period,
LEAST_WORDS = 6  # and at least this long
APPEND_WORDS = 1 << 20
CHUNK_BYTES = 1 << 20

_FACTORS = mix(np.arange(1, 65)) | np.uint64(1)


def agreement(a: np.ndarray, b: np.ndarray) -> int:
    """How many values ``a`` and ``b`` share before their first difference."""
    size, at, step = min(len(a), len(b)), 0, 64
    while at < size:
        stop = min(at + step, size)
        differ = a[at:stop] != b[at:stop]
        if differ.any():
            return at + int(differ.argmax())
        at, step = stop, step * 2
    return size


class RunFinder:
    """Finds the runs of a sequence of numbers while it grows at its end.

    For each power of two there are catchers: blocks of that size, one starting
    at every half size. Once its block is complete, a catcher compares it with the
    newest words at each appended word, while these start half a size to just under
    one size after the block. If they agree, the words between the two starts occur
    twice in a row: a square, whose period is that distance. It is widened as far
    as it goes, and the run so found grows with every further word that fits.

    At each size exactly one catcher watches a given place, so a word costs one
    comparison for each size. A block is compared by a number made from those of
    its halves; what is reported was compared word by word. The catchers keep
    only blocks that they still need. ``longest`` bounds the length of runs,
    where it is known, which saves the larger sizes."""

    def __init__(self, longest: float = float("inf")):
        self.words = np.zeros(0, np.int64)
        self.longest = longest
        self.blocks: list[np.ndarray] = []  # for each size, numbers of the last blocks
        self.found: list[list[int]] = []  # start, end, period

    def append(self, words: np.ndarray) -> None:
        old = len(self.words)
        self.words = np.concatenate([self.words, words])
        for run in self.found:
            if run[1] == old:
                run[1] += agreement(self.words[old - run[2]:], self.words[old:])
        self.found = [run for run in self.found if self.lasts(run)]
        new, level = words.astype(np.uint64), 0
        while len(new):
            size = 1 << level
            if level == len(self.blocks):
                self.blocks.append(np.zeros(0, np.uint64))
            held = np.concatenate([self.blocks[level], new])
            if level:
                self.catch(level, held, len(new))
            self.blocks[level] = held[-size:]
            if ROUNDS * size > self.longest:
                break
            new = held[:-size] + held[size:] * _FACTORS[level]
            level += 1

    def lasts(self, run: list[int]) -> bool:
        start, end, period = run
        return end == len(self.words) or end - start >= max(LEAST_WORDS, ROUNDS * period)

    def catch(self, level: int, held: np.ndarray, n_new: int) -> None:
        """Compare the ``n_new`` last of the ``held`` blocks with their catchers."""
        size, total = 1 << level, len(self.words)
        base = total - size - len(held) + 1
        starts = np.arange(max(total - size - n_new + 1, size // 2), total - size + 1)
        caught = ((starts >> (level - 1)) - 1) << (level - 1)
        hit = np.flatnonzero(held[starts - base] == held[caught - base])
        if not len(hit):
            return
        starts, caught = starts[hit], caught[hit]
        # Inside a run of a shorter period, a square only repeats that period.
        known = np.array(sorted(run[:2] for run in self.found if run[2] < size), np.int64).reshape(-1, 2)
        reach = np.append(0, np.maximum.accumulate(known[:, 1]))
        fresh = reach[np.searchsorted(known[:, 0], caught, side="right")] < starts + size
        ends: dict[int, int] = {}
        for start, block in zip(starts[fresh].tolist(), caught[fresh].tolist(), strict=True):
            period = start - block
            if start + size > ends.get(period, 0):
                end = start + agreement(self.words[block:], self.words[start:])
                if end < start + size:  # two blocks had the same number by chance
                    continue
                first = block - agreement(self.words[:block][::-1], self.words[:start][::-1])
                ends[period] = end
                if self.lasts([first, end, period]):
                    self.found.append([first, end, period])

    def runs(self) -> np.ndarray:
        """Start, length and period of each run so far, by start and period."""
        rows = sorted((a, q, b - a) for a, b, q in self.found if b - a >= max(LEAST_WORDS, ROUNDS * q))
        return np.array(rows, np.int64).reshape(-1, 3)[:, [0, 2, 1]]


def runs_of(texts: list[list[bytes]]) -> list[np.ndarray]:
    """The runs of each text, given as words. All texts go through one finder, with
    a number of its own after each, which no run crosses."""
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    borders = np.cumsum([0, *(len(words) + 1 for words in texts)])
    sequence = np.zeros(borders[-1], np.int64)
    for k, words in enumerate(texts):
        sequence[borders[k]:borders[k + 1] - 1] = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    sequence[borders[1:] - 1] = -np.arange(1, len(texts) + 1)
    finder = RunFinder(max(map(len, texts), default=0))
    for start in range(0, len(sequence), APPEND_WORDS):
        finder.append(sequence[start:start + APPEND_WORDS])
    runs = finder.runs()
    cuts = np.searchsorted(runs[:, 0], borders)
    return [runs[a:b] - [start, 0, 0] for a, b, start in zip(cuts[:-1], cuts[1:], borders[:-1], strict=True)]


def collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by one space, without those that a run repeats."""
    if len(runs):
        keep = np.ones(len(words), bool)
        for start, length, period in runs.tolist():
            keep[start + period:start + length] = False
        words = list(compress(words, keep))
    return b" ".join(words)


def collapse_runs(docs: DataFrame, text: str = "text", runs: str = "runs", kept: str = "collapsed_text") -> DataFrame:
    """``docs`` with the runs of each whole text in ``runs`` (start and length in
    words, period; by start, then period) and the text without their repetitions
    in ``kept``, its words joined by one space.

    Words end at white space of ASCII. Null and empty texts have no runs and
    collapse to the empty text. Repeated rows stay, an empty table gives an empty
    result, and a column named like an output column is replaced. Nothing is
    shuffled; a text of any length is searched whole."""
    others = docs.drop(runs, kept)
    run_type = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
    schema = others.select("*", F.lit(None).cast("array<struct<start:long,length:long,period:long>>").alias(runs),
                           F.lit("").alias(kept)).schema

    def collapse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, text, CHUNK_BYTES):
            texts = [(x.as_py() or "").encode().split() for x in batch.column(text)]
            found = runs_of(texts)
            flat = np.concatenate([np.zeros((0, 3), np.int64), *found])
            structs = pa.StructArray.from_arrays([pa.array(x) for x in flat.T], fields=list(run_type))
            borders = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
            left = [collapsed(*pair).decode() for pair in zip(texts, found, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.ListArray.from_arrays(borders, structs), pa.array(left, pa.string())],
                names=[*batch.schema.names, runs, kept])

    return others.mapInArrow(collapse, schema)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document the number of its runs, its longest run (ties: the first start,
    then the shorter period) with 1000 times its length in periods, and digests of
    all runs and of the collapsed text, by which two versions can be compared."""
    found = collapse_runs(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"], -r["start"], -r["period"])))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.col2")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.col3")).alias("period"),
        F.expr("longest.length * 1000 div -longest.col3").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256")))
