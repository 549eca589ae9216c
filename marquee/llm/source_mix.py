"""Mixing sources to target weights by entropy balancing."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.storage import stored
from marquee.operators.joins import broadcast_if_small

WORD = r"[^\x20\x09-\x0D]+"
NEWTON_STEPS = 60  # at most; about six are needed
GIVE = 0.05  # how readily the constraint on lengths gives way
FULL_TILT = 500.0  # of a source that gives all it may
ROUNDING_GROUP = 4096


def word_count(text: str = "text"):
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def share_targets(sources: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Words each source should give, from ``source`` and ``source_size``.

    Sources in code-point order (null last) weigh ``weights`` in turn and share
    the sum of all sizes. A target stops at ``most`` times its source's size and
    the excess goes to the others by weight. So every target is
    min(most * size, level * weight); the level is found in one pass over the
    sources ordered by the level at which each is full."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    ranked = (sources.withColumn("weight", F.get(cycle, (rank % len(weights)).cast("int")))
              .withColumn("full", F.col("source_size") * float(most)))
    fuller = Window.orderBy(F.col("full") / F.col("weight"), F.col("source").asc_nulls_last())
    before = fuller.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("full").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = (ranked.withColumn("level", left / open_weight)
              .withColumn("level", F.when(F.col("level") * F.col("weight") <= F.col("full"), F.col("level"))))
    level = F.first("level", ignorenulls=True).over(
        fuller.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return (levels.withColumn("target", F.least("full", F.coalesce(level * F.col("weight"), F.col("full"))))
            .select("source", "source_size", "target"))


def exact_sum(value: Column) -> Column:
    """A sum that doesn't depend on the order of its rows, so that reruns agree."""
    return F.sum(value.cast("decimal(38,9)")).cast("double")


def tilted_rate(tilt: Column, slope: float, centre: float, most: float) -> Column:
    """exp(tilt of the source + slope * log length), at most ``most``."""
    return F.least(F.lit(float(most)), F.exp(tilt + slope * log_length(centre)))


def log_length(centre: float) -> Column:
    return F.ln(F.greatest("size", F.lit(1))) - centre


def tilts(cells: DataFrame, targets: DataFrame, most: float) -> tuple[DataFrame, float, float]:
    """Solve the dual of entropy balancing over ``cells`` (source, size, words):
    document rates closest to 1 in relative entropy, counted by words, so that

    * each source's words meet its target, and
    * the mean log length of a word's document stays that of the corpus. This
      constraint crosses all sources. It is elastic (``GIVE``), since some targets
      leave too little choice to meet it in full.

    Returns the ``targets`` with each source's tilt, the slope over log length, and
    the corpus mean. A Newton step adds up, for each source, the words and the
    lengths at the present rates. Only the slope's equation, in which the sources'
    own unknowns are eliminated, comes to the driver."""
    words, lengths = cells.agg(F.sum("words"), exact_sum(F.col("words") * log_length(0.0))).first()
    full = F.col("target") >= F.col("source_size") * (most * (1 - 1e-9))
    state = targets.withColumn("tilt", F.when(full, FULL_TILT).otherwise(0.0))
    if not words:
        return state, 0.0, 0.0
    centre, slope = lengths / words, 0.0
    for _ in range(NEWTON_STEPS):
        placed = cells.join(state.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        rate, length = tilted_rate(F.col("tilt"), slope, centre, most), log_length(centre)
        free = F.when(rate < most, F.col("words") * rate).otherwise(0.0)  # what a step can still move
        sums = stored(placed.groupBy("source", "source_size", "target", "tilt").agg(
            exact_sum(F.col("words") * rate).alias("taken"), exact_sum(F.col("words") * rate * length).alias("taken_length"),
            exact_sum(free).alias("free"), exact_sum(free * length).alias("free_length"),
            exact_sum(free * length * length).alias("free_square")), "newton-step")
        due = F.col("target") - F.col("taken") + F.col("free")
        growth = (F.when(F.col("free") > 0, F.greatest(F.lit(0.1), F.least(F.lit(10.0), due / F.col("free"))))
                  .when(F.col("taken") > F.col("target") * (1 + 1e-9), 0.1).otherwise(1.0))
        mean = F.when(F.col("free") > 0, F.col("free_length") / F.col("free")).otherwise(0.0)
        gap, bend, miss = sums.agg(
            exact_sum(F.col("taken_length") + F.col("free_length") * (growth - 1)),
            exact_sum(F.col("free_square") - F.col("free_length") * mean),
            F.max(F.abs(F.col("taken") - F.col("target")) / F.greatest("target", F.lit(1.0)))).first()
        move = -(gap + GIVE * words * slope) / (bend + GIVE * words)
        if miss < 1e-6 and abs(move) < 1e-6:
            break
        move = max(-1.0, min(1.0, move))
        state = sums.select("source", "source_size", "target", (F.col("tilt") + F.ln(growth) - mean * move).alias("tilt"))
        slope += move
    return state, slope, centre


def round_rates(group: pd.DataFrame, most: float) -> pd.DataFrame:
    """Whole copies for one group's rates. Documents go from long to short, and
    each takes the copy count that brings the words taken so far closest to the
    words due, so what is left over at the end is about half a short document."""
    group = group.assign(words=group["size"] * group["rows"]).sort_values(
        ["words", "doc_id", "digest"], ascending=[False, True, True], kind="stable")
    due, copies = 0.0, np.zeros(len(group), np.int64)
    for k, (size, rate) in enumerate(zip(group["words"].tolist(), group["rate"].tolist(), strict=True)):
        rate = min(rate, most)
        due += rate * size
        low, high = int(rate), int(min(most, -(-rate // 1)))
        copies[k] = high if due - low * size > (high - low) * size / 2 else low
        due -= int(copies[k]) * size
    return group.assign(copies=copies)


def mixed_units(docs: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Copies for each distinct row of doc_id, source and text (as ``digest``), with
    the number of such ``rows``; each of them is taken as often."""
    unit = ["doc_id", "source", "size", "digest"]
    sized = stored(docs.select("doc_id", "source", word_count().alias("size"), F.xxhash64("text").alias("digest"))
                   .groupBy(*unit).agg(F.count("*").alias("rows")), "sizes")
    cells = stored(sized.groupBy("source", "size").agg(
        (F.sum("rows") * F.col("size")).alias("words"), F.count("*").alias("units")), "cells")
    sources = cells.groupBy("source").agg(F.sum("words").alias("source_size"), F.sum("units").alias("units"))
    targets = stored(share_targets(sources, weights, most), "targets")
    solved, slope, centre = tilts(cells, targets, most)
    solved = stored(solved.join(sources.select(F.col("source").alias("_source"), "units"),
                                F.col("source").eqNullSafe(F.col("_source"))).drop("source"), "rates")
    rate = F.when(F.col("size") > 0, tilted_rate(F.col("tilt"), slope, centre, most)).otherwise(1.0)
    grouped = (sized.join(broadcast_if_small(solved), F.col("source").eqNullSafe(F.col("_source")))
               .withColumns({"rate": rate, "part": F.pmod(F.xxhash64(*unit), F.ceil(F.col("units") / ROUNDING_GROUP))}))
    columns = [*unit, "rows", "source_size", "target", "copies"]
    schema = ("doc_id long, source string, size long, digest long, rows long, source_size long, "
              "target double, copies long")
    return grouped.groupBy("source", "part").applyInPandas(lambda g: round_rates(g, most)[columns], schema)


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3) -> DataFrame:
    """How often the mix takes each document: doc_id, source, size (words),
    source_size, target (of its source), copies.

    One row per input row; rows alike in id, source and text count each and get the
    same copies. Null texts have size 0 and null is a source of its own. Documents
    without words change no source's words and are taken once. An empty table gives
    an empty result. Rates are rounded within groups of about ``ROUNDING_GROUP``
    documents of one source, dealt by a hash, so a large source is rounded in many
    tasks. Further columns are dropped."""
    return (mixed_units(docs, weights, most)
            .withColumn("_row", F.explode(F.sequence(F.lit(1).cast("long"), F.col("rows"))))
            .select("doc_id", "source", "size", "source_size", "target", "copies"))


def mix_report(docs: DataFrame) -> DataFrame:
    """Words that the mix takes from each document, beside its source's size and target."""
    mixed = mix_sources(docs)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def take_mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3) -> DataFrame:
    """The mixed corpus itself: each document as often as the mix takes it."""
    copies = mixed_units(docs, weights, most).where("copies > 0").select(
        F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("digest").alias("_digest"),
        F.col("copies").alias("_copies"))
    joined = docs.withColumn("_text", F.xxhash64("text")).join(
        copies, F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source"))
        & (F.col("_text") == F.col("_digest")))
    return (joined.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))))
            .select(docs.columns))
