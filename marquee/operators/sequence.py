"""Neighbouring rows of ordered series, safe for very large series.

A plain ``Window.partitionBy(series)`` sends a whole series to one task, so a
series holding a large share of all rows (for example every revenue row whose
title is missing) would land on one executor. ``series_neighbors`` cuts each
series into *slices*: groups of rows sharing caller-given slice keys that never
decrease along the series order (for daily revenue: the day and the first
characters of the record id). Positions and previous/next values are computed
inside each slice with an ordinary window; each slice's size and its first and
last rows come from an aggregate that combines map-side (one partial row per
slice and task), and a window over those slice summaries gives every slice its
offset and outer neighbours. Slices are defined by the data, so every
recomputation (for example after an executor is lost) yields the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def series_neighbors(df: DataFrame, series: str, order: list[str], value: str,
                     slice_by: list[Column], position: str = "position",
                     previous: str = "previous", following: str = "following") -> DataFrame:
    """Add the 1-based position of each row in its series and the previous and
    next row's ``value``.

    ``series`` is a non-NULL column naming the series. ``order`` names the
    columns that sort a series, ascending with NULLs first; it should be total
    (include ``value`` where ties could differ in it). ``slice_by`` are
    expressions whose values never decrease along ``order`` (compared the same
    way); each distinct combination is one slice, processed by one task.
    """
    names = [f"_k{i}" for i in range(len(slice_by))]
    sliced = df.select("*", *[e.alias(n) for e, n in zip(slice_by, names)]) \
        .withColumn("_slice", F.struct(*names))
    sort = [F.col(c).asc_nulls_first() for c in order]

    local = Window.partitionBy(series, "_slice").orderBy(*sort)
    rows = (sliced
            .withColumn("_lpos", F.row_number().over(local))
            .withColumn("_lprev", F.lag(value).over(local))
            .withColumn("_lnext", F.lead(value).over(local)))

    ends = F.struct(*[F.col(c) for c in order], F.col(value).alias("_v"))
    edges = (sliced.groupBy(series, "_slice", *names)
             .agg(F.count(F.lit(1)).alias("_cnt"), F.min(ends)["_v"].alias("_first"),
                  F.max(ends)["_v"].alias("_last")))
    across = Window.partitionBy(series).orderBy(*[F.col(n).asc_nulls_first() for n in names])
    edges = (edges
             .withColumn("_offset", F.coalesce(
                 F.sum("_cnt").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
             .withColumn("_before", F.lag("_last").over(across))
             .withColumn("_after", F.lead("_first").over(across))
             .select(series, "_slice", "_cnt", "_offset", "_before", "_after"))

    # A struct key matches NULL fields as equal, and the rows keep the
    # partitioning of their window, so only the slice summaries move.
    fixed = rows.join(edges, [series, "_slice"], "inner")
    return (fixed
            .withColumn(position, (F.col("_lpos") + F.col("_offset")).cast("long"))
            .withColumn(previous, F.when(F.col("_lpos") == 1, F.col("_before")).otherwise(F.col("_lprev")))
            .withColumn(following, F.when(F.col("_lpos") == F.col("_cnt"), F.col("_after"))
                        .otherwise(F.col("_lnext")))
            .drop(*names, "_slice", "_lpos", "_lprev", "_lnext", "_cnt", "_offset", "_before", "_after"))


def series_neighbors_window(df: DataFrame, series: str, order: list[str], value: str,
                            position: str = "position", previous: str = "previous",
                            following: str = "following") -> DataFrame:
    """The same result with one plain window per series, for series known to
    be small, and as the baseline the tests compare with."""
    w = Window.partitionBy(series).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return (df.withColumn(position, F.row_number().over(w).cast("long"))
            .withColumn(previous, F.lag(value).over(w))
            .withColumn(following, F.lead(value).over(w)))


def magnitude(amount: Column) -> Column:
    """Slices of amounts about 6% wide that never decrease as the amount grows."""
    x = amount.cast("double")
    return F.signum(x) * F.floor(16 * F.log1p(F.abs(x)))


def number_by_amount(df: DataFrame, series: str, amount: str, then_by: list[str], position: str) -> DataFrame:
    """Number each series by a non-NULL amount, smallest first, ties by ``then_by``.
    A series of any length is spread over tasks by magnitude."""
    return series_neighbors(df, series, [amount, *then_by], amount, [magnitude(F.col(amount))], position=position) \
        .drop("previous", "following")
