"""Top-k helpers that never put an unbounded group on one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets a group is spread over before its top rows are merged.
SALT_BUCKETS = 64


def top_k(df: DataFrame, order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The k first rows by ``order`` (which must be total) with a 1-based rank.

    ``orderBy().limit()`` plans as a take-ordered operator that keeps k rows per
    task, so only k x tasks rows ever meet; the final numbering runs on k rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    salt_on: str, rank: str = "rank", buckets: int = SALT_BUCKETS) -> DataFrame:
    """The k first rows of each group by ``order`` with a 1-based rank.

    Rows are first ranked inside (group, hash bucket of ``salt_on``), so a group
    holding a large share of rows is split over ``buckets`` tasks; only k rows
    per bucket survive to the final per-group ranking, which is exact.
    """
    salted = df.withColumn("_bucket", F.pmod(F.xxhash64(F.col(salt_on)), F.lit(buckets)))
    first = Window.partitionBy(*group, "_bucket").orderBy(*order)
    candidates = salted.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k)
    final = Window.partitionBy(*group).orderBy(*order)
    return (candidates.withColumn(rank, F.row_number().over(final).cast("int"))
            .where(F.col(rank) <= k).drop("_bucket", "_r"))
