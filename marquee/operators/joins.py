"""Join helpers: broadcast only behind a measured size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension broadcast to every task; beyond it joins shuffle and rely on
# adaptive execution (skew-join splitting) instead.
BROADCAST_MAX_ROWS = 500_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows, reading at most
    ``max_rows + 1`` of them."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``.

    The bound is checked with ``limit(max_rows + 1).count()``, which stops
    reading once the bound is passed, so the check costs at most one bounded
    pass over the small side.
    """
    return F.broadcast(df) if is_small(df, max_rows) else df


# Prefix of stand-in keys for NULL join keys; real keys never start with it.
NULL_KEY_MARK = "\u0000null:"


def spread_null_key(df: DataFrame, key: str, spread_on: list[str]) -> DataFrame:
    """Replace NULL values of ``key`` with distinct stand-ins that match no
    real key, keeping the original in ``_<key>_orig``.

    Rows with a NULL key never match in an equi-join but would all hash to one
    shuffle partition; the stand-in (a hash of ``spread_on`` behind a marker)
    spreads them evenly. Undo with ``restore_null_key``.
    """
    standin = F.concat(F.lit(NULL_KEY_MARK), F.xxhash64(*[F.col(c) for c in spread_on]).cast("string"))
    return (df.withColumnRenamed(key, f"_{key}_orig")
            .withColumn(key, F.coalesce(F.col(f"_{key}_orig"), standin)))


def restore_null_key(df: DataFrame, key: str) -> DataFrame:
    return df.withColumn(key, F.col(f"_{key}_orig")).drop(f"_{key}_orig")
