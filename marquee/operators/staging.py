"""Staging: typed, title-keyed revenue rows.

One narrow ``select`` per row with no shuffle, so staging scales linearly with
the raw layer and keeps Parquet column pruning and filter pushdown intact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.parsing import money, whole_number
from marquee.functions.titles import clean_feed_title, metadata_title_key
from marquee.sources.schemas import METADATA_FIELDS

# Audit time stamped on staged rows when the caller gives none.
DEFAULT_AS_OF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def as_of_literal(as_of: dt.datetime | None) -> Column:
    """A timestamp literal for ``as_of`` (aware datetimes keep their instant);
    the current time when it is None."""
    return F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")


def title_normalize(feed: DataFrame, column: str = "title") -> DataFrame:
    """Distinct feed titles (NULL included) with their cleaned matching key."""
    return (feed.select(F.col(column).alias("title")).distinct()
            .select("title", clean_feed_title(F.col("title")).alias("clean_title")))


def metadata_titles(store: DataFrame) -> DataFrame:
    """Distinct metadata titles (NULL included) with their lookup key."""
    titles = store.select(F.from_json("data", METADATA_FIELDS).getField("Title").alias("title"))
    return (titles.distinct()
            .select("title", metadata_title_key(F.col("title")).alias("clean_title")))


def revenue_typed(raw: DataFrame) -> DataFrame:
    """Raw revenue and theater text with their safe typed values; no row is lost."""
    return raw.select(
        "id", "date",
        F.col("revenue").alias("revenue_text"),
        F.col("theaters").alias("theaters_text"),
        money(F.col("revenue")).alias("revenue"),
        whole_number(F.col("theaters")).alias("theaters"),
    )


def staged_revenue(raw: DataFrame, as_of: dt.datetime | None = DEFAULT_AS_OF) -> DataFrame:
    """Every raw row with the original title, its cleaned key and typed numbers.

    The staged table follows the raw layer's columns: further ones come after the
    standard ones, and a raw layer without ``distributor`` gives none.
    """
    standard = ["id", "date", "title", "revenue", "theaters", "distributor", "ingestion_timestamp"]
    extra = [c for c in raw.columns if c not in standard]
    return raw.select(
        F.col("id"),
        F.col("date"),
        F.col("title").alias("original_title"),
        clean_feed_title(F.col("title")).alias("clean_title"),
        money(F.col("revenue")).alias("revenue"),
        whole_number(F.col("theaters")).alias("theaters"),
        *[c for c in ("distributor",) if c in raw.columns],
        F.col("ingestion_timestamp"),
        as_of_literal(as_of).alias("etl_updated_at"),
        *extra,
    )
