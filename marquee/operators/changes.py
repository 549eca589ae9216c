"""What a refresh changed: films of two states of the marts side by side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.analytics import movie_lifetime_totals

# Columns that differ after every refresh, whatever it found.
NOT_DETAILS = ("movie_key", "last_updated", "imdb_id")


def film_changes(movies_before: DataFrame, daily_before: DataFrame, movies_after: DataFrame,
                 daily_after: DataFrame) -> DataFrame:
    """Films that were added or removed, or whose details or revenue changed."""
    def films(movies: DataFrame, daily: DataFrame, side: str) -> DataFrame:
        details = F.struct(*[c for c in movies.columns if c not in NOT_DETAILS])
        earned = movie_lifetime_totals(daily).select("imdb_id", F.col("total_revenue").alias(f"revenue_{side}"))
        return movies.select("imdb_id", details.alias(side)).join(earned, "imdb_id", "left")

    both = films(movies_before, daily_before, "before").join(films(movies_after, daily_after, "after"), "imdb_id", "full")
    stayed = F.col("before").isNotNull() & F.col("after").isNotNull()
    return (both.select(
        "imdb_id", F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed").alias("change"),
        F.when(stayed, F.col("before") != F.col("after")).alias("details_changed"), "revenue_before", "revenue_after")
        .where(~stayed | F.col("details_changed") | ~F.col("revenue_before").eqNullSafe(F.col("revenue_after"))))
