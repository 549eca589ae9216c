"""Declared data-quality checks over the marts.

Each check returns counts of offending rows or values, so a zero is a pass.
Not-null and positive-value checks read each table once with one aggregate
of conditional counts; uniqueness needs a grouping per key; relationships are
anti joins against (size-checked, broadcast) dimensions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.joins import broadcast_if_small

UNIQUE_CHECKS = [
    ("dim_movies", "movie_key"), ("dim_movies", "imdb_id"),
    ("dim_distributors", "distributor_key"), ("dim_distributors", "distributor"),
    ("dim_dates", "date_key"), ("dim_dates", "date"),
    ("fct_daily_revenues", "revenue_key"),
    ("fct_weekly_revenues", "weekly_revenue_key"),
]

NOT_NULL_CHECKS = {
    "dim_movies": ["movie_key", "imdb_id", "title", "clean_title", "year"],
    "dim_distributors": ["distributor_key", "distributor", "total_movies", "total_revenue"],
    "dim_dates": ["date_key", "date", "year", "month", "day", "iso_day_of_week", "quarter",
                  "day_of_year", "week_of_year", "week_of_year_iso", "is_weekend", "month_name",
                  "day_name", "fiscal_year", "fiscal_quarter"],
    "fct_daily_revenues": ["revenue_key", "revenue", "theaters", "revenue_date", "day_number",
                           "days_since_release"],
    "fct_weekly_revenues": ["weekly_revenue_key", "year", "week_of_year_iso",
                            "week_number_since_release", "weekly_revenue", "weekly_theaters",
                            "days_in_week", "days_in_theaters", "week_start_date", "week_end_date",
                            "released_date", "cumulative_revenue"],
}

RELATIONSHIP_CHECKS = [
    ("fct_daily_revenues", "date_key", "dim_dates", "date_key"),
    ("fct_daily_revenues", "movie_key", "dim_movies", "movie_key"),
    ("fct_daily_revenues", "distributor_key", "dim_distributors", "distributor_key"),
    ("fct_weekly_revenues", "movie_key", "dim_movies", "movie_key"),
]

POSITIVE_CHECKS = {
    "fct_daily_revenues": ["revenue", "theaters"],
    "fct_weekly_revenues": ["weekly_revenue", "cumulative_revenue"],
}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _counts_to_rows(df: DataFrame, table: str, counts: dict, value: str) -> DataFrame:
    """One aggregate pass producing one row per checked column."""
    agg = df.agg(*[c.alias(f"_c{i}") for i, c in enumerate(counts.values())])
    pairs = F.array(*[F.struct(F.lit(name).alias("column_name"),
                               F.col(f"_c{i}").cast("long").alias(value))
                      for i, name in enumerate(counts)])
    return agg.select(F.inline(pairs)).select(F.lit(table).alias("table_name"), "column_name", value)


def check_unique(df: DataFrame, table: str, column: str) -> DataFrame:
    dup = (df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
           .where(F.col("n") > 1))
    return dup.agg(F.count(F.lit(1)).cast("long").alias("duplicated_values")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "duplicated_values")


def check_unique_keys(marts: dict[str, DataFrame]) -> DataFrame:
    return _union([check_unique(marts[t], t, c) for t, c in UNIQUE_CHECKS])


def check_not_null_columns(marts: dict[str, DataFrame]) -> DataFrame:
    return _union([
        _counts_to_rows(marts[t], t, {c: F.count_if(F.col(c).isNull()) for c in cols}, "null_rows")
        for t, cols in NOT_NULL_CHECKS.items()])


def check_relationship(child: DataFrame, table: str, column: str, parent: DataFrame,
                       field: str) -> DataFrame:
    keys = broadcast_if_small(parent.select(F.col(field).alias(column)).where(F.col(column).isNotNull()).distinct())
    orphans = child.select(column).where(F.col(column).isNotNull()).join(keys, column, "left_anti")
    return orphans.agg(F.count(F.lit(1)).cast("long").alias("orphan_rows")).select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "orphan_rows")


def check_relationships(marts: dict[str, DataFrame]) -> DataFrame:
    """Orphan foreign keys per declared relationship, each by an anti join."""
    return _union([check_relationship(marts[table], table, column, marts[parent], field)
                   for table, column, parent, field in RELATIONSHIP_CHECKS])


def check_positive_values(marts: dict[str, DataFrame]) -> DataFrame:
    return _union([
        _counts_to_rows(marts[t], t, {c: F.count_if(F.col(c) <= 0) for c in cols}, "failing_rows")
        for t, cols in POSITIVE_CHECKS.items()])


def row_checks(marts: dict[str, DataFrame]) -> DataFrame:
    """Not-null and positive-value checks with one aggregate per table."""
    frames = []
    for table in dict.fromkeys([*NOT_NULL_CHECKS, *POSITIVE_CHECKS]):
        counts = {(c, "not_null"): F.count_if(F.col(c).isNull()) for c in NOT_NULL_CHECKS.get(table, [])}
        counts.update({(c, "positive_value"): F.count_if(F.col(c) <= 0) for c in POSITIVE_CHECKS.get(table, [])})
        agg = marts[table].agg(*[v.alias(f"_c{i}") for i, v in enumerate(counts.values())])
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(check).alias("check_name"),
                                   F.col(f"_c{i}").cast("long").alias("failures"))
                          for i, (c, check) in enumerate(counts)])
        frames.append(agg.select(F.inline(pairs)).select(
            F.lit(table).alias("table_name"), "column_name", "check_name", "failures"))
    return _union(frames)


def quality_report(marts: dict[str, DataFrame]) -> DataFrame:
    """The whole suite as (table, column, check, failures); zero-failure rows
    included. Row-level checks share one scan per table."""
    def tag(df, check, value):
        return df.select("table_name", "column_name", F.lit(check).alias("check_name"),
                         F.col(value).alias("failures"))
    return _union([
        tag(check_unique_keys(marts), "unique", "duplicated_values"),
        row_checks(marts),
        tag(check_relationships(marts), "relationships", "orphan_rows"),
    ])


def freshness(loaded_at: DataFrame, table: str, as_of, column: str = "ingestion_timestamp",
              warn_hours: float = 24.0, error_hours: float = 48.0) -> DataFrame:
    """Age of the newest load: 'warn' past ``warn_hours``, 'error' past
    ``error_hours`` or when the table is empty."""
    newest = loaded_at.agg(F.max(column).alias("max_loaded_at"))
    age = (F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros(F.col("max_loaded_at"))) / 3.6e9
    return newest.select(
        F.lit(table).alias("table_name"), "max_loaded_at", age.alias("age_hours"),
        F.when(age.isNull() | (age > error_hours), "error").when(age > warn_hours, "warn")
        .otherwise("pass").alias("status"))
