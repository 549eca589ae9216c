"""Dimensions of the star schema: dates, distributors and films."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import calendar as cal
from marquee.functions.keys import surrogate_key
from marquee.functions.titles import metadata_title_key
from marquee.sources.schemas import METADATA_FIELDS

# Calendar span served by the date dimension: start inclusive, end exclusive.
CALENDAR_START = dt.date(2000, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)

# Distributor tiers by total revenue (strictly greater than the bound).
MAJOR_REVENUE = 1_000_000_000
MEDIUM_REVENUE = 100_000_000


def date_spine(spark: SparkSession, start: dt.date = CALENDAR_START,
               end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day in [start, end)."""
    days = (end - start).days
    return spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))


def calendar_attributes() -> list:
    """Columns over ``date``: year, month, day, ISO weekday (Monday = 1),
    quarter, day of year, ISO week (twice), weekend flag, English month and
    day names."""
    d = F.col("date")
    return [
        F.year(d).cast("long").alias("year"),
        F.month(d).cast("long").alias("month"),
        F.dayofmonth(d).cast("long").alias("day"),
        cal.iso_day_of_week(d).alias("iso_day_of_week"),
        F.quarter(d).cast("long").alias("quarter"),
        F.dayofyear(d).cast("long").alias("day_of_year"),
        cal.iso_week(d).cast("long").alias("week_of_year"),
        cal.iso_week(d).cast("int").alias("week_of_year_iso"),
        (F.weekday(d) >= 5).alias("is_weekend"),
        cal.month_name(d).alias("month_name"),
        cal.day_name(d).alias("day_name"),
    ]


def fiscal_calendar(contiguous_fiscal_year: bool = False) -> list:
    """Columns over ``date``: fiscal year and quarter of the March-start
    fiscal calendar."""
    d = F.col("date")
    return [cal.fiscal_year(d, contiguous_fiscal_year).alias("fiscal_year"),
            cal.fiscal_quarter(d).alias("fiscal_quarter")]


def dim_dates(spark: SparkSession, start: dt.date = CALENDAR_START,
              end: dt.date = CALENDAR_END, contiguous_fiscal_year: bool = False) -> DataFrame:
    """Calendar dimension: ISO weeks, weekend flag, English names, fiscal calendar."""
    spine = date_spine(spark, start, end)
    return spine.select(surrogate_key(F.col("date")).alias("date_key"), "date",
                        *calendar_attributes(), *fiscal_calendar(contiguous_fiscal_year))


def distributor_tier(total_revenue):
    return (F.when(total_revenue > MAJOR_REVENUE, "Major")
            .when(total_revenue > MEDIUM_REVENUE, "Medium").otherwise("Minor"))


def dim_distributors(staged: DataFrame) -> DataFrame:
    """One row per exact distributor text with record counts, first and last
    revenue day, revenue total and mean, and a size tier.

    Ids are counted apart from the other figures: those combine before the shuffle,
    so that only pairs of distributor and id move, and a distributor holding a large
    share of rows is spread over many tasks.
    """
    named = staged.where(F.col("distributor").isNotNull())
    ids = named.groupBy("distributor").agg(F.count_distinct("id").alias("total_movies"))
    stats = (named.groupBy("distributor")
             .agg(F.min("date").alias("first_appearance_date"),
                  F.max("date").alias("last_appearance_date"),
                  F.sum("revenue").alias("revenue_sum"),
                  F.count("revenue").alias("revenue_rows"))
             .join(ids, "distributor"))
    total = F.coalesce(F.col("revenue_sum"), F.lit(0)).cast("decimal(38,2)")
    return stats.select(
        surrogate_key(F.col("distributor")).alias("distributor_key"),
        "distributor",
        F.col("total_movies").cast("long").alias("total_movies"),
        "first_appearance_date",
        "last_appearance_date",
        total.alias("total_revenue"),
        F.coalesce(F.col("revenue_sum").cast("double") / F.col("revenue_rows"), F.lit(0.0))
        .alias("avg_revenue_per_movie"),
        distributor_tier(total).alias("distributor_category"),
    )


def metadata_fields(store: DataFrame) -> DataFrame:
    """The eleven reply keys used by the film dimension, read as text."""
    return store.select(F.from_json("data", METADATA_FIELDS).alias("m"), "last_updated") \
        .select("m.*", "last_updated")


def parse_release_date(text):
    """``dd MMM yyyy`` (English month) or ``yyyy-MM-dd``; NULL otherwise."""
    t = F.trim(text)
    return F.coalesce(
        F.try_to_date(F.when(t.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), t), "yyyy-MM-dd"),
        F.try_to_date(F.when(t.rlike(r"\A[0-9]{1,2} [A-Za-z]{3} [0-9]{4}\z"), t), "d MMM yyyy"),
    )


FOUR_DIGIT_YEAR = r"\A[0-9]{4}\z"


def film_attributes() -> list[Column]:
    """What the film dimension reads from a reply, over the reply's keys."""
    return [
        F.col("Title").alias("title"),
        F.col("Year").try_cast("int").alias("year"),
        F.col("Rated").alias("rated"),
        parse_release_date(F.col("Released")).alias("released_date"),
        F.regexp_extract(F.col("Runtime"), r"(\d+)", 1).try_cast("int").alias("runtime_minutes"),
        F.col("Director").alias("director"),
        F.col("Actors").alias("actors"),
        F.translate(F.col("BoxOffice"), "$,", "").try_cast("decimal(18,2)").alias("box_office_total"),
        F.col("imdbRating").try_cast("decimal(3,1)").alias("imdb_rating"),
        F.translate(F.col("imdbVotes"), ",", "").try_cast("int").alias("imdb_votes"),
    ]


def dim_movies(store: DataFrame) -> DataFrame:
    """Film dimension: one row per stored reply whose Year is four digits."""
    title, *others = film_attributes()
    return metadata_fields(store).where(F.col("Year").rlike(FOUR_DIGIT_YEAR)).select(
        surrogate_key(F.col("imdbID"), F.col("last_updated")).alias("movie_key"),
        F.col("imdbID").alias("imdb_id"),
        title, metadata_title_key(F.col("Title")).alias("clean_title"), *others,
        F.col("last_updated"))
