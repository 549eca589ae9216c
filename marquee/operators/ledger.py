"""A ledger of film revenue: every record counts once and for one film.

The daily fact keeps repeated and superseded records, and a title shared by
several films gives each of them the revenue. The ledger takes the latest version
of each record and credits it to the film that was new at the time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.titles import clean_feed_title

FIRST_DAY, LAST_DAY = "0001-01-01", "9999-12-31"


def title_letters(clean_title: Column) -> Column:
    """The letters and digits of a cleaned title; NULL if it has none."""
    return F.nullif(F.regexp_replace(clean_title, r"[^\p{L}\p{N}]", ""), F.lit(""))


def version_order() -> list[Column]:
    """What staged versions of one record are sorted by, the one that counts first:
    latest load, then larger revenue, then smaller title; NULL comes last."""
    loaded, revenue, title = F.unix_micros("ingestion_timestamp"), F.col("revenue"), F.col("original_title")
    return [loaded.isNull(), -loaded, revenue.isNull(), -revenue, title.isNull(), title]


def latest_versions(staged: DataFrame) -> DataFrame:
    """One row for each record, which an id and a date make up: the first by
    ``version_order``. Each row without an id is a record of its own."""
    first = F.min(F.struct(*version_order(), F.struct("clean_title", "revenue").alias("version")))
    versions = staged.where(F.col("id").isNotNull()).groupBy("id", "date").agg(first["version"].alias("version"))
    return versions.select("date", "version.*").unionByName(
        staged.where(F.col("id").isNull()).select("date", "clean_title", "revenue"))


def film_periods(movies: DataFrame) -> DataFrame:
    """For each title (in letters and digits) the film it stands for on each day:
    the one released last, before the first release the first one; undated films
    only where no film has a release date. Films of one day go by the smallest id.
    Periods (first_day to last_day) of a title neither overlap nor leave gaps."""
    films = (movies.select(title_letters(clean_feed_title(F.col("title"))).alias("letters"), "released_date", "imdb_id")
             .where(F.col("letters").isNotNull()).groupBy("letters", "released_date").agg(F.min("imdb_id").alias("imdb_id")))
    title = Window.partitionBy("letters")
    by_day = title.orderBy(F.col("released_date").asc_nulls_last())
    following = F.lead("released_date").over(by_day)
    return (films.select(
        "letters", "imdb_id", "released_date", F.count("released_date").over(title).alias("dated"),
        F.when(F.row_number().over(by_day) == 1, F.lit(FIRST_DAY).cast("date")).otherwise(F.col("released_date")).alias("first_day"),
        F.coalesce(F.date_sub(following, 1), F.lit(LAST_DAY).cast("date")).alias("last_day"))
        .where(F.col("released_date").isNotNull() | (F.col("dated") == 0))
        .select("letters", "imdb_id", "first_day", "last_day"))


def film_revenue_ledger(staged: DataFrame, movies: DataFrame) -> DataFrame:
    """Records and revenue for each film and day; records without a film come
    under a NULL imdb_id.

    Records are summed up by title and day before they meet the films, so a
    title's rows are bounded by the calendar, however many records it has."""
    days = (latest_versions(staged).groupBy(title_letters(F.col("clean_title")).alias("letters"), "date")
            .agg(F.count("*").alias("records"), F.sum("revenue").alias("revenue")))
    periods = film_periods(movies)
    credited = days.join(periods, (days["letters"] == periods["letters"])
                         & days["date"].between(periods["first_day"], periods["last_day"]), "left")
    return credited.groupBy("imdb_id", "date").agg(
        F.sum("records").alias("records"), F.sum("revenue").cast("decimal(38,2)").alias("revenue"))
