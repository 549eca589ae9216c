"""Optional rules that depart from the default semantics on purpose."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from marquee.functions.calendar import fiscal_year, week_year
from marquee.functions.titles import clean_feed_title
from marquee.operators import facts

D = dt.date


def test_replace_all_cleans_every_character(spark):
    df = spark.createDataFrame([("Red Salt & Iron!",)], "t string")  # invented title
    first, every = df.select(clean_feed_title(F.col("t")), clean_feed_title(F.col("t"), replace_all=True)).first()
    assert first == "red salt   iron!" and every == "red salt iron"


def test_calendar_options(spark):
    df = spark.createDataFrame([(D(2023, 11, 30),), (D(2023, 12, 1),), (D(2024, 12, 30),)], "d date")
    rows = df.select(fiscal_year(F.col("d")), fiscal_year(F.col("d"), True), week_year(F.col("d"), True)).collect()
    assert [tuple(r) for r in rows] == [(2024, 2024, 2023), (2023, 2024, 2023), (2024, 2025, 2025)]


def _inputs(spark):
    staged = spark.createDataFrame(
        [("a", D(2023, 3, 3), "Moth-Man: Dawn", "moth-man: dawn", Decimal(100), 1, None),
         ("b", D(2023, 3, 6), "Moth-Man: Dawn", "moth-man: dawn", Decimal(200), 1, None)],
        "id string, date date, original_title string, clean_title string, revenue decimal(18,2), "
        "theaters int, distributor string")
    movies = spark.createDataFrame(
        [("Moth-Man: Dawn", "mothman: dawn", "tt1", "k1", D(2023, 3, 3), 2023),
         ("Moth-Man: Dawn", "mothman: dawn", "tt2", "k2", D(1990, 1, 1), 1990)],
        "title string, clean_title string, imdb_id string, movie_key string, released_date date, year int")
    return staged, movies


def test_title_key_options(spark):
    staged, movies = _inputs(spark)
    assert facts.daily_matches(staged, movies).where(F.col("imdb_id").isNotNull()).count() == 0
    shared = facts.daily_matches(staged, movies, shared_title_key=True)
    assert shared.where(F.col("imdb_id").isNotNull()).count() == 4
    one = facts.daily_matches(staged, movies, shared_title_key=True, one_movie_per_title=True)
    assert {r["imdb_id"] for r in one.collect()} == {"tt1"}


def test_week_rule_and_growth_label(spark):
    staged, movies = _inputs(spark)
    matches = facts.daily_matches(staged, movies, shared_title_key=True, one_movie_per_title=True)
    span = {r["week_of_year_iso"]: r["week_number_since_release"] for r in facts.int_weekly_revenues(matches).collect()}
    monday = {r["week_of_year_iso"]: r["week_number_since_release"]
              for r in facts.int_weekly_revenues(matches, week_rule="monday").collect()}
    assert span == {9: 1, 10: 1} and monday == {9: 1, 10: 2}
    weekly = facts.int_weekly_revenues(matches)
    labels = [r["performance_category"] for r in
              facts.fct_weekly_revenues(weekly.withColumn("week_number_since_release", F.lit(3).cast("long")),
                                        label_growth=True).orderBy("week_of_year_iso").collect()]
    assert labels == ["Growth", "Unknown"]
