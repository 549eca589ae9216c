"""Lifetime forecast: held-out accuracy on films whose runs have ended."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from marquee.operators import forecast
from marquee.plans.jobs import Inputs


@pytest.fixture(scope="module")
def ended(spark):
    runs = forecast.film_runs(Inputs(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")).daily_base).cache()
    latest = runs.agg(F.max("last_date")).first()[0]
    yield runs.where(F.col("last_date") < F.lit(latest - dt.timedelta(days=30))).where("revenue_to_date > 0")
    runs.unpersist()


@pytest.mark.parametrize("days", [3, 7, 14])
def test_forecast_of_films_cut_to_their_first_days(ended, days):
    fold = F.pmod(F.xxhash64("imdb_id"), F.lit(3))
    lines = forecast.fit_log_lines(ended.where(fold != 0))
    # What a film earned later is unknown when it is cut.
    young = (ended.where(fold == 0).withColumn("truth", F.col("revenue_to_date").cast("double"))
             .withColumns({"days": F.lit(days), "revenue_to_date": F.element_at("early", days)}))
    ratio = F.median(F.col("forecast_lifetime_revenue") / F.col("truth"))
    found = forecast.predict(young, lines).agg(F.count("*").alias("films"), ratio.alias("ratio")).first()
    assert found["films"] > 10
    assert 0.85 < found["ratio"] < 1.15


def test_revenue_over_the_first_days(spark):
    day = dt.date(2024, 1, 1)
    rows = [("a", day, 5.0), ("a", day, 1.0), ("a", day + dt.timedelta(2), 3.0), ("b", day, None), (None, day, 9.0)]
    daily = spark.createDataFrame(rows, "imdb_id string, revenue_date date, revenue double")
    got = {r["imdb_id"]: [float(x) for x in r["early"]] for r in forecast.film_runs(daily, 3).collect()}
    assert got == {"a": [6.0, 6.0, 9.0], "b": [0.0, 0.0, 0.0]}


def test_forecast_is_never_below_revenue_to_date(spark, sf0001):
    i = Inputs(spark, sf0001)
    out = forecast.lifetime_revenue_forecast(i.daily_base, i.movies)
    assert out.where(F.col("forecast_lifetime_revenue") < F.col("revenue_to_date").cast("double")).count() == 0
