"""Forecast of whole-market revenue for the next four weeks.

A linear model of log revenue, fitted on every past day as the day on which a
forecast is made and each of the 28 days after it. It knows the weekday and season
of the day ahead, and the market on the day of the forecast: its level, whether the
last week was above it, and how much of it new films brought, which fades first."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.sources.tables import ensure_checkpoint_dir

HORIZON = 28
YEAR = 364  # whole weeks, so that weekdays meet
NEW_FILM_DAYS = 14


def market_days(staged: DataFrame) -> DataFrame:
    """One row for each calendar day from the first to the last with revenue: the
    market's revenue, and that of titles in their first ``NEW_FILM_DAYS`` days."""
    titles = staged.groupBy("clean_title", "date").agg(F.sum("revenue").cast("double").alias("revenue"))
    openings = titles.where("clean_title is not null").groupBy("clean_title").agg(F.min("date").alias("opened"))
    fresh = F.when(F.datediff("date", "opened") < NEW_FILM_DAYS, F.col("revenue"))
    totals = (titles.join(openings, "clean_title", "left").groupBy("date")
              .agg(F.sum("revenue").alias("revenue"), F.sum(fresh).alias("fresh")))
    span = totals.agg(F.min("date").alias("first"), F.max("date").alias("last")).where("first is not null")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("date"))
    return calendar.join(totals, "date", "left").fillna(0.0, ["revenue", "fresh"])


def forecast_days(days: DataFrame) -> DataFrame:
    """For each day what a forecast made on it knows of the market (origin, level,
    pace, fresh). The windows run over the calendar, not over revenue rows."""
    def mean(column: str, n: int) -> Column:
        return F.avg(column).over(Window.orderBy("date").rowsBetween(1 - n, 0))

    return days.select(
        F.col("date").alias("origin"), F.log1p(F.greatest(mean("revenue", 28), F.lit(0.0))).alias("level"),
        (F.log1p(F.greatest(mean("revenue", 7), F.lit(0.0))) - F.log1p(F.greatest(mean("revenue", 28), F.lit(0.0)))).alias("pace"),
        F.coalesce(F.try_divide(mean("fresh", 7), mean("revenue", 7)), F.lit(0.0)).alias("fresh"))


def days_ahead(origins: DataFrame) -> DataFrame:
    """A row for each of the days that a forecast covers: ahead and date."""
    ahead = origins.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(HORIZON))))
    return ahead.withColumn("date", F.date_add("origin", F.col("ahead")))


def features() -> list[Column]:
    """What the model sees of a day ahead."""
    far = F.col("ahead") / HORIZON
    angle = F.dayofyear("date") * (2 * math.pi / 365.25)
    weekdays = [(F.weekday("date") == k).cast("double") for k in range(6)]
    seasons = [wave(angle * k) for k in (1, 2) for wave in (F.sin, F.cos)]
    market = [F.col(c) * x for c in ("level", "pace", "fresh") for x in (F.lit(1.0), far)]
    return [F.lit(1.0), *weekdays, *seasons, far, *market]


def fit(pairs: DataFrame) -> list[float]:
    """Least-squares weights of the features. Spark adds up the products of all
    pairs of features; only these sums reach the driver. Without rows all are 0."""
    columns = [*features(), F.log1p(F.greatest("revenue", F.lit(0.0)))]
    named = pairs.select(*[x.alias(f"x{k}") for k, x in enumerate(columns)])
    places = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    sums = named.agg(*[F.sum(F.col(f"x{i}") * F.col(f"x{j}")) for i, j in places]).first()
    products = np.zeros((len(columns), len(columns)))
    for (i, j), value in zip(places, sums, strict=True):
        products[i, j] = products[j, i] = value or 0.0
    weights, *_ = np.linalg.lstsq(products[:-1, :-1], products[:-1, -1], rcond=1e-10)
    return weights.tolist()


def predicted(weights: list[float]) -> Column:
    total = sum((F.lit(w) * x for w, x in zip(weights, features(), strict=True)), F.lit(0.0))
    return F.greatest(F.expm1(total), F.lit(0.0))


def market_revenue_forecast(staged: DataFrame) -> DataFrame:
    """Revenue of each of the ``HORIZON`` days after the latest one, with the
    revenue of the same weekday a year before.

    The errors tell what to expect: a model fitted without the latest year forecast
    that year from each of its days. Per week ahead, forecast_error is the sum of
    its absolute errors over all revenue, last_year_error that of taking the same
    weekday a year before. NULL where the history is too short. An empty table gives
    an empty result."""
    ensure_checkpoint_dir(staged.sparkSession)
    days = market_days(staged).checkpoint(eager=True)  # one row for each day
    latest = days.agg(F.max("date")).first()[0] or dt.date(1970, 1, 1)
    split = F.lit(latest - dt.timedelta(days=YEAR))
    before = days.select(F.date_add("date", YEAR).alias("date"), F.col("revenue").alias("last_year_revenue"))
    ahead = days_ahead(forecast_days(days)).withColumn("week_ahead", F.ceil(F.col("ahead") / 7))
    past = ahead.join(days.select("date", "revenue"), "date")

    known = past.where(F.col("date") <= split)
    tested = past.where(F.col("origin") >= split).join(before, "date").withColumn("forecast", predicted(fit(known)))

    def error(column: str) -> Column:
        return F.try_divide(F.sum(F.abs(F.col(column) - F.col("revenue"))), F.sum("revenue"))

    has_history = known.limit(1).count() > 0
    errors = tested.where(F.lit(has_history)).groupBy("week_ahead").agg(
        error("forecast").alias("forecast_error"), error("last_year_revenue").alias("last_year_error"))
    return (ahead.where(F.col("origin") == F.lit(latest)).withColumn("forecast_revenue", predicted(fit(past)))
            .join(before, "date", "left").join(errors, "week_ahead", "left")
            .select("date", "forecast_revenue", "last_year_revenue", "forecast_error", "last_year_error"))
