"""Lifetime revenue forecast of films still in release.

A film is judged by its revenue over the days that it has had, 14 at most. For
each such number of days a log-log least-squares line

    log(lifetime revenue) = a + b * log(revenue over the first days)

is fitted on films whose runs have ended (no revenue for ``ended_after_days``
before the latest revenue day), cut to the same days. So a film in its third day
is compared with the first three days of others, not with their first fortnight.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.joins import broadcast_if_small
from marquee.sources.tables import ensure_checkpoint_dir

EARLY_DAYS = 14
ENDED_AFTER_DAYS = 30


def film_runs(daily: DataFrame, early_days: int = EARLY_DAYS) -> DataFrame:
    """Per film: first and last revenue day, revenue to date, and ``early``, its
    revenue over the first 1, 2, ... ``early_days`` days. Rows are summed by day
    first, so a film holds at most one value for each day of its run."""
    by_day = (daily.where("imdb_id IS NOT NULL AND revenue_date IS NOT NULL").groupBy("imdb_id", "revenue_date")
              .agg(F.sum("revenue").cast("decimal(38,2)").alias("revenue")))
    films = by_day.groupBy("imdb_id").agg(
        F.min("revenue_date").alias("first_date"), F.max("revenue_date").alias("last_date"),
        F.sum("revenue").cast("decimal(38,2)").alias("revenue_to_date"),
        F.collect_list(F.struct("revenue_date", "revenue")).alias("_days"))
    early = [F.expr(f"""aggregate(filter(_days, d -> d.revenue_date < date_add(first_date, {k})),
                        cast(0 AS decimal(38,2)),
                        (total, d) -> cast(total + coalesce(d.revenue, 0) AS decimal(38,2)))""")
             for k in range(1, early_days + 1)]
    return films.withColumn("early", F.array(*early)).drop("_days")


def fit_log_lines(ended: DataFrame) -> DataFrame:
    """One line for each number of days: days, training_films, slope, intercept.
    Films without positive revenue take no part; where all films earned the same,
    the slope is 1."""
    points = (ended.select("revenue_to_date", F.posexplode("early").alias("_at", "early_revenue"))
              .where("early_revenue > 0 AND revenue_to_date > 0")
              .select((F.col("_at") + 1).alias("days"), F.log(F.col("early_revenue").cast("double")).alias("x"),
                      F.log(F.col("revenue_to_date").cast("double")).alias("y")))
    return (points.groupBy("days")
            .agg(F.count("*").alias("training_films"), F.avg("x").alias("_x"), F.avg("y").alias("_y"),
                 F.coalesce(F.regr_slope("y", "x"), F.lit(1.0)).alias("slope"))
            .select("days", "training_films", "slope", (F.col("_y") - F.col("slope") * F.col("_x")).alias("intercept")))


def predict(films: DataFrame, lines: DataFrame) -> DataFrame:
    """``films`` with ``days`` observed, early_revenue over them and the forecast,
    never less than what a film has earned already. ``lines`` has one row for each
    number of days."""
    early = F.col("early_revenue").cast("double")
    fitted = F.when(early > 0, F.exp(F.col("intercept") + F.col("slope") * F.log(early)))
    return (films.withColumn("early_revenue", F.element_at("early", F.col("days")))
            .join(F.broadcast(lines), "days", "left")
            .withColumn("forecast_lifetime_revenue", F.greatest(fitted, F.col("revenue_to_date").cast("double"))))


def lifetime_revenue_forecast(daily: DataFrame, movies: DataFrame, early_days: int = EARLY_DAYS,
                              ended_after_days: int = ENDED_AFTER_DAYS) -> DataFrame:
    """Forecast lifetime revenue of every current film (revenue within
    ``ended_after_days`` of the latest day), trained on ended films.

    The per-film summary is read three times (latest day, fit, forecast), so it
    is checkpointed once to the shared checkpoint folder (one row per film)
    instead of recomputing the daily rows."""
    ensure_checkpoint_dir(daily.sparkSession)
    runs = film_runs(daily, early_days).checkpoint(eager=True)
    latest = runs.agg(F.max("last_date")).first()[0] or dt.date(1970, 1, 1)
    cut = F.lit(latest - dt.timedelta(days=ended_after_days))
    lines = fit_log_lines(runs.where(F.col("last_date") < cut))
    days = F.least(F.datediff(F.lit(latest), "first_date") + 1, F.lit(early_days))
    current = runs.where(F.col("last_date") >= cut).withColumn("days", days)
    titles = broadcast_if_small(movies.select("imdb_id", "title"))
    return (predict(current, lines).join(titles, "imdb_id", "left")
            .select("imdb_id", "title", "first_date", "last_date", F.col("days").alias("observed_days"),
                    "early_revenue", "revenue_to_date", "forecast_lifetime_revenue",
                    F.coalesce("training_films", F.lit(0)).alias("training_films"), "intercept", "slope"))
