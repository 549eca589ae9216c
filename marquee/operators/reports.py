"""Dashboard reports over the marts.

Period reports anchor on the latest revenue day in the daily fact, not on the
clock. The anchor is collected as one scalar so the period bound becomes a
literal filter that reaches the scan (and prunes month partitions of a stored
fact).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.joins import broadcast_if_small
from marquee.operators.ranking import top_k

TOP_MOVIES = 10
TOP_DISTRIBUTORS = 10
LEADERBOARD_SIZE = 20

# Trend periods in days ('all' is unbounded) and distributor tier filters.
TREND_PERIODS = ["30", "90", "365", "all"]
TREND_TIERS = ["any", "Major", "Medium", "Minor"]


def report_date_range(daily: DataFrame) -> DataFrame:
    return daily.agg(F.min("revenue_date").alias("earliest_date"),
                     F.max("revenue_date").alias("latest_date"))


def latest_day(daily: DataFrame) -> dt.date | None:
    return report_date_range(daily).first()["latest_date"]


def _period_start(latest: dt.date, period: str) -> dt.date | None:
    if period == "week":
        return latest - dt.timedelta(days=7)
    if period == "month":
        return latest.replace(day=1)
    if period == "year":
        try:
            return latest.replace(year=latest.year - 1)
        except ValueError:  # 29 February maps to 28 February
            return latest.replace(year=latest.year - 1, day=28)
    return None


def in_period(daily: DataFrame, start: dt.date | None, end: dt.date) -> DataFrame:
    """Rows with revenue_date in [start, end]; on a stored fact partitioned by
    revenue month the same bound is put on the month so whole partitions are
    skipped."""
    rows = daily.where(F.col("revenue_date") <= F.lit(end))
    if start is not None:
        rows = rows.where(F.col("revenue_date") >= F.lit(start))
    if "revenue_month" in daily.columns:
        rows = rows.where(F.col("revenue_month") <= F.lit(end.replace(day=1)))
        if start is not None:
            rows = rows.where(F.col("revenue_month") >= F.lit(start.replace(day=1)))
    return rows


def top_movies(daily: DataFrame, movies: DataFrame, period: str = "all",
               k: int = TOP_MOVIES) -> DataFrame:
    """Film titles with the highest revenue over a period ending on the latest
    revenue day: 'week' (8 days), 'month' (month to date), 'year' (12 calendar
    months) or 'all'. Films sharing a title merge."""
    rows = daily.where(F.col("imdb_id").isNotNull())
    if period != "all":
        latest = latest_day(daily)
        if latest is None:
            rows = rows.where(F.lit(False))
        else:
            rows = in_period(rows, _period_start(latest, period), latest)
    titles = broadcast_if_small(movies.select("imdb_id", "title"))
    totals = (rows.select("imdb_id", "revenue").join(titles, "imdb_id")
              .groupBy("title").agg(F.sum("revenue").cast("decimal(38,2)").alias("total_revenue")))
    ranked = top_k(totals, [F.col("total_revenue").desc_nulls_last(), F.col("title").asc()], k)
    return ranked.select("rank", "title", "total_revenue")


def revenue_trend(daily: DataFrame, distributors: DataFrame, periods=TREND_PERIODS,
                  tiers=TREND_TIERS) -> DataFrame:
    """Daily market revenue and plain mean revenue per theater, one block per
    (period, tier). Rows need a distributor known to the dimension; films
    without metadata stay.

    One aggregation per (day, tier) feeds every block, so the fact is scanned
    once whatever the number of blocks.
    """
    latest = latest_day(daily)
    if latest is not None and "all" not in periods:
        daily = in_period(daily, latest - dt.timedelta(days=max(int(p) for p in periods)), latest)
    cats = broadcast_if_small(distributors.select("distributor", F.col("distributor_category").alias("tier")))
    per_tier = (daily.select("revenue_date", "distributor", "revenue", "revenue_per_theater")
                .join(cats, "distributor")
                .groupBy("revenue_date", "tier")
                .agg(F.sum("revenue").alias("rev"), F.sum("revenue_per_theater").alias("rpt_sum"),
                     F.count("revenue_per_theater").alias("rpt_n")))
    wanted = [t for t in tiers if t != "any"]
    blocks_by_tier = per_tier.withColumn(
        "tier_block", F.explode(F.array(*([F.lit("any")] if "any" in tiers else []), F.col("tier"))))
    blocks_by_tier = blocks_by_tier.where(F.col("tier_block").isin(list(tiers)))
    if not wanted:
        blocks_by_tier = blocks_by_tier.where(F.col("tier_block") == "any")
    by_day = (blocks_by_tier.groupBy("tier_block", "revenue_date")
              .agg(F.sum("rev").cast("decimal(38,2)").alias("daily_revenue"),
                   (F.sum("rpt_sum") / F.sum("rpt_n")).alias("avg_revenue_per_theater")))
    if latest is None:
        bounds = [(p, None) for p in periods]
    else:
        bounds = [(p, None if p == "all" else latest - dt.timedelta(days=int(p))) for p in periods]
    period_col = F.explode(F.array(*[
        F.when(F.lit(start is None) | (F.col("revenue_date") >= F.lit(start)), F.lit(p))
        for p, start in bounds]))
    return (by_day.select(period_col.alias("days"), F.col("tier_block").alias("tier"),
                          "revenue_date", "daily_revenue", "avg_revenue_per_theater")
            .where(F.col("days").isNotNull()))


def distributor_totals(daily: DataFrame, distributors: DataFrame) -> DataFrame:
    """Revenue and distinct films per distributor, over rows with a film and a
    distributor known to the dimension."""
    known = broadcast_if_small(distributors.select("distributor"))
    return (daily.where(F.col("imdb_id").isNotNull()).join(known, "distributor")
            .groupBy("distributor")
            .agg(F.sum("revenue").cast("decimal(38,2)").alias("total_revenue"),
                 F.count_distinct("imdb_id").cast("long").alias("movie_count")))


def top_distributors(daily: DataFrame, distributors: DataFrame, k: int = TOP_DISTRIBUTORS) -> DataFrame:
    ranked = top_k(distributor_totals(daily, distributors),
                   [F.col("total_revenue").desc_nulls_last(), F.col("distributor").asc()], k)
    return ranked.select("rank", "distributor", "total_revenue", "movie_count")


def distributor_share(daily: DataFrame, distributors: DataFrame, k: int = TOP_DISTRIBUTORS) -> DataFrame:
    """Each top distributor's share of the top group's combined revenue (k rows)."""
    top = top_distributors(daily, distributors, k)
    whole = Window.partitionBy()
    return top.select("distributor", "total_revenue",
                      (F.col("total_revenue").cast("double")
                       / F.sum(F.col("total_revenue").cast("double")).over(whole)).alias("share"))


def distributor_leaderboard(distributors: DataFrame, k: int = LEADERBOARD_SIZE) -> DataFrame:
    ranked = top_k(distributors, [F.col("total_revenue").desc_nulls_last(), F.col("distributor").asc()], k)
    return ranked.select("rank", "distributor", "total_movies", "first_appearance_date",
                         "last_appearance_date", "total_revenue", "avg_revenue_per_movie",
                         "distributor_category")


def movie_titles(movies: DataFrame) -> DataFrame:
    return movies.where(F.col("title").isNotNull()).select("title").distinct().orderBy("title")


def _with_film(daily: DataFrame, movies: DataFrame, columns: list[str]) -> DataFrame:
    films = broadcast_if_small(movies.select("imdb_id", *columns))
    return daily.where(F.col("imdb_id").isNotNull()).join(films, "imdb_id")


def movie_summary(daily: DataFrame, movies: DataFrame, title: str | None = None) -> DataFrame:
    """Per (title, year, director, rating, release day): total revenue, mean
    theaters and best day. ``title`` filters to one title."""
    keys = ["title", "year", "director", "imdb_rating", "released_date"]
    film_cols = [c for c in keys if c != "released_date"] + ["released_date"]
    rows = _with_film(daily.drop("released_date") if "released_date" in daily.columns else daily,
                      movies, film_cols)
    if title is not None:
        rows = rows.where(F.col("title") == F.lit(title))
    return rows.groupBy(*keys).agg(
        F.sum("revenue").cast("decimal(38,2)").alias("total_revenue"),
        F.avg(F.col("theaters").cast("double")).alias("avg_theaters"),
        F.max("revenue").alias("max_daily_revenue"))


def movie_daily_series(daily: DataFrame, movies: DataFrame, title: str | None = None) -> DataFrame:
    rows = _with_film(daily, movies, ["title"])
    if title is not None:
        rows = rows.where(F.col("title") == F.lit(title))
    return (rows.select("title", "revenue_date", "revenue", "theaters", "revenue_per_theater")
            .orderBy("title", "revenue_date"))


def movie_weekly_series(weekly: DataFrame, movies: DataFrame, title: str | None = None) -> DataFrame:
    films = broadcast_if_small(movies.select("imdb_id", "title"))
    rows = weekly.join(films, "imdb_id")
    if title is not None:
        rows = rows.where(F.col("title") == F.lit(title))
    return (rows.select("title", "year", "week_of_year_iso", "weekly_revenue", "weekly_theaters",
                        "week_start_date", "week_end_date", "revenue_change_percentage",
                        "drop_percentage", "run_stage", "performance_category",
                        "cumulative_revenue")
            .orderBy("title", "year", "week_of_year_iso"))
