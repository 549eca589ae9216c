"""Answering the dashboard's choices one at a time from stored marts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators import reports
from marquee.plans import warehouse as wh

TOP_PERIODS = {"last_week": "week", "last_month": "month", "last_year": "year", "all_time": "all"}
TOP_SIZES = (10, 20)
REVENUE_COLUMNS = {"top_movies": "total_revenue", "revenue_trend": "daily_revenue",
                   "movie_daily_series": "revenue", "movie_weekly_series": "weekly_revenue"}


class Dashboard:
    """The marts as they are stored when the session begins; nothing is built, and
    later loads show only in a session begun after the next rebuild."""

    def __init__(self, warehouse: wh.Warehouse):
        self.spark = warehouse.spark
        self.movies, self.distributors, self.daily, self.weekly = (
            warehouse.read(name) for name in (wh.DIM_MOVIES, wh.DIM_DISTRIBUTORS, wh.FCT_DAILY, wh.FCT_WEEKLY))

    def answer(self, report: str, choice: str) -> DataFrame:
        """One report for one choice: a period and the number of rows ('last_week
        10'), days and tier ('30 any'), or a film's title as it is."""
        if report == "top_movies":
            period, size = choice.split()
            return reports.top_movies(self.daily, self.movies, TOP_PERIODS[period], int(size))
        if report == "revenue_trend":
            days, tier = choice.split()
            return reports.revenue_trend(self.daily, self.distributors, [days], [tier])
        if report == "movie_daily_series":
            return reports.movie_daily_series(self.daily, self.movies, choice)
        if report == "movie_weekly_series":
            return reports.movie_weekly_series(self.weekly, self.movies, choice)
        raise ValueError(f"no such report: {report}")

    def choices(self) -> list[tuple[str, str]]:
        """Every choice on offer; of the films, those with the highest revenue of all time."""
        top = [row["title"] for row in reports.top_movies(self.daily, self.movies).collect() if row["title"] is not None]
        return [*[("top_movies", f"{period} {size}") for period in TOP_PERIODS for size in TOP_SIZES],
                *[("revenue_trend", f"{days} {tier}") for days in reports.TREND_PERIODS for tier in reports.TREND_TIERS],
                *[(report, title) for report in ("movie_daily_series", "movie_weekly_series") for title in top]]

    def summary(self) -> DataFrame:
        """Each choice answered on its own: how many rows it has and their revenue."""
        def totals(report: str, choice: str) -> tuple:
            return tuple(self.answer(report, choice).agg(F.count("*"), F.sum(REVENUE_COLUMNS[report]).cast("decimal(38,2)")).first())

        return self.spark.createDataFrame([(*choice, *totals(*choice)) for choice in self.choices()],
                                          "report string, choice string, row_count long, revenue decimal(38,2)")
