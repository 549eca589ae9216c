"""Reports that promise an order return their rows in it."""

import pytest

from marquee.plans import jobs


@pytest.mark.parametrize("report, keys", [
    ("movie_titles", ["title"]), ("movie_daily_series", ["title", "revenue_date"]),
    ("movie_weekly_series", ["title", "year", "week_of_year_iso"])])
def test_series_are_sorted(spark, sf0001, report, keys):
    rows = [tuple(r[k] for k in keys) for r in getattr(jobs, report)(spark, sf0001).collect()]
    assert len(rows) > 10 and rows == sorted(rows)
