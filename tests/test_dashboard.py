"""Reports over stored marts."""

from pyspark.sql import functions as F

from marquee.plans import jobs


def test_stored_reports_equal_the_single_reports(spark, sf0001):
    got = {r["report"]: r for r in jobs.dashboard_refresh(spark, sf0001).collect()}
    assert len(got) == 14
    for name, column in [("top_movies_last_month", "total_revenue"), ("revenue_trend", "daily_revenue"),
                         ("top_distributors", "total_revenue"), ("distributor_leaderboard", "total_revenue"),
                         ("movie_summary", "total_revenue"), ("movie_daily_series", "revenue"),
                         ("movie_weekly_series", "weekly_revenue")]:
        alone = getattr(jobs, name)(spark, sf0001)
        want = alone.agg(F.count("*"), F.sum(column).cast("decimal(38,2)")).first()
        assert tuple(got[name])[1:] == tuple(want), name
    assert got["movie_titles"]["revenue"] is None and got["quality_report"]["row_count"] > 30
