"""The market forecast on made-up markets, and on the given tables."""

import datetime as dt
import math

import numpy as np
import pytest

from marquee.operators.market_forecast import HORIZON, market_revenue_forecast
from marquee.plans.jobs import Inputs

SCHEMA = "clean_title string, date date, revenue double"


def made_up_market(n_days, growth=0.0):
    """Revenue with a weekly and a yearly rhythm and steady growth."""
    for k in range(n_days):
        day = dt.date(2019, 1, 1) + dt.timedelta(days=k)
        week = (1.0, 0.8, 0.8, 0.9, 2.0, 3.0, 2.5)[day.weekday()]
        yield day, 1e5 * week * math.exp(0.4 * math.sin(2 * math.pi * day.timetuple().tm_yday / 365.25) + growth * k)


def test_forecast_follows_week_season_and_growth(spark):
    truth = dict(made_up_market(1500, growth=0.001))
    days = sorted(truth)
    random = np.random.default_rng(3)
    rows = [(f"film {k // 30}", day, truth[day] * float(random.lognormal(0, 0.05))) for k, day in enumerate(days[:-HORIZON])]
    found = market_revenue_forecast(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r["date"] for r in found) == days[-HORIZON:]
    for r in found:
        assert r["forecast_revenue"] == pytest.approx(truth[r["date"]], rel=0.15)
        assert r["forecast_error"] < 0.1 < r["last_year_error"]


def test_short_histories(spark):
    assert market_revenue_forecast(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, dt.date(2020, 1, 1), None), ("t", dt.date(2020, 1, 3), 5.0), ("t", dt.date(2020, 1, 3), -9.0)]
    found = market_revenue_forecast(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == HORIZON and all(r["forecast_revenue"] >= 0 and r["forecast_error"] is None for r in found)


def test_forecast_beats_last_year(spark, sf001):
    found = market_revenue_forecast(Inputs(spark, sf001).staged).collect()
    assert len(found) == HORIZON
    assert np.mean([r["forecast_error"] for r in found]) < np.mean([r["last_year_error"] for r in found])
