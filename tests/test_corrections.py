"""Corrections of loaded records, what a refresh changed, and answers from stored marts."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marquee.operators import reports
from marquee.operators.analytics import movie_lifetime_totals
from marquee.plans import warehouse as wh
from marquee.plans.dashboard import Dashboard
from marquee.plans.jobs import AUDIT_TIME, ENRICHMENT_DAY, Inputs

FEED = "id string, date string, title string, revenue string, theaters string, distributor string"


@pytest.fixture()
def warehouse(spark, sf0001, tmp_path):
    built = wh.Warehouse.seeded(spark, str(tmp_path), sf0001)
    built.stage_all(AUDIT_TIME)
    built.rebuild_marts(AUDIT_TIME)
    return built


def assert_equal(a, b):
    b = b.select(a.columns)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_corrections_restate_staging_and_facts(spark, sf0001, warehouse):
    """Made-up corrections: a new amount, a title that no film has, and two versions
    that disagree, next to those in the feed."""
    rows = warehouse.read(wh.RAW).where("id is not null and title is not null").orderBy("date", "id").limit(3).collect()
    made = [(rows[0]["id"], f" {rows[0]['date']} ", rows[0]["title"], "77.10", "2", None),
            (rows[1]["id"], str(rows[1]["date"]), "No Such Film At All", "5", "1", "Some Pictures"),
            (rows[2]["id"], str(rows[2]["date"]), rows[2]["title"], "8", "1", "Some Pictures"),
            (rows[2]["id"], str(rows[2]["date"]), rows[2]["title"], "9", "1", "Some Pictures"),
            (rows[2]["id"], str(rows[2]["date"]), rows[2]["title"], "9", "1", "Some Pictures"),
            ("unknown-record", str(rows[2]["date"]), rows[2]["title"], "9", "1", "Some Pictures")]
    feed = Inputs(spark, sf0001).table("revenue_feed").select("id", "date", "title", "revenue", "theaters", "distributor") \
        .unionByName(spark.createDataFrame(made, FEED))
    before, log, raw_rows = defaultdict(list), warehouse.read(wh.LOG).collect(), warehouse.read(wh.RAW).count()
    for r in warehouse.read(wh.STAGED).collect():
        before[r["id"], r["date"]].append(r["revenue"])
    total = sum(v for values in before.values() for v in values if v is not None)

    report = {(r["id"], r["date"]): r for r in warehouse.load_corrections(feed).collect()}
    for row, number, after in zip(rows, (1, 1, 2), ("77.10", "5", "9"), strict=True):
        found = report[row["id"], row["date"]]
        assert found["corrections"] >= number and (found["corrections"] > number or found["revenue_after"] == Decimal(after))
    for key, r in report.items():
        known = [v for v in before[key] if v is not None]
        assert r["revenue_before"] == (sum(known) if known else None)
    assert not any(key[0] == "unknown-record" for key in report)
    assert warehouse.read(wh.RAW).count() == raw_rows + sum(r["corrections"] for r in report.values())
    assert warehouse.read(wh.LOG).collect() == log

    staged = warehouse.read(wh.STAGED)
    changed = sum((r["revenue_after"] or 0) - (r["revenue_before"] or 0) for r in report.values())
    assert staged.agg(F.sum("revenue")).first()[0] == total + changed
    assert staged.where(F.col("id").isin([r["id"] for r in rows])).count() >= 3
    facts = {name: warehouse.read(name) for name in (wh.FCT_DAILY, wh.FCT_WEEKLY, wh.DIM_DISTRIBUTORS)}
    warehouse.rebuild_marts(AUDIT_TIME)
    for name, fact in facts.items():
        assert_equal(fact, warehouse.read(name))
    assert warehouse.load_corrections(feed).count() == 0


def test_refresh_report_adds_up(spark, sf0001, warehouse):
    i = Inputs(spark, sf0001)
    before = warehouse.read(wh.DIM_MOVIES), warehouse.read(wh.FCT_DAILY)
    found = {r["imdb_id"]: r for r in warehouse.refresh_with_report(
        i.table("revenue_feed"), i.table("lookup_replies"), ENRICHMENT_DAY).collect()}
    states = []
    for movies, daily in (before, (warehouse.read(wh.DIM_MOVIES), warehouse.read(wh.FCT_DAILY))):
        earned = {r["imdb_id"]: r["total_revenue"] for r in movie_lifetime_totals(daily).collect()}
        films = movies.drop("movie_key", "last_updated").collect()
        states.append({r["imdb_id"]: (tuple(r), earned.get(r["imdb_id"])) for r in films})
    old, new = states
    expected = {film: ("added" if film not in old else "removed" if film not in new else "changed",
                       old[film][0] != new[film][0] if film in old and film in new else None,
                       old.get(film, (None, None))[1], new.get(film, (None, None))[1])
                for film in old.keys() | new.keys() if old.get(film) != new.get(film)}
    assert expected and {film: tuple(r)[1:] for film, r in found.items()} == expected


def test_dashboard_answers_from_stored_marts(spark, warehouse):
    session = Dashboard(warehouse)
    title = "It's a \"Film\" \\ 100%"  # made up, to hold characters that need care in a filter
    session.movies = session.movies.withColumn("title", F.when(
        F.col("imdb_id") == session.daily.where("imdb_id is not null").first()["imdb_id"], title).otherwise(F.col("title")))
    assert session.answer("movie_daily_series", title).count() > 0
    assert session.answer("movie_weekly_series", title).where(F.col("title") != title).count() == 0

    session = Dashboard(warehouse)
    answers = session.summary().collect()
    feed = spark.createDataFrame([("new-row", str(dt.date(2031, 1, 1)), "Some Film", "900", "3", "Some Pictures")], FEED)
    assert warehouse.load_feed(feed).count() == 1
    assert Dashboard(warehouse).summary().collect() == answers
    found = {(r["report"], r["choice"]): r for r in answers}
    top = reports.top_movies(session.daily, session.movies).collect()
    assert len(found) == len(answers) == 8 + 16 + 2 * len(top)
    assert found["top_movies", "all_time 10"]["revenue"] == sum(r["total_revenue"] or 0 for r in top)
    with pytest.raises(ValueError):
        session.answer("no_report", "any")
