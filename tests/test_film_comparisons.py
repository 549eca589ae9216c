"""Comparable films, title suggestions, the weekly chart and period summaries
against plain-Python versions."""

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.operators import analytics, comparable, suggestions, summaries
from marquee.plans.jobs import Inputs

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def inputs(spark, sf001):
    return Inputs(spark, sf001)


@pytest.fixture(scope="module")
def daily(inputs):
    return inputs.daily_base.select("imdb_id", "clean_title", "revenue_date", "released_date", "days_since_release", "revenue").cache()


def plain_comparisons(rows):
    latest, films = max(r["revenue_date"] for r in rows), defaultdict(list)
    for r in rows:
        if r["imdb_id"] and r["released_date"]:
            films[r["imdb_id"]].append(r)

    def opening(film, span):
        known = [r["revenue"] for r in films[film] if 0 <= r["days_since_release"] <= span and r["revenue"] is not None]
        return sum(known) if known else None

    last = {f: max((r["revenue_date"] for r in held if (r["revenue"] or 0) > 0), default=None) for f, held in films.items()}
    out = []
    for film in films:
        if last[film] and last[film] >= latest - 7 * DAY:
            span = min(6, (latest - films[film][0]["released_date"]).days)
            own = opening(film, span)
            if own is None:
                continue
            others = [(abs(opening(f, span) - own), f) for f in films
                      if last[f] and last[f] < latest - 7 * DAY and opening(f, span) is not None]
            out += [(film, rank, f, own, opening(f, span), sum(r["revenue"] or 0 for r in films[f]))
                    for rank, (_, f) in enumerate(sorted(others)[:5], 1)]
    return sorted(out)


def test_comparable_films_equal_a_plain_search(spark, daily):
    found = sorted(map(tuple, comparable.comparable_films(daily).collect()))
    assert found == plain_comparisons(daily.collect()) and found


def test_comparable_films_with_many_ties(spark):
    random, latest = np.random.default_rng(1), dt.date(2023, 12, 31)
    rows = []
    for k in range(400):  # made-up films, of which a fifth still runs
        released = latest - int(random.integers(0, 9) if k % 5 == 0 else random.integers(30, 900)) * DAY
        for day in range(int(random.integers(1, 9))):
            amount = [None, 0, -3, 1, 1, 2, 5, 100][int(random.integers(0, 8))]
            if released + day * DAY <= latest:
                rows.append((f"tt{k:04}", f"t{k}", released + day * DAY, released, day, amount))
    table = spark.createDataFrame(rows, "imdb_id string, clean_title string, revenue_date date, released_date date, "
                                        "days_since_release long, revenue int").withColumn("revenue", F.col("revenue").cast("decimal(18,2)"))
    assert sorted(map(tuple, comparable.comparable_films(table).collect())) == plain_comparisons(table.collect())


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(before + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def close(a, b):
    distance = edit_distance(a, b)
    same = [c for c in a if c in "0123456789"] == [c for c in b if c in "0123456789"]
    return distance if same and distance <= min(3, max(len(a), len(b)) // 5) else None


def test_suggestions_overlook_no_close_film(inputs):
    unmatched, films = analytics.unmatched_titles(inputs.staged, inputs.movies).collect(), inputs.movies.collect()
    expected = []
    for title in unmatched:
        near = []
        for film in films:
            distance = close(title["clean_title"], film["clean_title"]) if film["clean_title"] is not None else None
            if distance is not None:
                days = abs((film["released_date"] - title["first_date"]).days) if film["released_date"] else math.inf
                near.append((distance, days, film["imdb_id"], film["title"]))
        expected += [(title["clean_title"], rank, film, name, distance, title["total_revenue"])
                     for rank, (distance, _, film, name) in enumerate(sorted(near)[:5], 1)]
    found = suggestions.film_match_suggestions(analytics.unmatched_titles(inputs.staged, inputs.movies), inputs.movies)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_close_titles_that_all_begin_alike(spark, monkeypatch):
    monkeypatch.setattr(suggestions, "PART_TITLES", 20)
    random = np.random.default_rng(2)
    ends = ["".join(random.choice(list("abé 12"), int(random.integers(0, 9)))) for _ in range(500)]
    films = sorted({"the long " + e for e in ends[:300]} | {e for e in ends[:100]})
    titles = sorted({"the long " + e for e in ends[300:]} | {e[:-1] + "x" for e in ends[300:] if e})
    pairs = suggestions.close_titles(*(spark.createDataFrame([(t,) for t in side], "title string") for side in (titles, films)))
    expected = {(t, f, close(t, f)) for t in titles for f in films if close(t, f) is not None and (t != f or len(t) > 4)}
    found = set(map(tuple, pairs.collect()))
    assert {p for p in found if p[2]} == {p for p in expected if p[2]} and len(found) > 100


def test_weekly_chart_equals_a_plain_version(inputs, daily):
    revenue, expected = defaultdict(int), []
    for r in daily.collect():
        if r["imdb_id"]:
            revenue[r["revenue_date"] - r["revenue_date"].weekday() * DAY, r["imdb_id"]] += r["revenue"] or 0
    titles, ranks = {r["imdb_id"]: r["title"] for r in inputs.movies.collect()}, defaultdict(dict)
    for week in sorted({w for w, _ in revenue}):
        films = sorted((-total, film) for (w, film), total in revenue.items() if w == week and total > 0)
        for rank, (total, film) in enumerate(films, 1):
            before = ranks[film].get(week - 7 * DAY)
            ranks[film][week] = rank
            to_date = sum(t for (w, f), t in revenue.items() if f == film and w <= week)
            expected.append((week, rank, film, titles[film], -total, before, len(ranks[film]), min(ranks[film].values()), to_date))
    found = analytics.weekly_film_chart(inputs.daily_base, inputs.movies)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_summaries_answer_any_period(spark, daily, tmp_path):
    summaries.day_summaries(daily).write.parquet(str(tmp_path / "days"))
    days, rows = spark.read.parquet(str(tmp_path / "days")), daily.collect()
    assert days.count() == len({r["revenue_date"] for r in rows})

    def check(answer, start, end):
        held = [r for r in rows if start <= r["revenue_date"] <= end]
        known = sorted(float(r["revenue"]) for r in held if r["revenue"] is not None)
        titles = len({r["clean_title"] for r in held} - {None})
        assert answer["row_count"] == len(held)
        assert answer["revenue"] == (sum(r["revenue"] for r in held if r["revenue"] is not None) if known else None)
        assert abs(answer["titles"] - titles) <= 0.05 * titles
        for share, value in ((0.5, answer["median_revenue"]), (0.9, answer["p90_revenue"])):
            place = math.ceil(share * len(known))
            low, high = (np.searchsorted(known, value, side) for side in ("left", "right"))
            assert low + 1 - 0.02 * len(known) <= place <= high + 0.02 * len(known)

    answers = summaries.period_summaries(days).collect()
    months = sorted({r["revenue_date"].replace(day=1) for r in rows})
    assert sorted((r["span"], r["month"]) for r in answers) == [(s, m) for s in ("month", "trailing_year") for m in months]
    for r in answers:
        end = (r["month"] + 31 * DAY).replace(day=1) - DAY
        start = r["month"] if r["span"] == "month" else (end + DAY).replace(year=(end + DAY).year - 1)
        check(r, start, end)
    for start, end in ((dt.date(2019, 3, 5), dt.date(2019, 3, 5)), (dt.date(2016, 2, 29), dt.date(2022, 7, 11))):
        check(summaries.any_period(days, start, end).first(), start, end)


def test_summaries_without_revenue(spark):
    rows = spark.createDataFrame([(dt.date(2020, 1, 1), None, None), (dt.date(2020, 2, 1), "t", None)],
                                 "revenue_date date, clean_title string, revenue decimal(18,2)")
    found = summaries.period_summaries(summaries.day_summaries(rows)).collect()
    assert {(r["span"], r["month"].month, r["row_count"], r["titles"], r["revenue"], r["median_revenue"]) for r in found} == {
        ("month", 1, 1, 0, None, None), ("month", 2, 1, 1, None, None),
        ("trailing_year", 1, 1, 0, None, None), ("trailing_year", 2, 2, 1, None, None)}


def test_titles_are_compared_by_many_tasks(spark):
    """Few titles fit into one task, their many parts may not."""
    titles = spark.createDataFrame([(f"some long title {k}",) for k in range(500)], "title string").distinct()
    tasks = suggestions.asked_parts(titles).groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 100 and max(r["count"] for r in tasks) < sum(r["count"] for r in tasks) / 20
