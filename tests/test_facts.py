"""Daily and weekly facts on one invented film, against hand-derived values."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marquee.operators import analytics, facts
from marquee.operators.staging import DEFAULT_AS_OF
from marquee.plans.warehouse import Warehouse

D = dt.date
# (date, revenue, theaters) of one film released on Friday 2023-03-03.
SERIES = [(D(2023, 3, 3), 1000, 10), (D(2023, 3, 4), 1500, 10), (D(2023, 3, 5), 500, 0),
          (D(2023, 3, 6), 0, 5), (D(2023, 3, 7), 1500, 5), (D(2023, 3, 13), 3000, None),
          (D(2023, 4, 3), 600, 4), (D(2023, 5, 1), 480, 2)]

# revenue_per_theater, day_over_day_change, drop_percentage, day_number, days_since_release
DAILY = [(100.0, None, -0.5, 1, 0), (150.0, 0.5, 0.666667, 2, 1), (0.0, -0.666667, 1.0, 3, 2),
         (0.0, -1.0, None, 4, 3), (300.0, None, -1.0, 5, 4), (0.0, 1.0, 0.8, 6, 10),
         (150.0, -0.8, 0.2, 7, 31), (240.0, -0.2, None, 8, 59)]

# week, revenue, theaters, days, days in theaters, per theater, week since release, change,
# change %, theater change %, drop, cumulative, run_stage, performance_category
WEEKLY = [
    (9, 3000, 6.666667, 3, 2, 450.0, 1, 3000, None, None, 0.5, 3000, "Opening Week", "Opening"),
    (10, 1500, 5.0, 2, 2, 300.0, 1, -1500, -0.5, -0.25, -1.0, 4500, "Opening Week", "Opening"),
    (11, 3000, None, 1, 0, None, 2, 1500, 1.0, None, 0.8, 7500, "Early Weeks", "Significant Drop"),
    (14, 600, 4.0, 1, 1, 150.0, 5, -2400, -0.8, None, 0.2, 8100, "Mid Run", "Stable"),
    (18, 480, 2.0, 1, 1, 240.0, 9, -120, -0.2, -0.5, None, 8580, "Late Run", "Unknown"),
]


def _r(x):
    return None if x is None else round(float(x), 6)


@pytest.fixture(scope="module")
def inputs(spark):
    staged = spark.createDataFrame(
        [(f"id{i}", d, "Harbor Lights", "harbor lights", Decimal(r), t, "Studio A")
         for i, (d, r, t) in enumerate(SERIES)],
        "id string, date date, original_title string, clean_title string, revenue decimal(18,2), "
        "theaters int, distributor string")
    movies = spark.createDataFrame([("harbor lights", "tt0000001", "k1", D(2023, 3, 3))],
                                   "clean_title string, imdb_id string, movie_key string, released_date date")
    return staged, movies


@pytest.mark.parametrize("skew_safe", [True, False])
def test_daily_metrics(spark, inputs, skew_safe):
    staged, movies = inputs
    daily = facts.fct_daily_revenues(facts.daily_matches(staged, movies), skew_safe=skew_safe)
    rows = daily.orderBy("revenue_date").collect()
    got = [(_r(r["revenue_per_theater"]), _r(r["day_over_day_change"]), _r(r["drop_percentage"]),
            r["day_number"], r["days_since_release"]) for r in rows]
    assert got == [tuple(_r(v) if isinstance(v, float) else v for v in row) for row in DAILY]


def test_weekly_metrics(spark, inputs):
    staged, movies = inputs
    weekly = facts.fct_weekly_revenues(facts.int_weekly_revenues(facts.daily_matches(staged, movies)))
    rows = weekly.orderBy("year", "week_of_year_iso").collect()
    got = [(r["week_of_year_iso"], int(r["weekly_revenue"]), _r(r["weekly_theaters"]), r["days_in_week"],
            r["days_in_theaters"], _r(r["revenue_per_theater"]), r["week_number_since_release"],
            int(r["revenue_change"]), _r(r["revenue_change_percentage"]), _r(r["theater_change_percentage"]),
            _r(r["drop_percentage"]), int(r["cumulative_revenue"]), r["run_stage"], r["performance_category"])
           for r in rows]
    assert got == [tuple(_r(v) if isinstance(v, float) else v for v in row) for row in WEEKLY]
    week10 = rows[1]
    assert week10["first_revenue_date"] == D(2023, 3, 7)


def test_shared_title_multiplies_rows(spark, inputs):
    staged, _ = inputs
    two = spark.createDataFrame([("harbor lights", "tt1", "k1", None), ("harbor lights", "tt2", "k2", None)],
                                "clean_title string, imdb_id string, movie_key string, released_date date")
    daily = facts.fct_daily_revenues(facts.daily_matches(staged.limit(1), two))
    assert daily.count() == 2
    assert daily.select("revenue_key").distinct().count() == 1


def test_unmatched_rows_are_series_per_title(spark):
    rows = [("a", D(2024, 1, 1), "x", "x", Decimal(10), 1, None), ("b", D(2024, 1, 2), "x", "x", Decimal(20), 1, None),
            ("c", D(2024, 1, 1), "y", "y", Decimal(5), 1, None), ("d", D(2024, 1, 1), None, None, Decimal(7), 1, None),
            ("e", D(2024, 1, 3), None, None, Decimal(14), 1, None)]
    staged = spark.createDataFrame(rows, "id string, date date, original_title string, clean_title string, "
                                         "revenue decimal(18,2), theaters int, distributor string")
    movies = spark.createDataFrame([], "clean_title string, imdb_id string, movie_key string, released_date date")
    got = {r["id"]: (r["day_number"], _r(r["day_over_day_change"]))
           for r in facts.fct_daily_revenues(facts.daily_matches(staged, movies)).collect()}
    assert got == {"a": (1, None), "b": (2, 1.0), "c": (1, None), "d": (1, None), "e": (2, 1.0)}


def test_weekly_totals_equal_matched_daily_totals(spark, sf0001):
    from marquee.plans.jobs import Inputs
    i = Inputs(spark, sf0001)
    daily_total = i.matches.where(F.col("imdb_id").isNotNull()).agg(F.sum("revenue")).first()[0]
    weekly_total = i.weekly.agg(F.sum("weekly_revenue")).first()[0]
    assert daily_total == weekly_total
    last_cumulative = (i.weekly.groupBy("imdb_id").agg(F.max(F.struct("year", "week_of_year_iso", "cumulative_revenue")).alias("m"))
                       .select("imdb_id", F.col("m.cumulative_revenue").alias("c")))
    lifetime = analytics.movie_lifetime_totals(i.daily_base).select("imdb_id", F.col("total_revenue").alias("c"))
    assert last_cumulative.exceptAll(lifetime).count() == 0


def test_skew_safe_series_equal_plain_window(spark, sf0001):
    from marquee.plans.jobs import Inputs
    matches = Inputs(spark, sf0001).matches
    cols = ["id", "revenue_date", "imdb_id", "clean_title", "revenue", "theaters", "day_number",
            "day_over_day_change", "drop_percentage"]
    a = facts.fct_daily_revenues(matches, skew_safe=True).select(*cols)
    b = facts.fct_daily_revenues(matches, skew_safe=False).select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_shuffle_join_path_gives_same_rows(spark, sf0001, monkeypatch):
    from marquee.operators import joins
    from marquee.plans.jobs import Inputs
    i = Inputs(spark, sf0001)
    broadcast_rows = facts.daily_matches(i.staged, i.movies)
    monkeypatch.setattr(facts, "is_small", lambda df, max_rows=0: False)
    shuffled = facts.daily_matches(i.staged, i.movies)
    assert "BroadcastHashJoin" not in shuffled._jdf.queryExecution().executedPlan().toString() or \
        spark.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"
    assert broadcast_rows.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(broadcast_rows).count() == 0
    assert joins.NULL_KEY_MARK.startswith("\u0000")


def test_daily_rows_move_without_their_hashed_keys(spark, sf0001, tmp_path):
    warehouse = Warehouse.seeded(spark, str(tmp_path), sf0001)
    warehouse.stage_all()
    warehouse.rebuild_marts()
    staged, movies = warehouse.read("stg_revenue_per_day"), warehouse.read("dim_movies")
    plan = warehouse.daily_fact(staged, movies, DEFAULT_AS_OF)._jdf.queryExecution().optimizedPlan().toString()
    assert "md5(" in plan.split("RebalancePartitions")[0] and "md5(" not in plan.split("RebalancePartitions")[1]
    matches = facts.daily_matches(staged, movies)
    longest = matches.groupBy(facts.series_name()).count().agg({"count": "max"}).first()[0]
    assert facts.has_long_series(matches, longest - 1) and not facts.has_long_series(matches, longest)
