"""Approximate queries against exact answers computed by brute force."""

import math

from pyspark.sql import functions as F

from marquee.operators import analytics
from marquee.plans.jobs import Inputs


def test_distinct_titles_within_bounds(spark, sf001):
    staged = Inputs(spark, sf001).staged
    approx = {r[0]: r[1] for r in analytics.approx_distinct_titles_by_distributor(staged).collect()}
    exact = {r[0]: r[1] for r in staged.where(F.col("distributor").isNotNull() & F.col("clean_title").isNotNull())
             .groupBy("distributor").agg(F.count_distinct("clean_title")).collect()}
    assert set(approx) == set(exact)
    for name, n in exact.items():
        if n < 100:
            assert approx[name] == n, name
        else:
            assert abs(approx[name] - n) <= 0.05 * n, name


def test_distinct_sketch_on_many_values(spark):
    rows = spark.range(200000).select(F.lit("d").alias("distributor"),
                                      (F.col("id") % 50000).cast("string").alias("clean_title"),
                                      F.col("id").cast("string").alias("original_title"))
    got = analytics.approx_distinct_titles_by_distributor(rows).first()["titles"]
    assert abs(got - 50000) <= 0.05 * 50000


def test_quantile_ranks_within_one_percent(spark, sf001):
    weekly = Inputs(spark, sf001).weekly
    got = {r["run_stage"]: r for r in analytics.approx_weekly_revenue_quantiles(weekly).collect()}
    values = {}
    for r in weekly.where(F.col("weekly_revenue").isNotNull()).select("run_stage", "weekly_revenue").collect():
        values.setdefault(r[0], []).append(float(r[1]))
    for stage, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[stage]["film_weeks"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90")]:
            target = math.ceil(q * n)
            v = got[stage][col]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (stage, col)
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n), (stage, col)


def test_holdover_median_is_a_true_median(spark, sf001):
    i = Inputs(spark, sf001)
    got = {r["release_month"]: r for r in analytics.holdover_by_release_month(i.weekly, i.movies).collect()}
    films = {r["imdb_id"]: r["released_date"].month for r in i.movies.where(F.col("released_date").isNotNull()).collect()}
    values = {}
    for r in i.weekly.where((F.col("week_number_since_release") > 1) & (F.col("previous_week_revenue") > 0)).collect():
        if r["imdb_id"] in films and r["weekly_revenue"] is not None:
            values.setdefault(films[r["imdb_id"]], []).append(float(r["weekly_revenue"]) / float(r["previous_week_revenue"]))
    assert set(got) == set(values)
    for month, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[month]["film_weeks"] == n
        ranks = [k + 1 for k, v in enumerate(vals) if abs(v - got[month]["median_holdover"]) < 1e-12]
        assert ranks and min(abs(r - math.ceil(0.5 * n)) for r in ranks) <= max(1, 0.01 * n)
