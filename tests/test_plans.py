"""Shapes of the physical plans that matter at scale."""

import datetime as dt

from marquee.operators import ingest, reports
from marquee.plans import jobs
from marquee.plans import warehouse as wh
from marquee.sources.tables import new_run_folder


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_workers_in_marts(spark, sf0001):
    i = jobs.Inputs(spark, sf0001)
    for df in [i.staged, i.movies, i.daily, i.weekly]:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan


def test_weekly_fact_uses_one_window_sort(spark, sf0001):
    plan = _plan(jobs.Inputs(spark, sf0001).weekly)
    assert plan.count("Window [") <= 2


def test_load_pushes_date_bound_to_raw_scan(spark, sf0001):
    i = jobs.Inputs(spark, sf0001)
    batch = ingest.new_feed_rows(i.table("revenue_feed"), i.table("revenue_landed"), dt.date(2023, 12, 1))
    plan = _plan(batch)
    assert "PushedFilters: [IsNotNull(date), GreaterThan(date,2023-12-01)" in plan


def test_period_report_prunes_month_partitions(spark, sf0001):
    warehouse = wh.Warehouse.seeded(spark, new_run_folder(spark, "test-plans"), sf0001)
    warehouse.stage_all()
    warehouse.build_daily()
    daily = warehouse.tables.read(wh.FCT_DAILY)
    top = reports.top_movies(daily, warehouse.tables.read(wh.DIM_MOVIES), "week")
    plan = _plan(top)
    assert "PartitionFilters: [isnotnull(revenue_month" in plan
    assert "TakeOrderedAndProject" in plan or "TopK" in plan or "Sort" in plan


def test_dimension_join_is_broadcast(spark, sf0001):
    plan = _plan(jobs.Inputs(spark, sf0001).matches)
    assert "BroadcastHashJoin" in plan


def test_daily_rows_never_shuffle_by_series_alone(spark, sf0001):
    import re
    plan = _plan(jobs.Inputs(spark, sf0001).daily)
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    by_series_only = [e for e in exchanges if re.fullmatch(r"_series#\d+, \d+", e)]
    full_rows = [e for e in exchanges if re.match(r"_series#\d+, _slice#\d+, \d+$", e)]
    assert full_rows, exchanges
    # The only series-wide exchange carries slice summaries, one per slice.
    assert len(by_series_only) == 1
    summary_branch = plan.split("Exchange hashpartitioning(" + by_series_only[0])[1]
    assert "Aggregate" in summary_branch.split("Exchange")[0] or "Aggregate" in summary_branch[:4000]
