"""The daily refresh over a warehouse started from the sf0.001 tables."""

from marquee.plans import jobs
from marquee.plans import warehouse as wh
from marquee.sources.tables import new_run_folder


def test_refresh_twice_changes_nothing(spark, sf0001):
    warehouse = wh.Warehouse.seeded(spark, new_run_folder(spark, "test-refresh"), sf0001)
    inputs = jobs.Inputs(spark, sf0001)
    feed, replies = inputs.table("revenue_feed"), inputs.table("lookup_replies")
    first = {r[0]: r[1] for r in warehouse.refresh(feed, replies, jobs.ENRICHMENT_DAY).collect()}
    assert set(first) == set(wh.REFRESH_TABLES)
    assert first["dim_dates"] == 11322
    assert first[wh.RAW] >= inputs.table("revenue_landed").count()
    assert warehouse.load_feed(feed).count() == 0
    second = {r[0]: r[1] for r in warehouse.refresh(feed, replies, jobs.ENRICHMENT_DAY).collect()}
    assert second == first


def test_marts_are_partitioned(spark, sf0001):
    root = new_run_folder(spark, "test-marts")
    warehouse = wh.Warehouse.seeded(spark, root, sf0001)
    warehouse.stage_all()
    warehouse.rebuild_marts()
    daily_parts = warehouse.tables.parts(wh.FCT_DAILY)
    import os
    names = os.listdir(daily_parts[0])
    assert any(n.startswith("revenue_month=") for n in names)
    assert any(n.startswith("year=") for n in os.listdir(warehouse.tables.parts(wh.FCT_WEEKLY)[0]))
    assert warehouse.tables.read(wh.FCT_DAILY).count() == jobs.Inputs(spark, sf0001).matches.count()
