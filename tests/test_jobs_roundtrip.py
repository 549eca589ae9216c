"""Registered jobs without a SQL statement, against brute-force equivalents."""

from pyspark.sql import functions as F

from marquee.plans import jobs
from marquee.plans import warehouse as wh
from marquee.sources import schemas
from marquee.streaming import feed as streams


def test_stream_ingest_equals_one_row_per_new_record(spark, sf0001):
    got = jobs.stream_ingest_feed(spark, sf0001)
    batch = jobs.raw_ingest_incremental(spark, sf0001)
    keyed = batch.where(F.col("id").isNotNull())
    assert got.where(F.col("id").isNotNull()).count() == keyed.select("id", "date").distinct().count()
    assert got.where(F.col("id").isNotNull()).select("id", "date").distinct().count() == \
        got.where(F.col("id").isNotNull()).count()
    assert got.where(F.col("id").isNull()).count() == batch.where(F.col("id").isNull()).count()
    cols = ["id", "date", "title", "revenue", "theaters", "distributor"]
    assert got.select(*cols).exceptAll(batch.select(*cols)).count() == 0


def test_stream_daily_totals_equal_batch(spark, sf0001):
    got = jobs.stream_daily_totals(spark, sf0001)
    want = streams.daily_totals(jobs.Inputs(spark, sf0001).table("revenue_feed"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_stream_distinct_equals_batch_distinct(spark, sf0001):
    got = jobs.stream_distinct_feed(spark, sf0001)
    want = jobs.Inputs(spark, sf0001).table("revenue_feed").distinct()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_marts_rebuild_counts(spark, sf0001):
    counts = {r[0]: r[1] for r in jobs.marts_rebuild(spark, sf0001).collect()}
    i = jobs.Inputs(spark, sf0001)
    assert counts == {wh.DIM_DATES: 11322, wh.DIM_DISTRIBUTORS: i.distributors.count(),
                      wh.DIM_MOVIES: i.movies.count(), wh.FCT_DAILY: i.matches.count(),
                      wh.FCT_WEEKLY: i.int_weekly.count()}


def test_refresh_counts_add_up(spark, sf0001):
    counts = {r[0]: r[1] for r in jobs.warehouse_refresh(spark, sf0001).collect()}
    i = jobs.Inputs(spark, sf0001)
    loaded = jobs.raw_ingest_incremental(spark, sf0001).count()
    assert counts[wh.RAW] == i.table("revenue_landed").count() + loaded
    assert counts[wh.STAGED] == counts[wh.RAW]
    assert counts[wh.LOG] == i.table("ingestion_log").count()
    assert counts[wh.DIM_DATES] == 11322
    assert counts[wh.FCT_DAILY] >= counts[wh.STAGED]


def test_quarantine_and_valid_rows_cover_the_feed(spark, sf0001):
    quarantined = jobs.feed_bad_values_quarantine(spark, sf0001)
    feed = jobs.Inputs(spark, sf0001).table("revenue_feed")
    assert quarantined.where(F.size("reasons") == 0).count() == 0
    assert quarantined.select(*schemas.FEED_COLUMNS).exceptAll(feed).count() == 0
