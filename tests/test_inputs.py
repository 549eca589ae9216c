"""Jobs on inputs stored as folders, and on empty ones."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from marquee.operators import quality
from marquee.plans import jobs
from marquee.plans import warehouse as wh
from marquee.sources import schemas

TABLES = ["revenue_feed", "revenue_landed", "ingestion_log", "metadata_store", "fetch_queue", "api_usage", "lookup_replies"]


def copied(spark, source, target, change):
    """A folder of tables like ``source``, each stored as a folder after ``change``."""
    for name in TABLES:
        table = spark.read.schema(schemas.TABLES[name]).parquet(os.path.join(source, f"{name}.parquet"))
        change(name, table).write.parquet(os.path.join(target, f"{name}.parquet"))
    return str(target)


@pytest.mark.parametrize("job", [jobs.stream_ingest_feed, jobs.stream_distinct_feed, jobs.stream_daily_totals])
def test_streams_read_a_feed_of_many_files(spark, sf0001, tmp_path, job):
    parts = copied(spark, sf0001, tmp_path, lambda name, table: table.repartition(3))
    one, many = (job(spark, folder).drop("ingestion_timestamp") for folder in (sf0001, parts))
    assert one.count() > 0
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


@pytest.mark.parametrize("empty", ["revenue_landed", "metadata_store", "revenue_feed"])
def test_writing_jobs_on_an_empty_table(spark, sf0001, tmp_path, empty):
    folder = copied(spark, sf0001, tmp_path, lambda name, table: table.limit(0) if name == empty else table)
    assert jobs.marts_rebuild(spark, folder).count() == len(wh.MARTS)
    assert jobs.fct_weekly_revenues(spark, folder).count() >= 0
    assert jobs.feed_bad_values_quarantine(spark, folder).count() >= 0
    assert jobs.stream_daily_totals(spark, folder).count() >= 0


def test_calendar_does_not_follow_the_data(spark, sf0001, tmp_path):
    def older(name, table):
        return table.withColumn("date", F.lit(dt.date(1999, 5, 1))) if name == "revenue_landed" else table

    inputs = jobs.Inputs(spark, copied(spark, sf0001, tmp_path, older))
    assert inputs.dates().count() == 11_322
    found = quality.check_relationship(inputs.daily, wh.FCT_DAILY, "date_key", inputs.dates(), "date_key").first()
    assert found["orphan_rows"] == inputs.daily.where("date_key IS NOT NULL").count() > 0
