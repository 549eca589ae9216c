"""Marts kept current by a stream equal those of one load and a rebuild."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from marquee.plans import warehouse as wh
from marquee.plans.jobs import AUDIT_TIME, Inputs
from marquee.streaming import feed as streams


def built(spark, root, data_dir):
    warehouse = wh.Warehouse.seeded(spark, str(root), data_dir)
    warehouse.stage_all(AUDIT_TIME)
    warehouse.rebuild_marts(AUDIT_TIME)
    return warehouse


def assert_equal(a, b, *left_out):
    a, b = a.drop(*left_out), b.drop(*left_out)
    b = b.select(a.columns)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_streamed_marts_equal_one_load_and_a_rebuild(spark, sf0001, tmp_path):
    feed = Inputs(spark, sf0001).table("revenue_feed")
    # Made up for the test: last year's records a year on, and repeats.
    later = feed.where("date like '2023-%'").withColumns(
        {"id": F.concat(F.lit("later-"), "id"), "date": F.replace("date", F.lit("2023-"), F.lit("2024-"))})
    feed = feed.unionByName(later).unionByName(later.where("crc32(id) % 7 = 0"))
    folder, checkpoint = str(tmp_path / "feed"), str(tmp_path / "checkpoint")
    whole = str(tmp_path / "whole")
    feed.withColumn("part", F.pmod(F.xxhash64("title", "theaters"), F.lit(2))).write.partitionBy("part").parquet(whole)

    def arrive(part, columns=feed.columns):
        spark.read.parquet(f"{whole}/part={part}").select(columns).coalesce(1).write.mode("append").parquet(folder)

    warehouse = built(spark, tmp_path / "streamed", sf0001)
    arrive(1)
    streams.start_marts_refresh(warehouse, folder, checkpoint, as_of=AUDIT_TIME).awaitTermination()

    arrive(0)
    restate = warehouse.restate
    warehouse.restate = lambda *_: 1 / 0  # fails after the raw layer and staging have the rows
    with pytest.raises(StreamingQueryException):
        streams.start_marts_refresh(warehouse, folder, checkpoint, as_of=AUDIT_TIME).awaitTermination()
    warehouse.restate = restate
    streams.start_marts_refresh(warehouse, folder, checkpoint, as_of=AUDIT_TIME).awaitTermination()

    loaded = wh.Warehouse.seeded(spark, str(tmp_path / "loaded"), sf0001)
    assert loaded.load_feed(spark.read.parquet(whole).select(feed.columns)).count() > 50
    loaded.stage_all(AUDIT_TIME)
    loaded.rebuild_marts(AUDIT_TIME)
    assert_equal(warehouse.read(wh.RAW), loaded.read(wh.RAW), "ingestion_timestamp")
    for table in (wh.FCT_DAILY, wh.FCT_WEEKLY, wh.DIM_DISTRIBUTORS):
        assert_equal(warehouse.read(table), loaded.read(table))

    # Files without new rows change nothing.
    tables = (wh.RAW, wh.LOG, wh.STAGED, wh.FCT_DAILY, wh.FCT_WEEKLY)
    before = {t: warehouse.tables.parts(t) for t in tables}
    feed.where("date < '2020-01-01'").coalesce(1).write.mode("append").parquet(folder)
    streams.start_marts_refresh(warehouse, folder, checkpoint, as_of=AUDIT_TIME).awaitTermination()
    assert before == {t: warehouse.tables.parts(t) for t in tables}
