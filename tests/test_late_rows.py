"""Late rows: the repaired warehouse equals one that is built anew."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from marquee.operators import ingest
from marquee.plans import warehouse as wh
from marquee.plans.jobs import AUDIT_TIME, Inputs


@pytest.fixture()
def warehouse(spark, sf0001, tmp_path):
    built = wh.Warehouse.seeded(spark, str(tmp_path), sf0001)
    built.stage_all(AUDIT_TIME)
    built.rebuild_marts(AUDIT_TIME)
    return built


def assert_equal(a, b):
    b = b.select(a.columns)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_repair_equals_a_full_build(spark, sf0001, warehouse):
    feed = Inputs(spark, sf0001).table("revenue_feed")
    raw, log = warehouse.read(wh.RAW), warehouse.read(wh.LOG).collect()
    before = warehouse.read(wh.STAGED).groupBy(F.trunc("date", "month").alias("m")).agg(F.sum("revenue").alias("r"))
    before = {r["m"]: r["r"] for r in before.collect()}
    late = ingest.unlanded_rows(feed, raw, ingest.watermark_day(warehouse.read(wh.LOG))).where("id is not null")
    n_late = late.count()
    report = {r["month"]: r for r in warehouse.load_late(feed).collect()}

    assert n_late > 5 and sum(r["loaded_rows"] for r in report.values()) == n_late
    for month, row in report.items():
        added = late.where(F.trunc("date", "month") == F.lit(month)).agg(
            F.sum(F.expr("try_cast(revenue as decimal(18,2))"))).first()[0]
        assert row["revenue_before"] == before.get(month)
        assert (row["revenue_after"] or 0) == (before.get(month) or 0) + (added or 0)
    assert warehouse.read(wh.RAW).count() == raw.count() + n_late
    assert warehouse.read(wh.LOG).collect() == log

    staged, daily, weekly, distributors = (
        warehouse.read(t) for t in (wh.STAGED, wh.FCT_DAILY, wh.FCT_WEEKLY, wh.DIM_DISTRIBUTORS))
    warehouse.stage_all(AUDIT_TIME)
    warehouse.rebuild_marts(AUDIT_TIME)
    assert_equal(staged, warehouse.read(wh.STAGED))
    assert_equal(daily, warehouse.read(wh.FCT_DAILY))
    assert_equal(weekly, warehouse.read(wh.FCT_WEEKLY))
    assert_equal(distributors, warehouse.read(wh.DIM_DISTRIBUTORS))

    versions = {t: warehouse.tables.parts(t) for t in (wh.RAW, wh.STAGED, wh.FCT_DAILY, wh.FCT_WEEKLY)}
    assert warehouse.load_late(feed).count() == 0
    assert versions == {t: warehouse.tables.parts(t) for t in versions}


def test_only_changed_months_are_written(spark, warehouse):
    """A late row of an old film, in a run that ended the same month."""
    runs = warehouse.read(wh.FCT_DAILY).where("clean_title is not null").groupBy("clean_title").agg(
        F.min("revenue_date").alias("first"), F.max("revenue_date").alias("last")).where(
        "trunc(first, 'month') = trunc(last, 'month') and last < '2023-01-01'").orderBy("clean_title").first()
    title, month = runs["clean_title"], runs["last"].replace(day=1)
    feed = spark.createDataFrame([("late-row", str(runs["last"]), title, "12.50", "3", "Late Pictures")] * 2,
                                 "id string, date string, title string, revenue string, theaters string, distributor string")
    old = set(warehouse.tables.parts(wh.FCT_DAILY))

    # The first attempt fails before the raw layer has the rows; the second counts them once.
    append = warehouse.tables.append
    warehouse.tables.append = lambda name, *a, **k: 1 / 0 if name == wh.RAW else append(name, *a, **k)
    with pytest.raises(ZeroDivisionError):
        warehouse.load_late(feed)
    warehouse.tables.append = append
    report = warehouse.load_late(feed).collect()
    assert [(r["month"], r["loaded_rows"]) for r in report] == [(month, 2)]
    assert warehouse.read(wh.STAGED).where("id = 'late-row'").count() == 2
    assert warehouse.read(wh.FCT_DAILY).where("id = 'late-row'").count() in (2, 4)

    new = [p for p in warehouse.tables.parts(wh.FCT_DAILY) if "/change-" in p]
    written = {n for p in new for n in (os.listdir(p) if "=" not in os.path.basename(p) else [os.path.basename(p)]) if "=" in n}
    assert old and written == {f"revenue_month={month}"}
