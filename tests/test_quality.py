"""Quality checks find faults planted in otherwise clean marts."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from marquee.operators import quality
from marquee.plans.jobs import Inputs


def test_checks_find_planted_faults(spark, sf0001):
    marts = Inputs(spark, sf0001).marts()
    daily = marts["fct_daily_revenues"]
    one = daily.limit(1)
    # Plant: a repeated revenue key, a zero revenue, an orphan movie key.
    planted = daily.unionByName(one).unionByName(
        one.withColumn("revenue", F.lit(Decimal("0.00")).cast("decimal(18,2)"))
           .withColumn("movie_key", F.lit("no-such-film"))
           .withColumn("revenue_key", F.lit("planted")))
    clean = {r["column_name"]: r["duplicated_values"] for r in
             quality.check_unique_keys(marts).where(F.col("table_name") == "fct_daily_revenues").collect()}
    marts = dict(marts, fct_daily_revenues=planted)
    dup = {(r[0], r[1]): r[2] for r in quality.check_unique_keys(marts).collect()}
    assert dup[("fct_daily_revenues", "revenue_key")] == clean["revenue_key"] + 1
    assert dup[("dim_dates", "date")] == 0
    orphans = {(r[0], r[1]): r[2] for r in quality.check_relationships(marts).collect()}
    assert orphans[("fct_daily_revenues", "movie_key")] == 1
    assert orphans[("fct_daily_revenues", "date_key")] == 0
    report = quality.quality_report(marts)
    assert report.count() == 58
    positive = {(r[0], r[1]): r[2] for r in quality.check_positive_values(marts).collect()}
    base = {(r[0], r[1]): r[2] for r in quality.check_positive_values(Inputs(spark, sf0001).marts()).collect()}
    assert positive[("fct_daily_revenues", "revenue")] == base[("fct_daily_revenues", "revenue")] + 1


def test_not_null_counts(spark):
    df = spark.createDataFrame([(1, None), (None, None), (3, 4)], "a int, b int")
    marts = {t: df for t in ["dim_movies", "dim_distributors", "dim_dates", "fct_daily_revenues",
                             "fct_weekly_revenues"]}
    rows = quality._counts_to_rows(df, "t", {"a": F.count_if(F.col("a").isNull()),
                                             "b": F.count_if(F.col("b").isNull())}, "null_rows").collect()
    assert {r["column_name"]: r["null_rows"] for r in rows} == {"a": 1, "b": 2}
    assert marts


def test_freshness_levels(spark):
    as_of = dt.datetime(2024, 1, 3, 12, tzinfo=dt.timezone.utc)
    def status(hours_old):
        ts = as_of - dt.timedelta(hours=hours_old)
        df = spark.createDataFrame([(ts,)], "ingestion_timestamp timestamp")
        return quality.freshness(df, "t", as_of).first()["status"]
    assert [status(1), status(25), status(49)] == ["pass", "warn", "error"]
    empty = spark.createDataFrame([], "ingestion_timestamp timestamp")
    assert quality.freshness(empty, "t", as_of).first()["status"] == "error"


def test_report_equals_the_separate_checks(spark, sf0001):
    marts = Inputs(spark, sf0001).marts()
    report = {(r[0], r[1], r[2]): r[3] for r in quality.quality_report(marts).collect()}
    parts = {}
    for df, check in [(quality.check_unique_keys(marts), "unique"), (quality.check_not_null_columns(marts), "not_null"),
                      (quality.check_relationships(marts), "relationships"),
                      (quality.check_positive_values(marts), "positive_value")]:
        parts.update({(r[0], r[1], check): r[2] for r in df.collect()})
    assert report == parts and len(report) == 58
