"""Audits of the raw feed: repeated records and unusable values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.parsing import feed_date, money, whole_number


def feed_duplicate_audit(feed: DataFrame) -> DataFrame:
    """(id, date) texts occurring more than once: copies and distinct versions
    (NULL counts as a value, so versions = 1 means exact copies only)."""
    version = F.struct("title", "revenue", "theaters", "distributor")
    return (feed.where(F.col("id").isNotNull() & F.col("date").isNotNull())
            .groupBy("id", "date")
            .agg(F.count(F.lit(1)).cast("long").alias("copies"),
                 F.count_distinct(version).cast("long").alias("versions"))
            .where(F.col("copies") > 1))


def feed_reasons(feed: DataFrame) -> DataFrame:
    """Each feed row with the ordered list of reasons it is unusable."""
    revenue, theaters = money(F.col("revenue")), whole_number(F.col("theaters"))
    checks = [
        ("null_id", F.col("id").isNull()),
        ("bad_date", feed_date(F.col("date")).isNull()),
        ("null_title", F.col("title").isNull()),
        ("bad_revenue", revenue.isNull()),
        ("negative_revenue", revenue < 0),
        ("bad_theaters", theaters.isNull()),
        ("non_positive_theaters", theaters <= 0),
        ("null_distributor", F.col("distributor").isNull()),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
                       lambda r: r.isNotNull())
    return feed.select("id", "date", "title", "revenue", "theaters", "distributor",
                       reasons.alias("reasons"))


def quarantine_split(feed: DataFrame) -> DataFrame:
    """Feed rows tagged ``quarantined`` when they have at least one reason;
    written partitioned by that flag, one pass yields both tables."""
    tagged = feed_reasons(feed)
    return tagged.withColumn("quarantined", F.size("reasons") > 0)
