"""Incremental loading of the revenue feed into the raw layer.

The high-water mark (watermark) of a source is read from the ingestion log as
one scalar; feed rows dated after it are anti-joined against the raw layer on
(id, date) so a retried or replayed load adds nothing twice. The raw side of
that join is restricted to the batch's dates, which Parquet pushes down.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.parsing import feed_date, utc_day, utc_midnight
from marquee.operators.joins import restore_null_key, spread_null_key

FEED_SOURCE = "revenues_per_day"
# Watermark of a source that was never loaded.
NO_WATERMARK = dt.datetime(1900, 1, 1, tzinfo=dt.timezone.utc)
# Load time stamped on rows appended by a load when the caller gives none.
DEFAULT_LOAD_TIME = dt.datetime(2025, 1, 1, 2, 0, tzinfo=dt.timezone.utc)
FEED_TEXT = ["id", "date", "title", "revenue", "theaters", "distributor"]


def ingest_watermarks(log: DataFrame, sources: list[str]) -> DataFrame:
    """Largest ``last_ingested_date`` per requested source; 1900-01-01 00:00 UTC
    when the source has no row or only NULLs."""
    spark = log.sparkSession
    wanted = spark.createDataFrame([(s,) for s in sources], "source_table string")
    marks = (log.where(F.col("source_table").isin(sources)).groupBy("source_table")
             .agg(F.max("last_ingested_date").alias("watermark")))
    return (wanted.join(marks, "source_table", "left")
            .select("source_table",
                    F.coalesce(F.col("watermark"), F.lit(NO_WATERMARK).cast("timestamp")).alias("watermark")))


def watermark_day(log: DataFrame, source: str = FEED_SOURCE) -> dt.date:
    """UTC day of the source's watermark (one scalar)."""
    row = (ingest_watermarks(log, [source])
           .select(utc_day(F.col("watermark")).alias("day")).first())
    return row["day"]


def source_scan(source: DataFrame, as_of: dt.datetime | None = DEFAULT_LOAD_TIME) -> DataFrame:
    """Every column of a source table plus the load time as ``ingestion_timestamp``."""
    loaded_at = F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")
    return source.select(*source.columns, loaded_at.alias("ingestion_timestamp"))


def parsed_feed(feed: DataFrame) -> DataFrame:
    """Feed rows with their parsed revenue day in ``parsed_date`` (NULL when unreadable)."""
    return feed.withColumn("parsed_date", feed_date(F.col("date")))


def new_feed_rows(feed: DataFrame, raw: DataFrame, watermark: dt.date,
                  as_of: dt.datetime | None = DEFAULT_LOAD_TIME) -> DataFrame:
    """Feed rows dated after ``watermark`` whose (id, date) is not in ``raw``.

    Plain equality: a NULL id never matches, so it always loads. Repeated rows
    inside the batch all load. All columns of the feed are kept.
    """
    batch = (parsed_feed(feed).where(F.col("parsed_date") > F.lit(watermark))
             .withColumn("date", F.col("parsed_date")).select(*feed.columns))
    seen = raw.where((F.col("date") > F.lit(watermark)) & F.col("id").isNotNull()).select("id", "date")
    return source_scan(anti_join_on_record(batch, seen).select(*feed.columns), as_of)


def anti_join_on_record(rows: DataFrame, seen: DataFrame) -> DataFrame:
    """Rows whose (id, date) is not in ``seen``; a NULL id never matches.
    NULL ids get spread stand-in keys so they do not pile up in one task."""
    spread = spread_null_key(rows, "id", [c for c in rows.columns if c != "id"])
    return restore_null_key(spread.join(seen, ["id", "date"], "left_anti"), "id")


def batch_summary(batch: DataFrame) -> tuple[int, dt.date | None]:
    """Row count and newest date of a loaded batch (two scalars)."""
    row = batch.agg(F.count(F.lit(1)).alias("n"), F.max("date").alias("d")).first()
    return int(row["n"]), row["d"]


def log_upsert(log: DataFrame, source: str, rows: int, newest: dt.date | None) -> DataFrame:
    """Insert or replace the source's row with the newest ingested day (00:00
    UTC) and the batch size; an empty batch leaves the log unchanged."""
    if rows == 0 or newest is None:
        return log
    spark = log.sparkSession
    new = spark.createDataFrame([(source, newest, rows)], "source_table string, d date, record_count int") \
        .select("source_table", utc_midnight(F.col("d")).alias("last_ingested_date"), "record_count")
    return log.where(F.col("source_table") != F.lit(source)).unionByName(new)


def pending_rows(feed: DataFrame, watermark: dt.date) -> DataFrame:
    """Feed rows newer than the watermark (repeats counted, loaded or not)."""
    pending = parsed_feed(feed).where(F.col("parsed_date") > F.lit(watermark)) \
        .agg(F.count(F.lit(1)).cast("long").alias("pending"))
    return pending.select("pending", (F.col("pending") > 0).alias("should_run"))


def unlanded_rows(feed: DataFrame, raw: DataFrame, watermark: dt.date) -> DataFrame:
    """Readable feed rows dated on or before the watermark that never reached
    the raw layer (late arrivals the watermark skipped)."""
    rows = (parsed_feed(feed).where(F.col("parsed_date") <= F.lit(watermark))
            .withColumn("date", F.col("parsed_date")).select(*feed.columns))
    seen = raw.where((F.col("date") <= F.lit(watermark)) & F.col("id").isNotNull()).select("id", "date")
    return anti_join_on_record(rows, seen).select(*feed.columns)


def load_history(raw: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Rows loaded per UTC load day, the revenue days they cover and how many
    were more than ``late_after_days`` old when loaded."""
    day = utc_day(F.col("ingestion_timestamp"))
    return (raw.groupBy(day.alias("load_day"))
            .agg(F.count(F.lit(1)).cast("long").alias("rows"),
                 F.min("date").alias("min_date"), F.max("date").alias("max_date"),
                 F.count_if(F.datediff(day, F.col("date")) > late_after_days).cast("long")
                 .alias("late_rows")))
