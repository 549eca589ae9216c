"""Corrections: feed rows that restate a record which the raw layer has already.

A load takes only records that it hasn't seen, so a corrected amount or title
under a known id and date would never arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.ingest import FEED_TEXT, parsed_feed
from marquee.operators.ledger import version_order

RECORD = ["id", "date"]


def feed_corrections(feed: DataFrame, raw: DataFrame) -> DataFrame:
    """Different versions of known records that the raw layer lacks, each once. A
    record is an id and a date; rows without either are never corrections."""
    def versions(rows: DataFrame, loaded: bool) -> DataFrame:
        return rows.where("id IS NOT NULL AND date IS NOT NULL").select(*FEED_TEXT, F.lit(loaded).alias("loaded"))

    offered = versions(parsed_feed(feed).withColumn("date", F.col("parsed_date")), False)
    both = offered.unionByName(versions(raw, True)).groupBy(*FEED_TEXT).agg(F.max("loaded").alias("loaded"))
    known = raw.where("id IS NOT NULL").select(*RECORD).distinct()
    return both.where("NOT loaded").drop("loaded").join(known, RECORD, "left_semi").select(*FEED_TEXT)


def corrected_records(staged_corrections: DataFrame) -> DataFrame:
    """One staged row for each corrected record: the version that the film revenue
    ledger would count; if those differ in theaters or distributor only, the smallest."""
    columns = staged_corrections.columns
    first = F.min(F.struct(*version_order(), F.struct(*columns).alias("version")))
    return staged_corrections.groupBy(*RECORD).agg(first["version"].alias("version")).select("version.*")


def correction_report(corrections: DataFrame, corrected: DataFrame, staged: DataFrame) -> DataFrame:
    """For each corrected record the number of its corrections, and its staged revenue
    before (repeats included) and after. ``staged`` has the rows before."""
    counts = corrections.groupBy(*RECORD).agg(F.count("*").alias("corrections"))
    before = (staged.join(counts.select(*RECORD), RECORD, "left_semi")
              .groupBy(*RECORD).agg(F.sum("revenue").cast("decimal(38,2)").alias("revenue_before")))
    after = corrected.select(*RECORD, F.col("revenue").alias("revenue_after"))
    return counts.join(before, RECORD, "left").join(after, RECORD).select(*RECORD, "corrections", "revenue_before", "revenue_after")
