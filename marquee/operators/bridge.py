"""Revenue from the feed to the films, month by month, with each loss and double
count on the way as a step of its own."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.parsing import money
from marquee.operators.ingest import FEED_TEXT, parsed_feed
from marquee.operators.joins import broadcast_if_small, restore_null_key, spread_null_key


def as_steps(rows: DataFrame, steps: dict[str, Column]) -> DataFrame:
    """month, step, row_count and revenue of ``rows`` (date, revenue), where each
    row counts in each step as often as ``steps`` says."""
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("step"), times.cast("long").alias("times"))
                               for name, times in steps.items()]))
    return (rows.select(F.trunc("date", "month").alias("month"), "revenue", each.alias("s")).where("s.times > 0")
            .groupBy("month", "s.step").agg(F.sum("s.times").alias("row_count"),
                                            F.sum(F.col("revenue") * F.col("s.times")).cast("decimal(38,2)").alias("revenue")))


def load_steps(feed: DataFrame, raw: DataFrame, watermark: dt.date) -> DataFrame:
    """What of the feed reached the raw layer. Rows pair off one to one if all feed
    columns agree; a feed row without a partner counts in the first step that fits."""
    def counted(rows: DataFrame, side: str) -> DataFrame:
        return rows.select(*FEED_TEXT, F.lit(int(side == "feed")).alias("feed"), F.lit(int(side == "raw")).alias("raw"))

    records = (counted(parsed_feed(feed).withColumn("date", F.col("parsed_date")), "feed").unionByName(counted(raw, "raw"))
               .groupBy(*FEED_TEXT).agg(F.sum("feed").alias("feed"), F.sum("raw").alias("raw")))
    known = raw.where("id IS NOT NULL").select("id", "date").distinct().withColumn("known", F.lit(True))
    spread = spread_null_key(records, "id", [c for c in FEED_TEXT if c != "id"])
    flagged = restore_null_key(spread.join(known, ["id", "date"], "left"), "id").withColumn("revenue", money(F.col("revenue")))
    step = (F.when(F.col("date").isNull(), "unreadable_date").when(F.col("date") > F.lit(watermark), "pending")
            .when(F.col("known"), "known_record").otherwise("missed"))
    unpaired = F.col("feed") - F.col("raw")
    return as_steps(flagged, {
        "feed": F.col("feed"), "raw": F.col("raw"), "raw_only": -unpaired,
        **{name: F.when(step == name, unpaired) for name in ("unreadable_date", "pending", "known_record", "missed")}})


def film_steps(staged: DataFrame, movies: DataFrame) -> DataFrame:
    """What of the staged rows reached a film, and how often a title that several
    films share counted again. Films are counted by title, so no row is multiplied."""
    films = broadcast_if_small(movies.where("clean_title IS NOT NULL").groupBy("clean_title").agg(F.count("*").alias("films")))
    spread = spread_null_key(staged.select("clean_title", "id", "date", "revenue"), "clean_title", ["id", "date", "revenue"])
    matched = spread.join(films, "clean_title", "left")
    return as_steps(matched, {"no_film": F.col("films").isNull().cast("int"), "film": F.col("films"),
                              "shared_title": F.col("films") - 1})


def revenue_bridge(feed: DataFrame, raw: DataFrame, staged: DataFrame, movies: DataFrame, watermark: dt.date) -> DataFrame:
    """Rows and revenue of each month and step. NULL or absent counting as 0,
    feed - unreadable_date - pending - known_record - missed + raw_only = raw, and
    raw - no_film + shared_title = film."""
    return load_steps(feed, raw, watermark).unionByName(film_steps(staged, movies))
