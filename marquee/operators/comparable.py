"""Finished films that opened like those now in theaters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.ranking import top_k_per_group
from marquee.operators.reports import latest_day
from marquee.operators.sequence import number_by_amount
from marquee.sources.tables import ensure_checkpoint_dir

OPENING_DAYS = 7
RUNNING_DAYS = 7  # since the last day with revenue
COMPARABLE_FILMS = 5


def film_openings(daily: DataFrame) -> DataFrame:
    """Per film with a release date: last day with revenue, lifetime revenue, and
    ``openings``, its revenue over the first 1, 2, ... ``OPENING_DAYS`` days (NULL
    where none is known)."""
    day = F.col("days_since_release")
    openings = [F.sum(F.when(day.between(0, k), F.col("revenue"))).cast("decimal(38,2)") for k in range(OPENING_DAYS)]
    return (daily.where("imdb_id is not null and released_date is not null").groupBy("imdb_id")
            .agg(F.max("released_date").alias("released_date"),
                 F.max(F.when(F.col("revenue") > 0, F.col("revenue_date"))).alias("last_date"),
                 F.sum("revenue").cast("decimal(38,2)").alias("lifetime_revenue"), F.array(*openings).alias("openings")))


def nearest_amounts(rows: DataFrame, amounts: DataFrame, k: int) -> DataFrame:
    """For each row (row_id, span, opening) the ``k`` amounts of its span on either
    side. ``amounts`` has each opening of a span once.

    Both are sorted together. A row's place there, less its place among the rows
    alone, tells how many amounts are not above its own; so the amounts wanted have
    the next numbers down and up, and an equality join finds them."""
    both = amounts.select("span", "opening", F.lit(0).alias("kind"), F.lit("").alias("row_id")).unionByName(
        rows.select("span", "opening", F.lit(1).alias("kind"), "row_id"))
    place = number_by_amount(both, "span", "opening", ["kind", "row_id"], "place").where("kind = 1").select("row_id", "place")
    among = number_by_amount(rows, "span", "opening", ["row_id"], "among")
    around = F.explode(F.sequence(F.col("place") - F.col("among") - (k - 1), F.col("place") - F.col("among") + k))
    numbered = number_by_amount(amounts.withColumnRenamed("opening", "amount"), "span", "amount", [], "number")
    return among.join(place, "row_id").select("row_id", "span", "opening", around.alias("number")).join(numbered, ["span", "number"])


def comparable_films(daily: DataFrame, k: int = COMPARABLE_FILMS) -> DataFrame:
    """For each running film the ``k`` finished films whose openings came closest
    to its own, and what those earned in all. A film in its first week is compared
    over the days that it has had."""
    ensure_checkpoint_dir(daily.sparkSession)
    latest = latest_day(daily) or dt.date(1970, 1, 1)
    films = film_openings(daily).checkpoint(eager=True)
    still = F.col("last_date") >= F.lit(latest - dt.timedelta(days=RUNNING_DAYS))
    days = F.least(F.datediff(F.lit(latest), "released_date"), F.lit(OPENING_DAYS - 1))
    running = (films.where(still).withColumn("span", days).where("span >= 0")
               .select(F.col("imdb_id").alias("row_id"), "span", F.col("openings")[F.col("span")].alias("opening"))
               .where("opening is not null"))
    finished = (films.where(~still).select("imdb_id", "lifetime_revenue", F.posexplode("openings").alias("span", "opening"))
                .where("opening is not null"))
    # Of films with the same opening, no more than k can be among the closest.
    first = top_k_per_group(finished, ["span", "opening"], [F.asc("imdb_id")], k, salt_on="imdb_id")
    amounts = first.groupBy("span", "opening").agg(F.collect_list(F.struct("imdb_id", "lifetime_revenue")).alias("films"))
    pairs = nearest_amounts(running, amounts, k).select(
        F.col("row_id").alias("imdb_id"), F.col("opening").alias("opening_revenue"),
        F.col("amount").alias("comparable_opening"), F.explode("films").alias("film"))
    closest = Window.partitionBy("imdb_id").orderBy(F.abs(F.col("opening_revenue") - F.col("comparable_opening")), "film.imdb_id")
    return (pairs.withColumn("rank", F.row_number().over(closest)).where(F.col("rank") <= k)
            .select("imdb_id", "rank", F.col("film.imdb_id").alias("comparable_id"), "opening_revenue", "comparable_opening",
                    "film.lifetime_revenue"))
