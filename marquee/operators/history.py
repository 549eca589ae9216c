"""How the metadata of films changed over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.operators.dimensions import FOUR_DIGIT_YEAR, film_attributes
from marquee.operators.enrichment import STORED, classify_replies
from marquee.sources.schemas import METADATA_FIELDS


def metadata_records(store: DataFrame, replies: DataFrame) -> DataFrame:
    """What was known of each film, one row for each day on which it was asked
    for: the film's row in the store, dated by its last update (NULL: before any
    day), and successful replies. The largest reply_id of a day counts, and a reply
    counts before the store's row."""
    stored = store.select("imdb_id", F.col("last_updated").alias("day"), F.lit(None).cast("long").alias("reply_id"), "data")
    replied = classify_replies(replies).where(F.col("outcome") == STORED).select(
        "imdb_id", F.col("requested_on").alias("day"), "reply_id", F.col("body").alias("data"))
    records = stored.unionByName(replied).select("imdb_id", "day", "reply_id", F.from_json("data", METADATA_FIELDS).alias("m"))
    films = (records.where(F.col("m.Year").rlike(FOUR_DIGIT_YEAR)).select("imdb_id", "day", "reply_id", "m.*")
             .select("imdb_id", "day", "reply_id", F.struct(*film_attributes()).alias("film")))
    last = F.max(F.struct("reply_id", "film"))  # NULL is the smallest reply_id
    return films.groupBy("imdb_id", "day").agg(last["film"].alias("film"))


def film_metadata_history(store: DataFrame, replies: DataFrame) -> DataFrame:
    """Each version of a film's attributes with the days on which it was valid:
    valid_from (NULL if the day isn't known) to valid_to (NULL for the latest).

    Records that follow each other and don't differ are one version, so
    neighbouring versions differ, and periods neither overlap nor leave gaps. A film
    has at most one record a day, so its window is bounded by the calendar."""
    by_day = Window.partitionBy("imdb_id").orderBy(F.col("day").asc_nulls_first())
    starts = (metadata_records(store, replies)
              .withColumn("known", F.row_number().over(by_day) > 1)
              .withColumn("before", F.lag("film").over(by_day))
              .where(~(F.col("known") & F.col("film").eqNullSafe(F.col("before")))))
    return starts.select(
        "imdb_id", F.col("day").alias("valid_from"), F.date_sub(F.lead("day").over(by_day), 1).alias("valid_to"), "film.*")
