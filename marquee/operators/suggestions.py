"""Films whose titles are spelled almost like a title without a film."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.joins import broadcast_if_small
from marquee.operators.ranking import top_k_per_group

MOST_EDITS = 3
LETTERS_PER_EDIT = 5  # a title may differ in a fifth of its letters
SUGGESTIONS = 5
PART_TITLES = 1000  # of one part that one task compares
TITLE_TASKS = 200  # that look for close films


def edits_allowed(length: Column) -> Column:
    """How many edits may lie between two titles, the longer one of ``length``."""
    return F.least(F.lit(MOST_EDITS), F.floor(length / LETTERS_PER_EDIT)).cast("int")


def digits(title: Column) -> Column:
    return F.regexp_replace(title, "[^0-9]", "")


def with_parts(lengths: DataFrame, length: str) -> DataFrame:
    """A row for each part that a film title of that length is cut into: its
    number, ``from`` (counted from 0) and size. There is one part more than edits, so
    one stays whole in every close title."""
    most = edits_allowed(F.col(length) + MOST_EDITS)
    cut = lengths.withColumn("edits", most).where("edits > 0").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("edits"))))
    start, stop = (F.floor((F.col("part") + k) * F.col(length) / (F.col("edits") + 1)).cast("int") for k in (0, 1))
    return cut.withColumn("from", start).withColumn("size", stop - start)


def asked_parts(titles: DataFrame) -> DataFrame:
    """The pieces of each title that can equal a part of a close film title. A title has
    a hundred or more, so titles are dealt over a fixed number of tasks first:
    they alone are small enough to be put into one."""
    length = F.length("title")
    near = F.explode(F.sequence(F.greatest(length - MOST_EDITS, F.lit(1)), length + MOST_EDITS))
    shifts = F.explode(F.sequence(-F.col("edits"), F.col("edits")))
    dealt = titles.where(length > 0).repartition(TITLE_TASKS, "title")
    return (with_parts(dealt.select("title", near.alias("length")), "length")
            .withColumn("shift", shifts).withColumn("at", F.col("from") + F.col("shift"))
            .where((F.col("at") >= 0) & (F.col("at") + F.col("size") <= length))
            .select("title", "length", digits(F.col("title")).alias("digits"), "part",
                    F.substring("title", F.col("at") + 1, F.col("size")).alias("text")).distinct())


def close_titles(titles: DataFrame, films: DataFrame) -> DataFrame:
    """All pairs of a title and a film title (each given once, in column ``title``)
    that differ in few enough edits and have the same digits: title, film, distance.

    Titles meet in their parts: a part of the film title has to occur in the other
    title, shifted by no more than the edits. Where very many film titles share a
    part, they are dealt over several tasks, and the other titles go to each."""
    keys = ["length", "digits", "part", "text"]
    film_parts = (with_parts(films.select(F.col("title").alias("film"), F.length("title").alias("length")), "length")
                  .select("film", "length", digits(F.col("film")).alias("digits"), "part",
                          F.substring("film", F.col("from") + 1, F.col("size")).alias("text")))
    counts = film_parts.groupBy(*keys).count().where(F.col("count") > PART_TITLES)
    crowded = broadcast_if_small(counts.select(*keys, F.ceil(F.col("count") / PART_TITLES).cast("int").alias("shares")))

    title_parts = asked_parts(titles)
    shares = F.coalesce("shares", F.lit(1))
    dealt = film_parts.join(crowded, keys, "left").withColumn("share", F.pmod(F.xxhash64("film"), shares).cast("int"))
    asked = title_parts.join(crowded, keys, "left").withColumn("share", F.explode(F.sequence(F.lit(0), shares - 1)))
    pairs = asked.select("title", "share", *keys).join(dealt.select("film", "share", *keys), ["share", *keys])
    distance = F.levenshtein("title", "film", MOST_EDITS)
    allowed = edits_allowed(F.greatest(F.length("title"), F.length("film")))
    return (pairs.select("title", "film", distance.alias("distance"))
            .where((F.col("distance") >= 0) & (F.col("distance") <= allowed)).distinct())


def film_match_suggestions(unmatched: DataFrame, movies: DataFrame, k: int = SUGGESTIONS) -> DataFrame:
    """The ``k`` films closest in spelling to each title without a film, ties by
    the days between the film's release and the title's first revenue."""
    films = movies.where("clean_title is not null").select(
        F.col("clean_title").alias("film"), "imdb_id", F.col("title").alias("film_title"), "released_date")
    pairs = close_titles(unmatched.select(F.col("clean_title").alias("title")), films.select(F.col("film").alias("title")).distinct())
    found = (pairs.withColumnRenamed("title", "clean_title").join(films, "film")
             .join(unmatched.select("clean_title", "first_date", F.col("total_revenue").alias("unmatched_revenue")), "clean_title")
             .withColumn("days", F.abs(F.datediff("released_date", "first_date"))))
    order = [F.asc("distance"), F.asc_nulls_last("days"), F.asc("imdb_id")]
    return top_k_per_group(found, ["clean_title"], order, k, salt_on="imdb_id").select(
        "clean_title", "rank", "imdb_id", "film_title", "distance", "unmatched_revenue")
