"""Daily and weekly revenue facts.

The daily fact matches each staged row to its film (by cleaned title), its
distributor and its day, and adds per-theater revenue and day-over-day metrics
along each film's ordered series. The weekly fact rolls matched rows up to
(film, calendar year, ISO week) and adds week-over-week metrics, a running
total and labels.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.calendar import iso_week, week_year
from marquee.functions.keys import surrogate_key
from marquee.functions.parsing import ratio
from marquee.functions.titles import clean_feed_title
from marquee.operators.joins import is_small, restore_null_key, spread_null_key
from marquee.operators.sequence import series_neighbors, series_neighbors_window
from marquee.operators.staging import DEFAULT_AS_OF, as_of_literal

DAILY_COLUMNS = ["id", "revenue_date", "clean_title", "imdb_id", "distributor", "revenue",
                 "theaters", "revenue_per_theater", "day_over_day_change", "drop_percentage",
                 "day_number", "days_since_release"]

WEEKLY_COLUMNS = ["imdb_id", "year", "week_of_year_iso", "weekly_revenue", "avg_weekly_theaters",
                  "week_start_date", "week_end_date", "days_in_week", "first_revenue_date",
                  "last_revenue_date", "days_in_theaters", "avg_revenue_per_theater",
                  "released_date", "week_number_since_release", "run_stage"]

FCT_WEEKLY_COLUMNS = ["imdb_id", "year", "week_of_year_iso", "week_number_since_release",
                      "weekly_revenue", "weekly_theaters", "previous_week_revenue",
                      "revenue_change", "revenue_change_percentage", "theater_change_percentage",
                      "revenue_per_theater", "drop_percentage", "days_in_week", "days_in_theaters",
                      "week_start_date", "week_end_date", "first_revenue_date", "last_revenue_date",
                      "released_date", "run_stage", "cumulative_revenue", "performance_category"]


def revenue_keys(date: Column) -> list[Column]:
    """The keys of a revenue row: its own and those of its day, film and distributor."""
    return [surrogate_key(F.col("id"), date).alias("revenue_key"),
            surrogate_key(date).alias("date_key"),
            F.col("movie_key"),
            F.when(F.col("distributor").isNotNull(), surrogate_key(F.col("distributor"))).alias("distributor_key")]


def daily_matches(staged: DataFrame, movies: DataFrame, shared_title_key: bool = False,
                  one_movie_per_title: bool = False) -> DataFrame:
    """Staged rows left-joined to films on equal cleaned title.

    A title shared by several films yields one row per film; unmatched rows keep
    NULL film columns. The film side is broadcast only after its size is
    checked; otherwise the join shuffles and adaptive execution splits skewed
    title partitions. Distributor and date keys are the dimensions' hashes of
    the same text, so they need no join. On the shuffle path, rows without a
    title key get spread stand-in keys instead of all meeting in one task.

    ``shared_title_key`` keys films with the feed's cleaning rule (applied to
    the metadata title) so both sides are cleaned alike; ``one_movie_per_title``
    keeps one film per key (latest year, then largest id) so a shared title
    no longer multiplies rows.
    """
    key = clean_feed_title(F.col("title")) if shared_title_key else F.col("clean_title")
    films = movies.select(key.alias("_film_title"), "imdb_id", "movie_key", "released_date",
                          *(["year"] if one_movie_per_title else [])) \
        .where(F.col("_film_title").isNotNull())
    if one_movie_per_title:
        best = F.max(F.struct(F.col("year"), F.col("imdb_id"), F.col("movie_key"), F.col("released_date")))
        films = films.groupBy("_film_title").agg(best.alias("_f")) \
            .select("_film_title", "_f.imdb_id", "_f.movie_key", "_f.released_date")
    if is_small(films):
        joined = staged.join(F.broadcast(films), staged["clean_title"] == films["_film_title"], "left")
    else:
        spread = spread_null_key(staged, "clean_title", ["id", "date", "original_title", "revenue"])
        joined = restore_null_key(
            spread.join(films, spread["clean_title"] == films["_film_title"], "left"), "clean_title")
    return joined.select(
        *revenue_keys(F.col("date")),
        "id",
        F.col("date").alias("revenue_date"),
        "clean_title",
        "original_title",
        "imdb_id",
        "released_date",
        "distributor",
        "revenue",
        "theaters",
    )


def revenue_per_theater(revenue, theaters):
    """revenue / theaters when theaters > 0, otherwise 0."""
    return F.when(theaters > 0, revenue.cast("double") / theaters).otherwise(F.lit(0.0))


def forward_drop(current, following):
    """1 - next / current when current > 0 and next is known, else NULL."""
    return F.when((current > 0) & following.isNotNull(),
                  F.lit(1.0) - following.cast("double") / current.cast("double"))


def daily_base(matches: DataFrame) -> DataFrame:
    """Matched daily rows with the row-local metrics (no series window): what
    the reports need, without the cost of ordering every series."""
    return matches.select(
        "*",
        revenue_per_theater(F.col("revenue"), F.col("theaters")).alias("revenue_per_theater"),
        F.datediff("revenue_date", "released_date").cast("long").alias("days_since_release"))


# The longest series that one task orders as a whole.
LONG_SERIES = 500_000


def series_name() -> Column:
    """A row's series: its film, or its cleaned title (NULL included) if it has no film."""
    return (F.when(F.col("imdb_id").isNotNull(), F.concat(F.lit("film:"), F.col("imdb_id")))
            .when(F.col("clean_title").isNotNull(), F.concat(F.lit("title:"), F.col("clean_title")))
            .otherwise(F.lit("none")))


def has_long_series(matches: DataFrame, longest: int = LONG_SERIES) -> bool:
    """Whether a series of the daily fact has more rows than one task should order."""
    return not matches.groupBy(series_name()).count().where(F.col("count") > longest).isEmpty()


def daily_series(matches: DataFrame, skew_safe: bool = True) -> DataFrame:
    """Matched rows with their place in their series and the revenue before and after.

    Rows are ordered by date, id and revenue (NULLs first), with the
    remaining columns as final tie-breaks so reruns number rows identically. Keys
    that follow from other columns are left out, as rows are light to move without.
    """
    order = ["revenue_date", "id", "revenue", "theaters", "distributor", "original_title"]
    names = dict(position="day_number", previous="_prev_revenue", following="_next_revenue")
    base = matches.drop("revenue_key", "date_key", "distributor_key").withColumn("_series", series_name())
    if skew_safe:
        # A title's rows are sliced by month. Rows without a title, a single series
        # that can hold most rows of a day, are sliced by day and the first two
        # characters of the id.
        untitled = F.col("_series") == "none"
        seq = series_neighbors(base, "_series", order, "revenue", [
            F.trunc("revenue_date", "month"), F.when(untitled, F.col("revenue_date")),
            F.when(untitled, F.substring("id", 1, 2))], **names)
    else:
        seq = series_neighbors_window(base, "_series", order, "revenue", **names)
    return seq.drop("_series", "original_title").withColumn("revenue_month", F.trunc("revenue_date", "month"))


def daily_fact(series: DataFrame, as_of: dt.datetime | None = DEFAULT_AS_OF) -> DataFrame:
    """The daily fact's columns from the rows of ``daily_series``."""
    rev, prev, nxt = F.col("revenue"), F.col("_prev_revenue"), F.col("_next_revenue")
    return series.select(
        *revenue_keys(F.col("revenue_date")),
        "id", "revenue_date", "clean_title", "imdb_id", "distributor", "revenue", "theaters",
        revenue_per_theater(rev, F.col("theaters")).alias("revenue_per_theater"),
        ratio(rev - prev, prev).alias("day_over_day_change"),
        forward_drop(rev, nxt).alias("drop_percentage"),
        "day_number",
        F.datediff("revenue_date", "released_date").cast("long").alias("days_since_release"),
        "released_date",
        "revenue_month",
        as_of_literal(as_of).alias("updated_at"),
    )


def fct_daily_revenues(matches: DataFrame, as_of: dt.datetime | None = DEFAULT_AS_OF,
                       skew_safe: bool = True) -> DataFrame:
    """Daily fact with per-theater revenue and series metrics."""
    return daily_fact(daily_series(matches, skew_safe), as_of)


def scaled_round(x, places: int = 2):
    """Half away from zero on the scaled double, x * 10^places, like a plain
    engine's ROUND on doubles (1.005 gives 1.0, not 1.01)."""
    scale = 10.0 ** places
    return F.round(x * scale, 0) / scale


def run_stage(week):
    return (F.when(week == 1, "Opening Week").when(week <= 4, "Early Weeks")
            .when(week <= 8, "Mid Run").otherwise("Late Run"))


def int_weekly_revenues(matches: DataFrame, iso_year: bool = False, week_rule: str = "span") -> DataFrame:
    """Weekly roll-up of matched daily rows per (film, calendar year, ISO week).

    Rows are first combined per film and day (partially, before the shuffle),
    so a film ships at most one partial row per task and day. The film-day
    rows -- bounded by the calendar -- are then hash-partitioned by film, and
    both the weekly grouping and the weekly fact's per-film window reuse that
    partitioning without another shuffle.

    ``iso_year`` pairs the ISO week with its ISO week-numbering year instead of
    the calendar year. ``week_rule`` counts weeks since release as whole
    7-day spans ('span', truncated toward zero) or as Monday boundaries crossed
    ('monday').
    """
    d = F.col("revenue_date")
    days = (matches.where(F.col("imdb_id").isNotNull())
            .groupBy("imdb_id", "movie_key", "revenue_date")
            .agg(F.sum("revenue").alias("_rev"),
                 F.sum(F.col("theaters").cast("long")).alias("_th_sum"),
                 F.count("theaters").alias("_th_n"),
                 F.count_if(F.col("theaters") > 0).alias("_th_pos"),
                 F.max(F.col("revenue") > 0).alias("_earning"),
                 F.max("released_date").alias("_released"))
            .repartition("imdb_id"))
    weekly = (days.groupBy("imdb_id", "movie_key", week_year(d, iso_year).alias("year"),
                           iso_week(d).cast("int").alias("week_of_year_iso"))
              .agg(F.sum("_rev").cast("decimal(38,2)").alias("weekly_revenue"),
                   F.when(F.sum("_th_n") > 0, F.sum("_th_sum").cast("double") / F.sum("_th_n"))
                   .alias("avg_weekly_theaters"),
                   F.min(d).alias("week_start_date"),
                   F.max(d).alias("week_end_date"),
                   F.count(F.lit(1)).cast("long").alias("days_in_week"),
                   F.min(F.when(F.col("_earning"), d)).alias("first_revenue_date"),
                   F.max(F.when(F.col("_earning"), d)).alias("last_revenue_date"),
                   F.sum("_th_pos").cast("long").alias("days_in_theaters"),
                   F.max("_released").alias("released_date")))
    theaters = F.col("avg_weekly_theaters")
    if week_rule == "monday":
        since = F.datediff(F.date_trunc("week", "week_start_date").cast("date"),
                           F.date_trunc("week", "released_date").cast("date"))
    elif week_rule == "span":
        since = F.datediff("week_start_date", "released_date")
    else:
        raise ValueError(f"unknown week rule {week_rule!r}")
    week_no = (F.when(F.col("week_start_date") == F.col("released_date"), F.lit(1).cast("long"))
               .otherwise((since / 7).cast("long") + 1))
    return weekly.select(
        "imdb_id", "year", "week_of_year_iso", "weekly_revenue", "avg_weekly_theaters",
        "week_start_date", "week_end_date", "days_in_week", "first_revenue_date",
        "last_revenue_date", "days_in_theaters",
        F.when(theaters != 0, scaled_round(F.col("weekly_revenue").cast("double") / theaters))
        .alias("avg_revenue_per_theater"),
        "released_date",
        week_no.alias("week_number_since_release"),
        run_stage(week_no).alias("run_stage"),
        "movie_key",
    )


def performance_category(week, drop, label_growth: bool = False):
    """First match: opening week, drop > 0.5, 0.2 to 0.5, below 0.2, else
    'Unknown'. A negative drop (growth) falls under 'Stable' unless
    ``label_growth`` tests it first and labels it 'Growth'."""
    label = F.when(week == 1, "Opening")
    if label_growth:
        label = label.when(drop < 0, "Growth")
    return (label.when(drop > 0.5, "Significant Drop")
            .when(drop.between(0.2, 0.5), "Moderate Drop").when(drop < 0.2, "Stable")
            .otherwise("Unknown"))


def fct_weekly_revenues(weekly: DataFrame, as_of: dt.datetime | None = DEFAULT_AS_OF,
                        label_growth: bool = False) -> DataFrame:
    """Weekly fact: week-over-week change, forward drop, running total, label.

    A film's weekly series is bounded by the calendar (a few thousand weeks at
    most), so one window per film is safe here.
    """
    w = Window.partitionBy("imdb_id").orderBy("year", "week_of_year_iso")
    rev, th = F.col("weekly_revenue"), F.col("avg_weekly_theaters")
    prev = F.lag(rev).over(w)
    prev_th = F.lag(th).over(w)
    nxt = F.lead(rev).over(w)
    s = weekly.select(
        "*",
        prev.alias("previous_week_revenue"),
        prev_th.alias("_prev_theaters"),
        nxt.alias("_next_revenue"),
        F.sum(rev).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .cast("decimal(38,2)").alias("cumulative_revenue"),
    )
    change = (rev - F.coalesce(F.col("previous_week_revenue"), F.lit(0))).cast("decimal(38,2)")
    drop = forward_drop(rev, F.col("_next_revenue"))
    return s.select(
        surrogate_key(F.col("movie_key"), F.col("year"), F.col("week_of_year_iso"))
        .alias("weekly_revenue_key"),
        "movie_key",
        "imdb_id", "year", "week_of_year_iso", "week_number_since_release", "weekly_revenue",
        th.alias("weekly_theaters"),
        F.col("previous_week_revenue").cast("decimal(38,2)").alias("previous_week_revenue"),
        change.alias("revenue_change"),
        ratio(change, F.col("previous_week_revenue")).alias("revenue_change_percentage"),
        ratio(th - F.col("_prev_theaters"), F.col("_prev_theaters")).alias("theater_change_percentage"),
        F.col("avg_revenue_per_theater").alias("revenue_per_theater"),
        drop.alias("drop_percentage"),
        "days_in_week", "days_in_theaters", "week_start_date", "week_end_date",
        "first_revenue_date", "last_revenue_date", "released_date", "run_stage",
        "cumulative_revenue",
        performance_category(F.col("week_number_since_release"), drop, label_growth)
        .alias("performance_category"),
        as_of_literal(as_of).alias("updated_at"),
    )
