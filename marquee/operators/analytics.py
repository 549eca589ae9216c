"""Analyses of titles, distributors, market totals, runs and cohorts.

Every grouping here aggregates partially before its shuffle, so a hot key
(the largest distributor, the empty title) ships one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.calendar import fiscal_quarter, fiscal_year, iso_week
from marquee.functions.parsing import ratio
from marquee.operators.dimensions import FOUR_DIGIT_YEAR
from marquee.operators.joins import broadcast_if_small
from marquee.operators.ranking import top_k_per_group
from marquee.operators.sequence import number_by_amount

OPENING_LEADERS = 5
FILM_ATTRIBUTES = "imdbID string, Year string, imdbRating string, Genre string, Language string, Country string, Rated string"

# Theta sketch size (log2 of nominal entries): exact up to 2^14 distinct
# values per group, relative standard error about 0.8% beyond.
TITLE_SKETCH_LG_ENTRIES = 14
# Rank accuracy of the quantile sketch (relative rank error 1 / accuracy).
QUANTILE_ACCURACY = 10_000


def _sum38(c):
    return F.sum(c).cast("decimal(38,2)")


def _has_title(staged: DataFrame):
    """Rows with a cleaned title key. The key is NULL exactly when the raw
    title is, so the test reads the raw title: cheap, and pushed to the scan
    instead of re-running the cleaning rules inside a filter."""
    return F.col("original_title").isNotNull()


def title_variant_groups(staged: DataFrame) -> DataFrame:
    """How raw spellings collapse onto each cleaned title key."""
    return (staged.where(_has_title(staged))
            .groupBy("clean_title")
            .agg(F.count_distinct("original_title").cast("long").alias("variants"),
                 F.count(F.lit(1)).cast("long").alias("rows"),
                 _sum38("revenue").alias("total_revenue")))


def unmatched_titles(staged: DataFrame, movies: DataFrame) -> DataFrame:
    """Cleaned revenue titles no film carries, with the revenue left unmatched.
    Aggregates first, so the anti join only sees one row per title."""
    per_title = (staged.where(_has_title(staged))
                 .groupBy("clean_title")
                 .agg(F.count(F.lit(1)).cast("long").alias("rows"),
                      _sum38("revenue").alias("total_revenue"),
                      F.min("date").alias("first_date"), F.max("date").alias("last_date")))
    film_titles = movies.where(F.col("clean_title").isNotNull()).select("clean_title").distinct()
    return per_title.join(broadcast_if_small(film_titles), "clean_title", "left_anti")


def shared_clean_titles(movies: DataFrame, staged: DataFrame) -> DataFrame:
    """Film title keys held by two or more films, with the staged rows they multiply."""
    shared = (movies.where(F.col("clean_title").isNotNull())
              .groupBy("clean_title")
              .agg(F.count_distinct("imdb_id").cast("long").alias("films"),
                   F.min("year").alias("first_year"), F.max("year").alias("last_year"))
              .where(F.col("films") >= 2))
    keys = broadcast_if_small(shared.select("clean_title"))
    counts = (staged.join(keys, "clean_title", "left_semi").groupBy("clean_title")
              .agg(F.count(F.lit(1)).cast("long").alias("staged_rows")))
    return (shared.join(counts, "clean_title", "left")
            .select("clean_title", "films", "first_year", "last_year",
                    F.coalesce("staged_rows", F.lit(0).cast("long")).alias("staged_rows")))


def fold_distributor(name):
    """Trim, collapse runs of spaces, lower-case."""
    return F.lower(F.regexp_replace(F.trim(name), " {2,}", " "))


def distributor_name_variants(raw: DataFrame) -> DataFrame:
    """Distributor spellings that differ only in case or spacing."""
    spellings = (raw.where(F.col("distributor").isNotNull())
                 .groupBy("distributor").agg(F.count(F.lit(1)).alias("n")))
    return (spellings.groupBy(fold_distributor(F.col("distributor")).alias("folded"))
            .agg(F.count(F.lit(1)).cast("long").alias("spellings"),
                 F.sum("n").cast("long").alias("rows"))
            .where(F.col("spellings") >= 2))


def daily_box_office_totals(staged: DataFrame) -> DataFrame:
    return (staged.groupBy("date")
            .agg(_sum38("revenue").alias("total_revenue"),
                 F.sum(F.col("theaters").cast("long")).alias("total_theaters"),
                 F.count(F.lit(1)).cast("long").alias("rows"),
                 F.count_distinct(F.when(F.col("revenue") > 0, F.col("clean_title")))
                 .cast("long").alias("active_titles")))


def weekly_box_office_totals(staged: DataFrame) -> DataFrame:
    d = F.col("date")
    return (staged.groupBy(F.year(d).cast("long").alias("year"),
                           iso_week(d).cast("int").alias("week_of_year_iso"))
            .agg(_sum38("revenue").alias("total_revenue"),
                 F.count_distinct(d).cast("long").alias("days"),
                 F.count_distinct("clean_title").cast("long").alias("titles")))


def market_week_over_week(staged: DataFrame) -> DataFrame:
    """Whole-market weekly revenue against the previous week row. The window
    spans the weekly totals, bounded by the calendar (52-53 rows a year)."""
    weeks = weekly_box_office_totals(staged).select("year", "week_of_year_iso", "total_revenue")
    w = Window.orderBy("year", "week_of_year_iso")
    prev = F.lag("total_revenue").over(w)
    return weeks.select("year", "week_of_year_iso", "total_revenue",
                        prev.cast("decimal(38,2)").alias("previous_revenue"),
                        ratio(F.col("total_revenue") - prev, prev).alias("change"))


def theatrical_runs(staged: DataFrame) -> DataFrame:
    """Maximal runs of consecutive revenue days per title.

    The day totals come first (one row per title and day), so the per-title
    window sees at most one row per calendar day whatever the feed volume.
    """
    days = (staged.where(_has_title(staged))
            .groupBy("clean_title", "date").agg(F.sum("revenue").alias("day_revenue")))
    w = Window.partitionBy("clean_title").orderBy("date")
    islands = days.withColumn("_run", F.date_sub(F.col("date"), F.row_number().over(w)))
    return (islands.groupBy("clean_title", "_run")
            .agg(F.min("date").alias("run_start"), F.max("date").alias("run_end"),
                 _sum38("day_revenue").alias("revenue"))
            .select("clean_title", "run_start", "run_end",
                    (F.datediff("run_end", "run_start") + 1).cast("long").alias("days"), "revenue"))


def opening_week_leaders(weekly: DataFrame, movies: DataFrame, k: int = OPENING_LEADERS) -> DataFrame:
    """Films with the strongest opening week per release year."""
    opening = (weekly.where(F.col("week_number_since_release") == 1)
               .groupBy("imdb_id").agg(_sum38("weekly_revenue").alias("opening_revenue")))
    films = movies.where(F.col("released_date").isNotNull()).select(
        "imdb_id", "title", F.year("released_date").cast("int").alias("release_year"))
    rows = opening.join(films, "imdb_id")
    ranked = top_k_per_group(rows, ["release_year"],
                             [F.col("opening_revenue").desc_nulls_last(), F.col("imdb_id").asc()],
                             k, salt_on="imdb_id")
    return ranked.select("release_year", "rank", "imdb_id", "title", "opening_revenue")


def distributor_fiscal_quarter_revenue(staged: DataFrame) -> DataFrame:
    d = F.col("date")
    return (staged.where(F.col("distributor").isNotNull())
            .groupBy("distributor", fiscal_year(d).alias("fiscal_year"),
                     fiscal_quarter(d).alias("fiscal_quarter"))
            .agg(_sum38("revenue").alias("revenue"), F.count(F.lit(1)).cast("long").alias("rows")))


def release_cohort_performance(weekly: DataFrame, movies: DataFrame) -> DataFrame:
    """Films per release-year cohort: revenue, weeks in release, opening share."""
    per_film = (weekly.groupBy("imdb_id")
                .agg(F.sum("weekly_revenue").alias("total"),
                     F.count(F.lit(1)).alias("weeks"),
                     F.sum(F.when(F.col("week_number_since_release") == 1, F.col("weekly_revenue")))
                     .alias("opening"),
                     F.count_if(F.col("week_number_since_release") == 1).alias("opening_weeks")))
    films = movies.select("imdb_id", F.col("year").alias("cohort"))
    share = F.when(F.col("opening_weeks") > 0, ratio(F.col("opening"), F.col("total")))
    return (per_film.join(films, "imdb_id")
            .groupBy("cohort")
            .agg(F.count(F.lit(1)).cast("long").alias("films"),
                 _sum38("total").alias("total_revenue"),
                 F.avg(F.col("weeks").cast("double")).alias("avg_weeks"),
                 F.avg(share).alias("avg_opening_share")))


def run_stage_summary(weekly: DataFrame) -> DataFrame:
    return (weekly.groupBy("run_stage")
            .agg(F.count(F.lit(1)).cast("long").alias("film_weeks"),
                 _sum38("weekly_revenue").alias("total_revenue"),
                 F.avg("drop_percentage").alias("avg_drop")))


def performance_category_counts(weekly: DataFrame) -> DataFrame:
    return (weekly.groupBy("year", "week_of_year_iso", "performance_category")
            .agg(F.count_distinct("imdb_id").cast("long").alias("films"),
                 _sum38("weekly_revenue").alias("revenue")))


def movie_lifetime_totals(daily: DataFrame) -> DataFrame:
    """Per film: lifetime revenue, rows, span and best day (earliest on ties)."""
    best = F.max(F.struct(F.col("revenue").alias("r"),
                          (-F.unix_date("revenue_date")).alias("neg_day")))
    agg = (daily.where(F.col("imdb_id").isNotNull()).groupBy("imdb_id")
           .agg(_sum38("revenue").alias("total_revenue"),
                F.count(F.lit(1)).cast("long").alias("rows"),
                F.min("revenue_date").alias("first_date"), F.max("revenue_date").alias("last_date"),
                best.alias("_best")))
    peak = F.col("_best.r")
    return agg.select("imdb_id", "total_revenue", "rows", "first_date", "last_date",
                      peak.alias("peak_revenue"),
                      F.when(peak.isNotNull(), F.date_from_unix_date(-F.col("_best.neg_day")))
                      .alias("peak_date"))


def box_office_reconciliation(daily: DataFrame, movies: DataFrame) -> DataFrame:
    """Reported box office of each film against revenue summed from the feed."""
    observed = (daily.where(F.col("imdb_id").isNotNull()).groupBy("imdb_id")
                .agg(_sum38("revenue").alias("observed")))
    rows = movies.select("imdb_id", F.col("box_office_total").alias("reported")) \
        .join(observed, "imdb_id", "left")
    return rows.select("imdb_id", "reported", "observed",
                       (F.col("observed") - F.col("reported")).cast("decimal(38,2)").alias("difference"),
                       ratio(F.col("observed"), F.col("reported")).alias("ratio"))


def distributor_year_share(staged: DataFrame) -> DataFrame:
    """Each distributor's share of its year's whole-market revenue (rows with
    no distributor count in the year total). The year window runs over the
    per-(year, distributor) totals only."""
    per = (staged.groupBy(F.year("date").cast("int").alias("year"), "distributor")
           .agg(F.sum("revenue").alias("revenue")))
    year_total = F.sum("revenue").over(Window.partitionBy("year"))
    return (per.select("year", "distributor", "revenue", year_total.alias("_year_total"))
            .where(F.col("distributor").isNotNull())
            .select("year", "distributor", F.col("revenue").cast("decimal(38,2)").alias("revenue"),
                    ratio(F.col("revenue"), F.col("_year_total")).alias("share")))


def approx_distinct_titles_by_distributor(staged: DataFrame,
                                          lg_entries: int = TITLE_SKETCH_LG_ENTRIES) -> DataFrame:
    """Estimated distinct cleaned titles per distributor from a mergeable theta
    sketch: bounded memory per group, partial sketches merged after the
    shuffle, exact while a group has fewer distinct titles than the sketch size."""
    sketch = F.theta_sketch_agg(F.col("clean_title"), lg_entries)
    return (staged.where(F.col("distributor").isNotNull() & _has_title(staged))
            .groupBy("distributor")
            .agg(F.theta_sketch_estimate(sketch).cast("long").alias("titles")))


def approx_weekly_revenue_quantiles(weekly: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of film-week revenue per run stage."""
    q = F.percentile_approx(F.col("weekly_revenue").cast("double"), [0.5, 0.9], accuracy)
    return (weekly.where(F.col("weekly_revenue").isNotNull())
            .groupBy("run_stage")
            .agg(F.count(F.lit(1)).cast("long").alias("film_weeks"), q.alias("_q"))
            .select("run_stage", "film_weeks", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def weekend_revenue_share(daily: DataFrame) -> DataFrame:
    """Per film week (calendar year, ISO week): revenue, the part earned
    Friday to Sunday, and that part's share -- how front-loaded a film is."""
    d = F.col("revenue_date")
    weekend = F.weekday(d) >= 4  # Friday, Saturday, Sunday
    return (daily.where(F.col("imdb_id").isNotNull())
            .groupBy("imdb_id", F.year(d).cast("long").alias("year"),
                     iso_week(d).cast("int").alias("week_of_year_iso"))
            .agg(_sum38("revenue").alias("weekly_revenue"),
                 _sum38(F.when(weekend, F.col("revenue"))).alias("weekend_revenue"))
            .withColumn("weekend_share", ratio(F.col("weekend_revenue"), F.col("weekly_revenue"))))


def distributor_monthly_share(staged: DataFrame) -> DataFrame:
    """Each distributor's share of the month's whole-market revenue (rows
    without a distributor count in the month total)."""
    per = (staged.groupBy(F.trunc("date", "month").alias("month"), "distributor")
           .agg(F.sum("revenue").alias("revenue")))
    total = F.sum("revenue").over(Window.partitionBy("month"))
    return (per.select("month", "distributor", "revenue", total.alias("_total"))
            .where(F.col("distributor").isNotNull())
            .select("month", "distributor", F.col("revenue").cast("decimal(38,2)").alias("revenue"),
                    ratio(F.col("revenue"), F.col("_total")).alias("share")))


def holdover_by_release_month(weekly: DataFrame, movies: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """How well films hold their audience, by calendar month of release: the
    approximate median ratio of a week's revenue to the previous week's
    (weeks after the opening week with positive previous revenue), with the
    number of film weeks behind it."""
    films = movies.where(F.col("released_date").isNotNull()).select(
        "imdb_id", F.month("released_date").cast("int").alias("release_month"))
    held = (weekly.where((F.col("week_number_since_release") > 1) & (F.col("previous_week_revenue") > 0))
            .select("imdb_id", ratio(F.col("weekly_revenue"), F.col("previous_week_revenue")).alias("held"))
            .where(F.col("held").isNotNull()))
    return (held.join(broadcast_if_small(films), "imdb_id")
            .groupBy("release_month")
            .agg(F.count(F.lit(1)).cast("long").alias("film_weeks"),
                 F.percentile_approx("held", 0.5, accuracy).alias("median_holdover")))


def opening_competition(weekly: DataFrame, movies: DataFrame) -> DataFrame:
    """Films by the week (its Monday) they opened in, with their first week's
    revenue and its share of what all films opening that week earned."""
    openings = (weekly.where(F.col("week_number_since_release") == 1)
                .groupBy("imdb_id").agg(_sum38("weekly_revenue").alias("opening_revenue")))
    films = movies.select("imdb_id", "title", F.trunc("released_date", "week").alias("opening_week"))
    week = Window.partitionBy("opening_week")
    return (openings.join(broadcast_if_small(films), "imdb_id")
            .withColumns({"films_opening": F.count(F.lit(1)).over(week).cast("long"),
                          "week_opening_revenue": F.sum("opening_revenue").over(week).cast("decimal(38,2)")})
            .select("opening_week", "imdb_id", "title", "opening_revenue", "films_opening", "week_opening_revenue",
                    ratio(F.col("opening_revenue"), F.col("week_opening_revenue")).alias("share")))


def screen_density(daily: DataFrame, weekly: DataFrame, distributors: DataFrame) -> DataFrame:
    """What one theater earned in a day, by distributor tier and week of run.

    Days are summed up by film, week and distributor before they meet the weekly
    rows, which tell the week of the run, and the distributors' tiers."""
    d = F.col("revenue_date")
    film_weeks = (daily.where(F.col("imdb_id").isNotNull() & F.col("distributor").isNotNull()
                              & F.col("revenue").isNotNull() & (F.col("theaters") > 0))
                  .groupBy("imdb_id", F.year(d).cast("long").alias("year"),
                           iso_week(d).cast("int").alias("week_of_year_iso"), "distributor")
                  .agg(_sum38("revenue").alias("revenue"), F.count(F.lit(1)).alias("days"),
                       F.sum(F.col("theaters").cast("long")).alias("theater_days")))
    run_weeks = (weekly.where(F.col("week_number_since_release").isNotNull())
                 .select("imdb_id", "year", "week_of_year_iso",
                         F.col("week_number_since_release").cast("long").alias("week_number_since_release")))
    tiers = distributors.select("distributor", "distributor_category")
    return (film_weeks.join(run_weeks, ["imdb_id", "year", "week_of_year_iso"]).join(tiers, "distributor")
            .groupBy("distributor_category", "week_number_since_release")
            .agg(F.count_distinct("imdb_id").cast("long").alias("films"), _sum38("revenue").alias("revenue"),
                 F.sum("theater_days").alias("theater_days"), F.sum("days").alias("_days"))
            .select("distributor_category", "week_number_since_release", "films", "revenue", "theater_days",
                    ratio(F.col("theater_days"), F.col("_days")).alias("avg_theaters"),
                    ratio(F.col("revenue"), F.col("theater_days")).alias("revenue_per_theater")))


def talent_track_record(movies: DataFrame, lifetime: DataFrame) -> DataFrame:
    """Films, revenue, ratings and best film of each credited director and actor.
    A film counts in full for each of its people, and once per role."""
    def credits(column: str, role: str):
        names = F.array_distinct(F.transform(F.split(column, ","), lambda n: F.trim(n)))
        named = F.filter(names, lambda n: ~n.isin("", "N/A"))
        return F.coalesce(F.transform(named, lambda n: F.struct(F.lit(role).alias("role"), n.alias("name"))), F.array())

    earned = F.col("total_revenue").isNotNull()
    best = F.min(F.when(earned, F.struct((-F.col("total_revenue")).alias("rank"), "imdb_id")))
    people = F.explode(F.concat(credits("director", "director"), credits("actors", "actor")))
    return (movies.join(lifetime.select("imdb_id", "total_revenue"), "imdb_id", "left")
            .select("imdb_id", "year", "imdb_rating", "total_revenue", people.alias("credit"))
            .groupBy("credit.role", "credit.name")
            .agg(F.count_distinct("imdb_id").cast("long").alias("films"),
                 _sum38("total_revenue").alias("total_revenue"),
                 F.avg(F.col("imdb_rating").cast("double")).alias("avg_rating"),
                 F.min("year").cast("int").alias("first_year"), F.max("year").cast("int").alias("last_year"),
                 best["imdb_id"].alias("best_film")))


def film_attribute_performance(store: DataFrame, lifetime: DataFrame) -> DataFrame:
    """Films, revenue, share of the year's film revenue and mean rating for each
    genre, language, country and age rating of a film year. A film counts in full for
    each of its values, and once for a value that it repeats."""
    def named(attribute: str, values):
        trimmed = F.array_distinct(F.transform(values, lambda v: F.trim(v)))
        kept = F.filter(trimmed, lambda v: ~v.isin("", "N/A"))
        return F.coalesce(F.transform(kept, lambda v: F.struct(F.lit(attribute).alias("attribute"), v.alias("value"))), F.array())

    values = F.concat(named("genre", F.split("m.Genre", ",")), named("language", F.split("m.Language", ",")),
                      named("country", F.split("m.Country", ",")), named("rated", F.array("m.Rated")))
    films = (store.select(F.from_json("data", FILM_ATTRIBUTES).alias("m")).where(F.col("m.Year").rlike(FOUR_DIGIT_YEAR))
             .select(F.col("m.imdbID").alias("imdb_id"), F.col("m.Year").try_cast("int").alias("year"),
                     F.col("m.imdbRating").try_cast("decimal(3,1)").cast("double").alias("rating"), values.alias("values"))
             .join(lifetime.select("imdb_id", "total_revenue"), "imdb_id", "left"))
    years = films.groupBy("year").agg(F.sum("total_revenue").alias("year_revenue"))
    return (films.select("year", "rating", "total_revenue", F.explode("values").alias("v"))
            .groupBy("v.attribute", "v.value", "year")
            .agg(F.count("*").alias("films"), _sum38("total_revenue").alias("total_revenue"), F.avg("rating").alias("avg_rating"))
            .join(years, "year")
            .select("attribute", "value", "year", "films", "total_revenue",
                    ratio(F.col("total_revenue"), F.col("year_revenue")).alias("share"), "avg_rating"))


def weekly_film_chart(daily: DataFrame, movies: DataFrame) -> DataFrame:
    """The chart of each week, Monday to Sunday: films by revenue, with their rank
    the week before, weeks on the chart, best rank and revenue to date. Films
    without revenue in a week aren't on its chart."""
    weeks = (daily.where(F.col("imdb_id").isNotNull())
             .groupBy("imdb_id", F.date_trunc("week", "revenue_date").cast("date").alias("week"))
             .agg(_sum38("revenue").alias("revenue")))
    by_week = Window.partitionBy("imdb_id").orderBy("week")  # bounded by the calendar
    to_date = weeks.withColumn("revenue_to_date", F.sum("revenue").over(by_week).cast("decimal(38,2)"))
    charted = to_date.where(F.col("revenue") > 0).withColumn("less", -F.col("revenue"))
    ranked = number_by_amount(charted, "week", "less", ["imdb_id"], "rank").withColumn("rank", F.col("rank").cast("int"))
    last_week = F.lag("week").over(by_week) == F.date_sub("week", 7)
    return (ranked.select("*", F.when(last_week, F.lag("rank").over(by_week)).alias("previous_rank"),
                          F.count("*").over(by_week).alias("weeks_on_chart"), F.min("rank").over(by_week).alias("best_rank"))
            .join(broadcast_if_small(movies.select("imdb_id", "title")), "imdb_id")
            .select("week", "rank", "imdb_id", "title", "revenue", "previous_rank", "weeks_on_chart", "best_rank", "revenue_to_date"))
