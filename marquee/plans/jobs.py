"""Jobs over a folder of input tables, one per warehouse query.

Each job takes ``(spark, data_dir)`` where ``data_dir`` holds the input tables
as ``<name>.parquet`` (revenue_feed, revenue_landed, ingestion_log,
metadata_store, fetch_queue, api_usage, lookup_replies) and returns a
DataFrame. Jobs that must write (facts, loads, state updates, streams) write
under a fresh folder of the shared work root named by ``spark.checkpoint.dir``
and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import (analytics, audit, bridge, comparable, dimensions, enrichment, facts, history, ingest,
                               ledger, merge, quality, reports, staging, suggestions, summaries)
from marquee.operators.forecast import lifetime_revenue_forecast as forecast_lifetime
from marquee.operators.market_forecast import market_revenue_forecast as forecast_market
from marquee.plans import warehouse as wh
from marquee.plans.dashboard import Dashboard
from marquee.sources import schemas
from marquee.sources.tables import TableStore, new_run_folder, read_input

# Fixed clocks of the jobs, so reruns give identical rows.
AUDIT_TIME = staging.DEFAULT_AS_OF                      # 2025-01-01 00:00 UTC
LOAD_TIME = ingest.DEFAULT_LOAD_TIME                    # 2025-01-01 02:00 UTC
ENRICHMENT_DAY = dt.date(2024, 12, 31)
FRESHNESS_AS_OF = dt.datetime(2024, 1, 3, 12, 0, tzinfo=dt.timezone.utc)
WATERMARK_SOURCES = ["revenues_per_day", "revenues_per_week", "missing_source"]


class Inputs:
    """Lazily built frames shared by the jobs of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        return read_input(self.spark, self.data_dir, name)

    def _memo(self, key, build):
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    @property
    def staged(self) -> DataFrame:
        return self._memo("staged", lambda: staging.staged_revenue(self.table("revenue_landed"), AUDIT_TIME))

    @property
    def movies(self) -> DataFrame:
        return self._memo("movies", lambda: dimensions.dim_movies(self.table("metadata_store")))

    @property
    def distributors(self) -> DataFrame:
        return self._memo("distributors", lambda: dimensions.dim_distributors(self.staged))

    @property
    def matches(self) -> DataFrame:
        return self._memo("matches", lambda: facts.daily_matches(self.staged, self.movies))

    @property
    def daily_base(self) -> DataFrame:
        return self._memo("daily_base", lambda: facts.daily_base(self.matches))

    @property
    def daily(self) -> DataFrame:
        return self._memo("daily", lambda: facts.fct_daily_revenues(self.matches, AUDIT_TIME))

    @property
    def int_weekly(self) -> DataFrame:
        return self._memo("int_weekly", lambda: facts.int_weekly_revenues(self.matches))

    @property
    def weekly(self) -> DataFrame:
        return self._memo("weekly", lambda: facts.fct_weekly_revenues(self.int_weekly, AUDIT_TIME))

    def dates(self) -> DataFrame:
        return dimensions.dim_dates(self.spark)

    def marts(self) -> dict[str, DataFrame]:
        return {wh.DIM_DATES: self.dates(), wh.DIM_DISTRIBUTORS: self.distributors,
                wh.DIM_MOVIES: self.movies, wh.FCT_DAILY: self.daily, wh.FCT_WEEKLY: self.weekly}

    def watermark(self) -> dt.date:
        return ingest.watermark_day(self.table("ingestion_log"))


# -- staging and dimensions ----------------------------------------------------

def title_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.title_normalize(Inputs(spark, data_dir).table("revenue_feed"))


def metadata_title_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.metadata_titles(Inputs(spark, data_dir).table("metadata_store"))


def revenue_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.revenue_typed(Inputs(spark, data_dir).table("revenue_landed"))


def staged_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).staged


def dim_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).dates()


def dim_distributors(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).distributors


def dim_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).movies


# -- facts -------------------------------------------------------------------------

def _staged_warehouse(spark: SparkSession, data_dir: str, label: str) -> wh.Warehouse:
    """A warehouse started from the given tables with its staging table
    written, as the daily refresh leaves it before the marts are built."""
    warehouse = _seeded(spark, data_dir, label)
    warehouse.stage_all(AUDIT_TIME)
    return warehouse


def _stored_marts(spark: SparkSession, data_dir: str, label: str) -> dict[str, DataFrame]:
    warehouse = _staged_warehouse(spark, data_dir, label)
    warehouse.rebuild_marts(AUDIT_TIME)
    return warehouse.marts()


def fct_daily_revenues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stages the raw layer, builds the daily fact from the stored staging
    table, writes it partitioned by revenue month and returns the stored rows."""
    warehouse = _staged_warehouse(spark, data_dir, "fct-daily")
    warehouse.build_daily(AUDIT_TIME)
    return warehouse.read(wh.FCT_DAILY).select(*facts.DAILY_COLUMNS)


def int_weekly_revenues(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).int_weekly.select(*facts.WEEKLY_COLUMNS)


def fct_weekly_revenues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the weekly fact, writes it partitioned by year and returns the
    stored rows."""
    warehouse = wh.Warehouse(spark, new_run_folder(spark, "fct-weekly"))
    warehouse.tables.write(wh.FCT_WEEKLY, Inputs(spark, data_dir).weekly.hint("rebalance", "year"),
                           split_by="year")
    return warehouse.read(wh.FCT_WEEKLY).select(*facts.FCT_WEEKLY_COLUMNS)


def film_revenue_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the ledger that counts each record once and for one film."""
    i = Inputs(spark, data_dir)
    store = TableStore(spark, new_run_folder(spark, "film-ledger"))
    store.write(wh.LEDGER, ledger.film_revenue_ledger(i.staged, i.movies))
    return store.read(wh.LEDGER)


def film_metadata_history(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return history.film_metadata_history(i.table("metadata_store"), i.table("lookup_replies"))


# -- title, distributor and market analyses ------------------------------------------

def title_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.title_variant_groups(Inputs(spark, data_dir).staged)


def unmatched_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return analytics.unmatched_titles(i.staged, i.movies)


def shared_clean_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return analytics.shared_clean_titles(i.movies, i.staged)


def distributor_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.distributor_name_variants(Inputs(spark, data_dir).table("revenue_landed"))


def daily_box_office_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.daily_box_office_totals(Inputs(spark, data_dir).staged)


def weekly_box_office_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.weekly_box_office_totals(Inputs(spark, data_dir).staged)


def market_week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.market_week_over_week(Inputs(spark, data_dir).staged)


def theatrical_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.theatrical_runs(Inputs(spark, data_dir).staged)


def opening_week_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return analytics.opening_week_leaders(i.weekly, i.movies)


def distributor_fiscal_quarter_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.distributor_fiscal_quarter_revenue(Inputs(spark, data_dir).staged)


def release_cohort_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return analytics.release_cohort_performance(i.weekly, i.movies)


def run_stage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.run_stage_summary(Inputs(spark, data_dir).weekly)


def performance_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.performance_category_counts(Inputs(spark, data_dir).weekly)


def movie_lifetime_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.movie_lifetime_totals(Inputs(spark, data_dir).daily_base)


def box_office_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return analytics.box_office_reconciliation(i.daily_base, i.movies)


def distributor_year_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.distributor_year_share(Inputs(spark, data_dir).staged)


def approx_distinct_titles_by_distributor(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_distinct_titles_by_distributor(Inputs(spark, data_dir).staged)


def approx_weekly_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_weekly_revenue_quantiles(Inputs(spark, data_dir).weekly)


def weekend_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.weekend_revenue_share(Inputs(spark, data_dir).daily_base)


def distributor_monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.distributor_monthly_share(Inputs(spark, data_dir).staged)


def holdover_by_release_month(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return analytics.holdover_by_release_month(i.weekly, i.movies)


def opening_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return analytics.opening_competition(i.weekly, i.movies)


def screen_density(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return analytics.screen_density(i.daily_base, i.int_weekly, i.distributors)


def talent_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return analytics.talent_track_record(i.movies, analytics.movie_lifetime_totals(i.daily_base))


def film_attribute_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return analytics.film_attribute_performance(i.table("metadata_store"), analytics.movie_lifetime_totals(i.daily_base))


def weekly_film_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return analytics.weekly_film_chart(i.daily_base, i.movies)


def comparable_films(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparable.comparable_films(Inputs(spark, data_dir).daily_base)


def film_match_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return suggestions.film_match_suggestions(analytics.unmatched_titles(i.staged, i.movies), i.movies)


def period_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores a summary of each revenue day, then answers each month and the year
    up to it from these."""
    store = TableStore(spark, new_run_folder(spark, "period-summaries"))
    store.write(wh.DAY_SUMMARIES, summaries.day_summaries(Inputs(spark, data_dir).daily_base))
    return summaries.period_summaries(store.read(wh.DAY_SUMMARIES))


def market_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_market(Inputs(spark, data_dir).staged)


def lifetime_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return forecast_lifetime(i.daily_base, i.movies)


# -- dashboard reports -------------------------------------------------------------

def report_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.report_date_range(Inputs(spark, data_dir).daily_base)


def top_movies_last_week(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return reports.top_movies(i.daily_base, i.movies, "week")


def top_movies_last_month(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return reports.top_movies(i.daily_base, i.movies, "month")


def top_movies_last_year(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return reports.top_movies(i.daily_base, i.movies, "year")


def top_movies_all_time(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return reports.top_movies(i.daily_base, i.movies, "all")


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return reports.revenue_trend(i.daily_base, i.distributors)


def top_distributors(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return reports.top_distributors(i.daily_base, i.distributors)


def distributor_share(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return reports.distributor_share(i.daily_base, i.distributors)


def distributor_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.distributor_leaderboard(Inputs(spark, data_dir).distributors)


def movie_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.movie_titles(Inputs(spark, data_dir).movies)


def movie_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return reports.movie_summary(i.daily_base, i.movies)


def movie_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return reports.movie_daily_series(i.daily_base, i.movies)


def movie_weekly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return reports.movie_weekly_series(i.weekly, i.movies)


# -- quality -------------------------------------------------------------------------
# A single check computes the columns that it looks at, without storing marts; only
# the not-null check needs the daily fact's place in each series. The whole report
# scans stored marts, as after the daily refresh.

def _row_marts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    i = Inputs(spark, data_dir)
    return i.marts() | {wh.FCT_DAILY: i.daily_base}


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_unique_keys(_row_marts(spark, data_dir))


def check_not_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_not_null_columns(Inputs(spark, data_dir).marts())


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_relationships(_row_marts(spark, data_dir))


def check_positive_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.check_positive_values(_row_marts(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_report(_stored_marts(spark, data_dir, "quality-report"))


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return quality.freshness(i.table("revenue_landed"), wh.RAW, FRESHNESS_AS_OF).unionByName(
        quality.freshness(i.staged, wh.STAGED, FRESHNESS_AS_OF))


# -- feed audits and loads -------------------------------------------------------

def feed_duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.feed_duplicate_audit(Inputs(spark, data_dir).table("revenue_feed"))


def feed_bad_values_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes quarantined and valid feed rows in one pass (one folder each)
    and returns the quarantined rows."""
    folder = new_run_folder(spark, "feed-quarantine")
    audit.quarantine_split(Inputs(spark, data_dir).table("revenue_feed")) \
        .write.partitionBy("quarantined").parquet(folder)
    return spark.read.schema(schemas.QUARANTINE).parquet(folder).where("quarantined").select(
        "id", "date", "title", "revenue", "theaters", "distributor", "reasons")


def ingest_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_watermarks(Inputs(spark, data_dir).table("ingestion_log"), WATERMARK_SOURCES)


def pending_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return ingest.pending_rows(i.table("revenue_feed"), i.watermark())


def unlanded_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return ingest.unlanded_rows(i.table("revenue_feed"), i.table("revenue_landed"), i.watermark())


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.load_history(Inputs(spark, data_dir).table("revenue_landed"))


def _seeded(spark: SparkSession, data_dir: str, label: str) -> wh.Warehouse:
    return wh.Warehouse.seeded(spark, new_run_folder(spark, label), data_dir)


def raw_ingest_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads new feed rows into a warehouse started from the given raw layer
    and log; returns the appended rows."""
    warehouse = _seeded(spark, data_dir, "raw-ingest")
    return warehouse.load_feed(Inputs(spark, data_dir).table("revenue_feed"), LOAD_TIME)


def ingest_log_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingestion log after one incremental load."""
    warehouse = _seeded(spark, data_dir, "log-upsert")
    warehouse.load_feed(Inputs(spark, data_dir).table("revenue_feed"), LOAD_TIME)
    return warehouse.read(wh.LOG)


def late_data_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the feed rows that the watermark skipped into a warehouse whose marts
    are built; returns how each month changed."""
    warehouse = _staged_warehouse(spark, data_dir, "late-data")
    warehouse.rebuild_marts(AUDIT_TIME)
    return warehouse.load_late(Inputs(spark, data_dir).table("revenue_feed"), LOAD_TIME, AUDIT_TIME)


def corrections_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the feed's corrections of known records into a warehouse whose marts
    are built; returns how each corrected record changed."""
    warehouse = _staged_warehouse(spark, data_dir, "corrections")
    warehouse.rebuild_marts(AUDIT_TIME)
    return warehouse.load_corrections(Inputs(spark, data_dir).table("revenue_feed"), LOAD_TIME, AUDIT_TIME)


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    return bridge.revenue_bridge(i.table("revenue_feed"), i.table("revenue_landed"), i.staged, i.movies, i.watermark())


# -- enrichment state ---------------------------------------------------------------

def enrich_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    replies = Inputs(spark, data_dir).table("lookup_replies")
    return enrichment.classify_replies(replies).select(
        "reply_id", "request_title", "requested_on", "outcome", "imdb_id", "counted")


def enrichment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    replies = Inputs(spark, data_dir).table("lookup_replies")
    return enrichment.enrichment_summary(enrichment.classify_replies(replies))


def fetch_due(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.fetch_due(Inputs(spark, data_dir).table("fetch_queue"), ENRICHMENT_DAY)


def metadata_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    stored = enrichment.classify_replies(i.table("lookup_replies")) \
        .where(F.col("outcome") == enrichment.STORED) \
        .select("imdb_id", F.col("body").alias("data"),
                F.col("requested_on").alias("last_updated"), "reply_id")
    return merge.metadata_upsert(i.table("metadata_store"), stored)


def usage_accumulate(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    counted = (enrichment.classify_replies(i.table("lookup_replies")).where(F.col("counted"))
               .groupBy(F.col("requested_on").alias("date"))
               .agg(F.count(F.lit(1)).alias("requests")))
    return merge.usage_accumulate(i.table("api_usage"), counted)


def fetch_status_update(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs(spark, data_dir)
    outcomes = enrichment.classify_replies(i.table("lookup_replies")).select(
        F.col("request_title").alias("clean_title"), F.col("requested_on").alias("day"), "outcome")
    return merge.fetch_status_update(i.table("fetch_queue"), outcomes)


def fetch_queue_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuilds the queue from staged revenue, keeping the previous dates, and
    writes it as a new snapshot."""
    i = Inputs(spark, data_dir)
    store = TableStore(spark, new_run_folder(spark, "fetch-queue"))
    store.write(wh.QUEUE, merge.fetch_queue_refresh(i.staged, i.table("fetch_queue")))
    return store.read(wh.QUEUE)


def metadata_enrichment_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """One day's lookup run against a warehouse started from the given queue,
    store and usage log; returns the outcome of each due title."""
    warehouse = _seeded(spark, data_dir, "enrichment-run")
    outcomes = warehouse.enrich(Inputs(spark, data_dir).table("lookup_replies"), ENRICHMENT_DAY)
    return outcomes.select("clean_title", "outcome", "imdb_id", "counted")


def enrichment_daily_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replays the lookup run for every day from the first to the last reply
    day, in order, carrying the queue, store and usage log from day to day; a
    day without replies is a run whose lookups all failed. Returns the final
    queue."""
    warehouse = _seeded(spark, data_dir, "enrichment-backfill")
    replies = Inputs(spark, data_dir).table("lookup_replies")
    first, last = replies.agg(F.min("requested_on"), F.max("requested_on")).first()
    day = first
    while day is not None and day <= last:
        warehouse.enrich(replies, day)
        day += dt.timedelta(days=1)
    return warehouse.read(wh.QUEUE)


# -- whole-warehouse runs -------------------------------------------------------------

def marts_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stages the raw layer, rebuilds every mart from it and the metadata
    store, and returns the rows written per mart."""
    warehouse = _seeded(spark, data_dir, "marts-rebuild")
    warehouse.stage_all(AUDIT_TIME)
    warehouse.rebuild_marts(AUDIT_TIME)
    return warehouse.row_counts(wh.MARTS)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds and stores the marts once, then every report from them."""
    warehouse = _staged_warehouse(spark, data_dir, "dashboard")
    warehouse.rebuild_marts(AUDIT_TIME)
    return warehouse.store_reports()


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily refresh over a warehouse started from the given tables."""
    warehouse = _seeded(spark, data_dir, "warehouse")
    i = Inputs(spark, data_dir)
    return warehouse.refresh(i.table("revenue_feed"), i.table("lookup_replies"), ENRICHMENT_DAY,
                             LOAD_TIME, AUDIT_TIME)


def refresh_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily refresh over a warehouse whose marts are built; returns the films
    that it added, removed or changed."""
    warehouse = _staged_warehouse(spark, data_dir, "refresh-changes")
    warehouse.rebuild_marts(AUDIT_TIME)
    i = Inputs(spark, data_dir)
    return warehouse.refresh_with_report(i.table("revenue_feed"), i.table("lookup_replies"), ENRICHMENT_DAY,
                                         load_time=LOAD_TIME, audit_time=AUDIT_TIME)


def dashboard_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the marts, loads newer feed rows into the raw layer, then answers
    every choice of the dashboard from the stored marts."""
    warehouse = _staged_warehouse(spark, data_dir, "dashboard-session")
    warehouse.rebuild_marts(AUDIT_TIME)
    warehouse.load_feed(Inputs(spark, data_dir).table("revenue_feed"), LOAD_TIME)
    return Dashboard(warehouse).summary()


# -- streams -------------------------------------------------------------------------

def _feed_path(data_dir: str) -> str:
    """The feed as a stream source: one file or a folder that gains files. It is
    written as a pattern, since Spark streams from a plain path only if it is a folder."""
    return f"{data_dir}/revenue_feed.parque[t]"


def stream_ingest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the feed into a warehouse started from the given raw layer and
    log until no file is left; returns the rows the stream appended."""
    from marquee.streaming import feed as streams
    warehouse = _seeded(spark, data_dir, "stream-ingest")
    checkpoint = new_run_folder(spark, "stream-ingest-checkpoint")
    streams.start_feed_ingest(warehouse, _feed_path(data_dir), checkpoint).awaitTermination()
    return streams.stream_loaded_rows(warehouse)


def stream_marts_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streams the feed into a warehouse whose marts are built; returns the weekly
    fact as the stream leaves it."""
    from marquee.streaming import feed as streams
    warehouse = _staged_warehouse(spark, data_dir, "stream-marts")
    warehouse.rebuild_marts(AUDIT_TIME)
    checkpoint = new_run_folder(spark, "stream-marts-checkpoint")
    streams.start_marts_refresh(warehouse, _feed_path(data_dir), checkpoint, as_of=AUDIT_TIME).awaitTermination()
    return warehouse.read(wh.FCT_WEEKLY).select(
        "imdb_id", "year", "week_of_year_iso", "week_number_since_release", "weekly_revenue", "weekly_theaters",
        "revenue_change", "drop_percentage", "cumulative_revenue", "performance_category")


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    from marquee.streaming import feed as streams
    root = new_run_folder(spark, "stream-daily-totals")
    streams.start_daily_totals(spark, _feed_path(data_dir), root, root + "-checkpoint").awaitTermination()
    return TableStore(spark, root).read("daily_totals", streams.schemas.DAILY_TOTALS)


def stream_distinct_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    from marquee.streaming import feed as streams
    root = new_run_folder(spark, "stream-distinct-feed")
    streams.start_distinct_feed(spark, _feed_path(data_dir), root, root + "-checkpoint").awaitTermination()
    return spark.read.schema(streams.schemas.FEED).parquet(root)
