"""The warehouse: raw, staging and mart layers kept in a ``TableStore``.

Each step reads the current tables, computes the next state with the pure
operators, and writes it as one action. Steps are ordered so that a crash at
any point can simply be rerun: raw rows are appended before the log moves
(the (id, date) anti join absorbs a replay), enrichment outcomes are written
once and then applied, and marts are rebuilt in full.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import (changes, corrections, dimensions, enrichment, facts, ingest, ledger, merge, quality,
                               reports, staging)
from marquee.operators.joins import broadcast_if_small, is_small
from marquee.sources import schemas
from marquee.sources.tables import TableStore

RAW = "raw_revenues_per_day"
LOG = "raw_ingestion_log"
STAGED = "stg_revenue_per_day"
QUEUE = "stg_movies_to_fetch"
STORE = "stg_omdb_raw_data"
USAGE = "stg_omdb_api_usage_log"
OUTCOMES = "enrichment_outcomes"
REPLIES = "lookup_replies"
DIM_DATES = "dim_dates"
DIM_DISTRIBUTORS = "dim_distributors"
DIM_MOVIES = "dim_movies"
FCT_DAILY = "fct_daily_revenues"
FCT_WEEKLY = "fct_weekly_revenues"
LEDGER = "film_revenue_ledger"
DAY_SUMMARIES = "day_summaries"
LATE_ROWS = "late_rows"
STREAMED_ROWS = "streamed_rows"
RESTATED_TITLES = "restated_titles"
RESTATED_FILMS = "restated_films"
CORRECTIONS = "corrections"
CORRECTED = "corrected_records"
CORRECTION_REPORT = "correction_report"
CHANGE_REPORT = "refresh_changes"

# The facts lie in subfolders by these columns.
FACT_SPLITS = {FCT_DAILY: "revenue_month", FCT_WEEKLY: "year"}

MARTS = [DIM_DATES, DIM_DISTRIBUTORS, DIM_MOVIES, FCT_DAILY, FCT_WEEKLY]

# What each report adds up, where it reports revenue.
REPORT_REVENUE = {"revenue_trend": "daily_revenue", "movie_daily_series": "revenue",
                  "movie_weekly_series": "weekly_revenue"}
REFRESH_TABLES = [RAW, LOG, STAGED, QUEUE, STORE, USAGE] + MARTS

# Given tables a warehouse can start from, by warehouse table.
SEED_TABLES = {RAW: "revenue_landed", LOG: "ingestion_log", STORE: "metadata_store",
               QUEUE: "fetch_queue", USAGE: "api_usage"}

SCHEMAS = {RAW: schemas.RAW, LOG: schemas.INGESTION_LOG, STAGED: schemas.STAGED,
           QUEUE: schemas.FETCH_QUEUE, STORE: schemas.METADATA_STORE, USAGE: schemas.API_USAGE,
           FCT_DAILY: schemas.FCT_DAILY, FCT_WEEKLY: schemas.FCT_WEEKLY}


class Warehouse:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.tables = TableStore(spark, root)

    @classmethod
    def seeded(cls, spark: SparkSession, root: str, data_dir: str,
               tables: dict[str, str] | None = None) -> "Warehouse":
        """A warehouse whose state tables start as the given Parquet tables
        (referenced in place, not copied)."""
        import os
        wh = cls(spark, root)
        for table, source in (tables or SEED_TABLES).items():
            # The raw layer keeps whatever columns its files have.
            wh.tables.adopt(table, os.path.join(data_dir, f"{source}.parquet"), None if table == RAW else SCHEMAS[table])
        return wh

    def read(self, name: str) -> DataFrame:
        return self.tables.read(name, SCHEMAS.get(name))

    # -- raw layer -------------------------------------------------------
    def load_feed(self, feed: DataFrame, as_of: dt.datetime = ingest.DEFAULT_LOAD_TIME,
               source: str = ingest.FEED_SOURCE) -> DataFrame:
        """Append new feed rows to the raw layer, then move the log. Returns the
        appended rows as written."""
        log = self.read(LOG)
        watermark = ingest.watermark_day(log, source)
        batch = ingest.new_feed_rows(feed, self.read(RAW), watermark, as_of)
        # Sorted by day inside each file, so the date bound of later loads'
        # anti joins skips row groups through Parquet statistics.
        folder = self.tables.append(RAW, batch.sortWithinPartitions("date", "id"))
        written = self.spark.read.schema(schemas.RAW).parquet(folder)
        rows, newest = ingest.batch_summary(written)
        if rows:
            self.tables.write(LOG, ingest.log_upsert(log, source, rows, newest))
        return written

    # -- staging -----------------------------------------------------------
    def stage_all(self, as_of: dt.datetime = staging.DEFAULT_AS_OF) -> None:
        """Restage the whole raw layer with the columns that it has now."""
        self.tables.write(STAGED, staging.staged_revenue(self.tables.read(RAW), as_of))

    def stage_incremental(self, as_of: dt.datetime = staging.DEFAULT_AS_OF) -> None:
        """Stage the raw rows after the newest staged day. They are appended as a
        new folder, since later days never replace staged rows. The staged table
        takes over the raw layer's current columns, also if no row is new."""
        previous = self.tables.read(STAGED) if self.tables.exists(STAGED) else None
        self.tables.append(STAGED, merge.staged_after(self.tables.read(RAW), previous, staging.staged_revenue, as_of))

    def refresh_queue(self) -> None:
        previous = self.read(QUEUE)
        self.tables.write(QUEUE, merge.fetch_queue_refresh(self.read(STAGED), previous))

    # -- enrichment ----------------------------------------------------------
    def enrich(self, replies: DataFrame | None, day: dt.date, lookup=None) -> DataFrame:
        """One lookup run for ``day``: outcomes are written once, then applied to
        the metadata store, the usage log and the queue. Returns the outcomes.

        ``replies`` are recorded service replies; alternatively ``lookup``
        (title -> (status, body)) asks the service from the executors, and the
        replies are written once before use, since a rerun task may repeat a
        request. Once the service's quota is spent, titles not yet answered stay
        due for the next run.
        """
        queue = self.read(QUEUE)
        due = enrichment.fetch_due(queue, day)
        if lookup is not None:
            self.tables.write(REPLIES, enrichment.fetch_replies(due, lookup, day))
            replies = self.tables.read(REPLIES)
        lookups = enrichment.run_lookups(due, enrichment.first_reply_per_title(replies, day))
        self.tables.write(OUTCOMES, lookups)
        outcomes = enrichment.apply_stop(self.tables.read(OUTCOMES), live=lookup is not None)

        fetched = outcomes.where(F.col("outcome") == enrichment.STORED).select(
            "imdb_id", F.col("body").alias("data"), F.lit(day).alias("last_updated"),
            F.col("rank").alias("reply_id"))
        self.tables.write(STORE, merge.metadata_upsert(self.read(STORE), fetched))

        counted = outcomes.where(F.col("counted")).agg(F.count(F.lit(1)).alias("requests")) \
            .where(F.col("requests") > 0).select(F.lit(day).alias("date"), "requests")
        self.tables.write(USAGE, merge.usage_accumulate(self.read(USAGE), counted))

        applied = outcomes.where(F.col("outcome").isin(enrichment.STORED, enrichment.ERROR)) \
            .select("clean_title", "outcome", F.lit(day).alias("day"))
        self.tables.write(QUEUE, merge.fetch_status_update(queue, applied))
        return outcomes

    # -- marts -------------------------------------------------------------
    def rebuild_marts(self, as_of: dt.datetime = staging.DEFAULT_AS_OF) -> None:
        """Overwrite every dimension and fact. The daily fact is written
        partitioned by revenue month and the weekly one by year, each after a
        rebalance on the partition column so files are few and evenly sized;
        the weekly fact reads the stored daily fact."""
        staged = self.read(STAGED)
        self.tables.write(DIM_DATES, dimensions.dim_dates(self.spark))
        self.tables.write(DIM_DISTRIBUTORS, dimensions.dim_distributors(staged))
        self.build_daily(as_of)
        self.build_weekly(as_of)

    def build_daily(self, as_of: dt.datetime = staging.DEFAULT_AS_OF) -> None:
        """Write the film dimension and the daily fact (partitioned by revenue
        month) from the stored staging table and metadata store."""
        self.tables.write(DIM_MOVIES, dimensions.dim_movies(self.read(STORE)))
        movies = self.tables.read(DIM_MOVIES)
        self.tables.write(FCT_DAILY, self.daily_fact(self.read(STAGED), movies, as_of), split_by=FACT_SPLITS[FCT_DAILY])

    def daily_fact(self, staged: DataFrame, movies: DataFrame, as_of: dt.datetime) -> DataFrame:
        """The daily fact of stored staged rows, gathered by revenue month. Its keys are
        added last, so that rows move without them."""
        matches = facts.daily_matches(staged, movies)
        series = facts.daily_series(matches, skew_safe=facts.has_long_series(matches))
        return facts.daily_fact(series.hint("rebalance", FACT_SPLITS[FCT_DAILY]), as_of)

    def build_weekly(self, as_of: dt.datetime = staging.DEFAULT_AS_OF) -> None:
        """Write the weekly fact (partitioned by year) from the stored daily fact."""
        weekly = facts.fct_weekly_revenues(facts.int_weekly_revenues(self.read(FCT_DAILY)), as_of)
        self.tables.write(FCT_WEEKLY, weekly.hint("rebalance", "year"), split_by=FACT_SPLITS[FCT_WEEKLY])

    def build_ledger(self) -> None:
        """Write the film revenue ledger from the stored staging table and film dimension."""
        self.tables.write(LEDGER, ledger.film_revenue_ledger(self.read(STAGED), self.read(DIM_MOVIES)))

    # -- late rows ---------------------------------------------------------
    def load_late(self, feed: DataFrame, load_time: dt.datetime = ingest.DEFAULT_LOAD_TIME,
                  audit_time: dt.datetime = staging.DEFAULT_AS_OF, source: str = ingest.FEED_SOURCE) -> DataFrame:
        """Load the feed rows that arrived after the watermark had passed their
        day, and bring staging and facts up to date. The watermark stays.

        Rows without an id can't be told from loaded ones and stay out. The raw
        layer gets the rows last: until then a rerun finds the same late rows again,
        and its staged rows replace those of the failed run. Returns for each month
        with late rows their number, the staged revenue before and after, and the
        films concerned."""
        skipped = ingest.unlanded_rows(feed, self.read(RAW), ingest.watermark_day(self.read(LOG), source))
        self.tables.write(LATE_ROWS, ingest.source_scan(skipped.where(F.col("id").isNotNull()), load_time))
        late = self.tables.read(LATE_ROWS)
        n_late, code = late.agg(F.count("*"), F.bit_xor(F.xxhash64(*late.columns))).first()
        staged = staging.staged_revenue(late, audit_time)
        if n_late:
            self.add_staged(staged, f"late-{n_late}-{code & (1 << 64) - 1:x}", audit_time)
            self.tables.append(RAW, late)
        return merge.month_changes(staged, self.read(STAGED), self.read(DIM_MOVIES))

    def add_staged(self, staged: DataFrame, label: str, as_of: dt.datetime = staging.DEFAULT_AS_OF) -> None:
        """Add staged rows and bring the marts up to date with them. Rows added under
        the same ``label`` before are replaced, so a failed call can be repeated."""
        self.tables.append(STAGED, staged, label=label)
        self.tables.write(DIM_DISTRIBUTORS, dimensions.dim_distributors(self.read(STAGED)))
        self.restate(staged.select("clean_title").distinct(), as_of)

    def load_corrections(self, feed: DataFrame, load_time: dt.datetime = ingest.DEFAULT_LOAD_TIME,
                         audit_time: dt.datetime = staging.DEFAULT_AS_OF) -> DataFrame:
        """Load the feed's corrections of records that the raw layer has, and restate
        staging and facts with them. The watermark stays.

        One row replaces all staged rows of a corrected record. The raw layer gets the
        corrections last, so a rerun after a failure finds them again. Returns each
        corrected record with its revenue before and after."""
        self.tables.write(CORRECTIONS, ingest.source_scan(corrections.feed_corrections(feed, self.read(RAW)), load_time))
        loaded = self.tables.read(CORRECTIONS)
        self.tables.write(CORRECTED, corrections.corrected_records(staging.staged_revenue(loaded, audit_time)))
        corrected, staged = self.tables.read(CORRECTED), self.read(STAGED)
        self.tables.write(CORRECTION_REPORT, corrections.correction_report(loaded, corrected, staged))
        if not loaded.isEmpty():
            records = broadcast_if_small(corrected.select(*corrections.RECORD))
            titles = (staged.join(records, corrections.RECORD, "left_semi").select("clean_title")
                      .union(corrected.select("clean_title")).distinct())
            self.tables.write(STAGED, staged.join(records, corrections.RECORD, "left_anti")
                              .select(*staged.columns).unionByName(corrected))
            self.tables.write(DIM_DISTRIBUTORS, dimensions.dim_distributors(self.read(STAGED)))
            self.restate(titles, audit_time)
            self.tables.append(RAW, loaded)
        return self.tables.read(CORRECTION_REPORT)

    def restate(self, titles: DataFrame, as_of: dt.datetime = staging.DEFAULT_AS_OF) -> None:
        """Bring both facts up to date where staged rows of ``titles``
        (clean_title) have changed. A row's position and its neighbours depend on its
        title's other rows only, so no further title is computed anew."""
        titles = self.stored(RESTATED_TITLES, titles)
        movies = self.read(DIM_MOVIES)
        self.replace_changed(FCT_DAILY, titles, self.daily_fact(merge.rows_of(self.read(STAGED), titles), movies, as_of))
        films = self.stored(RESTATED_FILMS, movies.join(titles, "clean_title").select("imdb_id").distinct())
        weekly = facts.int_weekly_revenues(merge.rows_of(self.read(FCT_DAILY), films))
        self.replace_changed(FCT_WEEKLY, films, facts.fct_weekly_revenues(weekly, as_of).hint("rebalance", "year"))

    def stored(self, name: str, df: DataFrame) -> DataFrame:
        """``df`` as a table, so that several steps can read it without computing it anew."""
        self.tables.write(name, df)
        return self.tables.read(name)

    def replace_changed(self, fact: str, keys: DataFrame, fresh: DataFrame) -> None:
        """Replace a fact's rows of ``keys`` by ``fresh``, and change only those
        months (or years) in which something other than updated_at differs.

        The fresh rows are written once, and the changed months take over their
        folders. The other rows of these months lie in good order already, so they
        are copied as they lie unless there are too many keys to send to every task."""
        split_by = FACT_SPLITS[fact]
        prepared = self.tables.prepare_split(fact, fresh)
        current, few = self.read(fact), is_small(keys)
        keys = F.broadcast(keys) if few else keys
        compared = [c for c in current.columns if c != "updated_at"]
        values = merge.differing_values(merge.rows_of(current, keys).select(*compared),
                                        self.tables.read_part(prepared).select(*compared), split_by)
        others = merge.rows_of(current.where(F.col(split_by).isin(values)), keys, "left_anti")
        self.tables.replace_split(fact, others if few else others.hint("rebalance", split_by), values, prepared)

    def marts(self) -> dict[str, DataFrame]:
        return {name: self.read(name) for name in MARTS}

    def reports(self) -> dict[str, DataFrame]:
        """Every dashboard report and the quality report, read from the stored
        marts alone: later raw rows show only after the next rebuild."""
        marts = self.marts()
        daily, movies, distributors = marts[FCT_DAILY], marts[DIM_MOVIES], marts[DIM_DISTRIBUTORS]
        return {
            "report_date_range": reports.report_date_range(daily),
            "top_movies_last_week": reports.top_movies(daily, movies, "week"),
            "top_movies_last_month": reports.top_movies(daily, movies, "month"),
            "top_movies_last_year": reports.top_movies(daily, movies, "year"),
            "top_movies_all_time": reports.top_movies(daily, movies, "all"),
            "revenue_trend": reports.revenue_trend(daily, distributors),
            "top_distributors": reports.top_distributors(daily, distributors),
            "distributor_share": reports.distributor_share(daily, distributors),
            "distributor_leaderboard": reports.distributor_leaderboard(distributors),
            "movie_titles": reports.movie_titles(movies),
            "movie_summary": reports.movie_summary(daily, movies),
            "movie_daily_series": reports.movie_daily_series(daily, movies),
            "movie_weekly_series": reports.movie_weekly_series(marts[FCT_WEEKLY], movies),
            "quality_report": quality.quality_report(marts),
        }

    def store_reports(self) -> DataFrame:
        """Write each report as its own table; returns report, row_count and
        revenue, the sum of the revenue that it shows."""
        totals = []
        for name, report in self.reports().items():
            self.tables.write(name, report)
            column = REPORT_REVENUE.get(name, "total_revenue")
            revenue = F.sum(column) if column in report.columns else F.lit(None)
            totals.append(self.tables.read(name, report.schema).agg(
                F.count("*").alias("row_count"), revenue.cast("decimal(38,2)").alias("revenue"))
                .select(F.lit(name).alias("report"), "row_count", "revenue"))
        return reduce(DataFrame.unionByName, totals)

    def row_counts(self, names: list[str]) -> DataFrame:
        """(table_name, row_count) of the given tables as they are now."""
        counts = [self.read(n).agg(F.count(F.lit(1)).cast("long").alias("row_count"))
                  .select(F.lit(n).alias("table_name"), "row_count") for n in names]
        return reduce(DataFrame.unionByName, counts)

    # -- the daily job -------------------------------------------------------
    def refresh(self, feed: DataFrame, replies: DataFrame, day: dt.date,
                load_time: dt.datetime = ingest.DEFAULT_LOAD_TIME,
                audit_time: dt.datetime = staging.DEFAULT_AS_OF,
                incremental_staging: bool = False) -> DataFrame:
        """Load new feed rows, restage the raw layer, refresh the queue, run the
        day's enrichment and rebuild the marts; returns row counts.

        By default the whole raw layer is restaged; ``incremental_staging``
        stages only days after the staged maximum instead, which keeps the
        daily cost proportional to new data on a large raw layer."""
        self.load_feed(feed, load_time)
        if incremental_staging and self.tables.exists(STAGED):
            self.stage_incremental(audit_time)
        else:
            self.stage_all(audit_time)
        self.refresh_queue()
        self.enrich(replies, day)
        self.rebuild_marts(audit_time)
        return self.row_counts(REFRESH_TABLES)

    def refresh_with_report(self, feed: DataFrame, replies: DataFrame, day: dt.date, **options) -> DataFrame:
        """Run ``refresh`` and write which films it changed, compared with the marts
        stored before. These stay readable, as tables keep their earlier folders."""
        before = self.read(DIM_MOVIES), self.read(FCT_DAILY)
        self.refresh(feed, replies, day, **options)
        self.tables.write(CHANGE_REPORT, changes.film_changes(*before, self.read(DIM_MOVIES), self.read(FCT_DAILY)))
        return self.tables.read(CHANGE_REPORT)
