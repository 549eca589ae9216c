"""Streaming jobs over the revenue feed, read as a stream of Parquet files.

* ``start_feed_ingest`` loads new feed records into the raw layer batch by
  batch (``foreachBatch``): rows after the load watermark, one row per
  (id, date) not yet loaded. Each micro-batch writes a folder labelled with
  its batch id; a batch replayed after a crash writes a new folder that
  replaces the earlier one in the table's manifest instead of adding it
  twice, and its anti join ignores folders with its own label.
* ``start_marts_refresh`` also brings staging and facts up to date after each
  batch, so reports needn't wait for the nightly refresh.
* ``start_daily_totals`` keeps running per-day totals in the state store and
  rewrites the (calendar-bounded) result table after each micro-batch.
* ``start_distinct_feed`` drops exact repeats with streaming deduplication and
  appends each distinct record once to a file sink (exactly once).

Progress and state live in the checkpoint folder, so a stopped stream resumes
where it stopped. Deduplication keeps every distinct record in the state
store; for large feeds run the session with the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.functions.parsing import feed_date, money
from marquee.operators import ingest
from marquee.operators.staging import DEFAULT_AS_OF, staged_revenue
from marquee.plans import warehouse as wh
from marquee.sources import schemas
from marquee.sources.tables import TableStore, labelled

FEED_GLOB = "*.parquet"
MARTS_BATCH = "marts-batch"  # begins the names of folders that ``start_marts_refresh`` adds


def feed_stream(spark: SparkSession, feed_dir: str, glob: str = FEED_GLOB,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.FEED).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(feed_dir)


def _start(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _stream_watermark(warehouse: wh.Warehouse, checkpoint: str) -> dt.date:
    """The watermark a stream filters on, fixed when the stream first starts
    and kept beside its checkpoint, so later log updates do not drop rows of
    files that arrive afterwards."""
    store = TableStore(warehouse.spark, checkpoint)
    if store.exists("start_watermark"):
        return store.read("start_watermark").first()["day"]
    day = ingest.watermark_day(warehouse.read(wh.LOG))
    store.write("start_watermark", warehouse.spark.createDataFrame([(day,)], "day date").coalesce(1))
    return day


def move_log(warehouse: wh.Warehouse, loaded: DataFrame, source: str) -> None:
    """Note the rows that a batch has ``loaded``; the watermark never moves back."""
    n, newest = ingest.batch_summary(loaded)
    if n:
        log = warehouse.read(wh.LOG)
        newest = max(newest, ingest.watermark_day(log, source))
        warehouse.tables.write(wh.LOG, ingest.log_upsert(log, source, n, newest))


def load_feed_batch(warehouse: wh.Warehouse, batch: DataFrame, batch_id: int, watermark: dt.date,
                    source: str = ingest.FEED_SOURCE) -> None:
    """Load one micro-batch of feed rows into the raw layer and move the log."""
    label = f"stream-batch-{batch_id:012d}"
    parsed = (batch.withColumn("date_parsed", feed_date(F.col("date")))
              .where(F.col("date_parsed") > F.lit(watermark)))
    # One row per (id, date); the kept row is chosen deterministically so a
    # replayed batch writes the same rows.
    first = F.min(F.struct("title", "revenue", "theaters", "distributor"))
    keyed = (parsed.where(F.col("id").isNotNull()).groupBy("id", "date_parsed").agg(first.alias("r"))
             .select("id", F.col("date_parsed").alias("date"), "r.*"))
    anonymous = parsed.where(F.col("id").isNull()).select(
        "id", F.col("date_parsed").alias("date"), "title", "revenue", "theaters", "distributor")
    # Kept, as it is read twice: for the days it spans, and to be written.
    rows = found = keyed.unionByName(anonymous).persist()
    parts = [p for p in warehouse.tables.parts(wh.RAW) if not labelled(p, label)]
    if parts:
        raw = warehouse.spark.read.schema(schemas.RAW).parquet(*parts)
        span = rows.agg(F.min("date"), F.max("date")).first()
        if span[0] is not None:
            seen = raw.where(F.col("date").between(F.lit(span[0]), F.lit(span[1]))
                             & F.col("id").isNotNull()).select("id", "date")
            rows = ingest.anti_join_on_record(rows, seen)
    rows = rows.withColumn("ingestion_timestamp", F.current_timestamp()).sortWithinPartitions("date", "id")
    written_path = warehouse.tables.append(wh.RAW, rows, label=label)
    found.unpersist()
    written = warehouse.spark.read.schema(schemas.RAW).parquet(written_path)
    move_log(warehouse, written, source)


def start_feed_ingest(warehouse: wh.Warehouse, feed_dir: str, checkpoint: str,
                      glob: str = FEED_GLOB, available_now: bool = True,
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start loading feed files from ``feed_dir`` into the warehouse's raw layer."""
    watermark = _stream_watermark(warehouse, checkpoint)
    stream = feed_stream(warehouse.spark, feed_dir, glob, max_files_per_trigger)
    writer = (stream.writeStream.option("checkpointLocation", os.path.join(checkpoint, "ingest"))
              .foreachBatch(lambda df, bid: load_feed_batch(warehouse, df, bid, watermark)))
    return _start(writer, available_now)


def refresh_marts_batch(warehouse: wh.Warehouse, batch: DataFrame, batch_id: int, watermark: dt.date,
                        as_of: dt.datetime = DEFAULT_AS_OF, source: str = ingest.FEED_SOURCE) -> None:
    """Load one micro-batch into the raw layer and bring log, staging and facts up
    to date. A batch without new rows changes nothing.

    A row is new if the raw layer lacks its (id, date), apart from what this stream
    has loaded itself. So repeated feed rows all load, as in one load of the whole
    feed, however they are spread over files. Raw and staged rows lie in folders named
    for the batch; a batch replayed after a crash replaces them."""
    label = f"{MARTS_BATCH}-{batch_id:012d}"
    others = [p for p in warehouse.tables.parts(wh.RAW) if not labelled(p, MARTS_BATCH)]
    reader = warehouse.spark.read.schema(schemas.RAW)
    known = reader.parquet(*others) if others else warehouse.spark.createDataFrame([], schemas.RAW)
    warehouse.tables.write(wh.STREAMED_ROWS, ingest.new_feed_rows(batch, known, watermark, as_of=None))
    rows = warehouse.tables.read(wh.STREAMED_ROWS)
    if rows.isEmpty():
        return
    warehouse.tables.append(wh.RAW, rows.sortWithinPartitions("date", "id"), label=label)
    move_log(warehouse, rows, source)
    warehouse.add_staged(staged_revenue(rows, as_of), label, as_of)


def start_marts_refresh(warehouse: wh.Warehouse, feed_dir: str, checkpoint: str,
                        glob: str = FEED_GLOB, available_now: bool = True,
                        max_files_per_trigger: int | None = None,
                        as_of: dt.datetime = DEFAULT_AS_OF) -> StreamingQuery:
    """Keep the marts of a warehouse current while feed files arrive in ``feed_dir``.

    The marts must have been built once. Each batch computes anew only the titles it
    has rows of, and writes only the months and years that change."""
    watermark = _stream_watermark(warehouse, checkpoint)
    stream = feed_stream(warehouse.spark, feed_dir, glob, max_files_per_trigger)
    writer = (stream.writeStream.option("checkpointLocation", os.path.join(checkpoint, "marts"))
              .foreachBatch(lambda df, bid: refresh_marts_batch(warehouse, df, bid, watermark, as_of)))
    return _start(writer, available_now)


def stream_loaded_rows(warehouse: wh.Warehouse) -> DataFrame:
    """Rows the feed stream has appended to the raw layer."""
    parts = [p for p in warehouse.tables.parts(wh.RAW) if os.path.basename(p).startswith("stream-batch-")]
    if not parts:
        return warehouse.spark.createDataFrame([], schemas.RAW)
    return warehouse.spark.read.schema(schemas.RAW).parquet(*parts)


def daily_totals(stream: DataFrame) -> DataFrame:
    """Running per-day totals of readable feed rows (a streaming aggregation
    whose state holds one row per revenue day)."""
    rows = stream.select(feed_date(F.col("date")).alias("date"), money(F.col("revenue")).alias("revenue")) \
        .where(F.col("date").isNotNull())
    return rows.groupBy("date").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.sum("revenue").cast("decimal(38,2)").alias("total_revenue"),
        F.count_if(F.col("revenue").isNull()).cast("long").alias("bad_revenue_rows"))


def start_daily_totals(spark: SparkSession, feed_dir: str, result_root: str, checkpoint: str,
                       glob: str = FEED_GLOB, available_now: bool = True,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep ``daily_totals`` up to date in table ``daily_totals`` under ``result_root``."""
    store = TableStore(spark, result_root)
    totals = daily_totals(feed_stream(spark, feed_dir, glob, max_files_per_trigger))
    writer = (totals.writeStream.outputMode("complete")
              .option("checkpointLocation", os.path.join(checkpoint, "daily-totals"))
              .foreachBatch(lambda df, bid: store.write("daily_totals", df)))
    return _start(writer, available_now)


def start_distinct_feed(spark: SparkSession, feed_dir: str, output: str, checkpoint: str,
                        glob: str = FEED_GLOB, available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append each distinct feed record (all six columns, NULL equal to NULL)
    once to Parquet files under ``output``."""
    distinct = feed_stream(spark, feed_dir, glob, max_files_per_trigger).dropDuplicates(schemas.FEED_COLUMNS)
    writer = (distinct.writeStream.format("parquet").outputMode("append")
              .option("path", output)
              .option("checkpointLocation", os.path.join(checkpoint, "distinct-feed")))
    return _start(writer, available_now)
