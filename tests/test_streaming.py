"""Feed streams over small invented files, stopped and restarted."""

import datetime as dt

from pyspark.sql import functions as F

from marquee.plans import warehouse as wh
from marquee.sources import schemas
from marquee.streaming import feed as streams

D = dt.date
UTC = dt.timezone.utc

# Invented feed files: repeats, a correction, a NULL id, a bad date and a row
# at or before the watermark.
FILE_1 = [("a", "2024-01-05", "T", "10", "1", "X"), ("a", "2024-01-05", "T", "10", "1", "X"),
          ("b", "2024/01/06", "T", "20", "1", "X"), (None, "2024-01-06", "T", "5", "1", "X"),
          ("c", "oops", "T", "1", "1", "X"), ("old", "2024-01-01", "T", "1", "1", "X")]
FILE_2 = [("a", "2024-01-05", "T", "11", "1", "X"), ("d", "2024-01-07", "T", "N/A", "1", "X"),
          ("seen", "2024-01-08", "T", "1", "1", "X")]
FILE_3 = [("e", "2024-01-09", "T", "3", "1", None), ("b", "2024-01-06", "T", "20", "1", "X")]


def _write(spark, folder, name, rows):
    """One feed file, as an upstream system would drop it into the folder."""
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq
    os.makedirs(folder, exist_ok=True)
    table = pa.table({c: [r[i] for r in rows] for i, c in enumerate(schemas.FEED_COLUMNS)},
                     schema=pa.schema([(c, pa.string()) for c in schemas.FEED_COLUMNS]))
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def _warehouse(spark, root):
    warehouse = wh.Warehouse(spark, root)
    warehouse.tables.write(wh.RAW, spark.createDataFrame(
        [("seen", D(2024, 1, 8), "T", "1", "1", "X", dt.datetime(2024, 1, 9, tzinfo=UTC))], schemas.RAW))
    warehouse.tables.write(wh.LOG, spark.createDataFrame(
        [("revenues_per_day", dt.datetime(2024, 1, 2, 1, tzinfo=UTC), 1)], schemas.INGESTION_LOG))
    return warehouse


def test_ingest_stream_restarts_without_duplicates(spark, tmp_path):
    feed = str(tmp_path / "feed")
    _write(spark, feed, "f1", FILE_1)
    _write(spark, feed, "f2", FILE_2)
    warehouse = _warehouse(spark, str(tmp_path / "wh"))
    checkpoint = str(tmp_path / "ckpt")
    glob = "*.parquet"
    streams.start_feed_ingest(warehouse, feed, checkpoint, glob=glob, max_files_per_trigger=1).awaitTermination()
    first = streams.stream_loaded_rows(warehouse).count()
    # Restart on the same checkpoint with no new file: nothing changes.
    streams.start_feed_ingest(warehouse, feed, checkpoint, glob=glob).awaitTermination()
    assert streams.stream_loaded_rows(warehouse).count() == first
    # A new file after the restart; it repeats (b, 2024-01-06).
    _write(spark, feed, "f3", FILE_3)
    streams.start_feed_ingest(warehouse, feed, checkpoint, glob=glob).awaitTermination()
    rows = streams.stream_loaded_rows(warehouse).collect()
    keys = sorted((r["id"] or "", r["date"]) for r in rows)
    assert keys == [("", D(2024, 1, 6)), ("a", D(2024, 1, 5)), ("b", D(2024, 1, 6)), ("d", D(2024, 1, 7)),
                    ("e", D(2024, 1, 9))]
    log = warehouse.read(wh.LOG).first()
    assert log["last_ingested_date"].astimezone(UTC) == dt.datetime(2024, 1, 9, tzinfo=UTC)


def test_replayed_batch_is_counted_once(spark, tmp_path):
    warehouse = _warehouse(spark, str(tmp_path / "wh"))
    batch = spark.createDataFrame(FILE_1, schemas.FEED)
    streams.load_feed_batch(warehouse, batch, 0, D(2024, 1, 2))
    streams.load_feed_batch(warehouse, batch, 0, D(2024, 1, 2))
    assert streams.stream_loaded_rows(warehouse).count() == 3


def test_daily_totals_stream_equals_batch(spark, tmp_path):
    feed = str(tmp_path / "feed")
    _write(spark, feed, "f1", FILE_1)
    root, checkpoint = str(tmp_path / "out"), str(tmp_path / "ckpt")
    streams.start_daily_totals(spark, feed, root, checkpoint, max_files_per_trigger=1).awaitTermination()
    _write(spark, feed, "f2", FILE_2)
    _write(spark, feed, "f3", FILE_3)
    streams.start_daily_totals(spark, feed, root, checkpoint, max_files_per_trigger=1).awaitTermination()
    from marquee.sources.tables import TableStore
    got = {r["date"]: (r["rows"], r["total_revenue"], r["bad_revenue_rows"])
           for r in TableStore(spark, root).read("daily_totals").collect()}
    batch = streams.daily_totals(spark.createDataFrame(FILE_1 + FILE_2 + FILE_3, schemas.FEED))
    want = {r["date"]: (r["rows"], r["total_revenue"], r["bad_revenue_rows"]) for r in batch.collect()}
    assert got == want and got[D(2024, 1, 7)][2] == 1


def test_distinct_stream_emits_each_record_once(spark, tmp_path):
    feed = str(tmp_path / "feed")
    _write(spark, feed, "f1", FILE_1)
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "ckpt")
    streams.start_distinct_feed(spark, feed, out, checkpoint).awaitTermination()
    _write(spark, feed, "f2", FILE_1 + FILE_2)
    streams.start_distinct_feed(spark, feed, out, checkpoint).awaitTermination()
    got = spark.read.parquet(out)
    assert got.count() == len(set(FILE_1 + FILE_2))
    assert got.groupBy(*schemas.FEED_COLUMNS).count().where(F.col("count") > 1).count() == 0
