"""Loads, upserts and enrichment on small invented state tables."""

import datetime as dt
import time
import json

from pyspark.sql import Window
from pyspark.sql import functions as F

from marquee.operators import enrichment, ingest, merge
from marquee.plans import warehouse as wh
from marquee.sources import schemas
from marquee.sources.tables import TableStore

D = dt.date
UTC = dt.timezone.utc


def test_watermark_defaults(spark):
    log = spark.createDataFrame([("revenues_per_day", None, None), ("other", dt.datetime(2024, 1, 1, tzinfo=UTC), 3)],
                                schemas.INGESTION_LOG)
    rows = {r[0]: r[1] for r in ingest.ingest_watermarks(log, ["revenues_per_day", "other", "missing"]).collect()}
    assert rows["revenues_per_day"] == rows["missing"]
    assert rows["revenues_per_day"].replace(tzinfo=None) == dt.datetime(1900, 1, 1)
    assert ingest.watermark_day(spark.createDataFrame([], schemas.INGESTION_LOG)) == D(1900, 1, 1)


def _feed(spark, rows):
    return spark.createDataFrame([(i, d, "T", "1", "1", "X") for i, d in rows], schemas.FEED)


def test_incremental_load_and_replay(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    raw0 = spark.createDataFrame([("c", D(2023, 3, 5), "T", "1", "1", "X", dt.datetime(2023, 3, 6, tzinfo=UTC))],
                                 schemas.RAW)
    store.write(wh.RAW, raw0)
    log0 = spark.createDataFrame([("revenues_per_day", dt.datetime(2023, 3, 4, 1, 0, tzinfo=UTC), 1)],
                                 schemas.INGESTION_LOG)
    store.write(wh.LOG, log0)
    warehouse = wh.Warehouse(spark, str(tmp_path))
    feed = _feed(spark, [("a", "2023-03-04"), ("b", "2023-03-05"), ("b", "2023-03-05"), ("c", "2023-03-05"),
                         ("c", "2023-03-06"), ("d", "oops"), (None, "2023-03-07")])
    loaded = warehouse.load_feed(feed)
    assert sorted((r["id"] or "", r["date"]) for r in loaded.collect()) == \
        [("", D(2023, 3, 7)), ("b", D(2023, 3, 5)), ("b", D(2023, 3, 5)), ("c", D(2023, 3, 6))]
    log = warehouse.read(wh.LOG).first()
    assert log["record_count"] == 4
    assert log["last_ingested_date"].astimezone(UTC) == dt.datetime(2023, 3, 7, tzinfo=UTC)
    # A second run sees the newer watermark and loads nothing; the log stays.
    assert warehouse.load_feed(feed).count() == 0
    assert warehouse.read(wh.LOG).first()["record_count"] == 4
    assert warehouse.read(wh.RAW).count() == 5


def test_log_upsert_keeps_other_sources(spark):
    log = spark.createDataFrame([("revenues_per_day", None, None), ("x", None, 1)], schemas.INGESTION_LOG)
    out = {r[0]: r for r in ingest.log_upsert(log, "revenues_per_day", 7, D(2024, 1, 2)).collect()}
    assert out["revenues_per_day"]["record_count"] == 7 and out["x"]["record_count"] == 1
    assert ingest.log_upsert(log, "revenues_per_day", 0, None) is log


def _staged(spark, rows, when):
    return spark.createDataFrame(
        [(i, d, "T", "t", None, None, "X", when, when) for i, d in rows], schemas.STAGED)


def test_incremental_staging_appends_and_follows_columns(spark, tmp_path):
    when = dt.datetime(2023, 3, 6, tzinfo=UTC)
    warehouse = wh.Warehouse(spark, str(tmp_path))

    def raw(rows):
        return spark.createDataFrame([(i, d, "T", "1", "1", "X", when) for i, d in rows], schemas.RAW)

    def staged():
        return warehouse.tables.read(wh.STAGED)

    warehouse.tables.write(wh.RAW, raw([("a", D(2023, 3, 4)), ("b", D(2023, 3, 5))]))
    warehouse.stage_incremental(when)
    before = warehouse.tables.parts(wh.STAGED)
    warehouse.tables.append(wh.RAW, raw([("late", D(2023, 3, 5)), ("m", D(2023, 3, 6))]))
    warehouse.stage_incremental(when)
    after = warehouse.tables.parts(wh.STAGED)
    assert after[:-1] == before and spark.read.parquet(after[-1]).count() == 1
    assert sorted(r["id"] for r in staged().collect()) == ["a", "b", "m"]

    warehouse.tables.append(wh.RAW, raw([("n", D(2023, 3, 7))]).withColumn("territory", F.lit("west")))
    warehouse.stage_incremental(when)
    assert {r["id"]: r["territory"] for r in staged().collect()} == {"a": None, "b": None, "m": None, "n": "west"}
    # A load without distributor and territory, and with theaters as numbers.
    warehouse.tables.append(wh.RAW, raw([("o", D(2023, 3, 8))]).drop("distributor")
                            .withColumn("theaters", F.lit(3)))
    warehouse.stage_incremental(when)
    assert staged().count() == 5 and not {"territory", "distributor"} & set(staged().columns)
    assert {r["id"]: r["theaters"] for r in staged().collect()} == {"a": 1, "b": 1, "m": 1, "n": 1, "o": 3}
    # Columns change although no row is new; what was dropped stays lost.
    warehouse.tables.append(wh.RAW, raw([("late", D(2023, 3, 8))]))
    warehouse.stage_incremental(when)
    assert {r["distributor"] for r in staged().collect()} == {None} and staged().count() == 5


def test_schema_sync_follows_batch(spark):
    existing = spark.createDataFrame([("a", 1, "x")], "id string, theaters int, gone string")
    batch = spark.createDataFrame([("b", 2, "domestic")], "id string, theaters bigint, territory string")
    out = merge.schema_sync(existing, batch)
    assert [(f.name, f.dataType) for f in out.schema] == [(f.name, f.dataType) for f in batch.schema]
    assert sorted(tuple(r) for r in out.collect()) == [("a", 1, None), ("b", 2, "domestic")]


def test_metadata_upsert_latest_wins(spark):
    store = spark.createDataFrame([("tt1", "old", D(2024, 1, 1)), ("tt3", "keep", D(2024, 1, 1))],
                                  schemas.METADATA_STORE)
    fetched = spark.createDataFrame([("tt1", "new", D(2024, 2, 1), 1), ("tt1", "newer", D(2024, 2, 1), 5),
                                     ("tt2", "first", D(2024, 2, 1), 2)],
                                    "imdb_id string, data string, last_updated date, reply_id bigint")
    got = {r[0]: (r[1], r[2]) for r in merge.metadata_upsert(store, fetched).collect()}
    assert got == {"tt1": ("newer", D(2024, 2, 1)), "tt2": ("first", D(2024, 2, 1)), "tt3": ("keep", D(2024, 1, 1))}


def test_usage_accumulates(spark):
    usage = spark.createDataFrame([(D(2024, 1, 1), 5), (D(2024, 1, 2), None)], schemas.API_USAGE)
    counted = spark.createDataFrame([(D(2024, 1, 1), 3), (D(2024, 1, 3), 2)], "date date, requests bigint")
    got = {r[0]: r[1] for r in merge.usage_accumulate(usage, counted).collect()}
    assert got == {D(2024, 1, 1): 8, D(2024, 1, 2): 0, D(2024, 1, 3): 2}


def test_status_update_keeps_other_date(spark):
    queue = spark.createDataFrame([("a", D(2024, 1, 1), None, D(2024, 3, 1)), ("b", None, None, None)],
                                  schemas.FETCH_QUEUE)
    outcomes = spark.createDataFrame([("a", D(2024, 3, 15), "stored"), ("b", D(2024, 3, 15), "stop"),
                                      ("zz", D(2024, 3, 15), "error")], "clean_title string, day date, outcome string")
    got = {r[0]: (r[2], r[3]) for r in merge.fetch_status_update(queue, outcomes).collect()}
    assert got == {"a": (D(2024, 3, 15), D(2024, 3, 1)), "b": (None, None)}


def test_fetch_due_rule(spark):
    as_of = D(2024, 3, 15)
    due = [("d1", None, None), ("d2", D(2024, 3, 7), None), ("d3", None, D(2024, 3, 7)), ("d4", D(2024, 3, 7), D(2024, 3, 7))]
    not_due = [("n1", D(2024, 3, 8), None), ("n2", None, D(2024, 3, 8)), ("n3", D(2024, 3, 1), D(2024, 3, 14)),
               ("n4", D(2024, 3, 14), D(2024, 3, 1))]
    queue = spark.createDataFrame([(t, D(2024, 1, i), f, e) for i, (t, f, e) in enumerate(due + not_due, 1)]
                                  + [(None, None, None, None), ("d5", None, None, None)], schemas.FETCH_QUEUE)
    rows = enrichment.fetch_due(queue, as_of).orderBy("rank").collect()
    assert [r["clean_title"] for r in rows] == ["d4", "d3", "d2", "d1", "d5"]
    assert [r["rank"] for r in rows] == [1, 2, 3, 4, 5]


# Invented service replies.
FOUND = json.dumps({"Response": "True", "imdbID": "tt0000009", "Title": "Found", "Year": "2020"})
NOT_FOUND = json.dumps({"Response": "False", "Error": "Movie not found!"})
QUOTA = json.dumps({"Response": "False", "Error": "Request limit reached!"})


def test_classify_replies(spark):
    replies = spark.createDataFrame(
        [(1, "a", D(2024, 1, 1), 200, FOUND), (2, "b", D(2024, 1, 1), 200, NOT_FOUND),
         (3, "c", D(2024, 1, 1), 500, "<html>error</html>"), (4, "d", D(2024, 1, 1), 401, None),
         (5, "e", D(2024, 1, 1), 200, QUOTA), (6, "f", D(2024, 1, 1), None, None),
         (7, "g", D(2024, 1, 1), 200, json.dumps({"Response": "True", "Title": "No id"}))], schemas.LOOKUP_REPLIES)
    got = {r["request_title"]: (r["outcome"], r["imdb_id"], r["counted"])
           for r in enrichment.classify_replies(replies).collect()}
    assert got == {"a": ("stored", "tt0000009", True), "b": ("error", None, True), "c": ("error", None, True),
                   "d": ("stop", None, False), "e": ("stop", None, False), "f": ("error", None, True),
                   "g": ("error", None, True)}


def test_enrichment_run_stops_at_key_error(spark, tmp_path):
    day = D(2024, 3, 15)
    titles = ["t1", "t2", "t3", "t4", "t5"]
    queue = spark.createDataFrame([(t, D(2024, 1, 10 - i), None, D(2024, 1, 1)) for i, t in enumerate(titles)],
                                  schemas.FETCH_QUEUE)
    replies = spark.createDataFrame(
        [(1, "t1", day, 200, FOUND), (2, "t2", day, 200, NOT_FOUND), (3, "t3", day, 500, None),
         (4, "t4", day, 401, None), (5, "t5", day, 200, FOUND), (0, "t1", day - dt.timedelta(days=1), 500, None)],
        schemas.LOOKUP_REPLIES)
    store = TableStore(spark, str(tmp_path))
    store.write(wh.QUEUE, queue)
    store.write(wh.STORE, spark.createDataFrame([], schemas.METADATA_STORE))
    store.write(wh.USAGE, spark.createDataFrame([(day, 5)], schemas.API_USAGE))
    warehouse = wh.Warehouse(spark, str(tmp_path))
    outcomes = {r["clean_title"]: (r["outcome"], r["counted"]) for r in warehouse.enrich(replies, day).collect()}
    assert outcomes == {"t1": ("stored", True), "t2": ("error", True), "t3": ("error", True),
                        "t4": ("skipped", False), "t5": ("skipped", False)}
    assert [r["imdb_id"] for r in warehouse.read(wh.STORE).collect()] == ["tt0000009"]
    assert warehouse.read(wh.USAGE).first()["request_count"] == 8
    q = {r[0]: (r[2], r[3]) for r in warehouse.read(wh.QUEUE).collect()}
    assert q["t1"] == (day, D(2024, 1, 1)) and q["t2"] == (None, day) and q["t4"] == (None, D(2024, 1, 1))


def test_fetch_replies_with_fake_service(spark):
    due = spark.createDataFrame([("a", D(2024, 1, 2), 1), ("b", D(2024, 1, 1), 2)],
                                "clean_title string, max_date date, rank bigint")

    def lookup(title):  # a stand-in for the metadata service
        return (200, FOUND) if title == "a" else (None, None)

    replies = enrichment.fetch_replies(due, lookup, D(2024, 3, 15), partitions=2)
    got = {r["request_title"]: r["outcome"] for r in enrichment.classify_replies(replies).collect()}
    assert got == {"a": "stored", "b": "error"}


def test_fetch_due_ranks_like_one_window(spark):
    queue = spark.range(3000).select(
        F.concat(F.lit("t"), F.col("id").cast("string")).alias("clean_title"),
        F.when(F.col("id") % 7 == 0, None).otherwise(F.date_add(F.lit(D(2024, 1, 1)), (F.col("id") % 90).cast("int"))).alias("max_date"),
        F.lit(None).cast("date").alias("omdb_last_fetched_date"), F.lit(None).cast("date").alias("omdb_last_error_date"))
    due = enrichment.fetch_due(queue, D(2024, 6, 1))
    window = Window.orderBy(F.col("max_date").desc_nulls_last(), "clean_title")
    plain = queue.select("clean_title", "max_date", F.row_number().over(window).cast("long").alias("rank"))
    due = due.withColumn("rank", F.col("rank").cast("long"))
    assert due.exceptAll(plain).count() == 0 and plain.exceptAll(due).count() == 0


def test_no_request_after_a_quota_error(spark, tmp_path):
    due = spark.createDataFrame([(t, None, i) for i, t in enumerate("abcd", 1)],
                                "clean_title string, max_date date, rank bigint")
    asked = str(tmp_path / "asked")

    def lookup(title):  # a stand-in for the metadata service, with a quota of one request
        with open(asked, "a") as f:
            f.write(title)
        return (200, FOUND) if title == "a" else (200, '{"Response": "False", "Error": "Request limit reached!"}')

    replies = enrichment.fetch_replies(due, lookup, D(2024, 3, 15), partitions=1, concurrency=1)
    got = {r["request_title"]: r["outcome"] for r in enrichment.classify_replies(replies).collect()}
    assert got == {"a": "stored", "b": "stop", "c": "stop", "d": "stop"}
    assert open(asked).read() == "ab"


def test_titles_before_the_quota_error_are_all_asked(spark):
    """The quota error comes back at once, while earlier titles wait their turn."""
    due = spark.range(1, 61).select(F.lpad(F.col("id").cast("string"), 2, "0").alias("clean_title"), F.col("id").alias("rank"))

    def lookup(title):  # a stand-in for the metadata service, with a quota of 25 requests
        if int(title) > 25:
            return 401, None
        time.sleep(0.05)
        return 200, FOUND

    replies = enrichment.fetch_replies(due, lookup, D(2024, 3, 15), partitions=2, concurrency=4)
    got = {int(r["request_title"]): r["outcome"] for r in enrichment.classify_replies(replies).collect()}
    assert got == {k: "stored" if k <= 25 else "stop" for k in range(1, 61)}


def test_live_enrichment_keeps_replies_beside_a_quota_error(spark, tmp_path):
    day = D(2024, 3, 15)
    queue = spark.createDataFrame([(t, D(2024, 1, 10 - i), None, None) for i, t in enumerate(["a", "b", "c"])],
                                  schemas.FETCH_QUEUE)
    store = TableStore(spark, str(tmp_path))
    store.write(wh.QUEUE, queue)
    store.write(wh.STORE, spark.createDataFrame([], schemas.METADATA_STORE))
    store.write(wh.USAGE, spark.createDataFrame([], schemas.API_USAGE))
    warehouse = wh.Warehouse(spark, str(tmp_path))

    def lookup(title):  # a stand-in for the metadata service
        if title == "a":  # answered last, when the others have their replies
            time.sleep(2)
            return 401, None
        return (200, FOUND) if title == "b" else (500, None)

    outcomes = {r["clean_title"]: r["outcome"] for r in warehouse.enrich(None, day, lookup=lookup).collect()}
    assert outcomes == {"a": "skipped", "b": "stored", "c": "error"}
    q = {r[0]: (r[2], r[3]) for r in warehouse.read(wh.QUEUE).collect()}
    assert q == {"a": (None, None), "b": (day, None), "c": (None, day)}
    assert warehouse.read(wh.USAGE).first()["request_count"] == 2
