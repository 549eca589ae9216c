"""The revenue ledger and the metadata history against plain-Python versions."""

import datetime as dt
import json
import re
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marquee.operators import history, ledger
from marquee.plans.jobs import Inputs

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def inputs(spark, sf001):
    return Inputs(spark, sf001)


def letters(title):
    return "".join(c for c in title or "" if c.isalpha() or c.isnumeric())


def plain_ledger(staged, films):
    """One record at a time: its latest version, then its film."""
    def low_last(value):
        return (value is not None, value)

    records, alone = {}, []
    for row in staged:
        if row["id"] is None:
            alone.append(row)
            continue
        old = records.get((row["id"], row["date"]))
        if old is not None:
            a, b = ((low_last(r["ingestion_timestamp"]), low_last(r["revenue"])) for r in (row, old))
            titles = (row["original_title"], old["original_title"])
            if a < b or (a == b and (titles[0] is None or titles[1] is not None and titles[0].encode() >= titles[1].encode())):
                continue
        records[row["id"], row["date"]] = row
    by_title = defaultdict(list)
    for film in films:
        by_title[letters(film["key"])].append(film)
    out = defaultdict(lambda: [0, None])
    for row in [*records.values(), *alone]:
        found, film = by_title.get(letters(row["clean_title"]), []) if letters(row["clean_title"]) else [], None
        earlier = [f for f in found if f["released_date"] and f["released_date"] <= row["date"]]
        later = [f for f in found if f["released_date"] and f["released_date"] > row["date"]]
        if earlier:
            newest = max(f["released_date"] for f in earlier)
            film = min(f["imdb_id"] for f in earlier if f["released_date"] == newest)
        elif later:
            first = min(f["released_date"] for f in later)
            film = min(f["imdb_id"] for f in later if f["released_date"] == first)
        elif found:
            film = min(f["imdb_id"] for f in found)
        total = out[film, row["date"]]
        total[0] += 1
        if row["revenue"] is not None:
            total[1] = (total[1] or Decimal(0)) + row["revenue"]
    return {key: tuple(value) for key, value in out.items()}


def test_ledger_equals_a_plain_version(inputs):
    from marquee.functions.titles import clean_feed_title
    films = inputs.movies.select(clean_feed_title(F.col("title")).alias("key"), "released_date", "imdb_id").collect()
    found = ledger.film_revenue_ledger(inputs.staged, inputs.movies).collect()
    expected = plain_ledger(inputs.staged.collect(), films)
    assert {(r["imdb_id"], r["date"]): (r["records"], r["revenue"]) for r in found} == expected
    assert len(found) == len(expected) and sum(film is not None for film, _ in expected) > 1000


def test_a_shared_title_goes_to_the_film_of_the_day(spark):
    movies = spark.createDataFrame(
        [("tt1", "The Loop!", dt.date(2016, 5, 1)), ("tt2", "the loop", dt.date(2020, 5, 1)), ("tt3", "The Loop", None),
         ("tt5", "Undated", None), ("tt4", "Undated", None), ("tt6", "???", None)], "imdb_id string, title string, released_date date")
    staged = spark.createDataFrame(
        [(None, dt.date(y, m, 1), title, Decimal(1)) for title, y, m in
         [("the loop", 2015, 1), ("the loop", 2020, 4), ("the loop", 2020, 5), ("undated", 2020, 5), ("", 2020, 5), (None, 2020, 5)]],
        "id string, date date, clean_title string, revenue decimal(18,2)")
    staged = staged.withColumn("original_title", F.col("clean_title")).withColumn("ingestion_timestamp", F.lit(None).cast("timestamp"))
    found = {(r["imdb_id"], r["date"].isoformat()[:7]): r["records"] for r in ledger.film_revenue_ledger(staged, movies).collect()}
    assert found == {("tt1", "2015-01"): 1, ("tt1", "2020-04"): 1, ("tt2", "2020-05"): 1, ("tt4", "2020-05"): 1, (None, "2020-05"): 2}


ATTRIBUTES = ["title", "year", "rated", "released_date", "runtime_minutes", "director", "actors", "box_office_total",
              "imdb_rating", "imdb_votes"]


def test_metadata_history_equals_a_plain_version(spark, inputs):
    store, replies = inputs.table("metadata_store"), inputs.table("lookup_replies")
    parsed = history.metadata_records(store, replies).select("imdb_id", "day", "film.*").collect()
    # A day's record: the reply with the largest id, else the store's row.
    days = {(r["imdb_id"], r["last_updated"]): (-1, r["data"]) for r in store.collect()}
    for r in replies.collect():
        body = json.loads(r["body"]) if r["http_status"] == 200 and re.match(r"\s*\{", r["body"] or "") else {}
        if body.get("Response") == "True" and body.get("imdbID"):
            key = (body["imdbID"], r["requested_on"])
            days[key] = max(days.get(key, (-1, "")), (r["reply_id"], r["body"]))
    titles = {key: json.loads(data) for key, (_, data) in days.items()}
    assert {(r["imdb_id"], r["day"]): r["title"] for r in parsed} == {
        key: m.get("Title") for key, m in titles.items() if re.fullmatch("[0-9]{4}", m.get("Year") or "")}

    by_film, expected = defaultdict(list), []
    for r in parsed:
        by_film[r["imdb_id"]].append((r["day"], tuple(r[a] for a in ATTRIBUTES)))
    for film, records in by_film.items():
        records.sort(key=lambda r: r[0] or dt.date.min)
        starts = [r for k, r in enumerate(records) if k == 0 or r[1] != records[k - 1][1]]
        for k, (day, attributes) in enumerate(starts):
            expected.append((film, day, starts[k + 1][0] - DAY if k + 1 < len(starts) else None, *attributes))
    found = history.film_metadata_history(store, replies)
    assert found.columns == ["imdb_id", "valid_from", "valid_to", *ATTRIBUTES]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))
    assert len(expected) > len(by_film)


def test_history_merges_equal_neighbours_only(spark):
    def reply(film, rating):
        return json.dumps({"Response": "True", "imdbID": film, "Title": "T", "Year": "2020", "imdbRating": rating})

    store = spark.createDataFrame([("tt1", reply("tt1", "5.0"), None)], "imdb_id string, data string, last_updated date")
    ratings = ["5.0", "6.0", "6.0", "5.0"]
    replies = spark.createDataFrame([(k, "t", dt.date(2024, 1, 1 + k), 200, reply("tt1", r)) for k, r in enumerate(ratings)],
                                    "reply_id long, request_title string, requested_on date, http_status int, body string")
    found = sorted(history.film_metadata_history(store, replies).collect(), key=lambda r: r["valid_from"] or dt.date.min)
    assert [(r["valid_from"], r["valid_to"], str(r["imdb_rating"])) for r in found] == [
        (None, dt.date(2024, 1, 1), "5.0"), (dt.date(2024, 1, 2), dt.date(2024, 1, 3), "6.0"), (dt.date(2024, 1, 4), None, "5.0")]
