import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from marquee.operators.dimensions import dim_dates, dim_distributors, dim_movies

# An invented metadata reply.
REPLY = {"Response": "True", "imdbID": "tt0000001", "Title": "Harbor Lights", "Year": "2023",
         "Rated": "PG", "Released": "03 Mar 2023", "Runtime": "104 min", "Director": "A. Example",
         "Actors": "B. Example, C. Example", "BoxOffice": "$1,234,567", "imdbRating": "7.4",
         "imdbVotes": "12,345"}


def _store(spark, replies):
    rows = [(f"tt{i:09d}", json.dumps(r, ensure_ascii=False), dt.date(2024, 1, 1)) for i, r in enumerate(replies)]
    return spark.createDataFrame(rows, "imdb_id string, data string, last_updated date")


def test_metadata_parsing(spark):
    row = dim_movies(_store(spark, [REPLY])).first()
    assert row["year"] == 2023 and row["released_date"] == dt.date(2023, 3, 3)
    assert row["runtime_minutes"] == 104 and row["box_office_total"] == Decimal("1234567.00")
    assert row["imdb_rating"] == Decimal("7.4") and row["imdb_votes"] == 12345
    assert row["clean_title"] == "harbor lights" and len(row["movie_key"]) == 32


def test_na_fields_and_year_filter(spark):
    na = dict(REPLY, Released="N/A", Runtime="N/A", BoxOffice="N/A", imdbRating="N/A", imdbVotes="N/A",
              Rated="N/A", imdbID="tt0000002")
    iso = dict(REPLY, Released="2023-03-04", imdbID="tt0000003")
    dropped = [dict(REPLY, Year="2015–2018"), dict(REPLY, Year="N/A"),
               {k: v for k, v in REPLY.items() if k != "Year"}]
    rows = {r["imdb_id"]: r for r in dim_movies(_store(spark, [na, iso] + dropped)).collect()}
    assert set(rows) == {"tt0000002", "tt0000003"}
    r = rows["tt0000002"]
    assert (r["released_date"], r["runtime_minutes"], r["box_office_total"], r["imdb_rating"], r["imdb_votes"]) \
        == (None, None, None, None, None)
    assert r["rated"] == "N/A"
    assert rows["tt0000003"]["released_date"] == dt.date(2023, 3, 4)


def test_unicode_escapes_are_read(spark):
    store = _store(spark, [dict(REPLY, Title="Café Noir")])
    assert dim_movies(store).first()["title"] == "Café Noir"


def test_calendar_rows(spark):
    dates = dim_dates(spark)
    assert dates.count() == 11322
    want = {
        dt.date(2000, 1, 1): (6, True, 2000, 52, 2000, 4),
        dt.date(2021, 1, 1): (5, False, 2021, 53, 2021, 4),
        dt.date(2023, 3, 5): (7, True, 2023, 9, 2024, 1),
        dt.date(2023, 11, 30): (4, False, 2023, 48, 2024, 3),
        dt.date(2023, 12, 1): (5, False, 2023, 48, 2023, 4),
        dt.date(2024, 12, 30): (1, False, 2024, 1, 2024, 4),
    }
    rows = dates.where(F.col("date").isin(list(want))).collect()
    got = {r["date"]: (r["iso_day_of_week"], r["is_weekend"], r["year"], r["week_of_year_iso"],
                       r["fiscal_year"], r["fiscal_quarter"]) for r in rows}
    assert got == want
    first = dates.where(F.col("date") == F.lit(dt.date(2023, 3, 5))).first()
    assert (first["month_name"], first["day_name"]) == ("March", "Sunday")


def test_distributor_tiers(spark):
    rows = [("a", dt.date(2024, 1, 1), "Major Co", Decimal("1000000000.01")),
            ("b", dt.date(2024, 1, 1), "Medium Co", Decimal("1000000000.00")),
            ("c", dt.date(2024, 1, 1), "Minor Co", Decimal("100000000.00")),
            ("d", dt.date(2024, 1, 1), "Empty Co", None),
            ("e", dt.date(2024, 1, 1), None, Decimal("5.00"))]
    staged = spark.createDataFrame(rows, "id string, date date, distributor string, revenue decimal(18,2)")
    got = {r["distributor"]: (r["distributor_category"], r["total_revenue"], r["avg_revenue_per_movie"])
           for r in dim_distributors(staged).collect()}
    assert got["Major Co"][0] == "Major" and got["Medium Co"][0] == "Medium" and got["Minor Co"][0] == "Minor"
    assert got["Empty Co"] == ("Minor", Decimal("0.00"), 0.0)
    assert None not in got


def test_only_ids_and_names_of_distributors_move(spark):
    staged = spark.range(10).selectExpr("cast(id as string) id", "concat('Pictures ', id % 2) distributor",
                                        "date_add(date'2020-01-01', cast(id as int)) date", "cast(id as decimal(18,2)) revenue")
    found = dim_distributors(staged)
    by_id = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "HashAggregate(keys=[distributor#" in line and ", id#" in line]
    assert by_id and not any("sum(" in line for line in by_id)
    assert [r["total_movies"] for r in found.collect()] == [5, 5]
