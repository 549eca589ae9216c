"""Declared schemas of every stored table; nothing is inferred."""

from __future__ import annotations

import re

from pyspark.sql.types import (ArrayType, BooleanType, DataType, DateType, DecimalType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType, TimestampType)

_SIMPLE: dict[str, DataType] = {
    "string": StringType(), "date": DateType(), "timestamp": TimestampType(), "int": IntegerType(),
    "bigint": LongType(), "double": DoubleType(), "boolean": BooleanType(),
}


def _schema(columns: str) -> StructType:
    """A schema from ``"name type, ..."`` text, built without a Spark session
    so that importing the package needs no running JVM."""
    fields = []
    for item in re.split(r",\s*(?![^()]*\))", columns.strip()):
        name, kind = item.split(None, 1)
        dec = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", kind.strip())
        dtype = DecimalType(int(dec.group(1)), int(dec.group(2))) if dec else _SIMPLE[kind.strip()]
        fields.append(StructField(name, dtype, True))
    return StructType(fields)


FEED = _schema(
    "id string, date string, title string, revenue string, theaters string, distributor string")
FEED_COLUMNS = [f.name for f in FEED.fields]

RAW = _schema(
    "id string, date date, title string, revenue string, theaters string, distributor string, "
    "ingestion_timestamp timestamp")

INGESTION_LOG = _schema(
    "source_table string, last_ingested_date timestamp, record_count int")

STAGED = _schema(
    "id string, date date, original_title string, clean_title string, revenue decimal(18,2), "
    "theaters int, distributor string, ingestion_timestamp timestamp, etl_updated_at timestamp")

FETCH_QUEUE = _schema(
    "clean_title string, max_date date, omdb_last_fetched_date date, omdb_last_error_date date")

METADATA_STORE = _schema("imdb_id string, data string, last_updated date")

API_USAGE = _schema("date date, request_count int")

LOOKUP_REPLIES = _schema(
    "reply_id bigint, request_title string, requested_on date, http_status int, body string")

# Facts are written in folders by month or year, which leaves no file to infer a
# schema from when they are empty.
FCT_DAILY = _schema(
    "revenue_key string, date_key string, movie_key string, distributor_key string, id string, "
    "revenue_date date, clean_title string, imdb_id string, distributor string, revenue decimal(18,2), "
    "theaters int, revenue_per_theater double, day_over_day_change double, drop_percentage double, "
    "day_number bigint, days_since_release bigint, released_date date, revenue_month date, updated_at timestamp")

FCT_WEEKLY = _schema(
    "weekly_revenue_key string, movie_key string, imdb_id string, year bigint, week_of_year_iso int, "
    "week_number_since_release bigint, weekly_revenue decimal(38,2), weekly_theaters double, "
    "previous_week_revenue decimal(38,2), revenue_change decimal(38,2), revenue_change_percentage double, "
    "theater_change_percentage double, revenue_per_theater double, drop_percentage double, days_in_week bigint, "
    "days_in_theaters bigint, week_start_date date, week_end_date date, first_revenue_date date, "
    "last_revenue_date date, released_date date, run_stage string, cumulative_revenue decimal(38,2), "
    "performance_category string, updated_at timestamp")

DAILY_TOTALS = _schema("date date, rows bigint, total_revenue decimal(38,2), bad_revenue_rows bigint")

QUARANTINE = StructType([*FEED.fields, StructField("reasons", ArrayType(StringType())),
                         StructField("quarantined", BooleanType())])

# Keys of a metadata reply read by the film dimension (case-sensitive).
METADATA_FIELDS = _schema(
    "imdbID string, Title string, Year string, Rated string, Released string, Runtime string, "
    "Director string, Actors string, BoxOffice string, imdbRating string, imdbVotes string")

# Keys of a metadata reply read when classifying service replies.
REPLY_FIELDS = _schema("Response string, Error string, imdbID string")

TABLES = {
    "revenue_feed": FEED,
    "revenue_landed": RAW,
    "ingestion_log": INGESTION_LOG,
    "metadata_store": METADATA_STORE,
    "fetch_queue": FETCH_QUEUE,
    "api_usage": API_USAGE,
    "lookup_replies": LOOKUP_REPLIES,
}
