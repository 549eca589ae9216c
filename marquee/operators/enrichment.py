"""Film metadata enrichment: which titles to look up, what each reply means,
and the outcome of one day's lookup run.

Replies of the metadata service arrive as (reply_id, request_title,
requested_on, http_status, body) rows -- recorded replies, or replies fetched
by ``fetch_replies`` on the executors. A run looks up due titles in priority
order and stops at the first quota or key error; that stop is computed as one
scalar (the smallest stopping rank), so no ordered loop runs on the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.sources.schemas import REPLY_FIELDS
from marquee.operators.sequence import series_neighbors

REFETCH_AFTER_DAYS = 7
QUOTA_ERROR = "Request limit reached!"
STORED, ERROR, STOP, SKIPPED = "stored", "error", "stop", "skipped"


def fetch_due(queue: DataFrame, as_of: dt.date, ttl_days: int = REFETCH_AFTER_DAYS) -> DataFrame:
    """Titles to look up now: never tried, or last fetched and last failed
    before ``as_of - ttl_days``; ranked by newest revenue day, then title.

    The list is ranked slice by slice (one newest day and first letter per
    slice), so it never sits in one task.
    """
    cut = F.lit(as_of - dt.timedelta(days=ttl_days))
    fetched, failed = F.col("omdb_last_fetched_date"), F.col("omdb_last_error_date")
    due = queue.where(F.col("clean_title").isNotNull()
                      & (fetched.isNull() | (fetched < cut)) & (failed.isNull() | (failed < cut)))
    # Newest revenue day first, unknown days last, then title.
    newest_first = F.coalesce(-F.unix_date("max_date"), F.lit(2**31 - 1))
    keyed = due.withColumn("_all", F.lit(0)).withColumn("_newest", newest_first)
    order = ["_newest", "clean_title"]
    ranked = series_neighbors(keyed, "_all", order, "clean_title",
                              [F.col("_newest"), F.substring("clean_title", 1, 1)], position="rank")
    return ranked.select("clean_title", "max_date", "rank")


def classify_replies(replies: DataFrame) -> DataFrame:
    """Outcome of every reply: 'stored' (200, Response 'True', non-empty
    imdbID), 'stop' (401, or 200 with the quota error) or 'error' (anything
    else, including no reply). ``counted`` marks requests that count against
    the daily quota (everything but a stop)."""
    parsed = F.from_json(F.col("body"), REPLY_FIELDS)
    status = F.col("http_status")
    ok = status == 200
    stored = ok & (parsed["Response"] == "True") & (F.length(parsed["imdbID"]) > 0)
    stop = (status == 401) | (ok & (parsed["Error"] == QUOTA_ERROR))
    outcome = F.when(F.coalesce(stored, F.lit(False)), STORED) \
        .when(F.coalesce(stop, F.lit(False)), STOP).otherwise(ERROR)
    return replies.select(
        "*", outcome.alias("outcome"),
        F.when(outcome == STORED, parsed["imdbID"]).alias("imdb_id"),
        (outcome != STOP).alias("counted"))


def enrichment_summary(classified: DataFrame) -> DataFrame:
    o = F.col("outcome")
    return (classified.groupBy("requested_on")
            .agg(F.count_if(o == STORED).cast("long").alias("stored"),
                 F.count_if(F.col("counted")).cast("long").alias("requests"),
                 F.count_if(o == ERROR).cast("long").alias("errors"),
                 F.count_if(o == STOP).cast("long").alias("stops")))


def first_reply_per_title(replies: DataFrame, day: dt.date) -> DataFrame:
    """The day's reply with the smallest reply_id for each requested title."""
    first = F.min(F.struct("reply_id", "http_status", "body"))
    return (replies.where(F.col("requested_on") == F.lit(day)).groupBy("request_title")
            .agg(first.alias("_r"))
            .select(F.col("request_title").alias("clean_title"),
                    F.col("_r.reply_id").alias("reply_id"),
                    F.col("_r.http_status").alias("http_status"),
                    F.col("_r.body").alias("body")))


def run_lookups(due: DataFrame, day_replies: DataFrame) -> DataFrame:
    """Each due title with its reply and that reply's class; a title without
    a reply had a network error."""
    return classify_replies(due.join(day_replies, "clean_title", "left"))


def run_outcomes(due: DataFrame, day_replies: DataFrame) -> DataFrame:
    """Outcome of each due title for one run. A title without a reply had a
    network error. The first stopping title and every later one are
    'skipped'. Returns clean_title, rank, outcome, imdb_id, counted, body."""
    return apply_stop(run_lookups(due, day_replies))


def apply_stop(classified: DataFrame, live: bool = False) -> DataFrame:
    """Final outcomes of classified lookups: the first stopping rank (one
    scalar) and every later rank become 'skipped'. ``live`` lookups ran side by
    side, so only those that met the stop are skipped and all others count."""
    outcome = F.col("outcome")
    stop_rank = None
    if live:
        outcome = F.when(outcome == STOP, F.lit(SKIPPED)).otherwise(outcome)
    else:
        stop_rank = classified.where(outcome == STOP).agg(F.min("rank")).first()[0]
    if stop_rank is not None:
        outcome = F.when(F.col("rank") >= F.lit(stop_rank), F.lit(SKIPPED)).otherwise(outcome)
    return classified.select(
        "clean_title", "rank", outcome.alias("outcome"),
        F.when(outcome == STORED, F.col("imdb_id")).alias("imdb_id"),
        outcome.isin(STORED, ERROR).alias("counted"),
        F.when(outcome == STORED, F.col("body")).alias("body"))


def fetch_replies(due: DataFrame, lookup: Callable[[str], tuple[int | None, str | None]],
                  day: dt.date, partitions: int = 8, concurrency: int = 10) -> DataFrame:
    """Ask the metadata service about each due title on the executors.

    ``lookup(title) -> (http_status, body)`` performs one request (status None
    for a network error or timeout). Titles are spread over ``partitions``
    tasks, each running ``concurrency`` requests at a time; the result has the
    recorded-reply schema so the same classification applies. Spark may rerun a
    task, so requests are at-least-once: write the result once and read it
    back before applying it.

    Requests go out in rounds of ``concurrency``, in order of rank. After a round
    with a quota or key error a task sends no further request; its other titles get
    the same reply, which leaves them due. All replies of that round count, whichever
    met the error first.
    """
    from concurrent.futures import ThreadPoolExecutor

    import pandas as pd

    def stops(answer: tuple[int | None, str | None]) -> bool:
        status, body = answer
        return status == 401 or (status == 200 and f'"{QUOTA_ERROR}"' in (body or ""))

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stop = None
        with ThreadPoolExecutor(max_workers=concurrency) as pool:
            for pdf in batches:
                titles = pdf["clean_title"].tolist()
                answers = []
                for start in range(0, len(titles), concurrency):
                    asked = titles[start:start + concurrency]
                    replies = [stop] * len(asked) if stop else list(pool.map(lookup, asked))
                    stop = next(filter(stops, replies), None)
                    answers += replies
                yield pd.DataFrame({
                    "reply_id": pdf["rank"].astype("int64"),
                    "request_title": titles,
                    "requested_on": [day] * len(titles),
                    "http_status": pd.array([a[0] for a in answers], dtype="Int32"),
                    "body": [a[1] for a in answers],
                })

    schema = "reply_id bigint, request_title string, requested_on date, http_status int, body string"
    return due.select("clean_title", "rank").repartition(partitions).sortWithinPartitions("rank").mapInPandas(ask, schema)


def omdb_lookup(api_key: str, base_url: str = "https://www.omdbapi.com/", timeout: float = 10.0):
    """A ``lookup`` for ``fetch_replies`` calling the public OMDb API with the
    full plot; the key travels inside the closure, not in any plan or output."""
    import urllib.error
    import urllib.parse
    import urllib.request

    def lookup(title: str) -> tuple[int | None, str | None]:
        query = urllib.parse.urlencode({"apikey": api_key, "t": title, "plot": "full"})
        try:
            with urllib.request.urlopen(f"{base_url}?{query}", timeout=timeout) as resp:
                return resp.status, resp.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", "replace")
        except (urllib.error.URLError, TimeoutError, OSError):
            return None, None

    return lookup
