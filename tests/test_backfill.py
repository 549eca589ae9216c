"""The day-by-day enrichment replay against a plain-Python replay of the same rules."""

import datetime as dt
import json

import pyarrow.parquet as pq
import pytest

from marquee.plans import jobs


def _replay(folder):
    queue = {r["clean_title"]: dict(r) for r in pq.read_table(f"{folder}/fetch_queue.parquet").to_pylist()
             if r["clean_title"] is not None}
    others = [r for r in pq.read_table(f"{folder}/fetch_queue.parquet").to_pylist() if r["clean_title"] is None]
    replies = pq.read_table(f"{folder}/lookup_replies.parquet").to_pylist()
    day, last = min(r["requested_on"] for r in replies), max(r["requested_on"] for r in replies)
    while day <= last:
        cut = day - dt.timedelta(days=7)
        due = [q for q in queue.values()
               if (q["omdb_last_fetched_date"] is None or q["omdb_last_fetched_date"] < cut)
               and (q["omdb_last_error_date"] is None or q["omdb_last_error_date"] < cut)]
        due.sort(key=lambda q: (q["max_date"] is None, -(q["max_date"].toordinal() if q["max_date"] else 0),
                                q["clean_title"]))
        first = {}
        for r in sorted((r for r in replies if r["requested_on"] == day), key=lambda r: r["reply_id"]):
            first.setdefault(r["request_title"], r)
        for q in due:
            r = first.get(q["clean_title"])
            status, body = (r["http_status"], r["body"]) if r else (None, None)
            try:
                j = json.loads(body) if body else {}
            except ValueError:
                j = {}
            if not isinstance(j, dict):
                j = {}
            if status == 200 and j.get("Response") == "True" and j.get("imdbID"):
                q["omdb_last_fetched_date"] = day
            elif status == 401 or (status == 200 and j.get("Error") == "Request limit reached!"):
                break
            else:
                q["omdb_last_error_date"] = day
        day += dt.timedelta(days=1)
    rows = list(queue.values()) + others
    return sorted(((r["clean_title"] or "", r["max_date"], r["omdb_last_fetched_date"], r["omdb_last_error_date"])
                   for r in rows), key=repr)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_backfill_matches_plain_replay(spark, scale):
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = sorted(((r[0] or "", r[1], r[2], r[3]) for r in jobs.enrichment_daily_backfill(spark, folder).collect()),
                 key=repr)
    assert got == _replay(folder)
