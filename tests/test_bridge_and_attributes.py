"""The revenue bridge and earnings by film attribute against plain-Python versions."""

import json
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from marquee.operators import analytics, bridge, ingest, staging
from marquee.plans.jobs import Inputs

FEED = ["id", "date", "title", "revenue", "theaters", "distributor"]


@pytest.fixture(scope="module")
def inputs(spark, sf001):
    return Inputs(spark, sf001)


def amount(text):
    """Plain decimal numbers of up to 16 digits before the point; anything else, such
    as an exponent, is unreadable."""
    text = (text or "").strip(" ")
    value = Decimal(text) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text) else None
    return None if value is None or abs(value) >= 10 ** 16 else value.quantize(Decimal("0.01"), ROUND_HALF_UP)


def plain_bridge(feed, raw, staged, films, watermark):
    out = defaultdict(lambda: [0, None])

    def add(step, day, revenue, times=1):
        if times:
            total = out[day and day.replace(day=1), step]
            total[0] += times
            if revenue is not None:
                total[1] = (total[1] or 0) + revenue * times

    known = {(r["id"], r["date"]) for r in raw if r["id"] is not None}
    waiting = Counter(tuple(r[c] for c in FEED) for r in raw)
    for r in feed:
        add("feed", r["date"], amount(r["revenue"]))
        row = tuple(r[c] for c in FEED)
        if waiting[row]:
            waiting[row] -= 1
            continue
        day = r["date"]
        add("unreadable_date" if day is None else "pending" if day > watermark else
            "known_record" if (r["id"], day) in known else "missed", day, amount(r["revenue"]))
    for r in raw:
        add("raw", r["date"], amount(r["revenue"]))
        row = tuple(r[c] for c in FEED)
        if waiting[row]:
            waiting[row] -= 1
            add("raw_only", r["date"], amount(r["revenue"]))
    for r in staged:
        found = films[r["clean_title"]] if r["clean_title"] is not None else 0
        add("film" if found else "no_film", r["date"], r["revenue"], found or 1)
        add("shared_title", r["date"], r["revenue"], max(found - 1, 0))
    return {key: tuple(total) for key, total in out.items()}


def test_bridge_names_every_loss(inputs):
    raw, movies = inputs.table("revenue_landed"), inputs.movies
    repeated = raw.where("date < '2019-03-01'")  # raw rows that the feed has only once
    raw = raw.unionByName(repeated)
    feed = ingest.parsed_feed(inputs.table("revenue_feed")).withColumn("date", F.col("parsed_date"))
    staged = staging.staged_revenue(raw)
    found = bridge.revenue_bridge(inputs.table("revenue_feed"), raw, staged, movies, inputs.watermark()).collect()
    films = Counter(r["clean_title"] for r in movies.select("clean_title").collect())
    expected = plain_bridge(feed.select(*FEED).collect(), raw.select(*FEED).collect(),
                            staged.select("clean_title", "date", "revenue").collect(), films, inputs.watermark())
    assert {(r["month"], r["step"]): (r["row_count"], r["revenue"]) for r in found} == expected
    total = Counter()
    for r in found:
        total[r["step"]] += r["revenue"] or 0
    assert total["raw_only"] and total["shared_title"] and total["missed"]
    assert total["feed"] - sum(total[s] for s in ("unreadable_date", "pending", "known_record", "missed")) \
        + total["raw_only"] == total["raw"]
    assert total["raw"] - total["no_film"] + total["shared_title"] == total["film"]


def test_earnings_by_film_attribute(inputs):
    lifetime = analytics.movie_lifetime_totals(inputs.daily_base)
    earned = {r["imdb_id"]: r["total_revenue"] for r in lifetime.collect()}
    ratings = {r["imdb_id"]: r["imdb_rating"] for r in inputs.movies.collect()}
    groups, years = defaultdict(list), defaultdict(list)
    for row in inputs.table("metadata_store").collect():
        try:
            reply = json.loads(row["data"])
        except (TypeError, ValueError):
            continue
        film = reply.get("imdbID") if isinstance(reply, dict) else None
        if film not in ratings:
            continue
        year = int(reply["Year"])
        years[year].append(earned.get(film))
        for attribute, key in (("genre", "Genre"), ("language", "Language"), ("country", "Country"), ("rated", "Rated")):
            text = reply.get(key) or ""
            values = {v.strip(" ") for v in ([text] if attribute == "rated" else text.split(","))}
            for value in values - {"", "N/A"}:
                groups[attribute, value, year].append(film)
    found = {(r["attribute"], r["value"], r["year"]): r
             for r in analytics.film_attribute_performance(inputs.table("metadata_store"), lifetime).collect()}
    assert found.keys() == groups.keys() and {key[0] for key in found} == {"genre", "language", "country", "rated"}
    for key, films in groups.items():
        row, revenue = found[key], [earned[f] for f in films if earned.get(f) is not None]
        rated = [float(ratings[f]) for f in films if ratings[f] is not None]
        market = sum(r for r in years[key[2]] if r is not None)
        assert row["films"] == len(films) and row["total_revenue"] == (sum(revenue) if revenue else None)
        assert row["share"] == (pytest.approx(float(sum(revenue)) / float(market)) if revenue and market else None)
        assert row["avg_rating"] == (pytest.approx(sum(rated) / len(rated)) if rated else None)
