"""Keyed state merges written as pure (current, changes) -> next transforms.

Parquet has no MERGE, so each upsert is an anti join of the current rows
against the changed keys plus the changed rows; the caller writes the result as
a new snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.joins import broadcast_if_small


def schema_sync(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Existing rows followed by batch rows, with exactly the batch's columns
    in its order and types: missing columns are NULL, others are cast, columns
    only the existing table has are dropped."""
    present = set(existing.columns)
    aligned = existing.select(*[
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in batch.schema.fields])
    return aligned.unionByName(batch)


def replace_by_key(current: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """Current rows whose key is not among the changes, plus all changes
    (plain equality: a NULL key part never replaces anything)."""
    changed = changes.select(*keys).distinct()
    return schema_sync(current.join(changed, keys, "left_anti"), changes)


def latest_per_key(df: DataFrame, key: str, rank_by: list[str], keep: list[str]) -> DataFrame:
    """One row per key: the one with the largest ``rank_by`` values (compared
    in order). An aggregate of structs, so it combines partially before the
    shuffle and a key with many rows is never gathered in one place."""
    best = F.max(F.struct(*[F.col(c) for c in rank_by], *[F.col(c) for c in keep if c not in rank_by]))
    return df.groupBy(key).agg(best.alias("_best")).select(
        key, *[F.col(f"_best.{c}").alias(c) for c in keep])


def metadata_upsert(store: DataFrame, fetched: DataFrame) -> DataFrame:
    """Merge fetched replies (imdb_id, data, last_updated, reply_id) into the
    store; per film the latest fetch wins, then the largest reply id."""
    winners = latest_per_key(fetched, "imdb_id", ["last_updated", "reply_id"], ["data", "last_updated"])
    return store.join(winners.select("imdb_id"), "imdb_id", "left_anti").unionByName(winners)


def usage_accumulate(usage: DataFrame, counted: DataFrame) -> DataFrame:
    """Add counted requests per day (date, requests) to the usage log; days
    without a stored row are created, days without requests keep their count."""
    both = usage.select("date", F.coalesce("request_count", F.lit(0)).cast("long").alias("n")) \
        .unionByName(counted.select("date", F.col("requests").cast("long").alias("n")))
    return both.groupBy("date").agg(F.sum("n").cast("int").alias("request_count"))


def fetch_status_update(queue: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Apply lookup outcomes (clean_title, day, outcome) to the queue: the
    latest 'stored' day sets the fetched date, the latest 'error' day the error
    date; neither clears the other; titles not in the queue are ignored."""
    per_title = (outcomes.groupBy("clean_title")
                 .agg(F.max(F.when(F.col("outcome") == "stored", F.col("day"))).alias("_fetched"),
                      F.max(F.when(F.col("outcome") == "error", F.col("day"))).alias("_error")))
    return (queue.join(per_title, "clean_title", "left")
            .select("clean_title", "max_date",
                    F.coalesce("_fetched", "omdb_last_fetched_date").alias("omdb_last_fetched_date"),
                    F.coalesce("_error", "omdb_last_error_date").alias("omdb_last_error_date")))


def fetch_queue_refresh(staged: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """One row per cleaned title (NULL included) with its latest revenue day,
    keeping the previous queue's fetch and error dates for the same title."""
    latest = staged.groupBy("clean_title").agg(F.max("date").alias("max_date"))
    if previous is None:
        return latest.select("clean_title", "max_date",
                             F.lit(None).cast("date").alias("omdb_last_fetched_date"),
                             F.lit(None).cast("date").alias("omdb_last_error_date"))
    old = broadcast_if_small(previous.where(F.col("clean_title").isNotNull())
                             .select("clean_title", "omdb_last_fetched_date", "omdb_last_error_date"))
    return latest.join(old, "clean_title", "left").select(
        "clean_title", "max_date", "omdb_last_fetched_date", "omdb_last_error_date")


def staged_after(raw: DataFrame, previous: DataFrame | None, stage, as_of: dt.datetime) -> DataFrame:
    """Raw rows after the previous staged table's newest day, staged with
    ``stage(raw, as_of)``; an absent or empty previous table takes everything."""
    newest = None if previous is None else previous.agg(F.max("date")).first()[0]
    return stage(raw if newest is None else raw.where(F.col("date") > F.lit(newest)), as_of)


def rows_of(df: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows whose value is among ``keys``, a single column that ``df`` has too;
    with ``left_anti`` all others. NULL equals NULL."""
    key = keys.columns[0]
    wanted = keys.withColumnRenamed(key, "_wanted")
    return df.join(wanted, df[key].eqNullSafe(wanted["_wanted"]), how)


def differing_values(before: DataFrame, after: DataFrame, column: str) -> list:
    """The values of ``column`` whose rows differ between two tables with the same
    columns, repeats counted. Rows are compared by sums of two 64-bit hashes, so
    hardly anything is shuffled. Hashes pass over NULLs, so these are hashed as flags."""
    row = [*before.columns, *[F.col(c).isNull() for c in before.columns]]

    def side(df: DataFrame, sign: int) -> DataFrame:
        hashes = [(F.xxhash64(F.lit(seed), *row).cast("decimal(20,0)") * sign).alias(f"_hash{seed}") for seed in (1, 2)]
        return df.select(column, F.lit(sign).alias("_rows"), *hashes)

    sums = side(before, -1).unionByName(side(after, 1)).groupBy(column).agg(
        *[F.sum(c).alias(c) for c in ("_rows", "_hash1", "_hash2")])
    return [r[0] for r in sums.where("_rows != 0 OR _hash1 != 0 OR _hash2 != 0").select(column).collect()]


def month_changes(added: DataFrame, staged: DataFrame, movies: DataFrame) -> DataFrame:
    """How staged rows that were just added changed each month: their number, the
    month's revenue before and after (NULL without any), and the films with a title
    among them. ``staged`` has all rows, the added ones too."""
    month = F.trunc("date", "month").alias("month")

    def revenue(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(month).agg(F.count("*").alias(f"{name}_rows"), F.sum("revenue").alias(f"{name}_revenue"),
                                     F.count("revenue").alias(f"{name}_known"))

    films = (added.select(month, "clean_title").distinct().join(movies.select("clean_title", "imdb_id"), "clean_title")
             .groupBy("month").agg(F.count_distinct("imdb_id").alias("films")))
    both = revenue(added, "added").join(revenue(staged, "all"), "month").join(films, "month", "left")
    before = F.col("all_revenue") - F.coalesce("added_revenue", F.lit(0))
    return both.select(
        "month", F.col("added_rows").alias("loaded_rows"),
        F.when(F.col("all_known") > F.col("added_known"), before).cast("decimal(38,2)").alias("revenue_before"),
        F.col("all_revenue").cast("decimal(38,2)").alias("revenue_after"), F.coalesce("films", F.lit(0)).alias("films"))
