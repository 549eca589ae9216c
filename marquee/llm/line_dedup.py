"""Removing lines that repeat across a corpus, by windows of three lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_LINES = 3


def with_value(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def lines_of(text: str = "text") -> Column:
    return F.split(text, "\n", -1)


def windows_of(lines: Column) -> Column:
    """First line and two hashes (differently seeded, so that chance agreement
    stays out of reach in any corpus) of each window that isn't blank."""
    def window(at):
        content = F.slice(lines, at, WINDOW_LINES)
        return F.struct(at.alias("at"), F.xxhash64(content).alias("a"), F.xxhash64(F.lit("b"), content).alias("b"),
                        F.trim(F.array_join(content, "")).eqNullSafe("").alias("blank"))

    starts = F.sequence(F.lit(1), F.size(lines) - (WINDOW_LINES - 1))
    found = F.filter(F.transform(starts, window), lambda w: ~w["blank"])
    return F.when(F.size(lines) >= WINDOW_LINES, found)


def repeated_windows(docs: DataFrame) -> DataFrame:
    """Where windows begin that also occur earlier: arrays ``_starts`` by
    ``_id`` and ``_code``. The first occurrence has the smallest doc_id (null
    last), then the smallest place. Counts are combined before the shuffle, and
    the join meets a frequent window's rows with one row, so its rows can be
    split over tasks."""
    windows = (docs.select("_id", "_code", F.explode(with_value(lines_of(), windows_of)).alias("w"))
               .select(F.col("w.a").alias("a"), F.col("w.b").alias("b"),
                       F.struct(F.col("_id").isNull().alias("last"), "_id", "_code", F.col("w.at").alias("at"))
                       .alias("place")))
    first = (windows.groupBy("a", "b").agg(F.min("place").alias("first"), F.count("*").alias("times"))
             .where("times > 1").drop("times"))
    return (windows.join(first, ["a", "b"]).where("place != first")
            .groupBy("place._id", "place._code").agg(F.sort_array(F.collect_set("place.at")).alias("_starts")))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that a three-line window covers which also
    occurs earlier in the corpus; ``n_lines`` and ``n_removed`` tell how many
    lines the text had and lost (columns of these names are replaced).

    Overlapping windows merge, so a repeated passage of three lines or more goes
    whole, while its first occurrence stays. Texts of fewer than three lines
    have no window and stay as they are, null and empty ones too, and blank
    windows don't count. A text that loses all its lines becomes empty. Rows
    alike in doc_id and text count as one and share its result."""
    keyed = docs.drop("n_lines", "n_removed").withColumns({"_id": F.col("doc_id"), "_code": F.xxhash64("text")})
    hits = repeated_windows(keyed.select("_id", "_code", "text")).withColumnsRenamed({"_id": "_hit", "_code": "_hit_code"})
    joined = keyed.join(hits, F.col("_id").eqNullSafe(F.col("_hit")) & (F.col("_code") == F.col("_hit_code")), "left")

    def rest(lines):
        # What lies between one window's end and the next one's start; nothing where they meet.
        ends = F.concat(F.array(F.lit(1 - WINDOW_LINES)), "_starts")
        nexts = F.concat("_starts", F.array(F.size(lines) + 1))
        return F.flatten(F.zip_with(ends, nexts, lambda end, start: F.slice(
            lines, end + WINDOW_LINES, F.greatest(start - end - WINDOW_LINES, F.lit(0)))))

    kept = F.when(F.col("_starts").isNotNull(), with_value(lines_of(), rest))
    n_lines = F.coalesce(F.regexp_count("text", F.lit("\n")) + 1, F.lit(0))
    return (joined.withColumns({"n_lines": n_lines, "_kept": kept})
            .withColumn("n_removed", F.coalesce(F.col("n_lines") - F.size("_kept"), F.lit(0)))
            .withColumn("text", F.coalesce(F.array_join("_kept", "\n"), "text"))
            .select(*[c for c in keyed.columns if c not in ("_id", "_code")], "n_lines", "n_removed"))
