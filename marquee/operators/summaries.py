"""Small summaries of each revenue day that answer for any period.

A day's summary has its rows and revenue, and two sketches: one counts distinct
titles, the other estimates quantiles of revenue. Sketches of several days merge
into one for all of them, so no period needs the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The title sketch is exact up to 2^12 titles, its standard error 1.6% beyond. The
# quantile sketch keeps every value of a short period; its rank error is about 0.4%.
TITLE_ENTRIES_LOG2 = 12
QUANTILE_K = 800
YEAR_MONTHS = 12


def day_summaries(daily: DataFrame) -> DataFrame:
    """One row for each revenue day of the daily fact."""
    revenue = F.col("revenue").cast("double")
    return daily.groupBy("revenue_date").agg(
        F.count("*").alias("row_count"), F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.count("revenue").alias("known"), F.theta_sketch_agg("clean_title", TITLE_ENTRIES_LOG2).alias("titles"),
        F.kll_sketch_agg_double(revenue, QUANTILE_K).alias("amounts"))


def merged(summaries: DataFrame, *by: str) -> DataFrame:
    """One summary for each group of summaries."""
    return summaries.groupBy(*by).agg(
        F.sum("row_count").alias("row_count"), F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.sum("known").alias("known"), F.theta_union_agg("titles", TITLE_ENTRIES_LOG2).alias("titles"),
        F.kll_merge_agg_double("amounts", QUANTILE_K).alias("amounts"))


def answers(summaries: DataFrame, *keys: str) -> DataFrame:
    """What summaries say: rows, revenue, about how many titles, and about the
    median and 90th percentile of revenue."""
    def quantile(rank: float):
        return F.when(F.col("known") > 0, F.kll_sketch_get_quantile_double("amounts", F.lit(rank)))

    return summaries.select(*keys, "row_count", "revenue", F.theta_sketch_estimate("titles").alias("titles"),
                            quantile(0.5).alias("median_revenue"), quantile(0.9).alias("p90_revenue"))


def any_period(days: DataFrame, start, end) -> DataFrame:
    """The answers for the days from ``start`` to ``end``, in one row."""
    return answers(merged(days.where(F.col("revenue_date").between(F.lit(start), F.lit(end)))))


def period_summaries(days: DataFrame) -> DataFrame:
    """The answers for each calendar month with revenue days ('month') and for the
    twelve months that end with it ('trailing_year')."""
    months = merged(days.withColumn("month", F.trunc("revenue_date", "month")), "month")
    ahead = F.explode(F.sequence(F.lit(0), F.lit(YEAR_MONTHS - 1)))
    later = months.withColumn("ahead", ahead).withColumn("month", F.add_months("month", F.col("ahead")))
    years = merged(later.join(months.select("month"), "month", "left_semi"), "month")
    return answers(months.select(F.lit("month").alias("span"), "*"), "span", "month").unionByName(
        answers(years.select(F.lit("trailing_year").alias("span"), "*"), "span", "month"))
