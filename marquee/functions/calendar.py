"""Calendar attributes: ISO weeks, English names and a March-start fiscal year."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_day_of_week(d: Column) -> Column:
    """1 = Monday ... 7 = Sunday."""
    return (F.weekday(d) + 1).cast("long")


def iso_week(d: Column) -> Column:
    """ISO-8601 week number. Paired with the *calendar* year in weekly grains,
    so 2024-12-30 falls in (2024, 1)."""
    return F.weekofyear(d)


def fiscal_quarter(d: Column) -> Column:
    """March-May 1, June-August 2, September-November 3, December-February 4."""
    m = F.month(d)
    return (F.when(m.between(3, 5), 1).when(m.between(6, 8), 2)
            .when(m.between(9, 11), 3).otherwise(4)).cast("int")


def fiscal_year(d: Column, contiguous: bool = False) -> Column:
    """The calendar year for December-February, otherwise the next year (so a
    December gets a smaller fiscal year than the November before it).
    ``contiguous`` numbers December with the following January instead, so a
    fiscal year runs unbroken from March to February."""
    m = F.month(d)
    y = F.year(d).cast("long")
    if contiguous:
        return F.when(m.isin(1, 2), y).otherwise(y + 1)
    return F.when(m.isin(12, 1, 2), y).otherwise(y + 1)


def week_year(d: Column, iso_year: bool = False) -> Column:
    """The year paired with the ISO week: the calendar year by default, or the
    ISO week-numbering year (2024-12-30 is then in 2025, week 1)."""
    if iso_year:
        return F.extract(F.lit("YEAROFWEEK"), d).cast("long")
    return F.year(d).cast("long")


def month_name(d: Column) -> Column:
    return F.date_format(d, "MMMM")


def day_name(d: Column) -> Column:
    return F.date_format(d, "EEEE")
