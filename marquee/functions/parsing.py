"""Safe typing of feed text and time-zone-proof date/time helpers.

Bad values become NULL instead of failing the job, so a malformed record never
stops a load. Day arithmetic on timestamps goes through epoch seconds so the
results are UTC days whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional point and digits.
_PLAIN_NUMBER = r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z"
_ISO_DAY = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_SLASH_DAY = r"\A[0-9]{4}/[0-9]{2}/[0-9]{2}\z"

SECONDS_PER_DAY = 86400


def plain_number_text(text: Column) -> Column:
    """The text without surrounding spaces if it is a plain decimal number, else NULL."""
    t = F.trim(text)
    return F.when(t.rlike(_PLAIN_NUMBER), t)


def money(text: Column) -> Column:
    """decimal(18,2) from text, rounded half away from zero; NULL when unreadable
    or wider than 16 integer digits ('$', ',', exponents and 'N/A' are unreadable)."""
    return plain_number_text(text).try_cast("decimal(18,2)")


def whole_number(text: Column) -> Column:
    """int from text read as a plain decimal number rounded half away from zero
    ('12.5' gives 13); NULL when unreadable or outside the int range."""
    return plain_number_text(text).try_cast("decimal(38,0)").try_cast("int")


def feed_date(text: Column) -> Column:
    """Revenue day of a feed record: ``yyyy-MM-dd`` or ``yyyy/MM/dd`` naming a
    real day, surrounding spaces ignored; anything else is NULL."""
    t = F.trim(text)
    iso = F.when(t.rlike(_ISO_DAY), t).when(t.rlike(_SLASH_DAY), F.translate(t, "/", "-"))
    return F.try_to_date(iso, "yyyy-MM-dd")


def utc_day(ts: Column) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def utc_midnight(day: Column) -> Column:
    """Timestamp of 00:00 UTC on a day, independent of the session time zone."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * SECONDS_PER_DAY)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as doubles; NULL when either is NULL or the
    denominator is 0."""
    d = denominator.cast("double")
    return F.when(d != 0, numerator.cast("double") / d)
