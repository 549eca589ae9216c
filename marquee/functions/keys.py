"""Opaque surrogate keys of the star schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a NULL part of a key, so that NULL and '' hash apart.
NULL_MARKER = "_null_key_part_"


def surrogate_key(*parts: Column) -> Column:
    """MD5 of the parts as text joined by '-', NULL parts written as a marker.
    Dates hash as ``yyyy-MM-dd``."""
    return F.md5(F.concat_ws("-", *[F.coalesce(p.cast("string"), F.lit(NULL_MARKER)) for p in parts]))
