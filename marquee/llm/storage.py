"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marquee.sources.tables import new_run_folder


def stored(df: DataFrame, label: str, **options: str) -> DataFrame:
    """Write ``df`` under the shared work folder and read it back.

    This cuts the lineage: a lost executor costs only its unfinished tasks, and
    a table that several later steps read is computed once. ``options`` go to
    the Parquet writer."""
    path = new_run_folder(df.sparkSession, label)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
