"""Declared schemas, table readers and the Parquet table store."""
