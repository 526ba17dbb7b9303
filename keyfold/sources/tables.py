"""Stored feeds: one Parquet table per feed, read with its declared schema.

``read_table`` serves batch replay; ``stream_table`` reads the same folder as a
Structured Streaming source, so each job function works on either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyfold import schemas
from keyfold.session import ensure_utc


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of feed ``name`` under ``root`` with its declared schema.

    Sets the session time zone to UTC, which all time parsing, formatting and
    window alignment in the library assume."""
    ensure_utc(spark)
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of the same feed; new files in the folder become new rows."""
    ensure_utc(spark)
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(table_path(root, name))
