"""Feeds read as streams of Parquet files landing in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.schema import FEED_SCHEMAS
from millrace.sources import fs


def feed_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the feed ``name`` stored under ``root`` as ``<name>.parquet``:
    a folder that files land in, or a single file."""
    reader = spark.readStream.schema(FEED_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = f"{root.rstrip('/')}/{name}.parquet"
    if fs.is_dir(spark, path):
        return reader.parquet(path)
    # A single file: a one-character class turns the path into a pattern
    # that the file source accepts, with its folder as base path.
    return reader.option("basePath", root).parquet(f"{root.rstrip('/')}/{name}.parque[t]")
