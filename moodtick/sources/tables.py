"""The project tables, read from a folder of Parquet files with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodtick import schemas


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet`` with its declared schema (no inference)."""
    schema = schemas.TABLES.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")
