"""Readers for the Parquet tables a deployment hands to the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table of a folder of ``<name>.parquet`` files.  Catalyst prunes the columns."""
    return spark.read.parquet(table_path(base_dir, name))


def event_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw archive records, one row per record read, with the hourly file it came from."""
    return read_table(spark, base_dir, "event_records")
