"""Reading named Parquet tables from a folder of ``{name}.parquet`` files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``root``; Catalyst prunes its columns and pushes filters."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
