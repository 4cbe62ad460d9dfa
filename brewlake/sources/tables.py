"""Reading the input tables of a lake folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; Parquet carries its own schema, so nothing is inferred."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
