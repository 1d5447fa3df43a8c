"""Parquet table access by name: a folder holds one `<name>.parquet` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """All rows and columns of one table (the scan operator). Column pruning and
    filter pushdown reach the Parquet reader through the rest of the plan."""
    return spark.read.parquet(table_path(folder, name))
