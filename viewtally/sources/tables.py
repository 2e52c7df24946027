"""Tables stored as one Parquet dataset each under a common folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` under ``tables_dir``; Spark prunes its columns and pushes filters."""
    return spark.read.parquet(table_path(tables_dir, name))
