"""Intermediate tables between the steps of an operator."""

from __future__ import annotations

from pyspark.sql import DataFrame

from viewtally.session import run_folder


def stored(rows: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """``rows`` written once below ``spark.checkpoint.dir`` and read back.

    Later steps then start from the written table: nothing before it is computed again, and a
    lost executor costs only its own tasks. ``compression`` is by default the session's for Parquet.
    """
    folder = run_folder(rows.sparkSession, name)
    rows.write.parquet(folder, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
