"""Tab-separated text output: no header, no quoting, no escaping.

A field holding a tab or a line break cannot be told apart from the separators, so such a
field fails the write instead of producing a corrupt line. The check sits inside the
expression that builds the line, so it runs on every written row and cannot be pruned away.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _field(name: str, dtype: str) -> Column:
    text = F.col(name).cast("string")
    if dtype == "string":
        return F.when(
            text.rlike("[\t\n\r]"),
            F.raise_error(F.concat(F.lit(f"field {name} holds a tab or line break: "), text)),
        ).otherwise(F.coalesce(text, F.lit("")))
    return F.coalesce(text, F.lit(""))


def tsv_lines(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One ``line`` per row: the columns joined by tabs; integers print in plain decimal."""
    columns = list(columns or df.columns)
    types = dict(df.dtypes)
    fields = [_field(c, types[c]) for c in columns]
    return df.select(F.concat_ws("\t", *fields).alias("line"))


def write_tsv(df: DataFrame, path: str, columns: Sequence[str] | None = None) -> None:
    """Write ``df`` as tab-separated lines into ``path``, replacing what was there."""
    tsv_lines(df, columns).write.mode("overwrite").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a text folder, without their line breaks, as ``line``."""
    return spark.read.text(path).withColumnRenamed("value", "line")
