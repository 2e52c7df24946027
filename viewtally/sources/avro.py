"""Avro container files of page revisions.

The Avro data source is addressed by its class name, which works whether or not the short name
``avro`` is registered on the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    """Records of the Avro files under ``path``, with the schema the files carry."""
    return spark.read.format(AVRO_FORMAT).load(path)


def write_avro(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as Avro container files, replacing ``path`` by default."""
    df.write.format(AVRO_FORMAT).mode(mode).save(path)
