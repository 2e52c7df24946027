"""The stored table of hourly counts, into which runs merge the counts of new log hours.

The table is a Parquet dataset as it was first written, and beside it a folder of runs. Each run has a
folder with the hours that it rewrote, and then a record that makes the folder part of the table. The
record names the parts of the log that the run counted. A part already merged is never counted again,
however the range of a later run is written, and a run that stopped before its record left no trace.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.session import run_folder
from viewtally.sources.tables import read_table
from viewtally.sources.weblogs import existing_paths

KEY_COLUMNS = ["hour", "article", "project", "language"]
_COUNTS = "article string, project string, language string, views_before long, views_added long"
# Which run, in which order, the day that it counted, the parts of the log, and the hours rewritten.
_RUN_SCHEMA = "sequence long, run_day date, parts array<string>, hours array<long>"


def runs_folder(tables_dir: str) -> str:
    """Where runs merge into the table ``hourly_views`` of a tables folder, and its readers look."""
    return f"{tables_dir.rstrip('/')}/hourly_views_runs"


def runs(spark: SparkSession, table_root: str) -> DataFrame:
    """The record of each merged run."""
    folder = f"{table_root.rstrip('/')}/_runs"
    if not existing_paths(spark, [folder]):
        return spark.createDataFrame([], _RUN_SCHEMA)
    return spark.read.schema(_RUN_SCHEMA).json(f"{folder}/*")


def merged_parts(spark: SparkSession, table_root: str) -> set[str]:
    """The parts of the log merged so far: one short name per source and hour."""
    return {row.part for row in runs(spark, table_root).select(F.explode("parts").alias("part")).collect()}


def current_counts(spark: SparkSession, table_root: str, base: DataFrame) -> DataFrame:
    """The count table as of its last recorded run, one row per key.

    Each hour comes from the last run that touched it, or from ``base`` where none did. The list of
    hours is broadcast: it has one row per hour ever merged.
    """
    untouched = base.select(*KEY_COLUMNS, "views")
    recorded = runs(spark, table_root)
    merged = None
    if not recorded.isEmpty():
        latest = recorded.select(F.explode("hours").alias("hour"), "sequence").groupBy("hour").agg(
            F.max("sequence").alias("sequence")
        )
        untouched = untouched.join(F.broadcast(latest), "hour", "left_anti")
        merged = _merged(spark, table_root).join(F.broadcast(latest), ["sequence", "hour"]).select(
            *KEY_COLUMNS, (F.col("views_before") + F.col("views_added")).alias("views")
        )
    summed = untouched.groupBy(*KEY_COLUMNS).agg(F.sum("views").cast("long").alias("views"))
    return summed.unionByName(merged) if merged else summed


def hourly_views(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """The table ``hourly_views`` of a tables folder with all runs that were merged into it."""
    return current_counts(spark, table_root or runs_folder(tables_dir), read_table(spark, tables_dir, "hourly_views"))


def _merged(spark: SparkSession, table_root: str) -> DataFrame:
    return spark.read.schema(f"{_COUNTS}, sequence long, hour long").parquet(f"{table_root.rstrip('/')}/merged")


def merge_counts(existing: DataFrame, fresh: DataFrame) -> DataFrame:
    """One row per key of either input with ``views_before`` and ``views_added``.

    Both inputs hold at most one row per key, so a map-side combine would save little. The
    rows are range-partitioned by ``hour, article`` instead, which serves the sum and the
    hour-partitioned write with one shuffle: an hour holding much of the data is cut across
    several tasks, and each task writes files for a few adjacent hours only.
    """
    old = existing.select(*KEY_COLUMNS, F.col("views").alias("views_before"), F.lit(0).alias("views_added"))
    new = fresh.select(*KEY_COLUMNS, F.lit(0).alias("views_before"), F.col("views").alias("views_added"))
    sums = [F.sum(c).cast("long").alias(c) for c in ("views_before", "views_added")]
    return old.unionByName(new).repartitionByRange("hour", "article").groupBy(*KEY_COLUMNS).agg(*sums)


def merge_run(
    spark: SparkSession, table_root: str, base: DataFrame, fresh: DataFrame, parts: Sequence[str], run_day: str | None = None
) -> DataFrame:
    """Merge the ``fresh`` counts of log ``parts`` into the table; returns the merged table.

    Only the hours that ``fresh`` counts are merged and written. Nothing happens if any of the parts is
    merged already: leave those out of ``fresh`` first (see ``merged_parts``). Writers of one table
    must take turns. ``run_day`` (``yyyy-MM-dd``) is kept with the record.
    """
    root = table_root.rstrip("/")
    if parts and not merged_parts(spark, root).intersection(parts):
        counted = run_folder(spark, "fresh_counts")
        fresh.select(*KEY_COLUMNS, "views").write.parquet(counted)
        fresh = spark.read.parquet(counted)
        hours = fresh.select("hour").distinct()
        existing = current_counts(spark, root, base).join(F.broadcast(hours), "hour", "left_semi")
        sequence = 1 + (runs(spark, root).agg(F.max("sequence")).first()[0] or 0)
        merge_counts(existing, fresh).write.mode("overwrite").partitionBy("hour").parquet(
            f"{root}/merged/sequence={sequence}"
        )
        record = hours.agg(F.sort_array(F.collect_list("hour")).alias("hours")).select(
            F.lit(sequence).cast("long").alias("sequence"),
            F.lit(run_day).cast("date").alias("run_day"),
            F.array(*map(F.lit, parts)).alias("parts"),
            "hours",
        )
        record.coalesce(1).write.mode("overwrite").json(f"{root}/_runs/{sequence}")
    return current_counts(spark, root, base)


def added_by_run(spark: SparkSession, table_root: str) -> DataFrame:
    """What the runs with a ``run_day`` added to each hour, from what they wrote.

    ``views_before`` and ``views_after`` are the hour's views around the run, and ``new_keys`` counts the keys
    that the table lacked. A day merged in several runs has one row per hour, from its first run on.
    """
    recorded = runs(spark, table_root).where(F.col("run_day").isNotNull())
    schema = "run_day date, hour long, views_before long, views_added long, views_after long, new_keys long"
    if recorded.isEmpty():
        return spark.createDataFrame([], schema)
    added = F.col("views_added") > 0
    by_run = (
        _merged(spark, table_root)
        .join(F.broadcast(recorded.select("sequence", "run_day")), "sequence")
        .groupBy("sequence", "run_day", "hour")
        .agg(
            F.sum("views_before").alias("before"),
            F.sum("views_added").alias("added"),
            F.count_if(added & (F.col("views_before") == 0)).alias("new_keys"),
        )
    )
    return by_run.groupBy("run_day", "hour").agg(
        F.min_by("before", "sequence").alias("views_before"),
        F.sum("added").alias("views_added"),
        (F.min_by("before", "sequence") + F.sum("added")).alias("views_after"),
        F.sum("new_keys").alias("new_keys"),
    )
