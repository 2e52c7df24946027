"""Jobs that write their results: the page-view datasets, the count table merge and the
revision diffs.

Every job is safe to run again after a stop. Outputs are written with ``overwrite`` into
folders that the job owns, results depend only on the input, and a merge into a table is
recorded under a run id so that running it twice adds nothing.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewtally.operators import pageviews as pv
from viewtally.operators import revisions as rv
from viewtally.schemas import REQUEST_FIELDS
from viewtally.session import run_folder
from viewtally.sources import counts
from viewtally.sources.avro import read_avro, write_avro
from viewtally.sources.tables import read_table
from viewtally.sources.tsv import read_lines, write_tsv
from viewtally.sources.weblogs import (
    DIRECTORY_COLUMNS,
    SOURCES,
    TEXT_SOURCE,
    directory_number,
    hourly_range,
    read_hourly_folders,
    refine_records,
    web_requests,
)

KEY_COLUMNS = ["hour", "article", "project", "language"]


def count_page_views(
    spark: SparkSession, raw: DataFrame, start=None, end=None
) -> tuple[dict[str, DataFrame], DataFrame]:
    """The five count datasets of a range of text-source hours, and the quarantined records.

    The log is read and parsed once: ``views_and_failures`` tallies the page views at the
    finest grain and keeps the failing rows in the same aggregate. That result is written as a
    Parquet table in a new folder below the session's checkpoint folder and read back, so the
    five roll-ups and the quarantine all start from the stored table and a lost executor costs
    no re-read of the raw log.
    """
    rows = hourly_range(raw, start, end)
    stored = run_folder(spark, "page_view_tallies")
    pv.views_and_failures(rows).write.parquet(stored)
    tallies = spark.read.parquet(stored)
    finest = tallies.filter(F.col("reason").isNull() & F.col("hour").isNotNull()).select(
        *KEY_COLUMNS, "views"
    )
    failed = tallies.filter(F.col("reason").isNotNull()).select(
        "key", "value", *[F.col(f"dir_{c}").alias(c) for c in DIRECTORY_COLUMNS], "reason"
    )
    return pv.dataset_counts(finest), failed


def _write_all(writes: dict[str, Callable[[], None]]) -> None:
    """Run independent writes as concurrent Spark jobs and re-raise the first failure.

    Each is a small job over the stored counts; running them side by side keeps the cluster
    busy instead of waiting on one job's last task before the next starts.
    """
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        futures = [pool.submit(w) for w in writes.values()]
        for f in futures:
            f.result()


def page_view_job(
    spark: SparkSession,
    raw: DataFrame,
    out_directory: str,
    start: dt.datetime | str | None = None,
    end: dt.datetime | str | None = None,
) -> dict[str, str]:
    """Write the five datasets as tab-separated folders under ``out_directory``.

    Each folder is replaced as a whole, and the quarantined records go to ``_quarantine`` as
    Parquet. All of it is first written below the checkpoint folder, and the old output is replaced only
    once that is complete: a run that fails on its input leaves the old datasets as they were. A restart
    rewrites the same folders from the same input, so nothing is counted twice. Returns the dataset
    folders by name.
    """
    datasets, bad = count_page_views(spark, raw, start, end)
    out, staged = out_directory.rstrip("/"), run_folder(spark, "page_view_datasets")
    writes = {"_quarantine": lambda: bad.write.parquet(f"{staged}/_quarantine")}
    for name, df in datasets.items():
        writes[name] = partial(write_tsv, df, f"{staged}/{name}", pv.DATASETS[name] + ["views"])
    _write_all(writes)

    def publish(name: str) -> None:
        if name == "_quarantine":
            spark.read.schema(bad.schema).parquet(f"{staged}/{name}").write.mode("overwrite").parquet(f"{out}/{name}")
        else:
            spark.read.text(f"{staged}/{name}").write.mode("overwrite").text(f"{out}/{name}")

    _write_all({name: partial(publish, name) for name in writes})
    return {name: f"{out}/{name}" for name in datasets}


def read_datasets(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """The written datasets read back as ``dataset, hour, article, project, language, views``."""
    parts = {}
    for name, folder in folders.items():
        columns = pv.DATASETS[name] + ["views"]
        fields = F.split(F.col("line"), "\t", -1)
        parts[name] = read_lines(spark, folder).select(
            *[fields[i].alias(c) for i, c in enumerate(columns)]
        ).withColumn("hour", F.col("hour").cast("long")).withColumn("views", F.col("views").cast("long"))
    return pv.union_datasets(parts)


def import_hourly_folders(spark: SparkSession, root: str, table: str, start, end, source: str = TEXT_SOURCE) -> DataFrame:
    """Convert the SequenceFile folders of a range of hours into the raw log table at ``table``.

    The folders are ``<root>/<source>/hourly/yyyy/MM/dd/HH``; those that do not exist are left out.
    The table is Parquet, partitioned by source and hour, and an hour imported again replaces
    itself. Returns the table, as ``page_view_job`` and the reports read it.
    """
    imported = read_hourly_folders(spark, root, start, end, [source])
    imported.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "webrequest_source", *DIRECTORY_COLUMNS
    ).parquet(table)
    return spark.read.parquet(table)


def refine_requests(spark: SparkSession, log_root: str, table: str, start, end, sources=SOURCES) -> DataFrame:
    """Store the hourly SequenceFile folders of a range as a typed request table without repeated deliveries.

    The table is Parquet, stored by source and directory hour. A rerun replaces the hours of its range that
    have records, and no others. Records that do not decode lie in the same folders, so that an hour is
    always replaced with its quarantine; ``quarantined_requests`` reads those. Returns the whole table as
    reports and ``page_view_job`` read it.
    """
    filed = ["webrequest_source", *DIRECTORY_COLUMNS]
    refined = refine_records(read_hourly_folders(spark, log_root, start, end, sources))
    # Spark deals the rows by hour and splits busy hours. Otherwise every task would write a file into every hour.
    refined.hint("rebalance", *filed).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        *filed
    ).parquet(table)
    return refined_requests(spark, table)


def refined_requests(spark: SparkSession, table: str) -> DataFrame:
    """The distinct requests in a table that ``refine_requests`` wrote, each with its ``deliveries``."""
    stored = spark.read.parquet(table).where(F.col("undecoded").isNull())
    return stored.select("webrequest_source", *DIRECTORY_COLUMNS, "key", "deliveries", *REQUEST_FIELDS)


def quarantined_requests(spark: SparkSession, table: str) -> DataFrame:
    """The distinct records in the same table whose ``value`` is not one JSON object."""
    stored = spark.read.parquet(table).where(F.col("undecoded").isNotNull())
    return stored.select("webrequest_source", *DIRECTORY_COLUMNS, "key", "deliveries", F.col("undecoded").alias("value"))


def page_view_report(spark: SparkSession, tables_dir: str, out_directory: str | None = None,
                     start=None, end=None) -> DataFrame:
    """Run the page-view job over the tables folder and return what it wrote."""
    out = out_directory or run_folder(spark, "page_view_job")
    folders = page_view_job(spark, read_table(spark, tables_dir, "webrequest_raw"), out, start, end)
    return read_datasets(spark, folders)


def tsv_sink(spark: SparkSession, tables_dir: str, out_directory: str | None = None) -> DataFrame:
    """Write the finest-grain counts as tab-separated lines and return the lines read back."""
    out = out_directory or run_folder(spark, "tsv_sink")
    raw = read_table(spark, tables_dir, "webrequest_raw")
    by_all = pv.views_by_all(pv.page_views(web_requests(hourly_range(raw))))
    write_tsv(by_all, out, KEY_COLUMNS + ["views"])
    return read_lines(spark, out)


def page_view_upsert(spark: SparkSession, tables_dir: str, table_root: str | None = None,
                     start=None, end=None, source: str = TEXT_SOURCE, run_day: str | None = None) -> DataFrame:
    """Merge the finest-grain counts of a range of log hours into ``hourly_views``.

    Each directory hour of the log counts once, whatever the ranges of the runs: a run takes the hours
    of its range that no run has merged. So a rerun adds nothing, and a later run with an open range
    adds the hours that are new. Readers of ``hourly_views`` find the merged counts beside the table;
    ``table_root`` names another folder for them. Returns the merged table.
    """
    root = table_root or counts.runs_folder(tables_dir)
    base = read_table(spark, tables_dir, "hourly_views")
    rows = hourly_range(read_table(spark, tables_dir, "webrequest_raw"), start, end, source)
    filed = {f"{source}/{row.number}": row.number for row in rows.select(directory_number().alias("number")).distinct().collect()}
    known = counts.merged_parts(spark, root)
    new = {part: number for part, number in filed.items() if part not in known}
    if len(new) < len(filed):
        rows = rows.where(directory_number().isin(list(new.values())))
    fresh = pv.views_by_all(pv.page_views(web_requests(rows)))
    return counts.merge_run(spark, root, base, fresh, sorted(new), run_day)


def page_view_daily_merge(spark: SparkSession, tables_dir: str, table_root: str | None = None,
                          start=None, end=None, source: str = TEXT_SOURCE) -> DataFrame:
    """Merge the log into ``hourly_views`` one directory day at a time, and report what each day added.

    Days of the range (by default all) are merged in order by ``page_view_upsert``, so running a day again
    adds nothing, and a stopped job goes on where it was. Returns ``run_day``, ``hour``, ``views_before``,
    ``views_added``, ``views_after`` and ``new_keys`` for every day merged so far.
    """
    root = table_root or counts.runs_folder(tables_dir)
    rows = hourly_range(read_table(spark, tables_dir, "webrequest_raw"), start, end, source)
    first = dt.datetime.fromisoformat(start) if isinstance(start, str) else start
    last = dt.datetime.fromisoformat(end) if isinstance(end, str) else end
    for day in sorted(dt.datetime(*row) for row in rows.select("year", "month", "day").distinct().collect()):
        day_end = day + dt.timedelta(hours=23)
        page_view_upsert(
            spark, tables_dir, root, max(day, first or day), min(day_end, last or day_end), source, f"{day:%Y-%m-%d}"
        )
    return counts.added_by_run(spark, root)


def revision_diffs_job(spark: SparkSession, in_path: str, out_path: str,
                       page_ids=None) -> None:
    """Read revisions from Avro files, diff them, and write them back as Avro with the same
    schema, replacing ``out_path``."""
    revisions = read_avro(spark, in_path)
    if page_ids is not None:
        revisions = rv.page_filter(revisions, page_ids)
    write_avro(rv.revision_diffs(revisions), out_path)
