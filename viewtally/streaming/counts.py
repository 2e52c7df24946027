"""Incremental page-view and site counts over the raw request log read as a stream.

Each micro-batch is counted on its own and its counts are written as one folder named by the
batch id. The running result is the sum over those folders. This keeps no state in the
streaming engine, so late rows never need a watermark: a row filed hours after its ``dt``
simply adds to its own hour's sum, and nothing is ever dropped for lateness.

Restart safety comes from the checkpoint and the batch-id folders together: the checkpoint
records which input files each batch read, a batch that was interrupted is replayed with the
same files after a restart, and its folder is overwritten rather than appended to, so a replay
never counts twice and a completed batch is never read again.

Old batch folders can be folded into one compacted folder with ``compact``; the sum is
unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.operators import pageviews as pv
from viewtally.operators import sites
from viewtally.sources.weblogs import DIRECTORY_COLUMNS

KEY_COLUMNS = ["hour", "article", "project", "language"]


def _batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id}"


def page_view_batch(rows: DataFrame) -> DataFrame:
    """The tallies of one batch of raw text-source rows: page views at the finest grain and
    the failing rows, from one decode of each row (see ``views_and_failures``)."""
    return pv.views_and_failures(rows)


def site_batch(rows: DataFrame) -> DataFrame:
    """Request counts per site of one batch of raw rows."""
    return sites.site_totals(sites.site_observations(rows))


def _writer(out_root: str, batch: Callable[[DataFrame], DataFrame]):
    def write(rows: DataFrame, batch_id: int) -> None:
        batch(rows).write.mode("overwrite").parquet(_batch_folder(out_root, batch_id))

    return write


def start_page_view_stream(raw_stream: DataFrame, out_root: str, checkpoint: str,
                           available_now: bool = True):
    """Start counting a stream of raw rows; returns the running ``StreamingQuery``.

    Only rows of the text source are counted. Each batch writes its tallies, counts and
    failing rows together, to its own folder. ``available_now`` processes what is there and
    stops; otherwise the query keeps running with the default trigger.
    """
    rows = raw_stream.filter(F.col("webrequest_source") == "webrequest_text")
    writer = rows.writeStream.foreachBatch(_writer(out_root, page_view_batch))
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_site_totals_stream(raw_stream: DataFrame, out_root: str, checkpoint: str,
                             available_now: bool = True):
    """Start counting requests per site over a stream of raw text-source rows."""
    rows = raw_stream.filter(F.col("webrequest_source") == "webrequest_text")
    writer = rows.writeStream.foreachBatch(_writer(out_root, site_batch))
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def page_view_totals(spark: SparkSession, out_root: str) -> DataFrame:
    """The running valid-view counts: every batch folder's view tallies summed per key."""
    tallies = spark.read.parquet(out_root)
    views = tallies.filter(
        F.col("reason").isNull() & F.col("hour").isNotNull() & ~pv.is_percent()
    )
    return views.groupBy(*KEY_COLUMNS).agg(F.sum("views").cast("long").alias("views"))


def site_running_totals(spark: SparkSession, out_root: str) -> DataFrame:
    """The running per-site totals: every batch folder summed per site."""
    counts = spark.read.parquet(out_root)
    return counts.groupBy("site").agg(F.sum("total").cast("long").alias("total"))


def quarantined(spark: SparkSession, out_root: str) -> DataFrame:
    """Every failing row written so far, with its reason and the batch that found it."""
    tallies = spark.read.parquet(out_root)
    return tallies.filter(F.col("reason").isNotNull()).select(
        "key",
        "value",
        *[F.col(f"dir_{c}").alias(c) for c in DIRECTORY_COLUMNS],
        "reason",
        "batch",
    )
