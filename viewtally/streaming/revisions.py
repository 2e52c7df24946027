"""Revision diffs computed as revisions arrive, corrected when an earlier revision comes late.

Every micro-batch does three things, each written to a folder named by its batch id, so that a
batch replayed after a restart overwrites its own output instead of adding to it:

1. The batch's rows join the stored history (``history/batch=N``). Each row gets an arrival
   id, unique across batches, so exact repeats stay separate rows.
2. The pages the batch touches are re-ordered over their stored history plus the batch. Only
   those pages are read back, found by a semi join on page id, so a batch costs in proportion
   to the pages it touches, not to the whole history. The ordering is the batch diff's own,
   range-sorted pieces, so a long page is numbered by many tasks.
3. A patch is written (``patches/batch=N``) for every row of those pages that is new or whose
   predecessor is no longer the one its last patch was made against. Rows whose predecessor
   did not change keep their earlier patch.

The result is, per arrival id, the patch of the latest batch that wrote one. Once every row has
arrived it equals the batch diff of the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.revisions import patch_text
from viewtally.operators import revisions as rv


def _folder(root: str, name: str, batch_id: int | None = None) -> str:
    base = f"{root.rstrip('/')}/{name}"
    return base if batch_id is None else f"{base}/batch={batch_id}"


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    return spark.read.parquet(path)


def _diff_batch(root: str, columns: list[str]):
    def run(rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        # Arrival ids: the batch, then the row within it. A replayed batch reads the same files
        # in the same order and gets the same ids.
        arrived = rows.select(
            *columns,
            F.struct(
                F.lit(batch_id).cast("long").alias("in_batch"),
                F.monotonically_increasing_id().alias("row"),
            ).alias("arrival"),
        )
        arrived.write.mode("overwrite").parquet(_folder(root, "history", batch_id))
        batch = spark.read.parquet(_folder(root, "history", batch_id)).drop("batch")

        history = _read_or_none(spark, _folder(root, "history"))
        if history is not None:
            history = history.filter(F.col("batch") < batch_id).drop("batch")
            touched = batch.select("page_id").distinct()
            pages = history.join(touched, "page_id", "left_semi").unionByName(batch)
        else:
            pages = batch

        # Same page order as the batch diff, cut into range-sorted pieces so a long page is
        # spread over many tasks; arrival breaks ties between repeats.
        paired = rv.with_previous(pages, tie=[F.col("arrival").asc()], carry=["arrival"])

        # Rows never leave the history. So an earlier row has another predecessor than before only if
        # that is a row of this batch, and the patches written so far need not be read.
        is_new = F.col("arrival.in_batch") == batch_id
        follows_new = F.col("prev_arrival.in_batch") == batch_id
        paired = paired.filter(is_new | follows_new)

        diffed = rv.diff_pairs(paired)
        out = diffed.withColumn("text", patch_text("deltas")).select(
            *columns, "arrival", "prev_arrival"
        )
        out.write.mode("overwrite").parquet(_folder(root, "patches", batch_id))

    return run


def start_revision_diff_stream(revision_stream: DataFrame, root: str, checkpoint: str,
                               available_now: bool = True):
    """Start diffing a stream of revisions into ``root``; returns the ``StreamingQuery``."""
    columns = revision_stream.columns
    writer = revision_stream.writeStream.foreachBatch(_diff_batch(root, columns))
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_diffs(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """The diffs as of the last batch: for each arrived row, its most recent patch."""
    patches = spark.read.parquet(_folder(root, "patches"))
    latest = patches.groupBy("arrival").agg(
        F.max_by(F.struct(*columns), "batch").alias("r")
    )
    return latest.select(*[F.col(f"r.{c}").alias(c) for c in columns])
