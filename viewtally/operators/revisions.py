"""Page revision histories: ordering, predecessors, line diffs and their summaries.

Within a page, revisions are ordered by their timestamp text, then revision id, then text with
null first. A page can hold a large share of all revisions, so no step puts one page in one
task: the revisions are range-sorted by page and order, which cuts a long page across many
partitions, and each partition's piece of a page is numbered on its own. One row per partition
boundary carries the last revision before the boundary and how many came before it, which
joins the pieces into one history. After that rows are independent, so the costly line diff
runs on pieces no larger than one range partition, never on a whole page in one Python worker.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewtally.functions.revisions import patch_text, revision_lines
from viewtally.operators import linediff
from viewtally.schemas import DELTAS_TYPE, REVISION_SCHEMA
from viewtally.session import run_folder

# The line diff ships to Python workers by value, so they need not find this package on disk.
cloudpickle.register_pickle_by_value(linediff)

# Arrow's names for a list of lines and for ``DELTAS_TYPE``.
LINES = pa.list_(pa.string())
DELTAS = pa.list_(
    pa.struct(
        [
            ("kind", pa.string()),
            ("original_position", pa.int32()),
            ("original_lines", LINES),
            ("revised_position", pa.int32()),
            ("revised_lines", LINES),
        ]
    )
)

REVISION_COLUMNS = [f.name for f in REVISION_SCHEMA.fields]

# The page that the original diff job was fixed to.
DEFAULT_PAGES = (1526,)


def page_order() -> list[Column]:
    """Sort keys of a page's history: timestamp text, revision id, then text with null first."""
    return [F.col("timestamp").asc(), F.col("revision_id").asc(), F.col("text").asc_nulls_first()]


def page_filter(revisions: DataFrame, page_ids: Sequence[int] = DEFAULT_PAGES) -> DataFrame:
    """Revisions of the given pages; an empty list keeps nothing. Pushed down to the scan."""
    ids = [int(p) for p in page_ids]
    if not ids:
        return revisions.limit(0)
    return revisions.filter(F.col("page_id").isin(ids))


def revision_order(revisions: DataFrame, partitions: int | None = None) -> DataFrame:
    """``page_id, position, revision_id, timestamp``: 1-based place of each row in its page."""
    needed = revisions.select("page_id", "revision_id", "timestamp", "text")
    return with_previous(needed, partitions).select("page_id", "position", "revision_id", "timestamp")


def sorted_pieces(
    revisions: DataFrame, partitions: int | None = None, tie: Sequence[Column] = ()
) -> DataFrame:
    """The revisions range-sorted by page order and stored, with ``_part``, the range
    partition, and ``_seq``, increasing along the order.

    The sorted rows are written once as a table in a new folder below the checkpoint folder,
    so every later step sees the same cut even if an executor is lost and work is redone.
    ``tie`` adds sort keys after the page order.

    Spark samples the keys of a range partitioning on the driver, so texts are no part of them.
    Rows that only the text or ``tie`` tells apart share a partition, which sorts them.
    """
    spark = revisions.sparkSession
    order = [F.col("page_id").asc(), *page_order(), *tie]
    bounds = ["page_id", "timestamp", "revision_id"]
    ranged = (
        revisions.repartitionByRange(partitions, *bounds)
        if partitions
        else revisions.repartitionByRange(*bounds)
    )
    numbered = (
        ranged.sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
    )
    folder = run_folder(spark, "page_order")
    numbered.write.parquet(folder)
    return spark.read.parquet(folder)


def boundary_rows(pieces: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One row per piece of a page that continues a piece of an earlier partition: the
    piece's ``_part`` and ``page_id``, the last revision before it, and in ``_shift`` one less
    than the number of the page's rows before it. ``carry`` names more columns of that last
    revision to keep.

    Only the first and the last page of each partition can cross a boundary, so everything
    here has at most two rows per partition. The per-partition bounds are broadcast: they hold
    one row per partition, a size fixed by the partition count and not by the data.
    """
    bounds = pieces.groupBy("_part").agg(
        F.min("page_id").alias("_first_page"), F.max("page_id").alias("_last_page")
    )
    edges = pieces.join(F.broadcast(bounds), "_part").filter(
        (F.col("page_id") == F.col("_first_page")) | (F.col("page_id") == F.col("_last_page"))
    )
    ends = edges.groupBy("_part", "page_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max_by(F.struct("revision_id", "text", *carry), "_seq").alias("_last"),
    )
    along = Window.partitionBy("page_id").orderBy("_part")
    links = ends.select(
        "_part",
        "page_id",
        F.sum("_rows").over(along.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"),
        F.lag("_part").over(along).alias("_prev_part"),
    ).filter(F.col("_prev_part").isNotNull())
    lasts = ends.select(F.col("_part").alias("_prev_part"), "page_id", "_last")
    return links.join(lasts, ["_prev_part", "page_id"]).select(
        "_part",
        "page_id",
        F.lit(-1).cast("long").alias("_seq"),
        F.col("_last.revision_id").alias("revision_id"),
        F.col("_last.text").alias("text"),
        *[F.col(f"_last.{c}").alias(c) for c in carry],
        (F.col("_before") - 1).alias("_shift"),
        F.lit(True).alias("_ghost"),
    )


def with_previous(
    revisions: DataFrame,
    partitions: int | None = None,
    tie: Sequence[Column] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Every column plus ``position``, ``prev_revision_id`` and ``prev_text`` (null for the
    first row of a page). Repeated rows are neighbours, so a repeat's predecessor is its copy.

    Each piece of a page, a page within one range partition, is numbered by a window over
    ``(_part, page_id)``. A piece that continues an earlier partition starts with its boundary
    row, which gives the piece's first revision its predecessor and shifts the positions.
    ``tie`` adds sort keys after the page order; each column named in ``carry`` gets its
    predecessor's value as ``prev_<name>`` too.
    """
    pieces = sorted_pieces(revisions, partitions, tie)
    real = pieces.withColumn("_shift", F.lit(None).cast("long")).withColumn("_ghost", F.lit(False))
    both = real.unionByName(boundary_rows(pieces, carry), allowMissingColumns=True)
    w = Window.partitionBy("_part", "page_id").orderBy("_seq")
    shift = F.coalesce(F.first("_shift").over(w), F.lit(0))
    numbered = both.select(
        *revisions.columns,
        "_ghost",
        (F.row_number().over(w) + shift).cast("int").alias("position"),
        F.lag("revision_id").over(w).alias("prev_revision_id"),
        F.lag("text").over(w).alias("prev_text"),
        *[F.lag(c).over(w).alias(f"prev_{c}") for c in carry],
    )
    return numbered.filter(~F.col("_ghost")).drop("_ghost")


def previous_revision(revisions: DataFrame) -> DataFrame:
    return with_previous(revisions).select(
        "page_id", "revision_id", "timestamp", "text", "prev_revision_id", "prev_text"
    )


def revision_lines_of(revisions: DataFrame) -> DataFrame:
    return revisions.select("page_id", "revision_id", revision_lines("text").alias("lines"))


@F.arrow_udf(DELTAS_TYPE)
def line_deltas_udf(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Minimal line diff of two line lists per row, a small slice of each Arrow batch at a time."""
    for batch in batches:
        for old, new in linediff.small_slices(batch):
            yield pa.array([linediff.line_deltas(a, b) for a, b in zip(old, new)], DELTAS)


@F.arrow_udf(T.StructType([T.StructField("deleted", T.IntegerType()), T.StructField("inserted", T.IntegerType())]))
def edit_size_udf(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Lines that a minimal diff deletes and inserts, a small slice of each Arrow batch at a time."""
    for batch in batches:
        for old, new in linediff.small_slices(batch):
            deleted, inserted = zip(*[linediff.edit_size(a, b) for a, b in zip(old, new)])
            yield pa.StructArray.from_arrays([pa.array(deleted, pa.int32()), pa.array(inserted, pa.int32())], ["deleted", "inserted"])


def diff_pairs(paired: DataFrame) -> DataFrame:
    """Add ``lines``, ``prev_lines`` and ``deltas`` to rows carrying ``text`` and ``prev_text``."""
    return (
        paired.withColumn("lines", revision_lines("text"))
        .withColumn("prev_lines", revision_lines("prev_text"))
        .withColumn("deltas", line_deltas_udf("prev_lines", "lines"))
    )


def with_deltas(revisions: DataFrame, partitions: int | None = None) -> DataFrame:
    """Every column plus ``position``, ``deltas`` against the predecessor, and ``lines``.

    The pairs come out of ``with_previous`` hashed by piece, so the diff work of one long page
    is already shared by as many tasks as the page has pieces.
    """
    return diff_pairs(with_previous(revisions, partitions))


def revision_deltas(revisions: DataFrame) -> DataFrame:
    """One row per change block: ``page_id, revision_id, block, kind`` and both sides."""
    blocks = with_deltas(revisions).select(
        "page_id", "revision_id", F.posexplode("deltas").alias("block", "d")
    )
    return blocks.select(
        "page_id",
        "revision_id",
        F.col("block").cast("int").alias("block"),
        F.col("d.kind").alias("kind"),
        F.col("d.original_position").alias("original_position"),
        F.col("d.original_lines").alias("original_lines"),
        F.col("d.revised_position").alias("revised_position"),
        F.col("d.revised_lines").alias("revised_lines"),
    )


def patches(revisions: DataFrame) -> DataFrame:
    """``page_id, revision_id, patch``: the rendered diff of every row."""
    return with_deltas(revisions).select(
        "page_id", "revision_id", patch_text("deltas").alias("patch")
    )


def revision_diffs(revisions: DataFrame, partitions: int | None = None) -> DataFrame:
    """Each revision with ``text`` replaced by its patch against the previous one; all other
    columns kept, in the input's column order."""
    diffed = with_deltas(revisions, partitions).withColumn("text", patch_text("deltas"))
    return diffed.select(*revisions.columns)


def revision_diffs_with_seed(revisions: DataFrame) -> DataFrame:
    """``revision_diffs`` plus one all-null record per page, the empty record that a running
    scan over each page emits before its first revision."""
    diffs = revision_diffs(revisions)
    seeds = revisions.select("page_id").distinct().select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in revisions.schema.fields]
    )
    return diffs.unionByName(seeds)


def edit_sizes(revisions: DataFrame) -> DataFrame:
    """Per row: line counts before and after, and the lines a minimal diff deletes and inserts."""
    paired = with_previous(revisions.select("page_id", "revision_id", "timestamp", "contributor_name", "text"))
    lines = paired.withColumn("lines", revision_lines("text")).withColumn("prev_lines", revision_lines("prev_text"))
    return lines.withColumn("edit", edit_size_udf("prev_lines", "lines")).select(
        "page_id",
        "revision_id",
        "timestamp",
        "contributor_name",
        "position",
        F.size("prev_lines").cast("int").alias("lines_before"),
        F.size("lines").cast("int").alias("lines_after"),
        F.col("edit.deleted").alias("lines_deleted"),
        F.col("edit.inserted").alias("lines_inserted"),
    )


def revision_edit_sizes(revisions: DataFrame) -> DataFrame:
    return edit_sizes(revisions).select(
        "page_id", "revision_id", "timestamp",
        "lines_before", "lines_after", "lines_deleted", "lines_inserted",
    )


def page_edit_summary(revisions: DataFrame) -> DataFrame:
    """One row per page: distinct revisions, first and last timestamp, distinct named editors,
    and the lines inserted and deleted over its history."""
    sizes = edit_sizes(revisions)
    return sizes.groupBy("page_id").agg(
        F.countDistinct("revision_id").alias("revisions"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.countDistinct("contributor_name").alias("contributors"),
        F.sum("lines_inserted").cast("long").alias("lines_inserted"),
        F.sum("lines_deleted").cast("long").alias("lines_deleted"),
    )


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """The last revision of each page in page order, found by one partial and final aggregate.

    Struct comparison puts a null field first, the same as the page order's null-first text, so
    the largest row is the last one. Each task sends on one row per page, so the texts of older
    revisions are never shuffled, as they would be if the last ones were joined back.
    """
    row = F.struct("timestamp", "revision_id", "text", "contributor_name")
    return (
        revisions.groupBy("page_id")
        .agg(F.max(row).alias("r"))
        .select("page_id", "r.revision_id", "r.timestamp", "r.contributor_name", "r.text")
    )


@F.arrow_udf(T.ArrayType(T.StringType()))
def apply_deltas_udf(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Application of change blocks to line lists, a small slice of each Arrow batch at a time."""
    for batch in batches:
        for old, deltas in linediff.small_slices(batch):
            yield pa.array([linediff.apply_deltas(a, d) for a, d in zip(old, deltas)], LINES)


def revision_reconstruct(revisions: DataFrame) -> DataFrame:
    """Each row's lines rebuilt by applying its change blocks to its predecessor's lines.

    Every link of a page's chain is applied independently, in parallel: the first row starts
    from no lines, and each later row starts from its predecessor's lines. If every link
    rebuilds its own row, then applying the chain in order from the first revision rebuilds
    every row too, so this checks the whole history without walking it in one task. A block
    that does not fit its predecessor fails the job.
    """
    rebuilt = with_deltas(revisions).withColumn(
        "rebuilt", apply_deltas_udf("prev_lines", "deltas")
    )
    return rebuilt.select("page_id", "revision_id", "position", F.col("rebuilt").alias("lines"))
