"""What page histories tell: who wrote the current text, which edits were undone, how pages grew.

Rows that share a ``revision_id`` are copies of one revision.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtally.functions.revisions import revision_lines
from viewtally.operators.revisions import with_previous
from viewtally.session import run_folder


def current_text_authors(revisions: DataFrame) -> DataFrame:
    """How many lines of each page's current text each contributor was the first to write.

    A line belongs to the first revision of the page that has an identical one, so who restores or moves
    a line earns no credit. ``share`` is the contributor's part of the current lines. Pages whose current
    text has no lines give no rows.

    A line that its page never had before is missing from the previous revision. So only those lines
    are indexed, not every line of every revision, and the index is spread by page and line.
    """
    spark = revisions.sparkSession
    ordered = with_previous(revisions.select("page_id", "revision_id", "timestamp", "contributor_name", "text"))
    lines = revision_lines("text")
    folder = run_folder(spark, "line_history")
    ordered.select(
        "page_id", "position", "contributor_name", "text", F.array_except(lines, revision_lines("prev_text")).alias("new_lines")
    ).write.parquet(folder)
    history = spark.read.parquet(folder)

    first = (
        history.select("page_id", "position", "contributor_name", F.explode("new_lines").alias("line"))
        .groupBy("page_id", "line")
        .agg(F.min_by("contributor_name", "position").alias("contributor_name"))
    )
    last = history.groupBy("page_id").agg(F.max("position").alias("position"))
    current = history.join(last, ["page_id", "position"]).select("page_id", lines.alias("lines"))
    counted = current.select("page_id", F.size("lines").alias("all"), F.explode("lines").alias("line"))
    credited = counted.groupBy("page_id", "all", "line").agg(F.count("*").alias("n")).join(first, ["page_id", "line"])
    return credited.groupBy("page_id", "contributor_name", "all").agg(F.sum("n").alias("lines")).select(
        "page_id", "contributor_name", "lines", (F.col("lines") / F.col("all")).alias("share")
    )


def identity_reverts(revisions: DataFrame) -> DataFrame:
    """Revisions that restore an earlier text of their page, and how many revisions they undo.

    ``restored_revision_id`` is the latest earlier revision with the same text, and ``revisions_undone`` counts
    those between the two. Texts are compared by their SHA-256 checksums. A null text restores nothing but
    can be undone.

    The history is numbered once, without the texts. Ordering the numbers by page and text then puts each
    revision behind the one that it restores. Both orders are cut into ranges, so neither a long history
    nor a text that returns again and again is gathered in one task.
    """
    distinct = revisions.select(
        "page_id", "revision_id", "timestamp", "contributor_name", F.sha2("text", 256).alias("checksum")
    ).dropDuplicates(["revision_id"])
    numbered = with_previous(distinct.withColumn("text", F.lit(None).cast("string")))
    by_text = numbered.where(F.col("checksum").isNotNull()).select(
        F.concat(F.col("page_id").cast("string"), F.lit(":"), "checksum").alias("page_id"),
        F.lpad(F.col("position").cast("string"), 12, "0").alias("timestamp"),
        "revision_id", "text", "position", F.col("page_id").alias("page"), F.col("timestamp").alias("time"), "contributor_name",
    )
    by_text = by_text.withColumnRenamed("position", "place")
    restored = with_previous(by_text, carry=("place",)).where(F.col("prev_place").isNotNull())
    return restored.select(
        F.col("page").alias("page_id"),
        "revision_id",
        F.col("time").alias("timestamp"),
        "contributor_name",
        F.col("prev_revision_id").alias("restored_revision_id"),
        (F.col("place") - F.col("prev_place") - 1).cast("long").alias("revisions_undone"),
    )


def page_growth(revisions: DataFrame) -> DataFrame:
    """Each page's lines at its last revision of a month, and their change since its last month with one.

    Lines are counted before any row moves, so no text is shuffled, and each page has one row per month
    by the time its months are put in order.
    """
    last = F.max_by(F.struct("revision_id", "lines"), F.struct("timestamp", "revision_id", "lines"))
    months = (
        revisions.select(
            "page_id", "revision_id", "timestamp", F.substring("timestamp", 1, 7).alias("month"),
            F.size(revision_lines("text")).cast("long").alias("lines"),
        )
        .groupBy("page_id", "month")
        .agg(last.alias("last"))
        .select("page_id", "month", "last.*")
    )
    before = F.lag("lines", 1, 0).over(Window.partitionBy("page_id").orderBy("month"))
    return months.withColumn("lines_change", F.col("lines") - before)


def article_views_and_edits(revisions: DataFrame, title_views: DataFrame) -> DataFrame:
    """The articles (namespace 0) of the current table with their views, revisions and last edit.

    ``title_views`` has ``title``, with underscores for spaces, and ``views``. Titles compare exactly.
    Pages that share a title each get all its views; an unread page has 0.
    """
    distinct = revisions.select("page_id", "revision_id", "timestamp", "page_title", "page_namespace").distinct()
    pages = distinct.groupBy("page_id").agg(
        F.max_by(F.struct("page_title", "page_namespace"), F.struct("timestamp", "revision_id")).alias("last"),
        F.count_distinct("revision_id").alias("revisions"),
        F.max("timestamp").alias("last_timestamp"),
    )
    articles = pages.where("last.page_namespace = 0").withColumn("title", F.translate("last.page_title", " ", "_"))
    views = title_views.groupBy("title").agg(F.sum("views").alias("views"))
    return articles.join(views, "title", "left").select(
        "page_id", "last.page_title", F.coalesce("views", F.lit(0)).alias("views"), "revisions", "last_timestamp"
    )
