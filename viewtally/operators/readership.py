"""How sites are read and served: reading sessions, ways to articles, and response times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtally.functions.requests import epoch_millis, hour_bucket, plain_number
from viewtally.operators.pageviews import count_views, valid_views
from viewtally.session import run_folder
from viewtally.sources.weblogs import parse_requests

#: Readers who come back after a longer pause start a new session.
PAUSE_MINUTES = 30
#: Response times are first counted in classes this many to each doubling.
CLASSES = 16


def reader_sessions(views: DataFrame, pause_minutes: int = PAUSE_MINUTES) -> DataFrame:
    """Page views grouped into sessions of one reader without a pause of more than ``pause_minutes``.

    A reader is an ``ip`` and a ``user_agent``, which may be null. Returns ``start_ms`` and ``end_ms``, the
    times of the first and last view, ``page_views``, and the number of distinct ``articles``. Views whose
    ``dt`` is no time are left out.

    Views less than a pause apart always share a session, so they are first combined in slots of that
    length, inside each task: a reader with very many views is spread over tasks by slot and article. Only
    the slots, at most 48 a day for each reader, are then put in order and joined at their borders.
    """
    spark, pause = views.sparkSession, pause_minutes * 60_000
    timed = views.select("ip", "user_agent", "article", epoch_millis("dt").alias("ms")).where(F.col("ms").isNotNull())
    slots = (
        timed.withColumn("slot", F.floor(F.col("ms") / pause))
        .groupBy("ip", "user_agent", "slot", "article")
        .agg(F.min("ms").alias("first_ms"), F.max("ms").alias("last_ms"), F.count("*").alias("page_views"))
    )
    folder = run_folder(spark, "reading_slots")
    slots.write.parquet(folder)
    slots = spark.read.schema(slots.schema).parquet(folder)

    by_time = Window.partitionBy("ip", "user_agent").orderBy("slot")
    fresh = F.coalesce(F.col("first_ms") - F.lag("last_ms").over(by_time) > pause, F.lit(True))
    starts = (
        slots.groupBy("ip", "user_agent", "slot")
        .agg(F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"))
        .withColumn("begins", F.when(fresh, F.col("first_ms")))
        .select(
            F.col("ip").alias("of_ip"), F.col("user_agent").alias("of_agent"), F.col("slot").alias("of_slot"),
            F.last("begins", ignorenulls=True).over(by_time).alias("start_ms"),
        )
    )
    same = F.col("ip").eqNullSafe(F.col("of_ip")) & F.col("user_agent").eqNullSafe(F.col("of_agent"))
    by_article = (
        slots.join(starts, same & (F.col("slot") == F.col("of_slot")))
        .groupBy("ip", "user_agent", "start_ms", "article")
        .agg(F.max("last_ms").alias("end_ms"), F.sum("page_views").alias("page_views"))
    )
    return by_article.groupBy("ip", "user_agent", "start_ms").agg(
        F.max("end_ms").alias("end_ms"), F.sum("page_views").alias("page_views"), F.count("*").alias("articles")
    )


def article_clickstream(views: DataFrame) -> DataFrame:
    """Valid views of articles by where the reader came from.

    ``source_article`` is the path of the referring article if it is on the same host, ``none`` without a
    referer, else ``other``. An article reached from itself counts like any other.
    """
    read = valid_views(views).where(F.col("article").startswith("/wiki/"))
    behind_scheme = F.regexp_replace("referer", "^https?://", "")
    same_host = F.col("referer").rlike("^https?://") & behind_scheme.startswith(F.concat("uri_host", F.lit("/wiki/")))
    path = F.substring(behind_scheme, F.length("uri_host") + 1, F.length(behind_scheme))
    source = (
        F.when(F.col("referer").isNull() | F.col("referer").isin("", "-"), F.lit("none"))
        .when(same_host, F.substring_index(F.substring_index(path, "?", 1), "#", 1))
        .otherwise(F.lit("other"))
    )
    return count_views(read.withColumn("source_article", source), ["project", "language", "source_article", "article"])


def time_class(value: Column) -> Column:
    """A whole number that never falls as ``value`` rises, with ``CLASSES`` steps to each doubling."""
    size = F.floor(F.log2(F.abs(value) * 1e6 + 1) * CLASSES)
    return F.when(value < 0, -size - 1).otherwise(size)


def hourly_service_report(raw: DataFrame, shares: tuple[int, int] = (50, 99)) -> DataFrame:
    """How each log source was served in each hour of ``dt``: errors, cache hits and response times.

    ``median_firstbyte`` and ``p99_firstbyte`` are the smallest times that at least so many of 100 times do not
    exceed; they are exact and always occur. Times that are no number are left out of them.

    Equal times are counted together inside each task. The counts of a source and hour are summed up in
    classes of similar times, of which there are few. That tells the class of each percentile, and only
    its distinct times are put in order.
    """
    spark, group = raw.sparkSession, ["webrequest_source", "hour"]
    r = F.col("request")
    decoded = parse_requests(raw).select(
        "webrequest_source",
        hour_bucket(r["dt"]).alias("hour"),
        plain_number(r["time_firstbyte"]).alias("value"),
        F.coalesce(r["http_status"].rlike(r"^5[0-9]{2}\z"), F.lit(False)).cast("long").alias("error"),
        F.coalesce(r["cache_status"].startswith("hit"), F.lit(False)).cast("long").alias("hit"),
    )
    counts = decoded.where(F.col("hour").isNotNull()).groupBy(*group, "value").agg(
        F.count("*").alias("n"), F.sum("error").alias("errors"), F.sum("hit").alias("hits")
    )
    folder = run_folder(spark, "response_times")
    counts.withColumn("class", time_class(F.col("value"))).write.parquet(folder)
    counts = spark.read.parquet(folder)

    totals = counts.groupBy(*group).agg(
        F.sum("n").alias("requests"), F.sum("errors").alias("server_errors"), F.sum("hits").alias("cache_hits")
    )
    timed = counts.where(F.col("value").isNotNull())
    by_class = Window.partitionBy(*group).orderBy("class")
    classes = (
        timed.groupBy(*group, "class").agg(F.sum("n").alias("n"))
        .withColumn("up_to", F.sum("n").over(by_class))
        .withColumn("all", F.sum("n").over(Window.partitionBy(*group)))
        .withColumn("share", F.explode(F.array(*map(F.lit, shares))))
        .withColumn("wanted", F.expr("(share * all + 99) div 100"))
        .where("up_to >= wanted AND up_to - n < wanted")
        .select(*group, "class", "share", (F.col("wanted") - F.col("up_to") + F.col("n")).alias("place"))
    )
    by_value = Window.partitionBy(*group, "share").orderBy("value")
    found = (
        timed.join(classes, [*group, "class"])
        .withColumn("up_to", F.sum("n").over(by_value))
        .where("up_to >= place")
        .groupBy(*group)
        .agg(*[
            F.min(F.when(F.col("share") == share, F.col("value"))).alias(name)
            for share, name in zip(shares, ("median_firstbyte", "p99_firstbyte"), strict=True)
        ])
    )
    return totals.join(found, group, "left")
