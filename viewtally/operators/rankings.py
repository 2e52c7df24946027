"""Rankings and trends over hourly page-view counts.

All of them start from the finest-grain or per-article hourly counts, never from raw
requests. Each top-k is a ``row_number() <= k`` filter, which Spark plans as a group limit on
both sides of the shuffle, so every task sends at most k rows per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtally.operators.pageviews import day_of_hour, sum_views
from viewtally.session import run_folder

TOP_K = 100

# Length of the trailing baseline of the trend score, in hours.
TREND_HOURS = 24


def top_k_per_group(counts: DataFrame, groups: list[str], item: str, k: int = TOP_K) -> DataFrame:
    """Per group, the k items with most views (ties by item), with a 1-based ``position``."""
    order = Window.partitionBy(*groups).orderBy(F.col("views").desc(), F.col(item).asc())
    ranked = counts.withColumn("position", F.row_number().over(order))
    return ranked.filter(F.col("position") <= k).select(
        *groups, F.col("position").cast("int").alias("position"), item, "views"
    )


def top_articles_per_hour(by_article: DataFrame, k: int = TOP_K) -> DataFrame:
    """``hour, position, article, views`` from the per-article hourly counts."""
    return top_k_per_group(by_article, ["hour"], "article", k)


def top_articles_per_wiki_day(by_all: DataFrame, k: int = TOP_K) -> DataFrame:
    """``day, project, language, position, article, views`` from the finest-grain counts."""
    daily = sum_views(by_all.withColumn("day", day_of_hour()), ["day", "project", "language", "article"])
    return top_k_per_group(daily, ["day", "project", "language"], "article", k)


def trending_articles(by_article: DataFrame, hours: int = TREND_HOURS) -> DataFrame:
    """z-score of each article hour against the article's previous ``hours`` hours.

    Hours without a row count as zero, so the baseline is the sum and the sum of squares of
    the rows inside ``rangeBetween(-hours, -1)`` divided by ``hours``. Both are whole numbers, so
    the variance ``(hours·Σv² − (Σv)²) / hours²`` is exact before the square root. Only hours
    with a full baseline inside the counted span are scored.

    The counts are stored once below the checkpoint folder: the first hour of the span is read
    from that table, and the scores start from it, so the raw log behind the counts is not
    read a second time for the one number.
    """
    spark = by_article.sparkSession
    stored = run_folder(spark, "article_counts")
    by_article.select("hour", "article", "views").write.parquet(stored)
    by_article = spark.read.parquet(stored)
    first_hour = by_article.select(F.min("hour")).scalar()
    baseline = Window.partitionBy("article").orderBy("hour").rangeBetween(-hours, -1)
    v = F.col("views").cast("decimal(19,0)")  # squares of large counts overflow a long
    scored = by_article.select(
        "hour",
        "article",
        "views",
        F.coalesce(F.sum(v).over(baseline), F.lit(0)).alias("s1"),
        F.coalesce(F.sum(v * v).over(baseline), F.lit(0)).alias("s2"),
    )
    if first_hour is None:
        return scored.select(
            "hour", "article", "views",
            *[F.lit(None).cast("double").alias(c) for c in ("mean_prev", "sd_prev", "z")],
        ).limit(0)
    spread = F.col("s2") * hours - F.col("s1") * F.col("s1")
    mean = F.col("s1").cast("double") / F.lit(float(hours))
    sd = F.sqrt(spread.cast("double")) / F.lit(float(hours))
    return (
        scored.filter((F.col("hour") >= F.lit(first_hour + hours)) & (F.col("views") > 0) & (spread > 0))
        .select(
            "hour",
            "article",
            "views",
            mean.alias("mean_prev"),
            sd.alias("sd_prev"),
            ((F.col("views") - mean) / sd).alias("z"),
        )
    )


def heavy_articles(by_article: DataFrame, share: float = 0.01) -> DataFrame:
    """``hour, article, views_estimate`` for every article with at least ``share`` of its
    hour's valid views.

    The per-article counts are already a partial-then-final aggregate of one shuffle, so the
    counts used here are exact and their error is zero. The hour totals are an aggregate of
    those counts with one row per hour, joined back by hour.
    """
    totals = by_article.groupBy("hour").agg(F.sum("views").alias("hour_views"))
    with_total = by_article.join(totals, "hour")
    return with_total.filter(F.col("views") >= F.col("hour_views") * F.lit(share)).select(
        "hour", "article", F.col("views").cast("double").alias("views_estimate")
    )
