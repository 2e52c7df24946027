"""Page views and their hourly counts.

The counting path is one narrow stage (decode, filter, project, hour) followed by one shuffle
at the finest grain ``(hour, article, project, language)``. Every coarser count is rolled up
from those finest-grain counts, so the raw rows are shuffled once whatever the number of
outputs, and partial aggregation runs before that shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtally.functions.requests import (
    AUTO_LOGIN_PREFIX,
    article_path,
    hour_bucket,
    host_language_project,
    is_external,
    is_internal_address,
    percent_decoded,
    project_short_name,
)

FINEST_KEYS = ["hour", "article", "project", "language"]

# The five count datasets of the page-view job: name and key columns.
DATASETS = {
    "by_project": ["hour", "project"],
    "by_language": ["hour", "language"],
    "by_article": ["hour", "article"],
    "by_all": ["hour", "article", "project", "language"],
    "by_weird_utf8": ["hour", "project", "language"],
}


def failing_before_filter(ip="ip", x_forwarded_for="x_forwarded_for", uri_path="uri_path"):
    """Requests the original job fails on before its path filter: null address or path, or a
    null forwarded-for header on an internal address."""
    return (
        F.col(ip).isNull()
        | (F.col(x_forwarded_for).isNull() & is_internal_address(F.col(ip)))
        | F.col(uri_path).isNull()
    )


def countable_requests(requests: DataFrame) -> DataFrame:
    """Decoded requests that count: all but central auto-login redirects.

    Requests the original job would fail on (null ``ip``, null ``x_forwarded_for`` with an
    internal address, null ``uri_path``) are left out first. Status, method, content type and
    internal traffic play no part.
    """
    return requests.filter(
        ~failing_before_filter() & ~F.col("uri_path").startswith(AUTO_LOGIN_PREFIX)
    )


def page_views(requests: DataFrame, exclude_internal: bool = False) -> DataFrame:
    """One page view per countable request with a host: adds ``article, language, project``.

    ``exclude_internal=True`` also drops internal traffic, the filter the original job meant to
    apply but did not.
    """
    views = countable_requests(requests).filter(F.col("uri_host").isNotNull())
    if exclude_internal:
        views = views.filter(is_external("ip", "x_forwarded_for"))
    language, project = host_language_project("uri_host")
    return (
        views.withColumn("article", article_path("uri_path"))
        .withColumn("language", language)
        .withColumn("project", project)
    )


def dated(views: DataFrame) -> DataFrame:
    """Add ``hour`` from ``dt`` and leave out rows whose ``dt`` does not parse."""
    return views.withColumn("hour", hour_bucket("dt")).filter(F.col("hour").isNotNull())


def is_percent(article="article"):
    return F.col(article).contains("%")


def percent_split(views: DataFrame) -> DataFrame:
    """Add ``branch``: ``percent`` when the article holds a ``%``, else ``valid``."""
    return views.withColumn(
        "branch", F.when(is_percent(), F.lit("percent")).otherwise(F.lit("valid"))
    )


def valid_views(views: DataFrame) -> DataFrame:
    """Page views whose article has no ``%``."""
    return views.filter(~is_percent())


def count_views(views: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key with ``views``, the number of rows."""
    return views.groupBy(*keys).agg(F.count(F.lit(1)).alias("views"))


def sum_views(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll counts up to coarser keys."""
    return counts.groupBy(*keys).agg(F.sum("views").alias("views"))


def finest_counts(views: DataFrame) -> DataFrame:
    """Counts of dated page views of both branches at ``(hour, article, project, language)``."""
    return count_views(dated(views), FINEST_KEYS)


def dataset_counts(finest: DataFrame) -> dict[str, DataFrame]:
    """The five count datasets, each rolled up from the finest-grain counts."""
    valid = finest.filter(~is_percent())
    weird = finest.filter(is_percent())
    return {
        "by_project": sum_views(valid, DATASETS["by_project"]),
        "by_language": sum_views(valid, DATASETS["by_language"]),
        "by_article": sum_views(valid, DATASETS["by_article"]),
        "by_all": valid.select(*FINEST_KEYS, "views"),
        "by_weird_utf8": sum_views(weird, DATASETS["by_weird_utf8"]),
    }


def stacked_datasets(finest: DataFrame) -> DataFrame:
    """The five count datasets as ``dataset, hour, article, project, language, views``.

    Each finest-grain count is repeated for the datasets it belongs to, and one aggregate sums them
    all, so the log behind the counts is read once.
    """

    def entries(names: Sequence[str]) -> Column:
        return F.array(*[
            F.struct(
                F.lit(name).alias("dataset"),
                *[(F.col(k) if k in DATASETS[name] else F.lit(None).cast("string")).alias(k) for k in FINEST_KEYS],
            )
            for name in names
        ])

    valid = [name for name in DATASETS if name != "by_weird_utf8"]
    belongs_to = F.when(is_percent(), entries(["by_weird_utf8"])).otherwise(entries(valid))
    repeated = finest.select("views", F.explode(belongs_to).alias("entry")).select("views", "entry.*")
    return sum_views(repeated, ["dataset", *FINEST_KEYS])


def union_datasets(datasets: dict[str, DataFrame]) -> DataFrame:
    """Stack the datasets as ``dataset, hour, article, project, language, views``."""
    out = None
    for name, df in datasets.items():
        cols = [F.lit(name).alias("dataset"), F.col("hour").cast("long").alias("hour")]
        for c in ["article", "project", "language"]:
            cols.append(F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c))
        cols.append(F.col("views").cast("long").alias("views"))
        part = df.select(*cols)
        out = part if out is None else out.unionByName(part)
    return out


def views_by_project(views: DataFrame) -> DataFrame:
    return count_views(valid_views(dated(views)), ["hour", "project"])


def views_by_language(views: DataFrame) -> DataFrame:
    return count_views(valid_views(dated(views)), ["hour", "language"])


def views_by_article(views: DataFrame) -> DataFrame:
    return count_views(valid_views(dated(views)), ["hour", "article"])


def views_by_all(views: DataFrame) -> DataFrame:
    return count_views(valid_views(dated(views)), FINEST_KEYS)


def percent_article_counts(views: DataFrame) -> DataFrame:
    """Views (not distinct articles) whose article holds a ``%``, per hour, project, language."""
    return count_views(dated(views).filter(is_percent()), ["hour", "project", "language"])


def views_cube(views: DataFrame) -> DataFrame:
    """Valid views for all 16 subsets of the four keys, told apart by ``grouping_id``.

    The cube expands the finest-grain counts, not the raw rows, so its expansion is bounded by
    the number of distinct keys.
    """
    finest = views_by_all(views)
    return finest.cube(*FINEST_KEYS).agg(
        F.grouping_id(*FINEST_KEYS).cast("int").alias("grouping_id"),
        F.sum("views").alias("views"),
    ).select("grouping_id", *FINEST_KEYS, "views")


def views_by_title(views: DataFrame) -> DataFrame:
    """Valid views per bare title: ``/wiki/`` removed, spaces as underscores."""
    titled = (
        valid_views(dated(views))
        .filter(F.col("article").startswith("/wiki/"))
        .withColumn("title", F.translate(F.expr("substring(article, 7)"), " ", "_"))
    )
    return count_views(titled, ["hour", "project", "language", "title"])


def decoded_article_views(views: DataFrame) -> DataFrame:
    """Views of both branches per decoded article, so encoded and raw titles count together.

    Rows are first counted per raw article, then each distinct article is decoded once and the
    counts are summed again.
    """
    raw_counts = finest_counts(views)
    return sum_views(
        raw_counts.withColumn("article", percent_decoded("article")),
        ["hour", "project", "language", "article"],
    )


def unknown_article_reasons(views: DataFrame) -> DataFrame:
    """Views whose article is ``unknown``, by path shape: up to the second ``/``, or ``empty``."""
    unknown = dated(views).filter(F.col("article") == "unknown")
    reason = F.when(F.col("uri_path") == "", F.lit("empty")).otherwise(
        F.substring_index("uri_path", "/", 2)
    )
    return count_views(unknown.withColumn("reason", reason), ["hour", "reason"])


def external_views_by_project(views: DataFrame) -> DataFrame:
    """Valid views per hour and project from external traffic only."""
    external = valid_views(dated(views)).filter(is_external("ip", "x_forwarded_for"))
    return count_views(external, ["hour", "project"])


def day_of_hour(hour="hour"):
    """UTC date on which an epoch hour starts."""
    return F.date_from_unix_date(F.floor(F.col(hour) / 24).cast("int"))


def daily_views_by_project(views: DataFrame) -> DataFrame:
    """Valid views per UTC day and project, rolled up from the hourly counts."""
    hourly = views_by_project(views)
    return sum_views(hourly.withColumn("day", day_of_hour()), ["day", "project"])


def stored_count_rollup(counts: DataFrame) -> DataFrame:
    """Daily and monthly views per article, project and language from stored hourly counts.

    ``counts`` has ``hour, article, project, language, views``; a key may repeat because
    several runs each counted part of an hour, and repeats add up. The result has ``grain``
    (``day`` or ``month``), ``period`` (the UTC date the day or month starts), the three keys
    and ``views``. Days are summed once from the hours, combining inside each task before the
    shuffle, so a hot article costs one partial row per task; months are summed from the days,
    which are at most 1/24 of the hours.
    """
    keys = ["article", "project", "language"]
    daily = sum_views(counts.withColumn("period", day_of_hour()), ["period", *keys])
    monthly = sum_views(daily.withColumn("period", F.trunc("period", "month")), ["period", *keys])
    return (
        daily.withColumn("grain", F.lit("day"))
        .unionByName(monthly.withColumn("grain", F.lit("month")))
        .select("grain", "period", *keys, "views")
    )


def distinct_articles_per_project(views: DataFrame) -> DataFrame:
    """Exact distinct articles and total valid views per hour and project."""
    per_article = count_views(valid_views(dated(views)), ["hour", "project", "article"])
    return per_article.groupBy("hour", "project").agg(
        F.count(F.lit(1)).alias("articles"), F.sum("views").alias("views")
    )


def approx_distinct_articles(views: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct articles per hour and project.

    With 2**14 buckets the sketch's standard error is below 1%, and small groups are counted
    all but exactly. Sketches are merged, so row order and repeats do not matter.
    """
    return (
        valid_views(dated(views))
        .groupBy("hour", "project")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("article", log2_buckets)).cast("double").alias("articles_estimate"))
    )


def project_short_names(views: DataFrame) -> DataFrame:
    """Each distinct project of the page views with its short suffix, null when unlisted."""
    return views.select("project").distinct().withColumn("short", project_short_name("project"))


def views_and_failures(raw: DataFrame) -> DataFrame:
    """One pass over raw log rows that yields both the finest-grain view counts and the rows
    the original job would fail on.

    Each row is decoded and checked once. A page view is grouped by ``hour, article, project,
    language``; a failing row keeps ``key, value``, its directory as ``dir_year, dir_month,
    dir_day, dir_hour`` and its ``reason``, plus a
    row id so that it stays a group of its own. One aggregate then serves both outputs, so the
    log is read and parsed a single time: rows with a null ``reason`` and an ``hour`` are the
    counts in ``views``, rows with a ``reason`` are the quarantine, one row each. ``raw`` may also be a
    table of refined requests, whose every delivery counts. Requests that
    neither count nor fail (auto-login paths) make up one more group whose keys are all null.

    Nothing is filtered before the aggregate on purpose: both outputs come from the same
    groups, and the extra group costs one hash entry per task. Readers of the result pick the
    rows they need.
    """
    from viewtally.sources.weblogs import DIRECTORY_COLUMNS, failure_reason, parse_refined, parse_requests

    refined = "deliveries" in raw.columns
    # The hour is needed for the reason and as a key. As a column of its own it is read from the text once.
    parsed = (parse_refined if refined else parse_requests)(raw).withColumn("_hour", hour_bucket("request.dt"))
    parsed = parsed.withColumn("reason", failure_reason(hour=F.col("_hour")))
    views = F.sum("deliveries") if refined else F.count(F.lit(1))
    r = F.col("request")
    counted = F.col("reason").isNull() & ~r["uri_path"].startswith(AUTO_LOGIN_PREFIX)
    failed = F.col("reason").isNotNull()
    language, project = host_language_project(r["uri_host"])
    keys = [
        F.when(counted, F.col("_hour")).alias("hour"),
        F.when(counted, article_path(r["uri_path"])).alias("article"),
        F.when(counted, project).alias("project"),
        F.when(counted, language).alias("language"),
        F.when(failed, F.col("key")).alias("key"),
        F.when(failed, F.col("value")).alias("value"),
        *[F.when(failed, F.col(c)).alias(f"dir_{c}") for c in DIRECTORY_COLUMNS],
        "reason",
        F.when(failed, F.monotonically_increasing_id()).alias("_row"),
    ]
    return (
        parsed.groupBy(*keys)
        .agg(views.alias("views"))
        .drop("_row")
    )
