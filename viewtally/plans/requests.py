"""Page-view reports over a tables folder holding ``webrequest_raw``.

Each function takes a session and the folder, reads the raw log of the text source, decodes
it once with the fixed schema, and returns one report. All of them are one narrow stage up to
their first aggregate, which combines inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtally.functions.requests import (
    article_path as article_of,
    hour_bucket as hour_of,
    host_language_project as language_project_of,
    is_external,
    is_internal_address,
)
from viewtally.operators import pageviews as pv
from viewtally.operators import rankings, readership
from viewtally.sources.counts import hourly_views
from viewtally.sources.tables import read_table
from viewtally.sources.weblogs import (
    hourly_range,
    quarantine,
    trailing_day_scan as trailing_rows,
    web_requests,
)
from viewtally.schemas import REQUEST_FIELDS

# Test span of the request table: its first and last hour, both inclusive.
DEFAULT_START = "2026-06-02T00:00:00"
DEFAULT_END = "2026-06-04T23:59:59"
DEFAULT_NOW = "2026-06-04T12:00:00Z"


def raw_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "webrequest_raw")


def text_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows of the text source, every hour."""
    return hourly_range(raw_log(spark, tables_dir))


def decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return web_requests(text_rows(spark, tables_dir))


def views_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pv.page_views(decoded(spark, tables_dir))


def hourly_range_scan(spark, tables_dir, start=DEFAULT_START, end=DEFAULT_END, source="webrequest_text"):
    return hourly_range(raw_log(spark, tables_dir), start, end, source).select(
        "key", "value", "webrequest_source", "year", "month", "day", "hour"
    )


def trailing_day_scan(spark, tables_dir, now=DEFAULT_NOW):
    return trailing_rows(raw_log(spark, tables_dir), now).select(
        "key", "value", "webrequest_source", "year", "month", "day", "hour"
    )


def web_request_scan(spark, tables_dir):
    return decoded(spark, tables_dir).select("key", *REQUEST_FIELDS)


def web_request_quarantine(spark, tables_dir):
    return quarantine(text_rows(spark, tables_dir))


def countable_requests(spark, tables_dir):
    return pv.countable_requests(decoded(spark, tables_dir)).select(
        "key", "hostname", "sequence", "dt", "ip", "x_forwarded_for", "uri_host", "uri_path"
    )


def external_requests(spark, tables_dir):
    # Rows the original job fails on: no address, or an internal one without a proxy header.
    requests = decoded(spark, tables_dir).filter(
        F.col("ip").isNotNull()
        & ~(F.col("x_forwarded_for").isNull() & is_internal_address("ip"))
    )
    return requests.select(
        "key", "hostname", "sequence", "ip", "x_forwarded_for",
        is_external("ip", "x_forwarded_for").alias("external"),
    )


def page_views(spark, tables_dir):
    return views_of(spark, tables_dir).select(
        "key", "hostname", "sequence", "dt", "article", "language", "project"
    )


def percent_split(spark, tables_dir):
    return pv.percent_split(views_of(spark, tables_dir)).select(
        "key", "hostname", "sequence", "article", "language", "project", "branch"
    )


def host_language_project(spark, tables_dir):
    requests = decoded(spark, tables_dir).filter(F.col("uri_host").isNotNull())
    language, project = language_project_of("uri_host")
    return requests.select("key", "uri_host", language.alias("language"), project.alias("project"))


def article_path(spark, tables_dir):
    return decoded(spark, tables_dir).select("key", "uri_path", article_of("uri_path").alias("article"))


def hour_bucket(spark, tables_dir):
    return decoded(spark, tables_dir).select("key", "dt", hour_of("dt").alias("hour"))


def project_short_name(spark, tables_dir):
    return pv.project_short_names(views_of(spark, tables_dir))


def views_by_project(spark, tables_dir):
    return pv.views_by_project(views_of(spark, tables_dir))


def views_by_language(spark, tables_dir):
    return pv.views_by_language(views_of(spark, tables_dir))


def views_by_article(spark, tables_dir):
    return pv.views_by_article(views_of(spark, tables_dir))


def views_by_all(spark, tables_dir):
    return pv.views_by_all(views_of(spark, tables_dir))


def percent_article_counts(spark, tables_dir):
    return pv.percent_article_counts(views_of(spark, tables_dir))


def views_cube(spark, tables_dir):
    return pv.views_cube(views_of(spark, tables_dir))


def views_by_title(spark, tables_dir):
    return pv.views_by_title(views_of(spark, tables_dir))


def decoded_article_views(spark, tables_dir):
    return pv.decoded_article_views(views_of(spark, tables_dir))


def unknown_article_reasons(spark, tables_dir):
    return pv.unknown_article_reasons(views_of(spark, tables_dir))


def external_views_by_project(spark, tables_dir):
    return pv.external_views_by_project(views_of(spark, tables_dir))


def daily_views_by_project(spark, tables_dir):
    return pv.daily_views_by_project(views_of(spark, tables_dir))


def distinct_articles_per_project(spark, tables_dir):
    return pv.distinct_articles_per_project(views_of(spark, tables_dir))


def approx_distinct_articles(spark, tables_dir):
    return pv.approx_distinct_articles(views_of(spark, tables_dir))


def top_articles_per_hour(spark, tables_dir):
    return rankings.top_articles_per_hour(views_by_article(spark, tables_dir))


def top_articles_per_wiki_day(spark, tables_dir):
    return rankings.top_articles_per_wiki_day(views_by_all(spark, tables_dir))


def trending_articles(spark, tables_dir):
    return rankings.trending_articles(views_by_article(spark, tables_dir))


def approx_top_articles(spark, tables_dir):
    return rankings.heavy_articles(views_by_article(spark, tables_dir))


def trailing_day_page_views(spark, tables_dir, now=DEFAULT_NOW):
    """The five count datasets over the trailing day before ``now``; nothing is written.

    The log is read once: one aggregate sums all five from the finest-grain counts.
    """
    rows = trailing_rows(raw_log(spark, tables_dir), now)
    views = pv.page_views(web_requests(rows))
    return pv.stacked_datasets(pv.finest_counts(views))


def hourly_views_rollup(spark, tables_dir, table_root=None):
    """Daily and monthly views from the stored ``hourly_views`` table and the runs merged into it.

    ``table_root`` names the folder of merged runs if it is not the one beside the table.
    """
    return pv.stored_count_rollup(hourly_views(spark, tables_dir, table_root))


def reader_sessions(spark, tables_dir):
    return readership.reader_sessions(views_of(spark, tables_dir))


def article_clickstream(spark, tables_dir):
    return readership.article_clickstream(views_of(spark, tables_dir))


def hourly_service_report(spark, tables_dir):
    """Traffic, errors, cache hits and response times of every source."""
    return readership.hourly_service_report(raw_log(spark, tables_dir))
