"""Each report with a fixed result equals its DuckDB statement over the sf0.01 tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows
from viewtally.plans import quality, requests, revisions, sites
from viewtally.plans import quality_sql, requests_sql, revisions_sql, sites_sql

CASES = {
    "views_by_project": (requests.views_by_project, requests_sql.VIEWS_BY_PROJECT_SQL),
    "views_by_language": (requests.views_by_language, requests_sql.VIEWS_BY_LANGUAGE_SQL),
    "views_by_article": (requests.views_by_article, requests_sql.VIEWS_BY_ARTICLE_SQL),
    "views_by_all": (requests.views_by_all, requests_sql.VIEWS_BY_ALL_SQL),
    "percent_article_counts": (requests.percent_article_counts, requests_sql.PERCENT_ARTICLE_COUNTS_SQL),
    "web_request_quarantine": (requests.web_request_quarantine, requests_sql.WEB_REQUEST_QUARANTINE_SQL),
    "countable_requests": (requests.countable_requests, requests_sql.COUNTABLE_REQUESTS_SQL),
    "page_views": (requests.page_views, requests_sql.PAGE_VIEWS_SQL),
    "percent_split": (requests.percent_split, requests_sql.PERCENT_SPLIT_SQL),
    "hour_bucket": (requests.hour_bucket, requests_sql.HOUR_BUCKET_SQL),
    "article_path": (requests.article_path, requests_sql.ARTICLE_PATH_SQL),
    "host_language_project": (requests.host_language_project, requests_sql.HOST_LANGUAGE_PROJECT_SQL),
    "external_views_by_project": (requests.external_views_by_project, requests_sql.EXTERNAL_VIEWS_BY_PROJECT_SQL),
    "daily_views_by_project": (requests.daily_views_by_project, requests_sql.DAILY_VIEWS_BY_PROJECT_SQL),
    "hourly_views_rollup": (requests.hourly_views_rollup, requests_sql.HOURLY_VIEWS_ROLLUP_SQL),
    "distinct_articles_per_project": (requests.distinct_articles_per_project, requests_sql.DISTINCT_ARTICLES_PER_PROJECT_SQL),
    "views_by_title": (requests.views_by_title, requests_sql.VIEWS_BY_TITLE_SQL),
    "unknown_article_reasons": (requests.unknown_article_reasons, requests_sql.UNKNOWN_ARTICLE_REASONS_SQL),
    "views_cube": (requests.views_cube, requests_sql.VIEWS_CUBE_SQL),
    "top_articles_per_hour": (requests.top_articles_per_hour, requests_sql.TOP_ARTICLES_PER_HOUR_SQL),
    "top_articles_per_wiki_day": (requests.top_articles_per_wiki_day, requests_sql.TOP_ARTICLES_PER_WIKI_DAY_SQL),
    "hourly_range_scan": (requests.hourly_range_scan, requests_sql.HOURLY_RANGE_SCAN_SQL),
    "trailing_day_page_views": (requests.trailing_day_page_views, requests_sql.TRAILING_DAY_PAGE_VIEWS_SQL),
    "external_requests": (requests.external_requests, requests_sql.EXTERNAL_REQUESTS_SQL),
    "project_short_name": (requests.project_short_name, requests_sql.PROJECT_SHORT_NAME_SQL),
    "trending_articles": (requests.trending_articles, requests_sql.TRENDING_ARTICLES_SQL),
    "trailing_day_scan": (requests.trailing_day_scan, requests_sql.TRAILING_DAY_SCAN_SQL),
    "reader_sessions": (requests.reader_sessions, requests_sql.READER_SESSIONS_SQL),
    "article_clickstream": (requests.article_clickstream, requests_sql.ARTICLE_CLICKSTREAM_SQL),
    "hourly_service_report": (requests.hourly_service_report, quality_sql.HOURLY_SERVICE_REPORT_SQL),
    "current_text_authors": (revisions.current_text_authors, revisions_sql.CURRENT_TEXT_AUTHORS_SQL),
    "identity_reverts": (revisions.identity_reverts, revisions_sql.IDENTITY_REVERTS_SQL),
    "page_growth": (revisions.page_growth, revisions_sql.PAGE_GROWTH_SQL),
    "article_views_and_edits": (revisions.article_views_and_edits, revisions_sql.ARTICLE_VIEWS_AND_EDITS_SQL),
    "site_extract": (sites.site_extract, sites_sql.SITE_EXTRACT_SQL),
    "user_agent_extract": (sites.user_agent_extract, sites_sql.USER_AGENT_EXTRACT_SQL),
    "site_totals": (sites.site_totals, sites_sql.SITE_TOTALS_SQL),
    "site_total_join": (sites.site_total_join, sites_sql.SITE_TOTAL_JOIN_SQL),
    "device_fanout": (sites.device_fanout, sites_sql.DEVICE_FANOUT_SQL),
    "site_device_counts": (sites.site_device_counts, sites_sql.SITE_DEVICE_COUNTS_SQL),
    "device_top_k": (sites.device_top_k, sites_sql.DEVICE_TOP_K_SQL),
    "top_sites": (sites.top_sites, sites_sql.TOP_SITES_SQL),
    "top_sites_leaderboard": (sites.top_sites_leaderboard, sites_sql.TOP_SITES_LEADERBOARD_SQL),
    "page_filter": (revisions.page_filter, revisions_sql.PAGE_FILTER_SQL),
    "revision_order": (revisions.revision_order, revisions_sql.REVISION_ORDER_SQL),
    "previous_revision": (revisions.previous_revision, revisions_sql.PREVIOUS_REVISION_SQL),
    "latest_revisions": (revisions.latest_revisions, revisions_sql.LATEST_REVISIONS_SQL),
    "revision_lines": (revisions.revision_lines_report, revisions_sql.REVISION_LINES_SQL),
    "late_request_counts": (quality.late_request_counts, quality_sql.LATE_REQUEST_COUNTS_SQL),
    "request_sequence_stats": (quality.request_sequence_stats, quality_sql.REQUEST_SEQUENCE_STATS_SQL),
    "missing_hours": (quality.missing_hours, quality_sql.MISSING_HOURS_SQL),
    "unknown_field_requests": (quality.unknown_field_requests, quality_sql.UNKNOWN_FIELD_REQUESTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, tables, name):
    plan, sql = CASES[name]
    assert_same_rows(plan(spark, tables), tables, sql)


def test_upsert_matches_sql(spark, tables, scratch):
    from viewtally.plans import jobs

    merged = jobs.page_view_upsert(spark, tables, table_root=f"{scratch}/hourly_views")
    assert_same_rows(merged, tables, quality_sql.PAGE_VIEW_UPSERT_SQL)


def test_daily_merge_matches_sql(spark, tables, scratch):
    from viewtally.plans import jobs

    report = jobs.page_view_daily_merge(spark, tables, table_root=f"{scratch}/hourly_views")
    assert_same_rows(report, tables, quality_sql.PAGE_VIEW_DAILY_MERGE_SQL)


def test_page_view_job_matches_sql(spark, tables, scratch):
    from viewtally.plans import jobs

    written = jobs.page_view_report(spark, tables, out_directory=f"{scratch}/pageviews")
    assert_same_rows(written, tables, requests_sql.PAGE_VIEW_JOB_SQL)


def test_tsv_lines_match_sql(spark, tables, scratch):
    from viewtally.plans import jobs

    lines = jobs.tsv_sink(spark, tables, out_directory=f"{scratch}/by_all")
    assert_same_rows(lines, tables, requests_sql.TSV_SINK_SQL)


def test_page_view_job_quarantine_matches_sql(spark, tables, scratch):
    from viewtally.plans import jobs
    from viewtally.sources.tables import read_table

    out = f"{scratch}/pageviews"
    jobs.page_view_job(spark, read_table(spark, tables, "webrequest_raw"), out)
    stored = spark.read.parquet(f"{out}/_quarantine")
    assert_same_rows(stored, tables, requests_sql.WEB_REQUEST_QUARANTINE_SQL)
