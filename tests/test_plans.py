"""Physical plans: Python runs only for the line diff, records are decoded once, filters reach
the Parquet scan, and the counts obey their conservation laws."""

from __future__ import annotations

import json
import re

import pytest

from viewtally.operators import pageviews as pv
from viewtally.plans import jobs, requests, revisions, sites
from viewtally.schemas import END_OF_VALUE
from viewtally.sources.tables import read_table
from viewtally.sources.weblogs import hourly_range


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JVM_ONLY = {
    "views_by_all": requests.views_by_all,
    "views_cube": requests.views_cube,
    "web_request_quarantine": requests.web_request_quarantine,
    "decoded_article_views": requests.decoded_article_views,
    "top_articles_per_wiki_day": requests.top_articles_per_wiki_day,
    "site_device_counts": sites.site_device_counts,
    "top_sites": sites.top_sites,
    "latest_revisions": revisions.latest_revisions,
}


@pytest.mark.parametrize("name", sorted(JVM_ONLY))
def test_no_python_outside_the_line_diff(spark, small_tables, name):
    plan = plan_text(JVM_ONLY[name](spark, small_tables))
    assert "EvalPython" not in plan, name


def test_line_diff_is_arrow_batched(spark, small_tables):
    plan = plan_text(revisions.revision_edit_sizes(spark, small_tables))
    assert "ArrowEvalPython" in plan
    assert "BatchEvalPython" not in plan


def test_page_view_tally_reads_and_decodes_once(spark, small_tables):
    raw = read_table(spark, small_tables, "webrequest_raw")
    plan = plan_text(pv.views_and_failures(hourly_range(raw)))
    assert plan.count("FileScan parquet") == 1
    assert plan.count("from_json(") == 1


def test_page_view_tally_reads_each_time_once(spark, small_tables):
    # One test of the shape of ``dt`` serves the hour and the reason of a failing record.
    raw = read_table(spark, small_tables, "webrequest_raw")
    plan = pv.views_and_failures(hourly_range(raw))._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"request#\d+\.dt RLIKE|RLIKE\(request#\d+\.dt", plan)) == 1


def test_page_view_tally_of_odd_records(spark):
    # Made-up records: no time, a login redirect without a time, an impossible day, a cut-off text, and a repeat.
    def record(**fields):
        return json.dumps({"ip": "192.0.2.1", "uri_host": "en.wikipedia.org", "uri_path": "/wiki/A", **fields})

    values = [
        record(), record(uri_path="/wiki/Special:CentralAutoLogin/start"), record(dt="2026-02-30T10:00:00"), '{"dt": "2026', None,
        record(dt="1970-01-02"), record(dt="1970-01-02T00:59"), record(dt="1970-01-02", uri_host="localhost"),
    ]
    log = spark.createDataFrame([(1, v, 2026, 6, 2, 10) for v in values], "key long, value string, year int, month int, day int, hour int")
    found = [(r.reason, r.value, r.hour, r.project, r.views) for r in pv.views_and_failures(log).collect()]
    assert sorted(found, key=repr) == sorted([
        ("bad_dt", values[0], None, None, 1), (None, None, None, None, 1), ("bad_dt", values[2], None, None, 1),
        ("bad_json", values[3], None, None, 1), ("bad_json", None, None, None, 1),
        (None, None, 24, "wikipedia", 2), (None, None, 24, "unknown", 1),
    ], key=repr)


def test_reports_decode_once(spark, small_tables):
    for df in (requests.views_by_all(spark, small_tables), requests.countable_requests(spark, small_tables)):
        assert plan_text(df).count("from_json(") == 1


def test_each_record_is_tested_once_for_being_one_object(spark, small_tables):
    # The plan names the test's inputs and its outcome, not one copy for every field that is used.
    assert plan_text(requests.views_by_all(spark, small_tables)).count(END_OF_VALUE) <= 3


def test_site_lists_read_the_log_once(spark, small_tables):
    assert plan_text(sites.top_sites(spark, small_tables)).count("FileScan parquet") == 1


def test_filters_reach_the_scan(spark, small_tables):
    source = plan_text(requests.views_by_project(spark, small_tables))
    assert "PushedFilters: [IsNotNull(webrequest_source), EqualTo(webrequest_source,webrequest_text)]" in source
    pages = plan_text(revisions.page_filter(spark, small_tables))
    assert "In(page_id, [1526])" in pages or "EqualTo(page_id,1526)" in pages


def test_counts_are_conserved(spark, tables, scratch):
    written = jobs.page_view_report(spark, tables, out_directory=f"{scratch}/pageviews")
    totals = {r.dataset: r.views for r in written.groupBy("dataset").sum("views").withColumnRenamed("sum(views)", "views").collect()}
    valid = {totals[d] for d in ("by_project", "by_language", "by_article", "by_all")}
    assert len(valid) == 1
    views = requests.page_views(spark, tables)
    dated = pv.dated(views).count()
    assert valid.pop() + totals["by_weird_utf8"] == dated


def test_records_of_a_hot_site_are_spread_over_the_join(spark, small_tables):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for report in (sites.site_total_join, sites.device_fanout):
            joined = plan_text(report(spark, small_tables))
            assert re.search(r"hashpartitioning\(site#\d+, _part#", joined)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_trailing_day_reads_the_log_once(spark, small_tables):
    plan = plan_text(requests.trailing_day_page_views(spark, small_tables))
    assert plan.count("from_json(") == 1
