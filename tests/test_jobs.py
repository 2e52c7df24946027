"""Jobs that write: reruns change nothing, a new run adds once, and bad fields fail the write."""

from __future__ import annotations

import json

import pytest

from tests.compare import spark_rows
from viewtally.plans import jobs, requests
from viewtally.schemas import FILED_LOG_SCHEMA
from viewtally.sources import counts
from viewtally.sources.tables import read_table
from viewtally.sources.tsv import read_lines, write_tsv
from viewtally.sources.weblogs import read_hourly_folders

COUNT_SCHEMA = "hour bigint, article string, project string, language string, views bigint"


def _counts(spark, rows):
    return spark.createDataFrame(rows, COUNT_SCHEMA)


def test_upsert_adds_each_run_once(spark, scratch):
    base = _counts(spark, [(1, "/wiki/A", "wikipedia", "en", 2), (2, "/wiki/B", "wikipedia", "de", 1)])
    fresh = _counts(spark, [(1, "/wiki/A", "wikipedia", "en", 3), (3, "/wiki/C", "wikibooks", "fr", 1)])
    root = f"{scratch}/hourly_views"
    first = sorted(spark_rows(counts.merge_run(spark, root, base, fresh, ["part-1"])))
    again = sorted(spark_rows(counts.merge_run(spark, root, base, fresh, ["part-1"])))
    assert first == again == [
        (1, "/wiki/A", "wikipedia", "en", 5),
        (2, "/wiki/B", "wikipedia", "de", 1),
        (3, "/wiki/C", "wikibooks", "fr", 1),
    ]
    second = sorted(spark_rows(counts.merge_run(spark, root, base, fresh, ["part-2"])))
    assert second == [
        (1, "/wiki/A", "wikipedia", "en", 8),
        (2, "/wiki/B", "wikipedia", "de", 1),
        (3, "/wiki/C", "wikibooks", "fr", 2),
    ]


def test_two_days_merged_in_turn_both_count_once(spark, small_tables, scratch):
    root = f"{scratch}/hourly_views"
    days = [("2026-06-02T00:00", "2026-06-02T23:00"), ("2026-06-03T00:00", "2026-06-04T23:00")]
    for start, end in [*days, days[0]]:
        merged = jobs.page_view_upsert(spark, small_tables, root, start, end)
    assert sorted(spark_rows(merged), key=repr) == sorted(
        spark_rows(jobs.page_view_upsert(spark, small_tables, f"{scratch}/at_once")), key=repr
    )
    total = merged.agg({"views": "sum"}).first()[0]
    rollup = requests.hourly_views_rollup(spark, small_tables, root)
    assert total > read_table(spark, small_tables, "hourly_views").agg({"views": "sum"}).first()[0]
    assert rollup.agg({"views": "sum"}).first()[0] == 2 * total  # once by day, once by month


def test_each_log_hour_counts_once_however_the_range_is_written(spark, small_tables, scratch):
    root = f"{scratch}/hourly_views"
    day = spark_rows(jobs.page_view_upsert(spark, small_tables, root, "2026-06-02T00:00", "2026-06-02T23:00"))
    again = spark_rows(jobs.page_view_upsert(spark, small_tables, root, "2026-06-02T00:00:00", "2026-06-02T23:59:59"))
    assert sorted(day, key=repr) == sorted(again, key=repr)
    rest = spark_rows(jobs.page_view_upsert(spark, small_tables, root))  # an open range takes what is new
    at_once = spark_rows(jobs.page_view_upsert(spark, small_tables, f"{scratch}/at_once"))
    assert sorted(rest, key=repr) == sorted(at_once, key=repr) != sorted(day, key=repr)


def test_readers_find_the_merged_table(spark, small_tables, scratch):
    for name in ("hourly_views", "webrequest_raw"):
        read_table(spark, small_tables, name).write.parquet(f"{scratch}/{name}.parquet")
    before = requests.hourly_views_rollup(spark, scratch).agg({"views": "sum"}).first()[0]
    merged = jobs.page_view_upsert(spark, scratch).agg({"views": "sum"}).first()[0]
    assert requests.hourly_views_rollup(spark, scratch).agg({"views": "sum"}).first()[0] == 2 * merged > before


def test_daily_merge_goes_on_after_a_stop(spark, small_tables, scratch):
    root = f"{scratch}/hourly_views"
    partly = jobs.page_view_daily_merge(spark, small_tables, root, end="2026-06-03T12:00")
    assert {str(row.run_day) for row in partly.collect()} == {"2026-06-02", "2026-06-03"}
    for _ in range(2):
        report = jobs.page_view_daily_merge(spark, small_tables, root).collect()
    assert len({(row.run_day, row.hour) for row in report}) == len(report)
    total = requests.views_by_all(spark, small_tables).agg({"views": "sum"}).first()[0]
    assert sum(row.views_added for row in report) == total
    stored = counts.hourly_views(spark, small_tables, root)
    at_once = jobs.page_view_upsert(spark, small_tables, f"{scratch}/at_once")
    assert sorted(spark_rows(stored), key=repr) == sorted(spark_rows(at_once), key=repr)


def test_from_hourly_folders_to_datasets(spark, scratch):
    # Made-up requests; one is filed an hour late, and the last folder lies outside the range.
    def request(minute, hour=10):
        return json.dumps({
            "dt": f"2026-06-02T{hour}:{minute}:00", "uri_path": "/wiki/A", "uri_host": "en.wikipedia.org", "ip": "192.0.2.1",
        })

    big = 1 << 40  # small keys would be written as 32-bit numbers
    for hour, values in {10: [request(10), request(20)], 11: [request(59), request(30, 11)], 13: [request(40, 13)]}.items():
        rows = spark.sparkContext.parallelize([(big + i, v) for i, v in enumerate(values)], 1)
        rows.saveAsSequenceFile(f"{scratch}/logs/webrequest_text/hourly/2026/06/02/{hour}")
    for _ in range(2):  # importing again changes nothing
        raw = jobs.import_hourly_folders(spark, f"{scratch}/logs", f"{scratch}/raw", "2026-06-02T10:00", "2026-06-02T12:00")
    written = jobs.read_datasets(spark, jobs.page_view_job(spark, raw, f"{scratch}/out"))
    ten = 494_554  # hours from 1970-01-01 to 2026-06-02 10:00 UTC
    by_project = written.where("dataset = 'by_project'").select("hour", "project", "views")
    assert sorted(map(tuple, by_project.collect())) == [(ten, "wikipedia", 3), (ten + 1, "wikipedia", 1)]


def test_hourly_folders_are_opened_as_one_input(spark, scratch):
    # Made-up records; the hours of two sources, one with an empty text and one with a repeat, below a folder "hourly".
    big = 1 << 40  # small keys would be written as 32-bit numbers
    filed = [("webrequest_text", 9, ["a", "a"]), ("webrequest_text", 23, [""]), ("webrequest_bits", 9, ["b"] * 3000)]
    for source, hour, values in filed:
        rows = spark.sparkContext.parallelize([(big, value) for value in values], 1)
        rows.saveAsSequenceFile(f"{scratch}/hourly/{source}/hourly/2026/06/02/{hour:02}")
    log = read_hourly_folders(spark, f"{scratch}/hourly/", "2026-06-02T00:00", "2026-06-03T00:00")
    assert sorted(map(tuple, log.collect())) == sorted(
        (big, value, source, 2026, 6, 2, hour) for source, hour, values in filed for value in values
    )
    assert log.schema == FILED_LOG_SCHEMA
    assert log._jdf.queryExecution().toRdd().toDebugString().count("HadoopRDD") == 1
    assert read_hourly_folders(spark, scratch, "2026-06-02T00:00", "2026-06-02T01:00").collect() == []


def test_refined_requests_count_every_delivery(spark, scratch):
    # Made-up requests; one was delivered twice, one is cut off, and one has no address.
    def request(minute, **more):
        return json.dumps({
            "dt": f"2026-06-02T10:{minute}:00", "uri_path": "/wiki/A", "uri_host": "en.wikipedia.org", "ip": "192.0.2.1",
            "sequence": 7, "time_firstbyte": 1.5e-05, "response_size": "12x", **more,
        })

    big = 1 << 40  # small keys would be written as 32-bit numbers
    folders = {10: [(0, request(10)), (0, request(10)), (1, request(20)), (2, '{"dt": "2026')], 11: [(3, request(30, ip=None))]}
    for hour, records in folders.items():
        rows = spark.sparkContext.parallelize([(big + i, v) for i, v in records], 1)
        rows.saveAsSequenceFile(f"{scratch}/logs/webrequest_text/hourly/2026/06/02/{hour}")
    for start in ("2026-06-02T10:00", "2026-06-02T11:00"):  # the second run leaves the first hour as it is
        table = jobs.refine_requests(spark, f"{scratch}/logs", f"{scratch}/requests", start, "2026-06-02T12:00")
    found = sorted((r.key - big, r.deliveries, r.sequence, r.time_firstbyte, r.response_size) for r in table.collect())
    assert found == [(0, 2, 7, 1.5e-05, None), (1, 1, 7, 1.5e-05, None), (3, 1, 7, 1.5e-05, None)]
    assert [r.value for r in jobs.quarantined_requests(spark, f"{scratch}/requests").collect()] == ['{"dt": "2026']
    raw = jobs.import_hourly_folders(spark, f"{scratch}/logs", f"{scratch}/raw", "2026-06-02T10:00", "2026-06-02T12:00")
    counts_of = [spark_rows(jobs.read_datasets(spark, jobs.page_view_job(spark, log, f"{scratch}/{name}"))) for name, log in (("a", raw), ("b", table))]
    assert sorted(counts_of[0], key=repr) == sorted(counts_of[1], key=repr)
    failed = spark.read.parquet(f"{scratch}/b/_quarantine").collect()
    assert [r.reason for r in failed] == ["null_ip"]


def test_refined_requests_have_one_file_in_a_small_hour(spark, scratch):
    # Made-up requests.
    big = 1 << 40  # small keys would be written as 32-bit numbers
    for hour in (10, 11, 12):
        rows = spark.sparkContext.parallelize([(big + i, json.dumps({"hostname": f"cp{i}"})) for i in range(100)], 1)
        rows.saveAsSequenceFile(f"{scratch}/logs/webrequest_text/hourly/2026/06/02/{hour}")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")  # as on large logs, where no two tasks are small enough to be joined
    try:
        table = jobs.refine_requests(spark, f"{scratch}/logs", f"{scratch}/requests", "2026-06-02T10:00", "2026-06-02T12:00")
    finally:
        spark.conf.unset(setting)
    assert table.count() == 300
    assert len(table.inputFiles()) == 3


def test_page_view_job_rerun_leaves_the_same_output(spark, small_tables, scratch):
    raw = read_table(spark, small_tables, "webrequest_raw")
    out = f"{scratch}/pageviews"
    folders = jobs.page_view_job(spark, raw, out)
    first = sorted(spark_rows(jobs.read_datasets(spark, folders)), key=repr)
    jobs.page_view_job(spark, raw, out)
    second = sorted(spark_rows(jobs.read_datasets(spark, folders)), key=repr)
    assert first == second
    assert sorted(folders) == ["by_all", "by_article", "by_language", "by_project", "by_weird_utf8"]


def test_a_failing_run_leaves_the_old_datasets(spark, scratch):
    # Made-up requests; the second run has a path with a tab, which tab-separated text cannot carry.
    def log(path):
        request = {"dt": "2026-06-02T10:00:00", "uri_path": path, "uri_host": "en.wikipedia.org", "ip": "192.0.2.1"}
        row = (1, json.dumps(request), "webrequest_text", 2026, 6, 2, 10)
        return spark.createDataFrame([row], "key long, value string, webrequest_source string, year int, month int, day int, hour int")

    folders = jobs.page_view_job(spark, log("/wiki/A"), f"{scratch}/out")
    before = sorted(spark_rows(jobs.read_datasets(spark, folders)), key=repr)
    with pytest.raises(Exception, match="tab or line break"):
        jobs.page_view_job(spark, log("/wiki/A\tB"), f"{scratch}/out")
    assert sorted(spark_rows(jobs.read_datasets(spark, folders)), key=repr) == before


def test_tsv_lines_and_a_field_with_a_tab(spark, scratch):
    good = _counts(spark, [(7, "/wiki/Ünïcode title", "wikipedia", "", 12)])
    write_tsv(good, f"{scratch}/good")
    assert [r.line for r in read_lines(spark, f"{scratch}/good").collect()] == [
        "7\t/wiki/Ünïcode title\twikipedia\t\t12"
    ]
    # A made-up article holding a tab, which tab-separated text cannot carry.
    bad = _counts(spark, [(7, "/wiki/A\tB", "wikipedia", "en", 1)])
    with pytest.raises(Exception, match="tab or line break"):
        write_tsv(bad, f"{scratch}/bad")
