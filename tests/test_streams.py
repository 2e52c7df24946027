"""Streaming page-view counts on a few made-up raw rows: late rows add to their own hour, bad
records are quarantined, and a restart from the checkpoint counts nothing twice."""

from __future__ import annotations

import json

from viewtally.streaming import counts as stream_counts

RAW_SCHEMA = (
    "key bigint, value string, webrequest_source string, "
    "year int, month int, day int, hour int"
)


def _request(dt, path="/wiki/Main_Page", host="en.wikipedia.org", ip="1.2.3.4"):
    # Made up for the test: a minimal request record in the log's JSON shape.
    return json.dumps({"dt": dt, "uri_path": path, "uri_host": host, "ip": ip, "x_forwarded_for": "-"})


def _rows(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_late_rows_and_restart(spark, scratch):
    source, out, ckpt = f"{scratch}/in", f"{scratch}/tallies", f"{scratch}/ckpt"
    first = _rows(spark, [
        (1, _request("2026-06-02T10:15:00"), "webrequest_text", 2026, 6, 2, 10),
        (2, _request("2026-06-02T10:20:00"), "webrequest_text", 2026, 6, 2, 10),
        (3, "{not json", "webrequest_text", 2026, 6, 2, 10),
        (4, _request("2026-06-02T10:30:00"), "webrequest_upload", 2026, 6, 2, 10),
    ])
    # Filed under hour 12 but stamped at hour 10: it belongs to hour 10.
    late = _rows(spark, [
        (5, _request("2026-06-02T10:59:59"), "webrequest_text", 2026, 6, 2, 12),
        (6, _request("2026-06-02T12:00:00", path="/wiki/Caf%C3%A9"), "webrequest_text", 2026, 6, 2, 12),
    ])

    def run():
        stream = spark.readStream.schema(RAW_SCHEMA).parquet(source)
        stream_counts.start_page_view_stream(stream, out, ckpt).awaitTermination()

    first.write.mode("append").parquet(source)
    run()
    late.write.mode("append").parquet(source)
    run()
    run()

    totals = {(r.hour, r.article): r.views for r in stream_counts.page_view_totals(spark, out).collect()}
    ten = 494_554  # hours from 1970-01-01 to 2026-06-02 10:00 UTC
    assert totals == {(ten, "/wiki/Main_Page"): 3}
    bad = stream_counts.quarantined(spark, out).collect()
    assert [(r.key, r.reason) for r in bad] == [(3, "bad_json")]
