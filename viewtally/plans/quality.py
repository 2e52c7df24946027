"""Raw-log health reports over a tables folder holding ``webrequest_raw``."""

from __future__ import annotations

from viewtally.operators import logquality
from viewtally.plans.requests import raw_log, text_rows


def late_request_counts(spark, tables_dir):
    return logquality.late_request_counts(raw_log(spark, tables_dir))


def request_sequence_stats(spark, tables_dir):
    return logquality.request_sequence_stats(raw_log(spark, tables_dir))


def missing_hours(spark, tables_dir):
    return logquality.missing_hours(raw_log(spark, tables_dir))


def unknown_field_requests(spark, tables_dir):
    return logquality.unknown_field_requests(text_rows(spark, tables_dir))
