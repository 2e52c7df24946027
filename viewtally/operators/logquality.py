"""Health checks of the raw request log: late filing, sequence gaps, empty hours, unknown fields.

Each check is one aggregate over the raw or decoded records, keyed by source and directory
hour, so its output grows with hours and cache hosts, not with requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtally.functions.requests import dir_hour, hour_bucket
from viewtally.schemas import REQUEST_FIELDS
from viewtally.sources.weblogs import DIRECTORY_COLUMNS, parse_requests


def late_request_counts(raw: DataFrame) -> DataFrame:
    """Decodable records per source, directory hour and own ``dt`` hour, with ``hours_late``."""
    parsed = parse_requests(raw).filter(~F.col("bad_json"))
    timed = parsed.select(
        "webrequest_source",
        dir_hour().alias("dir_hour"),
        hour_bucket(F.col("request.dt")).alias("event_hour"),
    ).filter(F.col("event_hour").isNotNull())
    return (
        timed.groupBy("webrequest_source", "dir_hour", "event_hour")
        .agg(F.count(F.lit(1)).alias("requests"))
        .select(
            "webrequest_source",
            "dir_hour",
            "event_hour",
            (F.col("dir_hour") - F.col("event_hour")).alias("hours_late"),
            "requests",
        )
    )


def request_sequence_stats(raw: DataFrame) -> DataFrame:
    """Per source, cache host and directory hour: rows, distinct sequence numbers, their range,
    and the repeats and gaps that follow from them."""
    parsed = parse_requests(raw).filter(~F.col("bad_json"))
    seq = F.col("request.sequence")
    rows = parsed.select(
        "webrequest_source",
        F.col("request.hostname").alias("hostname"),
        dir_hour().alias("dir_hour"),
        F.when(seq.rlike(r"^[0-9]+\z"), seq.try_cast("long")).alias("sequence"),
    ).filter(F.col("hostname").isNotNull() & F.col("sequence").isNotNull())
    stats = rows.groupBy("webrequest_source", "hostname", "dir_hour").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("sequence").alias("distinct_sequences"),
        F.min("sequence").alias("min_sequence"),
        F.max("sequence").alias("max_sequence"),
    )
    expected = F.col("max_sequence") - F.col("min_sequence") + 1
    return stats.select(
        "webrequest_source",
        "hostname",
        "dir_hour",
        "rows",
        "distinct_sequences",
        "min_sequence",
        "max_sequence",
        expected.alias("expected"),
        (F.col("rows") - F.col("distinct_sequences")).alias("duplicates"),
        (expected - F.col("distinct_sequences")).alias("missing"),
    )


def missing_hours(raw: DataFrame) -> DataFrame:
    """Hourly directories with no record of a source, within the span of all sources.

    The present hours are one small aggregate (sources × hours). The span is taken over it
    with a window across its few per-source rows, each source's hours are generated from the
    span, and the present ones are removed by an anti join.
    """
    present = raw.select("webrequest_source", dir_hour().alias("h")).distinct()
    spans = present.groupBy("webrequest_source").agg(
        F.min("h").alias("lo"), F.max("h").alias("hi")
    )
    everywhere = Window.partitionBy()
    spans = spans.select(
        "webrequest_source",
        F.min("lo").over(everywhere).alias("lo"),
        F.max("hi").over(everywhere).alias("hi"),
    )
    candidates = spans.select(
        "webrequest_source", F.explode(F.sequence("lo", "hi")).alias("h")
    )
    missing = candidates.join(present, ["webrequest_source", "h"], "left_anti")
    day = F.date_from_unix_date(F.floor(F.col("h") / 24).cast("int"))
    return missing.select(
        "webrequest_source",
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.dayofmonth(day).alias("day"),
        F.pmod(F.col("h"), F.lit(24)).cast("int").alias("hour"),
    )


def unknown_field_requests(raw: DataFrame) -> DataFrame:
    """One row per record and top-level JSON field outside the 18 request fields."""
    parsed = parse_requests(raw).filter(~F.col("bad_json"))
    known = F.array(*[F.lit(name) for name in REQUEST_FIELDS])
    fields = parsed.select(
        "key", *DIRECTORY_COLUMNS, F.explode(F.json_object_keys("value")).alias("field")
    )
    return fields.filter(~F.array_contains(known, F.col("field")))
