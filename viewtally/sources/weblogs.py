"""Raw request logs: hourly ranges, SequenceFile folders, JSON decoding and the quarantine.

A raw log row is ``(key, value)`` plus the directory it was filed under: its source and its
``year, month, day, hour``. Rows are chosen by directory only; a row's own ``dt`` never decides
whether it is read, so a late row comes with the directory that holds it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewtally.functions.requests import (
    AUTO_LOGIN_PREFIX,
    dir_hour,
    hour_bucket,
    is_internal_address,
    plain_number,
    whole_number,
)
from viewtally.schemas import END_FIELD, END_OF_VALUE, FILED_LOG_SCHEMA, RAW_LOG_SCHEMA, REQUEST_DECODE_SCHEMA, REQUEST_FIELDS

TEXT_SOURCE = "webrequest_text"
SOURCES = ("webrequest_text", "webrequest_mobile", "webrequest_upload", "webrequest_bits")
#: Hourly folders looked up side by side.
OPENED_AT_ONCE = 16
DIRECTORY_COLUMNS = ["year", "month", "day", "hour"]

# Reasons a record would stop the original page-view job, in the order they are checked.
QUARANTINE_REASONS = (
    "bad_json",
    "null_ip",
    "null_x_forwarded_for",
    "null_uri_path",
    "null_uri_host",
    "bad_dt",
)


def _utc(moment: dt.datetime | str) -> dt.datetime:
    if isinstance(moment, str):
        moment = dt.datetime.fromisoformat(moment.replace("Z", "+00:00"))
    if moment.tzinfo is not None:
        moment = moment.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return moment


def epoch_hour(moment: dt.datetime | str) -> int:
    """Hours since 1970-01-01 00:00 UTC of the hour containing ``moment``."""
    delta = _utc(moment) - dt.datetime(1970, 1, 1)
    return int(delta.total_seconds() // 3600)


def trailing_day_range(now: dt.datetime | str) -> tuple[dt.datetime, dt.datetime]:
    """The interactive default range: from ``now`` minus two days to ``now`` minus one day.

    Both ends are inclusive and not aligned to midnight, so the range touches 25 hours.
    """
    moment = _utc(now)
    return moment - dt.timedelta(days=2), moment - dt.timedelta(days=1)


def hours_in_range(start: dt.datetime | str, end: dt.datetime | str) -> list[dt.datetime]:
    """Every hour from the one containing ``start`` to the one containing ``end``."""
    first, last = epoch_hour(start), epoch_hour(end)
    origin = dt.datetime(1970, 1, 1)
    return [origin + dt.timedelta(hours=h) for h in range(first, last + 1)]


def directory_number() -> Column:
    """The hourly directory of a row as one number that rises with time: ``yyyyMMddHH``."""
    return F.col("year").cast("long") * 1_000_000 + F.col("month") * 10_000 + F.col("day") * 100 + F.col("hour")


def in_hour_range(start: dt.datetime | str, end: dt.datetime | str) -> Column:
    """Predicate on the directory columns for hours ``start`` to ``end``, both inclusive.

    It only references ``year, month, day, hour``: on a table partitioned by them Spark prunes
    whole directories, and on a flat file the per-column bounds reach the Parquet reader.
    """
    lo = _utc(start).replace(minute=0, second=0, microsecond=0)
    hi = _utc(end).replace(minute=0, second=0, microsecond=0)
    def as_number(t: dt.datetime) -> int:
        return t.year * 1_000_000 + t.month * 10_000 + t.day * 100 + t.hour

    return F.col("year").between(lo.year, hi.year) & directory_number().between(as_number(lo), as_number(hi))


def hourly_range(
    raw: DataFrame,
    start: dt.datetime | str | None = None,
    end: dt.datetime | str | None = None,
    source: str | None = TEXT_SOURCE,
) -> DataFrame:
    """Rows of one source filed under the hours from ``start`` to ``end``; no ``dt`` filter.

    ``None`` for both ends keeps every hour; ``source=None`` keeps every source.
    """
    out = raw
    if source is not None:
        out = out.filter(F.col("webrequest_source") == source)
    if start is not None or end is not None:
        out = out.filter(
            in_hour_range(start or dt.datetime(1970, 1, 1), end or dt.datetime(9999, 12, 31, 23))
        )
    return out


def trailing_day_scan(raw: DataFrame, now: dt.datetime | str, source: str = TEXT_SOURCE) -> DataFrame:
    """Rows of ``source`` filed in the trailing day before ``now`` (see ``trailing_day_range``)."""
    start, end = trailing_day_range(now)
    return hourly_range(raw, start, end, source)


def hourly_directories(root: str, source: str, start, end) -> list[str]:
    """The folders ``<root>/<source>/hourly/yyyy/MM/dd/HH`` of a range, in time order."""
    return [
        f"{root.rstrip('/')}/{source}/hourly/{h:%Y}/{h:%m}/{h:%d}/{h:%H}"
        for h in hours_in_range(start, end)
    ]


def existing_paths(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """The subset of ``paths`` that exist, checked through the Hadoop file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    found = []
    for p in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(p)
        if hpath.getFileSystem(conf).exists(hpath):
            found.append(p)
    return found


def read_sequence_files(
    spark: SparkSession, paths: Sequence[str] | str, missing: str = "fail"
) -> DataFrame:
    """Read SequenceFiles of ``(LongWritable, Text)`` records from many folders in one job.

    ``missing="fail"`` raises on a folder that does not exist; ``"skip"`` leaves it out. The
    records pass through Python once, at this edge; everything after is a DataFrame.
    """
    if isinstance(paths, str):
        paths = [paths]
    paths = list(paths)
    present = existing_paths(spark, paths)
    if missing == "fail" and len(present) != len(paths):
        absent = sorted(set(paths) - set(present))
        raise FileNotFoundError(f"missing log folders: {absent[:5]}")
    if not present:
        return spark.createDataFrame([], RAW_LOG_SCHEMA)
    rdd = spark.sparkContext.sequenceFile(",".join(present))
    return spark.createDataFrame(rdd, RAW_LOG_SCHEMA)


def read_hourly_folders(spark: SparkSession, root: str, start, end, sources: Sequence[str] = SOURCES) -> DataFrame:
    """The raw log in SequenceFile folders ``<root>/<source>/hourly/yyyy/MM/dd/HH`` of a range of hours.

    Each record comes with the source and the hour of its folder. Folders that do not exist are left out.
    """
    folders = [folder for source in sources for folder in hourly_directories(root, source, start, end)]
    with ThreadPoolExecutor(max_workers=OPENED_AT_ONCE) as pool:
        present = [path for found in pool.map(lambda folder: existing_paths(spark, [folder]), folders) for path in found]
    if not present:
        return spark.createDataFrame([], FILED_LOG_SCHEMA)
    # Spark looks at the first record of whatever it opens, in a job of its own. So all folders are opened as
    # one input, and a record's source and hour are read from the path of its file.
    records = spark.sparkContext.newAPIHadoopFile(
        ",".join(present),
        "org.apache.hadoop.mapreduce.lib.input.SequenceFileInputFormat",
        "org.apache.hadoop.io.LongWritable",
        "org.apache.hadoop.io.Text",
        conf={"mapreduce.input.fileinputformat.list-status.num-threads": str(OPENED_AT_ONCE)},
    )
    # As a column of its own, the path is taken apart once for all that is read from it.
    log = spark.createDataFrame(records, RAW_LOG_SCHEMA).withColumn("path", F.input_file_name())
    around = F.split("path", "/hourly/")
    source, hour = F.substring_index(F.element_at(around, -2), "/", -1), F.split(F.element_at(around, -1), "/")
    return log.select(
        "key", "value", source.alias("webrequest_source"),
        *[F.get(hour, F.lit(at)).cast("int").alias(name) for at, name in enumerate(DIRECTORY_COLUMNS)],
    )


def refine_records(raw: DataFrame) -> DataFrame:
    """Each distinct raw record once, typed, with ``deliveries``, the number of its rows.

    ``sequence`` and ``response_size`` are whole numbers and ``time_firstbyte`` is a number, null where the text
    is none. A value that is not one JSON object is kept in ``undecoded``, which is null for all others.
    """
    filed = ["webrequest_source", *DIRECTORY_COLUMNS]
    parsed = parse_requests(raw.groupBy(*filed, "key", "value").agg(F.count("*").alias("deliveries")))
    typed = {"sequence": whole_number, "response_size": whole_number, "time_firstbyte": plain_number}
    fields = [typed[name](f"request.{name}").alias(name) if name in typed else f"request.{name}" for name in REQUEST_FIELDS]
    return parsed.select(*filed, "key", "deliveries", *fields, F.when(F.col("bad_json"), F.col("value")).alias("undecoded"))


def parse_refined(refined: DataFrame) -> DataFrame:
    """Refined requests in the form of ``parse_requests``, with their ``deliveries``; ``value`` is written anew."""
    request = F.struct(*[F.col(name).cast("string").alias(name) for name in REQUEST_FIELDS])
    return refined.select(
        "key", "webrequest_source", *DIRECTORY_COLUMNS, "deliveries",
        request.alias("request"), F.to_json(request).alias("value"), F.lit(False).alias("bad_json"),
    )


def parse_requests(raw: DataFrame) -> DataFrame:
    """Add ``request``, the value decoded with the fixed schema, and ``bad_json``.

    ``bad_json`` is true when the value is not one JSON object: empty, truncated, an array or
    a scalar. Unknown fields are ignored; missing fields and JSON nulls give null.

    The decoded struct comes out of a one-element ``inline_outer``, one row in and one row
    out. Decoding is the costly step, and a filter on a decoded field above a plain projection
    would be moved below it by the optimizer, decoding every record again inside the filter.
    A filter cannot move below the generator that makes the column it reads, so each record
    is decoded exactly once however many filters follow.
    """
    # The decoder ignores what follows the first JSON value. So the value is decoded as the first
    # element of an array that an element of our own closes: text behind the object, or a second
    # object, breaks the array or moves that element.
    end = f'{{"{END_FIELD}":"{END_OF_VALUE}"}}'
    parsed = F.from_json(
        F.concat(F.lit("["), F.col("value"), F.lit(f",{end}]")),
        T.ArrayType(REQUEST_DECODE_SCHEMA),
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    decoded = raw.select("*", F.inline_outer(F.array(F.struct(parsed.alias("_elements")))))
    closed = F.get("_elements", F.lit(1))[END_FIELD] == END_OF_VALUE
    one_object = (F.size("_elements") == 2) & closed & F.get("_elements", F.lit(0)).isNotNull()
    good = F.coalesce(one_object, F.lit(False))
    # The test is made once as well: behind a second such step its outcome is a column to all that follows.
    tested = F.struct(F.when(good, F.get("_elements", F.lit(0))).alias("request"), (~good).alias("bad_json"))
    return decoded.select(*raw.columns, F.inline_outer(F.array(tested)))


def failure_reason(
    request: Column | str = "request", bad_json: Column | str = "bad_json", hour: Column | None = None
) -> Column:
    """The first reason the original page-view job would fail on a record, or null.

    Order: ``bad_json``, ``null_ip``, ``null_x_forwarded_for`` (only with an internal address),
    ``null_uri_path``, then, for paths that are not auto-login redirects, ``null_uri_host`` and
    ``bad_dt``. ``hour`` is the ``hour_bucket`` of the record's ``dt``, where the caller has it already.
    """
    r = F.col(request) if isinstance(request, str) else request
    bad = F.col(bad_json) if isinstance(bad_json, str) else bad_json
    counted = ~r["uri_path"].startswith(AUTO_LOGIN_PREFIX)
    hour = hour_bucket(r["dt"]) if hour is None else hour
    return (
        F.when(bad, F.lit("bad_json"))
        .when(r["ip"].isNull(), F.lit("null_ip"))
        .when(r["x_forwarded_for"].isNull() & is_internal_address(r["ip"]), F.lit("null_x_forwarded_for"))
        .when(r["uri_path"].isNull(), F.lit("null_uri_path"))
        .when(counted & r["uri_host"].isNull(), F.lit("null_uri_host"))
        .when(counted & hour.isNull(), F.lit("bad_dt"))
    )


def web_requests(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decoded requests: ``key`` and the 18 string fields, one row per value that parses.

    ``keep`` names raw columns to carry along (for example the directory columns).
    """
    parsed = parse_requests(raw).filter(~F.col("bad_json"))
    return parsed.select(
        "key", *keep, *[F.col(f"request.{name}").alias(name) for name in REQUEST_FIELDS]
    )


def quarantine(raw: DataFrame) -> DataFrame:
    """Raw rows the original page-view job would fail on, each with its first ``reason``."""
    parsed = parse_requests(raw).withColumn("reason", failure_reason())
    return parsed.filter(F.col("reason").isNotNull()).select(
        "key", "value", *DIRECTORY_COLUMNS, "reason"
    )


def with_dir_hour(raw: DataFrame) -> DataFrame:
    """Add ``dir_hour``, the directory's hours since 1970-01-01 00:00 UTC."""
    return raw.withColumn("dir_hour", dir_hour())
