"""DuckDB statements of the raw-log health reports and the count-table merge, used by the tests.

Each is a complete statement over views named ``webrequest_raw`` and ``hourly_views``.
"""

from viewtally.plans.requests_sql import DECODED_VIEWS

_DIR_HOUR = "CAST(epoch(make_timestamp(year, month, day, hour, 0, 0)) / 3600 AS BIGINT)"

_ALL_DECODED = rf"""
WITH objects AS (
    SELECT *,
        coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) AS is_object
    FROM webrequest_raw
),
decoded AS (
    SELECT webrequest_source, key, year, month, day, {_DIR_HOUR} AS dir_hour,
        json_extract_string(value, '$.dt') AS dt,
        json_extract_string(value, '$.hostname') AS hostname,
        json_extract_string(value, '$.sequence') AS sequence,
        json_extract_string(value, '$.http_status') AS http_status,
        json_extract_string(value, '$.cache_status') AS cache_status,
        TRY_CAST(json_extract_string(value, '$.time_firstbyte') AS DOUBLE) AS firstbyte
    FROM objects WHERE is_object
),
timed AS (
    SELECT *,
        CASE WHEN regexp_matches(dt, '^\d{{4}}-\d{{2}}-\d{{2}}([T ]\d{{2}}(:\d{{2}}(:\d{{2}}(\.\d{{3}})?)?)?)?$') THEN
            CAST(trunc(epoch_ms(try(make_timestamp(
                CAST(substr(dt, 1, 4) AS BIGINT), CAST(substr(dt, 6, 2) AS BIGINT),
                CAST(substr(dt, 9, 2) AS BIGINT),
                coalesce(CAST(nullif(substr(dt, 12, 2), '') AS BIGINT), 0),
                coalesce(CAST(nullif(substr(dt, 15, 2), '') AS BIGINT), 0),
                coalesce(CAST(nullif(substr(dt, 18, 2), '') AS DOUBLE), 0)
                    + coalesce(CAST(nullif(substr(dt, 21, 3), '') AS DOUBLE), 0) / 1000.0
            ))) / 3600000.0) AS BIGINT)
        END AS event_hour
    FROM decoded
)
"""

LATE_REQUEST_COUNTS_SQL = _ALL_DECODED + """
SELECT webrequest_source, dir_hour, event_hour, dir_hour - event_hour AS hours_late,
    count(*) AS requests
FROM timed WHERE event_hour IS NOT NULL GROUP BY ALL
"""

REQUEST_SEQUENCE_STATS_SQL = _ALL_DECODED + """
, seqs AS (
    SELECT webrequest_source, hostname, dir_hour, CAST(sequence AS BIGINT) AS seq
    FROM decoded WHERE hostname IS NOT NULL AND regexp_matches(sequence, '^[0-9]+$')
),
stats AS (
    SELECT webrequest_source, hostname, dir_hour, count(*) AS rows,
        count(DISTINCT seq) AS distinct_sequences, min(seq) AS min_sequence, max(seq) AS max_sequence
    FROM seqs GROUP BY ALL
)
SELECT *, max_sequence - min_sequence + 1 AS expected, rows - distinct_sequences AS duplicates,
    max_sequence - min_sequence + 1 - distinct_sequences AS missing
FROM stats
"""

MISSING_HOURS_SQL = f"""
WITH present AS (SELECT DISTINCT webrequest_source, {_DIR_HOUR} AS h FROM webrequest_raw),
span AS (SELECT min(h) AS lo, max(h) AS hi FROM present),
sources AS (SELECT DISTINCT webrequest_source FROM present),
grid AS (
    SELECT s.webrequest_source, g.h FROM sources s, span, generate_series(span.lo, span.hi) AS g(h)
),
missing AS (SELECT * FROM grid EXCEPT SELECT * FROM present),
stamped AS (SELECT webrequest_source, to_timestamp(h * 3600) AT TIME ZONE 'UTC' AS t FROM missing)
SELECT webrequest_source, CAST(year(t) AS INTEGER) AS year, CAST(month(t) AS INTEGER) AS month,
    CAST(day(t) AS INTEGER) AS day, CAST(hour(t) AS INTEGER) AS hour
FROM stamped
"""

UNKNOWN_FIELD_REQUESTS_SQL = """
WITH objects AS (
    SELECT *,
        coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) AS is_object
    FROM webrequest_raw WHERE webrequest_source = 'webrequest_text'
),
fields AS (SELECT key, year, month, day, hour, unnest(json_keys(value)) AS field FROM objects WHERE is_object)
SELECT * FROM fields WHERE field NOT IN (
    'hostname', 'sequence', 'dt', 'time_firstbyte', 'ip', 'cache_status', 'http_status',
    'response_size', 'http_method', 'uri_host', 'uri_path', 'uri_query', 'content_type', 'referer',
    'x_forwarded_for', 'user_agent', 'accept_language', 'x_analytics')
"""

PAGE_VIEW_UPSERT_SQL = DECODED_VIEWS + """
, fresh AS (
    SELECT hour, article, project, language, count(*) AS views
    FROM valid GROUP BY hour, article, project, language
)
SELECT hour, article, project, language, CAST(sum(views) AS BIGINT) AS views FROM (
    SELECT hour, article, project, language, views FROM hourly_views
    UNION ALL SELECT * FROM fresh
) GROUP BY hour, article, project, language
"""

RAW_RECORDS_SQL = "SELECT key, value FROM webrequest_raw"

PAGE_VIEW_DAILY_MERGE_SQL = DECODED_VIEWS + """
, added AS (
    SELECT make_date(year, month, day) AS run_day, hour, article, project, language, count(*) AS views
    FROM valid GROUP BY ALL
),
touched AS (SELECT DISTINCT run_day, hour FROM added),
earlier AS (
    SELECT t.run_day, t.hour, v.article, v.project, v.language, v.views FROM touched t JOIN hourly_views v USING (hour)
    UNION ALL
    SELECT t.run_day, t.hour, a.article, a.project, a.language, a.views
    FROM touched t JOIN added a ON a.hour = t.hour AND a.run_day < t.run_day
),
before AS (SELECT run_day, hour, sum(views) AS views FROM earlier GROUP BY ALL)
SELECT a.run_day, a.hour,
    CAST(coalesce(any_value(b.views), 0) AS BIGINT) AS views_before,
    CAST(sum(a.views) AS BIGINT) AS views_added,
    CAST(coalesce(any_value(b.views), 0) + sum(a.views) AS BIGINT) AS views_after,
    count(*) FILTER ((a.run_day, a.hour, a.article, a.project, a.language) NOT IN (
        SELECT (run_day, hour, article, project, language) FROM earlier)) AS new_keys
FROM added a LEFT JOIN before b USING (run_day, hour) GROUP BY a.run_day, a.hour
"""

HOURLY_SERVICE_REPORT_SQL = _ALL_DECODED + """
SELECT webrequest_source, event_hour AS hour, count(*) AS requests,
    count(*) FILTER (regexp_full_match(http_status, '5[0-9][0-9]')) AS server_errors,
    count(*) FILTER (starts_with(cache_status, 'hit')) AS cache_hits,
    quantile_disc(firstbyte, 0.5) AS median_firstbyte,
    quantile_disc(firstbyte, 0.99) AS p99_firstbyte
FROM timed WHERE event_hour IS NOT NULL GROUP BY ALL
"""

_TEXT_FIELDS = ("cache_status http_status response_size http_method uri_host uri_path uri_query content_type referer "
                "x_forwarded_for user_agent accept_language x_analytics").split()

REFINED_REQUESTS_SQL = f"""
WITH records AS (
    SELECT webrequest_source, year, month, day, hour, key, value, count(*) AS deliveries FROM webrequest_raw GROUP BY ALL
),
objects AS (
    SELECT * FROM records
    WHERE coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false)
)
SELECT webrequest_source, year, month, day, hour, key, deliveries,
    json_extract_string(value, '$.hostname') AS hostname,
    CASE WHEN regexp_full_match(json_extract_string(value, '$.sequence'), '[0-9]+')
        THEN TRY_CAST(json_extract_string(value, '$.sequence') AS BIGINT) END AS sequence,
    json_extract_string(value, '$.dt') AS dt,
    TRY_CAST(json_extract_string(value, '$.time_firstbyte') AS DOUBLE) AS time_firstbyte,
    json_extract_string(value, '$.ip') AS ip,
    {", ".join(
        f"CASE WHEN regexp_full_match(json_extract_string(value, '$.{name}'), '[0-9]+') "
        f"THEN TRY_CAST(json_extract_string(value, '$.{name}') AS BIGINT) END AS {name}"
        if name == "response_size" else f"json_extract_string(value, '$.{name}') AS {name}" for name in _TEXT_FIELDS
    )}
FROM objects
"""
