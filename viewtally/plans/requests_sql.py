"""DuckDB statements of the page-view reports, used by the tests to check the Spark plans.

Each constant is a complete statement over a view named ``webrequest_raw``. They restate each
report's rules plainly and independently of the Spark code: JSON decoding, the failure checks,
the article and host rules and the hour arithmetic are written again in DuckDB's own functions.
"""


def decoded_views(rows_where: str = "TRUE") -> str:
    """Text-source rows kept by ``rows_where`` decoded into the request fields; rows that are not
    one JSON object are left out. ``dt_hour`` is the hour of ``dt``, null when ``dt`` does not
    have the accepted shape. The statement ends inside its WITH list, ready for more CTEs or
    the final SELECT."""
    return _DECODED_VIEWS_TEMPLATE.replace("{rows_where}", rows_where)


_DECODED_VIEWS_TEMPLATE = r"""
WITH raw AS (
    SELECT * FROM webrequest_raw WHERE webrequest_source = 'webrequest_text' AND ({rows_where})
),
objects AS (
    SELECT *,
        coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) AS is_object
    FROM raw
),
decoded AS (
    SELECT key, value, year, month, day, hour AS dir_hour_of_day,
        json_extract_string(value, '$.hostname') AS hostname,
        json_extract_string(value, '$.sequence') AS sequence,
        json_extract_string(value, '$.dt') AS dt,
        json_extract_string(value, '$.ip') AS ip,
        json_extract_string(value, '$.x_forwarded_for') AS x_forwarded_for,
        json_extract_string(value, '$.uri_host') AS uri_host,
        json_extract_string(value, '$.uri_path') AS uri_path,
        json_extract_string(value, '$.referer') AS referer,
        json_extract_string(value, '$.user_agent') AS user_agent
    FROM objects WHERE is_object
),
timed AS (
    SELECT *,
        CASE WHEN regexp_matches(dt, '^\d{4}-\d{2}-\d{2}([T ]\d{2}(:\d{2}(:\d{2}(\.\d{3})?)?)?)?$') THEN
            CAST(trunc(epoch_ms(try(make_timestamp(
                CAST(substr(dt, 1, 4) AS BIGINT), CAST(substr(dt, 6, 2) AS BIGINT),
                CAST(substr(dt, 9, 2) AS BIGINT),
                coalesce(CAST(nullif(substr(dt, 12, 2), '') AS BIGINT), 0),
                coalesce(CAST(nullif(substr(dt, 15, 2), '') AS BIGINT), 0),
                coalesce(CAST(nullif(substr(dt, 18, 2), '') AS DOUBLE), 0)
                    + coalesce(CAST(nullif(substr(dt, 21, 3), '') AS DOUBLE), 0) / 1000.0
            ))) / 3600000.0) AS BIGINT)
        END AS dt_hour,
        (starts_with(ip, '10.128.0.') OR starts_with(ip, '208.80.152.')
            OR starts_with(ip, '208.80.153.') OR starts_with(ip, '208.80.154.')
            OR starts_with(ip, '208.80.155.') OR starts_with(ip, '91.198.174.')) AS internal
    FROM decoded
),
countable AS (
    SELECT * FROM timed
    WHERE ip IS NOT NULL
      AND NOT (x_forwarded_for IS NULL AND internal)
      AND uri_path IS NOT NULL
      AND NOT starts_with(uri_path, '/wiki/Special:CentralAutoLogin/')
),
views AS (
    SELECT *,
        CASE WHEN starts_with(uri_path, '/wiki') THEN split_part(uri_path, '#', 1)
             ELSE 'unknown' END AS article,
        CASE WHEN regexp_matches(uri_host, '^[^.]*\.[^.]*\.org\.*$')
             THEN regexp_extract(uri_host, '^([^.]*)\.([^.]*)\.org\.*$', 1)
             ELSE 'unknown' END AS language,
        CASE WHEN regexp_matches(uri_host, '^[^.]*\.[^.]*\.org\.*$')
             THEN regexp_extract(uri_host, '^([^.]*)\.([^.]*)\.org\.*$', 2)
             ELSE 'unknown' END AS project
    FROM countable WHERE uri_host IS NOT NULL
),
valid AS (
    SELECT *, dt_hour AS hour FROM views WHERE dt_hour IS NOT NULL AND NOT contains(article, '%')
)
"""

DECODED_VIEWS = decoded_views()

VIEWS_BY_PROJECT_SQL = DECODED_VIEWS + """
SELECT hour, project, count(*) AS views FROM valid GROUP BY hour, project
"""

VIEWS_BY_LANGUAGE_SQL = DECODED_VIEWS + """
SELECT hour, language, count(*) AS views FROM valid GROUP BY hour, language
"""

VIEWS_BY_ARTICLE_SQL = DECODED_VIEWS + """
SELECT hour, article, count(*) AS views FROM valid GROUP BY hour, article
"""

VIEWS_BY_ALL_SQL = DECODED_VIEWS + """
SELECT hour, article, project, language, count(*) AS views
FROM valid GROUP BY hour, article, project, language
"""

PERCENT_ARTICLE_COUNTS_SQL = DECODED_VIEWS + """
SELECT dt_hour AS hour, project, language, count(*) AS views
FROM views WHERE dt_hour IS NOT NULL AND contains(article, '%')
GROUP BY dt_hour, project, language
"""

WEB_REQUEST_QUARANTINE_SQL = r"""
WITH raw AS (
    SELECT * FROM webrequest_raw WHERE webrequest_source = 'webrequest_text'
),
objects AS (
    SELECT *,
        coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) AS is_object
    FROM raw
),
fields AS (
    SELECT key, value, year, month, day, hour, is_object,
        CASE WHEN is_object THEN json_extract_string(value, '$.ip') END AS ip,
        CASE WHEN is_object THEN json_extract_string(value, '$.x_forwarded_for') END AS xff,
        CASE WHEN is_object THEN json_extract_string(value, '$.uri_path') END AS uri_path,
        CASE WHEN is_object THEN json_extract_string(value, '$.uri_host') END AS uri_host,
        CASE WHEN is_object THEN json_extract_string(value, '$.dt') END AS dt
    FROM objects
),
checked AS (
    SELECT *,
        (starts_with(ip, '10.128.0.') OR starts_with(ip, '208.80.152.')
            OR starts_with(ip, '208.80.153.') OR starts_with(ip, '208.80.154.')
            OR starts_with(ip, '208.80.155.') OR starts_with(ip, '91.198.174.')) AS internal,
        NOT starts_with(uri_path, '/wiki/Special:CentralAutoLogin/') AS counted,
        coalesce(regexp_matches(dt, '^\d{4}-\d{2}-\d{2}([T ]\d{2}(:\d{2}(:\d{2}(\.\d{3})?)?)?)?$')
            AND try(make_timestamp(
                CAST(substr(dt, 1, 4) AS BIGINT), CAST(substr(dt, 6, 2) AS BIGINT),
                CAST(substr(dt, 9, 2) AS BIGINT),
                coalesce(CAST(nullif(substr(dt, 12, 2), '') AS BIGINT), 0),
                coalesce(CAST(nullif(substr(dt, 15, 2), '') AS BIGINT), 0),
                coalesce(CAST(nullif(substr(dt, 18, 2), '') AS DOUBLE), 0))) IS NOT NULL,
            false) AS good_dt
    FROM fields
)
SELECT key, value, year, month, day, hour,
    CASE WHEN NOT is_object THEN 'bad_json'
         WHEN ip IS NULL THEN 'null_ip'
         WHEN xff IS NULL AND internal THEN 'null_x_forwarded_for'
         WHEN uri_path IS NULL THEN 'null_uri_path'
         WHEN counted AND uri_host IS NULL THEN 'null_uri_host'
         WHEN counted AND NOT good_dt THEN 'bad_dt'
    END AS reason
FROM checked
WHERE NOT is_object OR ip IS NULL OR (xff IS NULL AND internal) OR uri_path IS NULL
   OR (counted AND (uri_host IS NULL OR NOT good_dt))
"""

COUNTABLE_REQUESTS_SQL = DECODED_VIEWS + """
SELECT key, hostname, sequence, dt, ip, x_forwarded_for, uri_host, uri_path FROM countable
"""

PAGE_VIEWS_SQL = DECODED_VIEWS + """
SELECT key, hostname, sequence, dt, article, language, project FROM views
"""

PERCENT_SPLIT_SQL = DECODED_VIEWS + """
SELECT key, hostname, sequence, article, language, project,
    CASE WHEN contains(article, '%') THEN 'percent' ELSE 'valid' END AS branch
FROM views
"""

HOUR_BUCKET_SQL = DECODED_VIEWS + """
SELECT key, dt, dt_hour AS hour FROM timed
"""

ARTICLE_PATH_SQL = DECODED_VIEWS + """
SELECT key, uri_path,
    CASE WHEN starts_with(uri_path, '/wiki') THEN split_part(uri_path, '#', 1)
         ELSE 'unknown' END AS article
FROM decoded
"""

HOST_LANGUAGE_PROJECT_SQL = DECODED_VIEWS + r"""
SELECT key, uri_host,
    CASE WHEN regexp_matches(uri_host, '^[^.]*\.[^.]*\.org\.*$')
         THEN regexp_extract(uri_host, '^([^.]*)\.([^.]*)\.org\.*$', 1) ELSE 'unknown' END AS language,
    CASE WHEN regexp_matches(uri_host, '^[^.]*\.[^.]*\.org\.*$')
         THEN regexp_extract(uri_host, '^([^.]*)\.([^.]*)\.org\.*$', 2) ELSE 'unknown' END AS project
FROM decoded WHERE uri_host IS NOT NULL
"""

EXTERNAL_VIEWS_BY_PROJECT_SQL = DECODED_VIEWS + """
SELECT hour, project, count(*) AS views
FROM valid WHERE NOT (internal AND x_forwarded_for = '-')
GROUP BY hour, project
"""

DAILY_VIEWS_BY_PROJECT_SQL = DECODED_VIEWS + """
SELECT CAST(to_timestamp(hour * 3600) AT TIME ZONE 'UTC' AS DATE) AS day, project, count(*) AS views
FROM valid GROUP BY ALL
"""

DISTINCT_ARTICLES_PER_PROJECT_SQL = DECODED_VIEWS + """
SELECT hour, project, count(DISTINCT article) AS articles, count(*) AS views
FROM valid GROUP BY hour, project
"""

VIEWS_BY_TITLE_SQL = DECODED_VIEWS + """
SELECT hour, project, language, replace(substr(article, 7), ' ', '_') AS title, count(*) AS views
FROM valid WHERE starts_with(article, '/wiki/')
GROUP BY ALL
"""

UNKNOWN_ARTICLE_REASONS_SQL = DECODED_VIEWS + """
SELECT dt_hour AS hour,
    CASE WHEN uri_path = '' THEN 'empty'
         WHEN strpos(substr(uri_path, 2), '/') = 0 THEN uri_path
         ELSE substr(uri_path, 1, strpos(substr(uri_path, 2), '/')) END AS reason,
    count(*) AS views
FROM views WHERE article = 'unknown' AND dt_hour IS NOT NULL
GROUP BY ALL
"""

VIEWS_CUBE_SQL = DECODED_VIEWS + """
SELECT CAST(grouping(hour, article, project, language) AS INTEGER) AS grouping_id,
    hour, article, project, language, count(*) AS views
FROM valid GROUP BY CUBE (hour, article, project, language)
"""

TOP_ARTICLES_PER_HOUR_SQL = DECODED_VIEWS + """
, counts AS (SELECT hour, article, count(*) AS views FROM valid GROUP BY hour, article),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY hour ORDER BY views DESC, article) AS position
    FROM counts
)
SELECT hour, CAST(position AS INTEGER) AS position, article, views FROM ranked WHERE position <= 100
"""

TOP_ARTICLES_PER_WIKI_DAY_SQL = DECODED_VIEWS + """
, counts AS (
    SELECT CAST(to_timestamp(hour * 3600) AT TIME ZONE 'UTC' AS DATE) AS day,
        project, language, article, count(*) AS views
    FROM valid GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY day, project, language ORDER BY views DESC, article) AS position
    FROM counts
)
SELECT day, project, language, CAST(position AS INTEGER) AS position, article, views
FROM ranked WHERE position <= 100
"""

HOURLY_RANGE_SCAN_SQL = """
SELECT key, value, webrequest_source, year, month, day, hour FROM webrequest_raw
WHERE webrequest_source = 'webrequest_text'
  AND make_timestamp(year, month, day, hour, 0, 0)
      BETWEEN TIMESTAMP '2026-06-02 00:00:00' AND TIMESTAMP '2026-06-04 23:00:00'
"""

TRAILING_DAY_SCAN_SQL = """
SELECT key, value, webrequest_source, year, month, day, hour FROM webrequest_raw
WHERE webrequest_source = 'webrequest_text'
  AND make_timestamp(year, month, day, hour, 0, 0)
      BETWEEN TIMESTAMP '2026-06-02 12:00:00' AND TIMESTAMP '2026-06-03 12:00:00'
"""

# The five datasets of the page-view job stacked into one table; a dataset's missing key
# columns are null.
_FIVE_DATASETS = """
, weird AS (
    SELECT *, dt_hour AS hour FROM views WHERE dt_hour IS NOT NULL AND contains(article, '%')
)
SELECT 'by_project' AS dataset, hour, CAST(NULL AS VARCHAR) AS article, project,
    CAST(NULL AS VARCHAR) AS language, count(*) AS views
FROM valid GROUP BY hour, project
UNION ALL
SELECT 'by_language', hour, NULL, NULL, language, count(*) FROM valid GROUP BY hour, language
UNION ALL
SELECT 'by_article', hour, article, NULL, NULL, count(*) FROM valid GROUP BY hour, article
UNION ALL
SELECT 'by_all', hour, article, project, language, count(*)
FROM valid GROUP BY hour, article, project, language
UNION ALL
SELECT 'by_weird_utf8', hour, NULL, project, language, count(*)
FROM weird GROUP BY hour, project, language
"""

PAGE_VIEW_JOB_SQL = DECODED_VIEWS + _FIVE_DATASETS

# Directory hours from two days to one day before 2026-06-04 12:00 UTC, both ends included.
TRAILING_DAY_PAGE_VIEWS_SQL = decoded_views(
    "make_timestamp(year, month, day, hour, 0, 0) "
    "BETWEEN TIMESTAMP '2026-06-02 12:00:00' AND TIMESTAMP '2026-06-03 12:00:00'"
) + _FIVE_DATASETS

TSV_SINK_SQL = DECODED_VIEWS + """
, counts AS (
    SELECT hour, article, project, language, count(*) AS views
    FROM valid GROUP BY hour, article, project, language
)
SELECT concat_ws(chr(9), CAST(hour AS VARCHAR), article, project, language,
    CAST(views AS VARCHAR)) AS line
FROM counts
"""

EXTERNAL_REQUESTS_SQL = DECODED_VIEWS + """
SELECT key, hostname, sequence, ip, x_forwarded_for,
    NOT (x_forwarded_for = '-' AND internal) AS external
FROM timed
WHERE ip IS NOT NULL AND NOT (x_forwarded_for IS NULL AND internal)
"""

# Project name to short suffix, the twelve entries of the original job's map.
PROJECT_SHORT_NAME_SQL = DECODED_VIEWS + """
, short_names(project, short) AS (
    VALUES ('wikipedia', ''), ('wikibooks', '.b'), ('wiktionary', '.d'),
           ('wikimediafoundation', '.f'), ('wikimedia', '.m'), ('wikinews', '.n'),
           ('wikiquote', '.q'), ('wikisource', '.s'), ('wikiversity', '.v'),
           ('wikivoyage', '.voy'), ('mediawiki', '.w'), ('wikidata', '.wd')
)
SELECT p.project, s.short
FROM (SELECT DISTINCT project FROM views) p LEFT JOIN short_names s ON p.project = s.project
"""

TRENDING_ARTICLES_SQL = DECODED_VIEWS + """
, counts AS (SELECT hour, article, count(*) AS views FROM valid GROUP BY hour, article),
sums AS (
    SELECT hour, article, views,
        coalesce(sum(views) OVER w, 0) AS s1,
        coalesce(sum(views * views) OVER w, 0) AS s2
    FROM counts
    WINDOW w AS (PARTITION BY article ORDER BY hour RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING)
),
scored AS (
    SELECT hour, article, views, s1 / 24.0 AS mean_prev,
        sqrt(CAST(24 * s2 - s1 * s1 AS DOUBLE)) / 24.0 AS sd_prev, 24 * s2 - s1 * s1 AS spread
    FROM sums
    WHERE hour >= (SELECT min(hour) FROM counts) + 24 AND views > 0
)
SELECT hour, article, views, mean_prev, sd_prev, (views - mean_prev) / sd_prev AS z
FROM scored WHERE spread > 0
"""

HOURLY_VIEWS_ROLLUP_SQL = """
WITH daily AS (
    SELECT CAST(to_timestamp(hour * 3600) AT TIME ZONE 'UTC' AS DATE) AS period,
           article, project, language, sum(views) AS views
    FROM hourly_views GROUP BY ALL
)
SELECT 'day' AS grain, period, article, project, language, CAST(views AS BIGINT) AS views FROM daily
UNION ALL
SELECT 'month', CAST(date_trunc('month', period) AS DATE), article, project, language,
       CAST(sum(views) AS BIGINT)
FROM daily GROUP BY ALL
"""

READER_SESSIONS_SQL = DECODED_VIEWS + """
, timed_views AS (
    SELECT ip, user_agent, article, epoch_ms(CAST(replace(dt, 'T', ' ') AS TIMESTAMP)) AS ms
    FROM views WHERE dt_hour IS NOT NULL
),
marked AS (
    SELECT *, CASE WHEN ms - lag(ms) OVER w <= 1800000 THEN 0 ELSE 1 END AS begins
    FROM timed_views WINDOW w AS (PARTITION BY ip, user_agent ORDER BY ms)
),
numbered AS (
    SELECT *, sum(begins) OVER (PARTITION BY ip, user_agent ORDER BY ms RANGE UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT ip, user_agent, min(ms) AS start_ms, max(ms) AS end_ms, count(*) AS page_views, count(DISTINCT article) AS articles
FROM numbered GROUP BY ip, user_agent, session
"""

ARTICLE_CLICKSTREAM_SQL = DECODED_VIEWS + r"""
, paths AS (
    SELECT *, CASE WHEN starts_with(referer, 'http://' || uri_host || '/wiki/') THEN substr(referer, 8 + length(uri_host))
        WHEN starts_with(referer, 'https://' || uri_host || '/wiki/') THEN substr(referer, 9 + length(uri_host)) END AS path
    FROM views WHERE NOT contains(article, '%') AND starts_with(article, '/wiki/')
)
SELECT project, language,
    CASE WHEN coalesce(referer, '') IN ('', '-') THEN 'none' WHEN path IS NULL THEN 'other'
         ELSE regexp_extract(path, '^[^?#]*') END AS source_article,
    article, count(*) AS views
FROM paths GROUP BY ALL
"""
