"""DuckDB statements of the revision reports that do not depend on a diff, used by the tests.

Each is a complete statement over a view named ``revisions`` (``IDENTITY_REVERTS_SQL``:
``disputed_revisions``; ``ARTICLE_VIEWS_AND_EDITS_SQL``: also ``webrequest_raw``). Within a page rows are ordered by
timestamp text, then revision id, then text with null first.
"""

from viewtally.plans.requests_sql import VIEWS_BY_TITLE_SQL

_ORDER = "PARTITION BY page_id ORDER BY timestamp, revision_id, text NULLS FIRST"

PAGE_FILTER_SQL = "SELECT * FROM revisions WHERE page_id IN (1526)"

REVISION_ORDER_SQL = f"""
SELECT page_id, CAST(row_number() OVER ({_ORDER}) AS INTEGER) AS position, revision_id, timestamp
FROM revisions
"""

PREVIOUS_REVISION_SQL = f"""
SELECT page_id, revision_id, timestamp, text,
    lag(revision_id) OVER ({_ORDER}) AS prev_revision_id,
    lag(text) OVER ({_ORDER}) AS prev_text
FROM revisions
"""

LATEST_REVISIONS_SQL = f"""
SELECT page_id, revision_id, timestamp, contributor_name, text FROM (
    SELECT *, row_number() OVER (
        PARTITION BY page_id ORDER BY timestamp DESC, revision_id DESC, text DESC NULLS LAST) AS r
    FROM revisions
) WHERE r = 1
"""

# Lines: split on newline after removing the trailing newlines; null text, and text made only of
# newlines, give no lines.
REVISION_LINES_SQL = r"""
SELECT page_id, revision_id,
    CASE WHEN text IS NULL THEN []::VARCHAR[]
         WHEN text <> '' AND regexp_replace(text, '\n+$', '') = '' THEN []::VARCHAR[]
         ELSE string_split(regexp_replace(text, '\n+$', ''), chr(10)) END AS lines
FROM revisions
"""

REVISION_TABLE_SQL = "SELECT * FROM revisions"

CURRENT_TEXT_AUTHORS_SQL = f"""
WITH lined AS (
    SELECT l.page_id, r.contributor_name, r.text, l.lines,
        row_number() OVER (PARTITION BY r.page_id ORDER BY r.timestamp, r.revision_id, r.text NULLS FIRST) AS position
    FROM ({REVISION_LINES_SQL}) l POSITIONAL JOIN revisions r
),
first_rows AS (
    SELECT page_id, line, arg_min(contributor_name, position) AS contributor_name
    FROM (SELECT page_id, contributor_name, position, unnest(lines) AS line FROM lined) GROUP BY page_id, line
),
current AS (
    SELECT page_id, len(lines) AS n, unnest(lines) AS line FROM lined
    QUALIFY position = max(position) OVER (PARTITION BY page_id)
)
SELECT page_id, contributor_name, count(*) AS lines, count(*) / any_value(n) AS share
FROM current JOIN first_rows USING (page_id, line) GROUP BY page_id, contributor_name
"""

IDENTITY_REVERTS_SQL = """
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY timestamp, revision_id) AS place
    FROM (SELECT DISTINCT page_id, revision_id, timestamp, contributor_name, text FROM disputed_revisions)
),
matched AS (
    SELECT *, lag(revision_id) OVER w AS restored_revision_id, place - lag(place) OVER w - 1 AS revisions_undone
    FROM numbered WHERE text IS NOT NULL WINDOW w AS (PARTITION BY page_id, text ORDER BY place)
)
SELECT page_id, revision_id, timestamp, contributor_name, restored_revision_id, revisions_undone
FROM matched WHERE restored_revision_id IS NOT NULL
"""

PAGE_GROWTH_SQL = f"""
WITH lined AS (
    SELECT r.page_id, r.revision_id, r.timestamp, len(l.lines) AS lines
    FROM ({REVISION_LINES_SQL}) l POSITIONAL JOIN revisions r
),
months AS (
    SELECT page_id, substr(timestamp, 1, 7) AS month, arg_max(revision_id, (timestamp, revision_id)) AS revision_id,
        arg_max(lines, (timestamp, revision_id)) AS lines
    FROM lined GROUP BY ALL
)
SELECT *, lines - lag(lines, 1, 0) OVER (PARTITION BY page_id ORDER BY month) AS lines_change FROM months
"""

ARTICLE_VIEWS_AND_EDITS_SQL = f"""
WITH title_views AS (SELECT title, CAST(sum(views) AS BIGINT) AS views FROM ({VIEWS_BY_TITLE_SQL}) GROUP BY title),
pages AS (
    SELECT page_id, arg_max(page_title, (timestamp, revision_id)) AS page_title,
        arg_max(page_namespace, (timestamp, revision_id)) AS page_namespace,
        count(DISTINCT revision_id) AS revisions, max(timestamp) AS last_timestamp
    FROM revisions GROUP BY page_id
)
SELECT page_id, page_title, coalesce(views, 0) AS views, revisions, last_timestamp
FROM pages LEFT JOIN title_views ON title = replace(page_title, ' ', '_') WHERE page_namespace = 0
"""
