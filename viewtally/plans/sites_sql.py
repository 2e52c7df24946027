"""DuckDB statements of the per-device site reports, used by the tests to check the Spark plans.

Each is a complete statement over a view named ``webrequest_raw``, written directly from the
rules: one observation per raw text-source row, the whole regex match as the site and agent,
one entry per device the agent names.
"""

_OBSERVED = r"""
WITH raw AS (
    SELECT key, value FROM webrequest_raw WHERE webrequest_source = 'webrequest_text'
),
observed AS (
    SELECT key,
        coalesce(nullif(regexp_extract(value, 'sitename=(.*?)&', 0), ''), 'no_sitename') AS site,
        coalesce(nullif(regexp_extract(value, '"user_agent":(.*?)",', 0), ''), 'no_ua') AS ua
    FROM raw
),
totals AS (SELECT site, count(*) AS total FROM observed GROUP BY site),
joined AS (SELECT o.key, o.site, o.ua, t.total FROM observed o JOIN totals t USING (site)),
devices(device) AS (VALUES ('Windows'), ('iPhone'), ('iPad'), ('Android'), ('Macintosh')),
fanout AS (
    SELECT j.key, d.device, j.site, j.total
    FROM joined j JOIN devices d ON contains(j.ua, d.device)
)
"""

SITE_EXTRACT_SQL = _OBSERVED + "SELECT key, site FROM observed"

USER_AGENT_EXTRACT_SQL = _OBSERVED + "SELECT key, ua FROM observed"

SITE_TOTALS_SQL = _OBSERVED + "SELECT site, total FROM totals"

SITE_TOTAL_JOIN_SQL = _OBSERVED + "SELECT key, site, ua, total FROM joined"

DEVICE_FANOUT_SQL = _OBSERVED + "SELECT key, device, site, total FROM fanout"

SITE_DEVICE_COUNTS_SQL = _OBSERVED + """
SELECT device, site, count(*) AS requests, any_value(total) AS total FROM fanout GROUP BY device, site
"""

# The list keeps the smallest entries, one per matching request; ties go by site.
DEVICE_TOP_K_SQL = _OBSERVED + """
, ranked AS (
    SELECT device, site, total,
        row_number() OVER (PARTITION BY device ORDER BY total, site) AS position
    FROM fanout
)
SELECT device, CAST(position AS INTEGER) AS position, site, total FROM ranked WHERE position <= 100
"""

TOP_SITES_SQL = DEVICE_TOP_K_SQL

TOP_SITES_LEADERBOARD_SQL = _OBSERVED + """
, candidates AS (SELECT DISTINCT device, site, total FROM fanout),
ranked AS (
    SELECT device, site, total,
        row_number() OVER (PARTITION BY device ORDER BY total DESC, site) AS position
    FROM candidates
)
SELECT device, CAST(position AS INTEGER) AS position, site, total FROM ranked WHERE position <= 100
"""
