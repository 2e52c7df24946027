"""Daily and monthly rollup of stored hourly counts against a brute-force sum."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from viewtally.operators.pageviews import stored_count_rollup

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def epoch_hour(moment: dt.datetime) -> int:
    return int((moment - EPOCH).total_seconds() // 3600)


def test_rollup_matches_brute_force(spark):
    utc = dt.timezone.utc
    last_of_may = epoch_hour(dt.datetime(2026, 5, 31, 23, tzinfo=utc))
    first_of_june = epoch_hour(dt.datetime(2026, 6, 1, 0, tzinfo=utc))
    later_june = epoch_hour(dt.datetime(2026, 6, 17, 5, tzinfo=utc))
    rows = [
        (last_of_may, "/wiki/A", "wikipedia", "en", 3),
        (first_of_june, "/wiki/A", "wikipedia", "en", 4),
        # The same key twice in one hour, as two runs each counted part of it.
        (first_of_june, "/wiki/A", "wikipedia", "en", 4),
        (later_june, "/wiki/A", "wikipedia", "en", 1),
        (later_june, "/wiki/A", "wiktionary", "en", 2),
        (later_june, None, "wikipedia", "de", 5),
        (later_june, "unknown", "unknown", "unknown", 7),
    ]
    counts = spark.createDataFrame(
        rows, "hour bigint, article string, project string, language string, views bigint"
    )

    expected = Counter()
    for hour, article, project, language, views in rows:
        day = (EPOCH + dt.timedelta(hours=hour)).date()
        expected[("day", day, article, project, language)] += views
        expected[("month", day.replace(day=1), article, project, language)] += views

    result = stored_count_rollup(counts)
    assert result.columns == ["grain", "period", "article", "project", "language", "views"]
    got = Counter()
    for row in result.collect():
        key = (row.grain, row.period, row.article, row.project, row.language)
        assert key not in got
        got[key] = row.views
    assert got == expected
    assert got[("month", dt.date(2026, 6, 1), "/wiki/A", "wikipedia", "en")] == 9
    assert got[("month", dt.date(2026, 5, 1), "/wiki/A", "wikipedia", "en")] == 3
