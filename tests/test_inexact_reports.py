"""Reports without one fixed result, checked against exact counts, brute-force versions and
their laws over the sf0.01 tables."""

from __future__ import annotations

import re
from collections import Counter

from tests.compare import duck_rows
from viewtally.operators import pageviews, rankings
from viewtally.operators import revisions as rv
from viewtally.plans import requests, revisions
from viewtally.plans.requests_sql import DECODED_VIEWS


def test_distinct_article_estimates_within_five_percent(spark, tables):
    exact = {(r.hour, r.project): r.articles for r in requests.distinct_articles_per_project(spark, tables).collect()}
    approx = {(r.hour, r.project): r.articles_estimate for r in requests.approx_distinct_articles(spark, tables).collect()}
    assert set(approx) == set(exact)
    for key, count in exact.items():
        assert abs(approx[key] - count) <= 0.05 * count, key


def test_heavy_articles_cover_every_one_percent_article(spark, tables):
    counts = [(r.hour, r.article, r.views) for r in requests.views_by_article(spark, tables).collect()]
    totals = Counter()
    for hour, _, views in counts:
        totals[hour] += views
    found = {(r.hour, r.article): r.views_estimate for r in requests.approx_top_articles(spark, tables).collect()}
    exact = {(h, a): v for h, a, v in counts}
    for (hour, article), views in exact.items():
        share = views / totals[hour]
        if share >= 0.01:
            assert (hour, article) in found
        if share < 0.005:
            assert (hour, article) not in found
    for key, estimate in found.items():
        assert abs(estimate - exact[key]) <= 0.005 * totals[key[0]]


def _percent_decode(text):
    if re.search(r"%(?![0-9A-Fa-f]{2})", text):
        return text
    out = bytearray()
    i = 0
    while i < len(text):
        if text[i] == "%":
            out.append(int(text[i + 1 : i + 3], 16))
            i += 3
        else:
            out += text[i].encode("utf-8")
            i += 1
    try:
        return out.decode("utf-8")
    except UnicodeDecodeError:
        return text


def test_decoded_article_views_match_a_python_decoder(spark, tables):
    _, rows = duck_rows(
        tables,
        DECODED_VIEWS
        + "SELECT dt_hour, project, language, article, count(*) FROM views "
        "WHERE dt_hour IS NOT NULL GROUP BY ALL",
    )
    want = Counter()
    for hour, project, language, article, views in rows:
        want[(hour, project, language, _percent_decode(article))] += views
    got = {
        (r.hour, r.project, r.language, r.article): r.views
        for r in requests.decoded_article_views(spark, tables).collect()
    }
    assert got == dict(want)


def test_decoder_edge_cases(spark):
    from viewtally.functions.requests import percent_decoded

    cases = {
        "/wiki/Caf%C3%A9": "/wiki/Café",
        "/wiki/caf%c3%a9": "/wiki/café",
        "/wiki/A+B": "/wiki/A+B",
        "/wiki/100%": "/wiki/100%",
        "/wiki/%ZZ": "/wiki/%ZZ",
        "/wiki/%C3": "/wiki/%C3",
        "/wiki/%E2%82%AC%20x": "/wiki/€ x",
        "/wiki/ü%41": "/wiki/üA",
    }
    df = spark.createDataFrame([(k,) for k in cases], "article string")
    got = {r.article: r.decoded for r in df.select("article", percent_decoded("article").alias("decoded")).collect()}
    assert got == cases


def test_page_summary_follows_its_laws(spark, tables):
    summary = {r.page_id: r for r in revisions.page_edit_summary(spark, tables).collect()}
    _, facts = duck_rows(
        tables,
        "SELECT page_id, count(DISTINCT revision_id), min(timestamp), max(timestamp), "
        "count(DISTINCT contributor_name) FROM revisions GROUP BY page_id",
    )
    assert set(summary) == {f[0] for f in facts}
    for page, revs, first, last, editors in facts:
        s = summary[page]
        assert (s.revisions, s.first_timestamp, s.last_timestamp, s.contributors) == (revs, first, last, editors)
    last_lines = {}
    for r in rv.edit_sizes(revisions.revisions_of(spark, tables)).collect():
        if r.page_id not in last_lines or r.position > last_lines[r.page_id][0]:
            last_lines[r.page_id] = (r.position, r.lines_after)
    for page, s in summary.items():
        assert s.lines_inserted - s.lines_deleted == last_lines[page][1], page


def test_request_decoding_matches_duckdb(spark, tables):
    fields = [
        "hostname", "sequence", "dt", "time_firstbyte", "ip", "cache_status", "http_status",
        "response_size", "http_method", "uri_host", "uri_path", "uri_query", "content_type",
        "referer", "x_forwarded_for", "user_agent", "accept_language", "x_analytics",
    ]
    got = requests.web_request_scan(spark, tables)
    assert got.columns == ["key", *fields]
    select = ", ".join(f"json_extract_string(value, '$.{f}')" for f in fields)
    _, rows = duck_rows(
        tables,
        f"SELECT key, {select} FROM webrequest_raw WHERE webrequest_source = 'webrequest_text' "
        "AND json_valid(value) AND json_type(value) = 'OBJECT'",
    )
    tf = fields.index("time_firstbyte") + 1

    def norm(row):
        row = list(row)
        row[tf] = None if row[tf] is None else float(row[tf])
        return tuple(row)

    assert Counter(norm(r) for r in got.collect()) == Counter(norm(r) for r in rows)


def test_seeded_diffs_add_one_blank_record_per_page(spark, tables):
    seeded = revisions.revision_diffs_with_seed(spark, tables)
    plain = revisions.revision_diffs(spark, tables)
    pages = revisions.revisions_of(spark, tables).select("page_id").distinct().count()
    assert seeded.count() == plain.count() + pages
    blank = seeded.filter("page_id IS NULL")
    assert blank.count() == pages
    assert all(v is None for r in blank.collect() for v in r)


def test_patches_render_their_blocks(spark, tables):
    blocks = {}
    for r in revisions.revision_deltas(spark, tables).collect():
        blocks.setdefault((r.page_id, r.revision_id), []).append(r)
    repeated = {k for k, v in Counter((r.page_id, r.revision_id) for r in revisions.revisions_of(spark, tables).collect()).items() if v > 1}

    def side(position, lines):
        return f"[position: {position}, size: {len(lines)}, lines: [{', '.join(lines)}]]"

    checked = 0
    for r in revisions.patch_text(spark, tables).collect():
        key = (r.page_id, r.revision_id)
        if key in repeated:
            continue
        parts = [
            "Original:\n" + side(b.original_position, b.original_lines)
            + "\n\nRevised:\n" + side(b.revised_position, b.revised_lines)
            for b in sorted(blocks.get(key, []), key=lambda b: b.block)
        ]
        assert r.patch == "\n\n\nDelta:\n".join(parts), key
        checked += 1
    assert checked > 0


def test_estimates_of_small_groups_are_close(spark):
    # Made-up page views: 200 projects with 5 to 60 articles each.
    views = spark.range(200).selectExpr("concat('p', id) AS project", "5 + id % 56 AS n").selectExpr(
        "project", "n", "explode(sequence(1L, n)) AS i"
    ).selectExpr("'2026-06-02T10:00:00' AS dt", "project", "n", "concat('/wiki/', project, '_', i) AS article")
    exact = {r.project: r.n for r in views.select("project", "n").distinct().collect()}
    for row in pageviews.approx_distinct_articles(views).collect():
        assert abs(row.articles_estimate - exact[row.project]) <= 0.05 * exact[row.project]


def test_trends_of_very_large_counts(spark):
    # Made-up counts of about 10**9 views an hour, whose squares add up beyond a long.
    rows = [(hour, "/wiki/A", 10**9 + 10**8 * (hour % 3)) for hour in range(30)]
    scores = rankings.trending_articles(spark.createDataFrame(rows, "hour long, article string, views long")).collect()
    assert len(scores) == 6
    for row in scores:
        before = [v for h, _, v in rows if row.hour - 24 <= h < row.hour]
        mean = sum(before) / 24
        spread = (sum((v - mean) ** 2 for v in before) / 24) ** 0.5
        assert abs(row.z - (row.views - mean) / spread) < 1e-6
