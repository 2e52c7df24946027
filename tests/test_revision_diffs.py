"""Revision diffs over the whole sf0.01 revision table: the diffs rebuild every revision, and
their sizes equal a brute-force longest-common-subsequence count."""

from __future__ import annotations

from viewtally.operators import revisions as rv
from viewtally.sources.tables import read_table


def _lines(text):
    if text is None:
        return []
    if text == "":
        return [""]
    parts = text.split("\n")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def _edit_size(old, new):
    start = 0
    while start < len(old) and start < len(new) and old[start] == new[start]:
        start += 1
    a, b = old[start:], new[start:]
    while a and b and a[-1] == b[-1]:
        a, b = a[:-1], b[:-1]
    row = [0] * (len(b) + 1)
    for x in a:
        diag = 0
        for j, y in enumerate(b, start=1):
            above = row[j]
            row[j] = diag + 1 if x == y else max(row[j], row[j - 1])
            diag = above
    common = row[-1]
    return len(a) - common, len(b) - common


def test_diffs_rebuild_every_revision(spark, tables):
    revisions = read_table(spark, tables, "revisions")
    rebuilt = rv.revision_reconstruct(revisions)
    lines = rv.revision_lines_of(revisions)
    assert rebuilt.count() == revisions.count()
    rebuilt_rows = sorted((r.page_id, r.revision_id, tuple(r.lines)) for r in rebuilt.collect())
    line_rows = sorted((r.page_id, r.revision_id, tuple(r.lines or ())) for r in lines.collect())
    assert rebuilt_rows == line_rows


def test_edit_sizes_are_minimal(spark, tables):
    revisions = read_table(spark, tables, "revisions")
    sizes = {
        (r.page_id, r.revision_id, r.position): (r.lines_deleted, r.lines_inserted)
        for r in rv.edit_sizes(revisions).collect()
    }
    pairs = rv.with_previous(revisions).select(
        "page_id", "revision_id", "position", "text", "prev_text"
    ).collect()
    assert len(pairs) == len(sizes)
    for r in pairs:
        want = _edit_size(_lines(r.prev_text), _lines(r.text))
        assert sizes[(r.page_id, r.revision_id, r.position)] == want, (r.page_id, r.revision_id)


def test_diffs_keep_the_other_columns(spark, tables):
    revisions = read_table(spark, tables, "revisions")
    diffs = rv.revision_diffs(revisions)
    assert diffs.columns == revisions.columns
    others = [c for c in revisions.columns if c != "text"]
    assert sorted(map(tuple, diffs.select(others).collect()), key=repr) == sorted(
        map(tuple, revisions.select(others).collect()), key=repr
    )
    first = rv.with_previous(revisions).filter("position = 1").count()
    pages = revisions.select("page_id").distinct().count()
    assert first == pages
