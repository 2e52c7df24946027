"""Page order, predecessors and positions agree with a plain sort of each page, even when one
page fills many range partitions."""

from __future__ import annotations

import random

from viewtally.operators import revisions as rv
from viewtally.schemas import REVISION_SCHEMA


def _row(page, rev, ts, text, contributor="someone"):
    values = {
        "page_id": page,
        "revision_id": rev,
        "parent_id": None,
        "timestamp": ts,
        "page_title": f"Page {page}",
        "page_namespace": 0,
        "contributor_id": None,
        "contributor_name": contributor,
        "comment": None,
        "minor": False,
        "text": text,
    }
    return tuple(values[f.name] for f in REVISION_SCHEMA.fields)


def _history():
    rnd = random.Random(7)
    rows = []
    rev = 1
    # One hot page with most of the rows, spread over many partitions below.
    for i in range(400):
        ts = f"2020-01-{1 + i // 40:02d}T00:00:{i % 40:02d}Z"
        rows.append(_row(1, rev, ts, f"line {i}\nshared\n"))
        rev += 1
    for page in range(2, 30):
        for i in range(rnd.randint(1, 6)):
            rows.append(_row(page, rev, f"2020-02-01T00:00:0{i % 3}Z", rnd.choice([None, "a\n", "a\nb"])))
            rev += 1
    # Repeated rows and a tie on timestamp broken by revision id.
    rows.append(rows[5])
    rows.append(rows[450])
    rows.append(_row(3, 10_000, "2020-02-01T00:00:00Z", "tie"))
    rows.append(_row(3, 9_999, "2020-02-01T00:00:00Z", None))
    return rows


def _expected(rows):
    names = [f.name for f in REVISION_SCHEMA.fields]
    out = {}
    pages = {}
    for r in rows:
        d = dict(zip(names, r))
        pages.setdefault(d["page_id"], []).append(d)
    for page, items in pages.items():
        items.sort(key=lambda d: (d["timestamp"], d["revision_id"], d["text"] is not None, d["text"] or ""))
        prev = None
        for pos, d in enumerate(items, start=1):
            key = (page, pos)
            out[key] = (d["revision_id"], prev["revision_id"] if prev else None, prev["text"] if prev else None)
            prev = d
    return out


def test_predecessors_match_a_plain_sort(spark):
    rows = _history()
    df = spark.createDataFrame(rows, REVISION_SCHEMA)
    got = {
        (r.page_id, r.position): (r.revision_id, r.prev_revision_id, r.prev_text)
        for r in rv.with_previous(df, partitions=13).collect()
    }
    assert got == _expected(rows)
    assert len(got) == len(rows)


def test_hot_page_is_cut_into_pieces(spark):
    df = spark.createDataFrame(_history(), REVISION_SCHEMA)
    pieces = rv.sorted_pieces(df, partitions=13)
    parts_of_hot_page = pieces.filter("page_id = 1").select("_part").distinct().count()
    assert parts_of_hot_page > 5


def test_boundary_rows_only_for_continued_pieces(spark):
    df = spark.createDataFrame(_history(), REVISION_SCHEMA)
    pieces = rv.sorted_pieces(df, partitions=13)
    ghosts = rv.boundary_rows(pieces).collect()
    partitions = pieces.select("_part").distinct().count()
    assert 0 < len(ghosts) < partitions
