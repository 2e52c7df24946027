"""The line diff is a shortest edit script and applying it rebuilds the new lines."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from viewtally.operators import linediff
from viewtally.operators import revisions as rv

lines = st.lists(st.sampled_from(["a", "b", "c", "", "a b", "ü"]), max_size=25)


def lcs_length(a, b):
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a) - 1, -1, -1):
        for j in range(len(b) - 1, -1, -1):
            table[i][j] = table[i + 1][j + 1] + 1 if a[i] == b[j] else max(table[i + 1][j], table[i][j + 1])
    return table[0][0]


@settings(max_examples=300, deadline=None)
@given(lines, lines)
def test_diff_is_shortest_and_round_trips(old, new):
    deltas = linediff.line_deltas(old, new)
    assert linediff.apply_deltas(old, deltas) == new
    deleted = sum(len(d["original_lines"]) for d in deltas)
    inserted = sum(len(d["revised_lines"]) for d in deltas)
    common = lcs_length(old, new)
    assert (deleted, inserted) == (len(old) - common, len(new) - common)
    assert linediff.edit_size(old, new) == (deleted, inserted)


@settings(max_examples=100, deadline=None)
@given(lines, lines)
def test_blocks_are_ordered_and_separate(old, new):
    deltas = linediff.line_deltas(old, new)
    end = -1
    for d in deltas:
        assert d["original_position"] > end
        assert d["original_lines"] or d["revised_lines"]
        end = d["original_position"] + len(d["original_lines"])


def test_arrow_shaped_input():
    # Arrow hands list columns to Python as numpy arrays; they must work like lists.
    old = np.array(["a", "b", "c"], dtype=object)
    new = ["a", "x", "c", "d"]
    deltas = [
        {**d, "original_lines": np.array(d["original_lines"], dtype=object),
         "revised_lines": np.array(d["revised_lines"], dtype=object)}
        for d in linediff.line_deltas(list(old), new)
    ]
    assert linediff.apply_deltas(old, np.array(deltas, dtype=object)) == new


def test_no_lines_on_either_side():
    assert linediff.line_deltas([], []) == []
    assert linediff.apply_deltas(None, None) == []
    assert linediff.apply_deltas(None, linediff.line_deltas([], ["x"])) == ["x"]
    assert linediff.edit_size(None, ["x", "y"]) == (0, 2)


def test_mismatched_blocks_fail():
    deltas = linediff.line_deltas(["a", "b"], ["a", "c"])
    try:
        linediff.apply_deltas(["z", "z"], deltas)
    except ValueError:
        return
    raise AssertionError("blocks applied to the wrong lines")


def test_batches_are_unpacked_in_small_slices():
    # Made-up pages of a thousand lines each, in one batch; one has no lines.
    pages = [[f"line {i} of page {page}, padded to some length {'x' * 40}" for i in range(1000)] for page in range(200)]
    new = [*pages, []]
    old = [[], *pages]
    batch = pa.array(old, rv.LINES), pa.array(new, rv.LINES)
    slices = list(linediff.small_slices(batch))
    assert len(slices) > 10
    assert [[row for part in column for row in part] for column in zip(*slices)] == [old, new]

    found = list(rv.line_deltas_udf.func(iter([batch])))
    assert max(part.nbytes for part in found) < 2 * linediff.SLICE_BYTES
    deltas = pa.concat_arrays(found)
    rebuilt = list(rv.apply_deltas_udf.func(iter([(batch[0], deltas)])))
    assert len(rebuilt) > 10
    assert pa.concat_arrays(rebuilt).to_pylist() == new


def test_edit_sizes_come_in_small_slices():
    # Made-up pages of a thousand lines each; the last line of each is new.
    old = [[f"line {i} of page {page}, padded to some length {'x' * 40}" for i in range(1000)] for page in range(200)]
    batch = pa.array(old, rv.LINES), pa.array([[*page, "new"] for page in old], rv.LINES)
    nothing = pa.array([], rv.LINES), pa.array([], rv.LINES)
    sizes = list(rv.edit_size_udf.func(iter([nothing, batch])))
    assert len(sizes) > 10
    assert pa.concat_arrays(sizes).to_pylist() == [{"deleted": 0, "inserted": 1}] * 200
