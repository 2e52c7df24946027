"""Minimal line diffs, for use inside Arrow-batched Spark tasks.

The edit script is found as in section 4b of E. Myers, "An O(ND) Difference Algorithm and Its
Variations" (Algorithmica 1, 1986): a search from each end meets halfway, which splits the
problem in two, and each half is solved the same way. Common prefixes
and suffixes are trimmed first, so the usual small edit of a long page costs little more than
reading it. The result is always a shortest edit script; ties between several shortest scripts
are broken deterministically.

This module imports nothing from the rest of the package so that Spark can ship it to Python
workers by value.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import cycle

INSERT = "INSERT"
DELETE = "DELETE"
CHANGE = "CHANGE"

#: Arrow bytes turned into Python lines at once; a longer row is worked on alone.
SLICE_BYTES = 2 << 20


def small_slices(columns: Sequence, most: int = SLICE_BYTES) -> Iterator[list]:
    """Arrow columns of equal length cut into runs of rows of ``most`` bytes, as Python values.

    Lines take several times their Arrow size as Python strings, so a batch is never unpacked whole.
    """
    rows = len(columns[0])
    if not rows:
        return
    if rows > 1 and sum(column.nbytes for column in columns) > most:
        yield from small_slices([column.slice(0, rows // 2) for column in columns], most)
        yield from small_slices([column.slice(rows // 2) for column in columns], most)
    else:
        yield [column.to_pylist() for column in columns]


def _reached(a: Sequence[int], b: Sequence[int]) -> Iterator[dict[int, int]]:
    """How far into ``a`` one gets with 0, 1, 2, ... edits, for each diagonal.

    Having read x lines of ``a`` and y lines of ``b`` is a point on diagonal x - y. Equal lines are
    read on both sides for free; an edit reads a line on one side. The same dict is yielded each
    time, with the diagonals updated that one more edit leads to.
    """
    furthest: dict[int, int] = {}
    edits = 0
    while True:
        # Diagonals beyond -len(b) and len(a) hold no points.
        lowest = -edits + 2 * max(0, -((len(b) - edits) // 2))
        highest = edits - 2 * max(0, -((len(a) - edits) // 2))
        for diagonal in range(lowest, highest + 1, 2):
            starts = [0] if edits == 0 else []
            if furthest.get(diagonal - 1, len(a)) < len(a):
                starts.append(furthest[diagonal - 1] + 1)
            if diagonal + 1 in furthest and furthest[diagonal + 1] - diagonal <= len(b):
                starts.append(furthest[diagonal + 1])
            if not starts:
                continue
            x = max(starts)
            while x < len(a) and x - diagonal < len(b) and a[x] == b[x - diagonal]:
                x += 1
            furthest[diagonal] = x
        yield furthest
        edits += 1


def _meeting_point(a: Sequence[int], b: Sequence[int]) -> tuple[int, int]:
    """A point (x, y) halfway along a shortest edit script from ``a`` to ``b``.

    One search starts from the beginning and one from the end, and each takes one edit in turn. Where
    they first meet or pass each other on a diagonal, their edits together are a shortest script.
    """
    searches = _reached(a, b), _reached(a[::-1], b[::-1])
    found: list[dict[int, int]] = [{}, {}]
    for side in cycle((0, 1)):
        found[side] = next(searches[side])
        for diagonal, x in found[0].items():
            from_end = found[1].get(len(a) - len(b) - diagonal)
            if from_end is not None and x + from_end >= len(a):
                return x, x - diagonal


def changed_regions(a: Sequence, b: Sequence) -> list[tuple[int, int, int, int]]:
    """Regions ``(a_lo, a_hi, b_lo, b_hi)`` of a shortest edit script, in position order.

    Each region replaces ``a[a_lo:a_hi]`` by ``b[b_lo:b_hi]``; two regions are always separated
    by at least one unchanged line. Elements compare by equality only.
    """
    codes: dict = {}
    ia = [codes.setdefault(x, len(codes)) for x in a]
    ib = [codes.setdefault(x, len(codes)) for x in b]
    regions: list[tuple[int, int, int, int]] = []
    stack = [(0, len(ia), 0, len(ib))]
    while stack:
        a0, a1, b0, b1 = stack.pop()
        while a0 < a1 and b0 < b1 and ia[a0] == ib[b0]:
            a0 += 1
            b0 += 1
        while a0 < a1 and b0 < b1 and ia[a1 - 1] == ib[b1 - 1]:
            a1 -= 1
            b1 -= 1
        if a0 == a1 or b0 == b1:
            if a0 < a1 or b0 < b1:
                regions.append((a0, a1, b0, b1))
            continue
        if set(ia[a0:a1]).isdisjoint(ib[b0:b1]):
            regions.append((a0, a1, b0, b1))
            continue
        x, y = _meeting_point(ia[a0:a1], ib[b0:b1])
        # Last in, first out: the left half is solved first, so regions come out in order.
        stack.append((a0 + x, a1, b0 + y, b1))
        stack.append((a0, a0 + x, b0, b0 + y))
    merged: list[list[int]] = []
    for a0, a1, b0, b1 in regions:
        if merged and merged[-1][1] == a0 and merged[-1][3] == b0:
            merged[-1][1] = a1
            merged[-1][3] = b1
        else:
            merged.append([a0, a1, b0, b1])
    return [tuple(r) for r in merged]


def line_deltas(old: Sequence[str] | None, new: Sequence[str] | None) -> list[dict]:
    """Change blocks turning ``old`` into ``new``, as dicts in the shape of ``DELTA_TYPE``."""
    old = list(old) if old is not None else []
    new = list(new) if new is not None else []
    blocks = []
    for a0, a1, b0, b1 in changed_regions(old, new):
        if a0 == a1:
            kind = INSERT
        elif b0 == b1:
            kind = DELETE
        else:
            kind = CHANGE
        blocks.append(
            {
                "kind": kind,
                "original_position": a0,
                "original_lines": old[a0:a1],
                "revised_position": b0,
                "revised_lines": new[b0:b1],
            }
        )
    return blocks


def apply_deltas(old: Sequence[str] | None, deltas: Sequence[dict] | None) -> list[str]:
    """Apply change blocks to ``old``; the inverse of ``line_deltas``.

    Each block's original lines must be found at its original position, otherwise the blocks
    do not belong to these lines and ``ValueError`` is raised.
    """
    lines = list(old) if old is not None else []
    out: list[str] = []
    cursor = 0
    for d in deltas if deltas is not None else []:
        pos = int(d["original_position"])
        original = list(d["original_lines"])
        if pos < cursor or lines[pos : pos + len(original)] != original:
            raise ValueError(f"change block at line {pos} does not match the old lines")
        out.extend(lines[cursor:pos])
        out.extend(list(d["revised_lines"]))
        cursor = pos + len(original)
    out.extend(lines[cursor:])
    return out


def edit_size(old: Sequence[str] | None, new: Sequence[str] | None) -> tuple[int, int]:
    """Lines deleted and inserted by a shortest edit script: ``(n - LCS, m - LCS)``."""
    deleted = inserted = 0
    for a0, a1, b0, b1 in changed_regions(
        list(old) if old is not None else [], list(new) if new is not None else []
    ):
        deleted += a1 - a0
        inserted += b1 - b0
    return deleted, inserted
