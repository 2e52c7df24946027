"""Packs tokenized documents into as few training sequences of fixed length as it can.

The pieces of the documents are written to a table first, each with a number of its own. Only these
numbers and the lengths are dealt into groups by a hash, and each group is packed by itself: each
piece goes where it fits best, then a local search empties sequences that are not full. It moves
pieces, exchanges one for one or two for one, always so that the sum of squared fills grows: that
fills the fuller sequence and drains the other. The places found are joined back to the token ids
by piece number, so no task ever holds the ids of a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtally.llm.storage import stored
from viewtally.llm.tokens import token_ids
from viewtally.llm.words import schema_text, slices

#: Pieces packed together, about.
GROUP_PIECES = 10_000
#: The largest items of a bin that may leave it two at a time.
PAIRED = 8


def token_pieces(docs: DataFrame, ranks_path: str, length: int = 2048, end_id: int = 0) -> DataFrame:
    """The token ids of each document and ``end_id`` after them, in pieces of ``length`` at most.

    Columns of ``docs`` but ``text``, then ``piece`` from 0, ``start`` (ids of the document before
    the piece), ``length`` and ``ids`` (unsigned 32-bit, little-endian). Only a document longer
    than ``length`` is cut; all its pieces but the first are full. A null text counts as empty and
    gives one piece that holds ``end_id`` alone. Columns with the new names are replaced.
    """
    kept = docs.drop("piece", "start", "length", "ids")
    others = kept.drop("text")
    names = others.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, places, starts, sizes, blobs = [], [], [], [], []
            for row, ids in enumerate(token_ids(batch.column("text"), ranks_path)):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4", copy=False)
                first = (len(ids) - 1) % length + 1
                bounds = [0, *range(first, len(ids) + 1, length)]
                for place, (start, end) in enumerate(zip(bounds, bounds[1:], strict=False)):
                    rows.append(row)
                    places.append(place)
                    starts.append(start)
                    sizes.append(end - start)
                    blobs.append(ids[start:end].tobytes())
            own = batch.select(names).take(pa.array(rows, pa.int64()))
            new = [pa.array(c, pa.int64()) for c in (places, starts, sizes)] + [pa.array(blobs, pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [*own.columns, *new], [*names, "piece", "start", "length", "ids"]
            )

    return kept.mapInArrow(cut, schema_text(others, "piece long, start long, length long, ids binary"))


def pack_pieces(pieces: DataFrame, length: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place of each in its sequence.

    ``pieces`` has ``length`` (1 to the given ``length``) among its columns; the others are carried
    along, whatever their names, but for older ``sequence_id`` and ``offset``. The pieces of a
    sequence follow each other without a gap from offset 0. Repeated rows are packed as often as
    they occur.
    """
    kept = pieces.drop("sequence_id", "offset")
    numbered = stored(
        kept.select(F.monotonically_increasing_id().alias("number"), F.struct(*kept.columns).alias("row")), "pieces",
        compression="zstd",  # token ids take much less room than by the default
    )
    groups = max(1, round(numbered.count() / GROUP_PIECES))

    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by("number")
        sizes = group.column("length").to_numpy()
        sequences = pack_lengths(sizes, length)
        order = np.argsort(sequences, kind="stable")
        ends = np.cumsum(sizes[order])
        first = np.searchsorted(sequences[order], sequences[order])
        offsets = np.empty(len(sizes), np.int64)
        offsets[order] = ends - sizes[order] - (ends - sizes[order])[first]
        ids = (group.column("part")[0].as_py() << 32) + sequences
        return pa.table({"number": group.column("number"), "sequence_id": ids, "offset": offsets})

    lengths = numbered.select(
        "number", F.col("row.length").cast("long").alias("length"), F.pmod(F.xxhash64("number"), F.lit(groups)).alias("part")
    )
    places = lengths.groupBy("part").applyInArrow(pack, "number long, sequence_id long, offset long")
    return numbered.join(places, "number").select("row.*", "sequence_id", "offset")


def pack_lengths(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The number of the sequence, from 0 and without gaps, that each piece goes into.

    The search starts from two cheap assignments in turn, the largest pieces first and the pieces as
    they come, and the packing with fewer sequences is taken. It stops at the first that no other
    packing can beat.
    """
    best, least = None, fewest_bins(sizes, capacity)
    for order in (np.argsort(-sizes, kind="stable"), np.arange(len(sizes))):
        start = np.empty(len(sizes), np.int64)
        start[order] = best_fit(sizes[order].tolist(), capacity)
        found = np.unique(drain(start, sizes, capacity), return_inverse=True)[1]
        if best is None or found.max(initial=-1) < best.max(initial=-1):
            best = found
        if best.max(initial=-1) < least:
            break
    return best


def best_fit(sizes: list[int], capacity: int) -> list[int]:
    """Put each item into the fullest bin that still takes it; gives the bin of each."""
    bins: list[int] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = opened = 0  # bit r of rooms is set while a bin with room r exists
    for size in sizes:
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms &= ~(1 << room)
        else:
            room, chosen, opened = capacity, opened, opened + 1
        bins.append(chosen)
        if room > size:
            with_room[room - size].append(chosen)
            rooms |= 1 << (room - size)
    return bins


def fewest_bins(sizes: np.ndarray, capacity: int) -> int:
    """A number of bins below which no packing can go.

    For every threshold up to half a bin: items above ``capacity - threshold`` and above half a bin
    need one each, and what the latter leave free takes only part of the items from the threshold on.
    """
    counts = np.bincount(sizes, minlength=capacity + 1)
    number, total = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    half = capacity // 2
    least = np.arange(1, half + 1)
    large = number[-1] - number[half]
    middle_free = (number[capacity - least] - number[half]) * capacity - (total[capacity - least] - total[half])
    small = total[half] - total[least - 1]
    return int(large + max(0, (-((middle_free - small) // capacity)).max(initial=0)))


def drain(bins: np.ndarray, sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Local search: the bin of each item after as many bins as possible have been emptied.

    Goes through the bins from the least filled on and gives each one's items to fuller bins: into
    free room, or for one smaller item there; where no single item can go, two leave for one. A step
    moves length from a bin to one at least as full, so the sum of squared fills grows and the search
    ends: when nothing can move any more, or when no packing can do with fewer bins.
    """
    order = np.argsort(sizes, kind="stable")
    bins, sizes = bins[order], sizes[order]
    fills = np.bincount(bins, sizes).astype(np.int64)
    spare = int((fills > 0).sum()) - fewest_bins(sizes, capacity)
    moved = True
    while moved and spare > 0:
        moved = False
        for source in np.argsort(fills, kind="stable"):
            while 0 < fills[source] < capacity and (step := best_step(source, bins, sizes, fills, capacity)):
                given, taken, target = step
                bins[given], bins[taken] = target, source
                gain = sizes[given].sum() - sizes[taken].sum()
                fills[source] -= gain
                fills[target] += gain
                moved, spare = True, spare - int(fills[source] == 0)
            if spare <= 0:
                break
    found = np.empty_like(bins)
    found[order] = bins
    return found


def best_step(source: int, bins: np.ndarray, sizes: np.ndarray, fills: np.ndarray, capacity: int) -> tuple | None:
    """Items to give away, items to take back and the bin to deal with; None if nothing can go.

    ``sizes`` ascend. Of the exchanges that fit, the one that fills the other bin best is taken.
    """
    rooms = np.where(fills >= fills[source], capacity - fills, 0)
    rooms[source] = 0
    own = np.flatnonzero(bins == source)[::-1]
    movable = own[sizes[own] <= rooms.max()]
    if len(movable):
        item = movable[0]
        return [item], [], int(np.where(rooms >= sizes[item], rooms, capacity + 1).argmin())
    others = np.flatnonzero(rooms[bins])
    smaller_sizes, reach = sizes[others], sizes[others] + rooms[bins[others]]
    pairs = [[a, b] for place, a in enumerate(own[:PAIRED]) for b in own[place + 1 : PAIRED]]
    for given in [[item] for item in own] + pairs:
        size = sizes[given].sum()
        left = reach[: np.searchsorted(smaller_sizes, size)] - size
        if len(left) and (left >= 0).any():
            taken = others[np.where(left < 0, capacity, left).argmin()]
            return given, [taken], int(bins[taken])
    return None
