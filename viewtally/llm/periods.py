"""Stretches of text that repeat themselves with a fixed period, however long the period is.

The words of many texts are laid end to end as numbers, with a mark of its own behind each text. For
every block length B = 1, 2, 4, ... the line is cut into blocks, and each block is compared with the
places B to 2B - 1 words further on. The sum of squared differences at all these distances comes from
one exact convolution, by a number-theoretic transform; a sum of zero is an occurrence. Any stretch that
holds at least four periods of B to 2B - 1 words has such a block. Its distance is the seed from which
the stretch is extended word by word to both sides.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from viewtally.llm.words import schema_text, slices, split_words

#: A prime with roots of unity for transforms of up to 2**23 numbers, and a generator of its group.
PRIME, GENERATOR = np.uint64(998244353), 3
#: Numbers transformed at once.
TRANSFORMED = 1 << 18
#: A run has at least so many words and so many periods.
FEWEST_WORDS, FEWEST_PERIODS = 6, 4
RUNS = "array<struct<start: long, length: long, period: long>>"


@lru_cache(maxsize=64)
def roots(half: int, inverse: bool) -> np.ndarray:
    """The first ``half`` powers of a root of unity of order ``2 * half``."""
    prime = int(PRIME)
    root = pow(GENERATOR, (prime - 1) // (2 * half), prime)
    powers = np.ones(1, np.uint64)
    step = pow(root, -1, prime) if inverse else root
    while len(powers) < half:
        powers = np.concatenate([powers, powers * np.uint64(pow(step, len(powers), prime)) % PRIME])
    return powers


def transform(rows: np.ndarray) -> np.ndarray:
    """The transform of each row, in bit-reversed order."""
    half = rows.shape[1] // 2
    while half:
        pairs = rows.reshape(len(rows), -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([(low + high) % PRIME, (low + PRIME - high) * roots(half, False) % PRIME], axis=2)
        rows, half = rows.reshape(len(rows), -1), half // 2
    return rows


def restore(rows: np.ndarray) -> np.ndarray:
    """What ``transform`` was given."""
    size, half = rows.shape[1], 1
    while half < size:
        pairs = rows.reshape(len(rows), -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1] * roots(half, True) % PRIME
        rows = np.stack([(low + high) % PRIME, (low + PRIME - high) % PRIME], axis=2).reshape(len(rows), -1)
        half *= 2
    return rows * np.uint64(pow(size, -1, int(PRIME))) % PRIME


def occurrences(codes: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of ``size`` words and distances of ``size`` to ``2 * size - 1`` at which they occur again.

    ``codes`` goes on for ``3 * size`` after the last start. The numbers are folded so that no sum
    of squares reaches the prime. Different words may then look alike, never equal ones different.
    """
    fold = int(((int(PRIME) - 1) // size) ** 0.5)
    folded = (codes % fold).astype(np.uint64)
    squares = np.concatenate([[0], np.cumsum(folded * folded, dtype=np.uint64)])
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    step = max(1, TRANSFORMED // (2 * size))
    for at in range(0, len(starts), step):
        own = starts[at : at + step]
        blocks = np.zeros((len(own), 2 * size), np.uint64)
        blocks[:, :size] = folded[own[:, None] + np.arange(size - 1, -1, -1)]
        windows = folded[own[:, None] + np.arange(size, 3 * size)]
        windows[:, -1] = 0
        products = restore(transform(blocks) * transform(windows) % PRIME)[:, size - 1 : 2 * size - 1]
        places = own[:, None] + np.arange(size, 2 * size)
        sums = squares[own + size] - squares[own]
        differences = sums[:, None] + squares[places + size] - squares[places] - np.uint64(2) * products
        rows, distances = np.nonzero(differences == 0)
        found.append((own[rows], distances + size))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def likely_blocks(codes: np.ndarray, counts: np.ndarray, sorted_places: np.ndarray, size: int) -> np.ndarray:
    """Starts of the blocks whose rarest word occurs again ``size`` to ``2 * size - 1`` words on.

    ``counts`` has the occurrences of each place's word. ``sorted_places`` has, in order, the word
    times the number of places plus the place, of every place.
    """
    rarest = counts[: len(codes) // size * size].reshape(-1, size).argmin(axis=1)
    rarest += np.arange(len(rarest)) * size
    wanted = codes[rarest] * len(codes) + rarest + size
    after = np.searchsorted(sorted_places, wanted)
    again = after < len(codes)
    again[again] = sorted_places[after[again]] < wanted[again] + size
    return np.flatnonzero(again) * size


def matching(left: np.ndarray, right: np.ndarray) -> int:
    """How many words agree from the start on."""
    at, width = 0, 64
    while at < min(len(left), len(right)):
        a, b = left[at : at + width], right[at : at + width]
        shared = min(len(a), len(b))
        unequal = a[:shared] != b[:shared]
        if unequal.any():
            return at + int(unequal.argmax())
        at, width = at + shared, 2 * width
    return at


def find_runs(codes: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """Start, length and period of every run in ``codes``, by start and then period.

    ``longest`` is the length of the longest text in ``codes``; a number that occurs once stands
    behind each text.
    """
    length, size = len(codes), 1
    runs: dict[tuple[int, int], int] = {}
    counts = np.bincount(codes)[codes]
    sorted_places = np.sort(codes * length + np.arange(length))
    inside = np.zeros(length + 1, np.int64)  # the end of the furthest run that covers a word
    while size * FEWEST_PERIODS <= longest:
        padded = np.concatenate([codes, np.arange(3 * size) + codes.max() + 1])
        starts = likely_blocks(codes, counts, sorted_places, size)
        starts = starts[inside[starts] < starts + 3 * size - 1]  # all else there belongs to a known run
        ended: dict[int, int] = {}
        blocks, distances = occurrences(padded, starts, size)
        new = distances + blocks + size > inside[blocks]
        for block, distance in zip(blocks[new].tolist(), distances[new].tolist(), strict=True):
            if block < ended.get(distance, 0):
                continue
            before = matching(codes[:block][::-1], codes[: block + distance][::-1])
            after = matching(codes[block:], codes[block + distance :])
            start, end = block - before, block + distance + after
            ended[distance] = end - distance
            if after >= size and end - start >= max(FEWEST_WORDS, FEWEST_PERIODS * distance):
                runs[start, distance] = end - start
        for (start, period), words in runs.items():
            if period >= size:
                np.maximum(inside[start : start + words], start + words, out=inside[start : start + words])
        size *= 2
    return [(start, words, period) for (start, period), words in sorted(runs.items())]


def with_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed``.

    A run is a stretch of words that repeats with a period, at least four times and over at least six
    words, and that no neighbouring word prolongs; the period is the smallest that it has. ``runs``
    lists start (word number from 0), length and period by start. ``collapsed`` is the text with one
    period of each run left, its words joined by single spaces. A null or blank text has no runs and
    collapses to nothing. Every row is kept. Columns with the new names are replaced.
    """
    kept = docs.drop("runs", "collapsed")
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column("text"))
            counts = np.diff(words.starts)
            texts = len(counts)
            marked = np.insert(words.codes.astype(np.int64), words.starts[1:], len(words.distinct) + np.arange(texts))
            firsts = words.starts[:-1] + np.arange(texts)
            found: list[list[dict]] = [[] for _ in range(texts)]
            dropped = np.zeros(len(marked) + 1, np.int64)
            for start, length, period in find_runs(marked, int(counts.max())):
                text = int(np.searchsorted(firsts, start, side="right")) - 1
                found[text].append({"start": start - int(firsts[text]), "length": length, "period": period})
                dropped[start + period] += 1
                dropped[start + length] -= 1
            stays = np.delete(np.cumsum(dropped[:-1]) == 0, firsts + counts)
            ends = np.concatenate([[0], np.cumsum(stays)])[words.starts]
            left = words.distinct.take(pa.array(words.codes[stays]))
            kept_words = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), left)
            collapsed = pc.binary_join(kept_words, pa.scalar(" ", left.type))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(found, run_type), collapsed.cast(pa.string())],
                [*batch.schema.names, "runs", "collapsed"],
            )

    return kept.mapInArrow(find, schema_text(kept, f"runs {RUNS}, collapsed string"))
