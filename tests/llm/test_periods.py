"""Runs against a search over every start and period, exact transforms, odd rows."""

from __future__ import annotations

import random
import re

import numpy as np
from viewtally.llm.periods import find_runs, restore, transform, with_runs


def runs_of(words: list) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, by comparing words at every distance."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found.setdefault((start, end), period)  # a smaller period came first
            start = max(start + 1, end - period + 1)
    return sorted((start, end - start, period) for (start, end), period in found.items())


def test_transform_comes_back():
    rows = np.random.default_rng(1).integers(0, 998244353, (3, 64)).astype(np.uint64)
    assert (restore(transform(rows)) == rows).all()


def made_up(draw: random.Random) -> list[str]:
    words: list[str] = []
    for _ in range(draw.randint(0, 4)):
        words += [draw.choice("abcde") for _ in range(draw.randint(0, 12))]
        period = [draw.choice("abc") for _ in range(draw.choice([1, 2, 3, 5, 8, 13, 17]))]
        words += (period * 7)[: draw.randint(0, 7 * len(period))]
    return words


def test_runs_against_every_start_and_period():
    draw = random.Random(3)
    for _ in range(300):
        texts = [made_up(draw) for _ in range(draw.randint(1, 4))]
        codes, expected, at = [], [], 0
        for place, words in enumerate(texts):
            expected += [(at + start, length, period) for start, length, period in runs_of(words)]
            codes += [*map(ord, words), 1000 + place]
            at = len(codes)
        found = find_runs(np.array(codes), max(map(len, texts)))
        assert found == sorted(expected), texts


def test_texts_with_runs_and_without(spark):
    draw = random.Random(5)
    texts = [" ".join(made_up(draw)) for _ in range(200)]
    texts += ["", None, " \t\n", "x " * 5000, "one  two\tthree " * 900, "x x x x x", "x x x x x x", " ".join(map(str, range(3000))), *texts[:9]]
    rows = [(i, t, "old") for i, t in enumerate(texts)] + [(None, "y " * 6, None), (1, texts[1], "old")]
    found = with_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()
    assert len(found) == len(rows)
    for row in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        expected = runs_of(words) if len(set(words)) < 3000 else []
        assert [tuple(run) for run in row.runs] == expected
        gone = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert with_runs(spark.createDataFrame([], "text string")).columns == ["text", "runs", "collapsed"]
    assert with_runs(spark.createDataFrame([], "text string")).count() == 0
