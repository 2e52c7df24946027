"""Similar documents and connected components against brute-force versions."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from viewtally.llm.components import connected_components
from viewtally.llm.similar import linked_sets, similar_documents

SPACE = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, set_id string, component string"


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def shingles(text, width):
    words = SPACE.findall(lower(text or ""))
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def smallest_reachable(nodes, links):
    group = {n: n for n in nodes}

    def root(n):
        while group[n] != n:
            n = group[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        group[b] = a
    return {n: root(n) for n in nodes}


def made_up_texts():
    """Invented texts: random ones, near copies of a few of them, and odd rows."""
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = []
    for size in (3, 9, 25, 60, 200):
        for _ in range(6):
            base = [draw.choice(vocabulary) for _ in range(size)]
            texts.append(" ".join(base))
            for edits in range(4):
                copy = list(base)
                for _ in range(edits):
                    copy[draw.randrange(len(copy))] = draw.choice(vocabulary)
                texts.append("  ".join(copy).upper() + "\n")
    return [*texts, None, "", " \t\n", "one", "ONE ", "Änd ûnd", "änd ûnd", "a b c", "x " * 3000]


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80)])
def test_groups_equal_brute_force(spark, width, percent):
    texts = made_up_texts()
    rows = [(i * 3, t, "x", None) for i, t in enumerate(texts)]
    sets = {i: shingles(t, width) for i, t, *_ in rows}
    links = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    assert len(links) > 30
    expected = smallest_reachable(sets, links)
    found = similar_documents(spark.createDataFrame(rows, SCHEMA), width, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), expected[i]) for i in sets}


def test_repeated_rows_missing_ids_and_no_rows(spark):
    rows = [(7, "a b c d e f", "", ""), (7, "a b c d e f", "", ""), (None, "a b c d e f", "", ""), (None, None, "", "")]
    found = similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    ids = sorted((str(r.doc_id), str(r.component_id)) for r in found)
    assert ids == [("7", "7"), ("7", "7"), ("None", "7"), ("None", "None")]
    assert similar_documents(spark.createDataFrame([], SCHEMA)).collect() == []


def test_a_text_without_an_id_connects_others(spark):
    words = [f"w{i}" for i in range(200)]
    texts = [words, ["x"] * 6 + words[6:], ["x"] * 6 + words[6:188] + ["y"] * 12]  # only neighbours are near copies
    sets = [shingles(" ".join(t), 4) for t in texts]
    near = [(a, b) for b in range(3) for a in range(b) if 100 * len(sets[a] & sets[b]) >= 88 * len(sets[a] | sets[b])]
    assert near == [(0, 1), (1, 2)]
    for unnamed in range(3):
        rows = [(None if i == unnamed else i + 5, " ".join(t), "", "") for i, t in enumerate(texts) for _ in range(1 + 3 * (i == unnamed))]
        found = similar_documents(spark.createDataFrame(rows, SCHEMA), 4, 88).collect()
        assert {r.component_id for r in found} == {5 + (unnamed == 0)} and len(found) == 6


def test_search_connects_what_all_pairs_connect():
    draw = np.random.default_rng(3)
    sets = []
    for _ in range(12):
        base = draw.integers(0, 500, draw.integers(1, 60))
        sets += [np.unique(np.concatenate([base, draw.integers(0, 500, n)])).astype(np.uint64) for n in (0, 1, 3, 6)]
    for percent in (50, 85, 100):
        pairs = [
            (a, b) for a in range(len(sets)) for b in range(a)
            if 100 * len(np.intersect1d(sets[a], sets[b])) >= percent * len(np.union1d(sets[a], sets[b]))
        ]
        found = linked_sets(sets, percent)
        assert {tuple(sorted(p, reverse=True)) for p in found} <= set(pairs)
        assert smallest_reachable(range(len(sets)), found) == smallest_reachable(range(len(sets)), pairs)


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20, 60)] + [(9, i) for i in range(100, 130)] + [(5, 5), (3, 2), (2, 3), (1, None)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    real = [p for p in links if p[1] is not None and p[0] != p[1]]
    assert {r.node: r.component for r in found} == smallest_reachable({n for p in real for n in p}, real)
    assert len(found) == len({n for p in real for n in p})
