"""Mixing: targets, quotas and taken words against brute-force versions."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from viewtally.llm import mixing
from viewtally.llm.mixing import apportion, mix_sources, mixed_texts, source_targets

SCHEMA = "doc_id long, text string, source string, size string"


def shared_out(sizes, weights=(5, 2, 1)):
    weight = {s: weights[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    target, free, rest = {}, set(sizes), float(sum(sizes.values()))
    while free:
        level = rest / sum(weight[s] for s in free)
        above = {s for s in free if level * weight[s] > 3 * sizes[s]}
        if not above:
            return target | {s: level * weight[s] for s in free}
        target |= {s: 3.0 * sizes[s] for s in above}
        free, rest = free - above, rest - sum(3 * sizes[s] for s in above)
    return target


def test_targets_equal_repeated_resharing(spark):
    draw = random.Random(2)
    for sizes in (
        {"a": 10, "b": 0, "c": 9000, None: 5, "Z": 70}, {"x": 4}, {"x": 0}, {f"s{i}": draw.choice([1, 50, 4000]) for i in range(25)},
    ):
        found = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
        expected = shared_out(sizes)
        assert {r.source: r.target for r in found} == {s: pytest.approx(t) for s, t in expected.items()}


def test_quotas_are_the_highest_quotients():
    draw = np.random.default_rng(0)
    for _ in range(200):
        shares, limits = draw.integers(0, 40, 6).astype(float), draw.integers(0, 30, 6)
        seats, quota = int(draw.integers(0, 60)), np.zeros(6, int)
        for _ in range(seats):
            bids = np.where((quota < limits) & (shares > 0), shares / (2 * quota + 1), -1)
            if bids.max() > 0:
                quota[bids.argmax()] += 1
        found = apportion(shares, limits, seats)
        assert found.sum() == quota.sum() and (found <= limits).all()
        won, next_bid = shares / np.maximum(2 * found - 1, 1), np.where(found < limits, shares / (2 * found + 1), 0)
        assert won[found > 0].min(initial=np.inf) >= next_bid.max() or found.sum() < seats


def test_mix_comes_near_its_targets_and_gives_its_texts(spark):
    draw = random.Random(3)
    rows = []
    for i in range(400):
        source = draw.choice(["a", "a", "a", "a", "b", "c", None])
        rows.append((i, "\n" * (i % 2) + " ".join(f"w{i}x{j}" for j in range(draw.choice([0, 5, 200, 900]))), source, "x"))
    rows += [(401, None, "a", None), (402, "", "empty", None), (403, " \n", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mix_sources(docs)
    found = mixed.collect()
    assert sorted(map(repr, found)) == sorted(map(repr, mix_sources(docs.repartition(3)).collect()))
    assert len(found) == len(rows)
    for source in {r.source for r in found}:
        own = [r for r in found if r.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.02 * own[0].target + 128
    assert all(r.taken <= 3 * r.size for r in found)
    words: dict = {}
    for r in mixed_texts(mixed).collect():
        part = re.findall(r"\S+", r.text)
        assert part and " ".join(part) in " ".join(re.findall(r"\S+", rows[r.doc_id][1]))
        words[r.doc_id] = words.get(r.doc_id, 0) + len(part)
    assert words == {r.doc_id: r.taken for r in found if r.taken}


def test_rare_source_of_short_texts_is_taken_whole_in_many_shards(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_DOCUMENTS", 20)
    rows = [(i, "word " * (10 if i % 20 == 0 else 300), "a" if i % 20 == 0 else "b", "") for i in range(600)]
    found = mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    rare, other = ([r for r in found if r.source == source] for source in "ab")
    assert sum(r.taken for r in rare) == rare[0].target == 900
    assert abs(sum(r.taken for r in other) - other[0].target) <= 0.01 * other[0].target


def test_no_rows(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).collect() == []
