"""Top-k search against all products, with ties, copies, odd vectors and few rows."""

from __future__ import annotations

import math
import random

from viewtally.llm import neighbors
from viewtally.llm.neighbors import top_products

SCHEMA = "vec_id long, embedding array<float>, score string"


def expected(rows: list, queries: list, k: int) -> list[tuple]:
    """By multiplying every query with every row."""

    def whole(rows: list) -> list:
        fit = [(i, v) for i, v, _ in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
        return [(i, [math.floor(64 * x) for x in v]) for i, v in fit]

    found = []
    for query, own in whole(queries):
        scores = sorted((-sum(a * b for a, b in zip(own, v, strict=False)), i) for i, v in whole(rows) if i != query)
        found += [(query, rank + 1, i, -score) for rank, (score, i) in enumerate(scores[:k])]
    return sorted(found)


def test_against_all_products(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "BLOCK_VECTORS", 60)
    draw = random.Random(2)
    rows = [(i, [draw.randint(-64, 64) / 64 for _ in range(7)], "x") for i in range(400)]
    rows += [(i, [0.5] * 7, None) for i in range(400, 600)]  # copies of one vector
    rows += [(600, None, ""), (601, [], ""), (602, [1.0, None], ""), (603, [float("nan")] * 7, ""), (604, [float("inf")], "")]
    rows += [(605, [0.25, -1.0], ""), (None, [1.0] * 7, ""), rows[3], rows[3]]
    queries = [row for row in rows if row[0] is not None and row[0] % 20 == 0]
    found = top_products(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(queries, SCHEMA), 5)
    assert sorted(map(tuple, found.collect())) == expected(rows, queries, 5)


def test_few_and_no_rows(spark):
    rows = [(0, [1.0, 0.5], ""), (1, [-1.0, 0.0], ""), (20, [0.0, 0.0], "")]
    table = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, top_products(table, table).collect())) == expected(rows, rows, 20)
    assert top_products(table.limit(0), table.limit(0)).collect() == []
    assert top_products(table, table.limit(0)).collect() == []
