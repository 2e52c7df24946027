"""Exact top-k search by inner product over vectors cut into two halves.

No task sees a whole vector. Each half of the components is stored in blocks of vectors, and every
block of queries meets every block of the same half. Three phases find the best scores exactly:

1. Each pair of blocks lists the best half scores of each query. The other half completes the listed
   ones, and the k-th best of a query's complete scores is its cutoff: k vectors reach it for sure.
2. The cutoffs go out with the query blocks. A vector that reaches the cutoff must reach half of it in
   one of the halves, so each pair of blocks collects just those.
3. The other half completes what was collected, and the k best are the result.

Only the ``k + 1`` lowest ids of equal vectors can ever be among a query's best, so the others are left
out first, and a vector with very many copies costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewtally.llm.storage import stored

#: Vectors in a block, about.
BLOCK_VECTORS = 4096
#: Queries multiplied with a block at once.
QUERIES_AT_ONCE = 256
#: Lists of pairs: places of query and vector in their blocks, and the half score.
PAIRS = "queries binary, vectors binary, scores binary"


def whole_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """``vec_id`` and ``vector``, the components times ``scale`` as whole numbers; unfit rows are left out."""
    fit = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & fit).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector")
    )


def half_blocks(vectors: DataFrame, name: str, width: int) -> tuple[DataFrame, int]:
    """Blocks of either half, stored: ``half``, the block's number, its ids in order and its components."""
    numbered = vectors.withColumn("number", F.monotonically_increasing_id())
    count = max(1, round(vectors.count() / BLOCK_VECTORS))

    def cut(block: pa.Table) -> pa.Table:
        block = block.sort_by([("vec_id", "ascending"), ("number", "ascending")])
        whole = np.zeros((len(block), width))
        for row, vector in zip(whole, block.column("vector").to_pylist(), strict=True):
            row[: len(vector)] = vector
        ids = block.column("vec_id").to_numpy().astype(np.int64).tobytes()
        middle = (width + 1) // 2
        halves = [np.ascontiguousarray(whole[:, :middle]).tobytes(), np.ascontiguousarray(whole[:, middle:]).tobytes()]
        return pa.table({"half": [0, 1], name: [block.column(name)[0].as_py()] * 2, "ids": [ids] * 2, "parts": halves})

    dealt = numbered.withColumn(name, F.pmod(F.xxhash64("number"), F.lit(count)))
    blocks = dealt.repartition(count, name).groupBy(name).applyInArrow(
        cut, f"half long, {name} long, ids binary, parts binary"
    )
    return stored(blocks, name), count


def components(parts: bytes, ids: np.ndarray) -> np.ndarray:
    return np.frombuffer(parts).reshape(len(ids), -1)


def half_scores(row: dict) -> Iterator[tuple[int, np.ndarray]]:
    """Scores of a few queries at a time with all vectors of a block; a query's own vector has the lowest."""
    query_ids, ids = np.frombuffer(row["query_ids"], np.int64), np.frombuffer(row["ids"], np.int64)
    queries, vectors = components(row["query_parts"], query_ids), components(row["parts"], ids)
    for at in range(0, len(queries), QUERIES_AT_ONCE):
        scores = queries[at : at + QUERIES_AT_ONCE] @ vectors.T
        own = query_ids[at : at + QUERIES_AT_ONCE]
        first, last = np.searchsorted(ids, own), np.searchsorted(ids, own, side="right")
        for place in np.flatnonzero(last > first):
            scores[place, first[place] : last[place]] = -np.inf
        yield at, scores


def pair_row(row: dict, found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> dict:
    queries, vectors, scores = (np.concatenate(part) for part in zip(*found, strict=True))
    return {
        "half": row["half"], "query_block": row["query_block"], "block": row["block"],
        "queries": queries.astype(np.int32).tobytes(), "vectors": vectors.astype(np.int32).tobytes(),
        "scores": scores.astype(np.float64).tobytes(),
    }


def best_of_block(row: dict, most: int) -> dict:
    """The ``most`` best half scores of each query."""
    found = []
    for at, scores in half_scores(row):
        most = min(most, scores.shape[1])
        best = np.argpartition(-scores, most - 1, axis=1)[:, :most]
        values = np.take_along_axis(scores, best, axis=1)
        queries, places = np.nonzero(values > -np.inf)
        found.append((queries + at, best[queries, places], values[queries, places]))
    return pair_row(row, found)


def above_cutoff(row: dict) -> dict:
    """The half scores that reach half of the query's cutoff."""
    found, cutoffs = [], np.frombuffer(row["cutoffs"])
    for at, scores in half_scores(row):
        queries, places = np.nonzero((scores >= cutoffs[at : at + len(scores), None] / 2) & (scores > -np.inf))
        found.append((queries + at, places, scores[queries, places]))
    return pair_row(row, found)


def completed(row: dict, most: int) -> pa.RecordBatch:
    """The ``most`` best whole scores of each query among the listed pairs of a block.

    Those below the query's cutoff, where there is one, are left out.
    """
    query_ids, ids = np.frombuffer(row["query_ids"], np.int64), np.frombuffer(row["ids"], np.int64)
    query_parts, parts = components(row["query_parts"], query_ids), components(row["parts"], ids)
    queries, places = np.frombuffer(row["queries"], np.int32), np.frombuffer(row["vectors"], np.int32)
    scores = np.frombuffer(row["scores"]).copy()
    for at in range(0, len(scores), 1 << 16):
        now = slice(at, at + (1 << 16))
        scores[now] += np.einsum("ij,ij->i", query_parts[queries[now]], parts[places[now]])
    if "cutoffs" in row:
        good = scores >= np.frombuffer(row["cutoffs"])[queries]
        queries, places, scores = queries[good], places[good], scores[good]
    order = np.lexsort((places, -scores, queries))
    rank = np.arange(len(order)) - np.searchsorted(queries[order], queries[order])
    order = order[rank < most]
    size = len(order)
    return pa.RecordBatch.from_pydict({
        "query_block": pa.array([row["query_block"]] * size, pa.int64()),
        "query": pa.array(queries[order], pa.int64()),
        "query_id": pa.array(query_ids[queries[order]]),
        "block": pa.array([row["block"]] * size, pa.int64()),
        "place": pa.array(places[order], pa.int64()),
        "vec_id": pa.array(ids[places[order]]),
        "score": pa.array(scores[order]),
    })


def top_products(rows: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` rows with the highest inner products for each query; fewer if there are fewer.

    Both tables have a whole-number ``vec_id`` and an ``embedding``; other columns are ignored. Components are
    multiplied by ``scale`` and rounded down. Scores are exact up to 2**53. Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``; equal scores rank by ``vec_id``. A query never finds rows with its own id.

    Rows without an id, and vectors that are null or empty or hold a null or non-finite component, take no
    part. A shorter vector counts as ending in zeros. Repeated rows are found as often as they occur, and
    a repeated query gives its result each time.
    """
    vectors, asked = whole_vectors(rows, scale), whole_vectors(queries, scale)
    copies = Window.partitionBy("vector").orderBy("vec_id")
    distinct = stored(vectors.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1), "vectors")
    asked = stored(asked, "queries")
    width = max(t.agg(F.max(F.size("vector"))).first()[0] or 1 for t in (distinct, asked))
    blocks, count = half_blocks(distinct.drop("copy"), "block", width)
    query_blocks, _ = half_blocks(asked, "query_block", width)
    query_blocks = query_blocks.withColumnsRenamed({"ids": "query_ids", "parts": "query_parts"})

    def meet(asking: DataFrame) -> DataFrame:
        """Every query block beside every vector block of the same half, a vector block in one task."""
        sent = asking.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(count - 1)).cast("array<long>")))
        keys = (2 * count, "half", "block")
        return blocks.repartition(*keys).join(sent.repartition(*keys), ["half", "block"])

    def listed(asking: DataFrame, choose) -> DataFrame:
        def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for place in range(batch.num_rows):
                    yield pa.RecordBatch.from_pylist([choose(batch.slice(place, 1).to_pylist()[0])], schema)

        schema = pa.schema([(n, pa.int64()) for n in ("half", "query_block", "block")] + [(n, pa.binary()) for n in ("queries", "vectors", "scores")])
        return meet(asking).mapInArrow(each, f"half long, query_block long, block long, {PAIRS}")

    def complete(lists: DataFrame, asking: DataFrame) -> DataFrame:
        def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for place in range(batch.num_rows):
                    yield completed(batch.slice(place, 1).to_pylist()[0], k)

        other = lists.withColumn("half", 1 - F.col("half"))
        return meet(asking).join(other, ["half", "query_block", "block"]).mapInArrow(
            each, "query_block long, query long, query_id long, block long, place long, vec_id long, score double"
        ).dropDuplicates(["query_block", "query", "block", "place"])

    each_block = max(1, -(-2 * k // count))
    ranks = Window.partitionBy("query_block", "query").orderBy(F.desc("score"), "vec_id", "block", "place")
    first = complete(listed(query_blocks, lambda row: best_of_block(row, each_block)), query_blocks)
    kth = first.withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") == k)
    by_block = kth.groupBy("query_block").agg(F.collect_list(F.struct("query", "score")).alias("kth"))

    def with_cutoffs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cutoffs = []
            for kth, ids in zip(batch.column("kth").to_pylist(), batch.column("query_ids").to_pylist(), strict=True):
                own = np.full(len(ids) // 8, -np.inf)
                for found in kth or []:
                    own[found["query"]] = found["score"]
                cutoffs.append(own.tobytes())
            yield batch.drop_columns(["kth"]).append_column("cutoffs", pa.array(cutoffs, pa.binary()))

    with_limits = query_blocks.join(by_block, "query_block", "left").select("half", "query_block", "query_ids", "query_parts", "kth").mapInArrow(
        with_cutoffs, "half long, query_block long, query_ids binary, query_parts binary, cutoffs binary"
    )
    limited = stored(with_limits, "cutoffs")
    best = complete(listed(limited, above_cutoff), limited)
    return (
        best.withColumn("rank", F.row_number().over(ranks))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))
    )
